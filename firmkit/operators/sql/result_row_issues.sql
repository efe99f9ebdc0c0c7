WITH f AS (
    SELECT source_file, written_at, pib, naziv, telefon, kd,
           coalesce(pib <> '' AND (length(split_part(pib, '.', 1)) <> 8 OR contains(pib, '.')), false) AS pib_issue,
           coalesce(telefon <> '' AND (contains(telefon, '.0') OR regexp_matches(telefon, '^6[789]')), false) AS phone_issue,
           coalesce(kd <> '' AND contains(kd, '.0'), false) AS kd_issue,
           coalesce(naziv <> '' AND regexp_matches(naziv, '[šŠčČćĆđĐžŽ]'), false) AS diacritic_issue
    FROM result_rows
)
SELECT *, pib_issue OR phone_issue OR kd_issue OR diacritic_issue AS any_issue FROM f
