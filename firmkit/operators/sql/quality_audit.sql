SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE pib <> '' AND (length(split_part(pib, '.', 1)) <> 8 OR contains(pib, '.'))) AS pib_issues,
       count(*) FILTER (WHERE telefon <> '' AND (contains(telefon, '.0') OR regexp_matches(telefon, '^6[789]'))) AS phone_issues,
       count(*) FILTER (WHERE kd <> '' AND contains(kd, '.0')) AS kd_issues,
       count(*) FILTER (WHERE naziv <> '' AND regexp_matches(naziv, '[šŠčČćĆđĐžŽ]')) AS diacritic_issues
FROM result_rows
