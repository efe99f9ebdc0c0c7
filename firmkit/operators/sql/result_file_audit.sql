WITH counts AS (
    SELECT source_file, min(written_at) AS written_at, count(*) AS n_rows,
       count(*) FILTER (WHERE pib <> '' AND (length(split_part(pib, '.', 1)) <> 8 OR contains(pib, '.'))) AS pib_issues,
       count(*) FILTER (WHERE telefon <> '' AND (contains(telefon, '.0') OR regexp_matches(telefon, '^6[789]'))) AS phone_issues,
       count(*) FILTER (WHERE kd <> '' AND contains(kd, '.0')) AS kd_issues,
       count(*) FILTER (WHERE naziv <> '' AND regexp_matches(naziv, '[šŠčČćĆđĐžŽ]')) AS diacritic_issues
    FROM result_rows GROUP BY source_file
), distinct_rows AS (
    SELECT source_file, count(*) AS n_distinct_rows FROM (
        SELECT DISTINCT source_file, pib, naziv, email, telefon, kd, prihod, broj_zaposlenih, grad, web
        FROM result_rows) GROUP BY source_file
)
SELECT c.source_file, c.written_at, c.n_rows, d.n_distinct_rows, c.pib_issues, c.phone_issues, c.kd_issues,
       c.diacritic_issues
FROM counts c JOIN distinct_rows d USING (source_file)
