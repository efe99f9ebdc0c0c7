WITH c AS (
    SELECT source_file, CASE WHEN pib = '' THEN pib
     WHEN length(split_part(pib, '.', 1)) >= 8 THEN split_part(pib, '.', 1)
     WHEN split_part(pib, '.', 1) LIKE '+%' OR split_part(pib, '.', 1) LIKE '-%'
         THEN left(split_part(pib, '.', 1), 1) || lpad(substr(split_part(pib, '.', 1), 2), 7, '0')
     ELSE lpad(split_part(pib, '.', 1), 8, '0') END AS pib, prihod, broj_zaposlenih,
           regexp_replace(broj_zaposlenih, '\.0$', '') AS emp
    FROM result_rows
)
SELECT source_file, pib, prihod, broj_zaposlenih,
       CASE WHEN regexp_full_match(prihod, '[+-]?[0-9]+(\.[0-9]+)?')
             AND length(regexp_replace(split_part(prihod, '.', 1), '^[+-]?0*', '')) <= 16
            THEN CAST(round(CAST(prihod AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS prihod_num,
       CASE WHEN regexp_full_match(emp, '[+-]?[0-9]+') THEN TRY_CAST(emp AS INTEGER) END AS employees_num
FROM c
