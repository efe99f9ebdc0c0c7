SELECT DISTINCT telefon, CASE WHEN regexp_matches(regexp_replace(telefon, '\.0$', ''), '^6[789]')
     THEN '0' || regexp_replace(telefon, '\.0$', '') ELSE regexp_replace(telefon, '\.0$', '') END AS fixed FROM result_rows WHERE telefon IS NOT NULL
