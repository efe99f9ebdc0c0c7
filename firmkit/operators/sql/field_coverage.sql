SELECT * FROM (
    SELECT 'pib' AS field, count(*) FILTER (WHERE pib <> '') AS n_filled, count(*) FILTER (WHERE pib = '') AS n_empty, count(*) FILTER (WHERE pib IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'naziv' AS field, count(*) FILTER (WHERE naziv <> '') AS n_filled, count(*) FILTER (WHERE naziv = '') AS n_empty, count(*) FILTER (WHERE naziv IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'email' AS field, count(*) FILTER (WHERE email <> '') AS n_filled, count(*) FILTER (WHERE email = '') AS n_empty, count(*) FILTER (WHERE email IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'telefon' AS field, count(*) FILTER (WHERE telefon <> '') AS n_filled, count(*) FILTER (WHERE telefon = '') AS n_empty, count(*) FILTER (WHERE telefon IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'kd' AS field, count(*) FILTER (WHERE kd <> '') AS n_filled, count(*) FILTER (WHERE kd = '') AS n_empty, count(*) FILTER (WHERE kd IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'prihod' AS field, count(*) FILTER (WHERE prihod <> '') AS n_filled, count(*) FILTER (WHERE prihod = '') AS n_empty, count(*) FILTER (WHERE prihod IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'broj_zaposlenih' AS field, count(*) FILTER (WHERE broj_zaposlenih <> '') AS n_filled, count(*) FILTER (WHERE broj_zaposlenih = '') AS n_empty, count(*) FILTER (WHERE broj_zaposlenih IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'grad' AS field, count(*) FILTER (WHERE grad <> '') AS n_filled, count(*) FILTER (WHERE grad = '') AS n_empty, count(*) FILTER (WHERE grad IS NULL) AS n_null FROM result_rows
    UNION ALL
    SELECT 'web' AS field, count(*) FILTER (WHERE web <> '') AS n_filled, count(*) FILTER (WHERE web = '') AS n_empty, count(*) FILTER (WHERE web IS NULL) AS n_null FROM result_rows
)
