WITH cleaned AS (
    SELECT line_id, batch_name, line_no, submitted_at,
           regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS pib
    FROM key_lines
), keys AS (
    SELECT row_number() OVER (ORDER BY submitted_at, batch_name, line_no, line_id) AS seq,
           line_id, batch_name, line_no, pib, submitted_at
    FROM cleaned
    WHERE pib <> ''
), dated AS (
    SELECT pib, batch_name, CAST(timezone('UTC', submitted_at) AS DATE) AS day, submitted_at FROM keys
), firsts AS (
    SELECT pib, CAST(timezone('UTC', min(submitted_at)) AS DATE) AS day FROM keys GROUP BY pib
)
SELECT d.day, count(DISTINCT d.batch_name) AS n_files, count(*) AS n_keys, count(DISTINCT d.pib) AS n_distinct,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS n_new
FROM dated d GROUP BY d.day
