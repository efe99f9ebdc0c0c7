WITH cleaned AS (
    SELECT line_id, batch_name, line_no, submitted_at,
           regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS pib
    FROM key_lines
), keys AS (
    SELECT row_number() OVER (ORDER BY submitted_at, batch_name, line_no, line_id) AS seq,
           line_id, batch_name, line_no, pib, submitted_at
    FROM cleaned
    WHERE pib <> ''
)
SELECT seq, line_id, pib,
       CASE WHEN regexp_full_match(pib, '[0-9]+') THEN 'length' ELSE 'characters' END AS reason,
       CASE WHEN regexp_full_match(CASE WHEN pib = '' THEN pib
     WHEN length(split_part(pib, '.', 1)) >= 8 THEN split_part(pib, '.', 1)
     WHEN split_part(pib, '.', 1) LIKE '+%' OR split_part(pib, '.', 1) LIKE '-%'
         THEN left(split_part(pib, '.', 1), 1) || lpad(substr(split_part(pib, '.', 1), 2), 7, '0')
     ELSE lpad(split_part(pib, '.', 1), 8, '0') END, '[0-9]{8}') THEN CASE WHEN pib = '' THEN pib
     WHEN length(split_part(pib, '.', 1)) >= 8 THEN split_part(pib, '.', 1)
     WHEN split_part(pib, '.', 1) LIKE '+%' OR split_part(pib, '.', 1) LIKE '-%'
         THEN left(split_part(pib, '.', 1), 1) || lpad(substr(split_part(pib, '.', 1), 2), 7, '0')
     ELSE lpad(split_part(pib, '.', 1), 8, '0') END END AS suggested
FROM keys
WHERE NOT regexp_full_match(pib, '[0-9]{8}')
