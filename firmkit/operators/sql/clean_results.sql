SELECT source_file, written_at,
       CASE WHEN pib = '' THEN pib
     WHEN length(split_part(pib, '.', 1)) >= 8 THEN split_part(pib, '.', 1)
     WHEN split_part(pib, '.', 1) LIKE '+%' OR split_part(pib, '.', 1) LIKE '-%'
         THEN left(split_part(pib, '.', 1), 1) || lpad(substr(split_part(pib, '.', 1), 2), 7, '0')
     ELSE lpad(split_part(pib, '.', 1), 8, '0') END AS pib,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(naziv, 'š', 's'), 'Š', 'S'), 'č', 'c'), 'Č', 'C'), 'ć', 'c'), 'Ć', 'C'), 'ž', 'z'), 'Ž', 'Z'), 'đ', 'dj'), 'Đ', 'Dj') AS naziv,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(email, 'š', 's'), 'Š', 'S'), 'č', 'c'), 'Č', 'C'), 'ć', 'c'), 'Ć', 'C'), 'ž', 'z'), 'Ž', 'Z'), 'đ', 'dj'), 'Đ', 'Dj') AS email,
       CASE WHEN regexp_matches(regexp_replace(telefon, '\.0$', ''), '^6[789]')
     THEN '0' || regexp_replace(telefon, '\.0$', '') ELSE regexp_replace(telefon, '\.0$', '') END AS telefon,
       regexp_replace(kd, '\.0$', '') AS kd,
       prihod, broj_zaposlenih,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(grad, 'š', 's'), 'Š', 'S'), 'č', 'c'), 'Č', 'C'), 'ć', 'c'), 'Ć', 'C'), 'ž', 'z'), 'Ž', 'Z'), 'đ', 'dj'), 'Đ', 'Dj') AS grad,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(web, 'š', 's'), 'Š', 'S'), 'č', 'c'), 'Č', 'C'), 'ć', 'c'), 'Ć', 'C'), 'ž', 'z'), 'Ž', 'Z'), 'đ', 'dj'), 'Đ', 'Dj') AS web
FROM result_rows
