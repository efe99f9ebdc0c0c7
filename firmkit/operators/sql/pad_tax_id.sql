SELECT DISTINCT pib, CASE WHEN pib = '' THEN pib
     WHEN length(split_part(pib, '.', 1)) >= 8 THEN split_part(pib, '.', 1)
     WHEN split_part(pib, '.', 1) LIKE '+%' OR split_part(pib, '.', 1) LIKE '-%'
         THEN left(split_part(pib, '.', 1), 1) || lpad(substr(split_part(pib, '.', 1), 2), 7, '0')
     ELSE lpad(split_part(pib, '.', 1), 8, '0') END AS fixed FROM result_rows WHERE pib IS NOT NULL
