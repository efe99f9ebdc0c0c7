WITH v AS (
    SELECT naziv AS value FROM result_rows UNION SELECT grad FROM result_rows
    UNION SELECT email FROM result_rows UNION SELECT web FROM result_rows
)
SELECT value, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(value, 'š', 's'), 'Š', 'S'), 'č', 'c'), 'Č', 'C'), 'ć', 'c'), 'Ć', 'C'), 'ž', 'z'), 'Ž', 'Z'), 'đ', 'dj'), 'Đ', 'Dj') AS folded FROM v WHERE value IS NOT NULL
