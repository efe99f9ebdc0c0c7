SELECT DISTINCT kd, regexp_replace(kd, '\.0$', '') AS fixed FROM result_rows WHERE kd IS NOT NULL
