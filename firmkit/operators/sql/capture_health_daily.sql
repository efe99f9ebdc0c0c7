WITH caps AS (
    SELECT DISTINCT page_id,
           CAST(timezone('UTC', fetched_at) AS DATE) AS day,
           CASE WHEN contains(url, '/pretraga?n=') THEN 'search'
                WHEN contains(url, '/firma/') THEN 'profile' ELSE 'other' END AS kind,
           coalesce(contains(final_url, 'registracija'), false) AS blocked,
           html IS NULL AS failed
    FROM captured_pages
)
SELECT day, kind, count(*) AS n_captures, count(*) FILTER (WHERE blocked) AS n_blocked,
       count(*) FILTER (WHERE failed) AS n_failed,
       CAST(count(*) FILTER (WHERE blocked) AS DOUBLE) / count(*) AS blocked_share
FROM caps GROUP BY day, kind
