WITH distinct_caps AS (
    SELECT DISTINCT page_id, url, final_url, fetched_at, http_status, html FROM captured_pages
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
           count(*) OVER (PARTITION BY url) AS n_captures
    FROM distinct_caps
)
SELECT url, page_id, final_url, fetched_at, http_status, html, n_captures FROM ranked WHERE rn = 1
