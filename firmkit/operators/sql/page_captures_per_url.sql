WITH caps AS (
    SELECT DISTINCT page_id, url, fetched_at, html IS NULL AS failed,
           coalesce(contains(final_url, 'registracija'), false) AS blocked
    FROM captured_pages
)
SELECT url, count(*) AS n_captures, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(*) FILTER (WHERE failed) AS n_failed, count(*) FILTER (WHERE blocked) AS n_blocked,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM caps o WHERE o.url = c.url AND o.page_id < c.page_id
                                      AND o.fetched_at > c.fetched_at)) AS n_late
FROM caps c GROUP BY url
