SELECT DISTINCT page_id, url, final_url, fetched_at
FROM captured_pages
WHERE contains(final_url, 'registracija')
