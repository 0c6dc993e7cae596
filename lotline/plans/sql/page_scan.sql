-- Usable fetches: status 200 with a body.
SELECT page_id, url, page_type, fetched_at, html FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL
