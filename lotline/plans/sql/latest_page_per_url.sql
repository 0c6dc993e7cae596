-- Per URL: its last fetch, last usable fetch and fetch count.
SELECT url,
       arg_max(page_type, (fetched_at, page_id)) AS page_type,
       arg_max(page_id, (fetched_at, page_id)) AS page_id,
       arg_max(http_status, (fetched_at, page_id)) AS http_status,
       max(fetched_at) AS fetched_at,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok_page_id,
       count(*) AS fetches
FROM crawl_pages GROUP BY url
