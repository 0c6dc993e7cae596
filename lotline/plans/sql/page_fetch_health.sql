-- Fetches per day, page type and status, with missing bodies and mean body length.
SELECT CAST(fetched_at AS DATE) AS day, page_type, http_status, count(*) AS pages,
       count_if(html IS NULL) AS null_bodies, avg(length(html)) AS avg_chars
FROM crawl_pages GROUP BY ALL
