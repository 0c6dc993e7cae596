-- Per landing day: records, late over an hour and a day, and the worst delay.
WITH s AS (SELECT DISTINCT sighting_id, fetched_at, landed_at FROM listing_sightings),
d AS (SELECT CAST(landed_at AS DATE) AS day, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 AS delay FROM s)
SELECT day, count(*) AS records, count_if(delay > 3600) AS late_1h, count_if(delay > 86400) AS late_1d,
       max(delay) AS max_delay_s
FROM d GROUP BY day
