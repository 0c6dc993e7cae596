-- Each landed day: its rejects, whether it is published, and which listings it adds or updates.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
r AS (
  SELECT car_link, CAST(landed_at AS DATE) AS day,
         car_name IS NULL OR dealer IS NULL
         OR TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) IS NULL
         OR TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) IS NULL AS bad
  FROM s
),
d AS (SELECT day, count(*) AS records, count_if(bad) AS rejected FROM r GROUP BY day),
p AS (SELECT *, rejected / records <= CAST(0.10 AS DOUBLE) AS published FROM d),
m AS (SELECT DISTINCT r.car_link, r.day FROM r JOIN p USING (day) WHERE published AND NOT bad),
f AS (
  SELECT m.day, t.car_link IS NULL AND m.day = min(m.day) OVER (PARTITION BY m.car_link) AS fresh
  FROM m LEFT JOIN raw_car_data t ON t.car_link = m.car_link
),
c AS (SELECT day, count_if(fresh) AS inserted, count_if(NOT fresh) AS updated FROM f GROUP BY day)
SELECT p.day, records, rejected, published, CAST(coalesce(inserted, 0) AS BIGINT) AS inserted,
       CAST(coalesce(updated, 0) AS BIGINT) AS updated
FROM p LEFT JOIN c USING (day)
