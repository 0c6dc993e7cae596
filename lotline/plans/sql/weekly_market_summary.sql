-- Weekly active, new and ended listings and the median of each listing's last price.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
a AS (SELECT car_link, CAST(date_trunc('week', CAST(fetched_at AS DATE)) AS DATE) AS week FROM listing_sightings),
span AS (SELECT car_link, min(week) AS first_week, max(week) AS last_week FROM a GROUP BY car_link),
fin AS (SELECT max(week) AS final_week FROM a),
act AS (SELECT week, count(DISTINCT car_link) AS active FROM a GROUP BY week),
nw AS (SELECT first_week AS week, count(*) AS new FROM span GROUP BY 1),
en AS (SELECT last_week AS week, count(*) AS ended FROM span, fin WHERE last_week < final_week GROUP BY 1),
lp AS (
  SELECT CAST(date_trunc('week', CAST(fetched_at AS DATE)) AS DATE) AS week, price FROM v
  QUALIFY row_number() OVER (PARTITION BY car_link, CAST(date_trunc('week', CAST(fetched_at AS DATE)) AS DATE) ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
med AS (SELECT week, quantile_cont(price, 0.5) AS median_price FROM lp GROUP BY week)
SELECT act.week, act.active, coalesce(nw.new, 0) AS new, coalesce(en.ended, 0) AS ended, med.median_price
FROM act LEFT JOIN nw USING (week) LEFT JOIN en USING (week) LEFT JOIN med USING (week)
