-- Per current dealer: rating, distinct amenities, raw inventory size and median price.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trim(score_text) AS DOUBLE) END AS score
  FROM dealer_records
),
cur AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY snapshot_date DESC, fetched_at DESC, title ASC, score IS NULL, score_text NULLS LAST, amenities, dealer_type, distance_mi) = 1
),
stock AS (SELECT lower(regexp_replace(regexp_replace(dealer, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS name, count(*) AS listings, quantile_cont(price, 0.5) AS median_price
          FROM raw_car_data WHERE dealer IS NOT NULL GROUP BY 1)
SELECT link, title, score, CAST(len(list_distinct(amenities)) AS BIGINT) AS amenities,
       coalesce(stock.listings, 0) AS listings, stock.median_price
FROM cur LEFT JOIN stock ON stock.name = lower(regexp_replace(regexp_replace(cur.title, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g'))
