-- Each dealer's rating per snapshot and its change from the previous rated snapshot.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trim(score_text) AS DOUBLE) END AS score
  FROM dealer_records
),
cur AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY snapshot_date DESC, fetched_at DESC, title ASC, score IS NULL, score_text NULLS LAST, amenities, dealer_type, distance_mi) = 1
),
w AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY link, snapshot_date ORDER BY fetched_at DESC, title ASC, score IS NULL, score_text NULLS LAST, amenities, dealer_type, distance_mi) = 1
),
r AS (SELECT link, snapshot_date, score FROM w WHERE score IS NOT NULL)
SELECT *, lag(score) OVER (PARTITION BY link ORDER BY snapshot_date) AS prev_score,
       score - lag(score) OVER (PARTITION BY link ORDER BY snapshot_date) AS change
FROM r
