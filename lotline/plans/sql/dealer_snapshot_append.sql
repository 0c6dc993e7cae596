-- Dealer records with a usable score, in stored form.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trim(score_text) AS DOUBLE) END AS score
  FROM dealer_records
),
cur AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY snapshot_date DESC, fetched_at DESC, title ASC, score IS NULL, score_text) = 1
)
SELECT title, description, location, score, CAST(to_json(amenities) AS VARCHAR) AS amenities, link, snapshot_date
FROM d WHERE score IS NOT NULL
