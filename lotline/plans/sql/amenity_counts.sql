-- Current dealers offering each amenity.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trim(score_text) AS DOUBLE) END AS score
  FROM dealer_records
),
cur AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY snapshot_date DESC, fetched_at DESC, title ASC, score IS NULL, score_text NULLS LAST, amenities, dealer_type, distance_mi) = 1
),
a AS (SELECT DISTINCT link, unnest(amenities) AS amenity FROM cur)
SELECT amenity, count(*) AS dealers FROM a GROUP BY amenity
