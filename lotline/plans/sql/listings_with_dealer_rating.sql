-- Every raw listing with the rating of the best current dealer of the same name.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN TRY_CAST(trim(score_text) AS DOUBLE) END AS score
  FROM dealer_records
),
cur AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY snapshot_date DESC, fetched_at DESC, title ASC, score IS NULL, score_text NULLS LAST, amenities, dealer_type, distance_mi) = 1
),
best AS (
  SELECT lower(regexp_replace(regexp_replace(title, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS name, link, score FROM cur
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(regexp_replace(title, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) ORDER BY score DESC NULLS LAST, link ASC) = 1
)
SELECT r.car_link, r.dealer, r.price, best.link AS dealer_link, best.score AS dealer_score
FROM raw_car_data r LEFT JOIN best ON best.name = lower(regexp_replace(regexp_replace(r.dealer, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g'))
