-- The ten sellers with the most distinct listings each week.
WITH c AS (
  SELECT CAST(date_trunc('week', CAST(fetched_at AS DATE)) AS DATE) AS week, lower(regexp_replace(regexp_replace(dealer, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS name, count(DISTINCT car_link) AS listings
  FROM listing_sightings WHERE dealer IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY listings DESC, name ASC) AS INTEGER) AS rank, name, listings
  FROM c WHERE name <> 'private seller'
)
SELECT * FROM r WHERE rank <= 10
