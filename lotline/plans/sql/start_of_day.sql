-- Each distinct sighting with its fetch time floored to midnight.
SELECT DISTINCT sighting_id, fetched_at, CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) AS fetched_day
FROM listing_sightings
