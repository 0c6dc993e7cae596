-- Per listing: listing time, first and last sighting, sightings and days on market.
SELECT car_link, min(listed_at) AS listed_at, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT sighting_id) AS sightings,
       (epoch_us(max(fetched_at)) - epoch_us(min(listed_at))) / 1000000.0 / 86400.0 AS days_on_market
FROM listing_sightings GROUP BY car_link
