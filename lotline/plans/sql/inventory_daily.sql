-- Distinct listings and seller texts per day and stock type.
SELECT CAST(fetched_at AS DATE) AS day, stock_type, count(DISTINCT car_link) AS listings,
       count(DISTINCT dealer) AS dealers
FROM listing_sightings GROUP BY ALL
