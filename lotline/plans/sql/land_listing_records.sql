-- Distinct landed records, typed and labelled with their validation errors.
WITH s AS (SELECT DISTINCT * FROM listing_sightings)
SELECT sighting_id, car_link, car_name, dealer, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage,
       fetched_at, landed_at,
       list_filter([CASE WHEN car_name IS NULL THEN 'car_name' END, CASE WHEN dealer IS NULL THEN 'dealer' END,
                    CASE WHEN NOT coalesce(regexp_matches(price_text, '[0-9]'), false) THEN 'price' END,
                    CASE WHEN NOT coalesce(regexp_matches(mileage_text, '[0-9]'), false) THEN 'mileage' END], lambda x: x IS NOT NULL) AS errors
FROM s
