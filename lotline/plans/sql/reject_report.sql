-- Distinct records rejected per reason, and accepted.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
r AS (
  SELECT unnest(CASE WHEN car_name IS NOT NULL AND dealer IS NOT NULL AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
                     THEN ['accepted']
                     ELSE list_filter([CASE WHEN car_name IS NULL THEN 'car_name' END, CASE WHEN dealer IS NULL THEN 'dealer' END,
                          CASE WHEN NOT coalesce(regexp_matches(price_text, '[0-9]'), false) THEN 'price' END,
                          CASE WHEN NOT coalesce(regexp_matches(mileage_text, '[0-9]'), false) THEN 'mileage' END], lambda x: x IS NOT NULL) END) AS reason
  FROM s
)
SELECT reason, count(*) AS sightings FROM r GROUP BY reason
