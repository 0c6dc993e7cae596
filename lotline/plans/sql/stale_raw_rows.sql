-- Raw rows whose stored values differ from the listing's latest valid record.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
st AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
j AS (
  SELECT r.car_link,
         list_filter([CASE WHEN r.car_name IS DISTINCT FROM st.car_name THEN 'car_name' END,
                      CASE WHEN r.dealer IS DISTINCT FROM st.dealer THEN 'dealer' END,
                      CASE WHEN r.price IS DISTINCT FROM st.price THEN 'price' END,
                      CASE WHEN r.mileage IS DISTINCT FROM st.mileage THEN 'mileage' END], lambda x: x IS NOT NULL) AS fields,
         r.price AS stored_price, st.price AS latest_price
  FROM raw_car_data r JOIN st USING (car_link)
)
SELECT * FROM j WHERE len(fields) > 0
