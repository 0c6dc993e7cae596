-- NULLs per column of the landed records (NaN also counts for distance_mi).
SELECT count_if(sighting_id IS NULL) AS sighting_id,
       count_if(car_link IS NULL) AS car_link,
       count_if(car_name IS NULL) AS car_name,
       count_if(dealer IS NULL) AS dealer,
       count_if(price_text IS NULL) AS price_text,
       count_if(mileage_text IS NULL) AS mileage_text,
       count_if(stock_type IS NULL) AS stock_type,
       count_if(seller_type IS NULL) AS seller_type,
       count_if(zip IS NULL) AS zip,
       count_if(distance_mi IS NULL OR isnan(distance_mi)) AS distance_mi,
       count_if(shippable IS NULL) AS shippable,
       count_if(listed_at IS NULL) AS listed_at,
       count_if(fetched_at IS NULL) AS fetched_at,
       count_if(landed_at IS NULL) AS landed_at
FROM listing_sightings
