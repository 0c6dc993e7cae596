-- Exact medians of price and mileage over the raw listing table.
SELECT CAST(quantile_cont(price, 0.5) AS DOUBLE) AS price, CAST(quantile_cont(mileage, 0.5) AS DOUBLE) AS mileage
FROM raw_car_data
