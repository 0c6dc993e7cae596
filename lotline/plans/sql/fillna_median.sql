-- The raw table with missing price and mileage filled by the table's medians.
WITH m AS (SELECT quantile_cont(price, 0.5) AS mp, quantile_cont(mileage, 0.5) AS mm FROM raw_car_data)
SELECT car_link, car_name, dealer,
       coalesce(price, CAST(trunc(mp) AS BIGINT)) AS price,
       coalesce(mileage, CAST(trunc(mm) AS BIGINT)) AS mileage, ds
FROM raw_car_data CROSS JOIN m
