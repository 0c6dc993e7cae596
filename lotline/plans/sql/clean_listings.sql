-- The clean table for the last first-seen day: brand, year and the day's medians filled in.
WITH d AS (
  SELECT * FROM raw_car_data
  WHERE CAST(ds AS DATE) = (SELECT max(CAST(ds AS DATE)) FROM raw_car_data)
),
m AS (SELECT quantile_cont(price, 0.5) AS mp, quantile_cont(mileage, 0.5) AS mm FROM d)
SELECT car_link, car_name, dealer,
       coalesce(price, CAST(trunc(mp) AS BIGINT)) AS price,
       coalesce(mileage, CAST(trunc(mm) AS BIGINT)) AS mileage,
       ds, string_split(car_name, ' ')[2] AS car_brand, CASE WHEN regexp_full_match(string_split(car_name, ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(car_name, ' ')[1] AS INTEGER) END AS car_year
FROM d CROSS JOIN m
