-- Raw listings first seen on the last first-seen day of the table.
SELECT * FROM raw_car_data
WHERE CAST(ds AS DATE) = (SELECT max(CAST(ds AS DATE)) FROM raw_car_data)
