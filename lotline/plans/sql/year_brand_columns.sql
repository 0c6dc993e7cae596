-- Brand and model year parsed from every raw listing title.
SELECT *, string_split(car_name, ' ')[2] AS car_brand, CASE WHEN regexp_full_match(string_split(car_name, ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(car_name, ' ')[1] AS INTEGER) END AS car_year FROM raw_car_data
