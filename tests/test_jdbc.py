"""Statement building for the JDBC sinks; no database is started by the tests."""

from lotline.sources.jdbc import connection_options, hash_bucket_predicates, merge_statement


def test_merge_statement_updates_and_inserts():
    sql = merge_statement("dbo.raw_car_data", "dbo.raw_stage", "car_link", ["price", "mileage"], ["car_link", "price", "mileage"])
    assert sql.startswith("MERGE INTO dbo.raw_car_data AS t USING dbo.raw_stage AS s ON t.car_link = s.car_link ")
    assert "WHEN MATCHED THEN UPDATE SET t.price = s.price, t.mileage = s.mileage " in sql
    assert sql.endswith("WHEN NOT MATCHED THEN INSERT (car_link, price, mileage) VALUES (s.car_link, s.price, s.mileage);")


def test_bucket_predicates_cover_every_bucket_and_nulls():
    preds = hash_bucket_predicates("ABS(CHECKSUM(car_link))", 4)
    assert preds[:4] == [f"(ABS(CHECKSUM(car_link))) % 4 = {i}" for i in range(4)]
    assert preds[4] == "(ABS(CHECKSUM(car_link))) IS NULL"


def test_connection_options_leave_out_unset_values():
    assert connection_options("jdbc:x://h/db") == {"url": "jdbc:x://h/db"}
    # Made-up credentials for the test.
    opts = connection_options("jdbc:x://h/db", "reader", "not-a-secret", "org.example.Driver")
    assert opts == {"url": "jdbc:x://h/db", "user": "reader", "password": "not-a-secret", "driver": "org.example.Driver"}
