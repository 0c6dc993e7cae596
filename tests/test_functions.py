import pytest
from pyspark.sql import functions as F

from lotline.functions import (
    absolute_url,
    amenities_json,
    car_brand,
    car_year,
    digits_to_long,
    has_ascii_digit,
    norm_name,
    score_to_double,
    start_of_day,
    week_start,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "title,brand,year",
    [
        ("2019 Toyota Camry", "Toyota", 2019),
        ("2020 Land Rover Sport", "Land", 2020),
        ("2019  Ford", "", 2019),
        ("Used 2019 Ford", "2019", None),
        ("Certified 2019 Ford", "2019", None),
        ("2019", None, 2019),
        (None, None, None),
        ("2019 Toyota Camry", "Camry", None),
        ("+2019 Kia", "Kia", 2019),
        ("99999999999 Kia", "Kia", None),
        ("2019.0 Kia", "Kia", None),
        ("2021 Citroën C4", "Citroën", 2021),
    ],
)
def test_brand_and_year(spark, title, brand, year):
    row = (
        spark.createDataFrame([(title,)], "car_name string")
        .select(car_brand().alias("b"), car_year().alias("y"))
        .first()
    )
    assert row["b"] == brand
    assert row["y"] == year


@pytest.mark.parametrize(
    "text,value",
    [("$23,995", 23995), ("45,120 mi.", 45120), ("$1,299.50", 129950), ("-5", 5),
     ("Not Priced", None), (None, None), ("—", None), ("99999999999999999999", None),
     ("  18995 ", 18995)],
)
def test_digits(spark, text, value):
    assert one(spark, text, digits_to_long(F.col("v"))) == value


def test_has_digit(spark):
    assert one(spark, "N/A", has_ascii_digit("v")) is False
    assert one(spark, None, has_ascii_digit("v")) is False
    assert one(spark, "x1", has_ascii_digit("v")) is True


@pytest.mark.parametrize(
    "raw,normed",
    [("  Acme Motors ", "acme motors"), ("ACME  Motors", "acme motors"),
     ("Acme   Motors", "acme motors"), ("Café Cars", "café cars"), (None, None)],
)
def test_norm_name(spark, raw, normed):
    assert one(spark, raw, norm_name("v")) == normed


@pytest.mark.parametrize(
    "text,value",
    [("4.7", 4.7), (" 4.5 ", 4.5), ("N/A", None), ("4,6", None), (None, None), ("5", 5.0),
     ("NaN", None), ("4.5d", None)],
)
def test_score(spark, text, value):
    assert one(spark, text, score_to_double("v")) == value


def test_absolute_url_keeps_double_slash(spark):
    assert one(spark, "/d/1", absolute_url("https://dealers.example/", "v")) == "https://dealers.example//d/1"
    assert one(spark, None, absolute_url("https://dealers.example/", "v")) is None


def test_amenities_json(spark):
    df = spark.createDataFrame([([],), (["a", "b", "a"],), (["Café"],)], "v array<string>")
    got = [r["r"] for r in df.select(amenities_json("v").alias("r")).collect()]
    assert got == ["[]", '["a","b","a"]', '["Café"]']


def test_dates(spark):
    df = spark.sql(
        "select timestamp_ntz'2025-06-04 23:59:59.999999' as t, timestamp_ntz'2025-06-02 00:00:00' as m"
    )
    row = df.select(start_of_day("t").alias("d"), week_start("t").alias("w"), week_start("m").alias("wm")).first()
    assert str(row["d"]) == "2025-06-04 00:00:00"
    assert str(row["w"]) == "2025-06-02"
    assert str(row["wm"]) == "2025-06-02"
    assert dict(df.select(start_of_day("t").alias("d")).dtypes)["d"] == "timestamp_ntz"
