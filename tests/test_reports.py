"""Reports on one small market whose figures can be worked out by hand.

Four listings over two weeks from Monday, 2 June 2025. The Soul gets cheaper, goes back to a former state,
and one of its records is delivered twice. The Rio's seller is written differently, the other Soul is
private, and the Ford has no readable price at first.
"""

import datetime as dt

import pytest

from lotline.plans import entities, inventory, market, sellers
from lotline.schemas import DEALER_RECORDS, LISTING_SIGHTINGS

T0 = dt.datetime(2025, 6, 2, 8)
SOUL, RIO, FORD = "2019 Kia Soul", "2019 Kia Rio", "2018 Ford F150"


def day(n):
    return (T0 + dt.timedelta(days=n)).date()


def rec(sid, link, name, dealer, price, fetched, miles="10 mi.", late=0):
    at = T0 + dt.timedelta(days=fetched)
    return (sid, link, name, dealer, price, miles, "used", "dealership", "98052", 1.0, False, T0, at, at + dt.timedelta(days=late))


RECORDS = [
    rec(1, "soul", SOUL, "Acme", "$10,000", 0),
    rec(2, "soul", SOUL, "Acme", "$9,000", 1),
    rec(2, "soul", SOUL, "Acme", "$9,000", 1),
    rec(3, "soul", SOUL, "Acme", "$10,000", 9, late=2),
    rec(4, "rio", RIO, " acme ", "$12,000", 0),
    rec(5, "other", SOUL, "Private Seller", "$30,000", 2),
    rec(6, "ford", FORD, "Best", "Not Priced", 0),
    rec(7, "ford", FORD, "Best", "$5,000", 8),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("market")
    spark.createDataFrame(RECORDS, LISTING_SIGHTINGS).write.parquet(str(folder / "listing_sightings.parquet"))
    ratings = [
        ("d/acme", " ACME", None, None, score, [], "used", 1.0, day(week * 7), T0 + dt.timedelta(weeks=week))
        for week, score in [(-1, "4.4"), (1, "4.5"), (2, "1.0")]
    ]
    spark.createDataFrame(ratings, DEALER_RECORDS).write.parquet(str(folder / "dealer_records.parquet"))
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=lambda row: [str(value) for value in row])


def test_prices_against_the_market(spark, tables):
    found = rows(market.price_vs_market(spark, tables), "car_link", "market_median", "ratio", "rating")
    # Three Kias of 2019 cost 10,000, 12,000 and 30,000; the Ford is its own market.
    assert found == [
        ("ford", 5000.0, 1.0, "fair"), ("other", 12000.0, 2.5, "high"),
        ("rio", 12000.0, 1.0, "fair"), ("soul", 12000.0, 10 / 12, "great"),
    ]


def test_weekly_prices_take_each_listing_once(spark, tables):
    found = rows(market.price_trend_weekly(spark, tables), "brand", "week", "listings", "median_price")
    assert found == [("Ford", day(7), 1, 5000.0), ("Kia", day(0), 3, 12000.0), ("Kia", day(7), 1, 10000.0)]


def test_supply(spark, tables):
    found = rows(inventory.new_listings_daily(spark, tables), "day", "brand", "new_listings")
    assert found == [(day(0), "Kia", 2), (day(2), "Kia", 1), (day(8), "Ford", 1)]
    top = rows(inventory.top_dealers_weekly(spark, tables), "week", "rank", "name", "listings")
    # The Ford counts although its price can't be read; equal sellers stand by name.
    assert top == [(day(0), 1, "acme", 2), (day(0), 2, "best", 1), (day(7), 1, "acme", 1), (day(7), 2, "best", 1)]


def test_sellers(spark, tables):
    found = rows(sellers.dealer_inventory_summary(spark, tables), "name", "listings", "median_price")
    assert ("acme", 2, 11000.0) in found and ("best", 1, 5000.0) in found


def test_prices_by_the_rating_of_the_time(spark, tables):
    """Week 0 has the rating 4.4 of the week before, week 1 its own 4.5; the later 1.0 never counts."""
    found = {row.band: (row.dealers, row.offers, round(row.price_level, 6)) for row in market.rating_price_premium(spark, tables).collect()}
    assert found == {4.0: (1, 2, round((9 / 12) ** 0.5, 6)), 4.5: (1, 1, 1.0)}


def test_a_car_listed_again_is_one_vehicle(spark, tmp_path):
    """Made-up listings: b continues a, c continues b; the others miss a rule each."""
    made = [
        rec(1, "a", SOUL, "Acme", "$10", 0, "100 mi."), rec(2, "a", SOUL, "Acme", "$9", 1, "100 mi."),
        rec(3, "b", SOUL, "ACME ", "$8", 10, "600 mi."), rec(4, "c", SOUL, "Acme", "$7", 40, "600 mi."),
        rec(5, "too-late", SOUL, "Acme", "$6", 72, "600 mi."), rec(6, "driven-back", SOUL, "Acme", "$5", 41, "599 mi."),
        rec(7, "a2", SOUL, "Acme", "$4", 0, "100 mi."), rec(8, "elsewhere", SOUL, "Best", "$3", 11, "600 mi."),
    ]
    spark.createDataFrame(made, LISTING_SIGHTINGS).write.parquet(str(tmp_path / "listing_sightings.parquet"))
    found = entities.vehicle_sale_history(spark, str(tmp_path))
    # a and a2 could both go on as b; a was seen last.
    assert rows(found, "car_link", "listings", "days_for_sale", "first_price", "last_price") == [
        ("a", 3, 40.0, 10, 7), ("a2", 1, 0.0, 4, 4), ("driven-back", 1, 41.0, 5, 5),
        ("elsewhere", 1, 11.0, 3, 3), ("too-late", 1, 72.0, 6, 6),
    ]


def test_comparable_listings_among_many_of_one_mileage(spark, tmp_path):
    """Twenty new cars without a mile on them, two driven ones, and one of another model."""
    miles = {f"new{i:02d}": 0 for i in range(20)} | {"used": 30, "worn": 900}
    records = [rec(i, link, "2020 Kia Soul", "Acme", "$9,000", 0, f"{n} mi.") for i, (link, n) in enumerate(miles.items())]
    records.append(rec(99, "rio", "2020 Kia Rio", "Acme", "$9,000", 0))
    spark.createDataFrame(records, LISTING_SIGHTINGS).write.parquet(str(tmp_path / "listing_sightings.parquet"))
    expected = []
    for link, n in miles.items():
        nearest = sorted((abs(m - n), other, m - n) for other, m in miles.items() if other != link)[:5]
        expected += [(link, rank + 1, other, diff) for rank, (_, other, diff) in enumerate(nearest)]
    found = market.comparable_listings(spark, str(tmp_path))
    assert rows(found, "car_link", "rank", "comparable_link", "mileage_diff") == sorted(expected, key=lambda row: [*map(str, row)])
