"""Site searches on rows stated by hand: ties, NULLs, late records and page borders."""

import datetime as dt

import pytest

from lotline.plans import search
from lotline.schemas import LISTING_SIGHTINGS

T0 = dt.datetime(2025, 6, 2, 8)


def rec(sid, link, *, listed=0, fetched=0, stock="used", seller="dealership", zip_code="98052", miles=1.0, ship=False):
    at = T0 + dt.timedelta(hours=fetched)
    listed_at = T0 + dt.timedelta(hours=listed)
    return (sid, link, "2019 Kia Soul", "Acme", "$1", "1 mi.", stock, seller, zip_code, miles, ship, listed_at, at, at)


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, LISTING_SIGHTINGS).write.parquet(str(tmp_path / "listing_sightings.parquet"))
        return str(tmp_path)

    return write


def test_search_takes_the_current_state_and_either_near_or_shippable(spark, tables):
    folder = tables([
        rec(1, "near", miles=10.0), rec(2, "far", miles=10.1), rec(3, "shipped", miles=99.0, ship=True),
        rec(4, "unknown", miles=None, ship=None), rec(5, "unknown-shipped", miles=None, ship=True),
        rec(6, "new", stock="new"), rec(7, "private", seller="private"), rec(8, "elsewhere", zip_code="10001"),
        # The state with the latest fetch counts, then the greatest id, in any order of arrival.
        rec(10, "moved-away", fetched=5, miles=50.0), rec(9, "moved-away", fetched=4),
        rec(12, "same-time", fetched=4), rec(11, "same-time", fetched=4, miles=50.0),
    ])
    found = search.listing_search(spark, folder)
    assert sorted(row.car_link for row in found.collect()) == ["near", "same-time", "shipped", "unknown-shipped"]
    private = search.listing_search(spark, folder, seller_types=("private",), include_shippable=False)
    assert [row.car_link for row in private.collect()] == ["private"]


@pytest.mark.parametrize("top_rows", [100_000, 0])
def test_pages_follow_one_another_without_gaps(spark, tables, monkeypatch, top_rows):
    """Equal times are ordered by link; capitals come first. Both ways of paging give the same."""
    monkeypatch.setattr(search, "TOP_ROWS", top_rows)
    rows = [rec(i, f"link{i:02}", listed=i // 4) for i in range(18)]
    folder = tables([*rows, rec(50, "B", listed=9), rec(51, "a", listed=9), rec(52, "link00", listed=8, fetched=1)])
    expected = ["B", "a", "link00", "link16", "link17", "link12", "link13", "link14", "link15", "link08"]
    pages = [search.newest_listings(spark, folder, page, 5).orderBy("rank").collect() for page in (1, 2, 4, 5)]
    assert [row.car_link for page in pages[:2] for row in page] == expected
    assert [row["rank"] for page in pages for row in page] == [*range(1, 11), *range(16, 21)]
