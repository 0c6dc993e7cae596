"""Dealer profiles on rows stated by hand: retried appends, ties, missing weeks and unreadable scores."""

import datetime as dt

import pytest

from lotline.plans import dealers
from lotline.schemas import DEALER_RECORDS

WEEK = [dt.date(2025, 6, 2) + dt.timedelta(weeks=i) for i in range(4)]


def rec(link, week=0, *, title="Acme", score="4.0", amenities=("Wifi",), hour=8, kind="used", miles=1.0):
    fetched = dt.datetime.combine(WEEK[week], dt.time(hour))
    return (link, title, None, "1 Main St", score, list(amenities), kind, miles, WEEK[week], fetched)


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, DEALER_RECORDS).write.parquet(str(tmp_path / "dealer_records.parquet"))
        return str(tmp_path)

    return write


@pytest.mark.parametrize("backwards", [False, True])
def test_current_profile_of_tied_rows(spark, tables, backwards):
    """The first row of each pair wins, in whatever order they are stored."""
    pairs = [
        (rec("week", 1, score="1.0"), rec("week", 0, hour=23)),
        (rec("hour", hour=9, score=None), rec("hour")),
        (rec("title", title="A", score=None), rec("title", title="B")),
        (rec("readable", score="9"), rec("readable", score="N/A")),
        (rec("text", score="N/A", amenities=["z"]), rec("text", score=None, amenities=["a"])),
        (rec("smallest", score="3.9"), rec("smallest", score="4.0", amenities=[])),
        (rec("fewer", amenities=["a"]), rec("fewer", amenities=["a", "a"])),
        (rec("kind", kind="new", miles=9.0), rec("kind", kind="used")),
        (rec("miles", miles=1.0), rec("miles", miles=2.0)),
        (rec("copy"), rec("copy")),
    ]
    rows = [row for pair in pairs for row in pair]
    found = {row.link: row for row in dealers.dealer_current(spark, tables(rows[::-1] if backwards else rows)).collect()}
    assert len(found) == len(pairs)
    for first, _ in pairs:
        row = found[first[0]]
        score = None if first[4] in (None, "N/A") else float(first[4])
        assert (row.title, row.score, row.amenities, row.dealer_type, row.distance_mi, row.snapshot_date) == (
            first[1], score, first[5], first[6], first[7], first[8]
        )


def test_rating_changes_skip_weeks_without_a_rating(spark, tables):
    folder = tables([
        rec("a", 0, score=" 4.0 "), rec("a", 1, score="N/A"), rec("a", 3, score="4.5"), rec("a", 3, score="4.5"),
        rec("b", 2, score="3"), rec("b", 2, score="5", hour=7),
    ])
    rows = dealers.dealer_rating_history(spark, folder).collect()
    assert sorted((row.link, row.snapshot_date, row.score, row.prev_score, row.change) for row in rows) == [
        ("a", WEEK[0], 4.0, None, None), ("a", WEEK[3], 4.5, 4.0, 0.5), ("b", WEEK[2], 3.0, None, None)
    ]


def test_search_reads_current_profiles_only(spark, tables):
    folder = tables([
        rec("good"), rec("closed", 0), rec("closed", 1, score="0.5"), rec("new", kind="new"), rec("far", miles=25.1),
        rec("edge", miles=25.0, score="1.0"), rec("unrated", score=None),
    ])
    assert sorted(row.link for row in dealers.dealer_search(spark, folder).collect()) == ["edge", "good"]


def test_week_changes_and_amenities(spark, tables):
    folder = tables([
        rec("stays", 0), rec("stays", 2, amenities=["Wifi", "Wifi", "Cafe"]), rec("leaves", 0), rec("comes", 2), rec("comes", 2)
    ])
    changes = dealers.dealer_week_changes(spark, folder)
    assert {row.link for row in changes.collect()} == {"leaves", "comes"}
    counts = {row.amenity: row.dealers for row in dealers.amenity_counts(spark, folder).collect()}
    assert counts == {"Wifi": 3, "Cafe": 1}
