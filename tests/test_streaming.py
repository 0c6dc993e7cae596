"""Streaming jobs on made-up landed records: results after restarts equal the batch answer."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lotline.schemas import LISTING_SIGHTINGS, RAW_CAR_DATA
from lotline.streaming import jobs, refresh

T0 = dt.datetime(2025, 6, 2, 8)


def rec(sid, link, price, hours, landed_hours=None, name="2019 Kia Soul", dealer="Acme", mileage="10 mi."):
    fetched = T0 + dt.timedelta(hours=hours)
    landed = T0 + dt.timedelta(hours=landed_hours if landed_hours is not None else hours)
    return (sid, link, name, dealer, price, mileage, "used", "dealership", "98052", 1.0, False, T0, fetched, landed)


# Made-up arrivals: a price cut, a rise then a cut, a redelivered copy in a later file, a late
# record with an older fetch time, and records that fail validation.
WAVES = [
    [rec(1, "L1", "$100", 0), rec(2, "L2", "$50", 1), rec(3, "L1", "$90", 2)],
    [rec(4, "L2", "$60", 3), rec(3, "L1", "$90", 2), rec(5, "L3", "Not Priced", 4)],
    [rec(6, "L2", "$55", 5), rec(7, "L1", "$95", 1, landed_hours=6), rec(8, "L4", "$10", 7, name=None)],
]


def land(spark, folder, wave_no):
    df = spark.createDataFrame(WAVES[wave_no], LISTING_SIGHTINGS)
    df.coalesce(1).write.parquet(f"{folder}/wave-{wave_no:02d}")


def all_records():
    seen = {}
    for wave in WAVES:
        for r in wave:
            seen[r[0]] = r
    return list(seen.values())


def test_deduped_records_are_written_without_dictionaries(spark, tmp_path):
    """Most values of a record differ. The setting holds for this job's files alone."""
    land(spark, str(tmp_path / "land"), 0)
    jobs.sighting_dedupe(spark, str(tmp_path / "land"), str(tmp_path / "out"))
    files = [pq.ParquetFile(path).metadata for path in (tmp_path / "out" / "sightings").glob("*.parquet")]
    columns = [file.row_group(0).column(i) for file in files if file.num_rows for i in range(file.num_columns)]
    assert columns and not any(column.has_dictionary_page for column in columns)
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_dedupe_across_restarts(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    land(spark, landing, 0)
    jobs.sighting_dedupe(spark, landing, out)
    land(spark, landing, 1)
    land(spark, landing, 2)
    result = jobs.sighting_dedupe(spark, landing, out)
    again = jobs.sighting_dedupe(spark, landing, out)
    assert sorted(r["sighting_id"] for r in result.collect()) == sorted(r[0] for r in all_records())
    assert again.count() == result.count()


def test_price_drop_alerts_in_arrival_order(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    land(spark, landing, 0)
    jobs.price_drop_alerts(spark, landing, out, max_files=1)
    land(spark, landing, 1)
    land(spark, landing, 2)
    got = sorted((r["sighting_id"], r["old_price"], r["new_price"]) for r in jobs.price_drop_alerts(spark, landing, out, max_files=1).collect())
    # L1 arrives 100, 90 (cut), copy of 90 (ignored), 95 (late but arrives last: no cut);
    # L2 arrives 50, 60, 55 (cut).
    assert got == [(3, 100, 90), (6, 60, 55)]


def test_new_listing_alerts_once(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    raw = spark.createDataFrame([("L2", "x", "y", 1, 1, T0)], RAW_CAR_DATA)
    land(spark, landing, 0)
    jobs.new_listing_alerts(spark, landing, raw, out)
    land(spark, landing, 1)
    land(spark, landing, 2)
    got = sorted((r["car_link"], r["sighting_id"]) for r in jobs.new_listing_alerts(spark, landing, raw, out).collect())
    assert got == [("L1", 1), ("L3", 5), ("L4", 8)]


def test_reject_quarantine_once(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)
        result = jobs.reject_quarantine(spark, landing, out)
    got = sorted((r["sighting_id"], tuple(r["errors"])) for r in result.collect())
    assert got == [(5, ("price",)), (8, ("car_name",))]


def test_valid_records_flow_on_unchanged_and_are_written_in_one_pass(spark, tmp_path, monkeypatch):
    """Made-up arrivals: a micro-batch with both kinds of records, then one without rejected ones, then a replay."""
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("a micro-batch was held for another pass"))
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    assert jobs.accepted_records(spark, out).isEmpty()
    odd = rec(9, None, None, 0, mileage="none", dealer=None)
    files = [[*WAVES[2], odd], [rec(10, None, "$5", 1), rec(6, "L2", "$55", 5)]]
    for i, records in enumerate(files):
        spark.createDataFrame(records, LISTING_SIGHTINGS).coalesce(1).write.parquet(f"{landing}/{i}")
        jobs.reject_quarantine(spark, landing, out)
    (tmp_path / "out/_checkpoint/commits/1").unlink()
    (tmp_path / "out/_checkpoint/commits/.1.crc").unlink(missing_ok=True)
    rejected = jobs.reject_quarantine(spark, landing, out)
    assert sorted((row.sighting_id, *row.errors) for row in rejected.collect()) == [
        (8, "car_name"),
        (9, "dealer", "price", "mileage"),
    ]
    accepted = jobs.accepted_records(spark, out)
    assert accepted.columns == LISTING_SIGHTINGS.fieldNames()
    assert sorted(map(tuple, accepted.collect())) == [WAVES[2][0], WAVES[2][1], files[1][0]]


def test_valid_records_from_before_the_split_are_kept(spark, tmp_path):
    """Made-up arrivals: two micro-batches lie in the older folder, and the second one is replayed."""
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i in range(2):
        land(spark, landing, i)
        jobs.reject_quarantine(spark, landing, out)
    valid = sorted(map(tuple, jobs.accepted_records(spark, out).collect()))
    assert [row[0] for row in valid] == [1, 2, 3, 4]
    for i in range(2):
        old = spark.read.schema(LISTING_SIGHTINGS).parquet(f"{out}/records/batch={i:09d}/accepted=true")
        old.write.parquet(f"{tmp_path}/older/accepted/batch={i:09d}")
    assert sorted(map(tuple, jobs.accepted_records(spark, f"{tmp_path}/older").collect())) == valid
    (tmp_path / "older/records").mkdir()
    (tmp_path / "out/records/batch=000000001").rename(tmp_path / "older/records/batch=000000001")
    assert sorted(map(tuple, jobs.accepted_records(spark, f"{tmp_path}/older").collect())) == valid


def test_daily_counts_update_late_days(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)
        result = jobs.daily_counts(spark, landing, out)
    rows = all_records()
    assert [(r["sightings"], r["listings"]) for r in result.collect()] == [
        (len(rows), len({r[1] for r in rows}))
    ]


def test_windowed_counts_emit_closed_hours_once(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)
        result = jobs.windowed_counts(spark, landing, out, lateness="1 hour")
    hours = {r["hour_start"]: r["sightings"] for r in result.collect()}
    assert len(hours) == len(set(hours))
    assert all(v >= 1 for v in hours.values())
    assert max(hours) < T0 + dt.timedelta(hours=7)


def test_incremental_refresh_matches_batch(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    raw = spark.createDataFrame(
        [("L2", "old", "old", 1, 1, dt.datetime(2025, 5, 1)), ("L9", "keep", "k", 5, 5, None)], RAW_CAR_DATA
    )
    for i in range(3):
        land(spark, landing, i)
        result = refresh.incremental_refresh(spark, landing, raw, out, run_date="2025-06-02", max_files=1)
    got = {r["car_link"]: (r["car_name"], r["price"], r["ds"]) for r in result.collect()}
    assert got == {
        "L1": ("2019 Kia Soul", 90, T0),
        "L2": ("2019 Kia Soul", 55, dt.datetime(2025, 5, 1)),
        "L9": ("keep", 5, None),
    }
    clean = spark.read.parquet(f"{out}/clean")
    assert sorted(r["car_link"] for r in clean.collect()) == ["L1"]


def test_daily_counts_of_a_replayed_batch_are_added_once(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i in range(3):
        land(spark, landing, i)
        once = jobs.daily_counts(spark, landing, out).collect()
    (tmp_path / "out/_checkpoint/commits/2").unlink()
    (tmp_path / "out/_checkpoint/commits/.2.crc").unlink(missing_ok=True)
    assert jobs.daily_counts(spark, landing, out).collect() == once


def test_refresh_keeps_no_state_of_valid_records_and_sets_invalid_ones_aside_once(spark, tmp_path):
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    raw = spark.createDataFrame([], RAW_CAR_DATA)
    for i in range(3):
        land(spark, landing, i)
        land(spark, f"{landing}/again", i)
        refresh.incremental_refresh(spark, landing, raw, out, run_date="2025-06-02", max_files=1)
    assert sorted((r["sighting_id"], *r["errors"]) for r in refresh.quarantined(spark, out).collect()) == [
        (5, "price"),
        (8, "car_name"),
    ]
    assert not (tmp_path / "out/_checkpoint/state").exists()


def test_a_price_cut_in_a_late_file_raises_an_alert(spark, tmp_path):
    """Made-up arrivals: the second file landed late, so its record carries an older landing time."""
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i, record in enumerate([rec(1, "L1", "$100", 5), rec(2, "L1", "$80", 3)]):
        spark.createDataFrame([record], LISTING_SIGHTINGS).coalesce(1).write.parquet(f"{landing}/late-{i}")
        alerts = jobs.price_drop_alerts(spark, landing, out)
    assert [(r.sighting_id, r.old_price, r.new_price) for r in alerts.collect()] == [(2, 100, 80)]


def test_price_drops_of_odd_records(spark, tmp_path):
    """Made-up arrivals: records without a link are a listing of their own, one without a landing time comes last,
    and after a price too large for its type nothing counts as a cut."""
    landing, out = str(tmp_path / "land"), str(tmp_path / "out")
    unlanded = (*rec(3, "L1", "$70", 0)[:-1], None)
    huge = "$" + "9" * 30
    again = rec(2, "L1", "$80", 200)
    files = [
        [rec(1, None, "$50", 0), again, unlanded, rec(4, "L2", "$60", 1), rec(5, "L2", huge, 2)],
        [rec(6, None, "$40", 3), rec(7, "L1", "$75", 4), rec(8, "L1", "$60", 400), rec(9, "L2", "$10", 5), again],
        [],
    ]
    for i, records in enumerate(files):
        spark.createDataFrame(records, LISTING_SIGHTINGS).coalesce(1).write.parquet(f"{landing}/{i}")
        alerts = jobs.price_drop_alerts(spark, landing, out)
    got = sorted((row.sighting_id, row.car_link, row.old_price, row.new_price) for row in alerts.collect())
    assert got == [(3, "L1", 80, 70), (6, None, 50, 40), (8, "L1", 75, 60)]


def test_deal_alerts_do_not_depend_on_batches(spark, tmp_path):
    """Made-up arrivals: L1 is a deal from its second record on, L2's first deal lands in a late file."""
    raw = spark.createDataFrame([(f"R{i}", "2019 Kia Soul", "y", price, 1, T0) for i, price in enumerate([80, 100, 120])], RAW_CAR_DATA)
    files = [
        [rec(1, "L1", "$95", 0), rec(2, "L1", "$90", 1), rec(3, "L2", "$70", 5)],
        [rec(2, "L1", "$90", 1), rec(4, "L1", "$10", 2), rec(5, "L2", "$80", 3), rec(6, "L3", "$1", 4, name="Kia")],
    ]
    results = []
    for name, stops in [("one", [2]), ("restart", [1, 2, 2])]:
        landing, out, landed = str(tmp_path / f"land-{name}"), str(tmp_path / name), 0
        for stop in stops:
            for i in range(landed, stop):
                spark.createDataFrame(files[i], LISTING_SIGHTINGS).coalesce(1).write.parquet(f"{landing}/{i}")
            landed = stop
            alerts = jobs.deal_alerts(spark, landing, raw, out)
        results.append(sorted((row.car_link, row.sighting_id, row.price, row.market_median) for row in alerts.collect()))
    assert results[0] == results[1] == [("L1", 2, 90, 100.0), ("L2", 5, 80, 100.0)]
