"""Checked and daily loads of a stored warehouse, and delivery files taken back, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.plans import deliveries, quality, warehouse
from railpulse.sources import store
from tests.compare import multiset, rows_of_spark
from tests.rows import address, census_row, frame, postal, station, survey, timetable, ts


@pytest.fixture()
def inputs(spark):
    """Rows of days 1 to 5, with a copy."""
    return {
        "station_feed": frame(spark, "station_feed", [station("1", "s", "X", ["v", "w"], at=ts(1)), station("2", "s", "X", ["v"], at=ts(4))]),
        "timetable_feed": frame(spark, "timetable_feed", [timetable("1", "t", ["05:00", "06:00"], at=ts(2)), timetable("2", "t", None, at=ts(5))]),
        "survey_feed": frame(spark, "survey_feed", [survey("1", "v", [(2019, 10), (2020, 5)], at=ts(1))] + [survey("2", "v", [(2019, 11)], at=ts(3))] * 2),
        "station_address": frame(spark, "station_address", [address("1", "X", "100-0001")]),
        "postal_code": frame(spark, "postal_code", [postal("1000001", "71101")]),
        "census": frame(spark, "census", [census_row("71101", "2", "500", "50")]),
    }


def receipts(spark, rows):
    return spark.createDataFrame([(str(i), feed, "o", uri, at, got, file) for i, (feed, uri, at, got, file) in enumerate(rows)], schemas.DELIVERY_LOG)


def stored(spark, folder):
    return {name: multiset(rows_of_spark(store.read_warehouse_table(spark, folder, name))) for name in warehouse.TABLE_NAMES}


def built(inputs):
    return {name: multiset(rows_of_spark(df)) for name, df in warehouse.build_tables(inputs).items()}


def test_withdrawn_files_restore_the_last_remaining_version(spark, inputs, scratch):
    """One record also came in a good file, one in an unrecorded one, and one has no other version."""
    feeds = {
        "station": frame(spark, "station_feed", [station(u, s, "X", ["v"], at=ts(d)) for u, s, d in [
            ("1", "back", 1), ("2", "back", 2), ("2", "back", 2), ("3", "twice", 1), ("4", "twice", 2), ("5", "unknown", 3), ("6", "gone", 1),
            ("7", "older", 1), ("8", "older", 2)]]),
        "timetable": frame(spark, "timetable_feed", [timetable("1", "t", ["05:00"], issued=2, at=ts(1)), timetable("2", "t", None, issued=1, at=ts(5))]),
        "survey": inputs["survey_feed"].limit(0),
    }
    log = receipts(spark, [
        ("station", "2", ts(2), ts(3), "bad/1"), ("station", "2", ts(2), ts(3), "bad/2"), ("station", "4", ts(2), ts(3), "bad/1"),
        ("station", "4", ts(2), ts(3), "good"), ("station", "5", ts(3), ts(3), "bad/1"), ("station", "5", ts(3), ts(3), None),
        ("station", "6", ts(1), ts(3), "bad/1"), ("station", "7", ts(1), ts(3), "bad/1"), ("timetable", "1", ts(1), ts(3), "bad/1"),
        ("survey", "8", ts(2), ts(3), "bad/1"),
    ])
    day = lambda at: at and at.astimezone(dt.timezone.utc).day
    for _ in range(2):
        found = deliveries.withdraw_files(feeds, log, F.col("file_name").startswith("bad/"), scratch)
        rows = [(r.feed, r.id, r.withdrawn_uri, day(r.withdrawn_updated_at), r.restored_uri, day(r.restored_updated_at)) for r in found.collect()]
        assert sorted(rows, key=str) == [
            ("station", "back", "2", 2, "1", 1), ("station", "gone", "6", 1, None, None), ("timetable", "t", "1", 1, "2", 5)
        ]
        current = spark.read.parquet(f"{scratch}/station")
        assert current.columns == feeds["station"].columns
        assert {r.same_as: r.uri for r in current.collect()} == {"back": "1", "twice": "4", "unknown": "5", "older": "8"}
        assert spark.read.parquet(f"{scratch}/survey").count() == 0
