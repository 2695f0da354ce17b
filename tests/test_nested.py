"""Lists of records survive packing, and marks tell apart what differs."""

import re

import pytest

from railpulse import schemas
from railpulse.functions.nested import mark, pack_records, unpack_records
from railpulse.plans import quality, service

ROWS = [
    (1, None),
    (2, []),
    (3, [None]),
    (4, [(None, None)]),
    (5, [("05:16", 1), None, ('a "quoted", comma\n　\\', None), (None, 2), ("", 3)]),
    (6, [("05:16", 1), ("05:16", 1)]),
    (7, [("05:16", 1)]),
]
SCHEMA = "id int, records array<struct<name: string, n: bigint>>"


def test_packed_records_are_restored_exactly(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    packed = pack_records(df)
    assert dict(packed.dtypes)["records"] == "binary"
    restored = unpack_records(packed, df.schema)
    assert restored.dtypes == df.dtypes
    assert [tuple(r) for r in restored.orderBy("id").collect()] == ROWS


def test_marks_are_equal_only_for_equal_values(spark):
    df = spark.createDataFrame(ROWS + [(8, [("05:16", 1)])], SCHEMA)
    marks = {r.id: r.m for r in df.select("id", mark(df, "records").alias("m")).collect()}
    assert marks[1] is None and marks[7] == marks[8]
    assert len({bytes(m) for m in marks.values() if m is not None}) == 6


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame([], schemas.RAW["timetable_feed"])


@pytest.mark.parametrize("report", [quality.duplicate_summary, quality.profile_table])
def test_documents_are_compared_by_their_marks(feed, report, capsys):
    assert "sha2(" in plan_of(report("timetable_feed", feed), capsys)


def test_current_documents_are_shuffled_packed(feed, capsys):
    assert "_compress(" in plan_of(service.current_timetables(feed), capsys)


def test_services_are_not_shuffled_for_each_date_and_station(feed, capsys):
    assert not re.search(r"hashpartitioning\(service_date#\d+, railway#\d+, station#", plan_of(service.service_by_date(feed), capsys))


def test_departure_times_are_not_shuffled_one_by_one(feed, capsys):
    assert not re.search(r"hashpartitioning\([^)]*\bt#", plan_of(service.timetable_changes(feed), capsys))
