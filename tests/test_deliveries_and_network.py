"""Rides, delivery lags, daily runs and warehouse refreshes on small made-up rows, against brute force."""

import datetime as dt
import math
import os
import random

import pytest

from railpulse import schemas
from railpulse.cli import main as cli_main
from railpulse.operators.running import exact_quantiles, running_max
from railpulse.plans import deliveries, demand, network, quality, warehouse
from railpulse.plans.ridership import latest_figures
from railpulse.sources import store
from tests.rows import UTC, address, census_row, frame, postal, station, survey, timetable, ts


@pytest.mark.parametrize("slices", [1, 7])
def test_running_max_and_quantiles_of_a_key_that_holds_most_rows(spark, slices):
    rng = random.Random(3)
    rows = [("hub" if rng.random() < 0.9 else f"k{rng.randint(0, 5)}", rng.randint(0, 60), rng.randint(0, 99)) for _ in range(800)]
    df = spark.createDataFrame(rows, "key string, at long, value long")
    found = sorted(map(tuple, running_max(df, ["key"], "at", "value", "top", slices).collect()))
    assert found == sorted((k, at, v, max(w for key, a, w in rows if key == k and a <= at)) for k, at, v in rows)
    for row in exact_quantiles(df, ["key"], "value", "at", {"half": 50, "most": 99, "all": 100}, slices).collect():
        own = sorted(v for k, n, v in rows if k == row.key for _ in range(n))
        assert [row.half, row.most, row.all] == [own[max(0, math.ceil(len(own) * p / 100) - 1)] for p in (50, 99, 100)]


def test_rides_over_a_long_chain_of_railways(spark):
    """Railway i joins stops i and i + 1; two stops are one place on foot, and one has no way at all."""
    rail = lambda i: f"tx.Railway:Nagisa.L{i:03d}"
    feed = [station(f"u{i}a", f"s{i:03d}.a", f"t{i}", None, railway=rail(i)) for i in range(40)]
    feed += [station(f"u{i}b", f"s{i:03d}.b", f"t{i}", None, railway=rail(i - 1)) for i in range(1, 40)]
    feed += [station("x", "s000.a", "other title", ["v"], railway=rail(0)), station("y", "on foot", "other title", None, railway="away"),
             station("z", "alone", None, ["w"], railway="nowhere"), station("z", "alone", None, ["w"], railway="nowhere")]
    figures = latest_figures(frame(spark, "survey_feed", [
        survey("1", "v", [(2021, 50)]), survey("2", "w", [(2021, 50)]), survey("3", "unused", [(2021, 99)]), survey("4", "w2", [(2021, None)])
    ]))
    rides = {r.station_id: r.rides for r in network.rides_to_busiest_station(frame(spark, "station_feed", feed), figures).collect()}
    assert rides["s000.a"] == rides["on foot"] == 0 and rides["alone"] is None
    assert all(rides[f"s{i:03d}.a"] == rides[f"s{i:03d}.b"] == i for i in range(1, 40))
    none = network.rides_to_busiest_station(frame(spark, "station_feed", feed), figures.where("year = 1999"))
    assert {r.rides for r in none.collect()} == {None}


def log(rows):
    return [(str(i), *r, "file") for i, r in enumerate(rows)]


def test_a_run_replaces_a_record_only_by_a_newer_one(spark):
    """The second version comes before the first one, which then changes nothing; a copy counts once."""
    feed = [station("u1", "s", "t", None, at=ts(3)), station("u2", "s", "t", None, at=ts(5)), station("u2", "s", "t", None, at=ts(5)),
            station("u3", "s", "t", None, at=ts(9, 7))]
    received = log([("station", "o", "u1", ts(3), ts(8)), ("station", "o", "u2", ts(5), ts(6, 6)), ("station", "o", "u2", ts(5), ts(7)),
                    ("survey", "o", "u1", ts(3), ts(3)), ("station", "o", "u3", ts(9, 7), None)])
    found = deliveries.daily_run_changes(
        frame(spark, "station_feed", feed), frame(spark, "timetable_feed", []), frame(spark, "survey_feed", []),
        spark.createDataFrame(received, schemas.DELIVERY_LOG),
    ).orderBy("run_at").collect()
    utc = lambda at: at.replace(tzinfo=UTC) if at.tzinfo is None else at.astimezone(UTC)
    assert [(utc(r.run_at).day, r.rows, r.new_ids, r.changed_ids, r.unchanged_ids) for r in found] == [
        (6, 1, 1, 0, 0), (8, 1, 0, 0, 1), (10, 1, 0, 1, 0)
    ]
    assert {utc(r.run_at).hour for r in found} == {7}


def test_restatements_tell_new_from_revised_figures(spark):
    feed = [survey("1", "v", [(2021, 10)], at=ts(5)), survey("1", "v", [(2021, 8)], at=ts(5, month=3)), survey("1", "v", None, at=ts(5, month=4)),
            survey("2", "w", [(2021, 7), (2021, 5)], at=ts(6, month=3))]
    areas = spark.createDataFrame([("v", "A"), ("w", "A"), ("w", "B")], "survey_id string, area_code string")
    found = deliveries.ridership_restatements(
        frame(spark, "survey_feed", feed), spark.createDataFrame([], schemas.DELIVERY_LOG), areas,
        as_ofs=[dt.datetime(2022, m, 1, tzinfo=UTC) for m in (2, 3, 4, 5, 6)],
    ).orderBy("area_code", "as_of").collect()
    assert [(r.area_code, r.as_of.month, r.passengers, r.added, r.revised) for r in found] == [
        ("A", 2, 10, 10, 0), ("A", 3, 10, 0, 0), ("A", 4, 13, 5, -2), ("A", 5, 5, 0, -8), ("A", 6, 5, 0, 0),
        ("B", 4, 5, 5, 0), ("B", 5, 5, 0, 0), ("B", 6, 5, 0, 0),
    ]


def test_shares_of_railways_add_up_and_are_equal_without_service(spark):
    feed = [station("1", "a", "t", ["v", None]), station("2", "b", "t", ["v"], railway="R2"), station("3", "c", "t", ["w"]),
            station("4", "d", "t", ["w"], railway="R2"), station("5", "e", "t", ["w"], railway="R2")]
    service = [timetable("1", "x", ["05:00", "06:00", "07:00"], station="a"), timetable("2", "y", ["05:00"], station="b")]
    figures = latest_figures(frame(spark, "survey_feed", [survey("1", "v", [(2020, 100)]), survey("2", "w", [(2020, 9)]), survey("3", "x", [(2020, 1)])]))
    found = demand.ridership_by_railway(figures, frame(spark, "station_feed", feed), frame(spark, "timetable_feed", service)).collect()
    assert sorted((r.railway, r.surveys, r.passengers) for r in found) == [("R2", 2, 29.5), ("tx.Railway:Nagisa.L1", 2, 79.5)]


def small_inputs(spark):
    return {
        "station_feed": frame(spark, "station_feed", [station("1", "s1", "X", ["v"]), station("2", "s1", "X", ["v"]), station("3", "s2", "X", [None])]),
        "timetable_feed": frame(spark, "timetable_feed", [timetable("1", "t", ["05:00", "06:00"], station="s1"), timetable("2", "u", ["05:00"], station="gone")]),
        "survey_feed": frame(spark, "survey_feed", [survey("1", "v", [(2019, 10), (2020, 5)])]),
        "station_address": frame(spark, "station_address", [address("1", "X", "100-0001")]),
        "postal_code": frame(spark, "postal_code", [postal("1000001", "71101")]),
        "census": frame(spark, "census", [census_row("71101", "2", "500", "50")]),
    }


def files_of(folder, name):
    return {f"{at}/{f}": os.path.getmtime(f"{at}/{f}") for at, _, names in os.walk(f"{folder.removeprefix('file:')}/{name}") for f in names}


def test_refreshing_one_table_leaves_the_others_alone(spark, scratch):
    inputs = small_inputs(spark)
    warehouse.build_warehouse(spark, inputs, scratch)
    before = {name: files_of(scratch, name) for name in warehouse.TABLE_NAMES}
    revised = frame(spark, "survey_feed", [survey("1", "v", [(2019, 30)])])
    for _ in range(2):
        warehouse.refresh_table({"survey_feed": revised}, scratch, "passengers")
        assert [(r.year, r.passengers) for r in store.read_warehouse_table(spark, scratch, "passengers").collect()] == [(2019, 30)]
        assert [tuple(r) for r in warehouse.stored_gap_ridership(spark, scratch, 2019, 5).collect()] == [("71101", "Area 71101", 450, 60)]
    after = {name: files_of(scratch, name) for name in warehouse.TABLE_NAMES}
    assert after["passengers"] != before["passengers"]
    assert all(before[name] and after[name] == before[name] for name in ("stations", "timetables", "population"))
    with pytest.raises(ValueError, match="unknown table"):
        warehouse.refresh_table(inputs, scratch, "trains")


def test_relationships_count_child_rows_without_or_with_several_parents(spark, scratch):
    warehouse.build_warehouse(spark, small_inputs(spark), scratch)
    own = quality.relationship_rules("area_of_total", "population", "area_code", "stations", "area_code")
    found = {r.rule: (r.observed, r.passed) for r in warehouse.check_stored(spark, scratch, warehouse.RELATIONSHIP_RULES + own).collect()}
    assert found == {
        "area_missing": (0, True), "area_repeated": (0, True), "timetable_missing": (1, False), "timetable_repeated": (2, False),
        "survey_missing": (0, True), "survey_repeated": (2, False), "area_of_total_missing": (0, True), "area_of_total_repeated": (1, False),
    }


def test_command_line_refreshes_a_table_and_reports_from_storage(spark, data_root, scratch, capsys):
    source = ["--source", f"{data_root}/sf0.001", "--warehouse", scratch]
    cli_main(["build-warehouse", *source])
    cli_main(["build-warehouse", *source, "--table", "population"])
    cli_main(["report", "gap-ridership", "--warehouse", scratch, "--year", "2019", "--top", "3"])
    cli_main(["report", "top-areas", "--warehouse", scratch, "--top", "3", "--output", f"{scratch}/top"])
    assert "total_passengers" in capsys.readouterr().out and spark.read.parquet(f"{scratch}/top").count() == 3


def test_the_fitted_plane_is_exact_and_knows_when_it_is_not_the_only_one():
    def fit(points):
        total = lambda f: sum(f(*p) for p in points)
        return demand.least_squares(
            len(points), *[total(f) for f in (
                lambda x, z, y: x, lambda x, z, y: z, lambda x, z, y: y, lambda x, z, y: x * x, lambda x, z, y: z * z,
                lambda x, z, y: x * z, lambda x, z, y: x * y, lambda x, z, y: z * y,
            )]
        )

    assert fit([(x, z, 5 + 2 * x - 3 * z) for x, z in [(0, 0), (1, 0), (0, 1), (4, 7)]]) == (5, 2, -3, True)
    assert fit([(x, 2 * x, 3 * x) for x in range(4)]) == (0, 3, 0, False)
    assert fit([(x, 6, 3 * x) for x in range(4)]) == (0, 3, 0, False)
    assert fit([(6, z, 3 * z) for z in range(4)]) == (0, 0, 3, True)
    assert fit([(6, 1, 3)]) == (3, 0, 0, False)
