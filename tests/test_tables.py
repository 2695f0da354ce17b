"""Warehouse table builders on hand-built rows."""

from pyspark.sql import functions as F

from railpulse.plans import tables
from tests.rows import address, census_row, frame, postal, station, survey, timetable


def test_station_fan_out_multiplies_matches(spark):
    feed = frame(spark, "station_feed", [station("u1", "S1", "Hub", ["sv1", "sv2"])])
    addr = frame(spark, "station_address", [address("1", "Hub", "100-0001"), address("2", "Hub", "100-0001")])
    post = frame(spark, "postal_code", [postal("1000001", "71101"), postal("1000001", "71102")])
    assert tables.build_stations(feed, addr, post).count() == 8


def test_unmatched_and_surveyless_stations_vanish(spark):
    feed = frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "Nowhere", ["sv1"]),
            station("u2", "S2", None, ["sv2"]),
            station("u3", "S3", "Known", []),
            station("u4", "S4", "Known", None),
            station("u5", "S5", "Lost post", ["sv5"]),
            station("u6", "S6", "Known", ["sv6"]),
        ],
    )
    addr = frame(spark, "station_address", [address("1", "Known", "100-0001"), address("2", "Lost post", "999-9999")])
    post = frame(spark, "postal_code", [postal("1000001", "71101")])
    out = tables.build_stations(feed, addr, post).collect()
    assert [(r.station_id, r.survey_id, r.zip_code, r.area_code) for r in out] == [("S6", "sv6", "1000001", "71101")]


def test_postal_codes_lose_every_hyphen_and_keep_leading_zeros(spark):
    feed = frame(spark, "station_feed", [station("u1", "S1", "A", ["s"]), station("u2", "S2", "B", ["s"])])
    addr = frame(spark, "station_address", [address("1", "A", "012-3456"), address("2", "B", "0-12-3456")])
    post = frame(spark, "postal_code", [postal("0123456", "71101")])
    assert sorted(r.zip_code for r in tables.build_stations(feed, addr, post).collect()) == ["0123456", "0123456"]


def test_departure_without_train_type_is_kept(spark):
    feed = frame(
        spark,
        "timetable_feed",
        [timetable("t1", "T1", ["05:00", "05:10"], types=[None, "x"]), timetable("t2", "T2", None), timetable("t3", "T3", [])],
    )
    out = tables.build_timetables(feed).orderBy("departure_time").collect()
    assert [(r.departure_time, r.train_type) for r in out] == [("05:00", None), ("05:10", "x")]


def test_population_counts_are_typed_and_missing_markers_become_null(spark):
    census = frame(spark, "census", [census_row("71101", "2", "-", "100"), census_row("71102", "2", "50", "80")])
    out = {r.area_code: r for r in tables.build_population(census).collect()}
    assert out["71101"].daytime_population is None and out["71101"].population == 100
    assert out["71102"].daytime_population - out["71102"].population == -30
    assert dict(tables.build_population(census).dtypes)["population"] == "bigint"


def test_passengers_keep_revisions_copies_and_repeated_years(spark):
    feed = frame(
        spark,
        "survey_feed",
        [
            survey("u1", "SV1", [(2020, 10), (2020, 11), (2021, None)]),
            survey("u1", "SV1", [(2020, 10), (2020, 11), (2021, None)]),
            survey("u2", "SV2", None),
        ],
    )
    out = tables.build_passengers(feed)
    assert out.count() == 6
    assert out.where(F.col("passengers").isNull()).count() == 2
