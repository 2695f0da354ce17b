"""Quality rules, the gate, record validators and the warehouse entry point."""

import pytest
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.plans import quality, warehouse
from tests.rows import census_row, frame, station, survey, timetable


def _rule(cmp, expected):
    return quality.Rule(f"r{cmp}{expected}", "t", "SELECT 5 AS v", "v", cmp, expected)


@pytest.mark.parametrize(
    "cmp,expected,passed",
    [
        ("=", 4, False), ("=", 5, True), ("=", 6, False),
        ("!=", 4, True), ("!=", 5, False), ("!=", 6, True),
        (">", 4, True), (">", 5, False), (">", 6, False),
        ("<", 4, False), ("<", 5, False), ("<", 6, True),
    ],
)
def test_each_comparator(spark, cmp, expected, passed):
    row = quality.check_rules(spark, {}, [_rule(cmp, expected)]).first()
    assert row.passed is passed and row.observed == 5.0


def test_unknown_comparator_is_rejected_before_running(spark):
    with pytest.raises(ValueError):
        quality.check_rules(spark, {}, [_rule(">", 0), quality.Rule("bad", "t", "SELECT 1 AS v", "v", ">=", 0)])


def test_null_missing_row_and_unreadable_table_all_fail_and_are_all_reported(spark):
    rules = [
        quality.Rule("null", "t", "SELECT CAST(NULL AS INT) AS v", "v", "!=", 1),
        quality.Rule("empty", "t", "SELECT 1 AS v WHERE false", "v", "=", 1),
        quality.Rule("missing", "gone", "SELECT COUNT(*) AS v FROM gone_table", "v", ">", 0),
        quality.Rule("ok", "t", "SELECT 1 AS v", "v", "=", 1),
    ]
    out = {r.rule: r for r in quality.check_rules(spark, {"gone_table": None}, rules).collect()}
    assert [out[n].passed for n in ["null", "empty", "missing", "ok"]] == [False, False, False, True]
    assert out["null"].observed is None and out["missing"].observed is None
    with pytest.raises(quality.QualityCheckFailed) as err:
        quality.gate(quality.check_rules(spark, {"gone_table": None}, rules))
    assert "null" in str(err.value) and "empty" in str(err.value) and "gone" in str(err.value)


def test_empty_table_fails_the_nonempty_check(spark, scratch):
    empty = frame(spark, "survey_feed", [])
    census = frame(spark, "census", [census_row("71101", "2", "1", "1")])
    inputs = {
        "station_feed": frame(spark, "station_feed", []),
        "timetable_feed": frame(spark, "timetable_feed", [timetable("t", "T", ["05:00"])]),
        "survey_feed": empty,
        "station_address": frame(spark, "station_address", []),
        "postal_code": frame(spark, "postal_code", []),
        "census": census,
    }
    with pytest.raises(quality.QualityCheckFailed) as err:
        warehouse.build_warehouse(spark, inputs, scratch)
    assert "stations" in str(err.value) and "passengers" in str(err.value)
    checks = {r.table_name: r for r in warehouse.check_stored(spark, scratch).collect()}
    assert checks["passengers"].observed == 0 and not checks["passengers"].passed
    assert checks["timetables"].passed and checks["population"].passed


def test_station_validator_reasons_in_order(spark):
    feed = frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "　", None, code="G8"),  # full-width space only
            station("u2", "S2", "Name ", ["s"], code="A-10"),
            station("u3", "S3", "Good", ["s"], code="G08"),
            station("u4", "S4", "Good", ["s"], code="A-01"),
        ],
    )
    valid, failing = quality.validate_station_feed(feed)
    got = {r.uri: r.reasons for r in failing.collect()}
    assert got == {"u1": ["no_title", "bad_code", "no_survey"], "u2": ["title_space"]}
    assert sorted(r.uri for r in valid.collect()) == ["u3", "u4"]


def test_survey_validator_reasons(spark):
    feed = frame(
        spark,
        "survey_feed",
        [
            survey("u1", "A", []),
            survey("u2", "B", [(2020, 1), (2020, -2), (None, 3)]),
            survey("u3", "C", [(2020, 1), (2021, 2)]),
        ],
    )
    _, failing = quality.validate_survey_feed(feed)
    got = {r.uri: r.reasons for r in failing.collect()}
    assert got == {"u1": ["no_figures"], "u2": ["null_figure", "repeated_year", "negative"]}


def test_departures_split_into_exactly_one_output(spark):
    feed = frame(spark, "timetable_feed", [timetable("t", "T", ["5:07", "24:10", "30:00", "05:60", None, "0510"])])
    good, bad = quality.split_departures(feed)
    assert sorted(r.departure_time for r in good.collect()) == ["24:10", "5:07"]
    assert sorted((r.departure_time or "", r.reason) for r in bad.collect()) == [
        ("", "missing_time"), ("0510", "bad_time"), ("05:60", "bad_time"), ("30:00", "bad_time")
    ]


def test_profile_counts_nested_values_exactly(spark):
    feed = frame(
        spark,
        "survey_feed",
        [survey("u", "A", [(2020, None)]), survey("u", "A", [(2020, None)]), survey("v", "A", None)],
    )
    rows = {r.column_name: r for r in quality.profile_table("survey_feed", feed).collect()}
    assert (rows["surveys"].row_count, rows["surveys"].nulls, rows["surveys"].distinct_values) == (3, 1, 1)
    assert rows["uri"].distinct_values == 2
    dup = quality.duplicate_summary("survey_feed", feed).first()
    assert (dup.row_count, dup.distinct_rows, dup.exact_copies, dup.repeated_ids, dup.extra_versions) == (3, 2, 1, 0, 0)
    assert feed.where(F.col("surveys").isNull()).count() == 1


def test_damaged_table_fails_alone(spark, scratch):
    """A file that is no Parquet (made up here) leaves nothing observed; the other tables are still reported."""
    import os

    from railpulse.plans import warehouse

    for name in ("timetables", "population"):
        table = spark.createDataFrame([tuple(None for _ in schemas.WAREHOUSE[name])], schemas.WAREHOUSE[name])
        table.write.parquet(f"{scratch}/{name}")
    os.makedirs(f"{scratch}/stations")
    with open(f"{scratch}/stations/part-0.parquet", "w") as f:
        f.write("not a table, made up for this test")
    found = {r.table_name: (r.observed, r.passed) for r in warehouse.check_stored(spark, scratch).collect()}
    assert found == {
        "stations": (None, False), "timetables": (1.0, True), "population": (1.0, True), "passengers": (None, False)
    }
