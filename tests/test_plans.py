"""Physical plans: no cartesian products or nested-loop joins, Python only where Unicode normalization
needs it, partition pruning for one survey year, map-side limits for top-k, narrow timetable scans."""

import re

import pytest

from railpulse import jobs
from railpulse.cli import job_names
from railpulse.plans import matching, reports, tables, warehouse
from railpulse.sources import store
from railpulse.sources.raw import RawTables

PYTHON_ALLOWED = {"unmatched_station_names", "normalized_name_match"}
# Jobs whose result is a small table of collected check outcomes or a fitted model's output.
NOT_PLANNED = {"build_warehouse", "check_nonempty", "check_rules"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in job_names() if n not in NOT_PLANNED])
def test_plan_has_no_cartesian_product_and_python_only_where_needed(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_gap_report_over_stored_tables_reads_one_year(spark, data_root, scratch):
    raw = RawTables(spark, f"{data_root}/sf0.001")
    warehouse.write_tables(warehouse.build_tables({n: getattr(raw, n) for n in jobs.RAW_TABLES}), scratch)
    read = {n: store.read_warehouse_table(spark, scratch, n) for n in ("population", "stations", "passengers")}
    rows = matching.area_survey_rows_of(read["stations"])
    df = reports.day_night_gap_ridership(read["population"], rows, read["passengers"], 2021, 10)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan and "= 2021)" in plan
    assert "TakeOrderedAndProject" in plan
    from_feeds = reports.day_night_gap_ridership(
        tables.build_population(raw.census),
        matching.area_survey_rows(raw.station_feed, raw.station_address, raw.postal_code),
        tables.build_passengers(raw.survey_feed),
    )
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, from_feeds.collect()))


#: The only field of a departure that each report needs.
DEPARTURE_FIELD = {
    "timetable_latest_issue": "departure_time",
    "departures_per_hour": "departure_time",
    "first_last_departure": "departure_time",
    "headway_stats": "departure_time",
    "headway_quantiles_approx": "departure_time",
    "peak_hour_service": "departure_time",
    "train_type_mix": "train_type",
    "express_stop_stations": "train_type",
    "railway_service_summary": "departure_time",
    "late_night_service": "departure_time",
    "departures_by_calendar": "departure_time",
    "departures_per_area_hour": "departure_time",
    "sample_timetables_by_railway": None,
    "ridership_per_departure": "departure_time",
    "area_service_per_resident": "departure_time",
}


@pytest.mark.parametrize("name", DEPARTURE_FIELD)
def test_timetable_reports_read_one_departure_field_at_most(spark, data_root, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "issued_on:" in plan
    field = DEPARTURE_FIELD[name]
    assert set(re.findall(r"departures:array<struct<([^>]*)>", plan)) == ({f"{field}:string"} if field else set())
