"""Jobs: each reads the raw tables of one source folder (``<folder>/<table>.parquet``) and runs one
build, check, report or analysis, returning its result as a DataFrame.

Jobs that store tables write them below a fresh folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what was stored, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.plans import (
    census, deliveries, demand, loads, matching, merges, models, network, quality, reports, ridership, service, stations, steps,
    tables, warehouse,
)
from railpulse.session import work_dir
from railpulse.sources import store
from railpulse.sources.raw import RawTables
from railpulse.streaming import ingest

RAW_TABLES = list(schemas.RAW)


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def _inputs(raw: RawTables) -> dict[str, DataFrame]:
    return {name: getattr(raw, name) for name in RAW_TABLES}


def _stations(raw: RawTables) -> DataFrame:
    return tables.build_stations(raw.station_feed, raw.station_address, raw.postal_code)


def _figures(raw: RawTables) -> DataFrame:
    return ridership.latest_figures(raw.survey_feed)


def _area_rows(raw: RawTables) -> DataFrame:
    """Stations rows per area and survey, computed from the feeds without building the stations table."""
    return matching.area_survey_rows(raw.station_feed, raw.station_address, raw.postal_code)


def _station_areas(raw: RawTables) -> DataFrame:
    return matching.station_area_pairs(raw.station_feed, raw.station_address, raw.postal_code)


def _survey_areas(raw: RawTables) -> DataFrame:
    return matching.survey_area_pairs(_area_rows(raw))


# Warehouse tables -------------------------------------------------------------------------------------
def _store_and_read(spark: SparkSession, df: DataFrame, name: str, label: str) -> DataFrame:
    folder = work_dir(spark, label)
    warehouse.write_table(df, folder, name)
    return store.read_warehouse_table(spark, folder, name)


def build_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the stations table; returns the stored rows."""
    return _store_and_read(spark, _stations(_raw(spark, source_dir)), "stations", "stations")


def build_timetables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the timetables table; returns the stored rows."""
    raw = _raw(spark, source_dir)
    return _store_and_read(spark, tables.build_timetables(raw.timetable_feed), "timetables", "timetables")


def build_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the population table; returns the stored rows."""
    raw = _raw(spark, source_dir)
    return _store_and_read(spark, tables.build_population(raw.census), "population", "population")


def build_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the passengers table (a folder per year); returns the stored rows."""
    raw = _raw(spark, source_dir)
    return _store_and_read(spark, tables.build_passengers(raw.survey_feed), "passengers", "passengers")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: build, store and check the four tables; fails naming every empty table."""
    raw = _raw(spark, source_dir)
    return warehouse.build_warehouse(spark, _inputs(raw), work_dir(spark, "warehouse"))


def _built_warehouse(spark: SparkSession, source_dir: str) -> str:
    folder = work_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, _inputs(_raw(spark, source_dir)), folder, fail_on_error=False)
    return folder


def check_nonempty(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The default checks (every stored table has rows) on a stored warehouse, or else on a freshly built one."""
    folder = warehouse_dir or _built_warehouse(spark, source_dir)
    return quality.as_table_checks(warehouse.check_stored(spark, folder))


def check_rules(
    spark: SparkSession, source_dir: str, rules: list[quality.Rule] | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate declarative rules on a stored warehouse, or else on a freshly built one; report every outcome.

    Without ``rules``, each table must have rows.
    """
    folder = warehouse_dir or _built_warehouse(spark, source_dir)
    return warehouse.check_stored(spark, folder, rules)


def warehouse_relationships(
    spark: SparkSession, source_dir: str, rules: list[quality.Rule] = warehouse.RELATIONSHIP_RULES, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that each child row of a stored warehouse has exactly one parent, or the caller's own relationships.

    Without ``warehouse_dir`` a fresh warehouse is built first.
    """
    return check_rules(spark, source_dir, rules, warehouse_dir)


def sql_over_views(
    spark: SparkSession, source_dir: str, sql: str = warehouse.DEPARTURES_BY_TRAIN_TYPE_SQL, warehouse_dir: str | None = None
) -> DataFrame:
    """The user's SQL over the tables of a stored warehouse, or else of a freshly built one.

    By default it counts departures per railway and train type in the ``timetables`` view.
    """
    folder = warehouse_dir or _built_warehouse(spark, source_dir)
    return store.sql_over_warehouse(spark, folder, sql)


def passengers_of_year(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """One year's stored passengers rows, read from that year's folder only."""
    raw = _raw(spark, source_dir)
    folder = work_dir(spark, "passengers")
    warehouse.write_table(tables.build_passengers(raw.survey_feed), folder, "passengers")
    return warehouse.passengers_of_year(spark, folder, year)


# Area reports ----------------------------------------------------------------------------------------
def top_areas_by_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten census areas by stations-table rows."""
    raw = _raw(spark, source_dir)
    return reports.top_areas_by_stations(tables.build_population(raw.census), _area_rows(raw), k=10)


def top_areas_by_distinct_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten census areas by distinct stations."""
    raw = _raw(spark, source_dir)
    return reports.top_areas_by_distinct_stations(tables.build_population(raw.census), _station_areas(raw), k=10)


def day_night_gap_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    """2021 passengers over the stations rows of the ten areas with the largest day/night gap."""
    raw = _raw(spark, source_dir)
    return reports.day_night_gap_ridership(
        tables.build_population(raw.census), _area_rows(raw), tables.build_passengers(raw.survey_feed), 2021, 10
    )


def day_night_gap_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """As day_night_gap_ridership, among municipalities only."""
    raw = _raw(spark, source_dir)
    c = raw.census
    return reports.day_night_gap_municipalities(
        c, tables.build_population(c), _area_rows(raw), tables.build_passengers(raw.survey_feed), 2021, 10
    )


def day_night_gap_ridership_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-ranked areas with each survey's current 2021 figure counted once per area."""
    raw = _raw(spark, source_dir)
    return reports.day_night_gap_ridership_dedup(
        tables.build_population(raw.census), _survey_areas(raw), _figures(raw), 2021, 10
    )


def station_density_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stations per municipality and per 100,000 residents."""
    raw = _raw(spark, source_dir)
    c = raw.census
    return reports.station_density_by_area(c, tables.build_population(c), _station_areas(raw))


def approx_distinct_stations_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct stations per census area."""
    raw = _raw(spark, source_dir)
    return reports.approx_distinct_stations_by_area(tables.build_population(raw.census), _station_areas(raw))


def area_service_per_resident(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday departures per municipality, per 1,000 residents and per 1,000 daytime people."""
    raw = _raw(spark, source_dir)
    c = raw.census
    return reports.area_service_per_resident(
        c, tables.build_population(c), _station_areas(raw), service.weekday_departures_per_station(raw.timetable_feed)
    )


def gap_ridership_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, correlation across municipalities of ridership with the day/night population gap."""
    raw = _raw(spark, source_dir)
    c = raw.census
    by_area = ridership.ridership_by_area_year(_figures(raw), _survey_areas(raw))
    return reports.gap_ridership_correlation(c, tables.build_population(c), by_area)


# Census ----------------------------------------------------------------------------------------------
def daytime_ratio_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return census.daytime_ratio_by_area(_raw(spark, source_dir).census)


def census_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return census.census_long(_raw(spark, source_dir).census)


def census_population_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return census.census_population_trend(_raw(spark, source_dir).census)


def census_subtotal_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return census.census_subtotal_reconciliation(_raw(spark, source_dir).census)


# Stations --------------------------------------------------------------------------------------------
def current_station_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.current_station_records(_raw(spark, source_dir).station_feed)


def transfer_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.transfer_stations(_raw(spark, source_dir).station_feed)


def station_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_groups(_raw(spark, source_dir).station_feed)


def stations_per_railway(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.stations_per_railway(_raw(spark, source_dir).station_feed)


def postal_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.postal_code_conflicts(_raw(spark, source_dir).postal_code)


def area_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return stations.area_centroids(raw.station_feed, raw.station_address, raw.postal_code)


def lost_stations_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return stations.lost_stations_report(raw.station_feed, raw.station_address, raw.postal_code)


def station_area_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return stations.station_area_resolution(raw.station_feed, raw.station_address, raw.postal_code)


def unmatched_station_names(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return stations.unmatched_station_names(raw.station_feed, raw.station_address)


def normalized_name_match(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return stations.normalized_name_match(raw.station_feed, raw.station_address, raw.postal_code)


def closed_stations_in_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return stations.closed_stations_in_feed(raw.station_feed, raw.station_address)


def stations_without_timetables(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return stations.stations_without_timetables(raw.station_feed, raw.timetable_feed)


def nearest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.nearest_stations(_raw(spark, source_dir).station_address, k=3)


def station_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_clusters(_raw(spark, source_dir).station_address)


# Timetable service -----------------------------------------------------------------------------------
def timetable_latest_issue(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.timetable_latest_issue(_raw(spark, source_dir).timetable_feed)


def departures_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.departures_per_hour(_raw(spark, source_dir).timetable_feed)


def first_last_departure(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.first_last_departure(_raw(spark, source_dir).timetable_feed)


def headway_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.headway_stats(_raw(spark, source_dir).timetable_feed)


def headway_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.headway_quantiles_approx(_raw(spark, source_dir).timetable_feed)


def peak_hour_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.peak_hour_service(_raw(spark, source_dir).timetable_feed)


def train_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.train_type_mix(_raw(spark, source_dir).timetable_feed)


def express_stop_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.express_stop_stations(_raw(spark, source_dir).timetable_feed)


def railway_service_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.railway_service_summary(_raw(spark, source_dir).timetable_feed)


def late_night_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.late_night_service(_raw(spark, source_dir).timetable_feed)


def departures_by_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.departures_by_calendar(_raw(spark, source_dir).timetable_feed)


def departures_per_area_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return service.departures_per_area_hour(raw.timetable_feed, _station_areas(raw))


def service_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timetables, stations and departures of each railway on every date from May to December 2022."""
    return service.service_by_date(_raw(spark, source_dir).timetable_feed)


def timetable_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.timetable_changes(_raw(spark, source_dir).timetable_feed)


def sample_timetables_by_railway(spark: SparkSession, source_dir: str) -> DataFrame:
    return service.sample_timetables_by_railway(_raw(spark, source_dir).timetable_feed, fraction=0.1, seed=42)


# Ridership -------------------------------------------------------------------------------------------
def passengers_latest_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.passengers_latest_figures(_raw(spark, source_dir).survey_feed)


def ridership_by_area_year(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return ridership.ridership_by_area_year(_figures(raw), _survey_areas(raw))


def ridership_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.ridership_yoy_change(_figures(_raw(spark, source_dir)))


def ridership_pandemic_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.ridership_pandemic_drop(_figures(_raw(spark, source_dir)))


def top_stations_by_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.top_stations_by_ridership(_figures(_raw(spark, source_dir)), k=10)


def ridership_rank_within_area(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return ridership.ridership_rank_within_area(_figures(raw), _survey_areas(raw), 2021)


def ridership_per_resident(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    c = raw.census
    by_area = ridership.ridership_by_area_year(_figures(raw), _survey_areas(raw))
    return ridership.ridership_per_resident(c, tables.build_population(c), by_area, 2021)


def ridership_per_departure(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return ridership.ridership_per_departure(_figures(raw), raw.station_feed, raw.timetable_feed, 2021)


def ridership_rollup_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return ridership.ridership_rollup_by_group(ridership.ridership_by_area_year(_figures(raw), _survey_areas(raw)), 2021)


def ridership_cube_operator_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.ridership_cube_operator_year(_figures(_raw(spark, source_dir)))


def ridership_outlier_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership.ridership_outlier_years(_figures(_raw(spark, source_dir)))


def operator_share_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each operator's share of every municipality's ridership per year."""
    raw = _raw(spark, source_dir)
    return ridership.operator_share_by_area(_figures(raw), _survey_areas(raw))


def ridership_by_railway(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily passengers of each railway and year, with surveys shared among the railways at their stations."""
    raw = _raw(spark, source_dir)
    return demand.ridership_by_railway(_figures(raw), raw.station_feed, raw.timetable_feed)


def daytime_population_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Additional daytime people per station passenger, and the daytime population that each municipality should have."""
    raw = _raw(spark, source_dir)
    by_area = ridership.ridership_by_area_year(_figures(raw), _survey_areas(raw))
    return demand.daytime_population_effect(raw.census, tables.build_population(raw.census), by_area)


def service_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridership change where weekday service changed from year to year, beside that with unchanged service."""
    raw = _raw(spark, source_dir)
    return demand.service_change_impact(raw.timetable_archive, raw.station_feed, _figures(raw))


def rides_to_busiest_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest trains between each station and the busiest surveyed one."""
    raw = _raw(spark, source_dir)
    return network.rides_to_busiest_station(raw.station_feed, _figures(raw))


# Deliveries ------------------------------------------------------------------------------------------
def feed_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long after publication rows arrive, and how far out of order, per feed and operator."""
    return deliveries.feed_delivery_lag(_raw(spark, source_dir).delivery_log)


def daily_run_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a daily run at 07:00 UTC would have taken in, and how many current records it changed."""
    raw = _raw(spark, source_dir)
    return deliveries.daily_run_changes(raw.station_feed, raw.timetable_feed, raw.survey_feed, raw.delivery_log)


def withdraw_delivery(
    spark: SparkSession, source_dir: str, file_parts: tuple[str, ...] = ("/2022-04-", "/2022-05-"), store_dir: str | None = None
) -> DataFrame:
    """Undo delivery files whose names contain one of ``file_parts``: store the current records as they stand without
    them, and list the ids whose current row is gone."""
    raw = _raw(spark, source_dir)
    feeds = {"station": raw.station_feed, "timetable": raw.timetable_feed, "survey": raw.survey_feed}
    named = reduce(Column.__or__, [F.col("file_name").contains(part) for part in file_parts])
    return deliveries.withdraw_files(feeds, raw.delivery_log, named, store_dir or work_dir(spark, "current-records"))


def warehouse_daily_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, runs: list[dt.datetime] = loads.MORNING_RUNS
) -> DataFrame:
    """Bring a stored warehouse up to date at each of ``runs`` by what arrived since the one before; returns the rows
    added and stored per run and table."""
    raw, folder = _raw(spark, source_dir), warehouse_dir or work_dir(spark, "daily-warehouse")
    for run_at in runs:
        loads.load_arrived(spark, _inputs(raw), raw.delivery_log, folder, run_at)
    return loads.load_history(spark, folder)


def ridership_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal ridership of 2021 as known at each month's end, split into new and revised figures."""
    raw = _raw(spark, source_dir)
    return deliveries.ridership_restatements(raw.survey_feed, raw.delivery_log, _survey_areas(raw))


def ridership_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, store and apply the 2021 ridership model."""
    raw = _raw(spark, source_dir)
    return models.ridership_forecast(spark, raw.survey_feed, work_dir(spark, "forecast-model"))


def ridership_service_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress 2021 station ridership on weekday departures and area population."""
    raw = _raw(spark, source_dir)
    c = raw.census
    features = models.service_features(
        _figures(raw), raw.station_feed, raw.timetable_feed, _survey_areas(raw), tables.build_population(c)
    )
    return models.ridership_service_model(features, work_dir(spark, "service-model"))


# Quality ---------------------------------------------------------------------------------------------
def quarantine_bad_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store good departures as the timetables table and bad ones in a quarantine; returns the quarantine."""
    raw = _raw(spark, source_dir)
    good, bad = quality.split_departures(raw.timetable_feed)
    folder = work_dir(spark, "departures")
    warehouse.write_table(good, folder, "timetables")
    store.overwrite_table(bad, f"{folder}/timetables_quarantine")
    return spark.read.parquet(f"{folder}/timetables_quarantine")


def _validated(spark: SparkSession, valid: DataFrame, failing: DataFrame, label: str) -> DataFrame:
    folder = work_dir(spark, label)
    store.overwrite_table(valid, f"{folder}/valid")
    store.overwrite_table(failing, f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def validate_station_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    valid, failing = quality.validate_station_feed(_raw(spark, source_dir).station_feed)
    return _validated(spark, valid, failing, "station-feed")


def validate_survey_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    valid, failing = quality.validate_survey_feed(_raw(spark, source_dir).survey_feed)
    return _validated(spark, valid, failing, "survey-feed")


def validate_address_postal(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.validate_address_postal(raw.station_address, raw.postal_code)


def feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.feed_profile(_inputs(_raw(spark, source_dir)))


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.duplicate_record_report(
        {"station_feed": raw.station_feed, "timetable_feed": raw.timetable_feed, "survey_feed": raw.survey_feed}
    )


def survey_reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.survey_reference_integrity(raw.station_feed, raw.survey_feed)


def timetable_station_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.timetable_station_integrity(raw.timetable_feed, raw.station_feed)


# Incremental maintenance -----------------------------------------------------------------------------
def merge_station_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered station records into a new station dimension store; returns the dimension."""
    folder = work_dir(spark, "station-dimension")
    versions = merges.station_version_store(spark, f"{folder}/versions")
    dimension = merges.station_dimension_store(spark, f"{folder}/dimension")
    merges.merge_station_updates(versions, dimension, _raw(spark, source_dir).station_feed)
    return dimension.current()


def station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the type-2 station history; returns the stored history."""
    folder = work_dir(spark, "station-history")
    store.overwrite_table(merges.station_history(_raw(spark, source_dir).station_feed), folder)
    return spark.read.parquet(folder)


# Streaming: a job called again with the same ``folder`` goes on where it stopped. ---------------------
def stream_timetable_ingest(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the timetable feed into the timetables table until caught up; returns the table."""
    folder = folder or work_dir(spark, "stream-timetables")
    stream = ingest.read_feed_stream(spark, "timetable_feed", source_dir)
    ingest.ingest_timetables(stream, f"{folder}/timetables", f"{folder}/_checkpoint")
    return store.read_table(spark, f"{folder}/timetables", schemas.TIMETABLES)


def stream_passengers_ingest(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the survey feed into the passengers table (stored by year) until caught up."""
    folder = folder or work_dir(spark, "stream-passengers")
    stream = ingest.read_feed_stream(spark, "survey_feed", source_dir)
    ingest.ingest_passengers(stream, f"{folder}/passengers", f"{folder}/_checkpoint")
    return store.read_table(spark, f"{folder}/passengers", schemas.PASSENGERS)


def stream_latest_timetables(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Maintain the current version of every timetable from the streamed feed; returns it."""
    folder = folder or work_dir(spark, "stream-latest")
    table = store.SnapshotTable(spark, f"{folder}/current", schemas.TIMETABLE_FEED)
    stream = ingest.read_feed_stream(spark, "timetable_feed", source_dir)
    ingest.maintain_latest_timetables(stream, table, f"{folder}/_checkpoint")
    return ingest.latest_timetables_view(table)


def stream_feed_updates_hourly(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly update counts of the three feeds read as streams; returns the maintained counts."""
    folder = folder or work_dir(spark, "stream-updates")
    table = store.SnapshotTable(spark, f"{folder}/counts", spark.createDataFrame([], ingest.UPDATE_COUNT_SCHEMA).schema)
    events = ingest.feed_update_events(
        ingest.read_feed_stream(spark, "station_feed", source_dir),
        ingest.read_feed_stream(spark, "timetable_feed", source_dir),
        ingest.read_feed_stream(spark, "survey_feed", source_dir),
    )
    ingest.count_feed_updates_hourly(events, table, f"{folder}/_checkpoint")
    return table.current()


# Individual steps -------------------------------------------------------------------------------------
def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station deliveries narrowed to the columns the stations table is built from."""
    return steps.project_columns(_raw(spark, source_dir).station_feed)


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timetable document columns under their warehouse names."""
    return steps.project_rename(_raw(spark, source_dir).timetable_feed)


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers rows of survey year 2021."""
    return steps.filter_equals(tables.build_passengers(_raw(spark, source_dir).survey_feed), 2021)


def normalize_postal_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address postal codes cleaned to the lookup's form."""
    return steps.normalize_postal_codes(_raw(spark, source_dir).station_address)


def join_inner_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station records matched to address rows by exact name."""
    raw = _raw(spark, source_dir)
    return steps.join_inner_name(raw.station_feed, raw.station_address)


def join_inner_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address rows resolved to municipalities by postal code."""
    raw = _raw(spark, source_dir)
    return steps.join_inner_lookup(raw.station_address, raw.postal_code)


def join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census areas with their stations rows, areas without stations kept."""
    raw = _raw(spark, source_dir)
    return steps.join_left(tables.build_population(raw.census), _stations(raw))


def join_left_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-gap areas walked to stations rows and 2021 passengers rows."""
    raw = _raw(spark, source_dir)
    return steps.join_left_chain(
        tables.build_population(raw.census), _stations(raw), tables.build_passengers(raw.survey_feed), 2021, 10
    )


def agg_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four warehouse tables as built."""
    return steps.agg_row_count(warehouse.build_tables(_inputs(_raw(spark, source_dir))))


def agg_group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per census area after the left join, null-padded rows included."""
    raw = _raw(spark, source_dir)
    return steps.agg_group_count(tables.build_population(raw.census), _stations(raw))


def agg_group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """2021 passengers summed per area over its stations rows."""
    raw = _raw(spark, source_dir)
    return steps.agg_group_sum(
        tables.build_population(raw.census), _stations(raw), tables.build_passengers(raw.survey_feed), 2021
    )


def topk_by_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten areas by the plain row count after the left join."""
    raw = _raw(spark, source_dir)
    return steps.topk_by_aggregate(tables.build_population(raw.census), _stations(raw), 10)


def topk_cte(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten areas by day/night gap."""
    return steps.topk_cte(tables.build_population(_raw(spark, source_dir).census), 10)


def sort_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """All areas ordered by day/night gap."""
    return steps.sort_desc(tables.build_population(_raw(spark, source_dir).census))


def union_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both operators' station deliveries concatenated by column name."""
    return steps.union_of_operators(_raw(spark, source_dir).station_feed)


def explode_scalars(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per survey id of every station record."""
    return steps.explode_scalars(_raw(spark, source_dir).station_feed)


def explode_structs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per departure record with all its fields."""
    return steps.explode_structs(_raw(spark, source_dir).timetable_feed)


def struct_field(spark: SparkSession, source_dir: str) -> DataFrame:
    """First departure time and train type of every timetable document."""
    return steps.struct_field(_raw(spark, source_dir).timetable_feed)


def numeric_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daytime minus resident population of every area."""
    return steps.numeric_difference(tables.build_population(_raw(spark, source_dir).census))


def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the stations table, then read it back from storage with its declared schema."""
    folder = work_dir(spark, "stations-scan")
    warehouse.write_table(_stations(_raw(spark, source_dir)), folder, "stations")
    return store.read_warehouse_table(spark, folder, "stations")


def sink_parquet_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the stations table twice in the same place; the second write replaces the first."""
    raw = _raw(spark, source_dir)
    folder = work_dir(spark, "overwrite")
    for _ in range(2):
        warehouse.write_table(_stations(raw), folder, "stations")
    return store.read_warehouse_table(spark, folder, "stations")
