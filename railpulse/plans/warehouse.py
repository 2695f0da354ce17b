"""Full refresh of the warehouse: raw inputs -> four stored tables -> quality checks on what was stored.

Each table is replaced as a whole, so reruns never accumulate rows, and a rerun after a stop part way
through rewrites every table from the inputs and ends in the same state. ``passengers`` is stored with a
folder per survey year, so readers of one year touch only that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.plans import matching, quality, reports, tables
from railpulse.sources import store

TABLE_NAMES = list(schemas.WAREHOUSE)

# Rules shipped with the warehouse: every table has rows, and basic value checks.
STANDARD_RULES = [
    quality.Rule("stations_nonempty", "stations", "SELECT COUNT(*) AS n FROM stations", "n", ">", 0),
    quality.Rule("timetables_nonempty", "timetables", "SELECT COUNT(*) AS n FROM timetables", "n", ">", 0),
    quality.Rule("population_nonempty", "population", "SELECT COUNT(*) AS n FROM population", "n", ">", 0),
    quality.Rule("passengers_nonempty", "passengers", "SELECT COUNT(*) AS n FROM passengers", "n", ">", 0),
    quality.Rule(
        "no_negative_passengers", "passengers", "SELECT COUNT(*) AS n FROM passengers WHERE passengers < 0", "n", "=", 0
    ),
    quality.Rule(
        "stations_have_area", "stations", "SELECT COUNT(*) AS n FROM stations WHERE area_code IS NULL", "n", "=", 0
    ),
    quality.Rule("survey_years_before_2030", "passengers", "SELECT max(year) AS y FROM passengers", "y", "<", 2030),
    quality.Rule("population_has_total", "population", "SELECT max(population) AS p FROM population", "p", "!=", 0),
]

# Every child row has exactly one parent: the documented relationships of the warehouse.
RELATIONSHIP_RULES = [
    *quality.relationship_rules("area", "stations", "area_code", "population", "area_code"),
    *quality.relationship_rules("timetable", "timetables", "station", "stations", "station_id"),
    *quality.relationship_rules("survey", "passengers", "survey_id", "stations", "survey_id"),
]

# A user query over the registered warehouse views: departures per railway and train type.
DEPARTURES_BY_TRAIN_TYPE_SQL = (
    "SELECT railway, train_type, COUNT(*) AS departures FROM timetables GROUP BY railway, train_type"
)


def build_table(inputs: dict[str, DataFrame], name: str) -> DataFrame:
    """One warehouse table (lazy) from raw inputs keyed by raw table name; only those that it needs are looked up."""
    if name == "stations":
        return tables.build_stations(inputs["station_feed"], inputs["station_address"], inputs["postal_code"])
    if name == "timetables":
        return tables.build_timetables(inputs["timetable_feed"])
    if name == "population":
        return tables.build_population(inputs["census"])
    if name == "passengers":
        return tables.build_passengers(inputs["survey_feed"])
    raise ValueError(f"unknown table {name!r}; use one of {TABLE_NAMES}")


def build_tables(inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four warehouse tables (lazy) from raw inputs keyed by raw table name."""
    return {name: build_table(inputs, name) for name in TABLE_NAMES}


def refresh_table(inputs: dict[str, DataFrame], warehouse_dir: str, name: str) -> None:
    """Rebuild one table of a stored warehouse at its place; the others are neither read nor written."""
    write_table(build_table(inputs, name), warehouse_dir, name)


def table_path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, warehouse_dir: str, name: str, part: str = "") -> None:
    """Store one warehouse table, or the ``part`` of it in a folder of that name, replacing its earlier contents
    (partitioned tables as a whole)."""
    path = f"{table_path(warehouse_dir, name)}/{part}".rstrip("/")
    ordered = df.select(*schemas.WAREHOUSE[name].fieldNames())
    if name in schemas.PARTITIONING:
        store.overwrite_partitioned(ordered, path, schemas.PARTITIONING[name])
    else:
        store.overwrite_table(ordered, path)


def write_tables(built: dict[str, DataFrame], warehouse_dir: str) -> None:
    """Store several tables, each replacing its earlier contents."""
    for name, df in built.items():
        write_table(df, warehouse_dir, name)


def read_stored(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame | None:
    """A stored table, or None when it cannot be read (missing folder or files)."""
    try:
        df = store.read_warehouse_table(spark, warehouse_dir, name)
        df.schema  # resolve now so a missing path is reported here
        return df
    except Exception:
        return None


def check_stored(spark: SparkSession, warehouse_dir: str, rules: list[quality.Rule] | None = None) -> DataFrame:
    """Run quality rules (default: every table is non-empty) against the stored tables."""
    stored = {name: read_stored(spark, warehouse_dir, name) for name in TABLE_NAMES}
    return quality.check_rules(spark, stored, rules if rules is not None else quality.nonempty_rules(TABLE_NAMES))


def build_warehouse(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    warehouse_dir: str,
    rules: list[quality.Rule] | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Build, store and check the four tables; returns one row per rule.

    With the default rules the result is ``table_name, observed, comparison, expected, passed`` per table.
    All rules are evaluated first; then, if any failed and ``fail_on_error`` is set,
    :class:`railpulse.plans.quality.QualityCheckFailed` names every failing table.
    """
    write_tables(build_tables(inputs), warehouse_dir)
    results = check_stored(spark, warehouse_dir, rules)
    if fail_on_error:
        quality.gate(results)
    return quality.as_table_checks(results) if rules is None else results


def passengers_of_year(spark: SparkSession, warehouse_dir: str, year: int) -> DataFrame:
    """One survey year's stored passengers rows; only that year's folder is read (partition pruning)."""
    df = store.read_warehouse_table(spark, warehouse_dir, "passengers")
    return df.where(F.col("year") == F.lit(year).cast("bigint"))


def stored_top_areas(spark: SparkSession, warehouse_dir: str, k: int = 10) -> DataFrame:
    """The areas with most stations rows, from the stored tables alone."""
    stored = {name: store.read_warehouse_table(spark, warehouse_dir, name) for name in ("population", "stations")}
    return reports.top_areas_by_stations(stored["population"], matching.area_survey_rows_of(stored["stations"]), k)


def stored_gap_ridership(spark: SparkSession, warehouse_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    """Passengers of ``year`` in the ``k`` areas with the largest day/night gap, from the stored tables alone."""
    population, stations = (store.read_warehouse_table(spark, warehouse_dir, name) for name in ("population", "stations"))
    passengers = passengers_of_year(spark, warehouse_dir, year)
    return reports.day_night_gap_ridership(population, matching.area_survey_rows_of(stations), passengers, year, k)


def replace_passenger_years(passengers: DataFrame, warehouse_dir: str) -> None:
    """Rewrite only the stored survey years present in ``passengers``; other years keep their rows."""
    store.replace_partitions(
        passengers.select(*schemas.PASSENGERS.fieldNames()), table_path(warehouse_dir, "passengers"), ["year"]
    )


# Reference SQL (DuckDB): the non-empty checks, counted over the tables as built from the raw tables.
NONEMPTY_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS observed, '>' AS comparison, CAST(0 AS BIGINT) AS expected, "
    f"count(*) > 0 AS passed FROM ({sql})"
    for name, sql in [
        ("stations", tables.STATIONS_SQL),
        ("timetables", tables.TIMETABLES_SQL),
        ("population", tables.POPULATION_SQL),
        ("passengers", tables.PASSENGERS_SQL),
    ]
)


def _rules_sql(rules: list[quality.Rule]) -> str:
    """Rules evaluated by DuckDB over the tables as built from the raw tables."""
    views = (
        f"WITH stations AS ({tables.STATIONS_SQL}), timetables AS ({tables.TIMETABLES_SQL}), "
        f"population AS ({tables.POPULATION_SQL}), passengers AS ({tables.PASSENGERS_SQL}) "
    )
    ops = {"=": "=", "!=": "<>", ">": ">", "<": "<"}
    parts = []
    for r in rules:
        observed = f"(SELECT CAST({r.target} AS DOUBLE) FROM ({r.sql}) LIMIT 1)"
        parts.append(
            f"SELECT '{r.name}' AS rule, '{r.table_name}' AS table_name, {observed} AS observed, "
            f"'{r.comparison}' AS comparison, CAST({r.expected} AS DOUBLE) AS expected, "
            f"coalesce({observed} {ops[r.comparison]} {float(r.expected)}, false) AS passed"
        )
    return views + " UNION ALL ".join(parts)


STANDARD_RULES_SQL = _rules_sql(STANDARD_RULES)
NONEMPTY_RULES_SQL = _rules_sql(quality.nonempty_rules(TABLE_NAMES))
RELATIONSHIP_RULES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}_{kind}' AS rule, '{child}' AS table_name, CAST(count(*) AS DOUBLE) AS observed, '=' AS comparison,
    CAST(0 AS DOUBLE) AS expected, count(*) = 0 AS passed
    FROM ({child_sql}) c WHERE (SELECT count(*) FROM ({parent_sql}) p WHERE p.{parent_key} = c.{key}) {test}"""
    for name, child, child_sql, key, parent_sql, parent_key in [
        ("area", "stations", tables.STATIONS_SQL, "area_code", tables.POPULATION_SQL, "area_code"),
        ("timetable", "timetables", tables.TIMETABLES_SQL, "station", tables.STATIONS_SQL, "station_id"),
        ("survey", "passengers", tables.PASSENGERS_SQL, "survey_id", tables.STATIONS_SQL, "survey_id"),
    ]
    for kind, test in [("missing", "= 0"), ("repeated", "> 1")]
)

DEPARTURES_BY_TRAIN_TYPE_REFERENCE_SQL = (
    f"WITH timetables AS ({tables.TIMETABLES_SQL}) "
    "SELECT railway, train_type, CAST(COUNT(*) AS BIGINT) AS departures FROM timetables GROUP BY railway, train_type"
)
