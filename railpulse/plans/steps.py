"""The individual steps the table builders and reports are made of, each usable on its own.

Every function here is one relational step as the warehouse uses it: narrowing and renaming feed columns,
cleaning postal codes, the name and postal joins, the left joins of the reports, counting and summing per
group, ranking, union of deliveries and flattening of nested records. The builders in
:mod:`railpulse.plans.tables` and the reports in :mod:`railpulse.plans.reports` compose the same steps
(sometimes reordered, e.g. aggregating before a join, when that gives the same result with less shuffling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.text import normalize_postal_code
from railpulse.operators.topk import top_k
from railpulse.plans import reports, tables
from railpulse.sources.raw import union_by_name

STATION_COLUMNS = ["uri", "same_as", "title", "station_code", "passenger_survey"]
TIMETABLE_RENAMES = {
    "uri": "id", "same_as": "timetable_id", "rail_direction": "direction", "railway": "railway", "station": "station",
}


def project_columns(station_feed: DataFrame) -> DataFrame:
    """Narrow station deliveries to the columns the stations table is built from."""
    return station_feed.select(*STATION_COLUMNS)


def project_rename(timetable_feed: DataFrame) -> DataFrame:
    """Select timetable document columns under their warehouse names."""
    return timetable_feed.select(*[F.col(src).alias(dst) for src, dst in TIMETABLE_RENAMES.items()])


def filter_equals(passengers: DataFrame, year: int = 2021) -> DataFrame:
    """Passengers rows of one survey year; a null year never matches."""
    return passengers.where(F.col("year") == F.lit(year))


def normalize_postal_codes(station_address: DataFrame) -> DataFrame:
    """Address rows with the postal code as the postal lookup writes it (ASCII hyphens removed)."""
    return station_address.select("station_cd", "post", normalize_postal_code(F.col("post")).alias("zip_code"))


def join_inner_name(station_feed: DataFrame, station_address: DataFrame) -> DataFrame:
    """Station records matched to every address row with exactly their title; unmatched records vanish."""
    feed = station_feed.where(F.col("title").isNotNull()).select("uri", "same_as", "title")
    addr = station_address.select("station_name", "station_cd", "post")
    return feed.join(addr, feed["title"] == addr["station_name"]).select("uri", "same_as", "title", "station_cd", "post")


def join_inner_lookup(station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """Address rows resolved to municipalities through the cleaned postal code; unknown codes vanish."""
    return tables.station_locator(station_address, postal_code)


def join_left(population: DataFrame, stations: DataFrame) -> DataFrame:
    """Every census area with each of its stations rows; areas without stations keep one null-padded row."""
    return population.select("area_code", "area_name").join(
        stations.select("area_code", "station_id", "survey_id"), "area_code", "left"
    )


def join_left_chain(population: DataFrame, stations: DataFrame, passengers: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """The gap-ranked top-k areas walked to their stations rows and then to one year's passengers rows.

    The year condition on the last table makes both outer joins behave as inner joins: areas without a
    station or a figure for the year drop out.
    """
    chosen = reports.gap_ranked_areas(population, k)
    rows = chosen.join(stations.select("area_code", "station_id", "survey_id"), "area_code", "left")
    paired = rows.join(passengers.select("survey_id", "year", "passengers"), "survey_id", "left")
    return paired.where(F.col("year") == F.lit(year)).select(
        "area_code", "area_name", "population_diff", "station_id", "survey_id", "year", "passengers"
    )


def agg_row_count(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table (0 for an empty one)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables_by_name.items()]
    return union_by_name(parts)


def agg_group_count(population: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows per area after the left join, null-padded rows included, so an area without stations counts 1
    (the plain ``count(*)`` of the stations report as first written)."""
    return join_left(population, stations).groupBy("area_code", "area_name").agg(F.count(F.lit(1)).alias("n"))


def agg_group_sum(population: DataFrame, stations: DataFrame, passengers: DataFrame, year: int = 2021) -> DataFrame:
    """One year's passengers summed per area (code, name, day/night gap) over its stations rows, for every
    area with at least one pair; nulls are skipped."""
    gaps = population.select(
        "area_code", "area_name", (F.col("daytime_population") - F.col("population")).alias("population_diff")
    )
    rows = gaps.join(stations.select("area_code", "survey_id"), "area_code")
    per_survey = filter_equals(passengers, year).groupBy("survey_id").agg(F.sum("passengers").alias("p"))
    return rows.join(per_survey, "survey_id").groupBy("area_code", "area_name", "population_diff").agg(
        F.sum("p").cast("bigint").alias("total_passengers")
    )


def topk_by_aggregate(population: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The k areas with the largest plain row count of :func:`agg_group_count`, ties to the lower code."""
    return top_k(agg_group_count(population, stations), [F.desc("n"), F.asc("area_code")], k)


def topk_cte(population: DataFrame, k: int = 10) -> DataFrame:
    """The k areas with the largest day/night gap, the ranking the gap report takes before any join."""
    return reports.gap_ranked_areas(population, k)


def sort_desc(population: DataFrame) -> DataFrame:
    """Every area ordered by day/night gap, largest first, unknown gaps last."""
    return population.select(
        "area_code", "area_name", (F.col("daytime_population") - F.col("population")).alias("population_diff")
    ).orderBy(F.desc_nulls_last("population_diff"), F.asc("area_code"))


def union_of_operators(station_feed: DataFrame) -> DataFrame:
    """Each operator's deliveries, with their columns in different orders, concatenated by name."""
    first_operator = F.col("operator") == "tx.Operator:Nagisa"
    one = station_feed.where(first_operator)
    other = station_feed.where(~first_operator | F.col("operator").isNull())
    return union_by_name([one, other.select(*reversed(other.columns))])


def explode_scalars(station_feed: DataFrame) -> DataFrame:
    """One row per survey id a station record lists; a null or empty list drops the record."""
    return station_feed.select("uri", "same_as", F.explode("passenger_survey").alias("survey_id"))


def explode_structs(timetable_feed: DataFrame) -> DataFrame:
    """One row per departure with every field of the departure record."""
    return timetable_feed.select("uri", F.inline("departures"))


def struct_field(timetable_feed: DataFrame) -> DataFrame:
    """Fields of a nested record: time and train type of each document's first departure."""
    first = F.try_element_at("departures", F.lit(1))
    return timetable_feed.select(
        "uri",
        first.getField("departure_time").alias("first_departure_time"),
        first.getField("train_type").alias("first_train_type"),
    )


def numeric_difference(population: DataFrame) -> DataFrame:
    """Daytime minus resident population of every area (null when either is missing; may be negative)."""
    return population.select(
        "area_code", "daytime_population", "population",
        (F.col("daytime_population") - F.col("population")).alias("population_diff"),
    )


# Reference SQL (DuckDB) over the raw tables registered under their names.
PROJECT_COLUMNS_SQL = f"SELECT {', '.join(STATION_COLUMNS)} FROM station_feed"
PROJECT_RENAME_SQL = "SELECT " + ", ".join(f"{s} AS {d}" for s, d in TIMETABLE_RENAMES.items()) + " FROM timetable_feed"
FILTER_EQUALS_SQL = f"SELECT * FROM ({tables.PASSENGERS_SQL}) WHERE year = 2021"
NORMALIZE_POSTAL_CODES_SQL = "SELECT station_cd, post, replace(post, '-', '') AS zip_code FROM station_address"
JOIN_INNER_NAME_SQL = """
SELECT f.uri, f.same_as, f.title, a.station_cd, a.post
FROM station_feed f JOIN station_address a ON a.station_name = f.title
"""
JOIN_INNER_LOOKUP_SQL = """
SELECT a.station_name, a.station_cd, p.zip_code, p.area_code
FROM station_address a JOIN postal_code p ON replace(a.post, '-', '') = p.zip_code
WHERE a.station_name IS NOT NULL
"""
_T = (
    f"WITH stations AS ({tables.STATIONS_SQL}), population AS ({tables.POPULATION_SQL}), "
    f"passengers AS ({tables.PASSENGERS_SQL})"
)
JOIN_LEFT_SQL = f"""{_T}
SELECT p.area_code, p.area_name, s.station_id, s.survey_id
FROM population p LEFT JOIN stations s ON s.area_code = p.area_code
"""
JOIN_LEFT_CHAIN_SQL = f"""{_T},
chosen AS (
  SELECT area_code, area_name, daytime_population - population AS population_diff
  FROM population ORDER BY population_diff DESC NULLS LAST, area_code LIMIT 10)
SELECT c.area_code, c.area_name, c.population_diff, s.station_id, s.survey_id, ps.year, ps.passengers
FROM chosen c LEFT JOIN stations s ON s.area_code = c.area_code LEFT JOIN passengers ps ON ps.survey_id = s.survey_id
WHERE ps.year = 2021
"""
AGG_ROW_COUNT_SQL = f"""{_T}, timetables AS ({tables.TIMETABLES_SQL})
SELECT 'stations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stations
UNION ALL SELECT 'timetables', CAST(count(*) AS BIGINT) FROM timetables
UNION ALL SELECT 'population', CAST(count(*) AS BIGINT) FROM population
UNION ALL SELECT 'passengers', CAST(count(*) AS BIGINT) FROM passengers
"""
AGG_GROUP_COUNT_SQL = f"""{_T}
SELECT p.area_code, p.area_name, CAST(count(*) AS BIGINT) AS n
FROM population p LEFT JOIN stations s ON s.area_code = p.area_code
GROUP BY p.area_code, p.area_name
"""
AGG_GROUP_SUM_SQL = f"""{_T}
SELECT p.area_code, p.area_name, p.daytime_population - p.population AS population_diff,
       CAST(sum(ps.passengers) AS BIGINT) AS total_passengers
FROM population p JOIN stations s ON s.area_code = p.area_code JOIN passengers ps ON ps.survey_id = s.survey_id
WHERE ps.year = 2021
GROUP BY p.area_code, p.area_name, p.daytime_population - p.population
"""
TOPK_BY_AGGREGATE_SQL = f"{AGG_GROUP_COUNT_SQL} ORDER BY n DESC, p.area_code LIMIT 10"
TOPK_CTE_SQL = f"""WITH population AS ({tables.POPULATION_SQL})
SELECT area_code, area_name, daytime_population - population AS population_diff
FROM population ORDER BY population_diff DESC NULLS LAST, area_code LIMIT 10
"""
SORT_DESC_SQL = f"""WITH population AS ({tables.POPULATION_SQL})
SELECT area_code, area_name, daytime_population - population AS population_diff
FROM population ORDER BY population_diff DESC NULLS LAST, area_code
"""
UNION_OF_OPERATORS_SQL = "SELECT * FROM station_feed"
EXPLODE_SCALARS_SQL = "SELECT uri, same_as, unnest(passenger_survey) AS survey_id FROM station_feed"
EXPLODE_STRUCTS_SQL = """
SELECT uri, d.departure_time, d.train_type, d.train_number, d.destination
FROM (SELECT uri, unnest(departures) AS d FROM timetable_feed)
"""
STRUCT_FIELD_SQL = """
SELECT uri, departures[1].departure_time AS first_departure_time, departures[1].train_type AS first_train_type
FROM timetable_feed
"""
NUMERIC_DIFFERENCE_SQL = f"""WITH population AS ({tables.POPULATION_SQL})
SELECT area_code, daytime_population, population, daytime_population - population AS population_diff FROM population
"""
