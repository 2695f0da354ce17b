"""The four warehouse tables built from raw inputs.

``stations``    one row per station record x matching address row x matching postal row x survey id
``timetables``  one row per departure of every delivered timetable document
``population``  one row per census area (grand total and group subtotals included), 2015 counts typed
``passengers``  one row per survey record and survey year, stored with a folder per year

The tables keep the feeds' raw grain on purpose: nothing is deduplicated, so re-deliveries, copies and the
many-to-many name and postal matches all multiply rows. Reports that must not double count use the
corrected variants in :mod:`railpulse.plans.reports` and :mod:`railpulse.plans.ridership`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.text import normalize_postal_code, to_long


def station_locator(station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """Address rows joined to the municipalities of their postal codes.

    ``station_name, station_cd, zip_code, area_code`` per address row and matching postal row. Both inputs
    are lookups, far smaller than the feeds, so joining them first means the feed is shuffled (or, when the
    joined lookup is small at run time, broadcast against) only once.
    """
    addresses = station_address.where(F.col("station_name").isNotNull()).select(
        "station_name", "station_cd", normalize_postal_code(F.col("post")).alias("zip_code")
    )
    postal = postal_code.select("zip_code", "area_code")
    return addresses.join(postal, "zip_code").select("station_name", "station_cd", "zip_code", "area_code")


def build_stations(station_feed: DataFrame, station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """Stations table: each feed record matched by exact name to address rows, by postal code to
    municipalities, then one row per survey id.

    A record whose title matches no address row, whose postal code is unknown, or that lists no survey
    vanishes. Every match multiplies rows (a station has one address row per line), so counts over this
    table count matches, not stations.
    """
    feed = station_feed.where(F.col("title").isNotNull() & (F.size("passenger_survey") > 0)).select(
        "uri", "same_as", "title", "station_code", "passenger_survey"
    )
    locator = station_locator(station_address, postal_code).select("station_name", "zip_code", "area_code")
    matched = feed.join(locator, feed["title"] == locator["station_name"])
    return matched.select(
        F.col("uri").alias("id"),
        F.col("same_as").alias("station_id"),
        F.col("title").alias("station_name"),
        "zip_code",
        "area_code",
        "station_code",
        F.explode("passenger_survey").alias("survey_id"),
    )


def build_timetables(timetable_feed: DataFrame) -> DataFrame:
    """Timetables table: one row per departure element, every delivered document version included."""
    return timetable_feed.select(
        F.col("uri").alias("id"),
        F.col("same_as").alias("timetable_id"),
        F.col("rail_direction").alias("direction"),
        "railway",
        "station",
        F.explode("departures").alias("d"),
    ).select(
        "id", "timetable_id", "direction", "railway", "station",
        F.col("d.departure_time").alias("departure_time"),
        F.col("d.train_type").alias("train_type"),
    )


POPULATION_COUNTS = {
    "daytime_population": "daytime_2015",
    "daytime_population_male": "daytime_2015_male",
    "daytime_population_female": "daytime_2015_female",
    "population": "resident_2015",
    "population_male": "resident_2015_male",
    "population_female": "resident_2015_female",
}


def build_population(census: DataFrame) -> DataFrame:
    """Population table: identifiers and the 2015 daytime and resident counts of every census row.

    Subtotal and grand-total rows are kept. A count that is not an integer (the census writes ``-`` for
    missing) becomes null instead of failing the job.
    """
    return census.select(
        "area_code",
        "area_name_ja",
        F.col("district").alias("area_name"),
        *[to_long(F.col(src)).alias(dst) for dst, src in POPULATION_COUNTS.items()],
    )


def build_passengers(survey_feed: DataFrame) -> DataFrame:
    """Passengers table: one row per survey record and element of its yearly figures."""
    return survey_feed.select(
        F.col("uri").alias("id"), F.col("same_as").alias("survey_id"), F.explode("surveys").alias("s")
    ).select(
        "id",
        "survey_id",
        F.col("s.survey_year").alias("year"),
        F.col("s.passenger_journeys").alias("passengers"),
    )


# Reference SQL (DuckDB) for the four tables, over the raw tables registered under their names.
STATIONS_SQL = """
SELECT f.uri AS id, f.same_as AS station_id, f.title AS station_name, p.zip_code, p.area_code,
       f.station_code, unnest(f.passenger_survey) AS survey_id
FROM station_feed f
JOIN station_address a ON f.title = a.station_name
JOIN postal_code p ON replace(a.post, '-', '') = p.zip_code
"""

TIMETABLES_SQL = """
SELECT id, timetable_id, direction, railway, station, d.departure_time AS departure_time, d.train_type AS train_type
FROM (SELECT uri AS id, same_as AS timetable_id, rail_direction AS direction, railway, station,
             unnest(departures) AS d
      FROM timetable_feed)
"""


def _count_sql(src: str) -> str:
    return f"CASE WHEN regexp_full_match({src}, '[+-]?[0-9]+') THEN TRY_CAST({src} AS BIGINT) END"


POPULATION_SQL = (
    "SELECT area_code, area_name_ja, district AS area_name, "
    + ", ".join(f"{_count_sql(src)} AS {dst}" for dst, src in POPULATION_COUNTS.items())
    + " FROM census"
)

PASSENGERS_SQL = """
SELECT id, survey_id, s.survey_year AS year, s.passenger_journeys AS passengers
FROM (SELECT uri AS id, same_as AS survey_id, unnest(surveys) AS s FROM survey_feed)
"""
