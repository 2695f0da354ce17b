"""What the area reports need from the stations table, without building the table's fan-out.

A stations row is one station record x one address row of the same name x one postal row of that
address's code x one survey id of the record. Reports only need aggregates of those rows: how many rows
fall in each area and survey, which stations and which surveys lie in which areas. Each aggregate
factorizes over the station name:

    rows(area, survey) = sum over names t of  c(t, survey) * m(t, area)

where ``c`` counts (record, survey element) pairs of name ``t`` in the feed and ``m`` counts (address row,
postal row) pairs of name ``t`` in ``area``. Both sides are aggregated before they meet, so the join sees one
row per name and survey and one per name and area, however many records, address rows or postal rows
share a popular name; the product is never materialized. The same aggregates can be read from a stored
stations table with the ``*_of`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.plans.tables import station_locator


def _surveyed(station_feed: DataFrame) -> DataFrame:
    return station_feed.where(F.col("title").isNotNull() & (F.size("passenger_survey") > 0))


def _name_areas(station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """``station_name, area_code, m``: (address row, postal row) pairs per name and area."""
    return station_locator(station_address, postal_code).groupBy("station_name", "area_code").agg(
        F.count(F.lit(1)).alias("m")
    )


def area_survey_rows(station_feed: DataFrame, station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """``area_code, survey_id, rows``: stations rows per area and survey id (a null survey id is its own
    group, as a null list element is its own stations row)."""
    per_name = (
        _surveyed(station_feed)
        .select("title", F.explode("passenger_survey").alias("survey_id"))
        .groupBy("title", "survey_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    areas = _name_areas(station_address, postal_code)
    return (
        per_name.join(areas, per_name["title"] == areas["station_name"])
        .groupBy("area_code", "survey_id")
        .agg(F.sum(F.col("c") * F.col("m")).cast("bigint").alias("rows"))
    )


def station_area_pairs(station_feed: DataFrame, station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """``station_id, area_code``: the distinct stations-table (station id, area) pairs."""
    names = _surveyed(station_feed).select(F.col("same_as").alias("station_id"), "title").distinct()
    areas = _name_areas(station_address, postal_code).select("station_name", "area_code")
    return names.join(areas, names["title"] == areas["station_name"]).select("station_id", "area_code").distinct()


def survey_area_pairs(rows: DataFrame) -> DataFrame:
    """``survey_id, area_code``: distinct pairs, from :func:`area_survey_rows` or :func:`area_survey_rows_of`."""
    return rows.where(F.col("survey_id").isNotNull()).select("survey_id", "area_code").distinct()


def area_survey_rows_of(stations: DataFrame) -> DataFrame:
    """:func:`area_survey_rows` read from a stations table."""
    return stations.groupBy("area_code", "survey_id").agg(F.count(F.lit(1)).alias("rows"))


def station_area_pairs_of(stations: DataFrame) -> DataFrame:
    """:func:`station_area_pairs` read from a stations table."""
    return stations.where(F.col("station_id").isNotNull()).select("station_id", "area_code").distinct()
