"""Ridership analytics over the current passenger figure of every survey and year.

Survey records are revised (same ``uri``, later ``updated_at``), delivered twice, and sometimes list a year
twice with the revised figure last. :func:`latest_figures` resolves all three: the newest record per survey
is picked with a map-side ``max_by`` aggregate, and repeated years are resolved inside that record's
array, so the result is one row per survey and year. Its size follows the number of surveys and years, not
the number of deliveries, which keeps every later step small whatever the feed volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.numbers import operator_of, safe_ratio
from railpulse.operators.latest import latest_by_key
from railpulse.operators.topk import top_k_per_group
from railpulse.plans import service
from railpulse.plans.tables import POPULATION_SQL, STATIONS_SQL

def _last_per_year():
    """Elements with a year, keeping only the last occurrence of each year in array order."""
    return F.expr(
        "filter(surveys, (x, i) -> x.survey_year IS NOT NULL AND "
        "NOT exists(slice(surveys, i + 2, size(surveys)), y -> y.survey_year <=> x.survey_year))"
    )


def figure_of_year(year: int):
    """The figure of ``year`` in a survey record; of repeated years the last one holds."""
    of_year = F.filter("surveys", lambda s: s["survey_year"] == year)
    return F.try_element_at(of_year, F.lit(-1))["passenger_journeys"]


def latest_survey_records(survey_feed: DataFrame) -> DataFrame:
    """The newest record of each survey (latest ``updated_at``, then largest ``uri``)."""
    return latest_by_key(survey_feed, "same_as", ["updated_at", "uri"])


def latest_figures(survey_feed: DataFrame) -> DataFrame:
    """``survey_id, year, passengers, updated_at, operator``: one current figure per survey and year.

    A survey whose newest record has no figures gives no rows, even when older records had some.
    ``operator`` is the operator name (``Nagisa``) of the newest record.
    """
    rec = latest_survey_records(survey_feed)
    return rec.select(
        F.col("same_as").alias("survey_id"),
        "updated_at",
        operator_of(F.col("operator")).alias("operator"),
        F.explode(_last_per_year()).alias("s"),
    ).select(
        "survey_id",
        F.col("s.survey_year").alias("year"),
        F.col("s.passenger_journeys").alias("passengers"),
        "updated_at",
        "operator",
    )


def passengers_latest_figures(survey_feed: DataFrame) -> DataFrame:
    return latest_figures(survey_feed).select("survey_id", "year", "passengers", "updated_at")


def ridership_by_area_year(figures: DataFrame, survey_areas: DataFrame) -> DataFrame:
    """Daily passengers per municipality and year, each survey counted once per area it lies in
    (``survey_areas``: distinct ``survey_id, area_code`` pairs of the stations table)."""
    known = figures.where(F.col("passengers").isNotNull()).select("survey_id", "year", "passengers")
    # (survey, year) is unique in ``known`` and (survey, area) in survey_areas, so counting rows counts
    # distinct surveys.
    return (
        known.join(survey_areas, "survey_id")
        .groupBy("area_code", "year")
        .agg(F.count(F.lit(1)).alias("surveys"), F.sum("passengers").cast("bigint").alias("passengers"))
    )


def ridership_yoy_change(figures: DataFrame) -> DataFrame:
    """Change of each survey's figure against the year before, where both are known."""
    known = figures.where(F.col("passengers").isNotNull()).select("survey_id", "year", "passengers")
    prev = known.select("survey_id", (F.col("year") + 1).alias("year"), F.col("passengers").alias("prev_passengers"))
    return known.join(prev, ["survey_id", "year"]).select(
        "survey_id",
        "year",
        "passengers",
        "prev_passengers",
        (F.col("passengers") - F.col("prev_passengers")).alias("abs_change"),
        safe_ratio(F.col("passengers") - F.col("prev_passengers"), F.col("prev_passengers")).alias("change_ratio"),
    )


def ridership_pandemic_drop(figures: DataFrame) -> DataFrame:
    """2019-to-2020 drop and 2021 recovery of each survey with 2019 and 2020 figures."""

    def of(year: int):
        return F.max(F.when(F.col("year") == year, F.col("passengers")))

    wide = figures.where(F.col("year").isin(2019, 2020, 2021)).groupBy("survey_id").agg(
        of(2019).alias("p2019"), of(2020).alias("p2020"), of(2021).alias("p2021")
    )
    return wide.where(F.col("p2019").isNotNull() & F.col("p2020").isNotNull()).select(
        "survey_id",
        "p2019",
        "p2020",
        "p2021",
        (F.lit(1.0) - safe_ratio(F.col("p2020"), F.col("p2019"))).alias("drop_2020"),
        safe_ratio(F.col("p2021"), F.col("p2019")).alias("recovery_2021"),
    )


def top_stations_by_ridership(figures: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest surveys of every year, ties to the smaller survey id."""
    known = figures.where(F.col("passengers").isNotNull())
    ranked = top_k_per_group(known, ["year"], [F.desc("passengers"), F.asc("survey_id")], k)
    return ranked.select("year", F.col("rank_no").cast("int"), "survey_id", "passengers")


def ridership_rank_within_area(figures: DataFrame, survey_areas: DataFrame, year: int = 2021) -> DataFrame:
    """Surveys ranked within each municipality by one year's figure (equal figures share a rank), with
    each one's share of the area total."""
    known = figures.where((F.col("year") == year) & F.col("passengers").isNotNull()).select("survey_id", "passengers")
    rows = known.join(survey_areas, "survey_id")
    # One row per area and survey: the window's size follows the number of surveys in an area.
    w = Window.partitionBy("area_code")
    return rows.select(
        "area_code",
        "survey_id",
        "passengers",
        F.rank().over(w.orderBy(F.desc("passengers"))).cast("int").alias("rank_no"),
        safe_ratio(F.col("passengers"), F.sum("passengers").over(w)).alias("share"),
    )


def ridership_per_resident(
    census: DataFrame, population: DataFrame, by_area_year: DataFrame, year: int = 2021
) -> DataFrame:
    """One year's municipal ridership per resident and per daytime person."""
    municipalities = census.where(F.col("area_level") == "2").select("area_code")
    rides = by_area_year.where(F.col("year") == year).select("area_code", "passengers")
    return (
        population.join(municipalities, "area_code", "left_semi")
        .join(rides, "area_code")
        .select(
            "area_code",
            "area_name",
            "passengers",
            "population",
            "daytime_population",
            safe_ratio(F.col("passengers"), F.col("population")).alias("per_resident"),
            safe_ratio(F.col("passengers"), F.col("daytime_population")).alias("per_daytime"),
        )
    )


def stations_of_surveys(station_feed: DataFrame) -> DataFrame:
    """``station, survey_id``: the distinct pairs that any station record names."""
    return (
        station_feed.select(F.col("same_as").alias("station"), F.explode("passenger_survey").alias("survey_id"))
        .where(F.col("survey_id").isNotNull())
        .distinct()
    )


def ridership_per_departure(
    figures: DataFrame, station_feed: DataFrame, timetable_feed: DataFrame, year: int = 2021
) -> DataFrame:
    """One year's passengers of each survey against the weekday departures at its stations."""
    known = figures.where((F.col("year") == year) & F.col("passengers").isNotNull()).select("survey_id", "passengers")
    survey_stations = stations_of_surveys(station_feed)
    per_station = (
        service.weekday_departures_per_station(timetable_feed)
        .groupBy("station")
        .agg(F.sum("departures").alias("departures"))
    )
    per_survey = (
        survey_stations.join(per_station, "station", "left")
        .groupBy("survey_id")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.coalesce(F.sum("departures"), F.lit(0)).cast("bigint").alias("weekday_departures"),
        )
    )
    return known.join(per_survey, "survey_id", "left").select(
        "survey_id",
        "passengers",
        F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        F.coalesce("weekday_departures", F.lit(0)).cast("bigint").alias("weekday_departures"),
        safe_ratio(F.col("passengers"), F.col("weekday_departures")).alias("per_departure"),
    )


def ridership_rollup_by_group(by_area_year: DataFrame, year: int = 2021) -> DataFrame:
    """One year's ridership per municipality, per municipal group (``71100``-style code) and overall."""
    rows = by_area_year.where(F.col("year") == year).select(
        F.concat(F.substring("area_code", 1, 3), F.lit("00")).alias("group_code"), "area_code", "passengers"
    )
    return rows.rollup("group_code", "area_code").agg(F.sum("passengers").cast("bigint").alias("passengers"))


def ridership_cube_operator_year(figures: DataFrame) -> DataFrame:
    """Surveys and passengers per operator and year, with every subtotal and the grand total."""
    known = figures.where(F.col("passengers").isNotNull())
    return known.cube("operator", "year").agg(
        F.count_distinct("survey_id").alias("surveys"), F.sum("passengers").cast("bigint").alias("passengers")
    )


def ridership_outlier_years(figures: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Survey years whose figure lies more than ``threshold`` median absolute deviations from the survey's
    median."""
    known = figures.where(F.col("passengers").isNotNull()).select("survey_id", "year", "passengers")
    # One row per survey and year: a survey's window holds its handful of yearly figures.
    w = Window.partitionBy("survey_id")
    with_m = known.withColumn("median", F.median("passengers").over(w))
    with_d = with_m.withColumn("dev", F.abs(F.col("passengers") - F.col("median"))).withColumn(
        "mad", F.median("dev").over(w)
    )
    return with_d.where((F.col("mad") > 0) & (F.col("dev") > threshold * F.col("mad"))).select(
        "survey_id", "year", "passengers", F.col("median").cast("double"), F.col("mad").cast("double")
    )


# Reference SQL (DuckDB) over the raw tables registered under their names.
LATEST_FIGURES_SQL = """
SELECT survey_id, year, passengers, updated_at, operator FROM (
  SELECT same_as AS survey_id, s.survey_year AS year, s.passenger_journeys AS passengers, updated_at,
         CASE WHEN strpos(operator, 'Operator:') > 0 THEN split_part(operator, 'Operator:', 2) END AS operator,
         row_number() OVER (PARTITION BY same_as, s.survey_year ORDER BY pos DESC) AS rn
  FROM (
    SELECT same_as, updated_at, operator, unnest(surveys) AS s, unnest(range(1, len(surveys) + 1)) AS pos
    FROM (SELECT *, row_number() OVER (PARTITION BY same_as ORDER BY updated_at DESC, uri DESC) AS rk
          FROM survey_feed) WHERE rk = 1)
  WHERE s.survey_year IS NOT NULL)
WHERE rn = 1
"""

_FIG = f"WITH figures AS ({LATEST_FIGURES_SQL})"
_FIG_ST = f"WITH figures AS ({LATEST_FIGURES_SQL}), stations AS ({STATIONS_SQL}), " \
          "survey_areas AS (SELECT DISTINCT survey_id, area_code FROM stations)"

PASSENGERS_LATEST_FIGURES_SQL = f"{_FIG} SELECT survey_id, year, passengers, updated_at FROM figures"

RIDERSHIP_BY_AREA_YEAR_SQL = f"""{_FIG_ST}
SELECT a.area_code, f.year, CAST(count(DISTINCT f.survey_id) AS BIGINT) AS surveys,
       CAST(sum(f.passengers) AS BIGINT) AS passengers
FROM figures f JOIN survey_areas a ON a.survey_id = f.survey_id
WHERE f.passengers IS NOT NULL
GROUP BY a.area_code, f.year
"""

RIDERSHIP_YOY_CHANGE_SQL = f"""{_FIG}
SELECT c.survey_id, c.year, c.passengers, p.passengers AS prev_passengers,
       c.passengers - p.passengers AS abs_change,
       CASE WHEN p.passengers <> 0 THEN (c.passengers - p.passengers) / p.passengers::DOUBLE END AS change_ratio
FROM figures c JOIN figures p ON p.survey_id = c.survey_id AND p.year = c.year - 1
WHERE c.passengers IS NOT NULL AND p.passengers IS NOT NULL
"""

RIDERSHIP_PANDEMIC_DROP_SQL = f"""{_FIG},
wide AS (
  SELECT survey_id,
         max(CASE WHEN year = 2019 THEN passengers END) AS p2019,
         max(CASE WHEN year = 2020 THEN passengers END) AS p2020,
         max(CASE WHEN year = 2021 THEN passengers END) AS p2021
  FROM figures GROUP BY survey_id)
SELECT survey_id, p2019, p2020, p2021,
       CASE WHEN p2019 <> 0 THEN 1 - p2020 / p2019::DOUBLE END AS drop_2020,
       CASE WHEN p2019 <> 0 THEN p2021 / p2019::DOUBLE END AS recovery_2021
FROM wide WHERE p2019 IS NOT NULL AND p2020 IS NOT NULL
"""

TOP_STATIONS_BY_RIDERSHIP_SQL = f"""{_FIG}
SELECT year, rank_no, survey_id, passengers FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY passengers DESC, survey_id) AS INTEGER) AS rank_no,
         survey_id, passengers
  FROM figures WHERE passengers IS NOT NULL)
WHERE rank_no <= 10
"""

RIDERSHIP_RANK_WITHIN_AREA_SQL = f"""{_FIG_ST}
SELECT a.area_code, f.survey_id, f.passengers,
       CAST(rank() OVER (PARTITION BY a.area_code ORDER BY f.passengers DESC) AS INTEGER) AS rank_no,
       CASE WHEN sum(f.passengers) OVER (PARTITION BY a.area_code) <> 0
            THEN f.passengers / (sum(f.passengers) OVER (PARTITION BY a.area_code))::DOUBLE END AS share
FROM figures f JOIN survey_areas a ON a.survey_id = f.survey_id
WHERE f.year = 2021 AND f.passengers IS NOT NULL
"""

RIDERSHIP_PER_RESIDENT_SQL = f"""{_FIG_ST}, population AS ({POPULATION_SQL}),
rides AS (
  SELECT a.area_code, sum(f.passengers) AS passengers
  FROM figures f JOIN survey_areas a ON a.survey_id = f.survey_id
  WHERE f.passengers IS NOT NULL AND f.year = 2021 GROUP BY a.area_code)
SELECT p.area_code, p.area_name, CAST(r.passengers AS BIGINT) AS passengers, p.population, p.daytime_population,
       CASE WHEN p.population <> 0 THEN r.passengers / p.population::DOUBLE END AS per_resident,
       CASE WHEN p.daytime_population <> 0 THEN r.passengers / p.daytime_population::DOUBLE END AS per_daytime
FROM population p JOIN rides r ON r.area_code = p.area_code
WHERE p.area_code IN (SELECT area_code FROM census WHERE area_level = '2')
"""

RIDERSHIP_ROLLUP_BY_GROUP_SQL = f"""{_FIG_ST},
rides AS (
  SELECT substr(a.area_code, 1, 3) || '00' AS group_code, a.area_code, f.passengers
  FROM figures f JOIN survey_areas a ON a.survey_id = f.survey_id
  WHERE f.passengers IS NOT NULL AND f.year = 2021)
SELECT group_code, area_code, CAST(sum(passengers) AS BIGINT) AS passengers
FROM rides GROUP BY ROLLUP (group_code, area_code)
"""

RIDERSHIP_CUBE_OPERATOR_YEAR_SQL = f"""{_FIG}
SELECT operator, year, CAST(count(DISTINCT survey_id) AS BIGINT) AS surveys, CAST(sum(passengers) AS BIGINT) AS passengers
FROM figures WHERE passengers IS NOT NULL
GROUP BY CUBE (operator, year)
"""

RIDERSHIP_OUTLIER_YEARS_SQL = f"""{_FIG},
m AS (SELECT survey_id, median(passengers) AS median FROM figures WHERE passengers IS NOT NULL GROUP BY survey_id),
d AS (SELECT f.survey_id, f.year, f.passengers, m.median, abs(f.passengers - m.median) AS dev
      FROM figures f JOIN m ON m.survey_id = f.survey_id WHERE f.passengers IS NOT NULL),
mad AS (SELECT survey_id, median(dev) AS mad FROM d GROUP BY survey_id)
SELECT d.survey_id, d.year, d.passengers, CAST(d.median AS DOUBLE) AS median, CAST(mad.mad AS DOUBLE) AS mad
FROM d JOIN mad ON mad.survey_id = d.survey_id
WHERE mad.mad > 0 AND d.dev > 3 * mad.mad
"""

RIDERSHIP_PER_DEPARTURE_SQL = f"""{service._ELEMS},
figures AS ({LATEST_FIGURES_SQL}),
wd AS (SELECT station, count(*) AS n FROM valid WHERE calendar = '{service.WEEKDAY}' GROUP BY station),
ss AS (SELECT DISTINCT same_as AS station, s AS survey_id
       FROM (SELECT same_as, unnest(passenger_survey) AS s FROM station_feed) WHERE s IS NOT NULL),
per AS (SELECT ss.survey_id, count(*) AS stations, coalesce(sum(wd.n), 0) AS deps
        FROM ss LEFT JOIN wd ON wd.station = ss.station GROUP BY ss.survey_id)
SELECT f.survey_id, f.passengers, CAST(coalesce(per.stations, 0) AS BIGINT) AS stations,
       CAST(coalesce(per.deps, 0) AS BIGINT) AS weekday_departures,
       CASE WHEN coalesce(per.deps, 0) <> 0 THEN f.passengers / per.deps::DOUBLE END AS per_departure
FROM figures f LEFT JOIN per ON per.survey_id = f.survey_id
WHERE f.year = 2021 AND f.passengers IS NOT NULL
"""


def operator_share_by_area(figures: DataFrame, survey_areas: DataFrame) -> DataFrame:
    """Each operator's surveys, passengers and share of a municipality's ridership per year (each survey
    counted once per area)."""
    known = figures.where(F.col("passengers").isNotNull()).select("survey_id", "year", "passengers", "operator")
    per = (
        known.join(survey_areas, "survey_id")
        .groupBy("area_code", "year", "operator")
        .agg(F.count(F.lit(1)).alias("surveys"), F.sum("passengers").cast("bigint").alias("passengers"))
    )
    # After aggregation there is one row per area, year and operator, so this window is small.
    total = F.sum("passengers").over(Window.partitionBy("area_code", "year"))
    return per.withColumn("share", safe_ratio(F.col("passengers"), total))


OPERATOR_SHARE_BY_AREA_SQL = f"""{_FIG_ST},
per AS (
  SELECT a.area_code, f.year, f.operator, CAST(count(*) AS BIGINT) AS surveys, CAST(sum(f.passengers) AS BIGINT) AS passengers
  FROM figures f JOIN survey_areas a ON a.survey_id = f.survey_id
  WHERE f.passengers IS NOT NULL GROUP BY ALL)
SELECT area_code, year, operator, surveys, passengers,
       CASE WHEN sum(passengers) OVER (PARTITION BY area_code, year) <> 0
            THEN passengers / (sum(passengers) OVER (PARTITION BY area_code, year))::DOUBLE END AS share
FROM per
"""
