"""How ridership relates to train service: per railway, and where service changed from year to year."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.numbers import safe_ratio
from railpulse.plans import service
from railpulse.plans.ridership import LATEST_FIGURES_SQL, RIDERSHIP_BY_AREA_YEAR_SQL, stations_of_surveys
from railpulse.plans.stations import CURRENT_STATION_RECORDS_SQL, current_station_records
from railpulse.plans.tables import POPULATION_SQL


def service_in_force(timetable_archive: DataFrame, years: list[int]) -> DataFrame:
    """``same_as, station, year, departures``: each weekday timetable as in force at the end of each of ``years``.

    That is the issue with the latest date up to then. Issues are first reduced to the last one of each year, before
    anything is shuffled, so a station that is republished all the time weighs no more than others.
    """
    count = F.aggregate("hours", F.lit(0).cast("bigint"), lambda n, h: n + F.coalesce(h["departures"], F.lit(0)))
    issues = timetable_archive.where((F.col("calendar") == service.WEEKDAY) & (F.year("issued_on") <= max(years))).select(
        "same_as",
        F.greatest(F.year("issued_on"), F.lit(min(years))).alias("year"),
        F.struct("issued_on", "uri", "station", F.coalesce(count, F.lit(0)).alias("departures")).alias("issue"),
    )
    last = issues.groupBy("same_as", "year").agg(F.max("issue").alias("issue"))
    held = last.groupBy("same_as").agg(F.collect_list("issue").alias("issues"))  # one for each of the years at most
    each = held.select("same_as", "issues", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    in_force = F.array_max(F.filter("issues", lambda i: F.year(i["issued_on"]) <= F.col("year")))
    return each.withColumn("issue", in_force).where(F.col("issue").isNotNull()).select(
        "same_as", "issue.station", F.col("year").cast("bigint").alias("year"), "issue.departures"
    )


def service_change_impact(
    timetable_archive: DataFrame, station_feed: DataFrame, figures: DataFrame, first: int = 2017, last: int = 2021
) -> DataFrame:
    """Ridership change of surveys whose weekday departures changed from one year's end to the next.

    Beside each stands the change of all surveys with unchanged service in that year. Compared are surveys with a
    timetable in force and a figure in both years.
    """
    per_station = service_in_force(timetable_archive, list(range(first - 1, last + 1))).groupBy("station", "year").agg(
        F.sum("departures").alias("departures")
    )
    served = stations_of_surveys(station_feed).join(per_station, "station").groupBy("survey_id", "year").agg(
        F.sum("departures").alias("departures")
    )
    known = figures.where(F.col("passengers").isNotNull()).select("survey_id", "year", "passengers")
    now = served.join(known, ["survey_id", "year"])
    before = now.select(
        "survey_id", (F.col("year") + 1).alias("year"),
        F.col("departures").alias("departures_before"), F.col("passengers").alias("passengers_before"),
    )
    compared = now.join(before, ["survey_id", "year"])
    same = F.col("departures") == F.col("departures_before")
    unchanged = compared.where(same).groupBy("year").agg(F.sum("passengers").alias("now"), F.sum("passengers_before").alias("then"))
    change = lambda a, b: safe_ratio(F.col(a), F.col(b)) - 1
    # One row per year, so it is broadcast.
    return compared.where(~same).join(F.broadcast(unchanged), "year", "left").select(
        "survey_id", "year", "departures_before", "departures", "passengers_before", "passengers",
        change("passengers", "passengers_before").alias("ridership_change"),
        change("now", "then").alias("unchanged_service_change"),
    )


def ridership_by_railway(figures: DataFrame, station_feed: DataFrame, timetable_feed: DataFrame) -> DataFrame:
    """Daily passengers of each railway and year, sharing each survey's figure among the railways at its stations.

    Shares follow the weekday departures of today's timetables, and are equal where there are none. A survey without
    a station is left out, so each year's passengers add up to the figures of all others.
    """
    departures = service.weekday_departures_per_station(timetable_feed).groupBy("station").agg(F.sum("departures").alias("weight"))
    railways = current_station_records(station_feed).select(F.col("same_as").alias("station"), "railway")
    weighed = railways.join(departures, "station", "left").na.fill(0, ["weight"])
    per_railway = stations_of_surveys(station_feed).join(weighed, "station").groupBy("survey_id", "railway").agg(
        F.sum("weight").alias("weight")
    )
    # A survey's window holds the few railways that serve it.
    of_survey = Window.partitionBy("survey_id")
    total = F.sum("weight").over(of_survey)
    share = F.when(total > 0, F.col("weight") / total).otherwise(1 / F.count("*").over(of_survey))
    shares = per_railway.select("survey_id", "railway", share.alias("share"))
    known = figures.where(F.col("passengers").isNotNull()).select("survey_id", "year", "passengers")
    return known.join(shares, "survey_id").groupBy("railway", "year").agg(
        F.count("*").alias("surveys"), F.sum(F.col("passengers") * F.col("share")).alias("passengers")
    )


def least_squares(n: int, x: int, z: int, y: int, xx: int, zz: int, xz: int, xy: int, zy: int) -> tuple[float, float, float, bool]:
    """``a, b, c`` of the plane y = a + b x + c z with the least squared distance, from sums over ``n`` whole-numbered
    points, and whether ``c`` is the only one. Fractions keep this exact."""
    var_x, var_z, cov_xz = n * xx - x * x, n * zz - z * z, n * xz - x * z
    cov_xy, cov_zy = n * xy - x * y, n * zy - z * y
    spread = var_x * var_z - cov_xz * cov_xz
    if spread:
        b, c = Fraction(cov_xy * var_z - cov_zy * cov_xz, spread), Fraction(cov_zy * var_x - cov_xy * cov_xz, spread)
    elif var_x:  # passengers follow from the population, or are the same everywhere
        b, c = Fraction(cov_xy, var_x), Fraction(0)
    else:
        b, c = Fraction(0), Fraction(cov_zy, var_z or 1)
    return float((y - b * x - c * z) / n), float(b), float(c), bool(spread or (var_z and not var_x))


def daytime_population_effect(census: DataFrame, population: DataFrame, by_area_year: DataFrame, year: int = 2021) -> DataFrame:
    """How many more daytime people go with each station passenger, among municipalities with equally many residents.

    The daytime population is fitted to residents and passengers of ``year`` by least squares; ``effect`` is the share
    of passengers in it, null where the areas can't tell it from that of residents. Only nine sums reach the driver.
    """
    municipalities = census.where(F.col("area_level") == "2").select("area_code").distinct()
    rides = by_area_year.where(F.col("year") == year).select("area_code", "passengers")
    areas = (
        population.join(municipalities, "area_code", "left_semi")
        .where(F.col("daytime_population").isNotNull() & F.col("population").isNotNull())
        .join(rides, "area_code", "left")
        .select("area_code", "area_name", "daytime_population", "population", F.coalesce("passengers", F.lit(0)).alias("passengers"))
    )
    x, z, y = (F.col(c).cast("decimal(19,0)") for c in ("population", "passengers", "daytime_population"))
    sums = areas.agg(F.count("*"), *[F.sum(v) for v in (x, z, y, x * x, z * z, x * z, x * y, z * y)]).first()
    a, b, c, only = least_squares(*map(int, sums)) if sums[0] else (0.0, 0.0, 0.0, False)
    expected = F.lit(a) + F.lit(b) * F.col("population") + F.lit(c) * F.col("passengers")
    return areas.select("*", expected.alias("expected"), F.lit(c if only else None).cast("double").alias("effect"))


_SURVEYED = """surveyed AS (
  SELECT DISTINCT same_as AS station, s AS survey_id
  FROM (SELECT same_as, unnest(passenger_survey) AS s FROM station_feed) WHERE s IS NOT NULL)"""

SERVICE_CHANGE_IMPACT_SQL = f"""WITH figures AS ({LATEST_FIGURES_SQL}), {_SURVEYED},
in_force AS (
  SELECT * FROM (
    SELECT y.year, a.same_as, a.station, coalesce(list_sum(list_transform(a.hours, lambda h: h.departures)), 0) AS departures,
           row_number() OVER (PARTITION BY y.year, a.same_as ORDER BY a.issued_on DESC, a.uri DESC) AS rk
    FROM range(2016, 2022) y(year) JOIN timetable_archive a
      ON a.calendar = '{service.WEEKDAY}' AND a.issued_on <= make_date(y.year, 12, 31)) WHERE rk = 1),
served AS (
  SELECT s.survey_id, f.year, sum(f.departures) AS departures FROM surveyed s JOIN in_force f ON f.station = s.station GROUP BY ALL),
known AS (
  SELECT s.*, f.passengers FROM served s JOIN figures f ON f.survey_id = s.survey_id AND f.year = s.year
  WHERE f.passengers IS NOT NULL),
compared AS (
  SELECT n.survey_id, n.year, b.departures AS departures_before, n.departures, b.passengers AS passengers_before, n.passengers
  FROM known n JOIN known b ON b.survey_id = n.survey_id AND b.year = n.year - 1),
unchanged AS (
  SELECT year, sum(passengers) / nullif(sum(passengers_before), 0)::DOUBLE - 1 AS ratio
  FROM compared WHERE departures = departures_before GROUP BY year)
SELECT c.survey_id, c.year, CAST(c.departures_before AS BIGINT) AS departures_before, CAST(c.departures AS BIGINT) AS departures,
       c.passengers_before, c.passengers, c.passengers / nullif(c.passengers_before, 0)::DOUBLE - 1 AS ridership_change,
       u.ratio AS unchanged_service_change
FROM compared c LEFT JOIN unchanged u ON u.year = c.year WHERE c.departures <> c.departures_before
"""

RIDERSHIP_BY_RAILWAY_SQL = f"""{service._ELEMS}, figures AS ({LATEST_FIGURES_SQL}), {_SURVEYED},
weekday AS (SELECT station, count(*) AS n FROM valid WHERE calendar = '{service.WEEKDAY}' GROUP BY station),
weighed AS (
  SELECT s.survey_id, r.railway, sum(coalesce(w.n, 0)) AS weight
  FROM surveyed s JOIN ({CURRENT_STATION_RECORDS_SQL}) r ON r.same_as = s.station LEFT JOIN weekday w ON w.station = s.station
  GROUP BY ALL),
shares AS (
  SELECT survey_id, railway,
         CASE WHEN sum(weight) OVER (PARTITION BY survey_id) > 0 THEN weight / sum(weight) OVER (PARTITION BY survey_id)
              ELSE 1.0 / count(*) OVER (PARTITION BY survey_id) END AS share
  FROM weighed)
SELECT s.railway, f.year, count(*) AS surveys, CAST(sum(f.passengers * s.share) AS DOUBLE) AS passengers
FROM figures f JOIN shares s ON s.survey_id = f.survey_id WHERE f.passengers IS NOT NULL GROUP BY ALL
"""

DAYTIME_POPULATION_EFFECT_SQL = f"""
WITH areas AS (
  SELECT p.area_code, p.area_name, p.daytime_population, p.population, coalesce(r.passengers, 0) AS passengers
  FROM ({POPULATION_SQL}) p LEFT JOIN (SELECT * FROM ({RIDERSHIP_BY_AREA_YEAR_SQL}) WHERE year = 2021) r ON r.area_code = p.area_code
  WHERE p.area_code IN (SELECT area_code FROM census WHERE area_level = '2')
    AND p.daytime_population IS NOT NULL AND p.population IS NOT NULL),
-- What residents don't explain of the passengers is compared with the daytime population.
alone AS (
  SELECT *, passengers - regr_intercept(passengers, population) OVER () - regr_slope(passengers, population) OVER () * population AS rest
  FROM areas),
slope AS (SELECT regr_slope(daytime_population, rest) AS c FROM alone),
fitted AS (
  SELECT regr_slope(daytime_population - c * passengers, population) AS b,
         regr_intercept(daytime_population - c * passengers, population) AS a, any_value(c) AS c
  FROM areas, slope)
SELECT area_code, area_name, daytime_population, population, CAST(passengers AS BIGINT) AS passengers,
       a + b * population + c * passengers AS expected, c AS effect
FROM areas, fitted
"""
