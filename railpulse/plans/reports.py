"""Area rankings: which municipalities have the most stations, and how ridership relates to the gap
between daytime and resident population.

``top_areas_by_stations`` and ``day_night_gap_ridership`` keep the warehouse's row grain on purpose: they
count stations-table rows and add a survey once per such row, and census subtotals compete like
municipalities. The ``distinct`` / ``dedup`` / ``municipalities`` variants correct those effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.numbers import exact_pearson_sums, pearson_from_sums
from railpulse.operators.topk import top_k
from railpulse.plans import tables


def _count_per_area(population: DataFrame, per_area: DataFrame, value: str, out: str) -> DataFrame:
    """Every population row with ``per_area[value]`` for its area code, 0 when absent."""
    return population.join(per_area, "area_code", "left").select(
        "area_code", "area_name", F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(out)
    )


def top_areas_by_stations(population: DataFrame, area_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` census areas with the most stations-table rows (``area_code, area_name, n_stations``).

    ``area_rows`` is ``area_code, survey_id, rows`` (:mod:`railpulse.plans.matching`, from the feeds or
    from a stored stations table). Rows are counted, so a station matched through several address rows,
    postal rows or surveys counts several times. Areas without stations count 0; ties go to the lower area
    code. The join with the census sees one row per area.
    """
    per_area = area_rows.groupBy("area_code").agg(F.sum("rows").alias("n"))
    ranked = _count_per_area(population, per_area, "n", "n_stations")
    return top_k(ranked, [F.desc("n_stations"), F.asc("area_code")], k)


def top_areas_by_distinct_stations(population: DataFrame, station_areas: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`top_areas_by_stations`, counting distinct station ids instead of rows; ``station_areas``
    holds the distinct ``station_id, area_code`` pairs."""
    per_area = station_areas.groupBy("area_code").agg(F.count(F.lit(1)).alias("n"))
    ranked = _count_per_area(population, per_area, "n", "n_stations")
    return top_k(ranked, [F.desc("n_stations"), F.asc("area_code")], k)


def approx_distinct_stations_by_area(population: DataFrame, station_areas: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per census area with a HyperLogLog++ sketch.

    Sketches merge map-side and are a few kilobytes per area whatever the data volume. With ``rsd=0.01`` the
    standard error is 1%, and small counts are exact in the sketch's sparse mode. Areas without stations
    get 0.
    """
    per_area = station_areas.groupBy("area_code").agg(F.approx_count_distinct("station_id", rsd).alias("n"))
    return population.join(per_area, "area_code", "left").select(
        "area_code", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("approx_stations")
    )


def station_density_by_area(census: DataFrame, population: DataFrame, station_areas: DataFrame) -> DataFrame:
    """Distinct stations per municipality and per 100,000 residents (``station_areas``: distinct
    ``station_id, area_code`` pairs)."""
    municipalities = census.where(F.col("area_level") == "2").select("area_code").distinct()
    per_area = station_areas.groupBy("area_code").agg(F.count(F.lit(1)).alias("n"))
    return (
        population.join(municipalities, "area_code", "left_semi")
        .join(per_area, "area_code", "left")
        .select(
            "area_code",
            "area_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("stations"),
            "population",
        )
        .withColumn(
            "per_100k",
            F.when(F.col("population") != 0, F.col("stations") * F.lit(100000.0) / F.col("population")),
        )
    )


def gap_ranked_areas(population: DataFrame, k: int, municipalities: DataFrame | None = None) -> DataFrame:
    """The ``k`` population rows with the largest daytime-minus-resident gap, nulls last, ties to the lower
    area code. When ``municipalities`` (``area_code``) is given only those areas compete."""
    rows = population
    if municipalities is not None:
        rows = rows.join(municipalities, "area_code", "left_semi")
    gaps = rows.select(
        "area_code", "area_name", (F.col("daytime_population") - F.col("population")).alias("population_diff")
    )
    return top_k(gaps, [F.desc_nulls_last("population_diff"), F.asc("area_code")], k)


def _ridership_of_chosen(chosen: DataFrame, area_rows: DataFrame, per_survey: DataFrame) -> DataFrame:
    """Sum ``per_survey.passengers`` over the stations rows of each chosen area (a survey's sum counts once
    per stations row); areas without any pair drop out."""
    # ``chosen`` has at most k rows, a proven bound, so it is broadcast.
    rows = area_rows.join(F.broadcast(chosen.select("area_code")), "area_code")
    paired = rows.join(per_survey, "survey_id")
    totals = paired.groupBy("area_code").agg(F.sum(F.col("rows") * F.col("passengers")).alias("total_passengers"))
    return (
        chosen.join(totals, "area_code")
        .select("area_code", "area_name", "population_diff", F.col("total_passengers").cast("bigint"))
        .orderBy(F.desc_nulls_last("population_diff"), F.asc("area_code"))
    )


def day_night_gap_ridership(
    population: DataFrame, area_rows: DataFrame, passengers: DataFrame, year: int = 2021, k: int = 10
) -> DataFrame:
    """Passengers of ``year`` over the stations rows of the ``k`` areas with the largest day/night gap.

    The top ``k`` is taken before any join, so a chosen area without a station or a figure for the year
    drops out and fewer than ``k`` rows can result. Every stations row pairs with every passengers row of its
    survey and year; passengers are first summed per survey and stations rows counted per area and survey
    (``area_rows``), and the total is the sum of their products, without materializing any pair.
    """
    chosen = gap_ranked_areas(population, k)
    per_survey = (
        passengers.where(F.col("year") == year)
        .groupBy("survey_id")
        .agg(F.sum("passengers").alias("passengers"))
    )
    return _ridership_of_chosen(chosen, area_rows, per_survey)


def day_night_gap_municipalities(
    census: DataFrame,
    population: DataFrame,
    area_rows: DataFrame,
    passengers: DataFrame,
    year: int = 2021,
    k: int = 10,
) -> DataFrame:
    """As :func:`day_night_gap_ridership`, with only municipalities (census level 2) competing."""
    municipalities = census.where(F.col("area_level") == "2").select("area_code")
    chosen = gap_ranked_areas(population, k, municipalities)
    per_survey = (
        passengers.where(F.col("year") == year)
        .groupBy("survey_id")
        .agg(F.sum("passengers").alias("passengers"))
    )
    return _ridership_of_chosen(chosen, area_rows, per_survey)


def day_night_gap_ridership_dedup(
    population: DataFrame, survey_areas: DataFrame, figures: DataFrame, year: int = 2021, k: int = 10
) -> DataFrame:
    """Gap-ranked areas with each survey's current figure for ``year`` counted once per area.

    ``figures`` is one current figure per survey and year (see
    :func:`railpulse.plans.ridership.latest_figures`); ``survey_areas`` the distinct ``survey_id, area_code``
    pairs of the stations table.
    """
    chosen = gap_ranked_areas(population, k)
    surveys = survey_areas.join(F.broadcast(chosen.select("area_code")), "area_code")
    of_year = figures.where(F.col("year") == year).select("survey_id", "passengers")
    totals = surveys.join(of_year, "survey_id").groupBy("area_code").agg(
        F.sum("passengers").alias("total_passengers")
    )
    return (
        chosen.join(totals, "area_code")
        .select("area_code", "area_name", "population_diff", F.col("total_passengers").cast("bigint"))
        .orderBy(F.desc_nulls_last("population_diff"), F.asc("area_code"))
    )


_WITH_TABLES = (
    f"WITH stations AS ({tables.STATIONS_SQL}), population AS ({tables.POPULATION_SQL}), "
    f"passengers AS ({tables.PASSENGERS_SQL})"
)

TOP_AREAS_BY_STATIONS_SQL = f"""{_WITH_TABLES}
SELECT p.area_code, p.area_name, CAST(count(s.area_code) AS BIGINT) AS n_stations
FROM population p LEFT JOIN stations s ON s.area_code = p.area_code
GROUP BY p.area_code, p.area_name
ORDER BY n_stations DESC, p.area_code
LIMIT 10
"""

TOP_AREAS_BY_DISTINCT_STATIONS_SQL = f"""{_WITH_TABLES}
SELECT p.area_code, p.area_name, CAST(count(DISTINCT s.station_id) AS BIGINT) AS n_stations
FROM population p LEFT JOIN stations s ON s.area_code = p.area_code
GROUP BY p.area_code, p.area_name
ORDER BY n_stations DESC, p.area_code
LIMIT 10
"""

DAY_NIGHT_GAP_RIDERSHIP_SQL = f"""{_WITH_TABLES},
chosen AS (
  SELECT area_code, area_name, daytime_population - population AS population_diff
  FROM population ORDER BY population_diff DESC NULLS LAST, area_code LIMIT 10)
SELECT c.area_code, c.area_name, c.population_diff, CAST(sum(ps.passengers) AS BIGINT) AS total_passengers
FROM chosen c
JOIN stations s ON s.area_code = c.area_code
JOIN passengers ps ON ps.survey_id = s.survey_id
WHERE ps.year = 2021
GROUP BY c.area_code, c.area_name, c.population_diff
ORDER BY c.population_diff DESC, c.area_code
"""

DAY_NIGHT_GAP_MUNICIPALITIES_SQL = f"""{_WITH_TABLES},
chosen AS (
  SELECT area_code, area_name, daytime_population - population AS population_diff
  FROM population WHERE area_code IN (SELECT area_code FROM census WHERE area_level = '2')
  ORDER BY population_diff DESC NULLS LAST, area_code LIMIT 10)
SELECT c.area_code, c.area_name, c.population_diff, CAST(sum(ps.passengers) AS BIGINT) AS total_passengers
FROM chosen c
JOIN stations s ON s.area_code = c.area_code
JOIN passengers ps ON ps.survey_id = s.survey_id
WHERE ps.year = 2021
GROUP BY c.area_code, c.area_name, c.population_diff
ORDER BY c.population_diff DESC, c.area_code
"""

STATION_DENSITY_BY_AREA_SQL = f"""{_WITH_TABLES}
SELECT p.area_code, p.area_name, CAST(count(DISTINCT s.station_id) AS BIGINT) AS stations, p.population,
       CASE WHEN p.population <> 0 THEN CAST(count(DISTINCT s.station_id) AS DOUBLE) * 100000.0::DOUBLE / p.population END AS per_100k
FROM population p LEFT JOIN stations s ON s.area_code = p.area_code
WHERE p.area_code IN (SELECT area_code FROM census WHERE area_level = '2')
GROUP BY p.area_code, p.area_name, p.population
"""


def _gap_dedup_sql() -> str:
    from railpulse.plans.ridership import LATEST_FIGURES_SQL

    return f"""{_WITH_TABLES},
figures AS ({LATEST_FIGURES_SQL}),
chosen AS (
  SELECT area_code, area_name, daytime_population - population AS population_diff
  FROM population ORDER BY population_diff DESC NULLS LAST, area_code LIMIT 10),
sv AS (SELECT DISTINCT c.area_code, s.survey_id FROM chosen c JOIN stations s ON s.area_code = c.area_code)
SELECT c.area_code, c.area_name, c.population_diff, CAST(sum(f.passengers) AS BIGINT) AS total_passengers
FROM chosen c JOIN sv ON sv.area_code = c.area_code JOIN figures f ON f.survey_id = sv.survey_id AND f.year = 2021
GROUP BY c.area_code, c.area_name, c.population_diff
ORDER BY c.population_diff DESC, c.area_code
"""


DAY_NIGHT_GAP_RIDERSHIP_DEDUP_SQL = _gap_dedup_sql()


def area_service_per_resident(
    census: DataFrame, population: DataFrame, station_areas: DataFrame, weekday_per_station: DataFrame
) -> DataFrame:
    """Weekday train service of every municipality relative to who lives and works there.

    ``weekday_per_station`` is ``station, hour_of_day, departures`` (see
    :func:`railpulse.plans.service.weekday_departures_per_station`). A station's municipalities are the
    distinct area codes of its stations-table rows (``station_areas``). Municipalities without service get
    0 departures.
    """
    municipalities = census.where(F.col("area_level") == "2").select("area_code")
    per_station = weekday_per_station.groupBy("station").agg(F.sum("departures").alias("departures"))
    areas = station_areas.select(F.col("station_id").alias("station"), "area_code")
    per_area = per_station.join(areas, "station").groupBy("area_code").agg(F.sum("departures").alias("d"))
    return (
        population.join(municipalities, "area_code", "left_semi")
        .join(per_area, "area_code", "left")
        .select(
            "area_code",
            "area_name",
            F.coalesce("d", F.lit(0)).cast("bigint").alias("weekday_departures"),
            "population",
            "daytime_population",
        )
        .withColumn(
            "per_1000_residents",
            F.when(F.col("population") != 0, F.col("weekday_departures") * 1000.0 / F.col("population")),
        )
        .withColumn(
            "per_1000_daytime",
            F.when(
                F.col("daytime_population") != 0, F.col("weekday_departures") * 1000.0 / F.col("daytime_population")
            ),
        )
    )


def gap_ridership_correlation(census: DataFrame, population: DataFrame, by_area_year: DataFrame) -> DataFrame:
    """Per survey year, the Pearson correlation across municipalities of ridership with the day/night gap,
    with daytime population and with resident population.

    ``by_area_year`` is the municipal ridership per year (each survey once per area). Only municipalities
    with ridership and both population counts take part. The correlation is computed from exact integer
    sums, so it is the same however the rows are partitioned.
    """
    municipalities = census.where(F.col("area_level") == "2").select("area_code")
    rows = (
        by_area_year.join(municipalities, "area_code", "left_semi")
        .join(population.select("area_code", "daytime_population", "population"), "area_code")
        .where(F.col("daytime_population").isNotNull() & F.col("population").isNotNull())
        .withColumn("gap", F.col("daytime_population") - F.col("population"))
    )
    sums = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("municipalities"),
        *exact_pearson_sums(F.col("gap"), F.col("passengers"), "gap"),
        *exact_pearson_sums(F.col("daytime_population"), F.col("passengers"), "day"),
        *exact_pearson_sums(F.col("population"), F.col("passengers"), "res"),
    )
    n = F.col("municipalities")
    return sums.select(
        "year",
        "municipalities",
        pearson_from_sums(n, "gap").alias("corr_gap"),
        pearson_from_sums(n, "day").alias("corr_daytime"),
        pearson_from_sums(n, "res").alias("corr_resident"),
    )


def _area_service_sql() -> str:
    from railpulse.plans.service import _ELEMS, WEEKDAY

    return f"""{_ELEMS},
stations AS ({tables.STATIONS_SQL}), population AS ({tables.POPULATION_SQL}),
per_station AS (SELECT station, count(*) AS d FROM valid WHERE calendar = '{WEEKDAY}' GROUP BY station),
areas AS (SELECT DISTINCT station_id AS station, area_code FROM stations),
per_area AS (SELECT a.area_code, sum(p.d) AS d FROM per_station p JOIN areas a ON a.station = p.station GROUP BY a.area_code)
SELECT p.area_code, p.area_name, CAST(coalesce(x.d, 0) AS BIGINT) AS weekday_departures, p.population, p.daytime_population,
       CASE WHEN p.population <> 0 THEN CAST(coalesce(x.d, 0) AS DOUBLE) * 1000.0::DOUBLE / p.population END AS per_1000_residents,
       CASE WHEN p.daytime_population <> 0 THEN CAST(coalesce(x.d, 0) AS DOUBLE) * 1000.0::DOUBLE / p.daytime_population END AS per_1000_daytime
FROM population p LEFT JOIN per_area x ON x.area_code = p.area_code
WHERE p.area_code IN (SELECT area_code FROM census WHERE area_level = '2')
"""


def _pearson_sql(sx: str, sxx: str, sxy: str) -> str:
    num = f"(n::HUGEINT * {sxy} - {sx} * sy)"
    dx = f"(n::HUGEINT * {sxx} - {sx} * {sx})"
    dy = "(n::HUGEINT * syy - sy * sy)"
    return f"CASE WHEN {dx} > 0 AND {dy} > 0 THEN CAST({num} AS DOUBLE) / sqrt(CAST({dx} AS DOUBLE) * CAST({dy} AS DOUBLE)) END"


def _gap_correlation_sql() -> str:
    from railpulse.plans.ridership import RIDERSHIP_BY_AREA_YEAR_SQL

    return f"""WITH r AS ({RIDERSHIP_BY_AREA_YEAR_SQL}), population AS ({tables.POPULATION_SQL}),
m AS (
  SELECT r.year, r.passengers, p.daytime_population, p.population, p.daytime_population - p.population AS gap
  FROM r JOIN population p ON p.area_code = r.area_code
  WHERE r.area_code IN (SELECT area_code FROM census WHERE area_level = '2')
    AND p.daytime_population IS NOT NULL AND p.population IS NOT NULL),
s AS (
  SELECT year, count(*) AS n,
         sum(gap::HUGEINT) AS gsx, sum(daytime_population::HUGEINT) AS dsx, sum(population::HUGEINT) AS rsx,
         sum(passengers::HUGEINT) AS sy, sum(passengers::HUGEINT * passengers) AS syy,
         sum(gap::HUGEINT * passengers) AS gsxy, sum(daytime_population::HUGEINT * passengers) AS dsxy,
         sum(population::HUGEINT * passengers) AS rsxy,
         sum(gap::HUGEINT * gap) AS gsxx, sum(daytime_population::HUGEINT * daytime_population) AS dsxx,
         sum(population::HUGEINT * population) AS rsxx
  FROM m GROUP BY year)
SELECT year, CAST(n AS BIGINT) AS municipalities,
       {_pearson_sql("gsx", "gsxx", "gsxy")} AS corr_gap,
       {_pearson_sql("dsx", "dsxx", "dsxy")} AS corr_daytime,
       {_pearson_sql("rsx", "rsxx", "rsxy")} AS corr_resident
FROM s
"""


AREA_SERVICE_PER_RESIDENT_SQL = _area_service_sql()
GAP_RIDERSHIP_CORRELATION_SQL = _gap_correlation_sql()
