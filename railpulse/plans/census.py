"""Census analyses: typed long format, long-run trends, subtotal reconciliation and day/night ratios.

The census is one small fixed table (one row per area), so these jobs are cheap; they are written with
the same built-in expressions as the feed jobs so that a larger census (more areas or years) needs no
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.numbers import safe_ratio
from railpulse.functions.text import to_long
from railpulse.schemas import CENSUS_COUNT_COLUMNS

END_YEAR = 2015


def _measure_year_sex(column: str) -> tuple[str, int, str]:
    """``daytime_2015_male`` -> ('daytime', 2015, 'male'); ``resident_1990`` -> ('resident', 1990, 'all')."""
    parts = column.split("_")
    return parts[0], int(parts[1]), parts[2] if len(parts) > 2 else "all"


def census_cells(census: DataFrame) -> DataFrame:
    """One row per census row and count column: ``area_code, area_level, column_name, measure, year, sex,
    text`` (the count as written)."""
    cells = ", ".join(
        f"'{c}', '{m}', {y}, '{s}', {c}" for c in CENSUS_COUNT_COLUMNS for (m, y, s) in [_measure_year_sex(c)]
    )
    return census.selectExpr(
        "area_code",
        "area_level",
        f"stack({len(CENSUS_COUNT_COLUMNS)}, {cells}) AS (column_name, measure, year, sex, text)",
    )


def census_long(census: DataFrame) -> DataFrame:
    """One row per area, measure, year and sex whose count is an integer; ``-`` and other text give no row."""
    return (
        census_cells(census)
        .select("area_code", "measure", F.col("year").cast("int"), "sex", to_long(F.col("text")).alias("people"))
        .where(F.col("people").isNotNull())
    )


def census_population_trend(census: DataFrame) -> DataFrame:
    """Growth of daytime and resident population per municipality from its first counted year to 2015."""
    municipal = census.where(F.col("area_level") == "2").select("area_code")
    rows = census_long(census).where(F.col("sex") == "all").join(municipal, "area_code", "left_semi")
    per = rows.groupBy("area_code", "measure").agg(
        F.min("year").alias("first_year"),
        F.min_by("people", "year").alias("start_value"),
        F.max(F.when(F.col("year") == END_YEAR, F.col("people"))).alias("end_value"),
    )
    ratio = safe_ratio(F.col("end_value"), F.col("start_value"))
    return per.where(F.col("end_value").isNotNull()).select(
        "area_code",
        "measure",
        F.col("first_year").cast("int"),
        "start_value",
        "end_value",
        (ratio - 1).alias("growth"),
        F.when(
            F.col("first_year") < END_YEAR, F.pow(ratio, F.lit(1.0) / (F.lit(END_YEAR) - F.col("first_year"))) - 1
        ).alias("annual_growth"),
    )


def census_subtotal_reconciliation(census: DataFrame) -> DataFrame:
    """Compare every subtotal and the grand total with the sum of its member municipalities, per count
    column. Members of the grand total are all municipalities; members of a group subtotal share the first
    three digits of its area code."""
    cells = census_cells(census).select(
        "area_code", "area_level", "column_name", to_long(F.col("text")).alias("value")
    )
    members = cells.where(F.col("area_level") == "2")
    stats = [
        F.sum("value").alias("member_sum"),
        F.count(F.when(F.col("value").isNull(), True)).alias("missing_members"),
    ]
    by_group = members.groupBy(F.substring("area_code", 1, 3).alias("prefix"), "column_name").agg(*stats)
    overall = members.groupBy("column_name").agg(*stats)
    groups = (
        cells.where(F.col("area_level") == "1")
        .withColumn("prefix", F.substring("area_code", 1, 3))
        .join(by_group, ["prefix", "column_name"], "left")
        .drop("prefix")
    )
    totals = cells.where(F.col("area_level") == "0").join(overall, "column_name", "left")
    cols = ["area_code", "column_name", "value", "member_sum", "missing_members"]
    return (
        groups.select(*cols)
        .unionByName(totals.select(*cols))
        .select(
            "area_code",
            "column_name",
            F.col("value").alias("reported"),
            F.col("member_sum").cast("bigint"),
            F.coalesce("missing_members", F.lit(0)).cast("bigint").alias("missing_members"),
            F.coalesce(F.col("value") == F.col("member_sum"), F.lit(False)).alias("matches"),
        )
    )


def daytime_ratio_by_area(census: DataFrame) -> DataFrame:
    """Daytime-to-resident ratio of every area with both counts, classed as net inflow or outflow."""
    pop = census.select(
        "area_code",
        F.col("district").alias("area_name"),
        "area_level",
        to_long(F.col("daytime_2015")).alias("daytime_population"),
        to_long(F.col("resident_2015")).alias("population"),
    )
    ratio = safe_ratio(F.col("daytime_population"), F.col("population"))
    return (
        pop.where(F.col("daytime_population").isNotNull() & F.col("population").isNotNull())
        .select("area_code", "area_name", "area_level", "daytime_population", "population", ratio.alias("ratio"))
        .withColumn(
            "kind",
            F.when(F.col("ratio") > 1, "net_inflow")
            .when(F.col("ratio") < 1, "net_outflow")
            .when(F.col("ratio") == 1, "balanced"),
        )
    )


# Reference SQL (DuckDB) over the raw tables registered under their names.
def _int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


CENSUS_CELLS_SQL = " UNION ALL ".join(
    f"SELECT area_code, area_level, '{c}' AS column_name, '{m}' AS measure, {y} AS year, '{s}' AS sex, {c} AS text "
    "FROM census"
    for c in CENSUS_COUNT_COLUMNS
    for (m, y, s) in [_measure_year_sex(c)]
)

CENSUS_LONG_SQL = f"""
SELECT area_code, measure, CAST(year AS INTEGER) AS year, sex, {_int_sql('text')} AS people
FROM ({CENSUS_CELLS_SQL}) WHERE {_int_sql('text')} IS NOT NULL
"""

CENSUS_POPULATION_TREND_SQL = f"""
WITH l AS ({CENSUS_LONG_SQL}),
m AS (SELECT l.* FROM l WHERE sex = 'all' AND area_code IN (SELECT area_code FROM census WHERE area_level = '2')),
per AS (SELECT area_code, measure, min(year) AS first_year, arg_min(people, year) AS start_value,
               max(CASE WHEN year = 2015 THEN people END) AS end_value FROM m GROUP BY ALL)
SELECT area_code, measure, CAST(first_year AS INTEGER) AS first_year, start_value, end_value,
       CASE WHEN start_value <> 0 THEN end_value / start_value::DOUBLE - 1 END AS growth,
       CASE WHEN start_value <> 0 AND first_year < 2015
            THEN pow(end_value / start_value::DOUBLE, 1.0 / (2015 - first_year)) - 1 END AS annual_growth
FROM per WHERE end_value IS NOT NULL
"""

CENSUS_SUBTOTAL_RECONCILIATION_SQL = f"""
WITH c AS (SELECT area_code, area_level, column_name, {_int_sql('text')} AS value FROM ({CENSUS_CELLS_SQL})),
mem AS (SELECT * FROM c WHERE area_level = '2'),
sub AS (SELECT * FROM c WHERE area_level IN ('0', '1')),
j AS (
  SELECT s.area_code, s.column_name, s.value AS reported, sum(m.value) AS member_sum,
         count(m.area_code) FILTER (WHERE m.value IS NULL) AS missing_members
  FROM sub s LEFT JOIN mem m
    ON m.column_name = s.column_name AND (s.area_level = '0' OR substr(m.area_code, 1, 3) = substr(s.area_code, 1, 3))
  GROUP BY s.area_code, s.column_name, s.value)
SELECT area_code, column_name, reported, CAST(member_sum AS BIGINT) AS member_sum,
       CAST(missing_members AS BIGINT) AS missing_members, coalesce(reported = member_sum, false) AS matches
FROM j
"""

DAYTIME_RATIO_BY_AREA_SQL = f"""
WITH p AS (SELECT area_code, district AS area_name, area_level, {_int_sql('daytime_2015')} AS daytime_population,
                  {_int_sql('resident_2015')} AS population FROM census)
SELECT p.area_code, p.area_name, p.area_level, p.daytime_population, p.population,
       CASE WHEN p.population <> 0 THEN p.daytime_population / p.population::DOUBLE END AS ratio,
       CASE WHEN p.population = 0 THEN NULL
            WHEN p.daytime_population / p.population::DOUBLE > 1 THEN 'net_inflow'
            WHEN p.daytime_population / p.population::DOUBLE < 1 THEN 'net_outflow'
            ELSE 'balanced' END AS kind
FROM p
WHERE p.daytime_population IS NOT NULL AND p.population IS NOT NULL
"""
