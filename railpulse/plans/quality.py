"""Data quality: declarative rules over stored tables, record validation with quarantine, feed profiling,
duplicate reports and referential integrity between feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.nested import mark
from railpulse.functions.numbers import array_len
from railpulse.functions.text import trim_space
from railpulse.functions.times import is_valid_time

COMPARATORS = ("=", "!=", ">", "<")


@dataclass(frozen=True)
class Rule:
    """A quality rule: ``sql`` over registered tables returns at most one row; its ``target`` column is
    compared with ``expected`` by ``comparison`` (``=``, ``!=``, ``>`` or strictly ``<``)."""

    name: str
    table_name: str
    sql: str
    target: str
    comparison: str
    expected: float


class QualityCheckFailed(ValueError):
    """Raised by :func:`gate` with every failing rule and table; ``results`` holds the outcome of all rules."""

    def __init__(self, message: str, results: DataFrame | None = None):
        super().__init__(message)
        self.results = results


def nonempty_rules(table_names: list[str]) -> list[Rule]:
    """The default rule set: each table has more than zero rows."""
    return [Rule(t, t, f"SELECT COUNT(*) AS row_count FROM {t}", "row_count", ">", 0) for t in table_names]


def relationship_rules(name: str, child: str, key: str, parent: str, parent_key: str) -> list[Rule]:
    """``<name>_missing`` and ``<name>_repeated``: no row of ``child`` lacks a parent row, and none has several.

    Rows of both tables are counted per key before they are joined, so repeated keys don't multiply rows. A null key
    has no parent.
    """
    counted = (
        f"SELECT coalesce(sum(c.n), 0) AS n FROM (SELECT {key} AS k, COUNT(*) AS n FROM {child} GROUP BY {key}) c "
        f"LEFT JOIN (SELECT {parent_key} AS k, COUNT(*) AS n FROM {parent} GROUP BY {parent_key}) p ON p.k = c.k WHERE "
    )
    return [
        Rule(f"{name}_missing", child, counted + "p.n IS NULL", "n", "=", 0),
        Rule(f"{name}_repeated", child, counted + "p.n > 1", "n", "=", 0),
    ]


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("comparison", T.StringType()),
        T.StructField("expected", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _compare(observed, comparison: str):
    expected = F.col("expected")
    test = {
        "=": observed == expected,
        "!=": observed != expected,
        ">": observed > expected,
        "<": observed < expected,
    }[comparison]
    return F.coalesce(test, F.lit(False))


def check_rules(spark: SparkSession, tables: dict[str, DataFrame | None], rules: list[Rule]) -> DataFrame:
    """Evaluate every rule and report each outcome; evaluation never stops at the first failure.

    ``tables`` maps view names to DataFrames (``None`` for a table that could not be read). A rule whose
    SQL cannot be analysed, returns no row or a null value fails with a null ``observed``. Unknown
    comparators are rejected before any rule runs. All rules run as one Spark job; only the small result
    (one row per rule) reaches the driver.
    """
    bad = sorted({r.comparison for r in rules if r.comparison not in COMPARATORS})
    if bad:
        raise ValueError(f"unknown comparator(s) {bad}; use one of {list(COMPARATORS)}")
    for name, df in tables.items():
        if df is not None:
            df.createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)  # never let a rule read an earlier table under this name
    parts = []
    for r in rules:
        try:
            # A global aggregate over at most one row always yields exactly one row (null when none).
            observed = (
                spark.sql(r.sql)
                .select(F.col(r.target).cast("double").alias("o"))
                .limit(1)
                .agg(F.first("o").alias("observed"))
            )
        except AnalysisException:
            observed = spark.range(1).select(F.lit(None).cast("double").alias("observed"))
        parts.append(
            observed.select(
                F.lit(r.name).alias("rule"),
                F.lit(r.table_name).alias("table_name"),
                "observed",
                F.lit(r.comparison).alias("comparison"),
                F.lit(float(r.expected)).alias("expected"),
            ).withColumn("passed", _compare(F.col("observed"), r.comparison))
        )
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    try:
        rows = combined.collect()
    except Exception:  # a damaged file in one table; the others are still reported
        rows = [row for part, rule in zip(parts, rules) for row in _evaluated_alone(part, rule)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _evaluated_alone(part: DataFrame, rule: Rule) -> list[tuple]:
    """The outcome of one rule; a table that can't be read has nothing observed and fails."""
    try:
        return [tuple(row) for row in part.collect()]
    except Exception:
        return [(rule.name, rule.table_name, None, rule.comparison, float(rule.expected), False)]


def gate(results: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckFailed` naming every failing rule and table; return ``results`` otherwise."""
    failed = [(r["rule"], r["table_name"], r["observed"]) for r in results.where(~F.col("passed")).collect()]
    if failed:
        listed = ", ".join(f"{rule} on {table} (observed {obs})" for rule, table, obs in failed)
        raise QualityCheckFailed(f"{len(failed)} quality check(s) failed: {listed}", results)
    return results


def as_table_checks(results: DataFrame) -> DataFrame:
    """Rule results in the per-table layout of the non-empty checks (whole-number counts)."""
    return results.select(
        "table_name",
        F.col("observed").cast("bigint").alias("observed"),
        "comparison",
        F.col("expected").cast("bigint").alias("expected"),
        "passed",
    )


# Record validation: each validator returns (valid rows unchanged, failing rows with reason codes).
def _reasons(*checks) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def validate_station_feed(station_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check station records: ``no_title``, ``title_space``, ``bad_code``, ``no_survey``."""
    trimmed = trim_space(F.col("title"))
    no_title = F.col("title").isNull() | (trimmed == "")
    code_ok = F.coalesce(F.col("station_code").rlike(r"^[A-Z][0-9]{2}\z|^[A-Z]-[0-9]{2}\z"), F.lit(False))
    reasons = _reasons(
        ("no_title", no_title),
        ("title_space", ~no_title & (trimmed != F.col("title"))),
        ("bad_code", ~code_ok),
        ("no_survey", array_len(F.col("passenger_survey")) == 0),
    )
    checked = station_feed.withColumn("reasons", reasons)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0).select("uri", "same_as", "updated_at", "reasons")
    return valid, failing


def validate_survey_feed(survey_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check survey records: ``no_figures``, ``null_figure``, ``repeated_year``, ``negative``."""
    years = F.expr("filter(transform(surveys, x -> x.survey_year), y -> y IS NOT NULL)")
    reasons = _reasons(
        ("no_figures", array_len(F.col("surveys")) == 0),
        (
            "null_figure",
            F.coalesce(
                F.expr("exists(surveys, x -> x IS NULL OR x.survey_year IS NULL OR x.passenger_journeys IS NULL)"),
                F.lit(False),
            ),
        ),
        ("repeated_year", F.coalesce(F.size(years) > F.size(F.array_distinct(years)), F.lit(False))),
        ("negative", F.coalesce(F.expr("exists(surveys, x -> x.passenger_journeys < 0)"), F.lit(False))),
    )
    checked = survey_feed.withColumn("reasons", reasons)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0).select("uri", "same_as", "updated_at", "reasons")
    return valid, failing


def validate_address_postal(station_address: DataFrame, postal_code: DataFrame) -> DataFrame:
    """Failing lookup rows: ``bad_post`` for addresses; ``bad_zip``, ``bad_area`` and ``zip_conflict``
    (the code maps to two or more areas) for postal rows. Identical findings are listed once."""
    post = F.replace(F.col("post"), F.lit("-"), F.lit(""))
    addr = station_address.where(F.col("post").isNull() | ~post.rlike(r"^[0-9]{7}\z")).select(
        F.lit("station_address").alias("source"), F.col("station_cd").alias("row_key"), F.lit("bad_post").alias("reason")
    )
    zips = postal_code.select(
        F.lit("postal_code").alias("source"),
        F.col("zip_code").alias("row_key"),
        F.explode(
            _reasons(
                ("bad_zip", ~F.coalesce(F.col("zip_code").rlike(r"^[0-9]{7}\z"), F.lit(False))),
                ("bad_area", ~F.coalesce(F.col("area_code").rlike(r"^[0-9]{5}\z"), F.lit(False))),
            )
        ).alias("reason"),
    )
    conflicts = (
        postal_code.groupBy("zip_code")
        .agg(F.count_distinct("area_code").alias("areas"))
        .where(F.col("areas") >= 2)
        .select(F.lit("postal_code").alias("source"), F.col("zip_code").alias("row_key"), F.lit("zip_conflict").alias("reason"))
    )
    return addr.unionByName(zips).unionByName(conflicts).distinct()


def split_departures(timetable_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flattened departures split into (good rows in the timetables layout, bad rows with a reason).

    A departure is bad when its time is missing (``missing_time``) or is not ``H:MM``/``HH:MM`` with hour
    0 to 29 and minute 0 to 59 (``bad_time``). Every departure lands in exactly one output.
    """
    from railpulse.plans.tables import build_timetables

    flat = build_timetables(timetable_feed)
    good = flat.where(is_valid_time(F.col("departure_time")))
    bad = flat.where(~is_valid_time(F.col("departure_time"))).select(
        "id",
        "timetable_id",
        "station",
        "departure_time",
        F.when(F.col("departure_time").isNull(), "missing_time").otherwise("bad_time").alias("reason"),
    )
    return good, bad


# Profiling and integrity.
def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Per top-level column: row count, nulls and exact distinct non-null values (arrays and structs
    compare element by element, by a hash of their whole content)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(mark(df, c)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    entries = ", ".join(f"'{c}', _nn{i}, _d{i}" for i, c in enumerate(cols))
    return stats.selectExpr(
        f"'{name}' AS table_name", "_rows AS row_count", f"stack({len(cols)}, {entries}) AS (column_name, nn, d)"
    ).select(
        "table_name",
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("nn")).alias("nulls"),
        F.col("d").alias("distinct_values"),
    )


def feed_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every given table (see :func:`profile_table`)."""
    parts = [profile_table(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_summary(name: str, df: DataFrame) -> DataFrame:
    """Row count, distinct rows, exact copies, ids carried by several differing rows, extra versions.

    Lists are compared by a hash of their whole content, so documents are not shuffled.
    """
    distinct_rows = df.select(*[mark(df, c).alias(c) for c in df.columns]).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_uri = distinct_rows.groupBy("uri").agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
    s = per_uri.agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_uris"),
        F.count(F.when(F.col("versions") >= 2, True)).alias("repeated_ids"),
    )
    return s.select(
        F.lit(name).alias("table_name"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("exact_copies"),
        F.col("repeated_ids").cast("bigint"),
        (F.coalesce("distinct_rows", F.lit(0)) - F.col("distinct_uris")).cast("bigint").alias("extra_versions"),
    )


def duplicate_record_report(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_summary(name, df) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def survey_reference_integrity(station_feed: DataFrame, survey_feed: DataFrame) -> DataFrame:
    """Survey ids referenced by stations but never delivered (``missing_survey``), and delivered surveys
    no station references (``unreferenced``)."""
    referenced = (
        station_feed.select(F.explode("passenger_survey").alias("survey_id")).where(F.col("survey_id").isNotNull()).distinct()
    )
    delivered = survey_feed.select(F.col("same_as").alias("survey_id")).distinct()
    return (
        referenced.join(delivered, "survey_id", "left_anti")
        .withColumn("status", F.lit("missing_survey"))
        .unionByName(delivered.join(referenced, "survey_id", "left_anti").withColumn("status", F.lit("unreferenced")))
    )


def timetable_station_integrity(timetable_feed: DataFrame, station_feed: DataFrame) -> DataFrame:
    """Timetable station ids with no station record, with how many timetable rows name each."""
    per_station = timetable_feed.groupBy("station").agg(F.count(F.lit(1)).alias("timetable_rows"))
    known = station_feed.select(F.col("same_as").alias("station")).distinct()
    return per_station.join(known, "station", "left_anti")


# Reference SQL (DuckDB) over the raw tables registered under their names.
# White space as Java's Unicode-aware \s (what the Spark validator trims), spelled out for RE2.
_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

VALIDATE_STATION_FEED_SQL = f"""
WITH c AS (
  SELECT uri, same_as, updated_at, title, regexp_replace(title, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS trimmed,
         station_code, passenger_survey FROM station_feed),
r AS (
  SELECT uri, same_as, updated_at,
         list_filter([
           CASE WHEN title IS NULL OR trimmed = '' THEN 'no_title' END,
           CASE WHEN NOT (title IS NULL OR trimmed = '') AND trimmed <> title THEN 'title_space' END,
           CASE WHEN NOT coalesce(regexp_full_match(station_code, '[A-Z][0-9]{{2}}|[A-Z]-[0-9]{{2}}'), false) THEN 'bad_code' END,
           CASE WHEN coalesce(len(passenger_survey), 0) = 0 THEN 'no_survey' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT uri, same_as, updated_at, reasons FROM r WHERE len(reasons) > 0
"""

VALIDATE_SURVEY_FEED_SQL = """
WITH r AS (
  SELECT uri, same_as, updated_at,
         list_filter([
           CASE WHEN coalesce(len(surveys), 0) = 0 THEN 'no_figures' END,
           CASE WHEN coalesce(len(list_filter(surveys, lambda x: x IS NULL OR x.survey_year IS NULL OR x.passenger_journeys IS NULL)), 0) > 0
                THEN 'null_figure' END,
           CASE WHEN coalesce(len(list_filter(list_transform(surveys, lambda x: x.survey_year), lambda y: y IS NOT NULL)), 0)
                     > coalesce(len(list_distinct(list_filter(list_transform(surveys, lambda x: x.survey_year), lambda y: y IS NOT NULL))), 0)
                THEN 'repeated_year' END,
           CASE WHEN coalesce(len(list_filter(surveys, lambda x: x.passenger_journeys < 0)), 0) > 0 THEN 'negative' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM survey_feed)
SELECT uri, same_as, updated_at, reasons FROM r WHERE len(reasons) > 0
"""

VALIDATE_ADDRESS_POSTAL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'station_address' AS source, station_cd AS row_key, 'bad_post' AS reason FROM station_address
  WHERE post IS NULL OR NOT regexp_full_match(replace(post, '-', ''), '[0-9]{7}')
  UNION ALL
  SELECT 'postal_code', zip_code, 'bad_zip' FROM postal_code WHERE NOT coalesce(regexp_full_match(zip_code, '[0-9]{7}'), false)
  UNION ALL
  SELECT 'postal_code', zip_code, 'bad_area' FROM postal_code WHERE NOT coalesce(regexp_full_match(area_code, '[0-9]{5}'), false)
  UNION ALL
  SELECT 'postal_code', zip_code, 'zip_conflict' FROM postal_code GROUP BY zip_code HAVING count(DISTINCT area_code) >= 2)
"""

QUARANTINE_BAD_DEPARTURES_SQL = """
SELECT id, timetable_id, station, departure_time,
       CASE WHEN departure_time IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM (SELECT uri AS id, same_as AS timetable_id, station, d.departure_time AS departure_time
      FROM (SELECT uri, same_as, station, unnest(departures) AS d FROM timetable_feed))
WHERE NOT coalesce(regexp_full_match(departure_time, '([0-9]|[01][0-9]|2[0-9]):[0-5][0-9]'), false)
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values "
        f"FROM {table}"
        for c in columns
    )


def _duplicates_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM (SELECT uri FROM (SELECT DISTINCT * FROM {table}) GROUP BY uri HAVING count(*) >= 2)) AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(DISTINCT uri) AS BIGINT) AS extra_versions
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""


def _feed_profile_sql() -> str:
    from railpulse import schemas

    return " UNION ALL ".join(_profile_sql(name, s.fieldNames()) for name, s in schemas.RAW.items())


FEED_PROFILE_SQL = _feed_profile_sql()

DUPLICATE_RECORD_REPORT_SQL = " UNION ALL ".join(
    _duplicates_sql(t) for t in ("station_feed", "timetable_feed", "survey_feed")
)

SURVEY_REFERENCE_INTEGRITY_SQL = """
WITH r AS (SELECT DISTINCT s AS survey_id FROM (SELECT unnest(passenger_survey) AS s FROM station_feed) WHERE s IS NOT NULL),
v AS (SELECT DISTINCT same_as AS survey_id FROM survey_feed)
SELECT survey_id, 'missing_survey' AS status FROM r WHERE survey_id NOT IN (SELECT survey_id FROM v)
UNION ALL
SELECT survey_id, 'unreferenced' FROM v WHERE survey_id NOT IN (SELECT survey_id FROM r)
"""

TIMETABLE_STATION_INTEGRITY_SQL = """
SELECT station, CAST(count(*) AS BIGINT) AS timetable_rows FROM timetable_feed
WHERE station NOT IN (SELECT same_as FROM station_feed)
GROUP BY station
"""
