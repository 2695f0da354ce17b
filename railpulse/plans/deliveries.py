"""What the delivery log tells: how late rows arrive, what a daily run takes in, and how reports were restated."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.nested import pack_records, unpack_records
from railpulse.operators.latest import latest_by_key
from railpulse.operators.running import exact_quantiles, running_max
from railpulse.plans.ridership import figure_of_year
from railpulse.plans.tables import STATIONS_SQL

DAY = 24 * 3600 * 1_000_000
#: The first of each month from February 2022 to January 2023.
MONTH_STARTS = [dt.datetime(2022 + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in range(1, 13)]


def feed_delivery_lag(delivery_log: DataFrame) -> DataFrame:
    """Seconds from publication to arrival per feed and operator, and how far rows arrive out of order.

    ``lateness`` is how far a row's publication lies behind the newest one that had arrived by then: what a stream's
    watermark must allow for. Every receipt with a known arrival counts.
    """
    keys = ["feed", "operator"]
    arrived, published = F.unix_micros("received_at").alias("arrived"), F.unix_micros("updated_at").alias("published")
    # Both measures depend on the two times only, so equal receipts are added up first.
    receipts = (
        delivery_log.where(F.col("received_at").isNotNull()).select(*keys, arrived, published)
        .groupBy(*keys, "arrived", "published").agg(F.count("*").alias("n"))
    )
    measured = running_max(receipts, keys, "arrived", "published", "newest").select(
        *keys, "n", (F.col("arrived") - F.col("published")).alias("lag"), (F.col("newest") - F.col("published")).alias("lateness")
    )
    totals = measured.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.max("lag").alias("lag_max"), F.max("lateness").alias("lateness_max")
    )
    lag = exact_quantiles(measured, keys, "lag", "n", {"lag_median": 50, "lag_p99": 99})
    lateness = exact_quantiles(measured, keys, "lateness", "n", {"lateness_p99": 99})
    seconds = ["lag_median", "lag_p99", "lag_max", "lateness_p99", "lateness_max"]
    return totals.join(lag, keys).join(lateness, keys).select(*keys, "rows", *[(F.col(c) / 1e6).alias(c) for c in seconds])


def with_arrival(rows: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Add ``arrived_at`` to feed rows (``feed``, ``uri``, ``updated_at``): their earliest recorded arrival, or else
    their time of publication."""
    key = ["feed", "uri", "updated_at"]
    known = delivery_log.where(F.col("received_at").isNotNull()).groupBy(*key).agg(F.min("received_at").alias("received_at"))
    arrived = F.coalesce("received_at", "updated_at").alias("arrived_at")
    return rows.join(known, key, "left").select(*rows.columns, arrived)


def run_of(arrived_at: Column, hour: int = 7) -> Column:
    """The first daily run, at ``hour`` UTC, after a row arrived."""
    shift = hour * 3600 * 1_000_000
    since = F.unix_micros(arrived_at) - shift
    return F.timestamp_micros(since - F.pmod(since, F.lit(DAY)) + DAY + shift)


def daily_run_changes(
    station_feed: DataFrame, timetable_feed: DataFrame, survey_feed: DataFrame, delivery_log: DataFrame, hour: int = 7
) -> DataFrame:
    """Rows that each daily run took in per feed, and how many current records it added, replaced or left alone.

    The newest row of an id is current: by publication, for timetables by date of issue first. A run replaces it if
    the newest row that it brings is newer than all rows before.
    """
    version = lambda feed, df, issued: df.select(
        F.lit(feed).alias("feed"), "same_as", issued.alias("issued_on"), "updated_at", "uri"
    )
    none = F.lit(None).cast("date")
    feeds = [version("station", station_feed, none), version("timetable", timetable_feed, F.col("issued_on")),
             version("survey", survey_feed, none)]
    rows = with_arrival(reduce(DataFrame.unionByName, feeds).distinct(), delivery_log)
    # One row per id and run remains, so the window below is no longer than the number of runs.
    taken = rows.groupBy("feed", "same_as", run_of(F.col("arrived_at"), hour).alias("run_at")).agg(
        F.count("*").alias("n"), F.max(F.struct("issued_on", "updated_at", "uri")).alias("newest")
    )
    before = Window.partitionBy("feed", "same_as").orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    told = taken.withColumn("current", F.max("newest").over(before))
    new, replaced = F.col("current").isNull(), F.col("newest") > F.col("current")
    return told.groupBy("run_at", "feed").agg(
        F.sum("n").alias("rows"), F.count_if(new).alias("new_ids"), F.count_if(replaced).alias("changed_ids"),
        F.count_if(~new & ~replaced).alias("unchanged_ids"),
    )


def ridership_restatements(
    survey_feed: DataFrame, delivery_log: DataFrame, survey_areas: DataFrame, year: int = 2021,
    as_ofs: list[dt.datetime] = MONTH_STARTS,
) -> DataFrame:
    """Each area's passengers of ``year`` as known at each of ``as_ofs``, and what changed since the one before.

    ``added`` are the figures of surveys that had none, ``revised`` is the change of those that had one. Only changes
    of a survey's figure are added up, never the whole report for each date.
    """
    dates = F.array(*[F.lit(d) for d in sorted(as_ofs)])
    rows = survey_feed.select(
        F.lit("survey").alias("feed"), "same_as", "uri", "updated_at", figure_of_year(year).alias("passengers")
    )
    known = with_arrival(rows, delivery_log).withColumn("as_of", F.get(F.filter(dates, lambda d: d > F.col("arrived_at")), F.lit(0)))
    newest = known.where(F.col("as_of").isNotNull()).groupBy("same_as", "as_of").agg(
        F.max(F.struct("updated_at", "uri", "passengers")).alias("newest")
    )
    # At most one row per survey and date from here on.
    by_survey = Window.partitionBy("same_as").orderBy("as_of")
    held = newest.withColumn("held", F.max("newest").over(by_survey)["passengers"])
    steps = held.withColumn("before", F.lag("held").over(by_survey)).where(~F.col("held").eqNullSafe(F.col("before")))
    had, has = F.col("before").isNotNull(), F.col("held").isNotNull()
    changes = steps.join(survey_areas, steps["same_as"] == survey_areas["survey_id"]).groupBy("area_code", "as_of").agg(
        F.sum(F.when(~had, F.col("held")).otherwise(0)).alias("added"),
        F.sum(F.when(had, F.coalesce("held", F.lit(0)) - F.col("before")).otherwise(0)).alias("revised"),
        F.sum(has.cast("int") - had.cast("int")).alias("surveys"),
    )
    every = changes.select("area_code").distinct().select("area_code", F.explode(dates).alias("as_of"))
    full = every.join(changes, ["area_code", "as_of"], "left").na.fill(0, ["added", "revised", "surveys"])
    by_area = Window.partitionBy("area_code").orderBy("as_of")
    total = full.withColumn("passengers", F.sum(F.col("added") + F.col("revised")).over(by_area)).withColumn(
        "now", F.sum("surveys").over(by_area)
    )
    return total.where((F.col("now") > 0) | (F.col("now") - F.col("surveys") > 0)).select(
        "area_code", "as_of", "passengers", "added", "revised"
    )


#: What makes a row of a feed the current one of its id: the greatest of these.
CURRENT_BY = {
    "station": ["updated_at", "uri"], "timetable": ["issued_on", "updated_at", "uri"], "survey": ["updated_at", "uri"],
}


def withdraw_files(feeds: dict[str, DataFrame], delivery_log: DataFrame, files: Column, store_dir: str) -> DataFrame:
    """Take back the rows that came in faulty ``files`` only, and store each feed's current records without them.

    ``feeds`` maps ``station``, ``timetable`` and ``survey`` to their rows, ``files`` is a condition on the log's
    columns. A row stays if any of its receipts names another file or none. ``<store_dir>/<feed>`` gets one record
    per id, ``<store_dir>/withdrawn`` the keys of the rows taken back. The feeds themselves stay as delivered, so a
    later call names all files that are to be left out; repeating a call stores the same records again.

    Returns one row per id whose current row was withdrawn, with the row that took its place, if any.
    """
    spark, key = delivery_log.sparkSession, ["uri", "updated_at"]
    only_there = F.bool_and(F.coalesce(files, F.lit(False)))
    gone = delivery_log.groupBy("feed", *key).agg(only_there.alias("gone")).where("gone").drop("gone")
    gone.write.mode("overwrite").parquet(f"{store_dir}/withdrawn")
    gone = spark.read.schema(gone.schema).parquet(f"{store_dir}/withdrawn")
    reports = []
    for feed, rows in feeds.items():
        withdrawn = gone.where(F.col("feed") == feed).select(*key)
        # Only the keys are held in memory for the join, and documents are compressed, so they are shuffled in little space.
        staying = pack_records(rows).join(withdrawn.hint("shuffle_hash"), key, "left_anti").select(*rows.columns)
        current = unpack_records(latest_by_key(staying, "same_as", CURRENT_BY[feed]), rows.schema)
        current.write.mode("overwrite").parquet(f"{store_dir}/{feed}")
        restored = spark.read.schema(rows.schema).parquet(f"{store_dir}/{feed}").select(
            "same_as", F.col("uri").alias("restored_uri"), F.col("updated_at").alias("restored_updated_at")
        )
        before = latest_by_key(rows, "same_as", CURRENT_BY[feed], key).join(withdrawn, key, "left_semi")
        reports.append(before.join(restored, "same_as", "left").select(
            F.lit(feed).alias("feed"), F.col("same_as").alias("id"), F.col("uri").alias("withdrawn_uri"),
            F.col("updated_at").alias("withdrawn_updated_at"), "restored_uri", "restored_updated_at",
        ))
    return reduce(DataFrame.unionByName, reports)


FEED_DELIVERY_LAG_SQL = """
WITH received AS (
  SELECT feed, operator, epoch_us(received_at) - epoch_us(updated_at) AS lag,
         epoch_us(max(updated_at) OVER (PARTITION BY feed, operator ORDER BY received_at RANGE UNBOUNDED PRECEDING))
           - epoch_us(updated_at) AS lateness
  FROM delivery_log WHERE received_at IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY feed, operator) AS n,
         row_number() OVER (PARTITION BY feed, operator ORDER BY lag) AS by_lag,
         row_number() OVER (PARTITION BY feed, operator ORDER BY lateness) AS by_lateness
  FROM received)
SELECT feed, operator, count(*) AS rows, min(lag) FILTER (100 * by_lag >= 50 * n) / 1e6 AS lag_median,
       min(lag) FILTER (100 * by_lag >= 99 * n) / 1e6 AS lag_p99, max(lag) / 1e6 AS lag_max,
       min(lateness) FILTER (100 * by_lateness >= 99 * n) / 1e6 AS lateness_p99, max(lateness) / 1e6 AS lateness_max
FROM ranked GROUP BY feed, operator
"""

_ARRIVED = """
received AS (SELECT feed, uri, updated_at, min(received_at) AS received_at FROM delivery_log GROUP BY ALL)"""

DAILY_RUN_CHANGES_SQL = f"""WITH {_ARRIVED},
versions AS (
  SELECT DISTINCT 'station' AS feed, same_as, DATE '1970-01-01' AS issued_on, updated_at, uri FROM station_feed UNION ALL
  SELECT DISTINCT 'timetable', same_as, issued_on, updated_at, uri FROM timetable_feed UNION ALL
  SELECT DISTINCT 'survey', same_as, DATE '1970-01-01', updated_at, uri FROM survey_feed),
taken AS (
  SELECT v.*, date_trunc('day', coalesce(r.received_at, v.updated_at) - INTERVAL 7 HOUR) + INTERVAL 31 HOUR AS run_at
  FROM versions v LEFT JOIN received r ON r.feed = v.feed AND r.uri = v.uri AND r.updated_at = v.updated_at),
ranked AS (
  -- The place of each version among all of its id, so that the current one is the highest so far.
  SELECT *, row_number() OVER (PARTITION BY feed, same_as ORDER BY issued_on, updated_at, uri) AS place FROM taken),
runs AS (SELECT feed, same_as, run_at, count(*) AS n, max(place) AS newest FROM ranked GROUP BY ALL),
told AS (
  SELECT *, max(newest) OVER (PARTITION BY feed, same_as ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
  FROM runs)
SELECT run_at, feed, CAST(sum(n) AS BIGINT) AS rows, count(*) FILTER (held IS NULL) AS new_ids,
       count(*) FILTER (newest > held) AS changed_ids, count(*) FILTER (newest < held) AS unchanged_ids
FROM told GROUP BY run_at, feed
"""

# The report is made anew for each date, from all that was known then.
RIDERSHIP_RESTATEMENTS_SQL = f"""WITH {_ARRIVED}, stations AS ({STATIONS_SQL}),
survey_areas AS (SELECT DISTINCT survey_id, area_code FROM stations WHERE survey_id IS NOT NULL),
known AS (
  SELECT s.*, coalesce(r.received_at, s.updated_at) AS arrived_at
  FROM survey_feed s LEFT JOIN received r ON r.feed = 'survey' AND r.uri = s.uri AND r.updated_at = s.updated_at),
dates AS (SELECT m, CAST(TIMESTAMP '2022-01-01' + to_months(CAST(m AS INTEGER)) AS TIMESTAMPTZ) AS as_of FROM range(0, 13) t(m)),
current AS (
  SELECT * FROM (
    SELECT d.m, d.as_of, k.same_as, k.surveys,
           row_number() OVER (PARTITION BY d.m, k.same_as ORDER BY k.updated_at DESC, k.uri DESC) AS rk
    FROM dates d JOIN known k ON k.arrived_at < d.as_of WHERE d.m > 0) WHERE rk = 1),
figures AS (
  SELECT m, same_as, list_last(list_filter(surveys, lambda x: x.survey_year = 2021)).passenger_journeys AS figure FROM current),
pairs AS (
  SELECT d.m, d.as_of, a.area_code, now.figure AS now, before.figure AS before
  FROM dates d CROSS JOIN survey_areas a
  LEFT JOIN figures now ON now.m = d.m AND now.same_as = a.survey_id
  LEFT JOIN figures before ON before.m = d.m - 1 AND before.same_as = a.survey_id
  WHERE d.m > 0)
SELECT area_code, as_of, CAST(coalesce(sum(now), 0) AS BIGINT) AS passengers,
       CAST(coalesce(sum(now) FILTER (before IS NULL), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(coalesce(now, 0) - before) FILTER (before IS NOT NULL), 0) AS BIGINT) AS revised
FROM pairs WHERE now IS NOT NULL OR before IS NOT NULL GROUP BY area_code, as_of
"""

# All rows of an id are ranked twice: with the withdrawn ones, and without them.
WITHDRAW_DELIVERY_SQL = """
WITH versions AS (
  SELECT DISTINCT 'station' AS feed, same_as, DATE '1970-01-01' AS issued_on, updated_at, uri FROM station_feed UNION ALL
  SELECT DISTINCT 'timetable', same_as, issued_on, updated_at, uri FROM timetable_feed UNION ALL
  SELECT DISTINCT 'survey', same_as, DATE '1970-01-01', updated_at, uri FROM survey_feed),
told AS (
  SELECT v.*, EXISTS (SELECT 1 FROM delivery_log d WHERE d.feed = v.feed AND d.uri = v.uri AND d.updated_at = v.updated_at)
    AND NOT EXISTS (
      SELECT 1 FROM delivery_log d WHERE d.feed = v.feed AND d.uri = v.uri AND d.updated_at = v.updated_at
      AND (d.file_name IS NULL OR NOT (contains(d.file_name, '/2022-04-') OR contains(d.file_name, '/2022-05-')))) AS gone
  FROM versions v),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, same_as ORDER BY issued_on DESC, updated_at DESC, uri DESC) AS place,
         row_number() OVER (PARTITION BY feed, same_as, gone ORDER BY issued_on DESC, updated_at DESC, uri DESC) AS place_alike
  FROM told)
SELECT w.feed, w.same_as AS id, w.uri AS withdrawn_uri, w.updated_at AS withdrawn_updated_at,
       r.uri AS restored_uri, r.updated_at AS restored_updated_at
FROM ranked w LEFT JOIN ranked r ON r.feed = w.feed AND r.same_as = w.same_as AND NOT r.gone AND r.place_alike = 1
WHERE w.gone AND w.place = 1
"""
