"""Incremental maintenance of stored tables from newly delivered feed rows.

Spark has no MERGE for plain Parquet, so each upsert computes the merged table from the stored snapshot
and the new batch and commits it as the next snapshot version (see
:class:`railpulse.sources.store.SnapshotTable`). Every merge here is a "newest wins" or set-union
aggregate, so it does not depend on batch boundaries or arrival order, and re-applying a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.operators.sequence import neighbour_in_key
from railpulse.plans.service import current_timetables
from railpulse.sources.store import SnapshotTable


def timetable_store(spark: SparkSession, path: str) -> SnapshotTable:
    """Stored current timetables: one row per timetable id, the winning document kept whole."""
    return SnapshotTable(spark, path, schemas.TIMETABLE_FEED)


def merge_timetables(stored: SnapshotTable, batch: DataFrame) -> int:
    """Upsert timetable documents: per timetable id the newest issue (``issued_on``, then ``updated_at``,
    then ``uri``) wins, and its departures replace all stored departures of that id. Returns the committed
    version."""
    merged = current_timetables(stored.current().unionByName(batch.select(*schemas.TIMETABLE_FEED.fieldNames())))
    return stored.commit(merged)


def stored_departures(stored: SnapshotTable) -> DataFrame:
    """The stored timetables as one row per departure with its 1-based position in service order."""
    return stored.current().select(
        F.col("same_as").alias("timetable_id"), "uri", "station", F.posexplode("departures").alias("pos", "d")
    ).select(
        "timetable_id",
        (F.col("pos") + 1).cast("int").alias("seq_no"),
        F.col("uri").alias("id"),
        "station",
        F.col("d.departure_time").alias("departure_time"),
        F.col("d.train_type").alias("train_type"),
    )


STATION_VERSION_COLUMNS = ["same_as", "uri", "updated_at", "title", "station_code", "railway", "passenger_survey"]


def station_version_store(spark: SparkSession, path: str) -> SnapshotTable:
    """Stored distinct versions of station records, the source of the station dimension."""
    schema = schemas.T.StructType([schemas.STATION_FEED[c] for c in STATION_VERSION_COLUMNS])
    return SnapshotTable(spark, path, schema)


def merge_station_versions(stored: SnapshotTable, batch: DataFrame) -> int:
    """Add the batch's station versions that are not stored yet (a version is ``same_as, uri,
    updated_at``); returns the committed version."""
    current = stored.current()
    new = (
        batch.select(*STATION_VERSION_COLUMNS)
        .dropDuplicates(["same_as", "uri", "updated_at"])
        .join(current.select("same_as", "uri", "updated_at"), ["same_as", "uri", "updated_at"], "left_anti")
    )
    return stored.commit(current.unionByName(new))


DIMENSION_SCHEMA = schemas.T.StructType(
    [
        schemas.T.StructField("station_id", schemas.S),
        schemas.T.StructField("title", schemas.S),
        schemas.T.StructField("station_code", schemas.S),
        schemas.T.StructField("passenger_survey", schemas.T.ArrayType(schemas.S)),
        schemas.T.StructField("updated_at", schemas.T.TimestampType()),
        schemas.T.StructField("first_seen", schemas.T.TimestampType()),
        schemas.T.StructField("versions", schemas.L),
    ]
)


def station_dimension_store(spark: SparkSession, path: str) -> SnapshotTable:
    """The stored station dimension (one row per station id)."""
    return SnapshotTable(spark, path, DIMENSION_SCHEMA)


def merge_station_updates(versions: SnapshotTable, dimension: SnapshotTable, batch: DataFrame) -> int:
    """Merge delivered station records: add their new versions, then store the dimension derived from all
    versions. The versions are the source of truth; if a run stops between the two commits, the next merge
    (or a re-applied batch) brings the dimension up to date. Returns the dimension's committed version."""
    merge_station_versions(versions, batch)
    return dimension.commit(station_dimension(versions.current()))


HISTORY_SCHEMA = schemas.T.StructType(
    [
        schemas.T.StructField("station_id", schemas.S),
        schemas.T.StructField("uri", schemas.S),
        schemas.T.StructField("title", schemas.S),
        schemas.T.StructField("station_code", schemas.S),
        schemas.T.StructField("passenger_survey", schemas.T.ArrayType(schemas.S)),
        schemas.T.StructField("valid_from", schemas.T.TimestampType()),
        schemas.T.StructField("valid_to", schemas.T.TimestampType()),
        schemas.T.StructField("is_current", schemas.T.BooleanType()),
    ]
)


def station_history_store(spark: SparkSession, path: str) -> SnapshotTable:
    """The stored type-2 station history."""
    return SnapshotTable(spark, path, HISTORY_SCHEMA)


def merge_station_history(versions: SnapshotTable, history: SnapshotTable, batch: DataFrame) -> int:
    """Add the batch's new station versions and store the history they imply: a new version closes the
    interval of the one before it, and a late version takes its place by time. The history is derived from
    every distinct version (not from earlier kept intervals), because a late row can split an interval that
    an earlier run had merged. Returns the history's committed version."""
    merge_station_versions(versions, batch)
    return history.commit(station_history(versions.current()))


def station_dimension(versions: DataFrame) -> DataFrame:
    """One row per station id: fields of its newest version (``updated_at``, then ``uri``), when it was first
    seen and how many distinct versions were delivered. A single aggregate that combines map-side."""
    return versions.groupBy(F.col("same_as").alias("station_id")).agg(
        F.max_by(
            F.struct("title", "station_code", "passenger_survey", "updated_at"), F.struct("updated_at", "uri")
        ).alias("cur"),
        F.min("updated_at").alias("first_seen"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "station_id",
        "cur.title",
        "cur.station_code",
        "cur.passenger_survey",
        "cur.updated_at",
        "first_seen",
        "versions",
    )


def station_history(station_feed: DataFrame) -> DataFrame:
    """Type-2 history: one validity interval per distinct version of each station id.

    Distinct rows of an id are walked by ``updated_at`` then ``uri``; a row whose title, code, railway and
    surveys all equal the previous row's is not a new version. Previous and next rows are found with
    :func:`railpulse.operators.sequence.neighbour_in_key`, so a station with very many deliveries is spread
    over many tasks.
    """
    attrs = ["title", "station_code", "railway", "passenger_survey"]
    order = ["updated_at", "uri"]
    rows = station_feed.select(*STATION_VERSION_COLUMNS).distinct().withColumn("_row", F.lit(True))
    with_prev = neighbour_in_key(rows, "same_as", order, attrs + ["_row"])
    unchanged = None
    for a in attrs:
        cond = F.col(a).eqNullSafe(F.col(f"prev_{a}"))
        unchanged = cond if unchanged is None else unchanged & cond
    kept = with_prev.where(F.col("prev__row").isNull() | ~unchanged).select(*STATION_VERSION_COLUMNS)
    closed = neighbour_in_key(kept, "same_as", order, ["updated_at"], direction="next", prefix="next_")
    return closed.select(
        F.col("same_as").alias("station_id"),
        "uri",
        "title",
        "station_code",
        "passenger_survey",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        F.col("next_updated_at").isNull().alias("is_current"),
    )


# Reference SQL (DuckDB) over the raw tables registered under their names.
STATION_DIMENSION_SQL = """
WITH v AS (SELECT same_as, count(DISTINCT (uri, updated_at)) AS versions, min(updated_at) AS first_seen
           FROM station_feed GROUP BY same_as),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY same_as ORDER BY updated_at DESC, uri DESC) AS rk
                       FROM station_feed) WHERE rk = 1)
SELECT cur.same_as AS station_id, cur.title, cur.station_code, cur.passenger_survey, cur.updated_at, v.first_seen,
       CAST(v.versions AS BIGINT) AS versions
FROM cur JOIN v ON v.same_as = cur.same_as
"""

STATION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT same_as, uri, updated_at, title, station_code, railway, passenger_survey FROM station_feed),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(title) OVER w AS pt, lag(station_code) OVER w AS pc,
         lag(railway) OVER w AS pr, lag(passenger_survey) OVER w AS ps
  FROM d WINDOW w AS (PARTITION BY same_as ORDER BY updated_at, uri)),
k AS (
  SELECT * FROM o WHERE rn = 1 OR NOT (title IS NOT DISTINCT FROM pt AND station_code IS NOT DISTINCT FROM pc
                                       AND railway IS NOT DISTINCT FROM pr AND passenger_survey IS NOT DISTINCT FROM ps))
SELECT same_as AS station_id, uri, title, station_code, passenger_survey, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY same_as ORDER BY updated_at, uri) AS valid_to,
       lead(updated_at) OVER (PARTITION BY same_as ORDER BY updated_at, uri) IS NULL AS is_current
FROM k
"""

CURRENT_DEPARTURES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY same_as ORDER BY issued_on DESC, updated_at DESC, uri DESC) AS rk
                 FROM timetable_feed) WHERE rk = 1)
SELECT same_as AS timetable_id, CAST(pos AS INTEGER) AS seq_no, uri AS id, station, d.departure_time AS departure_time,
       d.train_type AS train_type
FROM (SELECT same_as, uri, station, unnest(departures) AS d, unnest(range(1, coalesce(len(departures), 0) + 1)) AS pos FROM cur)
"""
