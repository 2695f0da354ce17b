"""Continuous ingestion of the operator feeds with Structured Streaming.

Every job reads a folder of feed files as a stream with a declared schema, one file per micro-batch in
arrival order, and keeps its progress in a checkpoint folder. File sinks commit each batch exactly once, so
stopping and restarting at any point neither loses nor duplicates rows. Upserting jobs write through
``foreachBatch`` into snapshot tables with idempotent "newest wins" merges, so a batch that is replayed
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.functions.numbers import operator_of, operator_of_railway
from railpulse.plans import tables
from railpulse.plans.service import current_timetables, timetable_latest_issue
from railpulse.sources.store import SnapshotTable


def read_feed_stream(
    spark: SparkSession, name: str, source_dir: str, files_per_batch: int = 100
) -> DataFrame:
    """Stream one raw feed, stored as the file or folder of files ``<source_dir>/<name>.parquet``.

    Files come oldest first, at most ``files_per_batch`` per micro-batch, so a backlog is worked off in bounded
    batches. The pattern in the path lets a stream start from a single file as well as from a folder."""
    reader = spark.readStream.schema(schemas.RAW[name]).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet*")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_timetables(stream: DataFrame, table_path: str, checkpoint_path: str, until_caught_up: bool = True):
    """Append every departure of every arriving timetable document to the timetables table."""
    writer = (
        tables.build_timetables(stream)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        _run(query)
    return query


def ingest_passengers(stream: DataFrame, table_path: str, checkpoint_path: str, until_caught_up: bool = True):
    """Append the yearly figures of every arriving survey record to the passengers table, stored by year."""
    writer = (
        tables.build_passengers(stream)
        .writeStream.format("parquet")
        .partitionBy("year")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        _run(query)
    return query


def maintain_latest_timetables(
    stream: DataFrame, table: SnapshotTable, checkpoint_path: str, until_caught_up: bool = True
):
    """Keep the current version of every timetable id in ``table`` (schema of the timetable feed).

    Each micro-batch is merged with the stored versions, and the newest version per id is kept, so an older issue arriving late never replaces a newer one and a replayed batch is a no-op.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.commit(current_timetables(table.current().unionByName(batch)))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        _run(query)
    return query


def latest_timetables_view(table: SnapshotTable) -> DataFrame:
    """The maintained current versions in the layout of the latest-issue report."""
    return timetable_latest_issue(table.current())


UPDATE_COUNT_SCHEMA = "feed string, operator string, window_start timestamp, updates bigint"


def feed_update_events(station: DataFrame, timetable: DataFrame, survey: DataFrame) -> DataFrame:
    """``feed, operator, updated_at`` for every row of the three feeds."""
    return (
        station.select(F.lit("station").alias("feed"), operator_of(F.col("operator")).alias("operator"), "updated_at")
        .unionByName(
            timetable.select(
                F.lit("timetable").alias("feed"), operator_of_railway(F.col("railway")).alias("operator"), "updated_at"
            )
        )
        .unionByName(
            survey.select(F.lit("survey").alias("feed"), operator_of(F.col("operator")).alias("operator"), "updated_at")
        )
    )


def count_feed_updates_hourly(
    events: DataFrame, table: SnapshotTable, checkpoint_path: str, until_caught_up: bool = True
):
    """Count updates per feed, operator and UTC hour of ``updated_at``, late rows included.

    The counts are streaming state kept in the checkpoint; no watermark is set because a row must count
    however late it arrives, and the state holds one small row per feed, operator and hour. Each batch's
    changed counts replace the stored ones (update mode), which is idempotent on replay.
    """
    counts = events.groupBy("feed", "operator", F.window("updated_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("updates")
    ).select("feed", "operator", F.col("w.start").alias("window_start"), "updates")
    keys = ["feed", "operator", "window_start"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stored = table.current()
        changed = batch.select(*keys)
        kept = stored.join(changed, [stored[k].eqNullSafe(changed[k]) for k in keys], "left_anti")
        table.commit(kept.unionByName(batch.select(*table.schema.fieldNames())))

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        _run(query)
    return query


# Reference SQL (DuckDB) over the raw tables: the counts once every row has been consumed.
FEED_UPDATES_HOURLY_SQL = """
SELECT feed, operator, to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS window_start,
       CAST(count(*) AS BIGINT) AS updates FROM (
  SELECT 'station' AS feed, CASE WHEN strpos(operator, 'Operator:') > 0 THEN split_part(operator, 'Operator:', 2) END AS operator,
         updated_at FROM station_feed
  UNION ALL
  SELECT 'timetable', CASE WHEN strpos(railway, 'Railway:') > 0 THEN split_part(split_part(railway, 'Railway:', 2), '.', 1) END,
         updated_at FROM timetable_feed
  UNION ALL
  SELECT 'survey', CASE WHEN strpos(operator, 'Operator:') > 0 THEN split_part(operator, 'Operator:', 2) END,
         updated_at FROM survey_feed)
GROUP BY ALL
"""
