"""Stored warehouse tables: overwrite, partitioned overwrite, per-partition replacement, versioned
snapshots for upserts, and SQL over registered views."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse import schemas


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a stored table, so reruns never accumulate rows."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace a whole table stored with a directory per value of ``by``.

    Years absent from the new data disappear too (static overwrite). Rows are rebalanced on the partition
    columns first, so each directory gets few, well-sized files instead of one file per task and value.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Rewrite only the partitions present in ``df``; every other stored partition is left untouched."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order.

    Passing the schema keeps partition columns at their declared type (a long ``year`` would otherwise
    come back as int) and lets an empty partitioned table be read at all.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_warehouse_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{warehouse_dir.rstrip('/')}/{name}", schemas.WAREHOUSE[name])


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name relations for SQL, one session-scoped view per table."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` under their names and run ``sql`` over them."""
    register_views(spark, tables)
    return spark.sql(sql)


def sql_over_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run SQL over the four stored warehouse tables, registered as stations, timetables, population and
    passengers."""
    tables = {name: read_warehouse_table(spark, warehouse_dir, name) for name in schemas.WAREHOUSE}
    return sql_over_views(spark, tables, sql)


class CommitLog:
    """What has been committed at a place: a small table to which each commit adds one file, whole or not at all."""

    def __init__(self, spark: SparkSession, path: str, schema: str = "version long"):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def add(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)


class SnapshotTable:
    """A table whose every rewrite lands in a new version folder ``<path>/v<number>``.

    Spark cannot overwrite a folder it is reading, and an in-place overwrite that stops part way loses the
    old contents. Upserts therefore write the merged result to the next version folder and only then record
    the version in a small commit log (``<path>/_commits``, one row per commit). A version counts once it is
    in the log, so a write that stopped part way is ignored and simply redone; readers always see the newest
    committed version. Old versions are kept, which also lets a reader go back in time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def committed_versions(self) -> list[int]:
        return sorted(r.version for r in self.log.read().collect())

    def latest_version(self) -> int | None:
        return self.log.read().agg(F.max("version")).first()[0]

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def current(self) -> DataFrame:
        latest = self.latest_version()
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return read_table(self.spark, self.version_path(latest), self.schema)

    def commit(self, df: DataFrame) -> int:
        latest = self.latest_version()
        nxt = (latest or 0) + 1
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.version_path(nxt))
        self.log.add([(nxt,)])
        return nxt
