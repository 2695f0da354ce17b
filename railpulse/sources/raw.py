"""Raw inputs: the three operator feeds and the three lookups, read with declared schemas.

Feeds may come as Parquet (the warehouse's landing format), as JSON Lines or as pretty-printed JSON
documents; lookups come as headed UTF-8 CSV. Every reader takes any number of paths, one per operator
delivery or one for a stacked delivery, and aligns them by column name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from railpulse import schemas


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; a missing column is an error."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_json_records(
    spark: SparkSession, paths: list[str], schema: T.StructType, multi_line: bool = False
) -> DataFrame:
    """Read JSON feed files with a declared schema, failing on malformed records.

    ``multi_line=False`` expects one JSON value per line (splittable, the layout to prefer for large
    feeds); ``multi_line=True`` reads each file as one document, where a top-level array yields a row per
    element. FAILFAST turns a layout mismatch into an error instead of silently producing null rows.
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("encoding", "UTF-8")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return union_by_name([reader.json(p) for p in paths])


def read_csv_text(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Read headed UTF-8 CSV files as text and select the named columns by header name.

    Columns are bound by header name, not by position, and no type is inferred, so codes keep their
    leading zeros. Quoted and non-ASCII headers are allowed.
    """
    frames = [
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .csv(p)
        .select(*columns)
        for p in paths
    ]
    return union_by_name(frames)


def read_feed(spark: SparkSession, name: str, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read one raw input from any number of deliveries.

    ``fmt`` is ``parquet``, ``jsonl`` (one record per line), ``json`` (one document per file) or ``csv``.
    """
    schema = schemas.RAW[name]
    if fmt == "parquet":
        return union_by_name([spark.read.schema(schema).parquet(p) for p in paths])
    if fmt == "jsonl":
        return read_json_records(spark, paths, schema, multi_line=False)
    if fmt == "json":
        return read_json_records(spark, paths, schema, multi_line=True)
    if fmt == "csv":
        return read_csv_text(spark, paths, schema.fieldNames())
    raise ValueError(f"unknown format {fmt!r}")


class RawTables:
    """Lazily loaded raw tables of one source folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCES:
            return load_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
