"""Where each raw input comes from: a small spec mapping raw table names to a format and paths.

Formats: ``parquet``, ``jsonl`` and ``json`` (records already in the raw-table columns), ``csv`` (headed
text lookups), ``published-jsonl`` / ``published-json`` (operator JSON-LD feeds) and ``published-csv``
(the bilingual census file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse import schemas
from railpulse.sources import published, raw


def read_input(spark: SparkSession, name: str, fmt: str, paths: list[str]) -> DataFrame:
    if fmt == "published-jsonl":
        return published.read_published_feed(spark, name, paths, multi_line=False)
    if fmt == "published-json":
        return published.read_published_feed(spark, name, paths, multi_line=True)
    if fmt == "published-csv":
        if name != "census":
            raise ValueError("only the census is published as bilingual CSV")
        return published.read_census_csv(spark, paths)
    return raw.read_feed(spark, name, paths, fmt)


def read_inputs(spark: SparkSession, spec: dict[str, dict]) -> dict[str, DataFrame]:
    """All six raw inputs from ``{name: {"format": ..., "paths": [...]}}``; every raw table is required."""
    missing = [n for n in schemas.RAW if n not in spec]
    if missing:
        raise ValueError(f"input spec lacks {missing}")
    return {n: read_input(spark, n, spec[n]["format"], list(spec[n]["paths"])) for n in schemas.RAW}
