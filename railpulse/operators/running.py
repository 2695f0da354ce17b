"""Running maxima and exact quantiles of keys that may hold most of all rows.

A window over such a key would put all its rows in one task. Here rows are range-partitioned by key and order first,
which cuts a large key into slices. Each slice is worked on by itself, and what it needs to know of the slices
before it, one value per slice and key, is carried over from a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.session import ensure_checkpoint_dir


def _sliced(df: DataFrame, keys: list[str], order: str, slices: int | None) -> DataFrame:
    """``df`` with its slice number, stored so that the bounds of slices stay fixed. Rows of equal ``order`` share a slice."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    count = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(count, *keys, order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def _earlier(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def running_max(
    df: DataFrame, keys: list[str], order: str, value: str, into: str, slices: int | None = None
) -> DataFrame:
    """Add ``into``: the greatest ``value`` of all rows of the same key whose ``order`` is no later, ties included.

    Keys must not be null.
    """
    ranged = _sliced(df, keys, order, slices)
    so_far = Window.partitionBy("_slice", *keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    greatest = ranged.groupBy("_slice", *keys).agg(F.max(value).alias("_greatest"))
    carried = greatest.select("_slice", *keys, F.max("_greatest").over(_earlier(keys)).alias("_carried"))
    found = ranged.withColumn(into, F.max(value).over(so_far)).join(carried, ["_slice", *keys])
    return found.select(*df.columns, F.greatest(into, "_carried").alias(into))


def exact_quantiles(
    df: DataFrame, keys: list[str], value: str, weight: str, percents: dict[str, int], slices: int | None = None
) -> DataFrame:
    """One row per key with, for each named percentage, the smallest ``value`` that so many of its rows don't exceed.

    Each row stands for ``weight`` rows. Keys and values must not be null.
    """
    summed = df.groupBy(*keys, value).agg(F.sum(weight).alias("_n"))
    ranged = _sliced(summed, keys, value, slices)
    sizes = ranged.groupBy("_slice", *keys).agg(F.sum("_n").alias("_size"))
    carried = sizes.select(
        "_slice", *keys,
        F.coalesce(F.sum("_size").over(_earlier(keys)), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_total"),
    )
    within = Window.partitionBy("_slice", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_rank", F.sum("_n").over(within)).join(carried, ["_slice", *keys])
    reached = lambda percent: 100 * (F.col("_before") + F.col("_rank")) >= percent * F.col("_total")
    return ranked.groupBy(*keys).agg(*[F.min(F.when(reached(p), F.col(value))).alias(name) for name, p in percents.items()])
