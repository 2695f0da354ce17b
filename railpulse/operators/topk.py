"""Deterministic top-k, overall and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; callers end ``order`` with a unique tie-break.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps its own best ``k`` and only
    those are merged, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    A ``row_number() <= k`` filter lets Spark insert a partial WindowGroupLimit before the shuffle, so every
    input partition forwards at most ``k`` rows per group: a group holding most of the data costs no more
    shuffle than a small one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
