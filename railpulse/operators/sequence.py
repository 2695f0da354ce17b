"""Previous or next row within a key, without sending a whole key to one task.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one task; a key holding a large share
of the data (a timetable republished constantly) then dominates the job. Here rows are first
range-partitioned on ``(key, order...)``, which cuts a hot key into many contiguous slices. ``lag``/``lead``
runs within each ``(slice, key)`` group, and the one row per group whose neighbour lies in another slice is
completed from a small boundary table holding, per ``(slice, key)``, its first and last row. Every window
involved is bounded: by a slice's size, or by the number of slices one key spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.session import ensure_checkpoint_dir


def neighbour_in_key(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    direction: str = "previous",
    prefix: str = "prev_",
    slices: int | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for every ``c`` in ``carry``: the value of the previous (or, with
    ``direction="next"``, the following) row of the same ``key`` by ``order``; null at the key's edge.

    ``order`` must make rows of a key unique. The input is cut into ``slices`` ranges of rows, by default as
    many as the session has shuffle partitions, so a key of any size is spread over tasks.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    spark = df.sparkSession
    # Range bounds are sampled anew each time a range partitioning runs. Storing the rows with their slice fixes
    # the bounds for both uses below (callers pass narrow rows: keys and a few columns).
    ensure_checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()

    backward = direction == "previous"
    shift = F.lag if backward else F.lead
    local_w = Window.partitionBy("_slice", key).orderBy(*order)
    edge = F.row_number().over(
        local_w if backward else Window.partitionBy("_slice", key).orderBy(*[F.desc(c) for c in order])
    )
    local = ranged.select(
        "*", *[shift(c).over(local_w).alias(f"_n_{c}") for c in carry], (edge == 1).alias("_at_edge")
    )

    payload = F.struct(*[F.col(c) for c in carry])
    ordering = F.struct(*[F.col(c) for c in order])
    # The row a neighbouring slice needs from this (slice, key) group: its last row going forward, its first
    # row going backward. Grouping ``local`` reuses its (slice, key) partitioning, so no new shuffle.
    pick = F.max_by(payload, ordering) if backward else F.min_by(payload, ordering)
    ends = local.groupBy("_slice", key).agg(pick.alias("_end"))
    across = ends.select(
        "_slice", key, shift("_end").over(Window.partitionBy(key).orderBy("_slice")).alias("_other")
    )
    joined = local.join(across, ["_slice", key], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_at_edge"), F.col("_other")[c]).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}")
            for c in carry
        ],
    )
