"""The skew-safe neighbour operator agrees with a plain window, also when one key spans many slices."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from railpulse.operators.sequence import neighbour_in_key


def _data(spark):
    rng = random.Random(1)
    rows = [("hot", i, f"v{i}") for i in rng.sample(range(5000), 3000)]  # one key holds most rows
    rows += [(f"k{i % 17}", i, f"w{i}") for i in range(400)]
    rows += [("single", 1, "only")]
    return spark.createDataFrame(rows, "key string, t int, val string")


def test_previous_and_next_match_window(spark):
    df = _data(spark)
    w = Window.partitionBy("key").orderBy("t")
    expected = df.select("key", "t", F.lag("val").over(w).alias("p"), F.lead("val").over(w).alias("n"))
    prev = neighbour_in_key(df, "key", ["t"], ["val"], slices=7)
    nxt = neighbour_in_key(df, "key", ["t"], ["val"], direction="next", prefix="next_", slices=7)
    got = prev.join(nxt.select("key", "t", "next_val"), ["key", "t"]).select("key", "t", "prev_val", "next_val")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_hot_key_is_split_across_slices(spark):
    df = _data(spark)
    ranged = df.repartitionByRange(7, "key", "t").withColumn("s", F.spark_partition_id())
    assert ranged.where("key = 'hot'").select("s").distinct().count() > 1


def test_many_rows_with_sampled_slices_match_window(spark):
    """Enough rows for range bounds to be sampled: slices must be the same for both uses of them."""
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 1000)).alias("key"),
        F.xxhash64("id").alias("t"), F.col("id").alias("val"), F.sha2(F.col("id").cast("string"), 256).alias("other"),
    )
    for direction, shift in (("previous", F.lag), ("next", F.lead)):
        got = neighbour_in_key(df, "key", ["t"], ["val"], direction=direction, prefix="near_", slices=9)
        expected = df.withColumn("near", shift("val").over(Window.partitionBy("key").orderBy("t")))
        wrong = got.join(expected.select("key", "t", "near"), ["key", "t"]).where("not (near_val <=> near)")
        assert wrong.count() == 0 and got.count() == 300_000
