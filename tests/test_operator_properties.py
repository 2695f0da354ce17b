"""Property tests of the core operators on random, heavily skewed inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from railpulse.operators.latest import latest_by_key
from railpulse.operators.sequence import neighbour_in_key

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 30), st.integers(0, 5)),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_latest_by_key_matches_brute_force(spark, rows):
    # (key, version, payload); copies share (key, version, payload) so ties are identical rows.
    rows = [(k, v, v * 10 + p % 2) for k, v, p in rows]
    df = spark.createDataFrame(rows, "key string, version int, payload int")
    got = sorted(map(tuple, latest_by_key(df, "key", ["version", "payload"]).collect()), key=repr)
    best = {}
    for k, v, p in rows:
        if k not in best or (v, p) > best[k][1:]:
            best[k] = (k, v, p)
    assert got == sorted(best.values(), key=repr)


@SETTINGS
@given(rows=ROWS, slices=st.integers(1, 6))
def test_neighbour_in_key_matches_window(spark, rows, slices):
    unique = sorted({(k, v * 100 + p) for k, v, p in rows if k is not None})
    df = spark.createDataFrame([(k, t, f"v{t}") for k, t in unique], "key string, t int, val string")
    w = Window.partitionBy("key").orderBy("t")
    expected = df.select("key", "t", F.lag("val").over(w).alias("prev_val"))
    got = neighbour_in_key(df, "key", ["t"], ["val"], slices=slices).select("key", "t", "prev_val")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
