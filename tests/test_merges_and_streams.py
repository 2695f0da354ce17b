"""Incremental merges, station history and streaming ingestion with restarts."""

import glob
import os
import shutil

from railpulse import jobs, schemas
from railpulse.plans import merges, service, tables
from railpulse.sources import store
from railpulse.streaming import ingest
from tests.rows import frame, station, timetable, ts


def _stations(spark):
    return frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "Old", ["a"], at=ts(1)),
            station("u1", "S1", "Old", ["a"], at=ts(1)),  # exact copy
            station("u2", "S1", "New", ["a", "b"], at=ts(9)),
            station("u3", "S1", "Late but older", ["a"], at=ts(5)),
            station("u4", "S2", None, None, at=ts(2)),
        ],
    )


def test_station_dimension_is_independent_of_batches_and_idempotent(spark, scratch):
    feed = _stations(spark)
    whole = merges.station_version_store(spark, f"{scratch}/whole")
    merges.merge_station_versions(whole, feed)
    expected = sorted(map(tuple, merges.station_dimension(whole.current()).collect()))
    parts = merges.station_version_store(spark, f"{scratch}/parts")
    for uri in ["u2", "u4", "u3", "u1", "u2"]:  # any order, one batch re-applied
        merges.merge_station_versions(parts, feed.where(f"uri = '{uri}'"))
    got = sorted(map(tuple, merges.station_dimension(parts.current()).collect()))
    assert got == expected
    s1 = [r for r in got if r[0] == "S1"][0]
    assert (s1[1], s1[5], s1[6]) == ("New", ts(1).replace(tzinfo=None), 3)
    stored = merges.station_dimension_store(spark, f"{scratch}/dimension")
    versions = merges.station_version_store(spark, f"{scratch}/versions")
    for uri in ["u3", "u1", "u2", "u4", "u3"]:
        merges.merge_station_updates(versions, stored, feed.where(f"uri = '{uri}'"))
    assert sorted(map(tuple, stored.current().collect())) == expected


def test_station_history_collapses_unchanged_versions(spark):
    feed = frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "A", [None, "x"], at=ts(1)),
            station("u2", "S1", "A", [None, "x"], at=ts(2)),
            station("u3", "S1", "B", [None, "x"], at=ts(3)),
            station("u4", "S1", "B", [None, "x"], at=ts(4)),
        ],
    )
    rows = merges.station_history(feed).orderBy("valid_from").collect()
    assert [(r.uri, r.is_current) for r in rows] == [("u1", False), ("u3", True)]
    assert rows[0].valid_to == rows[1].valid_from


def test_timetable_merge_keeps_newest_issue_whatever_the_order(spark, scratch):
    docs = frame(
        spark,
        "timetable_feed",
        [timetable("v2", "T1", ["06:00"], issued=2), timetable("v1", "T1", ["05:00", "05:30"], issued=1)],
    )
    table = merges.timetable_store(spark, scratch)
    merges.merge_timetables(table, docs.where("uri = 'v2'"))
    merges.merge_timetables(table, docs.where("uri = 'v1'"))
    rows = [(r.seq_no, r.id, r.departure_time) for r in merges.stored_departures(table).collect()]
    assert rows == [(1, "v2", "06:00")]


def _land(spark, df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` in ``folder``, as a feed delivery would land."""
    tmp = os.path.normpath(f"{folder}/../_staging_{name}")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_timetable_stream_resumes_without_loss_or_duplicates(spark, scratch):
    feed_dir = f"{scratch}/feed"
    a = frame(spark, "timetable_feed", [timetable("a", "T1", ["05:00", "05:10"])])
    b = frame(spark, "timetable_feed", [timetable("b", "T2", ["06:00"]), timetable("b", "T2", ["06:00"])])
    _land(spark, a, f"{feed_dir}/timetable_feed.parquet", "batch1")
    out, ckpt = f"{scratch}/timetables", f"{scratch}/ckpt"
    ingest.ingest_timetables(ingest.read_feed_stream(spark, "timetable_feed", feed_dir), out, ckpt)
    _land(spark, b, f"{feed_dir}/timetable_feed.parquet", "batch2")
    for _ in range(2):  # restart twice; the second run finds nothing new
        ingest.ingest_timetables(ingest.read_feed_stream(spark, "timetable_feed", feed_dir), out, ckpt)
    got = sorted(map(tuple, store.read_table(spark, out, schemas.TIMETABLES).collect()))
    expected = sorted(map(tuple, tables.build_timetables(a.unionByName(b)).collect()))
    assert got == expected


def test_latest_timetable_stream_ignores_late_older_issues(spark, scratch):
    feed_dir = f"{scratch}/feed"
    _land(spark, frame(spark, "timetable_feed", [timetable("new", "T1", ["05:00"], issued=5)]), f"{feed_dir}/timetable_feed.parquet", "b1")
    _land(spark, frame(spark, "timetable_feed", [timetable("old", "T1", ["04:00"], issued=1, at=ts(20))]), f"{feed_dir}/timetable_feed.parquet", "b2")
    table = store.SnapshotTable(spark, f"{scratch}/current", schemas.TIMETABLE_FEED)
    ingest.maintain_latest_timetables(ingest.read_feed_stream(spark, "timetable_feed", feed_dir), table, f"{scratch}/ck")
    assert [r.uri for r in ingest.latest_timetables_view(table).collect()] == ["new"]
    assert service.timetable_latest_issue(table.current()).count() == 1


def test_hourly_update_counts_survive_restart(spark, scratch):
    dirs = {n: f"{scratch}/{n}" for n in ("station", "timetable", "survey")}
    _land(spark, frame(spark, "station_feed", [station("u", "S", "T", ["a"], at=ts(1, 3))]), f"{dirs['station']}/station_feed.parquet", "s1")
    _land(spark, frame(spark, "timetable_feed", [timetable("t", "T", ["05:00"], at=ts(1, 3))]), f"{dirs['timetable']}/timetable_feed.parquet", "t1")
    _land(spark, frame(spark, "survey_feed", []), f"{dirs['survey']}/survey_feed.parquet", "v1")
    schema = spark.createDataFrame([], ingest.UPDATE_COUNT_SCHEMA).schema
    table = store.SnapshotTable(spark, f"{scratch}/counts", schema)

    def run():
        events = ingest.feed_update_events(
            ingest.read_feed_stream(spark, "station_feed", dirs["station"]),
            ingest.read_feed_stream(spark, "timetable_feed", dirs["timetable"]),
            ingest.read_feed_stream(spark, "survey_feed", dirs["survey"]),
        )
        ingest.count_feed_updates_hourly(events, table, f"{scratch}/ck")

    run()
    _land(spark, frame(spark, "station_feed", [station("u", "S", "T", ["a"], at=ts(1, 3))]), f"{dirs['station']}/station_feed.parquet", "s2")
    run()
    run()
    rows = sorted((r.feed, r.operator, r.updates) for r in table.current().collect())
    assert rows == [("station", "Nagisa", 2), ("timetable", "Nagisa", 1)]


def test_history_store_matches_batch_history_whatever_the_arrival_order(spark, scratch):
    feed = frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "A", ["x"], at=ts(1)),
            station("u3", "S1", "B", ["x"], at=ts(3)),
            station("u2", "S1", "C", ["x"], at=ts(2)),  # arrives last, splits the A interval
            station("u4", "S1", "B", ["x"], at=ts(4)),
        ],
    )
    versions = merges.station_version_store(spark, f"{scratch}/versions")
    history = merges.station_history_store(spark, f"{scratch}/history")
    for uri in ["u1", "u3", "u4", "u2"]:
        merges.merge_station_history(versions, history, feed.where(f"uri = '{uri}'"))
    got = sorted((r.uri, r.is_current) for r in history.current().collect())
    assert got == [("u1", False), ("u2", False), ("u3", True)]
    assert sorted(map(tuple, history.current().collect())) == sorted(map(tuple, merges.station_history(feed).collect()))


def test_stream_jobs_read_folders_and_resume(spark, scratch):
    """A table stored as a folder of files is read whole, and a second call on one target adds only what is new."""
    source, target = f"{scratch}/source", f"{scratch}/target"
    feeds = [frame(spark, "timetable_feed", [timetable(f"u{i}", f"T{i}", ["05:00"])]) for i in range(4)]
    for i in range(3):
        _land(spark, feeds[i], f"{source}/timetable_feed.parquet", f"part{i}")
    assert jobs.stream_timetable_ingest(spark, source, target).count() == 3
    _land(spark, feeds[3], f"{source}/timetable_feed.parquet", "part3")
    assert jobs.stream_timetable_ingest(spark, source, target).count() == 4
    assert jobs.stream_timetable_ingest(spark, source).count() == 4
