"""Timetable service semantics on hand-built documents."""

from railpulse.plans import service
from tests.rows import frame, timetable, ts


def test_current_version_prefers_newest_issue_even_when_an_older_one_arrives_late(spark):
    feed = frame(
        spark,
        "timetable_feed",
        [
            timetable("new", "T1", ["05:00"], issued=5, at=ts(5)),
            timetable("old-late", "T1", ["06:00", "07:00"], issued=1, at=ts(20)),
            timetable("new", "T1", ["05:00"], issued=5, at=ts(5)),
        ],
    )
    rows = service.timetable_latest_issue(feed).collect()
    assert [(r.uri, r.n_departures) for r in rows] == [("new", 1)]


def test_first_last_and_headways_follow_service_order_past_midnight(spark):
    feed = frame(spark, "timetable_feed", [timetable("a", "T1", ["23:50", "bad", "24:05", "0:20"]), timetable("b", "T2", ["05:00"])])
    fl = {r.timetable_id: (r.first_departure, r.last_departure) for r in service.first_last_departure(feed).collect()}
    assert fl == {"T1": ("23:50", "0:20"), "T2": ("05:00", "05:00")}
    hw = service.headway_stats(feed).collect()
    # 23:50 -> 24:05 is 15 minutes; 24:05 -> 0:20 wraps to 15 minutes.
    assert [(r.timetable_id, r.n_gaps, r.min_headway, r.max_headway, r.avg_headway) for r in hw] == [
        ("T1", 2, 15, 15, 15.0)
    ]


def test_late_night_counts_only_after_a_daytime_departure(spark):
    feed = frame(
        spark,
        "timetable_feed",
        [
            timetable("a", "T1", ["00:30", "04:50", "12:00", "23:59", "00:10", "24:40", "bad"], station="S1"),
            timetable("b", "T2", ["00:30", "01:00"], station="S2"),
        ],
    )
    rows = {(r.station, r.after_midnight) for r in service.late_night_service(feed).collect()}
    assert rows == {("S1", 2)}


def test_hour_of_day_folds_24_into_0(spark):
    feed = frame(spark, "timetable_feed", [timetable("a", "T1", ["24:10", "00:10", "5:07"])])
    rows = {(r.hour_of_day, r.departures) for r in service.departures_per_hour(feed).collect()}
    assert rows == {(0, 2), (5, 1)}


def test_express_stops_and_train_type_mix(spark):
    feed = frame(
        spark,
        "timetable_feed",
        [timetable("a", "T1", ["05:00", "05:10", "05:20"], types=["x.Local", "x.Express", None])],
    )
    row = service.express_stop_stations(feed).first()
    assert (row.non_local_departures, row.departures) == (1, 3)
    mix = {r.train_type: r.share for r in service.train_type_mix(feed).collect()}
    assert mix == {"x.Local": 1 / 3, "x.Express": 1 / 3, None: 1 / 3}


def test_timetable_changes_count_multiset_differences(spark):
    feed = frame(
        spark,
        "timetable_feed",
        [
            timetable("v1", "T1", ["05:00", "05:00", "06:00"], issued=1),
            timetable("v2", "T1", ["05:00", "07:00", None], issued=2),
            timetable("v3", "T1", None, issued=3),
        ],
    )
    rows = {(r.uri, r.added, r.removed) for r in service.timetable_changes(feed).collect()}
    assert rows == {("v2", 1, 2), ("v3", 0, 2)}


def test_top_k_per_year_limits_before_the_shuffle(spark):
    from railpulse.plans import ridership
    from tests.rows import survey

    feed = frame(spark, "survey_feed", [survey(f"u{i}", f"S{i}", [(2021, i)]) for i in range(30)])
    df = ridership.top_stations_by_ridership(ridership.latest_figures(feed), k=3)
    assert [r.survey_id for r in df.orderBy("rank_no").collect()] == ["S29", "S28", "S27"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
