"""Area rankings: order, ties, zero counts and the top-k-before-join rule."""

from railpulse.plans import matching, reports, tables
from tests.rows import address, census_row, frame, postal, station, survey


def _setup(spark):
    census = frame(
        spark,
        "census",
        [
            census_row("71000", "0", "1000", "10"),  # grand total: largest gap, no stations
            census_row("71101", "2", "300", "100"),
            census_row("71102", "2", "300", "100"),
            census_row("71103", "2", "50", "100"),
            census_row("71104", "2", "-", "100"),
        ],
    )
    feed = frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "A", ["sv1"]),
            station("u2", "S2", "B", ["sv2"]),
            station("u3", "S3", "C", ["sv3"]),
        ],
    )
    addr = frame(spark, "station_address", [address("1", "A", "1000001"), address("2", "B", "1000002"), address("3", "C", "1000003")])
    post = frame(spark, "postal_code", [postal("1000001", "71102"), postal("1000002", "71101"), postal("1000003", "71103")])
    surveys = frame(
        spark,
        "survey_feed",
        [survey("p1", "sv1", [(2021, 5)]), survey("p2", "sv2", [(2021, 7)]), survey("p3", "sv3", [(2020, 9)])],
    )
    return tables.build_population(census), tables.build_stations(feed, addr, post), tables.build_passengers(surveys)


def test_top_areas_counts_zero_and_breaks_ties_by_code(spark):
    pop, st, _ = _setup(spark)
    out = [tuple(r) for r in reports.top_areas_by_stations(pop, matching.area_survey_rows_of(st), k=4).collect()]
    assert out == [("71101", "Area 71101", 1), ("71102", "Area 71102", 1), ("71103", "Area 71103", 1), ("71000", "Area 71000", 0)]


def test_gap_ranking_takes_top_k_before_joins(spark):
    pop, st, pas = _setup(spark)
    out = [tuple(r) for r in reports.day_night_gap_ridership(pop, matching.area_survey_rows_of(st), pas, year=2021, k=3).collect()]
    # The grand total ranks first but has no stations; 71103 (a 2020-only survey) is outside the top 3.
    assert out == [("71101", "Area 71101", 200, 7), ("71102", "Area 71102", 200, 5)]


def test_null_gap_sorts_last(spark):
    pop, _, _ = _setup(spark)
    ranked = [r.area_code for r in reports.gap_ranked_areas(pop, 5).collect()]
    assert ranked[-1] == "71104" and ranked[-2] == "71103"


def test_top_k_plans_without_full_sort(spark):
    pop, st, _ = _setup(spark)
    plan = reports.top_areas_by_stations(pop, matching.area_survey_rows_of(st), k=10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_factorized_aggregates_equal_those_of_the_stations_table(spark):
    feed = frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "Hub", ["sv1", "sv2", None]),
            station("u1", "S1", "Hub", ["sv1", "sv2", None]),  # exact copy
            station("u2", "S2", "Hub", ["sv3"]),
            station("u3", "S3", "Lone", ["sv1"]),
            station("u4", "S4", "Nowhere", ["sv4"]),
            station("u5", "S5", "Hub", []),
        ],
    )
    addr = frame(
        spark,
        "station_address",
        [address("1", "Hub", "100-0001"), address("2", "Hub", "100-0002"), address("3", "Lone", "100-0001")],
    )
    post = frame(spark, "postal_code", [postal("1000001", "71101"), postal("1000001", "71102"), postal("1000002", "71101")])
    st = tables.build_stations(feed, addr, post)
    rows = sorted(map(tuple, matching.area_survey_rows(feed, addr, post).collect()), key=repr)
    assert rows == sorted(map(tuple, matching.area_survey_rows_of(st).collect()), key=repr)
    pairs = sorted(map(tuple, matching.station_area_pairs(feed, addr, post).collect()))
    assert pairs == sorted(map(tuple, matching.station_area_pairs_of(st).collect()))
