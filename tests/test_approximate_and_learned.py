"""Queries without an exact SQL statement, checked against brute force or their stated bounds."""

import math
import random
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from railpulse.operators.geo import haversine_km, nearest_neighbors
from railpulse import jobs
from railpulse.plans import matching, reports, service, stations, tables
from tests.rows import address, frame, postal, station


def _brute_knn(points, k):
    out = {}
    for pid, key, lat, lon in points:
        cands = []
        for qid, qkey, qlat, qlon in points:
            if qid == pid:
                continue
            p1, p2 = math.radians(lat), math.radians(qlat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(qlon - lon) / 2) ** 2
            cands.append((2 * 6371.0 * math.asin(math.sqrt(min(1.0, a))), qkey, qid))
        out[pid] = [c[2] for c in sorted(cands)[:k]]
    return out


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(3)
    pts = [(f"p{i}", i, 35.5 + rng.random() * 0.5, 139.5 + rng.random() * 0.8) for i in range(150)]
    pts += [("dup_a", 1000, 35.7, 139.9), ("dup_b", 1001, 35.7, 139.9), ("far", 1002, 24.3, 153.9)]
    df = spark.createDataFrame(pts, "id string, order_key int, lat double, lon double")
    got = {}
    for r in nearest_neighbors(df, 3).orderBy("id", "rank_no").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    assert got == _brute_knn(pts, 3)


def test_nearest_neighbours_with_fewer_points_than_k(spark):
    df = spark.createDataFrame([("a", 1, 35.0, 139.0), ("b", 2, 35.1, 139.0)], "id string, order_key int, lat double, lon double")
    rows = [(r.id, r.rank_no, r.neighbor_id) for r in nearest_neighbors(df, 3).orderBy("id").collect()]
    assert rows == [("a", 1, "b"), ("b", 1, "a")]


def _norm(s):
    s = "".join(ch for ch in unicodedata.normalize("NFKC", s) if not ch.isspace())
    return s.replace("ヶ", "ケ")


def test_unmatched_names_and_normalized_matching(spark):
    # Made-up station names: spacing, full-width letters and the small/large KE spellings.
    feed = frame(
        spark,
        "station_feed",
        [
            station("u1", "S1", "梅ヶ丘 ", ["a"]),
            station("u2", "S2", "ＡＢ駅", ["b"]),
            station("u3", "S3", "exact", ["c"]),
            station("u4", "S4", "none", ["d"]),
        ],
    )
    addr = frame(
        spark,
        "station_address",
        [
            address("1", "梅ケ丘", "１２３－４５６７"),
            address("2", "梅 ケ 丘", "123-4567"),
            address("3", "AB駅", "123 4567"),
            address("4", "exact", "123-4567"),
        ],
    )
    post = frame(spark, "postal_code", [postal("1234567", "71101")])
    rows = {r.title: (r.normalized, r.n_candidates) for r in stations.unmatched_station_names(feed, addr).collect()}
    assert rows == {"梅ヶ丘 ": (_norm("梅ヶ丘 "), 2), "ＡＢ駅": ("AB駅", 1), "none": ("none", 0)}
    matched = stations.normalized_name_match(feed, addr, post).collect()
    assert sorted((r.station_id, r.station_name) for r in matched) == [
        ("S1", "梅ヶ丘 "), ("S1", "梅ヶ丘 "), ("S2", "ＡＢ駅"), ("S3", "exact")
    ]
    assert tables.build_stations(feed, addr, post).count() == 1


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_approximate_distinct_stations_within_bounds(spark, sf01):
    raw = {n: spark.read.parquet(f"{sf01}/{n}.parquet") for n in ("station_feed", "station_address", "postal_code", "census")}
    st = tables.build_stations(raw["station_feed"], raw["station_address"], raw["postal_code"])
    pop = tables.build_population(raw["census"])
    pairs = matching.station_area_pairs(raw["station_feed"], raw["station_address"], raw["postal_code"])
    approx = {r.area_code: r.approx_stations for r in reports.approx_distinct_stations_by_area(pop, pairs).collect()}
    exact = {
        r.area_code: r.n
        for r in pop.join(st.groupBy("area_code").agg(F.count_distinct("station_id").alias("n")), "area_code", "left")
        .select("area_code", F.coalesce("n", F.lit(0)).alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for code, n in exact.items():
        a = approx[code]
        assert (a == 0) if n == 0 else (abs(a - n) <= 2 if n < 40 else abs(a - n) <= 0.05 * n)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/timetable_feed.parquet")
    s1 = service.sample_timetables_by_railway(feed, 0.1, seed=5)
    s2 = service.sample_timetables_by_railway(feed, 0.1, seed=5)
    assert sorted(s1.collect()) == sorted(s2.collect())
    current = service.timetable_latest_issue(feed)
    cond = [s1[c].eqNullSafe(current[c]) for c in ["timetable_id", "railway", "station", "calendar"]]
    assert s1.join(current, cond, "left_anti").count() == 0
    n = {r.railway: r["count"] for r in current.groupBy("railway").count().collect()}
    got = {r.railway: r["count"] for r in s1.groupBy("railway").count().collect()}
    for railway, total in n.items():
        assert abs(got.get(railway, 0) - 0.1 * total) <= 3 * math.sqrt(total * 0.1 * 0.9) + 1


def test_approximate_headway_quantiles_within_rank_error(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/timetable_feed.parquet")
    approx = {r.railway: r for r in service.headway_quantiles_approx(feed).collect()}
    cur = service.current_timetables(feed).where(F.col("calendar") == service.WEEKDAY)
    gaps = service._with_gaps(cur, "railway").select("railway", F.explode("gaps").alias("g")).toPandas()
    for railway, g in gaps.groupby("railway")["g"]:
        values = sorted(g.tolist())
        n = len(values)
        row = approx[railway]
        assert row.n_gaps == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_station_groups_match_union_find(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/station_feed.parquet")
    pdf = feed.select("same_as", "title", "passenger_survey").toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for sid, title, surveys in pdf.itertuples(index=False):
        find(sid)
        attrs = ([f"t:{title}"] if title is not None else []) + [f"s:{s}" for s in (surveys if surveys is not None else []) if s is not None]
        for a in attrs:
            if a in owner:
                ra, rb = find(owner[a]), find(sid)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[a] = sid
    members = pd.Series({s: find(s) for s in parent})
    expected = {s: min(members[members == root].index) for s, root in members.items()}
    got = {r.station_id: r.group_id for r in stations.station_groups(feed).collect()}
    assert got == expected


def test_haversine_matches_known_distance(spark):
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert abs(row.d - 6371.0 * math.pi / 180) < 1e-9


def test_nearest_neighbours_with_a_dense_cluster_match_brute_force(spark):
    rng = random.Random(9)
    pts = [(f"c{i}", i, 35.68 + rng.random() * 0.001, 139.76 + rng.random() * 0.001) for i in range(300)]
    pts += [(f"s{i}", 1000 + i, 35.0 + rng.random() * 1.5, 139.0 + rng.random() * 1.5) for i in range(60)]
    df = spark.createDataFrame(pts, "id string, order_key int, lat double, lon double")
    got = {}
    for r in nearest_neighbors(df, 3, max_per_cell=16).orderBy("id", "rank_no").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    assert got == _brute_knn(pts, 3)


def test_nearest_neighbours_with_a_pile_at_one_place_match_brute_force(spark):
    rng = random.Random(4)
    pts = [(f"pile{i:02d}", i, 35.7, 139.7) for i in range(50)]  # fifty places at exactly one point
    pts += [("pair_a", 500, 35.9, 139.9), ("pair_b", 501, 35.9, 139.9)]
    pts += [(f"s{i}", 1000 + i, 35.0 + rng.random(), 139.0 + rng.random()) for i in range(40)]
    df = spark.createDataFrame(pts, "id string, order_key int, lat double, lon double")
    got = {}
    for r in nearest_neighbors(df, 3).orderBy("id", "rank_no").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    assert got == _brute_knn(pts, 3)


def test_station_districts_are_consistent(spark, sf01):
    address = spark.read.parquet(f"{sf01}/station_address.parquet")
    places = stations.station_places(address).toPandas()
    districts = stations.station_clusters(address, k=12).toPandas()
    assert sorted(districts.station_g_cd) == sorted(places.station_g_cd)  # each place exactly once
    sizes = districts.groupby("district").station_g_cd.count()
    assert (districts.district_size == districts.district.map(sizes)).all()
    centers = districts.groupby("district")[["lon", "lat"]].mean()
    assert ((districts.center_lon - districts.district.map(centers.lon)).abs() < 1e-9).all()
    assert (districts.distance_km >= 0).all() and districts.district.nunique() <= 12


def test_service_model_fits_better_than_the_mean(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = jobs.ridership_service_model(spark, folder).toPandas()
    assert len(out) > 0
    assert ((out.passengers - out.predicted - out.residual).abs() < 1e-6).all()
    sse_model = (out.residual ** 2).sum()
    sse_mean = ((out.passengers - out.passengers.mean()) ** 2).sum()
    assert sse_model <= sse_mean
