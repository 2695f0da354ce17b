"""Exact k-nearest neighbours on a sphere without comparing all pairs.

Points are bucketed into square grid cells of ``c`` degrees. A query point is compared only with points in
its own and the eight surrounding cells (an equi-join on the cell id). If its ``k``-th candidate is closer
than the nearest point that could lie outside that 3 x 3 block, the answer is final; otherwise the point is
retried at the next level with cells twice as large. The first cell size is chosen from the data's extent
and count so that a cell holds a handful of points on average, so the work per level follows the number of
points, not its square. Where points cluster, the first cells are made smaller until no cell holds more
than a fixed number of points, so a dense district is never compared with itself as a whole; places at
exactly the same coordinates, which no grid separates, are answered from their own pile. The last level
uses one cell, which only isolated points still pending reach.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.operators.topk import top_k_per_group
from railpulse.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _covered_km(lat: Column, cell_deg: float) -> Column:
    """A lower bound of the distance from a point to anything outside the 3 x 3 block around its cell."""
    c = math.radians(cell_deg)
    along_lat = EARTH_RADIUS_KM * c
    far_lat = F.least(F.abs(F.radians(lat)) + F.lit(2 * c), F.lit(math.pi / 2))
    along_lon = F.lit(2 * EARTH_RADIUS_KM) * F.asin(
        F.sqrt(F.greatest(F.lit(0.0), F.cos(F.radians(lat)) * F.cos(far_lat))) * F.lit(math.sin(c / 2))
    )
    return F.least(F.lit(along_lat), along_lon)


def _max_occupancy(pts: DataFrame, cell: float) -> int:
    cells = pts.groupBy(F.floor(F.col("lon") / cell).alias("cx"), F.floor(F.col("lat") / cell).alias("cy")).count()
    return cells.agg(F.max("count")).first()[0] or 0


def nearest_neighbors(
    points: DataFrame, k: int, points_per_cell: float = 4.0, max_per_cell: int = 64, min_cell: float = 1e-6
) -> DataFrame:
    """For every point, its ``k`` nearest other points by great-circle distance.

    ``points`` has ``id`` (string), ``order_key`` (any orderable tie-break, smaller wins), ``lat``, ``lon``.
    Returns ``id, rank_no, neighbor_id, distance_km``; fewer than ``k`` rows for a point when there are
    fewer other points.
    """
    ensure_checkpoint_dir(points.sparkSession)
    everything = points.select("id", "order_key", "lat", "lon")
    # Points at exactly the same place form a pile: within it every distance is 0 and ties go to the smaller
    # key, so no point elsewhere can ever pick more than the pile's k + 1 smallest keys. Only those stay
    # candidates (the limit runs map-side), and members of a pile larger than k take their k nearest from
    # the pile itself. This keeps a pile of any size from being compared with itself.
    ranked = top_k_per_group(everything, ["lat", "lon"], [F.asc("order_key"), F.asc("id")], k + 1, "pile_rank")
    pts = ranked.drop("pile_rank").cache()
    pile_size = everything.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("pile"))
    in_piles = everything.join(pile_size, ["lat", "lon"]).where(F.col("pile") > k)
    pile_answers = (
        in_piles.select("id", "lat", "lon")
        .join(pts.select(F.col("id").alias("neighbor_id"), F.col("order_key").alias("n_key"), "lat", "lon"), ["lat", "lon"])
        .where(F.col("id") != F.col("neighbor_id"))
    )
    pile_answers = top_k_per_group(pile_answers, ["id"], [F.asc("n_key"), F.asc("neighbor_id")], k).select(
        "id", "rank_no", "neighbor_id", F.lit(0.0).alias("distance_km")
    )
    stats = everything.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"),
        F.min("lon").alias("lon0"), F.max("lon").alias("lon1"),
    ).first()
    if not stats or not stats["n"]:
        pts.unpersist()
        return points.sparkSession.createDataFrame([], "id string, rank_no int, neighbor_id string, distance_km double")
    n = stats["n"]
    extent = max(stats["lat1"] - stats["lat0"], stats["lon1"] - stats["lon0"], min_cell)
    cell = max(extent * math.sqrt(points_per_cell / n), min_cell)
    # Dense clusters: shrink the first cells until none holds more than ``max_per_cell`` candidates, so no
    # block compares a large cluster with itself; sparse points are picked up by the widening levels.
    while cell / 2 >= min_cell and _max_occupancy(pts, cell) > max_per_cell:
        cell /= 2
    others_available = n - 1

    done: list[DataFrame] = [pile_answers]
    pending = everything.join(in_piles.select("id"), "id", "left_anti")
    while True:
        final = cell >= 360.0
        size = 360.0 if final else cell
        cand = pts.select(
            F.col("id").alias("neighbor_id"),
            F.col("order_key").alias("n_key"),
            F.col("lat").alias("n_lat"),
            F.col("lon").alias("n_lon"),
            F.floor(F.col("lon") / size).alias("cx"),
            F.floor(F.col("lat") / size).alias("cy"),
        )
        shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
        queries = pending.select(
            "id", "lat", "lon", F.explode(shifts).alias("s")
        ).select(
            "id", "lat", "lon",
            (F.floor(F.col("lon") / size) + F.col("s.dx")).alias("cx"),
            (F.floor(F.col("lat") / size) + F.col("s.dy")).alias("cy"),
        )
        if final:
            queries = queries.where((F.col("cx") == F.floor(F.col("lon") / size)) & (F.col("cy") == F.floor(F.col("lat") / size)))
            queries = queries.withColumn("cx", F.lit(0)).withColumn("cy", F.lit(0))
            cand = cand.withColumn("cx", F.lit(0)).withColumn("cy", F.lit(0))
        pairs = (
            queries.join(cand, ["cx", "cy"])
            .where(F.col("id") != F.col("neighbor_id"))
            .withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon")))
        )
        best = top_k_per_group(pairs, ["id"], [F.asc("distance_km"), F.asc("n_key")], k).select(
            "id", "lat", "rank_no", "neighbor_id", "distance_km"
        ).checkpoint()
        if final:
            done.append(best.drop("lat"))
            break
        per_query = best.groupBy("id", "lat").agg(
            F.count(F.lit(1)).alias("found"), F.max("distance_km").alias("kth")
        )
        # Final when every other point is already a candidate, or when k were found and nothing outside
        # the searched block can be closer than the k-th.
        settled = per_query.where(
            (F.col("found") >= F.lit(others_available))
            | ((F.col("found") >= F.lit(k)) & (F.col("kth") < _covered_km(F.col("lat"), size)))
        ).select("id")
        done.append(best.join(settled, "id", "left_semi").drop("lat"))
        pending = pending.join(settled, "id", "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
        cell *= 2
    pts.unpersist()
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("id", F.col("rank_no").cast("int"), "neighbor_id", "distance_km")
