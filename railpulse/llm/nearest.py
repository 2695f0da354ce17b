"""Exact top-k vectors by inner product with a pivot-distance index.

Adding one coordinate makes all candidates equally long, so the largest inner product is the smallest distance.
Every vector is then filed under its nearest pivot, in rings of its distance to it. For a query, the triangle
inequality bounds how close anything in a ring can be. The ring that promises most gives a first k-th best
score, and only rings whose bound reaches it are searched; so the result is exact.

Rings are cut into blocks of bounded size, queries into batches, and a task compares one batch with one block.
Queries with the same nearest pivot visit much the same blocks, so batches are filled pivot by pivot, and a block is
copied only to the batches that visit it. Many equal vectors fill several blocks. Where vectors lie so far apart that
bounds exclude little, copies stay few because blocks and batches are large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.text import sample_rows, text_udf

SCALE = 256
FINE = 256  # distance steps per pivot, from which rings are put together


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def whole_number_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` with components ``floor(256 * x)``, packed as doubles.

    Vectors that are null or empty, or hold a null or non-finite component, are left out, and so are those
    without an id or with another length than most.
    """
    x = F.col("x").cast("array<double>")
    usable = F.size(x) > 0
    usable &= ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    kept = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("x")).where(usable & F.col("vec_id").isNotNull())
    usual = kept.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    pack = text_udf(
        "vector binary", lambda rows: [(np.floor(np.asarray(r, np.float64) * SCALE).tobytes(),) for r in rows]
    )
    return kept.where(F.size("x") == (usual["n"] if usual else 0)).select("vec_id", pack(x)["vector"].alias("vector"))


class PivotIndex:
    """Pivots, and the rings around each: pivot, first and last fine step, number of blocks."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lifted(pivots)
        self.step = max(1e-9, 2 * longest / FINE)
        self.rings = np.zeros((0, 4), np.int64)

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Candidates with the coordinate that gives all of them the length of the longest."""
        return np.hstack([x, np.sqrt(np.maximum(0, self.longest**2 - (x * x).sum(axis=1, keepdims=True)))])

    def distances(self, x: np.ndarray) -> np.ndarray:
        square = (x * x).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(0, square))

    def file(self, packed: list[bytes]) -> Iterator[tuple[int, int]]:
        """Nearest pivot of each vector, and its fine distance step."""
        if packed:
            d = self.distances(self.lifted(_matrix(packed)))
            yield from zip(d.argmin(axis=1).tolist(), np.minimum(FINE - 1, d.min(axis=1) / self.step).astype(int).tolist())

    def build_rings(self, sizes: dict[tuple[int, int], int], block_rows: int) -> None:
        """Join neighbouring distance steps up to a block's size; a step larger than that gets several blocks."""
        rings: list[list[int]] = []
        for (pivot, step), n in sorted(sizes.items()):
            if rings and rings[-1][0] == pivot and rings[-1][3] + n <= block_rows:
                rings[-1][2:] = [step, rings[-1][3] + n]
            else:
                rings.append([pivot, step, step, n])
        self.rings = np.array([[p, a, b, -(-n // block_rows)] for p, a, b, n in rings], np.int64).reshape(-1, 4)

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """For every query and ring, an inner product that nothing in the ring exceeds."""
        flat = np.hstack([queries, np.zeros((len(queries), 1))])
        d = self.distances(flat)[:, self.rings[:, 0]]
        # One extra step on both sides makes up for rounding.
        inner, outer = (self.rings[:, 1] - 1) * self.step, (self.rings[:, 2] + 2) * self.step
        outer = np.where(self.rings[:, 2] >= FINE - 1, np.inf, outer)
        nearest = np.maximum(0, np.maximum(inner - d, d - outer))
        return ((queries**2).sum(axis=1)[:, None] + self.longest**2 - nearest**2) / 2 + 1

    def visits(self, frames: Iterator[pd.DataFrame], most_rows: int = 50_000) -> Iterator[pd.DataFrame]:
        """The blocks each query has to visit: without a k-th best score yet, one in the most promising ring.

        Rows carry the query's vector, so only a few queries at a time are paired with their blocks: no result has
        more than ``most_rows`` rows, unless a single query visits more blocks.
        """
        at_once = max(1, most_rows // max(1, int(self.rings[:, 3].sum())))
        for frame in frames:
            for start in range(0, len(frame) if len(self.rings) else 0, at_once):
                yield self._visits(frame.iloc[start : start + at_once])

    def _visits(self, frame: pd.DataFrame) -> pd.DataFrame:
        best = self.best_scores(_matrix(frame["query"].tolist()))
        reached = best >= frame["least"].to_numpy(float)[:, None]
        first = np.isnan(frame["least"].to_numpy(float))
        reached[first] = np.arange(len(self.rings)) == best[first].argmax(axis=1)[:, None]
        row, ring = np.nonzero(reached)
        parts = np.where(first[row], 1, self.rings[ring, 3])
        row, ring = np.repeat(row, parts), np.repeat(ring, parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        return frame.iloc[row][["query_id", "query", "least", "batch"]].assign(ring=ring, part=part)


def _top(
    query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """The k best other rows of one block for each query, ties to the smaller id.

    Scores below ``least`` are left out; where it is not finite, nothing is known yet.
    """
    # Sums of whole numbers below 2**53 are exact in doubles.
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    order = np.argsort(ids, kind="stable")
    scores, ids = scores[:, order], ids[order]
    unknown = ~np.isfinite(least)
    least = np.where(unknown, np.finfo(float).min, least)
    if len(ids) > k and unknown.any():
        least[unknown] = np.maximum(least[unknown], -np.partition(-scores[unknown], k - 1, axis=1)[:, k - 1])
    row, column = np.nonzero(scores >= least[:, None])
    found = scores[row, column]
    best = np.lexsort((column, -found, row))
    row, column, found = row[best], column[best], found[best]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    return pd.DataFrame({"query_id": query_ids[row[kept]], "vec_id": ids[column[kept]], "score": found[kept].astype(np.int64)})


BLOCK = ["ring", "part", "batch"]


def copies_for_batches(blocks: DataFrame, visited: DataFrame) -> DataFrame:
    """The rows of each block (``ring``, ``part``), once for every ``batch`` with a query that visits it."""
    # Aliases tell these columns from those of ``visited``, with which the result is grouped.
    return blocks.join(visited.select(*[F.col(c).alias(c) for c in BLOCK]).distinct(), ["ring", "part"])


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 16, block_rows: int = 8192, query_rows: int = 8192,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k other rows of highest inner product for each query row.

    ``is_query`` is a condition on ``vec_id``. With fewer than k candidates all are returned; ties go to the
    smaller id. See ``whole_number_vectors`` for rows that take no part. Repeated ids count as one row's copies:
    none of them is a candidate for the others. Pivots are at most ``pivots`` rows drawn by hash; every row is
    indexed.
    """
    whole = whole_number_vectors(vectors, id_col, vector_col).checkpoint()
    squares = text_udf("square double", lambda rows: [(float((np.frombuffer(r) ** 2).sum()),) for r in rows])
    longest = whole.agg(F.max(squares(F.col("vector"))["square"])).first()[0]
    drawn = [r["vector"] for r in sample_rows(whole, "vec_id", pivots).collect()]
    index = PivotIndex(_matrix(drawn) if drawn else np.zeros((1, 1)), (longest or 0.0) ** 0.5)
    filed = whole.select("vec_id", "vector", text_udf("pivot int, step int", index.file)(F.col("vector")).alias("f"))
    filed = filed.select("vec_id", "vector", "f.*").checkpoint()
    sizes = {(r["pivot"], r["step"]): r["count"] for r in filed.groupBy("pivot", "step").count().collect()}
    index.build_rings(sizes, block_rows)

    # At most one row for each pivot and distance step.
    ring_rows = [(p, step, ring, n) for ring, (p, a, b, n) in enumerate(index.rings.tolist()) for step in range(a, b + 1)]
    rings = vectors.sparkSession.createDataFrame(ring_rows, "pivot int, step int, ring int, blocks int")
    part = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    blocks = filed.join(F.broadcast(rings), ["pivot", "step"]).select("vec_id", "vector", "ring", part.alias("part"))
    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "pivot")
    # At most one row for each pivot.
    asked_near = {r["pivot"]: r["count"] for r in queries.groupBy("pivot").count().collect()}
    asked = [asked_near.get(p, 0) for p in range(len(index.pivots))]
    before = F.get(F.array(*[F.lit(sum(asked[:p])) for p in range(len(asked))]), F.col("pivot"))
    place = before + F.pmod(F.xxhash64("query_id", F.lit(1)), F.get(F.array(*map(F.lit, asked)), F.col("pivot")))
    batch = F.floor(place / query_rows).cast("int")
    queries = queries.select("query_id", "query", batch.alias("batch"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, candidates = right["vec_id"].to_numpy(), _matrix(right["vector"].tolist())
        found = []
        for start in range(0, len(left), 256):  # so many queries' scores are held at a time
            some = left.iloc[start : start + 256]
            least = some["least"].to_numpy(float)
            found.append(_top(some["query_id"].to_numpy(), _matrix(some["query"].tolist()), least, ids, candidates, k))
        return pd.concat(found)

    def search(asked: DataFrame) -> DataFrame:
        """Each query's k best rows among the blocks it visits."""
        visited = asked.mapInPandas(index.visits, "query_id long, query binary, least double, batch int, ring int, part int")
        found = visited.groupBy(BLOCK).cogroup(copies_for_batches(blocks, visited).groupBy(BLOCK)).applyInPandas(
            compare, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)

    first = search(queries.withColumn("least", F.lit(None).cast("double")))
    # Fewer than k rows give no bound yet, so everything is searched.
    least = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    bounded = queries.join(least, "query_id", "left").fillna(float("-inf"), ["least"])
    return search(bounded).select("query_id", "rank", "vec_id", "score")
