"""Probability of texts under a causal attention model over subword ids, learned from all training texts.

Each of the last ids votes for the next one: the last id by how often every id followed it, those further back by how
often every class of ids stood at that distance. Classes gather ids that keep the same company. Attention deals out the
weight of the votes from the nearest id to the farthest. Each id keeps a share of the weight that is left; the share
depends on the id, its distance and the class of the last id. The frequencies of the classes get what remains, so
probabilities add up to one.

Votes are counted and shares fitted (by expectation maximization) in tasks over all texts, and only tables of a fixed
size reach the driver. When shares are fitted, an id pair does not count itself among those seen, so that rare pairs
aren't trusted too much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.packing import byte_level_encoder

#: Number of earlier ids that vote.
DEPTH = 8


def encode_column(text: Column, tokenizer_json: str, n_ids: int) -> Column:
    """Ids of a text column as packed integers of the smallest type that holds ``n_ids``; none for null."""
    kind = np.min_scalar_type(n_ids)

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = byte_level_encoder(tokenizer_json)
        for texts in batches:
            yield pd.Series([np.frombuffer(encode(t or ""), np.uint32).astype(kind).tobytes() for t in texts], dtype=object)

    return run(text)


def lined_up(texts: list[bytes], end_id: int, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in one array, the place of each text's first id in it, and the number of ids with the end.

    An end id stands before and after each text. ``n_ids`` fills the gaps, so that no text looks back into another.
    """
    kind = np.min_scalar_type(n_ids)
    gap, end = np.full(DEPTH, n_ids, kind).tobytes(), np.array([end_id], kind).tobytes()
    flat = np.frombuffer(gap + end + (end + gap + end).join(texts) + end, kind)
    counts = np.array([len(t) // kind.itemsize + 1 for t in texts], np.int64)
    return flat, np.cumsum(counts + DEPTH + 1) - counts, counts


@dataclass
class AttentionModel:
    end_id: int
    #: For every id its symbol, its class, and the log10 probability of the id within the class.
    symbol: np.ndarray
    of_class: np.ndarray
    within: np.ndarray
    #: Frequency of each class.
    classes: np.ndarray
    #: By symbol and next symbol: probability of the next symbol, over that within its class.
    following: np.ndarray
    #: By distance, symbol and class: probability of the class at that distance after the symbol.
    votes: np.ndarray
    #: By distance, class of the last id and symbol: share of the weight left that the symbol keeps.
    shares: np.ndarray

    def __post_init__(self) -> None:
        # Gaps have a symbol and a class of their own.
        self._symbol = np.append(self.symbol, len(self.following) - 1)
        self._class = np.append(self.of_class, len(self.classes) - 1)
        self._within = np.append(self.within, 0).astype(np.float32)

    def named(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and classes of ids and gaps."""
        return self._symbol.take(flat), self._class.take(flat)

    def weigh(self, x: np.ndarray, c: np.ndarray, following: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For the ids from place ``DEPTH`` on: weighted votes, that of the frequencies last, and places of the shares."""
        following, classes, symbols = following.ravel(), len(self.classes), len(self.following)
        y, query, left = c[DEPTH:], c[DEPTH - 1 : -1] * symbols, np.float32(1)
        found, places = [], []
        for back in range(DEPTH):
            seen = x[DEPTH - 1 - back : len(x) - 1 - back]
            place = query + seen
            share = self.shares[back].take(place)
            vote = self.votes[back - 1].take(seen * classes + y) if back else following.take(seen * symbols + x[DEPTH:])
            share *= left
            left = left - share
            vote *= share
            found.append(vote)
            places.append(place)
        return [*found, left * self.classes.take(y)], places

    def log10_probability(self, texts: list[bytes], size: int = 32_768) -> np.ndarray:
        """Log10 probability of each text's ids, its end included."""
        flat, first, counts = lined_up(texts, self.end_id, len(self.symbol))
        logs = np.zeros(len(flat) + 1)
        for at in range(DEPTH, len(flat), size):
            part = flat[at - DEPTH : at + size]
            total = sum(self.weigh(*self.named(part), self.following)[0])
            logs[at : at + size][: len(total)] = np.log10(np.maximum(total, 1e-30)) + self._within.take(part[DEPTH:])
        return np.add.reduceat(logs, np.stack([first, first + counts], axis=1).ravel())[::2]

    def scores(self, texts: list[bytes]) -> Iterator[float]:
        """Log10 probability of each text, a bounded number of ids at a time."""
        first, size = 0, 0
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size >= 1_000_000 or last == len(texts):
                yield from self.log10_probability(texts[first:last]).tolist()
                first, size = last, 0


def count_pairs(ids: DataFrame, end_id: int, n_ids: int, held: int = 4_000_000) -> DataFrame:
    """``previous, next, n`` of all neighbouring ids in the column ``ids``, with an end id around each text.

    Each task adds up about ``held`` pairs at a time, and all of its own before anything is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def added_up() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            columns = [(pairs // n_ids).astype(np.int32), (pairs % n_ids).astype(np.int32), n.astype(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["previous", "next", "n"])

        for flat in _lines(batches, end_id, n_ids):
            inside = (flat[:-1] < n_ids) & (flat[1:] < n_ids)
            found.append(flat[:-1][inside].astype(np.int64) * n_ids + flat[1:][inside])
            size += len(flat)
            if size >= held:
                yield added_up()
                found, size = [], 0
        if found:
            yield added_up()

    return ids.select("ids").mapInArrow(run, "previous int, next int, n long").groupBy("previous", "next").agg(F.sum("n").alias("n"))


def _lines(batches: Iterator[pa.RecordBatch], end_id: int, n_ids: int, texts: int = 500) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, texts):
            yield lined_up(batch.column(0)[at : at + texts].to_pylist(), end_id, n_ids)[0]


def added_up(ids: DataFrame, end_id: int, n_ids: int, count: Callable[[np.ndarray], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """Sums over the ids of all texts of what ``count`` gives, arrays with ``size`` numbers in all.

    Parts of the sums are added up in tasks.
    """
    part = 16_384
    rows = lambda numbers, values: pa.table({"part": pa.array(numbers, pa.int32()), "sums": pa.array(values, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for flat in _lines(batches, end_id, n_ids):
            for at in range(DEPTH, len(flat), 1_000_000):
                first = 0
                for found in count(flat[at - DEPTH : at + 1_000_000]):
                    total[first : first + len(found)] += found
                    first += len(found)
        pieces = [total[at : at + part].astype(np.float32) for at in range(0, size, part)]
        some = [i for i, piece in enumerate(pieces) if piece.any()]
        yield from rows(some, [pieces[i].tobytes() for i in some]).to_batches()

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_py(), np.float32).astype(float) for b in table["sums"])
        return rows([table["part"][0].as_py()], [total.astype(np.float32).tobytes()])

    schema, total = "part int, sums binary", np.zeros(size)
    for row in ids.select("ids").mapInArrow(run, schema).groupBy("part").applyInArrow(add, schema).collect():
        total[row["part"] * part :][:part] = np.frombuffer(row["sums"], np.float32)
    return total


def _company(before: np.ndarray, after: np.ndarray, classes: int) -> np.ndarray:
    """Cluster symbols by how often the frequent ones stand before and after them (k-means)."""
    profile = np.hstack([before, after]).astype(np.float32)
    profile = np.sqrt(profile / np.maximum(1, profile.sum(axis=1, keepdims=True)))
    centres = profile[:classes].copy()  # the most frequent symbols
    for _ in range(12):
        nearest = (profile @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
        for c in range(classes):
            if (nearest == c).any():
                centres[c] = profile[nearest == c].mean(axis=0)
    return nearest


def _neighbours(pairs: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other; ids that are not in ``own`` share the last symbol."""
    symbols = pairs.sparkSession.createDataFrame([(int(x), i) for i, x in enumerate(own)], "id int, symbol int")
    side = lambda name: F.broadcast(symbols.select(F.col("id").alias(name), F.col("symbol").alias(f"{name}_symbol")))
    near = pairs.join(side("previous"), "previous", "left").join(side("next"), "next", "left")
    of = [F.coalesce(f"{name}_symbol", F.lit(len(own))).alias(name) for name in ("previous", "next")]
    found = near.groupBy(*of).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(own) + 1, len(own) + 1))
    counts[found["previous"].to_numpy(), found["next"].to_numpy()] = found["n"].to_numpy()
    return counts


def _share_out(counts: np.ndarray, prior: np.ndarray, weight: float) -> np.ndarray:
    """Probabilities along the last axis, with ``weight`` counts dealt by ``prior``."""
    return (counts + weight * prior) / (counts.sum(axis=-1, keepdims=True) + weight)


def fit_to_ids(ids: DataFrame, end_id: int, n_ids: int, work_path: str, frequent: int = 2000, rounds: int = 1) -> AttentionModel:
    """Learn from all rows of the column ``ids`` (see ``encode_column``).

    The ``frequent`` most frequent ids have a symbol of their own, all others share one. Counts of neighbours are stored
    below ``work_path``, which must be a new folder that all executors share.
    """
    count_pairs(ids, end_id, n_ids).write.parquet(f"{work_path}/pairs")
    pairs = ids.sparkSession.read.parquet(f"{work_path}/pairs")
    seen = np.zeros(n_ids, np.int64)
    for row in pairs.groupBy("next").agg(F.sum("n").alias("n")).collect():
        seen[row["next"]] = row["n"]
    own = np.argsort(-seen, kind="stable")[:frequent]
    own = own[seen[own] > 0]
    symbol = np.full(n_ids, len(own), np.int64)
    symbol[own] = np.arange(len(own))
    after = _neighbours(pairs, own)
    n_classes = min(63, len(own))
    of_symbol = np.full(len(own) + 1, n_classes)
    if len(own):
        of_symbol[:-1] = _company(after.T[:-1, : min(400, len(own))], after[:-1, : min(400, len(own))], n_classes)
    of_class, smoothed = of_symbol[symbol], seen + 0.1
    in_class = np.bincount(of_class, smoothed, n_classes + 1)
    within = smoothed / in_class[of_class]

    # Tables have one more symbol and class, for gaps; nothing votes for these.
    symbols, classes = len(own) + 2, n_classes + 2
    alone = np.append(within[own], 1)
    prior = np.bincount(symbol, smoothed) / smoothed.sum()
    padded = lambda table: np.pad(table, [(0, 0)] * (table.ndim - 2) + [(0, 1), (0, 1)]).astype(np.float32)
    frequency = np.append(in_class / in_class.sum(), 0).astype(np.float32)
    others = _share_out(np.maximum(after - 1, 0), prior, 0.01) / alone
    model = AttentionModel(
        end_id, symbol, of_class, np.log10(within), frequency, padded(_share_out(after, prior, 0.01) / alone),
        np.zeros((DEPTH - 1, symbols, classes), np.float32), np.full((DEPTH, classes, symbols), 0.25, np.float32),
    )
    model.shares[0] = 0.85
    model.shares[:, :, -1] = 0

    def count_votes(flat: np.ndarray) -> Iterator[np.ndarray]:
        x, c = model.named(flat)
        for back in range(1, DEPTH):
            yield np.bincount(x[DEPTH - 1 - back : len(x) - 1 - back] * classes + c[DEPTH:], minlength=symbols * classes)

    votes = added_up(ids, end_id, n_ids, count_votes, model.votes.size).reshape(model.votes.shape)
    model.votes = padded(_share_out(votes[:, :-1, :-1], frequency[:-1], 1))
    others = padded(others)

    def count_shares(flat: np.ndarray) -> Iterator[np.ndarray]:
        """How much each share kept of the weight that reached it, given the ids that came."""
        parts, places = model.weigh(*model.named(flat), others)
        total = sum(parts)
        reached, total = total, np.maximum(total, 1e-30)
        for part, place in zip(parts, places):
            yield np.bincount(place, part / total, classes * symbols)
            yield np.bincount(place, reached / total, classes * symbols)
            reached = np.maximum(reached - part, 0)

    for _ in range(rounds):
        kept, reached = np.moveaxis(added_up(ids, end_id, n_ids, count_shares, 2 * model.shares.size).reshape(DEPTH, 2, classes, symbols), 1, 0)
        usual = kept.sum(axis=(1, 2), keepdims=True) / np.maximum(1, reached.sum(axis=(1, 2), keepdims=True))
        model.shares = np.minimum((kept + 5 * usual) / (reached + 5), 0.99).astype(np.float32)
        model.shares[:, :, -1] = 0
    return model


def fit_attention_model(
    docs: DataFrame, tokenizer_json: str, end_id: int, n_ids: int, work_path: str, text_col: str = "text"
) -> AttentionModel:
    """Learn from all texts; null texts take no part. Ids and counts are stored below ``work_path`` (see ``fit_to_ids``)."""
    texts = docs.where(F.col(text_col).isNotNull())
    texts.select(encode_column(F.col(text_col), tokenizer_json, n_ids).alias("ids")).write.parquet(f"{work_path}/ids")
    return fit_to_ids(docs.sparkSession.read.parquet(f"{work_path}/ids"), end_id, n_ids, work_path)
