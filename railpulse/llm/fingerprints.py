"""Near-duplicate documents by SimHash fingerprints, linked where few bits differ, through a Gray-order index.

Fingerprints that differ in at most ``most`` bits agree on some blocks of bits, so they meet in a bucket named by
such blocks. In a bucket they are sorted by Gray rank, which puts fingerprints with few different bits next to
each other. Every 16 neighbours form a node that keeps the bits that they all share, and nodes form nodes in turn.
A search adds up the differences to these patterns from the top down, and leaves out whole groups once they exceed
the limit. It also leaves out groups that are linked already, so a dense group of copies costs little more than
one pass over it. Each bucket hands on one link per linked fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import text_udf
from railpulse.operators.components import connected_components
from railpulse.session import ensure_checkpoint_dir

BITS, FAN_OUT = 64, 16
_U = np.uint64


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles, repeats included; zero without words.

    A-Z are lower-cased and words are separated by ASCII white space. A text with fewer words than a shingle takes
    is one shingle. A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(words_per_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][: len(words) - size + 1].tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[i : i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(texts: list[str | None], words_per_shingle: int) -> Iterator[tuple]:
    for text in texts:
        value = fingerprint(text, words_per_shingle)
        yield (value - 2**BITS if value >> 63 else value,)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray order, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> _U(shift))
    return codes


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes over sorted ``codes``, leaves first: a shared pattern, the bits it fixes, and where each node starts.

    Bits that a node's parent fixes too are left to the parent.
    """
    patterns, fixed = [codes], [np.full(len(codes), ~_U(0))]
    while len(patterns[-1]) > FAN_OUT:
        first = np.arange(0, len(patterns[-1]), FAN_OUT)
        head = patterns[-1][first]
        of_child = np.repeat(head, FAN_OUT)[: len(patterns[-1])]
        varying = np.bitwise_or.reduceat((patterns[-1] ^ of_child) | ~fixed[-1], first)
        patterns.append(head)
        fixed.append(~varying)
    own = [f & ~np.repeat(up, FAN_OUT)[: len(f)] for f, up in zip(fixed, fixed[1:])] + fixed[-1:]
    return [(p, f, np.arange(len(p)) * FAN_OUT**i) for i, (p, f) in enumerate(zip(patterns, own))]


def link_codes(codes: np.ndarray, most: int = 4) -> np.ndarray:
    """For each of the distinct ``codes``, the position of one member of its group, the same for the whole group.

    Groups are connected by steps of at most ``most`` different bits.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    codes, n = codes[order], len(codes)
    levels, label = _levels(codes), np.arange(n)
    batch = max(FAN_OUT, 2**22 // n)  # bounds the pairs that are looked at together
    for begin in range(0, n, batch):
        asking = np.arange(begin, min(begin + batch, n))
        query = np.repeat(asking, len(levels[-1][0]))
        node = np.tile(np.arange(len(levels[-1][0])), len(asking))
        apart = np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            patterns, fixed, starts = levels[depth]
            apart = apart + np.bitwise_count((codes[query] ^ patterns[node]) & fixed[node])
            low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            linked = (low[node] == label[query]) & (high[node] == label[query])
            later = np.append(starts[1:], n)[node] > query
            near = (apart <= most) & ~linked & later
            query, node, apart = query[near], node[near], apart[near]
            if depth:
                below = len(levels[depth - 1][0])
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                there = node < below
                query, node, apart = query[there], node[there], apart[there]
        if len(query):
            label = _merged(label, label[query], label[node])
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def _merged(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups ``left`` and ``right``, pair by pair."""
    parent = np.arange(len(label))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for pair in np.unique(np.minimum(left, right) * len(label) + np.maximum(left, right)).tolist():
        a, b = root(pair // len(label)), root(pair % len(label))
        parent[max(a, b)] = min(a, b)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return parent[label]


def _block_masks(count: int, most: int, rows: int) -> list[int]:
    """Masks of bits, one of which selects equal bits in any two codes that differ in at most ``most`` bits.

    The more codes there are, the more blocks the bits are cut into, so that about ``rows`` codes at most agree on
    the bits of a mask by chance.
    """
    blocks = most + 1
    while blocks < 2 * most and count >> (BITS * (blocks - most) // blocks) > rows:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - most)]


def _as_long(value: int) -> int:
    return value - 2**BITS if value >> 63 else value


def link_fingerprints(codes: DataFrame, most: int = 4, rows: int = 20_000) -> DataFrame:
    """``src, dst`` links that connect all of ``codes`` (``node``, ``code``) that differ in at most ``most`` bits.

    Codes must be distinct. A task takes the buckets of about ``rows`` codes. A larger bucket is cut into parts of
    that size, and each two parts meet in a task of their own.
    """
    count = codes.count()
    masks = [_as_long(m) for m in _block_masks(count, most, rows)]
    placed = codes.select("node", "code", F.posexplode(F.array(*map(F.lit, masks))).alias("mask", "bits")).select(
        "node", "code", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("bits"))).alias("bucket")
    )
    # There are at most (number of masks * count / rows) large buckets, which bounds what is broadcast.
    large = placed.groupBy("bucket").count().where(F.col("count") > rows)
    large = large.select("bucket", F.ceil(F.col("count") / rows).cast("int").alias("parts"))
    tasks = max(1, len(masks) * count // rows)
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = placed.join(F.broadcast(large), "bucket", "left").select(
        "node", "code", "bucket", "parts", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other")
    )
    task = F.when(F.col("parts").isNull(), F.pmod("bucket", F.lit(tasks))).otherwise(F.col("bucket"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket", kind="stable")
        nodes, codes_ = rows["node"].to_numpy(), rows["code"].to_numpy().view(_U)
        buckets = rows["bucket"].to_numpy()
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        src, dst = [], []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
            if b - a > 1:
                group = link_codes(codes_[a:b], most)
                led = np.flatnonzero(group != np.arange(b - a))
                src.append(nodes[a + group[led]])
                dst.append(nodes[a + led])
        none = nodes[:0]
        return pd.DataFrame({"src": np.concatenate([none, *src]), "dst": np.concatenate([none, *dst])})

    place = [task.alias("task"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return dealt.select("node", "code", "bucket", *place).groupBy("task", "low", "high").applyInPandas(link, "src long, dst long")


def as_hex(code: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(code)), 16, "0")


def similar_fingerprints(
    docs: DataFrame, work_path: str, most: int = 4, words_per_shingle: int = 4,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``; ids are whole numbers.

    Documents are linked if at most ``most`` bits of their fingerprints differ, and ``component_id`` is the smallest
    id that links lead to. Null, empty and blank texts have the fingerprint zero and are linked like any other.
    Repeated rows share their component. Rows with a null id get the component of their fingerprint but link
    nothing. Fingerprints are stored below ``work_path``, which must be a new folder that all executors share.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    signed = text_udf("code long", partial(_signed, words_per_shingle=words_per_shingle))
    path = f"{work_path}/fingerprints"
    docs.select(F.col(id_col).alias("doc_id"), signed(F.col(text_col))["code"].alias("code")).write.parquet(path)
    found = spark.read.parquet(path)
    # Equal fingerprints are one class, so the number of exact copies doesn't matter below.
    classes = found.groupBy("code").agg(F.min("doc_id").cast("long").alias("node"), F.count("*").alias("copies")).checkpoint()
    links = link_fingerprints(classes.where("node is not null").select("node", "code"), most).distinct().checkpoint()
    ends = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node")))
    components = connected_components(ends, links)
    # Documents whose fingerprint stands alone are their own component and need no lookup.
    joined = classes.join(components, "node", "left").where("copies > 1 or component is not null")
    labels = joined.select("code", F.coalesce("component", "node").alias("component"))
    return found.join(labels, "code", "left").select(
        "doc_id", as_hex(F.col("code")).alias("fingerprint"), F.coalesce("component", F.col("doc_id").cast("long")).alias("component_id")
    )
