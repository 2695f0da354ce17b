"""Near-duplicate documents by HyperMinHash signatures, confirmed on whole shingle sets.

A document is the set of its distinct shingles, runs of a given number of words. Its signature keeps, for each of 256 buckets, the
smallest hash as a leading-zero count and a few mantissa bits. Bands of six registers are the keys under which
documents meet, and the registers that agree, corrected for chance collisions, estimate the similarity of a
pair before its sets are compared. Two sets with a similarity of 0.8 share no band once in 300,000 times.

Documents with equal sets are one class from the start, and only one of them is compared. Pairs within a band
are never listed all with all. Its members are compared with one leader, which joins most of them. Those that are
still apart visit the largest component of their band, and then meet all others that visited it. Both happen in
blocks of bounded size. So any two members of a band are in one component or have been compared, and a large group
of near copies is no large number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import text_udf
from railpulse.operators.components import connected_components
from railpulse.session import ensure_checkpoint_dir

BUCKETS, BAND, BANDS = 256, 6, 42
MANTISSA_BITS = 10
#: Two different minima agree by chance if both exponent (a third of the time) and mantissa do.
CHANCE = 1 / 3 / 2**MANTISSA_BITS
_U = np.uint64
#: For each bucket, the order in which it looks for another one to borrow from when it is empty.
_BORROW = np.random.default_rng(7).random((BUCKETS, BUCKETS)).astype(np.float32)


def shingle_hashes(text: str | None, words_per_shingle: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A-Z are lower-cased and words are separated by ASCII white space. A text with fewer words than a shingle
    takes is one shingle, and one without words has none.
    """
    words = (text or "").encode().lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))
    size = min(words_per_shingle, len(h))
    if size > 1:
        joined = h[: len(h) - size + 1]
        for i in range(1, size):
            joined = joined * _U(0x9E3779B97F4A7C15) + h[i : len(h) - size + 1 + i]
        h = joined
    for _ in range(2):  # spread the hashes evenly, as buckets are their highest bits
        h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return np.unique(h ^ (h >> _U(32)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 256 registers of a set: leading zeros and mantissa of the smallest hash in each bucket.

    An empty bucket borrows the register of a filled one, in an order fixed for each bucket, so registers of
    two sets agree as often as the sets are similar, however small they are.
    """
    filled, first = np.unique((hashes >> _U(56)).astype(np.int64), return_index=True)
    mantissa, exponent = np.frexp((hashes[first] & _U((1 << 56) - 1)).astype(np.float64))
    found = ((56 - exponent) << MANTISSA_BITS) + ((mantissa * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    out = np.zeros(BUCKETS, np.uint16)
    out[filled] = found
    if len(filled) < BUCKETS:
        empty = np.setdiff1d(np.arange(BUCKETS), filled, assume_unique=True)
        out[empty] = found[_BORROW[np.ix_(empty, filled)].argmin(axis=1)]
    return out


def _signatures(texts: list[str | None], words_per_shingle: int) -> Iterator[tuple]:
    for text in texts:
        hashes = shingle_hashes(text, words_per_shingle)
        if not len(hashes):
            yield 0, None, None
            continue
        packed = registers(hashes).tobytes()
        width = 2 * BAND
        keys = [xxhash.xxh3_64_intdigest(packed[i * width : (i + 1) * width], i) - 2**63 for i in range(BANDS)]
        yield len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), keys


def _sets(texts: list[str | None], words_per_shingle: int) -> Iterator[tuple]:
    for text in texts:
        hashes = shingle_hashes(text, words_per_shingle)
        yield registers(hashes).tobytes(), hashes.tobytes()


def _may_match(same: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether shares of agreeing registers leave a chance of the wanted similarity, for sets of n and m hashes.

    Pairs are turned down if their estimate, corrected for chance collisions, lies six standard errors below it.
    """
    smaller = np.minimum(n, m)
    near = (same - CHANCE) / (1 - CHANCE) >= percent / 100 - 6 * 0.5 / np.sqrt(np.minimum(smaller, BUCKETS))
    return near & (100 * smaller >= percent * np.maximum(n, m))


def alike(left: tuple[bytes, bytes], right: tuple[bytes, bytes], percent: int) -> bool:
    """Whether two (registers, hashes) have a Jaccard similarity of at least ``percent`` / 100.

    The whole sets are compared only where the registers leave it possible.
    """
    n, m = len(left[1]) // 8, len(right[1]) // 8
    same = np.mean(np.frombuffer(left[0], np.uint16) == np.frombuffer(right[0], np.uint16))
    if not _may_match(same, n, m, percent):
        return False
    both = np.concatenate([np.frombuffer(left[1], _U), np.frombuffer(right[1], _U)])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (n + m - shared)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``src, dst`` pairs whose sets are similar enough, stored in the checkpoint folder."""

    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series([alike((w, x), (y, z), percent) for w, x, y, z in zip(a, b, c, d)], dtype=bool)

    left = sets.select(F.col("node").alias("src"), F.col("registers").alias("ra"), F.col("hashes").alias("ha"))
    right = sets.select(F.col("node").alias("dst"), F.col("registers").alias("rb"), F.col("hashes").alias("hb"))
    joined = pairs.join(left, "src").join(right, "dst")
    return joined.where(confirmed("ra", "ha", "rb", "hb")).select("src", "dst").checkpoint()


def _merge(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links, found on the few components rather than on all their members."""
    ends = {end: components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_label")) for end in ("src", "dst")}
    between = links.join(ends["src"], "src").join(ends["dst"], "dst")
    merged = connected_components(
        components.select(F.col("component").alias("node")),
        between.select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")),
    )
    labelled = components.withColumnRenamed("component", "label").join(merged.withColumnRenamed("node", "label"), "label")
    return labelled.select("node", "component").checkpoint()


def _guests(members: DataFrame, components: DataFrame) -> DataFrame:
    """``node, host``: members of a band, and the component that has most members there, where it isn't theirs."""
    labelled = members.join(components, "node")
    present = labelled.groupBy("key", "component").count()
    main = present.groupBy("key").agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("several"))
    hosts = main.where("several > 1").select("key", F.col("main.component").alias("host"))
    return labelled.join(hosts, "key").where("component <> host").select("node", "host").distinct().checkpoint()


def _visit(visits: DataFrame, components: DataFrame, sets: DataFrame, percent: int, block: int = 512) -> DataFrame:
    """Links between guests and the members of their host component, at least one where any exists."""
    blocks = lambda rows: F.ceil(F.count("*") / rows).cast("int")
    guests = visits.groupBy("host").agg(blocks(block).alias("batches"))
    hosts = components.groupBy(F.col("component").alias("host")).agg(blocks(block).alias("parts")).join(guests, "host")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = visits.join(hosts, "host").select("node", "host", own("batches").alias("batch"), every("parts").alias("part"))
    asked = components.withColumnRenamed("component", "host").join(hosts, "host")
    asked = asked.select("node", "host", own("parts").alias("part"), every("batches").alias("batch"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            there = np.stack([np.frombuffer(r, np.uint16) for r in right["host_registers"]])
            sizes = right["host_hashes"].str.len().to_numpy() // 8
            hosts = list(zip(right["host_node"], right["host_registers"], right["host_hashes"]))
            for node, registers_, hashes in zip(left["node"], left["registers"], left["hashes"]):
                same = (there == np.frombuffer(registers_, np.uint16)).mean(axis=1)
                likely = np.flatnonzero(_may_match(same, len(hashes) // 8, sizes, percent))
                # The most similar by their registers come first, so one comparison mostly settles it.
                for i in likely[np.argsort(-same[likely], kind="stable")]:
                    if alike((registers_, hashes), hosts[i][1:], percent):
                        found.append((node, hosts[i][0]))
                        break
        return pd.DataFrame(found, columns=["src", "dst"])

    place = ["host", "part", "batch"]
    kind = dict(components.dtypes)["node"]
    renamed = [F.col(c).alias(f"host_{c}") for c in ("node", "registers", "hashes")]
    return (
        asking.join(sets, "node")
        .groupBy(place)
        .cogroup(asked.join(sets, "node").select(*place, *renamed).groupBy(place))
        .applyInPandas(compare, f"src {kind}, dst {kind}")
        .checkpoint()
    )


def _meet(visits: DataFrame, components: DataFrame, sets: DataFrame, percent: int, block: int = 256) -> DataFrame:
    """Links between guests of the same host that are in different components, enough to join all that are similar.

    Guests are dealt into blocks, and each pair of blocks is compared in one task of bounded size.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = visits.groupBy("host").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("guests"))
    placed = (
        visits.join(blocks.where("guests > 1").drop("guests"), "host")
        .select("host", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("host", "node", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, block_of, label = rows["node"].tolist(), rows["own"].to_numpy(), pd.factorize(rows["component"])[0]
        contents = list(zip(rows["registers"], rows["hashes"]))
        signatures = np.stack([np.frombuffer(r, np.uint16) for r in rows["registers"]])
        sizes = rows["hashes"].str.len().to_numpy() // 8
        within, found = rows["low"].iat[0] == rows["high"].iat[0], []
        for i in range(len(nodes)):
            # Two blocks are compared with each other; what lies within one of them is another task's.
            apart = (label != label[i]) & (within | (block_of != block_of[i]))
            later = i + 1 + np.flatnonzero(apart[i + 1 :])
            same = (signatures[later] == signatures[i]).mean(axis=1)
            likely = _may_match(same, sizes[i], sizes[later], percent)
            for j in later[likely][np.argsort(-same[likely], kind="stable")]:
                if label[i] != label[j] and alike(contents[i], contents[j], percent):
                    found.append((nodes[i], nodes[j]))
                    label[label == label[j]] = label[i]
        return pd.DataFrame(found, columns=["src", "dst"])

    kind = dict(components.dtypes)["node"]
    return (
        placed.join(components, "node")
        .join(sets, "node")
        .groupBy("host", "low", "high")
        .applyInPandas(compare, f"src {kind}, dst {kind}")
        .checkpoint()
    )


def near_duplicates(
    docs: DataFrame, work_path: str, percent: int = 80, words_per_shingle: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``percent`` / 100, and
    ``component_id`` is the smallest id that links lead to. Null, empty and blank texts have no shingles and are
    linked with nothing. Rows with a null id are linked only with equal sets, and not kept if one of these has an
    id; where ids may be null or repeated, name a column of unique keys as ``id_col``. Repeated rows share their
    component. Signatures are stored below ``work_path``, which must be a new folder
    that all executors share.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    signed = text_udf("n_shingles long, class binary, keys array<long>", partial(_signatures, words_per_shingle=words_per_shingle))
    texts.select("node", signed(F.col("text")).alias("s")).select("node", "s.*").write.parquet(f"{work_path}/signatures")
    signatures = spark.read.parquet(f"{work_path}/signatures")

    known = signatures.where("class is not null and node is not null")
    classes = known.groupBy("class").agg(F.min("node").alias("node")).checkpoint()
    banded = known.join(classes, ["class", "node"], "left_semi").select("node", F.explode("keys").alias("key"))
    banded = banded.distinct().repartition("key")
    leaders = banded.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader <> last")
    members = banded.join(leaders.select("key", "leader"), "key").checkpoint()

    needed = members.select("node").distinct()
    contents = text_udf("registers binary, hashes binary", partial(_sets, words_per_shingle=words_per_shingle))
    sets = (
        texts.join(needed.hint("shuffle_hash"), "node", "left_semi")
        .dropDuplicates(["node"])
        .select("node", contents(F.col("text")).alias("s"))
        .select("node", "s.*")
        .checkpoint()
    )
    pairs = members.where("leader <> node").select(F.col("leader").alias("src"), F.col("node").alias("dst")).distinct()
    components = connected_components(members.select("node"), _confirm(pairs, sets, percent))
    visits = _guests(members, components)
    components = _merge(components, _visit(visits, components, sets, percent))
    # Guests that their host did not take in can still be similar to each other.
    components = _merge(components, _meet(visits, components, sets, percent))
    of_class = classes.join(components, "node", "left").select("class", F.coalesce("component", "node").alias("component"))
    return signatures.join(of_class, "class", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
        F.coalesce(F.col("node") == F.coalesce("component", "node"), F.col("component").isNull()).alias("kept"),
    )
