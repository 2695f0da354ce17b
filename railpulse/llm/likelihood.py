"""Likelihood of documents: a word model counted over the whole corpus beside the attention model.

Word counts are kept by 64-bit word hash. The most frequent words, a bounded number, are looked up while a
text is scored; all others are joined with the full table of counts, so every count is exact and no frequent
word gathers its documents in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.attention import AttentionModel
from railpulse.llm.text import text_udf

#: Stands for the end of a text, which counts as a token; no word is empty.
END = xxhash.xxh3_64_intdigest(b"")


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words (A-Z lower-cased, separated by ASCII white space) and of its end."""
    words = (text or "").encode().lower().split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``token, n`` of all texts; each task adds its batches up before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tokens, n = np.unique(np.concatenate([token_hashes(t.as_py()) for t in batch.column(0)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(n.astype(np.int64))], names=["token", "n"])

    return docs.select(text_col).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequent_tokens(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the tokens above the lowest power of two that at most ``most`` tokens reach."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    sizes = {r["power"]: r["count"] for r in counts.groupBy(power).count().collect()}
    least, total = 64, 0
    while least > 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    table = counts.where(F.col("n") >= F.lit(2.0**least)).toArrow()
    tokens, n = table["token"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(tokens)
    return tokens[order], n[order]


def score_texts(
    docs: DataFrame, training: DataFrame, model: AttentionModel, work_path: str,
    most_frequent: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text", ids_col: str = "ids",
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``base_score`` is the log10 likelihood under smoothed word frequencies of ``training``, ``score`` that of the
    attention model for the text's ids in ``ids_col`` (see ``attention.encode_column``). Null and empty texts consist of their end only. Repeated rows are scored one by one.
    Counts and scores are stored below ``work_path``, which must be a new folder that all executors share.
    """
    spark = docs.sparkSession
    count_tokens(training, text_col).write.parquet(f"{work_path}/counts")
    counts = spark.read.parquet(f"{work_path}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + 0.5 * (distinct + 1)
    shared = spark.sparkContext.broadcast((*frequent_tokens(counts, most_frequent), model))

    def describe(rows: list[tuple[str | None, bytes]]) -> Iterator[tuple]:
        tokens, n, attention = shared.value
        logs = np.log10((n + 0.5) / scale)
        for (text, _), probability in zip(rows, attention.scores([ids for _, ids in rows])):
            own = token_hashes(text)
            at = np.minimum(np.searchsorted(tokens, own), max(0, len(tokens) - 1))
            known = tokens[at] == own if len(tokens) else np.zeros(len(own), bool)
            yield len(own), int(known.sum()), float(logs[at[known]].sum()), probability, own[~known]

    found = text_udf("n_tokens long, n_frequent long, frequent double, score double, others array<long>", describe)
    docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), found(F.struct(text_col, ids_col)).alias("s")
    ).select("row", "doc_id", "s.*").write.parquet(f"{work_path}/scores")
    scored = spark.read.parquet(f"{work_path}/scores")

    def log_share(n: Column) -> Column:
        return F.log10((n + 0.5) / F.lit(scale))

    others = scored.select("row", F.explode("others").alias("token")).join(counts, "token", "left")
    sums = others.groupBy("row").agg(
        F.sum(log_share(F.coalesce("n", F.lit(0)))).alias("rest"), F.count("n").alias("n_rest")
    )
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score",
    )
