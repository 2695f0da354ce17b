"""Jobs over a folder of Parquet tables: each reads ``<source_dir>/<table>.parquet`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import (
    attention, bpe, credentials, fingerprints, language, licences, likelihood, lines, near_duplicates, nearest, packing, rules,
)
from railpulse.llm.text import fold
from railpulse.session import work_dir


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence of at most 2048 tokens."""
    return packing.pack(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    digest = bpe.round_trip_digest(docs, tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", digest.alias("d")).select("doc_id", "d.*")


def apply_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document, and whether the base rules and the learned rules keep it."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    learned = rules.fit_rules(docs, read(spark, source_dir, "labels"))
    return rules.apply_rules(docs, learned, into="r").select(
        "doc_id",
        *[F.col("r")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.col("r")["base_failed"].alias("base_failed"),
        F.col("r")["kept"].alias("kept"),
        F.col("r")["reason"].alias("reason"),
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a line model learned from four fifths of the labelled ones."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    labels = read(spark, source_dir, "labels").where(fold("doc_id", 5) != 0)
    model = lines.fit_line_model(docs, labels)
    scored = docs.select("doc_id", lines.quality(model, F.col("text"))["score"].alias("score"))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document by a network learned from three quarters of those with a known language."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", language.identify(model, F.col("text")).alias("l"))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "l.lang_pred", "l.score")


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether it is the one to keep."""
    docs = read(spark, source_dir, "documents")
    return near_duplicates.near_duplicates(docs, work_dir(spark, "near-duplicates"), words_per_shingle=2)


def find_similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the component of those that differ in at most four bits."""
    return fingerprints.similar_fingerprints(read(spark, source_dir, "documents"), work_dir(spark, "fingerprints"))


def scan_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the credentials of each kind in every document, and where they lie."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = credentials.find_credentials(docs, credentials.learn_weights(docs), into="found")
    kinds = [kind for kind, _, _ in credentials.PATTERNS]
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("found", lambda f: f["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(credentials.as_text(base), 256).alias("base_sha256"),
        credentials.as_text(F.col("found")).alias("spans"),
    )


def scan_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, and how often and where the phrases that name a licence stand."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    templates = licences.PHRASES + licences.NOTICES
    index = licences.rare_word_index(templates, *licences.document_frequencies(docs, templates))
    found = licences.find_licences(docs, templates, index, into="found").select(
        "doc_id", "found.*", F.filter("found.places", lambda p: p["template"] < len(licences.PHRASES)).alias("base")
    )
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("base", lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def score_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 likelihood of every document under word frequencies and an attention model of four fifths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = work_dir(spark, "likelihood")
    docs.withColumn("ids", attention.encode_column(F.col("text"), tokenizer, n_ids=50257)).write.parquet(f"{path}/encoded", compression="zstd")
    encoded = spark.read.parquet(f"{path}/encoded")
    training = encoded.where(fold("doc_id", 5) != 1)
    model = attention.fit_to_ids(training, end_id=50256, n_ids=50257, work_path=path)
    scored = likelihood.score_texts(encoded, training, model, path)
    return scored.withColumn("held_out", fold("doc_id", 5) == 1)


def find_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one."""
    return nearest.nearest(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
