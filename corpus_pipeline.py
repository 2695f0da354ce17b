"""Turn raw documents into packed training sequences, one stored table after another.

Each stage takes the documents that the one before it kept. All but the last return the columns of the
documents; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import credentials, language, near_duplicates, packing, rules
from railpulse.llm.jobs import read, tokenizer_file
from railpulse.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that are in none of the languages learned from the others."""
    model = language.fit_language_model(docs)
    found = docs.withColumn("_language", language.identify(model, F.col("text")))
    return found.where(language.in_learned_language(model, F.col("text"), F.col("_language"))).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a rule learned from labelled ones."""
    learned = rules.fit_rules(docs, read(spark, sf_dir, "labels"))
    return rules.apply_rules(docs, learned, into="_rules").where("_rules.kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and every one without words.

    Rows are told apart by a stored key of their own, so null and repeated ids lose no text.
    """
    path = work_dir(spark, "near-duplicates")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    found = near_duplicates.near_duplicates(rows, path, words_per_shingle=5, id_col="_row")
    kept = found.where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential in the texts by its kind, and count the characters anew."""
    found = credentials.find_credentials(docs, credentials.learn_weights(docs), into="_credentials")
    clean = found.withColumn("text", credentials.redact(F.col("text"), F.col("_credentials")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of at most 2048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("credentials", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``; each stage's result is stored and read again."""
    docs, path = read(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
