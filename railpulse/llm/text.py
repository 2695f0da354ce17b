"""Shared helpers: run Python over a text column in Arrow batches, and draw bounded labelled samples."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_udf(schema: str, describe: Callable[[list], Iterable[tuple]]) -> Callable[[Column], Column]:
    """A column function from text to a struct of ``schema``, a list of fields of simple types.

    ``describe`` gets one batch of texts (``None`` where null) and gives one tuple per text, in order. All
    other columns of the row stay in the JVM, so ids keep their exact type and may be null or repeated.
    Given a column of structs instead, ``describe`` gets a tuple per row.
    """
    names = [field.split()[0] for field in schema.split(",")]

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            gc.disable()  # the rows hold no cycles, and scanning kept words again and again takes long
            try:
                given = texts.tolist() if isinstance(texts, pd.Series) else list(texts.itertuples(index=False, name=None))
                rows = list(describe(given))
            finally:
                gc.enable()
            yield pd.DataFrame(rows, columns=names)

    return run


def with_id(id_col: str, text_col: str) -> Column:
    """A struct of a row's id as text, empty where null, and its text: what functions that edit texts take."""
    return F.struct(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))


def fold(id_col: str, folds: int) -> Column:
    """Stable fold of a row: crc32 of its id as text, modulo ``folds``; null ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those whose hashed ``key`` is smallest.

    Only hashes are ordered; the rows themselves are picked by a filter where they are read.
    """
    drawn = F.xxhash64(key)
    last = df.select(drawn.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(drawn <= F.lit(last)).limit(rows)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, text, label`` of at most ``rows`` labelled documents, drawn by hashed id.

    The drawn labels number at most ``rows``, which bounds what is broadcast to the documents.
    """
    drawn = sample_rows(
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"), F.col(label_col).alias("label")
        ),
        "id",
        rows,
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
