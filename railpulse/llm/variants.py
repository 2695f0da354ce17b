"""Group the spelling variants of words: each word leads to a far more frequent one that differs by one letter.

The alphabet is reduced to a few symbols, with letters dealt so that all symbols are about equally frequent. Two words
that differ by one edit have reduced words that differ by one edit at most. So for each reduced word all one-edit
neighbours are generated, a few dozen thanks to the small alphabet, and joined with the reduced words that exist.
Only words whose reduced words meet are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import with_id
from railpulse.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
_U = np.uint64


def count_words(
    docs: DataFrame, least_letters: int = 7, text_col: str = "text", held: int = 200_000,
    edit: Callable[[str, str], str] | None = None, id_col: str = "doc_id",
) -> DataFrame:
    """``word, n`` of all runs of letters that have at least ``least_letters`` of them, with A-Z lower-cased.

    Each task adds up its counts before they are shuffled, and hands them on whenever it holds about ``held`` words.
    Null and empty texts have none. ``edit`` makes the text to count of a row's id, as text, and its text; it runs in the
    same step, so that whole texts are handed to Python once only.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")
    names = ["word", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for row in batch.column(0):
                text = edit(*row.as_py().values()) if edit else row.as_py()
                found.update(runs.findall(text.encode().lower().decode()))
                if len(found) >= held:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names)
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names)

    texts = docs.where(F.col(text_col).isNotNull()).select(with_id(id_col, text_col) if edit else F.col(text_col))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_symbols(words: DataFrame, symbols: int) -> dict[str, int]:
    """A symbol, from 1 to ``symbols``, for every letter of ``words``, so that symbols are about equally frequent."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    load, found = [0] * symbols, {}
    for letter, count in sorted(letters, key=lambda r: (-r["count"], r["letter"])):
        found[letter] = load.index(min(load)) + 1
        load[found[letter] - 1] += count
    return found


class Reducer:
    """Numbers for reduced words and for all their neighbours.

    The symbols are the digits of the number. Words of over 20 letters may share one by overflow, which only leads to
    more comparisons.
    """

    def __init__(self, symbol_of: dict[str, int], symbols: int):
        self.table = {ord(letter): chr(symbol) for letter, symbol in symbol_of.items()}
        self.symbols, self.base = symbols, symbols + 1 | 1

    def digits(self, words: list[str]) -> np.ndarray:
        """Symbols of words of equal length, a row each."""
        joined = "".join(words).translate(self.table).encode("utf-32-le")
        return np.frombuffer(joined, np.uint32).astype(_U).reshape(len(words), -1)

    def _ends(self, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all beginnings and endings of the words, and powers of the base."""
        size = digits.shape[1]
        power = np.cumprod(np.r_[_U(1), np.full(size + 1, self.base, _U)])
        head, tail = np.zeros((2, len(digits), size + 1), _U)
        for i in range(size):
            head[:, i + 1] = head[:, i] * _U(self.base) + digits[:, i]
            tail[:, size - 1 - i] = digits[:, size - 1 - i] * power[i] + tail[:, size - i]
        return head, tail, power

    def number(self, words: list[str]) -> np.ndarray:
        return self._ends(self.digits(words))[0][:, -1].view(np.int64)

    def neighbours(self, words: list[str]) -> Iterator[np.ndarray]:
        """For each of several words of equal length, its own number and those of all words one edit away.

        Of two neighbours, only the one with the smaller number lists the other.
        """
        digits = self.digits(words)
        head, tail, power = self._ends(digits)
        size, every = digits.shape[1], np.arange(1, self.symbols + 1, dtype=_U)
        left = np.arange(size, -1, -1)  # symbols from each place on
        # Deleting either of two equal symbols gives the same word, and so does inserting one before or after them.
        shorter = head[:, :-1] * power[left[1:]] + tail[:, 1:]
        alone = np.ones(digits.shape, bool)
        alone[:, :-1] = digits[:, :-1] != digits[:, 1:]
        other = digits[:, :, None] != every
        replaced = (head[:, :-1] * power[left[:-1]] + tail[:, 1:])[:, :, None] + every * power[left[1:], None]
        longer = (head * power[left + 1] + tail)[:, :, None] + every * power[left, None]
        fresh = np.ones(longer.shape, bool)
        fresh[:, :-1] = other
        flat = lambda x: x.reshape(len(words), -1)
        own = head[:, -1:]
        found = np.concatenate([own, shorter, flat(replaced), flat(longer)], axis=1).view(np.int64)
        wanted = np.concatenate([own == own, alone, flat(other), flat(fresh)], axis=1) & (found >= own.view(np.int64))
        for numbers, some in zip(found, wanted):
            yield numbers[some] if size <= 20 else np.unique(numbers[some])

    def column(self, kind: str, word: str = "word") -> Column:
        """``number`` or ``neighbours`` of a column of words."""

        def run(words: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(words), index=words.index, dtype=object)
            for _, same in words.groupby(words.str.len()):
                out[same.index] = pd.Series(list(getattr(self, kind)(same.tolist())), same.index, dtype=object)
            return out

        if kind == "number":
            return F.pandas_udf(lambda words: run(words).astype("int64"), "long")(F.col(word))
        return F.pandas_udf(run, "array<long>")(F.col(word))


def near_words(words: DataFrame, work_path: str, symbols: int | None = None) -> DataFrame:
    """``word, n, other, other_n`` for every two of the distinct ``words`` (``word, n``) one edit apart, both ways.

    An edit inserts, deletes or replaces one letter. Without ``symbols``, the alphabet gets as many as give more
    reduced words of nine letters than there are words, so that few words share a reduced one. Numbered words are
    stored below ``work_path``.
    """
    spark = words.sparkSession
    size = symbols or max(2, int(np.ceil(words.count() ** (1 / 9))))
    reducer = Reducer(learn_symbols(words, size), size)
    words.where("word <> ''").select("word", "n", reducer.column("number").alias("reduced")).write.parquet(f"{work_path}/reduced")
    stored = spark.read.parquet(f"{work_path}/reduced")

    known = stored.groupBy("reduced").agg(F.min("word").alias("word"))
    around = known.select("reduced", F.explode(reducer.column("neighbours")).alias("near"))
    pairs = around.join(known.select(F.col("reduced").alias("near")), "near")
    left = stored.join(pairs, "reduced")
    right = stored.select(F.col("reduced").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    met = left.join(right, "near").where((F.col("reduced") != F.col("near")) | (F.col("word") < F.col("other")))
    once = met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")
    both = F.explode(
        F.array(
            F.struct("word", "n", "other", "other_n"),
            F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
        )
    )
    return once.select(both.alias("pair")).select("pair.*")


def group_variants(words: DataFrame, work_path: str, times: int = 10, symbols: int | None = None) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word`` with its count ``n``).

    ``form`` is the most frequent word one edit away (ties: the first in code-point order) if it is at least
    ``times`` as frequent, else null. ``root`` is the end of the chain of forms, the word itself if it has none.
    ``n_near`` counts all words one edit away. Intermediate tables go below ``work_path``, a new shared folder.
    """
    ensure_checkpoint_dir(words.sparkSession)
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best")
    near = near_words(words, work_path, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    frequent = -F.col("best.rank") >= times * F.col("n")
    found = joined.select(
        "word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")
    ).checkpoint()

    # Each round doubles the steps taken along the chain. Counts grow tenfold a step, so chains are short.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
