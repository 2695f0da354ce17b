"""Find stretches of a text that repeat the same words over and over, with the period of each.

For each word, the latest earlier occurrence of the window that starts there gives a lag. Words that follow each
other with the same lag lie on one diagonal of the matrix of matching words, whose length grows word by word; where
a diagonal ends, it is a run if it is long enough. Only windows that occur before have a cell on a diagonal, so the
matrix is sparse. Windows come in lengths of 4, 6, 8, 12, 16 words and so on, each for the lags that it covers
twice: an earlier copy of such a window can't lie nearer than the run's smallest period. So one cell a word
suffices, however often single words recur, and the time is that of a few sorts of the text's words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import text_udf, with_id

LEAST_WORDS, LEAST_PERIODS = 6, 4


def _named(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small equal numbers for equal ``pairs``, and how far before each its latest earlier copy lies (0: there is none)."""
    order = pairs.argsort(kind="stable")
    ranked = pairs[order]
    again = np.empty(len(pairs), bool)
    again[:1], again[1:] = False, ranked[1:] == ranked[:-1]
    names, lags = np.zeros((2, len(pairs)), np.int64)
    repeated = np.flatnonzero(again)
    if len(repeated):
        names[order] = np.cumsum(~again) - 1
        lags[order[repeated]] = order[repeated] - order[repeated - 1]
    return names, lags


def _diagonals(lags: np.ndarray, width: int, shorter: int) -> Iterator[tuple[int, int, int]]:
    """Runs whose period ``width`` covers twice and ``shorter`` does not."""
    cells = np.flatnonzero((2 * lags > shorter) & (2 * lags <= width))
    if not len(cells):
        return
    ends = np.flatnonzero((np.diff(cells) != 1) | (np.diff(lags[cells]) != 0))
    for first, last in zip(cells[np.r_[0, ends + 1]].tolist(), cells[np.r_[ends, len(cells) - 1]].tolist()):
        period = int(lags[first])
        length = last - first + width + period
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            yield first - period, length, period


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    A run is a stretch in which words one period apart are equal. It spans at least six words and four periods, has
    no smaller period, and can't be extended either way.
    """
    single, known = pd.factorize(np.array(words, dtype=object))
    if len(single) < LEAST_WORDS or len(known) == len(single):
        return []
    half = single[:-1] * len(known) + single[1:]
    if len(known) > 2**15:  # else four numbers of words fit in 63 bits
        half, _ = _named(half)
    whole, lags = _named(half[:-2] * (int(half.max()) + 1) + half[2:])
    found, width, shorter = list(_diagonals(lags, 4, 0)), 4, 4
    # ``half`` and ``whole`` name the windows of width / 2 and width words.
    half, _ = _named(half) if lags.any() else (half, None)
    while lags.any():
        for other, wider in ((half, 3 * width // 2), (whole, 2 * width)):
            if len(single) < wider:
                return sorted(found)
            second = other[width:]
            named, lags = _named(whole[: len(second)] * (int(second.max()) + 1) + second)
            found += _diagonals(lags, wider, shorter)
            shorter = wider
        half, whole, width = whole, named, 2 * width
    return sorted(found)


def _describe(texts: list, joined: bool, edit: Callable[[str, str], str] | None) -> Iterator[tuple]:
    for text in texts:
        if edit:
            text = text[1] and edit(*text)
        words = (text or "").encode().split()
        runs = find_runs(words)
        kept = b" ".join(words).decode() if joined else None
        if joined and runs:
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            kept = b" ".join([w for w, over in zip(words, np.cumsum(change).tolist()) if not over]).decode()
        yield len(words), [r[0] for r in runs], [r[1] for r in runs], [r[2] for r in runs], kept


def periodic_runs(
    docs: DataFrame, text_col: str = "text", into: str = "periodic", collapse: bool = True,
    edit: Callable[[str, str], str] | None = None, id_col: str = "doc_id",
) -> DataFrame:
    """Add struct ``into``: ``n_words``, ``runs`` (start, length and period in words, by start) and ``collapsed``.

    Words are separated by ASCII white space. ``collapsed`` is the text with each run cut to its first period and
    words joined by one space, or null without ``collapse``. Null, empty and blank texts have no words and no runs,
    and collapse to an empty text. All other columns and rows stay; a column named ``into`` is replaced.
    ``edit`` makes the text to search of a row's id, as text, and its text; it runs in the same step, so that whole
    texts are handed to Python once only.
    """
    fields = "n_words long, start array<long>, length array<long>, period array<long>, collapsed string"
    found = text_udf(fields, partial(_describe, joined=collapse, edit=edit))(with_id(id_col, text_col) if edit else F.col(text_col))
    # The struct goes through an array of one element, so that the Python function is called once.
    shaped = lambda f: F.struct(
        f["n_words"].alias("n_words"),
        F.zip_with(
            F.arrays_zip(f["start"].alias("start"), f["length"].alias("length")),
            f["period"],
            lambda s, p: F.struct(s["start"].alias("start"), s["length"].alias("length"), p.alias("period")),
        ).alias("runs"),
        f["collapsed"].alias("collapsed"),
    )
    return docs.withColumn(into, F.transform(F.array(found), shaped)[0])
