"""Document quality from labels of its lines: a linear-chain conditional random field in numpy.

Every line is good or bad. Its own features and those of the lines around it speak for one of the two, and
neighbouring lines tend to agree. The forward-backward algorithm gives each line's probability of being good,
and a document's quality is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from railpulse.llm.text import labelled_texts, text_udf

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>=_{}[]@^~\\"


def line_features(line: bytes, seen: set[bytes]) -> tuple[float, ...]:
    """Features of one line; ``seen`` holds the document's earlier lines."""
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * 9
    n, count = len(line), len(words)
    share = lambda chars: (n - len(line.translate(None, chars))) / n
    symbols, upper, bangs, repeated = share(_SYMBOLS), share(_UPPER), line.count(b"!") / count, 1 - len(set(words)) / count
    again = float(line in seen)
    seen.add(line)
    return (
        0.0,
        min(1.0, 5 * symbols),
        float(symbols > 0.03),
        upper,
        float(upper > 0.5),
        min(1.0, bangs),
        share(_DIGITS),
        repeated if count > 8 else 0.0,
        float(repeated > 0.7 and count > 8),
        again,
    )


N_FEATURES = 10


def document_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (own, previous line's, next line's, constant), line weights, lines per text."""
    rows, weights, counts = [], [], []
    for text in texts:
        lines, seen = (text or "").encode().split(b"\n"), set()
        rows += [line_features(line, seen) for line in lines]
        weights += [len(line) for line in lines]
        counts.append(len(lines))
        if not any(weights[-len(lines) :]):
            weights[-len(lines) :] = [1] * len(lines)
    own, counts = np.array(rows, np.float64).reshape(-1, N_FEATURES), np.array(counts, np.int64)
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), np.array(weights, np.float64), counts


@dataclass
class LineModel:
    #: Weight of each feature for "good", and log weight of a line's state (row) being followed by another.
    features: np.ndarray
    steps: np.ndarray

    def marginals(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "good" for every line, and the expected number of each pair of neighbouring states.

        The sequences lie one after another in ``x``. All of them advance together, one line at a time.
        """
        logit = np.clip(x @ self.features, -30, 30)
        local = np.stack([np.ones_like(logit), np.exp(logit)], axis=1)
        local /= local.sum(axis=1, keepdims=True)
        order = np.argsort(-counts, kind="stable")
        starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        move, pairs = np.exp(self.steps), np.zeros((2, 2))
        ahead, behind = local.copy(), np.ones_like(local)
        for t in range(1, longest):
            at = starts[: active[t]] + t
            a = (ahead[at - 1] @ move) * local[at]
            ahead[at] = a / a.sum(axis=1, keepdims=True)
        for t in range(longest - 1, 0, -1):
            at = starts[: active[t]] + t
            coming = behind[at] * local[at]
            b = coming @ move.T
            joint = ahead[at - 1][:, :, None] * move * coming[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), pairs

    def score(self, texts: list[str | None]) -> Iterator[tuple[float]]:
        """Length-weighted mean of the line probabilities of each text, a bounded number of characters at a time."""
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and size < 4_000_000:
                size += len(texts[last] or "")
                last += 1
            x, weights, counts = document_features(texts[first:last])
            good, _ = self.marginals(x, counts)
            starts = np.cumsum(counts) - counts
            means = np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts)
            yield from ((min(1.0, max(0.0, float(m))),) for m in means)
            first = last


def train(texts: list[str], good: np.ndarray, rounds: int = 250, window: int = 40) -> LineModel:
    """Fit to labelled texts by gradient ascent on the likelihood of "every line has its text's label".

    Long texts are learned from in windows of ``window`` lines. Equal input gives an equal model.
    """
    model = LineModel(np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    if not len(texts):
        return model
    x, _, lines = document_features(texts)
    y = np.repeat(good.astype(float), lines)
    counts = np.array([min(window, n - i) for n in lines for i in range(0, n, window)])
    # Each text counts alike, however many lines it has.
    of_text = np.repeat(1 / lines, lines)
    seen = np.zeros((2, 2))
    inner = np.add.reduceat(np.ones(len(y)), np.cumsum(counts) - counts) - 1
    labels = y[np.cumsum(counts) - counts]
    seen[0, 0], seen[1, 1] = inner[labels == 0].sum(), inner[labels == 1].sum()
    mean, square = np.zeros(len(model.features) + 4), np.zeros(len(model.features) + 4)
    for step in range(1, rounds + 1):
        p, pairs = model.marginals(x, counts)
        by_feature = x.T @ ((y - p) * of_text) / len(texts) - 1e-4 * model.features
        by_step = (seen - pairs) / max(1, len(y)) - 1e-2 * model.steps
        g = np.concatenate([by_feature, by_step.ravel()])
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        moved = 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model.features += moved[:-4]
        model.steps += moved[-4:].reshape(2, 2)
    return model


def fit_line_model(docs: DataFrame, labels: DataFrame, sample_docs: int = 2_500) -> LineModel:
    """Train on at most ``sample_docs`` documents with a ``quality`` label (1 good, 0 bad), drawn by hashed id."""
    rows = sorted(labelled_texts(docs, labels, "quality", sample_docs).collect(), key=lambda r: (r["id"], r["label"]))
    return train([r["text"] for r in rows], np.array([r["label"] == 1 for r in rows]))


def quality(model: LineModel, text: Column) -> Column:
    """Struct with the ``score`` (0 to 1, higher is better) of a text; null and empty texts are one empty line."""
    return text_udf("score double", model.score)(text)
