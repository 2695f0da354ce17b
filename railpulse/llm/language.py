"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of each word in both directions and gives every position a probability for each
language. A document's probabilities are the mean over all its positions. Words recur, so their sums are kept
for a bounded number of words; the result is the same as reading every word anew.

Training runs on the driver in numpy, by backpropagation through time, over a bounded sample of labelled
words; classification runs in Arrow batches on the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import sample_rows, text_udf

#: Words are read in pieces of at most so many bytes.
PIECE = 24
UNDETERMINED = "und"
#: A text in a learned language scores at least this share of the way from chance (all languages alike) to
#: certainty. Whole texts mostly reach 0.8, random letters 0.15.
LEAST_CERTAINTY = 0.25


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE] for i in range(0, len(word), PIECE)]


def _read(x: np.ndarray, table: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction for bytes ``x`` (position, word), and what the way back needs."""
    h = np.zeros((x.shape[1], inner.shape[0]), np.float32)
    size = inner.shape[0]
    states, steps = np.empty((len(x), *h.shape), np.float32), []
    for t, symbols in enumerate(x):
        given, kept = table[symbols], h @ inner
        gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, : 2 * size] + kept[:, : 2 * size]))
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(given[:, 2 * size :] + reset * kept[:, 2 * size :])
        steps.append((h, update, reset, new, kept[:, 2 * size :]))
        h = new + update * (h - new)
        states[t] = h
    return states, steps


def _read_back(x, steps, inner, d_states, d_table, d_inner) -> None:
    """Add the gradients of one direction to ``d_table`` and ``d_inner``."""
    d_h, d_given = np.zeros_like(steps[0][0]), np.empty((*x.shape, inner.shape[1]), np.float32)
    for t in reversed(range(len(x))):
        h, update, reset, new, kept = steps[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - update) * (1 - new * new)
        d_update = d_h * (h - new) * update * (1 - update)
        d_reset = d_new * kept * reset * (1 - reset)
        d_given[t] = d_kept = np.hstack([d_update, d_reset, d_new])
        d_kept[:, -h.shape[1] :] *= reset
        d_inner += h.T @ d_kept
        d_h = d_h * update + d_kept @ inner.T
    order = np.argsort(x, axis=None, kind="stable")
    symbols, starts = np.unique(x.ravel()[order], return_index=True)
    d_table[symbols] += np.add.reduceat(d_given.reshape(-1, inner.shape[1])[order], starts)


@dataclass
class LanguageModel:
    languages: list[str]
    #: forward table and inner weights, backward table and inner weights, output weights and bias
    weights: list[np.ndarray]
    keep: int = 400_000
    _rows: dict[bytes, int] = field(default_factory=dict, repr=False)
    _sums: np.ndarray | None = field(default=None, repr=False)

    def positions(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability of each language at every position of words of one length."""
        table, inner, back_table, back_inner, out, bias = self.weights
        ahead, steps = _read(x, table, inner)
        behind, back_steps = _read(x[::-1], back_table, back_inner)
        both = np.concatenate([ahead, behind[::-1]], axis=2)
        scores = both @ out + bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), (steps, back_steps, both)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions of words ``x`` in languages ``y``."""
        p, (steps, back_steps, both) = self.positions(x)
        table, inner, back_table, back_inner, out, _ = self.weights
        d = p
        d[:, np.arange(len(y)), y] -= 1
        d /= x.size
        found = [np.zeros_like(w) for w in self.weights]
        found[4][:] = np.einsum("tbh,tbk->hk", both, d)
        found[5][:] = d.sum(axis=(0, 1))
        d_both = d @ out.T
        half = inner.shape[0]
        _read_back(x, steps, inner, d_both[:, :, :half], found[0], found[1])
        _read_back(x[::-1], back_steps, back_inner, d_both[::-1, :, half:], found[2], found[3])
        return found

    def _learn_words(self, words: set[bytes]) -> None:
        """Add the summed position probabilities of new words, read in groups of one length."""
        if self._sums is None or len(self._rows) > self.keep:
            self._rows.clear()
            self._sums = np.zeros((0, len(self.languages)), np.float32)
        new = [w for w in words if w not in self._rows]
        owner, pieces = [], []
        for i, word in enumerate(new):
            for piece in _pieces(word):
                owner.append(i)
                pieces.append(piece)
        sums = np.zeros((len(new), len(self.languages)), np.float32)
        lengths, owner = np.fromiter(map(len, pieces), np.int64, len(pieces)), np.array(owner, np.int64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for part in np.array_split(at, len(at) // 8192 + 1):
                x = np.frombuffer(b"".join([pieces[i] for i in part]), np.uint8).reshape(len(part), length).T
                np.add.at(sums, owner[part], self.positions(x)[0].sum(axis=0))
        start = len(self._sums)
        self._rows.update(zip(new, range(start, start + len(new))))
        self._sums = np.concatenate([self._sums, sums])

    def classify(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its probability for each text; ``und`` and 0 where no letter shows one."""
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and size < 4_000_000:
                size += len(texts[last] or "")
                last += 1
            split = [(t or "").encode().lower().split() for t in texts[first:last]]
            self._learn_words(set().union(*split))
            for text, words in zip(texts[first:last], split):
                if not words or not self.languages or not has_letter(text):
                    yield UNDETERMINED, 0.0
                    continue
                sums = self._sums[np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))]
                p = sums.sum(axis=0, dtype=np.float64) / sum(map(len, words))
                best = int(p.argmax())
                yield self.languages[best], float(min(1.0, p[best]))
            first = last

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "weights": self.weights, "keep": self.keep, "_rows": {}, "_sums": None}


def has_letter(text: str) -> bool:
    return any(unicodedata.category(c)[0] == "L" for c in text)


def train(
    words: list[bytes], languages: list[str], counts: np.ndarray, hidden: int = 16, steps: int = 450, batch: int = 256
) -> LanguageModel:
    """Fit the network to words with their language and count. Equal input gives an equal model."""
    names = sorted(set(languages))
    rng = np.random.default_rng(0)
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    weights = [small(256, 3 * hidden), small(hidden, 3 * hidden), small(256, 3 * hidden), small(hidden, 3 * hidden)]
    model = LanguageModel(names, [*weights, small(2 * hidden, len(names)), np.zeros(len(names), np.float32)])
    if len(names) < 2:
        return model
    y = np.array([names.index(x) for x in languages])
    lengths = np.array([len(w) for w in words])
    # Frequent words count more, but not in proportion, so that rare ones are learned too; languages alike.
    weight = np.sqrt(counts)
    weight = weight / np.bincount(y, weight)[y]
    by_length = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    sizes = np.array(list(by_length))
    mass = np.array([weight[at].sum() * n for n, at in by_length.items()])
    sampled = {n: weight[at] / weight[at].sum() for n, at in by_length.items()}
    mean, square = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        n = rng.choice(sizes, p=mass / mass.sum())
        drawn = rng.choice(by_length[n], batch, p=sampled[n])
        x = np.frombuffer(b"".join([words[i] for i in drawn]), np.uint8).reshape(batch, n).T
        rate = 0.02 * (1 - step / (steps + 1))
        for w, m, v, g in zip(model.weights, mean, square, model.gradients(x, y[drawn])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def fit_language_model(
    docs: DataFrame, sample_docs: int = 2_000, sample_words: int = 60_000,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Train on the words of at most ``sample_docs`` documents with a known language.

    Of the distinct pieces that they are cut into, at most ``sample_words`` are drawn by hash. Null texts and languages take no part;
    without any, the model calls every text undetermined.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    drawn = sample_rows(known, "id", sample_docs)
    words = drawn.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    # Words are cut as they are for scoring, so that nothing of scripts without spaces is left out.
    cut = F.pandas_udf(lambda column: column.map(lambda word: _pieces(word.encode())), "array<binary>")
    pieces = words.groupBy("lang", "word").count().select("lang", "count", F.explode(cut("word")).alias("piece"))
    counted = pieces.groupBy("lang", "piece").agg(F.sum("count").alias("count"))
    rows = sorted(sample_rows(counted, "piece", sample_words).collect())
    return train([bytes(r["piece"]).lower() for r in rows], [r["lang"] for r in rows], np.array([r["count"] for r in rows]))


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) of a text; null and letterless texts are ``und`` with 0."""
    return text_udf("lang_pred string, score double", model.classify)(text)


def in_learned_language(model: LanguageModel, text: Column, found: Column) -> Column:
    """Whether a text is in one of the model's languages by ``found``, what ``identify`` gives for it.

    The least score is that of ``LEAST_CERTAINTY``, and lower for short texts, as a few words show little: by one
    over the square root of their bytes. If fewer than two languages were learned, any text with a letter passes.
    """
    if len(model.languages) < 2:
        return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    chance = 1 / len(model.languages)
    allowance = 1 / F.sqrt(F.greatest(F.octet_length(text), F.lit(1)))
    enough = found["score"] >= chance + LEAST_CERTAINTY * (1 - chance) - allowance
    return (found["lang_pred"] != UNDETERMINED) & enough
