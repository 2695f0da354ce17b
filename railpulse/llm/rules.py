"""Quality rules learned from labelled documents as an ordered list of readable threshold conditions.

Every text is described by a few counts. Sequential covering then learns which combinations mark bad
documents: a rule grows condition by condition while that separates bad from good better, is pruned on rows
it was not grown on, and takes the documents it covers out of the next rule's sight. The result is applied
as one Spark conditional expression over the counts, so every decision can be read and explained.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import labelled_texts, text_udf

COUNTS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
            n_lines long, n_upper long, n_digits long, n_bangs long"""

#: What rules may test, each from the counts of one text alone.
MEASURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "bang_share": ("n_bangs", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"


def _repeated_words(words: list[int], distinct: int) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    w = np.array(words, dtype=np.int64)
    pairs = w[:-2] * distinct + w[1:-1]
    if distinct > 2_000_000:  # else the product of three word numbers fits 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * distinct + w[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(w), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def describe_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text. Words are separated by ASCII white space; a null text has none."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    numbers: dict[bytes, int] = {}
    numbered = [numbers.setdefault(w, len(numbers)) for w in words]
    return (
        len(words),
        len(text) - (len(raw) - sum(map(len, words))),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(numbered, len(numbers)),
        len(lines),
        without(_UPPER),
        without(_DIGITS),
        raw.count(b"!"),
    )


def counts(text: Column) -> Column:
    """The ``COUNTS`` of a text as a struct."""
    return text_udf(COUNTS, lambda texts: map(describe_text, texts))(text)


def measures(of: Column) -> dict[str, Column]:
    """The ``MEASURES`` as Spark expressions over a struct of counts; 0 where a text has no words or lines."""
    return {m: F.coalesce(F.try_divide(of[a], of[b]), F.lit(0.0)) for m, (a, b) in MEASURES.items()}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.measure] > self.threshold if self.above else rows[self.measure] <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


#: A document is bad if all conditions of any rule hold.
Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(rows) for c in rule), np.ones(n, dtype=bool))


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int, cuts: int) -> Rule:
    """Add the condition with the largest information gain until the rule covers bad rows only."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < max_conditions and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, best_gain = None, 1e-9
        for measure, values in rows.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0, 1, cuts), method="lower")):
                for above in (True, False):
                    kept = inside & Condition(measure, above, threshold).holds(rows)
                    p1, n1 = bad[kept].sum(), (~bad[kept]).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > best_gain:
                            best, best_gain = Condition(measure, above, float(threshold)), gain
        if best is None:
            break
        # The threshold moves to the middle of the gap between the rows on its two sides.
        values = rows[best.measure][inside]
        sides = values[values <= best.threshold].max(), values[values > best.threshold].min(initial=np.inf)
        if np.isfinite(sides[1]):
            best = Condition(best.measure, best.above, float(np.mean(sides)))
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray],
    bad: np.ndarray,
    max_rules: int = 12,
    max_conditions: int = 4,
    least_precision: float = 0.9,
    cuts: int = 40,
) -> list[Rule]:
    """Sequential covering over measured rows. Two thirds of the rows grow a rule, the others prune it.

    A rule must be right for ``least_precision`` of the rows it covers; without such a rule, learning ends.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    third = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and bad[left & ~third].any():
        at = left & ~third
        rule = _grow({m: v[at] for m, v in rows.items()}, bad[at], max_conditions, cuts)

        def worth(rule: Rule, on: np.ndarray) -> float:
            kept = _covered(rule, rows, len(bad)) & on
            return (bad[kept].sum() - (~bad[kept]).sum()) / max(1, kept.sum())

        held = left & third if bad[left & third].any() else left
        while len(rule) > 1 and worth(rule[:-1], held) >= worth(rule, held):
            rule = rule[:-1]
        covered = _covered(rule, rows, len(bad)) & left
        if not rule or not covered.any() or bad[covered].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> list[Rule]:
    """Learn rules from at most ``sample_rows`` documents with a ``quality`` label (1 good, 0 bad).

    Documents without a label, or with a null one, take no part. Without bad examples there are no rules.
    """
    sample = labelled_texts(docs, labels, "quality", sample_rows)
    counted = sample.select("id", "label", counts(F.col("text")).alias("c"))
    got = counted.select("id", "label", *[v.alias(m) for m, v in measures(F.col("c")).items()]).toPandas()
    got = got.sort_values(["id", "label", *MEASURES])
    return learn_rules({m: got[m].to_numpy(float) for m in MEASURES}, got["label"].to_numpy() == 0)


def verdict(rules: list[Rule], of: Column) -> Column:
    """The first rule that holds for a struct of counts, as text; null where none does."""
    values = measures(of)
    decided = F.lit(None).cast("string")
    for rule in reversed(rules):
        tests = [values[c.measure] > c.threshold if c.above else values[c.measure] <= c.threshold for c in rule]
        decided = F.when(reduce(Column.__and__, tests), F.lit(" and ".join(map(str, rule)))).otherwise(decided)
    return decided


def base_failed(of: Column) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word windows."""
    return (of["n_words"] < 50) | (100 * of["n_repeat_words"] > 50 * of["n_words"])


def apply_rules(docs: DataFrame, rules: list[Rule], text_col: str = "text", into: str = "quality_rules") -> DataFrame:
    """Add a struct column ``into``: the counts, ``base_failed``, the ``reason`` of a learned rule, ``kept``.

    Null and empty texts have no words, so they fail the base rule. All other columns stay as they are.
    """
    counted = docs.withColumn(into, counts(F.col(text_col)))
    c = F.col(into)
    reason = verdict(rules, c)
    return counted.withColumn(
        into,
        c.withField("base_failed", base_failed(c))
        .withField("reason", reason)
        .withField("kept", ~base_failed(c) & reason.isNull()),
    )
