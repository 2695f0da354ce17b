"""Find credentials in texts: three fixed patterns, and character Markov models for other random strings.

Two first-order models give the probability of each character after another, one in random strings and one in
ordinary names. Both are learned from labelled samples: keys against identifiers, paths and addresses, to which the
texts themselves add their words and the credentials that the patterns find. A long token whose log-likelihood
ratio favours the random model clearly is reported too. Everything runs in Spark expressions; the models are one
array of 16,384 weights.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the least length of what its last group matches. Kinds are listed by priority.
PATTERNS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]
#: Patterns that match just the runs that are long enough, for the kinds where a run can't start later.
_LONG_RUNS = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
RANDOM_KIND = "random"
_CODES = 128
#: Alphabets that keys are written in.
_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789abcdef",
              string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "-_")
#: Words that names of programs, files and web pages are made of.
_NAME_WORDS = """
abstract account action address admin api app archive array article asset async auth backup base batch blog body boolean
buffer build button cache callback category channel check class client cloud code column com command common config
connection container content context controller copy count create current custom data debug default delete device dialog
directory display document download driver edit element email engine entity error event example exception export factory
field file filter find first folder form format function get global group handler hash height help history home host html
http image import index info init install instance interface item java job json key label language last layout length
level library link list load local log main manager map max memory message method min model module month name network
new node number object old option order org output package page parser path payment photo platform player plugin policy
pool post print private process product profile project proxy public query queue random read record register release
request resource response result route
"""


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array, all those before it merged, starting with 0.

    Blocks of about the square root of the size keep the work low.
    """
    total = lambda part: F.aggregate(part, F.lit(0), merge)

    # What is used for many elements first becomes an element of an array itself, so that it is worked out once.
    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    def by_blocks(v: Column) -> Column:
        size = F.size(v)
        block = F.ceil(F.sqrt(size)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), block), lambda k: total(F.slice(v, k * block + 1, block)))
        before = lambda b: F.transform(F.sequence(F.lit(0), block), lambda k: total(F.slice(b, F.lit(1), k)))
        place = lambda b: F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda i: merge(
                F.element_at(b, (i / block).cast("int") + 1), total(F.slice(v, (i - i % block) + 1, i % block))
            ),
        )
        return once(blocks, lambda b: once(before(b), place))

    return F.when(F.size(values) > 0, once(values, by_blocks)).otherwise(F.array().cast("array<int>"))


def _with_matches(docs: DataFrame, name: str, pattern: str, text_col: str) -> DataFrame:
    """Add ``name``: start, end and text of every match of ``pattern``, leftmost first without overlaps."""
    text, found, gaps, starts = F.col(text_col), f"{name}_found", f"{name}_gaps", f"{name}_starts"
    lengths = lambda strings: F.transform(strings, lambda s: F.length(s))
    docs = docs.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    none = F.array().cast("array<int>")
    docs = docs.withColumn(gaps, F.when(F.size(found) > 0, lengths(F.split(text, pattern, -1))).otherwise(none))
    # Steps alternate between a gap and a match; the start of match i is the sum of all before it and its gap.
    steps = F.zip_with(F.slice(F.col(gaps), 1, F.size(found)), F.concat(F.array(F.lit(0)), lengths(F.col(found))),
                       lambda gap, match: gap + match)
    docs = docs.withColumn(starts, F.when(F.size(found) > 0, F.slice(steps, F.lit(1), F.size(found))).otherwise(none))
    docs = docs.withColumn(
        starts, F.zip_with(running(F.col(starts), lambda a, b: a + b), F.col(starts), lambda before, own: before + own)
    )
    spans = F.zip_with(
        F.col(starts), F.col(found),
        lambda start, match: F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match")),
    )
    return docs.withColumn(name, spans).drop(found, gaps, starts)


def _pairs(token: Column) -> Column:
    """Codes of neighbouring characters of an ASCII token as one number each."""
    code = lambda i: F.ascii(F.substring(token, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: code(i) * _CODES + code(i + 1))


def made_up_names(rng: random.Random, count: int) -> list[str]:
    """Identifiers, paths and addresses put together from common words, and some rulers of one character."""
    words = _NAME_WORDS.split()
    names = [mark * 40 for mark in _SYMBOLS for _ in range(count // 200)]
    for i in range(count):
        some = rng.choices(words, k=rng.randint(2, 6))
        if rng.random() < 0.2:
            some.insert(rng.randint(1, len(some)), str(rng.choice([rng.randint(0, 9), rng.randint(1990, 2030), rng.randint(0, 999)])))
        capital = [w.capitalize() for w in some]
        names.append([
            "".join(capital), some[0] + "".join(capital[1:]), "_".join(some), "_".join(some).upper(), "-".join(some), "/".join(some),
            "/".join(some[:2] + ["".join(capital[2:])]), "/".join(some[:2] + ["-".join(some[2:])]),
        ][i % 8])
    return names


def made_up_keys(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_ALPHABETS[i % len(_ALPHABETS)], k=40)) for i in range(count)]


def _pair_counts(tokens: list[str]) -> np.ndarray:
    counts = np.zeros((_CODES, _CODES))
    for token in tokens:
        codes = np.frombuffer(token.encode(), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


_SYMBOLS = "+/_=-"
_KIND = np.array([0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit() else 3 for c in range(_CODES)])
_FOLDED = np.array([ord(chr(c).lower()) for c in range(_CODES)])


def _model(samples: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log probability of each character after another.

    It is that of the change between small letters, capitals, digits and other characters, times that of the
    character among its kind. Letters are told by the letter before, whatever their case. There, the samples and the
    corpus weigh the same, so that neither the size nor the topic of the corpus decides what is ordinary.
    """
    kinds = np.ones((4, 4))
    np.add.at(kinds, (_KIND[:, None], _KIND[None, :]), samples)
    letters = np.zeros((_CODES, _CODES))
    for counts in (samples, corpus) if corpus.any() else (samples,):
        folded = np.zeros((_CODES, _CODES))
        np.add.at(folded, (_FOLDED[:, None], _FOLDED[None, :]), counts)
        known = folded[:, 97:123] + 0.5 + 20 * folded[:, 97:123].sum(axis=0) / max(1, folded[:, 97:123].sum())
        letters[:, 97:123] += known / known.sum(axis=1, keepdims=True)
    letters /= letters.sum(axis=1, keepdims=True)
    among = np.where(_KIND == 2, 0.1, letters[:, _FOLDED])
    symbols = samples[:, [ord(c) for c in _SYMBOLS]] + 1
    among[:, [ord(c) for c in _SYMBOLS]] = symbols / symbols.sum(axis=1, keepdims=True)
    return np.log((kinds / kinds.sum(axis=1, keepdims=True))[_KIND[:, None], _KIND[None, :]] * np.maximum(among, 1e-9))


def learn_weights(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character pair.

    Both models start from labelled samples made here. All texts add to them: their words are ordinary, and the
    credentials that a pattern finds are random. Each distinct word or credential counts once.
    """
    text, pattern = F.col(text_col), PATTERNS[0][1]
    labelled = lambda tokens, is_key: F.transform(tokens, lambda t: F.struct(F.lit(is_key).alias("is_key"), t.alias("token")))
    words = F.regexp_extract_all(F.lower(text), F.lit(r"(?<![a-z0-9+/_=-])[a-z]{4,}(?![a-z0-9+/_=-])"), F.lit(0))
    keys = F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda key: F.length(key) >= 20)
    tokens = docs.select(F.explode(F.concat(labelled(words, False), labelled(keys, True))).alias("t")).select("t.*").distinct()
    found = np.zeros((2, _CODES * _CODES))
    for row in tokens.select("is_key", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("is_key", "pair").count().collect():
        found[int(row["is_key"]), row["pair"]] = row["count"]
    ordinary, keys_found = found.reshape(2, _CODES, _CODES)
    rng = random.Random(0)
    made = _pair_counts(made_up_keys(rng, 4_000))
    ratio = _model(made + np.minimum(keys_found, made.mean()), np.zeros_like(made)) - _model(_pair_counts(made_up_names(rng, 8_000)), ordinary)
    return [round(w, 3) for w in ratio.ravel().tolist()]


def find_credentials(
    docs: DataFrame, weights: list[float], text_col: str = "text", into: str = "credentials", least_ratio: float = 10.0
) -> DataFrame:
    """Add array column ``into`` with ``start, priority, end, kind`` of every finding, in text order.

    Offsets count code points and ends are exclusive. Findings of the patterns are all there, also where those of
    different kinds overlap; random strings are added where no pattern's finding overlaps them. Null, empty and
    clean texts have none. All other columns stay, whatever their names.
    """
    own = f"_{into}"  # working columns are named after the result
    found = docs.withColumn(f"{own}_text", F.coalesce(F.col(text_col), F.lit("")))
    text, kinds = f"{own}_text", []
    for priority, (kind, pattern, least) in enumerate(PATTERNS):
        name = f"{own}_{kind}"
        found = _with_matches(found, name, _LONG_RUNS.get(kind, pattern), text)
        if kind not in _LONG_RUNS:
            found = found.withColumn(
                name, F.filter(name, lambda m: F.length(F.regexp_extract(m["match"], pattern, 1)) >= least)
            )
        kinds.append((priority, kind, name))

    def labelled(name: str, priority: int, kind: str) -> Column:
        return F.transform(
            name,
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(priority).alias("priority"), m["end"].alias("end"), F.lit(kind).alias("kind")
            ),
        )

    found = found.withColumn(f"{own}_base", F.concat(*[labelled(name, p, kind) for p, kind, name in kinds]))
    ratio = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")

    def unlikely(token: Column) -> Column:
        return F.aggregate(_pairs(token), F.lit(0.0), lambda sum_, pair: sum_ + F.element_at(ratio, pair + 1)) >= least_ratio

    # What the patterns found is blanked out, so random strings lie beside it. Most texts have none, and positions are
    # only worked out for those that do.
    found = found.withColumn(f"{own}_base", F.array_sort(f"{own}_base"))
    blank = _replace(F.col(text), F.col(f"{own}_base"), lambda f, after: F.repeat(F.lit(" "), f["end"] - F.greatest(f["start"], after)))
    found = found.withColumn(f"{own}_blank", blank)
    tokens = F.regexp_extract_all(f"{own}_blank", F.lit(CANDIDATE), F.lit(0))
    found = found.withColumn(f"{own}_some", F.when(F.exists(tokens, unlikely), F.col(f"{own}_blank")).otherwise(F.lit("")))
    found = _with_matches(found, f"{own}_tokens", CANDIDATE, f"{own}_some")
    found = found.withColumn(f"{own}_tokens", F.filter(f"{own}_tokens", lambda m: unlikely(m["match"])))
    every = F.concat(f"{own}_base", labelled(f"{own}_tokens", len(PATTERNS), RANDOM_KIND))
    return found.withColumn(into, F.array_sort(every)).drop(
        text, f"{own}_base", f"{own}_blank", f"{own}_some", f"{own}_tokens", *[name for _, _, name in kinds]
    )


def as_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    one = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    return F.array_join(F.transform(findings, one), ",")


def _replace(text: Column, findings: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """``text`` with every finding, in text order, replaced by its ``mark``, which is told where those before it end.

    The text is put together from its characters, so that long texts with many findings take no longer by the character.
    """
    after = running(F.concat(F.transform(findings, lambda f: f["end"]), F.array(F.lit(0))), lambda a, b: F.greatest(a, b))

    def joined(characters: Column) -> Column:
        # The last piece has no finding.
        size = lambda f, begin: F.greatest(F.coalesce(f["start"], F.size(characters)) - begin, F.lit(0))
        piece = lambda f, begin: F.array_join(F.slice(characters, begin + 1, size(f, begin)), "")
        return F.array_join(F.zip_with(findings, after, lambda f, a: F.concat(piece(f, a), F.coalesce(mark(f, a), F.lit("")))), "")

    return F.when(F.size(findings) > 0, F.transform(F.array(F.split(text, "")), joined)[0]).otherwise(text)


def redact(text: Column, findings: Column) -> Column:
    """``text`` with every finding replaced by ``<kind>``; of overlapping ones, the first gives the name.

    Texts without findings stay as they are, also null and empty ones.
    """
    named = lambda f, after: F.when(f["start"] >= after, F.concat(F.lit("<"), f["kind"], F.lit(">")))
    return _replace(text, findings, named)
