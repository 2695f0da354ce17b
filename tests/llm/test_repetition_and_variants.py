"""Periodic runs, SimHash groups and spelling variants against brute-force versions, on small made-up rows."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from railpulse.llm import fingerprints, periodic, variants
from railpulse.session import work_dir
from tests.llm.test_operators import ODD, documents


def runs_by_definition(words):
    """Every maximal stretch for every period, and of equal stretches the one with the smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [i >= q and words[i] == words[i - q] for i in range(len(words))] + [False]
        start = None
        for i, matches in enumerate(same):
            if matches and start is None:
                start = i - q
            elif not matches and start is not None:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = None
    smallest = lambda s, n, q: not any(all(words[k] == words[k - p] for k in range(s + p, s + n)) for p in range(1, q))
    return sorted((s, n, q) for (s, n), q in found.items() if smallest(s, n, q))


def some_words(rng):
    words = []
    while len(words) < rng.randint(0, 80):
        period = rng.choices("abc", k=rng.randint(1, 14))
        words += (period * rng.randint(1, 7))[: rng.randint(1, 60)]
    return words


def test_periodic_runs_equal_their_definition(spark):
    rng = random.Random(11)
    texts = [" ".join(some_words(rng)) for _ in range(800)] + [None, "", " \n", "é é é é é é\x0bA a", "one two"]
    found = periodic.periodic_runs(documents(spark, texts)).collect()
    assert len(found) == len(texts) and found[0].label == "clash"
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = runs_by_definition(words)
        assert row.periodic.n_words == len(words) and [tuple(r) for r in row.periodic.runs] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.periodic.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_a_very_long_period_is_found_in_a_very_long_text():
    words = [str(i) for i in range(30_000)] * 5 + ["end"]
    assert periodic.find_runs(words) == [(0, 150_000, 30_000)]
    assert periodic.find_runs(["a"] * 200_000) == [(0, 200_000, 1)]


def code_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_definition(codes, most):
    label = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= most
    while True:
        new = np.where(near, label[None, :], len(codes)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_similar_fingerprints_equal_all_pairs(spark):
    rng = random.Random(12)
    base = [rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 400)) for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.01 else "zz" for w in rng.choice(base)) for _ in range(300)] + ODD
    found = {r.doc_id: r for r in fingerprints.similar_fingerprints(documents(spark, texts), work_dir(spark, "test")).collect()}
    codes = [code_by_definition(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    expected = groups_by_definition(np.array(codes, np.uint64), 4)
    assert [found[i].component_id for i in range(len(texts))] == expected.tolist()
    assert len(set(expected.tolist())) > 12
    empty = fingerprints.similar_fingerprints(documents(spark, ["a"]).limit(0), work_dir(spark, "test"))
    assert empty.count() == 0


def test_large_buckets_of_fingerprints_are_cut_into_parts(spark):
    """Made-up codes in dense and in loose groups, in buckets of a size that holds a few of them only."""
    rng = np.random.default_rng(13)
    codes = rng.integers(0, 2**63, 6).astype(np.uint64)[rng.integers(0, 6, 900)]
    for _ in range(7):
        codes ^= np.uint64(1) << rng.integers(0, 64, len(codes)).astype(np.uint64)
    codes = np.unique(codes)
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(codes.view(np.int64).tolist())], "node long, code long")
    links = fingerprints.link_fingerprints(rows, rows=40).collect()
    label = np.arange(len(codes))
    for link in links:
        label[label == label[link.dst]] = label[link.src]
    expected = groups_by_definition(codes, 4)
    groups = {*zip(label.tolist(), expected.tolist())}
    assert len(groups) == len(set(label.tolist())) == len(set(expected.tolist())) > 6
    assert len(links) <= 5 * 2 * len(codes) * 40  # far from one row for each pair of a group


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_all_pairs_of_words(spark):
    rng = random.Random(14)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(7, 9))) for _ in range(30)] + ["a" * 60, "ab" * 12]
    counts = {w: rng.choice([50, 2000]) for w in stems}
    for _ in range(900):
        w = rng.choice(list(counts))
        at, letter = rng.randint(0, len(w)), rng.choice("abcÿ")
        counts.setdefault(rng.choice([w[:at] + letter + w[at:], w[:at] + w[at + 1 :], w[:at] + letter + w[at + 1 :]]), rng.choice([2, 3, 30]))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}
    for symbols in (None, 2, 7):
        found = variants.group_variants(words, work_dir(spark, "test"), symbols=symbols).collect()
        assert len(found) == len(counts)
        for r in found:
            root = r.word
            while form[root]:
                root = form[root]
            assert (r.n, r.n_near, r.form, r.form_n, r.root) == (
                counts[r.word], len(near[r.word]), form[r.word], counts.get(form[r.word]), root
            )
    assert any(form[w] and form[form[w]] for w in counts)
    assert variants.group_variants(words.limit(0), work_dir(spark, "test")).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Station, STATION's éÉtation", "station\nstationx2", None, "", "short ones only", "ÉLÉVATION élévation"]
    found = {r.word: r.n for r in variants.count_words(documents(spark, texts).withColumn("word", F.lit("clash"))).collect()}
    assert found == {"station": 3, "éÉtation": 1, "stationx": 1, "ÉlÉvation": 1, "élévation": 1}


def test_edited_texts_are_handed_to_python_once(spark, capsys):
    """Every Python step buffers whole texts; ids may be null."""
    docs = spark.createDataFrame([(0, "station again"), (1, "station"), (2, None), (None, "platform")], "doc_id long, text string")
    words = variants.count_words(docs, edit=lambda i, text: f"{text}{'abcdefg' if i == '1' else ''}")
    runs = periodic.periodic_runs(docs, edit=lambda i, text: " ".join([text] * 6) if i == "1" else text)
    for df in (words, runs):
        df.explain()
        plan = capsys.readouterr().out
        assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1
    assert {r.word: r.n for r in words.collect()} == {"station": 1, "stationabcdefg": 1, "platform": 1}
    assert [len(r.periodic.runs) for r in runs.collect()] == [0, 1, 0, 0]
