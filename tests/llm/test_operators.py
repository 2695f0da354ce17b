"""Each operator against a brute-force version, an exact round trip or held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from railpulse.llm import attention, bpe, credentials, jobs, language, licences, lines, near_duplicates, nearest, packing, rules
from railpulse.session import work_dir
from pyspark.sql import functions as F

#: Rows that jobs must survive: null, empty, blank, repeated and very long texts.
ODD = [None, "", "   ", "\n\n", "same words here", "same words here", "x" * 50_000, "a b " * 20_000, "é 漢字 😀 Σ"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string")


def some_texts(n=150, seed=1):
    rng = random.Random(seed)
    words = ["token", "the", "Under", "MIT", "license", "it's", "ÉTÉ", "12", "!!", "cc", "by", "nc", "\n", "re-use", "deadbeef" * 3]
    return [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(n)] + ODD


def test_packing_places_every_id_once(spark):
    texts = some_texts()
    rows = packing.pack(documents(spark, texts), tokenizer("byte_bpe_50k.json"), with_ids=True).toPandas()
    exact = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = [i for piece in pieces["ids"] for i in piece]
        assert ids == exact.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert (pieces["doc_tokens"] == len(ids)).all()
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
        total = pieces["length"].sum()
        assert total <= 2048 and total & (total - 1) == 0  # nothing is padded
    first = rows.iloc[0]
    assert first["ids_crc32"] == zlib.crc32(np.array(first["ids"], "<u4").tobytes())
    assert packing.pack(documents(spark, []), tokenizer("byte_bpe_50k.json")).count() == 0


def test_differencing_balances_windows():
    rng = random.Random(2)
    sizes = [rng.randint(1, 2000) for _ in range(400)]
    groups = packing.difference(sizes, 40)
    totals = [sum(sizes[i] for i in g) for g in groups]
    assert sorted(i for g in groups for i in g) == list(range(400))
    assert max(totals) - min(totals) < 100


def test_encoding_equals_the_tokenizer(spark):
    exact = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rng = random.Random(3)
    letters = "aabcdeehilnorst '.,!?0É漢Σ<|/w>\x1c\x85"
    texts = some_texts() + ["".join(rng.choices(letters, k=40)) for _ in range(500)] + ["<|endoftext|>b", "</w>a"]
    docs = documents(spark, texts)
    digests = docs.select("doc_id", bpe.round_trip_digest(docs, tokenizer("word_bpe_49k.json")).alias("d"))
    coded = bpe.decode(bpe.encode(docs, tokenizer("word_bpe_49k.json")), tokenizer("word_bpe_49k.json"))
    for row in coded.join(digests, "doc_id").collect():
        ids = exact.encode(row.text or "", add_special_tokens=False).ids
        text = exact.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.decoded) == (ids, text)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(row.d) == (len(ids), digest(" ".join(map(str, ids))), digest(text))


def short_copies():
    rng = random.Random(4)
    base = [rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 60)) for _ in range(12)]
    copies = [" ".join(w if rng.random() > 0.03 else "zz" for w in rng.choice(base)) for _ in range(150)]
    return copies + [" ".join(b) for b in base] + ODD


def one_large_group():
    """Copies of one text, many of them too far from it to be linked with it, and a close copy of each of them."""
    rng = random.Random(5)

    def edited(words, edits):
        places = set(rng.sample(range(len(words)), edits))
        return [f"new{rng.random()}" if i in places else w for i, w in enumerate(words)]

    base = [f"word{i}" for i in range(150)]
    copies = [edited(base, rng.randint(4, 16)) for _ in range(320)]
    return [" ".join(w) for w in copies + [edited(c, 2) for c in copies]]


@pytest.mark.parametrize("made_up_texts", [short_copies, one_large_group])
def test_near_duplicates_equal_all_pairs(spark, made_up_texts):
    texts = made_up_texts()
    found = near_duplicates.near_duplicates(documents(spark, texts), work_dir(spark, "test")).collect()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append(set(zip(w, w[1:])) or set(w))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }


def test_corpus_keeps_texts_that_share_a_template(spark):
    """One word in 25 differs, so most pairs of words are shared, but not most runs of five; the third is a copy."""
    base = [f"word{i}" for i in range(200)]
    filled = [w if i % 25 else f"name{i}" for i, w in enumerate(base)]
    texts = [" ".join(base), " ".join(filled), " ".join(base[:-1])]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, texts), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]


def test_corpus_loses_no_text_to_null_or_repeated_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[0] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text.removesuffix(" more") for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept) == texts


def test_licence_places_equal_a_word_by_word_search(spark):
    texts = some_texts() + ["Licensed under the Apache License, Version 2.0", "under-the MIT/license"]
    docs, templates = documents(spark, texts), licences.PHRASES + licences.NOTICES
    index = licences.rare_word_index(templates, *licences.document_frequencies(docs, templates))
    for row in licences.find_licences(docs, templates, index).collect():
        words = re.findall(licences.WORD, (row.text or "").lower())
        expected = [
            (i, n) for i in range(len(words)) for n, t in enumerate(licences.PHRASES) if words[i : i + len(t.words)] == t.words
        ]
        assert row.licences.n_words == len(words)
        assert [(p.start, p.template) for p in row.licences.places if p.template < len(licences.PHRASES)] == expected


def test_credentials_equal_python_patterns(spark):
    """The keys and passwords are made up for this test."""
    rng = random.Random(5)
    parts = ["token = ", "AKIA", "PASSWORD:", "abcdef0123456789", "é", "😀", " ", "\n", "secret", "Zk9", "ABCDEFGH123456", "api_key='"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)] + ODD
    made_up = "key Zk9xQ7vL2mN8pR4tW6yB1cD3fG5hJ7 internationalization"
    docs = documents(spark, texts + [made_up])
    weights = credentials.learn_weights(documents(spark, ["the internationalization of configuration settings"] * 20))
    found = credentials.find_credentials(docs, weights).withColumn("clean", credentials.redact(F.col("text"), F.col("credentials")))
    for row in found.collect():
        spans = [
            (m.start(), priority, m.end(), kind)
            for priority, (kind, pattern, least) in enumerate(credentials.PATTERNS)
            for m in re.finditer(pattern, row.text or "", re.ASCII)
            if len(m[1]) >= least
        ]
        assert [tuple(s) for s in row.credentials if s.kind != credentials.RANDOM_KIND] == sorted(spans)
        if row.text == made_up:
            assert row.clean == "key <random> internationalization"


@pytest.mark.parametrize("corpus", ["none", "tiny", "given"])
def test_random_keys_are_told_from_names(spark, data_root, corpus):
    """The keys are made up for this test, in other alphabets and lengths than those that are learned from."""
    docs = jobs.read(spark, f"{data_root}/sf0.01", "documents") if corpus == "given" else documents(spark, ["few words"] * (corpus == "tiny"))
    weights = credentials.learn_weights(docs)
    ordinary = [
        "use getHttpResponseStatusCode here", "AbstractSingletonProxyFactoryBean", "see src/main/java/com/example/app now",
        "https://example.com/articles/2021/how-to-bake-bread", "MAX_CONNECTION_POOL_SIZE", "-" * 60, "=" * 30, "under" + "_" * 40,
        "Donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", None, "",
    ]
    rng = random.Random(21)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=rng.randint(20, 40))) for _ in range(400)]
    found = credentials.find_credentials(documents(spark, ordinary + [f"use {k} now" for k in keys]), weights)
    clean = {r.doc_id: r.clean for r in found.select("doc_id", credentials.redact(F.col("text"), F.col("credentials")).alias("clean")).collect()}
    assert [clean[i] for i in range(len(ordinary))] == ordinary
    assert np.mean([clean[len(ordinary) + i] == "use <random> now" for i in range(len(keys))]) >= 0.95


def test_many_overlapping_findings_in_one_text_are_redacted(spark):
    """The tokens are made up for this test."""
    text = "é " + "token = abcdef0123456789 and 0123456789abcdef, " * 5_000 + "ß"
    found = credentials.find_credentials(documents(spark, [text]), credentials.learn_weights(documents(spark, [])))
    row = found.select(credentials.redact(F.col("text"), F.col("credentials")).alias("clean"), F.size("credentials").alias("n")).first()
    assert row.n == 15_000 and row.clean == "é " + "<assign> and <hex>, " * 5_000 + "ß"


def test_rules_count_and_keep(spark):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        kept = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(kept) - len(set(kept)), len(repeated)

    for text in some_texts(60) + ["# a\n# a\nb | c", "a b c a b c a"]:
        if len(text or "") < 10_000:
            assert rules.describe_text(text)[:5] == count(text)
    measured = {m: np.zeros(300) for m in rules.MEASURES} | {"symbol_share": np.linspace(0, 1, 300)}
    learned = rules.learn_rules(measured, measured["symbol_share"] > 0.8)
    assert len(learned) == 1 and 0.79 < learned[0][0].threshold < 0.81
    kept = rules.apply_rules(documents(spark, ODD + [" ".join(map(str, range(60)))]), learned).where("quality_rules.kept")
    assert [r.doc_id for r in kept.collect()] == [len(ODD)]


@pytest.mark.parametrize("job, truth, found", [
    (jobs.identify_languages, "lang", "lang_pred"), (jobs.score_quality, "quality", "predicted"),
])
def test_held_out_accuracy(spark, data_root, job, truth, found):
    known = jobs.read(spark, f"{data_root}/sf0.01", "documents").join(
        jobs.read(spark, f"{data_root}/sf0.01", "labels").select("doc_id", "quality"), "doc_id"
    )
    rows = job(spark, f"{data_root}/sf0.01").where("held_out").join(known.select("doc_id", truth), "doc_id").collect()
    assert np.mean([r[truth] == r[found] for r in rows]) > 0.95


def test_odd_texts_have_defined_scores(spark):
    model = language.train([b"the", b"and", b"und", b"der"] * 3, ["en", "en", "de", "de"] * 3, np.ones(12), steps=60)
    found = {r.doc_id: r for r in documents(spark, ODD).select("doc_id", language.identify(model, F.col("text")).alias("l")).collect()}
    assert [found[i].l.lang_pred for i in range(4)] == ["und"] * 4 and found[4].l.lang_pred in ("de", "en")
    scores = list(lines.train([], np.array([])).score(ODD))
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for (s,) in scores)


def test_language_of_a_script_without_spaces_is_learned_from_whole_texts(spark):
    """Made-up texts of one run each. All begin alike, and only what follows the first 24 characters tells them apart."""
    rng = random.Random(17)
    line = lambda letters: "同" * 24 + "".join(rng.choices(letters, k=60))
    letters = {"aa": "日本語文字列", "bb": "한국어글자들"}
    rows = [(i, line(letters[lang]), lang) for i in range(60) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    new = documents(spark, [line(letters[lang]) for lang in ["aa", "bb"] * 20])
    found = new.select("doc_id", language.identify(model, F.col("text")).alias("l")).orderBy("doc_id").collect()
    assert [r.l.lang_pred for r in found] == ["aa", "bb"] * 20


def test_corpus_keeps_known_languages_only(spark, data_root):
    """Held-out documents stay and made-up random letters go; without any known language, all with letters stay."""
    docs = jobs.read(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rng = random.Random(7)
    junk = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2_000)) for _ in range(50)]
    rows = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(junk)], docs.schema)
    mixed = docs.withColumn("lang", F.when(~held_out, F.col("lang"))).union(rows)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, mixed, "").select("doc_id").collect()}
    clean = {r.doc_id for r in docs.where(held_out & F.col("text").rlike("[a-z]")).collect()}
    assert len(clean - kept) <= 0.005 * len(clean)
    assert sum(i < 0 for i in kept) <= 5
    unknown = documents(spark, ["some words", "12 !?", None, ""]).withColumn("lang", F.lit(None).cast("string"))
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unknown, "").collect()] == [0]


def test_likelihood_of_words_is_exact(spark, data_root):
    rows = jobs.score_likelihood(spark, f"{data_root}/sf0.001").toPandas()
    texts = {r.doc_id: r.text for r in jobs.read(spark, f"{data_root}/sf0.001", "documents").collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    counts = {}
    for i, own in tokens.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            for t in own:
                counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    scale = total + 0.5 * (len(counts) + 1)
    for r in rows.itertuples():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(t in counts for t in tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(t, 0) + 0.5) / scale) for t in tokens[r.doc_id]))
        assert r.score < 0


def test_attention_model_counts_the_ids_of_all_texts(spark):
    """Made-up texts, far more than are sampled; most of their words stand in a few of them only."""
    texts = [f"word{i % 700} and {'zebra ' * (i % 3)}" for i in range(3_000)] + [None, ""]
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    model = attention.fit_attention_model(documents(spark, texts), spec, 50256, 50257, work_dir(spark, "test"))
    exact, seen = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), np.full(50257, 0.1)
    for t in texts:
        if t is not None:
            np.add.at(seen, exact.encode(t, add_special_tokens=False).ids + [50256], 1)
    assert model.within == pytest.approx(np.log10(seen / np.bincount(model.of_class, seen)[model.of_class]))
    common = np.argsort(-seen, kind="stable")[:2000]
    assert set(common[seen[common] > 1]) == set(np.flatnonzero(model.symbol < model.symbol.max()))


def encoded_folds(spark, folder):
    """Ids of the training texts and of the others, as the likelihood query splits them."""
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        ids = attention.encode_column(F.col("text"), f.read(), 50257)
    docs = jobs.read(spark, folder, "documents").select((F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held"), ids.alias("ids"))
    return docs.where("not held"), [bytes(r.ids) for r in docs.where("held").collect()]


def test_attention_beats_a_bigram_on_other_texts(spark, data_root):
    training, others = encoded_folds(spark, f"{data_root}/sf0.01")
    model = attention.fit_to_ids(training, 50256, 50257, work_dir(spark, "test"))
    with_ends = lambda texts: [np.r_[50256, np.frombuffer(t, np.uint16), 50256].astype(np.int64) for t in texts]
    pairs_of = lambda texts: np.concatenate([t[:-1] * 50257 + t[1:] for t in with_ends(texts)])
    pairs, n = np.unique(pairs_of([bytes(r.ids) for r in training.collect()]), return_counts=True)
    single = np.bincount(pairs % 50257, n, 50257) + 0.1
    single /= single.sum()
    before, kinds = np.bincount(pairs // 50257, n, 50257), np.bincount(pairs // 50257, minlength=50257)
    wanted = pairs_of(others)
    at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
    seen, x, backoff = np.where(pairs[at] == wanted, n[at], 0), wanted // 50257, single[wanted % 50257]
    bigram = np.where(before[x] > 0, (np.maximum(seen - 0.75, 0) + 0.75 * kinds[x] * backoff) / np.maximum(before[x], 1), backoff)
    assert sum(model.scores(others)) > np.log10(bigram).sum()
    # After any ids, the probabilities of all ids add up to one.
    for ids in ([50256], [50256, *np.frombuffer(others[0], np.uint16)[:3]], [50256, 50000, 7]):
        rows = np.array([[50257] * attention.DEPTH + [*ids, y] for y in range(50257)])
        parts, _ = model.weigh(*model.named(rows.ravel()), model.following)
        last = np.append(np.zeros(attention.DEPTH), sum(parts)).reshape(rows.shape)[:, -1]
        assert (last * 10**model.within).sum() == pytest.approx(1, abs=1e-4)


def test_attention_learns_from_every_text(spark):
    """Made-up texts: one of 5,000 alone shows what follows a word."""
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        ids = attention.encode_column(F.col("text"), f.read(), 50257).alias("ids")
    texts = [f"word {i % 7} stands here" for i in range(5_000)]
    ask = [bytes(r.ids) for r in documents(spark, ["zebra crossing"]).select(ids).collect()]
    found = []
    for extra in ("zebra crossing", "crossing zebra"):
        given = documents(spark, [*texts, *[extra] * 3]).select(ids)
        found += attention.fit_to_ids(given, 50256, 50257, work_dir(spark, "test")).scores(ask)
    assert found[0] > found[1] + 1


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 8))
    x[100:180] = x[7]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (450, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(vectors, F.col("vec_id") % 50 == 0, block_rows=32, query_rows=3).collect()
    whole = np.floor(x.astype(np.float32).astype(float) * 256).astype(int)
    expected = set()
    for q in range(0, 400, 50):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected
    assert nearest.nearest(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0
