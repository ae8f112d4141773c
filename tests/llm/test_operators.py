"""The training-data operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsieve.llm import (class_model, decontamination, license_scan, mixing, neighbours, ngram_join, preferences, quality,
                          token_counts, url_filter)

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a hot group, short, empty, null and very long texts."""
    rnd = random.Random(3)
    base = [[rnd.choice(WORDS) for _ in range(rnd.choice([3, 5, 8, 40, 120]))] for _ in range(40)]
    out = [" ".join(b) for b in base] + ["", None, "  \n", " ".join(rnd.choice(WORDS) for _ in range(30000))]
    for _ in range(60):  # one family of near copies
        near = list(base[7] + base[8])
        for _ in range(rnd.randrange(4)):
            near[rnd.randrange(len(near))] = "X" + rnd.choice(WORDS)
        out.append(" ".join(near))
    return out + out[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", i) for i, t in enumerate(texts)], "doc_id long, text string, source string, n long").cache()


def test_similar_texts_share_a_component(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    least = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            least[a] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_texts_are_hashed_a_few_megabytes_at_a_time(spark):
    docs = spark.range(6).selectExpr("id AS _id", "repeat('a b c d ', 125000) AS _text").coalesce(1)
    at_once = ngram_join._map_sets(docs, lambda part, sets: ([len(sets)],), "n long").collect()
    assert sum(r.n for r in at_once) == 6 and max(r.n for r in at_once) <= 2


def test_sets_of_long_unrelated_texts_are_not_compared_in_full(spark, monkeypatch):
    rnd = random.Random(8)
    long = [[f"{i}-{rnd.random()}" for _ in range(rnd.choice([3000, 4000, 4200]))] for i in range(6)]
    passage = [f"w{i}" for i in range(1500)]    # all of them hold it
    out = [" ".join(passage + t) for t in long]
    out.append(out[0] + " and a new end")
    stored, stage = {}, ngram_join.stage

    def counted(df, name):
        table = stage(df, name)
        stored[name] = stored.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(ngram_join, "stage", counted)
    found = ngram_join.join_similar(spark.createDataFrame(list(enumerate(out)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 6 for i in range(7)}
    assert stored["sets"] == 2
    part = spark.createDataFrame([(1, " ".join(long[0][:1100])), (2, " ".join(long[0]))], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.join_similar(part, percent=20).collect()} == {1}   # sketches of very unequal sizes


def test_passages_of_benchmark_items_are_found(spark, docs, texts):
    items = [(1, " ".join(texts[3].split()[:12])), (1, texts[0]), (None, texts[-1]), (7, None), (8, "?!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for i, t in items:
        w = cut.findall((t or "").lower())
        m = min(10, len(w))
        for a in range(len(w) - m + 1 if w else 0):
            windows.setdefault(tuple(w[a:a + m]), set()).add("null" if i is None else str(i))
    for block in (1, 1 << 20):  # many blocks, and one
        for r in decontamination.find_passages(docs, benchmark, block_words=block).collect():
            w, hit, ids = cut.findall((texts[r.doc_id] or "").lower()), set(), set()
            for m in {len(k) for k in windows}:
                for a in range(len(w) - m + 1):
                    if tuple(w[a:a + m]) in windows:
                        hit |= set(range(a, a + m))
                        ids |= windows[tuple(w[a:a + m])]
            assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(ids))
            assert {i for s in r.spans for i in range(s.first, s.end)} == hit


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = ["", None, "a<|endoftext|>b", "  x\n\n y\t z  ", "don't 12 naïve 漢字 🙂!!", "word " * 300000, "qzxv" * 5000]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(df, path).collect():
        n = len(library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((rows[r.doc_id] or "").encode()), n > 1024)


def test_the_longest_url_rule_wins(spark):
    urls = {"http://A.net/x": "net/", "https://www.example.net/en/1?q": "example.net/en/", "http://example.com/de/": "example.com/de/",
            "http://example.com/de": None, "http://x.org/fr/a/b": "org/fr/", "http://net": None, "no scheme": None, None: None}
    df = spark.createDataFrame([(u, "clash") for u in [*urls, "http://A.net/x"]], "url string, host string")
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "rule string, verdict string")
    rows = url_filter.apply_url_rules(df, rules).collect()
    assert len(rows) == 9 and all(r.rule == urls[r.url] for r in rows)
    assert {r.verdict for r in rows if r.rule in ("net/", "example.com/de/")} == {"block"}


def test_sources_reach_their_targets(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randrange(40), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame([*rows, (0, None, "a")], "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    total = sum(r.size for r in got)
    for s in {r.source for r in got}:
        own = [r for r in got if r.source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert all(r.taken <= 2 * r.size for r in own) and own[0].target <= 2 * own[0].source_size
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * total) < 1e-6 * total
    assert sorted(map(str, mixing.mix_sources(df).collect())) == sorted(map(str, got))


def test_preferences_share_their_first_turns(spark):
    chosen = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, None, None)]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why")]
    df = [spark.createDataFrame(x, "conv_id long, turn long, role string, text string") for x in (chosen, rejected)]
    one, two = sorted(preferences.format_preferences(*df).collect())
    assert one.prompt == "<|user|>\nhi\n" and one.n_common == 1
    assert [s.text for s in one.chosen if s.learned] == ["yes\n"] and [s.text for s in one.rejected if s.learned] == ["no\n"]
    assert (two.prompt, two.rejected, two.chosen_text) == ("", [], "<||>\n\n")


def test_licences_are_found_in_other_spellings(spark):
    rows = ["Copyright (c) 2020 A. Person\nRELEASED under the *MIT* licence", "text\nLicensed under CC BY 4.0", "MIT", "", None]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    known = spark.createDataFrame(license_scan.LICENSE_TEXTS, "license string, text string")
    got = {r.doc_id: (r.whole_text, r.notices) for r in license_scan.scan_licenses(df, known).collect()}
    assert got == {0: (["MIT"], ["MIT"]), 1: ([], ["CC-BY-4.0"]), 2: ([], []), 3: ([], []), 4: ([], [])}


def test_whole_licence_files_are_found(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in files("logsieve.llm").joinpath("licenses").iterdir()}
    mit = next(t for name, t in license_scan.LICENSE_TEXTS if name == "MIT" and len(t) > 500)
    rows = [*texts.items(), ("MIT", "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + mit), ("MIT", "The MIT License (MIT)\n" + mit),
            ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person")),
            ("GPL-3.0-only", texts["GPL-3.0-only"].split("How to Apply")[0].replace("https:", "http:")),
            ("BSD-3-Clause", "BSD 3-Clause License\n\n" + texts["BSD-3-Clause"])]
    df = spark.createDataFrame([(i, name, t) for i, (name, t) in enumerate(rows)], "doc_id long, name string, text string")
    known = spark.createDataFrame(license_scan.LICENSE_TEXTS, "license string, text string")
    got = {r.doc_id: r.whole_text for r in license_scan.scan_licenses(df, known).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(rows)}


def test_most_true_neighbours_are_found(spark):
    v = np.random.default_rng(2).standard_normal((3000, 32)).round(3)
    v[5] = v[50]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    u, found = v / np.linalg.norm(v, axis=1)[:, None], 0
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    for q in range(0, 3000, 50):
        cosine = u @ u[q]
        cosine[q] = -2
        found += len(set(np.argsort(-cosine)[:5]) & {r.vec_id for r in got if r.query_id == q})
    assert found >= 0.9 * 300 and len(got) == 300
    assert next(r.vec_id for r in got if r.query_id == 50 and r["rank"] == 1) == 5


def test_a_repeated_query_uses_a_usable_vector(spark):
    rows = [(1, [None, 1.0]), (1, [0.0, 0.0]), (1, [float("-inf"), 1.0]), (1, [1.0, 0.5]), (2, [1.0, 0.4]), (3, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id = 1")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [2, 3]


def test_held_out_texts_are_judged_and_predicted(spark):
    rnd = random.Random(5)
    good = lambda: " ".join(rnd.choice(WORDS[:40]) for _ in range(60))
    rows = [(i, good() if i % 3 else good().replace(" ", " !! "), int(i % 3 > 0)) for i in range(900)] + [(900, None, None), (901, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    train = df.where(quality.fold("doc_id") != 0)
    weights = quality.train_quality(train.drop("quality"), train.select("doc_id", "quality"))
    scored = quality.score_quality(df, weights).where(quality.fold("doc_id") == 0).where("doc_id < 900").collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) >= 0.95 * len(scored)
    model, counts = class_model.train_class_model(train, clustered=32, classes=4, block_words=30)
    for r in class_model.score_texts(df, model, counts).collect():
        assert np.isfinite(r.score) and r.n_tokens == len((dict((a, b) for a, b, _ in rows)[r.doc_id] or "").split()) + 1


def test_rare_words_get_the_class_of_their_neighbours(spark):
    rows = [(i, f"a b x{i // 2} a b e a b" if i % 4 < 2 else f"c d x{i // 2} c d f c d") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(0, "a b x0 a b"), (1, "a b x1 a b")], "doc_id long, text string")
    got = []
    for block in (150, 1 << 20):  # two blocks, and one
        model, words = class_model.train_class_model(df, clustered=7, classes=9, block_words=block)
        got.append([r.score for r in class_model.score_texts(tests, model, words).orderBy("doc_id").collect()])
    assert got[0] == pytest.approx(got[1])
    assert got[0][0] > got[0][1] + 1    # x1 stands between c and d in training
