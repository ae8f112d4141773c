"""The class model against plain Python that follows its definition."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from logsieve.llm import class_model


def tokens(text):
    return (text or "").lower().split() + [None]


def test_scores_of_all_documents_follow_the_definition(spark, tmp_path):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(50)] + ["Été", "W1"]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randrange(1, 30)))) for i in range(200)] + [(200, None), (201, ""), (202, "new " * 5000), (203, " \t\n")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    c = Counter(t for i, text in rows if not held_out[i] for t in tokens(text))
    total = sum(c.values())
    got = {r.doc_id: r for r in class_model.score_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[i], len(tokens(text)), total)
        assert r.n_known == sum(t in c for t in tokens(text))
        assert r.base_score == pytest.approx(sum(log10((c[t] + 0.1) / (total + 0.1 * (len(c) + 1))) for t in tokens(text)))


def test_a_score_multiplies_class_and_word_probabilities(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(rnd.choices(words, k=8))) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model, table = class_model.train_class_model(df, clustered=10, classes=4)
    known = {r.word: r for r in table.collect()}
    hashed = lambda text: [known[int(h)] for h in class_model.tokens_of(class_model.pa.array([text]))[1].view(np.int64)]

    pairs, mass = Counter(), Counter()
    for _, text in rows:
        classes = [t["class"] for t in hashed(text)]
        pairs.update(zip([classes[-1], *classes], classes))     # an end stands before the first word
        mass.update(classes)
    total = sum(mass.values()) + 0.1
    for r in class_model.score_texts(df, model, table).collect():
        seen = hashed(dict(rows)[r.doc_id])
        want = 0.0
        for before, t in zip([seen[-1], *seen], seen):
            a, b = before["class"], t["class"]
            follows = (pairs[a, b] + 20 * mass[b] / total) / (mass[a] * (1 + 0.1 / (total - 0.1)) + 20)
            want += log10(follows * t["n"] / mass[b])
        assert r.score == pytest.approx(want)


def test_many_blocks_of_words_score_alike_and_store_no_texts(spark, monkeypatch):
    rnd = random.Random(5)
    df = spark.createDataFrame([(i, " ".join(f"w{rnd.randrange(40)}" for _ in range(9))) for i in range(50)], "doc_id long, text string")
    stored, stage = [], class_model.stage
    monkeypatch.setattr(class_model, "stage", lambda df, name: stored.append(name) or stage(df, name))

    def scores(block_words):
        model, words = class_model.train_class_model(df, clustered=10, classes=4, block_words=block_words)
        return {r.doc_id: pytest.approx(r.score) for r in class_model.score_texts(df, model, words).collect()}

    want = scores(1000)
    assert scores(5) == want and "word-values" not in stored
    monkeypatch.setattr(class_model, "BLOCKS_HELD", 3)     # more words than a task holds
    assert scores(5) == want and "word-values" in stored


def test_places_of_hashes():
    rnd = np.random.default_rng(1)
    for n in (0, 1, 2, 1000):
        table = np.unique(np.append(rnd.integers(0, 1 << 64, n, np.uint64), np.arange(min(n, 9), dtype=np.uint64)))
        asked = np.concatenate([table, rnd.integers(0, 1 << 64, 100, np.uint64), np.array([0, (1 << 64) - 1], np.uint64)])
        place = {h: i for i, h in enumerate(table.tolist())}
        assert class_model.Places(table).find(asked).tolist() == [place.get(h, len(table)) for h in asked.tolist()]
