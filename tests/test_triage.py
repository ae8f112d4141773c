"""Root-cause triage on small made-up logs, against the sequential rule."""

import pytest
from pyspark.sql import functions as F

from logsieve.operators import classifier as nb
from logsieve.operators import triage as tri
from logsieve.operators.sequence import number_within_groups, running_max_before
from logsieve.sources.lexicons import Lexicons

# Made-up training lines for a tiny model.
CORPUS = [("error/a.txt", "error undefined reference", True), ("error/a.txt", "fatal crash detected", True),
          ("error/a.txt", "link failed badly", True), ("error/b.txt", "no such file", True),
          ("pass/b.txt", "compiling module", False), ("pass/b.txt", "build done ok", False),
          ("pass/b.txt", "linking target ok", False)]
LEX = Lexicons(keywords=("error", "fatal", "failed"), phrases=("no such file",), ignore=("ignore me",))


@pytest.fixture(scope="module")
def model(spark):
    return nb.train(spark.createDataFrame(CORPUS, "source_file string, message string, label boolean"), LEX).cache()


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "log_file string, line_no int, message string")


def test_clean_log_gives_nulls(spark, model):
    out = tri.root_causes(lines_df(spark, [("a.log", 0, "compiling module"), ("a.log", 1, "")]), model, LEX).collect()
    assert len(out) == 1 and out[0].line_no is None and out[0].confidence is None


def test_error_word_beats_more_confident_line(spark, model):
    rows = [("a.log", 0, "fatal crash detected no such file"), ("a.log", 1, "error undefined reference")]
    out = tri.root_causes(lines_df(spark, rows), model, LEX).first()
    assert out.line_no == 1


def test_earlier_identical_candidate_wins(spark, model):
    rows = [("a.log", 0, "link failed badly"), ("a.log", 1, "compiling module"), ("a.log", 2, "link failed badly")]
    out = tri.root_causes(lines_df(spark, rows), model, LEX).first()
    assert out.line_no == 0


def test_ignored_lines_never_win(spark, model):
    rows = [("a.log", 0, "error undefined reference IGNORE me"), ("a.log", 1, "compiling module")]
    out = tri.root_causes(lines_df(spark, rows), model, LEX).first()
    assert out.line_no is None


def test_confidence_formula(spark):
    found = spark.createDataFrame([("a.log", 0, "x no such file here", 0.9)],
                                  "log_file string, line_no int, message string, prob double")
    r = tri.with_confidence(found, Lexicons(phrases=("no such file",), stop_words=("x", "here"))).first()
    assert r.has_phrase and r.n_tokens == 3 and r.confidence == pytest.approx(2.775)


def test_numbering_is_skew_safe_and_exact(spark):
    # One hot group of 3000 rows spread over many blocks, plus small groups.
    rows = [("hot", i * 3) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k int")
    got = number_within_groups(df, "g", "k", block=64).collect()
    by = {}
    for r in got:
        by.setdefault(r.g, []).append((r.k, r.idx))
    for g, pairs in by.items():
        pairs.sort()
        assert [i for _, i in pairs] == list(range(len(pairs)))


def test_running_max_before(spark):
    import random
    rnd = random.Random(7)
    vals = [rnd.randint(0, 1000) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(vals)), "seq int, v int")
    got = {r.seq: r.m for r in running_max_before(df, "seq", "v", "m", partitions=9).collect()}
    best = None
    for i, v in enumerate(vals):
        assert got[i] == best
        best = v if best is None else max(best, v)
