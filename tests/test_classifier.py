"""The naive Bayes classifier on the worked example, and its SQL function."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from logsieve.functions.sql_functions import register_classify
from logsieve.operators import classifier as nb
from logsieve.plans import logs
from logsieve.sources.lexicons import Lexicons

# A made-up corpus: three error lines and two pass lines.
CORPUS = [("error/a.txt", "error missing header", True), ("error/a.txt", "error", True),
          ("error/a.txt", "missing symbol", True), ("pass/b.txt", "build done ok", False),
          ("pass/b.txt", "header ok", False), ("pass/b.txt", "   ", False)]
LEX = Lexicons(keywords=("error", "fatal"))


@pytest.fixture(scope="module")
def model(spark):
    corpus = spark.createDataFrame(CORPUS, "source_file string, message string, label boolean")
    return nb.train(corpus, LEX).cache()


@pytest.mark.parametrize("line,prob", [
    ("error missing", 1575 / 1639), ("header ok", 567 / 6967), ("", 63 / 143),
    ("zzz", 63 / 143), ("fatal", 9 / 25), ("missing error", 1575 / 1639), ("Header   OK", 567 / 6967),
])
def test_worked_example(spark, model, line, prob):
    df = spark.createDataFrame([(line,)], "message string")
    got = nb.score(df, model, LEX).first()
    assert abs(got.prob - prob) < 1e-9
    assert got.rate == pytest.approx(prob, rel=1e-6)


def test_null_scores_zero(spark, model):
    df = spark.createDataFrame([(None,)], "message string")
    assert nb.score(df, model, LEX).first().prob == 0.0


def test_phrase_weight_counts_like_copies(spark):
    base = [("error/x.txt", "boom failed", True), ("pass/p.txt", "all good", False)]
    one_line = base + [("error/phrases.txt", "disk full", True)]
    copies = base + [("error/x.txt", "disk full", True)] * 81
    m1 = nb.train(spark.createDataFrame(one_line, "source_file string, message string, label boolean"), LEX)
    m2 = nb.train(spark.createDataFrame(copies, "source_file string, message string, label boolean"), LEX)
    a = {r.feature: (r.c_true, r.c_false, round(r.weight, 9)) for r in m1.collect()}
    b = {r.feature: (r.c_true, r.c_false, round(r.weight, 9)) for r in m2.collect()}
    assert a == b


def test_rejects_one_label(spark):
    corpus = spark.createDataFrame([("error/a.txt", "boom", True)], "source_file string, message string, label boolean")
    with pytest.raises(ValueError):
        nb.train(corpus, LEX)


def test_classify_sql_function_agrees(spark, model):
    register_classify(spark, model, LEX)
    rows = spark.createDataFrame([(m,) for m in ["error missing", "header ok", "", "fatal", None]], "message string")
    rows.createOrReplaceTempView("t")
    got = spark.sql("SELECT message, Classify(message) AS r FROM t").collect()
    want = {r.message: r.rate for r in nb.score(rows, model, LEX).collect()}
    for r in got:
        assert r.r == (0.0 if r.message is None else want[r.message])
    having = spark.sql("SELECT count(*) AS c FROM t GROUP BY 1 = 1 HAVING max(Classify(message)) > 0.9").first()
    assert having.c == 5


def test_classify_matches_scores_on_logs(spark):
    d = data_dir("sf0.01")
    sql = logs.sql_classify_messages(spark, d)
    direct = logs.score_log_lines(spark, d).join(
        spark.read.parquet(f"{d}/log_lines.parquet").dropDuplicates(["log_file", "line_no"]),
        ["log_file", "line_no"]).select("message", F.col("rate").alias("r2")).distinct()
    bad = sql.join(direct, "message").filter(F.col("rate") != F.col("r2")).count()
    assert bad == 0
    assert sql.count() == spark.read.parquet(f"{d}/log_lines.parquet").select("message").distinct().count()
