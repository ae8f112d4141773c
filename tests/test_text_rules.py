"""Edge cases of the text rules, evaluated as Spark expressions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.functions.durations import clock_number, duration_ms
from logsieve.sources import tables


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "m string").select(expr(F.col("m")).alias("o")).first().o


@pytest.mark.parametrize("line,level", [
    ("Aug-15 12:00:00 INFO start", "INFO"),
    ("Aug-15 12:00:00 WARN slow", "WARN"),
    ("08-15 12:00:00 INFO start", None),
    ("xx august-5 12:00:00.123 Warning zzz", "Warning"),
    ("Feb-14 19:06:26 WARNING format", "WARNING"),
    ("Feb-14 19:06:26 WARNINGS format", None),
    ("Feb-14 19:06:26 Emergency x", "Emergency"),
])
def test_level(spark, line, level):
    assert one(spark, lambda c: X.level_of(X.log_level_match(c)), line) == (level or None) or \
        (level is None and one(spark, X.log_level_match, line) is None)


def test_dropped_levels(spark):
    rows = spark.createDataFrame([("INFO",), ("WARNING",), ("WARN",), ("info",), ("Warning",), (None,)], "l string")
    got = [r.d for r in rows.select(X.is_dropped_level(F.col("l")).alias("d")).collect()]
    assert got == [True, True, False, False, False, False]


@pytest.mark.parametrize("path,ids", [
    ("/data/ci/logs/7/42/1629030000000/ide_build.log", (7, 42, 1629030000000, "ide_build")),
    ("/data/ci/logs/x/42/1/ide_build.log", (None, None, None, None)),
    ("/data/ci/logs/1/2/3/ide_build.log.1", (1, 2, 3, "ide_build")),
    ("/data/ci/logs/01/2/3/a.log", (None, None, None, None)),
    ("/data/ci/logs/1/2/99999999999999999999/a.log", (1, 2, None, "a")),
])
def test_path_ids(spark, path, ids):
    df = spark.createDataFrame([(path,)], "p string")
    r = df.select(*[c.alias(k) for k, c in X.path_ids(F.col("p")).items()]).first()
    assert (r.job_id, r.task_id, r.task_hash, r.log_type) == ids


@pytest.mark.parametrize("line,expected", [
    ("2021-08-15 10:00:00 lost 10:00:05 kept", "kept"),
    ("C:\\ci\\src\\uart.c failed", "uart.c failed"),
    ("D:\\ci\\src\\uart.c failed", "D:\\ci\\src\\uart.c failed"),
    ("   a \t  b ", "a b "),
    ("c:/x y/(z)/f.c ok", "f.c ok"),
])
def test_brief(spark, line, expected):
    assert one(spark, X.brief, line) == expected


@pytest.mark.parametrize("line,expected", [
    ("uart.c:7: error: expected name", "uart.c:7: error: expected name"),
    ("uart.c:17: error: expected name", "error: expected name"),
    ("a.c:17: error: expected a name here", "a.c:17: error: expected a name here"),
    ("D:\\ci\\src\\uart.c:17: error: expected name", "uart.c:17: error: expected name"),
    ("\\\\host\\share\\uart.c error: expected name", "\\\\host\\share\\uart.c error: expected name"),
    ("uart.c(17): error\n: expected name here", "error: expected name here"),
    (None, None),
])
def test_short_description(spark, line, expected):
    assert one(spark, X.short_description, line) == expected


def test_tokens(spark):
    assert one(spark, lambda c: X.tokens(c, ["can"]), "cannot open uart.c: error error") == \
        ["not", "open", "error", "error"]
    assert one(spark, lambda c: X.tokens(c, []), "Don't STOP: it's init_3 type-punned, ok.") == \
        ["do", "stop", "it", "ok"]
    assert one(spark, lambda c: X.tokens(c, []), "   ") == []


def test_tokens_equal_the_rules_applied_one_after_another(spark):
    def plain(text):
        text = re.sub(r"(?:n't|'s|'m|'d|'ll|'re|'ve)(?![a-z])", "", text.lower().replace("cannot", "can not"))
        text = re.sub(r"""[()\[\]{}<>;@#$%&?!*"`]|--|\.{2,}|[:,](?![0-9])""", " ", text)
        return [t for t in re.split(r"\s+", re.sub(r"[.'](?=\s|$)", " ", text)) if re.fullmatch("[a-z]+", t) and t != "the"]

    rnd = random.Random(1)
    parts = ["a", "B", "n't", "'", "'s", "'ll", ".", "..", "-", "--", ":", ",", "1", " ", " ", "(", ")", "\u00e9", "the", "cannot"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(9))) for _ in range(3000)]      # made up for the test
    found = spark.createDataFrame([(t,) for t in texts], "m string").select("m", X.tokens(F.col("m"), ["the"]).alias("o")).collect()
    assert [r for r in found if r.o != plain(r.m)] == []


def test_features(spark):
    feats = one(spark, lambda c: X.features(c, [])[0], "0 error(s)")
    assert feats == ["error", "error(s)", "s"]
    feats = one(spark, lambda c: X.features(c, [])[0], "Link ERROR in main main main")
    assert feats == ["error", "in", "link", "main", "words_length"]


def test_phrases(spark):
    assert one(spark, lambda c: X.contains_any(c, ["no such file", "error 2"]), "X: No Such File here")
    assert not one(spark, lambda c: X.contains_any(c, ["no such file"]), "no  such file")
    assert not one(spark, lambda c: X.contains_any(c, []), "anything")
    assert not one(spark, lambda c: X.contains_any(c, ["a.b"]), "axb")


@pytest.mark.parametrize("text,ms,clock", [
    ("00:01:30.250", 90250, 130.25),
    ("26:00:00.000", 93600000, 260000.0),
    ("0:00:30", 30000, 30.0),
    ("00:60:00", None, None),
    ("1:2:3", None, None),
    (None, None, None),
    ("00:00:01.5", 1500, 1.5),
])
def test_durations(spark, text, ms, clock):
    assert one(spark, duration_ms, text) == ms
    got = one(spark, clock_number, text)
    assert (got is None and clock is None) or abs(got - clock) < 1e-9


def test_rows_are_dealt_to_no_more_tasks_than_spark_writes_for_without_gathering_them(spark):
    dealt = tables.spread(spark.range(1000), 2, "id")
    assert dealt.rdd.getNumPartitions() == 200 and dealt.distinct().count() == 1000
