"""Edge cases of event parsing, word tokens and durations. All payloads are made up for the tests."""

from pyspark.sql import functions as F

from logsieve.functions import durations, text
from logsieve.operators.events import parsed_payloads


def test_only_one_complete_json_object_is_an_event(spark):
    good = ['{"task_id": 5}', ' {"task_id": "7", "x": [1, {"y": 2}]} ', '{"task_id": "7\\n"}', '{}']
    bad = ["{'a': 1}", '{"task_id": 5}{"task_id": 6}', '{"task_id": 5} x }', '{"task_id": 5', '[{"task_id": 5}]', '5', '', None,
           '{"task_id": 5},{"task_id": 6}', '{"task_id": NaN}', '{"x": Infinity}']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(good + bad)], "seq long, payload string")
    rows = sorted(parsed_payloads(df).select("seq", "ok", "task_id").collect())
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r.task_id for r in rows[:4]] == [5, 7, None, None]


def test_a_final_dot_before_any_unicode_space_keeps_its_word(spark):
    df = spark.createDataFrame([("build failed.　again",)], "m string")
    assert df.select(text.tokens(F.col("m"), [])).first()[0] == ["build", "failed", "again"]


def test_overlong_hours_give_null(spark):
    df = spark.createDataFrame([("9" * 40 + ":00:00",), ("30:00:01.5",), ("1:00:00\n",)], "d string")
    assert [r[0] for r in df.select(durations.duration_ms(F.col("d"))).collect()] == [None, 108001500, None]
