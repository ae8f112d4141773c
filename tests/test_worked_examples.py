"""Jobs over one small farm, made up for the tests, with every expected row worked out by hand."""

import json
from datetime import datetime, timedelta

import pytest

from conftest import rows_of
from logsieve.plans import corpus, events, logs, reports

T0 = datetime(2026, 2, 10, 12, 0)
HASH = 1770724800000        # T0 in epoch milliseconds
DAY = 86_400_000
ONE, TWO = f"/data/ci/logs/9/1/{HASH}/ide_build.log", f"/data/ci/logs/9/2/{HASH}/ide_build.log"
TOOL, ODD = f"/data/ci/logs/9/2/{HASH}/flash_tool.log", "/data/ci/logs/x/3/5/ide_build.log"
INFO = "Aug-15 12:00:00 INFO link failed"
REFERENCE = "src_main.c:17: undefined reference to x"

TABLES = {
    "corpus_lines": ("source_file string, message string, label boolean",
                     [("error/a.txt", "link failed", True)] * 3 + [("error/phrases.txt", "Fatal crash!", True), ("pass/b.txt", " ", False),
                      ("pass/b.txt", "crash test ok", False)] + [("pass/b.txt", "build ok", False)] * 100),
    "lexicon_entries": ("lexicon string, entry string", [("keyword", "error"), ("stop", "the"), ("phrase", "no such file"), ("ignore", "ignore me")]),
    "log_lines": ("log_file string, line_no int, message string",
                  [(ONE, 0, "build ok"), (ONE, 1, "link failed"), (ONE, 1, "link failed"), (ONE, 2, ""), (ONE, 3, INFO), (ONE, 4, "link failed"),
                   (TWO, 0, "fatal crash"), (TWO, 1, REFERENCE), (TOOL, 0, "build ok"), (ODD, 0, "Feb-10 01:02:03 WARN slow")]),
    "build_tasks": ("task_id long, testcase string, platform string, compiler string, target string, category string, issue string, "
                    "buildresult string, buildstart timestamp, buildduration string",
                    [(1, "t", "board", "gcc", "x", "c", None, "Fail", T0, "0:00:01"), (2, "t", "board", "GCC ", "x", "c", None, "pass", T0 + timedelta(minutes=7), "0:00:03"),
                     (3, "t", "board", None, "x", "c", None, None, T0, "0:00:09"), (3, "t", "board", None, "x", "c", None, None, None, "?"),
                     (5, "t", "board", "", "x", "c", None, "Warning", T0, None), (None, "t", "board", "gcc", "x", "c", None, "Fail", T0, "0:00:02")]),
    "key_errors": ("task_id long, task_hash long, log_type string, rate float, message string, short_description string",
                   [(1, HASH, "ide_build", 0.5, "link failed", "a")] * 2 + [(None, HASH, "", 0.75, "link failed", "b"), (2, HASH + DAY, "", None, REFERENCE, "c"),
                    (2, None, "", 0.25, "Link failed", "d"), (3, HASH, "", None, None, "e")]),
    "shipped_events": ("seq long, payload string",
                       [(i, json.dumps({"event_time": f"{T0 + timedelta(seconds=s)}.000", "message": m, "task_id": t, "task_hash": HASH, "log_type": "ide_build"}))
                        for i, (s, m, t) in enumerate([(1, "link failed", 1), (2, "fatal crash", 1), (3, "link failed", "1"), (70, "link failed", 5), (71, "build ok", 5),
                                                       (72, "link failed", None)])]),
    "ci_users": ("id long, created_at long, last_modified long, email string, first_name string, last_name string, username string",
                 [(1, 50, -1, None, "Ana", None, "a"), (2, 40, -1, None, "ana ", None, None), (3, 60, -1, None, None, None, "c")]),
    "metric_points": ("measurement string, source string, time timestamp, trend int, average double",
                      [("queue_depth", "s2", T0, 2, 1.5), ("queue_depth", "s1", T0, 0, 2.5), ("queue_depth", "s1", T0, 0, 2.5), ("queue_depth", "s1", T0 + timedelta(hours=1), None, None),
                       ("queue_depth", "s1", datetime(2027, 1, 1), 3, 9.0), ("a", "s", T0, 0, None), ("a", "s", T0 - timedelta(hours=1), 3, None), ("b", "s", T0, -1, None), ("c", "s", T0, 3, None),
                       ("d", "s", T0, 1, None), ("e", "s", T0, None, None)]),
}


@pytest.fixture(scope="module")
def farm(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("farm"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def check(df, want):
    assert rows_of(df) == sorted(want, key=repr)


def test_words(spark, farm):
    words = [("ok", 101), ("build", 100), ("crash", 82), ("fatal", 81), ("failed", 3), ("link", 3), ("test", 1)]
    assert [tuple(r) for r in corpus.word_frequencies(spark, farm).collect()] == words
    assert [tuple(r) for r in corpus.top_words(spark, farm, 5).collect()] == [(w, n, i + 1) for i, (w, n) in enumerate(words[:5])]
    check(corpus.word_frequencies_by_label(spark, farm), [(True, "link", 3), (True, "failed", 3), (True, "fatal", 81), (True, "crash", 81),
                                                          (False, "crash", 1), (False, "test", 1), (False, "ok", 101), (False, "build", 100)])


def test_classifier_reports(spark, farm):
    check(corpus.classifier_confusion(spark, farm), [(True, True, 4, 84), (False, False, 101, 101)])
    # 84 weighted error lines and 101 pass lines, so denominators are 85 and 102 (84.5 and 101.5 for a feature never seen).
    want = [("build", "off", True, (84.5 / 85) / (1.5 / 102)), ("crash", "on", True, (81.5 / 85) / (1.5 / 102)), ("fatal", "off", False, (101.5 / 102) / (3.5 / 85)),
            ("crash", "off", False, (100.5 / 102) / (3.5 / 85)), ("failed", "off", False, (101.5 / 102) / (81.5 / 85)), ("link", "off", False, (101.5 / 102) / (81.5 / 85)),
            ("test", "off", True, (84.5 / 85) / (100.5 / 102)), ("words_length", "off", True, (84.5 / 85) / (100.5 / 102)), ("error", "off", True, 1.0)]
    got = corpus.informative_features(spark, farm).orderBy("rank").collect()
    assert [(r.feature, r.value, r.label) for r in got] == [w[:3] for w in want] and [r["rank"] for r in got] == list(range(1, 10))
    assert [r.ratio for r in got] == pytest.approx([w[3] for w in want])


def test_log_reports(spark, farm):
    check(logs.level_counts(spark, farm), [("ide_build", None, 6, False), ("ide_build", "INFO", 1, True), ("flash_tool", None, 1, False), (None, "WARN", 1, False)])
    assert [tuple(r) for r in logs.top_defects_from_logs(spark, farm).collect()] == [("link failed", 2, 1), ("fatal crash", 1, 1)]
    check(logs.error_lines_per_build(spark, farm).drop("max_prob"), [(ONE, 5, 1, 3, 1), (TWO, 2, 0, 1, 0), (TOOL, 1, 0, 0, None), (ODD, 1, 0, 0, None)])
    check(logs.sql_signature_counts(spark, farm), [("build ok", 2, 2), ("link failed", 2, 1), ("", 1, 1), (INFO, 1, 1), ("fatal crash", 1, 1),
                                                   ("undefined reference to x", 1, 1), ("Feb-10 01:02:03 WARN slow", 1, 1)])


def test_build_reports(spark, farm):
    start = int((T0 - datetime(1970, 1, 1)).total_seconds())
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    got = [tuple(r) for r in reports.timeline_by_compiler(spark, farm, start + 1 - 60, start + 420).collect()]
    assert got == [(at(m), c, n) for m, counts in ((-5, (0, 0, 0)), (0, (1, 1, 1)), (5, (0, 0, 1))) for c, n in zip((None, "", "GCC "), counts)]
    check(reports.duration_percentiles_approx(spark, farm), [("GCC ", 3, 2.0, 3.0, 3.0), (None, 1, 9.0, 9.0, 9.0)])


def test_users_and_metrics(spark, farm):
    when = lambda seconds: datetime(1970, 1, 1) + timedelta(seconds=seconds)
    check(reports.users_by_first_name(spark, farm), [("Ana", when(40), 1), (None, when(60), 1)])
    check(reports.latest_metric_status(spark, farm), [("queue_depth", 2, "Litter Far", "orange"), ("a", 0, "OK", "green"), ("b", -1, "-1", "green"),
                                                      ("c", 3, "Far", "red"), ("d", 1, "1", "orange")])
    assert [tuple(r) for r in reports.metric_series(spark, farm).collect()] == [("s1", T0, 2.5), ("s2", T0, 1.5)]


def test_stream_reports(spark, farm):
    check(events.key_errors_per_minute(spark, farm), [(T0, 2, 1), (T0 + timedelta(minutes=1), 2, 1)])
    check(events.first_error_per_task_stream(spark, farm).drop("rate"), [(1, T0, "link failed", "link failed"), (5, T0 + timedelta(seconds=70), "link failed", "link failed")])
    check(events.defect_counts_stream(spark, farm), [("link failed", 2), ("fatal crash", 1)])
