"""Reports that compare builds, folds and minutes, on rows made up for the tests and worked out by hand."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from logsieve.operators import classifier as nb
from logsieve.operators import events as E
from logsieve.plans import events, failures, nightly, validation
from logsieve.plans.model import lexicons
from logsieve.sources import tables
from logsieve.sources.lexicons import Lexicons

TASKS = ("task_id long, testcase string, platform string, compiler string, target string, category string, issue string, "
         "buildresult string, buildstart timestamp, buildduration string")
T0 = datetime(2026, 2, 2, 23, 0)


def task(i, result, hours, test="t1", platform="p", compiler=None, issue=None):
    return (i, test, platform, compiler, "x", "y", issue, result, None if hours is None else T0 + timedelta(hours=hours), "0:00:01")


def log(i, name="ide_build.log", time=5):
    return f"/data/ci/logs/9/{i}/{time}/{name}"


def test_flips_follow_the_order_of_builds(spark):
    rows = [task(1, "Pass", 0), task(2, "Warning", 1), task(3, "fail ", 2, "T1 "), task(4, "FAIL", 30), task(5, "Pass", 60, "T1 "), task(5, "Pass", 60, "T1 "),
            task(6, "Fail", None), task(7, "Pass", 0, "t2"), task(8, "Fail", 0, "t2", "q"), task(9, "Pass", 5, "t3"), task(None, "Fail", 5, "t3"),
            task(9, "Fail", 5, "t3"), task(10, None, 6, "t3"), task(11, "Pass", 1, None), task(12, "Fail", 2, None)]
    got = rows_of(nightly.flips(spark.createDataFrame(rows, TASKS)))
    # t3: Fail without an id, Fail 9, Pass 9, all at once
    assert got == [("T1 ", "p", None, 4, 2, 2, T0 + timedelta(hours=60)), ("t3", "p", None, 3, 2, 1, T0 + timedelta(hours=5))]


def test_only_lines_that_the_last_pass_lacks_are_new(spark):
    rows = [task(1, "Pass", 0), task(2, "Pass", 20), task(3, "Pass", 20), task(4, "Fail", 40), task(4, "Fail", 40), task(5, "Pass", 50),
            task(6, "Fail", -1), task(7, "Pass", 39), task(8, "Fail", 45, "other"), task(9, "Fail", 40)]
    text = {1: ["only the oldest said so"], 2: ["link failed"], 3: ["Compiling 12 files", "done"], 6: ["early"], 8: ["alone"], 9: ["done", "done twice done"],
            4: ["compiling 99 FILES", "link failed", "12 34", "", "done done"]}
    lines = [(log(i), n, m) for i, ms in text.items() for n, m in enumerate(ms)] + [(log(4, "ide_build.log.1"), 0, "rotated"), (log(4, "other.log"), 0, "no build log")]
    got = nightly.new_lines(spark.createDataFrame(rows, TASKS), spark.createDataFrame(lines, "log_file string, line_no int, message string"), ["twice"])
    # Build 7 passed later than 3, but has no log.
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        (log(4), 1, 3, 4, "link failed"), (log(4), 4, 3, 4, "done done"), (log(4, "ide_build.log.1"), 0, 3, 4, "rotated"), (log(9), 1, 3, 9, "done twice done")])


@pytest.fixture(scope="module")
def kinds(spark):
    day = 86_400_000
    rows = [(1, 5, "a"), (1, 9, "a"), (2, day + 1, "a"), (3, day + 1, "a"), (4, day + 2, "a"), (5, 3 * day, "a"), (5, 3 * day, "b"), (6, 3 * day, "b"), (7, 1, "b")]
    return spark.createDataFrame(rows, "task_id long, task_hash long, leader string")


def test_causes_by_day(spark, kinds):
    failing = failures.failing_builds(spark.createDataFrame(
        [task(i, "Fail", 0) for i in (1, 2, 3, 5, 5)] + [task(7, "PASS ", 0), task(6, None, 0), task(4, "Warning", 0), task(None, "Fail", 0)], TASKS))
    d = lambda n: date(1970, 1, 1) + timedelta(days=n)
    assert rows_of(failures.causes_by_day(kinds, failing)) == sorted(
        [(d(0), "a", 1, d(0), 0), (d(1), "a", 3, d(0), 1), (d(3), "a", 1, d(0), 0), (d(3), "b", 1, d(3), 0)], key=repr)


def test_tickets_come_from_the_last_failure_of_the_kind(spark, kinds):
    tasks = [task(1, "Fail", 0, issue=" "), task(2, "Fail", 0, issue="B-2"), task(2, "Fail", 0, issue="B-1"), task(3, "Fail", 0, issue="B-9"),
             task(4, "Fail", 0), task(5, "Fail", 0), task(5, "Fail", 0), task(6, "Fail", 0, issue="B-6"), task(7, "Pass", 0, issue="B-7")]
    got = failures.reusable_tickets(kinds, spark.createDataFrame(tasks, TASKS))
    assert rows_of(got) == sorted([(1, "a", None, None), (4, "a", "B-9", 3), (5, "a", "B-9", 3), (5, "b", None, None)], key=repr)


def test_lag_per_minute(spark):
    t = [0, 61_000, 30_000, 59_000, 60_000, 200_000]
    rows = [(i, datetime(1970, 1, 1) + timedelta(milliseconds=x)) for i, x in enumerate(t)] + [(9, None)]
    judged = E.judge_lateness(spark.createDataFrame(rows, "seq long, event_time timestamp"))
    minute = lambda n: datetime(1970, 1, 1) + timedelta(minutes=n)
    # The watermark stands at -1, 60, 60, 60, 60 s when events 1 to 5 arrive; gaps: -62, 30, 1, 0 and -140 s.
    assert rows_of(events.lag_per_minute(judged)) == [
        (minute(0), 1, 0, 0, None, None, None), (minute(1), 4, 3, 2, -62_000, 30_000, 30_000), (minute(3), 1, 0, 0, -140_000, -140_000, -140_000)]


def test_late_events_are_those_of_the_report(spark):
    report = events.stream_lag_report(spark, data_dir("sf0.01")).agg(F.sum("late"), F.sum("events")).first()
    parsed, _ = E.parse_payloads(tables.shipped_events(spark, data_dir("sf0.01")))
    seen = parsed.where("event_time IS NOT NULL").count()
    assert tuple(report) == (events.late_events(spark, data_dir("sf0.01")).count(), seen)


def test_folds_are_judged_by_the_others(spark, tmp_path):
    folder = data_dir("sf0.001")
    corpus, lex = tables.corpus_lines(spark, folder), lexicons(spark, folder)
    files = sorted(r.source_file for r in corpus.select("source_file").distinct().collect())
    got = {r.fold: tuple(r)[1:] for r in validation.cross_validate(corpus, lex).collect()}
    assert set(got) == set(range(min(5, len(files))))
    for fold in got:
        own = corpus.source_file.isin(files[fold::5])
        lines = nb.training_lines(corpus.where(own))
        n = {label: lines.where(F.col("label") == label).count() for label in (True, False)}
        try:
            model = nb.train_and_save(corpus.where(~own), lex, str(tmp_path / str(fold)))
        except ValueError:
            assert got[fold] == (n[True], n[False], None, None, None, None)
            continue
        hits = nb.score(lines, model, lex).groupBy("label").agg(F.count_if(F.col("prob") >= 0.5).alias("found"), F.count_if(F.col("rate") > 0.75).alias("streamed")).collect()
        hits = {r.label: (r.found, r.streamed) for r in hits}
        assert got[fold] == (n[True], n[False], *[hits.get(label, (0, 0))[i] for i in (0, 1) for label in (True, False)])


def test_a_fold_whose_others_lack_a_label_has_no_verdicts(spark):
    rows = [("error/a.txt", "link failed", True), ("error/a.txt", " ", True), ("pass/b.txt", "ok", False), ("pass/c.txt", "ok", False)]
    got = rows_of(validation.cross_validate(spark.createDataFrame(rows, "source_file string, message string, label boolean"), Lexicons()))
    assert got[0] == (0, 1, 0, None, None, None, None)
    assert [r[:3] for r in got] == [(0, 1, 0), (1, 0, 1), (2, 0, 1)] and got[1][3] == 0


def test_breakages_last_until_a_build_passes(spark):
    rows = [task(1, "Fail", 0), task(1, "Fail", 0), task(2, "Fail", 30), task(3, "Warning", 31), task(4, "Pass", 60), task(5, "Pass", 61), task(6, "fail", 62, "T1"),
            task(7, "Fail", 0, "t2"), task(8, "Fail", 1, "t2"), task(9, "Pass", 0, "t3")]
    h = lambda n: T0 + timedelta(hours=n)
    assert rows_of(nightly.breakages(spark.createDataFrame(rows, TASKS))) == sorted(
        [("T1", "p", None, h(0), 1, 2, h(60)), ("T1", "p", None, h(62), 6, 1, None), ("t2", "p", None, h(0), 7, 2, None)], key=repr)


def test_the_first_failed_build_explains_a_breakage(spark, tmp_path):
    corpus = [("error/a.txt", "link failed", True)] * 3 + [("pass/b.txt", "build ok", False)] * 4
    model = nb.train_and_save(spark.createDataFrame(corpus, "source_file string, message string, label boolean"), Lexicons(), str(tmp_path / "m"))
    lines = spark.createDataFrame([(log(1), 0, "link failed"), (log(1, time=6), 0, "failed"), (log(2), 0, "link failed"), (log(3), 0, "build ok")], "log_file string, line_no int, message string")
    broken = nightly.breakages(spark.createDataFrame([task(1, "Fail", 0), task(2, "Fail", 1), task(3, "Fail", 0, "t2"), task(4, "Fail", 0, "t3"), task(None, "Fail", 0, "t4")], TASKS))
    got = nightly.explain_breakages(broken, lines, model, Lexicons()).collect()
    assert sorted((r.testcase, r.root_cause) for r in got if r.root_cause) == [("t1", "link failed")] and len(got) == 4


def test_durations_shift_where_the_parts_differ_most(spark):
    def build(i, ms, test, hours):
        return task(i, "Pass", hours, test)[:-1] + (f"0:00:00.{ms:03d}",)
    rows = [build(i, ms, "t1", 10 * i) for i, ms in enumerate([10, 10, 30, 30, 20])] + [build(9, 10, "t1", 0)[:-1] + ("?",), build(1, 10, "t1", 10)]
    rows += [build(i, ms, "t2", i) for i, ms in enumerate([10, 30, 10])] + [build(i, 7, "t3", i) for i in range(3)] + [build(1, 5, "t4", 0), build(2, 9, "t4", 0)]
    got = {r.testcase: tuple(r)[3:] for r in nightly.shifts(spark.createDataFrame(rows, TASKS)).collect()}
    assert set(got) == {"t1", "t2", "t4"}
    assert got["t1"] == (5, T0 + timedelta(hours=20), 10.0, pytest.approx(80 / 3), pytest.approx(0.8333, abs=1e-4))
    assert got["t2"][:4] == (3, T0 + timedelta(hours=1), 10.0, 20.0) and got["t2"][4] == pytest.approx(0.25)
    assert got["t4"] == (2, T0, 5.0, 9.0, pytest.approx(1.0))


def test_changed_verdicts(spark, tmp_path):
    schema = "source_file string, message string, label boolean"
    train = lambda name, a, b: nb.train_and_save(spark.createDataFrame([("error/a.txt", a, True)] * 3 + [("pass/b.txt", b, False)] * 4, schema), Lexicons(), str(tmp_path / name))
    one, two = train("one", "link failed", "build ok"), train("two", "link ok", "build failed")
    rows = [("a", 0, "link failed"), ("a", 0, "link failed"), ("b", 1, "failed"), ("b", 2, "failed"), ("b", 3, "Failed"), ("b", 4, " "), ("c", 0, "build"), ("c", 1, "other")]
    got = validation.changed_verdicts(spark.createDataFrame(rows, "log_file string, line_no int, message string"), one, two, Lexicons()).collect()
    assert sorted((r.message, r.lines, r.logs, r.prob_now >= 0.5, r.prob_new >= 0.5) for r in got) == [
        ("Failed", 1, 1, True, False), ("failed", 2, 1, True, False), ("link failed", 1, 1, True, False)]


def test_several_models_score_texts_in_one_pass(spark, tmp_path):
    schema = "source_file string, message string, label boolean"
    train = lambda name, a, b: nb.train_and_save(spark.createDataFrame([("error/a.txt", a, True)] * 3 + [("pass/b.txt", b, False)] * 4, schema), Lexicons(), str(tmp_path / name))
    models = {"one": train("one", "link failed", "build ok"), "two": train("two", "disk full", "build failed")}
    texts = spark.createDataFrame([("link failed",), ("link failed",), ("Disk failed",), ("unknown",), (" ",), ("",), (None,)], "message string")
    both = nb.score(texts, models, Lexicons())
    assert both.columns == ["message", "one", "two"]
    for name, model in models.items():
        assert rows_of(both.select("message", name)) == rows_of(nb.score(texts, model, Lexicons()).select("message", "prob"))
    lines = texts.withColumns({"log_file": F.lit("a"), "line_no": F.lit(1)})
    changed = validation.changed_verdicts(lines, *models.values(), Lexicons())
    assert changed._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1     # features are found once, for both models
    changed.collect()
    assert "ReusedExchange" in changed._jdf.queryExecution().executedPlan().toString()     # and so are the distinct messages


RESULTS = [task(1, "Pass", 0), task(2, "Pass", 0), task(3, "Fail", 0), task(4, "Fail", 0), task(4, "Pass", 0), task(5, None, 0), task(6, "Fail", 0)]


def test_alarms_of_passing_builds(spark):
    rows = [(log(1), 0, "Error: disk 7 full"), (log(1), 1, "error: disk 8 full"), (log(2), 0, "error: disk 8 full"), (log(3), 0, "ERROR: disk 1 full"), (log(4), 0, "error: disk full"),
            (log(3), 1, "only failing"), (log(5), 0, "not judged"), (log(1, "other.log"), 0, "no build log"), (log(1), 5, "0x12")]
    got = failures.alarms_of_passing_builds(spark.createDataFrame(rows, "log_file string, line_no int, message string"), spark.createDataFrame(RESULTS, TASKS), [])
    assert rows_of(got) == [("", 1, 0, "0x12"), ("error disk full", 2, 2, "Error: disk 7 full")]


def test_telling_phrases(spark):
    rows = [(log(3), 0, "Cannot open the file"), (log(4), 0, "cannot  open the file"), (log(4), 1, "cannot open the file"), (log(1), 0, "we open the door"), (log(3), 1, "disk 7 is full"),
            (log(4), 2, "disk 8 is full"), (log(3), 2, "no such file"), (log(4), 3, "no such file"), (log(3), 3, "build ok"), (log(4), 4, "build ok"), (log(1), 1, "build ok"), (log(2), 0, "build ok"),
            (log(5), 0, "cannot open"), (log(3), 4, "once only")]
    got = failures.telling_phrases(spark.createDataFrame(rows, "log_file string, line_no int, message string"), spark.createDataFrame(RESULTS, TASKS), Lexicons(phrases=("no such",)))
    # Builds 3 and 4 failed and have logs, 1 and 2 passed. "open the" stands in half of the passing logs.
    assert rows_of(got) == [("cannot open the file", 2, 0), ("is full", 2, 0), ("open the", 2, 1), ("such file", 2, 0)]


def test_phrases_are_not_shuffled_before_they_are_counted(spark):
    builds = spark.createDataFrame([(1, True, "Cannot open file"), (1, True, "cannot OPEN file"), (2, False, "x1")], "task_id long, failing boolean, message string")
    found = failures.printed_phrases(builds)
    assert sorted(r.phrase for r in found.collect()) == ["cannot open", "cannot open file", "open file"]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1


def test_lines_are_dealt_to_tasks_before_repeats_are_sought(spark, tmp_path):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 1, "y")]
    spark.createDataFrame(rows, "log_file string, line_no int, message string").write.parquet(str(tmp_path / "log_lines.parquet"))
    lines = tables.distinct_log_lines(spark, str(tmp_path))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")     # the plan begins with its last step
    assert sorted(tuple(r) for r in lines.collect()) == sorted(set(rows))
