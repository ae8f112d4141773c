"""Report edge cases on small made-up tables written to a scratch folder."""

from datetime import datetime, timezone

import pytest

from logsieve.plans import reports

T0 = datetime(2026, 2, 10, 12, 0, 7, tzinfo=timezone.utc)
TASK_SCHEMA = ("task_id bigint, testcase string, platform string, compiler string, target string, "
               "category string, issue string, buildresult string, buildstart timestamp, buildduration string")
ERROR_SCHEMA = "task_id bigint, task_hash bigint, log_type string, rate float, message string, short_description string"


@pytest.fixture()
def folder(spark, tmp_path):
    # Made-up builds: mixed-case results, NULL ids and results, two durations.
    tasks = [
        (1, "tc1", "Board-A ", "gcc", "debug", "cat_x", None, "Fail", T0, "00:00:30.000"),
        (None, "tc2", "board-a", "gcc", "debug", "cat_x", None, "fail ", T0, "00:01:30.000"),
        (3, "tc3", "board-b", "GCC ", "debug", "cat_y", None, "Warning", T0, "bad"),
        (4, "tc4", "board-b", "clang", "debug", "cat_y", None, None, T0, None),
        (5, "tc5", "board-b", "clang", "debug", "cat_y", None, "Pass", T0, "00:00:10"),
        (6, "tc6", "board-c", "clang", "debug", "cat_z", None, "Fail", datetime(2025, 1, 1, tzinfo=timezone.utc), None),
    ]
    errors = [(1, 1770724807000, "ide_build", 0.9, "x", "Link Error"),
              (1, 1770724807000, "ide_build", 0.8, "y", "link error  "),
              (None, 1770724807000, "ide_build", 0.8, "z", "Link Error"),
              (4, 1770724807000, "ide_build", None, None, "other")]
    spark.createDataFrame(tasks, TASK_SCHEMA).write.parquet(str(tmp_path / "build_tasks.parquet"))
    spark.createDataFrame(errors, ERROR_SCHEMA).write.parquet(str(tmp_path / "key_errors.parquet"))
    return str(tmp_path)


def test_defects_by_category_null_task_id(spark, folder):
    got = {r.category: (r.fail, r.warning) for r in reports.defects_by_category(spark, folder).collect()}
    assert got == {"cat_x": (1, None), "cat_y": (None, 1)}


def test_defects_by_platform_counts_null_ids(spark, folder):
    got = {r.platform: (r.fail, r.warning) for r in reports.defects_by_platform(spark, folder).collect()}
    assert got == {"Board-A ": (2, None), "board-b": (None, 1)}


def test_detected_defects_fold_case_and_trailing_spaces(spark, folder):
    got = {r.defect: r.n for r in reports.detected_defects(spark, folder).collect()}
    assert got == {"Link Error": 2, "other": 0}


def test_build_progress_null_result_is_not_a_defect(spark, folder):
    rows = [r for r in reports.build_progress(spark, folder).collect() if r.building_tasks]
    assert [(r.time.minute, r.building_tasks, r.defects) for r in rows] == [(0, 4, 2)]


def test_avg_build_duration_two_forms(spark, folder):
    got = {r.compiler: (r.avg_seconds, r.avg_hhmmss) for r in reports.avg_build_duration(spark, folder).collect()}
    assert got["GCC "] == (60.0, 80.0)  # "GCC " sorts before "gcc"; its unparsable duration is ignored
    assert got["clang"] == (10.0, 10.0)


def test_failure_details_skip_pass_null_and_null_ids(spark, folder):
    got = sorted((r.testcase, r.error) for r in reports.failure_details(spark, folder).collect())
    assert got == [("tc1", "x"), ("tc1", "y")]


def test_result_counts_groups(spark, folder):
    got = {r.metric: r.value for r in reports.result_counts(spark, folder).collect()}
    assert got == {"Fail": 1, "Warning": 1, None: 1, "Pass": 1}


def test_load_build_tasks_keeps_rows(spark, folder):
    rows = reports.load_build_tasks(spark, folder).collect()
    assert len(rows) == 6
    assert sorted(r.buildduration_ms for r in rows if r.buildduration_ms is not None) == [10000, 30000, 90000]
