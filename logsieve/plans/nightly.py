"""Comparing the builds of a test configuration: flipping results, breakages, new log lines, changed durations.

A configuration is a test case on a platform with a compiler. Names are compared ignoring case and trailing
spaces, and NULL is a name of its own. One configuration may hold a large share of all builds, so everything that
follows their order is computed in blocks of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.functions.durations import duration_ms
from logsieve.operators import triage as tri
from logsieve.operators.sequence import previous_value, running_before
from logsieve.plans.imports import file_model, stored_log_lines
from logsieve.plans.model import lexicons
from logsieve.plans.reports import FAIL, PASS
from logsieve.sources import tables

NAMES = ["testcase", "platform", "compiler"]
BUILD_LOG = "ide_build"


def configuration() -> Column:
    """The names of a configuration as one value; unlike single columns, its NULLs are equal to each other."""
    return F.struct(*[X.fold(F.col(c)).alias(c) for c in NAMES]).alias("config")


def builds_in_order(tasks: DataFrame) -> DataFrame:
    """Passed and failed builds, each once, with config, result, at (their order within the config) and day."""
    used = tasks.distinct().where(F.col("testcase").isNotNull() & F.col("buildstart").isNotNull()
                                  & X.fold(F.col("buildresult")).isin(PASS, FAIL))
    at = F.struct("buildstart", "task_id", X.fold(F.col("buildresult")).alias("result"))    # NULL ids first, then "fail" before "pass"
    return used.select(*NAMES, configuration(), X.fold(F.col("buildresult")).alias("result"), at.alias("at"),
                       F.unix_date(F.to_date("buildstart")).alias("day"))


def flips(tasks: DataFrame) -> DataFrame:
    """Configurations that both passed and failed: builds, failures, changes of result and the last change."""
    builds = previous_value(builds_in_order(tasks), "config", "day", "at", "result", "before")
    flipped = F.col("result") != F.col("before")
    return (builds.groupBy("config").agg(
        *[F.min(c).alias(c) for c in NAMES], F.count("*").alias("builds"), F.count_if(F.col("result") == FAIL).alias("failed"),
        F.count_if(flipped).alias("flips"), F.max(F.when(flipped, F.col("at.buildstart"))).alias("last_flip"))
        .where((F.col("failed") > 0) & (F.col("failed") < F.col("builds"))).drop("config"))


def flaky_testcases(spark: SparkSession, folder: str) -> DataFrame:
    """Test configurations whose result changes between Pass and Fail, over all builds."""
    return flips(tables.build_tasks(spark, folder).unionByName(tables.nightly_tasks(spark, folder)))


def build_logs(lines: DataFrame) -> DataFrame:
    """The lines of build logs (rotated ones too) with the task id in their path."""
    ids = X.path_ids(F.col("log_file"))
    return (lines.withColumns({"log_task": ids["task_id"], "log_type": ids["log_type"]})
            .where((F.col("log_type") == BUILD_LOG) & F.col("log_task").isNotNull()).drop("log_type"))


def last_passes(tasks: DataFrame, logged: DataFrame) -> DataFrame:
    """(task_id, last_pass): each failed build with the latest earlier build of its configuration that passed.

    Only builds with a start time and a log (``logged``: log_task) take part.
    """
    start = F.unix_micros("buildstart")
    builds = (tasks.where(F.col("buildstart").isNotNull()).select("task_id", configuration(), X.fold(F.col("buildresult")).alias("result"), start.alias("start"))
              .distinct().join(logged, F.col("task_id") == F.col("log_task"), "left_semi")
              .withColumns({"day": F.floor(F.col("start") / 86_400_000_000), "passed": F.when(F.col("result") == PASS, F.struct("start", "task_id"))}))
    return (running_before(builds, "config", "day", "start", "passed", "last", "max")
            .where((F.col("result") == FAIL) & F.col("last").isNotNull()).select("task_id", F.col("last.task_id").alias("last_pass")).distinct())


def new_lines(tasks: DataFrame, lines: DataFrame, stop_words) -> DataFrame:
    """Lines of failed builds whose words, in order, the last passing build of the configuration did not print."""
    words = F.array_join(X.tokens(F.col("message"), stop_words), " ")
    worded = build_logs(lines).withColumn("words", words).where("words != ''")
    pairs = last_passes(tasks, build_logs(lines.select("log_file").distinct()).select("log_task"))
    failed = worded.join(pairs, F.col("log_task") == F.col("task_id")).select("log_file", "line_no", "last_pass", "task_id", "message", "words")
    known = worded.select("log_task", F.col("words").alias("known")).distinct()
    return failed.join(known, (F.col("last_pass") == F.col("log_task")) & (F.col("words") == F.col("known")), "left_anti").drop("words")


def new_lines_since_last_pass(spark: SparkSession, folder: str) -> DataFrame:
    """What the logs of failed nightly builds say that those of the last passing build did not."""
    return new_lines(tables.nightly_tasks(spark, folder), stored_log_lines(spark, folder), lexicons(spark, folder).stop_words)


def breakages(tasks: DataFrame) -> DataFrame:
    """The longest runs of failed builds of each configuration: names, broken_at, task_id (of the first build), failures, mended_at."""
    builds = previous_value(builds_in_order(tasks), "config", "day", "at", "result", "before")
    begins = F.when(F.col("before").isNull() | (F.col("before") != F.col("result")), F.col("at"))
    runs = (running_before(builds.withColumn("begins", begins), "config", "day", "at", "begins", "began", "max", equal_apart=False)
            .groupBy("config", F.coalesce("begins", "began").alias("run")).agg(*[F.min(c).alias(c) for c in NAMES], F.count("*").alias("failures")))
    config = Window.partitionBy("config")       # one row a run
    return (runs.withColumns({"mended_at": F.lead("run.buildstart").over(config.orderBy("run")), **{c: F.min(c).over(config) for c in NAMES}})
            .where(F.col("run.result") == FAIL)
            .select(*NAMES, F.col("run.buildstart").alias("broken_at"), F.col("run.task_id").alias("task_id"), "failures", "mended_at"))


def explain_breakages(broken: DataFrame, lines: DataFrame, model: DataFrame, lex) -> DataFrame:
    """Adds the root cause in the first failed build's log, and its confidence; NULL without a log or a finding."""
    logs = build_logs(lines.select("log_file").distinct()).groupBy(F.col("log_task").alias("task_id")).agg(F.min("log_file").alias("log_file"))
    first = broken.join(logs, "task_id", "left")
    causes = tri.root_causes(lines.join(first.select("log_file"), "log_file", "left_semi"), model, lex)
    return (first.join(causes.select("log_file", F.col("brief").alias("root_cause"), "confidence"), "log_file", "left")
            .select(*NAMES, "broken_at", "task_id", "failures", "mended_at", "root_cause", "confidence"))


def nightly_breakages(spark: SparkSession, folder: str) -> DataFrame:
    """When each nightly configuration broke, for how many builds, when it was mended, and the line that explains it."""
    return explain_breakages(breakages(tables.nightly_tasks(spark, folder)), stored_log_lines(spark, folder), file_model(spark, folder), lexicons(spark, folder))


def shifts(tasks: DataFrame) -> DataFrame:
    """Where the durations of a configuration's passed builds change most: the cut that leaves the least variance in both parts.

    With n builds of sum S, of which the first m have the sum s, a cut explains
    (s n - S m)^2 / (n m (n - m)) of the sum of squared differences.
    """
    passed = (tasks.distinct().where(F.col("testcase").isNotNull() & F.col("buildstart").isNotNull() & (X.fold(F.col("buildresult")) == PASS))
              .select(*NAMES, configuration(), F.unix_date(F.to_date("buildstart")).alias("day"), duration_ms(F.col("buildduration")).alias("ms"),
                      "buildstart", "task_id", F.lit(1).alias("one")).where("ms IS NOT NULL"))
    ordered = passed.withColumn("at", F.struct("buildstart", "task_id", "ms"))
    summed = running_before(ordered, "config", "day", "at", "ms", "s", equal_apart=False)
    counted = running_before(summed, "config", "day", "at", "one", "m", equal_apart=False)
    whole = passed.groupBy("config").agg(*[F.min(c).alias(c) for c in NAMES], F.count("*").alias("builds"), F.sum("ms").alias("total"),
                                         (F.var_pop("ms") * F.count("*")).alias("spread")).where("spread > 0")
    n, m, s = (F.col(c).cast("double") for c in ("builds", "m", "s"))
    gain = F.pow(s * n - F.col("total") * m, F.lit(2)) / (n * m * (n - m))
    # Of equally good cuts the earliest has the fewest builds before it.
    cut = F.max(F.struct(gain.alias("gain"), (-F.col("m")).alias("before"), "s", "buildstart")).alias("cut")
    best = counted.where("m > 0").join(whole.select("config", "builds", "total"), "config").groupBy("config").agg(cut)
    m = -F.col("cut.before")
    return whole.join(best, "config").select(
        *NAMES, "builds", F.col("cut.buildstart").alias("changed_at"), (F.col("cut.s") / m).alias("before_ms"),
        ((F.col("total") - F.col("cut.s")) / (F.col("builds") - m)).alias("after_ms"), F.least(F.lit(1.0), F.col("cut.gain") / F.col("spread")).alias("explained"))


def duration_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When the build duration of each nightly configuration changed most, and by how much."""
    return shifts(tables.nightly_tasks(spark, folder))
