"""Report jobs over build tasks, recorded key errors, users and metric points.

Report text (results, platforms, categories, compilers, descriptions, names) is
compared and grouped ignoring case and trailing spaces; a group shows its
smallest spelling and NULL is a group of its own. Task reports cover a time
range of ``buildstart``, both ends included.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.functions.durations import clock_number, duration_ms
from logsieve.session import new_run_dir
from logsieve.sources import tables

# Default report range: the four weeks from 2026-02-02 to 2026-03-02, UTC.
RANGE_START = int(datetime(2026, 2, 2, tzinfo=timezone.utc).timestamp())
RANGE_END = int(datetime(2026, 3, 2, tzinfo=timezone.utc).timestamp())

FAIL = "fail"
WARNING = "warning"
PASS = "pass"


def _ts(epoch_seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(epoch_seconds))


def in_range(col: Column, start: int, end: int) -> Column:
    """start <= col <= end (epoch seconds); NULL is outside."""
    return col.between(_ts(start), _ts(end))


def tasks_in_range(spark: SparkSession, folder: str, start: int = RANGE_START,
                   end: int = RANGE_END) -> DataFrame:
    return tables.build_tasks(spark, folder).filter(in_range(F.col("buildstart"), start, end))


def is_defect(result: Column) -> Column:
    """A build that did not pass; a NULL result is not a defect."""
    return result.isNotNull() & (X.fold(result) != PASS)


def typed_build_tasks(exported: DataFrame) -> DataFrame:
    """Every exported row kept, the duration text turned into milliseconds."""
    return exported.select("task_id", "testcase", "platform", "compiler", "target", "category", "issue",
                           "buildresult", "buildstart",
                           duration_ms(F.col("buildduration")).alias("buildduration_ms"))


def append_build_tasks(tasks: DataFrame, dest: str) -> None:
    """Append one export to the typed tasks table; rows are never updated or deleted."""
    tasks.write.mode("append").parquet(dest)


def load_build_tasks(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Load the task export into the typed tasks table (appending) and return the table."""
    dest = dest or new_run_dir(spark, "tasks") + "/table"
    append_build_tasks(typed_build_tasks(tables.build_tasks(spark, folder)), dest)
    return spark.read.parquet(dest)


def result_counts(spark: SparkSession, folder: str, start: int = RANGE_START,
                  end: int = RANGE_END) -> DataFrame:
    """Builds per result group in the range, stamped with the query time."""
    t = tasks_in_range(spark, folder, start, end)
    return (t.groupBy(X.fold(F.col("buildresult")).alias("k"))
            .agg(F.min("buildresult").alias("metric"), F.count("task_id").cast("bigint").alias("value"))
            .select(F.current_timestamp().alias("time"), "metric", "value"))


def _defects_by(spark: SparkSession, folder: str, key: str, count_null_ids: bool,
                start: int, end: int) -> DataFrame:
    t = tasks_in_range(spark, folder, start, end)
    r = X.fold(F.col("buildresult"))
    t = t.filter(r.isin(FAIL, WARNING)).withColumn("r", r)

    def side(label: str) -> Column:
        hit = F.col("r") == label
        counted = hit if count_null_ids else hit & F.col("task_id").isNotNull()
        # NULL (not 0) when the group has no row of that result.
        return F.when(F.max(hit.cast("int")) == 1, F.count(F.when(counted, 1))).cast("bigint")

    return (t.groupBy(X.fold(F.col(key)).alias("k"))
            .agg(F.min(key).alias(key), side(FAIL).alias("fail"), side(WARNING).alias("warning"))
            .select(key, "fail", "warning")
            .orderBy(F.desc_nulls_last("fail"), F.asc_nulls_first(key)))


def defects_by_category(spark: SparkSession, folder: str, start: int = RANGE_START,
                        end: int = RANGE_END) -> DataFrame:
    """Failed and warned builds per test category (task ids counted), by failures."""
    return _defects_by(spark, folder, "category", False, start, end)


def defects_by_platform(spark: SparkSession, folder: str, start: int = RANGE_START,
                        end: int = RANGE_END) -> DataFrame:
    """Failed and warned builds per platform (every row counted), by failures."""
    return _defects_by(spark, folder, "platform", True, start, end)


def _bucket_grid(spark: SparkSession, start: int, end: int, step: int) -> DataFrame:
    first, last = start // step, end // step
    return spark.range(first, last + 1).select(F.timestamp_seconds(F.col("id") * step).alias("time"))


def build_progress(spark: SparkSession, folder: str, start: int = RANGE_START,
                   end: int = RANGE_END) -> DataFrame:
    """Per minute of the range: builds started and those that did not pass, zero-filled."""
    t = tasks_in_range(spark, folder, start, end).filter(F.col("task_id").isNotNull())
    counts = (t.groupBy(F.date_trunc("minute", "buildstart").alias("time"))
              .agg(F.count(F.lit(1)).alias("b"), F.count(F.when(is_defect(F.col("buildresult")), 1)).alias("d")))
    grid = _bucket_grid(spark, start, end, 60)
    return (grid.join(counts, "time", "left")
            .select("time", F.coalesce("b", F.lit(0)).cast("bigint").alias("building_tasks"),
                    F.coalesce("d", F.lit(0)).cast("bigint").alias("defects"))
            .orderBy("time"))


def timeline_by_compiler(spark: SparkSession, folder: str, start: int = RANGE_START,
                         end: int = RANGE_END, step: int = 300) -> DataFrame:
    """Builds per five minutes and compiler, every compiler series zero-filled."""
    t = tasks_in_range(spark, folder, start, end).withColumn("k", X.fold(F.col("compiler")))
    series = t.groupBy("k").agg(F.min("compiler").alias("metric"))
    first, last = (start // step) * step, (end // step) * step
    # Each series gets the full bucket sequence by a generator, not a join.
    filled = series.withColumn("time", F.explode(F.sequence(
        _ts(first), _ts(last), F.expr(f"INTERVAL {step} SECONDS"))))
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("buildstart") / step) * step)
    counts = (t.filter(F.col("task_id").isNotNull())
              .groupBy(F.col("k").alias("ck"), bucket.alias("ct"))
              .agg(F.count(F.lit(1)).alias("v")))
    joined = filled.join(counts, filled.k.eqNullSafe(counts.ck) & (filled.time == counts.ct), "left")
    return (joined.select("time", "metric", F.coalesce("v", F.lit(0)).cast("bigint").alias("value"))
            .orderBy("time", F.asc_nulls_first("metric")))


def failure_details(spark: SparkSession, folder: str, start: int = RANGE_START,
                    end: int = RANGE_END) -> DataFrame:
    """Every non-passing build in the range with each recorded error of its task."""
    t = tasks_in_range(spark, folder, start, end).filter(
        is_defect(F.col("buildresult")) & F.col("task_id").isNotNull())
    e = tables.key_errors(spark, folder).filter(F.col("task_id").isNotNull()) \
        .select(F.col("task_id").alias("e_task"), F.col("message").alias("error"))
    return (t.join(e, t.task_id == e.e_task, "inner")
            .select("testcase", "platform", "compiler", "target", "buildresult", "error"))


def avg_build_duration(spark: SparkSession, folder: str, start: int = RANGE_START,
                       end: int = RANGE_END) -> DataFrame:
    """Mean build duration per compiler, in seconds and in the legacy clock-number form."""
    t = tasks_in_range(spark, folder, start, end)
    return (t.groupBy(X.fold(F.col("compiler")).alias("k"))
            .agg(F.min("compiler").alias("compiler"),
                 (F.avg(duration_ms(F.col("buildduration"))) / 1000.0).alias("avg_seconds"),
                 F.avg(clock_number(F.col("buildduration"))).alias("avg_hhmmss"))
            .select("compiler", "avg_seconds", "avg_hhmmss")
            .orderBy(F.asc_nulls_first("avg_seconds"), F.asc_nulls_first("compiler")))


def duration_percentiles_approx(spark: SparkSession, folder: str, start: int = RANGE_START,
                                end: int = RANGE_END, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile build duration per compiler (approximate quantiles)."""
    t = (tasks_in_range(spark, folder, start, end)
         .withColumn("sec", duration_ms(F.col("buildduration")) / 1000.0)
         .filter(F.col("sec").isNotNull()))
    q = F.percentile_approx("sec", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy(X.fold(F.col("compiler")).alias("k"))
            .agg(F.min("compiler").alias("compiler"), F.count(F.lit(1)).cast("bigint").alias("durations"),
                 q.alias("q"))
            .select("compiler", "durations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def users_by_first_name(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard users per first name, with the earliest account creation time."""
    u = tables.ci_users(spark, folder)
    return (u.groupBy(X.fold(F.col("first_name")).alias("k"))
            .agg(F.min("first_name").alias("first_name"),
                 F.timestamp_seconds(F.min("created_at")).alias("time"),
                 F.count("username").cast("bigint").alias("n"))
            .select("first_name", "time", "n"))


# Status labels of a trend code; other codes show as the number itself.
TREND_LABELS = {0: "OK", 2: "Litter Far", 3: "Far"}


def latest_metric_status(spark: SparkSession, folder: str, start: int = RANGE_START,
                         end: int = RANGE_END) -> DataFrame:
    """Each measurement's latest trend in the range, as a status label and severity."""
    m = tables.metric_points(spark, folder).filter(
        in_range(F.col("time"), start, end) & F.col("trend").isNotNull())
    latest = (m.groupBy("measurement").agg(F.max(F.struct("time", "trend")).alias("x"))
              .select("measurement", F.col("x.trend").alias("trend")))
    status = F.coalesce(*[F.when(F.col("trend") == k, F.lit(v)) for k, v in TREND_LABELS.items()],
                        F.col("trend").cast("string"))
    severity = (F.when(F.col("trend") < 1, "green").when(F.col("trend") < 3, "orange").otherwise("red"))
    return latest.select("measurement", "trend", status.alias("status"), severity.alias("severity"))


def metric_series(spark: SparkSession, folder: str, measurement: str = "queue_depth",
                  start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """The stored average of one measurement in the range, in time order."""
    m = tables.metric_points(spark, folder).filter(
        (F.col("measurement") == measurement) & in_range(F.col("time"), start, end)
        & F.col("average").isNotNull())
    return m.distinct().select("source", "time", "average").orderBy("time", F.asc_nulls_first("source"))


# ---- recorded key errors -------------------------------------------------

def max_rate_per_task(spark: SparkSession, folder: str) -> DataFrame:
    """The highest recorded error rate of each task (NULL task ids form one group)."""
    return tables.key_errors(spark, folder).groupBy("task_id").agg(F.max("rate").alias("max_rate"))


def detected_defects(spark: SparkSession, folder: str, start: int = RANGE_START,
                     end: int = RANGE_END) -> DataFrame:
    """Recorded key errors per short description in the range, most frequent first.

    The range applies to task_hash (build start in epoch ms) directly, so the
    comparison reaches the Parquet scan.
    """
    e = tables.key_errors(spark, folder).filter(
        F.col("task_id").isNotNull() & F.col("task_hash").between(start * 1000, end * 1000))
    return (e.groupBy(X.fold(F.col("short_description")).alias("k"))
            .agg(F.min("short_description").alias("defect"), F.count("message").cast("bigint").alias("n"))
            .select("defect", "n").orderBy(F.desc("n"), F.asc_nulls_first("defect")))


def _day(task_hash: Column) -> Column:
    return F.to_date(F.timestamp_millis(task_hash))


def defects_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded key errors per day and short description."""
    e = tables.key_errors(spark, folder).filter(F.col("task_id").isNotNull() & F.col("task_hash").isNotNull())
    return (e.groupBy(_day(F.col("task_hash")).alias("day"), X.fold(F.col("short_description")).alias("k"))
            .agg(F.min("short_description").alias("defect"), F.count("message").cast("bigint").alias("n"),
                 F.countDistinct("task_id").cast("bigint").alias("tasks"))
            .select("day", "defect", "n", "tasks"))


def task_defect_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: recorded errors, distinct messages, top rate, and whether the task is known."""
    e = tables.key_errors(spark, folder).filter(F.col("task_id").isNotNull())
    per_task = e.groupBy("task_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("errors"),
        F.countDistinct("message").cast("bigint").alias("messages"),
        F.max("rate").alias("max_rate"))
    known = (tables.build_tasks(spark, folder).filter(F.col("task_id").isNotNull())
             .select("task_id").distinct().withColumn("known", F.lit(True)))
    return (per_task.join(known, "task_id", "left")
            .select("task_id", "errors", "messages", "max_rate", F.coalesce("known", F.lit(False)).alias("known")))


def signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Key errors with a message, with the signature recomputed from the message."""
    return (tables.key_errors(spark, folder).filter(F.col("message").isNotNull())
            .withColumn("signature", X.short_description(F.col("message"))))


def count_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded key errors per signature, exact and case-sensitive."""
    return signatures(spark, folder).groupBy("signature").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def signature_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last appearance, builds hit and rows of each signature."""
    s = signatures(spark, folder).filter(F.col("task_hash").isNotNull())
    return s.groupBy("signature").agg(
        F.timestamp_millis(F.min("task_hash")).alias("first_seen"),
        F.timestamp_millis(F.max("task_hash")).alias("last_seen"),
        F.countDistinct("task_id").cast("bigint").alias("builds"),
        F.count(F.lit(1)).cast("bigint").alias("n"))


def distinct_signatures_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct signatures per day.

    Signatures are reduced to 64-bit hashes and counted in two aggregation
    steps (day and hash, then day), so the shuffle carries 16-byte keys, one per
    distinct pair after map-side combining. The count is exact up to hash
    collisions, which satisfies both the small-count and the relative bound.
    """
    s = signatures(spark, folder).filter(F.col("task_hash").isNotNull())
    pairs = (s.groupBy(_day(F.col("task_hash")).alias("day"), F.xxhash64("signature").alias("h"))
             .agg(F.count(F.lit(1)).alias("c")))
    return pairs.groupBy("day").agg(F.sum("c").cast("bigint").alias("rows"),
                                    F.count(F.lit(1)).cast("bigint").alias("signatures"))


def approx_top_defects(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent signatures among recorded key errors.

    Counted with a map-side-combined aggregation and a bounded top-k
    (TakeOrderedAndProject), so no group is collected anywhere.
    """
    return count_signatures(spark, folder).orderBy(F.desc("n"), F.asc("signature")).limit(k)


def error_rate_by_platform_compiler(spark: SparkSession, folder: str, start: int = RANGE_START,
                                    end: int = RANGE_END) -> DataFrame:
    """Builds, non-passing builds and recorded key errors per platform and compiler."""
    t = tasks_in_range(spark, folder, start, end).filter(F.col("task_id").isNotNull())
    # Key errors are pre-aggregated to one row per task before the join.
    per_task = (tables.key_errors(spark, folder).filter(F.col("task_id").isNotNull())
                .groupBy(F.col("task_id").alias("e_task")).agg(F.count(F.lit(1)).alias("ke")))
    j = t.join(per_task, t.task_id == per_task.e_task, "left")
    return (j.groupBy(X.fold(F.col("platform")).alias("pk"), X.fold(F.col("compiler")).alias("ck"))
            .agg(F.min("platform").alias("platform"), F.min("compiler").alias("compiler"),
                 F.count(F.lit(1)).cast("bigint").alias("builds"),
                 F.count(F.when(is_defect(F.col("buildresult")), 1)).cast("bigint").alias("failing"),
                 F.coalesce(F.sum("ke"), F.lit(0)).cast("bigint").alias("key_errors"))
            .select("platform", "compiler", "builds", "failing", "key_errors"))
