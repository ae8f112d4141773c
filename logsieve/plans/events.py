"""Jobs over the shipped event stream: parsing, resends, lateness, windowed
deduplication and key-error detection, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.operators import events as E
from logsieve.plans.model import lexicons, stored_model
from logsieve.session import new_run_dir
from logsieve.sources import events as S
from logsieve.sources import tables
from logsieve.streaming.event_reader import EventReader
from logsieve.streaming.key_errors import KeyErrorStream

GROUP_OUTPUT = ["task_id", "task_hash", "log_type", "message", "window_start", "events", "first_seq"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_raw_events(spark, tables.table_path(folder, "shipped_events"))


def read_event_stream(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Shipped JSON payloads as six typed columns with their seq, read as a stream.

    Events and quarantined payloads are kept under ``dest`` (a new folder by
    default). Run again with the same ``dest``, the job goes on after the last
    payload it has committed; all events read so far are returned.
    """
    reader = EventReader(spark, dest or new_run_dir(spark, "events"))
    reader.read_available(S.stream_raw_events(spark, tables.table_path(folder, "shipped_events")))
    return reader.events()


def quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, payload) of payloads that are not complete JSON objects."""
    _, bad = E.parse_payloads(_raw(spark, folder))
    return bad


def resent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once: every copy after the first.

    The duplicate groups come from a map-side-combined aggregation; only the
    events of those groups are joined back (on the same payload partitioning).
    """
    raw = _raw(spark, folder)
    groups = (raw.groupBy("payload").agg(F.min("seq").alias("first_seq"),
                                         F.count(F.lit(1)).cast("bigint").alias("copies"))
              .filter(F.col("copies") >= 2))
    return (raw.join(groups, "payload")
            .filter(F.col("seq") > F.col("first_seq"))
            .select("seq", "first_seq", "copies"))


def detect_key_errors(events: DataFrame, model: DataFrame, lex) -> DataFrame:
    """Key-error rows from parsed events: window groups above the threshold."""
    groups = E.window_groups(events)
    return E.key_error_rows(E.kept(E.scored_groups(groups, model, lex)))


def write_key_errors(rows: DataFrame, dest: str) -> None:
    """Append key-error rows to the key-error table (no key, no upsert)."""
    rows.select(*E.KEY_ERROR_COLUMNS).write.mode("append").parquet(dest)


def key_errors_batch(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Backfill: key errors from the whole event table at once (no event is late),
    appended to the key-error table, which is returned."""
    events, _ = E.parse_payloads(_raw(spark, folder))
    rows = detect_key_errors(events, stored_model(spark, folder), lexicons(spark, folder))
    dest = dest or new_run_dir(spark, "key-errors") + "/table"
    write_key_errors(rows, dest)
    return spark.read.parquet(dest)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events the stream drops as late, with their watermark and lateness."""
    raw = _raw(spark, folder)
    events, _ = E.parse_payloads(raw)
    return E.late_rows(E.judge_lateness(events, seq_source=raw.select("seq")))


def lag_per_minute(judged: DataFrame, delay_ms: int = E.WATERMARK_DELAY_MS) -> DataFrame:
    """How far the events of each minute of arrival lie from the watermark; ``judged`` comes from ``judge_lateness``.

    An event arrives in the minute of the greatest event time so far. ``gap`` is
    the watermark minus the event time, in milliseconds; the first event has none.
    """
    gap = F.col("watermark_ms") - F.col("t_ms")
    arrival = F.greatest("t_ms", F.col("watermark_ms") + delay_ms)
    events = judged.select((arrival - F.pmod(arrival, F.lit(60_000))).alias("at"), gap.alias("gap"), "late")
    return (events.groupBy("at").agg(
        F.count("*").alias("events"), F.count_if(F.col("gap") >= 0).alias("behind"), F.count_if("late").alias("late"),
        F.min("gap").alias("min_gap_ms"), F.max("gap").alias("max_gap_ms"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY gap)").cast("bigint").alias("p99_gap_ms"))
        .select(F.timestamp_millis("at").alias("minute"), "events", "behind", "late", "min_gap_ms", "max_gap_ms", "p99_gap_ms"))


def stream_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute of arrival, how far events lie from the watermark: the figures to size the allowed delay by."""
    raw = _raw(spark, folder)
    events, _ = E.parse_payloads(raw)
    return lag_per_minute(E.judge_lateness(events, seq_source=raw.select("seq")))


def run_stream(spark: SparkSession, folder: str) -> KeyErrorStream:
    """Run the key-error stream over a folder's shipped events to the end of input."""
    stream = KeyErrorStream(spark, stored_model(spark, folder), lexicons(spark, folder),
                            new_run_dir(spark, "key-error-stream"))
    stream.run_to_end(S.stream_raw_events(spark, tables.table_path(folder, "shipped_events")))
    return stream


def key_errors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship stream: key errors once per task, message and 10-second window."""
    return run_stream(spark, folder).output("key_errors").select(*E.KEY_ERROR_COLUMNS)


def dedupe_in_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per task, message and 10-second window, from the stream's state."""
    groups = run_stream(spark, folder).output("groups")
    return E.with_window_start(groups).select(*GROUP_OUTPUT)


def defect_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of detected defects by short description, after all windows closed."""
    return run_stream(spark, folder).final_counts()


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return E.with_window_start(run_stream(spark, folder).output("kept"))


def key_errors_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Detected key errors and their builds per minute of event time."""
    return (_kept(spark, folder)
            .groupBy(F.date_trunc("minute", "window_start").alias("minute"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("errors"),
                 F.countDistinct("task_id").cast("bigint").alias("tasks")))


def first_error_per_task_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The first key error of every build, by window, then seq, then message."""
    k = _kept(spark, folder).filter(F.col("task_id").isNotNull())
    first = k.groupBy("task_id").agg(F.min(F.struct(
        "window_start", "first_seq", "message", "rate", "short_description")).alias("f"))
    return first.select("task_id", "f.window_start", "f.message", "f.rate", "f.short_description")


def tasks_without_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Builds with neither a build log on disk nor any shipped event."""
    files = tables.log_lines(spark, folder).select("log_file").distinct()
    ids = X.path_ids(F.col("log_file"))
    from_logs = (files.select(ids["task_id"].alias("task_id"), ids["log_type"].alias("log_type"))
                 .filter((F.col("log_type") == "ide_build") & F.col("task_id").isNotNull())
                 .select("task_id"))
    events, _ = E.parse_payloads(_raw(spark, folder))
    from_events = events.filter(F.col("task_id").isNotNull()).select("task_id")
    seen = from_logs.unionByName(from_events).distinct()
    tasks = tables.build_tasks(spark, folder).filter(F.col("task_id").isNotNull())
    return (tasks.join(seen, "task_id", "left_anti")
            .groupBy("task_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("buildstart").alias("buildstart")))


