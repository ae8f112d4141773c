"""Jobs over build-log lines: parsing, scoring, findings and root-cause triage.

Inputs are ``log_lines`` (log_file, line_no, message). Files read twice repeat
all their rows, so every job starts from one row per (log_file, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.functions.sql_functions import register_classify, register_simplify_string
from logsieve.operators import classifier as nb
from logsieve.operators import triage as tri
from logsieve.operators.events import EVENT_TIME_FORMAT
from logsieve.plans.model import lexicons, stored_model
from logsieve.session import new_run_dir
from logsieve.sources import tables
from logsieve.sources.events import FILES_PER_BATCH, publish_events_stream, stream_table
from logsieve.streaming.shipping import not_shipped_before

ROOT = X.DEFAULT_LOG_ROOT
ERROR_RATE_THRESHOLD = 0.75


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.distinct_log_lines(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's messages: the same distinct texts as the deduplicated lines,
    so scoring reads them without deduplicating whole rows a second time."""
    return tables.log_lines(spark, folder).select("message")


def extract_log_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Printed time and level of each line, as the shipper's parser finds them."""
    m = X.log_level_match(F.col("message"))
    return _lines(spark, folder).select(
        "log_file", "line_no",
        X.log_time_of(m).alias("log_time"), X.level_of(m).alias("level"))


def extract_path_ids(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Job id, task id, task hash and log type parsed from each distinct log path."""
    files = tables.log_lines(spark, folder).select("log_file").distinct()
    ids = X.path_ids(F.col("log_file"), root)
    return files.select("log_file", *[c.alias(k) for k, c in ids.items()])


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's brief text: timestamps, C: folders and extra spaces removed."""
    return _lines(spark, folder).select("log_file", "line_no", X.brief(F.col("message")).alias("brief"))


def shorten_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's grouping signature."""
    return _lines(spark, folder).select(
        "log_file", "line_no", X.short_description(F.col("message")).alias("short_description"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case letters-only tokens without stop words, order and repeats kept."""
    lex = lexicons(spark, folder)
    return _lines(spark, folder).select(
        "log_file", "line_no", X.tokens(F.col("message"), lex.stop_words).alias("tokens"))


def extract_features(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier features that are on for each line, and its token count."""
    lex = lexicons(spark, folder)
    staged = X.with_features(_lines(spark, folder), "message", lex.stop_words, "features", "n_tokens")
    return staged.select("log_file", "line_no", "features", F.col("n_tokens").cast("int").alias("n_tokens"))


def flag_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line contains a known error phrase."""
    lex = lexicons(spark, folder)
    return _lines(spark, folder).select(
        "log_file", "line_no", X.contains_any(F.col("message"), lex.phrases).alias("has_phrase"))


def level_counts(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Lines per log type and printed level, and whether the shipper drops the level."""
    m = X.log_level_match(F.col("message"))
    lines = _lines(spark, folder).select(
        X.path_ids(F.col("log_file"), root)["log_type"].alias("log_type"),
        X.level_of(m).alias("level"))
    return (lines.groupBy("log_type", "level")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
            .withColumn("dropped", X.is_dropped_level(F.col("level"))))


def shipped_lines(lines: DataFrame, root: str = ROOT) -> DataFrame:
    """Lines the shipper publishes, with their parsed fields (no collection time)."""
    m = X.log_level_match(F.col("message"))
    ids = X.path_ids(F.col("log_file"), root)
    return (lines.filter(X.is_shipped_build_log(F.col("log_file"), root) & (F.col("message") != ""))
            .select("log_file", "line_no", "message",
                    X.log_time_of(m).alias("log_time"), X.level_of(m).alias("level"),
                    *[c.alias(k) for k, c in ids.items()])
            .filter(~X.is_dropped_level(F.col("level"))))


EVENT_SCHEMA = ("log_file string, line_no int, message string, log_time string, level string, job_id bigint, "
                "task_id bigint, task_hash bigint, log_type string, event_time string")


def ship_build_logs(spark: SparkSession, folder: str, root: str = ROOT, dest: str | None = None) -> DataFrame:
    """Build-log lines turned into shipped events, stamped with the collection time.

    The events are published as JSON objects (one per line) to ``dest``/events (a
    new folder under the checkpoint folder by default), with ``event_time``
    written as ``yyyy-MM-dd HH:mm:ss.SSS``. All events published there are
    returned. Run again with the same ``dest``, the job ships only lines that
    it has not shipped before.
    """
    dest = dest or new_run_dir(spark, "shipped")
    query = ship_log_stream(spark, tables.table_path(folder, "log_lines"), f"{dest}/events", f"{dest}/_checkpoint", root)
    query.awaitTermination()
    return read_shipped(spark, f"{dest}/events")


def read_shipped(spark: SparkSession, dest: str) -> DataFrame:
    """The published events of a folder as typed columns."""
    events = spark.read.schema("value string").text(dest).select(F.from_json("value", EVENT_SCHEMA).alias("e")).select("e.*")
    return events.withColumn("event_time", F.to_timestamp("event_time", EVENT_TIME_FORMAT))


def ship_log_stream(spark: SparkSession, lines_path: str, dest: str, checkpoint: str, root: str = ROOT,
                    available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH):
    """Ship log-line files as a stream: each kept line becomes one JSON event in ``dest``.

    ``checkpoint`` records the files taken and the lines shipped. After a
    restart, or when a file is read again, only lines not shipped before are
    published.
    """
    lines = stream_table(spark, lines_path, "log_file string, line_no int, message string", max_files_per_trigger)
    # Only lines to be shipped pass through the state; what they say of themselves is parsed afterwards.
    events = shipped_lines(not_shipped_before(shipped_lines(lines, root)), root).withColumn(
        "event_time", F.date_format(F.current_timestamp(), EVENT_TIME_FORMAT))
    return publish_events_stream(events, dest, checkpoint, available_now)


def score_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each log line is an error line, and its 32-bit rate."""
    model = stored_model(spark, folder)
    lex = lexicons(spark, folder)
    return nb.score(_lines(spark, folder), model, lex, texts=_messages(spark, folder)) \
        .select("log_file", "line_no", "prob", "rate")


def _findings(spark: SparkSession, folder: str) -> DataFrame:
    model = stored_model(spark, folder)
    lex = lexicons(spark, folder)
    return tri.findings(_lines(spark, folder), model, lex, texts=_messages(spark, folder))


def detect_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every log that are more likely errors than not."""
    return _findings(spark, folder)


def score_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How convincing each finding is as a root cause."""
    lex = lexicons(spark, folder)
    return tri.with_confidence(_findings(spark, folder), lex).select(
        "log_file", "line_no", "has_phrase", "n_tokens", "confidence")


def drop_ignored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Findings without any entry of the ignore list."""
    lex = lexicons(spark, folder)
    return tri.drop_ignored(_findings(spark, folder), lex)


def triage_build_logs(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """The one line that best explains each build log; NULLs for a clean log.

    The root-cause table is written (one row per log file) and returned as read
    back from storage.
    """
    model = stored_model(spark, folder)
    lex = lexicons(spark, folder)
    dest = dest or new_run_dir(spark, "root-causes") + "/table"
    tri.root_causes(_lines(spark, folder), model, lex, texts=_messages(spark, folder)) \
        .write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def error_lines_per_build(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines and findings per log, with the strongest finding."""
    model = stored_model(spark, folder)
    lex = lexicons(spark, folder)
    lines = _lines(spark, folder)
    scored = nb.score(lines, model, lex, texts=_messages(spark, folder))
    blank = X.is_blank(F.col("message"))
    finding = ~blank & (F.col("prob") >= tri.FINDING_THRESHOLD)
    return scored.groupBy("log_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(blank, 1)).cast("bigint").alias("blank_lines"),
        F.count(F.when(finding, 1)).cast("bigint").alias("findings"),
        F.max(F.when(finding, F.col("prob"))).alias("max_prob"),
        F.min(F.when(finding, F.col("line_no"))).cast("int").alias("first_finding"))


def root_causes_by_failure(spark: SparkSession, folder: str, root: str = ROOT) -> DataFrame:
    """Root-cause line of every failed or warned build with its test case and board."""
    causes = triage_build_logs(spark, folder)
    ids = X.path_ids(F.col("log_file"), root)
    logs = (causes.select("log_file", "brief", "confidence")
            .withColumn("log_task", ids["task_id"]).withColumn("log_type", ids["log_type"])
            .filter((F.col("log_type") == "ide_build") & F.col("log_task").isNotNull()))
    tasks = tables.build_tasks(spark, folder).filter(
        F.col("task_id").isNotNull() & F.col("buildresult").isNotNull()
        & (X.fold(F.col("buildresult")) != "pass"))
    return (tasks.join(logs, tasks.task_id == logs.log_task, "inner")
            .select("task_id", "testcase", "platform", "compiler", "buildresult", "log_file",
                    F.col("brief").alias("root_cause"), "confidence"))


def sql_classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct log message scored through the SQL function Classify."""
    register_classify(spark, stored_model(spark, folder), lexicons(spark, folder))
    tables.log_lines(spark, folder).select("message").createOrReplaceTempView("log_messages")
    return spark.sql("SELECT message, Classify(message) AS rate "
                     "FROM (SELECT DISTINCT message FROM log_messages)")


def sql_signature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and builds per signature, through the SQL function SimplifyString."""
    register_simplify_string(spark)
    _lines(spark, folder).createOrReplaceTempView("distinct_log_lines")
    return spark.sql("""
        SELECT signature, count(*) AS lines, count(DISTINCT log_file) AS builds
        FROM (SELECT SimplifyString(message) AS signature, log_file FROM distinct_log_lines)
        GROUP BY signature""")


def top_defects_from_logs(spark: SparkSession, folder: str, root: str = ROOT,
                          threshold: float = ERROR_RATE_THRESHOLD) -> DataFrame:
    """Which defects are most common: shipped lines above the threshold, per signature."""
    model = stored_model(spark, folder)
    lex = lexicons(spark, folder)
    shipped = shipped_lines(_lines(spark, folder), root).select("log_file", "message")
    # The same messages, read from the raw rows: no second deduplication of whole rows.
    texts = shipped_lines(tables.log_lines(spark, folder), root).select("message")
    scored = nb.score(shipped, model, lex, texts=texts)
    return (scored.filter(F.col("rate") > F.lit(threshold).cast("float"))
            .groupBy(X.short_description(F.col("message")).alias("defect"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.countDistinct("log_file").cast("bigint").alias("builds"))
            .orderBy(F.desc("n"), F.asc("defect")))
