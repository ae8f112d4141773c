"""Shipped log events: parsing, event-time windows, lateness and key-error rows.

Events arrive as JSON payloads with a stream position ``seq``. Lateness follows
the arrival order: the watermark before an event is the greatest event time of
all earlier events minus the allowed delay, and an event is late (dropped) when
the last millisecond of its 10-second window is at or before that watermark.
The running maximum is computed over the whole stream without a single-task
window (see ``sequence.running_max_before``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions import text as X
from logsieve.operators import classifier as nb
from logsieve.operators.sequence import running_max_before
from logsieve.sources.lexicons import Lexicons

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
WATERMARK_DELAY_MS = 1_000
WINDOW_MS = 10_000
KEY_ERROR_THRESHOLD = 0.75

GROUP_KEYS = ["task_id", "task_hash", "message", "log_type"]
EVENT_COLUMNS = ["seq", "task_id", "task_hash", "log_type", "message", "level", "event_time"]
KEY_ERROR_COLUMNS = ["task_id", "task_hash", "log_type", "rate", "message", "short_description"]

_PAYLOAD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                                ["task_id", "task_hash", "log_type", "message", "level", "event_time"]])
_INTEGER = r"^-?[0-9]+\z"
# Each end of a payload is tested by itself: one pattern over the whole text costs more than reading the JSON.
_OBJECT_START = r"^\s*\{"
_OBJECT_END = r"\}\s*$"


def whole_number(text: Column) -> Column:
    """A base-10 integer that fits in 64 bits; NULL for any other text."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parsed_payloads(raw: DataFrame) -> DataFrame:
    """(seq, payload, ok, event columns): each payload parsed once.

    Ids may be JSON strings or numbers; extra fields are ignored and missing
    ones are NULL. ``ok`` is false for payloads that are not a complete JSON
    object.
    """
    # Inside brackets, text after the object makes the whole array malformed.
    objects = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(_PAYLOAD_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = raw.select("seq", "payload", objects.alias("_o")).select(
        "seq", "payload", F.when(F.size("_o") == 1, F.get("_o", F.lit(0))).alias("j"))
    braced = F.col("payload").rlike(_OBJECT_START) & F.col("payload").rlike(_OBJECT_END)
    ok = F.col("j").isNotNull() & F.coalesce(braced, F.lit(False))
    return parsed.select(
        "seq", "payload", ok.alias("ok"),
        whole_number(F.col("j.task_id")).alias("task_id"),
        whole_number(F.col("j.task_hash")).alias("task_hash"),
        F.col("j.log_type").alias("log_type"),
        F.col("j.message").alias("message"),
        F.col("j.level").alias("level"),
        F.try_to_timestamp(F.col("j.event_time"), F.lit(EVENT_TIME_FORMAT)).alias("event_time"))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from ``parsed_payloads`` output."""
    events = parsed.filter("ok").select(*EVENT_COLUMNS)
    quarantine = parsed.filter(~F.col("ok")).select("seq", "payload")
    return events, quarantine


def parse_payloads(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from (seq, payload); see ``parsed_payloads``."""
    return split_parsed(parsed_payloads(raw))


def window_start_ms(t_ms: Column, window_ms: int = WINDOW_MS) -> Column:
    return t_ms - F.pmod(t_ms, F.lit(window_ms))


def judge_lateness(events: DataFrame, carried_max_ms: int | None = None,
                   delay_ms: int = WATERMARK_DELAY_MS, window_ms: int = WINDOW_MS,
                   seq_source: DataFrame | None = None) -> DataFrame:
    """Adds t_ms, window_start_ms, watermark_ms and late to events with an event_time.

    ``carried_max_ms`` is the greatest event time of events before this set
    (earlier micro-batches), or None at the start of the stream. ``seq_source``
    may be the unparsed rows: the seq buckets are then sampled without parsing.
    """
    ev = events.filter(F.col("event_time").isNotNull()).withColumn("t_ms", F.unix_millis("event_time"))
    ev = running_max_before(ev, "seq", "t_ms", "prev_max_ms", bounds_from=seq_source)
    prev = F.col("prev_max_ms") if carried_max_ms is None else \
        F.greatest(F.col("prev_max_ms"), F.lit(int(carried_max_ms)))
    wm = prev - F.lit(delay_ms)
    start = window_start_ms(F.col("t_ms"), window_ms)
    late = F.coalesce(start + F.lit(window_ms - 1) <= wm, F.lit(False))
    return (ev.withColumn("watermark_ms", wm).withColumn("window_start_ms", start)
            .withColumn("late", late).drop("prev_max_ms"))


def late_rows(judged: DataFrame) -> DataFrame:
    """(seq, task_id, message, event_time, watermark, lateness_ms) of late events."""
    return judged.filter("late").select(
        "seq", "task_id", "message", "event_time",
        F.timestamp_millis("watermark_ms").alias("watermark"),
        (F.col("watermark_ms") - F.col("t_ms")).alias("lateness_ms"))


def window_groups(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """One row per (task_id, task_hash, message, log_type, window), NULL equal to NULL.

    Adds events (rows in the group) and first_seq (its smallest seq).
    """
    if "window_start_ms" not in events.columns:
        events = events.filter(F.col("event_time").isNotNull()).withColumn(
            "window_start_ms", window_start_ms(F.unix_millis("event_time"), window_ms))
    return (events.groupBy(*GROUP_KEYS, "window_start_ms")
            .agg(F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq")))


def scored_groups(groups: DataFrame, model: DataFrame, lex: Lexicons) -> DataFrame:
    """Adds rate (0 for a NULL message) and short_description to window groups."""
    return (nb.score(groups, model, lex)
            .withColumn("rate", F.coalesce(F.col("rate"), F.lit(0.0).cast("float")))
            .withColumn("short_description", X.short_description(F.col("message"))))


def kept(scored: DataFrame, threshold: float = KEY_ERROR_THRESHOLD) -> DataFrame:
    """Groups whose 32-bit rate is strictly above the threshold."""
    return scored.filter(F.col("rate") > F.lit(threshold).cast("float"))


def key_error_rows(kept_groups: DataFrame) -> DataFrame:
    return kept_groups.select(*KEY_ERROR_COLUMNS)


def with_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", F.timestamp_millis("window_start_ms"))
