"""The flagship stream: shipped events in, key errors out.

Two streaming queries follow one another:

1. *Arrivals* reads (seq, payload) rows. Every micro-batch is parsed, and payloads that cannot be read go to
   ``quarantine/``. Lateness is judged in arrival (seq) order, event by event, which a watermark that moves once a
   micro-batch cannot express; late events go to ``late/``, the others to ``timely/``. The greatest event time so
   far is all that the next micro-batch needs to know; it is written last (``marks/``) and marks the batch as done,
   so that a batch that is repeated after a failure writes nothing twice.
2. *Windows* runs at the end of every such batch and takes up its timely events. Spark's state store holds the
   10-second windows and their counts. Windows that the watermark has passed go to ``groups/``, are scored once by
   the stored classifier, and those above the threshold are appended to ``kept/`` and ``key_errors/``.

Scores do not count before windows close, so every event advances event time, whatever it scores. ``finish()``
reads the windows that are still open from the state store and writes them under ``final/``. The store stays as it
is: when more events arrive, the stream goes on, and that flush no longer counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.operators import events as E
from logsieve.sources.lexicons import Lexicons

FINAL = "final/"   # what finish() writes stands below this folder
TIMELY = "seq bigint, task_id bigint, task_hash bigint, message string, log_type string, event_time timestamp"


class KeyErrorStream:
    def __init__(self, spark: SparkSession, model: DataFrame, lex: Lexicons, root: str,
                 threshold: float = E.KEY_ERROR_THRESHOLD, delay_ms: int = E.WATERMARK_DELAY_MS,
                 window_ms: int = E.WINDOW_MS):
        self.spark = spark
        self.model = model
        self.lex = lex
        self.root = root.rstrip("/")
        self.threshold = threshold
        self.delay_ms = delay_ms
        self.window_ms = window_ms

    # ---- stored tables ---------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException:
            return None

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(self._path(f"{name}/batch_id={batch}"))

    def _last_mark(self) -> tuple[int, int | None]:
        """(number, greatest event time in ms) of the last batch of arrivals; -1 and None before the first."""
        marks = self._read("marks")
        last = None if marks is None else marks.agg(F.max(F.struct("batch_id", "max_ms")).alias("m")).first().m
        return (last.batch_id, last.max_ms) if last else (-1, None)

    # ---- arrivals --------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._read(f"marks/batch_id={batch_id}") is None:
            self._sort_arrivals(batch, batch_id)
        self._advance_windows()

    def _sort_arrivals(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is parsed once and reused by the quarantine, lateness and window steps.
        parsed = E.parsed_payloads(batch.select("seq", "payload")).persist(StorageLevel.MEMORY_AND_DISK)
        events, bad = E.split_parsed(parsed)
        _, carried = self._last_mark()
        judged = E.judge_lateness(events, carried, self.delay_ms, self.window_ms).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(bad, "quarantine", batch_id)
            self._write(E.late_rows(judged), "late", batch_id)
            self._write(judged.filter(~F.col("late")).select("seq", *E.GROUP_KEYS, "event_time"), "timely", batch_id)
            known = F.greatest(F.max("t_ms"), F.lit(carried).cast("bigint"))
            self._write(judged.agg(known.alias("max_ms")), "marks", batch_id)
        finally:
            judged.unpersist()
            parsed.unpersist()

    # ---- windows ---------------------------------------------------------
    def _advance_windows(self) -> None:
        """Take up the timely events that have been written since, and emit the windows they close."""
        timely = self.spark.readStream.schema(TIMELY).option("recursiveFileLookup", "true").parquet(self._path("timely"))
        groups = (timely.withWatermark("event_time", f"{self.delay_ms} milliseconds")
                  .groupBy(*E.GROUP_KEYS, F.window("event_time", f"{self.window_ms} milliseconds"))
                  .agg(F.count("*").alias("events"), F.min("seq").alias("first_seq")))
        _run(groups.writeStream.foreachBatch(lambda closed, batch_id: self._emit(self._groups(closed), batch_id))
             .option("checkpointLocation", self._path("_windows")).trigger(availableNow=True).start())

    @staticmethod
    def _groups(windows: DataFrame) -> DataFrame:
        return windows.select(*E.GROUP_KEYS, F.unix_millis("window.start").alias("window_start_ms"), "events", "first_seq")

    def _emit(self, closed: DataFrame, batch: int, under: str = "") -> None:
        self._write(closed, f"{under}groups", batch)
        groups = self.spark.read.parquet(self._path(f"{under}groups/batch_id={batch}"))
        if not under and groups.isEmpty():
            return
        self._write(E.kept(E.scored_groups(groups, self.model, self.lex), self.threshold), f"{under}kept", batch)
        self._write(E.key_error_rows(self.spark.read.parquet(self._path(f"{under}kept/batch_id={batch}"))), f"{under}key_errors", batch)

    def finish(self) -> None:
        """End of a bounded input: close every open window. The stream can go on afterwards."""
        last, _ = self._last_mark()
        if last < 0:
            return
        state = self.spark.read.format("statestore").load(self._path("_windows"))
        opened = state.select("key.*", F.col("value.count").alias("events"), F.col("value.min").alias("first_seq"))
        self._emit(self._groups(opened), last, FINAL)

    # ---- running it ------------------------------------------------------
    def start(self, source: DataFrame, available_now: bool = True):
        """Start the streaming query over a (seq, payload) streaming DataFrame."""
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self._path("_arrivals")))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_to_end(self, source: DataFrame) -> None:
        _run(self.start(source, available_now=True))
        self.finish()

    # ---- results ---------------------------------------------------------
    def output(self, name: str) -> DataFrame:
        """All rows of one output: those of the batches, and of the final flush if no batch followed it."""
        last, _ = self._last_mark()
        found = [df for df in (self._read(name), self._read(f"{FINAL}{name}/batch_id={last}")) if df is not None]
        if not found:
            raise ValueError(f"stream produced no {name!r} output")
        return found[0].drop("batch_id") if len(found) == 1 else found[0].drop("batch_id").unionByName(found[1])

    def final_counts(self) -> DataFrame:
        """Detected defects by short description, as counted so far."""
        kept = self.output("kept").filter(F.col("task_id").isNotNull())
        return (kept.groupBy(X.fold(F.col("short_description")).alias("k"))
                .agg(F.min("short_description").alias("defect"), F.count("message").alias("n")).drop("k"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
