"""Sources and sinks of shipped events: a table read in batch or as a stream,
and JSON publishing of log lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.session import prepare_session

RAW_EVENT_SCHEMA = "seq bigint, payload string"
FILES_PER_BATCH = 1000      # bounds a micro-batch when a stream starts on a large backlog


def _stream_path(path: str) -> str:
    """A single Parquet file is streamed through a glob that matches only itself."""
    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The files of a Parquet table as a stream, in order of their age; a micro-batch takes a limited number."""
    prepare_session(spark)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(_stream_path(path))


def stream_raw_events(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """(seq, payload) rows as a stream. Files are taken in arrival order; the
    shipper writes them in seq order, which lateness relies on."""
    return stream_table(spark, path, RAW_EVENT_SCHEMA, max_files_per_trigger)


def publish_events_stream(events: DataFrame, dest: str, checkpoint: str, available_now: bool = True):
    """Streaming variant: a restart resumes from the checkpoint and ships only new lines."""
    q = (events.select(F.to_json(F.struct(*events.columns)).alias("value"))
         .writeStream.format("text").option("path", dest).option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()
