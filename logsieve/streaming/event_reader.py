"""Reading shipped events as a stream that takes up where it stopped.

Each payload becomes one row of a table: an event, or a quarantined payload if it is not a complete JSON object.
Both kinds are written by the same streaming query, and Spark's file sink commits the files of a micro-batch
together, so after a restart no payload is lost and none is there twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import events as E

SCHEMA = ("seq bigint, payload string, task_id bigint, task_hash bigint, log_type string, message string, level string, "
          "event_time timestamp, ok boolean")


class EventReader:
    """Events and quarantined payloads under the folder ``root``, which also keeps the position reached."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/payloads"
        self.checkpoint = f"{root.rstrip('/')}/_checkpoint"

    def start(self, source: DataFrame, available_now: bool = True):
        """Start reading a stream (seq, payload); with ``available_now`` it ends once it has read what is there."""
        # The payload is kept only where it could not be read.
        rows = E.parsed_payloads(source).withColumn("payload", F.when(~F.col("ok"), F.col("payload")))
        query = (rows.writeStream.format("parquet").partitionBy("ok").option("path", self.path)
                 .option("checkpointLocation", self.checkpoint))
        query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
        return query.start()

    def read_available(self, source: DataFrame) -> None:
        query = self.start(source)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    def _rows(self, ok: bool) -> DataFrame:
        try:
            rows = self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException:   # nothing has arrived yet
            rows = self.spark.createDataFrame([], SCHEMA)
        return rows.where(F.col("ok") == ok)

    def events(self) -> DataFrame:
        """The events read so far, with their stream position ``seq``."""
        return self._rows(True).select(*E.EVENT_COLUMNS)

    def quarantined(self) -> DataFrame:
        """(seq, payload) of the payloads that are no complete JSON object."""
        return self._rows(False).select("seq", "payload")
