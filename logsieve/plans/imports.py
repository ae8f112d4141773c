"""Importing the build farm's files: build logs, exports of build tasks, and labelled training text.

Each import has a function that takes the files as a DataFrame (path, content) and one that reads them from a
folder on disk; both give the same rows. The jobs write the tables that the other jobs read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.operators import classifier as nb
from logsieve.plans.model import lexicons
from logsieve.session import new_run_dir
from logsieve.sources import tables
from logsieve.sources import task_exports as exports
from logsieve.sources import text_files as T

LOG_ROOT = X.DEFAULT_LOG_ROOT
EXPORT_ROOT = "/data/ci/exports"
TRAINING_ROOT = "/data/ci/training"
SCANNED_LOGS = "*.log*"     # rotated logs have a number after the ending


def log_lines(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("path").alias("log_file"), "line_no", "message")


def stored_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(log_file, line_no, message) of all stored build logs."""
    return log_lines(T.split_lines(T.stored_texts(tables.stored_files(spark, folder), LOG_ROOT + "/")))


def read_log_folder(spark: SparkSession, root: str, shown_as: str = LOG_ROOT) -> DataFrame:
    """The same lines, read from the log files below the folder ``root``."""
    return log_lines(T.read_lines(spark, root, SCANNED_LOGS, shown_as))


def write_log_table(lines: DataFrame, dest: str) -> DataFrame:
    """Append lines to the ``log_lines`` table of the table folder ``dest``, where the log jobs find them."""
    path = tables.table_path(dest, "log_lines")
    lines.write.mode("append").parquet(path)
    return lines.sparkSession.read.parquet(path)


def import_log_files(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Number the lines of the stored build logs and write them as a log-line table, which is returned."""
    return write_log_table(stored_log_lines(spark, folder), dest or new_run_dir(spark, "log-import"))


def write_task_tables(pieces: DataFrame, dest: str) -> tuple[DataFrame, DataFrame]:
    """Append the records of exports to the ``build_tasks`` table of ``dest``, and incomplete ones to ``incomplete_records``."""
    records = exports.join_records(pieces).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for name, rows in zip(("build_tasks", "incomplete_records"), exports.parse_tasks(records)):
            rows.write.mode("append").parquet(tables.table_path(dest, name))
            written.append(pieces.sparkSession.read.parquet(tables.table_path(dest, name)))
    finally:
        records.unpersist()
    return written[0], written[1]


def import_task_exports(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Read the stored CSV exports into one typed table of build tasks, which is returned.

    Records that lack fields are set aside in a table of their own, with their path.
    """
    files = T.stored_texts(tables.stored_files(spark, folder), EXPORT_ROOT + "/").where(F.col("path").endswith(".csv"))
    return write_task_tables(exports.pieces_of_files(files), dest or new_run_dir(spark, "task-import"))[0]


def training_lines(lines: DataFrame, root: str = TRAINING_ROOT) -> DataFrame:
    """(source_file, line_no, message, label) of the non-blank lines below ``root``/error and ``root``/pass.

    Raises ValueError when either label has no such line.
    """
    source = F.substr("path", F.lit(len(root) + 2))
    found = (lines.where(F.col("path").startswith(root + "/")).where(~X.is_blank(F.col("message")))
             .select(source.alias("source_file"), "line_no", "message")
             .where(F.col("source_file").startswith("error/") | F.col("source_file").startswith("pass/"))
             .withColumn("label", F.col("source_file").startswith("error/")))
    labels = {r.label for r in found.select("label").distinct().collect()}
    if len(labels) < 2:
        raise ValueError(f"no training lines below {root}/{'pass' if True in labels else 'error'}")
    return found


def stored_training_lines(spark: SparkSession, folder: str) -> DataFrame:
    return training_lines(T.split_lines(T.stored_texts(tables.stored_files(spark, folder), TRAINING_ROOT + "/")))


def read_training_folder(spark: SparkSession, root: str) -> DataFrame:
    """Training lines from the text files below ``root``/error and ``root``/pass on disk."""
    return training_lines(T.read_lines(spark, root, "*.txt", TRAINING_ROOT))


def import_training_files(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Number and label the stored training text, and train the error classifier from it.

    The lines are written to the ``corpus_lines`` table of ``dest`` and returned;
    the classifier's weights are stored beside them (``weights``).
    """
    dest = dest or new_run_dir(spark, "training-import")
    path = tables.table_path(dest, "corpus_lines")
    stored_training_lines(spark, folder).write.mode("errorifexists").parquet(path)
    lines = spark.read.parquet(path)
    nb.train_and_save(lines, lexicons(spark, folder), dest + "/weights")
    return lines


def file_model(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier trained from the stored training text; a stored classifier of ``corpus_lines`` stays as it is."""
    return nb.train_and_save(stored_training_lines(spark, folder), lexicons(spark, folder), new_run_dir(spark, "file-model") + "/weights")
