"""Readers for the stored tables the jobs consume.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Only the columns a job selects are read (Parquet column pruning), and filters
on plain columns reach the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from logsieve.session import prepare_session

LINES_PER_TASK = 250_000    # that a task compares to find repeats


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def distinct_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (log_file, line_no): files that were read twice add nothing.

    Rows equal in (log_file, line_no) are full copies. Few lines are repeated, so
    they are dealt to tasks before repeats are sought: a task then holds a limited
    number of lines, not all that it reads from a file.
    """
    return spread(log_lines(spark, folder), LINES_PER_TASK, "log_file", "line_no").distinct()


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by its keys to as many tasks as leave each about ``rows`` rows, and at least one task per core.

    Spark writes rows for a limited number of tasks straight to disk; for more it first gathers in memory
    all that a task reads. Larger tables therefore get more rows per task, not more tasks.
    """
    spark = df.sparkSession
    most = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(max(spark.sparkContext.defaultParallelism, min(most, math.ceil(df.count() / rows))), *keys)


def shipped_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shipped_events")


def build_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "build_tasks")


def key_errors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_errors")


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def lexicon_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon_entries")


def ci_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ci_users")


def metric_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_points")


def nightly_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nightly_tasks")


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_files")
