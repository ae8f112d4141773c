"""Training the error classifier from a table folder and keeping the stored model.

The model is trained from ``corpus_lines`` and ``lexicon_entries``, written as
Parquet under the session's checkpoint folder, and always read back from
storage before it is used, so scoring works from the persisted tables. Within a
process, a model trained from unchanged inputs is reused.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from logsieve.operators import classifier as nb
from logsieve.session import new_run_dir
from logsieve.sources import tables
from logsieve.sources.lexicons import Lexicons

_STORED: dict[tuple, str] = {}


def _input_stamp(spark: SparkSession, folder: str) -> tuple:
    """Path, time and size of every input file, as Spark lists them: any store works, and no content is read."""
    paths = [tables.table_path(folder, name) for name in ("corpus_lines", "lexicon_entries")]
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    return tuple(sorted(tuple(f) for f in files.collect()))


def lexicons(spark: SparkSession, folder: str) -> Lexicons:
    return Lexicons.from_table(tables.lexicon_entries(spark, folder))


def stored_model(spark: SparkSession, folder: str, retrain: bool = False) -> DataFrame:
    """Train (or reuse) the model for a table folder; returns it loaded from storage."""
    key = _input_stamp(spark, folder)
    path = _STORED.get(key)
    if path and not retrain:
        try:
            return nb.load_model(spark, path)
        except Exception:
            pass
    lex = lexicons(spark, folder)
    path = new_run_dir(spark, "model") + "/weights"
    stored = nb.train_and_save(tables.corpus_lines(spark, folder), lex, path)
    _STORED[key] = path
    return stored


def train_error_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the naive Bayes error-line classifier and return the stored weight table."""
    return stored_model(spark, folder, retrain=True)
