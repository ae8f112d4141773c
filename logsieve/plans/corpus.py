"""Jobs over the labelled training corpus: summaries, word counts and model checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.operators import classifier as nb
from logsieve.plans.model import lexicons, stored_model
from logsieve.session import cut_lineage, new_run_dir
from logsieve.sources import tables

TOP_WORDS_K = 100
INFORMATIVE_K = 150


def _training_tokens(spark: SparkSession, folder: str) -> DataFrame:
    lex = lexicons(spark, folder)
    lines = nb.training_lines(tables.corpus_lines(spark, folder))
    return lines.withColumn("tokens", X.tokens(X.feature_text(F.col("message")), lex.stop_words))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted line counts per label, weighted token count and vocabulary size."""
    lines = _training_tokens(spark, folder)
    totals = lines.agg(
        F.sum("weight").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("label"), F.col("weight"))), F.lit(0)).cast("bigint").alias("error_lines"),
        F.coalesce(F.sum(F.when(~F.col("label"), F.col("weight"))), F.lit(0)).cast("bigint").alias("pass_lines"),
        F.count(F.lit(1)).cast("bigint").alias("raw_lines"),
        F.coalesce(F.sum(F.col("weight") * F.size("tokens")), F.lit(0)).cast("bigint").alias("tokens"),
    )
    # The vocabulary size is one scalar; it is attached as a literal.
    vocabulary = lines.select(F.explode("tokens").alias("w")).agg(
        F.countDistinct("w").alias("v")).collect()[0].v
    return totals.select(
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        "error_lines", "pass_lines", "raw_lines", "tokens",
        F.lit(int(vocabulary)).cast("bigint").alias("vocabulary"))


def _word_counts(spark: SparkSession, folder: str, by_label: bool) -> DataFrame:
    lines = _training_tokens(spark, folder)
    keys = ["label", "word"] if by_label else ["word"]
    return (lines.select("label", "weight", F.explode("tokens").alias("word"))
            .groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("n")))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted token occurrences over the corpus, most frequent first."""
    return _word_counts(spark, folder, False).orderBy(F.desc("n"), F.asc("word"))


def top_words(spark: SparkSession, folder: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The k most frequent training tokens, ranked from 1 (ties by word)."""
    order = [F.desc("n"), F.asc("word")]
    top = _word_counts(spark, folder, False).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def word_frequencies_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted token occurrences for error and pass lines separately."""
    return _word_counts(spark, folder, True).select("label", "word", "n")


def informative_features(spark: SparkSession, folder: str, k: int = INFORMATIVE_K) -> DataFrame:
    """Feature states that best separate error lines from pass lines."""
    model = stored_model(spark, folder)
    lines = nb.training_lines(tables.corpus_lines(spark, folder))
    n_true, n_false = nb.label_totals(lines)
    return nb.informative_features(model, n_true, n_false, k)


def classifier_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines per true label and predicted label, unweighted and weighted."""
    model = stored_model(spark, folder)
    lex = lexicons(spark, folder)
    lines = nb.training_lines(tables.corpus_lines(spark, folder))
    scored = nb.score(lines, model, lex)
    return (scored.withColumn("predicted_error", F.col("prob") >= 0.5)
            .groupBy("label", "predicted_error")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.sum("weight").cast("bigint").alias("weighted")))


def dedupe_error_corpus(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Distinct lines of the error training files with where and how often they occur.

    The distinct lines are also written as one text file under ``dest``.
    """
    write_error_corpus(spark, folder, dest or new_run_dir(spark, "error-corpus") + "/lines")
    corpus = tables.corpus_lines(spark, folder).filter(F.col("source_file").startswith(nb.ERROR_PREFIX))
    return (corpus.groupBy("message")
            .agg(F.min("source_file").alias("first_file"),
                 F.countDistinct("source_file").cast("bigint").alias("n_files"),
                 F.count(F.lit(1)).cast("bigint").alias("copies")))


def write_error_corpus(spark: SparkSession, folder: str, dest: str) -> None:
    """Write the distinct error-file lines as one text file.

    Lines keep the order of their first occurrence: files in path order, then
    position within the file. They are sorted in many tasks; one task then
    only appends the sorted parts to the single file.
    """
    corpus = (spark.read.parquet(tables.table_path(folder, "corpus_lines"))
              .select("source_file", "message", F.col("_metadata.row_index").alias("pos"),
                      F.col("_metadata.file_path").alias("part"))
              .filter(F.col("source_file").startswith(nb.ERROR_PREFIX)))
    first = (corpus.groupBy("message")
             .agg(F.min(F.struct("source_file", "part", "pos")).alias("at")))
    (cut_lineage(first.orderBy("at.source_file", "at.part", "at.pos").select(F.coalesce("message", F.lit("")).alias("value")))
     .coalesce(1).write.mode("errorifexists").text(dest))
