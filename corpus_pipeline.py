"""From raw documents to a training mix, in four stages.

Each stage is a function of (spark, docs, folder) that takes the documents its
predecessor kept. The result of each is stored before the next one reads it, so
a lost executor never repeats earlier stages. The first three return the columns
of ``documents``; the last one adds ``copies``, how often the mix takes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.decontamination import WINDOW, find_passages
from logsieve.llm.mixing import mix_sources
from logsieve.llm.ngram_join import join_similar
from logsieve.llm.quality import THRESHOLD, score_quality, train_quality
from logsieve.llm.staging import stage
from logsieve.sources.tables import read_table


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from the columns of ``docs``."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = "_" + name
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    weights = train_quality(docs, read_table(spark, folder, "labels"))
    score = unused_name(docs, "score")
    return score_quality(docs, weights, out=score).where(F.col(score) >= THRESHOLD).select(docs.columns)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """(``docs`` with a key of each row's own, the name of the key).

    The rows of a stored table are known by their file and their place in it.
    Anything else is stored first, so that all readers see the same rows.
    """
    plan = docs._jdf.queryExecution().analyzed().getClass().getSimpleName()
    stored = plan == "LogicalRelation" and docs.inputFiles()    # a table as it was read, without any further step
    docs, key = docs if stored else stage(docs, "documents"), unused_name(docs, "row")
    return docs.withColumn(key, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))), key


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies. A null id comes last."""
    keyed, key = with_row_keys(docs)
    groups = join_similar(keyed, key).select(key, "component_id").join(keyed.select(key, F.col("doc_id").alias("id")), key)
    first = F.min(F.struct(F.col("id").isNull(), "id", F.col(key).alias("row"))).alias("first")
    kept = groups.groupBy("component_id").agg(first).select(F.col("first.row").alias(key))
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item.

    The passages must fill a run of at least ``WINDOW`` words or more than half of
    the document: an item of a word or two says nothing about a text that happens to use it.
    """
    keyed, key = with_row_keys(docs)
    found = find_passages(keyed, read_table(spark, folder, "benchmark"), key)
    long = F.exists("spans", lambda span: span["end"] - span["first"] >= WINDOW)
    hit = found.where(long | (2 * F.col("n_hit") > F.col("n_words"))).select(key)
    return keyed.join(hit, key, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the mix takes, with how often it takes them (``copies``, which replaces a column of that name)."""
    keyed, key = with_row_keys(docs)
    chosen = keyed.select("doc_id", "text", "source", F.col(key).alias("row"))
    taken = mix_sources(chosen, keep=("row",)).where("copies > 0").select(F.col("row").alias(key), F.col("copies").alias("_taken_copies"))
    return keyed.join(taken, key).select(*[c for c in docs.columns if c != "copies"], F.col("_taken_copies").alias("copies"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
