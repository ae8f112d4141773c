"""How good the error classifier is on files it has not seen, and what another one would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.operators import classifier as nb
from logsieve.operators.triage import FINDING_THRESHOLD
from logsieve.plans.logs import ERROR_RATE_THRESHOLD
from logsieve.plans.imports import file_model
from logsieve.plans.model import lexicons, stored_model
from logsieve.sources import tables
from logsieve.sources.lexicons import Lexicons

FOLDS = 5


def cross_validate(corpus: DataFrame, lex: Lexicons, folds: int = FOLDS) -> DataFrame:
    """Found errors and false alarms per fold of files, each judged by the classifier of all other folds.

    Files are dealt to the folds in turn, in code-point order. Features are
    counted once per fold; the model for a fold is the total of all counts less
    its own. Lines with equal features share their score.
    """
    # One row a file: few enough to be numbered in one task.
    number = F.row_number().over(Window.orderBy("source_file")) - 1
    files = corpus.select("source_file").distinct().withColumn("fold", (number % folds).cast("int"))
    lines = nb.with_features(nb.training_lines(corpus), lex).join(files, "source_file")
    count = lambda label, value: F.sum(F.when(F.col("label") == label, F.col(value)).otherwise(0))
    kinds = (lines.withColumn("one", F.lit(1)).groupBy("fold", "features")
             .agg(count(True, "one").alias("errors"), count(False, "one").alias("passes"),
                  count(True, "weight").alias("w_true"), count(False, "weight").alias("w_false"))).checkpoint()

    totals = kinds.groupBy("fold").agg(F.sum("w_true").alias("own_true"), F.sum("w_false").alias("own_false"))
    every = Window.partitionBy(F.lit(0))      # one row a fold
    others = totals.select("fold", (F.sum("own_true").over(every) - F.col("own_true")).alias("n_true"),
                           (F.sum("own_false").over(every) - F.col("own_false")).alias("n_false"))
    dense = corpus.sparkSession.createDataFrame([(f, True) for f in nb.dense_features(lex)], "feature string, dense boolean")

    # Dense features weigh on every line of a fold, also where none of its lines has them.
    always = F.explode(F.array(*[F.lit(f) for f in nb.dense_features(lex)])).alias("feature")
    own = (kinds.select("fold", F.explode("features").alias("feature"), "w_true", "w_false")
           .unionByName(others.select("fold", always, F.lit(0).alias("w_true"), F.lit(0).alias("w_false")))
           .groupBy("fold", "feature").agg(F.sum("w_true").alias("own_true"), F.sum("w_false").alias("own_false")))
    everywhere = own.groupBy("feature").agg(F.sum("own_true").alias("all_true"), F.sum("own_false").alias("all_false"))
    counts = (own.join(everywhere, "feature").join(F.broadcast(others), "fold").join(F.broadcast(dense), "feature", "left")
              .select("fold", "feature", "n_true", "n_false", F.coalesce("dense", F.lit(False)).alias("dense"),
                      (F.col("all_true") - F.col("own_true")).cast("double").alias("c_true"),
                      (F.col("all_false") - F.col("own_false")).cast("double").alias("c_false"))
              .where(F.col("dense") | (F.col("c_true") + F.col("c_false") > 0)))
    states = nb.model_probabilities(counts, F.col("n_true"), F.col("n_false")).select(
        "fold", "feature", "dense", F.log(F.col("p_on_true") / F.col("p_on_false")).alias("on"),
        F.log(F.col("p_off_true") / F.col("p_off_false")).alias("off"))
    weights = states.select("fold", "feature", F.when(F.col("dense"), F.col("on") - F.col("off")).otherwise(F.col("on")).alias("weight"))
    absent = states.where("dense").groupBy("fold").agg(F.sum("off").alias("absent"))
    bias = others.join(absent, "fold").select(
        "fold", F.when((F.col("n_true") > 0) & (F.col("n_false") > 0),
                       F.log((F.col("n_true") + 0.5) / (F.col("n_false") + 0.5)) + F.col("absent")).alias("bias"))

    scored = (kinds.select("fold", "features", "errors", "passes", F.explode_outer("features").alias("feature"))
              .join(weights, ["fold", "feature"], "left")
              .groupBy("fold", "features", "errors", "passes").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("sum"))
              .join(F.broadcast(bias), "fold").withColumn("prob", 1 / (1 + F.exp(-(F.col("bias") + F.col("sum"))))))
    found = F.col("prob") >= FINDING_THRESHOLD
    streamed = F.col("prob").cast("float") > F.lit(ERROR_RATE_THRESHOLD).cast("float")
    # Without a model there is no probability, and the sums stay NULL.
    judged = lambda lines, hit, name: F.sum(F.when(hit, F.col(lines)).when(~hit, 0)).cast("bigint").alias(name)
    return scored.groupBy("fold").agg(
        F.sum("errors").cast("bigint").alias("error_lines"), F.sum("passes").cast("bigint").alias("pass_lines"),
        judged("errors", found, "found"), judged("passes", found, "false_alarms"),
        judged("errors", streamed, "found_stream"), judged("passes", streamed, "false_alarms_stream"))


def cross_validate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Found errors and false alarms on unseen files, at the thresholds of triage and of the stream."""
    return cross_validate(tables.corpus_lines(spark, folder), lexicons(spark, folder))


def changed_verdicts(lines: DataFrame, now: DataFrame, new: DataFrame, lex: Lexicons) -> DataFrame:
    """Messages that only one of two classifiers takes for errors, with both probabilities, their lines and their logs."""
    # The first condition follows from the second, but only stated does it let Spark read the distinct messages once.
    texts = lines.select("message").where(F.col("message").isNotNull() & ~X.is_blank(F.col("message"))).distinct()
    scored = nb.score(texts, {"prob_now": now, "prob_new": new}, lex)
    changed = scored.where((F.col("prob_now") >= FINDING_THRESHOLD) != (F.col("prob_new") >= FINDING_THRESHOLD))
    # Repeats are sought among the lines of changed messages only.
    return (lines.select("log_file", "line_no", "message").join(changed, "message").distinct().groupBy("message", "prob_now", "prob_new")
            .agg(F.count("*").alias("lines"), F.countDistinct("log_file").alias("logs")))


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages whose verdict would change with the classifier trained from the files on disk."""
    return changed_verdicts(tables.log_lines(spark, folder), stored_model(spark, folder), file_model(spark, folder), lexicons(spark, folder))
