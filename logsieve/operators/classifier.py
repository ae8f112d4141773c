"""Naive Bayes error-line classifier over boolean text features.

Training counts, per feature, the weighted number of error and pass lines in
which it is on, with one distributed aggregation over the exploded features.
The model is stored as a table (feature, dense, c_true, c_false, weight, bias):

    P(y)         = (N_y + 0.5) / (N_true + N_false + 1)
    P(f on | y)  = (c(f,y) + 0.5) / (N_y + 0.5 B)
    P(f off | y) = (N_y - c(f,y) + 0.5) / (N_y + 0.5 B)
    B            = 1 if f is on in all training lines or in none, else 2

Dense features (keywords and the length marker) count whether on or off;
sparse ones (other tokens, the error(s) marker) only when on. Scoring then is a
sparse sum: prob = sigmoid(bias + sum of weight over the line's known features).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions import text as X
from logsieve.sources.lexicons import Lexicons

PHRASE_FILE_WEIGHT = 81
ERROR_PREFIX = "error/"
PHRASE_FILE_MARK = "phrases"

MODEL_COLUMNS = ["feature", "dense", "c_true", "c_false", "weight", "bias"]


def line_weight(source_file: Column) -> Column:
    """81 for lines of curated error phrase files, 1 otherwise."""
    name = F.substring_index(source_file, "/", -1)
    curated = source_file.startswith(ERROR_PREFIX) & name.contains(PHRASE_FILE_MARK)
    return F.when(curated, F.lit(PHRASE_FILE_WEIGHT)).otherwise(F.lit(1))


def training_lines(corpus: DataFrame) -> DataFrame:
    """Non-blank corpus lines with their weight; repeats all count."""
    return (corpus.filter(~X.is_blank(F.col("message")))
            .withColumn("weight", line_weight(F.col("source_file"))))


def with_features(df: DataFrame, lex: Lexicons, text_col: str = "message") -> DataFrame:
    return X.with_features(df, text_col, lex.stop_words, "features", "n_tokens")


def dense_features(lex: Lexicons) -> list[str]:
    return sorted(set(lex.keywords) | {X.LENGTH_FEATURE})


def label_totals(lines: DataFrame) -> tuple[int, int]:
    """(N_true, N_false), weighted; one small aggregate brought to the driver."""
    row = lines.agg(
        F.coalesce(F.sum(F.when(F.col("label"), F.col("weight"))), F.lit(0)).alias("t"),
        F.coalesce(F.sum(F.when(~F.col("label"), F.col("weight"))), F.lit(0)).alias("f"),
    ).collect()[0]
    return int(row.t), int(row.f)


def feature_counts(lines_with_features: DataFrame) -> DataFrame:
    """(feature, c_true, c_false): weighted lines per label where a feature is on."""
    return (lines_with_features
            .select(F.explode_outer("features").alias("feature"), "label", "weight")
            .where(F.col("feature").isNotNull())
            .groupBy("feature")
            .agg(F.sum(F.when(F.col("label"), F.col("weight")).otherwise(0)).cast("double").alias("c_true"),
                 F.sum(F.when(~F.col("label"), F.col("weight")).otherwise(0)).cast("double").alias("c_false")))


def _state_probs(c: Column, n: Column, b: Column) -> tuple[Column, Column]:
    denom = n + F.lit(0.5) * b
    return (c + F.lit(0.5)) / denom, (n - c + F.lit(0.5)) / denom


def model_probabilities(counts: DataFrame, n_true: int | Column, n_false: int | Column) -> DataFrame:
    """Adds the four class-conditional probabilities to (feature, c_true, c_false).

    The totals are numbers, or columns where ``counts`` holds several models.
    """
    n_true, n_false = (F.lit(n).cast("double") for n in (n_true, n_false))
    on = F.col("c_true") + F.col("c_false")
    b = F.when((on == n_true + n_false) | (on == 0.0), F.lit(1.0)).otherwise(F.lit(2.0))
    on_t, off_t = _state_probs(F.col("c_true"), n_true, b)
    on_f, off_f = _state_probs(F.col("c_false"), n_false, b)
    return (counts.withColumn("p_on_true", on_t).withColumn("p_off_true", off_t)
            .withColumn("p_on_false", on_f).withColumn("p_off_false", off_f))


def _train(corpus: DataFrame, lex: Lexicons) -> tuple[DataFrame, DataFrame]:
    """(model, cached counts): the counts table (one row per feature) is
    persisted so the bias sum and the model write read it once."""
    spark = corpus.sparkSession
    lines = with_features(training_lines(corpus), lex).select("label", "weight", "features")
    n_true, n_false = label_totals(lines)
    if n_true == 0 or n_false == 0:
        raise ValueError("the training corpus needs both error and pass lines")
    dense = spark.createDataFrame([(f,) for f in dense_features(lex)], "feature string") \
        .withColumn("dense", F.lit(True))
    counts = (feature_counts(lines)
              .join(F.broadcast(dense), "feature", "full_outer")
              .select("feature",
                      F.coalesce("dense", F.lit(False)).alias("dense"),
                      F.coalesce("c_true", F.lit(0.0)).alias("c_true"),
                      F.coalesce("c_false", F.lit(0.0)).alias("c_false"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    probs = model_probabilities(counts, n_true, n_false)
    l_on = F.log(F.col("p_on_true") / F.col("p_on_false"))
    l_off = F.log(F.col("p_off_true") / F.col("p_off_false"))
    scored = probs.withColumn("l_on", l_on).withColumn("l_off", l_off)
    prior = math.log((n_true + 0.5) / (n_false + 0.5))
    dense_off = scored.filter("dense").agg(F.coalesce(F.sum("l_off"), F.lit(0.0)).alias("s")).collect()[0].s
    bias = prior + float(dense_off)
    model = scored.select(
        "feature", "dense", "c_true", "c_false",
        F.when(F.col("dense"), F.col("l_on") - F.col("l_off")).otherwise(F.col("l_on")).alias("weight"),
        F.lit(bias).alias("bias"),
    )
    return model, counts


def train(corpus: DataFrame, lex: Lexicons) -> DataFrame:
    """Train on a labelled corpus (source_file, message, label); returns the model table.

    Raises ValueError when either label has no training line.
    """
    return _train(corpus, lex)[0]


def train_and_save(corpus: DataFrame, lex: Lexicons, path: str) -> DataFrame:
    """Train, write the model table to ``path`` and return it read back from storage."""
    model, counts = _train(corpus, lex)
    try:
        return save_model(model, path)
    finally:
        counts.unpersist()


def save_model(model: DataFrame, path: str) -> DataFrame:
    """Persist the model table and return it read back from storage."""
    model.select(*MODEL_COLUMNS).write.mode("errorifexists").parquet(path)
    return load_model(model.sparkSession, path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*MODEL_COLUMNS)


def model_bias(model: DataFrame) -> float:
    rows = model.select("bias").limit(1).collect()
    if not rows:
        raise ValueError("empty model")
    return float(rows[0].bias)


def _text_key(text: Column) -> Column:
    """128 bits that stand for a text in joins, so that long messages stay out of the shuffle.

    Never NULL: Spark would otherwise hash every line to rule that out, before repeated ones are removed.
    """
    return F.coalesce(F.md5(text.cast("binary")), F.lit(""))


def _weights(models: dict[str, DataFrame]) -> DataFrame:
    """(feature, and one column of weights per model); a feature that a model does not know has no weight there."""
    if len(models) == 1:
        return next(iter(models.values())).select("feature", F.col("weight").alias(next(iter(models))))
    # Grouped, not joined: Spark overrates the size of a join, and would then shuffle all features of the texts to meet it.
    rows = [m.select("feature", *[(F.col("weight") if name == own else F.lit(None).cast("double")).alias(name) for name in models])
            for own, m in models.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("feature").agg(*[F.max(name).alias(name) for name in models])


def score_texts(texts: DataFrame, models: dict[str, DataFrame], lex: Lexicons, text_col: str = "message") -> DataFrame:
    """(text_key, sum_<name> per model): the summed weights of the features of each distinct text that has visible characters.

    Repeated log lines are featurised once, for all models. The sums are a partial
    aggregation right after the join with the weights.
    """
    distinct = texts.select(text_col).where(~X.is_blank(F.col(text_col))).distinct()
    # A plain explode would make Spark test for features before it removes repeats, and so find them twice.
    keyed = (X.with_features(distinct, text_col, lex.stop_words, "_f")
             .select(_text_key(F.col(text_col)).alias("text_key"), F.explode_outer("_f").alias("feature")))
    return (keyed.join(_weights(models), "feature").groupBy("text_key")
            .agg(*[F.sum(name).alias(f"sum_{name}") for name in models]))


def score(df: DataFrame, model: DataFrame | dict[str, DataFrame], lex: Lexicons, text_col: str = "message",
          texts: DataFrame | None = None) -> DataFrame:
    """Adds prob and rate to every row of ``df`` by its text. A NULL text scores 0.

    ``model`` may also hold several models by name. Each then adds its
    probability as a column of that name, and there is no rate.

    ``texts`` may name a cheaper source holding the same texts (for example
    the raw table before deduplication of rows); by default the texts of
    ``df`` are scored. Texts without known features have the score of the bias
    alone. Blank texts, often the most frequent ones, match nothing and are
    spread over all tasks.
    """
    models = model if isinstance(model, dict) else {"prob": model}
    biases = {name: model_bias(m) for name, m in models.items()}
    sums = score_texts(df if texts is None else texts, models, lex, text_col)
    text = F.col(text_col)
    key = F.when(X.is_blank(text), F.hex(F.xxhash64(*df.columns))).otherwise(_text_key(text))
    probs = {name: F.when(text.isNull(), 0.0).otherwise(1.0 / (1.0 + F.exp(-(F.lit(bias) + F.coalesce(f"sum_{name}", F.lit(0.0))))))
             for name, bias in biases.items()}
    scored = df.withColumn("text_key", key).join(sums, "text_key", "left").withColumns(probs).drop(*sums.columns)
    return scored if isinstance(model, dict) else scored.withColumn("rate", F.col("prob").cast("float"))


def informative_features(model: DataFrame, n_true: int, n_false: int, k: int = 150) -> DataFrame:
    """Feature states ranked by how strongly they separate the labels.

    A state (feature, on|off) qualifies when it occurs under both labels.
    ratio = max(p_true, p_false) / min(p_true, p_false); label = the likelier label.
    """
    probs = model_probabilities(model.select("feature", "c_true", "c_false"), n_true, n_false)
    on = probs.select(
        "feature", F.lit("on").alias("value"),
        (F.col("c_true") > 0) & (F.col("c_false") > 0),
        F.col("p_on_true").alias("pt"), F.col("p_on_false").alias("pf"))
    off = probs.select(
        "feature", F.lit("off").alias("value"),
        (F.lit(float(n_true)) - F.col("c_true") > 0) & (F.lit(float(n_false)) - F.col("c_false") > 0),
        F.col("p_off_true").alias("pt"), F.col("p_off_false").alias("pf"))
    states = on.toDF("feature", "value", "both", "pt", "pf") \
        .unionByName(off.toDF("feature", "value", "both", "pt", "pf")) \
        .filter("both")
    ranked = states.select(
        "feature", "value",
        (F.col("pt") >= F.col("pf")).alias("label"),
        (F.greatest("pt", "pf") / F.least("pt", "pf")).alias("ratio"),
    ).orderBy(F.desc("ratio"), "feature", "value").limit(k)
    # k rows at most: numbering them needs no partitioning.
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("ratio"), "feature", "value")))
