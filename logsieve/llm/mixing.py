"""Mixing sources to target weights without sorting the documents.

Every document gets a fixed hash. A source takes its documents whole, as often
as its target allows, and then once more those whose hash lies below a
threshold. The threshold comes from histograms: sizes are summed by source and
hash bucket, the bucket in which the budget runs out is found, and only that
bucket is refined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.staging import stage
from logsieve.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)   # of the sources in code point order, repeating
SHARE = 1.5                 # size of the mix, as a multiple of all sizes
MOST_REPEATS = 2            # a document is taken at most this often
BUCKET_BITS = 15            # buckets of a histogram: 32,768 a source


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows (source, size): one row a source.

    Sources stand in code point order, null last, and get the weights in turn.
    Targets are proportional to the weights and add up to ``share`` times all
    sizes; none exceeds ``most`` times its source's size, and what is cut off
    goes to the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row a source.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    capped = total.withColumn("_w", w).withColumn("_cap", F.lit(most) * F.col("source_size"))
    # With the k sources that fill up first at their caps, the others reach the
    # level (budget - caps) / weights; the greatest of these levels is the true one.
    filled = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    level = ((F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(filled), F.lit(0)))
             / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(filled), F.lit(0.0))))
    return (capped.withColumn("_level", level).withColumn("_level", F.max("_level").over(every))
            .select("source", "source_size", F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_w")).alias("target")))


def _boundary(sums: DataFrame, budget: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """The bucket of each source in which its budget runs out, with what is left for it."""
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return (sums.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .join(budget, keys)
            .where((F.col("_before") <= F.col("_left")) & (F.col("_left") < F.col("_before") + F.col("_n")))
            .withColumn("_left", F.col("_left") - F.col("_before")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                weights=WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, source, size, source_size, target, copies, taken) for every row of ``docs``, and the columns ``keep``.

    ``size`` counts words (a null or empty text has none), ``copies`` is how
    often the mix takes the document and ``taken`` the words that makes. The
    choice depends on the id alone (on the text where the id is null), so reruns
    agree, and rows that repeat an id are taken or left together. Each source comes as near to its target as its
    last document allows.
    """
    h = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text)), F.lit(11)), 4)          # 60 bits
    sized = stage(docs.select(F.col(id_col).alias("_id"), F.col(source).alias("source"), h.alias("_h"),
                              F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keep), "mix-sizes")
    targets = source_targets(sized, weights, share, most)
    # Null sources need an equality of their own; a struct compares as one value.
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))
    plan = stage(targets.withColumn("_s", key)
                 .withColumn("_full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
                 .withColumn("_left", F.col("target") - F.col("_full") * F.col("source_size")), "mix-targets")
    high = F.shiftright("_h", 60 - BUCKET_BITS)
    low = F.shiftright("_h", 60 - 2 * BUCKET_BITS)
    rows = sized.withColumns({"_s": key, "_b1": high, "_b2": low})
    budget = plan.where("_left > 0").select("_s", "_left")
    first = _boundary(rows.groupBy("_s", "_b1").agg(F.sum("size").alias("_n")), budget, ["_s"], "_b1")
    inside = rows.join(first.select("_s", "_b1"), ["_s", "_b1"])
    second = _boundary(inside.groupBy("_s", "_b2").agg(F.sum("size").alias("_n")), first.select("_s", "_left"), ["_s"], "_b2")
    # A bucket of the second level holds a billionth of the hashes: it is settled hash by hash.
    inside = rows.join(second.select("_s", "_b2"), ["_s", "_b2"])
    third = _boundary(inside.groupBy("_s", "_h").agg(F.sum("size").alias("_n")), second.select("_s", "_left"), ["_s"], "_h")
    # The document on the boundary is taken if that brings the source nearer to its target.
    cut = third.select("_s", F.when(F.col("_left") * 2 >= F.col("_n"), F.col("_h")).otherwise(F.col("_h") - 1).alias("_cut"))
    copies = F.col("_full") + F.when(F.col("_h") <= F.col("_cut"), 1).otherwise(0)
    return (rows.join(plan.drop("source", "_left").join(cut, "_s", "left"), "_s")
            .withColumn("copies", copies.cast("int"))
            .select(F.col("_id").alias(id_col), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), *keep))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
