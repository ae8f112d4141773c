"""Connected components of links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.staging import discard, stage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is named by its smallest id.

    Each step hangs the larger neighbours of an id on the smallest one, then the
    smaller ones, until every component is a star. The number of steps grows
    with the logarithm of its size.
    """
    stars, before = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        last, stars = stars, stage(small.select("e.a", "e.b").where("a != b").distinct(), "links")
        discard(last)
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    centres = stars.select(F.col("b").alias("a"), "b").distinct()
    return stars.unionByName(centres).select(F.col("a").alias("id"), F.col("b").alias("component"))
