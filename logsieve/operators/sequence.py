"""Order-dependent computations that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` puts every row of a group in
one task. These helpers cut the ordering into deterministic buckets instead:
each bucket is handled by its own task, a small table of per-bucket totals is
prefix-combined, and the offsets are joined back. Buckets are a pure function
of the row (never a task's partition id), so every branch of a plan, and every
retry of a task, assigns a row to the same bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of an integer ordering (line numbers): bounds one window task.
ORDER_BLOCK = 1 << 16


def number_within_groups(df: DataFrame, group: str, order: str, out: str = "idx",
                         block: int = ORDER_BLOCK) -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... within each group by the unique integer column ``order``.

    Rows are numbered inside (group, order div block) blocks, each at most
    ``block`` rows, then shifted by the row counts of the group's earlier blocks.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    b = df.withColumn("_blk", blk)
    local = b.withColumn("_local", F.row_number().over(
        Window.partitionBy(group, "_blk").orderBy(order)) - 1)
    counts = b.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [group, "_blk"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_blk", "_local", "_offset"))


def quantile_buckets(df: DataFrame, order: str, buckets: int, rel_error: float = 0.001) -> list:
    """Bucket bounds of a numeric column: ``buckets - 1`` approximate quantiles (a bounded list)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    return sorted(set(v for v in df.approxQuantile(order, probs, rel_error) if v is not None))


def bucket_of(value: Column, bounds: list, first: int = 0) -> Column:
    """The number of sorted ``bounds`` that do not exceed ``value``, found by halving."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(value < bounds[half], bucket_of(value, bounds[:half], first)).otherwise(bucket_of(value, bounds[half + 1:], first + half + 1))


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       partitions: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over all rows earlier in ``order`` (NULL for the first).

    Global order over the whole table without a single-task window: rows fall
    into buckets by quantile bounds of ``order``; each bucket computes its local
    running maximum, and the maxima of all earlier buckets (one row per bucket)
    are combined in.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Any bounds give the same result; ``bounds_from`` may be a cheaper table
    # holding the same ordering column (for example before parsing).
    bounds = quantile_buckets(df if bounds_from is None else bounds_from, order, n)
    b = df.withColumn("_bucket", bucket_of(F.col(order), bounds))
    earlier = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local_max", F.max(value).over(earlier))
    bucket_max = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    # One row per bucket: numbering them needs no partitioning.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_max.select("_bucket", F.max("_bmax").over(before).alias("_prev_buckets"))
    return (local.join(F.broadcast(prefix), "_bucket")
            .withColumn(out, F.greatest("_local_max", "_prev_buckets"))
            .drop("_bucket", "_local_max", "_prev_buckets"))


def running_before(df: DataFrame, group: str, block: str, order: str, value: str, out: str, combine: str = "sum",
                   equal_apart: bool = True) -> DataFrame:
    """Adds ``out``: the ``combine`` (sum or max) of ``value`` over the rows of the same group with a smaller ``order``.

    ``order`` is a whole number and ``block`` grows with it. Each block of a
    group is handled by a task of its own, and what the group's earlier blocks
    hold is combined in. Without earlier rows a sum is 0 and a max NULL. With
    ``equal_apart`` false, ``order`` may be of any type, and rows of equal order
    follow one another.
    """
    agg = {"sum": F.sum, "max": F.max}[combine]
    inside = Window.partitionBy(group, block).orderBy(order)
    inside = inside.rangeBetween(Window.unboundedPreceding, -1) if equal_apart else inside.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(group, block).agg(agg(value).alias("_all")).select(group, block, agg("_all").over(earlier).alias("_earlier"))
    both = (F.coalesce("_inside", F.lit(0)) + F.coalesce("_earlier", F.lit(0))) if combine == "sum" else F.greatest("_inside", "_earlier")
    return (df.withColumn("_inside", agg(value).over(inside)).join(blocks, [group, block])
            .withColumn(out, both).drop("_inside", "_earlier"))


def previous_value(df: DataFrame, group: str, block: str, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: the ``value`` (never NULL) of the row just before in ``order`` within the group, NULL for the first.

    As with ``running_before``, a large group is handled in blocks.
    """
    blocks = df.groupBy(group, block).agg(F.max_by(value, order).alias("_last")).select(
        group, block, F.lag("_last").over(Window.partitionBy(group).orderBy(block)).alias("_earlier"))
    inside = F.lag(value).over(Window.partitionBy(group, block).orderBy(order))
    return (df.withColumn("_inside", inside).join(blocks, [group, block])
            .withColumn(out, F.coalesce("_inside", "_earlier")).drop("_inside", "_earlier"))
