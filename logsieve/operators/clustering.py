"""Greedy leader clustering of counted strings by similarity ratio.

Sequential rule: rank strings by count descending, then text. In rank order, a
string that has not been absorbed absorbs every not-yet-absorbed string b with
ratio(current, b) >= t, together with everything b absorbed before.

Only leaders are ever compared, so the distributed form evaluates pairs
(leader, candidate) lazily instead of all pairs:

1. Take the next block of the earliest undecided strings (a bounded top-k).
   Inside the block, in rank order, a string is a leader unless an earlier
   leader of the block reaches it (one bounded group).
2. Every still-undecided string is tested against the block's new leaders in
   rank order (an Arrow-batched UDF over the distributed table, the leaders
   shipped as a bounded list); the first leader that reaches it is its parent.
3. Repeat until every string is decided. Leaders themselves may be absorbed
   by a later leader: each leader's parent is the earliest other leader that
   reaches it.
4. Parent pointers are followed to the root by pointer doubling; the root is
   the cluster's leader.

Each round's state is checkpointed to the session's checkpoint folder, so the
lineage stays short and a lost executor only repeats the current round. A
round cap raises an error rather than returning partial clusters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.common_text import may_reach, ratios
from logsieve.session import cut_lineage


def cpu_partitions(spark, per_core: int = 2) -> int:
    """Partitions for CPU-bound Python work: a few per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism * per_core)


def clusters(assigned: DataFrame, text: str = "signature") -> DataFrame:
    """(leader, members, size, n) from (text, n, leader)."""
    return (assigned.groupBy("leader")
            .agg(F.sort_array(F.collect_list(text)).alias("members"),
                 F.count(F.lit(1)).cast("int").alias("size"),
                 F.sum("n").cast("bigint").alias("n")))


LEADER_BLOCK = 256


def _first_leaders(leaders: list[str], texts: list[str | None], t: float) -> list[str | None]:
    """For each text the first leader (in the given rank order) whose ratio to it reaches t."""
    known = [b for b in texts if b is not None]
    near = may_reach(leaders, known, t)
    first = {b: next((a for a, ratio in zip(some, ratios(some, b)) if ratio >= t), None)
             for j, b in enumerate(known) for some in [[leaders[i] for i in np.flatnonzero(near[:, j]) if leaders[i] != b]]}
    return [first.get(b) for b in texts]


def _resolve_block(t: float):
    """Grouped-map function over one rank-ordered block of undecided strings.

    Returns each string's in-block parent (the earliest block leader reaching
    it) or, for a leader, the earliest later block leader that reaches it.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["neg_n", "s"], kind="mergesort")
        items = list(pdf["s"])
        near = may_reach(items, items, t)
        lead: list[int] = []

        def first(i: int, among: list[int]) -> str | None:
            some = [items[k] for k in among if near[k, i]]
            return next((a for a, ratio in zip(some, ratios(some, items[i])) if ratio >= t), None)

        parents: list = []
        for i in range(len(items)):
            parents.append(first(i, lead))
            if parents[i] is None:
                lead.append(i)
        lparents = [first(i, [k for k in lead if k > i]) if p is None else None for i, p in enumerate(parents)]
        return pd.DataFrame({"s": items, "neg_n": list(pdf["neg_n"]), "parent": parents,
                             "lparent": lparents, "leader": [p is None for p in parents]})
    return run


def _first_reaching(leaders_in_rank: list[str], t: float):
    def first(col: pd.Series) -> pd.Series:
        return pd.Series(_first_leaders(leaders_in_rank, list(col), t), dtype="object")
    # Non-deterministic only to keep the optimizer from evaluating it twice.
    return F.pandas_udf(first, T.StringType()).asNondeterministic()


def greedy_leaders(counts: DataFrame, text: str = "signature", threshold: float = 0.5,
                   block: int = LEADER_BLOCK) -> DataFrame:
    """(text, n, leader) for every counted string; the same result as the
    sequential absorb-and-restart rule over pairs with ratio >= threshold."""
    spark = counts.sparkSession
    # The table is small in bytes but every row costs ratio computations, so it
    # is spread over all cores explicitly (a fixed count is not coalesced away).
    nodes = (counts.select(F.col(text).alias("s"), F.col("n").cast("bigint").alias("n"))
             .filter(F.col("s").isNotNull())
             .repartition(cpu_partitions(spark), "s"))
    # leader: NULL undecided, True leader, False absorbed (parent set).
    # lparent: for a leader, the earliest later leader that reaches it.
    state = cut_lineage(nodes.select("s", "n", F.lit(None).cast("boolean").alias("leader"),
                              F.lit(None).cast("string").alias("parent"),
                              F.lit(None).cast("string").alias("lparent")))
    while True:
        head = (state.filter(F.col("leader").isNull())
                .orderBy(F.desc("n"), F.asc("s")).limit(block)
                .select("s", (-F.col("n")).alias("neg_n")))
        # One bounded block (at most ``block`` rows) comes back to the driver.
        block_rows = (head.withColumn("g", F.lit(0)).groupBy("g").applyInPandas(
            _resolve_block(threshold),
            "s string, neg_n bigint, parent string, lparent string, leader boolean").collect())
        if not block_rows:
            break
        new_leaders = [r.s for r in sorted(block_rows, key=lambda r: (r.neg_n, r.s)) if r.leader]
        resolved = spark.createDataFrame(
            [(r.s, r.parent, r.lparent, r.leader) for r in block_rows],
            "s string, parent string, lparent string, leader boolean")
        upd = resolved.select("s", F.col("leader").alias("l2"), F.col("parent").alias("p2"),
                              F.col("lparent").alias("lp2"), F.lit(True).alias("in_block"))
        # The block is bounded by ``block`` rows: broadcasting it keeps the
        # state's partitioning, so the ratio pass below runs on every core.
        state = state.join(F.broadcast(upd), "s", "left")
        reach = _first_reaching(new_leaders, threshold)
        in_block = F.coalesce(F.col("in_block"), F.lit(False))
        undecided = F.col("leader").isNull() & ~in_block
        open_leader = F.coalesce(F.col("leader"), F.lit(False)) & F.col("lparent").isNull() & ~in_block
        state = state.withColumn("hit", reach(F.when(undecided | open_leader, F.col("s"))))
        state = cut_lineage(state.select(
            "s", "n",
            F.when(in_block, F.col("l2"))
             .when(undecided & F.col("hit").isNotNull(), F.lit(False))
             .otherwise(F.col("leader")).alias("leader"),
            F.when(in_block, F.col("p2"))
             .when(undecided, F.col("hit")).otherwise(F.col("parent")).alias("parent"),
            F.when(in_block, F.col("lp2"))
             .when(open_leader, F.col("hit")).otherwise(F.col("lparent")).alias("lparent")))

    ptr = cut_lineage(state.select("s", "n", F.coalesce("parent", "lparent", "s").alias("root")))
    while True:
        nxt = (ptr.alias("x").join(ptr.select(F.col("s").alias("r"), F.col("root").alias("rr")),
                                   F.col("x.root") == F.col("r"), "left")
               .select("s", "n", F.coalesce("rr", "root").alias("root"),
                       F.coalesce(F.col("rr") != F.col("root"), F.lit(False)).alias("moved")))
        nxt = cut_lineage(nxt)
        ptr = nxt.drop("moved")
        if nxt.filter("moved").isEmpty():
            break
    return ptr.select(F.col("s").alias(text), "n", F.col("root").alias("leader"))
