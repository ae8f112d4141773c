"""A uniform shuffle of rows into shards of exact sizes.

Which row goes where is settled by counts before anything moves. The table is cut into blocks of rows. A
communication matrix tells how many rows of each block go to each shard: its row sums are the sizes of the
blocks, its column sums those of the shards, and its cells follow the hypergeometric law that a uniform
permutation of all rows would give them. Every block then deals its rows, in random order, to the shards as the
matrix says, and every shard puts what it received into random order. Any arrangement of the rows is as likely
as any other, no shard is a row too large, and no task sees more than a block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.staging import stage
from logsieve.sources.tables import read_table

SHARDS = 16
BLOCK_BITS = 16     # rows of a block: 65,536 at most; more, once that would make over 65,536 blocks
WIDTH = 9           # standard deviations to either side of the mean that a draw looks at


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def _log_factorial(x: Column) -> Column:
    """ln(x!): a table below 16, Stirling's series from there on (wrong by 2e-12 at most, or by rounding)."""
    small = F.array(*[F.lit(math.lgamma(i + 1)) for i in range(16)])
    series = (x + 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5)
    return F.when(x < 16, F.get(small, x.cast("int"))).otherwise(series)


def hypergeometric(pool: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many marked items are among ``drawn`` ones, taken at random from ``pool`` items of which ``marked`` are marked.

    ``u`` is a uniform number from 0 to 1: the draw is the first count whose
    cumulated probability exceeds it.
    """
    mean = drawn / F.greatest(pool, F.lit(1)) * marked
    spread = F.sqrt(mean * (pool - marked) / F.greatest(pool, F.lit(1)) * (pool - drawn) / F.greatest(pool - 1, F.lit(1)))
    least = F.greatest(F.lit(0), drawn - (pool - marked), F.floor(mean - WIDTH * spread - 3))
    given = F.struct(*[c.cast("double").alias(n) for n, c in {
        "pool": pool, "marked": marked, "drawn": drawn, "most": F.least(drawn, marked), "k": least, "steps": 2 * WIDTH * spread + 6}.items()])
    fixed = ["pool", "marked", "drawn", "most"]

    def invert(g: Column) -> Column:
        others = g.pool - g.marked
        above = [_log_factorial(x) for x in (g.marked, others, g.drawn, g.pool - g.drawn)]
        below = [_log_factorial(x) for x in (g.pool, g.k, g.marked - g.k, g.drawn - g.k, others - g.drawn + g.k)]
        probability = F.exp(sum(above[1:], above[0]) - sum(below[1:], below[0]))

        def step(a: Column, _: Column) -> Column:
            ratio = (a.marked - a.k) * (a.drawn - a.k) / ((a.k + 1) * (a.pool - a.marked - a.drawn + a.k + 1))
            onwards = F.struct(*[a[c].alias(c) for c in fixed], (a.k + 1).alias("k"), (a.p * ratio).alias("p"), (a.u - a.p).alias("u"))
            return F.when((a.u < a.p) | (a.k >= a.most), a).otherwise(onwards)

        start = F.struct(*[g[c].alias(c) for c in [*fixed, "k"]], probability.alias("p"), u.alias("u"))
        return F.aggregate(F.sequence(F.lit(1), F.ceil(g.steps).cast("int")), start, step, lambda a: a.k.cast("long"))

    return F.get(F.transform(F.array(given), invert), F.lit(0))


def _uniform(*of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0 ** -53)


def communication_matrix(blocks: DataFrame, sizes: list[int], seed: int = 0) -> DataFrame:
    """(block, counts): how many of each block's rows go to each shard.

    ``blocks`` has a row (block, n) a block; ``sizes`` are the shards' sizes and
    add up to all n. The blocks are halved again and again, and each time the
    rows that a shard takes from both halves are drawn for the first of them.
    """
    n_blocks = blocks.count()
    nodes = blocks.agg(F.sort_array(F.collect_list(F.struct("block", "n"))).alias("blocks")).where(F.size("blocks") > 0)
    nodes = nodes.withColumn("take", F.array(*[F.lit(n).cast("long") for n in sizes]))
    levels = max(n_blocks - 1, 0).bit_length()
    for level in range(levels):
        if level == levels // 2 and level > 2:  # from here on there is work for many tasks
            nodes = nodes.repartition(2 * blocks.sparkSession.sparkContext.defaultParallelism, F.get("blocks", F.lit(0)))
        half = F.floor(F.size("blocks") / 2).cast("int")
        nodes = nodes.withColumns({"left": F.slice("blocks", F.lit(1), half), "right": F.slice("blocks", half + 1, F.size("blocks"))})
        size = _total(F.transform("left", lambda b: b.n))

        def draw(a: Column, marked: Column) -> Column:
            u = _uniform(F.lit(seed), F.get("blocks", F.lit(0)).block, F.lit(level), F.size(a.out))
            return F.struct((a.pool - marked).alias("pool"), F.array_append(a.out, hypergeometric(a.pool, marked, size - _total(a.out), u)).alias("out"))

        first = F.struct(_total(F.col("take")).alias("pool"), F.array().cast("array<bigint>").alias("out"))
        nodes = nodes.withColumn("first", F.aggregate("take", first, draw, lambda a: a.out))
        both = F.array(F.struct(F.col("left").alias("blocks"), F.col("first").alias("take")),
                       F.struct(F.col("right").alias("blocks"), F.zip_with("take", "first", lambda t, f: t - f).alias("take")))
        nodes = nodes.select(F.inline(F.filter(both, lambda x: F.size(x.blocks) > 0)))
    return nodes.select(F.get("blocks", F.lit(0)).block.alias("block"), F.col("take").alias("counts"))


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0, block_bits: int = BLOCK_BITS) -> DataFrame:
    """All rows, with their ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard) in a uniform shuffle.

    Shard sizes differ by one row at most, the first shards being the larger
    ones. Equal rows are dealt like any others, and no column decides where a
    row goes, so nulls of any kind do no harm; without rows there is no result.
    Columns named ``shard`` and ``slot`` are replaced. The same partitions of
    rows and the same seed give the same shuffle.
    """
    packed = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    # The place of a row is written down with it, so that a repeated task deals it the same way.
    placed = stage(rows.select(packed.alias("row"), F.monotonically_increasing_id().alias("at")), "shard-rows")
    total = placed.count()
    bits = max(block_bits, (total >> 16).bit_length())
    places = placed.select("at", F.shiftright("at", bits).alias("block"))
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(places.groupBy("block").agg(F.count("*").alias("n")), sizes, seed)
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda i: _total(F.slice("counts", F.lit(1), i)))
    within = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), F.lit("out"), "at"), "at")
    dealt = (places.withColumn("rank", F.row_number().over(within) - 1)
             .join(stage(matrix.select("block", ends.alias("ends")), "shard-matrix"), "block")
             .select("at", F.size(F.filter("ends", lambda end: end <= F.col("rank"))).alias("shard")))
    # The random order of a shard is cut into bins, so that no task has to sort a whole shard.
    bins = (sizes[0] >> bits) + 1
    key = F.xxhash64(F.lit(seed), F.lit("in"), "at")
    dealt = stage(dealt.withColumns({"key": key, "bin": F.floor(_uniform(key) * bins).cast("int")}), "shard-deal")
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "bin").agg(F.count("*").alias("n"))
               .select("shard", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    order = Window.partitionBy("shard", "bin").orderBy("key", "at")
    slots = (dealt.withColumn("place", F.row_number().over(order) - 1).join(offsets, ["shard", "bin"])
             .select("at", "shard", (F.col("place") + F.col("offset")).alias("slot")))
    return placed.join(slots, "at").select("row.*", "shard", "slot")


def write_shards(rows: DataFrame, path: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write the shuffled rows to a new folder ``path``, one subfolder ``shard=N`` a shard.

    The files of a shard, by name, and the rows in them stand in the order of their slots.
    """
    (shuffle_into_shards(rows, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a uniform shuffle into 16 shards, with its size and the checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
                                            F.lit(None).cast("int").alias("grown_shard"))
