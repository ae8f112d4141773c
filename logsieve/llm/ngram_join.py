"""Exact similarity join of texts by the Jaccard distance of their word 5-grams.

The Jaccard distance is a metric, and a document lies as near to a one-shingle
set as can be when it holds that shingle. Shingles therefore serve as the first
pivots: a document belongs to the region of its first shingle in a fixed order,
and, since a linked document may lack some of its shingles, a window copies it
into the regions of the next ones too. Two linked documents always share a
region. Shingles that many documents hold come last in the order, which keeps
the regions small.

Regions of a few documents are compared pair by pair. In larger ones documents
are pivots: one is compared with its whole region, what lies within the link
distance of it joins its component, and only documents that are still apart
become the next pivots. A region is settled when all its documents have been
pivots or are connected, so large groups of near copies cost one comparison a
document, and no link between components is missed. Copies of a text are often
nearer to it than to each other, so the first pivot is the document that shares
its regions with the most others.

The symmetric difference of two sets bounds their distance. Short parity
sketches give a lower bound of it, which rules out nearly all far pairs of short
texts. The bound never exceeds the bits of a sketch, so long texts that are still
in question also have longer sketches, in proportion to their sets. Only the sets
of pairs that may link after that are moved and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.components import connected_components
from logsieve.llm.frequent import most_frequent
from logsieve.llm.staging import discard, stage
from logsieve.llm.words import batch_slices, gram_hashes, word_hashes
from logsieve.sources.tables import read_table

SHINGLE = 5
PERCENT = 75            # least similarity of a link
COMMON = 1 << 19        # common shingles that all tasks know, at most
SMALL_REGION = 8        # documents that are compared pair by pair
SKETCH = 1024           # bits that stand for a set when far pairs are ruled out
SLICE = 1024            # members of a region that are compared in one group, about
BITMAP = 19             # 2**19 words of 64 bits tell which texts to read again
GROWTH = 16             # how many times more pivots each pass takes


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words is one shingle, one without words none."""
    rows, words = word_hashes(texts)
    n = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(n) - n
    grams = gram_hashes(words, size)
    for a, count in zip(first.tolist(), n.tolist()):
        if count >= size:
            yield np.unique(grams[a:a + count - size + 1])
        else:
            yield gram_hashes(words[a:a + count], count) if count else grams[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    return int(gram_hashes(np.array([shingles.sum(dtype=np.uint64), len(shingles)], np.uint64), 2).view(np.int64)[0])


def _map_sets(docs: DataFrame, work, schema: str, most: int = 1 << 21) -> DataFrame:
    """Runs ``work(batch, sets)`` over slices of the documents (_id, _text)."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for part in batch_slices(batch, "_text", most):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in work(part, list(shingle_sets(part.column("_text"))))], names)

    return docs.mapInArrow(run, schema)


def _distinct(sets: list[np.ndarray]) -> dict[int, np.ndarray]:
    return {set_id(s): s for s in sets if len(s)}


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)


def _common_shingles(docs: DataFrame, most: int) -> np.ndarray:
    """The shingles that most texts hold, sorted.

    Only shingles that meet again within a slice of a task are counted, which
    finds every one that more texts hold than there are slices.
    """
    def repeated(_, sets):
        found, n = np.unique(_flat(list(_distinct(sets).values())), return_counts=True)
        return found[n > 1].view(np.int64), n[n > 1]

    counts = stage(_map_sets(docs, repeated, "key long, n long", 1 << 22).groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > SMALL_REGION), "shingle-counts")
    return np.sort(most_frequent(counts, most)[2]["key"].to_numpy().view(np.uint64))


def _is_in(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values if len(table) else np.zeros(len(values), bool)


def leading_shingles(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles whose regions the set is copied into, which of them are common): the first ones in the fixed order."""
    wanted = len(shingles) - -(-percent * len(shingles) // 100) + 1
    for most in (2 * wanted, len(shingles)):
        head = shingles[:most]
        late = _is_in(common, head)
        if len(head) - late.sum() >= wanted:
            return head[~late][:wanted], np.zeros(wanted, bool)
    return np.concatenate([head[~late], head[late]])[:wanted], np.arange(wanted) >= len(head) - late.sum()


def _can_link(n, room, other_n, other_room, percent: int, least=np.minimum):
    """Whether two members of a region can be similar enough, if its shingle is the first one that they share.

    ``room`` counts a set's shingles from that one on. (If they share an earlier
    one, that one's region brings them together.)
    """
    return least(room, other_room) * (100 + percent) >= (n + other_n) * percent


def _regions(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """Rows (key, a, n, room, b): pairs (a, b) to compare, and where b is null the members a of a larger region."""
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def leading(_, sets):
        keys, late, ids, sizes, room = [], [], [], [], []
        for i, s in _distinct(sets).items():
            key, is_late = leading_shingles(s, sent.value, percent)
            keys.append(key)
            late.append(is_late)
            ids.append(i)
            sizes.append(len(s))
            room.append(len(s) - np.arange(len(key)))
        n = [len(k) for k in keys]
        return (_flat(keys).view(np.int64), np.repeat(np.array(ids, np.int64), n), np.repeat(np.array(sizes, np.int64), n),
                np.concatenate([np.zeros(0, np.int64), *room]), np.concatenate([np.zeros(0, bool), *late]))

    def split(batches):
        rows = []
        for batch in batches:
            late = batch.column("late").to_numpy(zero_copy_only=False)
            columns = [batch.column(c).to_numpy() for c in ("key", "a", "n", "room")]
            if late.any():  # a large region for certain
                yield members(*[c[late] for c in columns])
            rows.append([c[~late] for c in columns])
        if not rows:
            return
        key, a, n, room = map(np.concatenate, zip(*rows))
        rows.clear()
        order = np.lexsort((a, key))
        key, a, n, room = key[order], a[order], n[order], room[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (a[1:] != a[:-1])
        key, a, n, room = key[new], a[new], n[new], room[new]
        if not len(key):
            return
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.repeat(np.diff(np.append(starts, len(key))), np.diff(np.append(starts, len(key))))
        large = size > SMALL_REGION
        yield members(key[large], a[large], n[large], room[large])
        pairs = [np.zeros((2, 0), np.int64)]
        for d in range(1, SMALL_REGION):
            i = np.flatnonzero((key[:-d] == key[d:]) & ~large[d:]) if len(key) > d else np.zeros(0, np.int64)
            i = i[_can_link(n[i], room[i], n[i + d], room[i + d], percent)]
            pairs.append(np.stack([a[i], a[i + d]]))
        pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
        nothing = pa.nulls(pairs.shape[1], pa.int64())
        yield pa.RecordBatch.from_arrays([nothing, pa.array(pairs[0]), nothing, nothing, pa.array(pairs[1])], names)

    names = ["key", "a", "n", "room", "b"]

    def members(*columns):
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(columns[0]), pa.int64())], names)

    # Members of regions known to be large need not meet in one task.
    spread = F.when(F.col("late"), F.pmod("a", F.lit(1024))).otherwise(0)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_map_sets(docs, leading, "key long, a long, n long, room long, late boolean").repartition(parts, "key", spread)
            .mapInArrow(split, "key long, a long, n long, room long, b long"))


def _merge_equal_regions(regions: DataFrame) -> DataFrame:
    """One region for all that have the same members, with the most room that any of them leaves.

    Near copies share most of their shingles, so the same group fills many
    regions. ``met`` adds up the members of the regions that became one.
    """
    regions = regions.groupBy("key", "a").agg(F.max("n").alias("n"), F.max("room").alias("room"))
    members = regions.groupBy("key").agg(F.xxhash64(F.count("*"), F.sum(F.xxhash64("a").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("a", F.lit(1)))).alias("same"), F.count("*").alias("members"))
    return (regions.join(members, "key").groupBy(F.col("same").alias("key"), "a")
            .agg(F.max("room").alias("room"), F.sum("members").alias("met")))


def _may_link(n, sketch, other_n, other_sketch, percent: int):
    """False only if the sketches prove that two sets are too far apart.

    Every shingle that only one of the sets holds flips one bit, so at least as
    many shingles differ as bits do.
    """
    differ = sum(F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH // 64))
    return differ * (100 + percent) <= (n + other_n) * (100 - percent)


def _near_pairs(pairs: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the longer sketches of large sets do not prove to be too far apart either."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    large = (named.where(F.size("long_sketch") > 0).join(ids, "set", "left_semi")
             .groupBy("set").agg(F.first("n_shingles").alias("n"), F.first("long_sketch").alias("sketch")))
    one, other = (large.select(F.col("set").alias(c), F.col("n").alias(f"n{c}"), F.col("sketch").alias(f"s{c}")) for c in ("a", "b"))
    size = F.least(F.array_size("sa"), F.array_size("sb"))

    def folded(sketch):  # a sketch of half the bits is the parity of both halves
        halves = F.zip_with(F.slice(sketch, 1, size), F.slice(sketch, size + 1, size), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.array_size(sketch) == 2 * size, halves).when(F.array_size(sketch) == size, F.col(sketch))

    differ = F.aggregate(F.zip_with(folded("sa"), folded("sb"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0).cast("long"), lambda total, n: total + n)
    far = differ * (100 + percent) > (F.col("na") + F.col("nb")) * (100 - percent)
    return pairs.join(one, "a", "left").join(other, "b", "left").where(~F.coalesce(far, F.lit(False))).select("a", "b")


def _links(tests: DataFrame, docs: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. ``tests`` is a stored table of pairs, which is deleted.

    Only the texts of these pairs are read again. They are picked out where Spark
    reads them, by a bitmap of fixed size, so no text is shuffled; the few others
    that it lets through match no pair.
    """
    pairs = stage(_near_pairs(tests, named, percent), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    hashes = named.join(ids, "set", "left_semi").groupBy("set").agg(F.min("_id").alias("holder")).select(F.xxhash64("holder").alias("h"))
    marks = hashes.groupBy(F.shiftrightunsigned("h", 64 - BITMAP).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(h & 63)))").alias("bits")).toArrow()
    words = np.zeros(1 << BITMAP, np.uint64)
    words[marks["word"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def pick(batches):
        for batch in batches:
            h = batch.column("_h").to_numpy().view(np.uint64)
            marked = sent.value[h >> np.uint64(64 - BITMAP)] >> (h & np.uint64(63)) & np.uint64(1)
            yield batch.filter(pa.array(marked == 1)).select(["_text"])

    texts = docs.select("_text", F.xxhash64("_id").alias("_h")).mapInArrow(pick, "_text string")
    sets = stage(_map_sets(texts, lambda _, sets: _set_columns(sets), "id long, shingles array<long>").dropDuplicates(["id"]), "sets")
    shared = F.size(F.array_intersect("sa", "sb"))
    others = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")).join(pairs.select("b"), "b", "left_semi")
    links = stage(pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(others, "b")
                  .where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent).select("a", "b"), "links")
    for table in (tests, pairs, sets):
        discard(table)
    return links


def _pivot_tests(here: DataFrame, pivots: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(pairs of a pivot and a member of its region that may link, the members that have yet to be pivots).

    ``here`` has the members of each region with their components. Members of a
    region's largest component need not be pivots, since all others meet them.
    About ``pivots`` of the others are taken, first of all the one with the most
    ``weight`` in the smallest components. Members are compared in slices, so that
    a large region keeps many tasks busy.
    """
    # Of equal components the lightest is the main one, and the heaviest gives the pivot: they are never the same.
    by_size = F.struct("size", -F.col("top.weight"), "component")
    open_regions = (here.groupBy("key", "component").agg(F.count("*").alias("size"), F.max(F.struct("weight", "a")).alias("top")).groupBy("key")
                    .agg(F.max_by("component", by_size).alias("main"), F.min_by("top.a", by_size).alias("first"),
                         F.sum("size").alias("members"), F.max("size").alias("largest"), F.count("*").alias("parts"))
                    .where("parts > 1").withColumn("slices", F.expr(f"members div {SLICE} + 1")))
    chosen = (F.col("component") != F.col("main")) & (
        (F.col("a") == F.col("first")) | (F.pmod(F.xxhash64("a"), F.col("members") - F.col("largest")) < pivots - 1))
    here = stage(here.join(open_regions, "key").withColumn("pivot", chosen).withColumn("slice", F.pmod(F.xxhash64("a", F.lit(1)), "slices"))
                 .select("key", "a", "n", "room", "weight", "sketch", "component", "pivot", "slice", "slices"), "regions")
    pivot = here.where("pivot").select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), F.col("a").alias("b"), F.col("n").alias("nb"),
                                       F.col("room").alias("rb"), F.col("sketch").alias("sb"), F.col("component").alias("cb"))
    near = (_can_link(F.col("n"), F.col("room"), F.col("nb"), F.col("rb"), percent, F.least)
            & _may_link(F.col("n"), F.col("sketch"), F.col("nb"), F.col("sb"), percent))
    tests = here.join(pivot, ["key", "slice"]).where((F.col("component") != F.col("cb")) & near)
    swap = F.col("pivot") & (F.col("a") > F.col("b"))  # two pivots meet twice
    return tests.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b")), here


def join_similar(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = PERCENT,
                 common: int = COMMON) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Texts link when their sets of distinct word 5-grams (A-Z as a-z, words
    between white space) are at least ``percent`` similar, that is, 100 times
    the intersection is no less than ``percent`` times the union. A text of
    fewer than five words is one shingle. ``component_id`` is the smallest id
    that links lead to. Null texts and those without words have no shingles and
    link with nothing. Repeated rows stay.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("string").alias("_text"))
    kind = dict(docs.dtypes)["_id"]
    named = stage(_map_sets(docs, lambda part, sets: (part.column("_id"), [set_id(s) for s in sets], [len(s) for s in sets],
                                                      _sketches(sets, [SKETCH] * len(sets)), _sketches(sets, map(_long_sketch, sets))),
                            f"_id {kind}, set long, n_shingles long, sketch array<long>, long_sketch array<long>"), "shingle-sets")
    found = stage(_regions(docs, _common_shingles(docs, common), percent), "regions")
    sketches = named.groupBy("set").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    one, other = (sketches.select(F.col("set").alias(c), F.struct("n", "sketch").alias(f"of_{c}")) for c in ("a", "b"))
    tests = (found.where("b is not null").select("a", "b").distinct().join(one, "a").join(other, "b")
             .where(_may_link(F.col("of_a.n"), F.col("of_a.sketch"), F.col("of_b.n"), F.col("of_b.sketch"), percent)).select("a", "b"))
    regions = stage(_merge_equal_regions(found.where("b is null")), "regions")
    weights = regions.groupBy("a").agg(F.sum("met").alias("weight"))
    about = weights.join(sketches.withColumnRenamed("set", "a"), "a")
    here = regions.join(about, "a").select("key", "a", "n", "room", "weight", "sketch", F.col("a").alias("component"))

    pivots, last = 1, regions
    component = links = None
    while True:
        more, here = _pivot_tests(here, pivots, percent)
        discard(last)
        if links is not None and here.isEmpty():
            break  # every region is settled: its documents were all pivots or are connected
        tests = stage((more if links is not None else tests.unionByName(more)).distinct(), "pairs")
        new = _links(tests, docs, named, percent)
        links = new if component is None else new.unionByName(component.select(F.col("id").alias("a"), F.col("component").alias("b")))
        component = connected_components(links)
        # A pivot has met its whole region.
        last, here = here, (here.where("not pivot").select("key", "a", "n", "room", "weight", "sketch").join(component, F.col("a") == component["id"], "left")
                            .select("key", "a", "n", "room", "weight", "sketch", F.coalesce("component", "a").alias("component")))
        pivots *= GROWTH
    whole = (named.join(component, named["set"] == component["id"], "left")
             .select("_id", "n_shingles", F.coalesce("component", "set").alias("component")))
    least = whole.where("n_shingles > 0").groupBy("component").agg(F.min("_id").alias("component_id"))
    return (whole.join(least, "component", "left")
            .select(F.col("_id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id")))


def _long_sketch(shingles: np.ndarray) -> int:
    """Bits of a set's longer sketch: a power of two that is no less than its size, or 0 where the short sketch has as many."""
    return 1 << (len(shingles) - 1).bit_length() if len(shingles) > SKETCH else 0


def _sketches(sets: list[np.ndarray], sizes: Iterable[int]) -> pa.Array:
    """For each set, the parity of its shingles in each of so many classes, as 64-bit words."""
    words = [np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2 == 1).view(np.int64) if bits else np.zeros(0, np.int64)
             for s, bits in zip(sets, sizes)]
    ends = np.cumsum([0, *map(len, words)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *words])))


def _set_columns(sets: list[np.ndarray]) -> tuple[list[int], pa.Array]:
    found = _distinct(sets)
    ends = np.cumsum([0, *map(len, found.values())]).astype(np.int32)
    return list(found), pa.ListArray.from_arrays(pa.array(ends), pa.array(_flat(list(found.values())).view(np.int64)))


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return join_similar(read_table(spark, folder, "documents").select("doc_id", "text"))
