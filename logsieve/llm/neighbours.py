"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every tree gives a vector a long string of sign bits, one for each random
direction. Kept as a sorted array, the strings of a tree form a prefix tree. A
query descends in each tree to the longest prefix that some vector shares with
it; all trees then ascend together, one bit at a time, and hand over the vectors
that share the shorter prefix, until enough candidates are found. Candidates
are compared with the query exactly.

The vectors stay where Spark reads them: each slice of the table has a forest
of its own, all slices answer the query set in blocks, and their best answers
are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.staging import stage
from logsieve.sources.tables import read_table

TREES = 48
BITS = 32
SHARE = 0.35            # of a slice's vectors that are compared with a query, at least
NEAREST = 5
BLOCK_QUERIES = 1 << 15
SLICE_ROWS = 1 << 14    # vectors of one forest
QUERY_STEP = 50


def usable_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(places of the usable vectors, these as float64 rows). All must have the same length."""
    ends = vectors.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(ends)
    values = vectors.values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    whole = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False) & (sizes > 0))
    if not len(whole):
        return whole, np.zeros((0, 0))
    rows = values[ends[whole][:, None] + np.arange(sizes[whole[0]])]
    usable = np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    return whole[usable], rows[usable]


class Forest:
    """The sorted bit strings of some vectors, one array a tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        directions = np.random.default_rng(7).standard_normal((vectors.shape[1], trees * BITS))
        self.directions = directions.reshape(-1, trees, BITS)
        labels = self.labels(vectors)
        self.order = np.argsort(labels, axis=0, kind="stable")
        self.sorted = np.take_along_axis(labels, self.order, axis=0)

    def labels(self, vectors: np.ndarray) -> np.ndarray:
        """One string of BITS sign bits for each vector and tree, as an integer."""
        place = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ self.directions[:, t]) > 0) @ place for t in range(self.directions.shape[1])], axis=1)

    def candidates(self, labels: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query: places of at least ``wanted`` vectors (or all), those with the longest shared prefixes."""
        wanted = min(wanted, len(self.ids))
        spans = np.empty((BITS + 1, 2, *labels.shape), np.int64)
        for bits in range(BITS + 1):  # bits that the trees have ascended from the leaves
            rest = np.uint64((1 << bits) - 1)
            for t in range(labels.shape[1]):
                spans[bits, 0, :, t] = np.searchsorted(self.sorted[:, t], labels[:, t] & ~rest)
                spans[bits, 1, :, t] = np.searchsorted(self.sorted[:, t], labels[:, t] | rest, side="right")
        enough = (spans[:, 1] - spans[:, 0]).sum(axis=2) >= wanted
        for q, bits in enumerate(enough.argmax(axis=0).tolist()):
            while True:
                ranges = zip(range(labels.shape[1]), *spans[bits, :, q].tolist())
                found = np.unique(np.concatenate([self.order[a:b, t] for t, a, b in ranges]))
                if len(found) >= wanted:  # the same vector often comes from several trees
                    break
                bits += 1
            yield found

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, wanted: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, ids, cosines) of the best ``k`` candidates; equal ones in order of their ids."""
        for query_id, query, at in zip(query_ids, queries, self.candidates(self.labels(queries), wanted + 1)):
            at = at[self.ids[at] != query_id]
            # Row sums, unlike a matrix product, give equal vectors equal results.
            cosine = (self.vectors[at] * query).sum(axis=1) / (self.norms[at] * np.sqrt((query * query).sum()))
            best = at[order := np.lexsort((self.ids[at], -cosine))]
            first = np.sort(np.unique(self.ids[best], return_index=True)[1])[:k]
            yield query_id, self.ids[best[first]], cosine[order[first]]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
                       k: int = NEAREST, share: float = SHARE, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Nearness is the cosine in double precision; equal ones rank by id. A query
    is never its own neighbour. Rows that repeat an id count once, with the
    nearer vector (a repeated query id, with its smallest usable one). Rows with a null id,
    and vectors that are null, empty, zero or hold null or non-finite numbers,
    take no part. All vectors must have the same length. ``share`` is the part
    of each slice that is compared exactly: more finds more of the true
    neighbours, and 1 finds all.
    """
    spark = vectors.sparkSession
    kept = lambda df: df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), F.col(vector).alias("_v"))
    finite = F.forall("_v", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    asked = stage(kept(queries).where(finite & F.exists("_v", lambda x: x != 0)).groupBy("_id").agg(F.min("_v").alias("_v")), "queries")
    blocks = -(-asked.count() // block_queries) or 1
    found = None
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        usable, rows = usable_vectors(block["_v"].combine_chunks()) if len(block) else (np.zeros(0, np.int64), np.zeros((0, 0)))
        sent = spark.sparkContext.broadcast((block["_id"].to_numpy()[usable], rows))

        def search(batches, sent=sent):
            query_ids, rows = sent.value
            for ids, vecs in _slices(batches):
                answers = list(Forest(ids, vecs).nearest(query_ids, rows, k, int(share * len(ids)) + k)) if len(query_ids) else []
                if answers:
                    sizes = [len(a[1]) for a in answers]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([a[0] for a in answers], sizes)), pa.array(np.concatenate([a[1] for a in answers])),
                         pa.array(np.concatenate([a[2] for a in answers]))], ["query_id", id_col, "score"])

        part = kept(vectors).mapInArrow(search, f"query_id long, `{id_col}` long, score double")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.groupBy("query_id", id_col).agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a task, in slices of bounded size."""
    ids, rows = [], []
    for batch in batches:
        at, vecs = usable_vectors(batch.column("_v"))
        if len(at):
            ids.append(batch.column("_id").to_numpy()[at])
            rows.append(vecs)
        if sum(map(len, ids)) >= SLICE_ROWS:
            yield np.concatenate(ids), np.concatenate(rows)
            ids, rows = [], []
    if ids:
        yield np.concatenate(ids), np.concatenate(rows)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
