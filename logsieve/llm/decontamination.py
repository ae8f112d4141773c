"""Finding benchmark passages in documents by winnowing.

A window is a run of ten words of a benchmark item (or all of a shorter item).
Instead of looking up every window of every document, each window of m words is
reduced to the smallest hash of the shorter word k-grams inside it. Equal
windows have equal smallest hashes, so a document window whose smallest hash no
benchmark window has can be passed over, and no shared window is missed. Where
a fingerprint agrees, the hit is extended to the full windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.staging import stage
from logsieve.llm.words import ALPHANUMERIC, batch_slices, gram_hashes, word_hashes
from logsieve.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 1 << 22   # benchmark words that a task holds at once

SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def smallest_grams(words: np.ndarray, m: int) -> np.ndarray:
    """For each window of m words: the smallest hash of the k-grams in it, with k about m / 2."""
    k = (m + 1) // 2
    least, width, wanted = gram_hashes(words, k), 1, m - k + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which values are in the sorted table, where)."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (n[0] numbers), first[1], ... and so on."""
    ends = np.cumsum(n)
    return np.arange(ends[-1] if len(n) else 0) + np.repeat(first - (ends - n), n)


class WindowIndex:
    """The windows of a block of benchmark items, by window length."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int = WINDOW):
        self.ids = np.array(sorted(set(ids)), object)
        number = np.searchsorted(self.ids, np.array(ids, object)) if ids else np.zeros(0, np.int64)
        rows, words = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        sizes = np.minimum(np.bincount(rows, minlength=len(texts)), window)
        self.tables = {}
        for m in np.unique(sizes[sizes > 0]).tolist():
            if len(words) < m:
                continue
            same = np.flatnonzero((rows[:len(rows) - m + 1] == rows[m - 1:]) & (sizes[rows[:len(rows) - m + 1]] == m))
            grams, items = gram_hashes(words, m)[same], number[rows[same]]
            order = np.lexsort((items, grams))
            windows, first, n = np.unique(grams[order], return_index=True, return_counts=True)
            self.tables[m] = (np.unique(smallest_grams(words, m)[same]), windows, first, n, items[order])

    def hits(self, rows: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(window length, places of its occurrences, then rows and items that have one in common)."""
        for m, (fingerprints, windows, first, n, items) in self.tables.items():
            least = smallest_grams(words, m)
            if not len(least):
                continue
            # Neighbouring windows mostly share their smallest hash: look each run up once.
            runs = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            known, _ = _lookup(fingerprints, least[runs])
            length = np.diff(np.append(runs, len(least)))
            at = _ranges(runs[known], length[known])
            at = at[rows[at] == rows[at + m - 1]]
            if not len(at):
                continue
            grams = gram_hashes(words[at[:, None] + np.arange(m)].T, m)[0]
            found, where = _lookup(windows, grams)
            at, where = at[found], where[found]
            pairs = np.unique(np.stack([rows[at].astype(np.int64), where]), axis=1)
            row, item = np.repeat(pairs[0], n[pairs[1]]), items[_ranges(first[pairs[1]], n[pairs[1]])]
            yield m, at, row, item

    def match(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Adds this block's hits to those that the columns ``spans`` and ``items`` hold already."""
        rows, words = word_hashes(batch.column("_text"), ALPHANUMERIC)
        size = np.bincount(rows, minlength=batch.num_rows)
        begins = np.cumsum(size) - size
        depth = np.zeros(len(words) + 1, np.int64)
        old = batch.column("spans")
        if len(old.flatten()):
            base = begins[np.repeat(np.arange(batch.num_rows), np.diff(old.offsets.to_numpy()))]
            span = old.flatten()
            np.add.at(depth, base + span.field("first").to_numpy(), 1)
            np.add.at(depth, base + span.field("end").to_numpy(), -1)
        items = {i: set(x) for i, x in enumerate(batch.column("items").to_pylist()) if x}
        for m, at, row, item in self.hits(rows, words):
            depth[:-1] += np.bincount(at, minlength=len(words))
            depth -= np.bincount(at + m, minlength=len(words) + 1)
            row, item = np.unique(np.stack([row, item]), axis=1)
            for part, i in zip(np.split(item, np.flatnonzero(np.diff(row)) + 1), np.unique(row).tolist()):
                items.setdefault(i, set()).update(self.ids[part])
        hit = np.cumsum(depth)[:-1] > 0
        first = hit.copy()
        first[1:] &= ~hit[:-1] | (rows[1:] != rows[:-1])
        end = hit.copy()
        end[:-1] &= ~hit[1:] | (rows[1:] != rows[:-1])
        first, end = np.flatnonzero(first), np.flatnonzero(end)
        row = rows[first]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))]).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array((first - begins[row]).astype(np.int32)), pa.array((end + 1 - begins[row]).astype(np.int32))],
                                           fields=list(SPANS.value_type))
        new = {"spans": pa.ListArray.from_arrays(pa.array(offsets), spans), "n_words": pa.array(size.astype(np.int64)),
               "n_hit": pa.array(np.bincount(rows[hit], minlength=batch.num_rows).astype(np.int64)),
               "items": pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string()))}
        names = batch.schema.names
        return pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names)


def _blocks(items: DataFrame, window: int, most: int) -> Iterator[WindowIndex]:
    """The benchmark in blocks of bounded size; one empty block if it has no text."""
    ids, texts, size, none = [], [], 0, True
    for row in items.toLocalIterator():
        ids.append(row["_id"])
        texts.append(row["_text"])
        size += len(row["_text"]) // 2 + 1
        if size >= most:
            yield WindowIndex(ids, texts, window)
            ids, texts, size, none = [], [], 0, False
    if ids or none:
        yield WindowIndex(ids, texts, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """(id, n_words, n_hit, spans, items) for every row of ``docs``.

    ``spans`` are the runs of words, as (first, end) word positions, that lie in
    an occurrence of some benchmark window; ``n_hit`` counts their words;
    ``items`` lists the ids of the items with such a window, as sorted strings
    without repeats (``null`` for an item without an id). Texts that are null or
    have no words hit nothing. Repeated rows stay. The benchmark is searched for
    in blocks of ``block_words`` words, each sent to all tasks.
    """
    spark = docs.sparkSession
    items = (benchmark.where(F.length(item_text) > 0)
             .select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("_id"), F.col(item_text).alias("_text")))
    none = F.array()
    found = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("string").alias("_text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"), none.cast("array<struct<first:int,end:int>>").alias("spans"),
                        none.cast("array<string>").alias("items"))
    for i, block in enumerate(_blocks(items, window, block_words)):
        if i:  # one block in a task's memory at a time
            found = stage(found, "passages")
        sent = spark.sparkContext.broadcast(block)

        def match(batches, sent=sent):
            for batch in batches:
                for part in batch_slices(batch, "_text"):
                    yield sent.value.match(part)

        found = found.mapInArrow(match, found.schema)
    return found.select(F.col("_id").alias(id_col), "n_words", "n_hit", "spans", "items")


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stem from benchmark items, and from which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
