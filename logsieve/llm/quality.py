"""Quality classifier: logistic regression on hashed word n-grams.

A text's features are its words and word pairs, hashed into a fixed number of
slots; a run of punctuation is a word of its own, and a word that repeats the
one before counts as the mark "again", so that repetition is seen whatever the
word is. The weights are learned with follow-the-regularised-leader updates,
which keep slots without evidence at exactly zero. A score is one sparse dot
product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from logsieve.llm.words import SYMBOLS, batch_slices, gram_hashes, word_hashes
from logsieve.sources.tables import read_table

SLOT_BITS = 20
AGAIN = np.uint64(1)
FOLDS = 5               # rows whose CRC-32 of the id is divisible by this are held out
SAMPLE = 20_000         # labelled rows that are learned from, at most
PASSES = 3              # over the sample
THRESHOLD = 0.3


@dataclass
class Ftrl:
    """Follow-the-regularised-leader updates for logistic regression (per-coordinate rates)."""

    slots: int = 1 << SLOT_BITS
    alpha: float = 1.0      # learning rate
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.0

    def __post_init__(self):
        self.z = np.zeros(self.slots)
        self.n = np.zeros(self.slots)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: float) -> None:
        """One example: distinct slots, their values, and the label 0 or 1."""
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient ** 2


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every word and word pair. Each text has slot 0 once, so none is without features."""
    rows, words = word_hashes(texts, SYMBOLS, lower=False)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    words = np.where(again, AGAIN, words)
    pairs = gram_hashes(words, 2)
    inside = rows[:len(pairs)] == rows[1:]
    row = np.concatenate([np.arange(len(texts), dtype=np.int32), rows, rows[:len(pairs)][inside]])
    slot = np.concatenate([words, pairs[inside]]) >> np.uint64(64 - SLOT_BITS)
    return row, np.concatenate([np.zeros(len(texts), np.int64), slot.astype(np.int64)])


def _values(rows: np.ndarray, n: int) -> np.ndarray:
    """The value of one occurrence in each text: long and short texts weigh alike."""
    return 10.0 / np.maximum(np.bincount(rows, minlength=n), 1)


def fold(id_col: str, folds: int = FOLDS) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
                  sample: int = SAMPLE) -> np.ndarray:
    """The weight of every slot, learned from at most ``sample`` labelled rows.

    The rows with the smallest id hashes are taken, and learned from in that
    order, so a rerun gives the same weights. Rows whose label is neither 0 nor
    1, and labels without a document, teach nothing.
    """
    order = F.xxhash64(id_col, F.lit(5))
    # A bounded number of ids: safe to send to all tasks.
    chosen = (labels.where(F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("double").alias("_y"), order.alias("_o"))
              .orderBy("_o", "_y").limit(sample))
    examples = docs.select(id_col, F.col(text).cast("string").alias("_text")).join(F.broadcast(chosen), id_col).select("_o", "_y", "_text")

    def features(batches):
        for batch in batches:
            for part in batch_slices(batch, "_text"):
                row, slot = text_features(part.column("_text"))
                key, count = np.unique(row.astype(np.int64) << SLOT_BITS | slot, return_counts=True)
                row, slot = key >> SLOT_BITS, key & ((1 << SLOT_BITS) - 1)
                value = count * 10.0 / np.bincount(row, count, part.num_rows)[row]
                ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_o"), part.column("_y"), pa.ListArray.from_arrays(ends, pa.array(slot.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(value.astype(np.float32)))], ["_o", "_y", "slot", "x"])

    def learn(batches):
        model = Ftrl()
        for batch in batches:
            slots, values = batch.column("slot"), batch.column("x")
            ends, slots, values = slots.offsets.to_numpy(), slots.values.to_numpy(), values.values.to_numpy().astype(float)
            for y, a, b in zip(batch.column("_y").to_pylist(), ends[:-1], ends[1:]):
                model.learn(slots[a:b], values[a:b], y)
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["slot", "weight"])

    # Updates follow one another, so one task makes them, on the bounded sample.
    learned = (examples.mapInArrow(features, "_o long, _y double, slot array<int>, x array<float>")
               .withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
               .repartition(1).sortWithinPartitions("_pass", "_o", "_y").drop("_pass")
               .mapInArrow(learn, "slot long, weight double").toArrow())
    weights = np.zeros(1 << SLOT_BITS)
    weights[learned["slot"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", out: str = "score") -> DataFrame:
    """Adds ``out``: the probability that a text has label 1. Null and empty texts get the score of no words.

    All rows and other columns stay as they are; a column named ``out`` is replaced.
    """
    kept = docs.drop(out)
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    names = [*kept.columns, out]

    def score(batches):
        for batch in batches:
            for part in batch_slices(batch, text):
                row, slot = text_features(part.column(text))
                dot = np.bincount(row, sent.value[slot], part.num_rows) * _values(row, part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(dot, -35, 35))))], names)

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(out, DoubleType())]))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = train_quality(docs, read_table(spark, folder, "labels").where(fold("doc_id") != 0))
    scored = score_quality(docs, weights)
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
