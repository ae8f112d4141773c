"""Scoring texts with a class-based bigram model.

Every word of the corpus belongs to a class. A token's probability is that of its
class after the class before it, times that of the word in its class.

Exchange clustering of the most frequent words gives the classes a start: each
word in turn moves to the class that makes the corpus most likely. Then all words
take part, in sweeps over the corpus: the classes beside each word are counted,
and it takes the class in which these neighbours are most likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.staging import discard, stage
from logsieve.llm.words import batch_slices, word_hashes
from logsieve.sources.tables import read_table

BLOCK_WORDS = 1 << 22   # words that the driver sends at once
BLOCKS_HELD = 12        # blocks that a task looks words up in at once
CLUSTERED = 2048        # most frequent words, which give the classes a start
CLASSES = 64
SWEEPS = 8              # over these words
CORPUS_SWEEPS = 3       # over all words
PSEUDO = 0.1            # count added to every word, and to one unknown word
BACK_OFF = 20.0         # weight of the class's overall share after each class
END = np.uint64(0)      # token after the last word of a text
FOLDS = 10


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, word hash) of all tokens; each text ends with END."""
    rows, words = word_hashes(texts)
    tokens = np.full(len(words) + len(texts), END, np.uint64)
    tokens[np.arange(len(words)) + rows] = words
    return np.repeat(np.arange(len(texts)), np.bincount(rows, minlength=len(texts)) + 1), tokens


class Places:
    """Finds hashes in a sorted table of them. The leading bits of a hash tell where to begin."""

    def __init__(self, table: np.ndarray):
        self.table = table
        bits = max(len(table).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(table, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token in the table, or the table's length if absent."""
        table, last = self.table, len(self.table) - 1
        if last < 0:
            return np.zeros(len(tokens), np.int64)
        at = self.starts[tokens >> self.shift].astype(np.int64)
        behind = np.flatnonzero(table[np.minimum(at, last)] < tokens)
        while len(behind):
            at[behind] += 1
            behind = behind[table[np.minimum(at[behind], last)] < tokens[behind]]
            behind = behind[at[behind] <= last]
        return np.where(table[np.minimum(at, last)] == tokens, at, len(table))


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(each distinct integer, how often it occurs), sorted."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def _count_up(docs: DataFrame, keys, key: str) -> DataFrame:
    """(key, n): how often ``keys(texts)`` gives each integer over all of ``docs``."""
    def count(batches):
        for batch in batches:
            for part in batch_slices(batch, "_text"):
                found, n = tally(keys(part.column("_text")))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], [key, "n"])

    return docs.select("_text").mapInArrow(count, f"{key} long, n long").groupBy(key).agg(F.sum("n").alias("n"))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word, from the counts of word pairs. The last word stands for all others and stays alone.

    A move counts by what it adds to the log-likelihood of the class bigrams.
    """
    m = len(bigrams) - 1
    of = np.append(np.arange(m) % classes, classes)
    one_hot = np.eye(classes + 1)[of]
    pairs = one_hot.T @ bigrams @ one_hot
    f = lambda x: x * np.log(np.maximum(x, 1e-300))
    every = np.arange(classes + 1)
    for _ in range(sweeps):
        moved = 0
        for w in range(m):
            self_pair = bigrams[w, w]
            after = np.bincount(of, bigrams[w], classes + 1)
            before = np.bincount(of, bigrams[:, w], classes + 1)
            a = of[w]
            after[a] -= self_pair
            before[a] -= self_pair
            pairs[a] -= after
            pairs[:, a] -= before
            pairs[a, a] -= self_pair
            now = f(pairs)
            rows, columns = pairs.sum(axis=1), pairs.sum(axis=0)
            gain = ((f(pairs + after) - now).sum(axis=1) + (f(pairs + before[:, None]) - now).sum(axis=0)
                    - f(rows + after.sum() + self_pair) + f(rows) - f(columns + before.sum() + self_pair) + f(columns))
            d = pairs[every, every]
            gain += f(d + after + before + self_pair) - f(d + after) - f(d + before) + f(d)
            b = int(gain[:-1].argmax())
            pairs[b] += after
            pairs[:, b] += before
            pairs[b, b] += self_pair
            of[w] = b
            moved += a != b
        if not moved:
            break
    return of


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, sorted by ``word``, cut only where a word ends."""
    held = []
    for batch in batches:
        words = batch.column("word").to_numpy()
        cut = int(np.searchsorted(words, words[-1])) if len(words) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _read_tokens(docs: DataFrame, words: DataFrame, n_words: int, every: int, finish, schema: str, block_words: int) -> DataFrame:
    """``finish`` of (batch, row of each token, token, its value) over the texts of ``docs``.

    A value is a word's count times ``every`` plus its class, in as few bytes as
    hold all of them; a word that is not in ``words`` has no count and the last
    class. The words are sent to all tasks in blocks of about ``block_words``.
    Only where there are more than ``BLOCKS_HELD`` blocks are the texts stored
    again, with the values found so far.
    """
    blocks = -(-n_words // block_words) or 1

    def send(i):
        block = words.where(F.pmod("word", F.lit(blocks)) == i).select("word", (F.col("n") * every + F.col("class")).alias("value")).toArrow()
        hashes = block["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        known = np.append(block["value"].to_numpy()[order], every - 1)
        known = known.astype(np.min_scalar_type(known.max()))
        hashes = hashes[order]
        del block, order    # the driver need not hold them while it sends the rest
        return docs.sparkSession.sparkContext.broadcast((hashes, known))

    docs = docs.withColumn("_values", F.array().cast("array<long>"))
    for first in range(0, blocks, BLOCKS_HELD):
        sent = [send(i) for i in range(first, min(first + BLOCKS_HELD, blocks))]

        def look_up(batches, sent=sent, first=first):
            tables = [(Places(hashes), known) for hashes, known in (block.value for block in sent)]
            kind = np.result_type(*(known for _, known in tables))
            for batch in batches:
                for part in batch_slices(batch, "_text"):
                    row, tokens = tokens_of(part.column("_text"))
                    if blocks == 1:
                        places, known = tables[0]
                        yield part, row, tokens, known[places.find(tokens)]
                        continue
                    values = part.column("_values").flatten().to_numpy().copy() if first else np.full(len(tokens), every - 1, kind)
                    block_of = tokens.view(np.int64) % blocks
                    for i, (places, known) in enumerate(tables, first):
                        here = np.flatnonzero(block_of == i)
                        values[here] = known[places.find(tokens[here])]
                    yield part, row, tokens, values

        def keep(batches, look_up=look_up):
            for part, row, _, values in look_up(batches):
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows))).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([found if c == "_values" else part.column(c) for c in part.schema.names], part.schema.names)

        if first + BLOCKS_HELD < blocks:
            before, docs = docs, stage(docs.mapInArrow(keep, docs.schema), "word-values")
            if first:
                discard(before)
    return docs.mapInArrow(lambda batches: finish(look_up(batches)), schema)


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    """The sums of rows (pair, n), of which there are at most ``size`` squared, as a square table."""
    counted = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return table.reshape(size, size)


def _sweep(docs: DataFrame, words: DataFrame, n_words: int, every: int, block_words: int) -> DataFrame:
    """(word, n, class) with the class that suits each word's neighbours best, given the present classes."""
    sides = 2 * every   # a neighbour is a class before the word, or ``every`` plus one after it

    def neighbours(parts):
        for _, _, tokens, values in parts:
            found = tally(tokens)[0]
            at = Places(found).find(tokens)
            of = np.empty(len(found), np.int64)
            of[at] = values
            # A slice ends with END, which also stands before its first word.
            at *= sides
            keys, n = tally(np.concatenate([at + np.roll(values, 1), at + every + np.roll(values, -1)]))
            ends = np.searchsorted(keys, np.arange(len(found) + 1) * sides)
            # As bytes, because Spark copies lists number by number.
            near = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(ends * 8), pa.py_buffer(n * sides + keys % sides)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(of), near.cast(pa.binary())], ["word", "class", "near"])

    def total(batches):
        for table in _grouped(batches):
            word, near = table["word"].to_numpy(), table["near"].cast(pa.large_binary()).combine_chunks()
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
            at = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
            ends = np.frombuffer(near.buffers()[1], np.int64)[near.offset:near.offset + len(near) + 1]
            n, side = np.divmod(np.frombuffer(near.buffers()[2], np.int64, (ends[-1] - ends[0]) // 8, ends[0]), sides)
            at = np.repeat(at, np.diff(ends) // 8)
            counts = np.bincount(at * sides + side, n, len(first) * sides).astype(np.int64)
            keys = np.flatnonzero(counts)
            ends = np.searchsorted(keys, np.arange(len(first) + 1) * sides).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(table["class"].to_numpy()[first]),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(counts[keys] * sides + keys % sides))], ["word", "class", "near"])

    def class_pairs(batches):
        for batch in batches:
            near = batch.column("near")
            of = np.repeat(batch.column("class").to_numpy(), np.diff(near.offsets.to_numpy()))
            n, side = np.divmod(near.flatten().to_numpy(), sides)
            before = side < every
            table = np.bincount(side[before] * every + of[before], n[before], every * every).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(table)), pa.array(table[table > 0])], ["pair", "n"])

    found = _read_tokens(docs, words.withColumn("n", F.lit(0)), n_words, every, neighbours, "word long, class long, near binary", block_words)
    near = stage(found.repartition("word").sortWithinPartitions("word").mapInArrow(total, "word long, class long, near array<long>"), "word-neighbours")
    after = _matrix(near.mapInArrow(class_pairs, "pair long, n long"), every)
    beside = np.stack([after.T, after], axis=1)     # by class: what stands before it, and after it
    share = beside.sum(axis=0) / max(after.sum(), 1)
    with np.errstate(divide="ignore"):
        logs = np.log((beside + BACK_OFF * share) / (beside.sum(axis=2, keepdims=True) + BACK_OFF))
    # Neighbours of a class that never occurs do not occur either.
    logs = np.where(np.isfinite(logs), logs, 0).reshape(every, sides)[:-1]

    def choose(batches):
        for batch in batches:
            near = batch.column("near")
            at = np.repeat(np.arange(batch.num_rows), np.diff(near.offsets.to_numpy()))
            n, side = np.divmod(near.flatten().to_numpy(), sides)
            counts = np.bincount(at * sides + side, n, batch.num_rows * sides).reshape(-1, sides)
            n = counts[:, :every].sum(axis=1).astype(np.int64)     # something stands before every token
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n), pa.array((counts @ logs.T).argmax(axis=1))], ["word", "n", "class"])

    placed = stage(near.select("word", "near").mapInArrow(choose, "word long, n long, class long"), "word-classes")
    discard(near)
    return placed


@dataclass
class ClassModel:
    """What is known of the classes. The last one holds the words that training has not seen."""

    mass: np.ndarray        # tokens of each class
    follows: np.ndarray     # log10 probability of a class after another
    n_tokens: int           # in training
    n_words: int
    block_words: int        # words that a task holds at once

    def score(self, part: pa.RecordBatch, row: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        n, of = np.divmod(values, len(self.mass))
        base = np.log10((n + PSEUDO) / (self.n_tokens + PSEUDO * (self.n_words + 1)))
        score = self.follows[np.roll(of, 1), of] + np.log10(np.where(n > 0, n, self.mass[-1]) / self.mass[of])
        total = lambda x=None: pa.array(np.bincount(row, x, part.num_rows))
        return pa.RecordBatch.from_arrays([part.column("_id"), total(), pa.array(np.bincount(row[n > 0], minlength=part.num_rows)), total(base), total(score)],
                                          ["_id", "n_tokens", "n_known", "base_score", "score"])


def train_class_model(docs: DataFrame, text: str = "text", clustered: int = CLUSTERED, classes: int = CLASSES,
                      block_words: int = BLOCK_WORDS) -> tuple[ClassModel, DataFrame]:
    """The model, and the stored table (word, n, class) of all words of ``docs``."""
    docs = docs.select(F.col(text).cast("string").alias("_text"))
    counts = stage(_count_up(docs, lambda texts: tokens_of(texts)[1], "word"), "word-counts")
    n_words, n_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    most = np.sort(counts.orderBy(F.desc("n"), "word").limit(clustered).toArrow()["word"].to_numpy().view(np.uint64))
    m, every = len(most), classes + 1
    sent = docs.sparkSession.sparkContext.broadcast(Places(most))

    def pairs(texts):
        at = sent.value.find(tokens_of(texts)[1])
        return np.roll(at, 1) * (m + 1) + at

    of = exchange(_matrix(_count_up(docs, pairs, "pair"), m + 1), classes)
    start = docs.sparkSession.createDataFrame(pa.table({"word": most.view(np.int64), "class": of[:-1].astype(np.int64)}))
    words = counts.join(F.broadcast(start), "word", "left").select("word", "n", F.coalesce("class", F.lit(classes)).alias("class"))
    for _ in range(CORPUS_SWEEPS):
        before, words = words, _sweep(docs, words, n_words, every, block_words)
        discard(before)

    def class_pairs(parts):
        for _, _, _, values in parts:
            of = values.astype(np.int64)
            table = np.bincount(np.roll(of, 1) * every + of, minlength=every * every)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(table)), pa.array(table[table > 0])], ["pair", "n"])

    after = _matrix(_read_tokens(docs, words.withColumn("n", F.lit(0)), n_words, every, class_pairs, "pair long, n long", block_words), every)
    mass = after.sum(axis=0)
    mass[-1] = PSEUDO
    after[:, -1] += after.sum(axis=1) * PSEUDO / max(n_tokens, 1)   # an unknown word may follow any class
    follows = (after + BACK_OFF * mass / mass.sum()) / (after.sum(axis=1, keepdims=True) + BACK_OFF)
    with np.errstate(divide="ignore"):  # classes without words never occur
        follows = np.log10(follows)
    return ClassModel(mass, follows, n_tokens, n_words, block_words), words


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score, perplexity) for every row of ``docs``.

    ``score`` is the model's log10 probability of the whole text and its end,
    ``base_score`` that of its words alone, without context; ``n_known`` counts
    the tokens that occur in training. A null or empty text is only its end.
    Repeated rows stay.
    """
    kept = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("string").alias("_text"))

    def score(parts):
        for part, row, _, values in parts:
            yield model.score(part, row, values)

    return (_read_tokens(kept, words, model.n_words, len(model.mass), score,
                         f"_id {dict(kept.dtypes)['_id']}, n_tokens long, n_known long, base_score double, score double", model.block_words)
            .withColumnRenamed("_id", id_col)
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model, words = train_class_model(docs.where(~held_out))
    return (score_texts(docs, model, words)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(int(model.n_tokens)).cast("long").alias("train_tokens"),
                    "base_score", "score", "perplexity"))
