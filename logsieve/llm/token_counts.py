"""Counting byte-level BPE tokens with a whole-token shortcut.

The tokenizer first cuts a text into pre-tokens and then merges each on its
own. A vocabulary string that encodes alone as one token therefore counts as
one token wherever it is a pre-token. All such strings are found beforehand, by
encoding the whole vocabulary once; only other pre-tokens are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsieve.llm.words import batch_slices
from logsieve.sources.tables import read_table

# The published split pattern of byte-level BPE, with \s as the Unicode white space property.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
WORD_END = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
PIECE = 1 << 20         # characters of a text that are split at once
REMEMBERED = 500_000    # merged pre-tokens that a worker keeps
LIMIT = 1024


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file at ``path`` gives them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark spreads the work
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.whole = self.whole_tokens()
        self.merged: dict[str, int] = {}

    def whole_tokens(self) -> frozenset[str]:
        """The vocabulary strings that encode alone as one token."""
        ids = list(range(self.tokenizer.get_vocab_size()))
        strings = self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        encoded = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        return frozenset(s for i, s, e in zip(ids, strings, encoded) if e.ids == [i])

    def count(self, texts: list[str | None]) -> list[int]:
        counts, rest = [], []
        for text in texts:
            n, other = 0, []
            for part in self._parts(text or ""):
                pieces = PRE_TOKENS.findall(part)
                n += len(pieces)
                other += [p for p in pieces if p not in self.whole]
            if self.special and text:
                n += len(self.special.findall(text))
            counts.append(n - len(other))
            rest.append(other)
        if len(self.merged) > REMEMBERED:
            self.merged = {}
        new = list({p for other in rest for p in other}.difference(self.merged))
        self.merged.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [n + sum(map(self.merged.__getitem__, other)) for n, other in zip(counts, rest)]

    def _parts(self, text: str) -> Iterator[str]:
        """The text without special strings, long ones cut before white space, where a pre-token always ends."""
        for part in self.special.split(text) if self.special else [text]:
            at = 0
            while len(part) - at > PIECE and (cut := WORD_END.search(part, at + PIECE)):
                yield part[at:cut.start()]
                at = cut.start()
            yield part[at:] if at else part


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", limit: int = LIMIT) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    open. No begin, end or padding tokens are added and nothing is cut off;
    special strings inside a text are the special tokens they spell. A null or
    empty text has no bytes and no tokens. Repeated rows stay.
    """
    kept = docs.select(F.col(id_col), F.col(text).cast("string").alias("_text"))

    def count(batches):
        counter = _counter(tokenizer)
        for batch in batches:
            for part in batch_slices(batch, "_text", 1 << 21):
                tokens = counter.count(part.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column("_n_bytes"), pa.array(tokens, pa.int64())],
                                                 [id_col, "n_bytes", "n_tokens"])

    sized = kept.withColumn("_n_bytes", F.coalesce(F.octet_length("_text"), F.lit(0)).cast("long"))
    return (sized.mapInArrow(count, f"`{id_col}` {dict(kept.dtypes)[id_col]}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path)
