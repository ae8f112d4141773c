"""Fast word hashing over Arrow text columns.

Jobs that look at every word of a corpus work on 64-bit word hashes. The texts
of an Arrow batch lie one after another in one buffer of UTF-8 bytes, so words
are found and hashed for the whole batch with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 17          # bytes hashed at once
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def byte_classes(*separators: tuple[int, int]) -> np.ndarray:
    """Class of each byte value: 0 in one of the (first, last) separator ranges, else 1."""
    kinds = np.ones(256, np.uint8)
    for first, last in separators:
        kinds[first:last + 1] = 0
    return kinds


# White space separates words: [^\x20\x09-\x0D]+
SPACED = byte_classes((0x20, 0x20), (0x09, 0x0D))
# Only letters, digits and non-ASCII characters make words: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after A-Z are lower-cased
ALPHANUMERIC = byte_classes((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# As SPACED, but a run of ASCII punctuation is a word of its own
SYMBOLS = SPACED * np.where(ALPHANUMERIC == 1, 1, 2).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one-to-one)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (True, False)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    out = []
    for base in (int(_STEP), pow(int(_STEP), -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


_POWERS = [_powers(BLOCK + (1 << 12))]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and the offsets at which each begins and the last one ends. Null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def word_hashes(texts: pa.Array, kinds: np.ndarray = SPACED, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(row of each word, 64-bit hash of each word), in text order over all ``texts``.

    A word is a maximal run of bytes of one class other than 0; words end with
    their text. With ``lower`` A-Z count as a-z.
    """
    data, offsets = text_buffers(texts)
    values = np.where(kinds == 0, np.uint64(0), _VALUES[lower])
    first, end = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    rows, hashes = [], []
    while first < end:
        stop = min(first + BLOCK, end)
        while stop < end:  # go on to the next separator or text
            ahead = np.flatnonzero(kinds[data[stop:min(stop + 4096, end)]] == 0)
            bound = offsets[np.searchsorted(offsets, stop)]
            stop = min(stop + (int(ahead[0]) if len(ahead) else 4096), int(bound), end)
            if len(ahead) or stop == bound:
                break
        part = data[first:stop]
        k = kinds[part]
        starts = k != 0
        starts[1:] &= k[1:] != k[:-1]
        inner = offsets[np.searchsorted(offsets, first):np.searchsorted(offsets, stop)] - first
        starts[inner] = k[inner] != 0
        at = np.flatnonzero(starts)
        if len(at):
            if len(part) > len(_POWERS[0][0]):
                _POWERS[0] = _powers(len(part))
            up, down = _POWERS[0]
            hashes.append(mix(np.add.reduceat(values[part] * up[:len(part)], at) * down[at]))
            rows.append(np.searchsorted(offsets, at + first, side="right").astype(np.int32) - 1)
        first = stop
    if not hashes:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(hashes)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that begin at each position; the last n - 1 positions have none."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    h = np.full_like(words[:m], n)
    for i in range(n):
        h *= _GRAM
        h += words[i:i + m]
    return mix(h)


def batch_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds about ``most`` bytes of text, or one longer text."""
    if not batch.num_rows:
        return
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
