"""Shipping log lines once, however often their files are read.

The stream's state holds one bit a line, which tells whether the line was shipped. A file that is read
again, in the same micro-batch, in a later one or after a restart, ships nothing new. Most log files are
short, so many of them share an entry of the state; the lines of a long file are spread over many entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

LINES_PER_BLOCK = 4096
ENTRIES = 4096          # of the state; a stream that goes on from a checkpoint needs the same number
LINE_COLUMNS = ["log_file", "line_no", "message"]


def _fresh(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines whose bit is not set yet. The state names each block of lines and has its bits, up to the last one set."""
    shipped = dict(zip(*state.get)) if state.exists else {}
    for part in parts:
        codes, names = pd.factorize(part["block"])
        bits = np.zeros((len(names), LINES_PER_BLOCK // 8), np.uint8)
        for row, name in zip(bits, names):
            known = np.frombuffer(shipped.get(name, b""), np.uint8)
            row[:len(known)] = known
        bits = np.unpackbits(bits, axis=1).astype(bool)
        line = part["line_no"].to_numpy() % LINES_PER_BLOCK
        fresh = ~bits[codes, line] & ~pd.Series(codes * LINES_PER_BLOCK + line).duplicated().to_numpy()
        bits[codes, line] = True
        shipped.update((name, row.tobytes().rstrip(b"\0")) for name, row in zip(names, np.packbits(bits, axis=1)))
        yield part.loc[fresh, LINE_COLUMNS]
    state.update((list(shipped), list(shipped.values())))


def not_shipped_before(lines: DataFrame) -> DataFrame:
    """(log_file, line_no, message): the first copy of every line of a stream of lines."""
    block = F.concat_ws(":", F.floor(F.col("line_no") / LINES_PER_BLOCK).cast("string"), "log_file")
    keyed = lines.select(*LINE_COLUMNS, block.alias("block")).withColumn("entry", F.pmod(F.xxhash64("block"), F.lit(ENTRIES)))
    return keyed.groupBy("entry").applyInPandasWithState(
        _fresh, "log_file string, line_no int, message string", "blocks array<string>, shipped array<binary>", "append", GroupStateTimeout.NoTimeout)
