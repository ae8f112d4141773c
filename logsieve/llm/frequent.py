"""The most frequent keys of a count table, as a table of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int) -> tuple[int, int, pa.Table]:
    """(sum of ``n``, number of rows, the rows with the largest ``n``) of ``counts``.

    Rows of nearly equal ``n`` are taken or left together; at most ``most`` are
    taken. No rows are sorted: a histogram of the counts tells where to cut.
    """
    band = F.floor(F.log2("n") * 16)
    bands = counts.groupBy(band.alias("band")).agg(F.count("*").alias("rows"), F.sum("n").alias("n")).orderBy(F.desc("band")).collect()
    fits = [b["band"] for b, size in zip(bands, np.cumsum([b["rows"] for b in bands])) if size <= most]
    top = counts.where(band >= fits[-1] if fits else F.lit(False)).toArrow()
    return sum(b["n"] for b in bands), sum(b["rows"] for b in bands), top
