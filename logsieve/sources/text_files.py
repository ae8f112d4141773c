"""Text files of the build farm, from a table that holds them whole or from a folder on disk.

A line ends at a carriage return followed by a line feed, at a lone line feed or at a lone carriage return, and
at nothing else. A break at the very end of a file is followed by one last, empty line.

Files on disk may be of any size: Spark cuts them into splits, and the lines of each split are numbered on their
own and shifted by the lines of the splits before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.sequence import running_before
from logsieve.session import prepare_session

LINE_BREAK = "\r\n|\n|\r"
BYTE_ORDER_MARK = "﻿"


def stored_texts(files: DataFrame, under: str) -> DataFrame:
    """The files (path, content) whose path starts with ``under``."""
    return files.where(F.col("path").startswith(under)).select("path", "content")


def split_lines(files: DataFrame) -> DataFrame:
    """(path, line_no, message) of every line of files (path, content), numbered from 0."""
    lines = F.posexplode(F.split("content", LINE_BREAK)).alias("line_no", "message")
    return files.select("path", lines)


def _path(listed: str, root: str, shown_as: str | None) -> Column:
    """The path of a file as Spark lists it, without its scheme, and with ``shown_as`` in place of the folder ``root``."""
    # Listed paths are URL-encoded, but a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col(listed), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, "^[a-z0-9]+:(?://[^/]*)?", "")
    if shown_as is None:
        return path
    root = "/" + root.split("://", 1)[-1].partition("/")[2] if "://" in root else root
    return F.concat(F.lit(shown_as.rstrip("/")), F.substr(path, F.lit(len(root.rstrip("/")) + 1)))


def scan_folder(spark: SparkSession, root: str, separator: str, pattern: str, shown_as: str | None = None) -> DataFrame:
    """(path, split, at, size, piece): what stands between the separators in the files below ``root`` that match ``pattern``.

    ``split`` and ``at`` give the order within a file, ``size`` is its length in
    bytes. No piece follows a separator at the very end; an empty file has none.
    """
    prepare_session(spark)
    scan = (spark.read.option("lineSep", separator).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).text(root))
    return scan.select(_path("_metadata.file_path", root, shown_as).alias("path"), F.col("_metadata.file_block_start").alias("split"),
                       F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_size").alias("size"), F.col("value").alias("piece"))


def read_lines(spark: SparkSession, root: str, pattern: str = "*", shown_as: str | None = None) -> DataFrame:
    """(path, line_no, message) of every line of the files below the folder ``root``, numbered as by ``split_lines``.

    Bytes that are not UTF-8 become U+FFFD, and a file without text has one
    empty line. Compressed files are not supported:
    whether a file ends in a break is told from its size.
    """
    pieces = scan_folder(spark, root, "\n", pattern, shown_as)
    # A byte-order mark is missing from the pieces, but not from the size.
    ends = pieces.groupBy("path").agg(F.max(F.struct("split", "at")).alias("last"), F.min(F.struct("split", "at")).alias("first"),
                                      (F.first("size") - F.sum(F.octet_length("piece") + 1)).alias("rest"))
    marked = F.col("rest") >= 2
    closed = F.col("rest").isin(0, 3)
    text = F.make_valid_utf8("piece")
    before_feed = F.split(F.regexp_replace(text, "\r\\z", ""), "\r")
    counted = running_before(pieces.withColumn("lines", F.size(before_feed)), "path", "split", "at", "lines", "earlier")
    here = F.struct("split", "at")
    lines = (F.when(here != F.col("last"), before_feed).when(closed, F.concat(before_feed, F.array(F.lit(""))))
             .otherwise(F.split(text, "\r")))
    found = (counted.join(ends, "path").select("path", "earlier", (marked & (here == F.col("first"))).alias("mark"), F.posexplode(lines).alias("n", "line"))
             .select("path", (F.col("earlier") + F.col("n")).cast("int").alias("line_no"),
                     F.when(F.col("mark") & (F.col("n") == 0), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")).alias("message")))
    # Scans leave out files without content; the list of files has them.
    listed = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root).inputFiles()
    files = spark.createDataFrame([(f,) for f in listed], "file string").select(_path("file", root, shown_as).alias("path"))
    empty = files.join(ends, "path", "left_anti")
    return found.unionByName(empty.select("path", F.lit(0).alias("line_no"), F.lit("").alias("message")))
