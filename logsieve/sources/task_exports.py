"""Build tasks from the CI server's CSV exports.

Records end in a carriage return and a line feed. Fields may be quoted; a quoted field may hold commas, line
breaks and doubled quotes. An export may be cut anywhere, also for reading: where a piece of it begins inside a
quoted field is told by the number of quotes before it. So Spark reads one large export in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.events import EVENT_TIME_FORMAT, whole_number
from logsieve.operators.sequence import running_before
from logsieve.sources.text_files import scan_folder

RECORD_END = "\r\n"
NULL_FIELD = r"\N"
TASK_COLUMNS = ["task_id", "testcase", "platform", "compiler", "target", "category", "issue", "buildresult", "buildstart", "buildduration"]

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_SPLIT_PIECES = 1 << 16     # pieces of a stored export that one task handles together


def pieces_of_files(files: DataFrame) -> DataFrame:
    """(path, split, at, piece): the text between record ends in files (path, content); none follows an end that closes the file."""
    cut = files.select("path", F.posexplode(F.split(F.regexp_replace("content", "\r\n\\z", ""), RECORD_END)).alias("at", "piece"))
    return cut.select("path", F.floor(F.col("at") / _SPLIT_PIECES).alias("split"), "at", "piece")


def pieces_of_folder(spark: SparkSession, root: str, pattern: str = "*.csv", shown_as: str | None = None) -> DataFrame:
    """The same pieces, read from the files below the folder ``root``."""
    return scan_folder(spark, root, RECORD_END, pattern, shown_as).withColumn("piece", F.make_valid_utf8("piece"))


def join_records(pieces: DataFrame) -> DataFrame:
    """(path, record_no, record): pieces put together where a record end stood inside quotes, numbered from 0."""
    quotes = pieces.withColumn("quotes", F.length("piece") - F.length(F.replace("piece", F.lit('"'), F.lit(""))))
    begun = (running_before(quotes, "path", "split", "at", "quotes", "before")
             .select("path", "split", "at", "piece", (F.col("before") % 2 == 0).cast("int").alias("begins")))
    numbered = running_before(begun, "path", "split", "at", "begins", "earlier")
    return (numbered.groupBy("path", (F.col("earlier") + F.col("begins") - 1).alias("record_no"))
            .agg(F.sort_array(F.collect_list(F.struct("split", "at", "piece"))).alias("parts"))
            .select("path", "record_no", F.array_join(F.transform("parts", lambda p: p.piece), RECORD_END).alias("record")))


def _value(field: Column) -> Column:
    quoted = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), quoted).when(field != NULL_FIELD, field)


def parse_tasks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    r"""(tasks, incomplete records) from (path, record_no, record).

    The first record of each file is its header and is skipped. The fields of
    the others fill the ten task columns by position: an unquoted ``\N`` is
    NULL, an empty field is empty text. Records of any other number of fields,
    or with a quote left open, are given back as they are.
    """
    body = records.where("record_no > 0")
    whole = F.col("record").rlike(rf"\A(?:{_FIELD},){{{len(TASK_COLUMNS) - 1}}}{_FIELD}\z")
    fields = F.regexp_extract_all(F.concat("record", F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    text = {c: _value(F.get("fields", F.lit(i))) for i, c in enumerate(TASK_COLUMNS)}
    typed = text | {"task_id": whole_number(text["task_id"]), "buildstart": F.try_to_timestamp(text["buildstart"], F.lit(EVENT_TIME_FORMAT))}
    tasks = body.where(whole).select(fields.alias("fields")).select(*[typed[c].alias(c) for c in TASK_COLUMNS])
    return tasks, body.where(~whole)
