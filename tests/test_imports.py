"""Files into tables: line breaks, bad bytes, quoted fields and labels. All file contents are made up for the tests."""

import csv
import io
import os
import re
from datetime import datetime

import pytest

from conftest import data_dir, rows_of
from logsieve.operators import classifier as nb
from logsieve.plans import imports, logs
from logsieve.sources import task_exports, text_files
from logsieve.sources.lexicons import Lexicons

LOG = "/data/ci/logs/1/2/3/ide_build.log"


def put(root, files):
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)


def test_lines_end_at_three_kinds_of_break(spark):
    files = spark.createDataFrame([("a", "x\r\ny\rz\n\n\x0c \u2028q\x85"), ("b", ""), ("c", "\n"), ("d", "r\r\r\n")], "path string, content string")
    got = {}
    for r in text_files.split_lines(files).orderBy("path", "line_no").collect():
        got.setdefault(r.path, []).append((r.line_no, r.message))
    assert got == {"a": [(0, "x"), (1, "y"), (2, "z"), (3, ""), (4, "\x0c \u2028q\x85")], "b": [(0, "")],
                   "c": [(0, ""), (1, "")], "d": [(0, "r"), (1, ""), (2, "")]}


@pytest.mark.parametrize("split_size", ["128m", "64"])
def test_a_folder_gives_the_same_lines(spark, tmp_path, split_size):
    files = {"1/2/3/ide_build.log": b"x\r\ny\rz\n\nlast", "1/2/4/a b+c%20.log": "é\n".encode() * 40, "1/2/5/ide_build.log.1": b"a\r",
             "1/2/6/ide_build.log": b"", "1/2/7/ide_build.log": b"\xef\xbb\xbfhi\r\n", "1/2/8/bad.log": b"a\xff\xc3(\xe2\x82b\n\n", "1/2/8/other.txt": b"no log"}
    put(tmp_path, files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    try:
        got = {tuple(r) for r in imports.read_log_folder(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(f"/data/ci/logs/{name}", i, line) for name, content in files.items() if ".log" in name
                   for i, line in enumerate(re.split("\r\n|\n|\r", content.decode("utf-8", "replace")))}


def test_imported_logs_feed_the_log_jobs(spark, tmp_path):
    lines = spark.createDataFrame([(LOG, "Aug-15 12:00:00 INFO start\r\nerror: boom")], "path string, content string")
    imports.write_log_table(imports.log_lines(text_files.split_lines(lines)), str(tmp_path))
    assert [(r.line_no, r.message) for r in logs.ship_build_logs(spark, str(tmp_path)).collect()] == [(1, "error: boom")]


EXPORT = ('some,other,names\r\n'
          '"1","t ""q"", x",b,c,d,e,\\N,"Pass","2026-02-03 10:16:07.114","01:00:00.5"\r\n'
          '2,"two\r\nlines, and\nmore",,"\\N",d,e,,Fail,2026-02-03,x\r\n'
          '99999999999999999999,a,b,c,d,e,f,g,h,i\r\n'
          '3,too,short\r\n'
          '\r\n'
          '4,a,b,c,d,e,f,g,h,i,j\r\n'
          '5,a,b,c,d,e,f,g,h,"open, \r\n6,a')


def test_exports_are_read_from_tables_and_folders(spark, tmp_path):
    when = datetime(2026, 2, 3, 10, 16, 7, 114000)
    want = [(1, 't "q", x', "b", "c", "d", "e", None, "Pass", when, "01:00:00.5"),
            (2, "two\r\nlines, and\nmore", "", "\\N", "d", "e", "", "Fail", None, "x"),
            (None, "a", "b", "c", "d", "e", "f", "g", None, "i")]
    put(tmp_path / "in", {"a.csv": EXPORT.encode(), "b.csv": EXPORT.encode(), "c.csv": b"", "d.csv": b"header only\r\n", "e.txt": EXPORT.encode()})
    files = spark.createDataFrame([(f"/x/{n}.csv", EXPORT) for n in "ab"] + [("/x/c.csv", ""), ("/x/d.csv", "header only\r\n")], "path string, content string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")     # records begin in one split and end in another
    try:
        sources = {"files": task_exports.pieces_of_files(files), "folder": task_exports.pieces_of_folder(spark, str(tmp_path / "in"), shown_as="/x")}
        for name, pieces in sources.items():
            tasks, rest = imports.write_task_tables(pieces, str(tmp_path / name))
            assert sorted(map(repr, rows_of(tasks))) == sorted(map(repr, want * 2))
            assert sorted((r.path, r.record) for r in rest.collect()) == sorted(
                (f"/x/{n}.csv", t) for n in "ab" for t in ("3,too,short", "", "4,a,b,c,d,e,f,g,h,i,j", '5,a,b,c,d,e,f,g,h,"open, \r\n6,a'))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_training_lines_get_their_label_from_the_folder(spark, tmp_path):
    put(tmp_path, {"error/phrases.txt": b"no such file\r\n\r\nlink failed", "pass/a.txt": b" \t\nbuild ok\nbuild ok", "other/a.txt": b"x"})
    lines = imports.read_training_folder(spark, str(tmp_path))
    assert rows_of(lines) == [("error/phrases.txt", 0, "no such file", True), ("error/phrases.txt", 2, "link failed", True),
                              ("pass/a.txt", 1, "build ok", False), ("pass/a.txt", 2, "build ok", False)]
    model = nb.train_and_save(lines, Lexicons(), str(tmp_path / "model"))
    counts = {r.feature: (r.c_true, r.c_false) for r in model.collect()}
    assert counts["failed"] == (81, 0) and counts["build"] == (0, 2)
    put(tmp_path / "half", {"error/a.txt": b"x", "pass/a.txt": b"\n \n"})
    with pytest.raises(ValueError, match="pass"):
        imports.read_training_folder(spark, str(tmp_path / "half"))


def test_stored_files_become_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines = imports.import_log_files(spark, folder)
    files = {r.path: r.content for r in spark.read.parquet(f"{folder}/stored_files.parquet").collect()}
    want = [(p, i, m) for p, c in files.items() if p.startswith("/data/ci/logs/") for i, m in enumerate(re.split("\r\n|\n|\r", c))]
    assert rows_of(lines) == sorted(want, key=repr)
    tasks = imports.import_task_exports(spark, folder)
    records = [r for p, c in files.items() if p.endswith(".csv") for r in list(csv.reader(io.StringIO(c, newline="")))[1:] if len(r) == 10]
    text = lambda r: tuple(None if r[i] == "\\N" else r[i] for i in (1, 2, 3, 4, 5, 6, 7, 9))
    assert rows_of(tasks.drop("task_id", "buildstart")) == sorted(map(text, records), key=repr)
    numbers = sorted((int(r[0]) for r in records if r[0].isdigit()))
    assert sorted(t.task_id for t in tasks.collect() if t.task_id) == numbers
    assert {r.label for r in imports.import_training_files(spark, folder).collect()} == {True, False}
