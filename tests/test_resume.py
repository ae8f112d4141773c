"""Jobs that go on where they stopped: reading events and shipping lines. All events and lines are made up for the tests."""

import json
import os

import pandas as pd
import pytest

from conftest import data_dir, rows_of
from logsieve.operators import events as E
from logsieve.plans import events, logs
from logsieve.sources import tables
from logsieve.sources.events import stream_raw_events
from logsieve.streaming import shipping
from logsieve.streaming.event_reader import EventReader

LOG = "/data/ci/logs/1/2/3/ide_build.log"


def add_events(folder, name, rows):
    os.makedirs(f"{folder}/shipped_events.parquet", exist_ok=True)
    pd.DataFrame(rows, columns=["seq", "payload"]).to_parquet(f"{folder}/shipped_events.parquet/{name}.parquet", index=False)


def test_a_restarted_reader_neither_loses_nor_repeats(spark, tmp_path):
    folder, dest = str(tmp_path), str(tmp_path / "out")
    add_events(folder, "a", [(1, '{"task_id": "7"}'), (2, '{"task_id": '), (3, '{"level": "INFO"}')])
    assert [r.seq for r in events.read_event_stream(spark, folder, dest).orderBy("seq").collect()] == [1, 3]
    assert events.read_event_stream(spark, folder, dest).count() == 2       # nothing new
    add_events(folder, "b", [(4, '{"task_id": NaN}'), (5, '{"task_id": "7"}')])
    assert [(r.seq, r.task_id) for r in events.read_event_stream(spark, folder, dest).orderBy("seq").collect()] == [(1, 7), (3, None), (5, 7)]
    assert rows_of(EventReader(spark, dest).quarantined()) == [(2, '{"task_id": '), (4, '{"task_id": NaN}')]


def test_a_failed_batch_is_read_again_as_a_whole(spark, tmp_path):
    folder, dest = str(tmp_path), str(tmp_path / "out")
    add_events(folder, "a", [(1, "{}"), (2, "x")])
    source = stream_raw_events(spark, f"{folder}/shipped_events.parquet")
    reader = EventReader(spark, dest)
    broken = source.selectExpr("seq", "CASE WHEN seq = 2 THEN raise_error('lost') ELSE payload END AS payload")
    with pytest.raises(Exception, match="lost"):
        reader.read_available(broken)
    assert reader.events().count() == 0
    reader.read_available(source)
    assert [r.seq for r in reader.events().collect()] == [1] and [r.seq for r in reader.quarantined().collect()] == [2]


def test_the_stream_reads_what_the_table_holds(spark):
    parsed, _ = E.parse_payloads(tables.shipped_events(spark, data_dir("sf0.001")))
    assert rows_of(events.read_event_stream(spark, data_dir("sf0.001"))) == rows_of(parsed)


def add_lines(folder, name, rows):
    os.makedirs(f"{folder}/log_lines.parquet", exist_ok=True)
    frame = pd.DataFrame(rows, columns=["log_file", "line_no", "message"]).astype({"line_no": "int32"})
    frame.to_parquet(f"{folder}/log_lines.parquet/{name}.parquet", index=False)


def test_lines_are_shipped_once(spark, tmp_path):
    folder, dest = str(tmp_path), str(tmp_path / "out")
    first = [(LOG, i, f"line {i}") for i in (0, 1, 4095, 4096, 9000)] + [(LOG, 1, "line 1"), (LOG, 2, "")]
    add_lines(folder, "a", first)
    once = rows_of(logs.ship_build_logs(spark, folder, dest=dest))
    assert [r[1] for r in once] == [0, 1, 4095, 4096, 9000]
    add_lines(folder, "b", first)                                           # the file is read again
    assert rows_of(logs.ship_build_logs(spark, folder, dest=dest)) == once
    add_lines(folder, "c", first + [(LOG, 5, "line 5"), (LOG.replace("/3/", "/4/"), 0, "other")])
    got = logs.ship_build_logs(spark, folder, dest=dest).collect()
    assert sorted(r.message for r in got) == sorted([r[2] for r in once] + ["line 5", "other"])
    assert all(len(json.loads(r.value)["event_time"]) == 23 for r in spark.read.text(f"{dest}/events").collect())


def test_short_files_share_entries_of_the_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shipping, "ENTRIES", 2)
    folder, dest = str(tmp_path), str(tmp_path / "out")
    add_lines(folder, "a", [(LOG.replace("/3/", f"/{i}/"), i % 3, f"line {i}") for i in range(1, 41)] * 2)
    query = logs.ship_log_stream(spark, f"{folder}/log_lines.parquet", f"{dest}/events", f"{dest}/_checkpoint")
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert sorted(r.message for r in logs.read_shipped(spark, f"{dest}/events").collect()) == sorted(f"line {i}" for i in range(1, 41))


def test_shipping_equals_the_rules_on_the_table(spark):
    folder = data_dir("sf0.001")
    want = logs.shipped_lines(tables.distinct_log_lines(spark, folder))
    assert rows_of(logs.ship_build_logs(spark, folder).drop("event_time")) == rows_of(want)
