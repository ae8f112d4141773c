"""Event parsing, arrival-order lateness and the key-error stream."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from logsieve.operators import events as E
from logsieve.plans import events as P
from logsieve.plans.model import lexicons, stored_model
from logsieve.sources.events import stream_raw_events
from logsieve.streaming.key_errors import KeyErrorStream


def test_parse_payloads(spark):
    # Made-up payloads: quoted and numeric ids, an off-schema object, a cut-off object, escapes.
    rows = [(1, '{"task_id": "12", "task_hash": 13, "message": "caf\\u00e9", "log_type": "ide_build",'
                ' "event_time": "2026-02-02 00:18:43.121", "host": {"name": "a"}}'),
            (2, '{"msg": "x", "level": "INFO"}'),
            (3, '{"task_id": "1'),
            (4, '[1, 2]'),
            (5, '{"task_id": "99999999999999999999", "event_time": "2026-02-02 00:18:43"}'),
            (6, '{"task_id": " 7", "message": "  keep  "}')]
    events, bad = E.parse_payloads(spark.createDataFrame(rows, "seq long, payload string"))
    got = {r.seq: r for r in events.collect()}
    assert sorted(got) == [1, 2, 5, 6]
    assert (got[1].task_id, got[1].task_hash, got[1].message) == (12, 13, "café")
    assert str(got[1].event_time) == "2026-02-02 00:18:43.121000"
    assert got[2].level == "INFO" and got[2].message is None and got[2].task_id is None
    assert got[5].task_id is None and got[5].event_time is None
    assert got[6].task_id is None and got[6].message == "  keep  "
    assert sorted(r.seq for r in bad.collect()) == [3, 4]


def test_payloads_are_objects_by_their_ends(spark):
    # Made-up payloads: odd white space and line ends, missing braces, text beside the object, NULL and empty ones.
    good = ["{}", ' \t\n{"message": "a"}\r\n ', '{"message": "}{\\n"}', '{"host": {"name": "a"}}', '{"message": "a"}\n\n']
    bad = [None, "", " ", "{", "}", "}{", '"{}"', "[{}]", "{} x", "x {}", "{}, {}", '{"message": "a"', "{}\u2028", "\u00a0{}", "null"]
    rows = list(enumerate(good + bad))
    parsed = E.parsed_payloads(spark.createDataFrame(rows, "seq long, payload string"))
    assert {r.seq for r in parsed.collect() if r.ok} == set(range(len(good)))
    # No pattern runs over the whole text.
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE(payload" in plan and r"[\s\S]*" not in plan


def sequential_model(ev: pd.DataFrame, delay=1000, window=10_000):
    """Row-by-row reference: late flags and window groups of the kept rows."""
    ev = ev[ev.t_ms.notna()].sort_values("seq")
    best, late, groups = None, {}, {}
    for r in ev.itertuples():
        wm = None if best is None else best - delay
        start = int(r.t_ms) - int(r.t_ms) % window
        is_late = wm is not None and start + window - 1 <= wm
        late[r.seq] = is_late
        if not is_late:
            key = (r.task_id, r.task_hash, r.message, r.log_type, start)
            n, first = groups.get(key, (0, r.seq))
            groups[key] = (n + 1, min(first, r.seq))
        best = int(r.t_ms) if best is None else max(best, int(r.t_ms))
    return late, groups


def _none(v):
    return None if pd.isna(v) else v


@pytest.fixture(scope="module")
def parsed(spark):
    ev = P.read_event_stream(spark, data_dir("sf0.01")).withColumn("t_ms", F.unix_millis("event_time"))
    return ev.toPandas()


def test_late_events_match_row_by_row_model(spark, parsed):
    late, _ = sequential_model(parsed)
    got = {r.seq for r in P.late_events(spark, data_dir("sf0.01")).collect()}
    assert got == {s for s, v in late.items() if v}
    assert all(r.lateness_ms >= 0 for r in P.late_events(spark, data_dir("sf0.01")).collect())


def test_stream_groups_and_key_errors(spark, parsed):
    d = data_dir("sf0.01")
    _, groups = sequential_model(parsed)
    stream = P.run_stream(spark, d)
    got = {(_none(r.task_id), _none(r.task_hash), r.message, r.log_type, r.window_start_ms): (r.events, r.first_seq)
           for r in stream.output("groups").collect()}
    want = {tuple(_none(x) for x in k[:4]) + (k[4],): v for k, v in groups.items()}
    assert got == want
    # key errors: the batch backfill keeps every group; the stream's rows are a sub-multiset of it.
    batch = rows_of(P.key_errors_batch(spark, d))
    streamed = rows_of(stream.output("key_errors").select(*E.KEY_ERROR_COLUMNS))
    remaining = list(batch)
    for r in streamed:
        remaining.remove(r)
    assert len(streamed) > 0


def _write_parts(spark, tmp, n_parts):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/shipped_events.parquet").toPandas().sort_values("seq")
    size = -(-len(raw) // n_parts)
    src = tmp / "src"
    src.mkdir()
    paths = []
    for i in range(n_parts):
        part = raw.iloc[i * size:(i + 1) * size]
        p = tmp / f"part-{i:03d}.parquet"
        part.to_parquet(p, index=False)
        paths.append(p)
    return src, paths


def test_micro_batches_and_restart_equal_one_batch(spark, tmp_path):
    d = data_dir("sf0.01")
    model, lex = stored_model(spark, d), lexicons(spark, d)
    src, parts = _write_parts(spark, tmp_path, 4)
    # first run over two files, one file per micro-batch, stopped without closing windows
    for p in parts[:2]:
        p.rename(src / p.name)
    root = str(tmp_path / "run")
    s1 = KeyErrorStream(spark, model, lex, root)
    q = s1.start(stream_raw_events(spark, str(src), max_files_per_trigger=1))
    q.awaitTermination()
    # restart on the same folders after two more files arrived
    for p in parts[2:]:
        p.rename(src / p.name)
    s2 = KeyErrorStream(spark, model, lex, root)
    s2.run_to_end(stream_raw_events(spark, str(src), max_files_per_trigger=1))
    one = P.run_stream(spark, d)
    cols = ["task_id", "task_hash", "log_type", "message", "window_start_ms", "events", "first_seq"]
    assert rows_of(s2.output("groups").select(*cols)) == rows_of(one.output("groups").select(*cols))
    assert rows_of(s2.output("key_errors").select(*E.KEY_ERROR_COLUMNS)) == \
        rows_of(one.output("key_errors").select(*E.KEY_ERROR_COLUMNS))
    assert rows_of(s2.output("late").select("seq")) == rows_of(one.output("late").select("seq"))
    assert rows_of(s2.final_counts()) == rows_of(one.final_counts())


def test_replayed_batch_writes_nothing_twice(spark, tmp_path):
    d = data_dir("sf0.01")
    s = KeyErrorStream(spark, stored_model(spark, d), lexicons(spark, d), str(tmp_path / "replay"))
    batch = spark.read.parquet(f"{d}/shipped_events.parquet")
    s.process_batch(batch, 0)
    first = rows_of(s.output("key_errors"))
    s.process_batch(batch, 0)
    assert rows_of(s.output("key_errors")) == first


def _payload(t_sec, msg="make: *** [all] Error 2 undefined reference fatal error", task=1):
    # made-up event
    ms = 1769990400000 + int(t_sec * 1000)
    ts = pd.Timestamp(ms, unit="ms").strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    return json.dumps({"event_time": ts, "message": msg, "task_id": str(task), "task_hash": "5",
                       "log_type": "ide_build"})


def test_windows_close_on_watermark(spark, tmp_path):
    d = data_dir("sf0.01")
    s = KeyErrorStream(spark, stored_model(spark, d), lexicons(spark, d), str(tmp_path / "w"))
    rows = [(i, _payload(t)) for i, t in enumerate([1, 9, 10, 25])]
    s.process_batch(spark.createDataFrame(rows, "seq long, payload string"), 0)
    starts = sorted(r.window_start_ms - 1769990400000 for r in s.output("groups").collect())
    assert starts == [0, 10_000]
    # a later batch: an event at 2 s is late, one at 21 s still counts
    more = [(10, _payload(2, task=2)), (11, _payload(21, task=3)), (12, _payload(59, task=4))]
    s.process_batch(spark.createDataFrame(more, "seq long, payload string"), 1)
    assert [r.seq for r in s.output("late").collect()] == [10]
    s.finish()
    starts = sorted(r.window_start_ms - 1769990400000 for r in s.output("groups").collect())
    assert starts == [0, 10_000, 20_000, 20_000, 50_000]


def test_stream_goes_on_after_finish(spark, tmp_path):
    d = data_dir("sf0.001")
    model, lex = stored_model(spark, d), lexicons(spark, d)
    first = spark.createDataFrame([(0, _payload(1)), (1, _payload(12))], "seq long, payload string")
    more = spark.createDataFrame([(2, _payload(13)), (3, _payload(40))], "seq long, payload string")
    stopped, whole = (KeyErrorStream(spark, model, lex, str(tmp_path / n), threshold=0.0) for n in ("stopped", "whole"))
    stopped.process_batch(first, 0)
    stopped.finish()
    assert [r.n for r in stopped.final_counts().collect()] == [2]
    again = KeyErrorStream(spark, model, lex, str(tmp_path / "stopped"), threshold=0.0)
    again.process_batch(more, 1)
    again.finish()
    for batch_id, batch in enumerate([first, more]):
        whole.process_batch(batch, batch_id)
    whole.finish()
    # Windows at 0, 10 and 40 s; the second holds an event of each run.
    assert sorted((r.window_start_ms - 1769990400000, r.events) for r in again.output("groups").collect()) == [(0, 1), (10_000, 2), (40_000, 1)]
    assert [r.n for r in again.final_counts().collect()] == [3]
    assert rows_of(again.output("key_errors")) == rows_of(whole.output("key_errors"))


def test_log_shipping_resumes_after_restart(spark, tmp_path):
    from logsieve.plans.logs import ship_log_stream
    # Made-up log lines in two files; the second arrives after a restart.
    src = tmp_path / "lines"
    src.mkdir()
    a = pd.DataFrame({"log_file": ["/data/ci/logs/1/2/3/ide_build.log"] * 3, "line_no": [0, 1, 2],
                      "message": ["Aug-15 12:00:00 INFO start", "error: boom", ""]})
    b = pd.DataFrame({"log_file": ["/data/ci/logs/1/2/3/ide_build.log"] * 2 + ["/data/ci/logs/1/2/3/other.log"],
                      "line_no": [3, 3, 0], "message": ["Aug-15 12:00:01 WARN slow", "Aug-15 12:00:01 WARN slow", "x"]})
    a["line_no"] = a["line_no"].astype("int32")
    b["line_no"] = b["line_no"].astype("int32")
    a.to_parquet(src / "a.parquet", index=False)
    dest, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ship_log_stream(spark, str(src), dest, ckpt).awaitTermination()
    b.to_parquet(src / "b.parquet", index=False)
    ship_log_stream(spark, str(src), dest, ckpt).awaitTermination()
    shipped = [json.loads(r.value) for r in spark.read.text(dest).collect()]
    assert sorted((e["line_no"], e["message"]) for e in shipped) == [(1, "error: boom"), (3, "Aug-15 12:00:01 WARN slow")]
    assert all(len(e["event_time"]) == 23 for e in shipped)
