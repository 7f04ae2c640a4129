"""Streaming jobs over files that arrive in two waves, with a stop and restart between them."""

from __future__ import annotations

import os

from changeyard import sinks
from changeyard.streaming import jobs

from .conftest import new_path, write_file

# Made-up change records, 8 cells: header, (acct_id, name) before, (acct_id, name) after.
WAVE1 = {
    "a.csv": 't1|1|I|etl|||"K1"|"ann"\nt2|2|I|etl|||"K2"|"bo"\n\n',
    "b c.csv": 't3|3|U|etl|"K1"|"ann"|"K1"|"cy"\nt3|3|U|etl|"K1"|"ann"|"K1"|"cy"\n',
}
WAVE2 = {
    "d.csv": 't4|4|D|etl|"K2"|"bo"||\nt0|0|U|etl|"K1"|"x"|"K1"|"old"\nt5|5|I|etl|||"K3"|""\n',
}
NAMES = ["commit_ts", "txn_id", "op", "user_id", "bef_acct_id", "bef_name", "acct_id", "name"]
ONCE = {"availableNow": True}


def _land(d: str, files: dict) -> None:
    for name, text in files.items():
        write_file(os.path.join(d, name), text)


def test_current_state_stream_handles_late_records(spark, workdir):
    src = os.path.join(workdir, "src2")
    table, ckpt = new_path(workdir, "state"), new_path(workdir, "ckpt2")
    for wave in (WAVE1, WAVE2):
        _land(src, wave)
        q = jobs.current_state_stream(spark, [src], table, ckpt, width=8, sidecar_name=None, trigger=ONCE)
        q.awaitTermination()
    rows = {r["acct_id"]: (r["name"], r["last_commit_ts"]) for r in jobs.read_current_state(spark, table, ["acct_id", "name"]).collect()}
    # K1's late update (t0) must not overwrite t3; K2 is deleted; K3's name is the empty string.
    assert rows == {"K1": ("cy", "t3"), "K3": ("", "t5")}


def test_streamed_state_reads_images_of_last_events_only(spark):
    # Made-up records: K1 is renamed, K2 is deleted.
    lines = ['t1|1|I|etl|||"K1"|"ann"', 't2|2|U|etl|"K1"|"ann"|"K1"|"cy "', 't3|3|I|etl|||"K2"|', 't4|4|D|etl|"K2"|||']
    events = jobs.stream_events(spark.createDataFrame([(line,) for line in lines], "line string"), width=8)
    assert "image" not in events.columns
    rows = jobs.with_images(jobs.st.latest_per_key(events, []), width=8)
    assert rows.columns == ["key", "ord", "kind", "image", "commit_ts", "txn_id"]
    found = {r["key"][0]: (r["image"], r["commit_ts"], r["txn_id"]) for r in rows.collect()}
    assert found == {"K1": (["K1", "cy"], "t2", 2), "K2": (None, None, None)}


def test_dedup_stream_emits_each_record_once(spark, workdir):
    src = os.path.join(workdir, "src3")
    out, ckpt = new_path(workdir, "out3"), new_path(workdir, "ckpt3")
    for wave in (WAVE1, {"e.csv": WAVE1["b c.csv"]}):
        _land(src, wave)
        q = jobs.dedup_stream(spark, [src], NAMES, out, ckpt, sidecar_name=None, trigger=ONCE)
        q.awaitTermination()
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(n, StringType()) for n in [*NAMES[:4], *NAMES[6:], "pk_hash"]])
    rows = sinks.read_csv_back(spark, out, schema, keep_empty=True).collect()
    assert len(rows) == 3


def test_dedup_stream_cleanses_all_cells_by_one_expression(spark, workdir, capsys):
    src = os.path.join(workdir, "src-plan")
    _land(src, WAVE1)
    q = jobs.dedup_stream(spark, [src], NAMES, new_path(workdir, "out-plan"), new_path(workdir, "ckpt-plan"), sidecar_name=None, trigger=ONCE)
    q.awaitTermination()
    capsys.readouterr()
    q.explain()
    # one for the cells, one for the test for header lines
    assert capsys.readouterr().out.count("regexp_replace") == 2


def test_windowed_counts_drop_records_later_than_the_watermark(spark, workdir):
    src = os.path.join(workdir, "src4")
    out, ckpt = new_path(workdir, "out4"), new_path(workdir, "ckpt4")
    ts = "2026-03-01 {:02d}:10:00.000000"
    # Made-up records: hour 1 twice, then hour 9 (moves the watermark to hour 7), then hour 2 (too late), then hour 20.
    waves = [
        {"a.csv": f'{ts.format(1)}|1|I|etl|||"K1"|"a"\n{ts.format(1)}|2|U|etl|"K1"|"a"|"K1"|"b"\n'},
        {"b.csv": f'{ts.format(9)}|3|I|etl|||"K2"|"a"\n'},
        {"c.csv": f'{ts.format(2)}|4|I|etl|||"K3"|"a"\n'},
        {"d.csv": f'{ts.format(20)}|5|D|etl|"K2"|"a"||\n'},
    ]
    for wave in waves:
        _land(src, wave)
        q = jobs.change_counts_stream(spark, 1, [src], out, ckpt, 8, sidecar_name=None, lateness="6 hours", trigger=ONCE)
        q.awaitTermination()
    rows = sorted((r["hour"].hour, r["op_group"], r["records"]) for r in spark.read.parquet(out).collect())
    # Hour 1 is closed and complete; the hour-2 record arrived after the watermark passed it and is dropped;
    # hours 9 and 20 are still open (the watermark is at hour 14).
    assert rows == [(1, "I", 1), (1, "U", 1), (9, "I", 1)]


def test_a_feed_that_lands_after_another_loses_nothing(spark, workdir):
    ts = "2026-03-{:02d} {:02d}:10:00.000000"
    # made-up records: the second feed's commits are two weeks older than the first one's, which landed before
    files = {
        1: ["".join(f'{ts.format(20, h)}|{h}|I|etl|||"K{h}"|"a"\n' for h in range(12))],
        2: ["".join(f'{ts.format(6, h)}|{h}|I|etl|||"K{h}"|"a"\n' for h in hours) for hours in (range(8), range(7, 20))],
    }
    outs = []
    for feed_id, waves in files.items():
        src, out, ckpt = (new_path(workdir, label) for label in ("src", "out", "ckpt"))
        for n, text in enumerate(waves):
            _land(src, {f"{n}.csv": text})
            jobs.change_counts_stream(spark, feed_id, [src], out, ckpt, 8, sidecar_name=None, trigger=ONCE).awaitTermination()
        outs.append(out)
    rows = sorted((r["feed_id"], r["hour"].hour, r["records"]) for r in jobs.read_change_counts(spark, outs).collect())
    # the watermarks stand at 5:10 and 13:10; hour 7 of the second feed came in two parts
    assert rows == [(1, h, 1) for h in range(5)] + [(2, h, 2 if h == 7 else 1) for h in range(13)]
