"""Audit queries on small landing tables built here, covering cases the sample data lacks."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from changeyard.sources.landing import LandingTables
from changeyard.plans import audits


def write_tables(spark, folder: str, sidecars, lines=(), landings=(), key_cols: int = 1) -> None:
    spark.createDataFrame(
        [(1, "acct", "change", "|", 4, 2, key_cols, ["d/in1"], "meta.csv"), (2, "branch", "extract", ",", 2, 2, None, ["e/in1"], "meta.dat")],
        "feed_id bigint, source_table string, record_kind string, delimiter string, header_cols int, "
        "image_cols int, key_cols int, dirs array<string>, sidecar_name string",
    ).write.parquet(f"{folder}/feeds.parquet")
    spark.createDataFrame(sidecars, "sidecar_id bigint, feed_id bigint, dir string, file_name string, body string").write.parquet(
        f"{folder}/sidecars.parquet"
    )
    spark.createDataFrame(list(landings), "file_id bigint, feed_id bigint, dir string, file_name string, landed_at timestamp").write.parquet(
        f"{folder}/landings.parquet"
    )
    spark.createDataFrame(list(lines), "file_id bigint, line_no int, line string").write.parquet(f"{folder}/change_lines.parquet")
    spark.createDataFrame([], "file_id bigint, line_no int, line string").write.parquet(f"{folder}/extract_lines.parquet")


def test_sidecar_problems(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up sidecars: the column list has 8 names with every kind of problem; the header sidecar is one name short.
    column_list = "name|type\nid|V\n  |V\nid|V\nfileName|V\n a.b |V\nc d|V\npk_hash|V\nok|V\n"
    header = "seq, op, x, \n"
    write_tables(spark, folder, [(1, 1, "d/in1", "meta.csv", column_list), (2, 2, "e/in1", "meta.dat", header)])
    got = {(r[0], r[1], r[2], r[3]) for r in audits.sidecar_validation(spark, folder).collect()}
    assert got == {
        (1, 1, "  ", "empty"),
        (1, 1, "  ", "edge_space"),
        (1, 2, "id", "duplicate"),
        (1, 3, "fileName", "reserved"),
        (1, 4, " a.b ", "edge_space"),
        (1, 4, " a.b ", "dot"),
        (1, 5, "c d", "space"),
        (1, 6, "pk_hash", "reserved"),
        (2, 3, "", "empty"),
        (2, None, None, "width"),
    }


def test_reconciliation_counts_and_check(spark, tmp_path):
    folder = str(tmp_path)
    names = "name|type\n" + "".join(f"c{i}|V\n" for i in range(8))
    t0 = dt.datetime(2026, 3, 1)
    # Made-up file: a header line, a good record, a blank line, a short record; and a landed file with no lines.
    lines = [(1, 1, "commit_ts|txn_id|op|user_id|a|b|c|d"), (1, 2, "t|1|I|u|||k|v"), (1, 3, " \t"), (1, 4, "t|2|D")]
    landings = [(1, 1, "d/in1", "f.csv", t0), (1, 1, "d/in1", "f.csv", t0), (2, 1, "d/in1", "g.csv", t0)]
    write_tables(spark, folder, [(1, 1, "d/in1", "meta.csv", names)], lines, landings)
    got = {r["file_id"]: tuple(r)[3:] for r in audits.reconcile_load(spark, folder).collect()}
    assert got == {1: (4, 1, 3, 1, 1), 2: (0, 0, 0, 0, 0)}

    t = LandingTables.load(spark, folder)
    output = str(tmp_path / "load")
    audits.write_load(t, output)
    written = spark.read.parquet(f"{output}/feed=1")
    for name, rows in {"lost": written.limit(2), "doubled": written.union(written.limit(1))}.items():
        rows.write.parquet(str(tmp_path / name / "feed=1"))
        with pytest.raises(RuntimeError, match="does not reconcile"):
            audits.check_reconciliation(audits.reconciliation(t), audits.written_rows(spark, str(tmp_path / name)))


def test_key_text_collisions(spark, tmp_path):
    from changeyard.plans import keys_and_copies

    folder = str(tmp_path)
    names = "name|type\n" + "".join(f"c{i}|V\n" for i in range(8))
    t0 = dt.datetime(2026, 3, 1)
    # Made-up updates keyed on two cells: ("a~b", "c") and ("a", "b~c") give one key text, and so do
    # (null, "x") and ("null", "x"); ("p", "q") stays alone.
    lines = [
        (1, 1, "t|1|U|u|a~b|c|a~b|c"),
        (1, 2, "t|2|U|u|a|b~c|a|b~c"),
        (1, 3, "t|3|D|u||x||"),
        (1, 4, "t|4|D|u|null|x||"),
        (1, 5, "t|5|U|u|p|q|p|q"),
    ]
    write_tables(spark, folder, [(1, 1, "d/in1", "meta.csv", names)], lines, [(1, 1, "d/in1", "f.csv", t0)], key_cols=2)
    got = {(r[0], r[1], r[2]) for r in keys_and_copies.key_text_collisions(spark, folder).collect()}
    assert got == {(1, "a~b~c", 2), (1, "null~x", 2)}


def test_late_changes_ties_and_days(spark, tmp_path):
    from changeyard.plans import keys_and_copies

    folder = str(tmp_path)
    names = "name|type\n" + "".join(f"c{i}|V\n" for i in range(8))
    day1, day2 = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 3, 9)
    # Made-up files: f1 and f2 land at the same instant; f3 lands the next day.
    lines = [(1, 1, "t5|1|I|u|||k|v"), (2, 1, "t3|2|I|u|||k|v"), (3, 1, "t4|3|I|u|||k|v"), (3, 2, "t6|4|I|u|||k|v")]
    landings = [(1, 1, "d/in1", "f1", day1), (2, 1, "d/in1", "f2", day1), (3, 1, "d/in1", "f3", day2)]
    write_tables(spark, folder, [(1, 1, "d/in1", "meta.csv", names)], lines, landings)
    got = {tuple(r) for r in keys_and_copies.late_changes(spark, folder).collect()}
    assert got == {(1, 3, 1, "t4", "t5")}


def test_schema_drift_files(spark, tmp_path):
    folder = str(tmp_path)
    names = "name|type\n" + "".join(f"c{i}|V\n" for i in range(8))
    t0 = dt.datetime(2026, 3, 1)
    # Made-up files: f1 starts (after a blank line) with a 6-cell record; f2 starts with a full record.
    lines = [(1, 1, "  "), (1, 2, "t|1|I|u||k"), (1, 3, "t|2|I|u|||k|v"), (2, 1, "t|3|I|u|||k|v"), (2, 2, "t|4")]
    landings = [(1, 1, "d/in1", "f1", t0), (2, 1, "d/in1", "f2", t0), (3, 2, "e/in1", "x1", t0)]
    write_tables(spark, folder, [(1, 1, "d/in1", "meta.csv", names)], lines, landings)
    # An extract whose first line has a quoted comma: 6 cells, as the feed declares, so no drift.
    spark.createDataFrame([(3, 1, '1,U,"a, b",c,d,e')], "file_id bigint, line_no int, line string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/extract_lines.parquet")
    got = {tuple(r) for r in audits.schema_drift_files(spark, folder).collect()}
    assert got == {(1, 1, 6, 8)}


def test_hourly_counts_and_op_groups(spark, tmp_path):
    folder = str(tmp_path)
    names = "name|type\n" + "".join(f"c{i}|V\n" for i in range(8))
    t0 = dt.datetime(2026, 3, 1)
    # Made-up records: two in hour 10 (I and an unknown code), one with an empty op in hour 11,
    # and one whose commit time does not read as a timestamp.
    lines = [
        (1, 1, "2026-03-01 10:05:00.000001|1|I|u|||k|v"),
        (1, 2, '2026-03-01 10:59:59.999999|2|"R"|u|||k|v'),
        (1, 3, "2026-03-01 11:00:00.000000|3||u|||k|v"),
        (1, 4, "yesterday|4|U|u|||k|v"),
    ]
    write_tables(spark, folder, [(1, 1, "d/in1", "meta.csv", names)], lines, [(1, 1, "d/in1", "f", t0)])
    got = {(r[0], r[1].strftime("%H"), r[2], r[3]) for r in audits.change_counts_by_feed_hour(spark, folder).collect()}
    assert got == {(1, "10", "I", 1), (1, "10", "other", 1), (1, "11", "other", 1)}


def test_transactions_keys_and_updates_without_change(spark, tmp_path):
    from changeyard.plans import entity_state, keys_and_copies

    folder = str(tmp_path)
    names = "name|type\n" + "".join(f"c{i}|V\n" for i in range(8))
    t0 = dt.datetime(2026, 3, 1)
    # Made-up records: k1 is inserted, updated without a change and updated in its second cell; k2 is deleted;
    # one code is in lower case, one transaction number is no number, and one line is short.
    lines = [
        (1, 1, "t1|7|I|u|||k1|a"),
        (1, 2, 't2|7|U|u|k1|a|" k1"|a'),
        (2, 1, "t3|7|U|u|k1|a|k1|"),
        (2, 2, "t4|8|D|u|k2|b||"),
        (2, 3, "t5|x8|i|u|k2|b|k9|b"),
        (2, 4, "t6|8|D|u|k2"),
    ]
    landings = [(1, 1, "d/in1", "f", t0), (2, 1, "d/in1", "g", t0), (2, 1, "d/in1", "g", t0)]
    write_tables(spark, folder, [(1, 1, "d/in1", "meta.csv", names)], lines, landings)

    def rows(query) -> set[tuple]:
        return {tuple(r) for r in query(spark, folder).collect()}

    assert rows(keys_and_copies.transaction_summary) == {(7, 3, 1, 2, "t1", "t3", 1, 2, 0), (8, 1, 1, 1, "t4", "t4", 0, 0, 1)}
    assert rows(keys_and_copies.hot_keys_top) == {(1, 1, "k1", 3), (1, 2, "k2", 2)}
    assert rows(audits.unknown_op_codes) == {(1, "i", 1)}
    assert rows(entity_state.noop_updates) == {(1, 1, 2, hashlib.md5(b"k1").hexdigest())}
    assert rows(entity_state.column_change_frequency) == {(1, 0, "c6", 2, 0), (1, 1, "c7", 2, 1)}


def test_width_quarantine_reads_the_lines_once(spark, tmp_path, monkeypatch):
    good = ["2026-03-01|7|I|u|||a|x", "2026-03-02|8|U|u|a|x|a|y"]
    lines = [(1, n, line) for n, line in enumerate([*good, "2026-03-03|9|D|u|a", " "], 1)]
    write_tables(spark, str(tmp_path), [], lines, [(1, 1, "d/in1", "f1.csv", dt.datetime(2026, 3, 4))] * 2)
    tables, read = LandingTables.load(spark, str(tmp_path)), spark.sparkContext.accumulator(0)

    def count(line):
        read.add(1)
        return line

    tables.change_lines = tables.change_lines.withColumn("line", F.udf(count, "string").asNondeterministic()("line"))
    monkeypatch.setattr(LandingTables, "load", lambda *_: tables)
    found = audits.width_quarantine(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 5, 8, "2026-03-03|9|D|u|a")]
    written = {(r[0], r[4], r[5]) for r in spark.read.csv(f"{tmp_path}/out/good/feed_id=1").collect()}
    assert written == {("2026-03-01", "a", "x"), ("2026-03-02", "a", "y")}
    assert read.value == len(lines)
