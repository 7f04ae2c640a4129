"""State tables in key buckets: what an update reads, writes and removes."""

from __future__ import annotations

import os

import pytest

from changeyard.operators import buckets as bk

from .conftest import new_path, write_file

LATEST = "key array<string>, ord struct<commit_ts:string>, kind string, name string"


def _latest(spark, rows: dict):
    """Made-up last events: key -> (commit time, name), without a name for a removal."""
    events = [([key], (ts,), "set" if name else "remove", name) for key, (ts, name) in rows.items()]
    return spark.createDataFrame(events, LATEST)


def _rows(spark, table: str, before: int | None = None) -> dict:
    rows = bk.read_buckets(spark, table, LATEST, before).collect()
    assert len(rows) == len({r["key"][0] for r in rows})
    return {r["key"][0]: (r["ord"]["commit_ts"], r["name"]) for r in rows}


def test_an_update_rewrites_only_touched_buckets(spark, workdir):
    table = new_path(workdir, "state")
    first = {f"K{i}": ("t1", f"n{i}") for i in range(200)} | {None: ("t1", "no key")}
    bk.merge_into(table, 0, _latest(spark, first), buckets=16)
    assert _rows(spark, table) == first

    # one newer row, one removal, one late row and one new key; another number of buckets changes nothing
    second = {"K1": ("t2", "new"), "K2": ("t2", None), "K3": ("t0", "late"), "X": ("t2", "x")}
    folder, replaced = bk.merge_into(table, 1, _latest(spark, second), buckets=5)
    assert _rows(spark, table) == first | second | {"K3": first["K3"]}
    assert _rows(spark, table, before=1) == first
    written = [name for name in os.listdir(folder) if name.startswith("bucket=")]
    assert 1 <= len(written) <= 4 and sorted(written) == sorted(os.path.basename(r) for r in replaced)
    assert all(name.endswith("-of-16") for name in written)

    # a removed key stays removed when an older row arrives, and repeating a version changes nothing
    for _ in range(2):
        bk.merge_into(table, 2, _latest(spark, {"K2": ("t1", "late")}))
        assert _rows(spark, table)["K2"] == ("t2", None)


def test_a_merge_shuffles_once(spark, workdir, capsys):
    latest = _latest(spark, {"K1": ("t1", "a")}).withColumn("bucket", bk._bucket(4))
    merged = bk.st.latest_per_key(latest.repartition("bucket"), ["name"], by=("bucket", "key"))
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_updates_and_tables(spark, workdir):
    table = new_path(workdir, "state")
    assert _rows(spark, table) == {} and bk.next_version(spark, table) == 0
    bk.merge_into(table, 0, _latest(spark, {}))
    assert _rows(spark, table) == {} and bk.next_version(spark, table) == 1
    bk.merge_into(table, 1, _latest(spark, {"K": ("t", "a")}))
    bk.merge_into(table, 2, _latest(spark, {}))
    assert _rows(spark, table) == {"K": ("t", "a")}


def test_unfinished_versions_do_not_count(spark, workdir):
    table = new_path(workdir, "state")
    for version in (2, 10):
        bk.merge_into(table, version, _latest(spark, {"K": (f"t{version:02d}", "a")}), buckets=1)
    write_file(os.path.join(table, "v=11-x", "bucket=0-of-1", "part-00000.parquet"), "half written")
    assert _rows(spark, table) == {"K": ("t10", "a")} and _rows(spark, table, before=10) == {"K": ("t02", "a")}
    assert bk.next_version(spark, table) == 11


@pytest.mark.parametrize("inherited", [False, True])
def test_replaced_buckets_go_one_version_later(spark, workdir, inherited):
    table, retired, folders = new_path(workdir, "state"), bk.Retired(), []
    for version in range(4):
        folder, replaced = bk.merge_into(table, version, _latest(spark, {"K": (f"t{version}", "a")}), buckets=1)
        if version or not inherited:
            retired.after(spark, folder, replaced)
        folders.append(os.path.join(folder, "bucket=0-of-1"))
    # version 2 may still be read; an inherited version 0 was not written by this run
    assert [os.path.exists(f) for f in folders] == [inherited, False, True, True]
    assert _rows(spark, table) == {"K": ("t3", "a")}
