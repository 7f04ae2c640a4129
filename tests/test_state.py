"""Entity-state queries against a brute-force, one-record-at-a-time application.

The feed is generated here (made-up accounts): two image cells (acct_id,
name), one hot key holding about a third of all records, repeated lines,
null keys, key-changing updates, unknown operation codes, quoting and padding,
commit times that share seconds, and files landed out of commit order.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import pytest

from changeyard.operators.buckets import read_buckets
from changeyard.plans import entity_state as es
from changeyard.sources.landing import LandingTables

NAMES = ["commit_ts", "txn_id", "op", "user_id", "bef_acct_id", "bef_name", "acct_id", "name"]


def _cell(v):
    return "" if v is None else random.choice([f'"{v}"', f' "{v}" ', v])


def make_feed(seed: int, n: int = 400):
    random.seed(seed)
    keys = [f"K{i}" for i in range(8)] + [None]
    recs = []
    base = dt.datetime(2026, 3, 1)
    for i in range(n):
        ts = base + dt.timedelta(seconds=random.randint(0, 40), microseconds=random.choice([0, 1, 500000]))
        c0 = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
        op = random.choices(["I", "U", "D", "u", "R"], [4, 6, 3, 1, 1])[0]
        k = "HOT" if random.random() < 0.35 else random.choice(keys)
        k2 = k if random.random() < 0.8 else random.choice(keys + ["HOT"])
        name = random.choice(["ann", "bo", None, ""])
        bef = [None, None] if op == "I" else [k, name]
        aft = [None, None] if op == "D" else [k2 if op != "I" else k, random.choice(["ann", "cy", None])]
        txn = str(random.randint(1, 30))
        cells = [c0, txn, random.choice([op, f'"{op}"']), "etl", *[_cell(v) for v in bef], *[_cell(v) for v in aft]]
        recs.append("|".join(cells))
    # Repeats: some lines delivered twice.
    recs += random.sample(recs, 40)
    random.shuffle(recs)
    files = [recs[i::3] for i in range(3)]
    return files


def write_zone(spark, folder: str, files) -> None:
    landed = [dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 20), dt.datetime(2026, 3, 15)]
    spark.createDataFrame(
        [(1, "acct", "change", "|", 4, 2, 1, ["d/in1"], "meta.csv")],
        "feed_id bigint, source_table string, record_kind string, delimiter string, header_cols int, "
        "image_cols int, key_cols int, dirs array<string>, sidecar_name string",
    ).write.parquet(f"{folder}/feeds.parquet")
    body = "name|type\n" + "".join(f"{n}|VARCHAR\n" for n in NAMES)
    spark.createDataFrame([(1, 1, "d/in1", "meta.csv", body)], "sidecar_id bigint, feed_id bigint, dir string, file_name string, body string").write.parquet(
        f"{folder}/sidecars.parquet"
    )
    notices = [(i + 1, 1, "d/in1", f"f{i + 1}.csv", landed[i]) for i in range(3)]
    notices.append(notices[0])  # a repeated notice
    spark.createDataFrame(notices, "file_id bigint, feed_id bigint, dir string, file_name string, landed_at timestamp").write.parquet(
        f"{folder}/landings.parquet"
    )
    lines = [(f + 1, j + 1, line) for f, fl in enumerate(files) for j, line in enumerate(fl)]
    lines.append((1, len(files[0]) + 1, "   "))  # blank line
    lines.append((1, len(files[0]) + 2, "|".join(NAMES)))  # stray header line
    lines.append((99, 1, files[0][0]))  # lines of a file that never got a landing notice
    spark.createDataFrame(lines, "file_id bigint, line_no int, line string").write.parquet(f"{folder}/change_lines.parquet")
    spark.createDataFrame([], "file_id bigint, line_no int, line string").write.parquet(f"{folder}/extract_lines.parquet")


def clean(v: str) -> str | None:
    if v == "":
        return None
    v = re.sub("[ \t\n\x0b\r]+([\x85\u2028\u2029])\\Z", r"\1", v.replace('"', "").replace("\x0c", ""))
    return v.strip("".join(chr(i) for i in range(0x21)))


def parsed(files):
    out = []
    for f, fl in enumerate(files):
        for j, line in enumerate(fl):
            cells = line.split("|")
            if len(cells) != 8:
                continue
            c = [clean(x) for x in cells]
            if c[0] == "commit_ts" or c[2] not in ("I", "U", "D"):
                continue
            out.append({"c": c, "line": line, "file_id": f + 1, "line_no": j + 1, "txn": int(c[1])})
    out.sort(key=lambda r: (r["c"][0], r["txn"], r["line"], r["file_id"], r["line_no"]))
    return out


@pytest.fixture(scope="module", params=[1, 2])
def feed(spark, tmp_path_factory, request):
    folder = str(tmp_path_factory.mktemp(f"zone{request.param}"))
    files = make_feed(request.param)
    write_zone(spark, folder, files)
    return folder, parsed(files)


def brute_current(recs, until=None):
    state = {}
    for r in recs:
        c = r["c"]
        if until is not None and c[0] > until:
            continue
        if c[2] in ("I", "U"):
            state[c[6]] = (c[6], c[7], c[0], r["txn"])
        if c[2] == "D" or (c[2] == "U" and c[4] != c[6]):
            key = c[4]
            if c[2] == "U" and key == c[6]:
                continue
            state.pop(key, None)
    return state


def test_current_state(spark, feed):
    folder, recs = feed
    want = {k: v for k, v in brute_current(recs).items()}
    got = es.current_state(spark, folder).collect()
    assert {r["acct_id"]: (r["acct_id"], r["name"], r["last_commit_ts"], r["last_txn_id"]) for r in got} == want
    assert len(got) == len(want)
    for r in got:
        assert r["pk_hash"] == hashlib.md5(("null" if r["acct_id"] is None else r["acct_id"]).encode()).hexdigest()


def test_state_as_of(spark, feed):
    folder, recs = feed
    at = "2026-03-01 00:00:20.000000"
    want = brute_current(recs, until=at)
    got = es.state_as_of(spark, folder, at=at).collect()
    assert {r["acct_id"]: (r["acct_id"], r["name"], r["last_commit_ts"]) for r in got} == {k: v[:3] for k, v in want.items()}


def test_incremental_upsert_equals_full(spark, feed, tmp_path):
    folder, recs = feed
    table = str(tmp_path / "state")
    got = es.incremental_upsert(spark, folder, cutoff="2026-03-16 00:00:00", out_dir=table)
    full = es.current_state(spark, folder)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)

    # after the first run, the table held the state of the files landed by then (1 and 3)
    t = LandingTables.load(spark, folder)
    schema = es.state_table(es.state_events(t)).schema
    run1 = es.present(t, read_buckets(spark, table, schema, before=1), es.ACCT).collect()
    want = brute_current([r for r in recs if r["file_id"] != 2])
    assert {r["acct_id"]: (r["acct_id"], r["name"], r["last_commit_ts"], r["last_txn_id"]) for r in run1} == want


def test_sequence_anomalies(spark, feed):
    folder, recs = feed
    present, want = set(), set()
    for r in recs:
        c = r["c"]
        if c[2] == "I":
            if c[6] in present:
                want.add((c[6], r["file_id"], r["line_no"], "double_insert"))
            present.add(c[6])
        else:
            if c[4] not in present:
                want.add((c[4], r["file_id"], r["line_no"], "missing_key"))
            present.discard(c[4])
            if c[2] == "U":
                present.add(c[6])
    got = {tuple(r) for r in es.change_sequence_anomalies(spark, folder).collect()}
    assert got == want


def test_scd2_history(spark, feed):
    folder, recs = feed
    seen, versions, open_ = set(), [], {}
    for r in recs:
        if r["line"] in seen:
            continue
        seen.add(r["line"])
        c = r["c"]
        if c[2] in ("I", "U"):
            if c[6] in open_:
                versions[open_[c[6]]][2] = c[0]
            versions.append([c[6], c[0], None, c[7]])
            open_[c[6]] = len(versions) - 1
        if c[2] == "D" or (c[2] == "U" and c[4] != c[6]):
            if c[4] in open_:
                versions[open_.pop(c[4])][2] = c[0]
    want = sorted((tuple(v) for v in versions), key=str)
    got = es.change_history_scd2(spark, folder).collect()
    assert sorted(((r["acct_id"], r["valid_from"], r["valid_to"], r["name"]) for r in got), key=str) == want
    assert all(r["is_current"] == (r["valid_to"] is None) for r in got)


def test_key_change_chains(spark, feed):
    folder, recs = feed
    edges = {}
    for r in recs:
        c = r["c"]
        if c[2] == "U" and c[4] is not None and c[6] is not None and c[4] != c[6]:
            edges[c[4]] = c[6]  # later records overwrite earlier ones
    want = {}
    for src in edges:
        cur, hops, seen = src, 0, {src}
        while cur in edges:
            cur, hops = edges[cur], hops + 1
            if cur in seen:
                cur, hops = None, None
                break
            seen.add(cur)
        want[src] = (cur, hops)
    got = {r[0]: (r[1], r[2]) for r in es.key_change_chains(spark, folder).collect()}
    assert got == want


def test_dedup_changes(spark, tmp_path_factory):
    files = make_feed(3)
    folder = str(tmp_path_factory.mktemp("dedup"))
    write_zone(spark, folder, files)
    landed = {1: 10, 2: 20, 3: 15}
    groups: dict[tuple, list] = {}
    for f, fl in enumerate(files):
        for line in fl:
            cells = line.split("|")
            c = tuple(clean(x) for x in cells)
            if len(cells) == 8 and c[0] != "commit_ts":
                groups.setdefault(c, []).append(f + 1)
    want = {}
    for c, fids in groups.items():
        key = c[6] if c[2] == "I" else c[4]
        h = hashlib.md5(("null" if key is None else key).encode()).hexdigest()
        want[(*c[:4], *c[6:], h)] = (len(fids), min(fids, key=lambda i: (landed[i], i)))
    got = {tuple(r[:7]): (r["copies"], r["first_file_id"]) for r in es.dedup_changes(spark, folder).collect()}
    assert got == want


def test_chain_resolution_cycles(spark):
    from changeyard.operators.state import resolve_chains

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("z", "x")], "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in resolve_chains(edges).collect()}
    assert got == {"a": ("d", 3), "b": ("d", 2), "c": ("d", 1), "x": (None, None), "y": (None, None), "z": (None, None)}


def test_chain_resolution_computes_its_edges_once(spark):
    from pyspark.sql import functions as F

    from changeyard.operators.state import resolve_chains

    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        computed.add(1)
        return key

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "src string, dst string").select(counted("src").alias("src"), "dst")
    assert resolve_chains(edges).count() == 3
    assert computed.value == 3


def test_unannounced_files_are_reported(spark, feed):
    from changeyard.plans.audits import unannounced_line_files

    folder, _ = feed
    assert [tuple(r) for r in unannounced_line_files(spark, folder).collect()] == [(99, "change", 1)]


def test_chain_resolution_long_chains(spark):
    from changeyard.operators.state import resolve_chains

    # A 70-step chain, a branch joining it midway, and a 3-cycle with a tail.
    edges = [(f"n{i}", f"n{i + 1}") for i in range(70)] + [("b", "n35"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("t", "c1")]
    got = {r[0]: (r[1], r[2]) for r in resolve_chains(spark.createDataFrame(edges, "src string, dst string")).collect()}
    for i in range(70):
        assert got[f"n{i}"] == ("n70", 70 - i)
    assert got["b"] == ("n70", 36)
    assert all(got[k] == (None, None) for k in ("c1", "c2", "c3", "t"))


@pytest.mark.parametrize("direction", ["lead", "lag"])
def test_neighbours_of_a_key_that_changes_every_second(spark, direction):
    from pyspark.sql import functions as F

    from changeyard.operators import state as st

    # Made-up events: one key changes every second of two hours, another every 25 minutes.
    base = dt.datetime(2026, 3, 1, 9, 55)
    rows = [("hot", n) for n in range(7200)] + [("calm", n) for n in range(0, 7200, 1500)]
    events = spark.createDataFrame([([k], (str(base + dt.timedelta(seconds=n)), n), n) for k, n in rows], "key array<string>, ord struct<commit_ts: string, txn_id: bigint>, n int")
    # the edges of a key's buckets meet in one task: they must stay few
    assert st.bucketed(events).select("key", "_b").distinct().filter("key[0] = 'hot'").count() <= 13
    found = {(r["key"][0], r["n"]): r["other"] for r in st.neighbour(events, F.col("n"), "other", direction).collect()}
    step = {"hot": 1, "calm": 1500}
    want = {(k, n): n + (step[k] if direction == "lead" else -step[k]) for k, n in rows}
    assert found == {at: other if (at[0], other) in want else None for at, other in want.items()}
