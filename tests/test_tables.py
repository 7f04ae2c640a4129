"""Every table query against its reference SQL on the smallest tables, and plan checks."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from changeyard.plans import  entity_state, keys_and_copies, sketches

TABLES = ["feeds", "sidecars", "landings", "change_lines", "extract_lines"]
SKIP = {"WIDTH_QUARANTINE_SQL", "INCREMENTAL_UPSERT_SQL"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def test_distinct_key_estimates_within_error(spark, data_dir):
    got = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_keys_per_feed(spark, data_dir).collect()}
    _, exact = duck(data_dir, sketches.EXACT_DISTINCT_KEYS_PER_FEED_SQL)
    assert len(got) == len(exact)
    for feed, day, n in exact:
        est = got[(feed, day)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_heavy_hitters_within_error(spark, data_dir):
    got = {(r[0], r[1]): r[2] for r in sketches.approx_heavy_hitter_keys(spark, data_dir).collect()}
    from changeyard.plans.sqltext import ALIGNED_KEY_TEXT, VALID_CHANGE_RECORDS

    _, rows = duck(
        data_dir,
        f"SELECT feed_id, kt, c, sum(c) OVER (PARTITION BY feed_id) FROM (SELECT feed_id, kt, count(*) AS c "
        f"FROM (SELECT *, {ALIGNED_KEY_TEXT} AS kt FROM {VALID_CHANGE_RECORDS}) GROUP BY 1, 2)",
    )
    exact = {(f, k): (c, n) for f, k, c, n in rows}
    for key, (c, n) in exact.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        c, n = exact[key]
        assert c >= 0.005 * n and abs(est - c) <= 0.005 * n


def test_lag_quantiles_within_rank_error(spark, data_dir):
    from changeyard.plans.sqltext import VALID_CHANGE_RECORDS

    _, rows = duck(
        data_dir,
        "SELECT feed_id, list(epoch(landed_at) - epoch(try_strptime(commit_ts, '%Y-%m-%d %H:%M:%S.%f'))) "
        f"FROM {VALID_CHANGE_RECORDS} WHERE try_strptime(commit_ts, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL GROUP BY 1",
    )
    lags = {f: sorted(v) for f, v in rows}
    got = sketches.approx_landing_lag_quantiles(spark, data_dir).collect()
    assert {r[0] for r in got} == set(lags)
    for r in got:
        v = lags[r[0]]
        n = len(v)
        for q, val in zip((0.5, 0.9, 0.99), r[1:]):
            ranks = [i for i, x in enumerate(v) if abs(x - val) < 1e-6]
            assert ranks and any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_keys_limit_per_task_before_shuffle(spark, data_dir):
    plan = _plan(keys_and_copies.hot_keys_top(spark, data_dir))
    assert "WindowGroupLimit" in plan


def test_metadata_joins_are_broadcast(spark, data_dir):
    from changeyard.sources.landing import LandingTables

    plan = _plan(entity_state.current_state_rows(LandingTables.load(spark, data_dir)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
