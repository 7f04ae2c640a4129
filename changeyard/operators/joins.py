"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side we are willing to ship to every executor. The
# sides broadcast here are per-file metadata of a few numeric columns (about
# 50 bytes a row), so this caps a broadcast near 50 MB; a landing log holds one
# row per delivered file, and beyond a million files the join falls back to a
# shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The count is a small job over an already small table (a landing log, a
    feed list, a sidecar list); it replaces the planner's size estimate, which
    for compressed columnar input is not an upper bound.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
