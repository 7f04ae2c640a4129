"""Applying a change stream to keyed state, without putting a hot key in one task.

A change record becomes one or two *events* on keys:

* ``I`` and ``U`` set their after key to the after image;
* ``D`` removes its before key;
* a ``U`` whose before key differs from its after key also removes the before key.

Records are ordered by an *order* struct (commit time text, transaction id,
raw line, then file and line position as a final tie-break). Everything below
is expressed with aggregations and windows that stay balanced when one key
holds a third of all events:

* the latest event per key is a ``max`` over a struct that starts with the
  order, an aggregate Spark computes partially on the map side;
* the neighbour of an event in its key's order (next or previous event) is
  computed in two levels: within (key, time bucket) by a window, and across
  buckets by a window over each bucket's edge rows only. The bucket is a
  prefix of the commit time text, which is monotone in the order. It spans ten
  minutes: short enough to spread a hot key over many tasks, and long enough
  that a key's bucket edges, which meet in one task, stay few however often
  the key changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SET, REMOVE = "set", "remove"

# Commit-time prefix that defines a bucket: "yyyy-MM-dd HH:m", ten minutes.
BUCKET_CHARS = 15


def change_events(records: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Events of change records.

    ``records`` needs ``op``, ``before_key``, ``after_key`` (non-null arrays of
    key cells, so a null cell is an ordinary key value), ``ord`` and the
    ``payload`` columns. Returns ``key``, ``ord``, ``kind`` and the payload
    (null for removals), plus every other column of ``records``.
    """
    op = F.col("op")
    differs = ~F.col("before_key").eqNullSafe(F.col("after_key"))
    events = F.array(
        F.when(op.isin("I", "U"), F.struct(F.col("after_key").alias("key"), F.lit(SET).alias("kind"))),
        F.when((op == "D") | ((op == "U") & differs), F.struct(F.col("before_key").alias("key"), F.lit(REMOVE).alias("kind"))),
    )
    out = records.select("*", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
    nulled = [F.when(F.col("e.kind") == SET, F.col(c)).alias(c) for c in payload]
    rest = [c for c in records.columns if c not in payload]
    return out.select(*rest, F.col("e.key").alias("key"), F.col("e.kind").alias("kind"), *nulled)


def latest_per_key(events: DataFrame, payload: Sequence[str], by: Sequence[str] = ("key",)) -> DataFrame:
    """The last event of every key: the ``by`` columns, ord, kind and payload (partial aggregation, skew-safe)."""
    last = F.max(F.struct(F.col("ord"), F.col("kind"), *[F.col(c) for c in payload])).alias("last")
    return events.groupBy(*by).agg(last).select(
        *by, F.col("last.ord").alias("ord"), F.col("last.kind").alias("kind"), *[F.col("last." + c).alias(c) for c in payload]
    )


def live(state: DataFrame) -> DataFrame:
    """Keys whose last event set them."""
    return state.filter(F.col("kind") == SET)


def _bucket() -> Column:
    return F.substring(F.col("ord.commit_ts"), 1, BUCKET_CHARS)


def bucketed(events: DataFrame) -> DataFrame:
    """Events with their bucket ``_b``, hash-partitioned on (key, bucket).

    Operators that group by (key, bucket, ...) or window over (key, bucket),
    such as a deduplication followed by :func:`neighbour`, then share this
    one shuffle.
    """
    return events.withColumn("_b", _bucket()).repartition("key", "_b")


def neighbour(events: DataFrame, value: Column, name: str, direction: str) -> DataFrame:
    """Add ``name``: ``value`` of the next (``lead``) or previous (``lag``) event of the same key.

    Two levels keep a hot key balanced. A window within (key, bucket) serves
    every event but the one at the bucket's far end. Those are served by a
    window over the key restricted to bucket edges (at most two rows per key
    and bucket): ordered by bucket and order, the next edge row after a
    bucket's last event is the next bucket's first event, and vice versa for
    ``lag``. Both branches read the same windowed rows, so Spark computes and
    shuffles the events once and reuses that exchange.
    """
    if direction not in ("lead", "lag"):
        raise ValueError("direction is lead or lag")
    df = events if "_b" in events.columns else events.withColumn("_b", _bucket())
    df = df.withColumn("_v", value)
    inner = Window.partitionBy("key", "_b").orderBy("ord")
    fwd, back = F.lead(F.lit(1)).over(inner).isNull(), F.lag(F.lit(1)).over(inner).isNull()
    if direction == "lead":
        step, at_end, facing = F.lead("_v").over(inner), fwd, back
    else:
        step, at_end, facing = F.lag("_v").over(inner), back, fwd
    df = df.select("*", step.alias("_in"), at_end.alias("_edge"), facing.alias("_faces"))
    outer = Window.partitionBy("key").orderBy("_b", "ord")
    hop = (F.lead("_v") if direction == "lead" else F.lag("_v")).over(outer)
    border = df.filter(F.col("_edge") | F.col("_faces")).withColumn(name, hop).filter(F.col("_edge"))
    middle = df.filter(~F.col("_edge")).withColumn(name, F.col("_in"))
    return middle.unionByName(border).drop("_b", "_v", "_in", "_edge", "_faces")


def resolve_chains(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Follow ``src -> dst`` edges (one per src) to each src's final key by pointer doubling.

    Returns ``src``, ``final`` and ``hops``; a src whose path reaches a cycle
    gets null ``final`` and ``hops``. Each round halves the remaining path
    length, so rounds grow with the logarithm of the longest chain; lineage is
    cut before the first round, which reads the edges twice, and after every round.
    """
    edges = edges.checkpoint() if checkpoint else edges.cache()
    srcs = edges.select(F.col("src").alias("k"))
    state = (
        edges.join(srcs.withColumnRenamed("k", "dst").withColumn("_has", F.lit(True)), "dst", "left")
        .select(
            F.col("src").alias("k"),
            F.col("dst").alias("p"),
            F.lit(1).cast("long").alias("h"),
            F.col("_has").isNull().alias("done"),
        )
    )
    state = state.checkpoint() if checkpoint else state.cache()
    n = state.count()
    for _ in range(max(1, n).bit_length() + 2):  # a path still open after this many doublings is a cycle
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        look = state.select(F.col("k").alias("p"), F.col("p").alias("p2"), F.col("h").alias("h2"), F.col("done").alias("d2"))
        nxt = state.join(look, "p", "left").select(
            "k",
            F.when(F.col("done"), F.col("p")).otherwise(F.col("p2")).alias("p"),
            F.when(F.col("done"), F.col("h")).otherwise(F.col("h") + F.col("h2")).alias("h"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("d2")).alias("done"),
        )
        state = nxt.checkpoint() if checkpoint else nxt.cache()
    return state.select(
        F.col("k").alias("src"),
        F.when(F.col("done"), F.col("p")).alias("final"),
        F.when(F.col("done"), F.col("h")).alias("hops"),
    )
