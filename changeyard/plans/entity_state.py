"""Entity state from a change feed: current state, point-in-time state, history,
sequence anomalies, key chains, deduplication and column-level change analysis.

The feed's records are applied in order of (commit time text, transaction id,
raw line). See :mod:`changeyard.operators.state` for how each query stays
balanced when one key holds a large share of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.keys import composite_key
from changeyard.functions.text import cleanse_cell, split_cells
from changeyard.operators import state as st
from changeyard.operators.buckets import merge_into, next_version, read_buckets
from changeyard.plans.audits import FIRST_DIR_NAMES_SQL
from changeyard.plans.sqltext import VALID_CHANGE_RECORDS, ccell, clean
from changeyard.session import checkpoint_dir, fresh_dir
from changeyard.sources import landing as ld

ACCT = 1
OPS = ("I", "U", "D")
CURRENT_TS = "last_commit_ts"
CURRENT_TXN = "last_txn_id"


def sidecar_names(t: ld.LandingTables, feed_id: int) -> list[str]:
    """Trimmed column names from the sidecar of the feed's first directory (a small, bounded collect)."""
    first_dir = ld.feed_row(t, feed_id)["dirs"][0]
    for sc in t.sidecar_settings():
        if sc["feed_id"] == feed_id and sc["dir"] == first_dir:
            return [n.strip(" ") for n in sc["names"]]
    raise ValueError(f"feed {feed_id} has no sidecar in {first_dir}")


def image_names(t: ld.LandingTables, feed_id: int) -> list[str]:
    """Trimmed after-image column names of a feed."""
    feed = ld.feed_row(t, feed_id)
    names = sidecar_names(t, feed_id)
    start = feed["header_cols"] + feed["image_cols"]
    return names[start : start + feed["image_cols"]]


def ordered_changes(t: ld.LandingTables, feed_id: int = ACCT, ops: tuple[str, ...] = OPS) -> DataFrame:
    """Valid records of a feed with op in ``ops``, their keys and order.

    The order holds the raw line, from which :func:`image_of` reads the images, so
    that shuffles carry each record once.
    """
    recs = ld.valid_change_records(t, [feed_id]).filter(F.col("op").isin(*ops))
    return recs.select(
        "file_id",
        "line_no",
        "op",
        ld.image_cells("before", F.col("key_cols")).alias("before_key"),
        ld.image_cells("after", F.col("key_cols")).alias("after_key"),
        F.struct(
            F.col("commit_ts"), ld.clean_cell(1).try_cast("bigint").alias("txn_id"), F.col("line"), F.col("file_id"), F.col("line_no")
        ).alias("ord"),
    )


def image_of(feed: dict, line: F.Column, image: str = "after") -> F.Column:
    """The cleansed cells of a raw record's ``before`` or ``after`` image."""
    start = feed["header_cols"] + (feed["image_cols"] if image == "after" else 0)
    cells = F.slice(split_cells(line), start + 1, feed["image_cols"])
    return F.transform(cells, lambda c: cleanse_cell(F.nullif(c, F.lit(""))))


def state_events(t: ld.LandingTables, feed_id: int = ACCT, until: str | None = None) -> DataFrame:
    changes = ordered_changes(t, feed_id)
    if until is not None:
        changes = changes.filter(F.col("ord.commit_ts") <= F.lit(until))
    return st.change_events(changes, [])


def state_table(events: DataFrame) -> DataFrame:
    """Last event per key, removals included (the mergeable form of the state)."""
    return st.latest_per_key(events, [])


def present(t: ld.LandingTables, state: DataFrame, feed_id: int, with_txn: bool = True, with_hash: bool = True) -> DataFrame:
    """Live rows of a state table under the image's column names."""
    rows = st.live(state).select("key", "ord", image_of(ld.feed_row(t, feed_id), F.col("ord.line")).alias("image"))
    cols = [F.col("image")[i].alias(n) for i, n in enumerate(image_names(t, feed_id))]
    cols.append(F.col("ord.commit_ts").alias(CURRENT_TS))
    if with_txn:
        cols.append(F.col("ord.txn_id").alias(CURRENT_TXN))
    if with_hash:
        cols.append(F.md5(F.array_join("key", "~", "null")).alias("pk_hash"))
    return rows.select(*cols)


def write_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` as Parquet with each file sorted by ``key`` (refusing an existing path); read it back."""
    df.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def current_state_rows(t: ld.LandingTables, feed_id: int = ACCT) -> DataFrame:
    """Current row of every live key, not yet written."""
    return present(t, state_table(state_events(t, feed_id)), feed_id)


def current_state(spark: SparkSession, folder: str, feed_id: int = ACCT, out_dir: str | None = None) -> DataFrame:
    """Current row of every live key (the feed applied in order to an empty table), written as a table keyed by the key column."""
    t = ld.LandingTables.load(spark, folder)
    rows = current_state_rows(t, feed_id)
    return write_table(rows, out_dir or fresh_dir(spark, "current-state"), rows.columns[0])


def upsert_state(t: ld.LandingTables, table: str, feed_id: int = ACCT) -> DataFrame:
    """Merge the changes of the landed files in ``t`` into the state table at ``table``, new or not.

    Only the key buckets that the changes touch are read and rewritten. Returns the state.
    """
    spark = t.landings.sparkSession
    checkpoint_dir(spark)
    latest = state_table(state_events(t, feed_id)).checkpoint()  # read twice by the merge
    merge_into(table, next_version(spark, table), latest)
    return read_buckets(spark, table, latest.schema)


def incremental_upsert(
    spark: SparkSession, folder: str, cutoff: str = "2026-03-15 00:00:00", feed_id: int = ACCT, out_dir: str | None = None
) -> DataFrame:
    """Run 1 writes the state of files landed by ``cutoff``; run 2 merges later files into it.

    Returns the live rows of the merged table. The written state keeps each
    key's last event, removals included, so late records in later files can
    neither overwrite newer rows nor revive removed keys.
    """
    t = ld.LandingTables.load(spark, folder)
    table = out_dir or fresh_dir(spark, "state")
    c = F.to_timestamp(F.lit(cutoff + "Z"), "yyyy-MM-dd HH:mm:ssX")  # the cutoff is a UTC time
    upsert_state(_restrict_landings(t, F.col("landed_at") <= c), table, feed_id)
    return present(t, upsert_state(_restrict_landings(t, F.col("landed_at") > c), table, feed_id), feed_id)


def _restrict_landings(t: ld.LandingTables, cond) -> ld.LandingTables:
    return t.with_landings(t.landings.filter(cond))


def state_as_of(spark: SparkSession, folder: str, at: str = "2026-03-20 00:00:00.000000", feed_id: int = ACCT) -> DataFrame:
    """Keys live as of commit time ``at`` (compared as text), whenever their files landed."""
    t = ld.LandingTables.load(spark, folder)
    return present(t, state_table(state_events(t, feed_id, until=at)), feed_id, with_txn=False, with_hash=False)


def change_history_scd2(spark: SparkSession, folder: str, feed_id: int = ACCT, out_dir: str | None = None) -> DataFrame:
    """Version history with validity intervals, written as a table; repeated lines count once."""
    rows = history_rows(ld.LandingTables.load(spark, folder), feed_id)
    return write_table(rows, out_dir or fresh_dir(spark, "history"), rows.columns[0])


def history_rows(t: ld.LandingTables, feed_id: int = ACCT) -> DataFrame:
    """Version history rows, not yet written."""
    names = image_names(t, feed_id)
    changes = ordered_changes(t, feed_id)
    # Repeated lines count once: keep one copy of each line, the first in order.
    changes = changes.withColumn("ord", F.struct("ord.commit_ts", "ord.txn_id", "ord.line"))
    # One shuffle on (key, bucket) serves both the dedup and the neighbour window.
    events = st.bucketed(st.change_events(changes, [])).dropDuplicates(["key", "_b", "kind", "ord"])
    with_next = st.neighbour(events, F.col("ord.commit_ts"), "valid_to", "lead")
    image = image_of(ld.feed_row(t, feed_id), F.col("ord.line"))
    versions = with_next.filter(F.col("kind") == st.SET).select("valid_to", F.col("ord.commit_ts").alias("commit_ts"), image.alias("image"))
    return versions.select(
        F.col("image")[0].alias(names[0]),
        F.col("commit_ts").alias("valid_from"),
        F.col("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col("image")[i].alias(n) for i, n in enumerate(names) if i > 0],
    )


def change_sequence_anomalies(spark: SparkSession, folder: str, feed_id: int = ACCT) -> DataFrame:
    """Double inserts, and updates or deletes of absent keys, in order with repeats included."""
    t = ld.LandingTables.load(spark, folder)
    changes = ordered_changes(t, feed_id)
    op = F.col("op")
    same = F.col("before_key").eqNullSafe(F.col("after_key"))
    # Events: (key, tested?, presence after the event).
    events = F.array(
        F.when(op == "I", F.struct(F.col("after_key").alias("key"), F.lit("I").alias("test"), F.lit(True).alias("present"))),
        F.when(op == "D", F.struct(F.col("before_key").alias("key"), F.lit("D").alias("test"), F.lit(False).alias("present"))),
        F.when((op == "U") & same, F.struct(F.col("before_key").alias("key"), F.lit("U").alias("test"), F.lit(True).alias("present"))),
        F.when((op == "U") & ~same, F.struct(F.col("before_key").alias("key"), F.lit("U").alias("test"), F.lit(False).alias("present"))),
        F.when((op == "U") & ~same, F.struct(F.col("after_key").alias("key"), F.lit(None).cast("string").alias("test"), F.lit(True).alias("present"))),
    )
    ev = changes.select("file_id", "line_no", "ord", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select(
        "file_id", "line_no", "ord", F.col("e.key").alias("key"), F.col("e.test").alias("test"), F.col("e.present").alias("present")
    )
    ev = st.neighbour(ev, F.col("present"), "was_present", "lag")
    was = F.coalesce(F.col("was_present"), F.lit(False))
    kind = F.when((F.col("test") == "I") & was, F.lit("double_insert")).when(
        F.col("test").isin("U", "D") & ~was, F.lit("missing_key")
    )
    key_col = image_names(t, feed_id)[0]
    return ev.select(F.col("key")[0].alias(key_col), "file_id", "line_no", kind.alias("kind")).filter(F.col("kind").isNotNull())


def state_and_moves(t: ld.LandingTables, feed_id: int = ACCT) -> DataFrame:
    """:func:`state_table` with ``move``: the order and new key (``dst``) of the last update that changed the key.

    One pass over the feed's records serves both the state and :func:`resolve_moves`.
    """
    events = state_events(t, feed_id)
    src, dst = F.col("before_key")[0], F.col("after_key")[0]
    moves = (F.col("op") == "U") & (F.col("kind") == st.REMOVE) & (src != dst)  # null keys compare as null
    return (
        events.groupBy("key")
        .agg(F.max(F.struct("ord", "kind")).alias("last"), F.max(F.when(moves, F.struct("ord", dst.alias("dst")))).alias("move"))
        .select("key", "last.ord", "last.kind", "move")
    )


def resolve_moves(moves: DataFrame) -> DataFrame:
    """Each changed key (``src``) with its ``final`` key and the number of ``hops`` to it; both null on a cycle.

    ``moves`` holds ``src`` and ``move``, of which the last in order counts.
    """
    checkpoint_dir(moves.sparkSession)
    return st.resolve_chains(moves.groupBy("src").agg(F.max("move").alias("m")).select("src", F.col("m.dst").alias("dst")))


def key_change_chains(spark: SparkSession, folder: str, feed_id: int = ACCT) -> DataFrame:
    """Each changed key's final identity after following key-changing updates."""
    t = ld.LandingTables.load(spark, folder)
    key_col = image_names(t, feed_id)[0]
    changes = ordered_changes(t, feed_id, ops=("U",))
    src, dst = F.col("before_key")[0], F.col("after_key")[0]
    moves = changes.filter(src != dst).select(src.alias("src"), F.struct("ord", dst.alias("dst")).alias("move"))
    return resolve_moves(moves).select(
        F.col("src").alias(key_col), F.col("final").alias("final_" + key_col), F.col("hops").cast("int").alias("hops")
    )


def dedup_changes(spark: SparkSession, folder: str, feed_id: int = ACCT, out_dir: str | None = None) -> DataFrame:
    """One row per distinct cleansed record (all cells equal, null equals null) with copies and first file."""
    t = ld.LandingTables.load(spark, folder)
    feed = ld.feed_row(t, feed_id)
    names = sidecar_names(t, feed_id)
    m, k, w = feed["header_cols"], feed["image_cols"], feed["W"]
    recs = ld.valid_change_records(t, [feed_id])
    cells = [ld.clean_cell(i).alias(f"_c{i}") for i in range(w)]
    per = recs.select("file_id", "landed_at", *cells)
    groups = per.groupBy(*[f"_c{i}" for i in range(w)]).agg(
        F.count("*").alias("copies"),
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("first_file_id"),
    )
    op = F.col("_c2")
    key = F.when(op.eqNullSafe(F.lit("I")), composite_key([F.col(f"_c{m + k + i}") for i in range(feed["key_cols"])])).otherwise(
        composite_key([F.col(f"_c{m + i}") for i in range(feed["key_cols"])])
    )
    out = groups.select(
        *[F.col(f"_c{i}").alias(names[i]) for i in range(m)],
        *[F.col(f"_c{m + k + i}").alias(names[m + k + i]) for i in range(k)],
        F.md5(key).alias("pk_hash"),
        "copies",
        "first_file_id",
    )
    path = out_dir or fresh_dir(spark, "dedup-changes")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _updates(t: ld.LandingTables) -> DataFrame:
    """Valid updates of every change feed with cleansed before and after images."""
    recs = ld.valid_change_records(t).filter(F.col("op") == "U")
    return recs.select(
        "feed_id", "file_id", "line_no", "key_cols",
        ld.image_cells("before").alias("b"), ld.image_cells("after").alias("a"),
    )


def _after_names_by_feed(t: ld.LandingTables) -> DataFrame:
    """feed_id and trimmed after-image names of every change feed (a small table)."""
    rows = [(f, image_names(t, f)) for f, d in t.feed_settings().items() if d["record_kind"] == ld.CHANGE]
    return t.feeds.sparkSession.createDataFrame(rows, "feed_id bigint, names array<string>")


def _diff() -> F.Column:
    return F.transform("a", lambda x, i: ~x.eqNullSafe(F.col("b")[i]))


def changed_columns_per_update(spark: SparkSession, folder: str) -> DataFrame:
    """Per update: the after-image names whose value differs from the before image."""
    t = ld.LandingTables.load(spark, folder)
    ups = _updates(t).join(ld.small_side(_after_names_by_feed(t), len(t.feed_settings())), "feed_id")
    changed = F.filter(
        F.transform("names", lambda n, i: F.when(~F.col("a")[i].eqNullSafe(F.col("b")[i]), n)), lambda x: x.isNotNull()
    )
    return ups.select("feed_id", "file_id", "line_no", changed.alias("changed")).select(
        "feed_id", "file_id", "line_no", "changed", F.size("changed").alias("n_changed")
    )


def noop_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose before and after images are equal at every position."""
    t = ld.LandingTables.load(spark, folder)
    ups = _updates(t)
    key = F.array_join(F.slice("b", 1, F.col("key_cols")), "~", "null")
    return ups.filter(F.col("a").eqNullSafe(F.col("b"))).select("feed_id", "file_id", "line_no", F.md5(key).alias("pk_hash"))


def column_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per change feed and image column: the feed's updates and how many change that column."""
    t = ld.LandingTables.load(spark, folder)
    ups = _updates(t)
    per_feed = ups.groupBy("feed_id").agg(F.count("*").alias("updates"))
    per_col = (
        ups.select("feed_id", F.posexplode(_diff()).alias("position", "d"))
        .groupBy("feed_id", "position")
        .agg(F.count_if("d").alias("changed"))
    )
    names = _after_names_by_feed(t).select("feed_id", F.posexplode("names").alias("position", "name"))
    return (
        names.join(per_feed, "feed_id", "left")
        .join(per_col, ["feed_id", "position"], "left")
        .select(
            "feed_id",
            F.col("position").cast("int"),
            "name",
            F.coalesce("updates", F.lit(0)).cast("long").alias("updates"),
            F.coalesce("changed", F.lit(0)).cast("long").alias("changed"),
        )
    )


# Reference SQL (DuckDB) for the acct feed: the same rules with plain windows.
_ACCT_NAMES = ["acct_id", "holder_name", "status", "open_date", "balance", "branch_code"]
_R = (
    "r AS (SELECT file_id, line_no, line, op, commit_ts, TRY_CAST(" + clean("nullif(cells[2], '')") + " AS BIGINT) AS txn, "
    f"[{ccell(4)}] AS bk, [{ccell(10)}] AS ak, [" + ", ".join(ccell(i) for i in range(10, 16)) + "] AS img "
    f"FROM {VALID_CHANGE_RECORDS} WHERE feed_id = 1 AND op IN ('I', 'U', 'D'){{until}})"
)
_E = (
    "e AS (SELECT ak AS key, 'set' AS kind, img, commit_ts, txn, line FROM r WHERE op IN ('I', 'U') "
    "UNION ALL SELECT bk, 'remove', NULL, commit_ts, txn, line FROM r WHERE op = 'D' OR (op = 'U' AND bk IS DISTINCT FROM ak))"
)
_LAST = (
    "l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY commit_ts DESC, txn DESC NULLS LAST, line DESC) AS rn FROM e)"
)
_IMG_COLS = ", ".join(f"img[{i + 1}] AS {n}" for i, n in enumerate(_ACCT_NAMES))
CURRENT_STATE_SQL = (
    f"WITH {_R.format(until='')}, {_E}, {_LAST} SELECT {_IMG_COLS}, commit_ts AS last_commit_ts, txn AS last_txn_id, "
    "md5(coalesce(img[1], 'null')) AS pk_hash FROM l WHERE rn = 1 AND kind = 'set'"
)
INCREMENTAL_UPSERT_SQL = CURRENT_STATE_SQL
STATE_AS_OF_SQL = (
    f"WITH {_R.format(until=chr(32) + 'AND commit_ts <= ' + chr(39) + '2026-03-20 00:00:00.000000' + chr(39))}, {_E}, {_LAST} "
    f"SELECT {_IMG_COLS}, commit_ts AS last_commit_ts FROM l WHERE rn = 1 AND kind = 'set'"
)
CHANGE_HISTORY_SCD2_SQL = (
    f"WITH {_R.format(until='')}, d AS (SELECT DISTINCT op, commit_ts, txn, line, bk, ak, img FROM r), "
    "e AS (SELECT ak AS key, 'set' AS kind, img, commit_ts, txn, line FROM d WHERE op IN ('I', 'U') "
    "UNION ALL SELECT bk, 'remove', NULL, commit_ts, txn, line FROM d WHERE op = 'D' OR (op = 'U' AND bk IS DISTINCT FROM ak)), "
    "v AS (SELECT *, lead(commit_ts) OVER (PARTITION BY key ORDER BY commit_ts, txn NULLS FIRST, line) AS valid_to FROM e) "
    "SELECT img[1] AS acct_id, commit_ts AS valid_from, valid_to, valid_to IS NULL AS is_current, "
    + ", ".join(f"img[{i + 1}] AS {n}" for i, n in enumerate(_ACCT_NAMES) if i > 0)
    + " FROM v WHERE kind = 'set'"
)
CHANGE_SEQUENCE_ANOMALIES_SQL = (
    f"WITH {_R.format(until='')}, e AS ("
    "SELECT ak AS key, 'I' AS test, true AS present, commit_ts, txn, line, file_id, line_no FROM r WHERE op = 'I' "
    "UNION ALL SELECT bk, 'D', false, commit_ts, txn, line, file_id, line_no FROM r WHERE op = 'D' "
    "UNION ALL SELECT bk, 'U', true, commit_ts, txn, line, file_id, line_no FROM r WHERE op = 'U' AND bk IS NOT DISTINCT FROM ak "
    "UNION ALL SELECT bk, 'U', false, commit_ts, txn, line, file_id, line_no FROM r WHERE op = 'U' AND bk IS DISTINCT FROM ak "
    "UNION ALL SELECT ak, NULL, true, commit_ts, txn, line, file_id, line_no FROM r WHERE op = 'U' AND bk IS DISTINCT FROM ak), "
    "k AS (SELECT *, coalesce(lag(present) OVER (PARTITION BY key ORDER BY commit_ts, txn NULLS FIRST, line, file_id, line_no), false) AS was FROM e) "
    "SELECT key[1] AS acct_id, file_id, line_no, CASE WHEN test = 'I' AND was THEN 'double_insert' "
    "WHEN test IN ('U', 'D') AND NOT was THEN 'missing_key' END AS kind FROM k "
    "WHERE (test = 'I' AND was) OR (test IN ('U', 'D') AND NOT was)"
)
KEY_CHANGE_CHAINS_SQL = (
    f"WITH RECURSIVE {_R.format(until='')}, edges AS (SELECT bk[1] AS src, arg_max(ak[1], (commit_ts, txn, line, file_id, line_no)) AS dst "
    "FROM r WHERE op = 'U' AND bk[1] IS NOT NULL AND ak[1] IS NOT NULL AND bk[1] <> ak[1] GROUP BY 1), "
    "walk(src, cur, hops, path) AS (SELECT src, dst, 1, [src, dst] FROM edges UNION ALL "
    "SELECT w.src, e.dst, w.hops + 1, list_append(w.path, e.dst) FROM walk w JOIN edges e ON e.src = w.cur "
    "WHERE NOT list_contains(w.path, e.dst)), "
    "last AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY hops DESC) AS rn FROM walk) "
    "SELECT src AS acct_id, CASE WHEN cur IN (SELECT src FROM edges) THEN NULL ELSE cur END AS final_acct_id, "
    "CAST(CASE WHEN cur IN (SELECT src FROM edges) THEN NULL ELSE hops END AS INTEGER) AS hops FROM last WHERE rn = 1"
)
DEDUP_CHANGES_SQL = (
    "SELECT c0 AS commit_ts, c1 AS txn_id, c2 AS op, c3 AS user_id, "
    + ", ".join(f"c{10 + i} AS {n}" for i, n in enumerate(_ACCT_NAMES))
    + ", md5(CASE WHEN c2 = 'I' THEN coalesce(c10, 'null') ELSE coalesce(c4, 'null') END) AS pk_hash, count(*) AS copies, "
    "(array_agg(file_id ORDER BY landed_at, file_id))[1] AS first_file_id FROM (SELECT file_id, landed_at, "
    + ", ".join(f"{ccell(i)} AS c{i}" for i in range(16))
    + f" FROM {VALID_CHANGE_RECORDS} WHERE feed_id = 1) GROUP BY " + ", ".join(f"c{i}" for i in range(16))
)
_U = (
    "u AS (SELECT feed_id, file_id, line_no, m, k, key_cols, "
    "list_transform(list_slice(cells, m + 1, m + k), lambda x: " + clean("nullif(x, '')") + ") AS b, "
    "list_transform(list_slice(cells, m + k + 1, m + 2 * k), lambda x: " + clean("nullif(x, '')") + ") AS a "
    f"FROM {VALID_CHANGE_RECORDS} WHERE op = 'U')"
)
NOOP_UPDATES_SQL = (
    f"WITH {_U} SELECT feed_id, file_id, line_no, md5(array_to_string(list_transform(list_slice(b, 1, key_cols), "
    "lambda x: coalesce(x, 'null')), '~')) AS pk_hash FROM u WHERE a IS NOT DISTINCT FROM b"
)
_NAMES = (
    "n AS (SELECT f.feed_id, list(name ORDER BY position)[f.header_cols + f.image_cols + 1 : f.header_cols + 2 * f.image_cols] AS names "
    f"FROM {FIRST_DIR_NAMES_SQL} x JOIN feeds f USING (feed_id) WHERE f.record_kind = 'change' "
    "GROUP BY f.feed_id, f.header_cols, f.image_cols)"
)
CHANGED_COLUMNS_PER_UPDATE_SQL = (
    f"WITH {_U}, {_NAMES} SELECT feed_id, file_id, line_no, ch AS changed, CAST(len(ch) AS INTEGER) AS n_changed FROM "
    "(SELECT u.feed_id, u.file_id, u.line_no, list_filter(list_transform(generate_series(1, u.k), "
    "lambda i: CASE WHEN u.a[i] IS DISTINCT FROM u.b[i] THEN n.names[i] END), lambda x: x IS NOT NULL) AS ch FROM u JOIN n USING (feed_id))"
)
COLUMN_CHANGE_FREQUENCY_SQL = (
    f"WITH {_U}, {_NAMES}, p AS (SELECT feed_id, unnest(generate_series(0, len(names) - 1)) AS position, unnest(names) AS name FROM n), "
    "c AS (SELECT feed_id, position, count(*) FILTER (WHERE a[position + 1] IS DISTINCT FROM b[position + 1]) AS changed, count(*) AS updates "
    "FROM u JOIN p USING (feed_id) GROUP BY ALL) "
    "SELECT p.feed_id, CAST(p.position AS INTEGER) AS position, p.name, coalesce(c.updates, 0) AS updates, coalesce(c.changed, 0) AS changed "
    "FROM p LEFT JOIN c USING (feed_id, position)"
)
