"""Queries about repeated deliveries, key texts and transactions.

Grouping is always by the finest natural key first (line, file, key text or
transaction), which Spark aggregates partially on the map side; a key holding
a third of the rows therefore reaches the reducer as one partial row per map
task. Top-k uses a ranking window under a limit, which Spark plans with a
partial per-task limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.functions import text as tx
from changeyard.operators.joins import bounded_broadcast
from changeyard.session import checkpoint_dir
from changeyard.plans.sqltext import ALIGNED_KEY_TEXT, NON_BLANK, VALID_CHANGE_RECORDS, clean, image_key_text
from changeyard.sources import landing as ld


def duplicate_change_records(spark: SparkSession, folder: str) -> DataFrame:
    """Change lines occurring more than once in a feed (byte-equal text): copies and files holding them.

    A first pass counts lines by a 128-bit hash of their text, so the text
    itself is not shuffled; only lines whose hash occurs more than once are
    fetched again (through a broadcast semi-join when that set passes the size
    check) and grouped by their exact text, so a hash collision cannot merge
    different lines.
    """
    t = ld.LandingTables.load(spark, folder)
    files = t.delivered().select("file_id", "feed_id")
    lines = ld.lines_of(t.change_lines.filter(tx.has_content("line")), files, t.landing_bound())
    hashed = lines.withColumn("h", F.unhex(F.md5("line")))
    repeated = (
        hashed.groupBy("feed_id", "h").agg(F.count("*").alias("n")).filter(F.col("n") > 1).select("feed_id", "h")
    )
    # Materialized once, so the size check and the join do not repeat the hash pass.
    checkpoint_dir(spark)
    repeated = repeated.checkpoint(eager=True)
    candidates = hashed.join(bounded_broadcast(repeated), ["feed_id", "h"], "left_semi")
    # Per (feed, line, file) first, so the distinct-file count needs no second pass over lines.
    per_file = candidates.groupBy("feed_id", "line", "file_id").agg(F.count("*").alias("n"))
    return (
        per_file.groupBy("feed_id", "line")
        .agg(F.sum("n").alias("copies"), F.count("*").alias("files"))
        .filter(F.col("copies") > 1)
        .select("feed_id", "line", F.col("copies").cast("long"), F.col("files").cast("long"))
    )


DUPLICATE_CHANGE_RECORDS_SQL = (
    "SELECT f.feed_id, c.line, count(*) AS copies, count(DISTINCT c.file_id) AS files FROM change_lines c "
    f"JOIN (SELECT DISTINCT file_id, feed_id FROM landings) f USING (file_id) WHERE {NON_BLANK} "
    "GROUP BY ALL HAVING count(*) > 1"
)


def replayed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose lines exactly repeat an earlier-landed file of the same feed.

    Each file is summarised by its row count and two order-insensitive sums of
    64-bit hashes of (line_no, line); files that agree on all three are
    candidates, and every candidate is then confirmed line by line against its
    group's original, so a hash collision cannot produce a false match.
    """
    t = ld.LandingTables.load(spark, folder)
    files = t.delivered().select("file_id", "feed_id", "landed_at")
    lines = t.change_lines.unionByName(t.extract_lines)
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64("line", "line_no", F.lit(17)).cast("decimal(38,0)")
    prints = lines.groupBy("file_id").agg(
        F.count("*").alias("lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    summary = files.join(prints, "file_id", "left").select(
        "file_id", "feed_id", "landed_at",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("h1", F.lit(0)).alias("h1"),
        F.coalesce("h2", F.lit(0)).alias("h2"),
    )
    group = Window.partitionBy("feed_id", "lines", "h1", "h2")
    ranked = summary.withColumn(
        "original_file_id", F.first("file_id").over(group.orderBy("landed_at", "file_id"))
    ).filter(F.col("file_id") != F.col("original_file_id"))
    candidates = ld.small_side(ranked.select("file_id", "original_file_id", "feed_id", F.col("lines").cast("long")), t.landing_bound())
    # Confirm: every line of the candidate equals the original's line at the same line_no.
    copy_lines = lines.join(candidates.select("file_id", "original_file_id"), "file_id")
    originals = ld.small_side(candidates.select(F.col("original_file_id").alias("file_id")).distinct(), t.landing_bound())
    orig_lines = lines.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("orig_line")
    )
    mismatched = (
        copy_lines.join(orig_lines, ["original_file_id", "line_no"], "left")
        .filter(~F.col("line").eqNullSafe(F.col("orig_line")))
        .select("file_id")
        .distinct()
    )
    return candidates.join(mismatched, "file_id", "left_anti")


REPLAYED_FILES_SQL = (
    "WITH l AS (SELECT file_id, line_no, line FROM change_lines UNION ALL SELECT file_id, line_no, line FROM extract_lines), "
    "f AS (SELECT DISTINCT file_id, feed_id, landed_at FROM landings), "
    "c AS (SELECT f.file_id, f.feed_id, f.landed_at, count(l.line_no) AS lines, "
    "coalesce(string_agg(l.line_no::VARCHAR || chr(1) || l.line, chr(2) ORDER BY l.line_no), '') AS body "
    "FROM f LEFT JOIN l USING (file_id) GROUP BY ALL), "
    "r AS (SELECT *, first_value(file_id) OVER (PARTITION BY feed_id, lines, body ORDER BY landed_at, file_id) AS original_file_id FROM c) "
    "SELECT file_id, original_file_id, feed_id, lines FROM r WHERE file_id <> original_file_id"
)


def duplicate_landing_notices(spark: SparkSession, folder: str) -> DataFrame:
    """File ids announced more than once: notices and distinct notice rows."""
    t = ld.LandingTables.load(spark, folder)
    cols = t.landings.columns
    per_row = t.landings.groupBy(*cols).agg(F.count("*").alias("n"))
    return (
        per_row.groupBy("file_id")
        .agg(F.sum("n").cast("long").alias("notices"), F.count("*").cast("long").alias("distinct_rows"))
        .filter(F.col("notices") > 1)
    )


DUPLICATE_LANDING_NOTICES_SQL = (
    "SELECT file_id, count(*) AS notices, (SELECT count(*) FROM (SELECT DISTINCT * FROM landings x WHERE x.file_id = l.file_id)) "
    "AS distinct_rows FROM landings l GROUP BY file_id HAVING count(*) > 1"
)


def _keyed(t: ld.LandingTables) -> DataFrame:
    return ld.valid_change_records(t).select(
        "*", ld.aligned_key_text().alias("key_text")
    )


def key_text_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Key texts produced by two or more distinct key-cell tuples (a null cell differs from the text null)."""
    t = ld.LandingTables.load(spark, folder)
    op_is_insert = F.col("op").eqNullSafe(F.lit("I"))
    tuple_ = F.when(op_is_insert, ld.image_cells("after", F.col("key_cols"))).otherwise(
        ld.image_cells("before", F.col("key_cols"))
    )
    recs = _keyed(t).select("feed_id", "key_text", tuple_.alias("cells"))
    # A tuple is encoded so that null and the text "null" stay apart.
    tagged = F.transform("cells", lambda c: F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), c)))
    distinct_tuples = recs.select("feed_id", "key_text", tagged.alias("t")).distinct()
    return (
        distinct_tuples.groupBy("feed_id", "key_text")
        .agg(F.count("*").alias("tuples"))
        .filter(F.col("tuples") >= 2)
    )


_TUPLE_SQL = (
    "CASE WHEN op = 'I' THEN list_transform(list_slice(cells, m + k + 1, m + k + key_cols), lambda x: "
    + clean("nullif(x, '')")
    + ") ELSE list_transform(list_slice(cells, m + 1, m + key_cols), lambda x: "
    + clean("nullif(x, '')")
    + ") END"
)
KEY_TEXT_COLLISIONS_SQL = (
    f"SELECT feed_id, kt AS key_text, count(DISTINCT tup) AS tuples FROM (SELECT feed_id, {ALIGNED_KEY_TEXT} AS kt, "
    f"list_transform({_TUPLE_SQL}, lambda x: CASE WHEN x IS NULL THEN '0' ELSE '1' || x END) AS tup "
    f"FROM {VALID_CHANGE_RECORDS}) GROUP BY ALL HAVING count(DISTINCT tup) >= 2"
)


def pk_hash_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup from key hash to key text per feed, with record counts and first and last commit."""
    t = ld.LandingTables.load(spark, folder)
    recs = _keyed(t).select("feed_id", "key_text", "commit_ts", F.md5("key_text").alias("pk_hash"))
    return recs.groupBy("feed_id", "pk_hash").agg(
        F.min("key_text").alias("key_text"),
        F.count("*").alias("records"),
        F.min("commit_ts").alias("first_commit_ts"),
        F.max("commit_ts").alias("last_commit_ts"),
    )


PK_HASH_DICTIONARY_SQL = (
    "SELECT feed_id, md5(kt) AS pk_hash, min(kt) AS key_text, count(*) AS records, min(commit_ts) AS first_commit_ts, "
    f"max(commit_ts) AS last_commit_ts FROM (SELECT *, {ALIGNED_KEY_TEXT} AS kt FROM {VALID_CHANGE_RECORDS}) GROUP BY feed_id, md5(kt)"
)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records committed before the latest commit already delivered in earlier-landed files of the feed."""
    t = ld.LandingTables.load(spark, folder)
    recs = ld.valid_change_records(t)
    per_file = recs.groupBy("feed_id", "file_id", "landed_at").agg(F.max("commit_ts").alias("file_max"))
    # The maximum over strictly earlier landings of the feed, in two levels so
    # that no task holds all files of a feed: within the landing day, then over
    # the maxima of earlier days.
    per_file = per_file.withColumn("day", F.to_date("landed_at")).withColumn("t", F.unix_micros("landed_at"))
    same_day = Window.partitionBy("feed_id", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    per_day = per_file.groupBy("feed_id", "day").agg(F.max("file_max").alias("day_max"))
    earlier_days = Window.partitionBy("feed_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select("feed_id", "day", F.max("day_max").over(earlier_days).alias("before_day"))
    prior = (
        per_file.select("feed_id", "day", "file_id", F.max("file_max").over(same_day).alias("in_day"))
        .join(before, ["feed_id", "day"])
        .select("file_id", F.greatest("in_day", "before_day").alias("prior_max"))
    )
    prior = ld.small_side(prior.filter(F.col("prior_max").isNotNull()), t.landing_bound())
    return (
        recs.join(prior, "file_id")
        .filter(F.col("commit_ts") < F.col("prior_max"))
        .select("feed_id", "file_id", "line_no", "commit_ts", "prior_max")
    )


LATE_CHANGES_SQL = (
    f"WITH r AS {VALID_CHANGE_RECORDS}, pf AS (SELECT feed_id, file_id, landed_at, max(commit_ts) AS fm FROM r GROUP BY ALL), "
    "p AS (SELECT a.file_id, (SELECT max(b.fm) FROM pf b WHERE b.feed_id = a.feed_id AND b.landed_at < a.landed_at) AS prior_max FROM pf a) "
    "SELECT r.feed_id, r.file_id, r.line_no, r.commit_ts, p.prior_max FROM r JOIN p USING (file_id) WHERE r.commit_ts < p.prior_max"
)


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source transaction: records, feeds, files, commit range and operation counts."""
    t = ld.LandingTables.load(spark, folder)
    c1 = ld.clean_cell(1)
    recs = ld.valid_change_records(t).select(
        "feed_id", "file_id", "commit_ts", "op",
        F.when(c1.rlike("^[0-9]+$"), c1.try_cast("bigint")).alias("txn_id"),
    ).filter(F.col("txn_id").isNotNull())
    # First per (transaction, file): a file belongs to one feed, so counting these rows counts files.
    per_file = recs.groupBy("txn_id", "file_id", "feed_id").agg(
        F.count("*").alias("records"),
        F.min("commit_ts").alias("lo"),
        F.max("commit_ts").alias("hi"),
        F.count_if(F.col("op") == "I").alias("i"),
        F.count_if(F.col("op") == "U").alias("u"),
        F.count_if(F.col("op") == "D").alias("d"),
    )
    return per_file.groupBy("txn_id").agg(
        F.sum("records").cast("long").alias("records"),
        F.countDistinct("feed_id").alias("feeds"),
        F.count("*").cast("long").alias("files"),
        F.min("lo").alias("first_commit_ts"),
        F.max("hi").alias("last_commit_ts"),
        F.sum("i").cast("long").alias("inserts"),
        F.sum("u").cast("long").alias("updates"),
        F.sum("d").cast("long").alias("deletes"),
    )


_C1 = clean("nullif(cells[2], '')")
TRANSACTION_SUMMARY_SQL = (
    "SELECT CAST(c1 AS BIGINT) AS txn_id, count(*) AS records, count(DISTINCT feed_id) AS feeds, count(DISTINCT file_id) AS files, "
    "min(commit_ts) AS first_commit_ts, max(commit_ts) AS last_commit_ts, count(*) FILTER (WHERE op = 'I') AS inserts, "
    "count(*) FILTER (WHERE op = 'U') AS updates, count(*) FILTER (WHERE op = 'D') AS deletes "
    f"FROM (SELECT *, {_C1} AS c1 FROM {VALID_CHANGE_RECORDS}) WHERE regexp_full_match(c1, '[0-9]+') "
    "AND try_cast(c1 AS BIGINT) IS NOT NULL GROUP BY 1"
)

TOP_KEYS = 20


def hot_keys_top(spark: SparkSession, folder: str, k: int = TOP_KEYS) -> DataFrame:
    """The k most changed keys of each feed, ranked by changes then key text."""
    t = ld.LandingTables.load(spark, folder)
    counts = _keyed(t).groupBy("feed_id", "key_text").agg(F.count("*").alias("changes"))
    order = Window.partitionBy("feed_id").orderBy(F.col("changes").desc(), F.col("key_text"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("feed_id", F.col("rank").cast("int"), "key_text", "changes")
    )


HOT_KEYS_TOP_SQL = (
    "SELECT feed_id, CAST(rank AS INTEGER) AS rank, key_text, changes FROM (SELECT feed_id, kt AS key_text, count(*) AS changes, "
    "row_number() OVER (PARTITION BY feed_id ORDER BY count(*) DESC, kt) AS rank "
    f"FROM (SELECT *, {ALIGNED_KEY_TEXT} AS kt FROM {VALID_CHANGE_RECORDS}) GROUP BY feed_id, kt) WHERE rank <= {TOP_KEYS}"
)


def pk_hash_migration_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per change feed: each aligned key hash with the midpoint hashes its records were written under.

    A consumer holding fingerprints made with the midpoint layout can translate
    them to the aligned layout with this table; ``records`` counts the valid
    records behind each pair (repeats counted).
    """
    t = ld.LandingTables.load(spark, folder)
    recs = ld.valid_change_records(t).select(
        "feed_id",
        F.md5(ld.aligned_key_text()).alias("aligned_hash"),
        F.md5(ld.midpoint_key_text()).alias("midpoint_hash"),
    ).filter(F.col("midpoint_hash").isNotNull())
    return recs.groupBy("feed_id", "aligned_hash", "midpoint_hash").agg(F.count("*").alias("records"))


def _midpoint_key_sql() -> str:
    h = "((W - 2) // 2)"
    return (
        f"CASE WHEN op = 'I' THEN {image_key_text(f'2 * {h} - m')} ELSE {image_key_text(h)} END"
    )


PK_HASH_MIGRATION_MAP_SQL = (
    f"SELECT feed_id, md5({ALIGNED_KEY_TEXT}) AS aligned_hash, md5({_midpoint_key_sql()}) AS midpoint_hash, count(*) AS records "
    f"FROM {VALID_CHANGE_RECORDS} WHERE (W - 2) // 2 >= m AND (W - 2) // 2 + key_cols <= m + W - (W - 2) // 2 GROUP BY ALL"
)
