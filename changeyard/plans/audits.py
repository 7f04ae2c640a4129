"""Load audits over the landing-zone tables.

These answer operational questions about a load: how many lines each file
holds and how many rows a normalization must emit, which operation codes and
widths occur, which lines are stray headers, which sidecars are unsafe, and
where cleansing leaves residue. All of them are aggregations with map-side
partial aggregation, so a hot key, file or feed never lands whole in one task;
the only joins are broadcasts of the small metadata tables after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions import text as tx
from changeyard.operators.records import flatten_monolith
from changeyard.plans.normalize import normalize_lines
from changeyard.plans.sqltext import ALIGNED_KEY_TEXT, NON_BLANK, VALID_CHANGE_RECORDS, clean
from changeyard.session import fresh_dir, scratch_dir
from changeyard.sinks import sink_columnar
from changeyard.sources import landing as ld
from changeyard.sources.sidecars import COLUMN_LIST, HEADER, names_of, sidecar_positions

# Names that the normalization adds and a sidecar must not use.
RESERVED_NAMES = ("fileName", "pk_hash")


def scan_header_sidecar(spark: SparkSession, folder: str) -> DataFrame:
    """Names of every header sidecar (``meta.dat``): sidecar_id, position, name."""
    t = ld.LandingTables.load(spark, folder)
    return sidecar_positions(t.sidecars.filter(F.col("file_name") == "meta.dat"), HEADER)


SCAN_HEADER_SIDECAR_SQL = (
    "SELECT sidecar_id, CAST(generate_subscripts(n, 1) - 1 AS INTEGER) AS position, trim(unnest(n), ' ') AS name "
    "FROM (SELECT sidecar_id, string_split(split_part(body, chr(10), 1), ',') AS n FROM sidecars "
    "WHERE file_name = 'meta.dat')"
)


def scan_column_list_sidecar(spark: SparkSession, folder: str) -> DataFrame:
    """Names of every column-list sidecar (``meta.csv``): sidecar_id, position, name (untrimmed)."""
    t = ld.LandingTables.load(spark, folder)
    return sidecar_positions(t.sidecars.filter(F.col("file_name") == "meta.csv"), COLUMN_LIST)


_COLUMN_LIST_NAMES_SQL = (
    "(SELECT sidecar_id, row_number() OVER (PARTITION BY sidecar_id ORDER BY ln) - 1 AS position, "
    "split_part(l, '|', 1) AS name FROM (SELECT sidecar_id, unnest(string_split(body, chr(10))) AS l, "
    "generate_subscripts(string_split(body, chr(10)), 1) AS ln FROM sidecars WHERE file_name = 'meta.csv') "
    "WHERE ln > 1 AND l <> '')"
)
SCAN_COLUMN_LIST_SIDECAR_SQL = (
    f"SELECT sidecar_id, CAST(position AS INTEGER) AS position, name FROM {_COLUMN_LIST_NAMES_SQL}"
)


def _all_sidecar_names(t: ld.LandingTables) -> DataFrame:
    header = sidecar_positions(t.sidecars.filter(F.col("file_name").endswith(".dat")), HEADER)
    column_list = sidecar_positions(t.sidecars.filter(~F.col("file_name").endswith(".dat")), COLUMN_LIST)
    return header.unionByName(column_list)


def sidecar_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of sidecar names (empty, duplicate, reserved, edge_space, dot, space) and width mismatches."""
    t = ld.LandingTables.load(spark, folder)
    names = _all_sidecar_names(t)
    trimmed = F.btrim(F.col("name"))
    names = names.withColumn("first_pos", F.min("position").over(_by_sidecar_name()))
    first_pos = F.col("first_pos")
    checks = [
        ("empty", trimmed == F.lit("")),
        ("duplicate", F.col("position") > first_pos),
        ("reserved", F.col("name").isin(*RESERVED_NAMES)),
        ("edge_space", F.col("name") != trimmed),
        ("dot", F.col("name").contains(".")),
        ("space", trimmed.contains(" ")),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]), lambda x: x.isNotNull()
    )
    per_name = names.select("sidecar_id", "position", "name", F.explode(problems).alias("problem"))
    counts = names.groupBy("sidecar_id").agg(F.count("*").alias("n"))
    widths = (
        t.sidecars.select("sidecar_id", "feed_id")
        .join(counts, "sidecar_id", "left")
        .join(F.broadcast(ld.feed_shapes(t.feeds).select("feed_id", "W")), "feed_id")
        .filter(F.coalesce(F.col("n"), F.lit(0)) != F.col("W"))
        .select(
            "sidecar_id",
            F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("name"),
            F.lit("width").alias("problem"),
        )
    )
    return per_name.unionByName(widths)


def _by_sidecar_name():
    from pyspark.sql import Window

    # A sidecar is a small file (one name per column), so its names fit one task.
    return Window.partitionBy("sidecar_id", "name")


_ALL_NAMES_SQL = (
    "(SELECT sidecar_id, CAST(generate_subscripts(n, 1) - 1 AS INTEGER) AS position, trim(unnest(n), ' ') AS name "
    "FROM (SELECT sidecar_id, string_split(split_part(body, chr(10), 1), ',') AS n FROM sidecars "
    f"WHERE file_name LIKE '%.dat') UNION ALL SELECT sidecar_id, CAST(position AS INTEGER), name FROM {_COLUMN_LIST_NAMES_SQL} "
    "WHERE sidecar_id IN (SELECT sidecar_id FROM sidecars WHERE file_name NOT LIKE '%.dat'))"
)
SIDECAR_VALIDATION_SQL = (
    f"WITH n AS {_ALL_NAMES_SQL}, "
    "p AS (SELECT sidecar_id, position, name, "
    "CASE WHEN trim(name) = '' THEN 'empty' END AS a, "
    "CASE WHEN position > min(position) OVER (PARTITION BY sidecar_id, name) THEN 'duplicate' END AS b, "
    "CASE WHEN name IN ('fileName', 'pk_hash') THEN 'reserved' END AS c, "
    "CASE WHEN name <> trim(name) THEN 'edge_space' END AS d, "
    "CASE WHEN contains(name, '.') THEN 'dot' END AS e, "
    "CASE WHEN contains(trim(name), ' ') THEN 'space' END AS f FROM n) "
    "SELECT sidecar_id, position, name, problem FROM (SELECT sidecar_id, position, name, unnest([a, b, c, d, e, f]) AS problem FROM p) "
    "WHERE problem IS NOT NULL "
    "UNION ALL SELECT s.sidecar_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'width' FROM sidecars s "
    "JOIN feeds f USING (feed_id) LEFT JOIN (SELECT sidecar_id, count(*) AS cnt FROM n GROUP BY 1) c USING (sidecar_id) "
    "WHERE coalesce(c.cnt, 0) <> f.header_cols + 2 * f.image_cols"
)


def change_counts_by_file_op(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank change lines per file and cleansed operation cell (any width)."""
    t = ld.LandingTables.load(spark, folder)
    cells = tx.split_cells(F.col("line"))
    op = tx.cleanse_cell(F.nullif(F.get(cells, F.lit(2)), F.lit("")))
    return (
        t.change_lines.filter(tx.has_content("line"))
        .groupBy("file_id", op.alias("op"))
        .agg(F.count("*").alias("records"))
    )


CHANGE_COUNTS_BY_FILE_OP_SQL = (
    "SELECT file_id, " + clean("nullif(string_split(line, '|')[3], '')") + " AS op, count(*) AS records "
    f"FROM change_lines WHERE {NON_BLANK} GROUP BY ALL"
)

COMMIT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def commit_time(commit_ts: F.Column) -> F.Column:
    """Commit time text read as a UTC timestamp, whatever the session time zone; null when it does not read."""
    return F.try_to_timestamp(F.concat(commit_ts, F.lit("Z")), F.lit(COMMIT_TS_FORMAT + "X"))


def utc_hour(ts: F.Column) -> F.Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def op_group(op: F.Column) -> F.Column:
    return F.when(op.isin("I", "U", "D"), op).otherwise(F.lit("other"))


def change_counts_by_feed_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Valid change records per feed, commit hour and operation group."""
    t = ld.LandingTables.load(spark, folder)
    recs = ld.valid_change_records(t)
    hour = utc_hour(commit_time(F.col("commit_ts")))
    return (
        recs.select("feed_id", hour.alias("hour"), op_group(F.col("op")).alias("op_group"))
        .filter(F.col("hour").isNotNull())
        .groupBy("feed_id", "hour", "op_group")
        .agg(F.count("*").alias("records"))
    )


CHANGE_COUNTS_BY_FEED_HOUR_SQL = (
    "SELECT feed_id, date_trunc('hour', try_strptime(commit_ts, '%Y-%m-%d %H:%M:%S.%f')) AS hour, "
    "CASE WHEN op IN ('I', 'U', 'D') THEN op ELSE 'other' END AS op_group, count(*) AS records "
    f"FROM {VALID_CHANGE_RECORDS} WHERE try_strptime(commit_ts, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL GROUP BY ALL"
)


def unknown_op_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid change records whose cleansed operation is not exactly I, U or D, per feed and code."""
    t = ld.LandingTables.load(spark, folder)
    recs = ld.valid_change_records(t)
    return (
        recs.filter(~F.coalesce(F.col("op").isin("I", "U", "D"), F.lit(False)))
        .groupBy("feed_id", "op")
        .agg(F.count("*").alias("records"))
    )


UNKNOWN_OP_CODES_SQL = (
    f"SELECT feed_id, op, count(*) AS records FROM {VALID_CHANGE_RECORDS} "
    "WHERE op IS NULL OR op NOT IN ('I', 'U', 'D') GROUP BY ALL"
)


def file_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per change file: records by operation, commit time range and distinct keys (aligned key text)."""
    t = ld.LandingTables.load(spark, folder)
    recs = ld.valid_change_records(t).select(
        "file_id", "feed_id", "op", "commit_ts", ld.aligned_key_text().alias("key_text")
    )
    return recs.groupBy("file_id", "feed_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("op") == "I").alias("inserts"),
        F.count_if(F.col("op") == "U").alias("updates"),
        F.count_if(F.col("op") == "D").alias("deletes"),
        F.min("commit_ts").alias("min_commit_ts"),
        F.max("commit_ts").alias("max_commit_ts"),
        F.countDistinct("key_text").alias("distinct_keys"),
    )


FILE_CHANGE_SUMMARY_SQL = (
    "SELECT file_id, feed_id, count(*) AS records, count(*) FILTER (WHERE op = 'I') AS inserts, "
    "count(*) FILTER (WHERE op = 'U') AS updates, count(*) FILTER (WHERE op = 'D') AS deletes, "
    "min(commit_ts) AS min_commit_ts, max(commit_ts) AS max_commit_ts, count(DISTINCT kt) AS distinct_keys "
    f"FROM (SELECT *, {ALIGNED_KEY_TEXT} AS kt FROM {VALID_CHANGE_RECORDS}) GROUP BY ALL"
)


def _all_lines(t: ld.LandingTables) -> DataFrame:
    """Change and extract lines of delivered files, with the feed's delimiter, width and directory."""
    files = ld.files_with_feed(t).select("file_id", "feed_id", "record_kind", "delimiter", "W")
    lines = t.change_lines.unionByName(t.extract_lines)
    return ld.lines_of(lines, files, t.landing_bound())


def _cell_count() -> F.Column:
    return F.when(F.col("record_kind") == ld.CHANGE, tx.delimiter_cell_count("line", "|")).otherwise(
        tx.csv_cell_count("line", ",")
    )


def _first_cell() -> F.Column:
    return F.when(F.col("delimiter") == "|", F.substring_index("line", "|", 1)).otherwise(
        F.substring_index("line", ",", 1)
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, blank lines, records to emit, malformed lines and header lines."""
    return reconciliation(ld.LandingTables.load(spark, folder))


def reconciliation(t: ld.LandingTables) -> DataFrame:
    """:func:`load_reconciliation` over loaded tables."""
    lines = _all_lines(t)
    blank = ~tx.has_content("line")
    per_file = lines.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & (_cell_count() != F.col("W"))).alias("malformed"),
        F.count_if(~blank & tx.trim_spaces(_first_cell()).isin(*ld.HEADER_MARKERS)).alias("headers"),
    )
    files = t.delivered().select("file_id", "feed_id", "file_name")
    out = files.join(per_file, "file_id", "left").select(
        "file_id",
        "feed_id",
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "blank")],
        (F.coalesce(F.col("lines"), F.lit(0)) - F.coalesce(F.col("blank"), F.lit(0))).cast("long").alias("records"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("malformed", "headers")],
    )
    return out


def normalized_feeds(t: ld.LandingTables) -> DataFrame:
    """All change feeds normalized in one pass over their lines, by the aligned layout.

    One row per non-blank line: ``feed``, ``file_id``, ``cells`` (header and after image, cleansed,
    missing cells null), ``fileName`` and ``pk_hash``, as :func:`normalize_lines` gives them for one feed.
    """
    files = ld.files_with_feed(t, ld.CHANGE).select("file_id", "feed_id", "file_name", "W", "m", "k", "key_cols")
    lines = ld.lines_of(t.change_lines, files, t.landing_bound()).filter(tx.has_content("line"))
    padding = F.array_repeat(F.lit(None).cast("string"), F.greatest(F.col("W") - F.size("cells"), F.lit(0)))
    rows = lines.withColumn("cells", tx.split_cells("line")).withColumn("cells", F.concat("cells", padding))
    header = F.transform(F.slice("cells", F.lit(1), F.col("m")), lambda c: tx.cleanse_cell(F.nullif(c, F.lit(""))))
    return rows.select(
        F.col("feed_id").alias("feed"),
        "file_id",
        F.concat(header, ld.image_cells("after")).alias("cells"),
        tx.uri_encode_name("file_name").alias("fileName"),
        F.md5(ld.aligned_key_text(ld.clean_cell(2))).alias("pk_hash"),
    )


def write_load(t: ld.LandingTables, folder: str) -> None:
    """Write what a load makes of the zone: normalized change feeds and the extracts' monoliths, each under ``feed=N``.

    Every row keeps the ``file_id`` it came from.
    """
    normalized_feeds(t).write.partitionBy("feed").mode("errorifexists").parquet(folder)
    for feed_id, feed in t.feed_settings().items():
        if feed["record_kind"] != ld.CHANGE:
            cells = [f"c{i}" for i in range(feed["W"])]
            rows = flatten_monolith(ld.csv_lines(ld.feed_lines(t, feed_id), cells), columns=cells, carry=["file_id"])
            sink_columnar(rows, f"{folder}/feed={feed_id}")


def written_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per file (``file_id``, ``rows``) in the output of :func:`write_load`."""
    return spark.read.schema("file_id bigint").parquet(folder).groupBy("file_id").agg(F.count("*").alias("rows"))


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the zone, and fail if any file's written rows differ from its ``records``; return the reconciliation."""
    t = ld.LandingTables.load(spark, folder)
    output = fresh_dir(spark, "load")
    write_load(t, output)
    # One row per file: materialized once, then both checked and returned.
    recon = reconciliation(t).checkpoint(eager=True)
    check_reconciliation(recon, written_rows(spark, output))
    return recon


def check_reconciliation(reconciliation: DataFrame, emitted: DataFrame) -> None:
    """Fail the load when any file's emitted row count (``file_id``, ``rows``) differs from ``records``."""
    bad = (
        reconciliation.select("file_id", "records")
        .join(emitted.select("file_id", "rows"), "file_id", "full")
        .filter(~F.coalesce(F.col("records"), F.lit(0)).eqNullSafe(F.coalesce(F.col("rows"), F.lit(0))))
    )
    sample = bad.limit(5).collect()
    if sample:
        raise RuntimeError(f"load does not reconcile for files {[r['file_id'] for r in sample]}")


_ALL_LINES_SQL = (
    "(SELECT l.file_id, l.line_no, l.line, f.feed_id, fd.record_kind, fd.header_cols + 2 * fd.image_cols AS W, fd.delimiter "
    "FROM (SELECT * FROM change_lines UNION ALL SELECT * FROM extract_lines) l "
    "JOIN (SELECT DISTINCT file_id, feed_id FROM landings) f USING (file_id) JOIN feeds fd USING (feed_id))"
)
_CELLS_SQL = (
    "CASE WHEN record_kind = 'change' THEN length(line) - length(replace(line, '|', '')) + 1 "
    "ELSE length(regexp_replace(line, '\"[^\"]*\"', '', 'g')) - length(replace(regexp_replace(line, '\"[^\"]*\"', '', 'g'), ',', '')) + 1 END"
)
LOAD_RECONCILIATION_SQL = (
    "SELECT f.file_id, f.feed_id, f.file_name, coalesce(a.lines, 0) AS lines, coalesce(a.blank, 0) AS blank, "
    "coalesce(a.lines, 0) - coalesce(a.blank, 0) AS records, coalesce(a.malformed, 0) AS malformed, "
    "coalesce(a.headers, 0) AS headers FROM (SELECT DISTINCT file_id, feed_id, file_name FROM landings) f LEFT JOIN "
    "(SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE NOT " + NON_BLANK + ") AS blank, "
    f"count(*) FILTER (WHERE {NON_BLANK} AND {_CELLS_SQL} <> W) AS malformed, "
    f"count(*) FILTER (WHERE {NON_BLANK} AND trim(split_part(line, delimiter, 1), ' ') IN ('commit_ts', 'seq')) AS headers "
    f"FROM {_ALL_LINES_SQL} GROUP BY file_id) a USING (file_id)"
)


def stray_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose cells, trimmed of spaces, equal their directory's sidecar names."""
    t = ld.LandingTables.load(spark, folder)
    kinds = F.when(F.col("file_name").endswith(".dat"), F.lit(HEADER)).otherwise(F.lit(COLUMN_LIST))
    names = t.sidecars.select(
        "dir",
        F.when(kinds == HEADER, names_of(F.col("body"), HEADER))
        .otherwise(names_of(F.col("body"), COLUMN_LIST))
        .alias("names"),
    ).select("dir", F.transform("names", tx.trim_spaces).alias("names"))
    files = ld.files_with_feed(t).select("file_id", "feed_id", "dir", "delimiter")
    lines = ld.lines_of(t.change_lines.unionByName(t.extract_lines), files, t.landing_bound())
    # Name lists are joined per directory (one small row each), not copied onto every file.
    lines = lines.join(ld.small_side(names, len(t.sidecar_settings())), "dir")
    first = tx.trim_spaces(_first_cell())
    cells = F.when(F.col("delimiter") == "|", F.split("line", r"\|", -1)).otherwise(F.split("line", ",", -1))
    is_header = (first == F.get(F.col("names"), F.lit(0))) & (
        F.transform(cells, tx.trim_spaces) == F.col("names")
    )
    return lines.filter(is_header).select("file_id", "line_no", "feed_id")


STRAY_HEADER_ROWS_SQL = (
    "WITH n AS (SELECT dir, list_transform(CASE WHEN file_name LIKE '%.dat' THEN "
    "string_split(split_part(body, chr(10), 1), ',') ELSE list_transform(list_filter(string_split(body, chr(10))[2:], "
    "lambda l: l <> ''), lambda l: split_part(l, '|', 1)) END, lambda x: trim(x, ' ')) AS names FROM sidecars) "
    "SELECT l.file_id, l.line_no, f.feed_id FROM (SELECT * FROM change_lines UNION ALL SELECT * FROM extract_lines) l "
    "JOIN (SELECT DISTINCT file_id, feed_id, dir FROM landings) f USING (file_id) JOIN feeds fd USING (feed_id) "
    "JOIN n USING (dir) WHERE list_transform(string_split(l.line, fd.delimiter), lambda x: trim(x, ' ')) = n.names"
)


def schema_drift_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose first non-blank line has a different width than the feed declares."""
    t = ld.LandingTables.load(spark, folder)
    lines = _all_lines(t).filter(tx.has_content("line"))
    first = lines.groupBy("file_id", "feed_id", "record_kind", "W").agg(
        F.min_by("line", "line_no").alias("line")
    )
    return first.select(
        "file_id", "feed_id", _cell_count().alias("first_width"), F.col("W").alias("expected_width")
    ).filter(F.col("first_width") != F.col("expected_width"))


SCHEMA_DRIFT_FILES_SQL = (
    f"SELECT file_id, feed_id, CAST(first_width AS INTEGER) AS first_width, CAST(W AS INTEGER) AS expected_width "
    f"FROM (SELECT file_id, feed_id, W, {_CELLS_SQL} AS first_width FROM (SELECT file_id, feed_id, record_kind, W, "
    f"arg_min(line, line_no) AS line FROM {_ALL_LINES_SQL} WHERE {NON_BLANK} GROUP BY ALL)) WHERE first_width <> W"
)


def _cleansed_cells() -> F.Column:
    return F.transform(F.col("cells"), lambda c: tx.cleanse_cell(F.nullif(c, F.lit(""))))


def cell_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per change feed and cell position: valid records, null cells, empty cells after cleansing, and the name."""
    t = ld.LandingTables.load(spark, folder)
    recs = ld.valid_change_records(t)
    cells = recs.select("feed_id", F.posexplode(_cleansed_cells()).alias("position", "v"))
    profile = cells.groupBy("feed_id", "position").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.col("v") == "").alias("empties"),
    )
    # One row per feed and position, also for a feed without a valid record.
    feeds = t.feeds.where(F.col("record_kind") == ld.CHANGE)
    width = F.col("header_cols") + 2 * F.col("image_cols")
    positions = feeds.select("feed_id", F.explode(F.sequence(F.lit(0), width - 1)).alias("position"))
    return (
        positions.join(profile, ["feed_id", "position"], "left")
        .join(_first_dir_names(t), ["feed_id", "position"], "left")
        .select("feed_id", F.col("position").cast("int"), "name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "nulls", "empties")])
    )


def _first_dir_names(t: ld.LandingTables) -> DataFrame:
    """Trimmed sidecar names of each feed's first directory: feed_id, position, name (a small table)."""
    first_dir = t.feeds.select("feed_id", F.get(F.col("dirs"), F.lit(0)).alias("dir"))
    scs = t.sidecars.join(first_dir, ["feed_id", "dir"])
    names = _all_sidecar_names(t).join(scs.select("sidecar_id", "feed_id"), "sidecar_id")
    return names.select("feed_id", "position", F.btrim("name").alias("name"))


_CLEANSED_LIST = "list_transform(cells, lambda c: " + clean("nullif(c, '')") + ")"
FIRST_DIR_NAMES_SQL = (
    f"(SELECT fd.feed_id, n.position, trim(n.name) AS name FROM {_ALL_NAMES_SQL} n JOIN sidecars s USING (sidecar_id) "
    "JOIN feeds fd ON fd.feed_id = s.feed_id AND fd.dirs[1] = s.dir)"
)
CELL_NULL_PROFILE_SQL = (
    "SELECT q.feed_id, CAST(q.position AS INTEGER) AS position, n.name, coalesce(p.records, 0) AS records, "
    "coalesce(p.nulls, 0) AS nulls, coalesce(p.empties, 0) AS empties FROM "
    "(SELECT feed_id, unnest(generate_series(0, header_cols + 2 * image_cols - 1)) AS position FROM feeds WHERE record_kind = 'change') q LEFT JOIN "
    "(SELECT feed_id, position, count(*) AS records, count(*) FILTER (WHERE v IS NULL) AS nulls, "
    "count(*) FILTER (WHERE v = '') AS empties FROM (SELECT feed_id, "
    f"unnest({_CLEANSED_LIST}) AS v, unnest(generate_series(0, len(cells) - 1)) AS position "
    f"FROM {VALID_CHANGE_RECORDS}) GROUP BY ALL) p USING (feed_id, position) LEFT JOIN {FIRST_DIR_NAMES_SQL} n USING (feed_id, position)"
)


def residual_whitespace_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed cells that begin or end with a Unicode separator, or hold a control character."""
    t = ld.LandingTables.load(spark, folder)
    # Only lines holding a character outside printable ASCII can leave such a cell.
    recs = ld.valid_change_records(t).filter(F.col("line").rlike(r"[^\x20-\x7E]"))
    cells = recs.select("feed_id", "file_id", "line_no", F.posexplode(_cleansed_cells()).alias("position", "value"))
    residue = r"^\p{Z}|\p{Z}\z|\p{Cc}"
    return cells.filter(F.col("value").rlike(residue)).select(
        "feed_id", "file_id", "line_no", F.col("position").cast("int"), "value"
    )


RESIDUAL_WHITESPACE_CELLS_SQL = (
    "SELECT feed_id, file_id, line_no, CAST(position AS INTEGER) AS position, value FROM (SELECT feed_id, file_id, line_no, "
    f"unnest({_CLEANSED_LIST}) AS value, unnest(generate_series(0, len(cells) - 1)) AS position FROM {VALID_CHANGE_RECORDS}) "
    "WHERE regexp_matches(value, '^\\p{Z}|\\p{Z}$|\\p{Cc}')"
)


def width_report(t: ld.LandingTables) -> DataFrame:
    """Non-blank lines of change feeds with their cell count and the feed's width."""
    files = ld.files_with_feed(t, ld.CHANGE).select("file_id", "feed_id", "W")
    lines = ld.lines_of(t.change_lines, files, t.landing_bound()).filter(tx.has_content("line"))
    return lines.select(
        "feed_id", "file_id", "line_no", tx.delimiter_cell_count("line").alias("cells"),
        F.col("W").alias("expected"), "line",
    )


def malformed_lines(t: ld.LandingTables) -> DataFrame:
    return width_report(t).filter(F.col("cells") != F.col("expected"))


def width_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed change lines: cell count differs from the feed's width."""
    return malformed_lines(ld.LandingTables.load(spark, folder))


def width_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split every change feed into well-formed and malformed lines and write both.

    Well-formed lines (exactly W cells; header lines included) are normalized
    with the aligned layout and written as CSV under ``good/feed_id=<id>``;
    malformed lines go to ``quarantine`` as Parquet. Prints good and
    quarantined counts per feed and returns the quarantined lines read back.

    The line table is read once and its lines are set apart by feed, so that
    each feed's CSV, which has columns of its own, reads that feed's lines only.
    """
    from changeyard.plans.normalize import normalize_lines
    from changeyard.sinks import sink_csv

    t = ld.LandingTables.load(spark, folder)
    out = out_dir or fresh_dir(spark, "width-quarantine")
    checked = width_report(t)
    with scratch_dir(spark, "width-report") as by_feed:
        checked.write.partitionBy("feed_id").option("compression", "zstd").parquet(by_feed)
        report = spark.read.schema(checked.schema).parquet(by_feed).select(*checked.columns)
        well_formed = F.col("cells") == F.col("expected")
        report.filter(~well_formed).write.mode("errorifexists").parquet(f"{out}/quarantine")
        for feed_id, feed in sorted(t.feed_settings().items()):
            if feed["record_kind"] != ld.CHANGE:
                continue
            good = report.filter((F.col("feed_id") == feed_id) & well_formed).select("file_id", "line_no", "line")
            sink_csv(normalize_lines(t, feed_id, "aligned", lines=good).drop("file_id"), f"{out}/good/feed_id={feed_id}")
        counts = report.groupBy("feed_id").agg(F.count_if(well_formed).alias("good"), F.count_if(~well_formed).alias("quarantined"))
        counts.orderBy("feed_id").show(truncate=False)
    return spark.read.parquet(f"{out}/quarantine")


WIDTH_QUARANTINE_SQL = (
    "SELECT f.feed_id, c.file_id, c.line_no, CAST(length(c.line) - length(replace(c.line, '|', '')) + 1 AS INTEGER) AS cells, "
    "CAST(fd.header_cols + 2 * fd.image_cols AS INTEGER) AS expected, c.line FROM change_lines c "
    "JOIN (SELECT DISTINCT file_id, feed_id FROM landings) f USING (file_id) JOIN feeds fd USING (feed_id) "
    f"WHERE fd.record_kind = 'change' AND regexp_matches(c.line, '[^\\x00-\\x20]') "
    "AND length(c.line) - length(replace(c.line, '|', '')) + 1 <> fd.header_cols + 2 * fd.image_cols"
)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: delivered files and lines, first and last landing, and the newest commit delivered.

    ``last_commit_ts`` is the greatest cleansed commit time of the feed's valid
    change records (null for extract feeds); comparing it with
    ``last_landed_at`` shows how far behind the source a feed's landings run.
    """
    t = ld.LandingTables.load(spark, folder)
    files = t.delivered().select("file_id", "feed_id", "landed_at")
    lines = t.change_lines.unionByName(t.extract_lines).groupBy("file_id").agg(F.count("*").alias("n"))
    per_feed = (
        files.join(lines, "file_id", "left")
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    commits = ld.valid_change_records(t).groupBy("feed_id").agg(F.max("commit_ts").alias("last_commit_ts"))
    return t.feeds.select("feed_id").join(per_feed, "feed_id", "left").join(commits, "feed_id", "left").select(
        "feed_id",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "first_landed_at",
        "last_landed_at",
        "last_commit_ts",
    )


FEED_FRESHNESS_SQL = (
    "WITH f AS (SELECT DISTINCT file_id, feed_id, landed_at FROM landings), "
    "l AS (SELECT file_id, count(*) AS n FROM (SELECT file_id FROM change_lines UNION ALL SELECT file_id FROM extract_lines) GROUP BY 1), "
    "p AS (SELECT feed_id, count(*) AS files, coalesce(sum(n), 0) AS lines, min(landed_at) AS first_landed_at, "
    "max(landed_at) AS last_landed_at FROM f LEFT JOIN l USING (file_id) GROUP BY 1), "
    f"c AS (SELECT feed_id, max(commit_ts) AS last_commit_ts FROM {VALID_CHANGE_RECORDS} GROUP BY 1) "
    "SELECT feeds.feed_id, coalesce(p.files, 0) AS files, coalesce(p.lines, 0) AS lines, p.first_landed_at, p.last_landed_at, "
    "c.last_commit_ts FROM feeds LEFT JOIN p USING (feed_id) LEFT JOIN c USING (feed_id)"
)


def unannounced_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """File ids that have lines in a line table but no landing notice: file_id, record_kind, lines."""
    t = ld.LandingTables.load(spark, folder)
    per_file = t.change_lines.groupBy("file_id").agg(F.count("*").alias("lines")).withColumn("record_kind", F.lit(ld.CHANGE))
    per_file = per_file.unionByName(
        t.extract_lines.groupBy("file_id").agg(F.count("*").alias("lines")).withColumn("record_kind", F.lit(ld.EXTRACT))
    )
    known = ld.small_side(t.delivered().select("file_id"), t.landing_bound())
    return per_file.join(known, "file_id", "left_anti").select("file_id", "record_kind", "lines")


UNANNOUNCED_LINE_FILES_SQL = (
    "SELECT file_id, record_kind, lines FROM (SELECT file_id, 'change' AS record_kind, count(*) AS lines FROM change_lines GROUP BY 1 "
    "UNION ALL SELECT file_id, 'extract', count(*) FROM extract_lines GROUP BY 1) WHERE file_id NOT IN (SELECT file_id FROM landings)"
)
