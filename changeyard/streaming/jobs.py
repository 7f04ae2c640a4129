"""Structured Streaming versions of the landing-zone jobs.

Each job reads the feed's directories as file streams (one source per
directory, unioned), drops the sidecar by file name, and writes through a
checkpointed sink, so a stopped job resumes where it left off: the file
source records which files it has taken, and the file sink's commit log makes
output exactly once. ``trigger`` is passed through, so the same job runs
continuously or as an incremental batch (``availableNow``).

* :func:`normalize_stream` and :func:`monolith_stream` are stateless per file;
* :func:`dedup_stream` keeps every distinct record seen in the state store;
* :func:`current_state_stream` keeps each key's latest event in the state
  store and merges each micro-batch's touched keys into a bucketed state
  table inside ``foreachBatch``; a retried batch writes the same rows again;
* :func:`change_counts_stream` counts a feed's changes per commit hour under the
  feed's own watermark, so records arriving later than the allowed lateness are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from changeyard.functions import text as tx
from changeyard.layout import Layout
from changeyard.operators import records as ops
from changeyard.operators import state as st
from changeyard.operators.buckets import Retired, finished_versions, merge_into, read_buckets
from changeyard.plans.audits import commit_time, op_group
from changeyard.sinks import CSV_WRITE_OPTIONS
from changeyard.sources.files import UNQUOTED, is_data_file, named_schema, positional_schema, source_file_column

STATE = (
    "key array<string>, ord struct<commit_ts:string,txn_id:bigint,line:string>, kind string, "
    "image array<string>, commit_ts string, txn_id bigint"
)


def _paced(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Take at most ``max_files`` files of a source per micro-batch; all that wait if it is None."""
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _delimited_stream(
    spark: SparkSession, dirs: Sequence[str], schema: StructType, delimiter: str, quoting: bool, sidecar_name: str | None, max_files: int | None
) -> DataFrame:
    parts = []
    for d in dirs:
        reader = spark.readStream.schema(schema).option("sep", delimiter).option("header", "false").option("lineSep", "\n")
        reader = _paced(reader, max_files)
        if not quoting:
            reader = reader.options(**UNQUOTED)
        df = reader.csv(d)
        if sidecar_name:
            df = df.filter(is_data_file(sidecar_name))
        parts.append(df.select("*", source_file_column()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _line_stream(
    spark: SparkSession, dirs: Sequence[str], sidecar_name: str | None, max_files: int | None, tag: dict[str, Column] | None = None
) -> DataFrame:
    """Non-blank lines of the directories' files as a stream of ``line`` (plus ``fileName`` and tags)."""
    parts = []
    for d in dirs:
        df = _paced(spark.readStream.option("lineSep", "\n"), max_files).text(d)
        if sidecar_name:
            df = df.filter(is_data_file(sidecar_name))
        extra = [c.alias(n) for n, c in (tag or {}).items()]
        parts.append(df.filter(tx.has_content("value")).select(F.col("value").alias("line"), source_file_column(), *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _start(df: DataFrame, fmt: str, out_dir: str, checkpoint: str, trigger: dict | None, options: dict | None = None) -> StreamingQuery:
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if options:
        w = w.options(**options)
    if trigger:
        w = w.trigger(**trigger)
    return w.start(out_dir)


def normalize_stream(
    spark: SparkSession,
    dirs: Sequence[str],
    out_dir: str,
    checkpoint: str,
    width: int,
    key_cols: int,
    layout: str = "midpoint",
    sidecar_name: str | None = "meta.csv",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Normalize change files as they arrive; append headerless CSV to ``out_dir``."""
    lay = Layout(layout, width, key_cols=key_cols)
    raw = _delimited_stream(spark, dirs, positional_schema(width), "|", False, sidecar_name, max_files)
    rows = ops.normalize(raw, lay, cells=[f"_c{i}" for i in range(width)], lineage=F.col("fileName"))
    return _start(rows, "csv", out_dir, checkpoint, trigger, CSV_WRITE_OPTIONS)


def monolith_stream(
    spark: SparkSession,
    dirs: Sequence[str],
    names: Sequence[str],
    out_dir: str,
    checkpoint: str,
    header_cols: int = 2,
    sidecar_name: str | None = "meta.dat",
    null_as: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Flatten named extract files as they arrive; append text lines to ``out_dir``."""
    raw = _delimited_stream(spark, dirs, named_schema(list(names)), ",", True, sidecar_name, max_files)
    lay = Layout("midpoint", len(names), header_cols=header_cols, key_cols=1, op_index=0)
    kept = [names[p] for p in lay.kept_positions]
    rows = ops.flatten_monolith(raw, null_as=null_as, columns=[*kept, "fileName"])
    return _start(rows, "text", out_dir, checkpoint, trigger)


def _valid_records(lines: DataFrame, width: int, header_name: str = "commit_ts") -> DataFrame:
    cells = tx.split_cells(F.col("line"))
    c0 = tx.cleanse_cell(F.nullif(F.get(cells, F.lit(0)), F.lit("")))
    return lines.withColumn("cells", cells).filter((F.size("cells") == width) & ~c0.eqNullSafe(F.lit(header_name)))


def _clean(i: int) -> Column:
    return tx.cleanse_cell(F.nullif(F.get(F.col("cells"), F.lit(i)), F.lit("")))


def dedup_stream(
    spark: SparkSession,
    dirs: Sequence[str],
    names: Sequence[str],
    out_dir: str,
    checkpoint: str,
    header_cols: int = 4,
    key_cols: int = 1,
    sidecar_name: str | None = "meta.csv",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Emit each distinct cleansed record the first time it arrives, across restarts.

    ``names`` are the record's trimmed column names. The seen records live in
    the streaming state store and are checkpointed with the query.
    """
    width = len(names)
    k = (width - header_cols) // 2
    recs = _valid_records(_line_stream(spark, dirs, sidecar_name, max_files), width)
    # Cleansed as one array: an expression per cell makes more code than the JVM optimizes.
    clean = recs.select(F.transform("cells", lambda c: tx.cleanse_cell(F.nullif(c, F.lit("")))).alias("cells"))
    cells = clean.select(*[F.get("cells", F.lit(i)).alias(f"_c{i}") for i in range(width)])
    distinct = cells.dropDuplicates([f"_c{i}" for i in range(width)])
    key = F.when(F.col("_c2").eqNullSafe(F.lit("I")), F.array_join(F.array(*[F.col(f"_c{header_cols + k + i}") for i in range(key_cols)]), "~", "null")).otherwise(
        F.array_join(F.array(*[F.col(f"_c{header_cols + i}") for i in range(key_cols)]), "~", "null")
    )
    out = distinct.select(
        *[F.col(f"_c{i}").alias(names[i]) for i in range(header_cols)],
        *[F.col(f"_c{header_cols + k + i}").alias(names[header_cols + k + i]) for i in range(k)],
        F.md5(key).alias("pk_hash"),
    )
    return _start(out, "csv", out_dir, checkpoint, trigger, CSV_WRITE_OPTIONS)


def stream_events(lines: DataFrame, width: int, header_cols: int = 4, key_cols: int = 1) -> DataFrame:
    """Change events (see :mod:`changeyard.operators.state`) of a stream or batch of raw lines.

    They hold no images: the order holds the raw line, from which :func:`with_images` reads them.
    """
    k = (width - header_cols) // 2
    recs = _valid_records(lines, width)
    op = _clean(2)
    txn = _clean(1).try_cast("bigint")
    changes = recs.select(
        op.alias("op"),
        F.array(*[_clean(header_cols + i) for i in range(key_cols)]).alias("before_key"),
        F.array(*[_clean(header_cols + k + i) for i in range(key_cols)]).alias("after_key"),
        F.struct(_clean(0).alias("commit_ts"), txn.alias("txn_id"), F.col("line")).alias("ord"),
    ).filter(F.col("op").isin("I", "U", "D"))
    return st.change_events(changes, [])


def with_images(latest: DataFrame, width: int, header_cols: int = 4) -> DataFrame:
    """Rows of the state table: last events with their after image, commit time and transaction, null for removals."""
    k = (width - header_cols) // 2
    cells = F.slice(tx.split_cells(F.col("ord.line")), header_cols + k + 1, k)
    columns = {
        "image": F.transform(cells, lambda c: tx.cleanse_cell(F.nullif(c, F.lit("")))),
        "commit_ts": F.col("ord.commit_ts"),
        "txn_id": F.col("ord.txn_id"),
    }
    return latest.select("*", *[F.when(F.col("kind") == st.SET, c).alias(name) for name, c in columns.items()])


def current_state_stream(
    spark: SparkSession,
    dirs: Sequence[str],
    table: str,
    checkpoint: str,
    width: int,
    header_cols: int = 4,
    key_cols: int = 1,
    sidecar_name: str | None = "meta.csv",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain the state table under ``table`` from a stream of change files.

    The latest event of every key is a streaming aggregation (a ``max`` over
    the order struct), kept incrementally in the checkpointed state store; in
    update mode each micro-batch yields only the keys it touched, with their
    latest event over all history. ``foreachBatch`` merges them into the table as
    a version numbered like the batch, which rewrites only the key buckets they
    fall in. Images are read from the touched keys' lines, not from every record. A batch replayed after a failure starts from the version before it.
    Replaced buckets are removed a batch later if this run wrote them.
    """
    events = stream_events(_line_stream(spark, dirs, sidecar_name, max_files), width, header_cols, key_cols)
    latest = st.latest_per_key(events, [])
    retired = Retired()

    def merge(touched: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice; keep it rather than recompute the aggregation.
        fresh = with_images(touched, width, header_cols).persist()
        try:
            retired.after(touched.sparkSession, *merge_into(table, batch_id, fresh))
        finally:
            fresh.unpersist()

    w = latest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_current_state(spark: SparkSession, table: str, names: Sequence[str]) -> DataFrame:
    """Live rows of a streamed state table."""
    if not finished_versions(spark, table):
        raise ValueError(f"{table} has no committed version")
    state = read_buckets(spark, table, STATE)
    cols = [F.col("image")[i].alias(n) for i, n in enumerate(names)]
    return st.live(state).select(
        *cols,
        F.col("commit_ts").alias("last_commit_ts"),
        F.col("txn_id").alias("last_txn_id"),
        F.md5(F.array_join("key", "~", "null")).alias("pk_hash"),
    )


COUNTS = "feed_id bigint, hour timestamp, op_group string, records bigint"


def change_counts_stream(
    spark: SparkSession,
    feed_id: int,
    dirs: Sequence[str],
    out_dir: str,
    checkpoint: str,
    width: int,
    sidecar_name: str | None = "meta.csv",
    lateness: str = "6 hours",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Hourly change counts of one feed per operation group, under the feed's own commit-time watermark.

    An hour is written once, when the watermark (latest commit read minus ``lateness``)
    reaches its end; records of hours already closed are dropped. Every feed runs as
    a query with its own output and checkpoint: a query has one watermark, and under
    a shared one a feed that lags behind another would count as late.
    """
    recs = _valid_records(_line_stream(spark, dirs, sidecar_name, max_files), width)
    events = recs.select(commit_time(_clean(0)).alias("event_time"), op_group(_clean(2)).alias("op_group"))
    counts = (
        events.filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "op_group")
        .agg(F.count("*").alias("records"))
        .select(F.lit(feed_id).cast("bigint").alias("feed_id"), F.col("window.start").alias("hour"), "op_group", "records")
    )
    return _start(counts, "parquet", out_dir, checkpoint, trigger)


def read_change_counts(spark: SparkSession, out_dirs: Sequence[str]) -> DataFrame:
    """The closed hours of several feeds. Each folder is read by itself, so that only finished batches count."""
    parts = [spark.read.schema(COUNTS).parquet(d) for d in out_dirs]
    return reduce(DataFrame.unionByName, parts)
