"""The current rows of named extracts whose records carry an operation and a sequence number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.text import cleanse_cell, csv_cell_count
from changeyard.operators import state as st
from changeyard.plans.sqltext import clean, extract_cells
from changeyard.sources import landing as ld

#: The column that identifies a row, by source table.
KEYS = {"branch": "branch_id", "agent": "agent_id"}
FIELDS = ("name", "city", "region", "country", "manager", "phone", "full_name", "branch_id", "grade")


def _places(t: ld.LandingTables, keys: dict[str, str], fields: tuple[str, ...]) -> DataFrame:
    """Where each directory's records hold the sequence number, the operation, the keys and the fields."""
    rows = []
    for sidecar in t.sidecar_settings():
        feed = ld.feed_row(t, sidecar["feed_id"])
        if feed["source_table"] in keys:
            at = {name: k for k, name in enumerate(sidecar["names"])}
            key = keys[feed["source_table"]]
            found = [at.get(f"post_{f}") if f != key else None for f in fields]
            rows.append((feed["feed_id"], sidecar["dir"], feed["W"], at["seq"], at["op"], at[f"pre_{key}"], at[f"post_{key}"], found))
    names = "feed_id bigint, dir string, width int, seq_at int, op_at int, before_at int, after_at int, fields_at array<int>"
    return t.feeds.sparkSession.createDataFrame(rows, names)


def extract_current_state(
    spark: SparkSession, folder: str, keys: dict[str, str] = KEYS, fields: tuple[str, ...] = FIELDS
) -> DataFrame:
    """One row per key that the extracts' records leave, whatever the order of columns in its directory.

    Records are applied by sequence number; equal ones by landing time, file and line.
    All extracts are read in one scan: a record is split into cells, and a small table
    per directory tells which cell is which. Rows without a key are ignored.
    """
    t = ld.LandingTables.load(spark, folder)
    places = ld.small_side(_places(t, keys, fields), len(t.sidecar_settings()))
    files = ld.files_with_feed(t, ld.EXTRACT).select("file_id", "feed_id", "dir", "landed_at")
    lines = ld.lines_of(t.extract_lines, files, t.landing_bound()).join(places, ["feed_id", "dir"])
    # cleansing deletes quotes, so cells may keep theirs
    quoted = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(r',((?:"[^"]*")+|[^,]*)'), F.lit(1))
    cells = lines.filter(csv_cell_count("line") == F.col("width")).withColumn(
        "cells", F.transform(quoted, lambda c: F.nullif(cleanse_cell(c), F.lit("")))
    )

    def cell(at: str | Column) -> Column:
        return F.get(F.col("cells"), F.col(at) if isinstance(at, str) else at)

    seq = F.when(cell("seq_at").rlike(r"\A[0-9]+\z"), cell("seq_at").try_cast("bigint"))
    # without a valid number or operation a record makes no event; a filter here would split the line again
    records = cells.withColumn("seq", seq).select(
        F.when(F.col("seq").isNotNull(), cell("op_at")).alias("op"),
        F.array(F.col("feed_id").cast("string"), cell("before_at")).alias("before_key"),
        F.array(F.col("feed_id").cast("string"), cell("after_at")).alias("after_key"),
        F.struct("seq", "landed_at", "file_id", "line_no").alias("ord"),
        F.transform("fields_at", cell).alias("fields"),
    )
    events = st.change_events(records, ["fields"]).filter(F.col("key")[1].isNotNull())
    return st.live(st.latest_per_key(events, ["fields"])).select(
        F.col("key")[0].cast("bigint").alias("feed_id"),
        F.col("key")[1].alias("id"),
        *[F.col("fields")[i].alias(f) for i, f in enumerate(fields)],
        F.col("ord.seq").alias("last_seq"),
    )


def _named(name: str) -> str:
    return "nullif(" + clean(f"cells[list_position(names, {name})]") + ", '')"


# Reference SQL (DuckDB).
EXTRACT_CURRENT_STATE_SQL = (
    "WITH s AS (SELECT feed_id, dir, list_transform(string_split(string_split(body, chr(10))[1], ','), lambda n: trim(n, ' ')) AS names FROM sidecars), "
    "l AS (SELECT f.feed_id, f.landed_at, e.file_id, e.line_no, names, CASE f.feed_id WHEN 5 THEN 'branch_id' ELSE 'agent_id' END AS k, "
    f"{extract_cells('e.line')} AS cells FROM extract_lines e JOIN (SELECT DISTINCT * FROM landings WHERE feed_id IN (5, 6)) f USING (file_id) JOIN s USING (feed_id, dir)), "
    f"r AS (SELECT feed_id, landed_at, file_id, line_no, {_named(chr(39) + 'op' + chr(39))} AS op, "
    f"CASE WHEN regexp_full_match({_named(chr(39) + 'seq' + chr(39))}, '[0-9]+') THEN TRY_CAST({_named(chr(39) + 'seq' + chr(39))} AS BIGINT) END AS seq, "
    f"{_named(chr(39) + 'pre_' + chr(39) + ' || k')} AS bk, {_named(chr(39) + 'post_' + chr(39) + ' || k')} AS ak, ["
    + ", ".join(f"CASE WHEN k <> '{f}' THEN {_named(chr(39) + 'post_' + f + chr(39))} END" for f in FIELDS)
    + "] AS v FROM l WHERE len(cells) = len(names)), "
    "e AS (SELECT feed_id, ak AS id, v, seq, landed_at, file_id, line_no FROM r WHERE seq IS NOT NULL AND op IN ('I', 'U') UNION ALL "
    "SELECT feed_id, bk, NULL, seq, landed_at, file_id, line_no FROM r WHERE seq IS NOT NULL AND (op = 'D' OR (op = 'U' AND bk IS DISTINCT FROM ak))) "
    "SELECT feed_id, id, " + ", ".join(f"v[{i}] AS {f}" for i, f in enumerate(FIELDS, 1)) + ", seq AS last_seq FROM e WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY feed_id, id ORDER BY seq DESC, landed_at DESC, file_id DESC, line_no DESC) = 1 AND v IS NOT NULL"
)
