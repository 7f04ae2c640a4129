"""The landing zone as tables.

A replication tool drops change files into per-feed directories and logs a
landing notice for each. The same zone can be held as tables:

``feeds``         one row per feed: delimiter, header and image widths, key width, directories
``sidecars``      one row per schema sidecar: directory, file name and text
``landings``      one notice per delivered file (a notice may be repeated)
``change_lines``  one row per line of a change file: file_id, line_no, line
``extract_lines`` the same for comma-delimited extract files

This module turns those tables into records: lines tagged with their file's
feed, split into cells. All joins are against the small metadata tables and
are broadcast after a size check, so the line tables are never shuffled here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.text import cell_at, cleanse_cell, delimiter_cell_count, has_content, leading_cell, split_cells
from changeyard.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast

# Declared schemas of the landing tables (reading with them skips schema inference).
TABLE_SCHEMAS = {
    "feeds": "feed_id bigint, source_table string, record_kind string, delimiter string, header_cols int, "
    "image_cols int, key_cols int, dirs array<string>, sidecar_name string",
    "sidecars": "sidecar_id bigint, feed_id bigint, dir string, file_name string, body string",
    "landings": "file_id bigint, feed_id bigint, dir string, file_name string, landed_at timestamp",
    "change_lines": "file_id bigint, line_no int, line string",
    "extract_lines": "file_id bigint, line_no int, line string",
}

CHANGE = "change"
EXTRACT = "extract"
HEADER_MARKERS = ("commit_ts", "seq")


class LandingTables:
    """The five landing-zone tables, with their small metadata gathered once.

    ``feeds`` and ``sidecars`` are small, fixed tables; they are collected on
    first use (one job each) and reused by every helper. The landing log's row
    count, taken once, bounds every table derived from it (delivered files,
    files of a feed), so joins against those are broadcast without counting
    each of them again. Line tables are read lazily.
    """

    def __init__(
        self,
        feeds: DataFrame,
        sidecars: DataFrame,
        landings: DataFrame,
        change_lines: DataFrame,
        extract_lines: DataFrame,
        _shared: dict | None = None,
    ) -> None:
        self.feeds, self.sidecars, self.landings = feeds, sidecars, landings
        self.change_lines, self.extract_lines = change_lines, extract_lines
        self._shared = _shared if _shared is not None else {}

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LandingTables:
        """Read the five tables stored as ``{folder}/{name}.parquet``.

        Metadata gathered from them is shared by every load of the same table
        versions (same files, sizes and modification times) in this application.
        """

        def read(name: str) -> DataFrame:
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")

        tables = [read(n) for n in ("feeds", "sidecars", "landings", "change_lines", "extract_lines")]
        # Keyed by the metadata tables only: listing the (large) line tables here would cost a
        # listing of every file on every load.
        from changeyard.sources.files import list_files

        metadata_files = [f for df in tables[:3] for f in df.inputFiles()]
        version = (spark.sparkContext.applicationId, folder, tuple(list_files(spark, metadata_files)))
        shared = _METADATA.setdefault(version, {})
        return cls(*tables, _shared=shared)

    def with_landings(self, landings: DataFrame) -> LandingTables:
        """The same zone restricted to some landing notices (feed metadata and bounds are shared)."""
        shared = {k: v for k, v in self._shared.items() if k != "delivered"}
        return LandingTables(self.feeds, self.sidecars, landings, self.change_lines, self.extract_lines, shared)

    def delivered(self) -> DataFrame:
        """One row per delivered file (see :func:`delivered_files`), materialized once per landing-log version.

        The table has one row per file; it is checkpointed to the shared folder
        so later queries read it instead of re-aggregating the landing log.
        """
        if "delivered" not in self._shared:
            from changeyard.session import checkpoint_dir

            checkpoint_dir(self.landings.sparkSession)
            self._shared["delivered"] = delivered_files(self.landings).checkpoint(eager=True)
        return self._shared["delivered"]

    def feed_settings(self) -> dict[int, dict]:
        """Every feed's row as a dict, with ``W`` added (collected once)."""
        if "feeds" not in self._shared:
            rows = {}
            for r in self.feeds.collect():
                d = r.asDict()
                d["W"] = d["header_cols"] + 2 * d["image_cols"]
                rows[d["feed_id"]] = d
            self._shared["feeds"] = rows
        return self._shared["feeds"]

    def sidecar_settings(self) -> list[dict]:
        """Every sidecar: sidecar_id, feed_id, dir, file_name and parsed names (collected once)."""
        if "sidecars" not in self._shared:
            from changeyard.sources.sidecars import COLUMN_LIST, HEADER, names_of

            names = F.when(F.col("file_name").endswith(".dat"), names_of(F.col("body"), HEADER)).otherwise(
                names_of(F.col("body"), COLUMN_LIST)
            )
            rows = self.sidecars.select("sidecar_id", "feed_id", "dir", "file_name", names.alias("names")).collect()
            self._shared["sidecars"] = [r.asDict() for r in rows]
        return self._shared["sidecars"]

    def landing_bound(self) -> int:
        """Rows of the landing log: an upper bound on delivered files (counted once)."""
        if "landing_rows" not in self._shared:
            self._shared["landing_rows"] = self.landings.count()
        return self._shared["landing_rows"]


# Metadata of loaded landing tables by table versions.
_METADATA: dict[tuple, dict] = {}


def small_side(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast ``df`` when a known upper bound on its rows is within the broadcast limit."""
    return F.broadcast(df) if bound <= MAX_BROADCAST_ROWS else df


def delivered_files(landings: DataFrame) -> DataFrame:
    """One row per delivered file: repeated landing notices collapse to one."""
    return landings.dropDuplicates(["file_id"])


def feed_shapes(feeds: DataFrame) -> DataFrame:
    """Per feed: W (record width), m (header cells), k (image cells), key width."""
    return feeds.select(
        "feed_id",
        "record_kind",
        "delimiter",
        (F.col("header_cols") + 2 * F.col("image_cols")).cast("int").alias("W"),
        F.col("header_cols").cast("int").alias("m"),
        F.col("image_cols").cast("int").alias("k"),
        F.col("key_cols").cast("int").alias("key_cols"),
    )


def files_with_feed(t: LandingTables, kind: str | None = None, feed_ids: list[int] | None = None) -> DataFrame:
    """Delivered files with their feed's shape: file_id, feed_id, landed_at, dir, file_name, W, m, k, key_cols."""
    shapes = feed_shapes(t.feeds)
    if kind is not None:
        shapes = shapes.filter(F.col("record_kind") == kind)
    if feed_ids is not None:
        shapes = shapes.filter(F.col("feed_id").isin(list(feed_ids)))
    files = t.delivered().select("file_id", "feed_id", "landed_at", "dir", "file_name")
    return files.join(small_side(shapes, len(t.feed_settings())), "feed_id")


def lines_of(lines: DataFrame, files: DataFrame, bound: int | None = None) -> DataFrame:
    """Lines of the given files, each tagged with the file's columns.

    The files side is broadcast when ``bound`` (a known upper bound on its
    rows) or else its counted size is within the broadcast limit.
    """
    side = small_side(files, bound) if bound is not None else bounded_broadcast(files)
    return lines.join(side, "file_id")


def change_records(t: LandingTables, feed_ids: list[int] | None = None) -> DataFrame:
    """Lines of change-feed files with their raw cells (``cells``: the line split at every ``|``)."""
    files = files_with_feed(t, CHANGE, feed_ids).select("file_id", "feed_id", "landed_at", "W", "m", "k", "key_cols")
    recs = lines_of(t.change_lines, files, t.landing_bound())
    return recs.withColumn("cells", split_cells(F.col("line"), "|"))


def raw_cell(i: int | Column, cells: str = "cells") -> Column:
    """Raw cell ``i`` of a split line; null when missing or empty."""
    if isinstance(i, int):
        return cell_at(F.col(cells), i)
    return F.nullif(F.get(F.col(cells), i), F.lit(""))


def clean_cell(i: int | Column, cells: str = "cells") -> Column:
    """Cleansed cell ``i`` of a split line (null when missing or empty before cleansing)."""
    return cleanse_cell(raw_cell(i, cells))


def valid_change_records(t: LandingTables, feed_ids: list[int] | None = None) -> DataFrame:
    """Change records with exactly W cells whose cleansed first cell is not the header name.

    Adds ``op`` and ``commit_ts`` (cleansed cells 2 and 0) for convenience. These and the
    width are read from the line itself, so that filters on them, which Spark moves
    below the split, don't split lines a second time.
    """
    files = files_with_feed(t, CHANGE, feed_ids).select("file_id", "feed_id", "landed_at", "W", "m", "k", "key_cols")
    lines = lines_of(t.change_lines, files, t.landing_bound()).filter(delimiter_cell_count("line") == F.col("W"))
    commit_ts, op = (cleanse_cell(F.nullif(leading_cell("line", i), F.lit(""))) for i in (0, 2))
    return lines.filter(~commit_ts.eqNullSafe(F.lit(HEADER_MARKERS[0]))).select(
        "*", split_cells("line").alias("cells"), commit_ts.alias("commit_ts"), op.alias("op")
    )


def image_cells(image: str, count: Column | int | None = None) -> Column:
    """Cleansed cells of the ``before`` or ``after`` image (first ``count`` of them)."""
    start = F.col("m") if image == "before" else F.col("m") + F.col("k")
    length = F.col("k") if count is None else (F.lit(count) if isinstance(count, int) else count)
    return F.transform(F.slice(F.col("cells"), start + 1, length), lambda c: cleanse_cell(F.nullif(c, F.lit(""))))


def midpoint_key_text(op: Column | None = None) -> Column:
    """Key text of the midpoint layout, from each record's feed shape (see :class:`changeyard.layout.Layout`).

    With ``h = (W - 2) div 2`` the kept row is the header then input cells
    from ``h`` on; its projected key start is ``h`` for an insert (input cell
    ``2h - m``) and ``m`` otherwise (input cell ``h``). Null for a feed whose
    shape has no midpoint layout (header and tail overlap, or the key runs
    past the kept cells).
    """
    op = F.col("op") if op is None else op
    h = F.floor((F.col("W") - 2) / 2).cast("int")
    ins_start, other_start = 2 * h - F.col("m"), h
    kept = F.col("m") + F.col("W") - h

    def cells(start: Column) -> Column:
        return F.transform(F.slice(F.col("cells"), start + 1, F.col("key_cols")), lambda c: cleanse_cell(F.nullif(c, F.lit(""))))

    valid = (h >= F.col("m")) & (h + F.col("key_cols") <= kept)
    keys = F.when(op.eqNullSafe(F.lit("I")), cells(ins_start)).otherwise(cells(other_start))
    return F.when(valid, F.array_join(keys, "~", "null"))


def aligned_key_text(op: Column | None = None) -> Column:
    """Key text of the aligned layout: the after image's key if the op is exactly ``I``, else the before image's."""
    op = F.col("op") if op is None else op
    keys = F.when(op.eqNullSafe(F.lit("I")), image_cells("after", F.col("key_cols"))).otherwise(
        image_cells("before", F.col("key_cols"))
    )
    return F.array_join(keys, "~", "null")


def feed_row(t: LandingTables, feed_id: int) -> dict:
    """The feed's settings (one row of the small, fixed feed list)."""
    feeds = t.feed_settings()
    if feed_id not in feeds:
        raise ValueError(f"no feed {feed_id}")
    return feeds[feed_id]


def feed_lines(t: LandingTables, feed_id: int, non_blank: bool = True) -> DataFrame:
    """Lines (file_id, line_no, line) of a feed's delivered files; blank lines dropped by default."""
    kind = feed_row(t, feed_id)["record_kind"]
    lines = t.change_lines if kind == CHANGE else t.extract_lines
    files = t.delivered().filter(F.col("feed_id") == feed_id).select("file_id")
    out = lines.join(small_side(files, t.landing_bound()), "file_id", "left_semi")
    if non_blank:
        out = out.filter(has_content(F.col("line")))
    return out


def split_lines(
    lines: DataFrame,
    width: int,
    delimiter: str = "|",
    keep: tuple[str, ...] = ("file_id", "line_no"),
    positions: list[int] | None = None,
) -> DataFrame:
    """``keep`` columns and raw cells ``_c<i>`` of lines split at every delimiter (quotes not honoured).

    All ``width`` cells by default, or only ``positions``. Cells are read with
    one SQL projection, which stays cheap to build for records thousands of
    cells wide.
    """
    cells = lines.select(*keep, split_cells(F.col("line"), delimiter).alias("cells"))
    wanted = range(width) if positions is None else positions
    return cells.selectExpr(*[f"`{k}`" for k in keep], *[f"nullif(get(cells, {i}), '') AS _c{i}" for i in wanted])


def csv_schema_ddl(names: list[str]) -> str:
    return ", ".join("`" + n.replace("`", "``") + "` STRING" for n in names)


def csv_lines(lines: DataFrame, names: list[str], delimiter: str = ",", keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """``keep`` columns and CSV cells named ``names`` (double quotes honoured, spaces kept,
    empty or missing cells null, extra cells dropped)."""
    parsed = F.from_csv(F.col("line"), csv_schema_ddl(names), {"sep": delimiter, "mode": "PERMISSIVE"})
    return lines.select(*keep, parsed.alias("r")).select(*keep, *[F.col("r").getField(n).alias(n) for n in names])
