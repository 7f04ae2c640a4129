"""Monolith export: flatten named comma extracts into one delimited text column.

One scan reads all directories under the names of a header sidecar; the
header cells and the trailing half are kept (uncleansed), the source file is
appended, and everything is joined into ``monolith``. The write goes through
one task only when a single output file is asked for.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeyard.layout import Layout
from changeyard.operators.records import flatten_monolith, preview, quoted
from changeyard.sinks import sink_columnar, sink_single_text
from changeyard.sources.files import FILE_NAME, named_schema, read_delimited, source_file_column
from changeyard.sources.sidecars import HEADER, read_sidecar_names

SIDECAR = "meta.dat"
HEADER_COLS = 2
DELIMITER = "|"


def sidecar_schema(spark: SparkSession, directory: str, sidecar_name: str = SIDECAR) -> StructType:
    """All-string schema named by a directory's header sidecar."""
    return named_schema(read_sidecar_names(spark, f"{directory.rstrip('/')}/{sidecar_name}", HEADER))


def read_per_dir_schema(
    spark: SparkSession, dirs: Sequence[str], sidecar_name: str = SIDECAR, order: Sequence[str] | None = None
) -> DataFrame:
    """Read each directory under its own sidecar's names and combine them by name.

    Directories whose sidecars agree are read in one scan. Columns come out in
    ``order`` (default: the first directory's order); a name missing from a
    directory is null there. ``fileName`` is captured per scan, before the union.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for d in dirs:
        groups.setdefault(tuple(sidecar_schema(spark, d, sidecar_name).fieldNames()), []).append(d)
    order = list(order) if order is not None else list(next(iter(groups)))
    parts = []
    for names, ds in groups.items():
        scan = read_delimited(spark, ds, named_schema(list(names)), ",", quoting=True, sidecar_name=sidecar_name)
        parts.append(scan.select(*[quoted(n) for n in names], source_file_column()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[quoted(n) for n in order], F.col(FILE_NAME))


def monolith_rows(
    spark: SparkSession,
    input_dirs: Iterable[str],
    sidecar_path: str | None = None,
    header_cols: int = HEADER_COLS,
    null_as: str | None = None,
    per_dir_schema: bool = False,
    sidecar_name: str = SIDECAR,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """The ``monolith`` column of named extract records, not yet written.

    Keeps the header cells and the cells from ``(N - 2) // 2`` on, then the
    source file name; joins them with ``delimiter``, skipping nulls unless
    ``null_as`` is given.
    """
    dirs = list(input_dirs)
    if per_dir_schema:
        df = read_per_dir_schema(spark, dirs, sidecar_name)
        names = [c for c in df.columns if c != FILE_NAME]
    else:
        path = sidecar_path or f"{dirs[0].rstrip('/')}/{sidecar_name}"
        schema = named_schema(read_sidecar_names(spark, path, HEADER))
        names = schema.fieldNames()
        df = read_delimited(spark, dirs, schema, ",", quoting=True, sidecar_name=sidecar_name)
        df = df.select(*[quoted(n) for n in names], source_file_column())
    lay = Layout("midpoint", len(names), header_cols=header_cols, key_cols=1, op_index=0)
    kept = [names[p] for p in lay.kept_positions]
    return flatten_monolith(df, delimiter=delimiter, null_as=null_as, columns=[*kept, FILE_NAME])


def monolith_export(
    spark: SparkSession,
    input_dirs: Iterable[str],
    out_dir: str,
    fmt: str = "text",
    single_file: bool = True,
    show: bool = True,
    **options,
) -> DataFrame:
    """Write the monolith (text, orc or parquet) and return the written rows.

    Prints the schema and a 20-row untruncated preview, as the interactive job did.
    """
    df = monolith_rows(spark, input_dirs, **options)
    if fmt == "text":
        sink_single_text(df, out_dir, single_file=single_file)
    else:
        sink_columnar(df, out_dir, fmt, single_file=single_file)
    back = read_monolith(spark, out_dir, fmt)
    if show:
        preview(back)
    return back


def read_monolith(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read a written monolith back as one string column ``monolith``."""
    if fmt == "text":
        return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "monolith")
    return spark.read.format(fmt).load(path)
