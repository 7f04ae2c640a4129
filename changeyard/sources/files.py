"""Scans of landing-zone directories holding headerless delimited files.

Every scan reads all listed directories in one ``spark.read`` call, so Spark
packs the files of all directories into one set of splits. A directory listed
twice is read twice, as a ``UNION ALL``. The schema sidecar that shares the
directory with the data is dropped by file name; it is a small file, so the
cost of reading it is one tiny split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changeyard.functions.text import uri_encode_name, uri_file_name

FILE_NAME = "fileName"

#: Turns quoting and comments off. Spark's own "off" is U+0000, which real cells may
#: hold; these two are Unicode noncharacters, which no text holds.
UNQUOTED = {"quote": "\uffff", "comment": "\ufffe"}


def is_data_file(sidecar_name: str) -> F.Column:
    """True for rows of a file scan that are not from the schema sidecar; names are compared as URIs write them."""
    return source_file_column() != uri_encode_name(F.lit(sidecar_name))


def positional_schema(width: int) -> StructType:
    """``_c0 .. _c{width-1}``, all nullable strings."""
    if width < 1:
        raise ValueError("width must be positive")
    return StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])


def named_schema(names: Sequence[str]) -> StructType:
    """All-string schema from sidecar names, rejecting empty, repeated or reserved names."""
    seen: set[str] = set()
    for name in names:
        if name == "":
            raise ValueError("a column name is empty")
        if name in seen:
            raise ValueError(f"column name {name!r} appears twice")
        if name == FILE_NAME:
            raise ValueError(f"column name {name!r} clashes with the lineage column")
        seen.add(name)
    return StructType([StructField(n, StringType(), True) for n in names])


def _as_list(dirs: str | Iterable[str]) -> list[str]:
    out = [dirs] if isinstance(dirs, str) else list(dirs)
    if not out:
        raise ValueError("no input directories")
    return out


def read_delimited(
    spark: SparkSession,
    dirs: str | Iterable[str],
    schema: StructType,
    delimiter: str = "|",
    quoting: bool = False,
    sidecar_name: str | None = None,
) -> DataFrame:
    """Read headerless delimited files of several directories in one scan.

    Lines end at ``\\n``; a line with no character above U+0020 gives no row.
    Missing cells are null, extra cells are dropped, empty cells are null,
    and padding stays in the values. With ``quoting`` off, a double quote is
    an ordinary character, so a delimiter inside quotes still splits.
    Rows of the file called ``sidecar_name`` are dropped.
    """
    reader = (
        spark.read.schema(schema)
        .option("sep", delimiter)
        .option("header", "false")
        .option("lineSep", "\n")
        .option("mode", "PERMISSIVE")
    )
    if not quoting:
        reader = reader.options(**UNQUOTED)
    df = reader.csv(_as_list(dirs))
    if sidecar_name:
        df = df.filter(is_data_file(sidecar_name))
    return df


def scan_raw_delimited(
    spark: SparkSession, dirs: str | Iterable[str], width: int, delimiter: str = "|", sidecar_name: str | None = None
) -> DataFrame:
    """Raw cells ``_c0..`` of pipe-delimited change files, quotes and padding kept."""
    return read_delimited(spark, dirs, positional_schema(width), delimiter, quoting=False, sidecar_name=sidecar_name)


def scan_named_csv(
    spark: SparkSession, dirs: str | Iterable[str], schema: StructType, sidecar_name: str | None = None
) -> DataFrame:
    """Headerless comma CSV under an all-string schema; double quotes are honoured."""
    return read_delimited(spark, dirs, schema, ",", quoting=True, sidecar_name=sidecar_name)


def source_file_column() -> F.Column:
    """Base name of the row's file, as written in its URI."""
    return uri_file_name(F.col("_metadata.file_name")).alias(FILE_NAME)


def with_source_file(df: DataFrame) -> DataFrame:
    """Append ``fileName``. Must be applied to a file scan, before any shuffle."""
    return df.select("*", source_file_column())


def list_files(spark: SparkSession, paths: str | Iterable[str], glob: str | None = None) -> list[tuple[str, int, object]]:
    """(path, length, modification time) of the data files under ``paths``, sorted by path.

    Uses Spark's ``binaryFile`` source with only metadata columns selected, so
    file contents are not read; files whose names start with ``_`` or ``.``
    are skipped, as every Spark file source does. Meant for small listings
    (metadata tables, output folders): the result is collected.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        rows = reader.load(_as_list(paths)).select("path", "length", "modificationTime").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted((r["path"], r["length"], r["modificationTime"]) for r in rows)
