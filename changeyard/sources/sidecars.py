"""Schema sidecars: small files beside the data that name its columns.

Two formats exist:

* a *header* sidecar (``meta.dat``): one comma-separated line of names; each
  name is trimmed of spaces; later lines are ignored;
* a *column list* sidecar (``meta.csv``): a ``name|type`` header line, then
  one line per column whose text before the first ``|`` is the name, taken
  untrimmed, in file order.

The parsing is written once, as column expressions over the sidecar text, and
used both for a table of sidecar bodies and for a sidecar file read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeyard.sources.files import named_schema

HEADER = "header"
COLUMN_LIST = "column_list"


def header_names(body: Column) -> Column:
    """Names of a header sidecar: first line split at every comma, trimmed of spaces."""
    first = F.substring_index(body, "\n", 1)
    return F.transform(F.split(first, ",", -1), lambda n: F.btrim(n, F.lit(" ")))


def column_list_names(body: Column) -> Column:
    """Names of a column-list sidecar: first cell of every non-empty line after the first."""
    lines = F.split(body, "\n", -1)
    rest = F.filter(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), lambda ln: ln != F.lit(""))
    return F.transform(rest, lambda ln: F.substring_index(ln, "|", 1))


def names_of(body: Column, kind: str) -> Column:
    if kind == HEADER:
        return header_names(body)
    if kind == COLUMN_LIST:
        return column_list_names(body)
    raise ValueError(f"unknown sidecar kind {kind!r}")


def sidecar_positions(sidecars: DataFrame, kind: str) -> DataFrame:
    """One row per name of every sidecar in a table of bodies: sidecar_id, position, name."""
    return sidecars.select(
        "sidecar_id", F.posexplode(names_of(F.col("body"), kind)).alias("position", "name")
    ).select(F.col("sidecar_id"), F.col("position").cast("int"), F.col("name"))


def read_sidecar_names(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Read one sidecar file whole and return its names (a small, bounded collect)."""
    text = spark.read.text(path, wholetext=True)
    row = text.select(names_of(F.col("value"), kind).alias("names")).first()
    if row is None:
        raise ValueError(f"sidecar {path} is empty")
    return list(row["names"])


def scan_header_sidecar(spark: SparkSession, path: str) -> StructType:
    """Schema from a header sidecar file (trimmed names)."""
    return named_schema(read_sidecar_names(spark, path, HEADER))


def scan_column_list_sidecar(spark: SparkSession, path: str) -> StructType:
    """Schema from a column-list sidecar file (untrimmed names, file order)."""
    return named_schema(read_sidecar_names(spark, path, COLUMN_LIST))
