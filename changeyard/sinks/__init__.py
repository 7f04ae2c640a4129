"""Writers for normalized tables and monoliths.

Every writer refuses an existing output path (Spark's ``errorifexists``).
Parallel output is the default; single-file output funnels the rows through
one task and is therefore opt-in. The scan and transforms above it stay
parallel: text goes through ``repartition(1)``, and a columnar table is first
written in parts, which the one task then reads compressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from changeyard.session import scratch_dir

CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    # Spark trims cells on write by default; values are written as they are.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An empty string is written as "" and a null as nothing.
    "emptyValue": '""',
    # A carriage return inside a cell is data, not a line end.
    "lineSep": "\n",
}

# Marker that never occurs in data, used as the null text when reading CSV
# back so that a written "" comes back as the empty string, not null.
_NO_NULL_TEXT = "\u0000\u0001null\u0001\u0000"


def _single(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headerless comma CSV, written in parallel unless ``single_file``."""
    _single(df, single_file).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: StructType, keep_empty: bool = False) -> DataFrame:
    """Read a folder written by :func:`sink_csv` under the given schema.

    By default an empty string comes back as null, as any CSV reader sees it.
    With ``keep_empty`` a written ``""`` comes back as the empty string.
    """
    reader = spark.read.schema(schema).option("header", "false").option("sep", ",").option("lineSep", "\n")
    if keep_empty:
        reader = reader.option("nullValue", _NO_NULL_TEXT).option("emptyValue", "")
    return reader.csv(path)


def sink_single_text(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a one-column string table as text, one line per row, as one part file."""
    if len(df.columns) != 1 or not isinstance(df.schema.fields[0].dataType, StringType):
        raise ValueError(f"text output needs exactly one string column, got {df.columns}")
    _single(df, single_file).write.mode("errorifexists").text(path)


def sink_columnar(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Write ORC or Parquet, optionally as one data file or partitioned by columns."""
    if fmt not in ("orc", "parquet"):
        raise ValueError(f"columnar format must be orc or parquet, not {fmt!r}")
    if not single_file:
        _save(df, path, fmt, partition_by)
        return
    spark = df.sparkSession
    with scratch_dir(spark, "parts") as parts:
        df.write.option("compression", "zstd").parquet(parts)
        _save(spark.read.schema(df.schema).parquet(parts).coalesce(1), path, fmt, partition_by)


def _save(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files (``part-*``) directly under an output folder."""
    from changeyard.sources.files import list_files

    return [p.rsplit("/", 1)[-1] for p, _, _ in list_files(spark, path, glob="part-*")]
