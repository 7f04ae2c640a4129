"""Intermediate tables of the corpus operators.

An operator that reads an intermediate result more than once writes it as a
Parquet table in the session's shared folder. That cuts the lineage, and the
table outlives any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from changeyard.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return that table."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
