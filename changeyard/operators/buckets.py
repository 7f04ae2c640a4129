"""State tables stored in key buckets, so that an update rewrites only the buckets it touches.

A table is a folder of versions. A version holds whole buckets, but only those whose
keys it changed; each bucket is read from the newest finished version that has it. A
version counts once its marker file is there, which Spark writes after all data, so a
failed update changes nothing and can be repeated. Updates of one table run one at a time.

The rows are last events per key (see :mod:`changeyard.operators.state`), removals
included, so a bucket never becomes empty, and merging events twice or late is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeyard.operators import state as st

#: Buckets of a new table. Choose as many as give buckets of a few hundred MB; the number then stays with the table.
BUCKETS = 64


def _files(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    target, fs = _files(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(target) or ()]


def _version(folder: str) -> tuple[int, str]:
    number, attempt = folder.rsplit("/v=", 1)[1].split("-")
    return int(number), attempt


def finished_versions(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Folders of the finished versions, oldest first (optionally only those numbered below ``before``)."""
    marks = _matches(spark, f"{table.rstrip('/')}/v=*/_SUCCESS")
    folders = sorted((mark.rsplit("/", 1)[0] for mark in marks), key=_version)
    return [f for f in folders if before is None or _version(f)[0] < before]


def next_version(spark: SparkSession, table: str) -> int:
    versions = finished_versions(spark, table)
    return _version(versions[-1])[0] + 1 if versions else 0


def bucket_folders(spark: SparkSession, table: str, before: int | None = None) -> dict[str, str]:
    """The folder that holds each bucket's current rows (optionally as they were before a version)."""
    order = {folder: n for n, folder in enumerate(finished_versions(spark, table, before))}
    found = [f.rsplit("/", 1) for f in _matches(spark, f"{table.rstrip('/')}/v=*/bucket=*")] if order else []
    newest = sorted((order[version], name.removeprefix("bucket="), f"{version}/{name}") for version, name in found if version in order)
    return {bucket: folder for _, bucket, folder in newest}


def read_buckets(spark: SparkSession, table: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """All rows of the table (optionally as they were before a version)."""
    folders = bucket_folders(spark, table, before)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def _bucket(buckets: int) -> Column:
    """A key's bucket. The name tells the number of buckets, which later updates take from it."""
    return F.concat(F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def merge_into(table: str, version: int, latest: DataFrame, buckets: int = BUCKETS) -> tuple[str, list[str]]:
    """Merge ``latest``, one last event per key, into the table as version ``version``.

    Reads and writes only the buckets of those keys; both sides hold one row per key, so
    no bucket is hot. ``latest`` is read twice: persist or checkpoint it. Returns the new
    version's folder and the bucket folders that it replaces, which stay in place.
    """
    spark = latest.sparkSession
    held = bucket_folders(spark, table, before=version)
    if held:
        buckets = int(next(iter(held)).rsplit("-", 1)[1])
    fresh = latest.withColumn("bucket", _bucket(buckets))
    touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]  # at most one row per bucket
    replaced = [held[b] for b in touched if b in held]
    if replaced:
        old = spark.read.schema(latest.schema).parquet(*replaced)
        fresh = fresh.unionByName(old.withColumn("bucket", _bucket(buckets)))
    payload = [c for c in latest.columns if c not in ("key", "ord", "kind")]
    merged = st.latest_per_key(fresh.repartition("bucket"), payload, by=("bucket", "key"))
    folder = f"{table.rstrip('/')}/v={version}-{uuid.uuid4().hex}"
    merged.sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(folder)
    return folder, replaced


class Retired:
    """Removes replaced buckets that this run wrote itself, one version after they were replaced.

    The delay leaves the rows in place that a repeated update or a reader of the version
    before still needs. Buckets written by earlier runs are never removed.
    """

    def __init__(self) -> None:
        self._own: set[str] = set()
        self._waiting: list[str] = []

    def after(self, spark: SparkSession, folder: str, replaced: list[str]) -> None:
        """Note that version ``folder`` was written and replaces the ``replaced`` bucket folders."""
        for path in self._waiting:
            target, fs = _files(spark, path)
            fs.delete(target, True)
        self._waiting = [path for path in replaced if path.rsplit("/", 1)[0] in self._own]
        self._own.update(_matches(spark, folder))
