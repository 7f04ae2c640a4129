"""A content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest. Each record keeps its
exact header bytes in a table of its own with the digest of its payload, and the
original record comes back by joining the two. A payload that several records
carry belongs to one response; the others are revisits of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.session import fresh_dir

PAYLOADS, HEADERS = "payloads", "headers"
_NEVER = "1970-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written: five hexadecimal digits give four letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """One header line; none for a null. Control characters in the value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", min_revisit_bytes: int = 0, date: str = _NEVER) -> None:
    """Write a record per row of ``pages`` (id, ``url``, binary ``payload``) into a new folder.

    Of the records with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is the response and the others revisit it. Smaller payloads always
    make responses. Null payloads count as empty, a null url gives no target line, and
    rows alike in id and payload give equal records. Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("id"), "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    # one copy of each payload; a second digest proves that equal addresses hold equal bytes
    check = F.xxhash64("payload")
    rows.groupBy("sha256").agg(
        F.any_value("payload").alias("payload"), F.max("id").alias("response"), F.min(check).alias("check"), F.max(check).alias("last_check")
    ).select(
        "sha256", "payload", "response", F.when(F.col("check") == F.col("last_check"), F.col("check")).otherwise(F.raise_error(F.lit("two payloads have one SHA-256 digest"))).alias("check")
    ).write.parquet(f"{folder}/{PAYLOADS}")

    stored = rows.sparkSession.read.parquet(f"{folder}/{PAYLOADS}").select("sha256", "response")
    sized = rows.select("id", "url", "sha256", F.octet_length("payload").cast("bigint").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("id") < F.col("response"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:record:"), "id", F.lit(">"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:record:"), "response", F.lit(">")))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"),
        http,
    )
    sized.join(stored, "sha256").select("sha256", header.cast("binary").alias("header")).write.parquet(f"{folder}/{HEADERS}")


def _value(name: str) -> Column:
    line = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(line != "", line)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records back: parsed header fields, ``payload_bytes`` and ``payload_digest`` of the payload's
    stored bytes, the full ``payload``, and ``record``, the original bytes of the WARC record.

    A payload whose bytes no longer give its address, or whose digest differs from the
    header's, stops the read.
    """
    intact = F.sha2("payload", 256) == F.col("sha256")
    payloads = spark.read.parquet(f"{folder}/{PAYLOADS}").select(
        F.when(intact, F.col("sha256")).otherwise(F.raise_error(F.lit("a stored payload is damaged"))).alias("sha256"),
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    headers = spark.read.parquet(f"{folder}/{HEADERS}").select(
        "sha256",
        "header",
        _value("WARC-Type").alias("record_type"),
        F.regexp_extract(_value("WARC-Record-ID"), "<urn:record:(.*)>", 1).alias("record_id"),
        F.regexp_extract(_value("WARC-Refers-To"), "<urn:record:(.*)>", 1).alias("refers_to"),
        _value("WARC-Target-URI").alias("url"),
        F.substring_index(_value("WARC-Payload-Digest"), ":", -1).alias("header_digest"),
    )
    agreed = F.when(F.col("header_digest") == F.col("payload_digest"), F.col("payload_digest"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "sha256").select(
        "record_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        F.coalesce(agreed, F.raise_error(F.lit("a header and its payload disagree"))).alias("payload_digest"),
        "payload",
        F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and report each page's record."""
    archive = fresh_dir(spark, "archive")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archive(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), archive)
    return read_archive(spark, archive).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to")
    )
