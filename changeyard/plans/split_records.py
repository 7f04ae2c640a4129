"""Recovering change records that a delimiter inside quotes split into too many cells.

Change lines are split at every ``|``, quotes or not, since most feeds never quote one.
Where a value does hold a ``|``, its record has too many cells and ends up with the
malformed lines. Those lines are split again here, this time only outside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.text import cleanse_cell
from changeyard.plans.audits import WIDTH_QUARANTINE_SQL, malformed_lines
from changeyard.plans.sqltext import clean
from changeyard.session import fresh_dir
from changeyard.sources import landing as ld

RECOVERED, QUARANTINED = "recovered", "quarantined"


def quoted_cells(line: Column) -> Column:
    """Raw cells of a line with paired quotes, split at each ``|`` outside them.

    Form feeds become quotes: cleansing deletes both, and it frees the form feed to mark
    where cells end.
    """
    pieces = F.split(line, '"', -1)  # every second piece stood inside quotes
    marked = F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 0, F.translate(piece, "\f|", '"\f')).otherwise(F.translate(piece, "\f", '"'))
    )
    return F.split(F.array_join(marked, '"'), "\f", -1)


def resplit_records(t: ld.LandingTables) -> DataFrame:
    """All malformed change lines, those that can be recovered with their cleansed cells.

    ``state`` is ``recovered`` if the line's quotes are paired and it has the feed's width
    when split outside them. ``cells`` (the whole record), ``record`` (header and after image)
    and ``pk_hash`` are null for other lines.
    """
    shapes = ld.small_side(ld.feed_shapes(t.feeds).select("feed_id", "m", "k", "key_cols"), len(t.feed_settings()))
    lines = malformed_lines(t).select("feed_id", "file_id", "line_no", "line", "expected").join(shapes, "feed_id")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    raw = lines.withColumn("raw", F.when(quotes % 2 == 0, quoted_cells(F.col("line"))))
    cells = F.transform("raw", lambda c: cleanse_cell(F.nullif(c, F.lit(""))))
    split = raw.withColumn("cells", F.when(F.size("raw") == F.col("expected"), cells))

    header, after = F.col("m"), F.col("m") + F.col("k")
    key = F.slice("cells", F.when(F.col("cells")[2].eqNullSafe(F.lit("I")), after).otherwise(header) + 1, F.col("key_cols"))
    return split.select(
        "feed_id",
        "file_id",
        "line_no",
        "line",
        "cells",
        F.concat(F.slice("cells", F.lit(1), header), F.slice("cells", after + 1, F.col("k"))).alias("record"),
        F.md5(F.array_join(key, "~", "null")).alias("pk_hash"),
        F.when(F.col("cells").isNotNull(), RECOVERED).otherwise(QUARANTINED).alias("state"),
    )


def recover_split_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write recovered records and the lines still malformed, each per feed, and return the recovered ones.

    One pass over the lines writes both, to ``state=recovered/feed_id=<id>`` and
    ``state=quarantined/feed_id=<id>``. Prints how many lines of each feed went where.
    """
    out = out_dir or fresh_dir(spark, "split-records")
    found = resplit_records(ld.LandingTables.load(spark, folder))
    found.write.partitionBy("state", "feed_id").parquet(out)
    # the folder names give the partition columns' types, and a feed without malformed lines has no folder
    written = spark.read.schema(found.schema).parquet(out)
    written.groupBy("feed_id").agg(*[F.count_if(F.col("state") == s).alias(s) for s in (RECOVERED, QUARANTINED)]).orderBy("feed_id").show()
    return written.filter(F.col("state") == RECOVERED).select("feed_id", "file_id", "line_no", "cells", "pk_hash")


# Reference SQL (DuckDB): a cell is a run of other characters and of whole quoted stretches.
_CLEAN_X = clean("nullif(x, '')")
RECOVER_SPLIT_RECORDS_SQL = (
    "WITH s AS (SELECT q.*, header_cols AS m, image_cols AS k, key_cols, "
    "regexp_extract_all('|' || line, '\\|((?:[^\"|]|\"[^\"]*\")*)', 1) AS raw "
    f"FROM ({WIDTH_QUARANTINE_SQL}) q JOIN feeds USING (feed_id) WHERE (length(line) - length(replace(line, '\"', ''))) % 2 = 0), "
    f"c AS (SELECT *, list_transform(raw, lambda x: {_CLEAN_X}) AS fields FROM s WHERE len(raw) = expected) "
    "SELECT feed_id, file_id, line_no, fields AS cells, md5(array_to_string(list_transform("
    "CASE WHEN fields[3] = 'I' THEN fields[m + k + 1 : m + k + key_cols] ELSE fields[m + 1 : m + key_cols] END, "
    "lambda x: coalesce(x, 'null')), '~')) AS pk_hash FROM c"
)
