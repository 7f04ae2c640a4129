"""Mix sources to target weights with a cap on how often a source repeats.

Capped water-filling: every source gets a share of the budget in proportion to
its weight. One whose share exceeds ``max_epochs`` times its size is held there,
and what it leaves is shared again among the others, until no source is above
its cap. A source is then repeated whole as often as its target holds it, and a
seeded sample of its documents makes up the rest.

Everything is plain DataFrame work. Sources are aggregated before they are
joined back, and running totals are taken over slices of a source, so a source
that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.llm.tables import stored

#: Slices of a source's documents in their seeded order; running totals are per slice.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``weight`` and ``source_size``: their share of ``budget``, capped."""
    capped = stored(sources.withColumn("cap", F.col("source_size") * max_epochs), "sources")
    level = 0.0
    while True:
        held = F.col("cap") <= F.col("weight") * level
        held_size, weight = capped.agg(F.sum(F.when(held, F.col("cap"))), F.sum(F.when(~held, F.col("weight")).cast("double"))).first()
        higher = (budget - (held_size or 0.0)) / weight if weight else level
        if not weight or higher <= level:
            return capped.withColumn("target", F.least("cap", F.col("weight") * level)).drop("cap")
        level = higher


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Decide how often each document enters a mix of ``share`` times the size of all documents.

    ``weights`` holds one ``weight`` per ``source``. Returns the id, ``source``, ``size``,
    ``source_size``, ``target`` (the size its source should take) and ``copies``. Per
    source, the copies' sizes sum to the target, to within the document that fits
    the last gap best. The same seed and documents give the same mix.

    A null source is a source of its own, a source without a weight takes nothing,
    and null sizes count as 0. Rows alike in id and size are taken alike. Other columns
    are ignored.
    """
    sized = stored(
        documents.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.coalesce(F.col(size_column), F.lit(0)).cast("bigint").alias("size")
        ).withColumn("place", F.xxhash64(F.lit(seed), "id")),
        "sized",
    ).withColumn("slice", F.pmod("place", F.lit(SLICES)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select("s.*", F.coalesce("weight", F.lit(0)).alias("weight"))
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    targets = stored(
        water_fill(weighted, budget, max_epochs)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "targets",
    )

    # the slice in which a source's running total passes what its whole repetitions leave
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    running = slices.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    reached = running.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).where("before <= rest")
    last = reached.groupBy("t.source").agg(F.max(F.struct("slice", "before")).alias("last"))
    plan = targets.alias("t").join(last.alias("l"), F.expr("t.source <=> l.source")).select("t.*", "last")
    placed = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("d.*", "source_size", "target", "whole", "rest", "last")

    # only that slice needs a running total by document
    within = Window.partitionBy("source").orderBy("place", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    border = placed.where("slice = last.slice").withColumn("upto", F.col("last.before") + F.sum("size").over(within))
    chosen = placed.where("slice <> last.slice").withColumn("extra", F.col("slice") < F.col("last.slice")).drop("last")
    chosen = stored(chosen.union(border.withColumn("extra", F.col("upto") <= F.col("rest")).drop("last", "upto")), "chosen")

    # the document left out that fits the remaining gap best
    taken = chosen.groupBy("source").agg((F.first("rest") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap"))
    off = F.abs(F.col("gap") - F.col("size"))
    fit = (
        chosen.where("not extra and size > 0")
        .alias("c")
        .join(taken.alias("g"), F.expr("c.source <=> g.source"))
        .where(off < F.col("gap"))
        .groupBy("c.source")
        .agg(F.min(F.struct(off.alias("off"), "place", "id")).alias("fit"))
    )
    # a source that is taken in whole repetitions leaves nothing over, not even for documents without words
    over = F.col("extra") & F.expr("rest > 0 or source_size = 0")
    copies = F.col("whole") + (over | F.coalesce(F.expr("c.id <=> fit.id and fit is not null"), F.lit(False))).cast("bigint")
    return chosen.alias("c").join(fit.alias("f"), F.expr("c.source <=> f.source"), "left").select(
        F.col("c.id").alias(id_column), "c.source", "size", "source_size", "target", copies.alias("copies")
    )


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weigh the distinct sources in turn, in code point order with null last. One row per source."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", F.element_at(F.lit(list(weights)), (F.pmod(order, F.lit(len(weights))) + 1).cast("int")).alias("weight"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words and the words that a mix of one and a half times the corpus takes of it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    mix = mix_sources(documents.withColumn("size", word_count(F.col("text"))), rotating_weights(documents), share=1.5, max_epochs=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
