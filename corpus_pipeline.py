"""Turn a table of raw documents into a mixed, encoded training corpus.

The stages run in order; each works on everything the one before kept, and its
result is written before the next one reads it:

1. documents judged unfit for training are dropped;
2. one document of each group of near copies stays;
3. long passages that the corpus repeats are cut;
4. sources are mixed to target weights, with repeats;
5. texts become token ids.

All stages but the last return the columns of ``documents``. Ids may repeat or be
null: every stage treats each row by its own content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm import bpe, mixing, ngram_join, quality, substring_dedup
from changeyard.llm.tables import stored


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality judgement keeps. A null text is an empty one."""
    labels = quality.fit_for_training(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = _keyed(docs)
    judged = quality.judge(rows, quality.train_on(docs, labels), id_column="row")
    return _documents(rows.join(judged.where("keep").select("row"), "row", "left_semi"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group linked by five-word n-grams at 0.8: one with the smallest id. Of repeated rows one stays."""
    rows = _keyed(docs)
    kept = ngram_join.link_similar(rows, id_column="row").where("row = component_id")
    return _documents(rows.dropDuplicates(["row"]).join(kept.select("row"), "row", "left_semi"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut word sequences of 50 that occur more than once. Texts that lose none stay as they were."""
    rows = _keyed(docs)
    cut = substring_dedup.remove_repeated_words(rows, length=50, id_column="row").where("n_removed > 0").select("row", "kept_text").dropDuplicates(["row"])
    left, document = F.col("kept_text"), F.col("document")
    shorter = document.withField("text", left).withField("n_chars", F.length(left).cast(docs.schema["n_chars"].dataType))
    return _documents(rows.join(cut, "row", "left").select(F.when(left.isNotNull(), shorter).otherwise(document).alias("document")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix one and a half times the words left, no document more than twice; one taken twice is there twice."""
    rows = _keyed(docs)
    sized = rows.withColumn("size", mixing.word_count(F.col("text")))
    copies = mixing.mix_sources(sized, mixing.rotating_weights(docs), share=1.5, max_epochs=2.0, id_column="row")
    taken = copies.where("copies > 0").select("row", F.col("copies").cast("int").alias("copies")).dropDuplicates(["row"])
    return _documents(rows.join(taken, "row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the token ids of the text."""
    return bpe.encode(docs, bpe.vocabulary())


def _keyed(docs: DataFrame) -> DataFrame:
    """The columns that the stages read, the whole row as ``document``, and ``row``, which tells rows apart.

    Only rows alike in all columns share ``row``, even if ids repeat or are null. It sorts by
    id, null last. As a struct it is never null itself, so joins on it match null ids too.
    Columns inside ``document`` can have any name without clashing with those of an operator.
    """
    values = [value for c in docs.columns for value in (F.col(f"`{c}`"), F.isnull(F.col(f"`{c}`")))]
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(*values).alias("digest"))
    return docs.select("text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), row.alias("row"))


def _documents(rows: DataFrame) -> DataFrame:
    return rows.select("document.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_unfit),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("source mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
