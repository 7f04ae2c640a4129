"""Remove long word sequences that a corpus repeats, by compacting a De Bruijn graph.

Every window of k consecutive words is an edge of the corpus's De Bruijn graph.
Edges that follow one another around one anchor are shuffled as one piece (see
``anchors``). Pieces that the corpus repeats and that always follow one another
are joined into a path without branches, by joins that double the length of the
known part in each round. A repeated passage then costs one row in each document
that holds it: where the path begins there, and how long it is.

Where a repeated piece branches off, only part of its edges are repeated: those few
pieces are expanded again and their edges counted one by one. Paths and edges
carry their source coordinates, which merge into the repeated spans of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.anchors import RUNS, keyed, run_batch, judged_runs
from changeyard.llm.tables import stored
from changeyard.llm.textcodes import Rolling, Words, blocks, signed

GRAM_WORDS = 7


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for first, last, data, offsets in blocks(batch["text"]):
                words = Words(data, offsets)
                runs = run_batch(keys[first:last], Rolling(words.digests), words.bounds, length, min(GRAM_WORDS, length))
                key, start, n, turns, path = (runs[name].to_numpy() for name in ("row_key", "start", "n", "turns", "path"))
                follows = turns == 1  # a piece that follows itself branches
                follows[-1:] = False
                follows[:-1] &= (key[1:] == key[:-1]) & (start[1:] == start[:-1] + n[:-1])
                yield runs.append_column("next", pa.array(np.roll(path, -1), mask=~follows))

    return run


def nonbranching_paths(pieces: DataFrame) -> DataFrame:
    """Compact pieces that always follow one another.

    ``pieces`` holds distinct ones: ``anchor``, ``path``, their number of ``uses``, their
    length ``n`` and ``next``, the piece that follows all uses, or null. Returns the
    first piece of each path and the path's whole length as ``n``.

    A piece goes on into its next one if that has as many uses. Then each use of either
    is one of both. A text ends somewhere, so no path is a circle.
    """
    after = pieces.select(F.col("path").alias("next"), F.col("uses").alias("next_uses"))
    onward = F.when(F.col("uses") == F.col("next_uses"), F.col("next"))
    linked = stored(pieces.join(after, "next", "left").select("anchor", "path", "n", onward.alias("next")), "linked-pieces")
    known = linked.select("path", "n", "next")
    while not known.where("next is not null").isEmpty():
        beyond = known.select(F.col("path").alias("next"), F.col("n").alias("more"), F.col("next").alias("beyond"))
        longer = known.join(beyond, "next").select("path", (F.col("n") + F.col("more")).alias("n"), F.col("beyond").alias("next"))
        known = stored(known.where("next is null").union(longer), "path-lengths")
    inner = linked.where("next is not null").select(F.col("next").alias("path"))
    return linked.select("anchor", "path").join(inner, "path", "left_anti").join(known.select("path", "n"), "path")


def _edges(length: int):
    """Expand runs into single edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch["row_key"].to_numpy(), batch["runs"]
            for first, last, data, offsets in blocks(batch["text"]):
                words = Words(data, offsets)
                runs = found[first:last]
                rows = np.repeat(np.arange(last - first), runs.value_lengths().to_numpy())
                start, n, anchor, whole = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
                which = np.repeat(np.arange(len(n)), n)
                at = start[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                begin = words.bounds[rows[which]] + at
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[first + rows[which]]),
                        pa.array(at.astype(np.int32)),
                        pa.array(anchor[which]),
                        pa.array(signed(Rolling(words.digests).digests(begin, begin + length))),
                        pa.array(whole[which]),
                    ],
                    ["row_key", "start", "anchor", "edge", "whole"],
                )

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, spans, kept = [], [], [], []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                words = text.as_buffer().to_pybytes().split()
                cut: list[list[int]] = []
                for start, n in sorted((x["start"], x["n"]) for x in found.as_py() or ()):
                    if cut and start <= cut[-1][1]:
                        cut[-1][1] = max(cut[-1][1], start + n + length - 1)
                    else:
                        cut.append([start, start + n + length - 1])
                counts.append(len(words))
                removed.append(sum(b - a for a, b in cut))
                spans.append([{"start": a, "end": b} for a, b in cut])
                for a, b in reversed(cut):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "spans", "kept_text"],
            )

    return run


def remove_repeated_words(documents: DataFrame, length: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``length`` words found more than once in the corpus.

    Words are the texts between ASCII white space, compared byte by byte. Windows
    stay inside one document and are judged on the input, not on what is left.
    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``spans`` (the
    removed word ranges) and ``kept_text`` (the other words, joined by one space).

    A null text counts as empty. Repeated rows are copies of one another, so their
    windows all repeat. Other columns are ignored.
    """
    texts = keyed(documents, id_column, text_column)
    # the piece that follows every use, if it is the same one
    only = F.when((F.count("next") == F.count("*")) & (F.min("next") == F.max("next")), F.min("next")).alias("next")
    runs = texts.select("row_key", "text").mapInArrow(_pieces(length), f"{RUNS}, next bigint")
    shared, pieces, unclear = judged_runs(runs, F.min("n").cast("bigint").alias("n"), only)
    paths = nonbranching_paths(pieces.where("uses > 1").select("anchor", "path", "uses", "n", "next"))
    whole = shared.drop("n").join(paths, ["anchor", "path"]).select("row_key", "start", (F.col("n") * F.col("turns")).alias("n"))
    branching = unclear.groupBy("row_key").agg(F.collect_list(F.struct("start", "n", "anchor", "whole")).alias("runs"))
    # with the same columns as in the last join, both share one exchange of the texts
    edges = (
        texts.join(branching, "row_key")
        .select("id", "row_key", "text", "runs")
        .mapInArrow(_edges(length), "row_key bigint, start int, anchor bigint, edge bigint, whole boolean")
    )
    repeated = edges.groupBy("anchor", "edge").agg(F.sum(F.when(F.col("whole"), 2).otherwise(1)).alias("uses")).where("uses > 1")
    spans = (
        whole.union(edges.join(repeated, ["anchor", "edge"], "left_semi").select("row_key", "start", F.lit(1).cast("bigint").alias("n")))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    )
    id_type = documents.schema[id_column].dataType.simpleString()
    return (
        texts.join(spans, "row_key", "left")
        .select("id", "text", "spans")
        .mapInArrow(_cut(length), f"id {id_type}, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept_text string")
        .withColumnRenamed("id", id_column)
    )


def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated 35-word sequences take, and the digest of the words left."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_words(documents, length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
