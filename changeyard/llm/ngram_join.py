"""Link documents whose sets of word n-grams have a high Jaccard similarity.

A grouped prefix join. N-grams have one order for the whole corpus: very common
ones last, others by digest. Two sets that are similar enough share an n-gram
among the first few of each, the prefix.

1. Documents with equal sets are one node; nodes with equal prefix and size form a group.
2. Groups that share a prefix n-gram are brought together; all others are filtered out.
3. Groups are expanded to their nodes, and pairs of nodes are verified on their texts.

Pairs are not enumerated within a set of near copies. First every node is
compared with the first and the last node under each n-gram, which joins most
copies into one component. Then only pairs from different components remain, and
of those only pairs whose shared n-gram comes early enough in both sets.
Sizes and 512-bit parity sketches (whose distance never exceeds the sets'
difference) drop pairs that cannot be similar before any text is read. Long
documents have a second, wider sketch for this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.anchors import keyed
from changeyard.llm.components import components
from changeyard.llm.tables import stored
from changeyard.llm.textcodes import Rolling, Words, blocks, lowered, signed
from changeyard.operators.joins import bounded_broadcast

SKETCH_WORDS = 8
SKETCH = [f"s{k}" for k in range(SKETCH_WORDS)]
#: Sets of more n-grams than this also get a sketch eight times as wide; a narrow one tells little about them.
WIDE_FROM = 64 * SKETCH_WORDS

#: An n-gram in more than this share of the documents is ordered last. At most
#: ``MOST_COMMON`` are, the most frequent ones; this affects speed, not results.
COMMON_SHARE = 0.001
MOST_COMMON = 50_000
_COUNTED_TOGETHER = 2_000_000


def gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct digests of each text's word n-grams, A-Z in lower case.

    A text of fewer words has its whole sequence as its one n-gram; one without words has none.
    """
    for _, _, data, offsets in blocks(column):
        words = Words(lowered(data), offsets)
        rolling = Rolling(words.digests)
        grams = rolling.grams(size)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield rolling.digests(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def _frequent(size: int):
    """Counts of the n-grams that many documents of one task hold."""

    def count(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams, uses = np.unique(np.concatenate(sets), return_counts=True)
        often = uses >= max(4, COMMON_SHARE * len(sets))
        return pa.RecordBatch.from_arrays([pa.array(signed(grams[often])), pa.array(uses[often])], ["gram", "uses"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for grams in gram_sets(batch["text"], size):
                held.append(grams)
                total += len(grams)
                if total >= _COUNTED_TOGETHER:
                    yield count(held)
                    held, total = [], 0
        if held:
            yield count(held)

    return run


def common_grams(texts: DataFrame, size: int) -> np.ndarray:
    """The digests of the n-grams to order last, at most ``MOST_COMMON``."""
    counts = texts.select("text").mapInArrow(_frequent(size), "gram bigint, uses bigint").groupBy("gram").agg(F.sum("uses").alias("uses"))
    rows = counts.where(F.col("uses") > max(4.0, COMMON_SHARE * texts.count())).orderBy(F.desc("uses"), "gram").limit(MOST_COMMON).collect()
    return np.sort(np.array([r["gram"] for r in rows], np.int64).view(np.uint64))


def _sketch(grams: np.ndarray, words: int) -> np.ndarray:
    """For each of ``64 * words`` buckets, whether an odd number of n-grams falls into it."""
    odd = np.bincount((grams & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([*parts, np.zeros(0, np.int64)]))


def _profiles(size: int, percent: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes, sketches, wide = [], [], [], [], []
            for grams in gram_sets(batch["text"], size):
                n = len(grams)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sketches.append(_sketch(grams, SKETCH_WORDS))
                wide.append(_sketch(grams, 8 * SKETCH_WORDS) if n > WIDE_FROM else np.zeros(0, np.int64))
                if len(common):
                    late = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
                    grams = np.concatenate([grams[~late], grams[late]])
                prefixes.append(signed(grams[: n - -(-percent * n // 100) + 1 if n else 0]))
            bits = np.concatenate(sketches).reshape(-1, SKETCH_WORDS) if sketches else np.zeros((0, SKETCH_WORDS), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"], batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(prefixes), _lists(wide), *(pa.array(np.ascontiguousarray(b)) for b in bits.T)],
                ["row_key", "id", "n", "digest", "prefix", "wide", *SKETCH],
            )

    return run


def _verify(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(gram_sets(batch["a_text"], size), gram_sets(batch["b_text"], size), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _may_start_at(a: str, b: str, percent: int) -> Column:
    """False where the n-gram of two rows comes too late in one of the sets to be the first of enough shared ones."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.pos"), F.col(f"{b}.n") - F.col(f"{b}.pos"))
    return (100 + percent) * left >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False for nodes whose sizes or sketches rule a link out."""
    x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * apart <= (100 - percent) * (x + y))


def link_similar(documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the components of documents linked by similar n-gram sets.

    Two documents link when ``100 * intersection >= percent * union`` of their sets of
    ``size``-word n-grams. Returns one row per input row: the id, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest id that links lead to.

    Null and blank texts have empty sets and link with nothing. Repeated rows have
    equal sets, so they link. Other columns are ignored.
    """
    texts = keyed(documents, id_column, text_column)
    id_type = documents.schema[id_column].dataType.simpleString()
    common = common_grams(texts, size)
    fields = f"row_key bigint, id {id_type}, n bigint, digest binary, prefix array<bigint>, wide array<bigint>, {', '.join(f'{s} bigint' for s in SKETCH)}"
    profiles = stored(texts.select("row_key", "id", "text").mapInArrow(_profiles(size, percent, common), fields), "profiles")
    nodes = stored(
        profiles.where("n > 0")
        .groupBy("digest")
        .agg(F.min("row_key").alias("node"), F.min("id").alias("first_id"), *(F.first(c).alias(c) for c in ("n", "prefix", "wide", *SKETCH))),
        "nodes",
    )

    # groups of equal prefix and size, and the n-grams under which a group meets another or has several nodes
    member = nodes.select("node", "n", F.xxhash64("n", "prefix").alias("group"), "prefix")
    groups = member.groupBy("n", "prefix").agg(F.min("group").alias("group"), F.count("*").alias("members"))
    grams = groups.select("group", F.posexplode("prefix").alias("pos", "gram"))
    meeting = grams.groupBy("gram").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi")
    alike = groups.where("members > 1").select(F.col("group").alias("gram"), "group", F.lit(0).alias("pos"))
    met = grams.join(meeting, "gram", "left_semi").select("gram", "group", "pos").union(alike)
    blocks_ = stored(met.join(member.select("group", "node"), "group").select("gram", "pos", "node"), "blocks")

    sketch = nodes.select("node", "n", *SKETCH)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose texts are similar enough."""
        ends = [nodes.select(F.col("node").alias(x), F.col("n").alias(f"{x}_n"), F.col("wide").alias(f"{x}_wide")) for x in "ab"]
        unlike = F.zip_with("a_wide", "b_wide", lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0)))
        apart = F.aggregate(unlike, F.lit(0), lambda total, x: total + x)
        close = (100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))
        pairs = stored(pairs.join(ends[0], "a").join(ends[1], "b").where(close).select("a", "b"), "pairs")
        wanted = pairs.select(F.col("a").alias("row_key")).union(pairs.select("b")).distinct()
        found = stored(texts.select("row_key", "text").join(bounded_broadcast(wanted), "row_key").dropDuplicates(["row_key"]), "pair-texts")
        sides = [found.select(F.col("row_key").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab"]
        return stored(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_text", "b_text").mapInArrow(_verify(size, percent), "a bigint, b bigint"), "verified")

    ends = blocks_.groupBy("gram").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    to_ends = blocks_.join(ends, "gram").select(F.col("node").alias("a"), F.explode(F.array("lo", "hi")).alias("b")).where("a <> b")
    to_ends = to_ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    x, y = sketch.alias("x"), sketch.alias("y")
    links = verified(to_ends.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node")).where(_may_link("x", "y", percent)).select("a", "b"))

    labels = components(links)
    labelled = blocks_.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("gram").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo <> hi")
    rest = stored(labelled.join(mixed, "gram", "left_semi").join(sketch, "node"), "open-blocks")
    x, y = rest.alias("x"), rest.alias("y")
    across = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.label") != F.col("y.label")) & _may_start_at("x", "y", percent)
    links = links.union(verified(x.join(y, across & _may_link("x", "y", percent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()))

    labels = components(links)
    placed = nodes.select("digest", "node", "first_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = placed.groupBy("label").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "label").select("digest", "component_id")
    return profiles.join(classes, "digest", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of 3-word shingles and its component at a similarity of 0.9."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=90)
