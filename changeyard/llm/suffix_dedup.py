"""Remove long byte strings that a corpus repeats, with suffix arrays over shards.

The windows that cannot repeat are ruled out first, and copies are recognised as
a whole (see ``anchors``). What is left are short stretches of text in which a
repeat begins or ends. Each goes to the shard of its anchor, so equal strings
meet in one shard. A shard sorts all suffixes of its stretches (Larsson and
Sadakane's refinement), takes the common prefixes of neighbours (Kasai et al.),
and reports every window whose suffix shares the full length with a neighbour.

An anchor with too many different stretches for one shard is spread over
several. Their windows are merged across shards by digest: a sorted exchange in
place of a search of every shard in every other, whose cost would be quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.anchors import RUNS, judged_runs, keyed, run_batch
from changeyard.llm.tables import stored
from changeyard.llm.textcodes import Rolling, blocks, signed

GRAM_BYTES = 40
#: Text in one shard; sorting takes about a hundred times as much memory.
SHARD_BYTES = 1 << 20


def suffix_array(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes of several strings: suffix array, rank by position, first eight bytes by position.

    A suffix ends with its own string. The byte 0xFF, which UTF-8 never uses,
    stands for the ends; of equal suffixes, that of the earlier string comes first.
    """
    total = len(data)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rest = bounds[1:][owner] - np.arange(total)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    head = np.zeros(total, np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | np.where(rest > k, padded[k : k + total], 255).astype(np.uint64)
    order = np.argsort(head, kind="stable")
    rank = np.empty(total, np.int64)

    def regroup(slots: np.ndarray, key: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Rank the suffixes in ``slots`` by the first slot of their group; return the slots of groups over one."""
        opens = np.ones(len(slots) + 1, bool)
        opens[1:-1] = (key[1:] != key[:-1]) | alone[1:] | alone[:-1]
        firsts = np.flatnonzero(opens[:-1])
        rank[order[slots]] = slots[firsts][np.cumsum(opens[:-1]) - 1]
        return slots[~(opens[:-1] & opens[1:])]

    slots = regroup(np.arange(total), head[order], rest[order] < 8)
    depth = 8
    while len(slots):
        at = order[slots]
        after = np.where(rest[at] > depth, rank[np.minimum(at + depth, total - 1)], total + owner[at])
        key = (rank[at] << 32) | after
        by = np.argsort(key)
        order[slots] = at[by]
        slots = regroup(slots, key[by], np.zeros(len(slots), bool))
        depth *= 2
    return order, rank, head


def common_prefixes(bounds: np.ndarray, order: np.ndarray, rank: np.ndarray, head: np.ndarray) -> np.ndarray:
    """By position, the length that a suffix shares with the one before it in the suffix array.

    All strings advance side by side. A suffix shares at least one byte less than
    the suffix one position earlier did, so no string is compared twice.
    """
    total = len(order)
    before = np.where(rank > 0, order[rank - 1], -1)
    stop = np.repeat(bounds[1:], np.diff(bounds))
    shared = np.zeros(total, np.int64)
    at, end, length = bounds[:-1].copy(), bounds[1:], np.zeros(len(bounds) - 1, np.int64)
    live = np.flatnonzero(at < end)
    while len(live):
        i, n = at[live], length[live]
        j = before[i]
        most = np.where(j >= 0, np.minimum(stop[i] - i, stop[j] - j), 0)
        n = np.minimum(n, most)
        differ = head[np.minimum(i + n, total - 1)] ^ head[np.minimum(np.maximum(j, 0) + n, total - 1)]
        same = sum((differ < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8)) + (differ == 0)
        n = np.minimum(n + same, most)
        done = (same < 8) | (n == most)
        shared[i[done]] = n[done]
        length[live] = np.where(done, np.maximum(n - 1, 0), n)
        at[live] += done
        live = live[at[live] < end[live]]
    return shared


def _paths(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for first, last, data, offsets in blocks(batch["text"]):
                yield run_batch(keys[first:last], Rolling(data), offsets, length, min(GRAM_BYTES, length))

    return run


def _stretches(length: int):
    """Cut out the text of each run: all bytes of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                runs = batch["runs"][first:last]
                rows = np.repeat(np.arange(last - first), runs.value_lengths().to_numpy())
                flat = pa.RecordBatch.from_struct_array(runs.flatten())
                begin = offsets[rows] + flat["start"].to_numpy()
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(begin.tolist(), (begin + flat["n"].to_numpy() + length - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row_key"].take(pa.array(rows + first)), *flat.columns, pa.array(texts, pa.binary())],
                    ["row_key", *flat.schema.names, "stretch"],
                )

    return run


def _repeats(length: int):
    """Find the repeated windows of one shard.

    Rows without a digest are repeated runs of windows. Rows with one are single
    windows of an anchor that other shards hold too; ``uses`` counts what is known here.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table["stretch"].combine_chunks().cast(pa.large_binary())
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        n = table["n"].to_numpy()
        bounds = np.concatenate([[0], np.cumsum(n + length - 1)])
        order, rank, head = suffix_array(data, bounds)
        shared = common_prefixes(bounds, order, rank, head)
        which = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        place = bounds[which] + at
        after = rank[place] + 1
        follows = shared[place] >= length
        repeated = follows | ((after < len(order)) & (shared[order[np.minimum(after, len(order) - 1)]] >= length))
        edge = np.ones(len(which) + 1, bool)
        edge[1:-1] = (which[1:] != which[:-1]) | ~repeated[1:] | ~repeated[:-1]
        first, last = np.flatnonzero(repeated & edge[:-1]), np.flatnonzero(repeated & edge[1:])
        keys, starts = table["row_key"].to_numpy(), table["start"].to_numpy()
        spread = table["spread"].to_numpy(zero_copy_only=False)[which] & ~follows
        one = np.flatnonzero(spread)
        known = table["whole"].to_numpy(zero_copy_only=False)[which[one]] | repeated[one]
        source = np.concatenate([which[first], which[one]])
        digest = signed(Rolling(data).digests(place[one], place[one] + length))
        return pa.table(
            {
                "row_key": keys[source],
                "start": (starts[source] + np.concatenate([at[first], at[one]])).astype(np.int32),
                "n": np.concatenate([last - first + 1, np.ones(len(one), np.int64)]).astype(np.int32),
                "anchor": table["anchor"].to_numpy()[source],
                "digest": pa.array(np.concatenate([np.zeros(len(first), np.int64), digest]), mask=np.arange(len(source)) < len(first)),
                "uses": np.concatenate([np.full(len(first), 2), 1 + known]).astype(np.int32),
            }
        )

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                data = text.as_buffer().to_pybytes()
                cut: list[list[int]] = []
                for start, n in sorted((x["start"], x["n"]) for x in found.as_py() or ()):
                    if cut and start <= cut[-1][1]:
                        cut[-1][1] = max(cut[-1][1], start + n + length - 1)
                    else:
                        cut.append([start, start + n + length - 1])
                edges = [0, *(x for span in cut for x in span), len(data)]
                sizes.append(len(data))
                removed.append(sum(b - a for a, b in cut))
                spans.append([{"start": a, "end": b} for a, b in cut])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "spans", "kept"],
            )

    return run


def remove_repeated_bytes(
    documents: DataFrame, length: int, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Cut every UTF-8 byte that lies in a string of ``length`` bytes found more than once in the corpus.

    Strings stay inside one document and are judged on the input, not on what is
    left. Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``spans``
    (the removed byte ranges, none touching another) and ``kept`` (the other bytes;
    a cut may fall inside a character).

    A null text counts as empty. Repeated rows are copies of one another, so their
    strings all repeat. Other columns are ignored.
    """
    texts = keyed(documents, id_column, text_column)
    shared, paths, unclear = judged_runs(texts.select("row_key", "text").mapInArrow(_paths(length), RUNS))
    whole = shared.join(paths.where("uses > 1").select("anchor", "path"), ["anchor", "path"], "left_semi")
    whole = whole.select("row_key", "start", (F.col("n") * F.col("turns")).alias("n"))
    unclear = stored(unclear, "unclear-runs")
    size = F.sum(F.col("n") + (length - 1))
    shards = 1 + (unclear.agg(size).first()[0] or 0) // shard_bytes
    large = unclear.groupBy("anchor").agg(F.ceil(size / shard_bytes).alias("pieces")).where("pieces > 1")
    placed = unclear.join(large, "anchor", "left").select(
        "row_key",
        F.struct(
            "start",
            "n",
            "anchor",
            "whole",
            F.col("pieces").isNotNull().alias("spread"),
            F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("row_key", "start"), F.coalesce("pieces", F.lit(1)))), F.lit(shards)).alias("shard"),
        ).alias("run"),
    )
    run_fields = "start int, n int, anchor bigint, whole boolean, spread boolean, shard bigint"
    found = stored(
        texts.join(placed.groupBy("row_key").agg(F.collect_list("run").alias("runs")), "row_key")
        .select("row_key", "text", "runs")
        .mapInArrow(_stretches(length), f"row_key bigint, {run_fields}, stretch binary")
        .groupBy("shard")
        .applyInArrow(_repeats(length), "row_key bigint, start int, n int, anchor bigint, digest bigint, uses int"),
        "repeats",
    )
    windows = found.where("digest is not null")
    across = windows.groupBy("anchor", "digest").agg(F.sum("uses").alias("all_uses")).where("all_uses > 1")
    spans = (
        whole.union(found.where("digest is null").select("row_key", "start", "n"))
        .union(windows.join(across, ["anchor", "digest"], "left_semi").select("row_key", "start", "n"))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    )
    id_type = documents.schema[id_column].dataType.simpleString()
    return (
        texts.join(spans, "row_key", "left")
        .select("id", "text", "spans")
        .mapInArrow(_cut(length), f"id {id_type}, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
        .withColumnRenamed("id", id_column)
    )


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes repeated 200-byte strings take, and the digest of the bytes left."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(documents, length=200).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
