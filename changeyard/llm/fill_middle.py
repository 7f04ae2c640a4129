"""Rearranging texts for fill-in-the-middle training.

A text is cut at two random places, and its parts are put in another order with a
mark before each, so that a model learns to write the middle last. Cuts fall
between units: runs of ASCII letters, and single other characters.

Texts are read as blocks of fixed size. A Fenwick tree holds each block's numbers
of units and of code points; a binary-lifting descent finds the block of a cut
from the cut's unit number, and only that block is searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.textcodes import blocks, lowered

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes that one entry of the tree counts.
STEP = 1024


class UnitTree:
    """Finds units in UTF-8 bytes by their number. ``offsets`` are the texts' bounds, which end a unit."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._size = len(data)
        self._points = (data & 0xC0) != 0x80
        letters = lowered(data) - np.uint8(97) < 26
        self._units = self._points.copy()
        self._units[1:] &= ~(letters[1:] & letters[:-1])
        self._units[offsets[offsets < len(data)]] = True
        starts = np.arange(0, max(len(data), 1), STEP)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(data):
            for k, flags in enumerate((self._units, self._points)):
                counts[1:, k] = np.add.reduceat(flags, starts, dtype=np.int64)
        sums = np.cumsum(counts, axis=0)
        at = np.arange(len(sums))
        self._tree = sums - sums[at & (at - 1)]
        self._tree[0] = 0
        self._texts = offsets

    def units(self) -> np.ndarray:
        """The number of units of each text."""
        filled = np.flatnonzero(np.diff(self._texts))
        found = np.zeros(len(self._texts) - 1, np.int64)
        if len(filled):
            found[filled] = np.add.reduceat(self._units, self._texts[:-1][filled], dtype=np.int64)
        return found

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte position of each numbered unit, and the code points before it. The number after the last gives the end."""
        block, left, points = np.zeros(len(numbers), np.int64), numbers.copy(), np.zeros(len(numbers), np.int64)
        last = len(self._tree) - 1
        for level in reversed(range(last.bit_length())):
            there = block + (1 << level)
            counts = self._tree[np.minimum(there, last)]
            taken = (there <= last) & (counts[:, 0] <= left)
            block[taken] = there[taken]
            left -= counts[:, 0] * taken
            points += counts[:, 1] * taken
        places = block * STEP
        for k, place in enumerate(places.tolist()):
            if place < self._size:
                inside = int(np.flatnonzero(self._units[place : place + STEP])[left[k]])
                places[k] += inside
                points[k] += np.count_nonzero(self._points[place : place + inside])
        return np.minimum(places, self._size), points


def _rearrange(percent: int, suffix_first_percent: int):
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    before_prefix, before_suffix, before_middle = marks

    def block(ids: pa.Array, draws: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        tree = UnitTree(data, offsets)
        n = tree.units()
        first_unit = np.cumsum(n) - n
        cuts = np.sort(draws[:2] % (n + 1), axis=0)
        (start, low, high), (no, before_low, before_high) = (
            np.split(x, 3) for x in tree.find(np.concatenate([first_unit, first_unit + cuts[0], first_unit + cuts[1]]))
        )
        # units before an empty text end where the next filled one starts; a cut at a text's end likewise
        forms, outputs = [], []
        for k in range(len(ids)):
            text = data[offsets[k] : offsets[k + 1]].tobytes()
            a, b = int(low[k] - start[k]), int(high[k] - start[k])
            if not text or draws[2, k] % 100 >= percent or any(mark in text for mark in marks):
                forms.append(PLAIN)
                outputs.append(text)
            elif draws[3, k] % 100 < suffix_first_percent:
                forms.append(SUFFIX_FIRST)
                outputs.append(b"".join((before_suffix, text[b:], before_prefix, text[:a], before_middle, text[a:b])))
            else:
                forms.append(PREFIX_FIRST)
                outputs.append(b"".join((before_prefix, text[:a], before_suffix, text[b:], before_middle, text[a:b])))
        plain = np.array([form == PLAIN for form in forms], bool)
        return pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(n),
                pa.array(forms, pa.string()),
                pa.array(before_low - no, mask=plain),
                pa.array(before_high - before_low, mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ],
            ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch[f"draw{k}"].to_numpy() for k in range(4)])
            for first, last, data, offsets in blocks(batch["text"]):
                yield block(batch["id"].slice(first, last - first), draws[:, first:last], data, offsets)

    return run


def rearrange(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut and reorder ``percent`` of the texts, of these ``suffix_first_percent`` with the suffix in front.

    Returns the id, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. The draws depend on the seed and the id alone, so reruns agree, and
    rows that share an id are cut alike; a null id draws like an empty one. Texts
    that are null, empty or hold a mark themselves stay plain, with null lengths.
    Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = f"id {id_type}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    found = texts.withColumn("digest", digest).select("id", "text", *draws).mapInArrow(_rearrange(percent, suffix_first_percent), fields)
    return found.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, third = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == PREFIX_FIRST, F.concat(first, third, second)).when(form == SUFFIX_FIRST, F.concat(second, third, first)).otherwise(output)


def rearranged_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how it was cut, and digests of the rearranged and of the restored text."""
    found = rearrange(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
