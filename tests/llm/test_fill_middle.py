"""Rearranged texts against a unit-by-unit version."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeyard.llm import fill_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc_id: int | None, text: str | None, seed: int, percent: int, suffix_first: int) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    low, high = sorted(x % (len(units) + 1) for x in draw[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if draw[3] % 100 < suffix_first:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_texts_are_cut_between_units_and_restored(spark, documents, texts):
    odd = ["a<P>b", "<", "<S", "M><P", "é" * 3000, "word" * 2000 + "日 x", "\n\r\n", "𝒳a𝒳b", "x" * 1024 + "y " + "z" * 1022, " " * 2048]
    rows = [*texts, *((1000 + k, text) for k, text in enumerate(odd)), (None, "no id at all"), (None, None), (1000, "same id")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("form", F.lit("own")).repartition(2)
    for settings in [(1, 90, 20), (7, 100, 50)]:
        found = fill_middle.rearrange(table, *settings)
        found = found.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
        got = sorted((repr(tuple(r)[:6]), r["restored"]) for r in found)
        assert got == sorted((repr((i, *expected(i, text, *settings))), text or "") for i, text in rows)
    assert len({r["form"] for r in found}) == 3
    assert fill_middle.rearrange(documents.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [[0, 0, 5000, 0, 3, 0], [1024, 1024], [0], [1]])
def test_tree_finds_every_unit(sizes):
    data = np.frombuffer(("ab é1" * 2000).encode()[: sum(sizes)], np.uint8)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    tree = fill_middle.UnitTree(data, offsets)
    want = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        want += [a + len(data[a:b].tobytes().decode("utf-8", "surrogateescape")[: m.start()].encode("utf-8", "surrogateescape")) for m in UNIT.finditer(data[a:b].tobytes().decode("utf-8", "surrogateescape"))]
    places, _ = tree.find(np.arange(len(want) + 1))
    assert places.tolist() == [*want, len(data)] and tree.units().sum() == len(want)
