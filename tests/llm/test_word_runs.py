"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from changeyard.llm import word_runs


def every_run(codes: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(codes) // times + 1):
        start = 0
        while start + period < len(codes):
            end = start + period
            while end < len(codes) and codes[end] == codes[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.setdefault((start, end - start), period)  # a multiple of the smallest period gives the same stretch
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least,times", [(6, 4), (2, 2), (9, 3)])
def test_runs_match_a_search_of_every_period(least, times):
    pick = random.Random(11)
    sequences = [[], [1], [1] * 5, [1] * 6, [1, 2] * 4, [1, 2, 3] * 4 + [1], [1, 1, 2] * 9 + [5] + [1, 1, 2] * 9]
    for _ in range(400):
        codes = [pick.randrange(pick.choice([2, 3, 30])) for _ in range(pick.randrange(40))]
        at, period = pick.randrange(len(codes) + 1), pick.randrange(1, 9)
        sequences.append(codes[:at] + (codes[at:] + [7])[:period] * pick.randrange(8) + codes[at:])
    for codes in sequences:
        want = every_run(codes, least, times)
        assert word_runs.find_runs(codes, least, times) == want
        assert word_runs.runs_of([b"%d" % c for c in codes], least, times) == want


def test_only_the_first_period_stays(spark, documents, texts):
    rows = [*texts, (900, "so it goes on it goes on it goes on it goes on it goes"), (900, "a\n" * 7), (None, "b b b b b b c")]
    table = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, runs string").repartition(2)
    found = word_runs.collapse_runs(table).withColumn("longest", word_runs.longest_run(F.col("runs"))).collect()
    want = []
    for i, text in rows:
        words = " ".join((text or "").split(" ")).encode().split()
        runs = every_run(words, 6, 4)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        want.append((i, runs, kept, max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["kept_text"], r["longest"] and tuple(r["longest"])) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert {"so it goes on", "a", "b c"} <= {r["kept_text"] for r in found}
    assert word_runs.collapse_runs(documents.limit(0)).count() == 0


def test_long_repetitions_are_quick(spark):
    codes = list(range(500)) * 40 + [9] * 20_000 + [k % 7 for k in range(20_000)]
    assert len(word_runs.find_runs(codes, 6, 4)) == 3
