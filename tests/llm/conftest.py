from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Documents made up for the tests: random words, copies, near copies, shared passages, and odd texts."""
    pick = random.Random(5)
    vocabulary = ["tide", "Ümber", "of", "the", "gull,", "rope", "日本", "knot", "a", "sail's", "weir", "x" * 30]

    def words(n: int) -> list[str]:
        return [pick.choice(vocabulary) + str(pick.randrange(40)) for _ in range(n)]

    passage, long = words(60), words(300)
    found: list[str | None] = [" ".join(words(pick.randrange(5, 120))) for _ in range(12)]
    found += [" ".join(long), " ".join(long), " ".join(long[:150] + ["changed"] + long[151:])]
    found += [" ".join(words(20) + passage + words(9)), "\n".join(passage), " ".join(words(40) + passage[:36] + words(4))]
    found += ["tide " * 90, "the gull the gull " * 40, None, "", " \t\n", "one", "two words", "\x00a\x1f b c", "y" * 3000]
    return [(3 * k + 1, text) for k, text in enumerate(found)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with other columns whose names the operators use themselves."""
    rows = [(i, text, f"s{k % 4}" if k % 5 else None, "runs", k) for k, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, row_key string, n int").repartition(3)
