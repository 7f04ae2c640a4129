"""Components of similar documents against all pairs."""

from __future__ import annotations

import random

import pytest

from changeyard.llm.components import components
from changeyard.llm.ngram_join import link_similar


def grams(text: str | None, size: int) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return frozenset(tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1))))


def smallest_reachable(texts, size: int, percent: int) -> dict:
    sets, label = [(i, grams(text, size)) for i, text in texts], {i: i for i, _ in texts}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return {i: (len(s), label[i]) for i, s in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, documents, texts, size, percent):
    pick, base = random.Random(8), [f"w{k}" for k in range(100)]
    copies = []
    for k in range(60):  # a chain of near copies; not all of them are similar to each other
        base = list(base)
        base[pick.randrange(100)] = f"New{k}"
        copies.append((1000 - k, " ".join(base)))
    both = documents.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id bigint, text string"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(both, size, percent).collect()}
    assert got == smallest_reachable([*texts, *copies], size, percent)


def test_repeated_rows_and_no_rows(documents):
    one = documents.where("doc_id = 1")
    assert [r["component_id"] for r in link_similar(one.union(one)).collect()] == [1, 1]
    assert link_similar(documents.limit(0)).count() == 0


def test_long_chain_and_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    got = {r["node"]: r["label"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}}
