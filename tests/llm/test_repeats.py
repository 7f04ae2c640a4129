"""Repeated words and bytes against a count of every window."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from changeyard.llm.substring_dedup import nonbranching_paths, remove_repeated_words
from changeyard.llm.suffix_dedup import common_prefixes, remove_repeated_bytes, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept(sequences: dict, length: int) -> dict:
    windows = Counter(tuple(s[k : k + length]) for s in sequences.values() for k in range(len(s) - length + 1))
    out = {}
    for i, s in sequences.items():
        cut = [False] * len(s)
        for k in range(len(s) - length + 1):
            if windows[tuple(s[k : k + length])] > 1:
                cut[k : k + length] = [True] * length
        out[i] = [x for x, gone in zip(s, cut, strict=True) if not gone]
    return out


@pytest.mark.parametrize("length", [35, 4])
def test_words(documents, texts, length):
    sequences = {i: WORD.findall(text or "") for i, text in texts}
    want = {i: (len(sequences[i]), " ".join(left)) for i, left in kept(sequences, length).items()}
    got = {r["doc_id"]: (r["n_words"], r["kept_text"]) for r in remove_repeated_words(documents, length).collect()}
    assert got == want
    assert any(text == "" and n for n, text in want.values()) and any(text.count(" ") > 50 for _, text in want.values())


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_bytes(documents, texts, shard_bytes):
    """Small shards spread an anchor over several, which then have to be merged."""
    sequences = {i: (text or "").encode() for i, text in texts}
    want = {i: (len(sequences[i]), bytes(left)) for i, left in kept(sequences, 60).items()}
    found = remove_repeated_bytes(documents, 60, shard_bytes=shard_bytes).collect()
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in found} == want
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_removed"] for r in found)


def test_repeated_rows_and_no_rows(spark, documents):
    twice = documents.where("doc_id = 1").union(documents.where("doc_id = 1"))
    assert [r["kept_text"] for r in remove_repeated_words(twice, 3).collect()] == ["", ""]
    assert remove_repeated_words(documents.limit(0), 3).count() == 0
    assert remove_repeated_bytes(documents.limit(0), 60).count() == 0


def test_suffix_array_and_common_prefixes():
    strings = [b"banana", b"ananas", b"a", b"banana", b"aaaaaaaaaaaaaaaaaaaa", b"abcdefghabcdefghabcdefgh"]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
    data = np.frombuffer(b"".join(strings), np.uint8)
    order, rank, head = suffix_array(data, bounds)
    suffixes = [(s[k:] + b"\xff", n) for n, s in enumerate(strings) for k in range(len(s))]
    assert order.tolist() == sorted(range(len(data)), key=lambda k: suffixes[k])
    shared = common_prefixes(bounds, order, rank, head)
    for a, b in zip(order[:-1], order[1:], strict=True):
        x, y = suffixes[a][0][:-1], suffixes[b][0][:-1]
        assert shared[b] == next((k for k, (p, q) in enumerate(zip(x, y, strict=False)) if p != q), min(len(x), len(y)))


def test_pieces_are_joined_up_to_the_next_branch(spark):
    # made-up pieces: 1-2-3-4 always follow one another; 5 leads to 6, which is also reached otherwise; 7 stands alone
    rows = [(9, 1, 3, 10, 2), (9, 2, 3, 5, 3), (9, 3, 3, 7, 4), (9, 4, 3, 1, 8), (9, 5, 2, 4, 6), (9, 6, 5, 6, None), (9, 7, 2, 2, None)]
    pieces = spark.createDataFrame(rows, "anchor bigint, path bigint, uses bigint, n bigint, next bigint")
    found = {r["path"]: r["n"] for r in nonbranching_paths(pieces).collect()}
    assert found == {1: 23, 5: 4, 6: 6, 7: 2}
    assert nonbranching_paths(pieces.limit(0)).count() == 0
