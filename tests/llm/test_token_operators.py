"""Encoding, packing and mixing."""

from __future__ import annotations

import os
from collections import Counter

import tokenizers
from pyspark.sql import functions as F

from changeyard.llm import bpe, mixing, packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_and_text_match_the_tokenizer(spark, documents, texts):
    odd = ["It's THE<|endoftext|>end <|startoftext|>", "ΟΔΟΣ 12³½ ǅ ẞ", "é ﬁ z\x85", "aaaaaaaaaaaaaaaaaaaaaaa!!!!!!!!??"]
    rows = [*texts, *((1000 + k, text) for k, text in enumerate(odd))]
    library = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    definition = bpe.vocabulary(folder=FOLDER)
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    for r in bpe.decode(bpe.encode(table, definition), definition).collect():
        want = library.encode(dict(rows)[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)
    assert bpe.encode(documents.limit(0), definition).count() == 0


def test_packed_rows_hold_every_token_once(documents, texts):
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    rows, parts = packing.pack_documents(documents, ranks, length=64).collect(), {}
    tokens = packing.matrix([r["tokens"] for r in rows], 64)
    for ids, r in zip(tokens, rows, strict=True):
        bounds = r["cumulative_lengths"]
        assert r["position_resets"] == bounds[:-1] and (ids[bounds[-1] :] == 50256).all()
        for k, (document, offset) in enumerate(zip(r["documents"], r["document_offsets"], strict=True)):
            parts.setdefault(document, {})[offset] = ids[bounds[k] : bounds[k + 1]].tolist()
    encoding = packing._encoding(ranks)
    for i, text in texts:
        found = [t for _, part in sorted(parts.get(i, {}).items()) for t in part]
        assert encoding.decode(found) == (text or "")
    assert packing.pack_documents(documents.limit(0), ranks).count() == 0


def test_best_fit_takes_the_tightest_row():
    assert packing.best_fit([6, 5, 4, 3, 2, 10], 10) == [[5], [0, 2], [1, 3, 4]]


def test_water_level_and_sampling(spark):
    # made-up sources: a is too small for its share, null is a source too, c has no words
    sizes = [("a", 10)] * 10 + [("b", 7)] * 100 + [(None, 5)] * 60 + [("c", None)] + [("a", 0)] * 3
    table = spark.createDataFrame([(k, s, n) for k, (s, n) in enumerate(sizes)], "doc_id bigint, source string, size int")
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2), (None, 3)], "source string, weight int")
    rows = mixing.mix_sources(table, weights, share=1.0, max_epochs=2.0).collect()
    again = mixing.mix_sources(table.repartition(5), weights, share=1.0, max_epochs=2.0).collect()
    assert len(rows) == len(sizes) and {r["doc_id"]: r for r in rows} == {r["doc_id"]: r for r in again}
    targets = {r["source"]: r["target"] for r in rows}
    assert targets == {"a": 200.0, "b": 300.0, "c": 0.0, None: 600.0}
    assert all(r["copies"] == 2 for r in rows if r["source"] == "a")  # those without words too
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
    assert taken["a"] == 200 and taken[None] == 600 and abs(taken["b"] - 300) <= 4
    assert mixing.mix_sources(table.limit(0), weights, 1.5, 2.0).count() == 0


def test_weights_rotate_in_code_point_order(spark):
    sources = spark.createDataFrame([(s,) for s in ["b", "B", None, "é", "a", "b"]], "source string")
    assert dict(mixing.rotating_weights(sources).collect()) == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    assert sources.limit(1).select(mixing.word_count(F.lit(" a\x0bb c\td "))).first()[0] == 3
