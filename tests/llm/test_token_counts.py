"""Token counts of whole and of spliced texts against the tokenizer."""

from __future__ import annotations

import os
import random

import pytest

from changeyard.llm import token_counts
from changeyard.llm.bpe import vocabulary_file

MODEL = vocabulary_file("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"])


def test_counts_match_the_tokenizer(spark, documents, texts):
    rows = [*texts, (900, "<s> </s> <unk>"), (900, "▁a ▁"), (None, "no id"), (901, "word 日本 " * 9000)]
    table = spark.createDataFrame([(*r, 3) for r in rows], "doc_id bigint, text string, n_tokens int").repartition(2)
    encoder = token_counts.processor(MODEL)
    want = [(i, len((text or "").encode()), len(encoder.encode(text or ""))) for i, text in rows]
    assert sorted(map(repr, map(tuple, token_counts.count_tokens(table, MODEL).collect()))) == sorted(map(repr, want))
    assert token_counts.count_tokens(documents.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("chunk,overlap", [(8, 1), (40, 4), (300, 16)])
def test_spliced_chunks_count_like_the_whole(chunk, overlap):
    """Runs of one character have no common token for long, so overlaps widen and chunks grow."""
    encoder, pick = token_counts.processor(MODEL), random.Random(3)
    pieces = ["the gull ", "a" * 50, " " * 37, "日本語", "𝒳𝒴", "\n\n", "=" * 70, "é", "1234567", "▁", "\x00", "international", "ab" * 40]
    for size in [*range(12), *range(12, 90, 6)]:
        text = "".join(pick.choice(pieces) for _ in range(size))
        assert token_counts.count_tokens_of(encoder, text, chunk, overlap) == len(encoder.encode(text))
    assert token_counts.count_tokens_of(encoder, "y" * 5000, chunk, overlap) == len(encoder.encode("y" * 5000))
