"""Exact token counts, huge texts included.

Common texts go to the tokenizer as they are. A huge one would need memory many
times its size, so it is encoded in chunks that overlap. Two neighbouring chunks
are joined at a token that both of them have at the same place. That is exact: a
sequence of tokens is the encoding of its text if no merge joins any two
neighbours, and each pair of neighbours in the joined sequence also stands in the
encoding of one of the chunks. Where the overlap has no common token it is
widened, and at last the text is cut into larger chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.bpe import vocabulary_file
from changeyard.llm.textcodes import blocks

#: Characters of a chunk, and of the first overlap between two chunks.
CHUNK, OVERLAP = 1 << 16, 1 << 8


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _places(encoder: sentencepiece.SentencePieceProcessor, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
    """The tokens of a part of the text: where each begins and ends in the whole text, and its id."""
    found = encoder.encode_as_offset_mapping(text[start:end])
    return [(start + a, start + b, token) for (a, b), token in zip(found["offsets"], found["ids"], strict=True)]


def count_tokens_of(encoder: sentencepiece.SentencePieceProcessor, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of one text."""
    if len(text) <= chunk:
        return len(encoder.encode(text))
    end, total, first = chunk, 0, 0  # ``first`` is the first token of the current chunk that isn't counted yet
    tokens = _places(encoder, text, 0, end)
    while end < len(text):
        width = overlap
        while True:
            start = end - width
            following = _places(encoder, text, start, end + chunk - overlap)
            known = {token: k for k, token in enumerate(tokens[first:], first) if token[0] >= start}
            # the library puts a space before a chunk, so the token at its start may be another one;
            # a character written as several bytes ends with the last of them
            common = next((k for k, t in enumerate(following) if start < t[0] < t[1] <= end and t in known), None)
            if common is not None:
                break
            width *= 2
            if width >= chunk:
                return count_tokens_of(encoder, text, 2 * chunk, 2 * overlap)
        total += known[following[common]] + 1 - first
        tokens, first, end = following, common + 1, end + chunk - overlap
    return total + len(tokens) - first


def _count(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = processor(model)
        for batch in batches:
            for first, last, _, offsets in blocks(batch["text"]):
                texts = pc.fill_null(batch["text"].slice(first, last - first), "").to_pylist()
                counts = [count_tokens_of(encoder, text) for text in texts]
                columns = [batch["id"].slice(first, last - first), pa.array(np.diff(offsets)), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``model`` is the content of a sentencepiece byte-pair model. No token is added at
    a text's ends, and the names of special tokens in a text count as ordinary text. A
    null text counts as an empty one, which has no tokens. Repeated rows and ids are
    counted row by row; other columns are ignored.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_count(model), f"id {id_type}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)


def token_count_report(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Per document, its size in bytes and tokens, and whether it has more tokens than ``limit``."""
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
