"""Tokenize documents and pack them into rows of fixed length for training.

Best-fit decreasing: pieces are placed from the longest to the shortest, each in
the row with the least room that still holds it. A segment tree over the
possible amounts of room finds that row in logarithmic time. A document longer
than a row is cut into full rows and a rest, so no token is lost.

Documents are packed where they are read, a few million tokens at a time: the
job has no shuffle, its memory is bounded, and a lost task repeats its own rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Tokens packed together. More of them fill rows better and take more memory.
PACKED_TOGETHER = 4_000_000

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Room:
    """Rows by the room they have left, with a segment tree over the amounts that occur."""

    def __init__(self, length: int):
        self._base = 1 << length.bit_length()
        self._any = bytearray(2 * self._base)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, room: int, row: int) -> None:
        self._rows[room].append(row)
        node = room + self._base
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove a row with the least room of at least ``size``: its room and number."""
        any_, base = self._any, self._base
        node = size + base
        while not any_[node]:
            while node & 1:  # nothing follows a right child under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < base:
            node = 2 * node if any_[2 * node] else 2 * node + 1
        room = node - base
        row = self._rows[room].pop()
        if not self._rows[room]:
            any_[node] = 0
            while node > 1 and not any_[node ^ 1]:
                node >>= 1
                any_[node] = 0
        return room, row


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Pack pieces of at most ``length`` into rows: the numbers of each row's pieces."""
    rows: list[list[int]] = []
    room = Room(length)
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        left, row = room.take(sizes[piece]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if left > sizes[piece]:
            room.put(left - sizes[piece], row)
    return rows


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def _pack(ranks: bytes, length: int, pad: int, id_type: pa.DataType):
    width = np.uint16 if pad < 1 << 16 else np.uint32

    def packed(ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
        pieces = [(k, at) for k, found in enumerate(tokens) for at in range(0, len(found), length)]
        sizes = [min(length, len(tokens[k]) - at) for k, at in pieces]
        matrix, ends, owners, offsets = [], [], [], []
        for row in best_fit(sizes, length):
            parts = [tokens[pieces[p][0]][pieces[p][1] : pieces[p][1] + length] for p in row]
            used = [0, *np.cumsum([len(part) for part in parts]).tolist()]
            matrix.append(np.concatenate([*parts, np.full(length - used[-1], pad, width)]).tobytes())
            ends.append(used)
            owners.append([ids[pieces[p][0]] for p in row])
            offsets.append([pieces[p][1] for p in row])
        integers = pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(matrix, pa.binary()), pa.array(ends, integers), pa.array([e[:-1] for e in ends], integers), pa.array(owners, pa.list_(id_type)), pa.array(offsets, integers)],
            ["tokens", "cumulative_lengths", "position_resets", "documents", "document_offsets"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        ids, tokens, total = [], [], 0
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                found = np.array(encode(text.as_py() or ""), width)
                ids.append(i)
                tokens.append(found)
                total += len(found)
                if total >= PACKED_TOGETHER:
                    yield packed(ids, tokens)
                    ids, tokens, total = [], [], 0
        if total:
            yield packed(ids, tokens)

    return run


def pack_documents(documents: DataFrame, ranks: bytes, length: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack the token ids of all documents into rows of ``length``.

    ``ranks`` is the content of a rank file. Returns per row ``tokens`` (``length`` ids as
    little-endian 16-bit numbers, or 32-bit ones for a larger vocabulary, padded with the first
    id that the vocabulary leaves free), ``cumulative_lengths`` (segment bounds from 0 on),
    ``position_resets`` (where positions start again from 0), ``documents`` (each segment's id)
    and ``document_offsets`` (its first token's place in the document).

    Null and empty texts have no tokens and so no segment. Repeated rows are packed
    as often as they occur. Other columns are ignored.
    """
    kind = documents.schema[id_column].dataType
    pad = len(ranks.splitlines())
    fields = f"tokens binary, cumulative_lengths array<int>, position_resets array<int>, documents array<{kind.simpleString()}>, document_offsets array<int>"
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(_pack(ranks, length, pad, to_arrow_type(kind)), fields)


def matrix(rows: list[bytes], length: int) -> np.ndarray:
    """Packed rows as a matrix of token ids."""
    width = len(rows[0]) // length if rows else 2
    return np.frombuffer(b"".join(rows), f"<u{width}").reshape(-1, length)


def packed_corpus(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """All documents as packed rows of 2,048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        ranks = file.read()
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
