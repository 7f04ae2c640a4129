"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in rank order gives every prefix of a word exactly one last token:
the one that ends there and is compatible with the last token of the prefix
before it. Two tokens are compatible when merging their joined symbols gives the
two tokens back, which the parts at their common border decide. An automaton over the vocabulary lists the tokens that end at
each position, so one pass over a word fills the table, and following the
tokens back from its end gives the ids.

Words repeat, so each Python worker keeps the ids of the words it has seen, up
to a fixed number.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.textcodes import blocks

#: Words and token pairs whose results one worker keeps.
KEPT_WORDS = 300_000
KEPT_PAIRS = 400_000
#: Text encoded at a time, which bounds the memory of a task.
BLOCK_BYTES = 1 << 22

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACES}\p{{L}}\p{{N}}]+")
_END = "\n"  # stands for the word-end mark; no symbol contains it


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordEncoder:
    """A byte-level vocabulary with a word-end mark, lower case, white space dropped."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        mark = model["model"]["end_of_word_suffix"]

        def own(token: str) -> str:
            return token.removesuffix(mark) + _END if token.endswith(mark) else token

        vocabulary = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        self._ranks = {(own(a), own(b)): rank for rank, (a, b) in enumerate(model["model"]["merges"])}
        self._text = {i: own(t) for t, i in vocabulary.items()}
        self._endings = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self._endings.add_word(own(token), (i, len(own(token))))
        self._endings.make_automaton()
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._symbols = dict(enumerate(_byte_symbols()))
        self._words: dict[str, bytes] = {}
        self._pairs: dict[int, bool] = {}
        self._halves = {a + b: ((a, b), rank) for (a, b), rank in self._ranks.items()}
        self._left_edges: dict[int, list[tuple[str, float]]] = {}
        self._right_edges: dict[int, list[tuple[str, float]]] = {}

    def _edges(self, token: int, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one end of a token while it is merged, each with the rank that ends it."""
        text, until, found = self._text[token], float("inf"), []
        while text:
            found.append((text, until))
            halves, until = self._halves.get(text, (("", ""), 0))
            text = halves[side]
        return found

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens before both are complete."""
        if left not in self._right_edges:
            self._right_edges[left] = self._edges(left, 1)
        if right not in self._left_edges:
            self._left_edges[right] = self._edges(right, 0)
        ranks = self._ranks
        for a, a_until in self._right_edges[left]:
            for b, b_until in self._left_edges[right]:
                rank = ranks.get((a, b))
                # of two equal merges in a row, the left one comes first
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def word(self, word: str) -> bytes:
        """The ids of one word, as 32-bit numbers."""
        text = word.encode().decode("latin-1").translate(self._symbols) + _END
        last, back, pairs = [-1] * (len(text) + 1), [0] * (len(text) + 1), self._pairs
        for end, (token, length) in self._endings.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= KEPT_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self._compatible(before, token)
                if not fits:
                    continue
            last[end], back[end] = token, start
        ids, at = array("i"), len(text)
        while at:
            ids.append(last[at])
            at = back[at]
        ids.reverse()
        return ids.tobytes()

    def text(self, text: str) -> bytes:
        parts = self._split.split(text) if self._split else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.int32(self.special[part]).tobytes())
                continue
            # letters go to lower case one by one: a sigma at a word's end stays like any other
            words = _WORD.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            known = self._words
            for word in set(words).difference(known):
                if len(known) >= KEPT_WORDS:
                    found.extend(known[w] if w in known else self.word(w) for w in words)
                    known.clear()
                    break
                known[word] = self.word(word)
            else:
                found.extend(map(known.__getitem__, words))
        return b"".join(found)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _encode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for whole in batches:
            for first, last, _, _ in blocks(whole["text"], BLOCK_BYTES):
                batch = whole.slice(first, last - first)
                ids = [encoder.text(text) for text in pc.fill_null(batch["text"], "").to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], "ids"])

    return run


def _decode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_encoder(definition).tokens
        names = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        for batch in batches:
            ids = batch["ids"]
            bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            texts = pa.ListArray.from_arrays(bounds, names.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(texts, " ")], [*batch.schema.names, "decoded"])

    return run


def encode(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: the id and ``ids``, its token ids.

    ``definition`` is the content of the vocabulary's JSON file. Special tokens
    written out in a text become their ids. A null or blank text has no tokens;
    repeated rows and ids are encoded row by row; other columns are ignored.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_encode(definition), f"id {id_type}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded`` to a table with ``ids``: the tokens with their word-end marks, separated by spaces.

    This vocabulary defines no other decoding.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(definition), f"{fields}, decoded string")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a JSON vocabulary."""
    return vocabulary_file(name, folder).decode()


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its tokens and digests of its ids and of the decoded text."""
    definition = vocabulary()
    encoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), definition), definition)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
