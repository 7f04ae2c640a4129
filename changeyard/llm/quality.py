"""Judge documents by their own text and by the sites they come from.

A logistic regression over a few text signals and telling words, trained on
labelled documents, gives each document's evidence. Sites then get a say by
hierarchical empirical Bayes: the share of good documents of a host is shrunk
towards the corpus's share, that of a path towards its host's, the more the fewer
documents there are. A document's odds start from its path's share instead of
the corpus's. Sites are summed up by grouped aggregation, which partial sums
keep cheap for a host with a third of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.tables import stored
from changeyard.llm.textcodes import Words, blocks, lowered

#: Labelled documents used for training, chosen by the hash of their id.
TRAINING_ROWS = 6_000
TELLING_WORDS = 2_000
#: Documents that a parent site's share of good documents weighs as.
PRIOR_DOCUMENTS = 50.0

SIGNALS = 5


@dataclass(frozen=True)
class Model:
    """Weights of the text signals and of telling words, by sorted word digest."""

    bias: float
    signals: np.ndarray
    words: np.ndarray
    weights: np.ndarray


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower-case text with a space for every ASCII character that is no letter."""
    data = lowered(data)
    return np.where((data >= 97) & (data <= 122) | (data >= 128), data, np.uint8(32))


def signals(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the shares of words that are shouted, end in doubled marks, repeat the word before,
    or are a lone mark, and the share of bytes that are no letters."""
    n = len(offsets) - 1
    words = Words(data, offsets)
    count = np.diff(words.bounds)
    text = np.repeat(np.arange(n), count)
    size = words.ends - words.starts
    last = data[words.ends - 1]
    mark = (last < 128) & (((last | 32) < 97) | ((last | 32) > 122))
    second = data[np.minimum(words.starts + 1, len(data) - 1)] if len(data) else last
    repeated = np.zeros(len(text), bool)
    repeated[1:] = (words.digests[1:] == words.digests[:-1]) & (text[1:] == text[:-1])
    found = [
        (size > 1) & (second >= 65) & (second <= 90),
        (size > 2) & mark & (data[words.ends - 2] == last) if len(data) else mark,
        repeated,
        (size == 1) & mark,
    ]
    plain = np.concatenate([[0], np.cumsum(_letters(data) == 32)])
    shares = [np.bincount(text, f, n) / np.maximum(count, 1) for f in found]
    return np.column_stack([*shares, (plain[offsets[1:]] - plain[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)])


def distinct_words(data: np.ndarray, offsets: np.ndarray, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and digest (or, given ``only``, its place there) of each text's distinct words."""
    words = Words(_letters(data), offsets)
    text, digests = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds)), words.digests
    if only is not None:
        if not len(only):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(only, digests), len(only) - 1)
        hit = only[place] == digests
        text, digests = text[hit], place[hit]
    order = np.lexsort((digests, text))
    text, digests = text[order], digests[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
    return text[new], digests[new]


def train(texts: pa.Array, good: np.ndarray, steps: int = 400) -> Model | None:
    """Fit the model to labelled texts; None if they are all good, all bad, or missing."""
    if not 0 < good.sum() < len(good):
        return None
    rows, digests, dense = [], [], []
    for first, _, data, offsets in blocks(texts):
        text, found = distinct_words(data, offsets)
        rows.append(first + text)
        digests.append(found)
        dense.append(signals(data, offsets))
    row, digest, x = np.concatenate(rows), np.concatenate(digests), np.concatenate(dense)
    words, column, uses = np.unique(digest, return_inverse=True, return_counts=True)
    expected = uses * good.mean()
    surprise = (np.bincount(column, good[row], len(words)) - expected) ** 2 / (expected * (1 - good.mean()))
    telling = np.sort(np.argsort(np.where(uses >= 5, -surprise, 0.0), kind="stable")[:TELLING_WORDS])
    index = np.full(len(words), -1)
    index[telling] = np.arange(len(telling))
    use = index[column] >= 0
    row, column = row[use], index[column][use]

    bias, dense_weights, weights = 0.0, np.zeros(SIGNALS), np.zeros(len(telling))
    seen = [1e-8, np.full(SIGNALS, 1e-8), np.full(len(telling), 1e-8)]
    for _ in range(steps):  # gradient steps scaled by past gradients
        score = bias + x @ dense_weights + np.bincount(row, weights[column], len(good))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        slopes = [error.mean(), x.T @ error / len(good) + 1e-6 * dense_weights, np.bincount(column, error[row], len(telling)) / len(good) + 3e-5 * weights]
        seen = [a + s * s for a, s in zip(seen, slopes, strict=True)]
        bias, dense_weights, weights = (w - 0.3 * s / np.sqrt(a) for w, s, a in zip((bias, dense_weights, weights), slopes, seen, strict=True))
    return Model(float(bias), dense_weights, words[telling], weights)


def scores(model: Model, column: pa.Array) -> np.ndarray:
    """Log-odds of each text being good."""
    found = [np.zeros(0)]
    for first, last, data, offsets in blocks(column):
        text, place = distinct_words(data, offsets, model.words)
        found.append(model.bias + signals(data, offsets) @ model.signals + np.bincount(text, model.weights[place], last - first))
    return np.concatenate(found)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores(model, batch["text"]))], [*batch.schema.names[:-1], "evidence"])

    return run


def train_on(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model | None:
    """Train on at most ``TRAINING_ROWS`` of ``labels`` (id, boolean ``good``); null labels take no part."""
    chosen = labels.where("good is not null").select(id_column, "good").orderBy(F.xxhash64(id_column), id_column).limit(TRAINING_ROWS)
    rows = documents.select(id_column, F.coalesce(text_column, F.lit("")).alias("text")).join(F.broadcast(chosen), id_column).select("text", "good").toArrow().combine_chunks()
    return train(rows["text"].combine_chunks(), rows["good"].to_numpy().astype(float)) if len(rows) else None


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def judge(
    documents: DataFrame, model: Model | None, host_column: str = "source", path_column: str = "lang", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, ``evidence`` (log-odds from its text), ``host_share``, ``path_share`` (shrunk shares
    of good documents), ``quality`` (the combined probability of being good) and ``keep``, whether it is at least a half.

    A null host or path is a site of its own. Null texts count as empty. Repeated rows
    are judged alike. Without a model nothing is known, and everything is kept.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"), F.col(path_column).cast("string").alias("path"), F.col(text_column).alias("text")
    )
    if model is None:
        scored = rows.select("id", "host", "path", F.lit(0.0).alias("evidence"))
    else:
        scored = rows.mapInArrow(_score(model), f"id {id_type}, host string, path string, evidence double")
    scored = stored(scored, "evidence")

    paths = scored.groupBy("host", "path").agg(F.sum(1 / (1 + F.exp(-F.col("evidence")))).alias("good"), F.count("*").alias("n"))
    paths = stored(paths, "sites")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    overall = F.lit(((good or 0.0) + 0.5) / ((n or 0) + 1))

    def shrunk(parent: Column) -> Column:
        return (F.col("good") + PRIOR_DOCUMENTS * parent) / (F.col("n") + PRIOR_DOCUMENTS)

    hosts = hosts.select("host", shrunk(overall).alias("host_share"))
    sites = paths.alias("p").join(hosts.alias("h"), F.expr("p.host <=> h.host")).select("p.host", "path", "host_share", shrunk(F.col("host_share")).alias("path_share"))
    odds = F.col("evidence") + _logit(F.col("path_share")) - _logit(overall)
    quality = 1 / (1 + F.exp(-odds))
    return (
        scored.alias("d")
        .join(sites.alias("s"), F.expr("d.host <=> s.host and d.path <=> s.path"))
        .select(F.col("id").alias(id_column), "evidence", "host_share", "path_share", quality.alias("quality"), (quality >= 0.5 if model else F.lit(True)).alias("keep"))
    )


def fit_for_training(labels: DataFrame) -> DataFrame:
    """Labels of the documents to keep: of good quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document, with a model trained on the labels beside them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(documents, train_on(documents, fit_for_training(spark.read.parquet(f"{folder}/labels.parquet"))))
