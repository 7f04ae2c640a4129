"""Exact search for the largest inner products with M-trees.

A vector gets one more component that gives all vectors the same norm. Then the
largest inner product with a query is the smallest Euclidean distance to it, and
a metric index applies.

The vectors are dealt into shards, and each shard is built into an M-tree of
pages. A page covers its vectors with a ball and stores their distances from its
centre. The search takes pages in the order of the nearest point their balls
could hold, and stops when none can beat the results so far. By the triangle
inequality, the stored distances rule out pages and vectors before their own
distance is computed. Queries meet the shards in blocks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.llm.tables import stored

PAGE_ROWS = 128
SHARD_ROWS = 16_384
QUERY_BLOCK = 1_024

_PAGE = "shard bigint, page int, parent int, radius double, parent_distance double, centre array<double>, ids array<bigint>, vectors array<double>, distances array<double>"


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre) ** 2).sum(axis=1))


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[dict]:
    """Build the pages of one tree, parents before children. Inner pages hold no vectors."""
    random, pages = np.random.default_rng(len(ids)), []
    waiting = [(np.arange(len(ids)), -1, vectors.mean(axis=0))]
    while waiting:
        rows, parent, centre = waiting.pop()
        away = _distances(vectors[rows], centre)
        leaf = len(rows) <= PAGE_ROWS
        page = {
            "page": len(pages),
            "parent": parent,
            "radius": float(away.max()),
            "parent_distance": float(_distances(centre[None], np.array(pages[parent]["centre"]))[0]) if parent >= 0 else 0.0,
            "centre": centre,
            "ids": ids[rows] if leaf else [],
            "vectors": vectors[rows].ravel() if leaf else [],
            "distances": away if leaf else [],
        }
        pages.append(page)
        if leaf:
            continue
        pivots = vectors[random.choice(rows, min(PAGE_ROWS, -(-2 * len(rows) // PAGE_ROWS)), replace=False)]
        apart = (pivots**2).sum(axis=1) - 2 * vectors[rows] @ pivots.T
        nearest = apart.argmin(axis=1)
        if (nearest == nearest[0]).all():  # copies of one vector: any division will do
            nearest = np.arange(len(rows)) % len(pivots)
        waiting += [(rows[nearest == k], page["page"], pivots[k]) for k in np.unique(nearest)]
    return pages


class Tree:
    """One shard's pages, ready to search. ``norm`` is the squared norm that all vectors share."""

    def __init__(self, pages: pa.Table, norm: float):
        self.norm = norm
        pages = pages.sort_by("page")
        self.parent = pages["parent"].to_numpy()
        self.radius = pages["radius"].to_numpy()
        self.parent_distance = pages["parent_distance"].to_numpy()
        self.centres = np.array(pages["centre"].to_pylist())
        width = self.centres.shape[1]
        self.leaves = [
            (np.array(i, np.int64), np.array(v).reshape(-1, width), np.array(d))
            for i, v, d in zip(pages["ids"].to_pylist(), pages["vectors"].to_pylist(), pages["distances"].to_pylist(), strict=True)
        ]
        order = np.argsort(self.parent, kind="stable")
        bounds = np.searchsorted(self.parent[order], np.arange(len(order) + 1))
        self.children = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors but ``own``, ties to the smaller id."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        norms = (query**2).sum() + self.norm
        reach = np.inf  # distance of the k-th best so far, with room for rounding
        first = float(_distances(self.centres[:1], query)[0])
        heap = [(max(first - self.radius[0], 0.0), 0, first)]
        while heap:
            nearest, page, distance = heapq.heappop(heap)
            if nearest > reach:
                break
            children = self.children[page]
            if len(children):
                children = children[np.abs(distance - self.parent_distance[children]) - self.radius[children] <= reach]
                found = _distances(self.centres[children], query)
                bounds = np.maximum(found - self.radius[children], 0.0)
                for b, child, d in zip(bounds.tolist(), children.tolist(), found.tolist(), strict=True):
                    if b <= reach:
                        heapq.heappush(heap, (b, child, d))
                continue
            leaf_ids, vectors, away = self.leaves[page]
            near = (np.abs(distance - away) <= reach) & (leaf_ids != own)
            ids = np.concatenate([ids, leaf_ids[near]])
            scores = np.concatenate([scores, vectors[near] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                reach = np.sqrt(max(norms - 2 * scores[-1], 0.0)) * (1 + 1e-9) + 1e-6
        return ids, scores


def _build(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    pages = build_pages(table["vec_id"].to_numpy(), np.array(table["vector"].to_pylist()))
    shard = table["shard"][0].as_py()
    doubles = pa.list_(pa.float64())
    columns = [
        pa.array([shard] * len(pages), pa.int64()),
        *(pa.array([p[c] for p in pages], kind) for c, kind in (("page", pa.int32()), ("parent", pa.int32()), ("radius", pa.float64()), ("parent_distance", pa.float64()))),
        pa.array([p["centre"] for p in pages], doubles),
        pa.array([p["ids"] for p in pages], pa.list_(pa.int64())),
        pa.array([p["vectors"] for p in pages], doubles),
        pa.array([p["distances"] for p in pages], doubles),
    ]
    return pa.table(columns, names=[f.split()[0] for f in _PAGE.split(", ")])


def _search(k: int, norm: float):
    def run(pages: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(pages) and len(queries):
            tree = Tree(pages.combine_chunks(), norm)
            for key, own, query in zip(*(queries[c].to_pylist() for c in ("query", "vec_id", "vector")), strict=True):
                ids, scores = tree.search(own, np.array(query), k)
                found += [(key, own, int(i), int(s)) for i, s in zip(ids, scores, strict=True)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], [], []))], names=["query", "query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find for each query the ``k`` vectors of largest inner product.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers as doubles; a shorter vector counts
    as padded with zeros). A query's own id is no candidate. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; equal scores rank by smaller id, and a query with fewer
    candidates has fewer rows. Repeated rows are candidates of their own. Queries alike in id and
    vector are one query; those that share only the id each have their own ranks under it.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, width, norm = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def padded(last: Column) -> Column:
        return F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")), F.array(last)).alias("vector")

    shards, query_blocks = -(-n // SHARD_ROWS), -(-(queries.count() or 1) // QUERY_BLOCK)
    shard = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard")
    pages = stored(vectors.select("vec_id", padded(F.sqrt(F.lit(norm) - square)), shard).groupBy("shard").applyInArrow(_build, _PAGE), "pages")
    asked = queries.select("vec_id", padded(F.lit(0.0))).distinct()
    asked = asked.select("*", F.xxhash64("vec_id", "vector").alias("query"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("block"))
    found = (
        pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<bigint>")))
        .groupBy("shard", "block")
        .cogroup(asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))).groupBy("shard", "block"))
        .applyInArrow(_search(k, norm), "query bigint, query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors in whole steps of 1/``scale``; rows with a null vector or a null or non-finite component drop out."""
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def nearest_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five vectors with the largest inner product."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
