"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked node (``a``, ``b``) with the smallest node it can reach: ``node``, ``label``.

    Each round hangs every node on its smallest neighbour, follows those pointers
    to their ends, and contracts the graph, until no link is left. A node with
    very many links costs one row per link, never a task of its own.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    left = stored(both, "links")
    labels = left.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while True:
        up = left.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
        up = stored(up, "pointers")
        if up.isEmpty():
            return labels
        while True:
            ahead = up.select(F.col("a").alias("b"), F.col("b").alias("c"))
            jumped = stored(up.join(ahead, "b", "left").select("a", F.coalesce("c", "b").alias("b"), F.col("c").isNotNull().alias("moved")), "pointers")
            up = jumped.select("a", "b")
            if jumped.where("moved").isEmpty():
                break
        root = up.select(F.col("a").alias("label"), F.col("b").alias("root"))
        labels = stored(labels.join(root, "label", "left").select("node", F.coalesce("root", "label").alias("label")), "labels")
        ends = [root.select(F.col("label").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
        left = stored(
            left.join(ends[0], "a", "left")
            .join(ends[1], "b", "left")
            .select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
