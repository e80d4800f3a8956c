"""Groups of records that are linked to each other, directly or through others."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.steps import stored


def _local_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over each batch of links: every record points to the smallest it is joined with."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        pairs = [(x, root(x)) for x in parent]
        yield pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")


def linked_groups(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` (the smallest node it is linked with) for each linked node.

    ``links`` has two long columns, ``a`` and ``b``, in any order.  Union-find
    within each task first turns the links into small trees.  The trees are
    then joined: in turns, each record's larger and smaller neighbours are
    tied to the smallest record known there, until nothing changes.  Each turn
    is stored, and no task sees more than the links it was dealt.
    """
    trees = stored(links.select("a", "b").filter("a <> b").mapInPandas(_local_trees, "a long, b long"), "links")
    if trees.isEmpty():
        return trees.select(F.col("a").alias("node"), F.col("b").alias("group"))
    mark = None
    while True:
        both = trees.select(F.col("a").alias("u"), F.col("b").alias("v")).union(trees.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        trees = both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Every a is now larger than its b.
        least = trees.groupBy("a").agg(F.min("b").alias("m"))
        tied = trees.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        trees = stored(tied.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = trees.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            return trees.select(F.col("a").alias("node"), F.col("b").alias("group"))
        mark = now
