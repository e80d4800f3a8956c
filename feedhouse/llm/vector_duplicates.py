"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.linking import linked_groups
from feedhouse.llm.steps import numbered, stored

#: Orders in which the vectors are sorted, and random hyperplanes whose sides make up each order.
PASSES, BITS = 24, 48
#: Neighbours with which a vector is compared in each order.
NEIGHBOURS = 48
BLOCK_ROWS = 1024
#: Vectors of one cell that are compared in one task, about.
CELL_ROWS = 8192
#: More blocks than a cell is ever split into.
_BLOCKS = 1 << 24


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codes(seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for dims, part in rows.groupby(rows["vector"].map(len)):
                planes = np.random.default_rng([seed, dims]).standard_normal((dims, PASSES * BITS))
                sides = (_unit(part["vector"]) @ planes > 0).reshape(len(part), PASSES, BITS)
                codes = sides @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                yield part.assign(codes=list(codes))
    return run


def _neighbours(similarity: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Compare each vector of a block with those shortly before it."""
        found = []
        rows = rows.sort_values("place")
        for _, same in rows.groupby(["pass", "label", rows["vector"].map(len)]):
            unit, place, rep = _unit(same["vector"]), same["place"].to_numpy(), same["rep"].to_numpy()
            near = np.abs(place[:, None] - place) <= NEIGHBOURS
            a, b = np.nonzero(np.triu(near & (unit @ unit.T >= similarity), 1))
            found.append(np.column_stack([rep[a], rep[b]]))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()
    return run


def _cells(similarity: float, pivots: dict[tuple, np.ndarray]):
    """Find each vector's nearest pivot, and the cells whose border is near enough for a link across it."""
    reach = np.sqrt(1 - max(similarity, 0) ** 2)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for (label, dims), part in rows.groupby(["label", rows["vector"].map(len).rename("dims")]):
                unit = _unit(part["vector"])
                points = pivots.get((label, dims), np.zeros((1, dims)))
                along = unit @ points.T
                cell = along.argmax(axis=1)
                own = points[cell]
                apart = np.sqrt(np.maximum((own ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * own @ points.T, 0))
                near = along.max(axis=1)[:, None] - along <= reach * apart + 1e-6
                yield part.assign(dims=dims, cell=cell, near=[np.flatnonzero(x) for x in near])
    return run


def _unmet(similarity: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Pairs of groups with a link between them, from two blocks or within one."""
        one, two = (rows[rows["block"] == b] for b in key[-2:])
        found = [np.empty((0, 2), np.int64)]
        if len(one) and len(two):
            unit, group = _unit(two["vector"]), two["group"].to_numpy()
            for at in range(0, len(one), BLOCK_ROWS):
                some = one[at:at + BLOCK_ROWS]
                own = some["group"].to_numpy()
                a, b = np.nonzero((_unit(some["vector"]) @ unit.T >= similarity) & (own[:, None] != group))
                found.append(np.unique(np.column_stack([own[a], group[b]]), axis=0))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])
    return run


def _links_between(grouped: DataFrame, similarity: float, cell_rows: int) -> DataFrame:
    """Every pair of groups (``a``, ``b``) of one label that some link joins.

    About one vector in ``cell_rows`` is a pivot, and each vector belongs to
    the cell of its label's nearest.  Two linked vectors in different cells are
    both near the border between these, so a pair of cells compares only
    those; large cells are split into blocks.
    """
    kinds = dict(grouped.dtypes)
    pivots: dict[tuple, list] = {}
    for label, vector in grouped.filter(F.pmod(F.xxhash64("rep"), F.lit(cell_rows)) == 0).select("label", "vector").collect():
        pivots.setdefault((label, len(vector)), []).append(vector)
    cells = stored(grouped.mapInPandas(
        _cells(similarity, {k: _unit(pd.Series(v)) for k, v in pivots.items()}),
        f"rep long, label {kinds['label']}, vector {kinds['vector']}, group long, dims int, cell long, near array<long>"), "cells")
    sizes = cells.groupBy("label", "dims", "cell").agg(F.ceil(F.count("*") / cell_rows).alias("blocks"))
    others = sizes.select("label", "dims", F.col("cell").alias("other"), F.col("blocks").alias("other_blocks"))
    met = (cells.join(sizes, ["label", "dims", "cell"])
           .withColumn("block", F.col("cell") * _BLOCKS + F.pmod(F.xxhash64("rep", F.lit(1)), F.col("blocks")))
           .withColumn("other", F.explode("near")).join(others, ["label", "dims", "other"])
           .withColumn("with", F.explode(F.sequence(F.col("other") * _BLOCKS, F.col("other") * _BLOCKS + F.col("other_blocks") - 1))))
    return (met.select("label", "dims", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                       "block", "group", "vector")
            .groupBy("label", "dims", "low", "high").applyInPandas(_unmet(similarity), "a long, b long"))


def _link_counts(similarity: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Count the links between two blocks of one group, or within one."""
        _, low, high = key
        one, two = (rows[rows["block"] == b] for b in (low, high))
        linked = (_unit(one["vector"]) @ _unit(two["vector"]).T if len(one) and len(two)
                  else np.zeros((len(one), len(two)))) >= similarity
        if low == high:
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"rep": one["rep"], "n": linked @ two["copies"].to_numpy()})
        return pd.DataFrame({"rep": np.r_[one["rep"], two["rep"]],
                             "n": np.r_[linked @ two["copies"].to_numpy(), linked.T @ one["copies"].to_numpy()]})
    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98, seed: int = 0,
                           cell_rows: int = CELL_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine is ``similarity`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Equal vectors
    count as one from the start.  In each pass the others are sorted by label
    and by the sides on which they lie of random hyperplanes, taken together
    as one number; each is compared with ``NEIGHBOURS`` others before and after
    it.  Links of all passes are united into groups.  In a dense label a window
    can miss links, so all vectors that may be linked are then compared across
    groups, and groups with a link between them are joined.  Last, the links
    within each group are counted in full, block against block.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id linked
    with it, itself included) and ``kept`` (whether it is that vector).
    Vectors that are null, zero or hold null or non-finite values, and those
    without a label, have no links.
    """
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    same = stored(rows.filter("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")).withColumnRenamed("embedding", "vector"), "vectors")

    kind = dict(same.dtypes)["label"]
    item = dict(same.dtypes)["vector"]
    coded = same.select("rep", "label", "vector").mapInPandas(
        _codes(seed), f"rep long, label {kind}, vector {item}, codes array<long>")
    passes = numbered(coded.select("rep", "label", "vector", F.posexplode("codes").alias("pass", "code")),
                      "pass", "label", "code", "rep", name="place")
    block = F.floor(F.col("place") / BLOCK_ROWS)
    after = F.floor((F.col("place") + NEIGHBOURS) / BLOCK_ROWS)
    links = (passes.withColumn("block", F.explode(F.array_distinct(F.array(block, after)))).drop("code")
             .groupBy("block").applyInPandas(_neighbours(similarity), "a long, b long"))
    groups = stored(linked_groups(links), "vector-groups")
    grouped = same.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "rep", "label", "vector", F.coalesce("group", "rep").alias("group"))
    between = stored(_links_between(grouped, similarity, cell_rows), "links-between")
    groups = stored(linked_groups(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).union(between)),
                    "vector-groups")

    members = groups.select("node", "group").union(groups.select("group", "group")).distinct()
    sized = members.join(members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), "group")
    blocks = (sized.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .join(same.withColumnRenamed("rep", "node"), "node")
              .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", F.col("node").alias("rep"), "copies", "vector"))
    counts = (blocks.groupBy("group", "low", "high").applyInPandas(_link_counts(similarity), "rep long, n long")
              .groupBy("rep").agg(F.sum("n").alias("others")))
    classes = (same.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
               .select("label", F.col("vector").alias("embedding"), F.lit(True).alias("usable"),
                       (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("group", "rep").alias("component_id")))
    return (rows.join(classes, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
