"""Reproducible shuffle of a corpus into shards of equal row counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.steps import numbered

ROUNDS = 4
#: Beyond this many steps a walk back into the range has no measurable chance to go on.
LONGEST_WALK = 64


def _sides(n_rows: int) -> tuple[int, int]:
    left = max(1, math.isqrt(max(n_rows, 1) - 1) + 1)
    return left, max(1, -(-n_rows // left))


def _mixed(number: Column, left: int, right: int, seed: int) -> Column:
    """One pass of the Feistel network over the grid left x right."""
    a, b = F.floor(number / right).cast("long"), number % right
    for k in range(ROUNDS):
        a = (a + F.pmod(F.xxhash64(b, F.lit(seed + 2 * k)), F.lit(left))) % left
        b = (b + F.pmod(F.xxhash64(a, F.lit(seed + 2 * k + 1)), F.lit(right))) % right
    return a * right + b


def shuffled_number(number: Column, n_rows: int, seed: int = 0) -> Column:
    """Map the numbers 0 .. n_rows-1 one to one onto themselves, in an order that looks random.

    A Feistel network permutes a grid barely larger than the range; a number
    that lands outside is permuted again until it is back (cycle walking).
    The grid has fewer than sqrt(n_rows) cells too many, so a second step is
    rare and a walk of ``LONGEST_WALK`` steps all but impossible; if one ever
    occurred, the job would fail and another seed would help.
    """
    left, right = _sides(n_rows)
    first = _mixed(number, left, right, seed)
    spare = left * right - n_rows
    if spare == 0:
        return first
    steps = F.sequence(F.lit(1), F.lit(min(spare, LONGEST_WALK)))
    back = F.aggregate(steps, first, lambda x, _: F.when(x < n_rows, x).otherwise(_mixed(x, left, right, seed)))
    return F.when(first < n_rows, first).when(back < n_rows, back).otherwise(
        F.raise_error(F.lit("a cycle walk left the range; use another seed")).cast("long"))


def shard_rows(df: DataFrame, order: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Rows are numbered in the given order, the numbers are shuffled, and the
    shuffled number p goes to shard ``p % n_shards``, slot ``p // n_shards``:
    shard sizes differ by one row at most and slots have no gaps.  Both can
    be computed from a row's number alone.  Null order values come first;
    fully equal rows may swap places.  An empty table stays empty.
    """
    rows = numbered(df, *order)
    place = shuffled_number(F.col("row_number"), rows.count(), seed)
    return (rows.withColumn("_place", place)
            .withColumns({"shard": (F.col("_place") % n_shards).cast("int"),
                          "slot": F.floor(F.col("_place") / n_shards).cast("long")}).drop("_place"))


def shard_documents(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shard a corpus and describe each document by its size and checksum.

    ``size`` is the text's UTF-8 bytes plus an 8-byte length field; a null
    text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, ["doc_id", "size", "text_crc32"], n_shards, seed)
