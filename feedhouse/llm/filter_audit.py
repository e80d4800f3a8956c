"""What each of several document filters removes, whatever their order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from feedhouse.llm.steps import pieces, stored

FILTERS = "ABCDE"
#: A removes texts with fewer words, B those with a smaller share of distinct words (in percent),
#: C those with a larger share of capitals, D those with one of these signs, E copies.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SIGNS = 200, 50, 2, b"#$%&*|"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a character of UTF-8.
_INNER = bytes(range(0x80, 0xC0))
#: Multiplies all potentials, so that they are whole numbers: 1 to 5 divide it.
_WHOLE = 60


def failed_filters(text: bytes) -> int:
    """Which of the filters A to D a text fails, as bits 0 to 3."""
    words, distinct = 0, set()
    for piece in pieces(text):
        found = piece.split()
        words += len(found)
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _INNER))
    signs = len(text.translate(None, SIGNS)) < len(text)
    return ((words < LEAST_WORDS) | (100 * len(distinct) < LEAST_DISTINCT * words) << 1
            | (100 * capitals > MOST_CAPITALS * characters) << 2 | signs << 3)


@F.pandas_udf(IntegerType())
def _failed(texts: pd.Series) -> pd.Series:
    return pd.Series([failed_filters((text or "").encode()) for text in texts], dtype="int32")


def removal_games(counts: dict[int, int], players: int) -> list[int]:
    """For each coalition of filters, the documents that it removes; ``counts`` has them by the filters they fail."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << players)]


def potentials(game: list[int]) -> list[int]:
    """The potential of each coalition, times ``_WHOLE``.

    The potentials of a coalition less each one member, and what the coalition
    removes, add up to its own potential times its size.
    """
    found = [0] * len(game)
    for coalition in range(1, len(game)):
        members = [1 << i for i in range(coalition.bit_length()) if coalition >> i & 1]
        found[coalition] = (_WHOLE * game[coalition] + sum(found[coalition ^ m] for m in members)) // len(members)
    return found


def audit(rows: list[dict]) -> Iterator[tuple]:
    """All orders of the filters, step by step, for one part; ``rows`` has its counts by failed filters."""
    every = (1 << len(FILTERS)) - 1
    lost, good, toxic = (removal_games({r["failed"]: r[name] for r in rows}, len(FILTERS)) for name in ("n", "good", "toxic"))
    total, potential = sum(r["n"] for r in rows), potentials(lost)
    orders = list(permutations(range(len(FILTERS))))
    # A filter's share, the difference of two potentials, is its mean over all orders.
    shares = [(potential[every] - potential[every ^ 1 << i]) * len(orders) // _WHOLE for i in range(len(FILTERS))]
    for order in orders:
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = lost[after] - lost[before]
            yield (name, step, total - lost[after], removed, lost[1 << i] - removed, lost[every] - lost[every ^ 1 << i],
                   good[after] - good[before], toxic[after] - toxic[before], shares[i])
            before = after


_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            columns = list(zip(*audit(part["counts"])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["part"]] * len(columns[0]), pa.string()), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                names=["part", "filter_order", "step", *_COUNTS])


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the five filters in every order, and count for each source what each step removes.

    Every text is measured once.  Whatever the order, a document is removed by
    the first filter that it fails, so counts of documents by the set of
    filters they fail (32 sets a source) answer for all 120 orders.

    A copy is a document whose text one with a smaller ``doc_id`` has too.  Of
    rows with the same text and ``doc_id``, one is the original and the others
    are copies; a null ``doc_id`` counts as larger than all.  A null text is
    empty, a null ``source`` an empty string.  ``labels`` may lack documents or
    repeat them; one good (``quality`` = 1) or ``toxic`` label is enough.  Other
    columns are ignored.  No documents give no rows.

    Returns ``part`` (the source), ``filter_order``, ``step``, and the counts
    ``kept``, ``removed``, ``redundant``, ``unique_fails``, ``good_lost``,
    ``toxic_lost`` and ``shapley``, the filter's removals summed over all orders.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _failed(text).alias("failed"),
                                F.unhex(F.sha2(text, 256)).alias("digest"))
    flags = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = stored(measured.join(flags, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")
    # Documents with one text differ in the last filter only: all but the first fail it.  So all are
    # counted as copies, and the first of each text is then moved, without a join of the copies.
    look, copy = ["part", "failed", "good", "toxic"], F.lit(1 << FILTERS.index("E"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", *look)).alias("first")
    originals = judged.groupBy("digest").agg(first).groupBy(*(F.col(f"first.{c}").alias(c) for c in look)).count()
    copies = judged.groupBy(*look).count().withColumn("failed", F.col("failed").bitwiseOR(copy))
    moved = originals.withColumns({"failed": F.col("failed").bitwiseOR(copy), "count": -F.col("count")})
    counts = (copies.union(moved).union(originals).groupBy("part", "failed")
              .agg(F.sum("count").alias("n"), F.sum(F.col("good") * F.col("count")).alias("good"),
                   F.sum(F.col("toxic") * F.col("count")).alias("toxic")))
    return (counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
            .mapInArrow(_audited, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in _COUNTS)))
