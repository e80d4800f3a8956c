"""How differently the sources of a language use their words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.steps import pieces, stored

#: Counts that a task holds before it passes them on.
HELD_COUNTS = 400_000
#: Cells of the table in which the rows of one tree are laid out.
TREE_CELLS = 1_000_000

#: Turns all but letters and non-ASCII bytes into spaces, and A-Z into a-z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    for piece in pieces(text.translate(_LETTERS)):
        yield piece.split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, as far as one task sees them."""
    held: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = defaultdict(lambda: (Counter(), Counter()))

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(documents)), pa.array([source] * len(documents)),
                 pa.array(documents.keys(), pa.binary()).cast(pa.string()),
                 pa.array([occurrences[term] for term in documents], pa.int64()), pa.array(documents.values(), pa.int64())],
                names=["lang", "source", "term", "n", "documents"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            occurrences, documents = held[lang, source]
            distinct: set[bytes] = set()
            for terms in terms_of(text.encode()):
                occurrences.update(terms)
                distinct.update(terms)
            documents.update(distinct)
        if sum(len(documents) for _, documents in held.values()) > HELD_COUNTS:
            yield from passed_on()
    yield from passed_on()


def tree_corrections(rows: list[list[dict]], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What terms that two sources share add to the sources' difference: source, source, sum.

    ``rows`` are sorted and hold, for each source with the term in order of
    ``place``, its ``share`` and ``least`` (its share of a term it lacks);
    ``terms`` says how many terms look like this.  The rows form a
    prefix tree: those that begin alike share its nodes.  Each node meets each
    of its ancestors once, for all terms below it.
    """
    depth, size = max(map(len, rows)), np.array([len(row) for row in rows])
    table = np.full((3, len(rows), depth), -1, np.int64)
    inside = np.arange(depth) < size[:, None]
    for cells, name in zip(table, ("place", "share", "least")):
        cells[inside] = [x[name] for row in rows for x in row]
    place, share, least = table
    # A row opens a node where it first differs from the row before, and at all places behind.
    opens = np.ones((len(rows), depth), bool)
    opens[1:] = np.logical_or.accumulate((table[:, 1:] != table[:, :-1]).any(axis=0), axis=1)
    width = int(place.max()) + 1
    sums = np.zeros(width * width, np.int64)
    for level in range(1, depth):
        node = np.flatnonzero(opens[:, level] & inside[:, level])
        if not len(node):
            break
        below = np.add.reduceat(np.where(inside[:, level], terms, 0), node)
        p, z = share[node, level], least[node, level]
        for above in range(level):
            q, y = share[node, above], least[node, above]
            value = abs(p - q) - abs(p - y) - abs(z - q) + abs(z - y)
            np.add.at(sums, place[node, above] * width + place[node, level], below * value)
    found = np.flatnonzero(sums)
    return found // width, found % width, sums[found]


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, rows, terms = batch["lang"].to_pylist(), batch["row"].to_pylist(), batch["terms"].to_numpy()
        start = 0
        while start < len(rows):
            stop, depth = start, 0
            while stop < len(rows) and langs[stop] == langs[start]:
                depth = max(depth, len(rows[stop]))
                if stop > start and depth * (stop - start + 1) > TREE_CELLS:
                    break
                stop += 1
            a, b, value = tree_corrections(rows[start:stop], terms[start:stop])
            yield pa.RecordBatch.from_arrays([pa.array([langs[start]] * len(a), pa.string()), *map(pa.array, (a, b, value))],
                                             names=["lang", "a", "b", "value"])
            start = stop


def _share(count: str, total: str) -> Column:
    """A term's smoothed share of a total in parts per 1,000,000,000, rounded down, plus 1; exact at any size."""
    return F.expr(f"1 + (1000000000BD * ({count} + 5)) div ({total} + 5 * kept)")


def source_divergence(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language, pair by pair, and name the terms that each source overuses.

    A term is a run of letters and non-ASCII characters; only A-Z are
    lower-cased.  Terms in fewer than ``least_documents`` documents of the
    language are left out.  Every source gives every other term a share (see
    ``_share``), also those that it lacks.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair``, ``item`` is another source of the language and ``value``
    the sum of the differences of all shares (0 without terms).  In part
    ``term``, ``item`` is a term that the source uses more than the language as
    a whole, and ``value`` by how much; up to ``top_terms`` each.

    Null text, language and source count as empty; repeated rows count each
    time; other columns are ignored; an empty table gives no rows.  Memory in a
    task grows with the number of pairs of sources in a language, of which the
    result has a row each.
    """
    empty = F.lit("")
    texts = documents.select(*(F.coalesce(c, empty).alias(c) for c in ("lang", "source", "text")))
    # All counts of a term meet in one place; there are only as many as tasks and sources.
    counts = (texts.mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    terms = stored(counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .filter(F.col("documents") >= least_documents), "terms")
    uses = terms.select("lang", "term", "total", F.inline("uses"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_total"))
    by_size = Window.partitionBy("lang").orderBy(F.desc("source_total"), "source")
    sources = stored(texts.select("lang", "source").distinct()
                     .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
                     .join(langs, "lang", "left").fillna(0, ["source_total", "kept", "lang_total"])
                     .withColumn("place", F.row_number().over(by_size) - 1)
                     .withColumn("least", F.when(F.col("kept") > 0, _share("0", "source_total"))), "sources")
    shares = stored(uses.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "place", "least", _share("n", "source_total").alias("share"),
        _share("total", "lang_total").alias("usual")), "shares")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over = (shares.filter("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                  (F.col("share") - F.col("usual")).alias("value"))
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms))
    return over.unionByName(_pairs(sources, shares).withColumn("rank", F.row_number().over(ranked)))


def _pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed differences of all shares between each two sources of a language.

    Were all terms missing everywhere, every term would add the same.  From
    there, terms are corrected that one source has (by how many terms it gives
    each share), and then those that both have (by the tree).
    """
    one = sources.select("lang", F.col("place").alias("a"), F.col("least").alias("least_a"), "kept")
    other = sources.select("lang", F.col("place").alias("b"), F.col("least").alias("least_b"))
    apart = F.abs(F.col("least_a") - F.col("least_b"))
    without = one.join(other, "lang").filter("a < b").select("lang", "a", "b", F.coalesce(F.col("kept") * apart, F.lit(0)).alias("value"))
    levels = shares.groupBy("lang", F.col("place").alias("a"), F.col("least").alias("least_a"), "share").agg(F.count("*").alias("terms"))
    single = levels.join(other, "lang").filter("a <> b").select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.col("terms") * (F.abs(F.col("share") - F.col("least_b")) - apart)).alias("value"))
    row = F.sort_array(F.collect_list(F.struct("place", "share", "least"))).alias("row")
    rows = shares.groupBy("lang", "term").agg(row).groupBy("lang", "row").agg(F.count("*").alias("terms"))
    shared = (stored(rows, "term-rows").repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
              .mapInArrow(_corrections, "lang string, a long, b long, value long"))
    sums = without.union(single).union(shared).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = sources.select("lang", F.col("place").alias("a"), "source")
    items = sources.select("lang", F.col("place").alias("b"), F.col("source").alias("item"))
    return both.join(names, ["lang", "a"]).join(items, ["lang", "b"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
