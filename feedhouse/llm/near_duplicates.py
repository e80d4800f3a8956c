"""Near-duplicate documents by SuperMinHash signatures, verified on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.linking import linked_groups
from feedhouse.llm.steps import stored

#: Bands and values in each: a pair of similarity 0.8 shares no band once in two million times.
BANDS, ROWS = 48, 6
#: Members of a large group with which a document outside it is compared at first.
HEADS = 8
#: Words whose hashes a worker remembers.
KNOWN_WORDS = 100_000
#: Counters of how common shingles are, a power of two; 4 MB are sent to each executor.
COUNTERS = 1 << 20
#: Shingles that are signed at a time; bounds the permutations held in memory.
SIGNED_AT_ONCE = 16384

_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_set(text: str | None, words: int, known: dict[bytes, int]) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z is lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words has none.  ``known``
    keeps the hashes of words between calls.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(known) > KNOWN_WORDS:
        known.clear()
    for token in tokens:
        if token not in known:
            known[token] = xxhash.xxh3_64_intdigest(token)
    hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    out = np.full(len(tokens) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mixed(out * _U(0x9E3779B97F4A7C15) + hashes[k:k + len(out)])
    return np.unique(out)


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """SuperMinHash signatures, one row per set.

    Each element draws a random permutation of the places 0 .. length-1 and
    offers its j-th place the value j + random; a place keeps the smallest
    offer.  Once every place of a set holds less than j + 1, no later draw can
    change it, and the set stops.
    """
    sizes = np.array([len(s) for s in sets])
    result = np.full((len(sets), length), np.inf)
    ends = np.cumsum(sizes)
    owner, elements = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.empty(0, np.uint64)])
    start = 0
    while start < len(sets):
        # Whole sets, or one large set in parts: minima can be taken part by part.
        first = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, first + SIGNED_AT_ONCE, "right")))
        for at in range(first, ends[stop - 1], SIGNED_AT_ONCE):
            _offer(result, owner[at:min(at + SIGNED_AT_ONCE, ends[stop - 1])],
                   elements[at:min(at + SIGNED_AT_ONCE, ends[stop - 1])])
        start = stop
    return result


def _offer(result: np.ndarray, owner: np.ndarray, elements: np.ndarray) -> None:
    length, flat = result.shape[1], result.ravel()
    places = np.empty((len(elements), length), np.uint16)
    places[:] = np.arange(length, dtype=np.uint16)
    row = np.arange(len(elements))
    for j in range(length):
        drawn = _mixed(elements[row] + _U((j + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        value = j + (drawn >> _U(32)).astype(np.float64) / 2**32
        other = j + ((drawn & _U(0xFFFFFFFF)) % _U(length - j)).astype(np.int64)
        taken = places[row, other]
        places[row, other] = places[row, j]
        np.minimum.at(flat, owner[row] * length + taken, value)
        own = np.unique(owner[row])
        open_sets = own[result[own].max(axis=1) >= j + 1]
        if not len(open_sets):
            return
        if len(open_sets) < len(own):
            row = row[np.isin(owner[row], open_sets)]


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                sets = [shingle_set(t.as_py(), words, known) for t in batch["text"]]
                signed = signatures(sets, BANDS * ROWS).view(np.uint64).reshape(len(sets), BANDS, ROWS)
                bands = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(sets), 1), np.uint64)
                for k in range(ROWS):
                    bands = _mixed(bands * _U(0x9E3779B97F4A7C15) + signed[:, :, k])
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], sizes,
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([b if len(s) else None for s, b in zip(sets, bands.view(np.int64))], pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            sets = [shingle_set(t.as_py(), words, known).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc", "shingles"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(one, "a").join(two, "b")
            .filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _rarest(counters: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                docs, sizes, places, found = [], [], [], []
                for doc, shingles in zip(batch["doc"].to_numpy(), batch["shingles"]):
                    own = shingles.values.to_numpy()
                    first = np.lexsort((own, counters[own & (COUNTERS - 1)]))[:len(own) - -(-len(own) * percent // 100) + 1]
                    docs.append(np.full(len(first), doc))
                    sizes.append(np.full(len(first), len(own)))
                    places.append(np.arange(len(first)))
                    found.append(own[first])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*c, np.empty(0, np.int64)]).astype(np.int64))
                                                  for c in (docs, sizes, places, found)], names=["doc", "n", "place", "shingle"])
    return run


def _sharing_rare(left_out: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that can still be similar enough, by their rarest shingles.

    All sets are put in one order, rare shingles first.  If the first shingle
    that two sets share stands late in either, too few are left behind it for
    the similarity asked for.  So only the start of each set needs to meet
    others, and copies of one text do not meet over the words that all of them
    have.  Any order gives the same links; rare shingles first makes few pairs.
    """
    groups = members.select("doc", "group").distinct()
    outside = left_out.select(F.col("a").alias("doc"), F.lit(True).alias("outside")).distinct()
    own = sets.join(groups.select("doc").distinct(), "doc", "left_semi")
    counted = (own.select(F.explode("shingles").alias("shingle"))
               .groupBy(F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("counter")).count().toArrow())
    counters = np.zeros(COUNTERS, np.int32)
    counters[counted["counter"].to_numpy()] = np.minimum(counted["count"].to_numpy(), 2**31 - 1)
    rare = stored(own.mapInArrow(_rarest(counters, percent), "doc long, n long, place long, shingle long")
                  .join(groups, "doc").join(outside, "doc", "left"), "rare-shingles")
    one = rare.filter("outside").select(
        "shingle", *(F.col(c).alias(f"{c}_a") for c in ("doc", "group", "n", "place")))
    enough = (100 + percent) * F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place")) >= percent * (
        F.col("n_a") + F.col("n"))
    once = F.col("outside").isNull() | (F.col("doc_a") < F.col("doc"))
    return (one.join(rare, (one["shingle"] == rare["shingle"]) & (F.col("group_a") != F.col("group")) & once & enough)
            .select(F.least("doc_a", "doc").alias("a"), F.greatest("doc_a", "doc").alias("b")).distinct())


def _left_out(buckets: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets that hold more than one group, and those outside the bucket's largest."""
    member = buckets.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bucket", "doc", F.coalesce("group", "doc").alias("group"))
    largest = (member.groupBy("bucket", "group").count().groupBy("bucket")
               .agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("n"))
               .filter("n > 1").drop("n"))
    members = stored(member.join(largest, "bucket"), "members")
    return members, members.filter("group <> largest").select("bucket", F.col("doc").alias("a"), F.col("group").alias("g"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar by ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached over links, itself included) and ``kept`` (whether it is
    that document).  Documents without words are linked with nothing.  A null
    id keeps a null component and is kept; rows with one id count as one
    document.

    Documents with equal sets count as one from the start.  The others meet in
    buckets of equal signature bands.  There, members are first compared with
    one of them only, which links most copies of a text; those outside the
    largest group of a bucket then with ``HEADS`` of its members; and those
    still outside with all members of other groups that share rare shingles
    with them.  So no pair that shares a bucket and matters for the grouping
    is left out, and large groups are not paired up.
    """
    signed = stored(documents.select("doc_id", "text").mapInArrow(
        _sign(words), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    firsts = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc"), F.min_by("bands", "doc_id").alias("bands"))
    met = F.count("*").over(Window.partitionBy("bucket"))
    buckets = stored(firsts.select("doc", F.explode("bands").alias("bucket")).withColumn("n", met)
                     .filter("n > 1").select("bucket", "doc"), "buckets")
    partners = buckets.select("doc").distinct()
    sets = stored(documents.select("doc_id", "text").join(partners.withColumnRenamed("doc", "doc_id"), "doc_id", "left_semi")
                  .dropDuplicates(["doc_id"]).mapInArrow(_full_sets(words), "doc long, shingles array<long>"), "shingles")

    # Each document against one other, the same in most buckets that it shares.
    first = buckets.groupBy("bucket").agg(F.max("doc").alias("head"))
    stars = (buckets.join(first, "bucket").filter("doc <> head").groupBy("doc", "head").count()
             .groupBy("doc").agg(F.max_by("head", F.struct("count", "head")).alias("b")).withColumnRenamed("doc", "a"))
    links = stored(_verified(stars, sets, percent), "links")

    # Those left out against a few members of the largest group they meet.
    members, left_out = _left_out(buckets, linked_groups(links))
    heads = members.filter("group = largest").groupBy("bucket").agg(*(
        F.min(F.struct(F.xxhash64("doc", F.lit(k)), "doc"))["doc"].alias(f"head{k}") for k in range(HEADS)))
    met = (left_out.join(heads, "bucket").select("a", F.explode(F.array(*(f"head{k}" for k in range(HEADS)))).alias("b"))
           .groupBy("a", "b").count())
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("count", "b")), asc=False), 1, HEADS)
    more = met.groupBy("a").agg(nearest.alias("near")).select("a", F.explode("near.b").alias("b"))
    links = stored(links.union(_verified(more, sets, percent)), "links")

    # The few that are still left out against all members of other groups that share rare shingles.
    members, left_out = _left_out(buckets, linked_groups(links))
    rest = _sharing_rare(left_out, members, sets, percent)
    groups = linked_groups(links.union(_verified(rest, sets, percent)))

    keys = firsts.select("set_key", F.col("doc").alias("node")).join(groups, "node", "left").select(
        "set_key", F.coalesce("group", "node").alias("group"))
    return (signed.join(keys, "set_key", "left")
            .withColumn("component_id", F.coalesce("group", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
