"""Mixing of sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.steps import GAPS, stored, word_count

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 8192
#: Parts into which each source's shuffle is cut, so that a large source is summed by many tasks.
PARTS = 1024
SLOT_CHUNK = 65536


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size of each source: ``share`` of all sizes, dealt by weight.

    ``sizes`` has ``source`` and ``source_size``.  Weights go to the sources in
    code-point order, null last, over and over.  No target exceeds ``most``
    times its source's size; what is over goes to the others by weight.
    Sources are filled up in the order in which they reach their limit.
    There is one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
             ) / F.sum("weight").over(rest)
    # The level rises while sources are full and falls behind the first that is not: the top is right for the rest.
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return (rows.withColumn("level", level)
            .withColumn("target", F.coalesce(F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit")))
            .select("source", "source_size", "weight", "target"))


def _schedule(sources: DataFrame, n_sources: int) -> DataFrame:
    """Slots 0, 1, 2, ... with the source of each and its rank there.

    ``sources`` has the number of slots that each source needs.  The points
    i * golden ratio (mod 1) fill the unit interval evenly at every length; a
    source owns a stretch as long as its share of the slots.  Points that a
    source does not need are skipped, and the few that it still lacks are
    added at the end.
    """
    spans = Window.orderBy("source_key")
    owned = sources.withColumns({"hi": F.sum("n_slots").over(spans), "total": F.sum("n_slots").over(Window.partitionBy())})
    owned = owned.withColumn("lo", F.col("hi") - F.col("n_slots"))
    cells = 4 * max(n_sources, 1024)
    cell = lambda x: F.floor(x / F.col("total") * cells).cast("long")
    spread = (owned.filter("n_slots > 0")
              .select("source_key", "n_slots", "lo", "hi", F.explode(F.sequence(cell(F.col("lo")), cell(F.col("hi")))).alias("cell")))
    chunks = owned.groupBy().agg(F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("total")).filter("total > 0").select(
        "total", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / SLOT_CHUNK))).alias("chunk"))
    points = (chunks.repartition("chunk")
              .select("total", "chunk", F.explode(F.sequence(F.col("chunk") * SLOT_CHUNK, F.least(
                  (F.col("chunk") + 1) * SLOT_CHUNK, F.col("total")) - 1)).alias("slot"))
              .withColumn("at", (F.col("slot") * GOLDEN) % 1.0 * F.col("total")).withColumn("cell", cell(F.col("at"))))
    dealt = (points.join(spread, "cell").filter("at >= lo and at < hi")
             .select("source_key", "n_slots", "chunk", "slot"))
    counts = dealt.groupBy("source_key", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("source_key", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source_key", "chunk").orderBy("slot")
    ranked = (dealt.withColumn("place", F.row_number().over(within) - 1).join(starts, ["source_key", "chunk"])
              .withColumn("rank", F.col("start") + F.col("place")).filter("rank < n_slots")
              .select("source_key", "slot", "rank"))
    had = counts.groupBy("source_key").agg(F.sum("n").alias("had"))
    lacking = (owned.join(had, "source_key", "left").withColumn("had", F.coalesce("had", F.lit(0)))
               .filter("had < n_slots")
               .select("source_key", F.explode(F.sequence(F.col("had"), F.col("n_slots") - 1)).alias("rank"), "total", "lo")
               .select("source_key", (F.col("total") + F.col("lo") + F.col("rank")).alias("slot"), "rank"))
    return ranked.unionByName(lacking)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1,), share: float = 1.0, most: float = 2.0,
                block_words: int = BLOCK_WORDS, seed: int = 0, row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of a corpus; return its documents and the pieces taken.

    Each source is shuffled and cut into blocks of ``block_words`` words (a
    document can lie in several).  The schedule takes the blocks of a source
    in turn, once round and then again, until the source's target is reached
    to the word.  ``documents`` needs ``doc_id``, ``source`` and ``text``.

    The first result has one row per document: ``row``, ``doc_id``,
    ``source``, ``size`` (words), ``source_size`` and ``target``.  The second
    has one row per piece: ``slot`` (its place in the mix), ``row``,
    ``doc_id``, ``start`` and ``length`` in words.  A null source is a source
    of its own; documents without words are in no block.  The same input and
    seed give the same mix.  ``row`` can name a column that tells rows apart.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             (F.monotonically_increasing_id() if row is None else row).alias("row"))
    rows = stored(sized.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null")),
        "shuffled": F.xxhash64("doc_id", F.lit(seed)),
    }), "mix")
    sizes = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("wanted") / F.col("source_size"))).otherwise(0)
    sources = stored(
        source_targets(sizes, weights, share, most)
        .withColumns({"source_key": F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null")),
                      "wanted": F.floor("target"), "blocks": blocks})
        .withColumns({"rounds": whole})
        .withColumn("over", F.col("wanted") - F.col("rounds") * F.col("source_size"))
        .withColumn("n_slots", (F.col("rounds") * F.col("blocks") + F.ceil(F.col("over") / block_words)).cast("long")),
        "sources")

    # Running sums of words in shuffled order: over the parts of a source, then within each part.
    rows = rows.withColumn("part", F.pmod(F.shiftright("shuffled", 40), F.lit(PARTS)))
    parts = rows.groupBy("source_key", "part").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source_key", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = (Window.partitionBy("source_key", "part").orderBy("shuffled", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.filter("size > 0").withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, ["source_key", "part"]).withColumn("at", F.col("at") + F.col("before")))
    cut = (placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words))))
        .withColumn("from", F.greatest("at", F.col("block") * block_words))
        .withColumn("to", F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words))
        .select("source_key", "block", "row", "doc_id", "at", "from", "to"))

    used = (_schedule(sources.select("source_key", "n_slots"), sources.count())
            .join(sources.select("source_key", "blocks", "rounds", "over"), "source_key")
            .withColumns({"block": F.col("rank") % F.col("blocks"), "round": F.floor(F.col("rank") / F.col("blocks"))})
            .select("source_key", "block", "slot",
                    F.when(F.col("round") >= F.col("rounds"), F.col("over")).alias("end")))
    pieces = (cut.join(used, ["source_key", "block"])
              .withColumn("to", F.coalesce(F.least("to", "end"), F.col("to"))).filter("to > from")
              .select("slot", "row", "doc_id", (F.col("from") - F.col("at")).alias("start"),
                      (F.col("to") - F.col("from")).alias("length")))
    described = rows.select("row", "doc_id", "source", "source_key", "size").join(
        sources.select("source_key", "source_size", "target"), "source_key").drop("source_key")
    return described, pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add to each document the words that the mix takes from it, repeats counted."""
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    return (documents.join(taken, "row", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).drop("row"))


def _word_end(text: Column, n: Column) -> Column:
    """Characters of a text up to the end of its n-th word."""
    mark = "\x00"
    marked = F.regexp_replace(F.translate(text, mark, "-"), rf"(?<=[^\x20\x09-\x0D])(?={GAPS})", mark)
    return F.when(n == 0, 0).otherwise(F.length(F.call_function("substring_index", marked, F.lit(mark), n)) - (n - 1))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (1,), share: float = 1.0, most: float = 2.0,
                    block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself: the pieces taken, in the order of the schedule, with the columns of ``documents``.

    A document that the mix takes twice is there twice; one that is cut at the
    end of a block appears in parts.  ``n_chars``, if there, is the length of
    the part.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "mixed")
    _, pieces = mix_sources(rows, weights, share, most, block_words, seed, F.col("_row"))
    pieces = stored(pieces, "pieces")
    cut = pieces.select("slot", F.col("row").alias("_row"), F.col("start").cast("int").alias("_start"),
                        (F.col("start") + F.col("length")).cast("int").alias("_end"))
    begin, end = _word_end(F.col("text"), F.col("_start")), _word_end(F.col("text"), F.col("_end"))
    taken = (rows.join(cut.withColumnRenamed("slot", "_slot"), "_row")
             .withColumns({"_from": begin, "_to": end})
             .withColumn("text", F.substr("text", F.col("_from") + 1, F.col("_to") - F.col("_from"))))
    if "n_chars" in documents.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(dict(documents.dtypes)["n_chars"]))
    # Slots are numbered without gaps, so parts of equal size need no sample of the rows, for which all texts would be cut twice.
    slots = pieces.agg(F.coalesce(F.max("slot"), F.lit(0)) + 1).first()[0]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("_slot") * parts / slots).cast("int")
    return taken.repartitionById(parts, part).sortWithinPartitions("_slot", "_row").select(*documents.columns)
