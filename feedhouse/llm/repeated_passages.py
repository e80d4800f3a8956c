"""Removal of passages that repeat across documents, by enhanced suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from feedhouse.llm.steps import stored

#: Bytes of the grams by which equal passages meet; a power of two.
GRAM = 16
#: Windows in one cut, at most; bounds the text that is sorted.
CUT_WINDOWS = 35
#: Cuts that are sorted together.
BLOCK_ROWS = 10_000
#: Around a gram that more texts than this share, cuts have only ``FINE_WINDOWS`` windows and are dealt by
#: all bytes that these have in common.  What differs about equal passages then hardly shows in the cuts.
MOST_TEXTS, FINE_WINDOWS = 10_000, 4

_U = np.uint64


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each gram of a text."""
    h, size, power = text.astype(np.uint64) + _U(1), 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        h = h[:-size] * _U(power) + h[size:]
        size, power = 2 * size, power * power % 2**64
    h = (h ^ (h >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return h ^ (h >> _U(29))


def window_grams(text: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` bytes, the smallest hash of a gram within it.

    Equal windows have equal values, wherever they stand, and neighbouring
    windows mostly share theirs.
    """
    h, width, size = gram_hashes(text), length - GRAM + 1, 1
    while 2 * size <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[:len(h) - (width - size)], h[width - size:]) if size < width else h


def fine_cuts(text: bytes, gram: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Short cuts of a stretch whose windows all have one smallest gram: key, start and bytes.

    Windows are grouped by how far in they have the gram, so equal windows are
    in groups of one kind.  All windows of a group share ``length`` less three
    bytes, which make the key.
    """
    places = np.flatnonzero(gram_hashes(np.frombuffer(text, np.uint8)).view(np.int64) == gram)
    windows = np.arange(len(text) - length + 1)
    place = places[np.searchsorted(places, windows)]
    group = (place - windows) // FINE_WINDOWS
    begins = _runs(place * length + group)
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(windows)]):
        last = int(place[begin] - group[begin] * FINE_WINDOWS)
        shared = text[last:last + length - FINE_WINDOWS + 1]
        key = blake2b(shared, digest_size=8, salt=int(group[begin]).to_bytes(2, "little")).digest()
        yield int.from_bytes(key, "little", signed=True), begin, text[begin:end - 1 + length]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _grams(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grams = [], []
            for version, text in zip(batch["version"].to_pylist(), batch["bytes"]):
                if len(raw := text.as_buffer()) >= length:
                    grams.append(np.unique(window_grams(np.frombuffer(raw, np.uint8), length)))
                    ids.append(np.full(len(grams[-1]), version))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(grams).view(np.int64))], names=["version", "gram"])
    return run


def _cuts(length: int):
    """Cut out of each text the runs of windows whose gram also occurs elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc, version, text, shared, common in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(),
                                                          batch["bytes"], batch["grams"], batch["common"].to_pylist()):
                if len(raw := text.as_buffer()) < length:
                    continue
                grams = window_grams(np.frombuffer(raw, np.uint8), length).view(np.int64)
                begins = _runs(grams)
                ends = np.r_[begins[1:], len(grams)]
                known = np.isin(grams[begins], shared.values.to_numpy())
                whole, common = memoryview(raw), set(common)
                for begin, end in zip(begins[known].tolist(), ends[known].tolist()):
                    gram = int(grams[begin])
                    if gram in common:
                        found = fine_cuts(bytes(whole[begin:end + length - 1]), gram, length)
                        pieces = [(key, begin + at, cut) for key, at, cut in found]
                    else:
                        pieces = [(gram, at, bytes(whole[at:min(at + CUT_WINDOWS, end) + length - 1])) for at in range(begin, end, CUT_WINDOWS)]
                    for key, at, cut in pieces:
                        for column, value in zip(columns, (key, doc, version, at, cut)):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                             names=["gram", "doc_id", "version", "start", "cut"])
    return run


def maximal_repeats(texts: pa.BinaryArray, shortest: int) -> tuple[np.ndarray, ...]:
    """Groups of equal substrings that occur more than once in ``texts`` and cannot be extended.

    The suffixes of all texts are sorted, with the length of the prefix that
    each shares with the next.  A scan with a stack closes the intervals of
    the common-prefix tree from the inside out.  An interval is a group of
    occurrences of one substring that no longer substring has in full; it is
    kept if what stands left of the occurrences differs, or if one begins its
    text.  Suffixes shorter than ``shortest`` bytes take no part.

    Returns text and offset of each suffix in order, then first, last and
    length of each group; a group's occurrences are the suffixes first to last.
    """
    # Bytes are moved up by one, so that 0 can close each text.
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    sizes = np.diff(offsets)
    width = int(sizes.max(initial=0))
    data = np.zeros(int(sizes.sum()) + len(texts) + width + 1, np.uint8)
    begins = np.r_[0, np.cumsum(sizes + 1)][:-1].astype(np.int64)
    if len(texts) and width:
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        data[np.arange(len(raw)) + np.repeat(np.arange(len(texts)), sizes)] = raw + 1
    counts = np.maximum(sizes - shortest + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    none = np.empty(0, np.int64)
    if len(text) < 2:
        return text, offset, none, none, none
    suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[begins[text] + offset]
    order = np.argsort(suffixes.view(f"S{width}").ravel())
    text, offset, suffixes = text[order], offset[order], suffixes[order]
    left = np.where(offset > 0, data[begins[text] + offset - 1].astype(np.int64), -1 - text)
    rest = sizes[text] - offset
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1]))
    common[common < shortest] = 0
    diverse = np.r_[0, np.cumsum(left[1:] != left[:-1])]

    groups = []
    stack: list[tuple[int, int]] = []
    places = np.flatnonzero(common)
    # A zero behind each stretch of common prefixes closes what is open.
    closing = np.setdiff1d(places + 1, places)
    steps = np.sort(np.r_[places, closing])
    for i, height in zip(steps.tolist(), np.r_[common, 0][steps].tolist()):
        first = i
        while stack and stack[-1][0] > height:
            depth, first = stack.pop()
            groups.append((first, i, depth))
        if height and (not stack or stack[-1][0] < height):
            stack.append((height, first))
    first, last, depth = (np.array(x, np.int64) for x in zip(*groups)) if groups else (none, none, none)
    kept = diverse[last] > diverse[first]
    return text, offset, first[kept], last[kept], depth[kept]


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges begin, begin+1, ... of the given lengths, one after the other."""
    return np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)


def repeated_parts(cuts: pa.BinaryArray, docs: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the cuts that also occur in a cut of a smaller document: cut, begin, end."""
    coded = cuts.dictionary_encode()
    codes, texts = coded.indices.to_numpy(), coded.dictionary
    rows = np.argsort(codes, kind="stable")
    counts = np.bincount(codes, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    smallest = np.minimum.reduceat(docs[rows], begins)
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1])
    marks = np.zeros((len(cuts), int(sizes.max()) + 2), np.int32)
    later = np.flatnonzero(docs > smallest[codes])  # the whole cut has occurred before
    marks[later, 0], marks[later, sizes[codes[later]]] = 1, -1

    text, offset, first, last, depth = maximal_repeats(texts, shortest)
    if len(first):
        least = np.minimum.reduceat(np.r_[smallest[text], 0], np.column_stack([first, last + 1]).ravel())[::2]
        # Each occurrence takes the longest group that began in a smaller document.
        held = counts[text]
        ends = np.cumsum(held)
        row = rows[_spread(begins[text], held)]
        doc, size = docs[row], np.zeros(len(row), np.int64)
        order = np.argsort(depth, kind="stable")
        for one, two, length, smaller in zip((ends - held)[first[order]].tolist(), ends[last[order]].tolist(),
                                             depth[order].tolist(), least[order].tolist()):
            size[one:two][doc[one:two] > smaller] = length
        found = np.flatnonzero(size)
        row, at, size = row[found], np.repeat(offset, held)[found], size[found]
        np.add.at(marks, (row, at), 1)
        np.add.at(marks, (row, at + size), -1)
    covered = np.zeros((marks.shape[0], marks.shape[1] + 1), np.int8)
    covered[:, 1:] = np.cumsum(marks, axis=1) > 0
    edges = np.diff(covered, axis=1)
    cut, begin = np.nonzero(edges == 1)
    return cut, begin, np.nonzero(edges == -1)[1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches into blocks of about ``BLOCK_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _spans(length: int):
    """Find repeated parts of cuts that are sorted by gram and document.

    If a block ends within a gram, the different cuts that the gram has had so
    far go on to the next block, each from its first document.  So a task holds
    no more than these and one block, however many texts share the gram.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: pa.Table | None = None
        for block in _blocks(batches):
            before = len(seen) if seen is not None and seen["gram"][0] == block["gram"][0] else 0
            block = (pa.concat_tables([seen, block]) if before else block).combine_chunks()
            gram, doc, version, start = (block[c].to_numpy() for c in ("gram", "doc_id", "version", "start"))
            cuts = block["cut"].chunk(0)
            cut, begin, end = repeated_parts(cuts, doc, length)
            new = cut >= before
            cut, begin, end = cut[new], begin[new], end[new]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (doc[cut], version[cut], start[cut] + begin, start[cut] + end))],
                                             names=["doc_id", "version", "begin", "end"])
            last = int(np.searchsorted(gram, gram[-1]))
            _, firsts = np.unique(cuts[last:].dictionary_encode().indices.to_numpy(), return_index=True)
            seen = block.take(pa.array(last + firsts))
    return run


def repeated_spans(documents: DataFrame, length: int = 50, most_texts: int = MOST_TEXTS) -> DataFrame:
    """Byte ranges covered by a string of ``length`` bytes that a document with a smaller id has too.

    Returns ``doc_id``, ``version`` (a hash of the text), ``begin`` and
    ``end``; ranges may overlap.  A copy of a whole document is one range and
    takes no further part.  Every string of ``length`` bytes is assigned to the
    smallest gram within it, so equal strings meet in one place.  Grams of a
    single text are dropped; around the others, short cuts of the text are
    dealt by gram, and their suffixes are sorted block by block.  Grams of more
    than ``most_texts`` texts are split further, by the bytes around them.
    """
    texts = _texts(documents)
    known = stored(texts.select("doc_id", "version", F.octet_length("bytes").cast("long").alias("size"),
                                F.unhex(F.md5("bytes")).alias("digest")), "texts")
    firsts = known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("version").alias("version"))
    copies = (known.join(firsts.select("digest", "first"), "digest").filter((F.col("doc_id") > F.col("first")) & (F.col("size") >= length))
              .select("doc_id", "version", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end")))

    grams = texts.select("version", "bytes").mapInArrow(_grams(length), "version long, gram long")
    same = Window.partitionBy("gram")
    shared = stored(grams.withColumns({"least": F.min("version").over(same), "most": F.max("version").over(same),
                                       "common": F.count("*").over(same) > most_texts})
                    .filter("least < most").select("version", "gram", "common"), "grams")
    wanted = (shared.groupBy("version").agg(F.collect_set("gram").alias("grams"), F.collect_set(F.when(F.col("common"), F.col("gram"))).alias("common"))
              .join(firsts.select("version", F.col("first").alias("doc_id")), "version"))
    cuts = texts.join(wanted, ["doc_id", "version"]).mapInArrow(
        _cuts(length), "gram long, doc_id long, version long, start long, cut binary")
    spans = cuts.repartition("gram").sortWithinPartitions("gram", "doc_id").mapInArrow(
        _spans(length), "doc_id long, version long, begin long, end long")
    return stored(spans.unionByName(copies), "spans")


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.filter("doc_id is not null").select(
        "doc_id", F.xxhash64(text).alias("version"), text.cast("binary").alias("bytes"))


def merged_ranges(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join ranges that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((begin, end))
    return merged


def _character_bounds(raw: memoryview, begin: int, end: int) -> tuple[int, int]:
    """Shrink a range until it cuts no UTF-8 character in two."""
    while begin < end and raw[begin] & 0xC0 == 0x80:
        begin += 1
    while begin < end < len(raw) and raw[end] & 0xC0 == 0x80:
        end -= 1
    return begin, end


def _without(whole_characters: bool):
    """Merge each text's ranges and take them out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for value, spans in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
                raw, parts, at = memoryview(value.as_buffer()), [], 0
                ranges = merged_ranges([(x["begin"], x["end"]) for x in spans.as_py() or ()])
                if whole_characters:
                    ranges = [_character_bounds(raw, *r) for r in ranges]
                for begin, end in ranges:
                    parts.append(raw[at:begin])
                    at = end
                kept.append(b"".join([*parts, raw[at:]]))
                removed.append([{"begin": b, "end": e} for b, e in ranges])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 2)), pa.array(removed, kind), pa.array(kept, pa.binary())],
                names=[*batch.schema.names[:-2], "removed", "kept_bytes"])
    return run


def remove_repeats(documents: DataFrame, length: int = 50, whole_characters: bool = False,
                   most_texts: int = MOST_TEXTS) -> DataFrame:
    """Take out of each text what a document with a smaller id has too.

    Adds ``removed``, the ranges taken out (in bytes of UTF-8), and
    ``kept_bytes``, the rest.  Matches have ``length`` bytes at least, never
    cross documents and are sought in the texts as they came.  A null text
    counts as empty.  Documents without an id stay whole; rows with one id do
    not count against each other.  With ``whole_characters``, ranges shrink to
    whole characters, so that the rest is valid text.
    """
    spans = repeated_spans(documents, length, most_texts).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("begin", "end")).alias("_spans"))
    text = F.coalesce("text", F.lit(""))
    joined = (documents.withColumn("_version", F.xxhash64(text)).join(
        spans.select(F.col("doc_id").alias("_id"), F.col("version").alias("_of"), "_spans"),
        (F.col("doc_id") == F.col("_id")) & (F.col("_version") == F.col("_of")), "left")
        .select(*documents.columns, text.cast("binary").alias("_bytes"), "_spans"))
    span = StructType([StructField("begin", LongType()), StructField("end", LongType())])
    return joined.mapInArrow(_without(whole_characters), StructType([
        *documents.schema.fields, StructField("removed", ArrayType(span)), StructField("kept_bytes", BinaryType())]))
