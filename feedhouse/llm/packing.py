"""Packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.steps import stored

#: Windows that a task keeps open, and tasks whose leftovers are merged together.
OPEN_WINDOWS = 32
MERGED_TASKS = 64

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = "doc_id long, start long, length long, doc_tokens long, window long, offset long, ids binary"

_encodings: dict[str, tiktoken.Encoding] = {}


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """Load a byte-level BPE ``tokenizer.json``; its special tokens are recognised in texts.

    Ids equal those of the ``tokenizers`` library, at several times its speed.
    """
    if path not in _encodings:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        # Printable bytes stand for themselves in the file; the others are written as U+0100 and up.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - plain))}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


class OpenWindows:
    """A fixed number of partly filled windows, in which pieces go where they fit best."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free: list[tuple[int, int]] = []  # free places and number of each open window, sorted
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Put a piece into a window; return the pieces of the window that closed for it, if one did."""
        closed = None
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        else:
            if len(self.free) >= self.most:
                closed = self.pieces.pop(self.free.pop(0)[1])
            free, window = self.size, self.opened
            self.opened += 1
            self.pieces[window] = []
        self.pieces[window].append((*piece, window, self.size - free))
        if free > length:
            insort(self.free, (free - length, window))
        else:
            closed = (closed or []) + self.pieces.pop(window)
        return closed


def _pack(path: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = byte_level_encoding(path), TaskContext.get().partitionId()
        windows = OpenWindows(size, OPEN_WINDOWS)

        def rows(pieces: list[tuple], closed: bool) -> pa.RecordBatch:
            doc, start, length, total, ids, window, offset = zip(*pieces) if pieces else ((),) * 7
            window = [task << 33 | w for w in window]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in (doc, start, length, total, window, offset)), pa.array(ids, pa.binary()),
                 pa.array([closed] * len(doc), pa.bool_())],
                names=["doc_id", "start", "length", "doc_tokens", "window", "offset", "ids", "closed"])

        for batch in batches:
            done: list[tuple] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    done += windows.place((doc, start, len(part), len(ids), part.tobytes()), len(part)) or ()
                if len(done) > 2000:
                    yield rows(done, True)
                    done = []
            yield rows(done, True)
        yield rows([p for pieces in windows.pieces.values() for p in pieces], False)
    return run


def _merge(size: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Fill windows one after the other with the leftovers, cut where a window ends."""
        out, at = [], 0
        for row in rows.sort_values(["window", "offset"]).itertuples(index=False):
            used = 0
            while used < row.length:
                part = min(row.length - used, size - at % size)
                out.append((row.doc_id, row.start + used, part, row.doc_tokens, 1 << 62 | key[0] << 33 | at // size,
                            at % size, row.ids[4 * used:4 * (used + part)]))
                used, at = used + part, at + part
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "window", "offset", "ids"])
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenize all documents and lay them into windows of ``size`` tokens.

    Each document ends with ``end_id``.  Long ones are cut into full windows
    and a rest.  Every task keeps ``OPEN_WINDOWS`` windows open, puts a rest
    where it leaves the least space, and closes the fullest window when none
    has room.  What is still open at a task's end is merged with the leftovers
    of other tasks, ``MERGED_TASKS`` at a time, and may be cut once more, so
    that only the last window of each such group has space left.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens``, ``window`` (a number for the
    sequence), ``offset`` (its place there), ``ids_crc32`` and ``ids``
    (little-endian unsigned 32-bit; null unless ``keep_ids``).  A null text is
    a document of ``end_id`` alone.  Null and repeated document ids are packed
    like any others.
    """
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack(tokenizer_path, end_id, size), PIECE + ", closed boolean")
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).withColumn(
        "ids", F.col("ids") if keep_ids else F.when(~F.col("closed"), F.col("ids"))), "packed")
    task = F.shiftright("window", 33)
    merged = (pieces.filter("not closed").withColumn("group", F.floor(task / MERGED_TASKS)).drop("closed", "ids_crc32")
              .groupBy("group").applyInPandas(_merge(size), PIECE).withColumn("ids_crc32", F.crc32("ids")))
    if not keep_ids:
        merged = merged.withColumn("ids", F.lit(None).cast("binary"))
    return pieces.filter("closed").drop("closed").unionByName(merged)
