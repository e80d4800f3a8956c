"""Token counts of whole texts, looked up word by word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the broadcast table, and words that a task reports for it.
FREQUENT = 16384
#: Words that a worker remembers, and counts that a task holds at a time.
REMEMBERED = 150_000

#: What a worker keeps between tasks: by model path, the tokenizer and the lengths it has worked out.
_workers: dict[str, tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]] = {}

#: A pre-token: a word with the spaces before it, of which the first is left out.
_SPACED = re.compile(" ( *[^ ]*)")


def pre_tokens(text: str) -> list[str]:
    """Cut a text where no token of the model reaches across: before each run of spaces."""
    text = text.replace("▁", " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return _SPACED.findall(" " + text)
    return text.split(" ") if text else []


def _worker(path: str) -> tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]:
    if path not in _workers:
        _workers[path] = sentencepiece.SentencePieceProcessor(model_file=path), {}
    return _workers[path]


def token_lengths(words: list[str], model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Tokens of each pre-token; a lone space before nothing is one."""
    return {w: len(ids) if w else 1 for w, ids in zip(words, model.encode(words, num_threads=1))}


def _most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update((text or "").split(" "))
            if len(counts) > REMEMBERED:
                counts = Counter(dict(counts.most_common(REMEMBERED // 4)))
    top = counts.most_common(FREQUENT)
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                                     names=["word", "n"])


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``: the tokens of the whole text in a SentencePiece BPE model.

    Tokens of such a model begin with a space or have none, so the count of a
    text is the sum over its pre-tokens.  Those found most often across all
    documents go to every worker as a table of ``FREQUENT`` lengths; each task
    proposes as many, and only these proposals are shuffled.  A worker encodes
    any other pre-token once and remembers its length.  The tables save time
    and do not change counts.

    Begin and end marks are not counted, and their strings in a text are
    ordinary text.  A null text has no tokens.  ``model_path`` must be readable
    on every machine.
    """
    spark = documents.sparkSession
    top = (documents.select("text").mapInArrow(_most_frequent, "word string, n long")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").collect())
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    frequent = spark.sparkContext.broadcast(token_lengths([r.word for r in top], model))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, known = _worker(model_path)
        common = frequent.value
        for texts in batches:
            counts = []
            for text in texts:
                total, rare = 0, []
                for word in pre_tokens(text or ""):
                    n = common.get(word) or known.get(word)
                    if n:
                        total += n
                    else:
                        rare.append(word)
                if rare:
                    if len(known) > REMEMBERED:
                        known.clear()
                    known.update(token_lengths(list(set(rare)), encoder))
                    total += sum(known[word] for word in rare)
                counts.append(total)
            yield pd.Series(counts, dtype="int64")

    return documents.withColumn("n_tokens", lengths("text"))
