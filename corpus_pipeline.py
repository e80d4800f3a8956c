"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, and its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.line_quality import clean_lines
from feedhouse.llm.near_duplicates import near_duplicates
from feedhouse.llm.packing import pack_documents
from feedhouse.llm.repeated_passages import remove_repeats
from feedhouse.llm.source_mix import mixed_documents
from feedhouse.llm.steps import stored

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: The least that a passage of more than 50 words can have: 51 letters and the gaps between them.
PASSAGE_BYTES = 101
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (3, 1, 2), 1.5, 2.0
SEQUENCE_TOKENS, END_ID = 2048, 1


def _held(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a step needs, and all but the text once more in ``document``, where no name can clash."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _with_text(documents: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents as they came, with another text."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return documents.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that fail the quality rules or lose too much."""
    # A filter is not moved below a numbered projection, so the rules are applied once and not again for the filter.
    judged = clean_lines(_held(docs, "text")).withColumn("number", F.monotonically_increasing_id())
    return _with_text(judged.filter("kept and number >= 0"), F.col("clean_text"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates(docs.select("doc_id", "text"), SHINGLE_WORDS, SIMILAR_PERCENT).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that an earlier document has too."""
    cleaned = remove_repeats(_held(docs, "doc_id", "text"), PASSAGE_BYTES, whole_characters=True)
    return _with_text(cleaned, F.col("kept_bytes").cast("string"), docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight asks for, evenly interleaved."""
    mixed = mixed_documents(_held(docs, "doc_id", "source", "text"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return _with_text(mixed, F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path, SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
