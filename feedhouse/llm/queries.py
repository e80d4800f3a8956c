"""Corpus jobs with production settings, over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.filter_audit import audit_filters
from feedhouse.llm.language import learn_languages, predict_languages
from feedhouse.llm.line_quality import clean_lines
from feedhouse.llm.near_duplicates import near_duplicates
from feedhouse.llm.packing import pack_documents
from feedhouse.llm.page_text import extract_main_text
from feedhouse.llm.repeated_passages import remove_repeats
from feedhouse.llm.sharding import shard_documents
from feedhouse.llm.source_divergence import source_divergence
from feedhouse.llm.source_mix import mix_sources, words_taken
from feedhouse.llm.token_counts import count_tokens
from feedhouse.llm.url_rules import judge_urls
from feedhouse.llm.vector_duplicates import near_duplicate_vectors

SHARDS = 24
CONTEXT_TOKENS = 4096
REPEAT_BYTES = 50
SEQUENCE_TOKENS = 2048
END_ID = 1
#: Host, path and verdict of each URL rule.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MOST_REPEATS = 1.5, 2.0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, with its length in characters."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal row counts."""
    rows = shard_documents(_table(spark, folder, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counted = count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses of passages that an earlier document has too."""
    cleaned = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), REPEAT_BYTES)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept after its lines were cleaned."""
    return clean_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    packed = pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_ID,
                            keep_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", F.col("window").alias("sequence_id"), "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), similarity=0.98)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's target."""
    return words_taken(*mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = learn_languages(documents.filter(~held_out))
    return predict_languages(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence(_table(spark, folder, "documents"))
