"""Helpers that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.session import new_work_dir

#: Runs of ASCII white space, which separate words.
GAPS = r"[\x20\x09-\x0D]+"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"

#: Lets Spark delete the shuffle files of a query as soon as it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOW_BITS = (1 << 33) - 1

#: Bytes of a text that are split into words at a time.
PIECE_BYTES = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the shared work folder and read it back.

    The copy cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and numbers given out by partition stay as they are.  Shuffle
    files of the step go as soon as it is written, so a job of many steps holds
    those of one at a time.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the given order, without a single-task window.

    Rows are dealt by range, sorted and stored; the count of rows before each
    range comes from one small row per range.  Rows equal in every order
    column share a range, so the order should end in a key.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumns({
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)),
    }), "numbered")
    ranges = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_range", "_place", "_start"))


def word_count(text: Column) -> Column:
    """Words in a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """A long text in parts of about ``size`` bytes that end before a space, so that no word is cut."""
    start = 0
    while (stop := text.find(b" ", start + size)) >= 0:
        yield text[start:stop]
        start = stop
    yield text[start:]
