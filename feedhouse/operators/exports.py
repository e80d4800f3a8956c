"""Partner export documents built as DataFrames of lines.

A document is a DataFrame of ``(section, line, line_end)``: leading records
(count line, header), the data, then trailers.  It is a union whose leading
and trailing parts each occupy a single partition and whose body keeps its
own partitioning, so partition order is file order: written as text, the
part files read in name order form the file, with no sort or shuffle of the
body and no task holding all of it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.csvtext import csv_line, header_line
from feedhouse.operators.reports import trailer_text
from feedhouse.sources.single_files import write_files

CRLF = "\r\n"
LF = "\n"


def _doc(section: int, line, end: str):
    return [F.lit(section).alias("section"), line.alias("line"), F.lit(end).alias("line_end")]


def csv_document(df: DataFrame, columns: list[str] | None = None, sep: str = ",", line_end: str = CRLF,
                 header: bool = True, record_count: bool = False) -> DataFrame:
    """Delimited export: optional ``Records|<n>`` line (LF), header, data lines."""
    columns = columns or df.columns
    spark = df.sparkSession
    parts = []
    if record_count:
        parts.append(df.agg(F.count(F.lit(1)).alias("n")).coalesce(1).select(
            *_doc(-1, F.concat(F.lit("Records|"), F.col("n").cast("string")), LF)))
    if header:
        parts.append(_single_line(spark, 0, header_line(columns, sep), line_end))
    parts.append(df.select(*_doc(1, csv_line(df, columns, sep), line_end)))
    return _stack(parts)


def _single_line(spark, section: int, text: str, end: str) -> DataFrame:
    return spark.range(0, 1, 1, numPartitions=1).select(*_doc(section, F.lit(text), end))


def _stack(parts: list[DataFrame]) -> DataFrame:
    """Union in order; the parts' partitions follow one another."""
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def header_trailer_document(df: DataFrame, detail_col: str, amount_col: str, run_date: date,
                            header_code: str = "22") -> DataFrame:
    """'H' + yyyyMMdd + code, the detail records, then the count/total trailer."""
    spark = df.sparkSession
    head = _single_line(spark, 0, f"H{run_date:%Y%m%d}{header_code}", LF)
    body = df.select(*_doc(1, F.coalesce(F.col(detail_col), F.lit("")), LF))
    totals = df.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.col(amount_col).cast("decimal(38,2)")), F.lit(0)).alias("t"))
    trail = totals.coalesce(1).select(*_doc(2, trailer_text(F.col("n"), F.col("t")), LF))
    return _stack([head, body, trail])


def _with_return(doc: DataFrame) -> Column:
    return F.concat(F.col("line"), F.when(F.col("line_end") == CRLF, F.lit("\r")).otherwise(F.lit("")))


def write_document(doc: DataFrame, path: str) -> None:
    """Write a document of any size as text in partition order; its part files, in name order, form the file."""
    doc.select(_with_return(doc).alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_documents(docs: DataFrame, root: str) -> list[str]:
    """Write many documents, each as one finished file named by ``file_name``; return the names."""
    return write_files(docs.select("file_name", "section", _with_return(docs).alias("value")), "file_name", root, "section",
                       kind="text", lineSep="\n")


def lines_of(doc: DataFrame) -> DataFrame:
    """The document's lines, without line ends, in file order (no sort needed)."""
    return doc.select("line")


def keyed_csv_documents(docs: DataFrame, rows: DataFrame, key: list[str], columns: list[str],
                        sep: str = ",", line_end: str = CRLF) -> DataFrame:
    """Many CSV files at once: one header per ``docs`` row, then its ``rows``.

    ``docs`` holds one row per file (so a file without rows still gets its
    header); the result keeps ``key`` beside each line.
    """
    heads = docs.select(*key, *_doc(0, F.lit(header_line(columns, sep)), line_end))
    body = rows.select(*key, *_doc(1, csv_line(rows, columns, sep), line_end))
    return heads.unionByName(body)
