"""Reading members of many tar archives as one table.

Archives are listed with Spark's ``binaryFile`` source and opened on the
executors; each matching member is decoded and parsed with Python's csv
module there, so no archive passes through the driver.
"""

from __future__ import annotations

import csv
import gzip
import io
import tarfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ROWS_PER_BATCH = 50_000


def _member_rows(prefix: str, suffix: str, columns: list[str], sep: str, skip: int):
    """Parse matching members; rows leave the task in bounded batches."""
    out_cols = ["archive", "member", *columns]

    def parse(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                archive = path.rsplit("/", 1)[-1]
                with tarfile.open(fileobj=io.BytesIO(content)) as tar:
                    for info in tar.getmembers():
                        name = info.name.rsplit("/", 1)[-1]
                        plain = name[:-3] if name.endswith(".gz") else name
                        if not (info.isfile() and plain.startswith(prefix) and plain.endswith(suffix)):
                            continue
                        stream = tar.extractfile(info)
                        if name.endswith(".gz"):
                            stream = gzip.GzipFile(fileobj=stream)
                        text = io.TextIOWrapper(stream, encoding="utf-8", newline="")
                        reader = csv.reader(text, delimiter=sep)
                        for i, rec in enumerate(reader):
                            if i < skip:
                                continue
                            values = [v if v != "" else None for v in rec[:len(columns)]]
                            values += [None] * (len(columns) - len(values))
                            rows.append([archive, plain, *values])
                            if len(rows) >= ROWS_PER_BATCH:
                                yield pd.DataFrame(rows, columns=out_cols, dtype=object)
                                rows = []
            yield pd.DataFrame(rows, columns=out_cols, dtype=object)
    return parse


def read_tar_members(spark: SparkSession, paths, columns: list[str], prefix: str = "", suffix: str = "",
                     sep: str = ",", skip: int = 1) -> DataFrame:
    """Every member whose name (without .gz) starts with ``prefix`` and ends with ``suffix``."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    schema = "archive string, member string, " + ", ".join(f"{c} string" for c in columns)
    return files.mapInPandas(_member_rows(prefix, suffix, columns, sep, skip), schema)


def read_tar_members_by_prefix(spark: SparkSession, paths, columns: list[str], prefixes: DataFrame,
                               suffix: str = ".csv", sep: str = ",", skip: int = 1) -> DataFrame:
    """Members matching any prefix of a table (one prefix per row), joined exactly."""
    everything = read_tar_members(spark, paths, columns, "", suffix, sep, skip)
    p = prefixes.select(F.col(prefixes.columns[0]).alias("_prefix")).distinct()
    stems = everything.withColumn("_stem", F.regexp_extract("member", r"^(.*)_data_", 1))
    # There are few prefixes, and all rows of one would otherwise meet in one task.
    return stems.join(F.broadcast(p), stems["_stem"] == p["_prefix"], "left_semi").drop("_stem")
