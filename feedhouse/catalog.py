"""Reading the input tables of a folder by name, and creating tables in the session's catalog."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``; columns are pruned by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names) -> None:
    """Expose tables of ``folder`` as temporary views named after them."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def create_table(rows: DataFrame, database: str, table: str, location: str) -> bool:
    """Create a catalog table with ``rows``, and its database if there is none; a table that exists stays as it is.

    The files lie below ``location``.  Returns whether the table is new.
    """
    spark, name = rows.sparkSession, f"`{database}`.`{table}`"
    escaped = location.rstrip("/").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{escaped}'")
    if spark.catalog.tableExists(name):
        return False
    rows.write.format("parquet").option("path", f"{location.rstrip('/')}/{table}").saveAsTable(name)
    return True


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows at hand as a table; goes through Arrow, so that no task has to unpack them in Python."""
    names = [column.strip().split(" ")[0] for column in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pa.table([pa.array(values) for values in zip(*rows)], names=names), schema)
