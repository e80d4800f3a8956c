"""All reports that are due at one run time, computed from one scan of the sales rows.

The scan sums the sales of every due period per region and category.  A
report's query works on the totals of its own period, so that a further report
costs no further scan.  All results are stored by one write, under the run's id;
a run that stopped later on goes on with the files that are not logged yet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.csvtext import csv_line, header_line
from feedhouse.functions.text import compact_timestamp
from feedhouse.operators import exports, reports, snapshots
from feedhouse.plans.reporting import LOGGED_ONCE, period_of
from feedhouse.plans.store import AppendTable

RESULT_SCHEMA = ("report_schema string, report_table string, report_start_date timestamp_ntz, report_end_date timestamp_ntz, "
                 "region string, product_category string, total_sales decimal(28,2), total_orders bigint, "
                 "report_run_id string, report_record_id bigint, inserted_on timestamp_ntz")
REPORT = ["report_schema", "report_table", "report_start_date", "report_end_date"]
VALUES = ["region", "product_category", "total_sales", "total_orders"]


@dataclass(frozen=True)
class DueReport:
    """A report with its own recipient, reporting period and query.

    ``query`` takes the period's totals (region, product_category, total_sales,
    total_orders) and returns the report's rows, with ``columns`` in the order
    of the exported file.
    """

    recipient: str
    table: str
    frequency: str
    query: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...] = tuple(VALUES)
    database: str = "PARTNER_REPORTS"
    enabled: bool = True


def totals_by(*groups: str) -> Callable[[DataFrame], DataFrame]:
    """A query that sums sales and orders by region, by category or by both."""
    return lambda totals: totals.groupBy(*groups).agg(
        F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"), F.sum("total_orders").alias("total_orders"))


def leading_regions(k: int) -> Callable[[DataFrame], DataFrame]:
    """A query for the categories of the ``k`` best-selling regions, equal ones included."""
    def query(totals: DataFrame) -> DataFrame:
        ranks = reports.rank_regions(reports.region_totals(totals))
        return reports.join_region_ranks(totals, ranks).where(F.col("region_rank") <= k)
    return query


def totals_of_periods(sales: DataFrame, periods: list[tuple[datetime, datetime]]) -> DataFrame:
    """Per region and category, a struct of totals for each period, named by its place in the list."""
    first, last = min(start for start, _ in periods), max(end for _, end in periods)
    # Valid times sort like their text, so this range reaches the Parquet scan.
    timed = sales.where(F.col("order_date").between(f"{first:%Y%m%d%H%M%S}", f"{last:%Y%m%d%H%M%S}")) \
        .withColumn("_time", compact_timestamp("order_date"))

    def totals(start: datetime, end: datetime):
        within = F.col("_time").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
        return F.struct(F.sum(F.when(within, F.col("sales_amount"))).cast("decimal(28,2)").alias("total_sales"),
                        F.count(F.when(within, F.col("order_id"))).alias("total_orders"), F.count_if(within).alias("rows"))

    return timed.groupBy("region", "product_category").agg(*[totals(*p).alias(f"_{i}") for i, p in enumerate(periods)])


def _declared(spark: SparkSession, due: list[tuple[DueReport, datetime, datetime]]) -> DataFrame:
    """One row per due report; there are as many as a run declares."""
    rows = [(r.recipient, r.table, start, end, r.database, ",".join(r.columns), header_line(r.columns),
             f"{r.recipient.lower()}/{r.table.lower()}/{r.recipient}_{r.table}_{start:%Y%m%d%H%M%S}_{end:%Y%m%d%H%M%S}.csv")
            for r, start, end in due]
    return F.broadcast(spark.createDataFrame(rows, "report_schema string, report_table string, report_start_date timestamp_ntz, "
                                             "report_end_date timestamp_ntz, report_database string, columns string, header string, "
                                             "file_name string"))


def _store(spark: SparkSession, sales: DataFrame, store: AppendTable, due: list[tuple[DueReport, datetime, datetime]],
           clock: datetime, run_id: str) -> None:
    """Compute the due reports whose period is not stored, and store them together."""
    there = {tuple(r) for r in store.read().join(_declared(spark, due), REPORT, "left_semi").select(*REPORT).distinct().collect()}
    missing = [(r, start, end) for r, start, end in due if (r.recipient, r.table, start, end) not in there]
    if not missing:
        return
    periods = sorted({(start, end) for _, start, end in missing})
    totals = totals_of_periods(sales, periods).persist()

    def result(report: DueReport, start: datetime, end: datetime) -> DataFrame:
        own = f"_{periods.index((start, end))}"
        rows = report.query(totals.where(F.col(f"{own}.rows") > 0).select("region", "product_category", f"{own}.total_sales", f"{own}.total_orders"))
        return rows.select(F.lit(report.recipient).alias("report_schema"), F.lit(report.table).alias("report_table"),
                           F.lit(start).cast("timestamp_ntz").alias("report_start_date"), F.lit(end).cast("timestamp_ntz").alias("report_end_date"),
                           *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in VALUES])

    rows = reduce(DataFrame.unionByName, [result(*m) for m in missing])
    numbered = snapshots.assign_record_ids(rows, snapshots.current_max_id(store.read()), ["report_schema", "report_table", "region", "product_category"])
    store.append(numbered.select(*REPORT, *VALUES, F.lit(run_id).alias("report_run_id"), "report_record_id",
                                 F.lit(clock).cast("timestamp_ntz").alias("inserted_on")))
    totals.unpersist()


def _export(spark: SparkSession, stored: DataFrame, log: AppendTable, archive_root: str, clock: datetime) -> None:
    """Write one file per stored report that has no log row yet, then log it."""
    logged = log.read().select("report_schema", "report_table", "report_run_id").distinct()
    rows = stored.join(logged, ["report_schema", "report_table", "report_run_id"], "left_anti").persist()
    files = rows.select("report_database", "report_schema", "report_table", "report_run_id", "file_name", "header").distinct().persist()
    if not files.isEmpty():
        layouts = [r.columns for r in rows.select(F.col("columns").alias("columns")).distinct().collect()]
        line = F.coalesce(*[F.when(F.col("columns") == c, csv_line(rows, c.split(","))) for c in layouts])
        ends = F.lit(exports.CRLF).alias("line_end")
        exports.write_documents(files.select("file_name", F.lit(0).alias("section"), F.col("header").alias("line"), ends).unionByName(
            rows.select("file_name", F.lit(1).alias("section"), line.alias("line"), ends)), archive_root)
        log.append_missing(files.select(
            "report_database", "report_schema", "report_table", "report_run_id",
            F.substring_index("file_name", "/", -1).alias("exported_file_name"), F.lit(clock).cast("timestamp_ntz").alias("exported_date"),
            *[F.lit(None).cast(t).alias(c) for c, t in (("submitted_date", "timestamp_ntz"), ("corrected_date", "timestamp_ntz"),
                                                        ("corrected_by", "string"))]), LOGGED_ONCE)
    files.unpersist()
    rows.unpersist()


def run_due_reports(spark: SparkSession, sales: DataFrame, store: AppendTable, log: AppendTable, archive_root: str,
                    declared: list[DueReport], clock: datetime, run_id: str) -> DataFrame:
    """Store, export and log all enabled reports due at ``clock``; return their stored rows.

    A period that is stored stays as it is, and a file that is logged is not
    written again.  A report without rows is neither stored nor exported, so a
    later run tries it again.
    """
    store.create(RESULT_SCHEMA)
    enabled = [r for r in declared if r.enabled]
    if not enabled:
        return spark.createDataFrame([], RESULT_SCHEMA)
    periods = {f: period_of(spark, clock, f) for f in {r.frequency for r in enabled}}
    due = [(r, *periods[r.frequency]) for r in enabled]
    _store(spark, sales, store, due, clock, run_id)
    stored = store.read().join(_declared(spark, due), REPORT)
    _export(spark, stored, log, archive_root, clock)
    return stored.select(*[c.split()[0] for c in RESULT_SCHEMA.split(", ")])
