"""Report runs: bind and run a report, keep one snapshot per period, export it.

A run computes its period from the run clock once, skips a period that is
already stored, appends the report rows with fresh record ids and audit
columns, and exports the period's latest rows as the recipient's file with a
row in the export log.  A backfill derives every missed period of a date
range and computes all of them in one job, with the period as a grouping key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.functions.periods import period_for
from feedhouse.functions.text import compact_timestamp
from feedhouse.operators import exports, reports, snapshots
from feedhouse.plans.store import AppendTable
from feedhouse.sources import fs

SNAPSHOT_SCHEMA = ("region string, product_category string, total_sales decimal(28,2), total_orders bigint, "
                   "region_rank bigint, report_run_id string, report_record_id bigint, "
                   "report_start_date timestamp_ntz, report_end_date timestamp_ntz, inserted_on timestamp_ntz, "
                   "source_data string, updated_on timestamp_ntz, updated_by string")
#: What tells one export of a file from another in the log.
LOGGED_ONCE = ["report_run_id", "exported_file_name", "exported_date"]
EXPORT_LOG_SCHEMA = ("report_database string, report_schema string, report_table string, report_run_id string, "
                     "exported_file_name string, exported_date timestamp_ntz, submitted_date timestamp_ntz, "
                     "corrected_date timestamp_ntz, corrected_by string")

# The flagship report in Spark SQL: each region carries its categories while it
# is ranked.  Tokens are bound as parameters, never spliced into the text:
# :report_start, :report_end, :report_run_id, :topk.
TOP_REGIONS_TEMPLATE = """
SELECT region, category.product_category, category.total_sales, category.total_orders, region_rank,
       :report_run_id AS report_run_id
FROM (
  SELECT region, categories, CAST(RANK() OVER (ORDER BY region_sales DESC NULLS LAST) AS BIGINT) AS region_rank
  FROM (
    SELECT region, SUM(total_sales) AS region_sales,
           collect_list(named_struct('product_category', product_category, 'total_sales', total_sales,
                                     'total_orders', total_orders)) AS categories
    FROM (
      SELECT region, product_category, CAST(SUM(sales_amount) AS DECIMAL(28,2)) AS total_sales,
             COUNT(order_id) AS total_orders
      FROM order_facts
      WHERE length(order_date) = 14 AND try_to_timestamp(order_date, 'yyyyMMddHHmmss') IS NOT NULL
        AND order_date BETWEEN date_format(CAST(:report_start AS TIMESTAMP_NTZ), 'yyyyMMddHHmmss')
                           AND date_format(CAST(:report_end AS TIMESTAMP_NTZ), 'yyyyMMddHHmmss')
      GROUP BY region, product_category)
    GROUP BY region))
LATERAL VIEW explode(categories) AS category
WHERE region_rank <= :topk AND region IS NOT NULL
"""


@dataclass(frozen=True)
class ReportSpec:
    """A recurring partner report."""

    database: str = "PARTNER_REPORTS"
    recipient: str = "RCP_ALDER"
    table: str = "TOP_REGIONS_HOURLY"
    file_stem: str = "RCP_ALDER_Top_Regions"
    frequency: str = "hour"
    top_k: int = 5
    columns: tuple[str, ...] = ("region", "product_category", "total_sales", "total_orders", "region_rank")
    enabled: bool = True
    tokens: dict = field(default_factory=dict)

    def archive_folder(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.recipient.lower()}/{self.table.lower()}"


def run_template(spark: SparkSession, template: str, builtins: dict, custom: dict | None = None) -> DataFrame:
    """Run a report query with bound tokens; built-in tokens win over custom ones."""
    args = {k.lower(): v for k, v in (custom or {}).items()}
    args.update({k.lower(): v for k, v in builtins.items()})
    return spark.sql(template, args=args)


def run_statements(spark: SparkSession, statements: list[str], args: dict) -> DataFrame:
    """Run statements in order with bound values; return the last one's result."""
    result = None
    for text in statements:
        used = {k: v for k, v in args.items() if f":{k}" in text}
        result = spark.sql(text, args=used)
    return result


def period_of(spark: SparkSession, clock: datetime, frequency: str) -> tuple[datetime, datetime]:
    """The (start, end) period a run at ``clock`` reports on."""
    p = spark.range(1).select(period_for(F.lit(clock).cast("timestamp_ntz"), frequency).alias("p")).first().p
    return p.period_start, p.period_end


def stored_period_rows(snaps: DataFrame, start, end) -> DataFrame:
    return snapshots.period_rows(snaps, start, end)


def extract_snapshot_once(spark: SparkSession, sales: DataFrame, store: AppendTable, spec: ReportSpec,
                          clock: datetime, run_id: str) -> DataFrame:
    """Append the report for the period due at ``clock`` unless it is stored.

    Returns the appended rows; an empty result appends nothing, so a later
    run tries the period again.
    """
    store.create(SNAPSHOT_SCHEMA)
    start, end = period_of(spark, clock, spec.frequency)
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    if not spec.enabled:
        return empty
    if stored_period_rows(store.read(), start, end).limit(1).count() > 0:
        return empty
    rows = reports.top_regions(sales, start, end, spec.top_k)
    rows = rows.persist()
    if rows.limit(1).count() == 0:
        return empty
    base = snapshots.current_max_id(store.read())
    stamped = snapshots.assign_record_ids(rows, base, ["region", "product_category"]).select(
        *reports.REPORT_COLUMNS, F.lit(run_id).alias("report_run_id"), "report_record_id",
        F.lit(start).cast("timestamp_ntz").alias("report_start_date"),
        F.lit(end).cast("timestamp_ntz").alias("report_end_date"),
        F.lit(clock).cast("timestamp_ntz").alias("inserted_on"),
        F.lit(spec.table).alias("source_data"),
        F.lit(None).cast("timestamp_ntz").alias("updated_on"),
        F.lit(None).cast("string").alias("updated_by"))
    store.append(stamped)
    return stored_period_rows(store.read(), start, end).where(F.col("report_run_id") == run_id)


def export_file_name(spec: ReportSpec, clock: datetime, restatement: bool = False) -> str:
    name = f"{spec.file_stem}_{clock:%Y%m%d%H%M%S}.csv"
    if restatement:
        stem, _, ext = name.rpartition(".")
        name = f"{stem}_RESTATE.{ext}"
    return name


def export_period(spark: SparkSession, snaps: DataFrame, log: AppendTable | None, archive_root: str | None,
                  spec: ReportSpec, start, end, clock: datetime, restatement: bool = False) -> DataFrame:
    """Export the period's latest row per record as CSV; archive and log it.

    A retry with the same clock keeps a file that is already archived and logs
    it once.  Returns ``(file_name, line)`` rows in file order.
    """
    rows = snapshots.latest_per_record(stored_period_rows(snaps, start, end))
    name = export_file_name(spec, clock, restatement)
    doc = exports.csv_document(rows, list(spec.columns))
    if archive_root is not None:
        # One period's report is bounded by its regions and categories: one file.
        folder = spec.archive_folder(archive_root)
        if not fs.exists(spark, f"{folder}/{name}"):
            exports.write_documents(doc.withColumn("file_name", F.lit(name)), folder)
    if log is not None:
        log.append_missing(snapshots.latest_extraction(stored_period_rows(snaps, start, end)).select(
            F.lit(spec.database).alias("report_database"), F.lit(spec.recipient).alias("report_schema"),
            F.lit(spec.table).alias("report_table"), "report_run_id",
            F.lit(name).alias("exported_file_name"), F.lit(clock).cast("timestamp_ntz").alias("exported_date"),
            F.lit(None).cast("timestamp_ntz").alias("submitted_date"),
            F.lit(None).cast("timestamp_ntz").alias("corrected_date"),
            F.lit(None).cast("string").alias("corrected_by")), LOGGED_ONCE)
    return exports.lines_of(doc).select(F.lit(name).alias("file_name"), "line")


def hourly_report_run(spark: SparkSession, sales: DataFrame, store: AppendTable, log: AppendTable,
                      archive_root: str, spec: ReportSpec, clock: datetime, run_id: str) -> DataFrame:
    """Period → extract once → export → log; returns the export-log row written."""
    out_schema = ("report_database string, report_schema string, report_table string, report_run_id string, "
                  "exported_file_name string, exported_date timestamp_ntz, rows_exported bigint")
    if not spec.enabled:
        return spark.createDataFrame([], out_schema)
    start, end = period_of(spark, clock, spec.frequency)
    extract_snapshot_once(spark, sales, store, spec, clock, run_id)
    snaps = store.read()
    period = snapshots.latest_per_record(stored_period_rows(snaps, start, end)).persist()
    n = period.count()
    if n == 0:
        return spark.createDataFrame([], out_schema)
    export_period(spark, snaps, log, archive_root, spec, start, end, clock)
    name = export_file_name(spec, clock)
    return (log.read().where((F.col("exported_file_name") == name)
                             & (F.col("exported_date") == F.lit(clock).cast("timestamp_ntz")))
            .select("report_database", "report_schema", "report_table", "report_run_id", "exported_file_name",
                    "exported_date", F.lit(n).cast("bigint").alias("rows_exported")))


def run_times(spark: SparkSession, first_day: date, last_day: date, first_hour: int = 8, last_hour: int = 20,
              minute: int = 15) -> DataFrame:
    """The scheduled run clocks (hourly, first_hour to last_hour) of each day in the range."""
    first = datetime(first_day.year, first_day.month, first_day.day, first_hour, minute)
    last = datetime(last_day.year, last_day.month, last_day.day, last_hour, minute)
    every_hour = F.sequence(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"),
                            F.expr("INTERVAL 1 HOUR"))
    return (spark.range(1).select(F.explode(every_hour).alias("run_time"))
            .where(F.hour("run_time").between(first_hour, last_hour)))


def report_by_period(sales: DataFrame, periods: DataFrame, k: int, bounds=None) -> DataFrame:
    """The top-k report of many periods at once.

    Periods are bounded spans, so each is expanded into the hours it covers
    and sales rows meet their period through an equi-join on the hour,
    followed by the exact range test; regions are ranked per period.
    """
    hours = periods.select(
        "report_start_date", "report_end_date",
        F.explode(F.sequence(F.date_trunc("hour", "report_start_date").cast("timestamp_ntz"),
                             F.date_trunc("hour", "report_end_date").cast("timestamp_ntz"),
                             F.expr("INTERVAL 1 HOUR"))).alias("_hour"))
    ts = compact_timestamp("order_date")
    if bounds is not None:
        # Valid compact texts sort like their times: a text range on the
        # overall span reaches the Parquet scan.
        lo, hi = bounds
        sales = sales.where((F.col("order_date") >= f"{lo:%Y%m%d%H%M%S}")
                            & (F.col("order_date") <= f"{hi:%Y%m%d%H%M%S}"))
    timed = sales.withColumn("_ts", ts).where(F.col("_ts").isNotNull()) \
        .withColumn("_hour", F.date_trunc("hour", "_ts").cast("timestamp_ntz"))
    matched = timed.join(hours, "_hour").where(
        F.col("_ts").between(F.col("report_start_date"), F.col("report_end_date")))
    key = ["report_start_date", "report_end_date"]
    cats = (matched.groupBy(*key, "region", "product_category")
            .agg(F.sum("sales_amount").cast("decimal(28,2)").alias("total_sales"),
                 F.count("order_id").alias("total_orders")))
    regions = cats.groupBy(*key, "region").agg(F.sum("total_sales").alias("_region_total"))
    ranked = regions.withColumn("region_rank", F.rank().over(
        Window.partitionBy(*key).orderBy(F.desc_nulls_last("_region_total"))).cast("bigint"))
    return (cats.join(ranked.select(*key, "region", "region_rank"), [*key, "region"])
            .where(F.col("region_rank") <= k))


def backfill(spark: SparkSession, sales: DataFrame, store: AppendTable, spec: ReportSpec, first_day: date,
             last_day: date, run_prefix: str, clock: datetime) -> DataFrame:
    """Extract every missed period of the runs in [first_day, last_day] in one job."""
    store.create(SNAPSHOT_SCHEMA)
    p = period_for(F.col("run_time"), spec.frequency)
    periods = run_times(spark, first_day, last_day).select(
        p.period_start.alias("report_start_date"), p.period_end.alias("report_end_date")).distinct()
    missing = snapshots.missing_periods(periods, store.read()).persist()
    if missing.limit(1).count() == 0:
        return spark.createDataFrame([], "report_start_date timestamp_ntz, report_end_date timestamp_ntz, "
                                         "rows bigint, total_sales decimal(38,2)")
    span = missing.agg(F.min("report_start_date").alias("lo"), F.max("report_end_date").alias("hi")).first()
    rows = report_by_period(sales, F.broadcast(missing), spec.top_k, (span.lo, span.hi))
    base = snapshots.current_max_id(store.read())
    run_id = F.concat(F.lit(run_prefix + "-"), F.date_format("report_start_date", "yyyyMMddHHmmss"))
    stamped = snapshots.assign_record_ids(
        rows, base, ["report_start_date", "region", "product_category"]).select(
        *reports.REPORT_COLUMNS, run_id.alias("report_run_id"), "report_record_id", "report_start_date",
        "report_end_date", F.lit(clock).cast("timestamp_ntz").alias("inserted_on"),
        F.lit(spec.table).alias("source_data"), F.lit(None).cast("timestamp_ntz").alias("updated_on"),
        F.lit(None).cast("string").alias("updated_by"))
    store.append(stamped)
    appended = store.read().where(F.col("report_run_id").startswith(run_prefix + "-")) \
        .join(missing, ["report_start_date", "report_end_date"], "left_semi")
    return (appended.groupBy("report_start_date", "report_end_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_sales").cast("decimal(38,2)").alias("total_sales")))
