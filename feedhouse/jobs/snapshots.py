"""Jobs over stored snapshots, exports and the export log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.jobs.reporting import PERIOD_END, PERIOD_START
from feedhouse.operators import exports, reports, snapshots
from feedhouse.session import new_work_dir
from feedhouse.sources.workbooks import write_workbooks

TRAILER_RUN_DATE = date(2024, 3, 5)
RECEIPT_DELAY = timedelta(minutes=10)
REPORT_RECIPIENT = "RCP_ALDER"
REPORT_NAME = "Top_Regions"


def snapshot_table(spark, folder) -> DataFrame:
    return read_table(spark, folder, "report_snapshots")


def period_already_extracted(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and runs per exact stored period."""
    return snapshots.period_counts(snapshot_table(spark, folder))


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows of the period of the smallest record id."""
    snap = snapshot_table(spark, folder)
    period = snap.agg(F.min_by(F.struct("report_start_date", "report_end_date"),
                               F.col("report_record_id")).alias("p")).select("p.*")
    return snap.join(period, ["report_start_date", "report_end_date"], "left_semi").select(*snap.columns)


def read_snapshot_run(snap: DataFrame, run_id: str) -> DataFrame:
    return snap.where(F.col("report_run_id") == run_id)


def number_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row numbers per stored run for review, in record-id order."""
    return snapshots.number_review_rows(snapshot_table(spark, folder))


def assign_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Unique record ids above the stored maximum for the March 2024 report rows."""
    sales = read_table(spark, folder, "order_facts")
    cats, ranks = reports.ranked_categories(sales, PERIOD_START, PERIOD_END)
    rows = reports.join_region_ranks(cats, ranks)
    base = snapshots.current_max_id(snapshot_table(spark, folder))
    return snapshots.assign_record_ids(rows, base, ["region", "product_category"]) \
        .select("region", "product_category", "report_record_id")


def project_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows without metadata columns, names upper-cased."""
    return snapshots.export_projection(snapshot_table(spark, folder))


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The whole target table as CSV lines (header first)."""
    return exports.lines_of(exports.csv_document(read_table(spark, folder, "event_store")))


def export_csv_counted(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table as CSV lines after a Records|<n> line."""
    return exports.lines_of(exports.csv_document(read_table(spark, folder, "order_facts"), record_count=True))


def header_trailer_input(sales: DataFrame) -> DataFrame:
    detail = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in
                                ("order_date", "region", "product_category")])
    return sales.select(detail.alias("DATAROW"), F.col("sales_amount").alias("GROSSAMOUNTPAID"))


def export_header_trailer(spark: SparkSession, folder: str) -> DataFrame:
    """Header record, one detail record per sales row, count/total trailer."""
    rows = header_trailer_input(read_table(spark, folder, "order_facts"))
    return exports.lines_of(exports.header_trailer_document(rows, "DATAROW", "GROSSAMOUNTPAID",
                                                            TRAILER_RUN_DATE))


def export_history(spark: SparkSession, folder: str, schema_prefix: str = "rcp_a",
                   table_part: str = "top_regions") -> DataFrame:
    """A report's exported files, newest first, one row per file name."""
    log = read_table(spark, folder, "export_log").where(
        F.lower("report_schema").startswith(schema_prefix.lower())
        & F.lower("report_table").contains(table_part.lower()))
    w = Window.partitionBy("exported_file_name").orderBy(
        F.desc("exported_date"), F.desc_nulls_last("submitted_date"), F.asc("report_run_id"))
    kept = log.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    ordered = snapshots.positions(kept, [F.desc("exported_date"), F.asc("exported_file_name")])
    return ordered.select("exported_file_name", "report_table", "report_run_id", "exported_date",
                          "submitted_date", "position")


def export_history_corrections(spark: SparkSession, folder: str, recipient: str = "RCP_ALDER") -> DataFrame:
    """A recipient's corrected files, newest first, one row per file name."""
    log = read_table(spark, folder, "export_log").where(
        (F.lower("report_schema") == recipient.lower()) & F.lower("report_table").endswith("_corrections"))
    latest = Window.partitionBy("exported_file_name").orderBy(
        *[F.desc_nulls_last(c) for c in ("exported_date", "submitted_date", "corrected_date")],
        *[F.asc_nulls_last(c) for c in ("report_run_id", "corrected_by", "report_table")])
    kept = log.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n")
    return snapshots.positions(kept, [F.desc("exported_date"), F.asc("exported_file_name")]).select(
        "exported_file_name", "report_table", "report_run_id", "exported_date", "submitted_date", "corrected_date",
        "corrected_by", "position")


def log_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The export log after stamping delivery receipts on undelivered runs."""
    log = read_table(spark, folder, "export_log")
    receipts = (log.where(F.col("submitted_date").isNull()).select("report_run_id").distinct()
                .join(log.groupBy("report_run_id").agg(F.max("exported_date").alias("_last")), "report_run_id")
                .select("report_run_id", (F.col("_last") + F.expr("INTERVAL 10 MINUTES")).alias("_receipt")))
    return stamp_receipts(log, receipts)


def stamp_receipts(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every row of a receipted run without a submission time takes the receipt time."""
    joined = log.join(receipts, "report_run_id", "left")
    return joined.select(*[
        F.coalesce(F.col("submitted_date"), F.col("_receipt")).alias(c) if c == "submitted_date" else F.col(c)
        for c in log.columns])


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows and stored report rows stacked by column name."""
    batch1 = read_table(spark, folder, "order_facts")
    batch2 = snapshot_table(spark, folder).select(
        "region", "product_category", F.col("total_sales").alias("sales_amount"), "report_run_id")
    out = batch1.withColumn("sales_amount", F.col("sales_amount").cast("decimal(28,2)")) \
        .unionByName(batch2, allowMissingColumns=True)
    return out.select("region", "product_category", "sales_amount", "order_id", "order_date", "report_run_id")


def export_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """One single-sheet workbook per stored period (latest row per record)."""
    latest = snapshots.latest_per_record(snapshot_table(spark, folder))
    columns = ["region", "product_category", "total_sales", "total_orders", "region_rank"]
    archive = f"{new_work_dir(spark, 'workbooks')}/{REPORT_RECIPIENT.lower()}/{REPORT_NAME.lower()}"
    name = F.concat(F.lit(f"{REPORT_RECIPIENT}_{REPORT_NAME}_"), F.date_format("report_start_date", "yyyyMMddHHmmss"))
    return write_workbooks(latest.withColumn("workbook", name), columns, "report_record_id", archive).drop("stem")


PERIOD_ALREADY_EXTRACTED_SQL = """
  SELECT report_start_date, report_end_date, count(*) AS stored_rows, count(DISTINCT report_run_id) AS runs
  FROM report_snapshots GROUP BY ALL"""
READ_SNAPSHOT_SQL = """
  SELECT s.* FROM report_snapshots s JOIN (
    SELECT arg_min(report_start_date, report_record_id) AS a, arg_min(report_end_date, report_record_id) AS b
    FROM report_snapshots) p ON s.report_start_date = p.a AND s.report_end_date = p.b"""
NUMBER_REVIEW_ROWS_SQL = """
  SELECT report_run_id, report_record_id,
    CAST(row_number() OVER (PARTITION BY report_run_id ORDER BY report_record_id, inserted_on, region,
      product_category, total_sales, total_orders, region_rank, report_start_date, report_end_date,
      source_data, updated_on, updated_by) AS INTEGER) AS row_number FROM report_snapshots"""
PROJECT_EXPORT_COLUMNS_SQL = """
  SELECT region AS REGION, product_category AS PRODUCT_CATEGORY, total_sales AS TOTAL_SALES,
         total_orders AS TOTAL_ORDERS, region_rank AS REGION_RANK FROM report_snapshots"""
EXPORT_HISTORY_SQL = """
  SELECT exported_file_name, report_table, report_run_id, exported_date, submitted_date,
         CAST(row_number() OVER (ORDER BY exported_date DESC, exported_file_name) AS INTEGER) AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY exported_file_name
                    ORDER BY exported_date DESC, submitted_date DESC NULLS LAST, report_run_id) AS n
        FROM export_log WHERE lower(report_schema) LIKE 'rcp\\_a%' ESCAPE '\\'
          AND lower(report_table) LIKE '%top\\_regions%' ESCAPE '\\') WHERE n = 1"""
EXPORT_HISTORY_CORRECTIONS_SQL = """
  SELECT exported_file_name, report_table, report_run_id, exported_date, submitted_date, corrected_date, corrected_by,
         CAST(row_number() OVER (ORDER BY exported_date DESC, exported_file_name) AS INTEGER) AS position
  FROM (SELECT * FROM export_log
        WHERE lower(report_schema) = 'rcp_alder' AND lower(report_table) LIKE '%\\_corrections' ESCAPE '\\'
        QUALIFY row_number() OVER (PARTITION BY exported_file_name
          ORDER BY exported_date DESC NULLS LAST, submitted_date DESC NULLS LAST, corrected_date DESC NULLS LAST,
                   report_run_id NULLS LAST, corrected_by NULLS LAST, report_table NULLS LAST) = 1)"""
LOG_EXPORTS_SQL = """
  SELECT l.report_database, l.report_schema, l.report_table, l.report_run_id, l.exported_file_name,
         l.exported_date, coalesce(l.submitted_date, r.receipt) AS submitted_date, l.corrected_date, l.corrected_by
  FROM export_log l LEFT JOIN (
    SELECT report_run_id, max(exported_date) + INTERVAL 10 MINUTE AS receipt FROM export_log
    GROUP BY report_run_id HAVING count(*) FILTER (WHERE submitted_date IS NULL) > 0) r
  ON l.report_run_id = r.report_run_id"""
UNION_BATCHES_SQL = """
  SELECT region, product_category, CAST(sales_amount AS DECIMAL(28,2)) AS sales_amount, order_id, order_date,
         CAST(NULL AS VARCHAR) AS report_run_id FROM order_facts
  UNION ALL
  SELECT region, product_category, total_sales, NULL, NULL, report_run_id FROM report_snapshots"""


def _q(expr: str) -> str:
    """DuckDB text of one CSV field: null empty, quoted when it holds , " CR or LF."""
    return (f"coalesce(CASE WHEN contains({expr}, ',') OR contains({expr}, '\"') OR contains({expr}, chr(13)) "
            f"OR contains({expr}, chr(10)) THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END, '')")


def _ts(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"


EXPORT_CSV_COUNTED_SQL = f"""
  SELECT 'Records|' || (SELECT count(*) FROM order_facts) AS line
  UNION ALL SELECT 'region,product_category,sales_amount,order_id,order_date'
  UNION ALL SELECT {_q('region')} || ',' || {_q('product_category')} || ',' || {_q('CAST(sales_amount AS VARCHAR)')}
    || ',' || {_q('CAST(order_id AS VARCHAR)')} || ',' || {_q('order_date')} FROM order_facts"""
EXPORT_HEADER_TRAILER_SQL = """
  SELECT 'H2024030522' AS line
  UNION ALL SELECT coalesce(order_date, '') || '|' || coalesce(region, '') || '|' || coalesce(product_category, '')
    FROM order_facts
  UNION ALL SELECT 'F' || lpad(CAST(count(*) AS VARCHAR), 9, '0')
    || CASE WHEN coalesce(sum(sales_amount), 0) < 0 THEN '-' ELSE '+' END
    || lpad(CAST(CAST(abs(coalesce(sum(sales_amount), 0)) AS DECIMAL(38,2)) AS VARCHAR), 14, '0') FROM order_facts"""
EXPORT_CSV_SQL = f"""
  SELECT 'example_id,event_category,event_text,account_ref,amount,event_time,inserted_on,source_data,updated_on,updated_by' AS line
  UNION ALL SELECT {_q('CAST(example_id AS VARCHAR)')} || ',' || {_q('event_category')} || ',' || {_q('event_text')}
    || ',' || {_q('account_ref')} || ',' || {_q('CAST(amount AS VARCHAR)')} || ',' || {_q(_ts('event_time'))}
    || ',' || {_q(_ts('inserted_on'))} || ',' || {_q('source_data')} || ',' || {_q(_ts('updated_on'))}
    || ',' || {_q('updated_by')} FROM event_store"""


def period_export_sql(name: str) -> str:
    return f"""
  WITH p AS (SELECT report_start_date AS s, report_end_date AS e FROM report_snapshots
             ORDER BY report_start_date, report_end_date LIMIT 1),
  r AS (SELECT * FROM report_snapshots JOIN p ON report_start_date = p.s AND report_end_date = p.e
        QUALIFY row_number() OVER (PARTITION BY report_record_id ORDER BY inserted_on DESC) = 1)
  SELECT '{name}' AS file_name, 'region,product_category,total_sales,total_orders,region_rank' AS line
  UNION ALL SELECT '{name}', {_q('region')} || ',' || {_q('product_category')} || ','
    || {_q('CAST(total_sales AS VARCHAR)')} || ',' || {_q('CAST(total_orders AS VARCHAR)')} || ','
    || {_q('CAST(region_rank AS VARCHAR)')} FROM r"""


def snapshot_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version of each report record, numbered in insertion order, for audits.

    A record's versions are its original row and any corrections appended
    later under the same record id; the latest version is the one exported.
    """
    snap = snapshot_table(spark, folder)
    w = Window.partitionBy("report_record_id").orderBy("inserted_on", "report_run_id")
    latest = Window.partitionBy("report_record_id")
    return snap.select(
        "report_record_id", "report_run_id", "inserted_on", "region", "product_category", "total_sales",
        F.row_number().over(w).alias("version"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(latest)).alias("is_latest"))


def export_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per recipient and report table: files exported, delivered, undelivered and delivery lag in minutes."""
    log = read_table(spark, folder, "export_log")
    lag = (F.unix_timestamp(F.col("submitted_date").cast("timestamp"))
           - F.unix_timestamp(F.col("exported_date").cast("timestamp"))) / 60.0
    return (log.groupBy("report_schema", F.upper("report_table").alias("report_table"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count("submitted_date").alias("delivered"),
                 F.count_if(F.col("submitted_date").isNull()).alias("undelivered"),
                 F.max(lag).alias("max_lag_minutes"),
                 F.avg(lag).alias("avg_lag_minutes")))


SNAPSHOT_RECORD_VERSIONS_SQL = """
  SELECT report_record_id, report_run_id, inserted_on, region, product_category, total_sales,
    row_number() OVER (PARTITION BY report_record_id ORDER BY inserted_on, report_run_id) AS version,
    row_number() OVER (PARTITION BY report_record_id ORDER BY inserted_on, report_run_id)
      = count(*) OVER (PARTITION BY report_record_id) AS is_latest
  FROM report_snapshots"""
EXPORT_DELIVERY_LAG_SQL = """
  SELECT report_schema, upper(report_table) AS report_table, count(*) AS files, count(submitted_date) AS delivered,
    count(*) FILTER (WHERE submitted_date IS NULL) AS undelivered,
    max(epoch(submitted_date) - epoch(exported_date)) / 60.0 AS max_lag_minutes,
    avg(epoch(submitted_date) - epoch(exported_date)) / 60.0 AS avg_lag_minutes
  FROM export_log GROUP BY ALL"""
