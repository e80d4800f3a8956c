"""Report-run jobs: templated SQL, snapshot extraction, exports and backfills.

Jobs that store rows write them under a fresh folder of the session's shared
checkpoint root; the tables of ``folder`` are read-only bases.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse.catalog import read_table, register_views
from feedhouse.jobs.reporting import PERIOD_END, PERIOD_START, TOP_REGIONS_REPORT_SQL
from feedhouse.jobs.snapshots import period_export_sql
from feedhouse.operators import snapshots
from feedhouse.plans import reporting as plan
from feedhouse.plans.destinations import export_destinations as export_to_all
from feedhouse.plans.due_reports import REPORT, VALUES, DueReport, leading_regions, totals_by
from feedhouse.plans.due_reports import run_due_reports as run_all_due
from feedhouse.plans.store import AppendTable
from feedhouse.session import new_work_dir

RUN_CLOCK = datetime(2024, 3, 5, 9, 15, 0)
EXPORT_CLOCK = datetime(2024, 12, 31, 12, 0, 0)
RUN_ID = "run-0001"
BACKFILL_FIRST = date(2024, 3, 1)
BACKFILL_LAST = date(2024, 3, 7)
SPEC = plan.ReportSpec()
DUE_CLOCK = datetime(2024, 7, 1, 8, 15, 0)
DUE_REPORTS = [
    DueReport("RCP_ALDER", "TOP_REGIONS_HOURLY", "hour", leading_regions(5)),
    DueReport("RCP_BIRCH", "ENROLL_WEEKLY", "week", totals_by("region"), ("region", "total_sales", "total_orders")),
    DueReport("RCP_CEDAR", "COPAY_MONTHLY", "month", totals_by("product_category"), ("product_category", "total_sales", "total_orders")),
    DueReport("RCP_DOGWOOD", "DISPENSE_QUARTERLY", "quarter", totals_by("region", "product_category")),
]


def _stores(spark, folder, label):
    work = new_work_dir(spark, label)
    snaps = AppendTable(spark, f"{work}/report_snapshots", read_table(spark, folder, "report_snapshots"),
                        plan.SNAPSHOT_SCHEMA)
    log = AppendTable(spark, f"{work}/export_log", read_table(spark, folder, "export_log"),
                      plan.EXPORT_LOG_SCHEMA)
    return work, snaps, log


def templated_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report run from its SQL template with bound tokens."""
    register_views(spark, folder, ["order_facts"])
    builtins = {"report_start": PERIOD_START.isoformat(sep=" "), "report_end": PERIOD_END.isoformat(sep=" "),
                "report_run_id": RUN_ID}
    # A custom token may not override a built-in one of the same name.
    custom = {"TOPK": 5, "report_start": "1900-01-01 00:00:00"}
    return plan.run_template(spark, plan.TOP_REGIONS_TEMPLATE, builtins, custom)


SQL_QUERY_STATEMENTS = [
    "CREATE OR REPLACE TEMPORARY VIEW region_sales AS SELECT * FROM order_facts WHERE region = :region",
    "SELECT COUNT(*) AS row_count, CAST(SUM(sales_amount) AS DECIMAL(28,2)) AS total_sales FROM region_sales",
]


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Statements run in order with a bound region; the last one's result."""
    register_views(spark, folder, ["order_facts"])
    return plan.run_statements(spark, SQL_QUERY_STATEMENTS, {"region": "Pell Coast"})


def extract_snapshot_once(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended for the hourly period due at 2024-03-05 09:15."""
    _, snaps, _ = _stores(spark, folder, "extract")
    rows = plan.extract_snapshot_once(spark, read_table(spark, folder, "order_facts"), snaps, SPEC,
                                      RUN_CLOCK, RUN_ID)
    return rows.select(*[c for c in rows.columns if c not in ("source_data", "updated_on", "updated_by")])


def hourly_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run at 2024-03-05 09:15: extract, export and log."""
    work, snaps, log = _stores(spark, folder, "hourly")
    return plan.hourly_report_run(spark, read_table(spark, folder, "order_facts"), snaps, log,
                                  f"{work}/archive", SPEC, RUN_CLOCK, RUN_ID)


def backfill_report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every missed hourly period of 2024-03-01 to 2024-03-07, extracted at once."""
    _, snaps, _ = _stores(spark, folder, "backfill")
    return plan.backfill(spark, read_table(spark, folder, "order_facts"), snaps, SPEC, BACKFILL_FIRST,
                         BACKFILL_LAST, "backfill", EXPORT_CLOCK)


def _earliest(snaps: DataFrame):
    return snapshots.earliest_period(snaps).first()


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines of the earliest stored period's export (latest row per record)."""
    work, snaps, log = _stores(spark, folder, "export")
    p = _earliest(snaps.read())
    return plan.export_period(spark, snaps.read(), log, f"{work}/archive", SPEC, p.report_start_date,
                              p.report_end_date, EXPORT_CLOCK)


def restatement_export(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines of the earliest stored period re-exported as a restatement."""
    work, snaps, log = _stores(spark, folder, "restate")
    p = _earliest(snaps.read())
    return plan.export_period(spark, snaps.read(), log, f"{work}/archive", SPEC, p.report_start_date,
                              p.report_end_date, EXPORT_CLOCK, restatement=True)


def export_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every text file that the stored periods give, for three text destinations; workbooks are written too."""
    work, snaps, log = _stores(spark, folder, "destinations")
    return export_to_all(snaps.read(), log, f"{work}/archive", SPEC, EXPORT_CLOCK)


def run_due_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the four reports due at 2024-07-01 08:15, stored, exported and logged in one run."""
    work = new_work_dir(spark, "due-reports")
    rows = run_all_due(spark, read_table(spark, folder, "order_facts"), AppendTable(spark, f"{work}/report_results"),
                       AppendTable(spark, f"{work}/export_log", schema=plan.EXPORT_LOG_SCHEMA), f"{work}/archive", DUE_REPORTS, DUE_CLOCK, RUN_ID)
    return rows.select(*REPORT, *VALUES)


SQL_QUERY_SQL = """
  SELECT count(*) AS row_count, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales
  FROM order_facts WHERE region = 'Pell Coast'"""
TEMPLATED_REPORT_SQL = f"SELECT *, 'run-0001' AS report_run_id FROM ({TOP_REGIONS_REPORT_SQL})"
BACKFILL_REPORT_PERIODS_SQL = """
  WITH runs AS (SELECT t FROM generate_series(TIMESTAMP '2024-03-01 08:15:00', TIMESTAMP '2024-03-07 20:15:00',
                                              INTERVAL 1 HOUR) g(t) WHERE hour(t) BETWEEN 8 AND 20),
  p AS (SELECT DISTINCT
          CASE WHEN hour(t) = 8 THEN CAST(CAST(t AS DATE) - 1 AS TIMESTAMP) + INTERVAL 19 HOUR
               ELSE date_trunc('hour', t - INTERVAL 2 HOUR) END AS s,
          CASE WHEN hour(t) = 8 THEN CAST(CAST(t AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR
               ELSE date_trunc('hour', t - INTERVAL 2 HOUR) + INTERVAL 1 HOUR END - INTERVAL 1 MICROSECOND AS e
        FROM runs),
  m AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM report_snapshots r
                                          WHERE r.report_start_date = p.s AND r.report_end_date = p.e)),
  o AS (SELECT *, try_strptime(order_date, '%Y%m%d%H%M%S') AS ts FROM order_facts
        WHERE regexp_full_match(order_date, '[0-9]{14}')),
  c AS (SELECT m.s, m.e, o.region, o.product_category, CAST(sum(o.sales_amount) AS DECIMAL(28,2)) AS total_sales
        FROM m JOIN o ON o.ts BETWEEN m.s AND m.e GROUP BY ALL),
  r AS (SELECT s, e, region, rank() OVER (PARTITION BY s, e ORDER BY sum(total_sales) DESC NULLS LAST) AS rk
        FROM c GROUP BY s, e, region)
  SELECT c.s AS report_start_date, c.e AS report_end_date, count(*) AS rows,
         CAST(sum(c.total_sales) AS DECIMAL(38,2)) AS total_sales
  FROM c JOIN r ON c.s = r.s AND c.e = r.e AND c.region = r.region WHERE r.rk <= 5 GROUP BY ALL"""
EXPORT_SNAPSHOT_SQL = period_export_sql("RCP_ALDER_Top_Regions_20241231120000.csv")
RESTATEMENT_EXPORT_SQL = period_export_sql("RCP_ALDER_Top_Regions_20241231120000_RESTATE.csv")
_FIELDS = ["region", "product_category", "CAST(total_sales AS VARCHAR)", "CAST(total_orders AS VARCHAR)", "CAST(region_rank AS VARCHAR)"]


def _quoted(sep: str) -> str:
    return f" || '{sep}' || ".join(
        f"CASE WHEN regexp_matches({c}, '[{sep}\"\\r\\n]') THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE coalesce({c}, '') END" for c in _FIELDS)


_PLAIN = " || '|' || ".join(f"coalesce({c}, '')" for c in _FIELDS)
EXPORT_DESTINATIONS_SQL = f"""
  WITH r AS (SELECT * FROM report_snapshots QUALIFY row_number() OVER (
               PARTITION BY report_start_date, report_end_date, report_record_id ORDER BY inserted_on DESC, report_run_id DESC) = 1),
  t AS (SELECT report_start_date AS s, report_end_date AS e, count(*) AS n, coalesce(sum(total_sales), 0) AS x FROM r GROUP BY ALL)
  SELECT 'CSV' AS destination, report_start_date, report_end_date, {_quoted(',')} AS line FROM r
  UNION ALL SELECT 'COUNTED', report_start_date, report_end_date, {_quoted('|')} FROM r
  UNION ALL SELECT 'TRAILER', report_start_date, report_end_date, {_PLAIN} FROM r
  UNION ALL SELECT 'CSV', s, e, 'region,product_category,total_sales,total_orders,region_rank' FROM t
  UNION ALL SELECT 'COUNTED', s, e, 'Records|' || n FROM t
  UNION ALL SELECT 'TRAILER', s, e, 'H2024123122' FROM t
  UNION ALL SELECT 'TRAILER', s, e, 'F' || lpad(CAST(n AS VARCHAR), 9, '0') || CASE WHEN x < 0 THEN '-' ELSE '+' END
    || lpad(CAST(abs(CAST(x AS DECIMAL(38,2))) AS VARCHAR), 14, '0') FROM t"""

RUN_DUE_REPORTS_SQL = """
  WITH o AS (SELECT region, product_category, sales_amount, order_id, try_strptime(order_date, '%Y%m%d%H%M%S') AS ts FROM order_facts
             WHERE regexp_full_match(order_date, '[0-9]{14}')),
  p(report_schema, report_table, s, e, by_region, by_category) AS (VALUES
    ('RCP_ALDER', 'TOP_REGIONS_HOURLY', TIMESTAMP '2024-06-30 19:00:00', TIMESTAMP '2024-07-01 06:59:59.999999', true, true),
    ('RCP_BIRCH', 'ENROLL_WEEKLY', TIMESTAMP '2024-06-24', TIMESTAMP '2024-06-30 23:59:59.999999', true, false),
    ('RCP_CEDAR', 'COPAY_MONTHLY', TIMESTAMP '2024-06-01', TIMESTAMP '2024-06-30 23:59:59.999999', false, true),
    ('RCP_DOGWOOD', 'DISPENSE_QUARTERLY', TIMESTAMP '2024-04-01', TIMESTAMP '2024-06-30 23:59:59.999999', true, true)),
  t AS (SELECT report_schema, report_table, s AS report_start_date, e AS report_end_date, CASE WHEN by_region THEN region END AS region,
          CASE WHEN by_category THEN product_category END AS product_category, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales,
          count(order_id) AS total_orders
        FROM p JOIN o ON ts BETWEEN s AND e GROUP BY ALL),
  k AS (SELECT region, rank() OVER (ORDER BY sum(total_sales) DESC NULLS LAST) AS place FROM t WHERE report_schema = 'RCP_ALDER' GROUP BY region)
  SELECT * FROM t WHERE report_schema <> 'RCP_ALDER' OR region IN (SELECT region FROM k WHERE place <= 5 AND region IS NOT NULL)"""
