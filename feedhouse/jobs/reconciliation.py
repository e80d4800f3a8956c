"""Jobs that check stored reports and the target table against the data behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.datasets import EVENT_FIELDS
from feedhouse.jobs.ingest import FAILED_CHECKS_SQL
from feedhouse.jobs.report_runs import SPEC
from feedhouse.operators import ledger as led
from feedhouse.operators import quality, reconciliation
from feedhouse.plans import ingest as plan
from feedhouse.plans.corrections import CORRECTIONS_SUFFIX
from feedhouse.plans.reporting import report_by_period


def stale_report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report rows that today's sales rows no longer give, and rows that are missing."""
    stored = read_table(spark, folder, "report_snapshots")
    periods = stored.select(*reconciliation.PERIOD).distinct()
    return reconciliation.changed_report_rows(stored, report_by_period(read_table(spark, folder, "order_facts"), periods, SPEC.top_k))


def reconcile_target(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of every loaded file that the target table lacks or holds with outdated values."""
    files = read_table(spark, folder, "file_ledger").where(F.col("loaded") & (F.col("stage_key") != led.EMPTY_SOURCE)) \
        .select("data_file", "data_modified").distinct()
    named = files.withColumns({"record_id": F.concat_ws("|", "data_file", F.col("data_modified").cast("string")), "sequence_number": F.lit(0)})
    passing = plan.staged_rows(plan.check_file_lines(plan.lines_of_files(read_table(spark, folder, "event_rows"), named)))
    lines = quality.declared_values(passing).join(named.drop("sequence_number"), "record_id")
    return reconciliation.unapplied_keys(files, lines, read_table(spark, folder, "event_store"), "example_id", EVENT_FIELDS)


def unsent_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report rows whose latest version is in no file that reached the recipient."""
    of_report = (F.upper("report_schema") == SPEC.recipient) & F.upper("report_table").isin(SPEC.table, SPEC.table + CORRECTIONS_SUFFIX)
    delivered = read_table(spark, folder, "export_log").where(F.col("submitted_date").isNotNull() & of_report)
    return reconciliation.unsent_rows(read_table(spark, folder, "report_snapshots"), delivered, CORRECTIONS_SUFFIX)


def extract_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of time that no loaded extract of a dataset covers, with the files that wait to fill them."""
    files = read_table(spark, folder, "file_ledger").withColumn("target_table", F.upper("target_table"))
    return reconciliation.uncovered_spans(files, ["provider", "target_table"])


UNSENT_REPORT_ROWS_SQL = """
  WITH d AS (SELECT DISTINCT upper(report_table) AS t, report_run_id, exported_date FROM export_log
             WHERE submitted_date IS NOT NULL AND upper(report_schema) = 'RCP_ALDER'
               AND upper(report_table) IN ('TOP_REGIONS_HOURLY', 'TOP_REGIONS_HOURLY_CORRECTIONS')),
  f AS (SELECT r.report_start_date, r.report_end_date, d.exported_date FROM d JOIN report_snapshots r USING (report_run_id) WHERE t = 'TOP_REGIONS_HOURLY'),
  s AS (SELECT r.*, EXISTS (SELECT 1 FROM d WHERE t <> 'TOP_REGIONS_HOURLY' AND d.report_run_id = r.report_run_id AND r.inserted_on <= d.exported_date)
          OR EXISTS (SELECT 1 FROM f WHERE f.report_start_date = r.report_start_date AND f.report_end_date = r.report_end_date
                     AND r.inserted_on <= f.exported_date) AS sent FROM report_snapshots r),
  n AS (SELECT *, bool_or(sent) OVER (PARTITION BY report_start_date, report_end_date, report_record_id) AS sent_before,
          row_number() OVER (PARTITION BY report_start_date, report_end_date, report_record_id ORDER BY inserted_on DESC, report_run_id DESC) AS place FROM s)
  SELECT report_start_date, report_end_date, report_record_id, report_run_id, inserted_on, total_sales, sent_before FROM n WHERE place = 1 AND NOT sent"""
EXTRACT_GAPS_SQL = """
  WITH s AS (SELECT provider, upper(target_table) AS target_table, extract_begin AS b, extract_end AS e, coalesce(loaded, false) AS l, data_file
             FROM file_ledger WHERE extract_end > extract_begin),
  ends AS (SELECT DISTINCT provider, target_table, e FROM s x WHERE l AND NOT EXISTS (
             SELECT 1 FROM s y WHERE y.l AND y.provider = x.provider AND y.target_table = x.target_table AND y.b <= x.e AND y.e > x.e)),
  g AS (SELECT provider, target_table, ends.e AS gap_start, min(b) AS gap_end FROM ends JOIN s USING (provider, target_table)
        WHERE l AND b > ends.e GROUP BY ALL)
  SELECT *, (SELECT count(DISTINCT data_file) FROM s WHERE NOT l AND s.provider = g.provider AND s.target_table = g.target_table
             AND b < gap_end AND e > gap_start) AS waiting_files FROM g"""
STALE_REPORT_PERIODS_SQL = """
  WITH p AS (SELECT DISTINCT report_start_date AS s, report_end_date AS e FROM report_snapshots),
  o AS (SELECT *, try_strptime(order_date, '%Y%m%d%H%M%S') AS ts FROM order_facts WHERE regexp_full_match(order_date, '[0-9]{14}')),
  c AS (SELECT s, e, region, product_category, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS total_sales, count(order_id) AS total_orders
        FROM p JOIN o ON ts BETWEEN s AND e GROUP BY ALL),
  k AS (SELECT s, e, region, rank() OVER (PARTITION BY s, e ORDER BY sum(total_sales) DESC NULLS LAST) AS region_rank FROM c GROUP BY s, e, region),
  f AS (SELECT c.*, region_rank FROM c JOIN k USING (s, e, region) WHERE region_rank <= 5),
  r AS (SELECT * FROM report_snapshots QUALIFY row_number() OVER (PARTITION BY report_start_date, report_end_date, region, product_category
          ORDER BY inserted_on DESC, report_record_id DESC, report_run_id DESC) = 1)
  SELECT coalesce(r.report_start_date, f.s) AS report_start_date, coalesce(r.report_end_date, f.e) AS report_end_date,
    coalesce(r.region, f.region) AS region, coalesce(r.product_category, f.product_category) AS product_category,
    CASE WHEN r.report_record_id IS NULL THEN 'MISSING' WHEN f.s IS NULL THEN 'OBSOLETE' ELSE 'CHANGED' END AS change,
    r.total_sales AS stored_sales, f.total_sales AS fresh_sales, r.total_orders AS stored_orders, f.total_orders AS fresh_orders
  FROM r FULL JOIN f ON r.report_start_date = f.s AND r.report_end_date = f.e AND r.region IS NOT DISTINCT FROM f.region
    AND r.product_category IS NOT DISTINCT FROM f.product_category
  WHERE r.report_record_id IS NULL OR f.s IS NULL OR r.total_sales IS DISTINCT FROM f.total_sales
    OR r.total_orders IS DISTINCT FROM f.total_orders OR r.region_rank IS DISTINCT FROM f.region_rank"""
_TOKENS = "('None', 'nan', 'NaN', 'nat', 'NaT', '')"
_TEXT = {c: f"CASE WHEN {c} NOT IN {_TOKENS} THEN {c} END" for c in ("event_category", "event_text", "account_ref")}
RECONCILE_TARGET_SQL = f"""
  WITH files AS (SELECT DISTINCT data_file, data_modified FROM file_ledger WHERE loaded AND stage_key <> 'Empty Source'),
  kept AS (SELECT data_file, data_modified, min(line_number) AS line_number, arg_min(field_count, line_number) AS field_count,
             {', '.join(f"NULLIF({c}, '') AS {c}" for c in EVENT_FIELDS)}
           FROM files JOIN event_rows ON file_name = data_file AND date_trunc('second', file_modified) = data_modified AND line_number > 1
           GROUP BY data_file, data_modified, file_modified, {', '.join(f"NULLIF({c}, '')" for c in EVENT_FIELDS)}),
  rows AS (SELECT data_file, data_modified, line_number,
             CASE WHEN regexp_full_match(trim(example_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(example_id) AS BIGINT) END AS example_id,
             {', '.join(f"{sql} AS {c}" for c, sql in _TEXT.items())}, TRY_CAST(trim(amount) AS DECIMAL(18,2)) AS amount,
             try_strptime(event_time, '%Y%m%d%H%M%S') AS event_time
           FROM kept WHERE field_count = 6 AND len({FAILED_CHECKS_SQL}) = 0),
  keyed AS (SELECT * FROM rows WHERE example_id IS NOT NULL),
  last AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY example_id
             ORDER BY data_modified DESC, data_file DESC, line_number DESC) = 1),
  bad AS (SELECT data_file, data_modified, count(*) AS n FROM last l
          WHERE EXISTS (SELECT 1 FROM event_store t WHERE t.example_id = l.example_id) AND NOT EXISTS (
            SELECT 1 FROM event_store t WHERE t.example_id = l.example_id
              AND {' AND '.join(f't.{c} IS NOT DISTINCT FROM l.{c}' for c in EVENT_FIELDS[1:])}) GROUP BY ALL),
  counts AS (SELECT data_file, data_modified, count(DISTINCT k.example_id) AS keys,
               count(DISTINCT k.example_id) FILTER (t.example_id IS NULL) AS missing
             FROM keyed k LEFT JOIN (SELECT DISTINCT example_id FROM event_store) t ON t.example_id = k.example_id GROUP BY ALL)
  SELECT f.data_file, f.data_modified, coalesce(keys, 0) AS keys, coalesce(missing, 0) AS missing_keys, coalesce(n, 0) AS outdated_keys
  FROM files f LEFT JOIN counts USING (data_file, data_modified) LEFT JOIN bad USING (data_file, data_modified)"""
