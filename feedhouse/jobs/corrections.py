"""Correction and lookup jobs: edits, decisions, approvals, ids and code maps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.operators import corrections as corr
from feedhouse.operators import lookups
from feedhouse.operators.snapshots import positions
from feedhouse.plans import corrections as flow
from feedhouse.plans import id_maps
from feedhouse.plans.reporting import SNAPSHOT_SCHEMA, EXPORT_LOG_SCHEMA, ReportSpec
from feedhouse.plans.store import AppendTable, VersionedTable
from feedhouse.session import new_work_dir

CONTACT_RECIPIENT = "RCP_ALDER"
CONTACT_LIST = "ALDER_OUTREACH"
CONTACT_CLOCK = datetime(2024, 12, 31, 12, 0, 0)
LISTED_RECIPIENTS = ["RCP_ALDER", "RCP_BIRCH", "RCP_CEDAR"]
CORRECTIONS_SUFFIX = "_CORRECTIONS"


def report_catalog(spark: SparkSession) -> DataFrame:
    """The known reports: database, recipient schema, table and frequency."""
    rows = [("PARTNER_REPORTS", "RCP_ALDER", "TOP_REGIONS_HOURLY", "hour")]
    for recipient in ("RCP_BIRCH", "RCP_CEDAR", "RCP_DOGWOOD", "RCP_ELM"):
        rows += [("PARTNER_REPORTS", recipient, "COPAY_MONTHLY", "month"),
                 ("PARTNER_REPORTS", recipient, "ENROLL_WEEKLY", "week"),
                 ("PARTNER_REPORTS", recipient, "DISPENSE_QUARTERLY", "quarter")]
    return spark.createDataFrame(rows, "report_database string, report_schema string, report_table string, "
                                       "frequency string")


def corrections_of(spark, folder) -> DataFrame:
    return corr.correction_rows(read_table(spark, folder, "correction_edits"),
                                read_table(spark, folder, "report_snapshots"))


CORRECTIONS_SCHEMA = ("request_id string, report_record_id bigint, region string, product_category string, "
                      "total_sales decimal(28,2), total_orders bigint, region_rank bigint, "
                      "report_start_date timestamp_ntz, report_end_date timestamp_ntz, corrected_file string, "
                      "corrected_by string, corrected_on timestamp_ntz")
SPEC = ReportSpec()
EXPORT_CLOCK = datetime(2024, 12, 31, 12, 0, 0)


def _correction_stores(spark, folder, label):
    work = new_work_dir(spark, label)
    corrections = VersionedTable(spark, f"{work}/corrections", spark.createDataFrame([], CORRECTIONS_SCHEMA))
    approvals = VersionedTable(spark, f"{work}/approval_requests",
                               corr.distinct_requests(read_table(spark, folder, "approval_requests")))
    snaps = AppendTable(spark, f"{work}/report_snapshots", read_table(spark, folder, "report_snapshots"),
                        SNAPSHOT_SCHEMA)
    log = AppendTable(spark, f"{work}/export_log", read_table(spark, folder, "export_log"), EXPORT_LOG_SCHEMA)
    return work, corrections, approvals, snaps, log


def submit_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Correction rows per request and record, stored, with a request opened per submission."""
    _, corrections, approvals, _, _ = _correction_stores(spark, folder, "submit")
    return flow.submit(spark, read_table(spark, folder, "correction_edits"),
                       read_table(spark, folder, "report_snapshots"), corrections, approvals, SPEC)


def decide_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Request states after the received decisions."""
    states = corr.decide(read_table(spark, folder, "approval_requests"),
                         read_table(spark, folder, "review_decisions"))
    return states.select("report_run_id", "approved_by", "approved_on", "completed_on", "deleted")


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows that approved corrections append (originals stay, applied once)."""
    _, _, approvals, snaps, _ = _correction_stores(spark, folder, "apply")
    flow.decide(approvals, read_table(spark, folder, "review_decisions"))
    return flow.apply(approvals, corrections_of(spark, folder), snaps, SPEC.table + flow.CORRECTIONS_SUFFIX)


def export_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines of a new file version per approved, uncompleted request; logged and completed."""
    work, _, approvals, _, log = _correction_stores(spark, folder, "export-corrections")
    return flow.export(spark, approvals, corrections_of(spark, folder), log, f"{work}/archive", SPEC,
                       EXPORT_CLOCK)


def correct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every correction request in one run of the whole correction job."""
    work, corrections, approvals, snaps, log = _correction_stores(spark, folder, "correct")
    return flow.correct_reports(spark, read_table(spark, folder, "correction_edits"), read_table(spark, folder, "review_decisions"),
                                corrections, approvals, snaps, log, f"{work}/archive", SPEC, EXPORT_CLOCK)


def approval_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Live correction requests, newest first, with their state."""
    req = corr.distinct_requests(read_table(spark, folder, "approval_requests")).where(~F.col("deleted"))
    out = req.withColumn("state", corr.request_state(req))
    out = positions(out, [F.desc("submitted_on"), F.asc("report_run_id")])
    return out.select("report_run_id", "original_filename", "submitted_by", "submitted_on",
                      "restatement_file", "state", "position")


def match_report_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Export-log rows of listed recipients with the frequency of their report."""
    log = read_table(spark, folder, "export_log").where(F.col("report_schema").isin(*LISTED_RECIPIENTS))
    base_table = F.when(F.col("report_table").endswith(CORRECTIONS_SUFFIX),
                        F.expr(f"substring(report_table, 1, length(report_table) - {len(CORRECTIONS_SUFFIX)})")) \
        .otherwise(F.col("report_table"))
    keyed = log.withColumn("_table", base_table)
    catalog = report_catalog(spark).withColumnRenamed("report_table", "_table")
    return keyed.join(F.broadcast(catalog), ["report_database", "report_schema", "_table"]).select(
        "report_schema", "report_table", "report_run_id", "exported_file_name", "frequency")


def lookup_obfuscated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """RCP_B* rows whose original id is one of the ORDER ids."""
    ids = read_table(spark, folder, "id_map")
    wanted = ids.where((F.col("id_type") == "ORDER") & F.col("original_id").isNotNull()) \
        .select("original_id").distinct()
    return lookups.lookup_ids(ids, "rcp_b", original_ids=wanted).select(
        "recipient_id", "id_type", "obfuscated_id", "original_id")


def obfuscate_new_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Obfuscated ids of all known ids and all orders for every recipient; new ones are added to the map."""
    table = AppendTable(spark, f"{new_work_dir(spark, 'id-map')}/id_map", read_table(spark, folder, "id_map"))
    orders = read_table(spark, folder, "order_facts").select(F.lit("ORDER").alias("id_type"), F.col("order_id").cast("string").alias("original_id"))
    return id_maps.obfuscate_new_ids(table, orders)


def contact_persons(ids: DataFrame, recipient: str) -> DataFrame:
    return (ids.where((F.col("id_type") == "MEMBER") & (F.upper(F.trim("recipient_id")) == recipient)
                      & F.col("original_id").isNotNull())
            .select(F.col("original_id").alias("person_id")).distinct())


CONTACT_HISTORY_SCHEMA = ("person_id string, referral_id string, order_id string, item_number string, "
                          "list_name string, date_added timestamp_ntz")


def export_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Contact-list CSV lines (header person_id), written, with history recorded."""
    work = new_work_dir(spark, "contacts")
    persons = contact_persons(read_table(spark, folder, "id_map"), CONTACT_RECIPIENT)
    history = AppendTable(spark, f"{work}/contact_history", None, CONTACT_HISTORY_SCHEMA)
    return flow.export_contact_list(persons, f"{work}/{CONTACT_LIST.lower()}.csv", history, CONTACT_LIST,
                                    CONTACT_CLOCK)


def code_map(ids: DataFrame) -> DataFrame:
    return (ids.where(F.col("id_type") == "RX")
            .select(F.upper(F.trim("recipient_id")).alias("manufacturer"),
                    F.col("obfuscated_id").alias("product_code")).distinct())


def edit_code_map(spark: SparkSession, folder: str) -> DataFrame:
    """The saved product-code map after removals (codes ending 0) and REFERRAL additions."""
    ids = read_table(spark, folder, "id_map")
    table = VersionedTable(spark, f"{new_work_dir(spark, 'code-map')}/code_map", code_map(ids))
    current = table.read()
    removals = current.where(F.col("product_code").endswith("0"))
    additions = ids.where(F.col("id_type") == "REFERRAL").select(
        F.upper(F.trim("recipient_id")).alias("manufacturer"), F.col("obfuscated_id").alias("product_code"))
    table.replace(lookups.apply_map_edits(current, removals, additions, ["manufacturer", "product_code"]))
    return table.read()


DECIDE_APPROVALS_SQL = """
  WITH d AS (SELECT *, upper(trim(decision)) AS k FROM review_decisions
             WHERE upper(trim(decision)) IN ('APPROVE', 'REJECT', 'COMPLETE')),
  r AS (SELECT DISTINCT ON (report_run_id) * FROM approval_requests),
  a AS (SELECT report_run_id, arg_max(decided_by, (decided_at, decision_id)) AS by,
               max(decided_at) AS at_ FROM d WHERE k = 'APPROVE' GROUP BY 1),
  a2 AS (SELECT report_run_id, arg_max(decided_at, (decided_at, decision_id)) AS at2 FROM d WHERE k = 'APPROVE' GROUP BY 1),
  t AS (SELECT report_run_id, submitted_on, count(*) FILTER (WHERE k = 'REJECT') AS rej,
               arg_max(decided_at, (decided_at, decision_id)) FILTER (WHERE k = 'COMPLETE') AS done
        FROM d WHERE k <> 'APPROVE' GROUP BY 1, 2)
  SELECT r.report_run_id, CASE WHEN a.report_run_id IS NOT NULL THEN a.by ELSE r.approved_by END AS approved_by,
         CASE WHEN a.report_run_id IS NOT NULL THEN a2.at2 ELSE r.approved_on END AS approved_on,
         coalesce(t.done, r.completed_on) AS completed_on, r.deleted OR coalesce(t.rej > 0, false) AS deleted
  FROM r LEFT JOIN a USING (report_run_id) LEFT JOIN a2 USING (report_run_id)
  LEFT JOIN t ON t.report_run_id = r.report_run_id AND t.submitted_on = r.submitted_on"""
APPROVAL_QUEUE_SQL = """
  SELECT report_run_id, original_filename, submitted_by, submitted_on, restatement_file,
         CASE WHEN completed_on IS NOT NULL THEN 'COMPLETED' WHEN approved_on IS NOT NULL THEN 'APPROVED'
              ELSE 'WAITING' END AS state,
         CAST(row_number() OVER (ORDER BY submitted_on DESC, report_run_id) AS INTEGER) AS position
  FROM (SELECT DISTINCT ON (report_run_id) * FROM approval_requests) WHERE NOT deleted"""
MATCH_REPORT_SPECS_SQL = """
  WITH c AS (SELECT * FROM (VALUES ('PARTNER_REPORTS', 'RCP_ALDER', 'TOP_REGIONS_HOURLY', 'hour')) v(d, s, t, f)
             UNION ALL SELECT 'PARTNER_REPORTS', r, t, f FROM
               (VALUES ('RCP_BIRCH'), ('RCP_CEDAR'), ('RCP_DOGWOOD'), ('RCP_ELM')) a(r),
               (VALUES ('COPAY_MONTHLY', 'month'), ('ENROLL_WEEKLY', 'week'), ('DISPENSE_QUARTERLY', 'quarter')) b(t, f))
  SELECT l.report_schema, l.report_table, l.report_run_id, l.exported_file_name, c.f AS frequency
  FROM export_log l JOIN c ON l.report_database = c.d AND l.report_schema = c.s
   AND (CASE WHEN suffix(l.report_table, '_CORRECTIONS') THEN l.report_table[:-13] ELSE l.report_table END) = c.t
  WHERE l.report_schema IN ('RCP_ALDER', 'RCP_BIRCH', 'RCP_CEDAR')"""
LOOKUP_OBFUSCATED_IDS_SQL = """
  SELECT recipient_id, id_type, obfuscated_id, original_id FROM id_map
  WHERE starts_with(recipient_id, 'RCP_B')
    AND original_id IN (SELECT original_id FROM id_map WHERE id_type = 'ORDER' AND original_id IS NOT NULL)"""
EDIT_CODE_MAP_SQL = """
  SELECT DISTINCT manufacturer, product_code FROM (
    SELECT upper(trim(recipient_id)) AS manufacturer, obfuscated_id AS product_code FROM id_map
    WHERE id_type = 'RX' AND NOT suffix(obfuscated_id, '0')
    UNION ALL
    SELECT upper(trim(recipient_id)), obfuscated_id FROM id_map WHERE id_type = 'REFERRAL')"""
EXPORT_CONTACT_LIST_SQL = """
  SELECT 'person_id' AS line UNION ALL
  SELECT DISTINCT original_id FROM id_map
  WHERE id_type = 'MEMBER' AND upper(trim(recipient_id)) = 'RCP_ALDER' AND original_id IS NOT NULL"""
SUBMIT_CORRECTIONS_SQL = """
  WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, report_record_id
                                     ORDER BY edited_at DESC, edit_id DESC) AS n FROM correction_edits) WHERE n = 1),
  s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_run_id, report_record_id
                                     ORDER BY inserted_on DESC) AS n FROM report_snapshots) WHERE n = 1)
  SELECT e.request_id, e.report_record_id, coalesce(e.region, s.region) AS region,
    coalesce(e.product_category, s.product_category) AS product_category,
    coalesce(CASE WHEN regexp_full_match(trim(e.total_sales), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(e.total_sales) AS DECIMAL(28,2)) END, s.total_sales) AS total_sales,
    coalesce(CASE WHEN regexp_full_match(trim(e.total_orders), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.total_orders) AS BIGINT) END,
             s.total_orders) AS total_orders,
    coalesce(CASE WHEN regexp_full_match(trim(e.region_rank), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.region_rank) AS BIGINT) END,
             s.region_rank) AS region_rank,
    s.report_start_date, s.report_end_date, e.original_filename AS corrected_file, e.edited_by AS corrected_by,
    e.edited_at AS corrected_on
  FROM e JOIN s ON e.report_run_id = s.report_run_id AND e.report_record_id = s.report_record_id"""
APPLY_CORRECTIONS_SQL = f"""
  WITH states AS ({DECIDE_APPROVALS_SQL}),
  req AS (SELECT s.report_run_id, s.approved_on FROM states s
          JOIN (SELECT DISTINCT ON (report_run_id) report_run_id, restatement_file FROM approval_requests) a
            ON a.report_run_id = s.report_run_id
          WHERE s.approved_on IS NOT NULL AND NOT s.deleted AND NOT a.restatement_file
            AND s.report_run_id NOT IN (SELECT report_run_id FROM report_snapshots)),
  corr AS ({SUBMIT_CORRECTIONS_SQL})
  SELECT corr.region, corr.product_category, corr.total_sales, corr.total_orders, corr.region_rank,
         corr.request_id AS report_run_id, corr.report_record_id, corr.report_start_date, corr.report_end_date,
         req.approved_on AS inserted_on
  FROM corr JOIN req ON req.report_run_id = corr.request_id"""
CORRECT_REPORTS_SQL = f"""
  WITH r AS (SELECT DISTINCT ON (report_run_id) report_run_id, restatement_file, original_filename AS f,
               CASE WHEN contains(original_filename, '.') THEN regexp_extract(original_filename, '^(.*)\\.[^.]*$', 1) ELSE original_filename END AS stem
             FROM approval_requests),
  d AS (SELECT *, approved_on IS NOT NULL AND NOT deleted AS ok FROM ({DECIDE_APPROVALS_SQL}) JOIN r USING (report_run_id)),
  c AS (SELECT request_id AS report_run_id, count(*) AS n FROM ({SUBMIT_CORRECTIONS_SQL}) GROUP BY ALL)
  SELECT report_run_id,
    CASE WHEN deleted THEN 'REJECTED' WHEN completed_on IS NOT NULL OR (ok AND NOT restatement_file) THEN 'COMPLETED'
         WHEN approved_on IS NOT NULL THEN 'APPROVED' ELSE 'WAITING' END AS state,
    coalesce(n, 0) AS correction_rows,
    CASE WHEN ok AND NOT restatement_file AND report_run_id NOT IN (SELECT report_run_id FROM report_snapshots) THEN coalesce(n, 0) ELSE 0 END AS appended_rows,
    CASE WHEN ok AND completed_on IS NULL THEN CASE WHEN regexp_matches(stem, 'V[0-9]+$')
      THEN regexp_extract(stem, '^(.*V)[0-9]+$', 1) || (CAST(regexp_extract(stem, 'V([0-9]+)$', 1) AS HUGEINT) + 1) ELSE stem || '_V1' END || f[len(stem) + 1:] END AS exported_file
  FROM d LEFT JOIN c USING (report_run_id)"""
