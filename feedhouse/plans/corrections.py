"""Correction flows: submit edits, decide requests, apply and export corrections.

Edits, decisions and requests are tables, so each step is one plan over all
requests.  Corrections are keyed by (request, record) and stored as a new
table version; requests live in a versioned table updated by decisions;
applied rows are appended to the snapshot table under the request's run id
(originals stay); exports write one CSV per request, log it and complete
the request unless it is a restatement.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.names import next_version_name
from feedhouse.operators import corrections as corr
from feedhouse.operators import exports
from feedhouse.plans.reporting import LOGGED_ONCE, ReportSpec
from feedhouse.plans.store import AppendTable, VersionedTable

CORRECTIONS_SUFFIX = "_CORRECTIONS"


class ReadOnlyReport(ValueError):
    """A report whose corrections are made in another system."""


def keyed_upsert(current: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows replace current rows with the same key; other current rows stay."""
    return current.join(rows.select(*key), key, "left_anti").unionByName(rows.select(*current.columns))


def submit(spark: SparkSession, edits: DataFrame, snapshots: DataFrame, corrections: VersionedTable,
           approvals: VersionedTable, spec: ReportSpec, read_only: frozenset[str] = frozenset()) -> DataFrame:
    """Store correction rows by (request, record) and open one request per submission."""
    if spec.table.upper() in {r.upper() for r in read_only}:
        raise ReadOnlyReport(f"{spec.table} is corrected in another system")
    rows = corr.correction_rows(edits, snapshots).persist()
    corrections.replace(keyed_upsert(corrections.read(), rows, ["request_id", "report_record_id"]))
    submitted = (edits.join(rows.select("request_id").distinct(), "request_id", "left_semi")
                 .groupBy("request_id")
                 .agg(F.max_by("original_filename", "edited_at").alias("original_filename"),
                      F.max_by("edited_by", "edited_at").alias("submitted_by"),
                      F.max("edited_at").alias("submitted_on")))
    current = approvals.read()
    new = submitted.join(current.select(F.col("report_run_id").alias("request_id")), "request_id", "left_anti")
    opened = new.select(
        F.lit(spec.database).alias("report_database"), F.lit(spec.recipient).alias("report_schema"),
        F.lit(spec.table + CORRECTIONS_SUFFIX).alias("report_table"), F.col("request_id").alias("report_run_id"),
        "original_filename", "submitted_by", "submitted_on", F.lit(False).alias("restatement_file"),
        F.lit(None).cast("string").alias("approved_by"), F.lit(None).cast("timestamp_ntz").alias("approved_on"),
        F.lit(None).cast("timestamp_ntz").alias("completed_on"), F.lit(False).alias("deleted"))
    approvals.replace(current.unionByName(opened))
    return rows


def decide(approvals: VersionedTable, decisions: DataFrame) -> DataFrame:
    """Apply received decisions and store the new request states."""
    states = corr.decide(approvals.read(), decisions)
    approvals.replace(states.select(*approvals.read().columns))
    return approvals.read()


def apply(approvals: VersionedTable, corrections: DataFrame, snapshots: AppendTable,
          source: str) -> DataFrame:
    """Append approved corrections to the snapshots once; originals stay."""
    approved = corr.approved_for_apply(approvals.read(), snapshots.read())
    rows = corr.applied_rows(approved, corrections).persist()
    if rows.limit(1).count() > 0:
        snapshots.append(rows.select(
            *rows.columns, F.lit(source).alias("source_data"),
            F.lit(None).cast("timestamp_ntz").alias("updated_on"), F.lit(None).cast("string").alias("updated_by")))
    return rows


def export(spark: SparkSession, approvals: VersionedTable, corrections: DataFrame, log: AppendTable | None,
           archive_root: str | None, spec: ReportSpec, clock: datetime) -> DataFrame:
    """One new file version per approved, uncompleted request; log it and complete it.

    A retry after a stop writes the same files again and logs each once.
    Returns ``(report_run_id, file_name, line)`` in file order.
    """
    current = approvals.read()
    req = corr.requests_to_export(current).select(
        "report_run_id", next_version_name("original_filename").alias("file_name"), "report_table",
        "submitted_by", "restatement_file").persist()
    rows = corrections.join(req.select(F.col("report_run_id").alias("request_id"), "file_name"), "request_id") \
        .withColumnRenamed("request_id", "report_run_id")
    doc = exports.keyed_csv_documents(req.select("report_run_id", "file_name"), rows,
                                      ["report_run_id", "file_name"], list(spec.columns)).persist()
    if archive_root is not None:
        exports.write_documents(doc, spec.archive_folder(archive_root))
    t = F.lit(clock).cast("timestamp_ntz")
    if log is not None:
        log.append_missing(req.select(
            F.lit(spec.database).alias("report_database"), F.lit(spec.recipient).alias("report_schema"),
            "report_table", "report_run_id", F.col("file_name").alias("exported_file_name"),
            t.alias("exported_date"), F.lit(None).cast("timestamp_ntz").alias("submitted_date"),
            t.alias("corrected_date"), F.col("submitted_by").alias("corrected_by")), LOGGED_ONCE)
    done = req.where(~F.col("restatement_file")).select("report_run_id", F.lit(True).alias("_done"))
    approvals.replace(current.join(done, "report_run_id", "left").select(
        *[F.when(F.col("_done"), t).otherwise(F.col(c)).alias(c) if c == "completed_on" else F.col(c)
          for c in current.columns]))
    return doc.orderBy("report_run_id", "section", "line").select("report_run_id", "file_name", "line")


def correct_reports(spark: SparkSession, edits: DataFrame, decisions: DataFrame, corrections: VersionedTable,
                    approvals: VersionedTable, snapshots: AppendTable, log: AppendTable, archive_root: str,
                    spec: ReportSpec, clock: datetime) -> DataFrame:
    """Submit, decide, apply and export in this order; return what became of each opened request.

    Edits that name no opened request are ignored.  Every step starts from the
    state that the one before stored, so a rerun appends and completes nothing twice.
    """
    opened = approvals.read().select(F.col("report_run_id").alias("request_id")).distinct()
    submit(spark, edits.join(opened, "request_id", "left_semi"), snapshots.read(), corrections, approvals, spec)
    decide(approvals, decisions)
    stored = corrections.read()
    appended = apply(approvals, stored, snapshots, spec.table + CORRECTIONS_SUFFIX).groupBy("report_run_id").agg(F.count("*").alias("appended_rows"))
    files = export(spark, approvals, stored, log, archive_root, spec, clock).groupBy("report_run_id").agg(F.first("file_name").alias("exported_file"))
    rows = stored.groupBy(F.col("request_id").alias("report_run_id")).agg(F.count("*").alias("correction_rows"))
    requests = approvals.read()
    state = F.when(F.col("deleted"), "REJECTED").otherwise(corr.request_state(requests)).alias("state")
    out = requests.select("report_run_id", state)
    for found in (rows, appended, files):
        out = out.join(found, "report_run_id", "left")
    return out.fillna(0, ["correction_rows", "appended_rows"])


def export_contact_list(persons: DataFrame, path: str | None, history: AppendTable | None, list_name: str,
                        clock: datetime) -> DataFrame:
    """Write the contact CSV (lower-case header, written even when empty) and record history."""
    from feedhouse.operators.lookups import contact_history_rows
    named = persons.select(*[F.col(c).alias(c.lower()) for c in persons.columns])
    doc = exports.csv_document(named)
    if path is not None:
        folder, name = path.rsplit("/", 1)
        exports.write_documents(doc.withColumn("file_name", F.lit(name)), folder)
    if history is not None:
        history.append(contact_history_rows(named, list_name, clock))
    return exports.lines_of(doc)
