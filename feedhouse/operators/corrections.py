"""Correction requests: edits, decisions, approved rows and the review queue.

Edits and decisions arrive as tables, so every step is a join or a grouped
"last one wins" aggregate over all requests at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import INTEGER_PATTERN, NUMERIC_PATTERN

REPORT_COLUMNS = ["region", "product_category", "total_sales", "total_orders", "region_rank"]
DECISIONS = ("APPROVE", "REJECT", "COMPLETE")


def _edited_number(text: Column, current: Column, dtype: str, pattern: str) -> Column:
    t = F.trim(text)
    value = F.when(t.rlike(pattern), t.try_cast(dtype))
    return F.coalesce(value, current)


def winning_edits(edits: DataFrame) -> DataFrame:
    """Per request and record, the edit with the latest time, then highest id."""
    cols = [c for c in edits.columns if c not in ("request_id", "report_record_id")]
    win = F.max_by(F.struct(*cols), F.struct("edited_at", "edit_id"))
    return edits.groupBy("request_id", "report_record_id").agg(win.alias("e")).select(
        "request_id", "report_record_id", "e.*")


def correction_rows(edits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Edited report rows: edited values where given and valid, else the stored ones."""
    latest = (snapshots.groupBy("report_run_id", "report_record_id")
              .agg(F.max_by(F.struct(*REPORT_COLUMNS, "report_start_date", "report_end_date"),
                            F.col("inserted_on")).alias("s"))
              .select("report_run_id", "report_record_id", "s.*"))
    e = winning_edits(edits).select(
        "request_id", "report_run_id", "report_record_id",
        *[F.col(c).alias(f"e_{c}") for c in REPORT_COLUMNS],
        "original_filename", "edited_by", "edited_at")
    j = e.join(latest, ["report_run_id", "report_record_id"])
    return j.select(
        "request_id", "report_record_id",
        F.coalesce("e_region", "region").alias("region"),
        F.coalesce("e_product_category", "product_category").alias("product_category"),
        _edited_number(F.col("e_total_sales"), F.col("total_sales"), "decimal(28,2)", NUMERIC_PATTERN)
        .cast("decimal(28,2)").alias("total_sales"),
        _edited_number(F.col("e_total_orders"), F.col("total_orders"), "bigint", INTEGER_PATTERN)
        .alias("total_orders"),
        _edited_number(F.col("e_region_rank"), F.col("region_rank"), "bigint", INTEGER_PATTERN)
        .alias("region_rank"),
        "report_start_date", "report_end_date",
        F.col("original_filename").alias("corrected_file"),
        F.col("edited_by").alias("corrected_by"),
        F.col("edited_at").alias("corrected_on"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests are copies when their run id repeats; keep one."""
    return requests.dropDuplicates(["report_run_id"])


def decide(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Request states after applying the received decisions in time order.

    APPROVE matches by run id; REJECT and COMPLETE need run id and submission
    time.  Each decision kind sets its own fields, so the last decision of a
    kind wins and kinds never interfere.
    """
    d = decisions.withColumn("kind", F.upper(F.trim("decision"))).where(F.col("kind").isin(*DECISIONS))
    order = F.struct("decided_at", "decision_id")
    approve = (d.where(F.col("kind") == "APPROVE").groupBy("report_run_id")
               .agg(F.max_by(F.struct("decided_by", "decided_at"), order).alias("a")))
    timed = (d.where(F.col("kind") != "APPROVE").groupBy("report_run_id", "submitted_on")
             .agg(F.count_if(F.col("kind") == "REJECT").alias("_rejects"),
                  F.max_by(F.col("decided_at"), F.when(F.col("kind") == "COMPLETE", order)).alias("_done")))
    req = distinct_requests(requests)
    j = (req.join(approve, "report_run_id", "left")
         .join(timed, ["report_run_id", "submitted_on"], "left"))
    return j.select(
        *[c for c in req.columns if c not in ("approved_by", "approved_on", "completed_on", "deleted")],
        F.when(F.col("a").isNotNull(), F.col("a.decided_by")).otherwise(F.col("approved_by")).alias("approved_by"),
        F.when(F.col("a").isNotNull(), F.col("a.decided_at")).otherwise(F.col("approved_on")).alias("approved_on"),
        F.coalesce(F.col("_done"), F.col("completed_on")).alias("completed_on"),
        (F.col("deleted") | F.coalesce(F.col("_rejects") > 0, F.lit(False))).alias("deleted"))


def request_state(requests: DataFrame) -> Column:
    return (F.when(F.col("completed_on").isNotNull(), "COMPLETED")
            .when(F.col("approved_on").isNotNull(), "APPROVED").otherwise("WAITING"))


def approved_for_apply(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Approved, live, non-restatement requests whose rows are not stored yet."""
    ok = states.where(F.col("approved_on").isNotNull() & ~F.col("deleted") & ~F.col("restatement_file"))
    stored = snapshots.select("report_run_id").distinct()
    return ok.join(stored, "report_run_id", "left_anti")


def applied_rows(approved: DataFrame, corrections: DataFrame) -> DataFrame:
    """Snapshot rows to append: corrections under the request's run id."""
    req = approved.select(F.col("report_run_id").alias("request_id"), "approved_on")
    return corrections.join(req, "request_id").select(
        *REPORT_COLUMNS, F.col("request_id").alias("report_run_id"), "report_record_id",
        "report_start_date", "report_end_date", F.col("approved_on").alias("inserted_on"))


def requests_to_export(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).where(
        F.col("approved_on").isNotNull() & F.col("completed_on").isNull() & ~F.col("deleted"))
