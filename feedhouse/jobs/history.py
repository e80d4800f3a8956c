"""Jobs over all deliveries of event records: history, withdrawn files and released lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.datasets import EVENT_RULES
from feedhouse.operators import history
from feedhouse.plans import revisions
from feedhouse.plans.store import AppendTable, VersionedTable
from feedhouse.session import new_work_dir

#: Files delivered in this span (its end excluded) are withdrawn.
WITHDRAWN_FROM, WITHDRAWN_TO = datetime(2024, 10, 1), datetime(2024, 12, 1)
#: The event rules once amounts are no longer checked.
RULES_WITHOUT_AMOUNT = [rule for rule in EVENT_RULES if rule.column != "amount"]


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every event record, with the time span in which it held."""
    return history.record_history(read_table(spark, folder, "event_rows"))


def withdraw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records that change when the files of October and November 2024 are taken back; the corrected table is stored."""
    work = new_work_dir(spark, "withdraw")
    chosen = (F.col("file_modified") >= F.lit(WITHDRAWN_FROM).cast("timestamp_ntz")) & (F.col("file_modified") < F.lit(WITHDRAWN_TO).cast("timestamp_ntz"))
    return revisions.withdraw_files(read_table(spark, folder, "event_rows"), chosen, VersionedTable(spark, f"{work}/records"),
                                    AppendTable(spark, f"{work}/withdrawn", schema=revisions.WITHDRAWN_SCHEMA))


def release_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of every quarantined line once amounts are no longer checked; lines that pass are loaded."""
    work, lines = new_work_dir(spark, "release"), read_table(spark, folder, "event_rows")
    judged = revisions.release_quarantine(lines, RULES_WITHOUT_AMOUNT, VersionedTable(spark, f"{work}/records", history.current_records(lines)),
                                          AppendTable(spark, f"{work}/released", schema=revisions.RELEASED_SCHEMA))
    return judged.select("file_name", "file_modified", "line_number", "outcome", "failed_checks")
