"""The whole correction job on requests in every state, twice.  All names and edits are made up for the test."""

from datetime import datetime

from feedhouse.jobs.corrections import CORRECTIONS_SCHEMA
from feedhouse.plans import corrections as flow
from feedhouse.plans.reporting import EXPORT_LOG_SCHEMA, SNAPSHOT_SCHEMA, ReportSpec
from feedhouse.plans.store import AppendTable, VersionedTable

DAY = datetime(2024, 3, 1)
REQUESTS = ("report_database string, report_schema string, report_table string, report_run_id string, original_filename string, "
            "submitted_by string, submitted_on timestamp_ntz, restatement_file boolean, approved_by string, approved_on timestamp_ntz, "
            "completed_on timestamp_ntz, deleted boolean")
EDITS = ("edit_id bigint, request_id string, report_run_id string, report_record_id bigint, region string, product_category string, "
         "total_sales string, total_orders string, region_rank string, edited_by string, edited_at timestamp_ntz, original_filename string")


def test_every_request_goes_as_far_as_its_decisions_allow(spark, tmp_path):
    stored = [("North", "a", 1, 1, 1, "run", i, DAY, DAY, DAY, None, None, None) for i in (1, 2)] \
        + [("North", "a", 7, 1, 1, "applied", 1, DAY, DAY, DAY, None, None, None)]
    snaps = spark.createDataFrame(stored, SNAPSHOT_SCHEMA.replace("decimal(28,2)", "int"))
    names = ["approve", "reject", "wait", "restate", "applied", "bare"]
    requests = spark.createDataFrame([("D", "S", "T", n, f"{n}.csv", "me", DAY, n == "restate", None, None, None, False) for n in names], REQUESTS)
    edits = spark.createDataFrame([(i, n, "run", record, None, None, "5.5", None, None, "me", DAY, f"{n}.csv") for i, (n, record) in enumerate(
        [("approve", 1), ("approve", 2), ("approve", 99), ("reject", 1), ("wait", 1), ("restate", 1), ("applied", 1), ("unknown", 1)])], EDITS)
    decisions = spark.createDataFrame([(i, n, DAY, d, "boss", DAY) for i, (n, d) in enumerate(
        [("approve", " approve"), ("reject", "APPROVE"), ("reject", "Reject"), ("restate", "APPROVE"), ("applied", "APPROVE"), ("bare", "APPROVE")])],
        "decision_id bigint, report_run_id string, submitted_on timestamp_ntz, decision string, decided_by string, decided_at timestamp_ntz")
    root = f"file://{tmp_path}"
    tables = (VersionedTable(spark, f"{root}/corrections", spark.createDataFrame([], CORRECTIONS_SCHEMA)), VersionedTable(spark, f"{root}/requests", requests),
              AppendTable(spark, f"{root}/snapshots", snaps.select(*[snaps[f.split()[0]].cast(f.split()[1]) for f in SNAPSHOT_SCHEMA.split(", ")]), SNAPSHOT_SCHEMA),
              AppendTable(spark, f"{root}/log", schema=EXPORT_LOG_SCHEMA))

    def run():
        rows = flow.correct_reports(spark, edits, decisions, *tables, f"{root}/archive", ReportSpec(), datetime(2024, 4, 1)).collect()
        return {r.report_run_id: (r.state, r.correction_rows, r.appended_rows, r.exported_file) for r in rows}

    assert run() == {"approve": ("COMPLETED", 2, 2, "approve_V1.csv"), "reject": ("REJECTED", 1, 0, None), "wait": ("WAITING", 1, 0, None),
                     "restate": ("APPROVED", 1, 0, "restate_V1.csv"), "applied": ("COMPLETED", 1, 0, "applied_V1.csv"),
                     "bare": ("COMPLETED", 0, 0, "bare_V1.csv")}
    bare = next((tmp_path / "archive").rglob("bare_V1.csv")).read_text()
    assert bare.splitlines() == ["region,product_category,total_sales,total_orders,region_rank"]
    assert tables[2].read().count() == 5 and tables[3].read().count() == 4
    again = run()
    assert {n: s[0] for n, s in again.items()} == {"approve": "COMPLETED", "reject": "REJECTED", "wait": "WAITING", "restate": "APPROVED",
                                                   "applied": "COMPLETED", "bare": "COMPLETED"}
    assert all(s[2] == 0 for s in again.values()) and tables[2].read().count() == 5 and tables[3].read().count() == 4
