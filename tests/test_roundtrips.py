"""Round trips and laws: rankings, record ids, exported bytes, workbooks, reruns."""

import glob
import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.operators import exports, snapshots
from feedhouse.plans import reporting
from feedhouse.plans.store import AppendTable, VersionedTable
from feedhouse.sources.workbooks import first_sheet_rows, workbook_bytes


def test_record_ids_are_unique_and_above_base(spark):
    df = spark.createDataFrame([(f"r{i % 37}", f"c{i}") for i in range(500)], "region string, product_category string")
    out = snapshots.assign_record_ids(df, 1000, ["region", "product_category"]).collect()
    ids = [r.report_record_id for r in out]
    assert len(ids) == 500 and len(set(ids)) == 500 and min(ids) > 1000 and max(ids) == 1500


def test_csv_export_bytes(spark, tmp_path):
    # Made-up rows with a comma, a quote, a line break, a null and a padded value.
    df = spark.createDataFrame([("a,b", 'say "hi"', None, " pad "), ("x\ny", "plain", "1.50", "")],
                               "c1 string, c2 string, c3 string, c4 string") \
        .withColumn("c3", F.col("c3").cast("decimal(10,2)"))
    doc = exports.csv_document(df, record_count=True)
    path = f"{tmp_path}/out.csv"
    exports.write_document(doc, f"file://{path}")
    parts = sorted(glob.glob(f"{path}/part-*"))
    data = b"".join(open(p, "rb").read() for p in parts)
    assert data.startswith(b"Records|2\nc1,c2,c3,c4\r\n")
    body = data.split(b"c1,c2,c3,c4\r\n", 1)[1]
    assert sorted(body.split(b"\r\n")[:-1]) == sorted([b'"a,b","say ""hi""",, pad ', b'"x\ny",plain,1.50,'])
    assert data.endswith(b"\r\n")


def test_workbook_round_trip():
    # Made-up cells, including text with a line break, spaces and a number.
    rows = [["a", "b"], ["x\r\ny", " 7 "], [None, 3.5]]
    data = workbook_bytes([("first", rows), ("second", [["junk"]])])
    assert first_sheet_rows(data) == [["a", "b"], ["x\r\ny", " 7 "], [None, "3.5"]]


def _stores(spark, folder, tmp_path):
    snaps = AppendTable(spark, f"file://{tmp_path}/snaps", read_table(spark, folder, "report_snapshots"),
                        reporting.SNAPSHOT_SCHEMA)
    return snaps


def test_extract_twice_appends_once(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    sales = read_table(spark, folder, "order_facts")
    snaps = _stores(spark, folder, tmp_path)
    clock = datetime(2024, 6, 18, 13, 15)
    first = reporting.extract_snapshot_once(spark, sales, snaps, reporting.ReportSpec(), clock, "r1").count()
    second = reporting.extract_snapshot_once(spark, sales, snaps, reporting.ReportSpec(), clock, "r2").count()
    stored = snapshots.period_rows(snaps.read(), datetime(2024, 6, 18, 11), datetime(2024, 6, 18, 11, 59, 59, 999999))
    assert second == 0
    assert stored.where(F.col("report_run_id") == "r2").count() == 0
    if first:
        ids = [r.report_record_id for r in snaps.read().collect()]
        assert len(ids) == len(set(ids))


def test_backfill_matches_reports_and_reruns_empty(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    sales = read_table(spark, folder, "order_facts")
    snaps = _stores(spark, folder, tmp_path)
    spec = reporting.ReportSpec()
    out = reporting.backfill(spark, sales, snaps, spec, date(2024, 3, 1), date(2024, 3, 2), "bf",
                             datetime(2025, 1, 1)).collect()
    for row in out[:4]:
        want = reporting.reports.top_regions(sales, row.report_start_date, row.report_end_date, spec.top_k)
        got = snapshots.period_rows(snaps.read(), row.report_start_date, row.report_end_date) \
            .where(F.col("report_run_id").startswith("bf-"))
        cols = ["region", "product_category", "total_sales", "total_orders", "region_rank"]
        assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    again = reporting.backfill(spark, sales, snaps, spec, date(2024, 3, 1), date(2024, 3, 2), "bf2",
                               datetime(2025, 1, 1))
    assert again.count() == 0


def _stopped(*_):
    raise InterruptedError


def test_correction_cycle(spark, data_dir, tmp_path, monkeypatch):
    from feedhouse.operators import corrections as corr
    from feedhouse.plans import corrections as flow
    from feedhouse.jobs.corrections import CORRECTIONS_SCHEMA
    folder = f"{data_dir}/sf0.01"
    spec = reporting.ReportSpec()
    edits = read_table(spark, folder, "correction_edits")
    snaps_base = read_table(spark, folder, "report_snapshots")
    corrections = VersionedTable(spark, f"file://{tmp_path}/corr", spark.createDataFrame([], CORRECTIONS_SCHEMA))
    approvals = VersionedTable(spark, f"file://{tmp_path}/req",
                               corr.distinct_requests(read_table(spark, folder, "approval_requests")).limit(0))
    rows = flow.submit(spark, edits, snaps_base, corrections, approvals, spec)
    stored = corrections.read()
    assert stored.count() == rows.count() > 0
    requests = approvals.read()
    assert requests.count() == rows.select("request_id").distinct().count()
    assert requests.where("deleted").count() == 0
    # Resubmitting the same edits keeps one row per request and record.
    flow.submit(spark, edits, snaps_base, corrections, approvals, spec)
    assert corrections.read().count() == stored.count()
    assert approvals.read().count() == requests.count()
    with pytest.raises(flow.ReadOnlyReport):
        flow.submit(spark, edits, snaps_base, corrections, approvals, spec, read_only=frozenset({spec.table}))
    # Approve every request, apply twice, then export.
    decisions = approvals.read().select(
        F.monotonically_increasing_id().alias("decision_id"), "report_run_id", "submitted_on",
        F.lit(" approve ").alias("decision"), F.lit("reviewer").alias("decided_by"),
        F.lit(datetime(2024, 12, 1)).cast("timestamp_ntz").alias("decided_at"))
    flow.decide(approvals, decisions)
    assert approvals.read().where(F.col("approved_on").isNull()).count() == 0
    snaps = AppendTable(spark, f"file://{tmp_path}/snaps", snaps_base, reporting.SNAPSHOT_SCHEMA)
    first = flow.apply(approvals, corrections.read(), snaps, "X").count()
    second = flow.apply(approvals, corrections.read(), snaps, "X").count()
    applied_before = snaps_base.select(F.col("report_run_id").alias("request_id")).distinct()
    assert first == stored.join(applied_before, "request_id", "left_anti").count() and second == 0
    assert snaps.read().count() == snaps_base.count() + first
    log = AppendTable(spark, f"file://{tmp_path}/log", read_table(spark, folder, "export_log"),
                      reporting.EXPORT_LOG_SCHEMA)
    archive, clock = f"file://{tmp_path}/archive", datetime(2024, 12, 31)
    # Stopped before the log is written, then before the requests are completed, then finished.
    logged = log.read().count()
    for table, step in ((log, "append"), (approvals, "replace")):
        with monkeypatch.context() as stop, pytest.raises(InterruptedError):
            stop.setattr(table, step, _stopped)
            flow.export(spark, approvals, corrections.read(), log, archive, spec, clock)
    lines = flow.export(spark, approvals, corrections.read(), log, archive, spec, clock).collect()
    assert spark.read.text(spec.archive_folder(archive)).count() == len(lines)
    assert log.read().count() == logged + requests.count()
    n_req = requests.count()
    assert len(lines) == stored.count() + n_req
    assert log.read().where(F.col("corrected_date").isNotNull()).count() >= n_req
    assert approvals.read().where(F.col("completed_on").isNull()).count() == 0
    assert flow.export(spark, approvals, corrections.read(), log, None, spec, datetime(2025, 1, 1)).count() == 0


def test_archive_members_of_one_prefix_stay_in_their_tasks(spark, tmp_path):
    import io
    import tarfile

    from feedhouse.sources.archives import read_tar_members_by_prefix
    with tarfile.open(tmp_path / "A_1.tar", "w") as tar:
        for name in "A_X_data_1.csv", "A_Y_data_1.csv":
            info, text = tarfile.TarInfo(name), b"a\n1\n2\n"
            info.size = len(text)
            tar.addfile(info, io.BytesIO(text))
    prefixes = spark.createDataFrame([("A_X",), ("A_X",)], "stem string")
    rows = read_tar_members_by_prefix(spark, [f"file://{tmp_path}/A_1.tar"], ["a"], prefixes)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_stem" not in plan
    assert sorted(tuple(r) for r in rows.collect()) == [("A_1.tar", "A_X_data_1.csv", "1"), ("A_1.tar", "A_X_data_1.csv", "2")]
