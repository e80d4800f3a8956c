"""Period exports, workbook exports and the approximate volume profile."""

from datetime import datetime

from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.jobs import quality, snapshots as snapshot_jobs
from feedhouse.operators import snapshots
from feedhouse.plans import reporting
from feedhouse.plans.destinations import export_destinations
from feedhouse.plans.store import AppendTable
from feedhouse.sources.workbooks import read_workbooks, write_workbooks


def test_a_later_correction_is_no_extraction(spark):
    day = datetime(2024, 3, 1)
    rows = [("run-1", 1, 1), ("run-2", 2, 2), ("run-2", 3, 3), ("req-1", 1, 9), ("req-2", 3, 8)]
    stored = spark.createDataFrame([(day, day, run, record, day.replace(hour=hour)) for run, record, hour in rows],
                                   "report_start_date timestamp_ntz, report_end_date timestamp_ntz, report_run_id string, "
                                   "report_record_id long, inserted_on timestamp_ntz")
    assert [r.report_run_id for r in snapshots.latest_extraction(stored).collect()] == ["run-2"]


def test_large_tables_continue_in_further_workbooks(spark, tmp_path):
    rows = spark.range(25).select(F.lit("book").alias("workbook"), F.col("id").alias("n"), (F.col("id") * 2).alias("double"))
    books = sorted(write_workbooks(rows, ["n", "double"], "n", f"file://{tmp_path}", most_rows=10).collect(), key=lambda r: r.workbook)
    assert [(r.workbook, r.rows) for r in books] == [("book.xlsx", 10), ("book_2.xlsx", 10), ("book_3.xlsx", 5)]
    back = read_workbooks(spark, [r.path for r in books], ["n", "double"], skip=1)
    assert sorted(int(r.n) for r in back.collect()) == list(range(25))


def test_every_destination_gets_whole_files(spark, data_dir, tmp_path):
    snaps = read_table(spark, f"{data_dir}/sf0.01", "report_snapshots")
    log = AppendTable(spark, f"file://{tmp_path}/log", None, reporting.EXPORT_LOG_SCHEMA)
    spec, clock = reporting.ReportSpec(), datetime(2024, 12, 31, 12)
    for _ in (1, 2):
        lines = export_destinations(snaps, log, f"file://{tmp_path}/archive", spec, clock).collect()
    periods = snaps.select("report_start_date", "report_end_date").distinct().count()
    folder = tmp_path / "archive/rcp_alder/top_regions_hourly"
    files = {f.name for f in folder.iterdir() if f.is_file() and not f.name.startswith(".")}
    assert len(files) == 4 * periods == log.read().count() and files == {r.exported_file_name for r in log.read().collect()}
    for ending, destination, first, end in (("csv", "CSV", "region,", "\r\n"), ("txt", "COUNTED", "Records|", "\n"), ("dat", "TRAILER", "H2024123122", "\n")):
        texts = [f.read_bytes().decode() for f in folder.glob(f"*.{ending}")]
        assert all(t.startswith(first) and t.endswith(end) for t in texts)
        assert sorted(line for t in texts for line in t.split(end)[:-1]) == sorted(r.line for r in lines if r.destination == destination)


def test_workbook_export_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = snapshot_jobs.export_xlsx(spark, folder).collect()
    latest = snapshots.latest_per_record(read_table(spark, folder, "report_snapshots"))
    assert sum(r.rows for r in out) == latest.count()
    cols = ["region", "product_category", "total_sales", "total_orders", "region_rank"]
    back = read_workbooks(spark, [r.path for r in out], cols, skip=1)
    got = sorted((r.region, r.product_category, float(r.total_sales), int(r.total_orders)) for r in back.collect())
    want = sorted((r.region, r.product_category, float(r.total_sales), int(r.total_orders))
                  for r in latest.collect())
    assert got == want


def test_volume_profile_is_within_its_error_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    prof = {(r.provider, r.day): r for r in quality.feed_volume_profile(spark, folder).collect()}
    lines = read_table(spark, folder, "event_rows").where("line_number > 1") \
        .withColumn("provider", F.upper(F.substring_index("file_name", "_", 1))) \
        .withColumn("day", F.to_date("file_modified"))
    exact = lines.groupBy("provider", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("account_ref").alias("accounts")).collect()
    plain = lines.where(F.col("amount").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")) \
        .select("provider", "day", F.col("amount").cast("double").alias("a")).toPandas()
    for r in exact:
        got = prof[(r.provider, r.day)]
        assert got.lines == r.lines
        assert abs(got.accounts - r.accounts) <= 0.05 * r.accounts + 1
        values = sorted(plain[(plain.provider == r.provider) & (plain.day == r.day)].a)
        if values:
            rank = sum(v <= got.median_amount for v in values)
            assert abs(rank - len(values) / 2) <= 0.01 * len(values) + 1
        else:
            assert got.median_amount is None


def test_hourly_run_extracts_once_and_logs(spark, data_dir, tmp_path):
    from datetime import timedelta
    from feedhouse.functions.text import compact_timestamp
    folder = f"{data_dir}/sf0.01"
    sales = read_table(spark, folder, "order_facts")
    busiest = (sales.select(F.date_trunc("hour", compact_timestamp("order_date")).cast("timestamp_ntz").alias("h"))
               .where("h IS NOT NULL AND hour(h) BETWEEN 9 AND 17").groupBy("h").count()
               .orderBy(F.desc("count"), "h").first().h)
    clock = busiest + timedelta(hours=2, minutes=15)
    snaps = AppendTable(spark, f"file://{tmp_path}/snaps", read_table(spark, folder, "report_snapshots"),
                        reporting.SNAPSHOT_SCHEMA)
    log = AppendTable(spark, f"file://{tmp_path}/log", read_table(spark, folder, "export_log"),
                      reporting.EXPORT_LOG_SCHEMA)
    spec = reporting.ReportSpec()
    first = reporting.hourly_report_run(spark, sales, snaps, log, f"file://{tmp_path}/a", spec, clock, "run-a").collect()
    # A retry of the same hour finds its file archived and logged.
    assert reporting.hourly_report_run(spark, sales, snaps, log, f"file://{tmp_path}/a", spec, clock, "run-a").collect() == first
    want = reporting.reports.top_regions(sales, busiest, busiest + timedelta(hours=1) - timedelta(microseconds=1), 5)
    assert len(first) == 1 and first[0].report_run_id == "run-a" and first[0].rows_exported == want.count()
    later = clock + timedelta(minutes=5)
    second = reporting.hourly_report_run(spark, sales, snaps, log, f"file://{tmp_path}/a", spec, later, "run-b").collect()
    assert len(second) == 1 and second[0].report_run_id == "run-a"
    assert snaps.read().where(F.col("report_run_id") == "run-b").count() == 0
    off = reporting.ReportSpec(enabled=False)
    assert reporting.hourly_report_run(spark, sales, snaps, log, None, off, clock, "run-c").count() == 0
