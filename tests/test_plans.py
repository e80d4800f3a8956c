"""Physical plans: filters reach the scan, columns are pruned, core work stays in the JVM."""
from feedhouse.jobs import ingest, ledger, quality, reporting


def plan_text(spark, df) -> str:
    return spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_report_period_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(spark, reporting.sales_by_region_category(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThanOrEqual(order_date,20240301000000)" in text
    assert "LessThanOrEqual(order_date,20240331235959)" in text


def test_columns_are_pruned(spark, data_dir):
    text = plan_text(spark, ledger.pending_files(spark, f"{data_dir}/sf0.01"))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("control_raw_key" not in line and "extract_begin" not in line for line in read)


def test_core_operators_use_no_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for df in (quality.quality_split(spark, folder), ingest.load_upsert(spark, folder),
               reporting.filter_period(spark, folder), quality.custom_quality_hook(spark, folder)):
        text = plan_text(spark, df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "FlatMapGroupsInPandas" not in text and "MapInPandas" not in text


def test_dedupe_combines_before_the_shuffle(spark, data_dir):
    text = plan_text(spark, quality.dedupe_rows(spark, f"{data_dir}/sf0.01"))
    assert "partial_min(line_number" in text and "partial_count" in text
    assert "Exchange" in text
