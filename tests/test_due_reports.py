"""Several reports stored, exported and logged by one run."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from feedhouse.plans.due_reports import DueReport, leading_regions, run_due_reports, totals_by
from feedhouse.plans.reporting import EXPORT_LOG_SCHEMA
from feedhouse.plans.store import AppendTable

CLOCK = datetime(2024, 7, 2, 11, 15)
REPORTS = [DueReport("ONE", "BY_HOUR", "hour", leading_regions(1)),
           DueReport("TWO", "BY_MONTH", "month", totals_by("region"), ("region", "total_sales", "total_orders"))]


@pytest.fixture
def tables(spark, tmp_path):
    sales = spark.createDataFrame(
        [("North", "a,b", Decimal("5.00"), 1, "20240702091500"), ("South", "c", Decimal("2.00"), 2, "20240702090000"),
         (None, "c", None, None, "20240630235959"), ("North", "c", Decimal("-1.50"), 3, "20240601000000"),
         ("North", "c", Decimal("9.00"), 4, "20240231000000"), ("North", "c", Decimal("9.00"), 5, None)],
        "region string, product_category string, sales_amount decimal(18,2), order_id bigint, order_date string")
    root = f"file://{tmp_path}"
    return sales, AppendTable(spark, f"{root}/results"), AppendTable(spark, f"{root}/log", schema=EXPORT_LOG_SCHEMA), f"{root}/archive"


def _values(rows):
    return sorted(((r.report_schema, r.region, r.product_category, r.total_sales, r.total_orders) for r in rows.collect()), key=str)


def test_each_report_has_its_own_period_rows_and_file(spark, tables, tmp_path):
    rows = run_due_reports(spark, *tables, REPORTS, CLOCK, "run-1")
    assert _values(rows) == [("ONE", "North", "a,b", Decimal("5.00"), 1), ("TWO", "North", None, Decimal("-1.50"), 1), ("TWO", None, None, None, 0)]
    files = {p.name: p.read_bytes().decode() for p in (tmp_path / "archive").rglob("*.csv") if not p.name.startswith(".")}
    assert files["ONE_BY_HOUR_20240702090000_20240702095959.csv"] == 'region,product_category,total_sales,total_orders\r\nNorth,"a,b",5.00,1\r\n'
    month = files["TWO_BY_MONTH_20240601000000_20240630235959.csv"].split("\r\n")
    assert month[0] == "region,total_sales,total_orders" and sorted(month[1:]) == ["", ",,0", "North,-1.50,1"]
    assert {r.exported_file_name for r in tables[2].read().collect()} == set(files) and len(files) == 2


def test_a_rerun_adds_nothing_and_a_stopped_run_goes_on(spark, tables, tmp_path):
    sales, results, log, archive = tables
    first = _values(run_due_reports(spark, *tables, REPORTS, CLOCK, "run-1"))
    assert _values(run_due_reports(spark, *tables, REPORTS, CLOCK, "run-2")) == first
    assert results.read().count() == 3 and log.read().count() == 2
    # As if the first run had stopped after it stored its rows.
    fresh = AppendTable(spark, f"file://{tmp_path}/second-log", schema=EXPORT_LOG_SCHEMA)
    run_due_reports(spark, sales, results, fresh, archive, REPORTS, CLOCK, "run-3")
    assert results.read().count() == 3 and {r.report_run_id for r in fresh.read().collect()} == {"run-1"} and fresh.read().count() == 2


def test_disabled_and_empty_reports_move_no_data(spark, tables):
    off = [replace(r, enabled=False) for r in REPORTS]
    assert run_due_reports(spark, *tables, off, CLOCK, "run-1").count() == 0
    assert run_due_reports(spark, *tables, REPORTS, datetime(2020, 1, 1, 12), "run-1").count() == 0
    assert tables[1].read().count() == 0 and tables[2].read().count() == 0
