"""Hand-computed cases for periods, names, numbers and rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedhouse.functions import periods
from feedhouse.functions.names import feed_kind, feed_name_parts, next_version_name, report_file_name
from feedhouse.functions.text import compact_timestamp, numeric_value
from feedhouse.operators.quality import Rule
from feedhouse.operators.reports import control_totals

US = 999999


def _period(spark, fn, t):
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    p = df.select(fn(F.col("t")).alias("p")).first().p
    return p.target, p.period_start, p.period_end


@pytest.mark.parametrize("fn,t,start,end", [
    (periods.period_half_year, datetime(2024, 5, 10), datetime(2023, 10, 1), datetime(2024, 3, 31, 23, 59, 59, US)),
    (periods.period_half_year, datetime(2024, 2, 10), datetime(2023, 4, 1), datetime(2023, 9, 30, 23, 59, 59, US)),
    (periods.period_half_year, datetime(2024, 11, 2), datetime(2024, 4, 1), datetime(2024, 9, 30, 23, 59, 59, US)),
    (periods.period_quarter, datetime(2024, 4, 5), datetime(2024, 1, 1), datetime(2024, 3, 31, 23, 59, 59, US)),
    (periods.period_quarter, datetime(2024, 5, 5), datetime(2024, 4, 1), datetime(2024, 6, 30, 23, 59, 59, US)),
    (periods.period_month, datetime(2024, 3, 31), datetime(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59, US)),
    (periods.period_week, datetime(2024, 3, 6), datetime(2024, 2, 26), datetime(2024, 3, 3, 23, 59, 59, US)),
    (lambda t: periods.period_week(t, "SUNDAY"), datetime(2024, 3, 6), datetime(2024, 2, 25),
     datetime(2024, 3, 2, 23, 59, 59, US)),
    (periods.period_day, datetime(2024, 3, 4, 10), datetime(2024, 3, 1), datetime(2024, 3, 3, 23, 59, 59, US)),
    (periods.period_day, datetime(2024, 3, 6, 10), datetime(2024, 3, 5), datetime(2024, 3, 5, 23, 59, 59, US)),
    (periods.period_hour, datetime(2024, 3, 5, 8, 15), datetime(2024, 3, 4, 19), datetime(2024, 3, 5, 6, 59, 59, US)),
    (periods.period_hour, datetime(2024, 3, 5, 9, 15), datetime(2024, 3, 5, 7), datetime(2024, 3, 5, 7, 59, 59, US)),
    (periods.period_current, datetime(2024, 7, 9), datetime(2024, 1, 1), datetime(2024, 12, 31, 23, 59, 59, US)),
])
def test_periods(spark, fn, t, start, end):
    _, s, e = _period(spark, fn, t)
    assert (s, e) == (start, end)


def test_period_targets(spark):
    assert _period(spark, periods.period_day, datetime(2024, 3, 4, 10))[0] == datetime(2024, 3, 4)
    assert _period(spark, periods.period_day, datetime(2024, 3, 6, 10))[0] == datetime(2024, 3, 5, 10)
    assert _period(spark, periods.period_hour, datetime(2024, 3, 5, 8, 15))[0] == datetime(2024, 3, 4, 19)
    assert _period(spark, periods.period_hour, datetime(2024, 3, 5, 9, 15))[0] == datetime(2024, 3, 5, 9)
    assert _period(spark, periods.period_month, datetime(2024, 3, 31, 6))[0] == datetime(2024, 2, 29, 6)


def test_compact_timestamps(spark):
    df = spark.createDataFrame([(v,) for v in ["20240301123045", "20240230120000", "2024030112304",
                                               "20240301240000", "20240301235960", None, "abc"]], "s string")
    got = [r.t for r in df.select(compact_timestamp("s").alias("t")).collect()]
    assert got == [datetime(2024, 3, 1, 12, 30, 45), None, None, None, None, None, None]


def test_numeric_text(spark):
    values = ["1.5e3", " 77 ", "-2.10", "NaN", "Infinity", "1,234.50", "$12.00", "0x1F", "1d", "12a4", ".5", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.n for r in df.select(numeric_value("s").alias("n")).collect()]
    assert got == [1500.0, 77.0, -2.1, None, None, None, None, None, None, None, 0.5, None]


def test_value_between_rule(spark):
    rule = Rule("amount", "value_between", min_value=0, max_value=10)
    df = spark.createDataFrame([(v,) for v in ["0", "10", "10.1", "abc", "NaN", None]], "amount string")
    failed = [r.f for r in df.select(rule.failed().alias("f")).collect()]
    assert failed == [False, False, True, True, True, True]
    assert rule.message() == "amount has values outside the range [0, 10]"


def test_rule_messages_and_validation():
    assert Rule("amount", "greater_than", min_value=0).message() == "amount has values less than or equal to 0"
    assert Rule("amount", "less_than", max_value=5000).message() == \
        "amount has values greater than or equal to 5000"
    with pytest.raises(ValueError):
        Rule("amount", "between_maybe")
    with pytest.raises(ValueError):
        Rule("amount", "value_between", min_value=1)


def test_file_names(spark):
    df = spark.createDataFrame([("r.csv",), ("r_V9.csv",), ("a.b.csv",), ("noext",), ("xV3",)], "n string")
    got = [r.v for r in df.select(next_version_name("n").alias("v")).collect()]
    assert got == ["r_V1.csv", "r_V10.csv", "a.b_V1.csv", "noext_V1", "xV4"]
    names = spark.createDataFrame([("MY_FEED_ADHOC_20240301123045.DAT",), ("my_data_ADHOC_20240301123045.DAT",),
                                   ("X_DATA_20240230000000.DAT",)], "n string")
    parts = names.select(feed_name_parts("n").alias("p"), feed_kind("n").alias("k")).collect()
    assert (parts[0].p.feed, parts[0].p.file_type, parts[0].p.file_ts, parts[0].p.ext) == \
        ("MY_FEED", "ADHOC", datetime(2024, 3, 1, 12, 30, 45), "DAT")
    assert parts[1].k.feed_type == "DATA" and parts[1].k.role == "DATA"
    assert parts[2].p.feed is None and parts[2].p.file_ts is None


def test_report_file_name_restatement(spark):
    df = spark.createDataFrame([(datetime(2024, 5, 5, 10, 15),)], "t timestamp_ntz")
    row = df.select(report_file_name("RPT_<date>.csv", F.col("t"), F.lit(2), True).alias("n")).first()
    assert row.n == "RPT_20240505101500_Q2_RESTATE.csv"


def test_trailer_text(spark):
    df = spark.createDataFrame([("1000.00",), ("200.25",), ("34.25",)], "a string") \
        .select(F.col("a").cast("decimal(18,2)").alias("a"))
    row = control_totals(df, "a").first()
    assert row.trailer == "F000000003+00000001234.50"
    neg = spark.createDataFrame([("-5.5",)], "a string").select(F.col("a").cast("decimal(18,2)").alias("a"))
    assert control_totals(neg, "a").first().trailer == "F000000001-00000000005.50"
