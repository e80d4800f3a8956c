"""Quality jobs over the delivered feed lines ``event_rows``.

Data lines are every line after the header (``line_number > 1``); a file
version is (``file_name``, ``file_modified``).  The ``*_SQL`` constants state
the same results in DuckDB SQL and are compared with the jobs in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.datasets import (EVENT_FIELDS, EVENT_RULES, QUALITY_HOOKS, TRANSFORM_HOOKS, all_pass,
                                identity)
from feedhouse.functions.text import PLAIN_DECIMAL_PATTERN, before_first
from feedhouse.operators import quality
from feedhouse.operators.quality import Rule

VERSION = ["file_name", "file_modified"]
LINE_KEY = ["file_name", "file_modified", "line_number"]
EXPECTED_FIELDS = 6


def data_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_rows").where(F.col("line_number") > 1)


def checked_lines(lines: DataFrame, rules=EVENT_RULES, malformed: bool = False) -> DataFrame:
    """Blank-fold, drop in-file repeats and run the rules on what is kept.

    With ``malformed`` a line without six fields gets only its field-count
    message, as staging reports it.
    """
    folded = quality.fold_blanks(lines, EVENT_FIELDS)
    kept = quality.dedupe_lines(folded, VERSION, EVENT_FIELDS, carry=["field_count", "extra_fields"])
    if malformed:
        return quality.split_checks(kept, list(rules), "field_count", EXPECTED_FIELDS)
    return quality.split_checks(kept, list(rules))


def _single_check(spark, folder, rule: Rule) -> DataFrame:
    lines = quality.fold_blanks(data_lines(spark, folder), EVENT_FIELDS)
    return quality.check_column(lines, rule).select(*LINE_KEY, "failed", "message")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose example_id is missing or blank."""
    return _single_check(spark, folder, Rule("example_id", "not_null"))


def check_is_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount is not a number."""
    return _single_check(spark, folder, Rule("amount", "is_numeric"))


def check_value_between(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount is outside [-100000, 100000] or not numeric."""
    return _single_check(spark, folder, Rule("amount", "value_between", min_value=-100000, max_value=100000))


def check_greater_than(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount is not strictly above 0."""
    return _single_check(spark, folder, Rule("amount", "greater_than", min_value=0))


def check_less_than(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount is not strictly below 5000."""
    return _single_check(spark, folder, Rule("amount", "less_than", max_value=5000))


def check_match_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose account reference holds no ACCT-<7 digits>."""
    return _single_check(spark, folder, Rule("account_ref", "match_regex", regex="ACCT-[0-9]{7}"))


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines with null tokens and empty fields turned into nulls."""
    lines = data_lines(spark, folder)
    return quality.fold_nulls(lines, EVENT_FIELDS).select(*LINE_KEY, *EVENT_FIELDS)


def cast_declared_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed id, amount and event time per line, with the columns that failed."""
    typed = quality.cast_fields(data_lines(spark, folder),
                                {"example_id": "bigint", "amount": "double", "event_time": "timestamp"})
    return typed.select(*LINE_KEY, "example_id", "amount", "event_time", "cast_errors")


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First line of each group of equal lines per file version, with its count."""
    kept = quality.dedupe_lines(data_lines(spark, folder), VERSION, EVENT_FIELDS)
    return kept.select(*LINE_KEY, "dup_count")


def failed_check_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every line breaking a rule, with its messages in rule order."""
    lines = quality.fold_blanks(data_lines(spark, folder), EVENT_FIELDS)
    return (lines.withColumn("failed_checks", quality.failed_checks(EVENT_RULES))
            .where(F.size("failed_checks") > 0).select(*LINE_KEY, "failed_checks"))


def quality_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated lines with their pass flag and failure list."""
    return checked_lines(data_lines(spark, folder)).select(*LINE_KEY, "passed", "failed_checks")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed lines per file version and message, as staging would quarantine them."""
    checked = checked_lines(data_lines(spark, folder), malformed=True).where(~F.col("passed"))
    return (checked.select(*VERSION, F.explode("failed_checks").alias("message"))
            .groupBy(*VERSION, "message").agg(F.count(F.lit(1)).alias("failed_rows")))


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failing lines per provider, message and delivery day, clean days included."""
    checked = checked_lines(data_lines(spark, folder), malformed=True).select(
        F.upper(before_first("file_name", "_")).alias("provider"), F.to_date("file_modified").alias("day"), "failed_checks")
    days = checked.groupBy("provider", "day").agg(F.count("*").alias("lines"))
    failed = (checked.select("provider", "day", F.explode("failed_checks").alias("message"))
              .groupBy("provider", "message", "day").agg(F.count("*").alias("failed_lines")))
    return (days.join(failed.select("provider", "message").distinct(), "provider")
            .join(failed, ["provider", "message", "day"], "left").fillna(0, ["failed_lines"])
            .select("provider", "message", "day", "lines", "failed_lines",
                    (F.col("failed_lines") / F.col("lines")).alias("failed_share")))


def custom_quality_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's own pass/fail hook; datasets without one pass every line."""
    lines = data_lines(spark, folder)
    out = quality.apply_hooks(lines, before_first("file_name", "_"), QUALITY_HOOKS, all_pass)
    return out.select(*LINE_KEY, "passed")


def custom_transform_hook(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's own transform of its passing lines; identity otherwise."""
    passing = checked_lines(data_lines(spark, folder)).where(F.col("passed"))
    out = quality.apply_hooks(passing, before_first("file_name", "_"), TRANSFORM_HOOKS, identity)
    return out.select(*LINE_KEY, "event_category", "account_ref")


def feed_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, approximate distinct accounts and approximate median amount per provider and day."""
    lines = data_lines(spark, folder)
    amount = F.when(F.col("amount").rlike(PLAIN_DECIMAL_PATTERN), F.col("amount").cast("double"))
    return (lines.groupBy(F.upper(before_first("file_name", "_")).alias("provider"),
                          F.to_date("file_modified").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("account_ref", 0.02).alias("accounts"),
                 F.percentile_approx(amount, 0.5, 10000).alias("median_amount")))


# DuckDB statements of the same results.
_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
_LINES = """(SELECT file_name, file_modified, line_number, field_count,
    NULLIF(example_id, '') AS example_id, NULLIF(event_category, '') AS event_category,
    NULLIF(event_text, '') AS event_text, NULLIF(account_ref, '') AS account_ref,
    NULLIF(amount, '') AS amount, NULLIF(event_time, '') AS event_time
  FROM event_rows WHERE line_number > 1)"""


def _check_sql(fail: str, message: str) -> str:
    return (f"SELECT file_name, file_modified, line_number, ({fail}) AS failed, "
            f"CASE WHEN ({fail}) THEN '{message}' END AS message FROM {_LINES}")


_AMOUNT = _NUM.format(c="amount")
_ID = _NUM.format(c="example_id")
CHECK_NOT_NULL_SQL = _check_sql("example_id IS NULL", "example_id is NULL")
CHECK_IS_NUMERIC_SQL = _check_sql(f"({_AMOUNT}) IS NULL", "amount has non-numeric values")
CHECK_VALUE_BETWEEN_SQL = _check_sql(f"NOT coalesce(({_AMOUNT}) BETWEEN -100000 AND 100000, false)",
                                     "amount has values outside the range [-100000, 100000]")
CHECK_GREATER_THAN_SQL = _check_sql(f"NOT coalesce(({_AMOUNT}) > 0, false)",
                                    "amount has values less than or equal to 0")
CHECK_LESS_THAN_SQL = _check_sql(f"NOT coalesce(({_AMOUNT}) < 5000, false)",
                                 "amount has values greater than or equal to 5000")
CHECK_MATCH_REGEX_SQL = _check_sql("NOT coalesce(regexp_matches(account_ref, 'ACCT-[0-9]{7}'), false)",
                                   "account_ref has values that do not match regex: ACCT-[0-9]{7}")
_FAILED_CHECKS = f"""list_filter([
    CASE WHEN example_id IS NULL THEN 'example_id is NULL' END,
    CASE WHEN ({_ID}) IS NULL THEN 'example_id has non-numeric values' END,
    CASE WHEN ({_AMOUNT}) IS NULL THEN 'amount has non-numeric values' END,
    CASE WHEN NOT coalesce(({_AMOUNT}) BETWEEN -100000 AND 100000, false)
         THEN 'amount has values outside the range [-100000, 100000]' END,
    CASE WHEN NOT coalesce(regexp_matches(event_time, '^[0-9]{{14}}$'), false)
         THEN 'event_time has values that do not match regex: ^[0-9]{{14}}$' END,
    CASE WHEN NOT coalesce(regexp_matches(account_ref, '^ACCT-[0-9]{{7}}$'), false)
         THEN 'account_ref has values that do not match regex: ^ACCT-[0-9]{{7}}$' END
  ], lambda x: x IS NOT NULL)"""
FAILED_CHECK_REASONS_SQL = f"""
  SELECT file_name, file_modified, line_number, failed_checks FROM (
    SELECT file_name, file_modified, line_number, {_FAILED_CHECKS} AS failed_checks FROM {_LINES})
  WHERE len(failed_checks) > 0"""
_KEPT = f"""(SELECT file_name, file_modified, min(line_number) AS line_number,
    arg_min(field_count, line_number) AS field_count, example_id, event_category, event_text,
    account_ref, amount, event_time
  FROM {_LINES} GROUP BY file_name, file_modified, example_id, event_category, event_text,
    account_ref, amount, event_time)"""
QUALITY_SPLIT_SQL = f"""
  SELECT file_name, file_modified, line_number, len(fc) = 0 AS passed, fc AS failed_checks FROM (
    SELECT *, {_FAILED_CHECKS} AS fc FROM {_KEPT})"""
QUARANTINE_SUMMARY_SQL = f"""
  SELECT file_name, file_modified, message, count(*) AS failed_rows FROM (
    SELECT file_name, file_modified, unnest(fc) AS message FROM (
      SELECT *, CASE WHEN field_count <> 6 THEN ['row has ' || field_count || ' fields, expected 6']
                     ELSE {_FAILED_CHECKS} END AS fc FROM {_KEPT}))
  GROUP BY ALL"""
QUARANTINE_TREND_SQL = f"""
  WITH c AS (SELECT upper(split_part(file_name, '_', 1)) AS provider, CAST(file_modified AS DATE) AS day,
                    CASE WHEN field_count <> 6 THEN ['row has ' || field_count || ' fields, expected 6']
                         ELSE {_FAILED_CHECKS} END AS fc FROM {_KEPT}),
  m AS (SELECT DISTINCT provider, unnest(fc) AS message FROM c)
  SELECT c.provider, m.message, c.day, count(*) AS lines, count(*) FILTER (WHERE list_contains(c.fc, m.message)) AS failed_lines,
         count(*) FILTER (WHERE list_contains(c.fc, m.message)) / count(*) AS failed_share
  FROM c JOIN m ON m.provider = c.provider GROUP BY ALL"""
DEDUPE_ROWS_SQL = """
  SELECT file_name, file_modified, min(line_number) AS line_number, count(*) AS dup_count
  FROM event_rows WHERE line_number > 1
  GROUP BY file_name, file_modified, example_id, event_category, event_text, account_ref, amount, event_time"""
NORMALIZE_NULLS_SQL = "SELECT file_name, file_modified, line_number, " + ", ".join(
    f"CASE WHEN {c} IN ('None', 'nan', 'NaN', 'nat', 'NaT', '') THEN NULL ELSE {c} END AS {c}"
    for c in EVENT_FIELDS) + " FROM event_rows WHERE line_number > 1"
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{14}}') THEN try_strptime({c}, '%Y%m%d%H%M%S') END")
CAST_DECLARED_TYPES_SQL = f"""
  SELECT file_name, file_modified, line_number, {_INT.format(c='example_id')} AS example_id,
    {_AMOUNT} AS amount, {_TS.format(c='event_time')} AS event_time,
    list_filter([
      CASE WHEN example_id IS NOT NULL AND ({_INT.format(c='example_id')}) IS NULL THEN 'example_id' END,
      CASE WHEN amount IS NOT NULL AND ({_AMOUNT}) IS NULL THEN 'amount' END,
      CASE WHEN event_time IS NOT NULL AND ({_TS.format(c='event_time')}) IS NULL THEN 'event_time' END
    ], lambda x: x IS NOT NULL) AS cast_errors
  FROM {_LINES}"""
CUSTOM_QUALITY_HOOK_SQL = """
  SELECT file_name, file_modified, line_number,
    CASE WHEN upper(split_part(file_name, '_', 1)) = 'QUILLMARK'
         THEN coalesce(upper(trim(event_category)) IN ('ENROLLMENT', 'REFILL', 'CLAIM_PAID',
              'CLAIM_DENIED', 'COPAY_ASSIST', 'OUTREACH_CALL', 'ADDRESS_CHANGE', 'PRIOR_AUTH',
              'TRANSFER_IN', 'TRANSFER_OUT', 'SHIPMENT', 'CANCELLATION'), false)
         ELSE true END AS passed
  FROM event_rows WHERE line_number > 1"""
CUSTOM_TRANSFORM_HOOK_SQL = f"""
  SELECT file_name, file_modified, line_number,
    CASE WHEN upper(split_part(file_name, '_', 1)) = 'BREVANT' THEN upper(trim(event_category))
         ELSE event_category END AS event_category,
    CASE WHEN upper(split_part(file_name, '_', 1)) = 'BREVANT' THEN trim(account_ref)
         ELSE account_ref END AS account_ref
  FROM (SELECT *, {_FAILED_CHECKS} AS fc FROM {_KEPT}) WHERE len(fc) = 0"""
