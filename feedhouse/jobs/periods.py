"""Period and file-name jobs over a run calendar derived from the sales table.

The run calendar is every distinct valid order time; each job derives the
reporting period (or file name) of every run time in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.functions import periods
from feedhouse.functions.names import next_version_name, record_link, report_file_name
from feedhouse.functions.text import compact_timestamp

LINK_BASE = "https://lookup.example.invalid/member/"
FILE_PATTERN = "RPT_<date>.csv"
NAME_FREQUENCIES = ["quarter", "month", "week", "hour"]


def run_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = compact_timestamp("order_date")
    return (read_table(spark, folder, "order_facts").select(t.alias("t"))
            .where(F.col("t").isNotNull()).distinct())


def _periods(spark, folder, fn) -> DataFrame:
    p = fn(F.col("t"))
    return run_calendar(spark, folder).select("t", p.target.alias("target"),
                                              p.period_start.alias("period_start"),
                                              p.period_end.alias("period_end"))


def period_half_year(spark: SparkSession, folder: str) -> DataFrame:
    """Last completed half-year per run time."""
    return _periods(spark, folder, periods.period_half_year)


def period_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter holding the date one month earlier, per run time."""
    return _periods(spark, folder, periods.period_quarter)


def period_month(spark: SparkSession, folder: str) -> DataFrame:
    """Previous calendar month per run time."""
    return _periods(spark, folder, periods.period_month)


def period_week(spark: SparkSession, folder: str) -> DataFrame:
    """Previous Monday-to-Sunday week per run time."""
    return _periods(spark, folder, lambda t: periods.period_week(t, "MONDAY"))


def period_day(spark: SparkSession, folder: str) -> DataFrame:
    """Yesterday, or Friday to Sunday on Mondays, per run time."""
    return _periods(spark, folder, periods.period_day)


def period_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly report period per run time, overnight in the first business hour."""
    return _periods(spark, folder, periods.period_hour)


def period_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current calendar year per run time."""
    return _periods(spark, folder, lambda t: periods.period_current(t, "year"))


def report_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Export names per run time, frequency and restatement flag."""
    cal = run_calendar(spark, folder)
    t = F.col("t")
    q_target = periods.period_quarter(t).target
    date_by_freq = {"quarter": t, "month": periods.period_month(t).period_start,
                    "week": periods.period_week(t).period_start, "hour": t}
    parts = []
    for freq in NAME_FREQUENCIES:
        quarter = F.quarter(q_target) if freq == "quarter" else None
        for restate in (False, True):
            parts.append(cal.select(
                "t", F.lit(freq).alias("frequency"), F.lit(restate).alias("restatement"),
                report_file_name(FILE_PATTERN, date_by_freq[freq], quarter, restate).alias("file_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def version_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Next version name of every requested or exported file name."""
    names = (read_table(spark, folder, "approval_requests").select(F.col("original_filename").alias("file_name"))
             .unionByName(read_table(spark, folder, "export_log")
                          .select(F.col("exported_file_name").alias("file_name")))
             .where(F.col("file_name").isNotNull()).distinct())
    return names.select("file_name", next_version_name("file_name").alias("next_name"))


def record_links(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup links for member ids that have an original id."""
    ids = read_table(spark, folder, "id_map")
    return ids.select("recipient_id", "id_type", "obfuscated_id",
                      record_link(LINK_BASE, "obfuscated_id", F.col("original_id").isNotNull(),
                                  F.col("id_type") == "MEMBER").alias("link"))


_CAL = """(SELECT DISTINCT strptime(order_date, '%Y%m%d%H%M%S') AS t FROM order_facts
           WHERE regexp_full_match(order_date, '[0-9]{14}') AND try_strptime(order_date, '%Y%m%d%H%M%S') IS NOT NULL)"""
_US = "INTERVAL 1 MICROSECOND"
PERIOD_HOUR_SQL = f"""
  SELECT t, CASE WHEN hour(t) = 8 THEN s ELSE date_trunc('hour', t) END AS target, s AS period_start, e - {_US} AS period_end
  FROM (SELECT t,
    CASE WHEN hour(t) = 8 THEN CAST(CAST(t AS DATE) - 1 AS TIMESTAMP) + INTERVAL 19 HOUR
         ELSE date_trunc('hour', t - INTERVAL 2 HOUR) END AS s,
    CASE WHEN hour(t) = 8 THEN CAST(CAST(t AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR
         ELSE date_trunc('hour', t - INTERVAL 2 HOUR) + INTERVAL 1 HOUR END AS e FROM {_CAL})"""
PERIOD_DAY_SQL = f"""
  SELECT t, CASE WHEN isodow(t) = 1 THEN CAST(CAST(t AS DATE) AS TIMESTAMP) ELSE t - INTERVAL 1 DAY END AS target,
    CAST(CAST(t AS DATE) - CASE WHEN isodow(t) = 1 THEN 3 ELSE 1 END AS TIMESTAMP) AS period_start,
    CAST(CAST(t AS DATE) AS TIMESTAMP) - {_US} AS period_end FROM {_CAL}"""
PERIOD_WEEK_SQL = f"""
  SELECT t, target, s AS period_start, s + INTERVAL 7 DAY - {_US} AS period_end
  FROM (SELECT t, t - INTERVAL 7 DAY AS target,
          CAST(CAST(t - INTERVAL 7 DAY AS DATE) - CAST(isodow(t - INTERVAL 7 DAY) - 1 AS INTEGER) AS TIMESTAMP) AS s FROM {_CAL})"""
PERIOD_MONTH_SQL = f"""
  SELECT t, target, date_trunc('month', target) AS period_start,
         date_trunc('month', target) + INTERVAL 1 MONTH - {_US} AS period_end
  FROM (SELECT t, t - INTERVAL 1 MONTH AS target FROM {_CAL})"""
PERIOD_QUARTER_SQL = f"""
  SELECT t, target, date_trunc('quarter', target) AS period_start,
         date_trunc('quarter', target) + INTERVAL 3 MONTH - {_US} AS period_end
  FROM (SELECT t, t - INTERVAL 1 MONTH AS target FROM {_CAL})"""
PERIOD_HALF_YEAR_SQL = f"""
  SELECT t, s AS target, s AS period_start, s + INTERVAL 6 MONTH - {_US} AS period_end
  FROM (SELECT t, CAST(CASE WHEN month(t) BETWEEN 4 AND 9 THEN make_date(year(t) - 1, 10, 1)
                            WHEN month(t) >= 10 THEN make_date(year(t), 4, 1)
                            ELSE make_date(year(t) - 1, 4, 1) END AS TIMESTAMP) AS s FROM {_CAL})"""
PERIOD_CURRENT_SQL = f"""
  SELECT t, date_trunc('year', t) AS target, date_trunc('year', t) AS period_start,
         date_trunc('year', t) + INTERVAL 1 YEAR - {_US} AS period_end FROM {_CAL}"""
VERSION_FILE_NAMES_SQL = """
  SELECT file_name, CASE WHEN regexp_full_match(stem, '.*V[0-9]+')
      THEN regexp_extract(stem, '^(.*V)([0-9]+)$', 1) || CAST(CAST(regexp_extract(stem, '^(.*V)([0-9]+)$', 2) AS HUGEINT) + 1 AS VARCHAR) || ext
      ELSE stem || '_V1' || ext END AS next_name
  FROM (SELECT file_name,
          CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1) ELSE file_name END AS stem,
          CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '(\\.[^.]*)$', 1) ELSE '' END AS ext
        FROM (SELECT original_filename AS file_name FROM approval_requests
              UNION SELECT exported_file_name FROM export_log) WHERE file_name IS NOT NULL)"""
RECORD_LINKS_SQL = """
  SELECT recipient_id, id_type, obfuscated_id,
         CASE WHEN id_type = 'MEMBER' AND original_id IS NOT NULL
              THEN 'https://lookup.example.invalid/member/' || obfuscated_id END AS link FROM id_map"""
REPORT_FILE_NAMES_SQL = f"""
  WITH c AS {_CAL},
  n AS (SELECT t, 'quarter' AS frequency, 'RPT_' || strftime(t, '%Y%m%d%H%M%S') || '_Q'
               || quarter(t - INTERVAL 1 MONTH) || '.csv' AS name FROM c
        UNION ALL SELECT t, 'month', 'RPT_' || strftime(date_trunc('month', t - INTERVAL 1 MONTH), '%Y%m%d%H%M%S')
               || '.csv' FROM c
        UNION ALL SELECT t, 'week', 'RPT_' || strftime(CAST(CAST(t - INTERVAL 7 DAY AS DATE)
               - CAST(isodow(t - INTERVAL 7 DAY) - 1 AS INTEGER) AS TIMESTAMP), '%Y%m%d%H%M%S') || '.csv' FROM c
        UNION ALL SELECT t, 'hour', 'RPT_' || strftime(t, '%Y%m%d%H%M%S') || '.csv' FROM c)
  SELECT t, frequency, false AS restatement, name AS file_name FROM n
  UNION ALL SELECT t, frequency, true, replace(name, '.csv', '_RESTATE.csv') FROM n"""
