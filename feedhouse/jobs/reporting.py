"""Report jobs over the sales table ``order_facts``.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The default period is March 2024.  The ``*_SQL`` constants state
the same results in DuckDB SQL over views named like the tables; the tests
compare the jobs with them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.operators import reports

PERIOD_START = datetime(2024, 3, 1, 0, 0, 0)
PERIOD_END = datetime(2024, 3, 31, 23, 59, 59, 999999)
TOP_K = 5


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_facts")


def top_regions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: top five regions of March 2024 with their category totals."""
    return reports.order_report(reports.top_regions(sales(spark, folder), PERIOD_START, PERIOD_END, TOP_K))


def sales_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales sum and order-id count per region and category in the period."""
    return reports.category_totals(reports.filter_period(sales(spark, folder), PERIOD_START, PERIOD_END))


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows of the period with their parsed order time."""
    return reports.filter_period(sales(spark, folder), PERIOD_START, PERIOD_END)


def rank_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Every region of the period with its total and rank (null region included)."""
    _, ranks = reports.ranked_categories(sales(spark, folder), PERIOD_START, PERIOD_END)
    return ranks.select("region", "total_sales", "region_rank")


def join_region_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals of non-null regions with their region rank, no cut."""
    cats, ranks = reports.ranked_categories(sales(spark, folder), PERIOD_START, PERIOD_END)
    return reports.join_region_ranks(cats, ranks)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Record count, amount total and trailer text over all sales rows."""
    return reports.control_totals(sales(spark, folder), "sales_amount")


_IN_PERIOD = """
  SELECT *, try_strptime(order_date, '%Y%m%d%H%M%S') AS order_ts FROM order_facts
  WHERE regexp_full_match(order_date, '[0-9]{14}')
    AND try_strptime(order_date, '%Y%m%d%H%M%S')
        BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59.999999'
"""
_CATEGORY_TOTALS = f"""
  SELECT region, product_category, CAST(SUM(sales_amount) AS DECIMAL(28,2)) AS total_sales,
         COUNT(order_id) AS total_orders
  FROM ({_IN_PERIOD}) GROUP BY region, product_category
"""
_REGION_RANKS = f"""
  SELECT region, CAST(SUM(total_sales) AS DECIMAL(28,2)) AS total_sales,
         CAST(RANK() OVER (ORDER BY SUM(total_sales) DESC NULLS LAST) AS BIGINT) AS region_rank
  FROM ({_CATEGORY_TOTALS}) GROUP BY region
"""

FILTER_PERIOD_SQL = _IN_PERIOD
SALES_BY_REGION_CATEGORY_SQL = _CATEGORY_TOTALS
RANK_REGIONS_SQL = _REGION_RANKS
JOIN_REGION_RANKS_SQL = f"""
  SELECT c.region, c.product_category, c.total_sales, c.total_orders, r.region_rank
  FROM ({_CATEGORY_TOTALS}) c JOIN ({_REGION_RANKS}) r ON c.region = r.region
"""
TOP_REGIONS_REPORT_SQL = f"SELECT * FROM ({JOIN_REGION_RANKS_SQL}) WHERE region_rank <= 5"
CONTROL_TOTALS_SQL = """
  SELECT COUNT(*) AS record_count, CAST(COALESCE(SUM(sales_amount), 0) AS DECIMAL(38,2)) AS amount_total,
         'F' || lpad(CAST(COUNT(*) AS VARCHAR), 9, '0')
             || CASE WHEN COALESCE(SUM(sales_amount), 0) < 0 THEN '-' ELSE '+' END
             || lpad(CAST(CAST(abs(COALESCE(SUM(sales_amount), 0)) AS DECIMAL(38,2)) AS VARCHAR), 14, '0')
             AS trailer
  FROM order_facts
"""
