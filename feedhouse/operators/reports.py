"""The partner report: sales per region and category, ranked by region.

``top_regions`` is the flagship report.  It filters sales rows to a period,
sums them per region and product category, ranks regions by total sales
(descending, ties share a rank and leave a gap, null totals last) and keeps
the rows of the top ``k`` ranks.  The steps are exposed separately because
other jobs reuse them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import compact_timestamp
from feedhouse.operators.ranking import global_rank

REPORT_COLUMNS = ["region", "product_category", "total_sales", "total_orders", "region_rank"]


def _compact(ts: datetime) -> str:
    return ts.strftime("%Y%m%d%H%M%S")


def filter_period(sales: DataFrame, start: datetime, end: datetime, date_col: str = "order_date",
                  out: str = "order_ts") -> DataFrame:
    """Keep rows whose compact date text parses to a time in [start, end].

    Valid compact texts sort like the times they encode, so a text range is
    added first: it reaches the Parquet scan as a pushed filter and skips row
    groups, and the exact parsed test runs on what is left.
    """
    text = F.col(date_col)
    ts = compact_timestamp(text)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (sales.where((text >= _compact(start)) & (text <= _compact(end)))
            .withColumn(out, ts)
            .where(F.col(out).between(lo, hi)))


def category_totals(sales: DataFrame) -> DataFrame:
    """Sum of sales and count of non-null order ids per region and category."""
    return (sales.groupBy("region", "product_category")
            .agg(F.sum("sales_amount").cast("decimal(28,2)").alias("total_sales"),
                 F.count("order_id").alias("total_orders")))


def region_totals(categories: DataFrame) -> DataFrame:
    return (categories.groupBy("region")
            .agg(F.sum("total_sales").cast("decimal(28,2)").alias("total_sales")))


def rank_regions(regions: DataFrame) -> DataFrame:
    """region_rank = 1 + regions with a strictly greater total; nulls last."""
    return global_rank(regions, [F.desc_nulls_last("total_sales")], "region_rank")


def join_region_ranks(categories: DataFrame, ranks: DataFrame) -> DataFrame:
    """Inner equi-join on region: the null region is ranked but drops out."""
    return (categories.join(ranks.select("region", "region_rank"), "region")
            .select(*REPORT_COLUMNS))


def ranked_categories(sales: DataFrame, start: datetime, end: datetime) -> tuple[DataFrame, DataFrame]:
    """(category totals, region ranks) of the period, scanning the sales once.

    The category aggregate (regions x categories of one period) is cached:
    the region ranking first counts it to choose its strategy, and the report
    joins it back, so both reuse one scan.
    """
    cats = category_totals(filter_period(sales, start, end)).persist()
    return cats, rank_regions(region_totals(cats))


def top_regions(sales: DataFrame, start: datetime, end: datetime, k: int = 5) -> DataFrame:
    """The flagship report for [start, end], keeping region ranks <= k (ties kept)."""
    cats, ranks = ranked_categories(sales, start, end)
    return join_region_ranks(cats, ranks).where(F.col("region_rank") <= k)


def order_report(df: DataFrame) -> DataFrame:
    return df.orderBy("region_rank", F.desc_nulls_last("total_sales"), "region", "product_category")


def control_totals(df: DataFrame, amount_col: str) -> DataFrame:
    """Row count, exact amount total (0.00 when none) and the trailer text."""
    agg = df.agg(F.count(F.lit(1)).alias("record_count"),
                 F.coalesce(F.sum(amount_col), F.lit(0)).cast("decimal(38,2)").alias("amount_total"))
    return agg.withColumn("trailer", trailer_text(F.col("record_count"), F.col("amount_total")))


def _zero_pad(text, width: int):
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def trailer_text(count, total):
    """'F' + 9-digit count + signed total zero-padded to 15 characters."""
    sign = F.when(total < 0, F.lit("-")).otherwise(F.lit("+"))
    body = F.abs(total).cast("decimal(38,2)").cast("string")
    return F.concat(F.lit("F"), _zero_pad(count.cast("string"), 9), sign, _zero_pad(body, 14))
