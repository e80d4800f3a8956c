"""Stored report snapshots: record ids, periods, versions and review numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.ranking import global_rank

METADATA_COLUMNS = ["report_run_id", "report_record_id", "report_start_date", "report_end_date",
                    "inserted_on", "source_data", "updated_on", "updated_by"]
ID_BUCKETS = 64


def period_counts(snapshots: DataFrame) -> DataFrame:
    """Stored rows and distinct runs per exact (start, end) period."""
    return (snapshots.groupBy("report_start_date", "report_end_date")
            .agg(F.count(F.lit(1)).alias("stored_rows"),
                 F.count_distinct("report_run_id").alias("runs")))


def missing_periods(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Periods (report_start_date, report_end_date) with no stored row."""
    stored = snapshots.select("report_start_date", "report_end_date").distinct()
    return periods.join(stored, ["report_start_date", "report_end_date"], "left_anti")


def period_rows(snapshots: DataFrame, start, end) -> DataFrame:
    return snapshots.where((F.col("report_start_date") == F.lit(start).cast("timestamp_ntz"))
                           & (F.col("report_end_date") == F.lit(end).cast("timestamp_ntz")))


def latest_per_record(rows: DataFrame, key: str = "report_record_id", order: str = "inserted_on") -> DataFrame:
    """The latest row per record id (corrections win over originals)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in rows.columns]), F.col(order))
    return rows.groupBy(key).agg(latest.alias("_r")).select("_r.*")


def latest_extraction(snapshots: DataFrame) -> DataFrame:
    """Each period's latest extraction run: ``report_run_id`` beside the period.

    A correction repeats the record id of a row that was there before, so only
    the first row of each record tells which run extracted it.
    """
    period = ["report_start_date", "report_end_date"]
    first = snapshots.groupBy(*period, "report_record_id").agg(F.min(F.struct("inserted_on", "report_run_id")).alias("_run"))
    return first.groupBy(*period).agg(F.max("_run").alias("_run")).select(*period, "_run.report_run_id")


def current_max_id(snapshots: DataFrame, key: str = "report_record_id") -> int:
    """The table's largest record id (0 when empty): a single aggregated value."""
    return int(snapshots.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def assign_record_ids(rows: DataFrame, base: int, order: list[str], out: str = "report_record_id",
                      buckets: int = ID_BUCKETS) -> DataFrame:
    """Give each row a unique id above ``base``.

    Rows are hashed into buckets; a bucket's offset is the count of the
    buckets before it, so numbering runs in parallel per bucket and only
    ``buckets`` counts are combined.  Ids depend only on the row values.
    """
    keyed = rows.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_b", "_off")
    within = Window.partitionBy("_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = (keyed.join(F.broadcast(offsets), "_b")
                .withColumn(out, (F.lit(base) + F.col("_off") + F.row_number().over(within)).cast("bigint")))
    return numbered.drop("_b", "_off")


def number_review_rows(snapshots: DataFrame) -> DataFrame:
    """1-based row numbers per run in record-id order."""
    rest = [c for c in snapshots.columns if c not in ("report_run_id", "report_record_id", "inserted_on")]
    w = Window.partitionBy("report_run_id").orderBy("report_record_id", "inserted_on", *rest)
    return snapshots.select("report_run_id", "report_record_id", F.row_number().over(w).alias("row_number"))


def export_projection(rows: DataFrame, drop: list[str] | None = None, case: str = "upper") -> DataFrame:
    """Drop metadata columns by name; fold the others' names and strip quotes."""
    drop = set(drop if drop is not None else METADATA_COLUMNS)
    if "" in drop:
        raise ValueError("an empty column name would drop every column")
    kept = [c for c in rows.columns if c not in drop]

    def fold(name: str) -> str:
        name = name.replace('"', "").replace("'", "")
        return name.upper() if case == "upper" else name.lower() if case == "lower" else name

    return rows.select(*[F.col(f"`{c}`").alias(fold(c)) for c in kept])


def earliest_period(snapshots: DataFrame) -> DataFrame:
    """One row: the stored period with the earliest start (earliest end on ties)."""
    return snapshots.agg(F.min_by(F.struct("report_start_date", "report_end_date"),
                                  F.struct("report_start_date", "report_end_date")).alias("p")) \
        .select("p.report_start_date", "p.report_end_date")


def positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """1-based position over the whole frame in ``order``."""
    return global_rank(df, order, out, method="row_number").withColumn(out, F.col(out).cast("int"))
