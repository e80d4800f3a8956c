"""What stored tables lack or hold wrongly, compared with the data they come from."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = ["report_start_date", "report_end_date"]


def changed_report_rows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of stored report periods that differ from a fresh computation.

    Both sides meet by period, region and category in one aggregation, in which
    missing values equal each other.  Of several stored rows the latest
    counts, so corrections win.
    """
    key, values = [*PERIOD, "region", "product_category"], ["total_sales", "total_orders", "region_rank"]
    order = F.struct("inserted_on", "report_record_id", "report_run_id")
    old = stored.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("stored")).withColumn("fresh", F.lit(None))
    new = fresh.select(*key, F.lit(None).alias("stored"), F.struct(*values).alias("fresh"))
    both = old.select(*key, "stored", F.col("fresh").cast(new.schema["fresh"].dataType)).unionByName(
        new.select(*key, F.col("stored").cast(old.schema["stored"].dataType), "fresh"))
    met = both.groupBy(*key).agg(F.first("stored", ignorenulls=True).alias("stored"), F.first("fresh", ignorenulls=True).alias("fresh"))
    same = reduce(and_, [F.col(f"stored.{v}").eqNullSafe(F.col(f"fresh.{v}")) for v in values])
    change = F.when(F.col("stored").isNull(), "MISSING").when(F.col("fresh").isNull(), "OBSOLETE").when(~same, "CHANGED")
    return met.withColumn("change", change).where("change is not null").select(
        *key, "change", F.col("stored.total_sales").alias("stored_sales"), F.col("fresh.total_sales").alias("fresh_sales"),
        F.col("stored.total_orders").alias("stored_orders"), F.col("fresh.total_orders").alias("fresh_orders"))


def unapplied_keys(files: DataFrame, lines: DataFrame, target: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """How many keys of each loaded file the target lacks, or holds with other values than last delivered.

    ``files`` has data_file and data_modified; ``lines`` also has line_number
    and ``fields``.  A key's last delivery is judged in the file that made it.
    """
    file = ["data_file", "data_modified"]
    in_file = lines.where(F.col(key).isNotNull()).groupBy(key, *file).agg(F.max_by(F.struct(*fields), "line_number").alias("_values"))
    # A lone row per key meets the target's rows, so a key that is common in either costs no more than its own rows.
    last = in_file.groupBy(key).agg(F.max_by(F.struct(*file, "_values"), F.struct("data_modified", "data_file")).alias("_last"))
    held = target.select(F.col(key).alias("_held"), F.struct(*fields).alias("_row"))
    equal = reduce(and_, [F.col(f"_row.{c}").eqNullSafe(F.col(f"_last._values.{c}")) for c in fields])
    judged = (last.join(held, F.col(key) == F.col("_held"), "left").groupBy(key)
              .agg(F.first("_last").alias("_last"), F.max(F.col("_held").isNotNull()).alias("_there"),
                   F.max(F.coalesce(equal & F.col("_held").isNotNull(), F.lit(False))).alias("_current")))
    outdated = F.col("_there") & ~F.col("_current") & (F.col("data_modified") == F.col("_last.data_modified")) \
        & (F.col("data_file") == F.col("_last.data_file"))
    counts = in_file.drop("_values").join(judged, key).groupBy(*file).agg(
        F.count("*").alias("keys"), F.count_if(~F.col("_there")).alias("missing_keys"), F.count_if(outdated).alias("outdated_keys"))
    return files.join(counts, file, "left").fillna(0, ["keys", "missing_keys", "outdated_keys"])


def unsent_rows(stored: DataFrame, delivered: DataFrame, corrections_suffix: str) -> DataFrame:
    """The latest row of each report record that no delivered file holds.

    ``delivered`` has the log rows of the report's delivered files.  A file of
    corrections holds the rows of its own run, any other file whole periods, and
    none holds rows that came after its export.  So the last export of a run and
    the last one of a period tell for each row whether it was sent.
    """
    corrects = F.upper("report_table").endswith(corrections_suffix)
    runs = delivered.groupBy("report_run_id").agg(F.max(F.when(corrects, F.col("exported_date"))).alias("_run_sent"),
                                                  F.max(F.when(~corrects, F.col("exported_date"))).alias("_whole_sent"))
    rows = stored.join(runs, "report_run_id", "left")
    periods = rows.groupBy(*PERIOD).agg(F.max("_whole_sent").alias("_period_sent"))
    sent = F.coalesce(F.col("inserted_on") <= F.greatest("_run_sent", "_period_sent"), F.lit(False))
    records = rows.drop("_whole_sent").join(periods, PERIOD).withColumn("_sent", sent).groupBy(*PERIOD, "report_record_id").agg(
        F.max_by(F.struct("report_run_id", "inserted_on", "total_sales", "_sent"), F.struct("inserted_on", "report_run_id")).alias("_last"),
        F.bool_or("_sent").alias("sent_before"))
    return records.where(~F.col("_last._sent")).select(*PERIOD, "report_record_id", "_last.report_run_id", "_last.inserted_on",
                                                       "_last.total_sales", "sent_before")


def uncovered_spans(files: DataFrame, dataset: list[str]) -> DataFrame:
    """Stretches between the first and the last loaded extract of a dataset that no loaded extract covers.

    ``files`` has extract_begin, extract_end (exclusive), loaded and data_file.
    ``waiting_files`` counts the files not loaded yet whose extracts share time
    with the gap; the two meet by calendar day, so only near ones are compared.
    """
    spans = files.where("extract_end > extract_begin").withColumn("_loaded", F.coalesce("loaded", F.lit(False)))
    loaded = spans.where("_loaded").groupBy(*dataset, "extract_begin").agg(F.max("extract_end").alias("extract_end"))
    earlier = Window.partitionBy(*dataset).orderBy("extract_begin").rowsBetween(Window.unboundedPreceding, -1)
    gaps = loaded.withColumn("gap_start", F.max("extract_end").over(earlier)).where("gap_start < extract_begin") \
        .select(*dataset, "gap_start", F.col("extract_begin").alias("gap_end"))

    def by_day(rows: DataFrame, start: str, end: str) -> DataFrame:
        return rows.withColumn("_day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))

    waiting = spans.where("not _loaded").select(*dataset, "extract_begin", "extract_end", "data_file").distinct()
    met = by_day(gaps, "gap_start", "gap_end").join(by_day(waiting, "extract_begin", "extract_end"), [*dataset, "_day"]) \
        .where("extract_begin < gap_end and extract_end > gap_start")
    counts = met.groupBy(*dataset, "gap_start").agg(F.count_distinct("data_file").alias("waiting_files"))
    return gaps.join(counts, [*dataset, "gap_start"], "left").fillna(0, ["waiting_files"])
