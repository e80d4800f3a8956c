"""Every stored report period exported to all of a recipient's destinations, each in its own format."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.csvtext import csv_line, header_line, value_text
from feedhouse.operators import snapshots
from feedhouse.operators.exports import CRLF, LF, write_documents
from feedhouse.operators.reports import trailer_text
from feedhouse.plans.reporting import LOGGED_ONCE, ReportSpec
from feedhouse.plans.store import AppendTable
from feedhouse.sources.workbooks import write_workbooks

PERIOD = ["report_start_date", "report_end_date"]
#: File endings of the text destinations.
ENDINGS = {"CSV": "csv", "COUNTED": "txt", "TRAILER": "dat"}


def latest_rows(snaps: DataFrame) -> DataFrame:
    """The latest row of each record in each period; of equally late ones that of the highest run id."""
    rest = [c for c in snaps.columns if c not in (*PERIOD, "report_record_id")]
    last = F.max_by(F.struct(*rest), F.struct("inserted_on", "report_run_id"))
    return snaps.groupBy(*PERIOD, "report_record_id").agg(last.alias("_r")).select(*PERIOD, "report_record_id", "_r.*")


def text_documents(rows: DataFrame, columns: list[str], run_date: date) -> DataFrame:
    """The lines of all text files of all periods: destination, period, section, line and line_end.

    ``CSV`` has a header; ``COUNTED`` begins with the number of rows and
    separates fields by ``|``; ``TRAILER`` stands between a dated record and
    one with the number of rows and the sum of sales.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    plain = F.concat_ws("|", *[F.coalesce(value_text(F.col(c), types[c]), F.lit("")) for c in columns])
    n, total = F.col("n"), F.coalesce("total", F.lit(0)).cast("decimal(38,2)")

    def lines(*found) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(to).alias("destination"), F.lit(section).alias("section"), line.alias("line"),
                                           F.lit(end).alias("line_end")) for to, section, line, end in found]))

    body = rows.select(*PERIOD, lines(("CSV", 1, csv_line(rows, columns), CRLF), ("COUNTED", 1, csv_line(rows, columns, "|"), LF),
                                      ("TRAILER", 1, plain, LF)))
    totals = rows.groupBy(*PERIOD).agg(F.count("*").alias("n"), F.sum("total_sales").alias("total"))
    frame = totals.select(*PERIOD, lines(
        ("CSV", 0, F.lit(header_line(columns)), CRLF), ("COUNTED", 0, F.concat(F.lit("Records|"), n), LF),
        ("TRAILER", 0, F.lit(f"H{run_date:%Y%m%d}22"), LF), ("TRAILER", 2, trailer_text(n, total), LF)))
    return body.unionByName(frame)


def export_destinations(snaps: DataFrame, log: AppendTable, archive_root: str, spec: ReportSpec, clock: datetime) -> DataFrame:
    """Write and log three text files and a workbook for every stored period; return the text lines.

    All text files come from one Spark job, each under its final name.  A
    retry with the same ``clock`` replaces the files and logs each once.
    """
    rows, folder, columns = latest_rows(snaps), spec.archive_folder(archive_root), list(spec.columns)
    stem = F.concat(F.lit(f"{spec.file_stem}_"), *[F.concat(F.date_format(c, "yyyyMMddHHmmss"), F.lit("_")) for c in PERIOD],
                    F.lit(f"{clock:%Y%m%d%H%M%S}"))
    ending = F.create_map(*[F.lit(x) for pair in ENDINGS.items() for x in pair])
    docs = text_documents(rows, columns, clock.date()).withColumn("file_name", F.concat(stem, F.lit("."), ending[F.col("destination")])).persist()
    write_documents(docs, folder)
    books = write_workbooks(rows.withColumn("workbook", stem), columns, "report_record_id", folder)

    files = docs.select(*PERIOD, "file_name").distinct().unionByName(
        books.join(rows.select(*PERIOD, stem.alias("stem")).distinct(), "stem").select(*PERIOD, F.col("workbook").alias("file_name")))
    entries = files.join(snapshots.latest_extraction(snaps), PERIOD).select(
        F.lit(spec.database).alias("report_database"), F.lit(spec.recipient).alias("report_schema"), F.lit(spec.table).alias("report_table"),
        "report_run_id", F.col("file_name").alias("exported_file_name"), F.lit(clock).cast("timestamp_ntz").alias("exported_date"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("submitted_date", "timestamp_ntz"), ("corrected_date", "timestamp_ntz"), ("corrected_by", "string"))])
    log.append_missing(entries, LOGGED_ONCE)
    return docs.select("destination", *PERIOD, "line")
