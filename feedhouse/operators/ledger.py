"""File discovery and ledger bookkeeping as joins over a listing table.

The source listing (a manifest of path, name and modification time) and the
ledger are both tables, so discovering new or changed files, pairing data
and control files and numbering files for staging are ordinary joins and
aggregates over all files at once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.names import (CONTROL_SUFFIXES, DATA_SUFFIXES, feed_kind, file_stem,
                                       landing_date, stage_zone_key)
from feedhouse.functions.text import ends_with_ci, whole_seconds

EMPTY_SOURCE = "Empty Source"
#: Connections whose modification times tell that a known file has changed.
TIMED_CONNECTIONS = ("S3", "FOLDER")


def is_data_file(name) -> Column:
    return ends_with_ci(name, *DATA_SUFFIXES)


def is_control_file(name) -> Column:
    return ends_with_ci(name, *CONTROL_SUFFIXES)


def source_files(listing: DataFrame) -> DataFrame:
    """One row per path, without folder markers, at its latest listing."""
    files = listing.where((F.col("file_name") != "") & ~F.col("file_path").endswith("/"))
    latest = F.max_by(F.struct("file_name", "provider", "modified_time", "size_bytes"),
                      F.struct("modified_time", "listed_at"))
    return (files.groupBy("file_path").agg(latest.alias("f"))
            .select("file_path", "f.file_name", "f.provider", "f.modified_time", "f.size_bytes"))


def distinct_listings(listing: DataFrame) -> DataFrame:
    """Repeated listing rows of a path and time count once (latest listing wins)."""
    latest = F.max_by(F.struct("file_name", "provider", "connection", "size_bytes"), F.col("listed_at"))
    return (listing.groupBy("file_path", "modified_time").agg(latest.alias("f"))
            .select("file_path", "modified_time", "f.file_name", "f.provider", "f.connection",
                    "f.size_bytes"))


def filter_arrivals(listing: DataFrame, prefix: str, start: datetime, end: datetime) -> DataFrame:
    """Files whose name holds ``prefix`` and whose time is in [start, end)."""
    kept = listing.where(F.col("file_name").contains(prefix)
                         & (F.col("modified_time") >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col("modified_time") < F.lit(end).cast("timestamp_ntz")))
    return distinct_listings(kept).select("file_path", "file_name", "provider", "modified_time",
                                          "size_bytes")


def classify(names: DataFrame, name_col: str = "file_name") -> DataFrame:
    kind = feed_kind(name_col)
    return names.select(name_col, file_stem(name_col).alias("stem"), kind.feed_type.alias("feed_type"),
                        kind.role.alias("role"))


def pair_data_control(names: DataFrame) -> DataFrame:
    """Data (.DAT) and control (.TRG) names sharing a case-sensitive stem."""
    n = names.select("file_name").where(F.col("file_name").isNotNull()).distinct()
    data = n.where(ends_with_ci("file_name", ".dat")).select(
        file_stem("file_name").alias("stem"), F.col("file_name").alias("data_file"))
    ctrl = n.where(ends_with_ci("file_name", ".trg")).select(
        file_stem("file_name").alias("stem"), F.col("file_name").alias("control_file"))
    return data.join(ctrl, "stem")


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed data files whose exact name the provider's ledger lacks."""
    data = listing.where(is_data_file("file_name")).select("provider", "file_name").distinct()
    known = ledger.select("provider", F.col("data_file").alias("file_name"))
    return data.join(known, ["provider", "file_name"], "left_anti")


def changed_files(listing: DataFrame, ledger: DataFrame, connection: str | None = "S3") -> DataFrame:
    """NEW, CHANGED or UNCHANGED per listed data file against the ledger.

    A file's latest listed time, cut to whole seconds, is compared with the
    ledger's modification times of that name; a known file keeps its record.
    """
    files = listing.where(is_data_file("file_name"))
    if connection:
        files = files.where(F.col("connection") == connection)
    files = (files.groupBy("provider", "file_name")
             .agg(whole_seconds(F.max("modified_time")).alias("modified")))
    known = ledger.select("provider", F.col("data_file").alias("file_name"), "record_id",
                          "data_modified", "data_landed_at")
    joined = files.join(known, ["provider", "file_name"], "left")
    status = (joined.groupBy("provider", "file_name", "modified")
              .agg(F.count("record_id").alias("_known"),
                   F.max(F.col("data_modified") == F.col("modified")).alias("_same"),
                   F.max_by("record_id", "data_landed_at").alias("record_id")))
    return status.select(
        "provider", "file_name", "modified",
        F.when(F.col("_known") == 0, "NEW").when(F.col("_same"), "UNCHANGED")
        .otherwise("CHANGED").alias("status"),
        "record_id")


def arrival_windows(listing: DataFrame, unit: str = "hour") -> DataFrame:
    """Files and bytes per provider and half-open hourly or daily window."""
    files = distinct_listings(listing.where(F.col("file_name") != ""))
    w = F.window("modified_time", f"1 {unit}")
    return (files.groupBy("provider", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
            .select("provider", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "files", "bytes"))


def dataset_of(ledger: DataFrame) -> Column:
    return F.lower(F.col("target_table"))


def pending_files(ledger: DataFrame, dataset: str) -> DataFrame:
    """A dataset's files awaiting staging (no stage key) or loading."""
    rows = ledger.where(F.lower("target_table") == dataset.lower())
    state = (F.when(F.col("stage_key").isNull(), "STAGE")
             .when(~F.coalesce(F.col("loaded"), F.lit(False)), "LOAD"))
    return (rows.withColumn("state", state).where(F.col("state").isNotNull())
            .select("record_id", "data_file", "data_modified", "sequence_number", "state"))


def ledger_status(ledger: DataFrame) -> DataFrame:
    staged = F.col("stage_key").isNotNull()
    empty = F.col("stage_key") == EMPTY_SOURCE
    loaded = F.coalesce(F.col("loaded"), F.lit(False))
    return (ledger.groupBy("provider", F.upper("target_table").alias("dataset"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(~staged).alias("unstaged"),
                 F.count_if(staged & ~empty & ~loaded).alias("awaiting_load"),
                 F.count_if(F.col("loaded").eqNullSafe(True)).alias("loaded"),
                 F.count_if(F.coalesce(empty, F.lit(False))).alias("empty"),
                 F.max("sequence_number").alias("max_sequence"),
                 F.max("data_landed_at").alias("last_landed")))


def unstaged_files(ledger: DataFrame) -> DataFrame:
    """Ledger rows without a stage key; a file registered twice counts once."""
    pending = ledger.where(F.col("stage_key").isNull())
    first = (pending.groupBy("data_file")
             .agg(F.min("record_id").alias("record_id")))
    return pending.join(first, ["data_file", "record_id"], "left_semi")


def assign_sequence_numbers(ledger: DataFrame, pending: DataFrame,
                            order: list[Column] | None = None) -> DataFrame:
    """Number pending files after their dataset's highest sequence number.

    The window runs per dataset over pending files only (a file count, not a
    row count); the base comes from a grouped maximum over the ledger.
    """
    base = (ledger.groupBy(dataset_of(ledger).alias("_dataset"))
            .agg(F.coalesce(F.max("sequence_number"), F.lit(0)).alias("_base")))
    order = order or [F.col("data_modified"), F.col("run_number").asc_nulls_last(),
                      F.col("data_file"), F.col("record_id")]
    w = Window.partitionBy("_dataset").orderBy(*order)
    numbered = pending.withColumn("_dataset", F.lower("target_table")) \
        .join(base, "_dataset", "left") \
        .withColumn("sequence_number",
                    (F.coalesce(F.col("_base"), F.lit(0)) + F.row_number().over(w)).cast("bigint"))
    return numbered.drop("_dataset", "_base")


def connection_of_raw_key(raw_key) -> Column:
    """The connection is the second segment of a raw zone key."""
    return F.split(raw_key, "/").getItem(1)


def with_stage_keys(files: DataFrame, connection: Column, dated: Callable[..., Column] = landing_date) -> DataFrame:
    when = dated(F.col("feed_type"), F.col("extract_end"), F.col("data_modified"))
    return files.withColumns({
        "stage_key": stage_zone_key("provider", connection, "target_schema", "target_table", when,
                                    "sequence_number"),
        "quarantine_key": stage_zone_key("provider", connection, "target_schema", "target_table",
                                         when, "sequence_number", quarantine=True),
    })


def mark_staged(numbered: DataFrame, has_rows: DataFrame, staged_at: datetime) -> DataFrame:
    """Stage key, time and sequence per file; files without rows are empty and loaded."""
    flagged = numbered.join(has_rows.select("record_id", F.lit(True).alias("_rows")), "record_id", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(False))
    return flagged.select(
        "record_id",
        F.when(rows, F.col("stage_key")).otherwise(F.lit(EMPTY_SOURCE)).alias("stage_key"),
        F.lit(staged_at).cast("timestamp_ntz").alias("staged_at"),
        "sequence_number",
        F.when(rows, F.lit(None).cast("boolean")).otherwise(F.lit(True)).alias("loaded"))


def for_every_registration(updates: DataFrame, files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Repeat each file's staging update for all pending ledger rows that name the file."""
    named = updates.join(files.select("record_id", "data_file"), "record_id").drop("record_id")
    pending = ledger.where(F.col("stage_key").isNull()).select("data_file", "record_id")
    return named.join(pending, "data_file").select(*updates.columns)


def staged_once(ledger: DataFrame) -> DataFrame:
    """One ledger row (the smallest id) for each staged file, however often it is registered."""
    first = ledger.groupBy("data_file", "stage_key").agg(F.min("record_id").alias("record_id"))
    return ledger.join(first.select("record_id"), "record_id", "left_semi")


def mark_loaded(ledger: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Flag loaded files: those just loaded, or all staged unloaded files."""
    if loaded_ids is None:
        now = F.col("stage_key").isNotNull() & ~F.coalesce(F.col("loaded"), F.lit(False))
        return ledger.select("record_id", F.when(now, F.lit(True)).otherwise(F.col("loaded")).alias("loaded"))
    ids = loaded_ids.select("record_id", F.lit(True).alias("_now"))
    return ledger.join(ids, "record_id", "left").select(
        "record_id", F.when(F.col("_now"), F.lit(True)).otherwise(F.col("loaded")).alias("loaded"))


def apply_ledger_updates(ledger: DataFrame, updates: DataFrame, key: str = "record_id") -> DataFrame:
    """Upsert ``updates`` (a subset of ledger columns) into the ledger by record id.

    Supplied columns overwrite (nulls included) on match; unmatched update
    rows are inserted with the other columns null.
    """
    cols = [c for c in updates.columns if c != key]
    upd = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_m"))
    merged = ledger.join(upd, key, "left")
    kept = merged.select(*[
        (F.when(F.col("_m"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c))
        for c in ledger.columns])
    inserts = updates.join(ledger.select(key), key, "left_anti")
    return kept.unionByName(inserts, allowMissingColumns=True)
