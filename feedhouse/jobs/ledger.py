"""Jobs over the source listing ``feed_files`` and the ledger ``file_ledger``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import read_table
from feedhouse.functions.names import feed_name_parts, raw_zone_key, zone_date
from feedhouse.functions.text import whole_seconds
from feedhouse.operators import ledger as led

ARRIVAL_PREFIX = "_DATA_"
ARRIVAL_START = datetime(2024, 3, 1)
ARRIVAL_END = datetime(2024, 4, 1)
DATASET = "events"
STAGED_AT = datetime(2025, 1, 2)


def listing(spark, folder) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def ledger_table(spark, folder) -> DataFrame:
    return read_table(spark, folder, "file_ledger")


def file_names(spark, folder) -> DataFrame:
    return listing(spark, folder).where(F.col("file_name") != "").select("file_name").distinct()


def classify_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stem, feed type and role of every listed file name."""
    return led.classify(file_names(spark, folder))


def parse_feed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Feed, type, timestamp and extension of every listed file name."""
    p = feed_name_parts("file_name")
    return file_names(spark, folder).select("file_name", p.feed.alias("feed"), p.file_type.alias("file_type"),
                                            p.file_ts.alias("file_ts"), p.ext.alias("ext"))


def provider_connections(spark, folder) -> DataFrame:
    return listing(spark, folder).select("provider", "connection").distinct()


def build_zone_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, staged and quarantine keys of every ledger row."""
    rows = ledger_table(spark, folder).join(provider_connections(spark, folder), "provider", "left")
    when = zone_date(F.col("feed_type"), F.col("extract_end"), F.col("data_modified"))
    keyed = led.with_stage_keys(rows, F.col("connection"), zone_date)
    return keyed.select("record_id",
                        raw_zone_key("provider", "connection", "target_schema", "target_table", when,
                                     "data_file").alias("raw_key"),
                        "stage_key", "quarantine_key")


def filter_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of March 2024 whose name holds _DATA_."""
    return led.filter_arrivals(listing(spark, folder), ARRIVAL_PREFIX, ARRIVAL_START, ARRIVAL_END)


def list_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest: one row per path at its latest listing, no folder markers."""
    return led.source_files(listing(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the events dataset awaiting staging or loading."""
    return led.pending_files(ledger_table(spark, folder), DATASET)


def pair_data_control(spark: SparkSession, folder: str) -> DataFrame:
    """Data files paired with their control file by stem."""
    return led.pair_data_control(listing(spark, folder))


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed data files the ledger does not know."""
    return led.new_files(listing(spark, folder), ledger_table(spark, folder))


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Object-store data files classified as new, changed or unchanged."""
    return led.changed_files(listing(spark, folder), ledger_table(spark, folder)) \
        .select("provider", "file_name", "status", "record_id")


def arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per provider and hourly arrival window."""
    return led.arrival_windows(listing(spark, folder), "hour")


def ledger_status(spark: SparkSession, folder: str) -> DataFrame:
    """File backlog per provider and dataset."""
    return led.ledger_status(ledger_table(spark, folder))


def assign_sequence_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence numbers for every unstaged ledger row."""
    lg = ledger_table(spark, folder)
    pending = lg.where(F.col("stage_key").isNull())
    return led.assign_sequence_numbers(lg, pending).select("record_id", "data_file", "sequence_number")


def stage_order():
    """Staging order of pending files: arrival time, run number, name."""
    return [F.col("data_modified"), F.col("run_number").asc_nulls_last(), F.col("data_file")]


def numbered_pending(lg: DataFrame) -> DataFrame:
    """Pending files (one per data file) numbered in staging order, with zone keys."""
    numbered = led.assign_sequence_numbers(lg, led.unstaged_files(lg), stage_order())
    return led.with_stage_keys(numbered, led.connection_of_raw_key(F.col("data_raw_key")))


def file_versions(lines: DataFrame) -> DataFrame:
    """(file name, modification time in whole seconds) of versions with data lines."""
    return (lines.where(F.col("line_number") > 1)
            .select(F.col("file_name").alias("data_file"),
                    whole_seconds("file_modified").alias("data_modified")).distinct())


def mark_files_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger updates of a staging run: keys, time, sequence and empty files."""
    registered = ledger_table(spark, folder)
    numbered = numbered_pending(registered)
    has_rows = numbered.join(file_versions(read_table(spark, folder, "event_rows")),
                             ["data_file", "data_modified"], "left_semi")
    return led.for_every_registration(led.mark_staged(numbered, has_rows, STAGED_AT), numbered, registered)


def mark_files_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded flags after loading every staged, unloaded file."""
    return led.mark_loaded(ledger_table(spark, folder))


CLASSIFY_FEED_FILES_SQL = """
  SELECT file_name, split_part(file_name, '.', 1) AS stem, feed_type,
         CASE WHEN feed_type = 'UNKNOWN' THEN NULL WHEN lower(file_name) LIKE '%.trg%' THEN 'CONTROL'
              ELSE 'DATA' END AS role
  FROM (SELECT file_name, CASE
      WHEN lower(file_name) LIKE '%\\_data%' ESCAPE '\\' AND (lower(file_name) LIKE '%.trg%' OR lower(file_name) LIKE '%.dat%') THEN 'DATA'
      WHEN lower(file_name) LIKE '%\\_adhoc%' ESCAPE '\\' AND (lower(file_name) LIKE '%.trg%' OR lower(file_name) LIKE '%.dat%') THEN 'ADHOC'
      WHEN lower(file_name) LIKE '%\\_recon%' ESCAPE '\\' AND (lower(file_name) LIKE '%.trg%' OR lower(file_name) LIKE '%.dat%') THEN 'RECON'
      ELSE 'UNKNOWN' END AS feed_type
    FROM (SELECT DISTINCT file_name FROM feed_files WHERE file_name <> ''))"""
PARSE_FEED_NAMES_SQL = """
  SELECT file_name, CASE WHEN ok THEN f END AS feed, CASE WHEN ok THEN t END AS file_type,
         CASE WHEN ok THEN ts END AS file_ts, CASE WHEN ok THEN e END AS ext
  FROM (SELECT file_name, f, t, e, ts, regexp_full_match(file_name, '(.+)_([A-Za-z]+)_([0-9]{14})\\.(.*)') AND ts IS NOT NULL AS ok
    FROM (SELECT file_name,
            regexp_extract(file_name, '^(.+)_([A-Za-z]+)_([0-9]{14})\\.(.*)$', 1) AS f,
            regexp_extract(file_name, '^(.+)_([A-Za-z]+)_([0-9]{14})\\.(.*)$', 2) AS t,
            regexp_extract(file_name, '^(.+)_([A-Za-z]+)_([0-9]{14})\\.(.*)$', 4) AS e,
            try_strptime(regexp_extract(file_name, '^(.+)_([A-Za-z]+)_([0-9]{14})\\.(.*)$', 3), '%Y%m%d%H%M%S') AS ts
          FROM (SELECT DISTINCT file_name FROM feed_files WHERE file_name <> '')))"""
FILTER_ARRIVALS_SQL = """
  SELECT file_path, arg_max(file_name, listed_at) AS file_name, arg_max(provider, listed_at) AS provider,
         modified_time, arg_max(size_bytes, listed_at) AS size_bytes
  FROM feed_files WHERE file_name LIKE '%\\_DATA\\_%' ESCAPE '\\'
    AND modified_time >= TIMESTAMP '2024-03-01' AND modified_time < TIMESTAMP '2024-04-01'
  GROUP BY file_path, modified_time"""
LIST_SOURCE_FILES_SQL = """
  SELECT file_path, arg_max(file_name, (modified_time, listed_at)) AS file_name,
         arg_max(provider, (modified_time, listed_at)) AS provider, max(modified_time) AS modified_time,
         arg_max(size_bytes, (modified_time, listed_at)) AS size_bytes
  FROM feed_files WHERE file_name <> '' AND NOT file_path LIKE '%/' GROUP BY file_path"""
PENDING_FILES_SQL = """
  SELECT record_id, data_file, data_modified, sequence_number,
         CASE WHEN stage_key IS NULL THEN 'STAGE' ELSE 'LOAD' END AS state
  FROM file_ledger WHERE lower(target_table) = 'events'
    AND (stage_key IS NULL OR NOT coalesce(loaded, false))"""
PAIR_DATA_CONTROL_SQL = """
  SELECT d.stem, d.file_name AS data_file, c.file_name AS control_file
  FROM (SELECT DISTINCT file_name, split_part(file_name, '.', 1) AS stem FROM feed_files
        WHERE lower(file_name) LIKE '%.dat') d
  JOIN (SELECT DISTINCT file_name, split_part(file_name, '.', 1) AS stem FROM feed_files
        WHERE lower(file_name) LIKE '%.trg') c ON d.stem = c.stem"""
NEW_FILES_SQL = """
  SELECT DISTINCT provider, file_name FROM feed_files f
  WHERE (lower(file_name) LIKE '%.dat' OR lower(file_name) LIKE '%.csv.gz')
    AND NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.provider = f.provider AND l.data_file = f.file_name)"""
CHANGED_FILES_SQL = """
  WITH f AS (SELECT provider, file_name, date_trunc('second', max(modified_time)) AS m FROM feed_files
             WHERE connection = 'S3' AND (lower(file_name) LIKE '%.dat' OR lower(file_name) LIKE '%.csv.gz')
             GROUP BY provider, file_name)
  SELECT f.provider, f.file_name,
         CASE WHEN count(l.record_id) = 0 THEN 'NEW' WHEN bool_or(l.data_modified = f.m) THEN 'UNCHANGED'
              ELSE 'CHANGED' END AS status,
         arg_max(l.record_id, l.data_landed_at) AS record_id
  FROM f LEFT JOIN file_ledger l ON l.provider = f.provider AND l.data_file = f.file_name
  GROUP BY f.provider, f.file_name"""
ARRIVAL_WINDOWS_SQL = """
  SELECT provider, date_trunc('hour', modified_time) AS window_start,
         date_trunc('hour', modified_time) + INTERVAL 1 HOUR AS window_end,
         count(*) AS files, sum(size_bytes) AS bytes
  FROM (SELECT file_path, modified_time, arg_max(provider, listed_at) AS provider,
               arg_max(size_bytes, listed_at) AS size_bytes
        FROM feed_files WHERE file_name <> '' GROUP BY file_path, modified_time)
  GROUP BY ALL"""
LEDGER_STATUS_SQL = """
  SELECT provider, upper(target_table) AS dataset, count(*) AS files,
         count(*) FILTER (WHERE stage_key IS NULL) AS unstaged,
         count(*) FILTER (WHERE stage_key IS NOT NULL AND stage_key <> 'Empty Source'
                          AND NOT coalesce(loaded, false)) AS awaiting_load,
         count(*) FILTER (WHERE loaded) AS loaded,
         count(*) FILTER (WHERE stage_key = 'Empty Source') AS empty,
         max(sequence_number) AS max_sequence, max(data_landed_at) AS last_landed
  FROM file_ledger GROUP BY ALL"""
ASSIGN_SEQUENCE_NUMBERS_SQL = """
  SELECT record_id, data_file,
         coalesce(b.base, 0) + row_number() OVER (PARTITION BY lower(l.target_table)
           ORDER BY data_modified, run_number NULLS LAST, data_file, record_id) AS sequence_number
  FROM file_ledger l JOIN (SELECT lower(target_table) AS ds, coalesce(max(sequence_number), 0) AS base
                           FROM file_ledger GROUP BY 1) b ON b.ds = lower(l.target_table)
  WHERE stage_key IS NULL"""
MARK_FILES_LOADED_SQL = """
  SELECT record_id, CASE WHEN stage_key IS NOT NULL AND NOT coalesce(loaded, false) THEN true
                         ELSE loaded END AS loaded FROM file_ledger"""
BUILD_ZONE_KEYS_SQL = """
  SELECT record_id, folder || '/' || data_file AS raw_key,
    folder || '/' || target_table || '_' || sequence_number || '.parquet' AS stage_key,
    folder || '/' || target_table || '_' || sequence_number || '_QUARANTINE.parquet' AS quarantine_key
  FROM (SELECT l.*, l.provider || '/' || c.connection || '/' || l.target_schema || '/' || l.target_table || '/'
          || year(d) || '/' || month(d) || '/' || day(d) AS folder
        FROM (SELECT *, CASE WHEN feed_type IS NOT NULL THEN extract_end ELSE data_modified END AS d FROM file_ledger) l
        LEFT JOIN (SELECT DISTINCT provider, connection FROM feed_files) c ON c.provider = l.provider)"""
