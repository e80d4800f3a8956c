"""Ingest jobs: load modes over a batch of feed lines, staging, ordered loads,
registration and the whole ingest run.

The batch used by the load-mode jobs is every well-formed data line (six
fields) with a digits-only example id, typed for the target table.  Jobs
that write do so under a fresh folder of the session's shared checkpoint
root; the tables of ``folder`` are read-only bases of the stores.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.catalog import create_table, read_table
from feedhouse.datasets import EVENT_DATASETS, EVENT_FIELDS
from feedhouse.functions.text import compact_timestamp, plain_decimal
from feedhouse.operators import ledger as led
from feedhouse.operators import loads
from feedhouse.plans import ingest as plan
from feedhouse.plans import settings_ingest as settings
from feedhouse.plans.partitioned import PartitionedTable
from feedhouse.plans.store import AppendTable, VersionedTable
from feedhouse.session import new_work_dir

CLOCK = datetime(2025, 1, 2, 0, 0, 0)
BATCH_ORDER = ["file_modified", "file_name", "line_number"]


def load_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed data lines with a digits-only id, typed for the target."""
    lines = read_table(spark, folder, "event_rows").where(
        (F.col("line_number") > 1) & (F.col("field_count") == 6) & F.trim("example_id").rlike("^[0-9]+$"))
    return lines.select(
        F.trim("example_id").try_cast("bigint").alias("example_id"), "event_category", "event_text",
        "account_ref", plain_decimal("amount", 18, 2).alias("amount"),
        compact_timestamp("event_time").alias("event_time"), "file_name", "file_modified", "line_number")


def target(spark, folder) -> DataFrame:
    return read_table(spark, folder, "event_store")


def load_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the target in the catalog from the batch's columns plus audit columns, and load the batch into it."""
    work = new_work_dir(spark, "create")
    database = f"feeds_{work.rsplit('-', 1)[-1]}"
    create_table(loads.stamp_inserts(load_batch(spark, folder), EVENT_FIELDS, CLOCK, F.col("file_name")), database, "event_store", f"{work}/feeds")
    columns = spark.table(f"`{database}`.`event_store`").schema.fields
    return spark.createDataFrame([(i, c.name, c.dataType.simpleString()) for i, c in enumerate(columns, 1)],
                                 "position int, column_name string, data_type string")


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """The target with every batch row appended and insert-stamped."""
    batch = load_batch(spark, folder)
    return loads.append(target(spark, folder), loads.stamp_inserts(batch, EVENT_FIELDS, CLOCK, F.col("file_name")))


def load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The target replaced by the batch, bound by position to its schema.

    The new rows are written as a new table version before the old version
    stops being current.
    """
    batch = load_batch(spark, folder)
    current = target(spark, folder)
    store = VersionedTable(spark, f"{new_work_dir(spark, 'replace')}/event_store", current)
    bound = batch.select(*loads.aligned_columns(batch.select(*EVENT_FIELDS), current), "file_name")
    stamped = loads.stamp_inserts(bound, EVENT_FIELDS, CLOCK, F.col("file_name"))
    store.replace(stamped.select(*[F.col(c).cast(current.schema[c].dataType) for c in current.columns]))
    return store.read()


def _upsert_batch(spark, folder, key):
    batch = load_batch(spark, folder)
    return loads.latest_per_key(batch, key, BATCH_ORDER)


def load_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The target after merging the batch on example_id."""
    b = _upsert_batch(spark, folder, ["example_id"])
    return loads.upsert(target(spark, folder), b, ["example_id"], EVENT_FIELDS, CLOCK, "file_name")


def load_upsert_composite(spark: SparkSession, folder: str) -> DataFrame:
    """The target after merging on (example_id, account_ref), nulls matching nulls."""
    key = ["example_id", "account_ref"]
    b = _upsert_batch(spark, folder, key)
    return loads.upsert(target(spark, folder), b, key, EVENT_FIELDS, CLOCK, "file_name", null_safe=True)


def stamp_audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Audit columns each batch key gets when merged."""
    b = _upsert_batch(spark, folder, ["example_id"]).select("example_id", "file_name")
    return loads.audit_preview(target(spark, folder), b, "example_id", CLOCK, "file_name")


def align_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Batch columns c1..c6 bound by position and type to the target."""
    batch = load_batch(spark, folder).select(*[F.col(c).alias(f"c{i + 1}") for i, c in enumerate(EVENT_FIELDS)])
    return loads.align_to_target(batch, target(spark, folder))


def _ingest_stores(spark, folder, label):
    work = new_work_dir(spark, label)
    ledger = VersionedTable(spark, f"{work}/file_ledger", read_table(spark, folder, "file_ledger"))
    tgt = VersionedTable(spark, f"{work}/event_store", target(spark, folder))
    return work, ledger, tgt


def stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept line of every pending file: sequence, pass flag and failures."""
    work, ledger, _ = _ingest_stores(spark, folder, "stage")
    out = plan.stage(spark, ledger, read_table(spark, folder, "event_rows"), f"{work}/stage",
                     f"{work}/quarantine", CLOCK)
    return out.select("data_file", "line_number", "sequence_number", "passed", "failed_checks")


def _staged_files(spark, folder, label):
    work, ledger, _ = _ingest_stores(spark, folder, label)
    files = plan.pending_with_keys(ledger.read()).persist()
    out = plan.stage(spark, ledger, read_table(spark, folder, "event_rows"), f"{work}/stage",
                     f"{work}/quarantine", CLOCK)
    return files, out


def write_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Staged files written, with their keys and passing row counts."""
    files, out = _staged_files(spark, folder, "write-stage")
    counts = out.where(F.col("passed")).groupBy("record_id").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "record_id").select("data_file", "sequence_number", "stage_key", "rows")


def write_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine files written, with keys, failing row counts and messages."""
    files, out = _staged_files(spark, folder, "write-quarantine")
    failing = out.where(~F.col("passed"))
    counts = failing.groupBy("record_id").agg(F.count(F.lit(1)).alias("rows"))
    messages = (failing.select("record_id", F.explode("failed_checks").alias("m"))
                .groupBy("record_id").agg(F.array_sort(F.collect_set("m")).alias("messages")))
    return files.join(counts, "record_id").join(messages, "record_id").select(
        "data_file", "sequence_number", "quarantine_key", "rows", "messages")


def rows_from_lines(lines: DataFrame):
    """Typed staged rows of given ledger files, recomputed from their lines."""
    def rows_of(files: DataFrame) -> DataFrame:
        checked = plan.check_file_lines(plan.lines_of_files(lines, files))
        return plan.typed_rows(plan.staged_rows(checked))
    return rows_of


def load_in_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """The target after applying every staged, unloaded file in order."""
    work, ledger, tgt = _ingest_stores(spark, folder, "load")
    lines = read_table(spark, folder, "event_rows")
    return plan.load_in_sequence(spark, ledger, tgt, rows_from_lines(lines), CLOCK, work)


def register_files(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed source files registered in the ledger with control values."""
    _, ledger, _ = _ingest_stores(spark, folder, "register")
    controls = plan.control_values(read_table(spark, folder, "control_rows"))
    found = plan.register(spark, read_table(spark, folder, "feed_files"), controls, ledger, CLOCK)
    return found.select("provider", "data_file", "status", "data_modified", "control_file", "run_number",
                        "extract_begin", "extract_end")


def _ingest_run(spark: SparkSession, folder: str, work: str, ledger: VersionedTable, tgt: VersionedTable) -> DataFrame:
    """Register, stage and load all feeds; one row per file with what this run did to it."""
    lines = read_table(spark, folder, "event_rows")
    controls = plan.control_values(read_table(spark, folder, "control_rows"))
    before = tgt.committed_notes()
    found = plan.register(spark, read_table(spark, folder, "feed_files"), controls, ledger, CLOCK)
    registered = ledger.read()
    pending = registered.where(F.col("stage_key").isNull()).select("record_id", F.lit(True).alias("staged"))
    # Files staged before this run, whose lines are read once for the load and the counts.
    earlier = plan.check_file_lines(plan.lines_of_files(lines, led.staged_once(plan.loadable_files(registered)))).persist()
    report = plan.stage(spark, ledger, lines, f"{work}/stage", f"{work}/quarantine", CLOCK)
    plan.load_in_sequence(spark, ledger, tgt, plan.staged_or_checked_rows(spark, f"{work}/stage", lines, earlier), CLOCK, work)
    applied = tgt.committed_notes()
    if applied is None:
        applied = spark.createDataFrame([], "record_id string, data_modified timestamp_ntz, sequence_number bigint")
    elif before is not None:
        applied = plan.same_delivery(applied, before, "left_anti")
    done = (ledger.read()
            .join(found.select("provider", "data_file", F.lit(True).alias("registered")).distinct(),
                  ["provider", "data_file"], "left")
            .join(pending, "record_id", "left")
            .join(applied.select("record_id", F.lit(True).alias("loaded_now")).distinct(), "record_id", "left")
            .fillna(False, ["registered", "staged", "loaded_now"])
            .where(F.col("registered") | F.col("staged") | F.col("loaded_now")))
    files = led.staged_once(done)
    loaded_late = earlier.join(files.where(~F.col("staged")), "record_id", "left_semi")
    checked = report.select("record_id", "passed").union(loaded_late.select("record_id", "passed"))
    counts = checked.groupBy("record_id").agg(F.count_if("passed").alias("rows_passed"),
                                              F.count_if(~F.col("passed")).alias("rows_failed"))
    return (files.join(counts, "record_id", "left").fillna(0, ["rows_passed", "rows_failed"])
            .select("provider", "data_file", "sequence_number", "rows_passed", "rows_failed",
                    F.col("loaded_now").alias("loaded"), "registered", "staged"))


def ingest_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Register, stage and load all feeds; one row per file this run touched."""
    return _ingest_run(spark, folder, *_ingest_stores(spark, folder, "ingest")).drop("registered", "staged")


def ingest_dataset_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ingest twice on the same inputs: what each run did, and the target's size after it."""
    work, ledger, tgt = _ingest_stores(spark, folder, "ingest-rerun")
    runs = []
    for run in (1, 2):
        files = _ingest_run(spark, folder, work, ledger, tgt)
        runs.append(files.agg(
            F.lit(run).alias("run"), *[F.count_if(c).alias(c) for c in ("registered", "staged", "loaded")],
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_passed", "rows_failed")],
            F.lit(tgt.read().count()).cast("bigint").alias("target_rows")))
    return runs[0].unionByName(runs[1])


def load_in_sequence_retry(spark: SparkSession, folder: str) -> DataFrame:
    """The target after a load that stopped before the ledger was updated, and its retry an hour later."""
    work, ledger, tgt = _ingest_stores(spark, folder, "load-retry")
    rows_of = rows_from_lines(read_table(spark, folder, "event_rows"))
    plan.apply_loadable(spark, ledger, tgt, rows_of, CLOCK, work)
    return plan.load_in_sequence(spark, ledger, tgt, rows_of, CLOCK + timedelta(hours=1), work)


def ingest_by_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Five feeds ingested in one run, each by its own settings; the rows of all five tables."""
    work = new_work_dir(spark, "by-settings")
    table = PartitionedTable(spark, f"{work}/tables", settings.TABLE_SCHEMA)
    ledger = AppendTable(spark, f"{work}/ledger", None, settings.LEDGER_SCHEMA)
    settings.ingest_by_settings(spark, read_table(spark, folder, "event_rows"), EVENT_DATASETS, table, ledger, work, CLOCK)
    return table.read().select("provider", *EVENT_FIELDS, "source_data")


_B = """(SELECT TRY_CAST(trim(example_id) AS BIGINT) AS example_id, event_category, event_text, account_ref,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount,
    CASE WHEN regexp_full_match(event_time, '[0-9]{14}') THEN try_strptime(event_time, '%Y%m%d%H%M%S') END AS event_time,
    file_name, file_modified, line_number
  FROM event_rows WHERE line_number > 1 AND field_count = 6 AND regexp_full_match(trim(example_id), '[0-9]+'))"""
_DATA = "example_id, event_category, event_text, account_ref, amount, event_time"
_INSERTED = f"SELECT {_DATA}, TIMESTAMP '2025-01-02 00:00:00' AS inserted_on, file_name AS source_data, " \
            "CAST(NULL AS TIMESTAMP) AS updated_on, CAST(NULL AS VARCHAR) AS updated_by"


def _latest(key: str) -> str:
    return (f"(SELECT * FROM {_B} QUALIFY row_number() OVER (PARTITION BY {key} "
            "ORDER BY file_modified DESC, file_name DESC, line_number DESC) = 1)")


def _upsert_sql(match: str, key: str) -> str:
    cols = ", ".join(f"CASE WHEN l.example_id IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}"
                     for c in EVENT_FIELDS)
    return f"""
  WITH l AS {_latest(key)}
  SELECT {cols}, t.inserted_on, t.source_data,
         CASE WHEN l.example_id IS NOT NULL THEN TIMESTAMP '2025-01-02 00:00:00' ELSE t.updated_on END AS updated_on,
         CASE WHEN l.example_id IS NOT NULL THEN 'SYSTEM' ELSE t.updated_by END AS updated_by
  FROM event_store t LEFT JOIN l ON {match}
  UNION ALL
  {_INSERTED} FROM l WHERE NOT EXISTS (SELECT 1 FROM event_store t WHERE {match})"""


LOAD_APPEND_SQL = f"SELECT * FROM event_store UNION ALL {_INSERTED} FROM {_B}"
LOAD_REPLACE_SQL = f"{_INSERTED} FROM {_B}"
LOAD_UPSERT_SQL = _upsert_sql("t.example_id = l.example_id", "example_id")
LOAD_UPSERT_COMPOSITE_SQL = _upsert_sql(
    "t.example_id IS NOT DISTINCT FROM l.example_id AND t.account_ref IS NOT DISTINCT FROM l.account_ref",
    "example_id, account_ref")
ALIGN_TO_TARGET_SQL = f"SELECT {_DATA} FROM {_B}"
STAMP_AUDIT_COLUMNS_SQL = f"""
  WITH l AS {_latest('example_id')},
  m AS (SELECT example_id, min(inserted_on) AS ins, arg_min(source_data, inserted_on) AS src
        FROM event_store WHERE example_id IS NOT NULL GROUP BY example_id)
  SELECT l.example_id, m.example_id IS NOT NULL AS matched,
    CASE WHEN m.example_id IS NOT NULL THEN m.ins ELSE TIMESTAMP '2025-01-02 00:00:00' END AS inserted_on,
    CASE WHEN m.example_id IS NOT NULL THEN m.src ELSE l.file_name END AS source_data,
    CASE WHEN m.example_id IS NOT NULL THEN TIMESTAMP '2025-01-02 00:00:00' END AS updated_on,
    CASE WHEN m.example_id IS NOT NULL THEN 'SYSTEM' END AS updated_by
  FROM l LEFT JOIN m ON l.example_id = m.example_id"""
LOAD_CREATE_SQL = """
  SELECT * FROM (VALUES (1, 'example_id', 'bigint'), (2, 'event_category', 'string'), (3, 'event_text', 'string'),
    (4, 'account_ref', 'string'), (5, 'amount', 'decimal(18,2)'), (6, 'event_time', 'timestamp_ntz'),
    (7, 'inserted_on', 'timestamp_ntz'), (8, 'source_data', 'string'), (9, 'updated_on', 'timestamp_ntz'),
    (10, 'updated_by', 'string')) v(position, column_name, data_type)"""

_PENDING = """(SELECT l.*, coalesce(b.base, 0) + row_number() OVER (PARTITION BY lower(l.target_table)
        ORDER BY l.data_modified, l.run_number NULLS LAST, l.data_file) AS seq
    FROM (SELECT * FROM file_ledger WHERE stage_key IS NULL
          QUALIFY record_id = min(record_id) OVER (PARTITION BY data_file)) l
    LEFT JOIN (SELECT lower(target_table) AS ds, max(sequence_number) AS base FROM file_ledger GROUP BY 1) b
      ON b.ds = lower(l.target_table))"""
_FOLDER = """p.provider || '/' || split_part(p.data_raw_key, '/', 2) || '/' || p.target_schema || '/' || p.target_table
    || '/' || year(d) || '/' || month(d) || '/' || day(d)"""
_STAGE_KEY = f"""(SELECT p.*, {_FOLDER} || '/' || p.target_table || '_' || p.seq || '.parquet' AS stage_key_new,
       {_FOLDER} || '/' || p.target_table || '_' || p.seq || '_QUARANTINE.parquet' AS quarantine_key
    FROM (SELECT *, CASE WHEN feed_type IS NOT NULL THEN extract_end ELSE data_modified END AS d FROM {_PENDING}) p)"""
FAILED_CHECKS_SQL = """list_filter([
    CASE WHEN example_id IS NULL THEN 'example_id is NULL' END,
    CASE WHEN NOT coalesce(regexp_full_match(trim(example_id), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
         THEN 'example_id has non-numeric values' END,
    CASE WHEN NOT coalesce(regexp_full_match(trim(amount), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
         THEN 'amount has non-numeric values' END,
    CASE WHEN NOT coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                         THEN trim(amount) END AS DOUBLE) BETWEEN -100000 AND 100000, false)
         THEN 'amount has values outside the range [-100000, 100000]' END,
    CASE WHEN NOT coalesce(regexp_matches(event_time, '^[0-9]{14}$'), false)
         THEN 'event_time has values that do not match regex: ^[0-9]{14}$' END,
    CASE WHEN NOT coalesce(regexp_matches(account_ref, '^ACCT-[0-9]{7}$'), false)
         THEN 'account_ref has values that do not match regex: ^ACCT-[0-9]{7}$' END
  ], lambda x: x IS NOT NULL)"""
_KEPT_LINES = f"""(SELECT p.data_file, p.record_id, p.seq, min(e.line_number) AS line_number,
      arg_min(e.field_count, e.line_number) AS field_count,
      NULLIF(e.example_id, '') AS example_id, NULLIF(e.amount, '') AS amount,
      NULLIF(e.event_time, '') AS event_time, NULLIF(e.account_ref, '') AS account_ref
    FROM {_PENDING} p JOIN event_rows e
      ON e.file_name = p.data_file AND date_trunc('second', e.file_modified) = p.data_modified AND e.line_number > 1
    GROUP BY p.data_file, p.record_id, p.seq, e.file_modified, NULLIF(e.example_id, ''), NULLIF(e.event_category, ''),
      NULLIF(e.event_text, ''), NULLIF(e.account_ref, ''), NULLIF(e.amount, ''), NULLIF(e.event_time, ''))"""
_CHECKED = f"""(SELECT *, CASE WHEN field_count <> 6 THEN ['row has ' || field_count || ' fields, expected 6']
                             ELSE {FAILED_CHECKS_SQL} END AS fc FROM {_KEPT_LINES})"""
STAGE_FILES_SQL = f"""
  SELECT data_file, line_number, seq AS sequence_number, len(fc) = 0 AS passed, fc AS failed_checks FROM {_CHECKED}"""
WRITE_STAGE_SQL = f"""
  SELECT k.data_file, k.seq AS sequence_number, k.stage_key_new AS stage_key, count(*) AS rows
  FROM {_CHECKED} c JOIN {_STAGE_KEY} k ON k.record_id = c.record_id WHERE len(c.fc) = 0
  GROUP BY ALL"""
WRITE_QUARANTINE_SQL = f"""
  SELECT k.data_file, k.seq AS sequence_number, k.quarantine_key, count(DISTINCT c.line_number) AS rows,
         list_sort(list_distinct(flatten(list(c.fc)))) AS messages
  FROM {_CHECKED} c JOIN {_STAGE_KEY} k ON k.record_id = c.record_id WHERE len(c.fc) > 0
  GROUP BY ALL"""
MARK_FILES_STAGED_SQL = f"""
  SELECT p.record_id,
    CASE WHEN r.record_id IS NULL THEN 'Empty Source' ELSE k.stage_key_new END AS stage_key,
    TIMESTAMP '2025-01-02 00:00:00' AS staged_at, k.seq AS sequence_number,
    CASE WHEN r.record_id IS NULL THEN true END AS loaded
  FROM {_STAGE_KEY} k JOIN file_ledger p ON p.data_file = k.data_file AND p.stage_key IS NULL
  LEFT JOIN (SELECT DISTINCT record_id FROM {_KEPT_LINES}) r ON r.record_id = k.record_id"""

REGISTER_FILES_SQL = """
  WITH f AS (SELECT file_path, arg_max(file_name, modified_time) AS file_name, arg_max(provider, modified_time) AS provider,
                    arg_max(connection, modified_time) AS connection, max(modified_time) AS modified_time
             FROM feed_files
             WHERE file_name <> '' AND NOT lower(file_name) LIKE '%.part'
               AND (lower(file_name) LIKE '%.dat' OR lower(file_name) LIKE '%.csv.gz' OR lower(file_name) LIKE '%.trg')
             GROUP BY file_path),
  d AS (SELECT provider, file_name, arg_max(connection, modified_time) AS connection,
               date_trunc('second', max(modified_time)) AS data_modified
        FROM f WHERE lower(file_name) LIKE '%.dat' OR lower(file_name) LIKE '%.csv.gz' GROUP BY provider, file_name),
  c AS (SELECT split_part(file_name, '.', 1) AS stem, min(file_name) AS control_file
        FROM f WHERE lower(file_name) LIKE '%.trg' GROUP BY 1),
  p AS (SELECT d.*, c.control_file FROM d LEFT JOIN c ON c.stem = split_part(d.file_name, '.', 1)
        WHERE NOT lower(d.file_name) LIKE '%.dat' OR c.control_file IS NOT NULL),
  s AS (SELECT p.*, CASE
          WHEN NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.provider = p.provider AND l.data_file = p.file_name) THEN 'NEW'
          WHEN p.connection = 'S3' AND NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.provider = p.provider
                 AND l.data_file = p.file_name AND l.data_modified = p.data_modified) THEN 'CHANGED' END AS status
        FROM p),
  ctl AS (SELECT file_name, arg_min(run_number, row_index) AS run_number, arg_min(extract_begin, row_index) AS b,
                 arg_min(extract_end, row_index) AS e FROM control_rows WHERE row_index = 1 GROUP BY file_name)
  SELECT s.provider, s.file_name AS data_file, s.status, s.data_modified, s.control_file,
    CASE WHEN regexp_full_match(trim(ctl.run_number), '[0-9]+') THEN TRY_CAST(trim(ctl.run_number) AS BIGINT) END AS run_number,
    CASE WHEN regexp_full_match(ctl.b, '[0-9]{14}') THEN try_strptime(ctl.b, '%Y%m%d%H%M%S') END AS extract_begin,
    CASE WHEN regexp_full_match(ctl.e, '[0-9]{14}') THEN try_strptime(ctl.e, '%Y%m%d%H%M%S') END AS extract_end
  FROM s LEFT JOIN ctl ON ctl.file_name = s.control_file WHERE s.status IS NOT NULL"""
