"""Every job that has a DuckDB statement returns the same rows, on clean and odd tables."""

import os

import pytest

from feedhouse.jobs import corrections, ingest, ledger, periods, quality, reconciliation, report_runs, reporting, snapshots
from tests.oracle import assert_same

CASES = {
    "top_regions_report": (reporting.top_regions_report, reporting.TOP_REGIONS_REPORT_SQL),
    "sales_by_region_category": (reporting.sales_by_region_category, reporting.SALES_BY_REGION_CATEGORY_SQL),
    "filter_period": (reporting.filter_period, reporting.FILTER_PERIOD_SQL),
    "rank_regions": (reporting.rank_regions, reporting.RANK_REGIONS_SQL),
    "join_region_ranks": (reporting.join_region_ranks, reporting.JOIN_REGION_RANKS_SQL),
    "control_totals": (reporting.control_totals, reporting.CONTROL_TOTALS_SQL),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_is_numeric": (quality.check_is_numeric, quality.CHECK_IS_NUMERIC_SQL),
    "check_value_between": (quality.check_value_between, quality.CHECK_VALUE_BETWEEN_SQL),
    "check_greater_than": (quality.check_greater_than, quality.CHECK_GREATER_THAN_SQL),
    "check_less_than": (quality.check_less_than, quality.CHECK_LESS_THAN_SQL),
    "check_match_regex": (quality.check_match_regex, quality.CHECK_MATCH_REGEX_SQL),
    "normalize_nulls": (quality.normalize_nulls, quality.NORMALIZE_NULLS_SQL),
    "cast_declared_types": (quality.cast_declared_types, quality.CAST_DECLARED_TYPES_SQL),
    "dedupe_rows": (quality.dedupe_rows, quality.DEDUPE_ROWS_SQL),
    "failed_check_reasons": (quality.failed_check_reasons, quality.FAILED_CHECK_REASONS_SQL),
    "quality_split": (quality.quality_split, quality.QUALITY_SPLIT_SQL),
    "quarantine_summary": (quality.quarantine_summary, quality.QUARANTINE_SUMMARY_SQL),
    "quarantine_trend": (quality.quarantine_trend, quality.QUARANTINE_TREND_SQL),
    "custom_quality_hook": (quality.custom_quality_hook, quality.CUSTOM_QUALITY_HOOK_SQL),
    "custom_transform_hook": (quality.custom_transform_hook, quality.CUSTOM_TRANSFORM_HOOK_SQL),
    "classify_feed_files": (ledger.classify_feed_files, ledger.CLASSIFY_FEED_FILES_SQL),
    "parse_feed_names": (ledger.parse_feed_names, ledger.PARSE_FEED_NAMES_SQL),
    "filter_arrivals": (ledger.filter_arrivals, ledger.FILTER_ARRIVALS_SQL),
    "list_source_files": (ledger.list_source_files, ledger.LIST_SOURCE_FILES_SQL),
    "pending_files": (ledger.pending_files, ledger.PENDING_FILES_SQL),
    "pair_data_control": (ledger.pair_data_control, ledger.PAIR_DATA_CONTROL_SQL),
    "new_files": (ledger.new_files, ledger.NEW_FILES_SQL),
    "changed_files": (ledger.changed_files, ledger.CHANGED_FILES_SQL),
    "arrival_windows": (ledger.arrival_windows, ledger.ARRIVAL_WINDOWS_SQL),
    "ledger_status": (ledger.ledger_status, ledger.LEDGER_STATUS_SQL),
    "assign_sequence_numbers": (ledger.assign_sequence_numbers, ledger.ASSIGN_SEQUENCE_NUMBERS_SQL),
    "mark_files_loaded": (ledger.mark_files_loaded, ledger.MARK_FILES_LOADED_SQL),
    "period_half_year": (periods.period_half_year, periods.PERIOD_HALF_YEAR_SQL),
    "period_quarter": (periods.period_quarter, periods.PERIOD_QUARTER_SQL),
    "period_month": (periods.period_month, periods.PERIOD_MONTH_SQL),
    "period_week": (periods.period_week, periods.PERIOD_WEEK_SQL),
    "period_day": (periods.period_day, periods.PERIOD_DAY_SQL),
    "period_hour": (periods.period_hour, periods.PERIOD_HOUR_SQL),
    "period_current": (periods.period_current, periods.PERIOD_CURRENT_SQL),
    "version_file_names": (periods.version_file_names, periods.VERSION_FILE_NAMES_SQL),
    "record_links": (periods.record_links, periods.RECORD_LINKS_SQL),
    "period_already_extracted": (snapshots.period_already_extracted, snapshots.PERIOD_ALREADY_EXTRACTED_SQL),
    "read_snapshot": (snapshots.read_snapshot, snapshots.READ_SNAPSHOT_SQL),
    "number_review_rows": (snapshots.number_review_rows, snapshots.NUMBER_REVIEW_ROWS_SQL),
    "project_export_columns": (snapshots.project_export_columns, snapshots.PROJECT_EXPORT_COLUMNS_SQL),
    "export_history": (snapshots.export_history, snapshots.EXPORT_HISTORY_SQL),
    "export_history_corrections": (snapshots.export_history_corrections, snapshots.EXPORT_HISTORY_CORRECTIONS_SQL),
    "log_exports": (snapshots.log_exports, snapshots.LOG_EXPORTS_SQL),
    "union_batches": (snapshots.union_batches, snapshots.UNION_BATCHES_SQL),
    "submit_corrections": (corrections.submit_corrections, corrections.SUBMIT_CORRECTIONS_SQL),
    "decide_approvals": (corrections.decide_approvals, corrections.DECIDE_APPROVALS_SQL),
    "approval_queue": (corrections.approval_queue, corrections.APPROVAL_QUEUE_SQL),
    "match_report_specs": (corrections.match_report_specs, corrections.MATCH_REPORT_SPECS_SQL),
    "correct_reports": (corrections.correct_reports, corrections.CORRECT_REPORTS_SQL),
    "lookup_obfuscated_ids": (corrections.lookup_obfuscated_ids, corrections.LOOKUP_OBFUSCATED_IDS_SQL),
    "export_contact_list": (corrections.export_contact_list, corrections.EXPORT_CONTACT_LIST_SQL),
    "edit_code_map": (corrections.edit_code_map, corrections.EDIT_CODE_MAP_SQL),
    "templated_report": (report_runs.templated_report, report_runs.TEMPLATED_REPORT_SQL),
    "sql_query": (report_runs.sql_query, report_runs.SQL_QUERY_SQL),
    "load_create": (ingest.load_create, ingest.LOAD_CREATE_SQL),
    "load_append": (ingest.load_append, ingest.LOAD_APPEND_SQL),
    "load_replace": (ingest.load_replace, ingest.LOAD_REPLACE_SQL),
    "load_upsert": (ingest.load_upsert, ingest.LOAD_UPSERT_SQL),
    "load_upsert_composite": (ingest.load_upsert_composite, ingest.LOAD_UPSERT_COMPOSITE_SQL),
    "stamp_audit_columns": (ingest.stamp_audit_columns, ingest.STAMP_AUDIT_COLUMNS_SQL),
    "align_to_target": (ingest.align_to_target, ingest.ALIGN_TO_TARGET_SQL),
    "stage_files": (ingest.stage_files, ingest.STAGE_FILES_SQL),
    "write_stage": (ingest.write_stage, ingest.WRITE_STAGE_SQL),
    "write_quarantine": (ingest.write_quarantine, ingest.WRITE_QUARANTINE_SQL),
    "mark_files_staged": (ledger.mark_files_staged, ingest.MARK_FILES_STAGED_SQL),
    "build_zone_keys": (ledger.build_zone_keys, ledger.BUILD_ZONE_KEYS_SQL),
    "backfill_report_periods": (report_runs.backfill_report_periods, report_runs.BACKFILL_REPORT_PERIODS_SQL),
    "apply_corrections": (corrections.apply_corrections, corrections.APPLY_CORRECTIONS_SQL),
    "register_files": (ingest.register_files, ingest.REGISTER_FILES_SQL),
    "export_csv": (snapshots.export_csv, snapshots.EXPORT_CSV_SQL),
    "export_csv_counted": (snapshots.export_csv_counted, snapshots.EXPORT_CSV_COUNTED_SQL),
    "export_header_trailer": (snapshots.export_header_trailer, snapshots.EXPORT_HEADER_TRAILER_SQL),
    "export_snapshot": (report_runs.export_snapshot, report_runs.EXPORT_SNAPSHOT_SQL),
    "restatement_export": (report_runs.restatement_export, report_runs.RESTATEMENT_EXPORT_SQL),
    "report_file_names": (periods.report_file_names, periods.REPORT_FILE_NAMES_SQL),
    "snapshot_record_versions": (snapshots.snapshot_record_versions, snapshots.SNAPSHOT_RECORD_VERSIONS_SQL),
    "export_destinations": (report_runs.export_destinations, report_runs.EXPORT_DESTINATIONS_SQL),
    "run_due_reports": (report_runs.run_due_reports, report_runs.RUN_DUE_REPORTS_SQL),
    "stale_report_periods": (reconciliation.stale_report_periods, reconciliation.STALE_REPORT_PERIODS_SQL),
    "reconcile_target": (reconciliation.reconcile_target, reconciliation.RECONCILE_TARGET_SQL),
    "unsent_report_rows": (reconciliation.unsent_report_rows, reconciliation.UNSENT_REPORT_ROWS_SQL),
    "extract_gaps": (reconciliation.extract_gaps, reconciliation.EXTRACT_GAPS_SQL),
    "export_delivery_lag": (snapshots.export_delivery_lag, snapshots.EXPORT_DELIVERY_LAG_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)
