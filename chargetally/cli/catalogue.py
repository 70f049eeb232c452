"""Registry of the tables, reports and streams available to the `store`, `report` and `stream` commands."""

from calendar import monthrange
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from chargetally.cli.run import Run
from chargetally.functions.dates import MONTHS, is_period
from chargetally.jobs import exams, intake
from chargetally.jobs.editions import merge_editions
from chargetally.jobs.history import check_uploads, upsert_daily_volumes
from chargetally.models import bundles, clusters, codes, forecasts, linkage, resources
from chargetally.plans import (
    duplicates,
    estimates,
    extracts,
    history,
    mappings,
    reports,
)
from chargetally.plans.reconciliation import reconcile_volumes
from chargetally.plans.sites import volumes_as_of_delivery
from chargetally.schemas import InputError
from chargetally.sources import deliveries
from chargetally.streaming.alerts import OperatingRoomMatchJob, ResourceSessionJob
from chargetally.streaming.counts import FeedCountJob
from chargetally.streaming.intake import FileIngestionJob
from chargetally.streaming.job import StreamJob
from chargetally.streaming.resends import CorrectedVolumes, UniqueRows


def _build_forecast(run: Run) -> DataFrame:
    if not is_period(run.args.batch or ""):
        raise InputError("name the month to forecast with --batch, like JAN2022")
    year = int(run.args.batch[3:])
    month = MONTHS.index(run.args.batch[:3]) + 1
    return forecasts.forecast_daily_volumes(
        run.uploaded, date(year, month, 1), monthrange(year, month)[1]
    )


TABLES: dict[str, Callable[[Run], DataFrame]] = {
    "charge-lines": lambda run: exams.store_charge_lines(run.exams, run.tables_folder),
    "exams": lambda run: exams.upsert_exams(run.exams, run.tables_folder),
    "daily-volumes": lambda run: upsert_daily_volumes(
        run.history.read(batch_id=run.args.batch), run.tables_folder
    ),
    "charge-records": lambda run: intake.load_extracts(
        run.files("extract_files"), "charges", run.tables_folder
    ),
    "or-records": lambda run: intake.load_extracts(
        run.files("extract_files"), "or", run.tables_folder
    ),
    "workbooks": lambda run: intake.load_workbooks(
        run.files("workbook_files"), run.tables_folder
    ),
    "crosswalks": lambda run: intake.load_crosswalks(
        run.files("workbook_files"), run.tables_folder
    ),
    "code-versions": lambda run: merge_editions(
        run.files("workbook_files"), run.tables_folder
    ),
}

REPORTS: dict[str, Callable[[Run], DataFrame]] = {
    # Deliveries
    "scan_period": lambda run: deliveries.delivery_calendar(run.files("extract_files")),
    "normalize_headers": lambda run: deliveries.header_names(
        run.files("extract_files")
    ),
    "validate_extract_files": lambda run: deliveries.verdicts(
        run.files("extract_files")
    ),
    "translate_as_of_delivery": lambda run: volumes_as_of_delivery(
        run.files("extract_files"), run.files("workbook_files")
    ),
    # Extracts
    "extract_profile": lambda run: extracts.profile_columns(run.exams),
    "modifier_audit": lambda run: extracts.modifier_usage(run.exams),
    "date_format_audit": lambda run: extracts.profile_date_formats(
        run.exams, run.or_exams
    ),
    "excluded_exams": lambda run: extracts.find_excluded_exams(
        run.exams, run.or_exams, run.feeds
    ),
    "late_charge_lag": lambda run: extracts.lines_by_service_month(run.exams),
    "patient_class_mix": lambda run: extracts.summarize_patient_classes(run.inputs),
    "or_double_counts": lambda run: duplicates.find_operating_room_overlap(
        run.inputs, run.feeds_using("or_exams")
    ),
    "repeated_accessions": lambda run: duplicates.find_resent_exams(run.exams),
    "same_day_repeat_charges": lambda run: duplicates.find_same_day_duplicates(
        run.exams
    ),
    "patient_number_groups": lambda run: duplicates.group_linked_patients(run.exams),
    # Lookups
    "lookup_key_conflicts": lambda run: mappings.find_duplicate_lookup_keys(run.inputs),
    "repeated_key_volume": lambda run: mappings.compute_duplicate_key_volume(
        run.inputs, run.feeds_using("cdm_narrow", "pat_map")
    ),
    "trace_modality_lines": lambda run: mappings.trace_modality_lookups(
        run.inputs, run.feeds_using("modality_map")[0]
    ),
    "unmapped_charge_codes": lambda run: mappings.find_unmapped_codes(
        run.inputs, run.feeds_using("cdm_narrow", "cdm_wide")
    ),
    "unmapped_departments": lambda run: mappings.find_unmapped_crosswalk_keys(
        run.inputs, run.feeds_using("pat_map")
    ),
    "charge_master_usage": lambda run: mappings.summarize_entry_usage(
        run.inputs, run.feeds_using("cdm_wide")[0]
    ),
    "retired_code_successors": lambda run: mappings.compute_recoverable_volume(
        run.inputs, run.feeds_using("cdm_wide")[0]
    ),
    "department_method_comparison": lambda run: mappings.compare_department_mappings(
        run.inputs
    ),
    "volume_reconciliation": lambda run: reconcile_volumes(run.inputs, feeds=run.feeds),
    # History
    "history_inventory": lambda run: history.build_monthly_inventory(run.uploaded),
    "history_restatement": lambda run: history.compute_restatement(
        run.inputs, run.uploaded, run.feeds
    ),
    "validate_uploads": lambda run: check_uploads(run.uploaded, run.to.reports),
    "volume_rollup": lambda run: reports.rollup(run.uploaded),
    "volume_trend": lambda run: reports.compute_monthly_trend(run.uploaded),
    "rolling_department_volume": lambda run: reports.compute_rolling_totals(
        run.uploaded
    ),
    "top_codes_by_department": lambda run: reports.get_top_codes(run.uploaded),
    "department_gaps": lambda run: reports.find_activity_gaps(run.uploaded),
    "volume_anomalies": lambda run: reports.detect_anomalies(run.uploaded),
    # Estimates and models
    "approx_patient_counts": lambda run: exams.estimate_distinct_patients(
        run.exams, run.tables_folder
    ),
    "approx_lag_quantiles": lambda run: estimates.lag_quantiles(run.exams),
    "approx_frequent_codes": lambda run: estimates.find_frequent_codes(run.exams),
    "audit_sample": lambda run: estimates.stratified_sample(run.exams),
    "frequent_charge_bundles": lambda run: bundles.find_frequent_bundles(run.exams),
    "missing_charge_suggestions": lambda run: bundles.find_missing_companions(
        run.exams, run.tables_folder
    ),
    "volume_forecast": _build_forecast,
    "late_volume_completion": lambda run: forecasts.estimate_final_volumes(run.exams),
    "modality_suggestion": lambda run: resources.suggest_modalities(
        run.exams, run.inputs["modality_map"]
    ),
    "resource_clusters": lambda run: clusters.cluster_resources(run.exams),
    "cpt_suggestion": lambda run: codes.suggest_cpts(
        run.inputs, run.feeds_using("cdm_narrow", "cdm_wide")
    ),
    "or_exam_linkage": lambda run: linkage.link_operating_room_exams(
        run.or_exams, run.exams
    ),
    "or_log_linkage": lambda run: linkage.link_log_entries(
        run.inputs["or_log"], run.exams
    ),
}

STREAMS: dict[str, Callable[[Run, str], StreamJob]] = {
    "counts": lambda run, folder: FeedCountJob(run.spark, folder, run.feeds),
    "file-intake": lambda run, folder: FileIngestionJob(run.spark, folder),
    "unique-rows": lambda run, folder: UniqueRows(run.spark, folder),
    "corrected-volumes": lambda run, folder: CorrectedVolumes(run.spark, folder),
    "or-matches": lambda run, folder: OperatingRoomMatchJob(run.spark, folder),
    "resource-spells": lambda run, folder: ResourceSessionJob(run.spark, folder),
}
