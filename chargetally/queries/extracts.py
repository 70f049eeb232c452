"""Extract audits: profiling, data quality checks and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession

from chargetally.jobs.exams import (
    quarantine_exclusions,
    store_charge_lines,
    upsert_exams,
)
from chargetally.plans import duplicates, extracts
from chargetally.queries.sql import (
    EXAMS_CTES,
    MODIFIER_LIST,
    UPLOADS_CTES,
    parse_mdy_date_sql,
    parse_period_sql,
    trim_sql,
)
from chargetally.schemas import EXTRACT_FIELDS
from chargetally.sources.inputs import Inputs
from chargetally.workspace import generate_folder_path

_FIELDS = ", ".join(EXTRACT_FIELDS)


def _read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.in_folder(spark, data_dir)["charge_detail"]


def unpivot_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the charge lines of all feeds, excluding patient data."""
    return store_charge_lines(
        _read_exams(spark, data_dir), generate_folder_path(spark, "lines")
    )


LINE_TABLE_SQL = f"""
WITH {EXAMS_CTES}
SELECT feed, batch_id, acc, org, service_day, slot_no, charge_code, all_modifiers, kept_modifiers FROM lines
"""


def modifier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each modifier's usage and allow-list status."""
    return extracts.modifier_usage(_read_exams(spark, data_dir))


MODIFIER_USAGE_SQL = f"""
WITH {EXAMS_CTES},
numbered AS (SELECT *, row_number() OVER () AS exam FROM exams),
held AS (
    SELECT *, count(*) AS uses
    FROM (SELECT feed, exam, len(codes) AS charged, unnest({MODIFIER_LIST}) AS modifier FROM numbered)
    WHERE modifier <> '' GROUP BY ALL
)
SELECT feed, modifier,
    CASE WHEN modifier IN ('26', '50', '53', 'tc') THEN 'kept'
        WHEN modifier IN ('TC', 'Tc', 'tC') THEN 'wrong_case' ELSE 'dropped' END AS verdict,
    sum(uses)::BIGINT AS uses, count(*) AS exams, sum(charged)::BIGINT AS charge_lines
FROM held GROUP BY ALL
"""


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column by feed and month."""
    return extracts.profile_columns(_read_exams(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT *, {trim_sql("raw")} AS content
    FROM (
        SELECT feed, batch_id, unnest({list(EXTRACT_FIELDS)}) AS column_name, unnest([{_FIELDS}]) AS raw
        FROM charge_detail
    )
)
SELECT feed, batch_id, column_name, count(*) AS exams, count(*) - count(raw) AS null_values,
    count(*) FILTER (content = '') AS blank_values, count(*) FILTER (content <> raw) AS padded_values,
    count(DISTINCT nullif(content, '')) AS distinct_values, max(length(raw)) AS max_length
FROM cells GROUP BY ALL
"""


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in both extracts and count the dates that would be unparseable in an upload."""
    inputs = Inputs.in_folder(spark, data_dir)
    return extracts.profile_date_formats(inputs["charge_detail"], inputs["or_exams"])


DATE_FORMATS_SQL = f"""
WITH {EXAMS_CTES},
dates AS (
    SELECT 'charge_detail' AS source_table, feed, batch_id, exam_date, upload_date FROM exams
    UNION ALL
    SELECT 'or_exams', feed, batch_id, exam_date, exam_date FROM or_exams
)
SELECT source_table, feed,
    regexp_replace(regexp_replace(exam_date, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS date_shape,
    count(*) AS exams, count(*) - count({parse_mdy_date_sql("upload_date")}) AS unreadable,
    count(DISTINCT batch_id) AS batches
FROM dates GROUP BY ALL
"""


def excluded_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the exams that the feeds exclude, each with its exclusion reason."""
    inputs = Inputs.in_folder(spark, data_dir)
    return quarantine_exclusions(
        inputs["charge_detail"],
        inputs["or_exams"],
        generate_folder_path(spark, "exclusions"),
    )


EXCLUSIONS_SQL = f"""
WITH {EXAMS_CTES}
SELECT 'charge_detail' AS source_table, feed, batch_id, acc,
    CASE WHEN NOT excluded THEN 'no_charges' WHEN pat_location = 'PP' THEN 'location_pp'
        WHEN pat_location IS NULL THEN 'location_null' WHEN visit = '86' THEN 'visit_86' ELSE 'visit_null' END AS reason
FROM exams WHERE excluded OR len(codes) = 0
UNION ALL
SELECT 'or_exams', feed, batch_id, {trim_sql("acc")}, if(upper({trim_sql("org")}) = wanted, 'org_misspelt', 'other_org')
FROM or_exams JOIN (VALUES ('modality', 'RM'), ('cdm', 'QN')) orgs (feed, wanted) USING (feed)
WHERE org IS DISTINCT FROM wanted
"""


def late_charge_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's charge lines by service month."""
    return extracts.lines_by_service_month(_read_exams(spark, data_dir))


SERVICE_MONTHS_SQL = f"""
WITH {EXAMS_CTES}
SELECT feed, batch_id, service_month, date_diff('month', service_month, {parse_period_sql("batch_id")}) AS lag_months,
    charge_lines, charge_lines / sum(charge_lines) OVER (PARTITION BY feed, batch_id) AS batch_share
FROM (
    SELECT feed, batch_id, date_trunc('month', service_day)::DATE AS service_month, count(*) AS charge_lines
    FROM lines GROUP BY ALL
)
"""


def patient_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inpatient and outpatient volume by organization, modality and month."""
    return extracts.summarize_patient_classes(Inputs.in_folder(spark, data_dir))


CLASS_MIX_SQL = f"""
WITH {EXAMS_CTES}
SELECT batch_id, org, modality, count(*) FILTER (ip_or_op = 'IP') AS ip_lines,
    count(*) FILTER (ip_or_op = 'OP') AS op_lines, count(*) - ip_lines - op_lines AS other_lines,
    ip_lines / nullif(ip_lines + op_lines, 0) AS ip_share
FROM lines l
LEFT JOIN modality_map m ON m.resource_code IS NOT DISTINCT FROM l.resource_code
LEFT JOIN pat_map p ON p.code IS NOT DISTINCT FROM l.pat_type
GROUP BY batch_id, org, modality
"""


def or_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operating-room exams that are also charged in the same feed's extract."""
    return duplicates.find_operating_room_overlap(Inputs.in_folder(spark, data_dir))


OPERATING_ROOM_OVERLAP_SQL = f"""
WITH {UPLOADS_CTES}
SELECT *
FROM (SELECT feed, {trim_sql("acc")} AS acc, count(*) AS or_rows FROM operated GROUP BY ALL)
JOIN (
    SELECT feed, acc, count(*) AS charge_rows, sum(len(codes))::BIGINT AS charge_lines
    FROM exams WHERE acc <> '' AND len(codes) > 0 GROUP BY ALL
) USING (feed, acc)
"""


def repeated_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exams received more than once and the extra volume the duplicates add."""
    return duplicates.find_resent_exams(_read_exams(spark, data_dir))


DUPLICATE_EXAMS_SQL = f"""
WITH {EXAMS_CTES}
SELECT acc, count(*) AS exam_rows, count(DISTINCT [{_FIELDS}]) AS variants, count(DISTINCT feed) AS feeds,
    count(DISTINCT batch_id) AS batches, sum(len(codes))::BIGINT AS charge_lines,
    charge_lines - max(len(codes)) AS surplus_lines
FROM exams WHERE acc <> '' GROUP BY acc HAVING count(*) > 1
"""


def same_day_repeat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes charged to the same patient on the same day under multiple accession numbers."""
    return duplicates.find_same_day_duplicates(_read_exams(spark, data_dir))


SAME_DAY_REPEATS_SQL = f"""
WITH {EXAMS_CTES}
SELECT mrn, service_day, charge_code, count(DISTINCT acc) AS accessions, min(acc) AS first_acc, count(*) AS charge_lines
FROM lines WHERE service_day IS NOT NULL AND acc <> '' AND trim(mrn, '0') <> ''
GROUP BY ALL HAVING accessions > 1
"""


def exam_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all received exams into a table holding the latest version of each."""
    return upsert_exams(
        _read_exams(spark, data_dir), generate_folder_path(spark, "exams")
    )


LATEST_VERSIONS_SQL = f"""
WITH {EXAMS_CTES}
SELECT feed, acc, batch_id, exam_date, coalesce(array_to_string(codes, '|'), '') AS charges,
    coalesce(array_to_string(list_filter({MODIFIER_LIST}, lambda m: m <> ''), '|'), '') AS modifiers,
    received_at, min(received_at) OVER (PARTITION BY feed, acc) AS first_received
FROM exams WHERE acc <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, acc
    ORDER BY received_at DESC, batch_id DESC, exam_date DESC NULLS LAST, charges DESC, modifiers DESC
)
"""


def patient_number_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group medical record numbers (MRNs) linked by exam corrections into connected components."""
    return duplicates.group_linked_patients(_read_exams(spark, data_dir))


PATIENT_GROUPS_SQL = f"""
WITH RECURSIVE {EXAMS_CTES},
seen AS (SELECT DISTINCT acc, mrn FROM exams WHERE acc <> '' AND trim(mrn, '0') <> ''),
links AS (SELECT a.mrn AS one, b.mrn AS another FROM seen a JOIN seen b USING (acc) WHERE a.mrn <> b.mrn),
reach (mrn, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT mrn, another FROM reach JOIN links ON one = member
)
SELECT mrn, min(member) AS group_mrn, count(*) AS group_size FROM reach GROUP BY mrn
"""
