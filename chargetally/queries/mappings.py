"""Data quality audits of the lookup tables and their impact on volume."""

from pyspark.sql import DataFrame, SparkSession

from chargetally.plans import mappings
from chargetally.plans.feeds import ALL_FEEDS, SITE_WIDE_FEEDS, input_names
from chargetally.plans.reconciliation import reconcile_volumes
from chargetally.queries.sql import EXAMS_CTES, UPLOADS_CTES
from chargetally.schemas import LOOKUPS
from chargetally.sources.inputs import Inputs


def trace_modality_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modality upload's charge lines with the lookup values used to assign their departments."""
    return mappings.trace_modality_lookups(Inputs.in_folder(spark, data_dir))


MODALITY_TRACE_SQL = f"""
WITH {UPLOADS_CTES}
SELECT batch_id, acc, exam_date, slot_no, charge_code, modality, ip_or_op, dep_key, dep_id FROM modality_lines
"""


def unmapped_charge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charge codes whose lines are dropped because they have no CPT mapping."""
    return mappings.find_unmapped_codes(Inputs.in_folder(spark, data_dir))


_UNMAPPED_LINES_CTES = """
masters (feed, master_key, cpt) AS (
    SELECT 'prefixed', charge_code_out, optb_cpt4 FROM cdm_narrow
    UNION ALL
    SELECT 'cdm', charge_code, general_cpt4_code FROM cdm_wide
),
lost AS (
    SELECT * FROM (
        SELECT *, if(feed = 'prefixed', '154', '') || charge_code AS master_key
        FROM lines WHERE feed IN ('prefixed', 'cdm') AND NOT excluded
    ) ANTI JOIN (SELECT * FROM masters WHERE cpt IS NOT NULL) USING (feed, master_key)
)"""

UNMAPPED_CODES_SQL = f"""
WITH {EXAMS_CTES}, {_UNMAPPED_LINES_CTES}
SELECT feed, charge_code, coalesce(listed, 'unknown_code') AS reason, count(*) AS lost_lines,
    count(DISTINCT batch_id) AS batches
FROM lost LEFT JOIN (SELECT DISTINCT feed, master_key, 'no_cpt' AS listed FROM masters) USING (feed, master_key)
GROUP BY ALL
"""


def unmapped_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crosswalk keys that have volume but no department mapping."""
    return mappings.find_unmapped_crosswalk_keys(
        Inputs.in_folder(spark, data_dir).opened(
            input_names(SITE_WIDE_FEEDS) - {"or_exams"}
        )
    )


UNMAPPED_CROSSWALK_KEYS_SQL = f"""
WITH {UPLOADS_CTES},
unplaced AS (
    SELECT feed, batch_id, dep_key, dep_key IN (SELECT dep_key FROM xwalk_modality) AS listed
    FROM modality_lines WHERE dep_id IS NULL
    UNION ALL
    SELECT feed, batch_id, dep_key, dep_key IN (SELECT dep_key FROM xwalk_cdm) FROM cdm_lines WHERE dep_id IS NULL
)
SELECT feed, dep_key, if(listed, 'null_department', 'no_entry') AS reason, count(*) AS volume,
    count(DISTINCT batch_id) AS batches
FROM unplaced GROUP BY ALL
"""


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in all seven lookup tables."""
    return mappings.find_duplicate_lookup_keys(
        Inputs.in_folder(spark, data_dir).opened(lookup.name for lookup in LOOKUPS)
    )


DUPLICATE_LOOKUP_KEYS_SQL = """
WITH listed (lookup_name, key_text, value) AS (
    SELECT 'cdm_wide', charge_code, general_cpt4_code
    FROM (SELECT DISTINCT charge_code, charge_desc, department_code, general_cpt4_code FROM cdm_wide)
    UNION ALL SELECT 'cdm_narrow', charge_code_out, optb_cpt4 FROM cdm_narrow
    UNION ALL SELECT 'modality_map', * FROM modality_map
    UNION ALL SELECT 'pat_map', * FROM pat_map
    UNION ALL SELECT 'dept_map', * FROM dept_map
    UNION ALL SELECT 'xwalk_modality', * FROM xwalk_modality
    UNION ALL SELECT 'xwalk_cdm', * FROM xwalk_cdm
)
SELECT lookup_name, key_text, sum(n)::BIGINT AS entries, count(*) AS distinct_values, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM listed GROUP BY ALL) GROUP BY ALL HAVING sum(n) > 1
"""


def repeated_key_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upload volume affected by each duplicate lookup key, to help prioritize fixes."""
    inputs = Inputs.in_folder(spark, data_dir).opened(
        input_names(ALL_FEEDS) - {"or_exams"}
    )
    return mappings.compute_duplicate_key_volume(inputs)


DUPLICATE_KEY_VOLUME_SQL = f"""
WITH {UPLOADS_CTES},
used (feed, lookup_name, key_text) AS (
    SELECT feed, 'cdm_narrow', charge_code FROM prefixed_lines
    UNION ALL
    SELECT feed, unnest(['modality_map', 'pat_map', 'xwalk_modality']), unnest([resource_code, pat_type, dep_key])
    FROM modality_lines
    UNION ALL
    SELECT feed, unnest(['cdm_wide', 'pat_map', 'dept_map', 'xwalk_cdm']),
        unnest([charge_code, pat_type, department_code, dep_key])
    FROM cdm_lines
),
listed (listed_in, listed_key) AS (
    SELECT 'cdm_narrow', charge_code_out[4:] FROM cdm_narrow WHERE charge_code_out LIKE '154%' AND optb_cpt4 IS NOT NULL
    UNION ALL SELECT 'cdm_wide', charge_code FROM entries WHERE general_cpt4_code IS NOT NULL
    UNION ALL SELECT 'modality_map', resource_code FROM modality_map
    UNION ALL SELECT 'pat_map', code FROM pat_map
    UNION ALL SELECT 'dept_map', dept FROM dept_map
    UNION ALL SELECT 'xwalk_modality', dep_key FROM xwalk_modality
    UNION ALL SELECT 'xwalk_cdm', dep_key FROM xwalk_cdm
)
SELECT feed, lookup_name, key_text, n AS entries, count(*) AS volume
FROM used JOIN (SELECT *, count(*) AS n FROM listed GROUP BY ALL HAVING n > 1)
    ON listed_in = lookup_name AND listed_key IS NOT DISTINCT FROM key_text
GROUP BY ALL
"""


def charge_master_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct charge master entry with its charge line count and latest service date."""
    return mappings.summarize_entry_usage(Inputs.in_folder(spark, data_dir))


ENTRY_USAGE_SQL = f"""
WITH {EXAMS_CTES}
SELECT e.*, count(l.charge_code) AS charge_lines, max(l.service_day) AS last_day
FROM (
    SELECT charge_code, charge_desc, department_code, general_cpt4_code, count(*) AS source_rows
    FROM cdm_wide GROUP BY ALL
) e LEFT JOIN (SELECT * FROM lines WHERE feed = 'cdm') l ON l.charge_code = e.charge_code
GROUP BY ALL
"""


def retired_code_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve retired charge codes to an active successor's CPT and count the recoverable charge lines."""
    return mappings.compute_recoverable_volume(Inputs.in_folder(spark, data_dir))


RECOVERABLE_VOLUME_SQL = f"""
WITH RECURSIVE {EXAMS_CTES},
master AS (
    SELECT charge_code, min(general_cpt4_code) AS cpt, min(replaced_by) AS successor
    FROM cdm_wide WHERE charge_code IS NOT NULL GROUP BY ALL
),
retired AS (SELECT * FROM master WHERE cpt IS NULL AND successor IS NOT NULL),
walk (origin, reached, passed) AS (
    SELECT charge_code, successor, [charge_code] FROM retired
    UNION ALL
    SELECT origin, successor, list_append(passed, reached)
    FROM walk JOIN retired ON charge_code = reached WHERE NOT list_contains(passed, reached)
),
ends AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(passed) DESC) = 1)
SELECT origin AS charge_code,
    CASE WHEN cpt IS NOT NULL THEN 'resolved' WHEN list_contains(passed, reached) THEN 'loop' ELSE 'dead_end' END
        AS outcome,
    if(cpt IS NULL, NULL, reached) AS final_code, cpt, if(cpt IS NULL, NULL, len(passed)) AS hops,
    (SELECT count(*) FROM lines l WHERE l.feed = 'cdm' AND l.charge_code = origin) AS charge_lines
FROM ends LEFT JOIN master ON master.charge_code = reached
"""


def department_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate charge lines by room modality and charge master department."""
    return mappings.compare_department_mappings(Inputs.in_folder(spark, data_dir))


DEPARTMENT_MAPPING_COMPARISON_SQL = f"""
WITH {EXAMS_CTES},
crossed AS (
    SELECT l.feed, m.modality, c.department_code, count(*) AS charge_lines
    FROM lines l
    LEFT JOIN (SELECT DISTINCT * FROM modality_map) m ON m.resource_code IS NOT DISTINCT FROM l.resource_code
    LEFT JOIN (SELECT DISTINCT charge_code, department_code FROM cdm_wide) c ON c.charge_code = l.charge_code
    GROUP BY ALL
)
SELECT feed, modality, department_code,
    (SELECT min(dept_name) FROM dept_map WHERE dept IS NOT DISTINCT FROM department_code) AS dept_name,
    charge_lines, charge_lines / sum(charge_lines) OVER (PARTITION BY feed, modality) AS modality_share
FROM crossed
"""


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's charge line counts between the extract and the upload."""
    inputs = Inputs.in_folder(spark, data_dir).opened(input_names(ALL_FEEDS))
    return reconcile_volumes(inputs)


RECONCILIATION_SQL = f"""
WITH {UPLOADS_CTES}, {_UNMAPPED_LINES_CTES},
figures AS (
    SELECT feed, batch_id, count(exam) AS exams, coalesce(sum(charged), 0)::BIGINT AS charge_lines,
        coalesce(sum(charged) FILTER (excluded), 0)::BIGINT AS excluded_lines, count(dropped) AS lost_lines,
        coalesce(sum(volume) FILTER (branch = 'or'), 0)::BIGINT AS or_volume, coalesce(sum(volume), 0)::BIGINT AS volume
    FROM (
        SELECT feed, batch_id, 1 AS exam, len(codes) AS charged, excluded FROM exams
        UNION ALL BY NAME SELECT feed, batch_id, 1 AS dropped FROM lost
        UNION ALL BY NAME SELECT feed, batch_id, branch, volume FROM uploads
    ) WHERE feed IN ('direct', 'prefixed', 'modality', 'cdm') GROUP BY ALL
)
SELECT feed, batch_id, exams, charge_lines, excluded_lines, lost_lines,
    volume - or_volume - (charge_lines - excluded_lines - lost_lines) AS extra_lines, or_volume, volume
FROM figures
"""
