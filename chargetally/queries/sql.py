"""Shared DuckDB SQL fragments for the reference queries that define the expected results."""

from chargetally.schemas import EXTRACT_FIELDS, MODIFIER_COLUMNS, CHARGE_SLOT_COLUMNS

SLOT_LIST = f"[{', '.join(CHARGE_SLOT_COLUMNS)}]"
MODIFIER_LIST = f"[{', '.join(MODIFIER_COLUMNS)}]"
UPLOAD_RECORD = "partner, hosp, dep_id, start_date, end_date, cpt, volume, budget"
PERIOD_PATTERN = "(?:JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4}"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def _parse_date_sql(expr: str, pattern: str, date_format: str) -> str:
    parsed_date = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed_date}) > 0 THEN {parsed_date} END"


def parse_mdy_date_sql(expr: str) -> str:
    return _parse_date_sql(expr, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def parse_iso_date_sql(expr: str) -> str:
    return _parse_date_sql(expr, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")


def parse_period_sql(expr: str) -> str:
    return _parse_date_sql(expr, PERIOD_PATTERN, "%b%Y")


# `exams` holds the trimmed charge extract rows; `lines` has one row per non-empty charge slot.
EXAMS_CTES = f"""
trimmed_exams AS (
    SELECT feed, batch_id, received_at, {", ".join(f"{trim_sql(name)} AS {name}" for name in EXTRACT_FIELDS)}
    FROM charge_detail
),
exams AS (
    SELECT *,
        {parse_iso_date_sql("exam_date[1:4] || '-' || exam_date[6:7] || '-' || exam_date[9:10]")} AS service_day,
        coalesce(exam_date[6:7] || '/' || exam_date[9:10] || '/' || exam_date[1:4], 'NA/NA/NA') AS upload_date,
        list_filter({SLOT_LIST}, lambda code: code <> '') AS codes,
        array_to_string(list_transform({MODIFIER_LIST}, lambda m: coalesce(m, 'NA')), '') AS all_modifiers,
        {" || ".join(f"if({name} IN ('26', '50', '53', 'tc'), {name}, '')" for name in MODIFIER_COLUMNS)} AS kept_modifiers,
        feed = 'prefixed' AND (pat_location <> 'PP' AND visit <> '86') IS NOT TRUE AS excluded
    FROM trimmed_exams
),
lines AS (
    SELECT * FROM (SELECT *, unnest({SLOT_LIST}) AS charge_code, unnest(range(1, 9)) AS slot_no FROM exams)
    WHERE charge_code <> ''
)"""

# Each feed's charge lines after its lookup joins; `uploads` aggregates all four feeds.
UPLOADS_CTES = f"""{EXAMS_CTES},
entries AS (SELECT DISTINCT charge_code, charge_desc, department_code, general_cpt4_code FROM cdm_wide),
prefixed_lines AS (
    SELECT l.*, n.optb_cpt4
    FROM lines l JOIN cdm_narrow n ON n.charge_code_out = '154' || l.charge_code
    WHERE l.feed = 'prefixed' AND NOT l.excluded AND n.optb_cpt4 IS NOT NULL
),
modality_lines AS (
    SELECT keyed.*, x.dep_id
    FROM (
        SELECT l.*, m.modality, p.ip_or_op,
            coalesce(l.org, 'NA') || '-' || coalesce(m.modality, 'NA') || '-' || coalesce(p.ip_or_op, 'NA') AS dep_key
        FROM lines l
        LEFT JOIN modality_map m ON m.resource_code IS NOT DISTINCT FROM l.resource_code
        LEFT JOIN pat_map p ON p.code IS NOT DISTINCT FROM l.pat_type
        WHERE l.feed = 'modality'
    ) keyed LEFT JOIN xwalk_modality x ON x.dep_key = keyed.dep_key
),
cdm_lines AS (
    SELECT keyed.*, x.dep_id
    FROM (
        SELECT l.*, e.general_cpt4_code, e.department_code, p.ip_or_op,
            coalesce(l.org, 'NA') || '-' || coalesce(e.department_code, 'NA') || '-' || coalesce(p.ip_or_op, 'NA')
                AS dep_key
        FROM lines l
        JOIN entries e ON e.charge_code = l.charge_code
        LEFT JOIN pat_map p ON p.code IS NOT DISTINCT FROM l.pat_type
        LEFT JOIN dept_map d ON d.dept IS NOT DISTINCT FROM e.department_code
        WHERE l.feed = 'cdm' AND e.general_cpt4_code IS NOT NULL
    ) keyed LEFT JOIN xwalk_cdm x ON x.dep_key = keyed.dep_key
),
operated AS (SELECT * FROM or_exams WHERE (feed = 'modality' AND org = 'RM') OR (feed = 'cdm' AND org = 'QN')),
counted (feed, batch_id, branch, raw_date, dep_id, start_date, cpt) AS (
    SELECT feed, batch_id, 'main', exam_date, 'DIRECT', upload_date, charge_code || all_modifiers
    FROM lines WHERE feed = 'direct'
    UNION ALL
    SELECT feed, batch_id, 'main', exam_date, 'PREFIX', upload_date, optb_cpt4 || all_modifiers FROM prefixed_lines
    UNION ALL
    SELECT feed, batch_id, 'main', NULL, dep_id, upload_date, charge_code FROM modality_lines
    UNION ALL
    SELECT feed, batch_id, 'main', NULL, dep_id, upload_date, general_cpt4_code || kept_modifiers FROM cdm_lines
    UNION ALL
    SELECT feed, batch_id, 'or', NULL, if(feed = 'cdm', 'OR_B', 'OR_A'), exam_date, '71045' FROM operated
),
uploads AS (
    SELECT *, 'P001' AS partner, 'H001' AS hosp, start_date AS end_date, count(*) AS volume, '0' AS budget
    FROM counted GROUP BY ALL
)"""

# `dated` holds the upload history rows with a valid date; `daily` sums their volume per department and day.
DAILY_CTES = f"""
dated AS (
    SELECT * FROM (SELECT *, {parse_mdy_date_sql("start_date")} AS service_day FROM upload_history)
    WHERE service_day IS NOT NULL
),
daily AS (SELECT feed, dep_id, service_day, sum(volume)::BIGINT AS volume FROM dated GROUP BY ALL)"""
