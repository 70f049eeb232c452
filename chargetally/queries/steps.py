"""Intermediate results of each feed transformation, for tracing an unexpected value to the step that produced it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.functions import charges, dates, text
from chargetally.operators import rows
from chargetally.operators.lines import charge_lines, trim_fields
from chargetally.operators.lookups import look_up
from chargetally.plans.feeds import (
    CHARGE_MASTER,
    DIRECT,
    MODALITY,
    PREFIXED,
    Feed,
    get_charge_master_entries,
    uploads,
)
from chargetally.plans.upload_files import compute_day_bounds
from chargetally.queries.sql import (
    EXAMS_CTES,
    UPLOAD_RECORD,
    UPLOADS_CTES,
    parse_mdy_date_sql,
    trim_sql,
)
from chargetally.schemas import (
    BATCH_KEYS,
    CHARGE_DETAIL,
    MODIFIER_COLUMNS,
    OR_EXAMS,
    PATIENT_FIELDS,
    CHARGE_SLOT_COLUMNS,
)
from chargetally.sources.inputs import Inputs


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Inputs.in_folder(spark, data_dir)[name]


def _read_trimmed_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_fields(_read_table(spark, data_dir, "charge_detail"))


def _get_lines_with_departments(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    inputs = Inputs.in_folder(spark, data_dir)
    return feed.place(feed.lines(inputs, "batch_id", "acc"), inputs)


def _read_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    history = _read_table(spark, data_dir, "upload_history")
    return history.select(
        *BATCH_KEYS, "start_date", dates.upload_day("start_date").alias("service_day")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight named columns of the operating-room extract."""
    return _read_table(spark, data_dir, "or_exams").select(*OR_EXAMS.fields)


OPERATING_ROOM_FIELDS_SQL = """
SELECT mrn, pat_name, acc, exam_date, exam, exam_modifier, org, resource_code FROM or_exams
"""


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the patient MRN and name columns from the raw charge extract."""
    return _read_table(spark, data_dir, "charge_detail").drop(*PATIENT_FIELDS)


EXTRACT_WITHOUT_PATIENTS_SQL = "SELECT * EXCLUDE (mrn, pat_name) FROM charge_detail"


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the charge slot columns by position, regardless of their names."""
    extract = _read_table(spark, data_dir, "charge_detail")
    return extract.select(
        *(
            extract[CHARGE_DETAIL.fields[slot] - 1].alias(slot)
            for slot in CHARGE_SLOT_COLUMNS
        )
    )


RAW_SLOTS_SQL = "SELECT #10, #11, #12, #13, #14, #15, #16, #17 FROM charge_detail"


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from all fields of the charge extract."""
    return _read_trimmed_exams(spark, data_dir)


TRIMMED_EXAMS_SQL = f"""
WITH {EXAMS_CTES} SELECT * EXCLUDE (feed, batch_id, received_at), feed, batch_id, received_at FROM trimmed_exams
"""


def str_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams by raw and trimmed `org` value."""
    org_groups = _read_table(spark, data_dir, "charge_detail").groupBy(
        "org", text.trim("org").alias("trimmed_org")
    )
    return org_groups.agg(F.count("*").alias("exams"))


ORG_VARIANTS_SQL = f"SELECT org, {trim_sql('org')} AS trimmed_org, count(*) AS exams FROM charge_detail GROUP BY ALL"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating-room exams included in the modality feed."""
    exams = MODALITY.table(Inputs.in_folder(spark, data_dir), "or_exams")
    return MODALITY.operating_room.counted(exams).select(
        "batch_id", "acc", "exam_date", "org"
    )


INCLUDED_OPERATING_ROOM_EXAMS_SQL = "SELECT batch_id, acc, exam_date, org FROM or_exams WHERE feed = 'modality' AND org = 'RM'"


def add_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the constant department and CPT code to the modality feed's operating-room exams."""
    exams = MODALITY.table(Inputs.in_folder(spark, data_dir), "or_exams")
    return (
        MODALITY.operating_room.branch(exams, "batch_id", "acc")
        .keyed()
        .drop("branch", "raw_date", "volume")
    )


OPERATING_ROOM_LINES_SQL = f"""
SELECT batch_id, acc, exam_date AS start_date, 'OR_A' AS dep_id, '71045' AS cpt FROM ({INCLUDED_OPERATING_ROOM_EXAMS_SQL})
"""


def filter_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefixed feed's exams after applying the location and visit exclusions."""
    exams = _read_trimmed_exams(spark, data_dir).filter(
        (F.col("feed") == PREFIXED.name) & F.isnull(PREFIXED.exclusion())
    )
    return exams.select("batch_id", "acc", "pat_location", "visit")


INCLUDED_EXAMS_SQL = f"""
WITH {EXAMS_CTES}
SELECT batch_id, acc, pat_location, visit FROM exams WHERE feed = 'prefixed' AND pat_location <> 'PP' AND visit <> '86'
"""


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank charge lines per batch and charge slot."""
    return (
        charge_lines(_read_trimmed_exams(spark, data_dir))
        .groupBy(*BATCH_KEYS, "slot_no")
        .agg(F.count("*").alias("charge_lines"))
    )


FILLED_SLOTS_SQL = f"WITH {EXAMS_CTES} SELECT feed, batch_id, slot_no, count(*) AS charge_lines FROM lines GROUP BY ALL"


def predicate_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each of an exam's modifiers is on the allow-list."""
    flag_exprs = (
        f"{text.sql_in(name, charges.ALLOWED_MODIFIERS)} AS {name}"
        for name in MODIFIER_COLUMNS
    )
    return _read_trimmed_exams(spark, data_dir).selectExpr("acc", *flag_exprs)


_IS_ALLOWED = "COLUMNS('charge_mod_.') IN ('26', '50', '53', 'tc')"
MODIFIER_FLAGS_SQL = (
    rf"""WITH {EXAMS_CTES} SELECT acc, ({_IS_ALLOWED}) IS TRUE AS "\0" FROM exams"""
)


def case_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace modifiers that are not on the allow-list with empty strings."""
    allowed_modifiers = (
        charges.allowed_or_blank(name).alias(name) for name in MODIFIER_COLUMNS
    )
    return _read_trimmed_exams(spark, data_dir).select("acc", *allowed_modifiers)


ALLOWED_MODIFIERS_SQL = rf"""
WITH {EXAMS_CTES} SELECT acc, if({_IS_ALLOWED}, COLUMNS('charge_mod_.'), '') AS "\0" FROM exams
"""


def modifier_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exams by modifier combination and the suffix formed from its allowed modifiers."""
    suffixes = charges.all_modifiers().alias(
        "all_modifiers"
    ), charges.concat_allowed_modifiers().alias("kept_modifiers")
    return (
        _read_trimmed_exams(spark, data_dir)
        .groupBy(*suffixes)
        .agg(F.count("*").alias("exams"))
    )


SUFFIXES_SQL = f"WITH {EXAMS_CTES} SELECT all_modifiers, kept_modifiers, count(*) AS exams FROM exams GROUP BY ALL"


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct feed's lines with the upload date and modifier suffix derived from each exam."""
    return DIRECT.lines(Inputs.in_folder(spark, data_dir), "acc", "start_date")


DIRECT_LINES_SQL = f"""
WITH {EXAMS_CTES}
SELECT acc, upload_date AS start_date, charge_code, all_modifiers AS suffix FROM lines WHERE feed = 'direct'
"""


def str_unite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the direct feed's billing codes by concatenating each line's charge code and all four modifiers."""
    return _get_lines_with_departments(spark, data_dir, DIRECT).select("acc", "cpt")


DIRECT_CODES_SQL = f"WITH {EXAMS_CTES} SELECT acc, charge_code || all_modifiers AS cpt FROM lines WHERE feed = 'direct'"


def str_prefix_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the charge master join key for each line of the prefixed feed."""
    lines = PREFIXED.lines(Inputs.in_folder(spark, data_dir), "acc")
    return lines.select(
        "acc", F.concat(F.lit(PREFIXED.prefix), "charge_code").alias("charge_code_out")
    )


PREFIXED_KEYS_SQL = f"""
WITH {EXAMS_CTES} SELECT acc, '154' || charge_code AS charge_code_out FROM lines WHERE feed = 'prefixed' AND NOT excluded
"""


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefixed feed's lines with a non-null CPT, including empty strings."""
    return _get_lines_with_departments(spark, data_dir, PREFIXED).select(
        "acc", "charge_code", "base_cpt"
    )


PREFIXED_CPTS_SQL = f"WITH {UPLOADS_CTES} SELECT acc, charge_code, optb_cpt4 AS base_cpt FROM prefixed_lines"


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the narrow charge master's key and CPT columns to match the wide charge master."""
    column_mapping = {
        "charge_code_out": "charge_code",
        "optb_cpt4": "general_cpt4_code",
    }
    return _read_table(spark, data_dir, "cdm_narrow").withColumnsRenamed(column_mapping)


RENAMED_NARROW_ENTRIES_SQL = """
SELECT * RENAME (charge_code_out AS charge_code, optb_cpt4 AS general_cpt4_code) FROM cdm_narrow
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entries of the wide charge master."""
    return get_charge_master_entries(_read_table(spark, data_dir, "cdm_wide"))


DISTINCT_WIDE_ENTRIES_SQL = "SELECT DISTINCT charge_code, charge_desc, department_code, general_cpt4_code FROM cdm_wide"


def _get_lines_with_cpt(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs.in_folder(spark, data_dir)
    return CHARGE_MASTER.translate(CHARGE_MASTER.lines(inputs, "acc"), inputs)


_CPT_MAPPED_FROM_CLAUSE = "lines JOIN entries USING (charge_code) WHERE feed = 'cdm' AND general_cpt4_code IS NOT NULL"


def join_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the charge master feed's lines to entries with a CPT, returning one row per match."""
    return _get_lines_with_cpt(spark, data_dir).select(
        "acc", "charge_code", "department_code", "base_cpt"
    )


CPT_MAPPED_LINES_SQL = f"""
WITH {UPLOADS_CTES} SELECT acc, charge_code, department_code, general_cpt4_code AS base_cpt FROM {_CPT_MAPPED_FROM_CLAUSE}
"""


def str_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the charge master feed's billing codes by concatenating each line's CPT and allowed modifiers."""
    return _get_lines_with_cpt(spark, data_dir).select("acc", "cpt")


CPT_MAPPED_CODES_SQL = f"WITH {UPLOADS_CTES} SELECT acc, general_cpt4_code || kept_modifiers AS cpt FROM {_CPT_MAPPED_FROM_CLAUSE}"


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each exam's patient class."""
    exams = _read_trimmed_exams(spark, data_dir).select("acc", "pat_type")
    return look_up(exams, _read_table(spark, data_dir, "pat_map"), {"pat_type": "code"})


PATIENT_CLASSES_SQL = f"""
WITH {EXAMS_CTES} SELECT acc, pat_type, ip_or_op FROM exams LEFT JOIN pat_map ON code IS NOT DISTINCT FROM pat_type
"""


def join_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each exam's modality with a natural join between the extract and the modality mapping."""
    exams = look_up(
        _read_trimmed_exams(spark, data_dir),
        _read_table(spark, data_dir, "modality_map"),
    )
    return exams.select("acc", "resource_code", "modality")


EXAM_MODALITIES_SQL = f"""
WITH {EXAMS_CTES}
SELECT acc, e.resource_code, modality
FROM exams e LEFT JOIN modality_map m ON m.resource_code IS NOT DISTINCT FROM e.resource_code
"""


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modality feed's distinct composite crosswalk keys and their component columns."""
    return (
        _get_lines_with_departments(spark, data_dir, MODALITY)
        .select("org", "modality", "ip_or_op", "dep_key")
        .distinct()
    )


MODALITY_KEYS_SQL = f"WITH {UPLOADS_CTES} SELECT DISTINCT org, modality, ip_or_op, dep_key FROM modality_lines"


def join_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charge master feed's lines with their crosswalk key and mapped department."""
    return _get_lines_with_departments(spark, data_dir, CHARGE_MASTER).select(
        "batch_id", "acc", "charge_code", "dep_key", "dep_id"
    )


DEPARTMENT_MAPPED_LINES_SQL = f"WITH {UPLOADS_CTES} SELECT batch_id, acc, charge_code, dep_key, dep_id FROM cdm_lines"


def count_by_date_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct feed's lines per raw date string and code, without publishing the result."""
    return DIRECT.upload(Inputs.in_folder(spark, data_dir)).select(
        "batch_id", "raw_date", "cpt", "volume"
    )


DATE_COUNTS_SQL = f"WITH {UPLOADS_CTES} SELECT batch_id, raw_date, cpt, volume FROM uploads WHERE feed = 'direct'"


def count_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charge master feed's lines per department, day and code, without publishing the result."""
    upload = CHARGE_MASTER.upload(Inputs.in_folder(spark, data_dir))
    return upload.filter("branch = 'main'").select(
        "batch_id", "dep_id", "start_date", "cpt", "volume"
    )


DEPARTMENT_COUNTS_SQL = f"""
WITH {UPLOADS_CTES} SELECT batch_id, dep_id, start_date, cpt, volume FROM uploads WHERE feed = 'cdm' AND branch = 'main'
"""


def upload_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modality feed's eight-column upload records, without publishing them."""
    return MODALITY.upload(Inputs.in_folder(spark, data_dir)).drop(
        "feed", "branch", "raw_date"
    )


UPLOAD_RECORDS_SQL = f"WITH {UPLOADS_CTES} SELECT batch_id, {UPLOAD_RECORD} FROM uploads WHERE feed = 'modality'"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all branches of all feeds into the records a run would store, without publishing them."""
    return uploads(Inputs.in_folder(spark, data_dir)).drop("branch", "raw_date")


ALL_UPLOADS_SQL = (
    f"WITH {UPLOADS_CTES} SELECT feed, batch_id, {UPLOAD_RECORD} FROM uploads"
)


def str_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct exam date into year, month and day substrings."""
    date_parts = _read_trimmed_exams(spark, data_dir).select(
        "exam_date", *dates.split_date_parts("exam_date")
    )
    return date_parts.toDF(
        "exam_date", "year_text", "month_text", "day_text"
    ).distinct()


DATE_PARTS_SQL = f"""
WITH {EXAMS_CTES}
SELECT DISTINCT exam_date, exam_date[1:4] AS year_text, exam_date[6:7] AS month_text, exam_date[9:10] AS day_text
FROM exams
"""


def date_reformat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct exam date to the upload date format."""
    exam_dates = _read_trimmed_exams(spark, data_dir).select("exam_date").distinct()
    return exam_dates.withColumn("start_date", dates.format_upload_date("exam_date"))


UPLOAD_DATES_SQL = (
    f"WITH {EXAMS_CTES} SELECT DISTINCT exam_date, upload_date AS start_date FROM exams"
)


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded row's service date, returning null if it is missing or invalid."""
    return _read_service_days(spark, data_dir)


UPLOAD_DAYS_SQL = f"""
SELECT feed, batch_id, start_date, {parse_mdy_date_sql("start_date")} AS service_day FROM upload_history
"""


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploaded rows per batch and month number."""
    month_groups = _read_service_days(spark, data_dir).groupBy(
        *BATCH_KEYS, F.month("service_day").cast("long").alias("month_no")
    )
    return month_groups.agg(F.count("*").alias("upload_rows"))


ROWS_BY_MONTH_SQL = f"""
SELECT feed, batch_id, month(service_day) AS month_no, count(*) AS upload_rows FROM ({UPLOAD_DAYS_SQL}) GROUP BY ALL
"""


def date_month_abbr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abbreviated English names of the months that each batch covers."""
    return (
        _read_service_days(spark, data_dir)
        .select(*BATCH_KEYS, F.monthname("service_day").alias("month_name"))
        .distinct()
    )


MONTH_NAMES_SQL = f"SELECT DISTINCT feed, batch_id, strftime(service_day, '%b') AS month_name FROM ({UPLOAD_DAYS_SQL})"


def str_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each batch's service months as uppercase period tokens, for comparison with the batch's period."""
    return (
        _read_service_days(spark, data_dir)
        .select(*BATCH_KEYS, dates.period_token("service_day").alias("period"))
        .distinct()
    )


COVERED_PERIODS_SQL = f"""
SELECT DISTINCT feed, batch_id, upper(strftime(service_day, '%b%Y')) AS period FROM ({UPLOAD_DAYS_SQL})
"""


def date_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each distinct uploaded date as the token used in file names."""
    return (
        _read_service_days(spark, data_dir)
        .select("start_date", dates.day_token("service_day").alias("day_token"))
        .distinct()
    )


DAY_TOKENS_SQL = f"""
SELECT DISTINCT start_date, upper(strftime(service_day, '%d%b%Y')) AS day_token FROM ({UPLOAD_DAYS_SQL})
"""


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's first and last service date and its count of missing or invalid dates."""
    return compute_day_bounds(_read_table(spark, data_dir, "upload_history"))


DAY_BOUNDS_SQL = f"""
SELECT feed, batch_id, min(service_day) AS first_day, max(service_day) AS last_day,
    count(*) - count(service_day) AS bad_dates
FROM ({UPLOAD_DAYS_SQL}) GROUP BY ALL
"""


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each batch's date range label from its valid service dates."""
    return date_bounds(spark, data_dir).select(
        *BATCH_KEYS, dates.range_label("first_day", "last_day").alias("label")
    )


RANGE_LABELS_SQL = f"""
SELECT feed, batch_id, upper(strftime(first_day, '%d%b%Y')) || ' to ' || upper(strftime(last_day, '%d%b%Y')) AS label
FROM ({DAY_BOUNDS_SQL})
"""


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record of the prefixed feed its row number in the upload file."""
    upload = PREFIXED.upload(Inputs.in_folder(spark, data_dir)).select(
        "batch_id", "raw_date", "cpt", "volume"
    )
    return rows.number_rows(
        upload, ["batch_id"], [F.asc_nulls_last("raw_date"), "cpt"], "row_no"
    )


NUMBERED_ROWS_SQL = f"""
WITH {UPLOADS_CTES}
SELECT batch_id, raw_date, cpt, volume, row_number() OVER (PARTITION BY batch_id ORDER BY raw_date, cpt) AS row_no
FROM uploads WHERE feed = 'prefixed'
"""


def order_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the modality feed's rows in upload file order: sorted by key, with operating-room rows last."""
    sort_keys = ("branch", "dep_id", "start_date", "cpt")
    upload = MODALITY.upload(Inputs.in_folder(spark, data_dir)).select(
        "batch_id", *sort_keys, "volume"
    )
    return rows.number_rows(
        upload, ["batch_id"], [F.asc_nulls_last(key) for key in sort_keys], "line_no"
    )


ORDERED_ROWS_SQL = f"""
WITH {UPLOADS_CTES}
SELECT batch_id, branch, dep_id, start_date, cpt, volume,
    row_number() OVER (PARTITION BY batch_id ORDER BY branch, dep_id, start_date, cpt) AS line_no
FROM uploads WHERE feed = 'modality'
"""
