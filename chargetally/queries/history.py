"""Queries that create, validate and repair the history table."""

from pyspark.sql import DataFrame, SparkSession

from chargetally.jobs.history import (
    check_uploads,
    upsert_daily_volumes,
    repair_duplicate_loads,
)
from chargetally.plans.feeds import DIRECT, SITE_WIDE_FEEDS, input_names
from chargetally.plans.history import build_monthly_inventory, compute_restatement
from chargetally.queries.sql import (
    UPLOAD_RECORD,
    UPLOADS_CTES,
    parse_mdy_date_sql,
    parse_period_sql,
    parse_iso_date_sql,
)
from chargetally.sinks.history import HistoryTable
from chargetally.sources.inputs import Inputs
from chargetally.workspace import generate_folder_path


def _create_history(inputs: Inputs) -> HistoryTable:
    history = HistoryTable(inputs.spark, generate_folder_path(inputs.spark, "history"))
    history.create(inputs["upload_history"])
    return history


def history_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a history table from earlier uploads and list each feed's months, including missing ones."""
    return build_monthly_inventory(
        _create_history(Inputs.in_folder(spark, data_dir)).read()
    )


MONTHLY_INVENTORY_SQL = f"""
WITH dated AS (SELECT *, {parse_period_sql("batch_id")} AS month_start FROM upload_history),
months AS (
    SELECT feed, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY feed
)
SELECT feed, upper(strftime(month_start, '%b%Y')) AS batch_id, month_start, count(volume) AS upload_rows,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    count(volume) FILTER (dep_id IS NULL) AS null_departments, count(*) FILTER (cpt = '') AS empty_codes
FROM months LEFT JOIN dated USING (feed, month_start) GROUP BY feed, month_start
"""


def history_scan(spark: SparkSession, data_dir: str, feed: str = "cdm") -> DataFrame:
    """Create a history table from earlier uploads and read one feed without scanning the others."""
    return _create_history(Inputs.in_folder(spark, data_dir)).read(feed)


FEED_HISTORY_SQL = (
    f"SELECT feed, batch_id, {UPLOAD_RECORD} FROM upload_history WHERE feed = 'cdm'"
)


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the direct feed's uploads to a history table without overwriting, and return that feed's rows."""
    inputs = Inputs.in_folder(spark, data_dir)
    upload = DIRECT.upload(inputs).drop("branch", "raw_date")
    history = _create_history(inputs)
    history.append(upload)
    return history.read(DIRECT.name).drop("feed")


APPENDED_HISTORY_SQL = f"""
WITH {UPLOADS_CTES}
SELECT batch_id, {UPLOAD_RECORD} FROM upload_history WHERE feed = 'direct'
UNION ALL
SELECT batch_id, {UPLOAD_RECORD} FROM uploads WHERE feed = 'direct'
"""


def history_repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate loads from a stored copy of the history and return a summary of every batch."""
    return repair_duplicate_loads(
        _create_history(Inputs.in_folder(spark, data_dir)),
        generate_folder_path(spark, "repair"),
    )


LOAD_COUNTS_SQL = """
WITH batches AS (
    SELECT feed, batch_id, list_reduce(list(copies), lambda a, b: gcd(a, b)) AS loads,
        sum(copies)::BIGINT AS rows_before, sum(copies * volume)::BIGINT AS volume_before
    FROM (SELECT *, count(*) AS copies FROM upload_history GROUP BY ALL) GROUP BY feed, batch_id
)
SELECT feed, batch_id, loads, rows_before, rows_before // loads AS rows_after,
    volume_before, volume_before // loads AS volume_after
FROM batches
"""


def history_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how rerunning the site-wide feeds would change previously uploaded batches."""
    inputs = Inputs.in_folder(spark, data_dir).opened(
        [*input_names(SITE_WIDE_FEEDS), "upload_history"]
    )
    return compute_restatement(inputs, inputs["upload_history"])


RESTATEMENT_SQL = f"""
WITH {UPLOADS_CTES},
rerun AS (SELECT * FROM uploads WHERE feed IN ('modality', 'cdm')),
sums AS (
    SELECT feed, batch_id, dep_id, start_date, cpt, sum(earlier)::BIGINT AS earlier, sum(later)::BIGINT AS later
    FROM (
        SELECT *, volume AS earlier FROM upload_history SEMI JOIN rerun USING (feed, batch_id)
        UNION ALL BY NAME
        SELECT *, volume AS later FROM rerun SEMI JOIN upload_history USING (feed, batch_id)
    ) GROUP BY ALL
)
SELECT feed, batch_id, dep_id, start_date, cpt, coalesce(earlier, 0) AS old_volume, coalesce(later, 0) AS new_volume,
    new_volume - old_volume AS difference,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM sums WHERE difference <> 0
"""


def history_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads into a single table of daily volumes."""
    return upsert_daily_volumes(
        Inputs.in_folder(spark, data_dir)["upload_history"],
        generate_folder_path(spark, "daily"),
    )


DAILY_VOLUMES_SQL = f"""
SELECT feed, dep_id, coalesce({parse_mdy_date_sql("start_date")}, {parse_iso_date_sql("start_date")}) AS service_day, cpt,
    sum(volume)::BIGINT AS volume, count(*) AS source_rows, count(DISTINCT batch_id) AS batches
FROM upload_history WHERE service_day IS NOT NULL GROUP BY ALL
"""


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that a downstream system could reject, and return their counts per batch."""
    return check_uploads(
        Inputs.in_folder(spark, data_dir)["upload_history"],
        generate_folder_path(spark, "checks"),
    )


UPLOAD_CHECKS_SQL = f"""
WITH checked AS (
    SELECT feed, batch_id, volume,
        coalesce(dep_id, '') = '' AS unplaced,
        {parse_mdy_date_sql("start_date")} IS NULL OR end_date IS DISTINCT FROM start_date AS misdated,
        NOT regexp_full_match(cpt, '[A-Za-z0-9]+') AS miscoded,
        count(*) OVER (PARTITION BY feed, batch_id, dep_id, start_date, cpt) > 1 AS repeated,
        NOT (unplaced OR misdated OR miscoded OR repeated) AS clean
    FROM upload_history
)
SELECT feed, batch_id, count(*) AS upload_rows, count(*) FILTER (unplaced) AS no_department,
    count(*) FILTER (misdated) AS bad_dates, count(*) FILTER (miscoded) AS bad_codes,
    count(*) FILTER (repeated) AS repeated_keys, count(*) FILTER (clean) AS clean_rows,
    sum(if(clean, volume, 0))::BIGINT AS clean_volume
FROM checked GROUP BY ALL
"""
