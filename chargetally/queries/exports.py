"""Queries that export stored batches as upload files."""

from pyspark.sql import DataFrame, SparkSession

from chargetally.jobs.publish import Destination, export_batches, export_lines
from chargetally.plans.feeds import get_file_formats
from chargetally.plans.upload_files import (
    HEADER_FORMAT,
    HEADERLESS_FORMAT,
    NUMBERED_FORMAT,
    FileFormat,
)
from chargetally.queries.sql import parse_mdy_date_sql
from chargetally.schemas import UPLOAD_COLUMNS
from chargetally.sources.inputs import Inputs
from chargetally.workspace import generate_folder_path


def _export_feeds(
    spark: SparkSession, data_dir: str, feeds: list[str], fmt: FileFormat
) -> DataFrame:
    history = Inputs.in_folder(spark, data_dir)["upload_history"]
    return export_lines(
        history,
        dict.fromkeys(feeds, fmt),
        Destination.under(generate_folder_path(spark, "export")),
    )


def _records_sql(escaped_quote: str) -> str:
    fields = (
        (
            name
            if name == "volume"
            else f"""coalesce('"' || replace({name}, '"', '{escaped_quote}') || '"', 'NA')"""
        )
        for name in UPLOAD_COLUMNS
    )
    return f"SELECT *, concat_ws(',', {', '.join(fields)}) AS line_text FROM upload_history"


_HEADER = '"Facility","Site","DeptID","Date","Date2","CPT4","volume","Budget"'
_ORDERED_BY_DAY_CTE = f"""
by_day AS (
    SELECT *, row_number() OVER (PARTITION BY feed, batch_id ORDER BY start_date[7:10], start_date, cpt, line_text) AS n
    FROM ({_records_sql('""')})
)"""


def export_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the direct feed's batches with a header and return the file lines."""
    return _export_feeds(spark, data_dir, ["direct"], HEADER_FORMAT).drop("feed")


LINES_WITH_HEADER_SQL = f"""
WITH {_ORDERED_BY_DAY_CTE}
SELECT batch_id, n + 1 AS line_no, line_text FROM by_day WHERE feed = 'direct'
UNION ALL
SELECT batch_id, 1, '{_HEADER}' FROM by_day WHERE feed = 'direct' AND n = 1
"""


def export_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prefixed feed's batches with a header and row numbers, and return the file lines."""
    return _export_feeds(spark, data_dir, ["prefixed"], NUMBERED_FORMAT).drop("feed")


NUMBERED_LINES_SQL = f"""
WITH {_ORDERED_BY_DAY_CTE}
SELECT batch_id, n + 1 AS line_no, '"' || n || '",' || line_text AS line_text FROM by_day WHERE feed = 'prefixed'
UNION ALL
SELECT batch_id, 1, '"",{_HEADER}' FROM by_day WHERE feed = 'prefixed' AND n = 1
"""


def export_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the site-wide feeds' batches without a header and return the file lines."""
    return _export_feeds(spark, data_dir, ["modality", "cdm"], HEADERLESS_FORMAT)


HEADERLESS_LINES_SQL = f"""
SELECT feed, batch_id,
    row_number() OVER (
        PARTITION BY feed, batch_id
        ORDER BY coalesce(dep_id IN ('OR_A', 'OR_B'), false), dep_id, start_date, end_date, cpt, line_text
    ) AS line_no,
    line_text
FROM ({_records_sql('\\"')}) WHERE feed IN ('modality', 'cdm')
"""


def export_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch that has a file label under its file name, and return a summary of all batches."""
    history = Inputs.in_folder(spark, data_dir)["upload_history"]
    return export_batches(
        history,
        get_file_formats(),
        Destination.under(generate_folder_path(spark, "export")),
    )


FILE_NAMES_SQL = f"""
WITH bounds AS (
    SELECT feed, batch_id, min(day) AS first_day, max(day) AS last_day, count(*) - count(day) AS bad_dates
    FROM (SELECT *, {parse_mdy_date_sql("start_date")} AS day FROM upload_history) GROUP BY ALL
),
labelled AS (
    SELECT *,
        CASE WHEN feed NOT IN ('direct', 'prefixed') THEN batch_id
            WHEN bad_dates = 0
            THEN upper(strftime(first_day, '%d%b%Y')) || ' to ' || upper(strftime(last_day, '%d%b%Y'))
        END AS file_label
    FROM bounds
)
SELECT *, 'feed=' || feed || '/batch_id=' || batch_id || '/' || feed || '_' || file_label || '.csv' AS file_name
FROM labelled
"""
