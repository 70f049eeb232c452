"""Queries that run the streaming jobs over the input files currently available in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargetally.plans.feeds import SINGLE_DEPARTMENT_FEEDS, SITE_WIDE_FEEDS
from chargetally.queries.sql import EXAMS_CTES, UPLOADS_CTES, trim_sql
from chargetally.sources.inputs import Inputs
from chargetally.streaming.alerts import OperatingRoomMatchJob, ResourceSessionJob
from chargetally.streaming.counts import FeedCountJob
from chargetally.streaming.intake import FileIngestionJob
from chargetally.streaming.job import StreamJob
from chargetally.streaming.resends import CorrectedVolumes, UniqueRows
from chargetally.workspace import generate_folder_path


def _run_streaming_job(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        Inputs.in_folder(job.spark, data_dir).streaming(*job.stream_names)
    )


def stream_single_department_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the counts for both single-department feeds."""
    job = FeedCountJob(
        spark, generate_folder_path(spark, "counts"), SINGLE_DEPARTMENT_FEEDS
    )
    return _run_streaming_job(job, data_dir).drop("branch")


SINGLE_DEPARTMENT_COUNTS_SQL = f"""
WITH {UPLOADS_CTES}
SELECT feed, batch_id, raw_date, dep_id, start_date, cpt, volume FROM uploads WHERE feed IN ('direct', 'prefixed')
"""


def stream_site_wide_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the counts for both site-wide feeds from two input streams."""
    return _run_streaming_job(
        FeedCountJob(spark, generate_folder_path(spark, "counts"), SITE_WIDE_FEEDS),
        data_dir,
    ).drop("raw_date")


SITE_WIDE_COUNTS_SQL = f"""
WITH {UPLOADS_CTES}
SELECT feed, batch_id, branch, dep_id, start_date, cpt, volume FROM uploads WHERE feed IN ('modality', 'cdm')
"""


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw charge files as they arrive, replacing older deliveries with newer ones."""
    return _run_streaming_job(
        FileIngestionJob(spark, generate_folder_path(spark, "intake")), data_dir
    )


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume after deduplicating redelivered rows."""
    return _run_streaming_job(
        UniqueRows(spark, generate_folder_path(spark, "unique")), data_dir
    )


DEDUPLICATED_VOLUMES_SQL = f"""
WITH {EXAMS_CTES}
SELECT feed, service_day, count(*) AS exams, sum(len(codes))::BIGINT AS charge_lines
FROM (SELECT DISTINCT * EXCLUDE (batch_id, received_at) FROM exams) GROUP BY ALL
"""


def stream_corrected_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net daily volumes, retracting an exam's earlier charges when it is corrected."""
    return _run_streaming_job(
        CorrectedVolumes(spark, generate_folder_path(spark, "corrected")), data_dir
    )


NET_VOLUMES_SQL = f"""
WITH {EXAMS_CTES},
standing AS (
    SELECT * FROM exams QUALIFY coalesce(acc, '') = '' OR received_at = max(received_at) OVER (PARTITION BY feed, acc)
)
SELECT *, count(*) AS volume FROM (SELECT feed, service_day, unnest(codes) AS charge_code FROM standing) GROUP BY ALL
"""


def stream_or_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an exam arrives in both the operating-room and charge extracts within a week."""
    return _run_streaming_job(
        OperatingRoomMatchJob(spark, generate_folder_path(spark, "matches")), data_dir
    )


OPERATING_ROOM_MATCHES_SQL = f"""
WITH {EXAMS_CTES}
SELECT e.feed, e.acc, o.batch_id AS or_batch_id, e.batch_id AS charge_batch_id,
    o.received_at AS or_received, e.received_at AS charge_received
FROM or_exams o JOIN exams e ON e.feed = o.feed AND e.acc = {trim_sql("o.acc")}
WHERE e.acc <> '' AND e.received_at BETWEEN o.received_at - INTERVAL 168 HOURS AND o.received_at + INTERVAL 168 HOURS
"""


def stream_resource_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the exams reported by each room or machine into session windows."""
    return _run_streaming_job(
        ResourceSessionJob(spark, generate_folder_path(spark, "spells")), data_dir
    )


RESOURCE_SESSIONS_SQL = f"""
WITH {EXAMS_CTES},
marked AS (
    SELECT feed, resource_code, received_at,
        received_at > lag(received_at) OVER (PARTITION BY feed, resource_code ORDER BY received_at) + INTERVAL 72 HOURS
            AS paused
    FROM exams WHERE resource_code <> ''
),
spells AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY feed, resource_code ORDER BY received_at) AS spell FROM marked
)
SELECT feed, resource_code, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS exams
FROM spells GROUP BY feed, resource_code, spell
"""
