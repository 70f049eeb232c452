"""Queries that run the feeds end to end, from extracts to the history table and upload files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargetally.jobs.publish import Destination, backfill, close_month, run_feeds
from chargetally.plans.feeds import (
    ALL_FEEDS,
    CHARGE_MASTER,
    DIRECT,
    MODALITY,
    PREFIXED,
    Feed,
    input_names,
    build_operating_room_uploads,
)
from chargetally.queries.sql import UPLOAD_RECORD, UPLOADS_CTES, parse_mdy_date_sql
from chargetally.sinks.history import HistoryTable
from chargetally.sources.inputs import Inputs
from chargetally.workspace import generate_folder_path


def _open_inputs(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> Inputs:
    return Inputs.in_folder(spark, data_dir).opened(input_names(feeds))


def _publish_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    destination = Destination.under(generate_folder_path(spark, feed.name))
    return run_feeds(
        _open_inputs(spark, data_dir, [feed]), [feed], destination
    ).upload.drop("feed")


def feed_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mobile unit's daily volumes per charge code with modifiers."""
    return _publish_feed(spark, data_dir, DIRECT).drop("branch")


DIRECT_UPLOAD_SQL = f"WITH {UPLOADS_CTES} SELECT batch_id, raw_date, {UPLOAD_RECORD} FROM uploads WHERE feed = 'direct'"


def feed_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish nuclear medicine's daily volumes per CPT code with modifiers."""
    return _publish_feed(spark, data_dir, PREFIXED).drop("branch")


PREFIXED_UPLOAD_SQL = f"WITH {UPLOADS_CTES} SELECT batch_id, raw_date, {UPLOAD_RECORD} FROM uploads WHERE feed = 'prefixed'"


def feed_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a site's daily volumes with departments assigned by modality."""
    return _publish_feed(spark, data_dir, MODALITY).drop("raw_date")


MODALITY_UPLOAD_SQL = f"WITH {UPLOADS_CTES} SELECT batch_id, branch, {UPLOAD_RECORD} FROM uploads WHERE feed = 'modality'"


def feed_cdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a site's daily volumes with CPT codes and departments from its charge master."""
    return _publish_feed(spark, data_dir, CHARGE_MASTER).drop("raw_date")


CHARGE_MASTER_UPLOAD_SQL = f"WITH {UPLOADS_CTES} SELECT batch_id, branch, {UPLOAD_RECORD} FROM uploads WHERE feed = 'cdm'"


def feed_operating_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily operating-room exam counts for both site-wide feeds, in the upload schema."""
    return build_operating_room_uploads(Inputs.in_folder(spark, data_dir)).drop(
        "branch", "raw_date"
    )


OPERATING_ROOM_UPLOAD_SQL = f"WITH {UPLOADS_CTES} SELECT feed, batch_id, {UPLOAD_RECORD} FROM uploads WHERE branch = 'or'"


def monthly_close(
    spark: SparkSession, data_dir: str, period: str = "JAN2022"
) -> DataFrame:
    """Publish one period of all feeds to a history table seeded with earlier uploads, and return its contents."""
    inputs = _open_inputs(spark, data_dir)
    destination = Destination.under(generate_folder_path(spark, "close"))
    close_month(inputs, period, destination, earlier_uploads=inputs["upload_history"])
    return HistoryTable(spark, destination.history).read()


CLOSED_HISTORY_SQL = f"""
WITH {UPLOADS_CTES}, closed AS (SELECT feed, batch_id, {UPLOAD_RECORD} FROM uploads WHERE batch_id = 'JAN2022')
SELECT * FROM closed
UNION ALL
SELECT feed, batch_id, {UPLOAD_RECORD} FROM upload_history ANTI JOIN closed USING (feed, batch_id)
"""


def backfill_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every month of all feeds to a new history table and return the manifest."""
    return backfill(
        _open_inputs(spark, data_dir),
        Destination.under(generate_folder_path(spark, "backfill")),
    )


MANIFEST_SQL = f"""
WITH {UPLOADS_CTES}
SELECT feed, batch_id, count(*) AS upload_rows, sum(volume)::BIGINT AS volume,
    sum(if(dep_id IS NULL, volume, 0))::BIGINT AS unassigned_volume,
    sum(if(branch = 'or', volume, 0))::BIGINT AS or_volume,
    bool_and(feed IN ('modality', 'cdm') OR {parse_mdy_date_sql("start_date")} IS NOT NULL) AS file_written
FROM uploads GROUP BY feed, batch_id
"""
