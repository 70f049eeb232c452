"""Streaming ingestion of raw charge files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.functions.text import non_empty_values
from chargetally.operators.lines import trim_fields
from chargetally.operators.rows import repartition_files
from chargetally.plans.feeds import Tables
from chargetally.schemas import CHARGE_SLOT_COLUMNS
from chargetally.sinks.tables import DEFAULT_BUCKETS, compute_bucket
from chargetally.sources import deliveries
from chargetally.streaming.job import StreamJob
from chargetally.workspace import cached

_FILE_TYPES = {
    "site": "string",
    "batch_id": "string",
    "file_id": "bigint",
    "received_at": "timestamp_ntz",
}
_COUNT_TYPES = {
    **_FILE_TYPES,
    "charge_code": "string",
    "charge_lines": "bigint",
    "bucket": "int",
}
_QUARANTINE_TYPES = {
    "file_id": "bigint",
    "file_path": "string",
    "record_no": "bigint",
    "reason": "string",
    "epoch": "bigint",
}


def _keep_latest_file_counts(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    counts_df = existing_df.unionByName(incoming_df).distinct()
    latest_df = (
        counts_df.filter("charge_code IS NULL")
        .groupBy("site", "batch_id")
        .agg(deliveries.newest("file_id"))
    )
    return counts_df.join(latest_df, ["site", "batch_id", "file_id"])


class FileIngestionJob(StreamJob):
    """Maintains line counts per charge code from the latest accepted file for each site and month.

    Rejected files are quarantined and leave existing counts unchanged. Every accepted file has a sentinel
    row with a null code, so even a file without charges supersedes older ones. Sites are hashed
    into `buckets`, and each file rewrites only the partition for its month and bucket.
    """

    stream_names = ("extract_files",)

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        self.bucket = compute_bucket("site", buckets=buckets)
        self.counts = self.table("counts", _COUNT_TYPES, "batch_id", "bucket")
        self.quarantine = self.table("quarantine", _QUARANTINE_TYPES, "epoch")

    def plan(self, tables: Tables) -> DataFrame:
        return deliveries.period_files(tables["extract_files"]).filter(
            "kind = 'charges'"
        )

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        with cached(
            deliveries.scan_files(
                repartition_files(batch_df, "file_id"), CHARGE_SLOT_COLUMNS
            )
        ) as scanned_df:
            self.quarantine.replace(
                deliveries.rejections(scanned_df).withColumn("epoch", F.lit(epoch)),
                clustered=True,
            )
            accepted_df = trim_fields(scanned_df.filter("reason IS NULL"))
            lines_df = accepted_df.select(
                *_FILE_TYPES,
                F.explode_outer(non_empty_values(*CHARGE_SLOT_COLUMNS)).alias(
                    "charge_code"
                )
            )
            counts_df = lines_df.groupBy(*lines_df.columns).agg(
                F.count("charge_code").alias("charge_lines")
            )
            self.counts.merge(
                counts_df.withColumn("bucket", self.bucket), _keep_latest_file_counts
            )

    def result(self) -> DataFrame:
        counts_df = self.counts.read().filter("charge_code IS NOT NULL")
        return counts_df.select(
            "site", "batch_id", "charge_code", "file_id", "charge_lines"
        )
