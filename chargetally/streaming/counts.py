"""Incrementally update feed counts as extract rows arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.operators.rows import union_all
from chargetally.plans.feeds import COUNT_KEYS, Feed, Tables
from chargetally.schemas import BATCH_KEYS
from chargetally.streaming.job import StreamJob
from chargetally.workspace import cached

_KEYS = (*BATCH_KEYS, *COUNT_KEYS)


class FeedCountJob(StreamJob):
    """Runs each feed's plan on streaming input with static lookups, and upserts the changed counts.

    There is no watermark because late exams must always be counted. The state holds one count per
    upload row, so it grows with the number of days and codes rather than the number of exams.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, feeds: Sequence[Feed]):
        super().__init__(spark, folder)
        self.feeds = feeds
        self.counts = self.table(
            "counts",
            {**dict.fromkeys(_KEYS, "string"), "volume": "bigint"},
            *BATCH_KEYS
        )

    @property
    def stream_names(self) -> tuple[str, ...]:
        has_operating_room = any(feed.operating_room for feed in self.feeds)
        return (
            ("charge_detail", "or_exams") if has_operating_room else ("charge_detail",)
        )

    def plan(self, tables: Tables) -> DataFrame:
        lines_df = union_all(
            branch.keyed().withColumn("feed", F.lit(feed.name))
            for feed in self.feeds
            for branch in feed.branches(tables)
        )
        return lines_df.groupBy(*_KEYS).agg(F.sum("volume").alias("volume"))

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        with cached(batch_df):
            self.counts.upsert(batch_df, _KEYS)

    def result(self) -> DataFrame:
        return self.counts.read()
