"""Streaming jobs that monitor deliveries for exams reported by both sources and gaps in resource activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargetally.functions.dates import time_bucket
from chargetally.functions.text import trim
from chargetally.operators.rows import repeat_rows, union_all
from chargetally.plans.feeds import Tables
from chargetally.streaming.job import StreamJob

_EVENT_TYPES = {
    "source": "string",
    "feed": "string",
    "acc": "string",
    "batch_id": "string",
    "received_at": "timestamp_ntz",
}
_ALERT_TYPES = {
    "feed": "string",
    "acc": "string",
    "or_batch_id": "string",
    "charge_batch_id": "string",
    "or_received": "timestamp_ntz",
    "charge_received": "timestamp_ntz",
}
_SESSION_TYPES = {
    "feed": "string",
    "resource_code": "string",
    "first_received": "timestamp_ntz",
    "last_received": "timestamp_ntz",
    "exams": "bigint",
}
_RESOURCE_KEYS = ("feed", "resource_code")


class OperatingRoomMatchJob(StreamJob):
    """Appends an alert for each pair of an exam's operating-room and charge rows received within a time window.

    A stream-stream join would send all rows with a placeholder accession number to one task and drop
    rows older than the watermark. Instead, identical rows are pre-aggregated and stored as events, and each
    micro-batch is joined to the stored events within the window. Either stream may lag behind the other.
    """

    stream_names = ("or_exams", "charge_detail")

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 168):
        super().__init__(spark, folder)
        self.hours = within_hours
        stored_types = {
            **_EVENT_TYPES,
            "copies": "bigint",
            "received_on": "date",
            "epoch": "bigint",
        }
        self.sightings = self.table("sightings", stored_types, "epoch")
        self.alerts = self.table("alerts", {**_ALERT_TYPES, "epoch": "bigint"}, "epoch")

    def plan(self, tables: Tables) -> DataFrame:
        events_df = union_all(
            tables[name]
            .withColumns({"source": F.lit(name), "acc": trim("acc")})
            .select(*_EVENT_TYPES)
            for name in self.stream_names
        )
        return events_df.filter("acc != ''")

    def _pairs(self, events_df: DataFrame) -> DataFrame:
        """Return event pairs within the time window, with their count (`copies`) and the later `epoch` of the two."""

        def prepare_join_side(source: str, prefix: str) -> DataFrame:
            renames = {
                name: f"{prefix}_{name}" for name in ("batch_id", "copies", "epoch")
            }
            source_df = events_df.filter(F.col("source") == source).drop("source")
            source_df = source_df.withColumn(
                "slot", time_bucket(F.col("received_at"), self.hours)
            )
            return source_df.withColumnsRenamed(
                {**renames, "received_at": f"{prefix}_received"}
            )

        or_df = prepare_join_side("or_exams", "or").withColumn(
            "slot", F.expr("explode(sequence(slot - 1, slot + 1))")
        )
        return (
            prepare_join_side("charge_detail", "charge")
            .join(or_df, ["feed", "acc", "slot"])
            .filter(
                f"abs(or_received - charge_received) <= INTERVAL {self.hours} HOURS"
            )
            .withColumn("epoch", F.greatest("or_epoch", "charge_epoch"))
            .selectExpr(*_ALERT_TYPES, "epoch", "or_copies * charge_copies AS copies")
        )

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        counts_df = batch_df.groupBy(*_EVENT_TYPES).agg(F.count("*").alias("copies"))
        counts_df = counts_df.withColumns(
            {"received_on": F.to_date("received_at"), "epoch": F.lit(epoch)}
        )
        self.sightings.replace(counts_df, clustered=True)

        events_df = self.sightings.read()
        start, end = (
            events_df.filter(F.col("epoch") == epoch)
            .agg(F.min("received_on"), F.max("received_on"))
            .first()
        )
        if start is None:
            return
        # Parquet predicate pushdown can skip old files by date, but not by timestamp_ntz.
        margin = timedelta(days=self.hours // 24 + 1)
        candidates_df = events_df.filter(
            F.col("received_on").between(start - margin, end + margin)
        )
        new_matches_df = self._pairs(candidates_df.drop("received_on")).filter(
            F.col("epoch") == epoch
        )
        self.alerts.replace(
            repeat_rows(new_matches_df, "copies").hint("rebalance"), clustered=True
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("epoch")


class ResourceSessionJob(StreamJob):
    """Sessionizes the exams reported by each room or machine, including sessions that are still open.

    The stored sessions are the only state, so a late row can still extend a session or merge two. Sessions
    are stored as one partial session per calendar quarter they span, and a micro-batch merges only
    the quarters it touches. Partial sessions are combined on read.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 72):
        super().__init__(spark, folder)
        self.hours = gap_hours
        self.spells = self.table(
            "spells", {**_SESSION_TYPES, "quarter": "string"}, "quarter"
        )

    def plan(self, tables: Tables) -> DataFrame:
        exams_df = tables["charge_detail"].select(
            "feed", trim("resource_code").alias("resource_code"), "received_at"
        )
        return exams_df.filter("resource_code != ''")

    def _joined(self, sessions_df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_received")
        previous_end = F.max("last_received").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("first_received") > previous_end + F.expr(
            f"INTERVAL {self.hours} HOURS"
        )
        return (
            sessions_df.withColumn("paused", is_new_session)
            .withColumn("spell", F.count_if("paused").over(window))
            .groupBy(*keys, "spell")
            .agg(
                F.min("first_received").alias("first_received"),
                F.max("last_received").alias("last_received"),
                F.sum("exams").alias("exams"),
            )
            .drop("spell")
        )

    def _merged(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return self._joined(
            existing_df.unionByName(incoming_df), *_RESOURCE_KEYS, "quarter"
        )

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        # Rows in one gap-sized time bucket share a session, so pre-aggregate to reduce skew from busy resources.
        quarter = F.expr(
            "concat(year(received_at), 'Q', quarter(received_at)) AS quarter"
        )
        sessions_df = batch_df.groupBy(
            *_RESOURCE_KEYS, quarter, time_bucket(F.col("received_at"), self.hours)
        ).agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count("*").alias("exams"),
        )
        self.spells.merge(
            sessions_df.select(*self.spells.types),
            self._merged,
            change_id=f"epoch-{epoch}",
        )

    def result(self) -> DataFrame:
        return self._joined(self.spells.read(), *_RESOURCE_KEYS)
