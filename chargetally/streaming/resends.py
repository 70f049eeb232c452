"""Streaming jobs that prevent resent rows from being double-counted.

An exam can be resent arbitrarily late, so a watermark cannot bound the state. Previously seen
rows are therefore stored in Parquet rather than in the executors' state stores, and duplicates
within a micro-batch are collapsed while it is compared against that history.
"""

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargetally.functions.charges import fingerprint, line_count
from chargetally.functions.text import non_empty_values, literal, sql_in
from chargetally.operators.lines import clean_exams
from chargetally.operators.lookups import look_up
from chargetally.operators.rows import find_hot_bins, key_bin, task_size
from chargetally.plans.feeds import Tables
from chargetally.schemas import EXTRACT_FIELDS, PATIENT_FIELDS, CHARGE_SLOT_COLUMNS
from chargetally.sinks.tables import compute_bucket
from chargetally.streaming.job import StreamJob
from chargetally.workspace import cached

_ROW_TYPES = {
    "feed": "string",
    "fingerprint": "binary",
    **{name: "string" for name in EXTRACT_FIELDS if name not in PATIENT_FIELDS},
    "service_day": "date",
    "service_month": "string",
    "charge_lines": "bigint",
}
_VOLUME_KEY_TYPES = {"feed": "string", "service_day": "date", "charge_code": "string"}
_VERSION_TYPES = {**_VOLUME_KEY_TYPES, "acc": "string", "received_at": "timestamp_ntz"}
_ROW_KEY = ("fingerprint", "feed")
_EXAM_KEY = ("feed", "acc")
# Lines without an accession number supersede nothing, so only identical lines need to be co-located.
_EXAM_HASH = (
    "if(acc IS NULL, xxhash64(feed, service_day, charge_code), xxhash64(feed, acc))"
)
_SERVICE_MONTH = "coalesce(left(string(service_day), 7), 'none') AS service_month"


def _count_rows_by_month(df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy("service_month").count().collect()))


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch so that heavily duplicated rows do not skew the shuffle.

    An aggregation would also work, but it would buffer every distinct row that its task reads.
    """
    is_first = F.pandas_udf(
        lambda keys: ~keys.duplicated(), "boolean"
    ).asNondeterministic()
    return df.where(is_first(F.struct(*_ROW_KEY)))


def _assign_balanced_tasks(
    df: DataFrame,
    group_col: Column,
    group_sizes: Counter,
    key_hash: Column,
    rows_per_task: int,
) -> DataFrame:
    """Repartition so each `task` has about `rows_per_task` rows and few `group_col` values, co-locating equal keys.

    Groups are assigned consecutive ranges, and `key_hash` determines a row's offset within its group's range.
    """
    groups, sizes = zip(*group_sizes.most_common())
    map_keys = (literal(value) if isinstance(value, str) else value for value in groups)
    ranges = zip(map_keys, accumulate(sizes, initial=0), sizes)
    map_entries = ", ".join(
        f"{key}, array({start}L, {size}L)" for key, start, size in ranges
    )
    group_range = F.expr(f"map({map_entries})")[group_col]
    task_id = F.floor(
        (group_range[0] + F.pmod(key_hash, group_range[1])) / rows_per_task
    ).cast("int")
    return df.withColumn("task", task_id).repartitionById(
        group_sizes.total() // rows_per_task + 1, "task"
    )


class UniqueRows(StreamJob):
    """Stores deduplicated extract rows, with a fingerprint in place of the patient number and name.

    Duplicates share a service date, so a micro-batch is compared only with stored rows from the same months.
    Both sides are counted first and then shuffled once into partitions of about `rows_per_task` rows.
    """

    def __init__(self, spark: SparkSession, folder: str, rows_per_task: int = 250_000):
        super().__init__(spark, folder)
        self.rows_per_task = rows_per_task
        self.kept = self.table(
            "kept_rows", {**_ROW_TYPES, "epoch": "bigint"}, "service_month", "epoch"
        )

    def plan(self, tables: Tables) -> DataFrame:
        return tables["charge_detail"]

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        # Clean here rather than in `plan` so that the count only has to trim the date column.
        batch_df = clean_exams(batch_df).selectExpr("*", _SERVICE_MONTH)
        if not (month_counts := _count_rows_by_month(batch_df)):
            return
        existing_df = self.kept.read().where(
            f"epoch < {epoch} AND {sql_in('service_month', month_counts)}"
        )
        incoming_df = batch_df.withColumns(
            {"fingerprint": fingerprint(), "charge_lines": line_count()}
        ).select(*_ROW_TYPES)
        incoming_df = _deduplicate_within_batches(incoming_df).withColumn(
            "epoch", F.lit(epoch)
        )
        df = incoming_df.unionByName(
            existing_df.select(*_ROW_KEY, "service_month", "epoch"),
            allowMissingColumns=True,
        )
        month_counts += _count_rows_by_month(existing_df)
        df = _assign_balanced_tasks(
            df,
            F.col("service_month"),
            month_counts,
            F.xxhash64(*_ROW_KEY),
            self.rows_per_task,
        )
        df = df.withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*_ROW_KEY, "task").orderBy("epoch")),
        )
        self.kept.replace(df.where(f"copy = 1 AND epoch = {epoch}"), clustered=True)

    def result(self) -> DataFrame:
        by_day = self.kept.read().groupBy("feed", "service_day")
        return by_day.agg(
            F.count("*").alias("exams"), F.sum("charge_lines").alias("charge_lines")
        )


def _add_volumes(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
    by_key = existing_df.unionByName(changes).groupBy(
        *_VOLUME_KEY_TYPES, "service_month"
    )
    return by_key.agg(F.sum("volume").alias("volume"))


def _count_lines_by(counts_df: DataFrame, column: str) -> Counter[int]:
    return Counter(dict(counts_df.groupBy(column).sum("count").collect()))


def _sum_volumes_with_sort(lines_df: DataFrame) -> DataFrame:
    """Sum the volume of identical lines and add their exam's `latest` delivery time, using one sort per `task`."""
    sort_order = (F.desc("received_at"), "service_day", "charge_code", "volume")
    window = Window.partitionBy("bucket", "acc", "feed", "task").orderBy(*sort_order)
    totals_df = lines_df.select(
        *_VERSION_TYPES,
        "bucket",
        F.sum("volume")
        .over(window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("volume"),
        F.first("received_at")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("latest"),
        (F.row_number().over(window) > F.rank().over(window)).alias("is_repeat"),
    )
    return totals_df.where("NOT is_repeat").drop("is_repeat")


def _sum_volumes_with_join(lines_df: DataFrame) -> DataFrame:
    """Sum identical lines and join `latest` for exams too large for one task, such as placeholder accessions."""
    totals_df = (
        lines_df.groupBy(*_VERSION_TYPES, "volume")
        .count()
        .selectExpr(*_VERSION_TYPES, "volume * count AS volume")
    )
    return look_up(
        totals_df,
        lines_df.groupBy(*_EXAM_KEY).agg(F.max("received_at").alias("latest")),
        _EXAM_KEY,
    )


class CorrectedVolumes(StreamJob):
    """Maintains net daily volumes, retracting an exam's earlier versions when a newer one arrives.

    The `changes` table is an append-only changelog of volume deltas per exam and epoch. Summing it also
    identifies each exam's current version, which is why versions without charges are logged with a null code.
    It is partitioned into `buckets` that co-locate adjacent accession numbers.
    A micro-batch reads only the buckets of its exams and rewrites net volumes only for the affected months.

    Lines are counted first and then shuffled once, so each task gets one to two times `lines_per_task` lines
    from a few buckets. Only skewed exams are pre-aggregated before the shuffle, as other lines rarely repeat.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = 64,
        lines_per_task: int = 250_000,
    ):
        super().__init__(spark, folder)
        self.lines_per_task = lines_per_task
        self.bucket = compute_bucket(
            F.expr("left(acc, length(acc) - 3)"), buckets=buckets
        )
        change_types = {
            **_VERSION_TYPES,
            "volume": "bigint",
            "bucket": "int",
            "epoch": "bigint",
        }
        self.changes = self.table("changes", change_types, "bucket", "epoch")
        net_types = {**_VOLUME_KEY_TYPES, "volume": "bigint", "service_month": "string"}
        self.net = self.table("net_volumes", net_types, "service_month")

    def plan(self, tables: Tables) -> DataFrame:
        # Rows without an accession number are treated as a single version that is never superseded.
        has_acc = F.col("acc") != ""
        return clean_exams(tables["charge_detail"]).select(
            "feed",
            "service_day",
            F.when(has_acc, F.col("acc")).alias("acc"),
            F.when(has_acc, F.col("received_at")).alias("received_at"),
            F.explode_outer(non_empty_values(*CHARGE_SLOT_COLUMNS)).alias(
                "charge_code"
            ),
        )

    def _logged_near(self, counts_df: DataFrame) -> DataFrame:
        return self.changes.partitions_of(counts_df, ["bucket"])

    def _summed(self, lines_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Aggregate identical lines, adding `bucket` and the exam's `latest` delivery time, clustered by bucket."""
        exam_hash = F.expr(_EXAM_HASH)
        hot_bins = find_hot_bins(_count_lines_by(counts_df, "bin"), self.lines_per_task)
        is_hot = key_bin(exam_hash).isin(hot_bins)
        hot_totals_df = (
            _sum_volumes_with_join(lines_df.where(is_hot))
            .withColumn("bucket", self.bucket)
            .hint("rebalance", "bucket")
        )
        if not (
            bucket_counts := _count_lines_by(
                counts_df.where(~F.col("bin").isin(hot_bins)), "bucket"
            )
        ):
            return hot_totals_df
        target_size = task_size(self.spark, bucket_counts.total(), self.lines_per_task)
        regular_df = _assign_balanced_tasks(
            lines_df.where(~is_hot), self.bucket, bucket_counts, exam_hash, target_size
        )
        return hot_totals_df.unionByName(
            _sum_volumes_with_sort(regular_df.withColumn("bucket", self.bucket))
        )

    def _signed_changes(
        self, incoming_df: DataFrame, counts_df: DataFrame, epoch: int
    ) -> DataFrame:
        history_df = self._logged_near(counts_df).where(
            f"epoch < {epoch} AND acc IS NOT NULL"
        )
        history_df = look_up(
            history_df,
            incoming_df.select(*_EXAM_KEY).distinct(),
            _EXAM_KEY,
            how="left_semi",
        )
        retractions_df = (
            history_df.groupBy(*_VERSION_TYPES)
            .agg((-F.sum("volume")).alias("volume"))
            .where("volume < 0")
        )
        lines_df = incoming_df.withColumn("volume", F.lit(1)).unionByName(
            retractions_df
        )
        return self._summed(lines_df, counts_df).where(
            "if(received_at <=> latest, volume > 0, volume < 0)"
        )

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        by_bin = batch_df.groupBy(
            self.bucket.alias("bucket"), key_bin(F.expr(_EXAM_HASH)).alias("bin")
        )
        with cached(by_bin.count()) as counts_df:
            # The explicit sort lets Spark reuse the existing ordering instead of sorting again on write.
            deltas_df = self._signed_changes(
                batch_df, counts_df, epoch
            ).sortWithinPartitions("bucket")
            self.changes.replace(
                deltas_df.withColumn("epoch", F.lit(epoch)), clustered=True
            )
            changes_df = self._logged_near(counts_df).where(
                (F.col("epoch") == epoch) & F.isnotnull("charge_code")
            )
        changes_df = changes_df.selectExpr(*_VOLUME_KEY_TYPES, "volume", _SERVICE_MONTH)
        self.net.merge(changes_df, _add_volumes, change_id=f"epoch-{epoch}")

    def result(self) -> DataFrame:
        return self.net.read().where("volume > 0").drop("service_month")
