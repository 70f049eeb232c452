"""Plain Parquet tables that support recovery from interrupted writes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from chargetally.operators.lookups import build_key_filter, look_up
from chargetally.operators.rows import salted_range_partition
from chargetally.schemas import to_ddl
from chargetally.workspace import (
    escape_glob,
    cached,
    has_matching_entries,
    list_names,
    generate_run_name,
    staging_folder,
    touch,
)

# Number of hash buckets for a table's sites or exams. It must not change for an existing table.
DEFAULT_BUCKETS = 16


def compute_bucket(*keys: Column | str, buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(buckets))


def save_snapshot(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as a new snapshot in `folder` and read it back. Earlier snapshots remain as an audit trail."""
    path = f"{folder}/{generate_run_name()}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def read_all_snapshots(folder: str, like: DataFrame) -> DataFrame:
    """Read every snapshot that `save_snapshot` wrote to `folder`, using the schema of `like`."""
    return like.sparkSession.read.schema(like.schema).parquet(
        f"{escape_glob(folder)}/*"
    )


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete snapshot that `save_snapshot` wrote to `folder`."""
    for name in reversed(list_names(spark, folder)):
        if has_matching_entries(spark, f"{folder}/{name}", "_SUCCESS"):
            return spark.read.parquet(escape_glob(f"{folder}/{name}"))
    raise FileNotFoundError(f"no complete run in {folder}")


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table with an explicit schema. Writes affect only the partitions present in the data.

    Partition values must not be null. Parquet has no transactions, so concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    partition_by: tuple[str, ...]

    @property
    def _log(self) -> str:
        """The directory for staged data and commit markers, which is hidden from readers."""
        return f"{self.path}/_changes"

    def exists(self) -> bool:
        return has_matching_entries(self.spark, self.path, f"{self.partition_by[0]}=*")

    def _scan(self, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.types))
            .parquet(escape_glob(folder))
            .selectExpr(*self.types)
        )

    def _empty(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        if not self.exists():
            return self._empty()
        # Partition paths cannot represent an empty string, so Spark reads that value back as null.
        return self._scan(self.path).fillna("", list(self.partition_by))

    def _writer(self, rows: DataFrame, clustered: bool = False) -> DataFrameWriter:
        rows = rows.selectExpr(*self.types)
        if not clustered:
            # Range partitioning writes a small partition as one file and spreads a large one over many tasks.
            rows = salted_range_partition(rows, self.partition_by)
        return rows.write.partitionBy(*self.partition_by)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        self._writer(rows, clustered).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions present in `rows`.

        Set `clustered` to skip the shuffle when each task already holds only a few partition values.
        """
        self._writer(rows, clustered).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _is_marked(self, change_id: str, state: str) -> bool:
        return has_matching_entries(self.spark, self._log, f"{change_id}.{state}")

    def _mark(self, change_id: str, state: str) -> None:
        touch(self.spark, f"{self._log}/{change_id}.{state}")

    def is_new(self, change_id: str) -> bool:
        """Return whether the table is empty or holds only the output of an interrupted `start` with this ID."""
        return not self.exists() or (
            self._is_marked(change_id, "first")
            and not self._is_marked(change_id, "done")
        )

    def start(self, rows: DataFrame, change_id: str) -> None:
        """Run the initial load of a table that `is_new`. No existing data is at risk, so staging is skipped."""
        self._mark(change_id, "first")
        self.replace(rows)
        self._mark(change_id, "done")

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`.

        With a `change_id`, the changes are applied exactly once, even if retried. Without one,
        `merge_fn` must be idempotent.
        """
        self.recover()
        change_id = change_id or generate_run_name()
        if self._is_marked(change_id, "done"):
            return
        if self.is_new(change_id):
            self.start(merge_fn(self._empty(), changes), change_id)
        else:
            with cached(changes):
                self.rewrite(merge_fn(self.partitions_of(changes), changes), change_id)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert `rows`, replacing existing rows with the same `keys`. Key comparison is null-safe."""

        def merge_by_key(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return look_up(
                existing, updates.select(*keys).distinct(), keys, how="left_anti"
            ).unionByName(updates)

        self.merge(rows, merge_by_key)

    def partitions_of(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read only the partitions that match `rows` on `columns` (by default, all partition columns)."""
        return (
            self.read().filter(build_key_filter(rows, columns or self.partition_by))
            if self.exists()
            else self._empty()
        )

    def rewrite(self, rows: DataFrame, change_id: str | None = None) -> None:
        """Like `replace`, for rows derived from this table. Staging them first prevents data loss on failure."""
        change_id = change_id or generate_run_name()
        with staging_folder(
            self.spark, self._log, f"{change_id}.staged-"
        ) as staging_path:
            rows.select(*self.types).write.parquet(staging_path)
            touch(self.spark, f"{staging_path}/_COMPLETE")
            self._publish(staging_path, change_id)

    def _publish(self, staging_path: str, change_id: str) -> None:
        self.replace(self._scan(staging_path))
        self._mark(change_id, "done")

    def recover(self) -> None:
        """Complete any `rewrite` that was interrupted after its rows were staged."""
        for name in list_names(self.spark, self._log, "*.staged-*"):
            change_id = name.partition(".staged-")[0]
            staging_path = f"{self._log}/{name}"
            if has_matching_entries(
                self.spark, staging_path, "_COMPLETE"
            ) and not self._is_marked(change_id, "done"):
                self._publish(staging_path, change_id)
