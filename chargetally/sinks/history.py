"""The upload history table, partitioned by feed and batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.operators.lookups import look_up
from chargetally.schemas import BATCH_KEYS, UPLOAD_TYPES, InputError, to_ddl
from chargetally.sinks.tables import DEFAULT_BUCKETS, PartitionedTable, compute_bucket
from chargetally.workspace import materialize


class HistoryTable:
    """Upload rows partitioned by feed and batch, so the cost of a run is independent of the history's size.

    `scope` adds columns, such as `site`, to the batch key. Partitioning by them would create a small file per
    site and month, so they are hashed into `buckets` instead. Rerunning one site rewrites one bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scope: Sequence[str] = (),
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.keys = ("feed", *scope, "batch_id")
        self._types = {**dict.fromkeys(self.keys, "string"), **UPLOAD_TYPES}
        self._bucket = (
            {"bucket": compute_bucket(*scope, buckets=buckets)} if scope else {}
        )
        self.table = PartitionedTable(
            spark,
            path,
            self._types | dict.fromkeys(self._bucket, "int"),
            (*BATCH_KEYS, *self._bucket),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self._types)

    def _checked(self, rows: DataFrame) -> DataFrame:
        if sorted(rows.dtypes) != sorted(self._types.items()):
            raise InputError(
                f"an upload must have exactly the columns {to_ddl(self._types)}"
            )
        return rows.withColumns(self._bucket)

    def read(self, feed: str | None = None, batch_id: str | None = None) -> DataFrame:
        """Read the history, optionally pruning partitions by feed or batch."""
        rows = self.table.read()
        for column, value in (("feed", feed), ("batch_id", batch_id)):
            if value is not None:
                rows = rows.filter(F.col(column) == value)
        return (
            rows.filter("volume IS NOT NULL").drop("bucket") if self._bucket else rows
        )

    def exists(self) -> bool:
        """Return whether the history exists. A table whose creation was interrupted does not count."""
        return not self.table.is_new("creation")

    def create(self, rows: DataFrame) -> None:
        """Initialize the history with `rows`. An existing history is never overwritten."""
        if self.exists():
            raise FileExistsError(f"there is already a history in {self.table.path}")
        self.table.start(self._checked(rows), "creation")

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append `rows` to their batches. A failed append leaves the table unchanged."""
        self.table.recover()
        self.table.append(self._checked(rows), clustered)

    def replace(
        self,
        rows: DataFrame,
        clustered: bool = False,
        batches_to_clear: DataFrame | None = None,
    ) -> None:
        """Overwrite the batches present in `rows`.

        A batch with no new rows is left unchanged, unless the history has a scope and the batch's key is in
        `batches_to_clear`. Its rows are then replaced by a tombstone (a row with a null volume, which `read`
        filters out), so the partition is rewritten even if it has no other rows left.
        """
        self.table.recover()
        rows = self._checked(rows)
        if not self._bucket:
            self.table.replace(rows, clustered)
            return
        if batches_to_clear is not None and self.table.exists():
            batches_to_clear = batches_to_clear.select(*self.keys).withColumns(
                self._bucket
            )
            tombstones = look_up(
                batches_to_clear,
                self.table.partitions_of(batches_to_clear)
                .select(*self.keys)
                .distinct(),
                how="left_semi",
            )
            rows = rows.unionByName(materialize(tombstones), allowMissingColumns=True)
        self.table.upsert(rows, self.keys)
