"""History table maintenance: importing upload files, validation, duplicate load repair and daily aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.functions.dates import parse_iso_date, upload_day
from chargetally.operators.lookups import build_key_filter
from chargetally.operators.rows import repeat_rows
from chargetally.plans.feeds import ALL_FEEDS, Feed, get_file_formats
from chargetally.plans.history import (
    summarize_upload_checks,
    count_row_copies,
    find_invalid_rows,
    infer_load_counts,
)
from chargetally.schemas import BATCH_KEYS, InputError
from chargetally.session import run_concurrently
from chargetally.sinks.history import HistoryTable
from chargetally.sinks.tables import PartitionedTable, save_snapshot
from chargetally.sources.upload_files import read_upload_files
from chargetally.workspace import materialize

_DAILY_KEY = ("feed", "dep_id", "service_day", "cpt")
_DAILY_PARTITION = ("feed", "service_year")
_BATCH_PARTITION_TYPES = {"feed": "string", "batch_id": "string", "service_year": "int"}
DAILY_TYPES = {
    "feed": "string",
    "dep_id": "string",
    "service_day": "date",
    "cpt": "string",
    "volume": "bigint",
    "source_rows": "bigint",
    "batches": "bigint",
    "shares": "array<struct<batch_id: string, volume: bigint, source_rows: bigint>>",
    "service_year": "int",
}


def import_upload_files(
    folder: str, history: HistoryTable, feeds: Sequence[Feed] = ALL_FEEDS
) -> None:
    """Import existing upload files into the history. Nothing is written if any record is invalid."""
    records = read_upload_files(history.table.spark, folder, get_file_formats(feeds))
    invalid_records = records.filter(
        "volume IS NULL OR feed IS NULL OR batch_id IS NULL"
    )
    invalid_count, example_file = invalid_records.agg(
        F.count("*"), F.min("file")
    ).first()
    if invalid_count:
        raise InputError(
            f"{invalid_count} records fit no format or belong to no batch, for example in {example_file}"
        )
    history.replace(records.drop("file"), clustered=True)


def check_uploads(history: DataFrame, folder: str) -> DataFrame:
    """Save the rows that a downstream system could reject, and return validation counts per batch."""
    return summarize_upload_checks(
        history, save_snapshot(find_invalid_rows(history), f"{folder}/failing_rows")
    )


def repair_duplicate_loads(history: HistoryTable, folder: str) -> DataFrame:
    """Rewrite the batches that were appended more than once. Save and return the load count report for all batches."""
    history.table.recover()
    report = save_snapshot(infer_load_counts(history.read()), f"{folder}/load_counts")
    duplicated_batches = report.filter("loads > 1").select(*BATCH_KEYS, "loads")
    rows = count_row_copies(history.table.partitions_of(duplicated_batches)).join(
        duplicated_batches, list(BATCH_KEYS)
    )
    history.table.rewrite(
        repeat_rows(rows.withColumn("copies", F.expr("copies DIV loads")), "copies")
    )
    return report


def _explode_contributions(daily_volumes: DataFrame) -> DataFrame:
    return daily_volumes.select(*_DAILY_KEY, "service_year", F.inline("shares"))


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    contribution = F.when(
        F.col("source_rows") > 0, F.struct("batch_id", "volume", "source_rows")
    )
    return contributions.groupBy(*_DAILY_KEY, "service_year").agg(
        F.sum("volume").alias("volume"),
        F.sum("source_rows").alias("source_rows"),
        F.count(contribution).alias("batches"),
        F.collect_list(contribution).alias("shares"),
    )


def upsert_daily_volumes(batches: DataFrame, folder: str) -> DataFrame:
    """Upsert complete batches of history rows into the daily volumes table and return the updated volumes.

    Each row tracks its per-batch contributions, and reprocessing a batch replaces them, so batches can
    be merged in any order, replayed or restated. A small index table maps each batch to the service years
    it has written to, so only those partitions are read. Rows with unparseable dates are quarantined.
    """
    daily_table = PartitionedTable(
        batches.sparkSession, f"{folder}/daily_volumes", DAILY_TYPES, _DAILY_PARTITION
    )
    batch_years = PartitionedTable(
        batches.sparkSession, f"{folder}/batch_years", _BATCH_PARTITION_TYPES, ("feed",)
    )
    parsed = batches.withColumn(
        "service_day",
        F.coalesce(upload_day("start_date"), parse_iso_date(F.col("start_date"))),
    )
    is_incoming, _ = run_concurrently(
        batches.sparkSession,
        lambda: build_key_filter(batches, BATCH_KEYS),
        lambda: save_snapshot(
            parsed.filter("service_day IS NULL").drop("service_day"),
            f"{folder}/rows_without_day",
        ),
    )
    contributions = parsed.groupBy(
        *_DAILY_KEY, F.year("service_day").alias("service_year"), "batch_id"
    ).agg(F.sum("volume").alias("volume"), F.count("service_day").alias("source_rows"))
    contributions = materialize(contributions.filter("source_rows > 0"))

    daily_table.recover()
    # Zeroed contributions act as tombstones, forcing a rewrite of partitions where a restated batch no longer has rows.
    prior_partitions = daily_table.partitions_of(batch_years.read().filter(is_incoming))
    tombstones = (
        _explode_contributions(prior_partitions)
        .filter(is_incoming)
        .withColumns({"volume": F.lit(0), "source_rows": F.lit(0)})
    )
    batch_years.append(
        contributions.select(*_BATCH_PARTITION_TYPES)
        .distinct()
        .subtract(batch_years.read())
    )
    daily_table.merge(
        contributions.unionByName(tombstones),
        lambda existing, new: _aggregate_contributions(
            _explode_contributions(existing).filter(~is_incoming).unionByName(new)
        ),
    )
    return daily_table.read().filter("batches > 0").drop("shares", "service_year")
