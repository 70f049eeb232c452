"""Stored tables derived from the charge extract. None of them holds patient numbers or names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.plans.duplicates import exam_versions, get_latest_versions
from chargetally.plans.estimates import estimate_patient_counts, build_patient_sketches
from chargetally.plans.extracts import find_excluded_exams, build_charge_line_table
from chargetally.plans.feeds import ALL_FEEDS, Feed
from chargetally.schemas import BATCH_KEYS
from chargetally.sinks.tables import PartitionedTable, save_snapshot
from chargetally.workspace import materialize

EXAM_TYPES = {
    "feed": "string",
    "acc": "string",
    "batch_id": "string",
    "exam_date": "string",
    "charges": "string",
    "modifiers": "string",
    "received_at": "timestamp_ntz",
    "first_received": "timestamp_ntz",
    "home_batch": "string",
}
SKETCH_TYPES = {
    "feed": "string",
    "batch_id": "string",
    "exams": "bigint",
    "sketch": "binary",
}


def store_charge_lines(exams: DataFrame, folder: str) -> DataFrame:
    """Replace the given batches in the stored table of charge lines, and return that table.

    The exams are rebalanced by batch before they become lines, so however mixed they arrive, a small
    batch gets one file and a large one is shared among tasks.
    """
    lines = build_charge_line_table(exams.hint("rebalance", *BATCH_KEYS))
    table = PartitionedTable(
        exams.sparkSession, f"{folder}/charge_lines", dict(lines.dtypes), BATCH_KEYS
    )
    table.replace(lines, clustered=True)
    return table.read()


def quarantine_exclusions(
    exams: DataFrame,
    or_exams: DataFrame,
    folder: str,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> DataFrame:
    """Store and return the exams that the feeds leave out."""
    return save_snapshot(
        find_excluded_exams(exams, or_exams, feeds), f"{folder}/excluded_exams"
    )


def _resolve_upserts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Compare known exams with their stored versions. A new exam has none, so it skips that shuffle."""
    known, new = (
        arrived.filter(test).drop("is_known") for test in ("is_known", "NOT is_known")
    )
    return get_latest_versions(
        stored.unionByName(known), ["feed", "acc", "home_batch"]
    ).unionByName(new)


def upsert_exams(exams: DataFrame, folder: str) -> DataFrame:
    """Merge deliveries into the stored table of each exam's latest version, and return that table.

    An exam stays in the partition of the batch under which it was first stored. A month's merge
    therefore rewrites that month and the few that it corrects, not the whole table. Rows without an
    accession number go to a quarantine.
    """
    table = PartitionedTable(
        exams.sparkSession, f"{folder}/exams", EXAM_TYPES, ("feed", "home_batch")
    )
    versions = exam_versions(exams)
    save_snapshot(
        versions.filter("acc IS NULL OR acc = ''").drop("first_received"),
        f"{folder}/rows_without_acc",
    )

    table.recover()
    # Stored, a small delivery is known to be small, and the table's keys are sifted where they lie.
    arrived = materialize(get_latest_versions(versions.filter("acc != ''")))
    homes = (
        table.read()
        .select("feed", "acc", "home_batch")
        .join(arrived, ["feed", "acc"], "left_semi")
    )
    arrived = arrived.join(homes, ["feed", "acc"], "left").withColumn(
        "is_known", F.isnotnull("home_batch")
    )
    table.merge(
        arrived.withColumn("home_batch", F.coalesce("home_batch", "batch_id")),
        _resolve_upserts,
    )
    return table.read().drop("home_batch")


def estimate_distinct_patients(exams: DataFrame, folder: str) -> DataFrame:
    """Store a sketch of each given batch's patients, and estimate distinct patients from all stored sketches."""
    sketches = PartitionedTable(
        exams.sparkSession, f"{folder}/patient_sketches", SKETCH_TYPES, ("feed",)
    )
    sketches.upsert(build_patient_sketches(exams), BATCH_KEYS)
    return estimate_patient_counts(sketches.read())
