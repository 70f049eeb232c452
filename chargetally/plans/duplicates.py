"""Duplicate detection for exams, charges and patients.

All checks use aggregations rather than self-joins, so a heavily skewed key, such as a placeholder
accession or medical record number (MRN), costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.functions.charges import fingerprint, has_patient, line_count
from chargetally.functions.text import non_empty_values, trim
from chargetally.operators.graphs import connected_components
from chargetally.operators.lines import charge_lines, clean_exams, trim_fields
from chargetally.operators.lookups import look_up
from chargetally.operators.rows import union_all
from chargetally.plans.feeds import SITE_WIDE_FEEDS, Feed, Tables
from chargetally.schemas import BATCH_KEYS, MODIFIER_COLUMNS, CHARGE_SLOT_COLUMNS
from chargetally.workspace import materialize


def find_operating_room_overlap(
    tables: Tables, feeds: Sequence[Feed] = SITE_WIDE_FEEDS
) -> DataFrame:
    """Find accessions that a feed counts as operating-room exams and that also have charges in its extract."""
    or_accessions = union_all(
        feed.operating_room.counted(feed.table(tables, "or_exams")).select(
            "feed", trim("acc").alias("acc")
        )
        for feed in feeds
    )
    or_accessions = (
        or_accessions.filter("acc != ''")
        .groupBy("feed", "acc")
        .agg(F.count("*").alias("or_rows"))
    )
    charge_accessions = (
        trim_fields(
            tables["charge_detail"].filter(
                F.col("feed").isin([feed.name for feed in feeds])
            )
        )
        .withColumn("lines", line_count())
        .groupBy("feed", "acc")
        .agg(
            F.expr("count_if(lines > 0)").alias("charge_rows"),
            F.sum("lines").alias("charge_lines"),
        )
    )
    return or_accessions.join(
        charge_accessions.filter("charge_rows > 0"), ["feed", "acc"]
    )


def find_resent_exams(exams: DataFrame) -> DataFrame:
    """Find duplicate accessions and count their variants, feeds, batches and surplus charge lines."""
    exams = trim_fields(exams).filter("acc != ''").withColumn("lines", line_count())
    duplicates = materialize(
        exams.groupBy("acc")
        .agg(
            F.count("*").alias("exam_rows"),
            F.sum("lines").alias("charge_lines"),
            (F.sum("lines") - F.max("lines")).alias("surplus_lines"),
        )
        .filter("exam_rows > 1")
    )
    return (
        look_up(
            exams.select("acc", *BATCH_KEYS, fingerprint().alias("variant")),
            duplicates,
            ["acc"],
            how="inner",
        )
        .groupBy(*duplicates.columns)
        .agg(
            F.count_distinct("variant").alias("variants"),
            F.count_distinct("feed").alias("feeds"),
            F.count_distinct("batch_id").alias("batches"),
        )
        .select(
            "acc",
            "exam_rows",
            "variants",
            "feeds",
            "batches",
            "charge_lines",
            "surplus_lines",
        )
    )


def find_same_day_duplicates(exams: DataFrame) -> DataFrame:
    """Find possible double billing: the same code, patient and service date under multiple accessions."""
    identified_exams = (
        clean_exams(exams)
        .filter(has_patient())
        .filter("acc != '' AND service_day IS NOT NULL")
    )
    return (
        charge_lines(identified_exams)
        .groupBy("mrn", "service_day", "charge_code", "acc")
        .count()
        .groupBy("mrn", "service_day", "charge_code")
        .agg(
            F.count("*").alias("accessions"),
            F.min("acc").alias("first_acc"),
            F.sum("count").alias("charge_lines"),
        )
        .filter("accessions > 1")
    )


def exam_versions(exams: DataFrame) -> DataFrame:
    """Convert each extract row to an exam version, with pipe-delimited charges and modifiers."""
    return trim_fields(exams).select(
        "feed",
        "acc",
        "batch_id",
        "exam_date",
        F.array_join(non_empty_values(*CHARGE_SLOT_COLUMNS), "|").alias("charges"),
        F.array_join(non_empty_values(*MODIFIER_COLUMNS), "|").alias("modifiers"),
        "received_at",
        F.col("received_at").alias("first_received"),
    )


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str] = ("feed", "acc")
) -> DataFrame:
    """Return the latest version of each exam. Ties are broken by content, so merge order does not matter."""
    latest = F.max(
        F.struct("received_at", "batch_id", "exam_date", "charges", "modifiers")
    ).alias("latest")
    merged = versions.groupBy(*keys).agg(
        latest, F.min("first_received").alias("first_received")
    )
    return merged.select(*keys, "latest.*", "first_received")


def group_linked_patients(exams: DataFrame) -> DataFrame:
    """Group MRNs that corrections link through shared accessions, directly or transitively."""
    accession_mrns = (
        trim_fields(exams)
        .filter(has_patient())
        .filter("acc != ''")
        .select("acc", "mrn")
    )
    # An edge from each MRN to its accession's minimum MRN connects them all without enumerating every pair.
    mrn_bounds = accession_mrns.groupBy("acc").agg(
        F.min("mrn").alias("least"), F.max("mrn").alias("greatest")
    )
    corrected_accessions = materialize(
        mrn_bounds.filter("least != greatest").drop("greatest")
    )
    edges = look_up(accession_mrns, corrected_accessions, ["acc"], how="inner").select(
        "mrn", "least"
    )
    components = connected_components(edges).toDF("mrn", "group_mrn")
    component_sizes = components.groupBy("group_mrn").agg(
        F.count("*").alias("group_size")
    )
    return look_up(components, component_sizes, ["group_mrn"])
