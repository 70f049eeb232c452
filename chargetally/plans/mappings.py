"""Lookup table audits: unmapped keys that drop volume, duplicate keys that inflate it, and conflicting mappings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.operators.graphs import resolve_chains
from chargetally.operators.lines import charge_lines, clean_exams, trim_fields
from chargetally.operators.lookups import look_up
from chargetally.operators.rows import union_all
from chargetally.plans.feeds import (
    CHARGE_MASTER,
    MODALITY,
    PREFIXED,
    SITE_WIDE_FEEDS,
    ChargeMasterFeed,
    Feed,
    ModalityFeed,
    Tables,
    CptLookupFeed,
    get_charge_master_entries,
)
from chargetally.schemas import BATCH_KEYS, CDM_WIDE, INPUT_SCHEMAS, LOOKUPS

# The charge line column used as the join key for each lookup table.
_LINE_JOIN_KEYS = {
    "cdm_narrow": "charge_code",
    "cdm_wide": "charge_code",
    "modality_map": "resource_code",
    "pat_map": "pat_type",
    "dept_map": "department_code",
    "xwalk_modality": "dep_key",
    "xwalk_cdm": "dep_key",
}


def trace_modality_lookups(tables: Tables, feed: ModalityFeed = MODALITY) -> DataFrame:
    """Return each charge line the modality feed counts, with the lookup values that determine its department."""
    mapped_lines = feed.place(
        charge_lines(trim_fields(feed.table(tables, "charge_detail"))), tables
    )
    return mapped_lines.select(
        "batch_id",
        "acc",
        "exam_date",
        "slot_no",
        "charge_code",
        "modality",
        "ip_or_op",
        "dep_key",
        "dep_id",
    )


def find_unmapped_codes(
    tables: Tables, feeds: Sequence[CptLookupFeed] = (PREFIXED, CHARGE_MASTER)
) -> DataFrame:
    """Find charge codes dropped from uploads because they have no charge master entry or no CPT code."""

    def find_unmapped_lines(feed: CptLookupFeed) -> DataFrame:
        cpt_counts = (
            feed.charge_master(tables)
            .groupBy("charge_code")
            .agg(F.count("base_cpt").alias("cpts"))
        )
        unmapped = look_up(
            feed.lines(tables, "batch_id"), cpt_counts, ["charge_code"]
        ).filter("cpts IS NULL OR cpts = 0")
        return unmapped.withColumns(
            {
                "feed": F.lit(feed.name),
                "reason": F.expr("if(cpts = 0, 'no_cpt', 'unknown_code')"),
            }
        )

    lines = union_all(
        find_unmapped_lines(feed).select(*BATCH_KEYS, "charge_code", "reason")
        for feed in feeds
    )
    return lines.groupBy("feed", "charge_code", "reason").agg(
        F.count("*").alias("lost_lines"), F.count_distinct("batch_id").alias("batches")
    )


def find_unmapped_crosswalk_keys(
    tables: Tables, feeds: Sequence[ModalityFeed | ChargeMasterFeed] = SITE_WIDE_FEEDS
) -> DataFrame:
    """Find crosswalk keys that are missing or map to a null department, with their unassigned volume."""

    def find_unmapped_keys(feed: ModalityFeed | ChargeMasterFeed) -> DataFrame:
        unassigned_lines = feed.place(feed.lines(tables, "batch_id"), tables).filter(
            "dep_id IS NULL"
        )
        unmapped_keys = unassigned_lines.groupBy("dep_key").agg(
            F.count("*").alias("volume"), F.count_distinct("batch_id").alias("batches")
        )
        crosswalk_keys = (
            feed.table(tables, feed.crosswalk_name)
            .selectExpr("dep_key", "'null_department' AS reason")
            .distinct()
        )
        reason = F.coalesce("reason", F.lit("no_entry")).alias("reason")
        return unmapped_keys.join(crosswalk_keys, "dep_key", "left").select(
            F.lit(feed.name).alias("feed"), "dep_key", reason, "volume", "batches"
        )

    return union_all(map(find_unmapped_keys, feeds))


def find_duplicate_lookup_keys(tables: Tables) -> DataFrame:
    """Find duplicate lookup keys, which inflate volume through join fan-out, and flag conflicting values."""
    entries = []
    for schema in LOOKUPS:
        key, *_, value = schema.fields
        table = (
            get_charge_master_entries(tables[schema.name])
            if schema is CDM_WIDE
            else tables[schema.name]
        )
        entries.append(
            table.selectExpr(
                f"'{schema.name}' AS lookup_name",
                f"{key} AS key_text",
                f"{value} AS value",
            )
        )
    return (
        union_all(entries)
        .groupBy("lookup_name", "key_text")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(F.struct("value")).alias("distinct_values"),
        )
        .filter("entries > 1")
        .withColumn("conflicting", F.col("distinct_values") > 1)
    )


def compute_duplicate_key_volume(
    tables: Tables, feeds: Sequence[Feed] = (PREFIXED, *SITE_WIDE_FEEDS)
) -> DataFrame:
    """Compute the upload volume affected by each duplicate lookup key a feed uses, to help prioritize fixes.

    `entries` counts the lookup rows that match a charge line, so it excludes charge master rows with no CPT code.
    """

    def get_lookup_keys(feed: Feed, name: str) -> DataFrame:
        if _LINE_JOIN_KEYS[name] == "charge_code":
            keys = (
                feed.charge_master(tables)
                .filter("base_cpt IS NOT NULL")
                .select("charge_code")
            )
        else:
            keys = feed.table(tables, name).select(
                next(iter(INPUT_SCHEMAS[name].fields))
            )
        return keys.toDF("key_text").withColumn("lookup_name", F.lit(name))

    def compute_affected_volume(feed: Feed) -> DataFrame:
        join_keys = ("lookup_name", "key_text")
        lookup_keys = union_all(
            get_lookup_keys(feed, name) for name in feed.lookup_names
        )
        duplicate_keys = (
            lookup_keys.groupBy(*join_keys)
            .agg(F.count("*").alias("entries"))
            .filter("entries > 1")
        )
        stack_args = ", ".join(
            f"'{name}', {_LINE_JOIN_KEYS[name]}" for name in feed.lookup_names
        )
        line_keys = feed.place(feed.lines(tables), tables).selectExpr(
            f"stack({len(feed.lookup_names)}, {stack_args})"
        )
        volumes = (
            line_keys.toDF(*join_keys)
            .groupBy(*join_keys)
            .agg(F.count("*").alias("volume"))
        )
        matched = look_up(volumes, duplicate_keys, join_keys, how="inner")
        return matched.select(
            F.lit(feed.name).alias("feed"), *join_keys, "entries", "volume"
        )

    return union_all(map(compute_affected_volume, feeds))


def _summarize_code_usage(tables: Tables, feed: Feed) -> DataFrame:
    lines = charge_lines(clean_exams(feed.table(tables, "charge_detail")))
    return lines.groupBy("charge_code").agg(
        F.count("*").alias("charge_lines"), F.max("service_day").alias("last_day")
    )


def summarize_entry_usage(
    tables: Tables, feed: ChargeMasterFeed = CHARGE_MASTER
) -> DataFrame:
    """Return each distinct charge master entry with its code's charge line count and latest service date."""
    entries = (
        feed.table(tables, "cdm_wide")
        .groupBy(*CDM_WIDE.fields)
        .agg(F.count("*").alias("source_rows"))
    )
    return entries.join(
        _summarize_code_usage(tables, feed), "charge_code", "left"
    ).fillna(0, ["charge_lines"])


def resolve_retired_codes(cdm_wide: DataFrame) -> DataFrame:
    """Resolve each retired code to its first successor with a CPT code, or report why there is none.

    A code is retired if it has a successor but no CPT code.
    """
    codes = (
        cdm_wide.filter("charge_code IS NOT NULL")
        .groupBy("charge_code")
        .agg(
            F.min("general_cpt4_code").alias("cpt"),
            F.min("replaced_by").alias("successor"),
        )
    )
    chain_ends = resolve_chains(
        codes.filter("cpt IS NULL AND successor IS NOT NULL").select(
            "charge_code", "successor"
        )
    )
    active_codes = codes.filter("cpt IS NOT NULL").selectExpr(
        "charge_code AS final_code", "cpt"
    )
    return chain_ends.join(
        active_codes, F.col("end") == F.col("final_code"), "left"
    ).selectExpr(
        "start AS charge_code",
        "CASE WHEN end IS NULL THEN 'loop' WHEN cpt IS NULL THEN 'dead_end' ELSE 'resolved' END AS outcome",
        "final_code",
        "cpt",
        "if(cpt IS NULL, NULL, hops) AS hops",
    )


def compute_recoverable_volume(
    tables: Tables, feed: ChargeMasterFeed = CHARGE_MASTER
) -> DataFrame:
    """Return the result of `resolve_retired_codes` with the number of charge lines the feed drops per code."""
    usage = _summarize_code_usage(tables, feed).select("charge_code", "charge_lines")
    return (
        resolve_retired_codes(feed.table(tables, "cdm_wide"))
        .join(usage, "charge_code", "left")
        .fillna(0, ["charge_lines"])
    )


def compare_department_mappings(tables: Tables) -> DataFrame:
    """Count charge lines by room modality and charge master department to show where the mappings disagree."""
    modalities = tables["modality_map"].select("resource_code", "modality").distinct()
    departments = tables["cdm_wide"].select("charge_code", "department_code").distinct()
    department_names = (
        tables["dept_map"].groupBy("dept").agg(F.min("dept_name").alias("dept_name"))
    )

    lines = charge_lines(trim_fields(tables["charge_detail"]))
    mapped_lines = look_up(
        look_up(lines, modalities, ["resource_code"]), departments, ["charge_code"]
    )
    counts = mapped_lines.groupBy("feed", "modality", "department_code").agg(
        F.count("*").alias("charge_lines")
    )
    share = F.col("charge_lines") / F.sum("charge_lines").over(
        Window.partitionBy("feed", "modality")
    )
    return look_up(counts, department_names, {"department_code": "dept"}).select(
        "feed",
        "modality",
        "department_code",
        "dept_name",
        "charge_lines",
        share.alias("modality_share"),
    )
