"""Reports on the extracts: charge lines, data quality profiles and excluded exams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.functions.charges import (
    ALLOWED_MODIFIERS,
    all_modifiers,
    concat_allowed_modifiers,
    line_count,
)
from chargetally.functions.dates import (
    month_index,
    period_start,
    format_upload_date,
    upload_day,
)
from chargetally.functions.text import non_empty_values, trim
from chargetally.operators.lines import charge_lines, clean_exams, trim_fields
from chargetally.operators.lookups import look_up
from chargetally.plans.feeds import ALL_FEEDS, Feed, Tables
from chargetally.schemas import BATCH_KEYS, EXTRACT_FIELDS, MODIFIER_COLUMNS


def build_charge_line_table(
    exams: DataFrame, allowed_modifiers: tuple[str, ...] = ALLOWED_MODIFIERS
) -> DataFrame:
    """Return all charge lines with their service date and modifiers, omitting the patient's MRN and name."""
    modifier_exprs = {
        "all_modifiers": all_modifiers(),
        "kept_modifiers": concat_allowed_modifiers(allowed_modifiers),
    }
    lines = charge_lines(clean_exams(exams).withColumns(modifier_exprs))
    return lines.select(
        *BATCH_KEYS,
        "acc",
        "org",
        "service_day",
        "slot_no",
        "charge_code",
        *modifier_exprs,
    )


def modifier_usage(
    exams: DataFrame, allowed_modifiers: tuple[str, ...] = ALLOWED_MODIFIERS
) -> DataFrame:
    """Report each modifier's allow-list status and its usage, exam and charge line counts per feed."""
    exams = trim_fields(exams).select(
        "feed",
        non_empty_values(*MODIFIER_COLUMNS).alias("modifiers"),
        line_count().alias("lines"),
    )
    usage = (
        exams.withColumn("modifier", F.explode(F.array_distinct("modifiers")))
        .groupBy("feed", "modifier")
        .agg(
            F.expr(
                "sum(size(modifiers) - size(array_remove(modifiers, modifier)))"
            ).alias("uses"),
            F.count("*").alias("exams"),
            F.sum("lines").alias("charge_lines"),
        )
    )
    status = (
        F.when(F.col("modifier").isin(*allowed_modifiers), "kept")
        .when(
            F.lower("modifier").isin(
                [modifier.lower() for modifier in allowed_modifiers]
            ),
            "wrong_case",
        )
        .otherwise("dropped")
    )
    return usage.select(
        "feed", "modifier", status.alias("verdict"), "uses", "exams", "charge_lines"
    )


def profile_columns(exams: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and maximum length for each extract column per batch.

    Pre-aggregating by value distributes a large batch across the cluster and reduces the exact
    distinct count to a plain count. The output contains no raw values.
    """
    unpivoted = exams.select(
        *BATCH_KEYS, F.posexplode(F.array(*EXTRACT_FIELDS)).alias("field", "raw")
    )
    value_counts = (
        unpivoted.withColumn("value", trim("raw"))
        .groupBy(*BATCH_KEYS, "field", "value")
        .agg(
            F.count("*").alias("cells"),
            F.expr("count_if(raw != value)").alias("padded"),
            F.max(F.length("raw")).alias("length"),
        )
    )
    metrics = {
        "exams": "sum(cells)",
        "null_values": "sum(if(value IS NULL, cells, 0))",
        "blank_values": "sum(if(value = '', cells, 0))",
        "padded_values": "sum(padded)",
        "distinct_values": "count_if(value != '')",
        "max_length": "bigint(max(length))",
    }
    profile = value_counts.groupBy(*BATCH_KEYS, "field").agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )
    return profile.select(
        *BATCH_KEYS,
        F.get(F.lit(list(EXTRACT_FIELDS)), "field").alias("column_name"),
        *metrics,
    )


def profile_date_formats(exams: DataFrame, or_exams: DataFrame) -> DataFrame:
    """Count exams by date pattern, such as `9999-99-99`, and how many would upload with an unparseable date."""

    def count_by_date(df: DataFrame, source_table: str) -> DataFrame:
        return (
            df.groupBy(*BATCH_KEYS, "exam_date")
            .count()
            .withColumn("source_table", F.lit(source_table))
        )

    charge_dates = count_by_date(trim_fields(exams), "charge_detail").withColumn(
        "uploaded", format_upload_date("exam_date")
    )
    or_dates = count_by_date(or_exams, "or_exams").withColumn(
        "uploaded", F.col("exam_date")
    )
    date_pattern = F.regexp_replace(
        F.regexp_replace("exam_date", "[0-9]", "9"), "[A-Za-z]", "A"
    )
    return (
        charge_dates.unionByName(or_dates)
        .groupBy("source_table", "feed", date_pattern.alias("date_shape"))
        .agg(
            F.sum("count").alias("exams"),
            F.sum(
                F.when(F.isnull(upload_day("uploaded")), F.col("count")).otherwise(0)
            ).alias("unreadable"),
            F.count_distinct("batch_id").alias("batches"),
        )
    )


def find_excluded_exams(
    exams: DataFrame, or_exams: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Return the exams excluded from uploads, each with the first applicable reason."""
    feed_name, org = F.col("feed"), F.col("org")
    exclusion_reasons = [
        F.when(feed_name == feed.name, feed.exclusion()) for feed in feeds
    ]
    expected_org = F.coalesce(
        *(
            F.when(feed_name == feed.name, feed.operating_room.org)
            for feed in feeds
            if feed.operating_room
        ),
        F.lit(None),
    )
    org_mismatch_reason = F.when(
        F.upper(trim(org)) == expected_org, "org_misspelt"
    ).otherwise("other_org")
    charge_rows = trim_fields(exams).select(
        F.lit("charge_detail").alias("source_table"),
        *BATCH_KEYS,
        "acc",
        F.coalesce(*exclusion_reasons, F.when(line_count() == 0, "no_charges")).alias(
            "reason"
        ),
    )
    or_rows = or_exams.select(
        F.lit("or_exams").alias("source_table"),
        *BATCH_KEYS,
        trim("acc").alias("acc"),
        F.when(
            expected_org.isNotNull() & ~org.eqNullSafe(expected_org),
            org_mismatch_reason,
        ).alias("reason"),
    )
    return charge_rows.unionByName(or_rows).filter("reason IS NOT NULL")


def lines_by_service_month(exams: DataFrame) -> DataFrame:
    """Count charge lines per batch and service month, with the lag in months and the share of the batch."""
    monthly_counts = (
        clean_exams(exams)
        .groupBy(*BATCH_KEYS, F.trunc("service_day", "month").alias("service_month"))
        .agg(F.sum(line_count()).alias("charge_lines"))
        .filter("charge_lines > 0")
    )
    lag = month_index(period_start("batch_id")) - month_index("service_month")
    share = F.col("charge_lines") / F.sum("charge_lines").over(
        Window.partitionBy(*BATCH_KEYS)
    )
    return monthly_counts.select(
        *BATCH_KEYS,
        "service_month",
        lag.alias("lag_months"),
        "charge_lines",
        share.alias("batch_share"),
    )


def summarize_patient_classes(tables: Tables) -> DataFrame:
    """Count inpatient, outpatient and other charge lines per batch, organisation and modality."""
    exams = trim_fields(tables["charge_detail"]).withColumn("lines", line_count())
    exams = look_up(
        exams,
        tables["modality_map"].select("resource_code", "modality"),
        ["resource_code"],
    )
    exams = look_up(
        exams, tables["pat_map"].select("code", "ip_or_op"), {"pat_type": "code"}
    )
    return (
        exams.groupBy("batch_id", "org", "modality")
        .agg(
            F.expr("sum(if(ip_or_op = 'IP', lines, 0))").alias("ip_lines"),
            F.expr("sum(if(ip_or_op = 'OP', lines, 0))").alias("op_lines"),
            F.expr("sum(if(ip_or_op IN ('IP', 'OP'), 0, lines))").alias("other_lines"),
        )
        .filter("ip_lines + op_lines + other_lines > 0")
        .withColumn("ip_share", F.expr("try_divide(ip_lines, ip_lines + op_lines)"))
    )
