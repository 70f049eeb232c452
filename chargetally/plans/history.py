"""Audits of the upload history: missing months, invalid rows, duplicate loads and restatements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetally.functions.dates import period_start, period_token, upload_day
from chargetally.functions.text import full_match
from chargetally.operators.lookups import build_key_filter, look_up
from chargetally.plans.feeds import SITE_WIDE_FEEDS, Feed, Tables, uploads
from chargetally.schemas import BATCH_KEYS, UPLOAD_COLUMNS
from chargetally.workspace import materialize

ROW_KEY = (*BATCH_KEYS, "dep_id", "start_date", "cpt")
UPLOAD_CHECKS = ("no_department", "bad_dates", "bad_codes", "repeated_keys")

# Euclid's algorithm terminates within this many iterations for any two 64-bit integers.
_MAX_GCD_ITERATIONS = 92


def build_monthly_inventory(history: DataFrame) -> DataFrame:
    """Summarize each feed by month from its first batch to its last, filling missing months with zeros."""
    metrics = {
        "upload_rows": F.count("*"),
        "volume": F.sum("volume"),
        "null_departments": F.count_if(F.isnull("dep_id")),
        "empty_codes": F.count_if(F.col("cpt") == ""),
    }
    batch_stats = history.groupBy(*BATCH_KEYS).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    batch_stats = batch_stats.withColumn("uploaded", period_start("batch_id")).filter(
        "uploaded IS NOT NULL"
    )
    fill_end_month = F.add_months(
        F.lead("uploaded").over(Window.partitionBy("feed").orderBy("uploaded")), -1
    )
    months = batch_stats.withColumn(
        "until", F.coalesce(fill_end_month, "uploaded")
    ).withColumn(
        "month_start", F.expr("explode(sequence(uploaded, until, INTERVAL 1 MONTH))")
    )
    return months.select(
        "feed",
        period_token("month_start").alias("batch_id"),
        "month_start",
        *(
            F.expr(f"if(month_start = uploaded, {name}, 0) AS {name}")
            for name in metrics
        ),
    )


def find_invalid_rows(history: DataFrame) -> DataFrame:
    """Return the rows that a downstream system could reject, with one flag column per check in UPLOAD_CHECKS."""
    duplicate_keys = (
        history.groupBy(*ROW_KEY)
        .agg(F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    checks = {
        "no_department": F.expr("dep_id IS NULL OR dep_id = ''"),
        "bad_dates": F.isnull(upload_day("start_date"))
        | ~F.expr("end_date <=> start_date"),
        "bad_codes": ~full_match("cpt", "[A-Za-z0-9]+"),
        "repeated_keys": F.isnotnull("key_rows"),
    }
    return (
        look_up(history, duplicate_keys, ROW_KEY)
        .withColumns(checks)
        .drop("key_rows")
        .filter(" OR ".join(UPLOAD_CHECKS))
    )


def summarize_upload_checks(history: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Count each batch's failures per check, along with the rows and volume that pass all checks."""
    all_rows = history.selectExpr(
        *BATCH_KEYS, "1L AS upload_rows", "1L AS clean_rows", "volume AS clean_volume"
    )
    failure_flags = (f"bigint({check}) AS {check}" for check in UPLOAD_CHECKS)
    deductions = invalid_rows.selectExpr(
        *BATCH_KEYS, *failure_flags, "-1L AS clean_rows", "-volume AS clean_volume"
    )
    metrics = ("upload_rows", *UPLOAD_CHECKS, "clean_rows", "clean_volume")
    combined = all_rows.unionByName(deductions, allowMissingColumns=True)
    return combined.groupBy(*BATCH_KEYS).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )


def count_row_copies(history: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row per batch as `copies`."""
    return history.groupBy(*BATCH_KEYS, *UPLOAD_COLUMNS).agg(
        F.count("*").alias("copies")
    )


def _greatest_common_divisor(first: Column, second: Column) -> Column:
    def apply_euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_GCD_ITERATIONS),
        F.array(first, second),
        apply_euclid_step,
    )[0]


def infer_load_counts(history: DataFrame) -> DataFrame:
    """Infer how many times each batch was appended, with its size before and after removing duplicate loads.

    A single upload can legitimately contain duplicate rows, so the load count is the greatest common
    divisor of the rows' copy counts. A batch of n rows has at most sqrt(2n) distinct copy counts.
    """
    batch_stats = (
        count_row_copies(history)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.aggregate(
                F.collect_set("copies"), F.lit(0).cast("long"), _greatest_common_divisor
            ).alias("loads"),
            F.sum("copies").alias("rows_before"),
            F.expr("sum(copies * volume)").alias("volume_before"),
        )
    )
    return batch_stats.selectExpr(
        *BATCH_KEYS,
        "loads",
        "rows_before",
        "rows_before DIV loads AS rows_after",
        "volume_before",
        "volume_before DIV loads AS volume_after",
    )


def compute_restatement(
    tables: Tables, history: DataFrame, feeds: Sequence[Feed] = SITE_WIDE_FEEDS
) -> DataFrame:
    """Return the volumes that would change if batches already in the history were reprocessed from the extracts."""
    new_volumes = materialize(
        uploads(tables, feeds)
        .filter(build_key_filter(history, BATCH_KEYS))
        .selectExpr(*ROW_KEY, "volume AS new")
    )
    old_volumes = history.filter(build_key_filter(new_volumes, BATCH_KEYS)).selectExpr(
        *ROW_KEY, "volume AS old"
    )
    grouped = old_volumes.unionByName(new_volumes, allowMissingColumns=True).groupBy(
        *ROW_KEY
    )
    return (
        grouped.agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .selectExpr(
            *ROW_KEY,
            "zeroifnull(old) AS old_volume",
            "zeroifnull(new) AS new_volume",
            "zeroifnull(new) - zeroifnull(old) AS difference",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        )
        .filter("difference != 0")
    )
