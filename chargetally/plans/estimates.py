"""Sketches and samples of the charge extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.functions.charges import all_modifiers, has_patient
from chargetally.operators.lines import charge_lines, clean_exams, trim_fields
from chargetally.operators.rows import top_n_per_group
from chargetally.schemas import BATCH_KEYS

# 2^14 registers keep a sketch under 16 KB and its standard error under 1%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_patient_sketches(exams: DataFrame) -> DataFrame:
    """Count the `exams` with an identified patient and build a HyperLogLog `sketch` of their MRNs per batch."""
    sketch = F.hll_sketch_agg("mrn", _SKETCH_BITS).alias("sketch")
    return (
        trim_fields(exams)
        .filter(has_patient())
        .groupBy(*BATCH_KEYS)
        .agg(F.count("*").alias("exams"), sketch)
    )


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per batch, per feed, per month and overall by merging the sketches."""
    patient_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients")
    return sketches.cube(*BATCH_KEYS).agg(F.sum("exams").alias("exams"), patient_count)


def lag_quantiles(
    exams: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-batch percentiles of service-to-delivery lag in days, to show when a month can be closed."""
    lags = clean_exams(exams).select(
        *BATCH_KEYS, F.expr("bigint(date_diff(date(received_at), service_day)) AS lag")
    )
    quantiles = F.percentile_approx(
        "lag", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    batch_stats = (
        lags.groupBy(*BATCH_KEYS)
        .agg(F.count("lag").alias("exams"), quantiles.alias("quantiles"))
        .filter("exams > 0")
    )
    return batch_stats.selectExpr(
        *BATCH_KEYS,
        "exams",
        *(f"quantiles[{n}] AS p{percent}" for n, percent in enumerate(percentiles)),
    )


def find_frequent_codes(exams: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Find codes, including modifiers, that account for at least 1 / `support_denominator` of their feed's lines.

    Counts are exact: with so few distinct codes, partial aggregates are as small as a sketch would be.
    """
    lines = charge_lines(trim_fields(exams).withColumn("suffix", all_modifiers()))
    grouped = lines.groupBy(
        "feed", F.concat("charge_code", "suffix").alias("billed_code")
    )
    counts = grouped.agg(F.count("*").alias("estimated_lines"))
    totals = counts.groupBy("feed").agg(F.sum("estimated_lines").alias("feed_lines"))
    return counts.join(totals, "feed").filter(
        F.col("estimated_lines") * support_denominator >= F.col("feed_lines")
    )


def stratified_sample(exams: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Sample up to `size` accessions per batch, each weighted by the number of accessions it represents.

    Selecting the lowest seeded hashes makes the sample uniform and independent of row order.
    """
    accessions = (
        trim_fields(exams).filter("acc != ''").select(*BATCH_KEYS, "acc").distinct()
    )
    populations = accessions.groupBy(*BATCH_KEYS).agg(F.count("*").alias("population"))
    sampled = top_n_per_group(
        accessions,
        BATCH_KEYS,
        [F.xxhash64(F.lit(seed), *BATCH_KEYS, "acc"), "acc"],
        size,
    )
    weight = F.col("population") / F.least("population", F.lit(size))
    return sampled.join(populations, list(BATCH_KEYS)).select(
        *BATCH_KEYS, "acc", "population", weight.alias("sample_weight")
    )
