"""Estimation, sampling, forecasting and recommendation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargetally.jobs.exams import estimate_distinct_patients
from chargetally.models.bundles import find_frequent_bundles, find_missing_companions
from chargetally.models.clusters import cluster_resources
from chargetally.models.codes import suggest_cpts
from chargetally.models.forecasts import estimate_final_volumes, forecast_daily_volumes
from chargetally.models.linkage import link_log_entries, link_operating_room_exams
from chargetally.models.resources import suggest_modalities
from chargetally.plans.estimates import (
    find_frequent_codes,
    lag_quantiles,
    stratified_sample,
)
from chargetally.queries.sql import EXAMS_CTES, parse_period_sql
from chargetally.sources.inputs import Inputs
from chargetally.workspace import generate_folder_path


def _read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.in_folder(spark, data_dir)["charge_detail"]


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per feed and month, and overall, from stored sketches."""
    return estimate_distinct_patients(
        _read_exams(spark, data_dir), generate_folder_path(spark, "patients")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag in days between an exam and its arrival in the extract."""
    return lag_quantiles(_read_exams(spark, data_dir))


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent code and modifier combinations in each feed."""
    return find_frequent_codes(_read_exams(spark, data_dir))


FREQUENT_CODES_SQL = f"""
WITH {EXAMS_CTES}
SELECT *, (sum(estimated_lines) OVER (PARTITION BY feed))::BIGINT AS feed_lines
FROM (SELECT feed, charge_code || all_modifiers AS billed_code, count(*) AS estimated_lines FROM lines GROUP BY ALL)
QUALIFY estimated_lines >= 0.005 * feed_lines
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 25 exams per feed and month."""
    return stratified_sample(_read_exams(spark, data_dir))


_ITEMS_CTES = f"{EXAMS_CTES}, items AS (SELECT DISTINCT acc, charge_code FROM lines WHERE acc <> '')"


def frequent_charge_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of charge codes billed together."""
    return find_frequent_bundles(_read_exams(spark, data_dir))


FREQUENT_BUNDLES_SQL = f"""
WITH RECURSIVE {_ITEMS_CTES},
subsets (acc, bundle, bundle_size, last_code) AS (
    SELECT acc, charge_code, 1::BIGINT, charge_code FROM items
    UNION ALL
    SELECT acc, bundle || '|' || charge_code, bundle_size + 1, charge_code
    FROM subsets JOIN items USING (acc) WHERE charge_code > last_code
)
SELECT bundle, bundle_size, count(*) AS baskets, count(*) / (SELECT count(DISTINCT acc) FROM items) AS basket_share
FROM subsets WHERE bundle_size > 1 GROUP BY bundle, bundle_size
HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT count(DISTINCT acc) FROM items)
"""


def missing_charge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use association rules to find exams missing a charge that nearly always accompanies one of their codes."""
    return find_missing_companions(
        _read_exams(spark, data_dir), generate_folder_path(spark, "companions")
    )


MISSING_CHARGES_SQL = f"""
WITH {_ITEMS_CTES},
support AS (SELECT charge_code, count(*) AS baskets FROM items GROUP BY ALL),
rules AS (
    SELECT a.charge_code AS because_code, b.charge_code AS missing_code, count(*) / baskets AS confidence
    FROM items a JOIN support USING (charge_code) JOIN items b ON b.acc = a.acc AND b.charge_code <> a.charge_code
    WHERE baskets >= 20 GROUP BY a.charge_code, b.charge_code, baskets HAVING count(*) * 10 >= baskets * 9
)
SELECT i.acc, missing_code, because_code, confidence
FROM items i JOIN rules ON because_code = i.charge_code
ANTI JOIN items held ON held.acc = i.acc AND held.charge_code = missing_code
QUALIFY row_number() OVER (PARTITION BY i.acc, missing_code ORDER BY confidence DESC, because_code) = 1
"""


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's daily volume for January 2022 from prior history."""
    return forecast_daily_volumes(
        Inputs.in_folder(spark, data_dir)["upload_history"],
        start=date(2022, 1, 1),
        days=31,
    )


def late_volume_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service month's final volume, accounting for late-arriving charges."""
    return estimate_final_volumes(_read_exams(spark, data_dir))


ESTIMATED_FINAL_VOLUMES_SQL = f"""
WITH {EXAMS_CTES},
cells AS (
    SELECT feed, date_trunc('month', service_day)::DATE AS service_month, {parse_period_sql("batch_id")} AS posted,
        count(*) AS n
    FROM lines WHERE service_month IS NOT NULL AND posted IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT feed, service_month, n, date_diff('month', service_month, posted) AS delay,
        date_diff('month', service_month, max(posted) OVER (PARTITION BY feed)) AS age_months
    FROM cells QUALIFY service_month >= min(posted) OVER (PARTITION BY feed) AND delay >= 0
),
factors AS (
    SELECT feed, k, coalesce(sum(n) FILTER (delay <= k + 1) / sum(n) FILTER (delay <= k), 1) AS factor
    FROM (SELECT *, unnest(range(age_months)) AS k FROM kept) GROUP BY ALL
)
SELECT *,
    reported * coalesce((SELECT product(factor) FROM factors f WHERE f.feed = m.feed AND k >= age_months), 1)
        AS expected
FROM (SELECT feed, service_month, age_months, sum(n)::BIGINT AS reported FROM kept GROUP BY ALL) m
"""


def modality_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a modality for each room based on its charges."""
    inputs = Inputs.in_folder(spark, data_dir)
    return suggest_modalities(inputs["charge_detail"], inputs["modality_map"])


def resource_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rooms and machines by their charge code distribution."""
    return cluster_resources(_read_exams(spark, data_dir))


def cpt_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a CPT for each billed code that lacks one."""
    return suggest_cpts(Inputs.in_folder(spark, data_dir))


def or_exam_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely accession number for each operating-room exam that is missing one."""
    inputs = Inputs.in_folder(spark, data_dir)
    return link_operating_room_exams(inputs["or_exams"], inputs["charge_detail"])


def or_log_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each manual log entry without a complete accession number to its likely charge record, if any."""
    inputs = Inputs.in_folder(spark, data_dir)
    return link_log_entries(inputs["or_log"], inputs["charge_detail"])
