"""Market basket analysis of charge codes billed together. Each basket holds an accession's distinct codes."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.operators.lines import charge_lines, trim_fields
from chargetally.operators.rows import union_all
from chargetally.session import run_concurrently
from chargetally.sinks.tables import save_snapshot
from chargetally.workspace import materialize


def _basket_items(exams: DataFrame) -> DataFrame:
    return materialize(
        charge_lines(trim_fields(exams).filter("acc != ''"))
        .select("acc", "charge_code")
        .distinct()
    )


def _extend(bundles: DataFrame) -> DataFrame:
    """Extend each bundle occurrence by one code, emitting a row per code after its last one in the basket."""
    remaining_codes = bundles.selectExpr(
        "baskets", "bundle", "slice(codes, last + 2, size(codes)) AS codes"
    )
    exploded = remaining_codes.select("*", F.posexplode("codes").alias("last", "code"))
    return exploded.selectExpr(
        "baskets", "array_append(bundle, code) AS bundle", "codes", "last"
    )


def find_frequent_bundles(
    exams: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more codes that meet both the `min_support` fraction and the `min_baskets` count.

    Each pass extends only the frequent bundles by one code, which avoids enumerating all subsets of a
    large basket. Baskets are first pruned to frequent codes, and identical baskets are aggregated.
    """
    items = _basket_items(exams)
    n_baskets, code_counts = run_concurrently(
        exams.sparkSession,
        lambda: items.select("acc").distinct().count(),
        lambda: materialize(items.groupBy("charge_code").count()),
    )
    min_count = max(min_baskets, ceil(n_baskets * min_support))
    frequent_codes = code_counts.filter(F.col("count") >= min_count)
    baskets = materialize(
        items.join(frequent_codes, "charge_code", "left_semi")
        .groupBy("acc")
        .agg(F.sort_array(F.collect_list("charge_code")).alias("codes"))
        .filter("size(codes) > 1")
        .groupBy("codes")
        .agg(F.count("*").alias("baskets"))
    )

    levels = []
    occurrences = _extend(
        baskets.selectExpr(
            "*", "CAST(array() AS array<string>) AS bundle", "-1 AS last"
        )
    )
    while not levels or not levels[-1].isEmpty():
        candidates = _extend(occurrences)
        counts = candidates.groupBy("bundle").agg(F.sum("baskets").alias("baskets"))
        levels.append(materialize(counts.filter(F.col("baskets") >= min_count)))
        occurrences = candidates.join(levels[-1], "bundle", "left_semi")
    return union_all(levels).selectExpr(
        "array_join(bundle, '|') AS bundle",
        "bigint(size(bundle)) AS bundle_size",
        "baskets",
        f"try_divide(baskets, {n_baskets}) AS basket_share",
    )


def _candidate_rules(
    items: DataFrame, min_baskets: int, max_miss_percent: int
) -> DataFrame:
    """Return candidate association rules `charge_code` -> `companion`, with the antecedent's count in `baskets`.

    If a companion may be missing from at most k of a code's baskets, it must appear in any sample of over 2k.
    Probing the smallest baskets therefore finds every rule without self-joining a very large basket.
    """
    basket_sizes = items.groupBy("acc").agg(F.count("*").alias("size"))
    items_with_size = items.join(basket_sizes, "acc")
    code_window = Window.partitionBy("charge_code")
    probe_limits = materialize(
        items_with_size.groupBy("charge_code", "size")
        .count()
        .withColumns(
            {
                "baskets": F.sum("count").over(code_window),
                "probed": F.sum("count").over(code_window.orderBy("size")),
            }
        )
        .filter(
            f"baskets >= {min_baskets} AND (probed * 100 > baskets * {2 * max_miss_percent} OR probed = baskets)"
        )
        .groupBy("charge_code", "baskets")
        .agg(F.min("size").alias("largest"), F.min("probed").alias("probed"))
    )
    return (
        items_with_size.join(probe_limits, "charge_code")
        .filter("size <= largest")
        .join(items.toDF("acc", "companion"), "acc")
        .filter("companion != charge_code")
        .groupBy("charge_code", "companion", "baskets", "probed")
        .count()
        .filter(f"(probed - count) * 100 <= baskets * {max_miss_percent}")
        .select("charge_code", "companion", "baskets")
    )


def find_missing_companions(
    exams: DataFrame,
    folder: str,
    min_baskets: int = 20,
    min_confidence_percent: int = 90,
) -> DataFrame:
    """Find accessions missing a code that is nearly always billed with one they have, and save the association rules.

    A rule holds if at least `min_baskets` baskets contain its code and `min_confidence_percent` of those contain its companion.
    """
    items = _basket_items(exams)
    candidates = materialize(
        _candidate_rules(items, min_baskets, 100 - min_confidence_percent)
    )
    rule_key = ["charge_code", "companion"]
    expected = items.join(candidates.select(*rule_key), "charge_code")
    missing = materialize(
        expected.join(items.toDF("acc", "companion"), ["acc", "companion"], "left_anti")
    )
    rules = save_snapshot(
        candidates.join(missing.groupBy(*rule_key).count(), rule_key, "left")
        .selectExpr(*rule_key, "baskets", "baskets - zeroifnull(count) AS together")
        .filter(f"together * 100 >= baskets * {min_confidence_percent}")
        .withColumn("confidence", F.expr("together / baskets")),
        f"{folder}/companion_rules",
    )
    top_antecedent = F.min(
        F.struct(F.negative("confidence").alias("rank"), "charge_code")
    )["charge_code"]
    return (
        missing.join(rules, rule_key)
        .groupBy("acc", F.col("companion").alias("missing_code"))
        .agg(
            top_antecedent.alias("because_code"),
            F.max("confidence").alias("confidence"),
        )
    )
