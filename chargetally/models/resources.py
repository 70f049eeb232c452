"""Infer the modality of a resource (room or machine) from its charge codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.operators.lines import charge_lines, trim_fields
from chargetally.workspace import materialize

_SMOOTHING = 0.05


def code_counts(exams: DataFrame) -> DataFrame:
    """Count `lines` per resource and charge code, and materialize the result."""
    lines = charge_lines(trim_fields(exams).filter("resource_code != ''"))
    return materialize(
        lines.groupBy("resource_code", "charge_code").agg(F.count("*").alias("lines"))
    )


def suggest_modalities(exams: DataFrame, modality_map: DataFrame) -> DataFrame:
    """Predict each resource's modality from its charge codes and return it alongside the mapped modality.

    The model is naive Bayes over the number of resources per modality that charge each code, so one
    mislabelled high-volume machine cannot dominate. A resource's own contribution is subtracted from
    those counts before scoring, giving exact leave-one-out prediction in a single pass.

    A code's probability given a modality is (count + s) / (pairs + s * vocabulary), where s is the
    smoothing. The numerator matters only for codes the resource and modality share, so the join stays sparse.
    """
    counts = code_counts(exams)
    labels = (
        modality_map.groupBy("resource_code")
        .agg(
            F.min("modality").alias("known_modality"), F.max("modality").alias("other")
        )
        .filter("known_modality = other")
        .drop("other")
    )
    labelled = counts.join(labels, "resource_code", "left")
    training = labelled.filter("known_modality IS NOT NULL").withColumnRenamed(
        "known_modality", "modality"
    )
    is_own_label = "int(modality <=> known_modality)"

    evidence = (
        labelled.join(
            training.groupBy("charge_code", "modality").count(), "charge_code"
        )
        .groupBy("resource_code", "modality")
        .agg(
            F.expr(
                f"sum(lines * log1p((count - {is_own_label}) / {_SMOOTHING}D))"
            ).alias("evidence")
        )
    )
    modalities = training.groupBy("modality").agg(F.count("*").alias("pairs"))
    vocabulary_size = counts.agg(F.count_distinct("charge_code")).scalar()
    # A resource's lines are highly correlated, so the score is divided by sqrt(charge_lines) to limit overconfidence.
    log_likelihood = (
        f"zeroifnull(evidence) - charge_lines * ln(pairs / {_SMOOTHING}D + vocabulary)"
    )
    scores = (
        labelled.groupBy("resource_code", "known_modality")
        .agg(F.sum("lines").alias("charge_lines"), F.count("*").alias("codes"))
        .withColumns(
            {
                "choices": modalities.agg(F.collect_list(F.struct("*"))).scalar(),
                "vocabulary": vocabulary_size,
            }
        )
        .select("*", F.inline_outer("choices"))
        .withColumn("pairs", F.expr(f"pairs - {is_own_label} * codes"))
        .join(evidence, ["resource_code", "modality"], "left")
        .withColumn(
            "score",
            F.expr(
                f"if(pairs > 0, round(({log_likelihood}) / sqrt(charge_lines), 9), NULL)"
            ),
        )
        .withColumn("best", F.max("score").over(Window.partitionBy("resource_code")))
    )
    return scores.groupBy("resource_code", "charge_lines", "known_modality").agg(
        F.expr("min(if(score = best, modality, NULL))").alias("suggested_modality"),
        F.expr("zeroifnull(1 / sum(exp(score - best)))").alias("confidence"),
    )
