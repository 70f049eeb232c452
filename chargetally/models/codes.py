"""Suggest CPT codes for charge codes that feeds drop because they have no CPT mapping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.functions.text import non_empty_values, trim
from chargetally.operators.lines import trim_fields
from chargetally.operators.rows import union_all, top_n_per_group
from chargetally.operators.similarity import find_similar_items, build_tfidf_vectors
from chargetally.plans.feeds import (
    CHARGE_MASTER,
    PREFIXED,
    PrefixedFeed,
    Tables,
    CptLookupFeed,
)
from chargetally.plans.mappings import find_unmapped_codes
from chargetally.schemas import CHARGE_SLOT_COLUMNS
from chargetally.session import run_concurrently
from chargetally.workspace import materialize

# A description identifies the procedure, while co-occurring codes only indicate its category.
_DESCRIPTION_WEIGHT, _COMPANION_WEIGHT = 0.8, 0.2
# Descriptions below this similarity refer to a different view or technique, and therefore a different CPT.
_MIN_SIMILARITY = {"description": 0.85, "companions": 0.5}


def _normalize_code(code: Column | str) -> Column:
    """Strip surrounding whitespace and leading zeros (which spreadsheets drop) from a code."""
    return F.regexp_replace(code, r"\A[\s\p{Z}]*+0*+|[\s\p{Z}]++\z", "")


def _build_catalogue(tables: Tables, prefix_length: int) -> DataFrame:
    """Merge both charge masters into one row per code, with its description and CPT where available.

    Codes in the narrow charge master have a department prefix, which is stripped.
    """
    wide = tables["cdm_wide"].select("charge_code", "charge_desc", "general_cpt4_code")
    narrow = tables["cdm_narrow"].select(
        F.substr(trim("charge_code_out"), F.lit(prefix_length + 1)),
        "charge_desc",
        "optb_cpt4",
    )
    blank = F.lit("")
    return (
        wide.union(narrow)
        .groupBy(_normalize_code("charge_code").alias("item"))
        .agg(
            F.mode(F.nullif(trim("charge_desc"), blank), deterministic=True).alias(
                "charge_desc"
            ),
            F.mode(
                F.nullif(trim("general_cpt4_code"), blank), deterministic=True
            ).alias("cpt"),
        )
        .filter("item != ''")
    )


def _description_features(catalogue: DataFrame) -> DataFrame:
    """Extract word unigrams and bigrams from each description."""
    tokens = catalogue.withColumn(
        "words",
        F.regexp_extract_all(F.upper("charge_desc"), F.lit(r"[^\s\p{Z},;]+"), 0),
    )
    bigrams_sql = (
        "transform(words, (word, n) -> concat_ws(' ', get(words, n - 1), word))"
    )
    return tokens.selectExpr(
        "item",
        f"explode(array_union(words, {bigrams_sql})) AS feature",
        "1D AS strength",
    )


def _cooccurrence_features(exams: DataFrame) -> DataFrame:
    """Build features from the other codes on the same exam (at most seven, given eight charge slots)."""
    code_sets = (
        trim_fields(exams)
        .groupBy(non_empty_values(*CHARGE_SLOT_COLUMNS).alias("codes"))
        .count()
    )
    return (
        code_sets.withColumn(
            "codes",
            F.array_distinct(F.transform("codes", lambda code: _normalize_code(code))),
        )
        .withColumn("item", F.explode("codes"))
        .withColumn("feature", F.expr("explode(array_remove(codes, item))"))
        .groupBy("item", "feature")
        .agg(F.sqrt(F.sum("count")).alias("strength"))
    )


def suggest_cpts(
    tables: Tables, feeds: Sequence[CptLookupFeed] = (PREFIXED, CHARGE_MASTER)
) -> DataFrame:
    """Suggest the CPT of the most similar mapped code for each unmapped code, for a medical coder to confirm.

    `basis` is `same_code` if the code itself is found in the other charge master or after normalization.
    Otherwise `similar_code` matches on `description`, and possibly on `companions`, the codes billed on
    the same exams. Co-occurrence only ranks description matches: on its own it indicates a related
    procedure, not the same one. Codes with no match are returned without a suggestion.
    """
    spark = tables["cdm_wide"].sparkSession
    prefix = next(
        (feed.prefix for feed in feeds if isinstance(feed, PrefixedFeed)),
        PREFIXED.prefix,
    )
    unmapped, catalogue, cooccurrences = run_concurrently(
        spark,
        lambda: materialize(
            find_unmapped_codes(tables, feeds).withColumn(
                "item", _normalize_code("charge_code")
            )
        ),
        lambda: materialize(_build_catalogue(tables, len(prefix))),
        lambda: materialize(_cooccurrence_features(tables["charge_detail"])),
    )
    mapped = catalogue.filter("cpt IS NOT NULL")

    def find_matches(features: DataFrame, basis: str, weight: float) -> DataFrame:
        vectors = materialize(
            build_tfidf_vectors(features)
            .join(mapped.selectExpr("item", "true AS coded"), "item", "left")
            .join(
                unmapped.selectExpr("item", "true AS lost").distinct(), "item", "left"
            )
        )
        matches = find_similar_items(
            vectors.filter("lost AND coded IS NULL"),
            vectors.filter("coded"),
            _MIN_SIMILARITY[basis],
        )
        return matches.selectExpr(
            "item",
            "match",
            f"'{basis}' AS basis",
            f"similarity * {weight}D AS confidence",
        )

    similarity_matches = run_concurrently(
        spark,
        lambda: find_matches(
            _description_features(catalogue), "description", _DESCRIPTION_WEIGHT
        ),
        lambda: find_matches(cooccurrences, "companions", _COMPANION_WEIGHT),
    )
    exact_matches = mapped.selectExpr(
        "item", "item AS match", "'same_code' AS basis", "1D AS confidence"
    )
    candidates = union_all([exact_matches, *similarity_matches])
    scored = candidates.groupBy("item", "match").agg(
        F.array_join(F.sort_array(F.collect_list("basis"), asc=False), "+").alias(
            "basis"
        ),
        F.sum("confidence").alias("confidence"),
    )
    best_matches = top_n_per_group(
        scored.filter("basis != 'companions'"),
        ["item"],
        [F.desc("confidence"), "match"],
        1,
    )
    best_matches = best_matches.join(
        mapped.selectExpr("item AS match", "cpt AS suggested_cpt"), "match"
    )
    return (
        unmapped.join(catalogue, "item", "left")
        .join(best_matches, "item", "left")
        .selectExpr(
            "feed",
            "charge_code",
            "charge_desc",
            "lost_lines",
            "suggested_cpt",
            "basis",
            "match AS similar_code",
            "confidence",
        )
    )
