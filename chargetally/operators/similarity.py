"""Cosine similarity search that avoids an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.operators.lookups import look_up


def build_tfidf_vectors(features: DataFrame) -> DataFrame:
    """Build L2-normalized TF-IDF vectors from rows of `item`, `feature` and `strength`.

    In the result, `weight` is the vector component and `items` is the feature's document frequency.
    """
    item_count = features.agg(F.count_distinct("item")).scalar()
    doc_frequencies = features.groupBy("feature").agg(F.count("*").alias("items"))
    idf = F.log1p(item_count / F.col("items"))
    weighted = look_up(features, doc_frequencies, ["feature"]).withColumn(
        "weight", F.col("strength") * idf
    )
    norms = weighted.groupBy("item").agg(
        F.expr("sqrt(sum(weight * weight))").alias("length")
    )
    return weighted.join(norms, "item").selectExpr(
        "item", "feature", "items", "weight / length AS weight"
    )


def find_similar_items(
    queries: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs of query `item` and corpus `match` with a cosine `similarity` of at least `threshold`.

    Both inputs must hold unit vectors. Uses prefix filtering (Bayardo et al., "Scaling Up All Pairs
    Similarity Search", 2007): a query's most frequent features cannot produce a match on their own
    while their norm is below the threshold. Generating candidates from only the remaining features
    therefore loses no matches.
    """
    frequency_window = Window.partitionBy("item").orderBy(F.desc("items"), "feature")
    query_features = queries.withColumn(
        "reach", F.sum(F.expr("weight * weight")).over(frequency_window)
    )
    corpus_features = corpus.selectExpr(
        "item AS match", "feature", "weight AS match_weight"
    )
    candidates = (
        query_features.filter(F.col("reach") >= threshold**2)
        .join(corpus_features, "feature")
        .select("item", "match")
        .distinct()
    )
    return (
        candidates.join(queries, "item")
        .join(corpus_features, ["match", "feature"])
        .groupBy("item", "match")
        .agg(F.expr("round(sum(weight * match_weight), 9)").alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
