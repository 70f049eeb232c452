"""Helpers for keying documents and joining operator results back to the input rows.

A document is keyed by `doc_id` and `version`, a hash of its text. Rows with the same key are treated as
one document and get the same result. Different texts that share an id are ordered by version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.operators.lookups import look_up
from chargetally.workspace import materialize

DOCUMENT_KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("version"),
    ]


def normalize_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and a non-null `text`, dropping other columns to avoid name collisions."""
    return docs.select(*_document_key_columns(), text_or_empty().alias("text"))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Normalize and deduplicate documents, dropping null ids. Texts are shuffled only if there are duplicate ids."""
    normalized = normalize_documents(docs).filter("doc_id IS NOT NULL")
    has_duplicate_ids = (
        total(normalized.groupBy("doc_id").count(), F.col("count") - 1) > 0
    )
    return normalized.distinct() if has_duplicate_ids else normalized


def join_results(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join `results`, which has one row per document, to `df`.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return look_up(df, results.hint("shuffle_hash"), DOCUMENT_KEY, how)


def attach_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Apply `join_results` to the caller's DataFrame, nesting its original columns in the `row` struct."""
    return join_results(
        docs.select(F.struct("*").alias("row"), *_document_key_columns()), results, how
    )


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def num_partitions_for(total_size: int, partition_size: int) -> int:
    return max(1, -(-total_size // partition_size))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and let Spark clean up its shuffle files immediately, since they are never read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
