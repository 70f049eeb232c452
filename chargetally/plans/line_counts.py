"""Single-pass pre-aggregation of the charge extract, shared by multiple feeds and reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.functions.dates import format_upload_date
from chargetally.functions.text import non_empty_values
from chargetally.operators.lines import trim_fields
from chargetally.operators.rows import union_all
from chargetally.plans.feeds import Feed, Tables
from chargetally.schemas import BATCH_KEYS, EXTRACT_FIELDS, CHARGE_SLOT_COLUMNS
from chargetally.workspace import materialize


def _union_feed_exams(tables: Tables, feeds: Sequence[Feed]) -> DataFrame:
    """Union the exams of all feeds, tagged with `feed`. A shared table with a `feed` column is scanned only once."""
    shared_table = (
        tables["charge_detail"]
        if any(f"{feed.name}.charge_detail" not in tables for feed in feeds)
        else None
    )
    shared_feeds = [
        feed
        for feed in feeds
        if f"{feed.name}.charge_detail" not in tables and "feed" in shared_table.columns
    ]
    dfs = (
        [shared_table.filter(F.col("feed").isin([feed.name for feed in shared_feeds]))]
        if shared_feeds
        else []
    )
    for feed in feeds:
        if feed not in shared_feeds:
            dfs.append(
                feed.table(tables, "charge_detail").withColumn("feed", F.lit(feed.name))
            )
    return union_all(df.select(*BATCH_KEYS, *EXTRACT_FIELDS) for df in dfs)


def count_lines(
    tables: Tables, feeds: Sequence[Feed], batches: Column | None = None
) -> DataFrame:
    """Materialize each feed's `exams` and charge `lines` counts, grouped by every column that affects processing.

    The grouping keys are the batch, date, code, suffix, the feed's `placed_by` columns and the `excluded` flag.
    Each exam is counted on its first line, or under a null code if it has no lines. `batches` is an optional
    predicate on feed and batch.
    """

    def build_per_feed_expr(get_expr: Callable[[Feed], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("feed") == feed.name, get_expr(feed)) for feed in feeds)
        )

    def nullify_if_unused(name: str) -> Column:
        feed_names = [
            feed.name for feed in feeds if name in (feed.dated_by, *feed.placed_by)
        ]
        return F.when(F.col("feed").isin(feed_names), F.col(name)).alias(name)

    exams = (
        _union_feed_exams(tables, feeds)
        if batches is None
        else _union_feed_exams(tables, feeds).filter(batches)
    )
    key_columns = dict.fromkeys(
        name for feed in feeds for name in (feed.dated_by, *feed.placed_by)
    )
    lines = (
        trim_fields(exams)
        .withColumn("start_date", format_upload_date("exam_date"))
        .select(
            *BATCH_KEYS,
            *map(nullify_if_unused, key_columns),
            F.isnotnull(build_per_feed_expr(lambda feed: feed.exclusion())).alias(
                "excluded"
            ),
            build_per_feed_expr(lambda feed: feed.suffix()).alias("suffix"),
            non_empty_values(*CHARGE_SLOT_COLUMNS).alias("codes"),
        )
        .select("*", F.posexplode_outer("codes").alias("line", "charge_code"))
    )
    grouped = lines.groupBy(
        *BATCH_KEYS, *key_columns, "excluded", "suffix", "charge_code"
    )
    counts = grouped.agg(
        F.expr("count_if(line IS NULL OR line = 0) AS exams"),
        F.expr("count(line) AS lines"),
    )
    return materialize(counts.sortWithinPartitions("feed"))


def filter_included_lines(counts: DataFrame, feed: Feed) -> DataFrame:
    """Filter the output of `count_lines` to the feed's non-excluded charge lines, ready for its lookup joins."""
    return counts.filter(
        (F.col("feed") == feed.name) & F.expr("lines > 0 AND NOT excluded")
    ).drop("feed")


def build_uploads_from_counts(
    counts: DataFrame, tables: Tables, feeds: Sequence[Feed]
) -> DataFrame:
    volumes_by_feed = {
        feed: filter_included_lines(counts, feed).withColumnRenamed("lines", "volume")
        for feed in feeds
    }
    return union_all(
        feed.upload(tables, counted=volumes_by_feed[feed]) for feed in feeds
    )
