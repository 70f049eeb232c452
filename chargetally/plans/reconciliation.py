"""Reconciliation of charge line counts between the extracts and an upload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.functions.text import literal
from chargetally.operators.rows import union_all
from chargetally.plans.feeds import ALL_FEEDS, Feed, Tables
from chargetally.plans.line_counts import (
    count_lines,
    filter_included_lines,
    build_uploads_from_counts,
)
from chargetally.schemas import BATCH_KEYS

METRICS = (
    "exams",
    "charge_lines",
    "excluded_lines",
    "lost_lines",
    "extra_lines",
    "or_volume",
    "volume",
)


def _to_metric_rows(rows: DataFrame, feed: str, **metric_exprs: str) -> DataFrame:
    """Project rows to their batch keys and metric columns, defaulting unspecified metrics to zero."""
    metric_columns = (
        f"bigint({metric_exprs.get(name, 0)}) AS {name}" for name in METRICS
    )
    return rows.selectExpr(f"{feed} AS feed", "batch_id", *metric_columns)


def _build_feed_metric_rows(counts: DataFrame, tables: Tables, feed: Feed) -> DataFrame:
    """Build a feed's metric rows for lookup matches, join fan-out and operating-room volume.

    Included lines are initially counted as lost, so those remaining after the joins are subtracted from `lost_lines`.
    """
    group_keys = ("batch_id", *feed.placed_by, "charge_code")
    feed_literal = literal(feed.name)
    included = (
        filter_included_lines(counts, feed)
        .groupBy(*group_keys)
        .agg(F.sum("lines").alias("lines"))
    )
    match_counts = (
        feed.place(included.withColumn("suffix", F.lit("")), tables)
        .groupBy(*group_keys, "lines")
        .count()
    )
    metric_dfs = [
        _to_metric_rows(
            match_counts,
            feed_literal,
            lost_lines="-lines",
            extra_lines="lines * (count - 1)",
        )
    ]
    if feed.operating_room:
        metric_dfs.append(
            _to_metric_rows(
                feed.operating_room.counted(feed.table(tables, "or_exams")),
                feed_literal,
                or_volume="1",
            )
        )
    return union_all(metric_dfs)


def reconcile_volumes(
    tables: Tables, upload: DataFrame | None = None, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Reconcile each batch's charge lines with its upload volume, counting excluded, lost and duplicated lines.

    `upload` is the feeds' output for these extracts, such as the history. By default it is rebuilt from the
    same read of the extracts. Evaluating the result fails if a batch's metrics do not add up to its volume.
    """
    counts = count_lines(tables, feeds)
    upload = (
        build_uploads_from_counts(counts, tables, feeds) if upload is None else upload
    )
    line_metrics = {
        "excluded_lines": "if(excluded, lines, 0)",
        "lost_lines": "if(excluded, 0, lines)",
    }
    metric_dfs = [
        _to_metric_rows(
            counts, "feed", exams="exams", charge_lines="lines", **line_metrics
        ),
        *(_build_feed_metric_rows(counts, tables, feed) for feed in feeds),
        _to_metric_rows(upload, "feed", volume="volume"),
    ]
    totals = union_all(metric_dfs).groupBy(*BATCH_KEYS)
    totals = totals.agg(*(F.sum(name).alias(name) for name in METRICS))
    is_balanced = F.expr(
        "volume = charge_lines - excluded_lines - lost_lines + extra_lines + or_volume"
    )
    message = F.format_string(
        "the lines of feed %s, batch %s do not balance with its upload", *BATCH_KEYS
    )
    return totals.filter(F.isnull(F.assert_true(is_balanced, message)))
