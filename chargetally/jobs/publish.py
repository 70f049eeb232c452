"""End-to-end feed jobs that read extracts and write the history table and upload files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.functions.dates import is_period
from chargetally.operators.lookups import build_key_filter
from chargetally.plans.feeds import ALL_FEEDS, Feed, Tables, get_file_formats, uploads
from chargetally.plans.line_counts import count_lines, build_uploads_from_counts
from chargetally.plans.upload_files import (
    Formats,
    build_file_names,
    with_file_positions,
    build_numbered_lines,
    with_file_name,
)
from chargetally.schemas import BATCH_KEYS, INPUT_SCHEMAS, InputError
from chargetally.session import run_concurrently
from chargetally.sinks.history import HistoryTable
from chargetally.sinks.tables import PartitionedTable, save_snapshot
from chargetally.sinks.upload_files import (
    Destination,
    check_reachable,
    archive_stale_files,
    write_upload_files,
)
from chargetally.workspace import escape_glob, materialize

log = logging.getLogger(__name__)

_DEFAULT_PASSES = 4

MANIFEST_TYPES = {
    "feed": "string",
    "batch_id": "string",
    "upload_rows": "bigint",
    "volume": "bigint",
    "unassigned_volume": "bigint",
    "or_volume": "bigint",
    "file_written": "boolean",
}


@dataclass(frozen=True)
class PublishResult:
    """Result of a publish run: the `upload` rows, one row per batch in `files`, and the feeds that had no rows."""

    upload: DataFrame
    files: DataFrame
    empty_feeds: tuple[str, ...]


def _assign_file_names(
    upload: DataFrame,
    formats: Formats,
    dest: Destination,
    keys: Sequence[str] = BATCH_KEYS,
) -> DataFrame:
    return save_snapshot(
        build_file_names(upload, formats, keys, dest.stem), f"{dest.reports}/files"
    )


def _file_pattern(dest: Destination, feed: str | None) -> str:
    """Return a glob pattern for the upload files of `feed`, or of all feeds if it is None."""
    if dest.stem:
        return escape_glob("_".join(filter(None, (dest.stem, feed)))) + "_*.csv"
    return (
        f"feed={escape_glob(quote_plus(feed, '*')) if feed else '*'}/batch_id=*/*.csv"
    )


def export_batches(
    history: DataFrame,
    formats: Formats,
    dest: Destination,
    feed: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Export every stored batch for which a file name can be derived. Save and return the file report.

    Files of batches that are no longer in the history are archived. Passing `feed` or `batch_id` limits
    the export to that feed or batch and leaves all other files untouched.
    """
    rows = history if feed is None else history.filter(F.col("feed") == feed)
    rows = rows if batch_id is None else rows.filter(F.col("batch_id") == batch_id)
    sorted_rows, file_names = run_concurrently(
        rows.sparkSession,
        lambda: materialize(with_file_positions(rows, formats)),
        lambda: _assign_file_names(rows, formats, dest),
    )
    write_upload_files(sorted_rows, file_names, formats, dest)
    if batch_id is None:
        # In a shared folder, one feed's glob can match another feed's files. List those too so they are not archived.
        current_files = (
            build_file_names(history, formats, stem=dest.stem)
            if feed and dest.stem
            else file_names
        )
        archive_stale_files(current_files, dest, _file_pattern(dest, feed))
    return file_names


def export_lines(rows: DataFrame, formats: Formats, dest: Destination) -> DataFrame:
    """Export all stored batches of the feeds in `formats` to files named by batch ID, and return the files' lines."""
    sorted_rows = materialize(
        with_file_positions(rows.filter(F.col("feed").isin(*formats)), formats)
    )
    file_names = with_file_name(
        sorted_rows.selectExpr(*BATCH_KEYS, "batch_id AS file_label").distinct(),
        stem=dest.stem,
    )
    write_upload_files(sorted_rows, file_names, formats, dest)
    return build_numbered_lines(sorted_rows, formats)


def publish(
    upload: DataFrame,
    feeds: Sequence[Feed],
    dest: Destination,
    scope: Sequence[str] = (),
    append: bool = False,
    covered: DataFrame | None = None,
    earlier_uploads: DataFrame | None = None,
) -> PublishResult:
    """Overwrite the upload's batches in the history, then write their upload files.

    The extracts are read once and access to the upload folder is checked before any output is written.
    The history and the files share a single sort. Each step is idempotent, so a failed run can be
    completed by rerunning it. With `append`, used for supplemental loads to a month, existing history
    rows are kept; such a run is not idempotent and must not be repeated.

    Scoped batches that are listed in `covered` but are now empty have their stored rows and file removed.
    If the history does not exist yet, it is initialized from `earlier_uploads`.
    """
    spark = upload.sparkSession
    formats = get_file_formats(feeds)
    history = HistoryTable(spark, dest.history, scope)
    sorted_rows = materialize(with_file_positions(upload, formats, history.keys))
    check_reachable(spark, dest)
    if earlier_uploads is not None and not history.exists():
        history.create(earlier_uploads)

    rows = sorted_rows.select(*history.columns)
    keys = list(history.keys)
    empty_batches = (
        None
        if covered is None
        else materialize(covered.select(*keys).subtract(rows.select(*keys).distinct()))
    )
    _, files = run_concurrently(
        spark,
        lambda: (
            history.append(rows, clustered=True)
            if append
            else history.replace(rows, True, empty_batches)
        ),
        lambda: _assign_file_names(sorted_rows, formats, dest, keys),
    )
    file_names = (
        files
        if empty_batches is None
        else files.unionByName(empty_batches, allowMissingColumns=True)
    )
    write_upload_files(sorted_rows, file_names, formats, dest, keys)

    skipped_counts = dict(
        files.groupBy("feed").agg(F.count_if(F.isnull("file_name"))).collect()
    )
    for feed in feeds:
        if feed.name not in skipped_counts:
            log.warning(
                "feed %s: the upload is empty, so nothing was published", feed.name
            )
        elif skipped_counts[feed.name]:
            log.warning(
                "feed %s: no file for %d batches with unreadable dates",
                feed.name,
                skipped_counts[feed.name],
            )
    empty_feeds = tuple(feed.name for feed in feeds if feed.name not in skipped_counts)
    return PublishResult(sorted_rows.drop("stretch", "position"), files, empty_feeds)


def _load_feed_inputs(tables: Tables, feeds: Sequence[Feed]) -> dict[str, DataFrame]:
    """Load and validate each feed's inputs, keyed by qualified name, e.g. `direct.charge_detail`."""
    if len({feed.name for feed in feeds}) != len(feeds):
        raise InputError("every feed needs a name of its own")
    inputs, feed_by_input = {}, {}
    for feed in feeds:
        for name in feed.input_names:
            qualified_name = f"{feed.name}.{name}"
            if qualified_name not in tables and name not in tables:
                raise InputError(f"feed {feed.name} needs the input {name}")
            inputs[qualified_name] = feed.table(tables, name)
            lacks_feed = (
                INPUT_SCHEMAS[name].is_extract
                and qualified_name not in tables
                and "feed" not in inputs[qualified_name].columns
            )
            if lacks_feed and feed_by_input.setdefault(name, feed) != feed:
                raise InputError(
                    f"{name} has no feed column, so several feeds would count the same exams"
                )
    return inputs


def run_feeds(
    tables: Tables, feeds: Sequence[Feed], dest: Destination, append: bool = False
) -> PublishResult:
    """Publish every batch in the feeds' extracts."""
    return publish(
        uploads(_load_feed_inputs(tables, feeds), feeds), feeds, dest, append=append
    )


def validate_period(period: str) -> None:
    if not is_period(period):
        raise InputError(
            "the period must be a three-letter month in capitals and a year, like JAN2022"
        )


def close_month(
    tables: Tables,
    period: str,
    dest: Destination,
    feeds: Sequence[Feed] = ALL_FEEDS,
    earlier_uploads: DataFrame | None = None,
) -> PublishResult:
    """Publish one period, e.g. JAN2022. A feed whose upload is empty keeps its existing rows.

    If the history does not exist yet, it is initialized from `earlier_uploads`.
    """
    validate_period(period)
    upload = uploads(_load_feed_inputs(tables, feeds), feeds).filter(
        F.col("batch_id") == period
    )
    return publish(upload, feeds, dest, earlier_uploads=earlier_uploads)


def _manifest_rows(result: PublishResult) -> DataFrame:
    totals = result.upload.groupBy(*BATCH_KEYS).agg(
        F.count("*").alias("upload_rows"),
        F.sum("volume").alias("volume"),
        F.expr("sum(if(dep_id IS NULL, volume, 0))").alias("unassigned_volume"),
        F.expr("sum(if(branch = 'or', volume, 0))").alias("or_volume"),
    )
    return totals.join(
        result.files.select(
            *BATCH_KEYS, F.isnotnull("file_name").alias("file_written")
        ),
        list(BATCH_KEYS),
    )


def backfill(
    tables: Tables,
    dest: Destination,
    feeds: Sequence[Feed] = ALL_FEEDS,
    months_per_pass: int | None = None,
) -> DataFrame:
    """Publish every batch not yet recorded in the manifest, and return the full manifest.

    The extracts are read once for all feeds and months. Counts are then published `months_per_pass` months
    at a time (by default, a quarter of the pending months), and the manifest is updated after each pass.
    """
    inputs = _load_feed_inputs(tables, feeds)
    spark = next(iter(inputs.values())).sparkSession
    manifest = PartitionedTable(
        spark, f"{dest.reports}/manifest", MANIFEST_TYPES, ("feed",)
    )

    is_pending = ~build_key_filter(manifest.read(), BATCH_KEYS)
    upload = build_uploads_from_counts(
        count_lines(tables, feeds, is_pending), inputs, feeds
    )
    pending_rows = materialize(
        upload.filter(is_pending).sortWithinPartitions("batch_id")
    )
    months = sorted(
        month for (month,) in pending_rows.select("batch_id").distinct().collect()
    )
    for batch_ids in batched(
        months, months_per_pass or max(1, -(-len(months) // _DEFAULT_PASSES))
    ):
        manifest.append(
            _manifest_rows(
                publish(
                    pending_rows.filter(F.col("batch_id").isin(*batch_ids)), feeds, dest
                )
            )
        )
    return manifest.read()
