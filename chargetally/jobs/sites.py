"""Multi-site jobs over raw site folders. Site is a join key, so a single query plan handles any number of sites."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.functions.text import trim
from chargetally.jobs.publish import PublishResult, validate_period, publish
from chargetally.operators.rows import union_all
from chargetally.plans import sites
from chargetally.plans.feeds import SITE_WIDE_FEEDS, Feed, ModalityFeed
from chargetally.schemas import (
    FIELD_HEADERS,
    MODIFIER_COLUMNS,
    CHARGE_SLOT_COLUMNS,
    InputError,
)
from chargetally.session import run_concurrently
from chargetally.sinks.history import HistoryTable
from chargetally.sinks.tables import read_all_snapshots, save_snapshot
from chargetally.sinks.upload_files import Destination, withdraw
from chargetally.sources import deliveries
from chargetally.sources.workbooks import WORKBOOK_NAMES
from chargetally.workspace import materialize


def runs_from_workbooks(feed: Feed) -> bool:
    """Return whether the feed has lookups and all of them can be loaded from site workbooks."""
    return bool(feed.lookup_names) and set(feed.lookup_names) <= WORKBOOK_NAMES.keys()


class _SiteInputs:
    """A feed's validated workbooks and the selected extracts of sites that have all of them, each parsed once.

    With `match_further_columns`, any other extract field that has a column in a site's modality mapping
    becomes part of the join key.
    """

    def __init__(
        self,
        extracts: DataFrame,
        selected: DataFrame,
        workbooks: DataFrame,
        feed: Feed,
        match_further_columns: bool,
    ):
        if not runs_from_workbooks(feed):
            raise InputError(
                f"feed {feed.name} is not site-wide, so it cannot run from site folders"
            )
        use_extra_keys = match_further_columns and isinstance(feed, ModalityFeed)
        self.feed = (
            replace(feed, modality_keys=("resource_code", "further_key"))
            if use_extra_keys
            else feed
        )
        self._decoded = sites.decode_site_workbooks(
            workbooks, feed.lookup_names, all_columns=use_extra_keys
        )
        self._judged = sites.judged_editions(self._decoded, feed)
        self._editions = materialize(sites.current_editions(self._judged))
        self._equipped = (
            self._editions.groupBy("site")
            .count()
            .filter(F.col("count") == len(feed.lookup_names))
        )

        # A feed applies to a site if the site has ever delivered the lookup specific to this feed type.
        self._sites = self._judged.filter(
            deliveries.base_name() == WORKBOOK_NAMES[feed.lookup_names[0]]
        ).select("site")
        selected = selected.join(self._sites, "site", "left_semi")
        fields = [
            name
            for name in (
                "exam_date",
                *self.feed.placed_by,
                *CHARGE_SLOT_COLUMNS,
                *MODIFIER_COLUMNS,
            )
            if name != "further_key"
        ]
        if use_extra_keys:
            self._scanned = materialize(
                self._scan_with_further_key(extracts, selected, fields)
            )
        else:
            self._scanned = materialize(
                deliveries.scan_files(deliveries.with_text(selected, extracts), fields)
            )

    def _scan_with_further_key(
        self, extracts: DataFrame, selected: DataFrame, fields: Sequence[str]
    ) -> DataFrame:
        mappings = self._judged.join(self._editions, "workbook_id", "left_semi")
        mappings = mappings.filter(
            deliveries.base_name() == WORKBOOK_NAMES["modality_map"]
        )
        selected = selected.join(
            mappings.select("site", sites.further_columns().alias("further")),
            "site",
            "left",
        )
        extra_fields = [name for name in FIELD_HEADERS if name not in fields]
        scanned = deliveries.scan_files(
            deliveries.with_text(selected, extracts), [*fields, *extra_fields]
        )
        join_key = sites.further_key(
            F.col("further"), F.array(*map(trim, FIELD_HEADERS)), "field"
        )
        return scanned.withColumn("further_key", join_key).drop(
            "further", *extra_fields
        )

    def upload(self, blocked: DataFrame | None = None) -> DataFrame:
        """Build the upload rows for every site that has all required lookups and is not in `blocked`."""
        eligible_sites = (
            self._equipped
            if blocked is None
            else self._equipped.join(blocked, "site", "left_anti")
        )
        records = deliveries.accepted_records(self._scanned).join(
            eligible_sites, "site", "left_semi"
        )
        tables = {
            layout.name: records.filter(F.col("kind") == kind)
            for kind, layout in deliveries.KINDS.items()
        }
        tables |= sites.site_lookups(
            self._decoded, self._editions, self.feed.lookup_names
        )
        return self.feed.upload(tables, scope=["site"])

    def findings(self) -> DataFrame:
        """Report rejected extracts and records, workbook issues, and workbooks missing from a site's partial set."""
        issues = self._judged.filter("reason IS NOT NULL").selectExpr(
            "workbook_id AS file_id", "file_path", "reason"
        )
        feed_sites = (
            self._judged.filter(deliveries.base_name() != WORKBOOK_NAMES["pat_map"])
            .select("site")
            .distinct()
        )
        file_names = F.explode(
            F.lit([WORKBOOK_NAMES[name] for name in self.feed.lookup_names])
        )
        required = feed_sites.withColumn("name", file_names).selectExpr(
            "concat(site, '/', name) AS file_path"
        )
        missing = required.join(self._editions, "file_path", "left_anti").withColumn(
            "reason", F.lit("no_usable_edition")
        )
        rejected = deliveries.rejections(self._scanned)
        return rejected.unionByName(issues, allowMissingColumns=True).unionByName(
            missing, allowMissingColumns=True
        )

    def checklist(self, period: str) -> DataFrame:
        """List each `file_path` a site requires for `period` with its `order`, plus `status` and `reason` on failure."""
        file_names = [f"{kind}_{period}.csv" for kind in deliveries.KINDS]
        file_names += [WORKBOOK_NAMES[name] for name in self.feed.lookup_names]
        required = self._sites.distinct().select(
            "site", F.posexplode(F.lit(file_names)).alias("order", "name")
        )
        extracts = self._scanned.filter("record_no = 0").selectExpr(
            "file_path", "reason IS NULL AS accepted", "reason"
        )
        latest_reason = F.max_by(
            "reason", F.struct("received_at", "workbook_id")
        ).alias("reason")
        workbooks = self._judged.groupBy("file_path").agg(
            F.bool_or("accepted").alias("accepted"), latest_reason
        )
        return (
            required.withColumns(
                {
                    "file_path": F.concat_ws("/", "site", "name"),
                    "feed": F.lit(self.feed.name),
                }
            )
            .join(extracts.unionByName(workbooks), "file_path", "left")
            .selectExpr(
                "site",
                "feed",
                "order",
                "file_path",
                "CASE WHEN accepted IS NULL THEN 'missing' WHEN NOT accepted THEN 'rejected' END AS status",
                "CASE WHEN accepted IS NULL THEN 'never_delivered' WHEN NOT accepted THEN reason END AS reason",
            )
        )


def run_sites(
    extract_files: DataFrame,
    workbook_files: DataFrame,
    feed: Feed,
    destination: Destination,
) -> PublishResult:
    """Run a site-wide feed for every site that has all required lookups, using each site's latest files.

    A rejected extract contributes no rows, and there is no fallback to an older delivery. Every site and
    month with an input extract is overwritten with this run's rows and file, or cleared if there are none.
    """
    selected = materialize(deliveries.period_choices(extract_files))
    inputs = _SiteInputs(
        extract_files, selected, workbook_files, feed, match_further_columns=False
    )
    covered = selected.withColumn("feed", F.lit(feed.name))
    published, _ = run_concurrently(
        extract_files.sparkSession,
        lambda: publish(
            inputs.upload(), [feed], destination, scope=["site"], covered=covered
        ),
        lambda: save_snapshot(inputs.findings(), f"{destination.reports}/findings"),
    )
    return published


def close_sites(
    extract_files: DataFrame,
    workbook_files: DataFrame,
    period: str,
    destination: Destination,
    feeds: Sequence[Feed] = SITE_WIDE_FEEDS,
) -> DataFrame:
    """Publish one period for all sites, then save and return the outcome for each site and feed.

    Only the period's extracts are parsed. A site is published only if both extracts and all its workbooks
    are accepted; otherwise its `status` is 'missing' or 'rejected', and `blocking_path` is the first failing
    file. The `refusals` report lists every failing file with a reason. Re-runs are idempotent: the period's
    rows and files end up as they would after a first run, and other periods are unaffected.
    """
    validate_period(period)
    spark = extract_files.sparkSession
    extracts = extract_files.filter(F.col("file_path").endswith(f"_{period}.csv"))
    selected = materialize(deliveries.period_choices(extracts))
    load_inputs = partial(
        _SiteInputs, extracts, selected, workbook_files, match_further_columns=True
    )
    feed_inputs = run_concurrently(
        spark, *(partial(load_inputs, feed) for feed in feeds)
    )
    checks = materialize(union_all(inputs.checklist(period) for inputs in feed_inputs))
    failures = checks.filter("status IS NOT NULL")

    upload = union_all(
        inputs.upload(blocked=failures.filter(F.col("feed") == inputs.feed.name))
        for inputs in feed_inputs
    )
    history = HistoryTable(spark, destination.history, ["site"])
    history.table.recover()
    in_current_batch = (F.col("batch_id") == period) & F.col("feed").isin(
        [feed.name for feed in feeds]
    )
    existing_rows = history.table.read().filter(in_current_batch)
    published, *_ = run_concurrently(
        spark,
        lambda: publish(
            upload, feeds, destination, scope=["site"], covered=existing_rows
        ),
        lambda: save_snapshot(
            failures.drop("order"), f"{destination.reports}/refusals"
        ),
        lambda: save_snapshot(
            union_all(inputs.findings() for inputs in feed_inputs).distinct(),
            f"{destination.reports}/findings",
        ),
    )
    # Earlier runs may have written this period's files with a different filename stem.
    historical_files = read_all_snapshots(
        f"{destination.reports}/files", like=published.files
    ).filter(in_current_batch)
    withdraw(
        historical_files.select("file_name").dropna().distinct(),
        published.files,
        destination,
    )

    first_failure = F.min(
        F.when(F.isnotnull("status"), F.struct("order", "status", "file_path"))
    ).alias("failure")
    totals = published.upload.groupBy("site", "feed").agg(
        F.count("*").alias("rows"), F.sum("volume").alias("volume")
    )
    outcomes = (
        checks.groupBy("site", "feed")
        .agg(first_failure)
        .join(totals, ["site", "feed"], "left")
        .join(published.files, ["site", "feed"], "left")
        .selectExpr(
            "site",
            "feed",
            "coalesce(failure.status, if(rows > 0, 'published', 'empty')) AS status",
            "failure.file_path AS blocking_path",
            "zeroifnull(rows) AS upload_rows",
            "zeroifnull(volume) AS volume",
            "file_name",
        )
    )
    return save_snapshot(outcomes, f"{destination.reports}/outcomes")
