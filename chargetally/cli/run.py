"""Run context that resolves the shared CLI options into feeds, inputs and output locations."""

import argparse
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chargetally.cli.settings import parse_feeds
from chargetally.jobs.publish import Destination
from chargetally.jobs.sites import runs_from_workbooks
from chargetally.plans.feeds import ALL_FEEDS, Feed
from chargetally.schemas import INPUT_SCHEMAS, InputError
from chargetally.sinks.history import HistoryTable
from chargetally.sources.files import read_site_folders
from chargetally.sources.inputs import Inputs


@dataclass
class Run:
    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def described_feeds(self) -> Sequence[Feed]:
        return (
            parse_feeds(Path(self.args.settings).read_text("utf-8"))
            if self.args.settings
            else ALL_FEEDS
        )

    @cached_property
    def feeds(self) -> list[Feed]:
        feeds_by_name = {feed.name: feed for feed in self.described_feeds}
        if unknown := set(self.args.feed) - feeds_by_name.keys():
            raise InputError(f"unknown feeds: {', '.join(sorted(unknown))}")
        return [feeds_by_name[name] for name in self.args.feed or feeds_by_name]

    @property
    def site_feeds(self) -> list[Feed]:
        return (
            self.feeds
            if self.args.feed
            else list(filter(runs_from_workbooks, self.feeds))
        )

    def feeds_using(self, *input_names: str) -> list[Feed]:
        """Return the selected feeds that read any of `input_names`, or raise `InputError` if there are none."""
        feeds = [
            feed for feed in self.feeds if set(input_names) & set(feed.input_names)
        ]
        if not feeds:
            raise InputError(f"none of the feeds reads {' or '.join(input_names)}")
        return feeds

    @cached_property
    def inputs(self) -> Inputs:
        paths = (
            Inputs.in_folder(self.spark, self.args.tables).paths
            if self.args.tables
            else {}
        )
        single_feed_name = self.feeds[0].name if len(self.feeds) == 1 else None
        paths |= dict(self.args.input)
        return Inputs(
            self.spark,
            paths,
            single_feed_name,
            self.args.batch,
            self.args.multi_line,
            self.args.period,
        )

    @property
    def exams(self) -> DataFrame:
        return self.inputs["charge_detail"]

    @property
    def or_exams(self) -> DataFrame:
        return self.inputs["or_exams"]

    def files(self, name: str) -> DataFrame:
        """Return the delivered-files table `name`, built from `--site-folders` if that option is set."""
        if self.args.site_folders:
            return read_site_folders(
                self.spark,
                self.args.site_folders,
                INPUT_SCHEMAS[name],
                self.args.period or "",
            )
        return self.inputs[name]

    def _destination(self, folder: str) -> Destination:
        dest = Destination.under(
            folder, "\r\n" if self.args.crlf else "\n", self.args.stem
        )
        return replace(dest, uploads=self.args.outgoing or dest.uploads)

    @property
    def to(self) -> Destination:
        return self._destination(self.args.out)

    @property
    def sites_to(self) -> Destination:
        return self._destination(f"{self.args.out}/sites")

    @property
    def tables_folder(self) -> str:
        return f"{self.args.out}/tables"

    @property
    def history(self) -> HistoryTable:
        return HistoryTable(self.spark, self.to.history)

    @property
    def uploaded(self) -> DataFrame:
        """The history table's rows, falling back to the `upload_history` input if the table does not exist."""
        return (
            self.history.read()
            if self.history.exists()
            else self.inputs["upload_history"]
        )
