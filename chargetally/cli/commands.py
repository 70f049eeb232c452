"""CLI command handlers and argument parsing."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException

from chargetally.cli.catalogue import REPORTS, STREAMS, TABLES
from chargetally.cli.run import Run
from chargetally.jobs import history, publish, sites
from chargetally.plans.feeds import get_file_formats
from chargetally.schemas import InputError
from chargetally.session import build_session
from chargetally.sinks.tables import save_snapshot

# Spark error conditions for a missing input path and for a validation failure while reading an input.
_INPUT_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "USER_RAISED_EXCEPTION")


def _run(run: Run) -> None:
    """Publish every batch in the extracts to the history and to upload files."""
    publish.run_feeds(run.inputs, run.feeds, run.to, run.args.append)


def _close(run: Run) -> None:
    """Publish one period. Idempotent and safe to restart."""
    publish.close_month(run.inputs, run.args.period, run.to, run.feeds)


def _backfill(run: Run) -> None:
    """Publish every batch that the manifest does not list yet."""
    publish.backfill(run.inputs, run.to, run.feeds, run.args.months_per_pass)


def _sites(run: Run) -> None:
    """Run the site-wide feeds for multiple sites from their raw files, using a separate history under sites/."""
    for feed in run.site_feeds:
        sites.run_sites(
            run.files("extract_files"), run.files("workbook_files"), feed, run.sites_to
        )


def _close_sites(run: Run) -> None:
    """Publish one period for every site whose files are complete, and report the blocking file for each other site."""
    extracts = run.files("extract_files")
    workbooks = run.files("workbook_files")
    sites.close_sites(
        extracts, workbooks, run.args.period, run.sites_to, run.site_feeds
    )


def _init_history(run: Run) -> None:
    """Initialize the history from the upload_history input."""
    run.history.create(run.inputs["upload_history"])


def _import_uploads(run: Run) -> None:
    """Import existing upload files into the history."""
    history.import_upload_files(run.args.folder, run.history, run.feeds)


def _export(run: Run) -> None:
    """Re-export all batches in the history, or only the one given by --batch, as upload files."""
    if not run.history.exists():
        raise InputError(f"there is no history in {run.to.history}")
    for feed in run.feeds:
        publish.export_batches(
            run.history.read(),
            get_file_formats(run.described_feeds),
            run.to,
            feed.name,
            run.args.batch,
        )


def _repair(run: Run) -> None:
    """Remove duplicate batch loads from the history."""
    history.repair_duplicate_loads(run.history, run.to.reports)


def _store(run: Run) -> None:
    """Load or merge the inputs into a stored table."""
    TABLES[run.args.name](run)


def _stream(run: Run) -> None:
    """Process the files that have arrived since the last run, once or at an interval."""
    job = STREAMS[run.args.name](run, f"{run.args.out}/streams/{run.args.name}")
    tables = run.inputs.streaming(
        *job.stream_names, files_per_trigger=run.args.files_per_trigger
    )
    job.start(tables, run.args.every).awaitTermination()


def _report(run: Run) -> None:
    """Run an audit, report or model and store its result."""
    save_snapshot(REPORTS[run.args.name](run), f"{run.to.reports}/{run.args.name}")


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError("expected NAME=PATH")
    return name, path


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_option = common_parser.add_argument
    add_option(
        "--out",
        required=True,
        help="folder for the history, upload files, tables and reports",
    )
    add_option(
        "--tables", help="folder of Parquet inputs named like charge_detail.parquet"
    )
    add_option(
        "--input",
        type=_parse_named_path,
        action="append",
        default=[],
        metavar="[FEED.]NAME=PATH",
        help="one input",
    )
    add_option(
        "--site-folders",
        help="folder with one folder of CSV extracts and workbooks per site",
    )
    add_option("--settings", help="TOML file that describes the feeds")
    add_option(
        "--feed", action="append", default=[], help="a feed to run (default: all)"
    )
    add_option(
        "--batch",
        help="the batch of extract files that have no period token in their name",
    )
    add_option(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quoted CSV fields",
    )
    add_option(
        "--outgoing",
        help="folder for the upload files (default: uploads in the output folder)",
    )
    add_option(
        "--stem",
        help="put all upload files directly in that folder, under names that start with this",
    )
    add_option(
        "--crlf", action="store_true", help="end the lines of upload files with CR LF"
    )

    parser = argparse.ArgumentParser(
        prog="chargetally", description="Daily procedure volumes from charge extracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Run], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action, period=None)
        return subparser

    add_command("run", _run).add_argument(
        "--append", action="store_true", help="keep the rows that a batch already has"
    )
    add_command("close", _close).add_argument("period", help="like JAN2022")
    add_command("backfill", _backfill).add_argument(
        "--months-per-pass", type=int, help="record progress this often"
    )
    add_command("sites", _sites)
    add_command("close-sites", _close_sites).add_argument("period", help="like JAN2022")
    add_command("init-history", _init_history)
    add_command("import-uploads", _import_uploads).add_argument(
        "folder", help="one feed's files, or feed=F/batch_id=B/*"
    )
    add_command("export", _export)
    add_command("repair", _repair)
    add_command("store", _store).add_argument("name", choices=TABLES)
    add_command("report", _report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, like '10 minutes'"
    )
    stream_parser.add_argument(
        "--files-per-trigger", type=int, help="the most files in one micro-batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.action(Run(build_session(), args))
    except (InputError, FileExistsError) as input_error:
        parser.exit(2, f"refused: {input_error}\n")
    except PySparkException as error:
        if error.getCondition() not in _INPUT_ERROR_CONDITIONS:
            raise
        parser.exit(2, f"refused: {error.getMessage()}\n")
