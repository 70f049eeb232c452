"""Tests for CLI commands not covered by other test modules."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chargetally.cli.catalogue import REPORTS, STREAMS, TABLES
from chargetally.cli.commands import main
from chargetally.sinks.history import HistoryTable
from chargetally.sinks.tables import read_latest_snapshot
from chargetally.streaming.alerts import ResourceSessionJob
from tests.builders import (
    to_multiset,
    exam,
    read_text_files,
    make_upload_row,
    write_tables,
)
from tests.odd_tables import CHARGE_HEADER


@pytest.fixture
def command(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in",
        charge_detail=[exam("100")],
        upload_history=[make_upload_row(feed="cdm")] * 2,
    )
    return lambda *args: main([*args, f"--tables={tables_dir}", f"--out={tmp_path}"])


def test_history_init_repair_export_and_import(spark, command, tmp_path, capsys):
    command("init-history")
    command("repair")
    command("export", "--feed=cdm")

    expected_line = '"P001","H001","D1","01/03/2022","01/03/2022","100",1,"0"\n'
    assert read_text_files(tmp_path / "uploads") == {
        "feed=cdm/batch_id=JAN2022/cdm_JAN2022.csv": expected_line
    }
    main(["import-uploads", f"{tmp_path}/uploads", f"--out={tmp_path}/copy"])
    assert to_multiset(
        HistoryTable(spark, f"{tmp_path}/copy/history").read()
    ) == to_multiset(HistoryTable(spark, f"{tmp_path}/history").read())
    with pytest.raises(SystemExit, match="2"):
        command("init-history")
    assert "already a history" in capsys.readouterr().err


def test_backfill_reads_feeds_from_settings_file(spark, command, tmp_path):
    (tmp_path / "feeds.toml").write_text('[direct]\npartner = "000123"\n')

    command("backfill", f"--settings={tmp_path}/feeds.toml")

    assert to_multiset(
        HistoryTable(spark, f"{tmp_path}/history").read().select("partner", "cpt")
    ) == to_multiset([("000123", "100")])


def test_tables_and_streams_are_written_to_output_directory(spark, command, tmp_path):
    command("store", "charge-lines")
    command("stream", "resource-spells")

    assert spark.read.parquet(f"{tmp_path}/tables/charge_lines").count() == 1
    assert (
        ResourceSessionJob(spark, f"{tmp_path}/streams/resource-spells")
        .result()
        .count()
        == 1
    )


def test_every_report_produces_rows(spark, odd_tables, tmp_path):
    def run_report(name):
        main(
            [
                "report",
                name,
                "--batch=JAN2022",
                f"--tables={odd_tables}",
                f"--out={tmp_path}",
            ]
        )
        return (
            name
            if read_latest_snapshot(spark, f"{tmp_path}/reports/{name}").isEmpty()
            else None
        )

    with ThreadPoolExecutor(6) as pool:
        assert not list(filter(None, pool.map(run_report, REPORTS)))


def test_every_table_and_stream_writes_parquet_files(spark, odd_tables, tmp_path):
    def writes_parquet(args):
        output_dir = tmp_path / args[1]
        options = [f"--tables={odd_tables}", f"--out={output_dir}", "--feed=direct"]
        if args[1] == "daily-volumes":
            main(["run", *options])
        main([*args, *options])
        return any(
            (output_dir / ("tables" if args[0] == "store" else "streams")).rglob(
                "*.parquet"
            )
        )

    with ThreadPoolExecutor(6) as pool:
        assert all(
            pool.map(
                writes_parquet,
                [("store", name) for name in TABLES]
                + [("stream", name) for name in STREAMS],
            )
        )


def test_report_combines_csv_extracts_from_multiple_feeds(spark, tmp_path):
    (tmp_path / "JAN2022.csv").write_text(f"{CHARGE_HEADER}\n,,,2022-01-03,,,,,,100")
    input_args = [
        f"--input={feed}.charge_detail={tmp_path}/JAN2022.csv"
        for feed in ("direct", "cdm")
    ]

    main(["report", "late_charge_lag", *input_args, f"--out={tmp_path}"])

    report_df = read_latest_snapshot(spark, f"{tmp_path}/reports/late_charge_lag")
    assert to_multiset(
        report_df.select("feed", "lag_months", "charge_lines")
    ) == to_multiset([("direct", 0, 1), ("cdm", 0, 1)])


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["run", "--feed=west"], "unknown feeds: west"),
        (["run", "--input=charges=x.csv"], "unknown inputs: charges"),
        (["run", "--input=pat_map=nowhere.parquet"], "nowhere.parquet"),
        (["sites", "--feed=direct"], "not site-wide"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, capsys, words, message):
    with pytest.raises(SystemExit, match="2"):
        command(*words)

    assert message in capsys.readouterr().err
