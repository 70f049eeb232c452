"""Tests that incremental loads read and rewrite only the affected partitions."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from chargetally.jobs.exams import store_charge_lines, upsert_exams
from chargetally.jobs.history import upsert_daily_volumes
from chargetally.sinks.history import HistoryTable
from chargetally.streaming.alerts import ResourceSessionJob
from chargetally.streaming.intake import FileIngestionJob
from chargetally.streaming.resends import CorrectedVolumes, UniqueRows
from tests.builders import (
    DEFAULT_RECEIVED_AT,
    to_multiset,
    exam,
    make_dataframe,
    make_upload_row,
)
from tests.odd_tables import CHARGE_HEADER


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def changing_one_partition(directory):
    files_before = list_data_files(directory)
    yield
    assert len({path.parent for path in files_before}) > 3
    assert len({path.parent for path in files_before ^ list_data_files(directory)}) == 1


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_text("deliberately not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def process_micro_batch(job, epoch_id, rows, partitions=1):
    (stream_name,) = job.stream_names
    job.store(
        job.plan(
            {
                stream_name: make_dataframe(job.spark, stream_name, rows).repartition(
                    partitions
                )
            }
        ),
        epoch_id,
    )


def test_correction_reads_one_change_log_bucket_and_rewrites_one_month(spark, tmp_path):
    job = CorrectedVolumes(spark, str(tmp_path))
    for epoch_id in range(6):
        process_micro_batch(
            job,
            epoch_id,
            [
                exam("a", acc=f"A{epoch_id}00{n}", exam_date=f"2022-0{epoch_id + 1}-03")
                for n in range(5)
            ],
        )
    other_epoch_files = [
        path
        for path in list_data_files(job.changes.path)
        if path.parent.name != "epoch=0"
    ]

    with changing_one_partition(job.net.path), changing_one_partition(
        job.changes.path
    ), unreadable(other_epoch_files):
        process_micro_batch(
            job, 6, [exam("b", acc="A0001", received_at=datetime(2022, 9, 1))]
        )

    january_df = job.result().filter("month(service_day) = 1")
    assert to_multiset(january_df.select("charge_code", "volume")) == to_multiset(
        [("a", 4), ("b", 1)]
    )


def test_late_exam_rewrites_one_quarter_and_merges_adjacent_sessions(spark, tmp_path):
    job = ResourceSessionJob(spark, str(tmp_path))
    month_days = [(3, 29), (4, 3), (8, 1), (11, 1)]
    for epoch_id, month_day in enumerate(month_days):
        process_micro_batch(
            job, epoch_id, [exam(received_at=datetime(2022, *month_day))]
        )
    other_quarter_files = [
        path
        for path in list_data_files(job.spells.path)
        if path.parent.name != "quarter=2022Q1"
    ]

    with changing_one_partition(job.spells.path), unreadable(other_quarter_files):
        process_micro_batch(
            job, len(month_days), [exam(received_at=datetime(2022, 3, 31))]
        )

    assert to_multiset(
        job.result().selectExpr("month(first_received)", "exams")
    ) == to_multiset([(3, 3), (8, 1), (11, 1)])


def test_newer_file_rewrites_one_bucket_of_its_month(spark, tmp_path):
    job = FileIngestionJob(spark, str(tmp_path))
    files = [
        (
            n,
            f"s{n % 20}/charges_JAN2022.csv",
            DEFAULT_RECEIVED_AT,
            f"{CHARGE_HEADER}\n,,,,,,,,,{n}",
        )
        for n in range(21)
    ]
    process_micro_batch(job, 0, files[:20])

    with changing_one_partition(job.counts.path):
        process_micro_batch(job, 1, files[20:])

    assert to_multiset(job.result().select("file_id")) == to_multiset(
        (n,) for n in range(1, 21)
    )


def test_writes_one_file_per_month_regardless_of_input_partitioning(spark, tmp_path):
    exams = [
        exam("a", acc=str(n), exam_date=f"2022-0{n % 4 + 1}-03", batch_id=f"B{n % 4}")
        for n in range(80)
    ]
    job = UniqueRows(spark, str(tmp_path / "stream"))

    process_micro_batch(job, 0, exams, partitions=8)
    store_charge_lines(
        make_dataframe(spark, "charge_detail", exams).repartition(8), str(tmp_path)
    )

    assert (
        len(list_data_files(job.kept.path))
        == len(list_data_files(tmp_path / "charge_lines"))
        == 4
    )


def test_single_site_rerun_rewrites_one_history_bucket(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), ["site"])
    upload_df = make_dataframe(
        spark, "upload_history", [make_upload_row(str(n)) for n in range(20)]
    ).selectExpr("*", "cpt AS site")
    history.replace(upload_df)

    with changing_one_partition(tmp_path):
        history.replace(upload_df.filter("site = '7'"))

    assert history.read().count() == 20


def test_corrected_exam_rewrites_its_original_batch_partition(spark, tmp_path):
    exams = [exam("a", acc=str(n), batch_id=f"B{n}") for n in range(5)]
    upsert_exams(make_dataframe(spark, "charge_detail", exams), str(tmp_path))

    with changing_one_partition(tmp_path / "exams"):
        latest_df = upsert_exams(
            make_dataframe(spark, "charge_detail", [exam("b", acc="2", batch_id="B9")]),
            str(tmp_path),
        )

    assert to_multiset(latest_df.select("charges")) == {("a",): 4, ("b",): 1}


def test_restated_batch_reads_only_affected_year_partitions(spark, tmp_path):
    upload_rows = [
        make_upload_row(day=f"01/03/{year}", batch_id=f"JAN{year}")
        for year in range(2018, 2023)
    ]
    upsert_daily_volumes(
        make_dataframe(spark, "upload_history", upload_rows), str(tmp_path)
    )
    other_year_files = [
        path
        for path in list_data_files(tmp_path / "daily_volumes")
        if "2022" not in path.parent.name
    ]

    with changing_one_partition(tmp_path / "daily_volumes"), unreadable(
        other_year_files
    ):
        upsert_daily_volumes(
            make_dataframe(spark, "upload_history", [make_upload_row(volume=5)]),
            str(tmp_path),
        )
