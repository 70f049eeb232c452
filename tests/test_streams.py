"""Test that streaming matches batch results regardless of micro-batch boundaries, row order and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chargetally.plans.feeds import SITE_WIDE_FEEDS
from chargetally.queries import streams
from chargetally.sources.inputs import Inputs
from chargetally.streaming.alerts import OperatingRoomMatchJob, ResourceSessionJob
from chargetally.streaming.counts import FeedCountJob
from chargetally.streaming.intake import FileIngestionJob
from chargetally.streaming.resends import CorrectedVolumes, UniqueRows
from tests import by_hand
from tests.builders import (
    DEFAULT_RECEIVED_AT,
    make_arrow_table,
    to_multiset,
    exam,
    make_dataframe,
    read_rows,
    run_sql,
)
from tests.odd_tables import CHARGE_HEADER, DELIVERY_TIMES

JOBS = {
    "counts": (
        partial(FeedCountJob, feeds=SITE_WIDE_FEEDS),
        streams.SITE_WIDE_COUNTS_SQL,
    ),
    "unique_rows": (UniqueRows, streams.DEDUPLICATED_VOLUMES_SQL),
    "corrected_volumes": (CorrectedVolumes, streams.NET_VOLUMES_SQL),
    "or_matches": (OperatingRoomMatchJob, streams.OPERATING_ROOM_MATCHES_SQL),
    "resource_spells": (ResourceSessionJob, streams.RESOURCE_SESSIONS_SQL),
    "file_intake": (FileIngestionJob, None),
}


def write_input_file(folder, table_name, rows):
    (folder / table_name).mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / table_name / f"{len(list((folder / table_name).iterdir()))}.parquet",
    )


def read_input_streams(job, folder, static_paths=()):
    paths = dict(static_paths) | {name: str(folder / name) for name in job.stream_names}
    return Inputs(job.spark, paths).streaming(*job.stream_names, files_per_trigger=1)


def run_in_pieces(make_job, spark, tables, folder):
    """Stream randomly ordered rows in three micro-batches, fail between the second's write and commit, then restart."""
    job = make_job(spark, str(folder / "job"))
    static_paths = Inputs.in_folder(spark, tables).paths
    for name in job.stream_names:
        rows = read_rows(tables, name)
        random.Random(1).shuffle(rows)
        for file_index in range(3):
            write_input_file(folder, name, rows[file_index::3])

    def store_and_fail(batch_df, epoch, original_store=job.store):
        original_store(batch_df, epoch)
        if epoch == 1:
            raise InterruptedError("made to stop")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="made to stop"):
        job.catch_up(read_input_streams(job, folder, static_paths))
    restarted_job = make_job(spark, job.folder)
    return to_multiset(
        restarted_job.catch_up(
            read_input_streams(restarted_job, folder, static_paths)
        ).drop("raw_date")
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, odd_tables, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                run_in_pieces,
                make_job,
                spark,
                odd_tables,
                tmp_path_factory.mktemp(name),
            )
            for name, (make_job, _) in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_with_out_of_order_input_matches_batch_result(
    name, interrupted_runs, odd_tables
):
    _, query = JOBS[name]
    if query:
        expected = run_sql(odd_tables, query)
    else:
        expected = by_hand.expected_current_counts(
            read_rows(odd_tables, "extract_files")
        )

    assert interrupted_runs[name].result() == to_multiset(expected)


def test_voided_exam_retracts_volume_and_late_stale_version_is_ignored(spark, tmp_path):
    job = CorrectedVolumes(spark, str(tmp_path / "job"))

    for version in (
        exam("a", "a", received_at=DELIVERY_TIMES[0]),
        exam(received_at=DELIVERY_TIMES[2]),
        exam("b", received_at=DELIVERY_TIMES[1]),
    ):
        write_input_file(tmp_path, "charge_detail", [version])
        net_volumes = job.catch_up(read_input_streams(job, tmp_path))

    changes = (
        job.changes.read()
        .filter("charge_code IS NOT NULL")
        .select("epoch", "charge_code", "volume")
    )
    assert to_multiset(changes) == to_multiset([(0, "a", 2), (1, "a", -2)])
    assert net_volumes.isEmpty()


def test_header_only_file_replaces_existing_data_but_rejected_file_does_not(
    spark, tmp_path
):
    job = FileIngestionJob(spark, str(tmp_path / "job"))
    path = "s/charges_JAN2022.csv"

    write_input_file(
        tmp_path,
        "extract_files",
        [
            (1, path, DEFAULT_RECEIVED_AT, f"{CHARGE_HEADER}\n,,,,,,,,,100"),
            (2, path, DEFAULT_RECEIVED_AT, "a,b"),
        ],
    )
    assert to_multiset(job.catch_up(read_input_streams(job, tmp_path))) == to_multiset(
        [("s", "JAN2022", "100", 1, 1)]
    )
    assert to_multiset(
        job.quarantine.read().select("file_id", "reason")
    ) == to_multiset([(2, "bad_width")])

    write_input_file(
        tmp_path, "extract_files", [(3, path, DEFAULT_RECEIVED_AT, CHARGE_HEADER)]
    )
    assert job.catch_up(read_input_streams(job, tmp_path)).isEmpty()


def test_deduplication_distinguishes_patients_without_storing_mrn_or_name(
    spark, tmp_path
):
    job = UniqueRows(spark, str(tmp_path / "job"))
    write_input_file(
        tmp_path,
        "charge_detail",
        [exam(pat_name=name) for name in ("ONE", " ONE", "TWO", "", None)],
    )

    job.catch_up(read_input_streams(job, tmp_path))

    deduplicated_df = spark.read.parquet(job.kept.path)
    assert deduplicated_df.count() == 4
    assert not {"mrn", "pat_name"} & set(deduplicated_df.columns)


def test_large_month_is_deduplicated_in_tasks_of_bounded_size(spark, tmp_path):
    job = UniqueRows(spark, str(tmp_path / "job"), rows_per_task=100)
    rows = [
        exam(acc=f"A{n}", exam_date="2022-01-03" if n % 10 else "") for n in range(1000)
    ]

    for delivery in (
        rows[:700] + rows[:1] * 500,
        [],
        rows[500:] + [rows[0] | {"feed": "cdm"}],
    ):
        write_input_file(tmp_path, "charge_detail", delivery)
    job.catch_up(read_input_streams(job, tmp_path))

    assert to_multiset(job.kept.read().select("feed", "acc")) == to_multiset(
        [("cdm", "A0"), *(("direct", row["acc"]) for row in rows)]
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "job/kept_rows").rglob("*.parquet")
        )
        < 150
    )


def store(job, epoch, rows):
    job.store(
        job.plan({"charge_detail": make_dataframe(job.spark, "charge_detail", rows)}),
        epoch,
    )


def test_charge_lines_are_shuffled_once_and_hot_key_duplicates_are_not_shuffled(
    spark, tmp_path, shuffled_by_writes
):
    job = CorrectedVolumes(spark, str(tmp_path))

    store(
        job,
        0,
        [exam(*"abcdefgh", acc=f"A{n}" if n < 500 else "UNKNOWN") for n in range(5000)],
    )

    assert to_multiset(job.result().select("charge_code", "volume")) == to_multiset(
        (code, 5000) for code in "abcdefgh"
    )
    assert sum(shuffled_by_writes) < 1.2 * 500 * 8


def test_large_bucket_is_split_into_tasks_of_bounded_size(spark, tmp_path):
    job = CorrectedVolumes(spark, str(tmp_path), buckets=1, lines_per_task=500)

    store(job, 0, [exam(str(n), acc=f"A{n}" if n % 3 else None) for n in range(3000)])

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "changes").rglob("*.parquet")
    ]
    assert sum(row_counts) == 3000 and max(row_counts) < 600


@pytest.mark.parametrize(
    "lines_per_task", [1, 30, 1000], ids=["all_hot", "some_hot", "none_hot"]
)
def test_duplicates_ties_and_nulls_produce_same_changes_for_hot_and_regular_keys(
    lines_per_task, spark, tmp_path
):
    job = CorrectedVolumes(spark, str(tmp_path), lines_per_task=lines_per_task)
    old, new = ({"received_at": time} for time in DELIVERY_TIMES[:2])
    edge_cases = [
        exam("n", acc=None),
        exam("n", acc=" "),
        exam("t", acc="A2", received_at=None),
        exam("f", feed=None, **old),
    ]
    deliveries = [
        [
            exam("a", "a", **old),
            exam("a", "a", **old),
            exam("a", exam_date=None, **old),
            *edge_cases,
        ],
        [],
        [exam("a", **old), exam("x", received_at=None), *edge_cases],
        [
            exam("a", **old),
            exam("b", **new),
            exam(acc="A2", **old),
            exam("g", feed=None, **new),
        ],
    ]

    for epoch, rows in enumerate(deliveries):
        store(job, epoch, rows)

    assert to_multiset(
        job.changes.read().select("epoch", "charge_code", "volume")
    ) == to_multiset(
        [(0, "a", 4), (0, "a", 1), (0, "n", 2), (0, "t", 1), (0, "f", 1)]
        + [(2, "a", 1), (2, "n", 2), (2, "t", 1), (2, "f", 1)]
        + [
            (3, "a", -5),
            (3, "a", -1),
            (3, "b", 1),
            (3, "t", -2),
            (3, None, 1),
            (3, "f", -2),
            (3, "g", 1),
        ]
    )
    assert to_multiset(job.result().select("charge_code", "volume")) == to_multiset(
        [("b", 1), ("n", 4), ("g", 1)]
    )
