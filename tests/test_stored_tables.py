"""Test the history and merged tables for order independence, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F

from chargetally.jobs.exams import (
    estimate_distinct_patients,
    store_charge_lines,
    upsert_exams,
)
from chargetally.jobs.history import (
    check_uploads,
    upsert_daily_volumes,
    repair_duplicate_loads,
)
from chargetally.queries.extracts import LATEST_VERSIONS_SQL
from chargetally.queries.history import DAILY_VOLUMES_SQL
from chargetally.schemas import InputError
from chargetally.sinks.history import HistoryTable
from chargetally.sinks.tables import (
    PartitionedTable,
    read_latest_snapshot,
    save_snapshot,
)
from chargetally.sources.inputs import Inputs
from tests.builders import to_multiset, exam, make_dataframe, run_sql, make_upload_row
from tests.odd_tables import DELIVERY_TIMES

OVERLAPPING_PARTS = ("batch_id >= 'JAN2022'", "batch_id <= 'JAN2022'")


def uploads(spark, *rows):
    return make_dataframe(spark, "upload_history", rows)


def with_failing_column(df):
    return df.withColumn("volume", F.raise_error("made to fail").cast("long"))


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, str(tmp_path / "history"))


def test_history_round_trips_edge_case_values_and_batch_ids(spark, history):
    dep_ids = (None, "", "NA")
    batch_ids = ("01", "", " a/b=%41")
    df = uploads(
        spark,
        *(
            make_upload_row(dep_id=dep_id, batch_id=batch_id)
            for dep_id in dep_ids
            for batch_id in batch_ids
        ),
    )

    history.create(df)

    assert to_multiset(history.read()) == to_multiset(df)
    assert history.read("direct", "01").count() == len(dep_ids)
    with pytest.raises(FileExistsError):
        history.create(df)


def test_create_can_be_retried_after_partial_write(spark, history, monkeypatch):
    uploads_df = uploads(spark, make_upload_row(), make_upload_row(feed="cdm"))
    original_replace = PartitionedTable.replace

    def write_partial_and_fail(self, df):
        original_replace(self, df.filter("feed = 'cdm'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", write_partial_and_fail)
        history.create(uploads_df)
    history.create(uploads_df)

    assert to_multiset(history.read()) == to_multiset(uploads_df)


def test_table_path_is_not_treated_as_glob_pattern(spark, tmp_path):
    history = HistoryTable(spark, f"{tmp_path}/site [1] {{new}}")

    history.create(uploads(spark, make_upload_row()))

    assert history.exists() and history.read().count() == 1


def test_reading_one_batch_prunes_other_partitions(spark, history, tmp_path):
    history.create(
        uploads(spark, make_upload_row(), make_upload_row(batch_id="FEB2022"))
    )
    (tmp_path / "history/feed=direct/batch_id=FEB2022/damaged.parquet").write_text(
        "deliberately not Parquet"
    )

    assert len(history.read("direct", "JAN2022").collect()) == 1
    assert (
        len(history.table.partitions_of(uploads(spark, make_upload_row())).collect())
        == 1
    )


def test_rejected_or_failed_append_leaves_history_unchanged(spark, history):
    df = uploads(spark, make_upload_row())
    history.create(df)

    for wrong_schema_df in (
        df.drop("budget"),
        df.withColumn("mrn", F.lit("0007")),
        df.withColumn("volume", F.lit("1")),
    ):
        with pytest.raises(InputError):
            history.append(wrong_schema_df)
    with pytest.raises(Exception, match="made to fail"):
        history.append(df.union(with_failing_column(df)))

    assert to_multiset(history.read()) == to_multiset(df)


def test_repair_keeps_legitimate_duplicates_and_skips_clean_batches(
    spark, history, tmp_path
):
    upload_rows = [make_upload_row("a")] * 2 + [make_upload_row("b", dep_id=None)] * 3
    clean_rows = [make_upload_row(batch_id="FEB2022")]
    history.create(uploads(spark, *upload_rows * 6, *clean_rows))
    clean_files = set((tmp_path / "history/feed=direct/batch_id=FEB2022").iterdir())

    first_report = repair_duplicate_loads(history, str(tmp_path))
    second_report = repair_duplicate_loads(history, str(tmp_path))

    assert to_multiset(first_report.select("batch_id", "loads")) == to_multiset(
        [("JAN2022", 6), ("FEB2022", 1)]
    )
    assert to_multiset(second_report.select("loads")) == to_multiset([(1,), (1,)])
    assert to_multiset(history.read()) == to_multiset(
        uploads(spark, *upload_rows, *clean_rows)
    )
    assert (
        set((tmp_path / "history/feed=direct/batch_id=FEB2022").iterdir())
        == clean_files
    )


def test_invalid_rows_are_stored_with_validation_flags(spark, tmp_path):
    check_uploads(
        uploads(spark, make_upload_row(), make_upload_row("a b", dep_id=None)),
        str(tmp_path),
    )

    invalid_df = read_latest_snapshot(spark, f"{tmp_path}/failing_rows")
    assert to_multiset(
        invalid_df.select("cpt", "no_department", "bad_dates", "bad_codes")
    ) == to_multiset([("a b", True, False, True)])


def test_read_latest_snapshot_ignores_failed_write(spark, tmp_path):
    df = uploads(spark, make_upload_row())
    save_snapshot(df, str(tmp_path))

    with pytest.raises(Exception, match="made to fail"):
        save_snapshot(with_failing_column(df.repartition(1)), str(tmp_path))

    assert to_multiset(read_latest_snapshot(spark, str(tmp_path))) == to_multiset(df)


def test_merge_applies_change_exactly_once_after_corrupt_write(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(
        spark, str(tmp_path), {"feed": "string", "volume": "bigint"}, ("feed",)
    )
    original_replace = PartitionedTable.replace

    def sum_volumes(existing_df, changes_df):
        return (
            existing_df.union(changes_df)
            .groupBy("feed")
            .agg(F.sum("volume").alias("volume"))
        )

    def merge_volume(change_id, volume):
        changes_df = uploads(spark, make_upload_row(volume=volume)).select(
            "feed", "volume"
        )
        table.merge(changes_df, sum_volumes, change_id)

    def corrupt_and_fail(self, df, clustered=False):
        original_replace(self, df.withColumn("volume", F.col("volume") * 1000))
        raise InterruptedError

    for change_id, volume in (("first", 1), ("second", 10)):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, "replace", corrupt_and_fail)
            merge_volume(change_id, volume)
        merge_volume(change_id, volume)
        merge_volume(change_id, volume)

    assert to_multiset(table.read()) == to_multiset([("direct", 11)])


def test_daily_volume_upsert_is_order_independent_and_idempotent(
    spark, odd_tables, tmp_path
):
    history_df = Inputs.in_folder(spark, odd_tables)["upload_history"]

    for predicate in OVERLAPPING_PARTS:
        daily_df = upsert_daily_volumes(history_df.filter(predicate), str(tmp_path))

    assert to_multiset(daily_df) == to_multiset(run_sql(odd_tables, DAILY_VOLUMES_SQL))


def test_restated_batch_retracts_volumes_for_removed_days(spark, tmp_path):
    initial_df = uploads(
        spark,
        make_upload_row(day="12/31/2021"),
        make_upload_row(),
        make_upload_row(batch_id="FEB2022"),
    )
    upsert_daily_volumes(initial_df, str(tmp_path))

    daily_df = upsert_daily_volumes(
        uploads(spark, make_upload_row(volume=5), make_upload_row(volume=7, day="//")),
        str(tmp_path),
    )

    assert to_multiset(
        daily_df.selectExpr("string(service_day)", "volume", "batches")
    ) == to_multiset([("2022-01-03", 6, 2)])
    assert to_multiset(
        read_latest_snapshot(spark, f"{tmp_path}/rows_without_day").select("volume")
    ) == to_multiset([(7,)])


def test_exam_upsert_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    exams = Inputs.in_folder(spark, odd_tables)["charge_detail"]

    for predicate in OVERLAPPING_PARTS:
        latest_df = upsert_exams(exams.filter(predicate), str(tmp_path))

    assert to_multiset(latest_df) == to_multiset(
        run_sql(odd_tables, LATEST_VERSIONS_SQL)
    )
    assert set(
        to_multiset(
            read_latest_snapshot(spark, f"{tmp_path}/rows_without_acc").select("acc")
        )
    ) == {("",), (None,)}


def test_initial_load_shuffles_each_exam_once_to_deduplicate_and_once_to_write(
    spark, tmp_path, shuffled_by_writes
):
    exams = make_dataframe(
        spark,
        "charge_detail",
        [exam("a", acc=f"A{n}", batch_id=f"B{n % 3}") for n in range(300)],
    )

    assert upsert_exams(exams, str(tmp_path)).count() == 300
    assert sum(shuffled_by_writes) == 2 * 300


def test_exam_upsert_handles_inserts_updates_duplicates_and_nulls(spark, tmp_path):
    early, middle, late = DELIVERY_TIMES[:3]
    first_delivery = [
        exam("a", acc=acc, received_at=middle) for acc in ("A1", "A1", "A2", "A3")
    ]
    first_delivery.append(
        exam("a", acc="A4", batch_id=None, feed="cdm", received_at=None)
    )
    second_delivery = [
        exam(acc=" A1", batch_id="FEB2022", received_at=late),
        exam("old", acc="A2", received_at=early),
        exam("z", acc="A5", exam_date=None, received_at=late),
        *[exam("b", acc="A5", received_at=late)] * 2,
        exam("c", acc=None),
    ]

    for delivery in ([], first_delivery, second_delivery, []):
        latest_df = upsert_exams(
            make_dataframe(spark, "charge_detail", delivery), str(tmp_path)
        )

    assert to_multiset(
        latest_df.select("acc", "batch_id", "charges", "received_at", "first_received")
    ) == to_multiset(
        [
            ("A1", "FEB2022", "", late, middle),
            ("A2", "JAN2022", "a", middle, early),
            ("A3", "JAN2022", "a", middle, middle),
            ("A4", None, "a", None, None),
            ("A5", "JAN2022", "b", late, late),
        ]
    )


def test_charge_lines_are_overwritten_by_batch(spark, tmp_path):
    store_charge_lines(
        make_dataframe(
            spark, "charge_detail", [exam("a"), exam("b", batch_id="FEB2022")]
        ),
        str(tmp_path),
    )

    lines = store_charge_lines(
        make_dataframe(spark, "charge_detail", [exam("", "c")]), str(tmp_path)
    )

    assert to_multiset(
        lines.select("batch_id", "slot_no", "charge_code")
    ) == to_multiset([("JAN2022", 2, "c"), ("FEB2022", 1, "b")])


def test_patient_estimate_merges_new_month_with_stored_sketches(spark, tmp_path):
    estimate_distinct_patients(
        make_dataframe(
            spark, "charge_detail", [exam(mrn="1"), exam(mrn="01"), exam(mrn="00")]
        ),
        str(tmp_path),
    )

    february_exams = [exam(mrn=mrn, batch_id="FEB2022") for mrn in (" 1", "2", None)]
    counts = estimate_distinct_patients(
        make_dataframe(spark, "charge_detail", february_exams), str(tmp_path)
    )

    assert to_multiset(
        counts.filter("feed IS NULL AND batch_id IS NULL")
    ) == to_multiset([(None, None, 4, 3)])
