"""Test publishing reruns, failure recovery and the validation that blocks output."""

from dataclasses import replace

import pytest

from chargetally.jobs import publish
from chargetally.jobs.publish import (
    Destination,
    backfill,
    close_month,
    export_batches,
    run_feeds,
)
from chargetally.plans.feeds import DIRECT, PREFIXED, DirectFeed, get_file_formats
from chargetally.schemas import InputError
from chargetally.sinks.history import HistoryTable
from chargetally.sources.inputs import Inputs
from tests.builders import (
    to_multiset,
    exam,
    read_text_files,
    make_dataframe,
    make_upload_row,
)
from tests.odd_tables import CHARGE_HEADER

VAN_FEED = DirectFeed(name="van")


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def to(tmp_path):
    return Destination.under(str(tmp_path / "out"))


def make_extract_inputs(spark, *exams):
    return {"charge_detail": make_dataframe(spark, "charge_detail", exams)}


def read_history(spark, destination):
    return to_multiset(
        HistoryTable(spark, destination.history)
        .read()
        .select("feed", "batch_id", "cpt")
    )


def fail_before_writing_files(monkeypatch, passes=0):
    """Inject one failure between the history write and the file export, after `passes` successful passes."""
    original_write = publish.write_upload_files
    calls = []

    def write_or_fail(*args):
        calls.append(args)
        if len(calls) == passes + 1:
            raise SimulatedFailure
        original_write(*args)

    monkeypatch.setattr(publish, "write_upload_files", write_or_fail)


def test_rerun_overwrites_only_its_batches_and_leaves_no_stale_files(spark, to, caplog):
    initial_exams = [
        exam("100", batch_id=batch_id) for batch_id in ("JAN2022", "FEB2022", "MAR2022")
    ]
    rerun_exams = [
        exam("200", exam_date="2022-01-05"),
        exam("300", batch_id="FEB2022", exam_date="soon"),
    ]

    run_feeds(make_extract_inputs(spark, *initial_exams), [DIRECT], to)
    result = run_feeds(make_extract_inputs(spark, *rerun_exams), [DIRECT], to)

    assert read_history(spark, to) == to_multiset(
        [
            ("direct", "JAN2022", "200"),
            ("direct", "FEB2022", "300"),
            ("direct", "MAR2022", "100"),
        ]
    )
    files = read_text_files(to.uploads)
    assert sorted(files) == [
        "feed=direct/batch_id=JAN2022/direct_05JAN2022 to 05JAN2022.csv",
        "feed=direct/batch_id=MAR2022/direct_03JAN2022 to 03JAN2022.csv",
    ]
    assert len(read_text_files(to.aside)) == 2
    assert to_multiset(
        result.files.filter("file_name IS NULL").select("batch_id", "bad_dates")
    ) == to_multiset([("FEB2022", 1)])
    assert "no file for 1 batches" in caplog.text
    assert not any(
        "0007" in text or "MADE" in text for text in [*files.values(), caplog.text]
    )


def test_append_adds_rows_to_existing_batch(spark, to):
    HistoryTable(spark, to.history).create(
        make_dataframe(spark, "upload_history", [make_upload_row("old")])
    )

    run_feeds(make_extract_inputs(spark, exam("new")), [DIRECT], to, append=True)

    assert read_history(spark, to) == to_multiset(
        [("direct", "JAN2022", "old"), ("direct", "JAN2022", "new")]
    )


def test_interrupted_month_close_completes_on_retry(spark, to, monkeypatch):
    history_rows = [
        make_upload_row("old"),
        make_upload_row("old", batch_id="DEC2021"),
        make_upload_row("old", feed="van"),
    ]
    tables = make_extract_inputs(spark, exam("100"), exam("200", batch_id="FEB2022"))
    arguments = (
        tables,
        "JAN2022",
        to,
        [DIRECT, VAN_FEED],
        make_dataframe(spark, "upload_history", history_rows),
    )
    fail_before_writing_files(monkeypatch)

    with pytest.raises(SimulatedFailure):
        close_month(*arguments)
    assert read_text_files(to.uploads) == {}
    result = close_month(*arguments)

    assert read_history(spark, to) == to_multiset(
        [
            ("direct", "JAN2022", "100"),
            ("direct", "DEC2021", "old"),
            ("van", "JAN2022", "old"),
        ]
    )
    assert list(read_text_files(to.uploads)) == [
        "feed=direct/batch_id=JAN2022/direct_03JAN2022 to 03JAN2022.csv"
    ]
    assert result.empty_feeds == ("van",)


@pytest.mark.parametrize("months_per_pass", [1, None])
def test_restarted_backfill_publishes_only_incomplete_batches(
    spark, to, monkeypatch, months_per_pass
):
    def make_inputs(code):
        return make_extract_inputs(
            spark,
            exam(code, batch_id="APR2022"),
            exam(code, code, batch_id="MAY2022", exam_date=None),
        )

    fail_before_writing_files(monkeypatch, passes=1)
    with pytest.raises(SimulatedFailure):
        backfill(make_inputs("before"), to, [DIRECT], months_per_pass=months_per_pass)
    manifest = backfill(make_inputs("after"), to, [DIRECT])

    expected = to_multiset(
        [
            ("direct", "APR2022", 1, 1, 0, 0, True),
            ("direct", "MAY2022", 1, 2, 0, 0, False),
        ]
    )
    assert to_multiset(manifest) == expected
    assert to_multiset(backfill(make_inputs("again"), to, [DIRECT])) == expected
    assert read_history(spark, to) == to_multiset(
        [("direct", "APR2022", "before"), ("direct", "MAY2022", "after")]
    )


@pytest.mark.parametrize(
    "period", ["jan2022", "JAN22", "JANUARY2022", "JAN2022\n", "XYZ2022", ""]
)
def test_rejects_malformed_period(to, period):
    with pytest.raises(InputError, match="period"):
        close_month({}, period, to)


def test_missing_feed_input_fails_before_any_write(spark, to, tmp_path):
    with pytest.raises(InputError, match="needs the input cdm_narrow"):
        close_month(
            make_extract_inputs(spark, exam("100")),
            "JAN2022",
            to,
            [DIRECT, PREFIXED],
            make_dataframe(spark, "upload_history", []),
        )

    assert not (tmp_path / "out").exists()


def test_extract_shared_by_multiple_feeds_requires_feed_column(spark, to):
    no_feed_df = make_dataframe(spark, "charge_detail", [exam("100")]).drop("feed")

    with pytest.raises(InputError, match="no feed column"):
        run_feeds({"charge_detail": no_feed_df}, [DIRECT, VAN_FEED], to)


@pytest.mark.parametrize("stem", [None, "volumes"])
def test_reexport_produces_same_files_as_fresh_export(spark, tmp_path, stem):
    rerun_destination, fresh_destination = (
        Destination.under(f"{tmp_path}/{name}", stem=stem)
        for name in ("again", "fresh")
    )
    initial_rows = [
        make_upload_row(),
        make_upload_row(batch_id="FEB2022"),
        make_upload_row(feed="closed"),
    ]
    history = make_dataframe(
        spark, "upload_history", [make_upload_row(day="01/05/2022")]
    )
    export_batches(
        make_dataframe(spark, "upload_history", initial_rows),
        get_file_formats(),
        rerun_destination,
    )

    export_batches(history, get_file_formats(), rerun_destination, batch_id="JAN2022")
    assert len(read_text_files(rerun_destination.uploads)) == 3
    export_batches(history, get_file_formats(), rerun_destination, feed="direct")
    assert len(read_text_files(rerun_destination.uploads)) == 2
    for destination in (rerun_destination, fresh_destination):
        export_batches(history, get_file_formats(), destination)

    name = "volumes_direct_JAN2022" if stem else "feed=direct/batch_id=JAN2022/direct"
    assert read_text_files(rerun_destination.uploads) == read_text_files(
        fresh_destination.uploads
    )
    assert list(read_text_files(rerun_destination.uploads)) == [
        f"{name}_05JAN2022 to 05JAN2022.csv"
    ]
    assert len(read_text_files(rerun_destination.aside)) == 3


def make_record(name="DOE JANE", last_modifier=""):
    """Return a CSV charge record for a synthetic patient."""
    return f"7654321,{name},A1,2022-01-03,RM,CT1,I,ED,10,100,,,,,,,,,,,{last_modifier}"


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "damaged",
    [
        [make_record(last_modifier='"26'), make_record(), make_record()],
        [
            make_record('"A'),
            make_record(),
            make_record(),
            make_record('"B"'),
            make_record(),
        ],
        [make_record(), make_record("DOE, JANE")],
    ],
    ids=["unclosed", "closed_by_another", "too_long"],
)
def test_malformed_extract_fails_with_file_name_before_any_write(
    spark, to, tmp_path, damaged, multi_line
):
    (tmp_path / "van_JAN2022.csv").write_text("\n".join([CHARGE_HEADER, *damaged]))
    inputs = Inputs(
        spark, {"charge_detail": f"{tmp_path}/*.csv"}, multi_line=multi_line
    )

    with pytest.raises(Exception, match="van_JAN2022.csv has") as exc_info:
        close_month(
            inputs,
            "JAN2022",
            to,
            [DIRECT],
            make_dataframe(spark, "upload_history", [make_upload_row()]),
        )

    assert "7654321" not in str(exc_info.value) and "JANE" not in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_unwritable_outgoing_folder_fails_before_history_is_written(
    spark, to, tmp_path
):
    (tmp_path / "taken").write_text("a file, not a folder")
    to = replace(to, uploads=f"{tmp_path}/taken")
    history = make_dataframe(spark, "upload_history", [make_upload_row()])

    with pytest.raises(InputError, match="executors cannot write"):
        close_month(
            make_extract_inputs(spark, exam("100")), "JAN2022", to, [DIRECT], history
        )

    assert not (tmp_path / "out").exists()
