"""Tests for reading and validating inputs and settings. All files are synthetic; some are deliberately malformed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chargetally.cli.settings import parse_feeds
from chargetally.plans.feeds import ChargeMasterFeed, DirectFeed, OperatingRoomConfig
from chargetally.schemas import InputError
from chargetally.sources.inputs import Inputs
from tests.builders import make_arrow_table, to_multiset, exam, make_workbook
from tests.odd_tables import OR_HEADER
from tests.plan_metrics import count_shuffled_rows


def or_exams(spark, tmp_path, csv_files, **options):
    for name, text in csv_files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return Inputs(spark, {"or_exams": f"{tmp_path}/*.csv"}, **options)["or_exams"]


def test_csv_preserves_empty_strings_nulls_whitespace_and_leading_zeros(
    spark, tmp_path
):
    text = f'\ufeff{OR_HEADER}\r\n007," a, ""b"" ",NA,,,,,,\r\n\r\n"NA","",n\\a,,,,,,\r\n#9\r\n'

    exams_df = or_exams(spark, tmp_path, {"or [1]_JAN2022": text})

    assert to_multiset(exams_df.select("mrn", "pat_name", "acc")) == to_multiset(
        [("007", ' a, "b" ', None), (None, "", "n\\a"), ("#9", "", "")]
    )


def test_column_order_and_period_are_resolved_per_file(spark, tmp_path):
    reordered_csv = "Org,resource,DATE,ACC,,MRN,Name,Exam,Exam.Modifier\nQN,,,,,2"
    csv_files = {
        "or_JAN2022": f"{OR_HEADER}\n1,,,,,,RM",
        "or_FEB2022": reordered_csv,
        "undated": reordered_csv,
    }

    exams_df = or_exams(spark, tmp_path, csv_files, batch_id="late")

    assert to_multiset(exams_df.select("batch_id", "mrn", "org")) == to_multiset(
        [("JAN2022", "1", "RM"), ("FEB2022", "2", "QN"), ("late", "2", "QN")]
    )


def test_batch_filter_skips_records_from_other_periods(spark, tmp_path):
    csv_files = {
        "or_JAN2022": f"{OR_HEADER}\n1",
        "or_FEB2022": f"{OR_HEADER}\n2,far,too,many,,,,,,,fields",
    }

    assert to_multiset(
        or_exams(spark, tmp_path, csv_files)
        .filter("batch_id = 'JAN2022'")
        .select("mrn")
    ) == to_multiset([("1",)])


def test_malformed_file_outside_selected_period_is_ignored(spark, tmp_path):
    csv_files = {"or_JAN2022": f"{OR_HEADER}\n1", "x_MAR2019": 'two,"fields'}

    assert to_multiset(
        or_exams(spark, tmp_path, csv_files, period="JAN2022").select("mrn")
    ) == to_multiset([("1",)])
    assert (
        or_exams(spark, tmp_path, csv_files, period="FEB2022").select("mrn").isEmpty()
    )
    with pytest.raises(InputError, match="x_MAR2019.csv"):
        or_exams(spark, tmp_path, csv_files)


def test_multiline_csv_is_parsed_across_input_splits(spark, tmp_path, configure):
    names = ["plain", 'a "b"\n', "\r\n\r\n,", '"\n"', "\n" * 300] * 10
    escaped_names = (name.replace('"', '""') for name in names)
    text = "\r\n".join(
        [
            OR_HEADER,
            *(f'{n},"{name}",,,,,RM,,"{name}"' for n, name in enumerate(escaped_names)),
        ]
    )
    configure("spark.sql.files.maxPartitionBytes", 211)
    configure("spark.sql.files.maxPartitionNum", 8)

    exams_df = or_exams(spark, tmp_path, {"or_JAN2022": text}, multi_line=True)

    assert to_multiset(exams_df.select("mrn", "pat_name", "org")) == to_multiset(
        (str(n), name, "RM") for n, name in enumerate(names)
    )


def test_only_multiline_records_are_shuffled(spark, tmp_path, configure):
    names = ["MADE\nAND, THEN\nUP" if n % 200 == 0 else "MADE, UP" for n in range(1000)]
    text = "\n".join([OR_HEADER, *(f'{n},"{name}"' for n, name in enumerate(names))])
    configure("spark.sql.files.maxPartitionBytes", 5000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)

    exams_df = or_exams(spark, tmp_path, {"or_JAN2022": text}, multi_line=True).select(
        "mrn", "pat_name"
    )
    configure("spark.sql.files.maxPartitionBytes", 7000)

    assert sorted((int(mrn), name) for mrn, name in exams_df.collect()) == list(
        enumerate(names)
    )
    assert count_shuffled_rows(exams_df) < 50


def test_quoted_line_breaks_require_multi_line_option(spark, tmp_path):
    csv_files = {"or_JAN2022": f'{OR_HEADER}\n1,"MADE\nUP",A1,,,,RM,,\n\n2,"A,\nB"\n'}

    exams_df = or_exams(spark, tmp_path, csv_files, multi_line=True)

    assert to_multiset(exams_df.select("pat_name", "org")) == to_multiset(
        [("MADE\nUP", "RM"), ("A,\nB", "")]
    )
    with pytest.raises(Exception, match="needs multi_line"):
        or_exams(spark, tmp_path, csv_files).select("org").collect()


def test_record_with_extra_fields_fails_without_leaking_its_contents(spark, tmp_path):
    exams_df = or_exams(
        spark, tmp_path, {"or_JAN2022": f"{OR_HEADER}\n1,SURNAME, GIVEN,A1,,,,RM,,\n"}
    )

    with pytest.raises(
        Exception, match="or_JAN2022.csv has a record with too many fields"
    ) as exc_info:
        exams_df.select("org").collect()
    assert "SURNAME" not in str(exc_info.value)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "no header"),
        (f"{OR_HEADER},More", "10 fields, not 9"),
        (OR_HEADER.replace("Org", "Site"), "headed Org"),
        (OR_HEADER.replace("Tech Note", "date"), "headed Date"),
    ],
)
def test_rejects_invalid_csv_header(spark, tmp_path, text, message):
    with pytest.raises(InputError, match=message):
        or_exams(spark, tmp_path, {"or_JAN2022": text})


@pytest.mark.parametrize(
    ("name", "table", "message"),
    [
        (
            "charge_detail",
            make_arrow_table("charge_detail", [exam()]).drop_columns("visit"),
            "20 fields, not 21",
        ),
        (
            "pat_map",
            pa.table({"code": ["I"], "class": ["IP"]}),
            "lacks the column ip_or_op",
        ),
        (
            "dept_map",
            pa.table({"dept": [10], "dept_name": ["CT"]}),
            "dept is bigint, not string",
        ),
    ],
)
def test_rejects_table_with_mismatched_schema(spark, tmp_path, name, table, message):
    pq.write_table(table, tmp_path / f"{name}.parquet")

    with pytest.raises(InputError, match=message):
        Inputs.in_folder(spark, str(tmp_path)).opened([name])


@pytest.mark.parametrize(
    ("content", "message"),
    [(b"Dept,Name", "readable"), (make_workbook(["Dept", "a", "b"]), "3 fields")],
)
def test_rejects_invalid_workbook(spark, tmp_path, content, message):
    (tmp_path / "departments.xlsx").write_bytes(content)

    with pytest.raises(InputError, match=message):
        Inputs(spark, {"dept_map": f"{tmp_path}/departments.xlsx"}).opened(["dept_map"])


def test_settings_override_feed_defaults():
    toml = """
        [direct]
        dep_id = "007"

        [north]
        kind = "cdm"
        allowed_modifiers = ["26", "TC"]
        operating_room = { org = "NO", dep_id = "OR_N" }
    """

    north_feed = ChargeMasterFeed(
        name="north",
        allowed_modifiers=("26", "TC"),
        operating_room=OperatingRoomConfig("NO", "OR_N"),
    )
    assert parse_feeds(toml) == (DirectFeed(dep_id="007"), north_feed)
    assert north_feed.file_format.last_departments == ("OR_N",)


@pytest.mark.parametrize(
    "toml",
    [
        "[north]",
        "[direct]\nprefix = '1'",
        "[direct]\ndep_id = 7",
        "[cdm]\noperating_room = 'x'",
    ],
)
def test_rejects_invalid_settings(toml):
    with pytest.raises(InputError):
        parse_feeds(toml)
