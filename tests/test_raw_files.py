"""Test the raw CSV and workbook jobs against Python reference implementations and handwritten cases."""

from datetime import date

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from chargetally.jobs.publish import Destination
from chargetally.jobs.sites import run_sites
from chargetally.plans.feeds import MODALITY
from chargetally.sinks.history import HistoryTable
from chargetally.sinks.tables import read_latest_snapshot
from chargetally.sources import workbooks
from tests.builders import (
    DEFAULT_RECEIVED_AT,
    RawCellXml,
    to_multiset,
    read_text_files,
    make_dataframe,
    make_workbook,
)
from tests.odd_tables import CHARGE_HEADER


def make_csv_files(*texts, path="s/or_JAN2022.csv"):
    return [
        {
            "file_id": n,
            "file_path": path,
            "received_at": DEFAULT_RECEIVED_AT,
            "csv_text": text,
        }
        for n, text in enumerate(texts)
    ]


# Synthetic fragments that combine into both valid and malformed CSV.
FRAGMENTS = st.sampled_from(
    [
        ",",
        ",",
        ",",
        '"',
        '""',
        '"a,\n""b"',
        "\n",
        "\r\n",
        "\r",
        "NA",
        " ",
        "aB",
        "é𝄞",
        "\\",
        "\0",
    ]
)


def make_workbooks_df(spark, *contents, path="s/xwalk_cdm.xlsx"):
    return make_dataframe(
        spark,
        "workbook_files",
        [(n, path, DEFAULT_RECEIVED_AT, content) for n, content in enumerate(contents)],
    )


def test_decodes_all_cell_types(spark):
    rich_text = RawCellXml(
        't="inlineStr"><is><r><t>R</t></r><r><t>M_x000D_</t></r><rPh><t>hint</t></rPh></is>'
    )
    formula, error = RawCellXml('t="str"><f>A1</f><v>007</v>'), RawCellXml(
        't="e"><v>#REF!</v>'
    )
    with_cell_refs = make_workbook(
        [],
        ["A", None, "C"],
        [rich_text, 1.5, False],
        [],
        [formula, error, " NA\t"],
        [None] * 27 + ["far"],
    )
    without_cell_refs = make_workbook(
        sheet_data="<row><c><v>1</v></c></row><row><c/><c><v>2</v></c></row>"
    )

    cells = workbooks.explode_text_cells(
        workbooks.decode_workbooks(
            make_workbooks_df(spark, with_cell_refs, without_cell_refs)
        )
    )

    assert to_multiset(cells) == to_multiset(
        [
            (0, 3, 1, "A", "RM"),
            (0, 3, 2, None, "1.5"),
            (0, 3, 3, "C", "FALSE"),
            (0, 5, 1, "A", "007"),
            (0, 5, 3, "C", "NA"),
            (0, 6, 28, None, "far"),
            (1, 2, 2, None, "2"),
        ]
    )


def test_crosswalk_columns_resolve_to_leftmost_exact_header_match(spark):
    content = make_workbook(
        ["Updated", "Weight", "Weight", "active", "DepID"],
        [44501.9, None, 2, True, 10],
        ["44501", "-.5"],
        ["2022-02-28", True],
    )

    parsed_df = workbooks.parse_crosswalks(
        workbooks.decode_workbooks(make_workbooks_df(spark, content))
    )

    assert to_multiset(parsed_df.drop("workbook_id")) == to_multiset(
        [
            (2, None, "10", None, None, date(2021, 11, 1), 0),
            (3, None, None, -0.5, None, None, 1),
            (4, None, None, None, None, date(2022, 2, 28), 1),
        ]
    )


def test_rerunning_one_site_leaves_other_sites_unchanged(spark, tmp_path):
    lookups = {
        "modality_map": make_workbook(["Resource", "Modality"], ["CT1", "CT"]),
        "pat_map": make_workbook(["Code", "IP or OP"], ["I"]),
        "xwalk_modality": make_workbook(["Identifier", "DepID"], ["RM-CT-NA", "M1"]),
    }
    files = [
        (f"{site}/{name}.xlsx", content)
        for site in "ab"
        for name, content in lookups.items()
    ]
    files += [
        ("c/modality_map.xlsx", lookups["modality_map"]),
        ("d/pat_map.xlsx", make_workbook(["Code", "IP or OP"])),
    ]
    files += [
        (f"{site}/pat_map.xlsx", make_workbook(["Code"], ["I", "IP"])) for site in "ab"
    ]
    workbook_rows = [
        (n, path, DEFAULT_RECEIVED_AT, content)
        for n, (path, content) in enumerate(files)
    ]
    workbook_files = make_dataframe(spark, "workbook_files", workbook_rows)
    destination = Destination.under(str(tmp_path))

    def publish_sites(**codes_by_site):
        csv_prefix = f"{CHARGE_HEADER}\n0007,MADE UP,A1,2022-01-03,RM,CT1,I,ED,10,"
        rows = [
            (
                ord(site),
                f"{site}/charges_JAN2022.csv",
                DEFAULT_RECEIVED_AT,
                csv_prefix + code,
            )
            for site, code in codes_by_site.items()
        ]
        rows.append((1, "a/or_JAN2022.csv", DEFAULT_RECEIVED_AT, ""))
        run_sites(
            make_dataframe(spark, "extract_files", rows),
            workbook_files,
            MODALITY,
            destination,
        )

    publish_sites(a="100", b="200")
    publish_sites(a="300")

    assert to_multiset(
        HistoryTable(spark, destination.history, ["site"]).read().select("site", "cpt")
    ) == to_multiset([("a", "300"), ("b", "200")])
    assert read_text_files(destination.uploads) == {
        f"feed=modality/site={site}/batch_id=JAN2022/modality_{site}_JAN2022.csv": (
            f'"P001","H001","M1","01/03/2022","01/03/2022","{code}",1,"0"\n'
        )
        for site, code in (("a", "300"), ("b", "200"))
    }
    assert to_multiset(
        read_latest_snapshot(spark, f"{destination.reports}/findings").select(
            "file_path", "reason"
        )
    ) == to_multiset(
        [
            ("a/or_JAN2022.csv", "empty"),
            ("a/pat_map.xlsx", "missing_columns"),
            ("b/pat_map.xlsx", "missing_columns"),
            ("c/pat_map.xlsx", "no_usable_edition"),
            ("c/xwalk_modality.xlsx", "no_usable_edition"),
        ]
    )
