"""Test rerunning the site jobs after new files arrive. All sites and patients are synthetic."""

from dataclasses import replace

import pytest

from chargetally.cli.commands import main
from chargetally.jobs.publish import Destination
from chargetally.jobs.sites import close_sites, run_sites
from chargetally.plans.feeds import CHARGE_MASTER, MODALITY
from chargetally.schemas import CDM_WIDE
from chargetally.sinks.history import HistoryTable
from chargetally.sinks.tables import read_latest_snapshot
from tests.builders import (
    DEFAULT_RECEIVED_AT,
    to_multiset,
    read_text_files,
    make_dataframe,
    make_workbook,
)
from tests.odd_tables import CHARGE_HEADER, OR_HEADER

CHARGES = f"{CHARGE_HEADER}\n0007,MADE UP,A1,2022-01-03, RM,CT1,I,ED,10,100"
WORKBOOKS = {
    "modality_map": make_workbook(["Resource", "Modality"], ["CT1", "CT"]),
    "pat_map": make_workbook(["Code", "IP or OP"], ["I", "IP"]),
    "xwalk_modality": make_workbook(
        ["Identifier", "DepID"], ["RM-CT-IP", "D1"], ["RM-MR-IP", "D2"]
    ),
    "cdm": make_workbook(CDM_WIDE.fields.values(), ["100", "HEAD", "7", "70450"]),
    "dept_map": make_workbook(["Dept", "Dept Name"], ["7", "CT"]),
    "xwalk_cdm": make_workbook(["Identifier", "DepID"], ["RM-7-IP", "D1"]),
}


def make_files_df(spark, table_name, files):
    return make_dataframe(
        spark,
        table_name,
        [
            (n, path, DEFAULT_RECEIVED_AT, content)
            for n, (path, content) in enumerate(files)
        ],
    )


def make_workbooks_df(spark, sites, *newer_files):
    base_files = [
        (f"{site}/{name}.xlsx", content)
        for site in sites
        for name, content in WORKBOOKS.items()
    ]
    return make_files_df(spark, "workbook_files", [*base_files, *newer_files])


def read_published_state(spark, destination):
    return to_multiset(
        HistoryTable(spark, destination.history, ["site"]).read()
    ), read_text_files(destination.uploads)


@pytest.mark.parametrize("feed", [MODALITY, CHARGE_MASTER], ids=lambda feed: feed.name)
def test_newer_rejected_or_empty_extract_retracts_published_batch(
    spark, tmp_path, feed
):
    rerun_destination, fresh_destination = (
        Destination.under(f"{tmp_path}/{name}") for name in ("again", "fresh")
    )
    older_files = [(f"{site}/charges_JAN2022.csv", CHARGES) for site in "abc"] + [
        ("a/charges_FEB2022.csv", CHARGES)
    ]
    newer_files = [
        ("a/charges_FEB2022.csv", 'cut,"off'),
        ("b/charges_JAN2022.csv", CHARGE_HEADER),
    ]
    workbooks_df = make_workbooks_df(spark, "abc")

    run_sites(
        make_files_df(spark, "extract_files", older_files),
        workbooks_df,
        feed,
        rerun_destination,
    )
    for destination in (rerun_destination, fresh_destination):
        run_sites(
            make_files_df(spark, "extract_files", older_files + newer_files),
            workbooks_df,
            feed,
            destination,
        )

    assert read_published_state(spark, rerun_destination) == read_published_state(
        spark, fresh_destination
    )
    assert len(read_text_files(rerun_destination.uploads)) == 2


def test_month_close_rerun_overwrites_that_month_and_preserves_others(spark, tmp_path):
    destination = Destination.under(str(tmp_path), stem="earlier")
    extracts = [
        (f"{site}/{kind}_{period}.csv", text)
        for site, period in (
            ("a", "DEC2021"),
            ("a", "JAN2022"),
            ("b", "JAN2022"),
            ("gone", "JAN2022"),
        )
        for kind, text in (("charges", CHARGES), ("or", OR_HEADER))
    ]
    workbooks_df = make_workbooks_df(spark, ["a", "b", "gone"])
    for period in ("DEC2021", "JAN2022"):
        close_sites(
            make_files_df(spark, "extract_files", extracts),
            workbooks_df,
            period,
            destination,
            [MODALITY],
        )

    extracts += [("a/or_JAN2022.csv", "one,two"), ("b/charges_DEC2021.csv", '"')]
    org_modality_map = make_workbook(
        ["Resource", "Modality", "Note", "ORG"],
        ["CT1", "CT", None, "QN"],
        ["CT1", "MR", "x", "RM"],
    )
    workbooks_df = make_workbooks_df(
        spark, "abc", ("b/modality_map.xlsx", org_modality_map)
    )
    destination = replace(destination, stem="volumes")
    outcomes = close_sites(
        make_files_df(spark, "extract_files", extracts),
        workbooks_df,
        "JAN2022",
        destination,
        [MODALITY],
    )

    assert to_multiset(outcomes.drop("feed")) == to_multiset(
        [
            ("a", "rejected", "a/or_JAN2022.csv", 0, 0, None),
            ("b", "published", None, 1, 1, "volumes_b_modality_JAN2022.csv"),
            ("c", "missing", "c/charges_JAN2022.csv", 0, 0, None),
        ]
    )
    history_df = (
        HistoryTable(spark, destination.history, ["site"])
        .read()
        .select("site", "batch_id", "dep_id")
    )
    assert to_multiset(history_df) == to_multiset(
        [("a", "DEC2021", "D1"), ("b", "JAN2022", "D2")]
    )
    assert sorted(read_text_files(destination.uploads)) == [
        "earlier_a_modality_DEC2021.csv",
        "volumes_b_modality_JAN2022.csv",
    ]
    rejected_df = read_latest_snapshot(spark, f"{destination.reports}/refusals").filter(
        "site = 'a'"
    )
    assert to_multiset(rejected_df.select("file_path", "reason")) == to_multiset(
        [("a/or_JAN2022.csv", "bad_width")]
    )


def test_close_sites_command_writes_to_custom_outgoing_folder(spark, tmp_path):
    site_folder = tmp_path / "folders/north"
    site_folder.mkdir(parents=True)
    for name, content in WORKBOOKS.items():
        (site_folder / f"{name}.xlsx").write_bytes(content)
    for name, text in (
        ("charges_JAN2022", CHARGES),
        ("or_JAN2022", OR_HEADER),
        ("charges_MAR2019", '"'),
    ):
        (site_folder / f"{name}.csv").write_text(text)

    folder_args = [
        f"--site-folders={site_folder.parent}",
        f"--out={tmp_path}/out",
        f"--outgoing={tmp_path}/send",
    ]
    main(["close-sites", "JAN2022", "--stem=ris", *folder_args])

    assert read_text_files(tmp_path / "send") == {
        f"ris_north_{feed}_JAN2022.csv": f'"P001","H001","D1","01/03/2022","01/03/2022","{cpt}",1,"0"\n'
        for feed, cpt in (("modality", "100"), ("cdm", "70450"))
    }
