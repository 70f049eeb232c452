"""End-to-end tests of the four feeds, from CSV files and workbooks to upload files.

Expected outputs were calculated by hand from eight synthetic exams.
"""

import pytest

from chargetally.cli.commands import main
from chargetally.plans.feeds import (
    DIRECT,
    ChargeMasterFeed,
    ModalityFeed,
    OperatingRoomConfig,
    PrefixedFeed,
)
from chargetally.plans.reconciliation import reconcile_volumes
from chargetally.schemas import InputError
from chargetally.sinks.history import HistoryTable
from chargetally.sources.inputs import Inputs
from tests.builders import (
    to_multiset,
    exam,
    read_text_files,
    make_dataframe,
    make_workbook,
)
from tests.odd_tables import CHARGE_HEADER, OR_HEADER

CSV_FILES = {
    "charge_detail": f"""{CHARGE_HEADER}
001,"TEST, A",EX1,2022-01-03,RM,CT1,I,ED,10,100,200,,,,,,,26,,,
002,TEST B,EX2,2022-01-03, RM ,CT1,I,ED,10, 100 ,,,,,,,100,26,,,
003,TEST C,EX3,2022-01-03,QN,CT1,O,PP,10,100,,,,,,,,LT,tc,TC,50
004,TEST D,EX4,2022-01-03,QN,XX9,O,ED,86,300,,,,,,,,,,,
005,TEST E,EX5,2022-01-03 08:30:00,RM,CT1,I,ED,10,100,,,,,,,,26,,,
006,TEST F,EX6,2021-12-31,RM,NA,O,ED,10,300,400,999,NA,,,,,NA,,,
007,TEST G,EX7,2022-01-04,RM,CT1,I,ED,10,,,,,,,,,26,,,
008,TEST H,EX8,2022-01-04,RM,CT1,Z,NA,10,200
""",
    "or_exams": f"""{OR_HEADER}
011,TEST K,B1,01/03/2022,E1,,RM,OR1,x
012,TEST L,B2,01/03/2022,E2,26,RM,OR2,x
013,TEST M,B3,01/03/2022,E1,,RM ,OR1,x
014,TEST N,B4,2022-01-04,E1,,QN,OR1,x
""",
    "cdm_narrow": """CHARGE_CODE_OUT,OPTB_cpt4,Extra
154100,70450,x
154200,71250,x
154300,78306,x
154300,78306,x
154400,,x
""",
}
WORKBOOKS = {
    "cdm_wide": make_workbook(
        [
            "CHARGE CODE",
            "CHARGE DESC",
            "DEPARTMENT CODE",
            "GENERAL CPT4 CODE",
            *(f"PRICE {n}" for n in range(51)),
        ],
        [100, "HEAD", 10, 70450, "a"],
        [100, "HEAD", 10, 70450, "b"],
        [200, "CHEST", 10, 71250, "a"],
        [300, "BONE", 20, 78306, "a"],
        [300, "BONE SCAN", 20, 78306, "a"],
        [400, "SUPPLY", 20, None, "a"],
    ),
    "modality_map": make_workbook(
        ["Modality", "Resource"], ["CT", "CT1"], ["US", None]
    ),
    "pat_map": make_workbook(["Code", "IP or OP"], ["I", "IP"], ["O", "OP"]),
    "dept_map": make_workbook(["Dept", "Label"], [10, "CT"], [20, "NUCLEAR"]),
    "xwalk_modality": make_workbook(
        ["Identifier", "DepID"],
        ["RM-CT-IP", "MOD1"],
        ["QN-CT-OP", "MOD2"],
        ["RM-US-OP", "MOD3"],
        ["RM-CT-NA", "MOD4"],
    ),
    "xwalk_cdm": make_workbook(
        ["Identifier", "DepID"],
        ["RM-10-IP", "CDM1"],
        ["QN-10-OP", "CDM2"],
        ["RM-20-OP", "CDM3"],
    ),
}
UPLOAD_FILES = {
    "feed=direct/batch_id=JAN2022/direct_31DEC2021 to 04JAN2022.csv": """\
"Facility","Site","DeptID","Date","Date2","CPT4","volume","Budget"
"P001","H001","DIRECT","12/31/2021","12/31/2021","300NA",1,"0"
"P001","H001","DIRECT","12/31/2021","12/31/2021","400NA",1,"0"
"P001","H001","DIRECT","12/31/2021","12/31/2021","999NA",1,"0"
"P001","H001","DIRECT","01/03/2022","01/03/2022","10026",3,"0"
"P001","H001","DIRECT","01/03/2022","01/03/2022","100LTtcTC50",1,"0"
"P001","H001","DIRECT","01/03/2022","01/03/2022","20026",1,"0"
"P001","H001","DIRECT","01/03/2022","01/03/2022","300",1,"0"
"P001","H001","DIRECT","01/03/2022","01/03/2022","10026",1,"0"
"P001","H001","DIRECT","01/04/2022","01/04/2022","200",1,"0"
""",
    "feed=prefixed/batch_id=JAN2022/prefixed_31DEC2021 to 03JAN2022.csv": """\
"","Facility","Site","DeptID","Date","Date2","CPT4","volume","Budget"
"1","P001","H001","PREFIX","12/31/2021","12/31/2021","78306NA",2,"0"
"2","P001","H001","PREFIX","12/31/2021","12/31/2021","NA",1,"0"
"3","P001","H001","PREFIX","01/03/2022","01/03/2022","7045026",3,"0"
"4","P001","H001","PREFIX","01/03/2022","01/03/2022","7125026",1,"0"
"5","P001","H001","PREFIX","01/03/2022","01/03/2022","7045026",1,"0"
""",
    "feed=modality/batch_id=JAN2022/modality_JAN2022.csv": """\
"P001","H001","MOD1","01/03/2022","01/03/2022","100",4,"0"
"P001","H001","MOD1","01/03/2022","01/03/2022","200",1,"0"
"P001","H001","MOD2","01/03/2022","01/03/2022","100",1,"0"
"P001","H001","MOD3","12/31/2021","12/31/2021","300",1,"0"
"P001","H001","MOD3","12/31/2021","12/31/2021","400",1,"0"
"P001","H001","MOD3","12/31/2021","12/31/2021","999",1,"0"
"P001","H001","MOD4","01/04/2022","01/04/2022","200",1,"0"
"P001","H001",NA,"01/03/2022","01/03/2022","300",1,"0"
"P001","H001","OR_A","01/03/2022","01/03/2022","71045",2,"0"
""",
    "feed=cdm/batch_id=JAN2022/cdm_JAN2022.csv": """\
"P001","H001","CDM1","01/03/2022","01/03/2022","7045026",4,"0"
"P001","H001","CDM1","01/03/2022","01/03/2022","7125026",1,"0"
"P001","H001","CDM2","01/03/2022","01/03/2022","70450tc50",1,"0"
"P001","H001","CDM3","12/31/2021","12/31/2021","78306",2,"0"
"P001","H001",NA,"01/03/2022","01/03/2022","78306",2,"0"
"P001","H001",NA,"01/04/2022","01/04/2022","71250",1,"0"
"P001","H001","OR_B","2022-01-04","2022-01-04","71045",1,"0"
""",
}


@pytest.fixture
def input_options(tmp_path):
    files = {
        f"{name}=": (f"{name}_JAN2022.csv", text.encode())
        for name, text in CSV_FILES.items()
    }
    files |= {
        f"{name}=": (f"{name}.xlsx", content) for name, content in WORKBOOKS.items()
    }
    feed_prefixes = {
        "charge_detail=": ["direct.", "prefixed.", "modality.", "cdm."],
        "or_exams=": ["modality.", "cdm."],
    }
    options = []
    for name, (file_name, content) in files.items():
        (tmp_path / file_name).write_bytes(content)
        options += [
            f"--input={prefix}{name}{tmp_path / file_name}"
            for prefix in feed_prefixes.get(name, [""])
        ]
    return options


def test_monthly_close_matches_expected_files_byte_for_byte(
    spark, input_options, tmp_path
):
    main(["close", "JAN2022", f"--out={tmp_path}/out put", *input_options])

    assert read_text_files(tmp_path / "out put/uploads") == UPLOAD_FILES
    history_df = HistoryTable(spark, f"{tmp_path}/out put/history").read()
    assert to_multiset(history_df.groupBy("feed").sum()) == to_multiset(
        [("direct", 11), ("prefixed", 8), ("modality", 13), ("cdm", 12)]
    )


def test_site_folder_input_produces_same_upload_file(spark, tmp_path):
    site_dir = tmp_path / "site folders/north"
    site_dir.mkdir(parents=True)
    (site_dir / "charges_JAN2022.csv").write_text(CSV_FILES["charge_detail"])
    (site_dir / "or_JAN2022.csv").write_text(CSV_FILES["or_exams"])
    for name, content in WORKBOOKS.items():
        (site_dir / f"{name.removesuffix('_wide')}.xlsx").write_bytes(content)

    main(
        [
            "sites",
            "--feed=cdm",
            "--crlf",
            f"--site-folders={site_dir.parent}",
            f"--out={tmp_path}/out",
        ]
    )

    expected = UPLOAD_FILES["feed=cdm/batch_id=JAN2022/cdm_JAN2022.csv"].replace(
        "\n", "\r\n"
    )
    name = "feed=cdm/site=north/batch_id=JAN2022/cdm_north_JAN2022.csv"
    assert read_text_files(tmp_path / "out/sites/uploads") == {name: expected}


def test_trims_only_space_tab_cr_and_lf(spark):
    exams_df = make_dataframe(
        spark, "charge_detail", [exam(" \t100\r\n", "100\xa0", "\x0b", " \n", None)]
    )

    upload_df = DIRECT.upload({"charge_detail": exams_df})

    assert to_multiset(upload_df.select("cpt", "volume")) == to_multiset(
        [("100", 1), ("100\xa0", 1), ("\x0b", 1)]
    )


def test_malformed_dates_are_reformatted_not_dropped(spark):
    exams_df = make_dataframe(
        spark,
        "charge_detail",
        [exam("100", exam_date=raw_date) for raw_date in (None, "", "01/03/2022")],
    )

    upload_df = DIRECT.upload({"charge_detail": exams_df})

    assert to_multiset(upload_df.select("start_date")) == to_multiset(
        [("NA/NA/NA",), ("//",), ("/2/22/01/0",)]
    )


def test_prefix_exclusions_and_constants_are_configurable(spark):
    feed = PrefixedFeed(
        dep_id="it's\\",
        partner="${x}",
        prefix="9%",
        excluded_locations=("ED",),
        excluded_visits=(),
    )
    exams = [
        exam("100", feed="prefixed", pat_location=location, visit="86")
        for location in ("ED", "PP")
    ]
    tables = {
        "charge_detail": make_dataframe(spark, "charge_detail", exams),
        "cdm_narrow": make_dataframe(
            spark, "cdm_narrow", [("9%100", "A"), ("99100", "B"), ("154100", "C")]
        ),
    }

    assert to_multiset(
        feed.upload(tables).select("partner", "dep_id", "cpt", "volume")
    ) == to_multiset([("${x}", "it's\\", "A", 1)])


def test_modality_lookup_supports_additional_join_keys(spark, tmp_path):
    (tmp_path / "rooms.csv").write_text(
        "Modality,Org,Resource,Note\nCT,RM,CT1,\nMR,QN,CT1,\n"
    )
    tables = {
        "charge_detail": make_dataframe(
            spark, "charge_detail", [exam("100", feed="modality", org="QN")]
        ),
        "modality_map": Inputs(spark, {"modality_map": f"{tmp_path}/rooms.csv"})[
            "modality_map"
        ],
        "pat_map": make_dataframe(spark, "pat_map", [("I", "IP")]),
        "xwalk_modality": make_dataframe(
            spark, "xwalk_modality", [("QN-CT-IP", "D1"), ("QN-MR-IP", "D2")]
        ),
    }

    upload_df = ModalityFeed(
        modality_keys=("org", "resource_code"), operating_room=None
    ).upload(tables)

    assert to_multiset(upload_df.select("dep_id", "volume")) == to_multiset([("D2", 1)])
    with pytest.raises(InputError, match="visit"):
        ModalityFeed(
            modality_keys=("org", "resource_code", "visit"), operating_room=None
        ).upload(tables)
    with pytest.raises(InputError, match="also lists org"):
        ModalityFeed(operating_room=None).upload(tables)


def test_charge_and_operating_room_volumes_are_aggregated_separately(spark):
    feed = ChargeMasterFeed(
        allowed_modifiers=("LT",),
        operating_room=OperatingRoomConfig("RM", "D1", cpt="70450LT"),
    )
    rows_by_table = {
        "charge_detail": [exam("100", modifiers=["26", "LT"], feed="cdm")],
        "or_exams": [exam(feed="cdm", exam_date="01/03/2022")],
        "cdm_wide": [("100", "HEAD", "10", "70450")],
        "pat_map": [],
        "dept_map": [("10", "CT"), ("10", "CT")],
        "xwalk_cdm": [("RM-10-NA", "D1")],
    }

    upload_df = feed.upload(
        {
            name: make_dataframe(spark, name, rows)
            for name, rows in rows_by_table.items()
        }
    )

    assert to_multiset(
        upload_df.select("dep_id", "start_date", "cpt", "volume")
    ) == to_multiset(
        [("D1", "01/03/2022", "70450LT", 2), ("D1", "01/03/2022", "70450LT", 1)]
    )


def test_reconciliation_fails_when_upload_and_extract_volumes_differ(spark):
    tables = {
        "charge_detail": make_dataframe(spark, "charge_detail", [exam("100", "200")])
    }
    incomplete_upload_df = DIRECT.upload(tables).filter("cpt = '100'")

    with pytest.raises(Exception, match="feed direct, batch JAN2022 do not balance"):
        reconcile_volumes(tables, incomplete_upload_df, [DIRECT]).count()
