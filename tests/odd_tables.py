"""Small synthetic test tables with nulls, duplicates, ties and deliberately malformed text."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    RawCellXml,
    exam,
    make_upload_row,
    make_workbook,
    write_tables,
)

CHARGE_HEADER = (
    "MRN,Name,ACC,Date,Org,Resource,Pat Type,location,Visit,Charge 1,Charge 2,Charge 3,Charge 4,Charge 5,"
    "Charge 6,Charge 7,Charge 8,Charge Mod 1,Charge Mod 2,Charge Mod 3,Charge Mod 4"
)
OR_HEADER = "MRN,Name,ACC,Date,Exam,Exam Modifier,Org,Resource,Tech Note"

FEEDS = ["direct", "prefixed", "modality", "cdm"]
BATCHES = ["DEC2021", "JAN2022", "JAN2022", "APR2022", "jan2022", "01"]
CODES = [
    "100",
    "100",
    " 200\t",
    "200",
    "300",
    "0400",
    "400",
    "500",
    "NA",
    'a,"b"',
    "x\\",
    "100 ",
    "é\n𝄞",
]
MODIFIER_VALUES = ["", "", "", "", None, "26", " 50", "tc", "TC", "LT"]
EXAM_DATES = [
    *[
        "2021-12-31",
        "2022-01-03",
        "2022-01-03",
        "2022-01-03 08:30",
        " 2022-02-28\r\n",
        "2022/04/01",
        "2020-02-29",
    ],
    *["2022-02-30", "0000-00-00", "01/03/2022", "2022-1-3", "２０２２-01-03", "", None],
]
UPLOAD_DATES = [
    *["1/3/2022", "01/03/2022", "2022-01-03"],
    *["02/30/2022", "01/03/2022\n", " 01/03/2022", "NA/NA/NA", "//", None],
]
ORGS = ["RM", "RM", "QN", "QN", "RM ", "qn", "", None]

# Covers gaps of exactly three days and one week, and a timestamp in New York's daylight saving time gap.
FIRST_DELIVERY = datetime(2022, 3, 10, 2, 30)
DELIVERY_TIMES = [
    FIRST_DELIVERY + timedelta(hours=hours) for hours in (0, 72, 168, 400, 1000)
]
DELIVERY_TIMES += [
    DELIVERY_TIMES[2] + timedelta(microseconds=1),
    DELIVERY_TIMES[3] + timedelta(hours=72, microseconds=1),
]

MODALITIES = [
    ("CT1", "CT"),
    ("CT1", "CT"),
    ("MR1", "MR"),
    ("MR1", "CT"),
    (None, "US"),
    ("X1", None),
]
PATIENT_CLASSES = [("I", "IP"), ("O", "OP"), ("O", "IP"), (None, "OP"), ("C", None)]
DEPARTMENTS = [("10", "CT"), ("10", "CT ANNEX"), (None, "NONE"), ("20", None)]
MODALITY_KEYS = [
    ("RM-CT-IP", "M1"),
    ("RM-CT-IP", "M2"),
    ("QN-CT-OP", None),
    ("RM-NA-OP", "M3"),
    ("NA-US-NA", "OR_A"),
]
DEPARTMENT_KEYS = [
    ("RM-10-IP", "C1"),
    ("QN-10-OP", "C2"),
    ("QN-10-OP", None),
    ("QN-NA-IP", "C3"),
    (None, "C4"),
]
CDM_ENTRIES = [
    *[("100", "CT HEAD", "10", "70450")] * 2,
    ("100", "CT HEAD LEFT", "10", "70450"),
    ("200", None, None, "71250"),
    ("300", "CT HEAD RIGHT", "20", None, "301"),
    ("301", "OLD", "20", None, "100"),
    ("400", "LOOP", "20", None, "401"),
    ("401", "LOOP", "20", None, "400"),
    ("402", "INTO LOOP", "20", None, "401"),
    ("403", "OWN SUCCESSOR", "20", None, "403"),
    ("404", "BROKEN", "20", None, "999"),
    (None, "NO CODE", "10", "70000", "100"),
]


def _generate_exam(choice):
    charge_codes = [
        choice(CODES) if choice(range(4)) == 0 else choice(["", "", " ", None])
        for _ in range(8)
    ]
    if choice(range(4)) == 0:
        charge_codes[:2] = "700", choice(["701"] * 15 + [""])
    return exam(
        *charge_codes,
        modifiers=[choice(MODIFIER_VALUES) for _ in range(4)],
        mrn=choice([f"{choice(range(400)):04}"] * 4 + ["0001", "0000", "", None]),
        acc=choice([f"A{choice(range(300))}"] * 6 + [" A1", "", None]),
        exam_date=choice(EXAM_DATES),
        org=choice(ORGS),
        resource_code=choice(["CT1", "CT1", "MR1\t", "X1", "Z9", "", None]),
        pat_type=choice(["I", "O", "C", "?", None]),
        pat_location=choice(["ED", "ED", "ED", "", " PP", None]),
        visit=choice(["10", "10", "10", "", "86", None]),
        feed=choice([*FEEDS, *FEEDS, "other"]),
        batch_id=choice(BATCHES),
        received_at=choice(DELIVERY_TIMES),
    )


def _generate_history(choice):
    days = [
        f"{date(2020, 12, 1) + timedelta(days=n):%m/%d/%Y}"
        for n in range(430)
        if n % 50 > 4
    ]
    rows = [
        make_upload_row(
            volume=choice([3, 4, 5] * 9 + [90]), day=day, batch_id="OCT2021"
        )
        for day in days
    ]
    for _ in range(300):
        day = choice([choice(UPLOAD_DATES), choice(days)])
        fields = {
            "dep_id": choice(["D1", "OR_A", "OR_B", "Z", "", None]),
            "end_date": choice([day, day, day, None]),
        }
        rows.append(
            make_upload_row(
                choice([*CODES, ""]),
                choice(range(12)),
                day,
                feed=choice([*FEEDS, "other"]),
                **fields,
            )
        )
        rows[-1]["batch_id"] = choice(BATCHES)
    duplicate_rows = [
        make_upload_row(code, feed="cdm", batch_id="JUN2021") for code in CODES
    ] * 3
    return rows + duplicate_rows


def _generate_csv_text(header, rows, choice):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator="\r\n",
        quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    num_columns = len(header.split(","))
    writer.writerow(header.split(","))
    for row in rows:
        fields = ["NA" if value is None else value for value in row.values()]
        writer.writerow(
            fields[: choice([num_columns] * 8 + [num_columns - 3, num_columns + 1])]
        )
    return (
        choice(["", "", "\ufeff", "\n"])
        + buffer.getvalue()
        + choice([""] * 8 + ["\n\n", '1,"cut off'])
    )


def _generate_extract_files(choice):
    files = []
    for _ in range(60):
        extract_type = choice(["charges", "charges", "or"])
        path = f"{choice(['a', 'b', 'site é+%', 'd'])}/{extract_type}_{choice(['DEC2021', 'JAN2022', 'MAR2022'])}.csv"
        header = (
            CHARGE_HEADER
            if extract_type == "charges"
            else "MRN,Name,ACC,Date,Org,Resource,Exam,exam.modifier,"
        )
        header = choice(
            [header] * 8
            + [header.upper(), header.replace("Org", "Date"), header + ",More"]
        )
        path = choice(
            [path] * 10 + [path.lower(), f"old/{path}", f"{path}.bak", f"{path}\n"]
        )
        files.append(
            (
                path,
                choice(DELIVERY_TIMES),
                _generate_csv_text(
                    header,
                    [_generate_exam(choice) for _ in range(choice(range(12)))],
                    choice,
                ),
            )
        )
    files += [
        ("a/charges_MAR2022.csv", DELIVERY_TIMES[4], CHARGE_HEADER),
        ("b/charges_MAR2022.csv", DELIVERY_TIMES[4], ""),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _generate_workbook_files(choice):
    def make_sampled_workbook(header, rows):
        return make_workbook(
            [], header, *(row for row in rows if choice(range(5))), [None, " "]
        )

    typed_values = [
        [1.5, True, 44501.75],
        ["2.50", "FALSE", "2022-02-28"],
        ["1e3", 2, "44501"],
        [True, 0, "2022-02-30"],
    ]
    typed_values.append([RawCellXml('t="e"><v>#N/A</v>'), "yes", 1e30])
    crosswalk_header = ["Identifier", "DepID", "Weight", "Active", "Updated"]
    files = []
    for site in ("a", "b", "site é+%"):
        for _ in range(3):
            entries = [
                (*entry[:3], choice([entry[3], entry[3], "79999"]))
                for entry in CDM_ENTRIES
            ]
            workbooks = {
                "cdm": make_sampled_workbook(
                    [
                        "CHARGE CODE",
                        "CHARGE DESC",
                        "DEPARTMENT CODE",
                        "GENERAL CPT4 CODE",
                    ],
                    entries,
                ),
                "pat_map": make_sampled_workbook(["Code", "IP or OP"], PATIENT_CLASSES),
                "dept_map": make_sampled_workbook(["Dept", "Dept Name"], DEPARTMENTS),
                "modality_map": make_sampled_workbook(
                    ["Resource", "Modality"], MODALITIES
                ),
                "xwalk_cdm": make_sampled_workbook(
                    crosswalk_header,
                    [(*row, *choice(typed_values)) for row in DEPARTMENT_KEYS],
                ),
                "xwalk_modality": make_sampled_workbook(
                    crosswalk_header,
                    [(*row, *choice(typed_values)) for row in MODALITY_KEYS],
                ),
            }
            files += [
                (f"{site}/{name}.xlsx", choice(DELIVERY_TIMES[1:4]), content)
                for name, content in workbooks.items()
            ]
    files += [
        ("a/cdm.xlsx", DELIVERY_TIMES[4], files[0][2][:200]),
        ("a/dept_map.xlsx", DELIVERY_TIMES[4], make_workbook()),
        (
            "b/cdm.xlsx",
            DELIVERY_TIMES[1] + timedelta(hours=1),
            make_workbook(["CHARGE CODE"]),
        ),
        ("b/xwalk_cdm.xlsx", DELIVERY_TIMES[4], b""),
        (
            "d/pat_map.xlsx",
            DELIVERY_TIMES[0],
            make_workbook(["Code", None, "Note"], [1, "no header", "NA"]),
        ),
        ("old/a/cdm.xlsx", DELIVERY_TIMES[4], files[0][2]),
    ]
    return [(workbook_id, *file) for workbook_id, file in enumerate(files)]


def write_edge_case_tables(output_dir):
    choice = random.Random(7).choice
    exams = [_generate_exam(choice) for _ in range(500)]
    exams += [
        row | {"received_at": choice(DELIVERY_TIMES), "batch_id": choice(BATCHES)}
        for row in exams[:40]
    ] + exams[30:60]
    or_exams = [
        _generate_exam(choice) | {"exam_date": choice(UPLOAD_DATES)} for _ in range(150)
    ]
    return write_tables(
        output_dir,
        charge_detail=exams,
        or_exams=or_exams
        + or_exams[:20]
        + [exam(feed="cdm", org="QN", batch_id="MAY2022")],
        or_log=or_exams + or_exams[:20],
        upload_history=_generate_history(choice),
        cdm_narrow=[
            *[("154100", "70450")] * 2,
            ("154200", ""),
            ("154300", None),
            ("154400 ", "1"),
            (None, "2"),
        ],
        cdm_wide=CDM_ENTRIES,
        modality_map=MODALITIES,
        pat_map=PATIENT_CLASSES,
        dept_map=DEPARTMENTS,
        xwalk_modality=MODALITY_KEYS,
        xwalk_cdm=DEPARTMENT_KEYS,
        extract_files=_generate_extract_files(choice),
        workbook_files=_generate_workbook_files(choice),
    )
