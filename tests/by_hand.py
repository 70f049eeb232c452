"""Naive reference implementations of the raw-file jobs, written independently of the library to verify it."""

import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import count, groupby
from xml.dom import minidom

from tests.builders import read_rows

PADDING = " \t\r\n"
CHARGE_KEYS = [
    "mrn",
    "name",
    "acc",
    "date",
    "org",
    "resource",
    "pattype",
    "location",
    "visit",
]
MODIFIER_KEYS = ["chargemod1", "chargemod2", "chargemod3", "chargemod4"]
OR_KEYS = ["mrn", "name", "acc", "date", "exam", "exammodifier", "org", "resource"]
PERIOD_PATH_PATTERN = r"([^/]+)/(charges|or)_((?:JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4})\.csv"


def parse_csv(text):
    """Return the records before the first quoting error, and whether all quoting was valid."""
    records, fields, state = [], [""], "line"
    for token in re.findall(r"\r\n|.", text.removeprefix("\ufeff"), re.DOTALL) + ["\n"]:
        if state == "quoted":
            if token == '"':
                state = "closed"
            else:
                fields[-1] += token
        elif token in ("\n", "\r\n"):
            if state != "line":
                records.append(fields)
            fields, state = [""], "line"
        elif token == ",":
            fields, state = [*fields, ""], "field"
        elif token == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == '"' or state == "closed":
            return records, False
        else:
            fields[-1] += token
            state = "plain"
    return records, state != "quoted"


def classify_file(file):
    """Return a file's kind, validation status, normalized header keys and data records."""
    name = file["file_path"].split("/")[-1]
    kind = name.split("_")[0]
    if not (name.startswith(("charges_", "or_")) and name.endswith(".csv")):
        return None, "bad_name", [], []
    records, has_valid_quoting = parse_csv(file["csv_text"])
    if not has_valid_quoting or not records:
        return kind, "empty" if has_valid_quoting else "bad_quoting", [], []
    keys = [
        "".join(c.lower() for c in field if c.isascii() and c.isalnum())
        for field in records[0]
    ]
    if len(keys) != (21 if kind == "charges" else 9):
        return kind, "bad_width", [], []
    if any(
        keys.count(key) != 1
        for key in (CHARGE_KEYS + MODIFIER_KEYS if kind == "charges" else OR_KEYS)
    ):
        return kind, "bad_header", [], []
    return kind, "ok" if records[1:] else "no_records", keys, records[1:]


def iter_valid_records(file):
    """Yield each valid record's number and its values in canonical column order."""
    kind, _, keys, records = classify_file(file)
    for record_no, record in enumerate(records, start=1):
        if len(record) <= len(keys):
            values = [
                None if value == "NA" else value for value in record + [""] * len(keys)
            ]
            columns = (
                [*CHARGE_KEYS, *range(9, 17), *MODIFIER_KEYS]
                if kind == "charges"
                else OR_KEYS
            )
            yield record_no, [
                values[keys.index(column) if isinstance(column, str) else column]
                for column in columns
            ]


def scan_files(files, kind):
    for file in files:
        if classify_file(file)[0] == kind:
            yield from (
                (file["file_id"], record_no, *values)
                for record_no, values in iter_valid_records(file)
            )


def verdicts(files):
    for file in files:
        _, status, keys, records = classify_file(file)
        counts = (
            len(records),
            sum(len(r) < len(keys) for r in records),
            sum(len(r) > len(keys) for r in records),
        )
        yield file["file_id"], file["file_path"], status, *(
            counts if keys else [None] * 3
        )


def header_names(files):
    for file in files:
        used_names = []
        for header in parse_csv(file["csv_text"])[0][:1]:
            for raw in header:
                name = "_".join(
                    re.findall("[A-Za-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", raw))
                ).lower()
                name = name if name[:1].isalpha() else f"x{name}"
                used_names.append(
                    next(
                        n
                        for n in (f"{name}_{k}" if k else name for k in count())
                        if n not in used_names
                    )
                )
                yield file["file_id"], len(used_names), raw, used_names[-1]


def _extract_text(element, tag):
    return "".join(
        node.data
        for match in element.getElementsByTagName(tag)
        for node in match.childNodes
    )


def read_first_sheet(content):
    """Return the first sheet as {row: {column: (text, cell type)}}, or None if it is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    target = targets[read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")]
    strings = [
        _extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    rows = defaultdict(dict)
    for cell in read_elements("xl/" + target.removeprefix("/xl/"), "c"):
        cell_type = cell.getAttribute("t")
        text = _extract_text(cell, "v") or _extract_text(cell, "t")
        text = (
            strings[int(text)]
            if cell_type == "s"
            else ["FALSE", "TRUE"][int(text)] if cell_type == "b" else text
        )
        letters, row_no = re.fullmatch(
            "([A-Z]+)([0-9]+)", cell.getAttribute("r")
        ).groups()
        if cell_type != "e" and text.strip(PADDING):
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            rows[int(row_no)][column] = text.strip(PADDING), cell_type
    return dict(sorted(rows.items()))


def _split_header_and_body(workbook):
    rows = list((read_first_sheet(workbook["xlsx_bytes"]) or {}).items())
    return (
        {column: text for column, (text, _) in rows[0][1].items()} if rows else {}
    ), rows[1:]


def expected_text_cells(workbooks):
    for workbook in workbooks:
        header, body = _split_header_and_body(workbook)
        for row_no, cells in body:
            for column, (text, _) in cells.items():
                yield workbook["workbook_id"], row_no, column, header.get(column), text


def _cast_cell(name, text, cell_type):
    try:
        if name == "Weight":
            return (
                float(text)
                if cell_type == "" or set(text) <= set("+-.0123456789")
                else None
            )
        if name == "Active":
            return {"1": True, "true": True, "0": False, "false": False}.get(
                text.lower()
            )
        if name == "Updated" and cell_type == "":
            return date(1899, 12, 30) + timedelta(days=math.floor(float(text)))
        if name == "Updated":
            return date.fromisoformat(text) if len(text) == 10 else None
    except (ValueError, OverflowError):
        return None
    return text


def expected_typed_rows(workbooks):
    for workbook in workbooks:
        header, body = _split_header_and_body(workbook)
        for row_no, cells in (
            body if workbook["file_path"].split("/")[-1].startswith("xwalk_") else []
        ):
            values, n_cast_errors = [], 0
            for name in ("Identifier", "DepID", "Weight", "Active", "Updated"):
                cell = cells.get(
                    min(
                        (column for column in header if header[column] == name),
                        default=None,
                    )
                )
                values.append(cell and _cast_cell(name, *cell))
                n_cast_errors += cell is not None and values[-1] is None
            yield workbook["workbook_id"], row_no, *values, n_cast_errors


def read_workbook_versions(data_dir, site, name):
    """Return the readable versions of a site's workbook, oldest first, with the first four columns in `rows`."""
    versions = []
    for workbook in read_rows(data_dir, "workbook_files"):
        if (
            workbook["file_path"] == f"{site}/{name}.xlsx"
            and read_first_sheet(workbook["xlsx_bytes"]) is not None
        ):
            header, body = _split_header_and_body(workbook)
            rows = [
                tuple(cells.get(n, [None])[0] for n in (1, 2, 3, 4))
                for _, cells in body
            ]
            versions.append(
                workbook
                | {
                    "rows": rows,
                    "header": header,
                    "cells": [cells for _, cells in body],
                }
            )
    return sorted(
        versions,
        key=lambda workbook: (workbook["received_at"], workbook["workbook_id"]),
    )


def get_latest_files(files):
    ordered = sorted(files, key=lambda file: (file["received_at"], file["file_id"]))
    return {
        match.groups(): file
        for file in ordered
        if (match := re.fullmatch(PERIOD_PATH_PATTERN, file["file_path"]))
    }


def iter_charge_lines(file):
    for _, values in iter_valid_records(file):
        exam = [value and value.strip(PADDING) for value in values]
        yield from ((exam, code) for code in exam[9:17] if code)


def _lookup_values(rows, key):
    return [row[1] for row in rows if row[0] == key] or [None]


LOOKUPS = {
    "modality": ["modality_map", "pat_map", "xwalk_modality"],
    "cdm": ["cdm", "pat_map", "dept_map", "xwalk_cdm"],
}


def _get_accepted_versions(data_dir, site, name, feed):
    return [
        wb
        for wb in read_workbook_versions(data_dir, site, name)
        if feed == "cdm" or {1, 2} <= wb["header"].keys()
    ]


def _get_matching_rows(workbook, exam):
    """Return the modality mapping rows whose additional join keys match the exam."""
    fields = dict(zip(CHARGE_KEYS + MODIFIER_KEYS, exam[:9] + exam[17:]))
    join_keys = {
        n: re.sub("[^a-z0-9]", "", name.lower())
        for n, name in workbook["header"].items()
        if n > 2
    }
    return [
        row
        for row, cells in zip(workbook["rows"], workbook["cells"])
        if all(
            cells.get(n, [None])[0] == fields[key]
            for n, key in join_keys.items()
            if key in fields
        )
    ]


def expected_site_uploads(data_dir, feed, further_columns=False):
    names = LOOKUPS[feed]
    volumes = Counter()
    for (site, kind, batch_id), file in get_latest_files(
        read_rows(data_dir, "extract_files")
    ).items():
        workbooks = {
            name: _get_accepted_versions(data_dir, site, name, feed) for name in names
        }
        if not all(workbooks.values()):
            continue
        lookup = {name: versions[-1]["rows"] for name, versions in workbooks.items()}
        if kind == "or":
            org, dep_id = ("RM", "OR_A") if feed == "modality" else ("QN", "OR_B")
            volumes.update(
                (site, batch_id, "or", dep_id, v[3], "71045")
                for _, v in iter_valid_records(file)
                if v[6] == org
            )
            continue
        for exam, code in iter_charge_lines(file):
            day = (
                "NA/NA/NA"
                if exam[3] is None
                else f"{exam[3][5:7]}/{exam[3][8:10]}/{exam[3][:4]}"
            )
            if feed == "modality":
                modality_rows = (
                    _get_matching_rows(workbooks["modality_map"][-1], exam)
                    if further_columns
                    else lookup["modality_map"]
                )
                unit_cpt_pairs = [
                    (modality, code)
                    for modality in _lookup_values(modality_rows, exam[5])
                ]
            else:
                suffix = "".join(
                    modifier
                    for modifier in exam[17:]
                    if modifier in ("26", "50", "53", "tc")
                )
                entries = [
                    entry
                    for entry in set(lookup["cdm"])
                    if entry[0] == code and entry[3] is not None
                ]
                unit_cpt_pairs = [
                    (e[2], e[3] + suffix)
                    for e in entries
                    for _ in _lookup_values(lookup["dept_map"], e[2])
                ]
            for unit, cpt in unit_cpt_pairs:
                for patient_class in _lookup_values(lookup["pat_map"], exam[6]):
                    key = "-".join(
                        "NA" if part is None else part
                        for part in (exam[4], unit, patient_class)
                    )
                    volumes.update(
                        (site, batch_id, "main", dep, day, cpt)
                        for dep in _lookup_values(lookup[names[-1]], key)
                    )
    for (site, batch_id, branch, dep_id, day, cpt), volume in volumes.items():
        yield site, batch_id, branch, "P001", "H001", dep_id, day, day, cpt, volume, "0"


def expected_site_outcomes(data_dir, period="JAN2022"):
    extracts = get_latest_files(read_rows(data_dir, "extract_files"))
    paths = {
        workbook["file_path"] for workbook in read_rows(data_dir, "workbook_files")
    }
    for feed, names in LOOKUPS.items():
        uploads = list(expected_site_uploads(data_dir, feed, further_columns=True))
        for site in (
            match[1]
            for path in paths
            if (match := re.fullmatch(rf"([^/]+)/{names[0]}\.xlsx", path))
        ):
            failures = []
            for kind in ("charges", "or"):
                file = extracts.get((site, kind, period))
                if not file or classify_file(file)[1] not in ("ok", "no_records"):
                    failures.append(
                        (
                            "rejected" if file else "missing",
                            f"{site}/{kind}_{period}.csv",
                        )
                    )
            for path in (
                f"{site}/{name}.xlsx"
                for name in names
                if not _get_accepted_versions(data_dir, site, name, feed)
            ):
                failures.append(("rejected" if path in paths else "missing", path))
            volumes = [row[-2] for row in uploads if row[:2] == (site, period)]
            if failures or not volumes:
                yield site, feed, *(failures or [("empty", None)])[0], 0, 0, None
            else:
                yield site, feed, "published", None, len(volumes), sum(
                    volumes
                ), f"volumes_{site}_{feed}_{period}.csv"


def expected_code_versions(data_dir):
    for site in {
        workbook["file_path"].split("/")[0]
        for workbook in read_rows(data_dir, "workbook_files")
    }:
        workbooks = read_workbook_versions(data_dir, site, "cdm")
        valid_to = [workbook["received_at"] for workbook in workbooks[1:]] + [None]
        for code in {row[0] for workbook in workbooks for row in workbook["rows"]} - {
            None
        }:
            cpts_by_version = [
                {row[3] for row in workbook["rows"] if row[0] == code}
                for workbook in workbooks
            ]
            states = [
                ",".join(sorted(cpts - {None})) if cpts else None
                for cpts in cpts_by_version
            ]
            for state, run in groupby(range(len(workbooks)), key=states.__getitem__):
                run = list(run)
                if state is not None:
                    yield site, code, workbooks[run[0]][
                        "workbook_id"
                    ], state, workbooks[run[0]]["received_at"], valid_to[run[-1]]


def expected_volumes_as_of_delivery(data_dir):
    for (site, kind, batch_id), file in get_latest_files(
        read_rows(data_dir, "extract_files")
    ).items():
        workbooks = read_workbook_versions(data_dir, site, "cdm")
        if kind == "charges" and workbooks:
            prior_versions = [
                workbook
                for workbook in workbooks
                if workbook["received_at"] <= file["received_at"]
            ]
            workbook = (
                prior_versions[-1]
                if prior_versions
                else {"workbook_id": None, "rows": []}
            )
            volumes = Counter()
            for _, code in iter_charge_lines(file):
                volumes.update(
                    [
                        row[3]
                        for row in set(workbook["rows"])
                        if row[0] == code and row[3]
                    ]
                    or [None]
                )
            yield from (
                (site, batch_id, file["file_id"], workbook["workbook_id"], *item)
                for item in volumes.items()
            )


def expected_current_counts(files):
    accepted = [
        file
        for file in files
        if classify_file(file)[:2] in (("charges", "ok"), ("charges", "no_records"))
    ]
    for (site, _, batch_id), file in get_latest_files(accepted).items():
        for code, n_lines in Counter(
            code for _, code in iter_charge_lines(file)
        ).items():
            yield site, batch_id, code, file["file_id"], n_lines
