"""Parse cell values from a workbook's first sheet. Runs on executors, one workbook at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

TEXT, NUMBER, BOOLEAN, BLANK = "t", "n", "b", " "

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_ESCAPE_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")
_MAX_COLUMNS = 16_384
_ROWS_PER_BATCH = 10_000

_DECODED_SCHEMA = pa.schema(
    [
        ("row_no", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("kinds", pa.string()),
        ("problem", pa.string()),
    ]
)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that `part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relation in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relation.attrib["Target"])
        ).lstrip("/")
        targets[relation.attrib["Id"]] = targets[
            posixpath.basename(relation.attrib["Type"])
        ] = target
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Extract plain or rich text, ignoring phonetic hints and unescaping control characters such as `_x000D_`."""
    text = "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell(
    cell: ElementTree.Element, namespace: str, strings: list[str]
) -> tuple[str, str]:
    raw_value = cell.findtext(f"{namespace}v")
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return (
            "".join(
                _parse_string_item(item, namespace)
                for item in cell.findall(f"{namespace}is")
            ),
            TEXT,
        )
    if cell_type == "e" or not raw_value:
        return "", BLANK
    if cell_type == "s":
        return strings[int(raw_value)], TEXT
    if cell_type == "b":
        return "TRUE" if raw_value.strip() in ("1", "true") else "FALSE", BOOLEAN
    return raw_value, NUMBER if cell_type == "n" else TEXT


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError("cell address out of range")
    return number


def iter_non_blank_rows(
    content: bytes, padding: str
) -> Iterator[tuple[int, list[str | None], str]]:
    """Yield the row number, trimmed cells by position, and one type code per cell for each non-blank row."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        sheet_part = parts[
            {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
                "id"
            ]
        ]
        namespace = first_sheet.tag.removesuffix("sheet")
        items = (
            _iter_elements(archive, parts["sharedStrings"], f"{namespace}si")
            if "sharedStrings" in parts
            else ()
        )
        shared_strings = [_parse_string_item(item, namespace) for item in items]
        row_no = 0
        for row in _iter_elements(archive, sheet_part, f"{namespace}row"):
            row_no, column_no, values = int(row.get("r", row_no + 1)), 0, {}
            for cell in row.findall(f"{namespace}c"):
                column_no = (
                    _parse_column_number(cell.get("r"))
                    if cell.get("r")
                    else column_no + 1
                )
                text, kind = _parse_cell(cell, namespace, shared_strings)
                if text := text.strip(padding):
                    values[column_no] = text, kind
            if values:
                cells, kinds = zip(
                    *(values.get(n, (None, BLANK)) for n in range(1, max(values) + 1))
                )
                yield row_no, list(cells), "".join(kinds)


def _decode_workbook(content: bytes, padding: str, width: int | None) -> list[dict]:
    try:
        rows = list(iter_non_blank_rows(content, padding))
    except _CORRUPT_WORKBOOK_ERRORS:
        return [
            {
                "problem": (
                    "damaged_workbook"
                    if content.startswith(b"PK")
                    else "not_a_workbook"
                )
            }
        ]
    header = rows[0][1] if rows else []
    data_rows = [
        {
            "row_no": row_no,
            "header": header[:width],
            "cells": cells[:width],
            "kinds": kinds[:width],
        }
        for row_no, cells, kinds in rows[1:]
    ]
    return [{"header": header}, *data_rows]


def decode(
    batches: Iterator[pa.RecordBatch], padding: str, width: int | None
) -> Iterator[pa.RecordBatch]:
    """Expand `xlsx_bytes` into one metadata row per workbook plus its data rows, keeping the other columns."""
    for batch in batches:
        metadata = batch.drop_columns("xlsx_bytes")
        source_indices = []
        rows = []
        for index, content in enumerate(batch["xlsx_bytes"]):
            rows += _decode_workbook(content.as_py(), padding, width)
            source_indices += [index] * (len(rows) - len(source_indices))
            if len(rows) >= _ROWS_PER_BATCH or index == len(batch) - 1:
                columns = (
                    metadata.take(source_indices).columns
                    + pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA).columns
                )
                yield pa.RecordBatch.from_arrays(
                    columns, metadata.schema.names + _DECODED_SCHEMA.names
                )
                source_indices, rows = [], []
