"""Test data builders and result comparison helpers. All patients, codes and sites are synthetic."""

import io
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chargetally.schemas import (
    DELIVERY_TYPES,
    EXTRACT_FIELDS,
    INPUT_SCHEMAS,
    MODIFIER_COLUMNS,
    CHARGE_SLOT_COLUMNS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_UNUSED_COLUMNS = {
    "or_exams": ["tech_note"],
    "or_log": ["tech_note"],
    "cdm_narrow": ["charge_desc"],
    "cdm_wide": ["replaced_by", *(f"price_{n}" for n in range(50))],
}
DEFAULT_RECEIVED_AT = datetime(2022, 1, 4, 2)


def exam(*charges, modifiers=(), **overrides):
    defaults = {
        "mrn": "0007",
        "pat_name": "MADE, UP",
        "acc": "A1",
        "exam_date": "2022-01-03",
        "org": "RM",
    }
    encounter = {
        "resource_code": "CT1",
        "pat_type": "I",
        "pat_location": "ED",
        "visit": "10",
    }
    delivery = {
        "feed": "direct",
        "batch_id": "JAN2022",
        "received_at": DEFAULT_RECEIVED_AT,
    }
    charge_fields = dict(zip(CHARGE_SLOT_COLUMNS, charges)) | dict(
        zip(MODIFIER_COLUMNS, modifiers)
    )
    return (
        dict.fromkeys(EXTRACT_FIELDS, "")
        | defaults
        | encounter
        | delivery
        | charge_fields
        | overrides
    )


def make_upload_row(cpt="100", volume=1, day="01/03/2022", **overrides):
    record = {
        "partner": "P001",
        "hosp": "H001",
        "dep_id": "D1",
        "start_date": day,
        "end_date": day,
        "budget": "0",
    }
    return (
        record
        | {"cpt": cpt, "volume": volume, "feed": "direct", "batch_id": "JAN2022"}
        | overrides
    )


def make_arrow_table(name, rows):
    """Build the input table `name` from dicts, or from tuples of values for its leading columns."""
    input_schema = INPUT_SCHEMAS[name]
    types = dict.fromkeys(
        [*input_schema.fields, *_UNUSED_COLUMNS.get(name, [])], "string"
    )
    types |= DELIVERY_TYPES if input_schema.is_extract else input_schema.typed
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in types.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows],
        schema,
    )


def make_dataframe(spark, name, rows):
    table = make_arrow_table(name, rows)
    sql_types = {arrow_type: sql_type for sql_type, arrow_type in _ARROW_TYPES.items()}
    return spark.createDataFrame(
        table,
        ", ".join(f"{field.name} {sql_types[field.type]}" for field in table.schema),
    )


def write_tables(data_dir, **tables):
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or iterable to a multiset of rows, rounding floats to nine decimal places."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def read_text_files(root_dir):
    """Return the text of every file under `root_dir`, including hidden files, keyed by relative path."""
    paths = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {
        str(path.relative_to(root_dir)): path.read_bytes().decode() for path in paths
    }


class RawCellXml(str):
    """A cell's XML attributes and content, written to the sheet verbatim."""


_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _build_cell_xml(value, strings):
    if isinstance(value, RawCellXml):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{int(value)}</v>'
    if isinstance(value, str):
        strings.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
        return f't="s"><v>{len(strings) - 1}</v>'
    return f"><v>{value}</v>"


def _to_column_letters(index):
    return ("" if index < 26 else chr(ord("A") + index // 26 - 1)) + chr(
        ord("A") + index % 26
    )


def _build_relationships_xml(**targets):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def make_workbook(*rows, sheet_data=None):
    """Build XLSX bytes with `rows` on the first tab; None skips a cell. Another sheet precedes it in the archive."""
    strings = []
    if sheet_data is None:
        sheet_data = ""
        for row_no, row in enumerate(rows, start=1):
            cells = [
                (_to_column_letters(n), value)
                for n, value in enumerate(row)
                if value is not None
            ]
            xml = "".join(
                f'<c r="{letters}{row_no}" {_build_cell_xml(value, strings)}</c>'
                for letters, value in cells
            )
            sheet_data += f'<row r="{row_no}">{xml}</row>' if cells else ""
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
    parts = {
        "_rels/.rels": _build_relationships_xml(
            main=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_OFFICE_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
