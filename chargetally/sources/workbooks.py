"""Read lookup workbooks into DataFrames.

A workbook is a zip archive and is not splittable, so parallelism depends on the number of files.
Python only extracts cell values; Spark handles column selection, naming and casting.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.functions.dates import parse_iso_date
from chargetally.functions.text import PADDING, full_match
from chargetally.operators.rows import repartition_files
from chargetally.schemas import WORKBOOK_FILES
from chargetally.tasks import xlsx

# File name of each lookup within a site's folder.
WORKBOOK_NAMES = {
    "cdm_wide": "cdm.xlsx",
    "modality_map": "modality_map.xlsx",
    "pat_map": "pat_map.xlsx",
    "dept_map": "dept_map.xlsx",
    "xwalk_modality": "xwalk_modality.xlsx",
    "xwalk_cdm": "xwalk_cdm.xlsx",
}

# Excel serial dates count days since this epoch. The bounds correspond to years 1 and 9999.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465


def decode_workbooks(files_df: DataFrame, max_columns: int | None = None) -> DataFrame:
    """Decode the first sheet of each workbook into the DataFrame that the functions below consume.

    Cells are trimmed, and blank or error cells become null. The first non-blank row is the `header`.
    If `max_columns` is set, data rows are truncated to that many cells.
    """
    schema = (
        "workbook_id bigint, file_path string, received_at timestamp_ntz, "
        "row_no bigint, header array<string>, cells array<string>, kinds string, problem string"
    )
    files_df = repartition_files(files_df.select(*WORKBOOK_FILES.typed), "workbook_id")
    return files_df.mapInArrow(
        partial(xlsx.decode, padding=PADDING, width=max_columns), schema
    )


def get_readable_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return one row per readable workbook, even if its sheet is empty."""
    return decoded_df.filter("row_no IS NULL AND problem IS NULL").drop(
        "row_no", "cells", "kinds", "problem"
    )


def get_unreadable_workbooks(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("problem IS NOT NULL").selectExpr(
        "workbook_id", "file_path", "problem AS reason"
    )


def get_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the non-blank rows below the header."""
    return decoded_df.filter("row_no IS NOT NULL")


def select_leading_cells(*names: str) -> list[Column]:
    """Return a row's leading cells as columns aliased to `names`, with null for missing cells."""
    return [
        F.expr(f"get(cells, {index}) AS {name}") for index, name in enumerate(names)
    ]


def explode_text_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-blank cell below the header, with its original row and column numbers."""
    cells_df = get_sheet_rows(decoded_df).select(
        "workbook_id", "row_no", "header", F.posexplode("cells")
    )
    return cells_df.filter("col IS NOT NULL").selectExpr(
        "workbook_id",
        "row_no",
        "pos + 1L AS column_no",
        "get(header, pos) AS column_name",
        "col AS cell_text",
    )


def _get_cell_by_header(header: str) -> Column:
    """Return the `text` and `kind` of the cell in the first column that exactly matches `header`."""
    position = F.array_position("header", header).cast("int")
    return F.struct(
        F.get("cells", position - 1).alias("text"),
        F.substring("kinds", position, 1).alias("kind"),
    )


def _as_number(cell: Column) -> Column:
    is_decimal = full_match(cell.text, r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")
    return F.when((cell.kind == xlsx.NUMBER) | is_decimal, cell.text.try_cast("double"))


def _as_boolean(cell: Column) -> Column:
    return F.when(
        F.lower(cell.text).isin("1", "0", "true", "false"),
        cell.text.try_cast("boolean"),
    )


def _as_date(cell: Column) -> Column:
    serial = cell.text.try_cast("double")
    days = F.when(
        (serial >= _FIRST_SERIAL) & (serial < _LAST_SERIAL + 1),
        F.floor(serial).try_cast("int"),
    )
    from_serial = F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), days)
    return F.when(cell.kind == xlsx.NUMBER, from_serial).otherwise(
        parse_iso_date(cell.text)
    )


# Crosswalk schema: maps each output column to its source header and converter.
_CROSSWALK_COLUMNS = {
    "dep_key": ("Identifier", lambda cell: cell.text),
    "dep_id": ("DepID", lambda cell: cell.text),
    "weight": ("Weight", _as_number),
    "active": ("Active", _as_boolean),
    "updated": ("Updated", _as_date),
}


def parse_crosswalks(decoded_df: DataFrame) -> DataFrame:
    """Cast rows to the crosswalk schema. Invalid values become null and are counted in `bad_cells`."""
    cells = {
        f"{name}_cell": _get_cell_by_header(header)
        for name, (header, _) in _CROSSWALK_COLUMNS.items()
    }
    values = {
        name: convert(F.col(f"{name}_cell"))
        for name, (_, convert) in _CROSSWALK_COLUMNS.items()
    }
    bad_cells = " + ".join(
        f"if({name}_cell.text IS NOT NULL AND {name} IS NULL, 1L, 0L)"
        for name in values
    )
    typed_df = get_sheet_rows(decoded_df).withColumns(cells).withColumns(values)
    return typed_df.selectExpr(
        "workbook_id", "row_no", *values, f"{bad_cells} AS bad_cells"
    )
