"""Read an input from a workbook or from per-site delivery directories."""

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.functions import csv_syntax
from chargetally.schemas import InputError, InputSchema
from chargetally.sources.workbooks import decode_workbooks, get_sheet_rows
from chargetally.workspace import qualify_path, materialize


def resolve_column_positions(
    schema: InputSchema, header: Sequence[str | None]
) -> dict[str, int]:
    """Map each schema column to its 0-based index in `header`, accepting its declared header or its column name."""
    schema.check_width(len(header))
    header_keys = [csv_syntax.header_key(name or "") for name in header]
    positions = {}
    for column, source in {**schema.fields, **schema.optional}.items():
        if isinstance(source, int):
            matches = [source - 1]
        else:
            accepted_keys = {
                csv_syntax.header_key(source),
                csv_syntax.header_key(column),
            }
            matches = [
                index for index, key in enumerate(header_keys) if key in accepted_keys
            ]
        if len(matches) == 1:
            positions[column] = matches[0]
        elif matches or column in schema.fields:
            raise InputError(f"{schema.name} needs exactly one column headed {source}")
    return positions


def _read_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(path)
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS id",
        "path",
        "CAST(modificationTime AS timestamp_ntz) AS time",
        "content",
    )


def read_workbook(spark: SparkSession, path: str, schema: InputSchema) -> DataFrame:
    """Read a workbook's first sheet into the schema's string columns. Values are trimmed and blanks become null."""
    file_df = _read_binary_files(spark, path, "*").toDF(
        "workbook_id", "file_path", "received_at", "xlsx_bytes"
    )
    decoded = materialize(decode_workbooks(file_df))
    workbooks = decoded.filter("row_no IS NULL").take(2)
    if len(workbooks) != 1 or workbooks[0].problem:
        raise InputError(f"{schema.name} is not one readable workbook")
    positions = resolve_column_positions(schema, workbooks[0].header)
    return get_sheet_rows(decoded).selectExpr(
        *(f"get(cells, {n}) AS {column}" for column, n in positions.items())
    )


def read_site_folders(
    spark: SparkSession, folder: str, schema: InputSchema, period: str = ""
) -> DataFrame:
    """Read `folder`/SITE with one row per file, as `workbook_files` or as the `extract_files` for a `period`."""
    is_text = "csv_text" in schema.typed
    files = _read_binary_files(spark, folder, f"*{period}.csv" if is_text else "*.xlsx")
    root = unquote(urlsplit(qualify_path(spark, folder)).path).rstrip("/") + "/"
    return files.select(
        "id",
        F.substr("path", F.instr("path", root) + len(root)),
        "time",
        F.make_valid_utf8(F.col("content").cast("string")) if is_text else "content",
    ).toDF(*schema.typed)
