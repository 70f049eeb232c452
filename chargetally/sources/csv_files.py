"""Read an input from CSV files with a header row.

Spark's CSV reader silently accepts malformed quoting: one unclosed quote can merge entire records,
including patient data, into a single field. Files are therefore read as splittable text and their
syntax is validated explicitly. Validation errors name the file but never include its contents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargetally.functions import csv_syntax
from chargetally.functions.text import MISSING, sql_in
from chargetally.schemas import InputError, InputSchema
from chargetally.tasks.quotes import count_flips
from chargetally.workspace import materialize

_FILE_COLUMNS = ("file", "file_name", "modified_at")
_ABSENT, _REPEATED = -1, -2


def _read_lines(
    spark: SparkSession, path: str, file_filter: Column | None
) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_name",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS block",
        "value AS text",
    )
    lines = lines if file_filter is None else lines.filter(file_filter)
    return lines.withColumn(
        "place", F.expr("struct(block, monotonically_increasing_id() AS order)")
    )


def _value_or_raise(value: Column, is_valid: Column, message: str) -> Column:
    return F.when(is_valid, value).otherwise(
        F.raise_error(F.concat_ws(" ", "file_name", F.lit(message)))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of records that have a line break in a quoted field.

    A line starts inside a field if it is preceded by an odd number of quotes. Quotes are counted per file
    block and then summed across blocks, to avoid processing a whole file in one task. Before merging, each
    line is validated against the quote state it starts in. Only lines that need merging are shuffled.
    """
    lines = lines.withColumn(
        "flips",
        F.expr("""(octet_length(text) - octet_length(replace(text, '"'))) % 2"""),
    )
    # Materialize the counted lines, since a later scan may split the files into different blocks.
    lines = materialize(
        lines.mapInArrow(
            count_flips, StructType([*lines.schema]).add("in_block", "long")
        )
    )
    file_window = Window.partitionBy("file")
    blocks = lines.groupBy("file", "block").agg(F.sum("flips").alias("flips"))
    blocks = blocks.select(
        "file",
        "block",
        (F.sum("flips").over(file_window.orderBy("block")) - F.col("flips")).alias(
            "earlier"
        ),
        (F.sum("flips").over(file_window) % 2 == 0).alias("all_closed"),
    )
    lines = lines.join(materialize(blocks), ["file", "block"], "left")
    lines = lines.withColumn("before", F.col("earlier") + F.col("in_block"))
    balanced_line = F.expr(
        """concat(repeat('"', int(before % 2)), text, repeat('"', int((before + flips) % 2)), '\\n')"""
    )
    is_valid = F.col("all_closed") & csv_syntax.has_valid_quoting(balanced_line)
    lines = lines.withColumn(
        "text", _value_or_raise(F.col("text"), is_valid, "has broken quoting")
    )

    is_single_line = F.expr("before % 2 = 0 AND flips = 0").eqNullSafe(True)
    merged_text = F.expr(
        "array_join(sort_array(collect_list(struct(place, text))).text, '\\n') AS text"
    )
    merged = (
        lines.filter(~is_single_line)
        .groupBy(*_FILE_COLUMNS, F.expr("before DIV 2"))
        .agg(F.min("place").alias("place"), merged_text)
    )
    return (
        lines.filter(is_single_line)
        .select(*_FILE_COLUMNS, "place", "text")
        .union(merged.select(*_FILE_COLUMNS, "place", "text"))
    )


def _extract_records(lines: DataFrame) -> DataFrame:
    text = F.expr("if(endswith(text, '\\r'), left(text, length(text) - 1), text)")
    return lines.withColumn("text", text).filter("text != ''")


def _column_position_sql(column: str, source: str | int) -> str:
    """Build SQL for a column's 0-based index in `header`, accepting its declared header or its column name."""
    if isinstance(source, int):
        return str(source - 1)
    matches = f"transform(header, key -> {sql_in('key', [csv_syntax.header_key(source), csv_syntax.header_key(column)])})"
    return f"""CASE size(array_remove({matches}, false))
               WHEN 0 THEN {_ABSENT} WHEN 1 THEN int(array_position({matches}, true)) - 1 ELSE {_REPEATED} END"""


def _profile_files(records: DataFrame, schema: InputSchema) -> DataFrame:
    """Return each file's `width`, column `positions`, header hash and `is_well_quoted` flag."""
    positions = ", ".join(
        _column_position_sql(*column)
        for column in {**schema.fields, **schema.optional}.items()
    )
    # Collecting the check results as a set lets Spark aggregate the text without sorting it.
    quoting_checks = F.collect_set(csv_syntax.has_valid_quoting("text")).alias(
        "verdicts"
    )
    files = records.groupBy("file", "file_name").agg(
        F.min_by("text", "place").alias("text"), quoting_checks
    )
    return materialize(
        files.withColumn("header", csv_syntax.header_keys("text")).selectExpr(
            "file",
            "file_name",
            "xxhash64(text) AS header_digest",
            "size(header) AS width",
            f"array({positions}) AS positions",
            "array_min(verdicts) AS is_well_quoted",
        )
    )


def _build_validation_error(schema: InputSchema) -> Column:
    error = F.when(
        ~F.col("is_well_quoted"),
        "has broken quoting, or a quoted line break that needs multi_line",
    )
    if schema.width:
        width_error = F.format_string(f"has %d fields, not {schema.width}", "width")
        error = error.when(F.col("width") != schema.width, width_error)
    for n, (column, source) in enumerate({**schema.fields, **schema.optional}.items()):
        min_position = 0 if column in schema.fields else _ABSENT
        error = error.when(
            F.col("positions")[n] < min_position,
            f"needs exactly one column headed {source}",
        )
    return error


def read_csv(
    spark: SparkSession,
    path: str,
    schema: InputSchema,
    multi_line: bool = False,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read CSV files with headers into the schema's string columns, plus `file_name` and `modified_at`.

    Column order may vary between files. Empty or missing fields are read as '' and NA as null.
    Empty lines and repeated headers are skipped. Malformed quoting and invalid headers raise immediately;
    a record with too many fields raises when it is evaluated. `multi_line` allows line breaks in quoted
    fields, at the cost of materializing the input. `file_filter` is a predicate on `file_name`; files
    that fail it are never opened.
    """
    lines = _read_lines(spark, path, file_filter)
    records = _extract_records(_merge_multiline_records(lines) if multi_line else lines)
    profiles = _profile_files(records, schema)
    columns = [*schema.fields, *schema.optional]
    error, file_count, *max_positions = profiles.agg(
        F.min(F.concat("file_name", F.lit(" "), _build_validation_error(schema))),
        F.count("*"),
        *(F.max(F.col("positions")[n]) for n in range(len(columns))),
    ).first()
    if error:
        raise InputError(f"{schema.name}: {error}")
    if not file_count and file_filter is None:
        raise InputError(f"{schema.name} has no header")

    df = records.join(profiles.drop("file_name"), "file").filter(
        "xxhash64(text) != header_digest"
    )
    # Using a generator (explode) keeps Spark from recomputing `fields` and `values` in every downstream filter.
    df = df.withColumn(
        "fields", F.explode(F.array(csv_syntax.split_raw_fields("text")))
    )
    selected_fields = F.expr(
        """transform(positions, n -> if(n >= 0, replace(coalesce(get(fields, n), ''), '""', '"'), NULL))"""
    )
    values = _value_or_raise(
        selected_fields,
        F.size("fields") <= F.col("width"),
        "has a record with too many fields",
    )
    return df.withColumn("values", F.explode(F.array(values))).selectExpr(
        *(
            f"nullif(values[{n}], '{MISSING}') AS {column}"
            for n, column in enumerate(columns)
            if max_positions[n] != _ABSENT
        ),
        "file_name",
        "modified_at",
    )
