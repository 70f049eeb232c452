"""Read previously written upload files.

Spark's CSV reader cannot distinguish an unquoted NA from a quoted one, and it treats a value's trailing
backslash as an escape. Files are therefore read as splittable text and each record is parsed with a regex.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargetally.functions.dates import PERIOD_PATTERN
from chargetally.functions.text import MISSING, literal, sql_in
from chargetally.operators.lookups import look_up
from chargetally.plans.upload_files import FileFormat, Formats, get_format_value
from chargetally.schemas import BATCH_KEYS, UPLOAD_TYPES
from chargetally.workspace import materialize

# Regex for the contents of a quoted value, keyed by the format's quote escape sequence.
_VALUE_PATTERNS = {'""': '(?:[^"]++|"")*+', '\\"': r'(?:[^"]++|(?<=\\)")*'}
_COUNT_PATTERN = "-?[0-9]{1,19}"
_RECORD_END_PATTERN = rf'(?:"|{MISSING}),{_COUNT_PATTERN},(?:{MISSING}|".*")\r?\z'


def _record_pattern(fmt: FileFormat) -> str:
    string_pattern = f'({MISSING}|"{_VALUE_PATTERNS[fmt.escaped_quote]}")'
    field_patterns = [
        string_pattern if dtype == "string" else f"({_COUNT_PATTERN})"
        for dtype in UPLOAD_TYPES.values()
    ]
    return (
        r"\A"
        + ('"[0-9]+",' if fmt.row_numbers else "")
        + ",".join(field_patterns)
        + r"\r?\z"
    )


def _multiline_start_pattern(fmt: FileFormat) -> str:
    """Build a regex matching the first line of a record that has a line break inside a value."""
    value_pattern = _VALUE_PATTERNS[fmt.escaped_quote]
    return rf'\A(?:(?:{MISSING}|{_COUNT_PATTERN}|"{value_pattern}"),){{0,{len(UPLOAD_TYPES)}}}"{value_pattern}\z'


def _extract_partition_value(name: str) -> Column:
    """Extract VALUE from the `name`=VALUE directory. The path is a URI, so percent escapes are double-encoded."""
    encoded = f"substring_index(substring_index(file, '/{name}=', -1), '/', 1)"
    return F.expr(
        f"if(contains(file, '/{name}='), try_url_decode(replace({encoded}, '%25', '%')), NULL)"
    )


def _infer_batch_keys(formats: Formats) -> dict[str, Column]:
    """Infer a file's `feed` and `batch_id` from its partition directories.

    Fall back to the configured feed, if there is only one, and to the last period token in the file name.
    """
    default_feed = F.expr(literal(next(iter(formats)) if len(formats) == 1 else None))
    last_period = F.regexp_extract(
        F.substring_index("file", "/", -1), f".*({PERIOD_PATTERN})", 1
    )
    return {
        "feed": F.coalesce(_extract_partition_value("feed"), default_feed),
        "batch_id": F.coalesce(
            _extract_partition_value("batch_id"), F.nullif(last_period, F.lit(""))
        ),
    }


def _merge_multiline_records(fragments: DataFrame, formats: Formats) -> DataFrame:
    """Merge the lines of records that have a line break inside a value.

    Each fragment is grouped with the next line that ends a record. Those lines are counted per file
    block and then summed across blocks, to avoid processing a whole file in one task.
    Lines with no valid record start or end, such as those from an unrelated file, are left unmerged.
    """
    fragments = fragments.withColumn(
        "closes", F.col("text").rlike(_RECORD_END_PATTERN).cast("long")
    )
    index_in_block = F.sum("closes").over(
        Window.partitionBy("file", "block").orderBy("order")
    ) - F.col("closes")
    block_offset = F.sum("closes").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("closes")
    block_counts = fragments.groupBy("file", "block").agg(
        F.sum("closes").alias("closes")
    )
    fragments = fragments.join(
        block_counts.select("file", "block", block_offset.alias("offset")),
        ["file", "block"],
    )
    fragments = fragments.withColumn("record_no", index_in_block + F.col("offset"))

    is_record_start = F.regexp_like(
        "text", get_format_value(formats, _multiline_start_pattern)
    ).alias("opens")
    first_non_empty = F.min(
        F.when(
            ~F.col("text").isin("", "\r"), F.struct("block", "order", is_record_start)
        )
    )
    is_record = (first_non_empty["opens"] & (F.max("closes") == 1)).alias("is_record")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "order", "text")))[
        "text"
    ]
    return (
        look_up(
            fragments,
            fragments.groupBy("file", "record_no").agg(is_record),
            ["file", "record_no"],
        )
        .groupBy("file", *BATCH_KEYS, F.expr("if(is_record, record_no, -1 - order)"))
        .agg(F.btrim(F.array_join(sorted_lines, "\n"), F.lit("\r\n")).alias("text"))
        .filter("text != ''")
        .select("file", *BATCH_KEYS, "text")
    )


def _read_parsed_lines(spark: SparkSession, folder: str, formats: Formats) -> DataFrame:
    """Read all non-header lines, parsing complete records into `fields` and keeping the rest as raw `text`."""
    reader = spark.read.options(
        lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    headers = sorted(
        {
            fmt.header_line + suffix
            for fmt in formats.values()
            if fmt.header
            for suffix in ("", "\r")
        }
    )
    # Lines never contain a newline, so it is a safe field delimiter. This needs one regex match, not one per field.
    replacement = "\n".join(f"${n}" for n in range(1, len(UPLOAD_TYPES) + 1))
    return (
        reader.text(folder)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS order",
            "value AS text",
        )
        .withColumns(_infer_batch_keys(formats))
        .filter(
            f"(feed IS NULL OR {sql_in('feed', formats)}) AND NOT {sql_in('text', headers)}"
        )
        .withColumn(
            "fields",
            F.split(
                F.regexp_replace(
                    "text", get_format_value(formats, _record_pattern), replacement
                ),
                "\n",
            ),
        )
        .withColumn("text", F.expr("if(size(fields) = 1, text, NULL)"))
    )


def read_upload_files(spark: SparkSession, folder: str, formats: Formats) -> DataFrame:
    """Read the upload files under `folder` for the feeds in `formats`, scanning each file once.

    Files are expected under feed=FEED/batch_id=BATCH. With a single feed, they may be in any
    subdirectory if named like `x_JAN2022.csv` or `x_31DEC2021 to 31JAN2022.csv`.

    Returns `file`, `feed`, `batch_id` and the upload columns. `volume` is null if and only if the record
    does not match its feed's format. `feed` and `batch_id` are null when they cannot be inferred.
    """
    lines = materialize(_read_parsed_lines(spark, folder, formats))
    capture_groups = ", ".join(
        f"regexp_extract(text, pattern, {n})" for n in range(1, len(UPLOAD_TYPES) + 1)
    )
    merged = _merge_multiline_records(lines.filter("text IS NOT NULL"), formats)
    merged = merged.withColumn("pattern", get_format_value(formats, _record_pattern))
    records = (
        lines.filter("text IS NULL")
        .select("file", *BATCH_KEYS, "fields")
        .unionByName(
            merged.selectExpr("file", *BATCH_KEYS, f"array({capture_groups}) AS fields")
        )
        .withColumn("escaped", get_format_value(formats, lambda fmt: fmt.escaped_quote))
    )

    def parse_field_sql(field: str, dtype: str) -> str:
        if dtype != "string":
            return f"try_cast({field} AS {dtype})"
        return f"""if({field} = '{MISSING}', NULL, replace(substr({field}, 2, length({field}) - 2), escaped, '"'))"""

    column_exprs = (
        f"{parse_field_sql(f'fields[{n}]', dtype)} AS {name}"
        for n, (name, dtype) in enumerate(UPLOAD_TYPES.items())
    )
    return records.selectExpr("file", *BATCH_KEYS, *column_exprs)
