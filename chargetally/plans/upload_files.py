"""Upload file naming and serialization, matching the downstream system's format byte for byte."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.functions.dates import range_label, upload_day
from chargetally.functions.text import concat_with_na
from chargetally.operators.rows import number_positions, with_positions
from chargetally.schemas import BATCH_KEYS, UPLOAD_TYPES

# The downstream system's names for the eight upload columns.
HEADER_NAMES = (
    "Facility",
    "Site",
    "DeptID",
    "Date",
    "Date2",
    "CPT4",
    "volume",
    "Budget",
)

_UNSAFE_FILENAME_PATTERN = r"[/\\:\p{Cntrl}]"


@dataclass(frozen=True)
class FileFormat:
    """A CSV dialect for upload files. All dialects quote strings, leave the count unquoted and write null as unquoted NA.

    A `chronological` file is sorted by date and named after its date range. Other files are
    sorted by department, with `last_departments` at the end, and named after their batch.
    """

    header: bool
    row_numbers: bool
    escaped_quote: str
    chronological: bool
    last_departments: tuple[str, ...] = ()

    @property
    def header_line(self) -> str | None:
        names = ("", *HEADER_NAMES) if self.row_numbers else HEADER_NAMES
        return ",".join(f'"{name}"' for name in names) if self.header else None


HEADER_FORMAT = FileFormat(
    header=True, row_numbers=False, escaped_quote='""', chronological=True
)
NUMBERED_FORMAT = FileFormat(
    header=True, row_numbers=True, escaped_quote='""', chronological=True
)
HEADERLESS_FORMAT = FileFormat(
    header=False,
    row_numbers=False,
    escaped_quote='\\"',
    chronological=False,
    last_departments=("OR_A", "OR_B"),
)

# Maps feed names to their formats. Unlisted feeds default to the headerless format.
Formats = Mapping[str, FileFormat]


def get_format_value(
    formats: Formats, getter: Callable[[FileFormat], object]
) -> Column:
    """Return a column with the result of `getter` for the file format of each row's feed."""
    default = getter(HEADERLESS_FORMAT)
    result = F.lit(default)
    for feed, fmt in formats.items():
        if getter(fmt) != default:
            result = F.when(F.col("feed") == feed, F.lit(getter(fmt))).otherwise(result)
    return result


def _format_record(formats: Formats) -> Column:
    quote = F.lit('"')
    escaped_quote = get_format_value(formats, lambda fmt: fmt.escaped_quote)
    fields = [
        (
            F.concat(quote, F.replace(name, quote, escaped_quote), quote)
            if dtype == "string"
            else F.expr(f"string({name})")
        )
        for name, dtype in UPLOAD_TYPES.items()
    ]
    return concat_with_na(*fields, separator=",")


def with_file_positions(
    upload: DataFrame, formats: Formats, batch_keys: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Apply `with_positions` to the upload in file line order, sorting by code point with nulls last.

    A newly built upload still has `raw_date` and its keys are unique. Stored rows lack that column
    and may have duplicate keys, so their dates sort by year first and the full line breaks ties.
    """
    has_raw_date = "raw_date" in upload.columns
    is_chronological = get_format_value(formats, lambda fmt: fmt.chronological)
    last_departments = get_format_value(formats, lambda fmt: list(fmt.last_departments))
    date_sort_key = F.expr("raw_date" if has_raw_date else "substr(start_date, 7, 4)")
    sort_keys = {
        "_section": ~is_chronological
        & F.coalesce(F.array_contains(last_departments, F.col("dep_id")), F.lit(False)),
        "_lead": F.when(is_chronological, date_sort_key).otherwise(F.col("dep_id")),
        "_end": F.when(~is_chronological, F.col("end_date")),
        "_line": F.lit("") if has_raw_date else _format_record(formats),
    }
    sort_order = [
        *batch_keys,
        "_section",
        *map(F.asc_nulls_last, ("_lead", "start_date", "_end", "cpt")),
        "_line",
    ]
    return with_positions(upload.withColumns(sort_keys), sort_order).drop(*sort_keys)


def _with_line_text(df: DataFrame, formats: Formats) -> DataFrame:
    line = _format_record(formats)
    if "row_no" in df.columns:
        row_number = F.when(
            get_format_value(formats, lambda fmt: fmt.row_numbers),
            F.expr("""concat('"', row_no, '"')"""),
        )
        line = F.concat_ws(",", row_number, line)
    return df.withColumn("line_text", line)


def build_data_lines(
    sorted_df: DataFrame, formats: Formats, batch_keys: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Serialize the output of `with_file_positions`, returning the batch keys, `position` and `line_text`.

    `sorted_df` must be materialized if any format uses row numbers.
    """
    if any(fmt.row_numbers for fmt in formats.values()):
        sorted_df = number_positions(
            sorted_df, batch_keys, "row_no"
        ).sortWithinPartitions("position")
    return _with_line_text(sorted_df, formats).select(
        *batch_keys, "position", "line_text"
    )


def build_numbered_lines(sorted_df: DataFrame, formats: Formats) -> DataFrame:
    """Build every line of each batch's file, including headers, with its `line_no`.

    `sorted_df` must be the materialized output of `with_file_positions`.
    """
    header = get_format_value(formats, lambda fmt: fmt.header_line).cast("string")
    lines = _with_line_text(number_positions(sorted_df, BATCH_KEYS, "row_no"), formats)
    lines = lines.select(
        *BATCH_KEYS,
        (F.col("row_no") + F.isnotnull(header).cast("int")).alias("line_no"),
        "line_text",
    )
    headers = sorted_df.select(
        *BATCH_KEYS, F.expr("1L AS line_no"), header.alias("line_text")
    )
    return lines.unionByName(headers.filter("line_text IS NOT NULL").distinct())


def build_batch_folder(batch_keys: Sequence[str] = BATCH_KEYS) -> Column:
    """Build a unique relative folder path for each batch, e.g. `feed=direct/batch_id=JAN2022`."""
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), F.url_encode(name)) for name in batch_keys)
    )


def build_flat_name(stem: str, batch_keys: Sequence[str] = BATCH_KEYS) -> Column:
    """Build a batch's base file name for a folder shared by all batches, e.g. `volumes_north_cdm_JAN2022`."""

    def encode_if_unsafe(name: str) -> Column:
        return F.when(
            F.col(name).rlike(_UNSAFE_FILENAME_PATTERN), F.url_encode(name)
        ).otherwise(F.col(name))

    return F.concat_ws(
        "_",
        F.lit(stem),
        *(encode_if_unsafe(name) for name in batch_keys if name not in BATCH_KEYS),
        *map(encode_if_unsafe, BATCH_KEYS),
    )


def extract_flat_name(file_name: str) -> Column:
    """Extract the batch's base name (see `build_flat_name`) from a file name in the shared folder."""
    return F.regexp_replace(
        file_name, r"(?:_\d\d[A-Z]{3}\d{4} to \d\d[A-Z]{3}\d{4})?\.csv\z", ""
    )


def with_file_name(
    batches: DataFrame, batch_keys: Sequence[str] = BATCH_KEYS, stem: str | None = None
) -> DataFrame:
    """Add each batch's relative `file_name`, which includes its `file_label` and is null if the label is null.

    With a `stem`, the file goes directly in the output folder; otherwise it goes under `build_batch_folder`'s path.
    """
    if stem:
        name = F.concat_ws(
            "_", build_flat_name(stem, batch_keys), F.nullif("file_label", "batch_id")
        )
    else:
        base_name = F.concat_ws(
            "_", *(name for name in batch_keys if name != "batch_id"), "file_label"
        )
        name = F.concat_ws(
            "/",
            build_batch_folder(batch_keys),
            F.regexp_replace(base_name, _UNSAFE_FILENAME_PATTERN, "-"),
        )
    return batches.withColumn(
        "file_name", F.when(F.isnotnull("file_label"), F.concat(name, F.lit(".csv")))
    )


def compute_day_bounds(
    upload: DataFrame, batch_keys: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Compute each batch's `first_day` and `last_day`, and count rows with no valid date as `bad_dates`."""
    date_counts = (
        upload.groupBy(*batch_keys, "start_date")
        .count()
        .withColumn("day", upload_day("start_date"))
    )
    return date_counts.groupBy(*batch_keys).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.expr("sum(if(day IS NULL, count, 0))").alias("bad_dates"),
    )


def build_file_names(
    upload: DataFrame,
    formats: Formats,
    batch_keys: Sequence[str] = BATCH_KEYS,
    stem: str | None = None,
) -> DataFrame:
    """Return the result of `compute_day_bounds` with each batch's `file_label` and relative `file_name`.

    Both are null for a batch that is named after its date range but has an unparseable date, because
    the name would misstate what the file covers.
    """
    is_chronological = get_format_value(formats, lambda fmt: fmt.chronological)
    date_range = F.when(F.col("bad_dates") == 0, range_label("first_day", "last_day"))
    label = F.when(is_chronological, date_range).otherwise(F.col("batch_id"))
    return with_file_name(
        compute_day_bounds(upload, batch_keys).withColumn("file_label", label),
        batch_keys,
        stem,
    )
