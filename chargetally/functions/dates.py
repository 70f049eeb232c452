"""Date parsing and formatting for extracts, uploads and file names. Parsers return null on invalid input."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargetally.functions.text import substring_between, concat_with_na, full_match

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_YEAR = "(?!0000)[0-9]{4}"

# A period token identifies a month, e.g. JAN2022.
PERIOD_PATTERN = f"(?:{'|'.join(MONTHS)}){_YEAR}"


def is_period(token: str) -> bool:
    return re.fullmatch(PERIOD_PATTERN, token) is not None


def split_date_parts(exam_date: Column | str) -> tuple[Column, Column, Column]:
    """Split an extract date into year, month and day by position, as separators and the trailing time vary."""
    return (
        substring_between(exam_date, 1, 4),
        substring_between(exam_date, 6, 7),
        substring_between(exam_date, 9, 10),
    )


def format_upload_date(exam_date: Column | str) -> Column:
    """Reformat an extract date as MM/dd/yyyy without validating it, so that no volume is dropped."""
    year, month, day = split_date_parts(exam_date)
    return concat_with_na(month, day, year, separator="/")


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null unless the entire string is a valid date."""
    return F.when(full_match(text, f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"), text).try_cast(
        "date"
    )


def parse_service_date(exam_date: Column | str) -> Column:
    """Parse the date of service from an extract date string."""
    return parse_iso_date(F.concat_ws("-", *split_date_parts(exam_date)))


def upload_day(text: Column | str) -> Column:
    """Parse a month/day/year date, returning null unless the entire string is a valid date."""
    pattern = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
    return F.when(
        full_match(text, pattern), F.regexp_replace(text, pattern, "$3-$1-$2")
    ).try_cast("date")


def parse_freeform_date(text: Column) -> Column:
    """Parse a manually entered date, trying year-first, month-first and day-first formats in that order.

    A trailing time is ignored, and two-digit years are interpreted as 20xx.
    """
    pattern = r"\A([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4}|[0-9]{2})(?![0-9])"
    first, second, year = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    candidates = (
        F.concat_ws("/", *parts, F.lpad(year, 4, "20"))
        for parts in ((first, second), (second, first))
    )
    return F.coalesce(parse_service_date(text), *map(upload_day, candidates))


def period_start(token: Column | str) -> Column:
    """Return the first day of the month identified by a period token."""
    month = F.find_in_set(substring_between(token, 1, 3), F.lit(",".join(MONTHS)))
    year = substring_between(token, 4, 7).try_cast("int")
    return F.when(full_match(token, PERIOD_PATTERN), F.make_date(year, month, F.lit(1)))


def period_token(day: Column | str) -> Column:
    return F.upper(F.date_format(day, "MMMyyyy"))


def day_token(day: Column | str) -> Column:
    """Format a date for use in file names, e.g. 04JAN2022."""
    return F.upper(F.date_format(day, "ddMMMyyyy"))


def range_label(first_day: Column | str, last_day: Column | str) -> Column:
    return F.concat(day_token(first_day), F.lit(" to "), day_token(last_day))


def month_index(day: Column | str) -> Column:
    """Return a sequential calendar month index, for exact month differences and window ranges."""
    return (F.year(day) * 12 + F.month(day)).cast("long")


def time_bucket(timestamp: Column, hours: int) -> Column:
    """Return the index of the `hours`-wide bucket that contains a TIMESTAMP_NTZ value."""
    epoch_seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(20, 6)"
    )
    return F.floor(F.floor(epoch_seconds).cast("long") / (hours * 3600))
