"""String expressions that distinguish empty strings from nulls."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by `trim`. Other whitespace, such as a non-breaking space, is preserved.
PADDING = " \t\r\n"

# Placeholder for a missing value in extracts, crosswalk keys and upload files.
MISSING = "NA"


def literal(value: str | None) -> str:
    """Render a string or None as a Spark SQL literal. Braces are escaped to prevent `${name}` variable substitution."""
    if value is None:
        return "CAST(NULL AS string)"
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def sql_in(column: str, values: Iterable[str]) -> str:
    """Build a null-safe SQL IN predicate that is false for a null value or an empty list."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IS NOT NULL AND {column} IN ({in_list}))" if in_list else "false"


def trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(PADDING))


def concat_with_na(*parts: Column | str, separator: str = "") -> Column:
    """Concatenate `parts`, replacing nulls with NA to match crosswalk keys such as `RM-NA-IP`."""
    missing = F.lit(MISSING)
    return F.concat_ws(separator, *(F.coalesce(part, missing) for part in parts))


def non_empty_values(*columns: str) -> Column:
    """Return an array of the non-null, non-empty values of `columns`, preserving order."""
    values = ", ".join(f"coalesce({column}, '')" for column in columns)
    return F.expr(f"array_remove(array({values}), '')")


def substring_between(text: Column | str, start: int, end: int) -> Column:
    """Return the substring from `start` to `end` (1-based, inclusive)."""
    return F.substring(text, start, end - start + 1)


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether `pattern` matches the entire string, including any trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))
