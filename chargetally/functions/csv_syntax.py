"""Native Spark expressions for parsing RFC 4180 records, fields and header names.

Spark's CSV reader silently repairs malformed quoting and pads or truncates records. Ingestion has
to report those errors, so it parses the text with regexes instead. All quantifiers are possessive,
so matching runs in linear time and constant stack space regardless of input length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargetally.functions.text import full_match

_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_NOT_ALPHANUMERIC = "[^A-Za-z0-9]"


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def has_valid_quoting(text: Column | str) -> Column:
    """Check whether every quote opens a field, closes a field or is escaped by doubling inside a quoted field."""
    return full_match(text, r'(?:[^"]++|(?<![^,\n])(?:"[^"]*+")++(?=,|\r?\n|\z))*+')


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines. Assumes valid quoting."""
    return F.regexp_extract_all(text, F.lit(r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'), 0)


def first_record(text: Column | str) -> Column:
    """Return the first record if it is well formed, otherwise null. The remaining text is not validated."""
    return F.nullif(
        F.regexp_extract(text, rf"\A(?:\r?\n)*+({_RECORD})(?:\r?\n|\z)", 1), F.lit("")
    )


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into fields, stripping enclosing quotes but leaving inner quotes escaped."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit('"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'), 1
    )


def fields(record: Column | str) -> Column:
    return F.transform(
        split_raw_fields(record),
        lambda field: F.replace(field, F.lit('""'), F.lit('"')),
    )


def field_count(record: Column | str) -> Column:
    return F.length(F.regexp_replace(record, '"[^"]*+"|[^",]++', "")) + 1


def header_key(name: str) -> str:
    """Normalize a header name for comparison by keeping only ASCII letters and digits and lowercasing it."""
    return re.sub(_NOT_ALPHANUMERIC, "", name).lower()


def header_key_expr(name: Column) -> Column:
    """Return the column expression equivalent of `header_key`."""
    return F.lower(F.regexp_replace(name, _NOT_ALPHANUMERIC, ""))


def header_keys(record: Column | str) -> Column:
    """Return the `header_key` of every field in a record."""
    keys = F.transform(
        split_raw_fields(record),
        lambda name: F.regexp_replace(name, _NOT_ALPHANUMERIC, ""),
    )
    return F.split(F.lower(F.array_join(keys, ",")), ",")


def to_snake_case(name: Column) -> Column:
    """Convert to a valid snake_case column name: `Pat.Type`, `PatType` and `PAT TYPE` all become `pat_type`."""
    underscored = F.regexp_replace(
        name, f"(?<=[a-z])(?=[A-Z])|{_NOT_ALPHANUMERIC}++", "_"
    )
    return F.regexp_replace(
        F.lower(F.btrim(underscored, F.lit("_"))), r"\A(?![a-z])", "x"
    )


def make_names_unique(names: Column) -> Column:
    """Rename duplicates from left to right by appending the first unused suffix (`_1`, `_2`, ...)."""

    def append_unique(seen: Column, name: Column) -> Column:
        candidates = F.transform(
            seen, lambda _, index: F.concat_ws("_", name, (index + 1).cast("string"))
        )
        unique_name = F.when(
            F.array_contains(seen, name), F.get(F.array_except(candidates, seen), 0)
        ).otherwise(name)
        return F.array_append(seen, unique_name)

    return F.aggregate(names, F.array().cast("array<string>"), append_unique)
