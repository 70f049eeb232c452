"""Column expressions for an exam's charge slots, modifiers and MRN. Inputs must already be trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargetally.functions.text import concat_with_na, sql_in
from chargetally.schemas import EXTRACT_FIELDS, MODIFIER_COLUMNS, CHARGE_SLOT_COLUMNS

# Modifiers recognized by the downstream system. Matching is case-sensitive, so `TC` is not allowed.
ALLOWED_MODIFIERS = ("26", "50", "53", "tc")


def line_count() -> Column:
    """Count the exam's non-empty charge slots."""
    return F.expr(
        " + ".join(f"if({slot} != '', 1L, 0L)" for slot in CHARGE_SLOT_COLUMNS)
    )


def all_modifiers() -> Column:
    return concat_with_na(*MODIFIER_COLUMNS)


def allowed_or_blank(
    modifier: str, allowed: tuple[str, ...] = ALLOWED_MODIFIERS
) -> Column:
    return F.expr(f"if({sql_in(modifier, allowed)}, {modifier}, '')")


def concat_allowed_modifiers(allowed: tuple[str, ...] = ALLOWED_MODIFIERS) -> Column:
    """Concatenate the allowed modifiers in slot order, keeping duplicates."""
    return F.concat(
        *(allowed_or_blank(modifier, allowed) for modifier in MODIFIER_COLUMNS)
    )


def has_patient() -> Column:
    """Check whether the patient is identified. Registration uses an all-zero MRN for unidentified patients."""
    return F.col("mrn").rlike("[^0]")


def fingerprint() -> Column:
    """Return a SHA-256 hash of all extract fields to shuffle in their place. Null and empty values hash differently."""
    return F.expr(f"unhex(sha2(to_json(array({', '.join(EXTRACT_FIELDS)})), 256))")
