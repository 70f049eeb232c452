"""Clean wide exam records and unpivot them into charge lines."""

from pyspark.sql import DataFrame

from chargetally.functions.dates import parse_service_date
from chargetally.functions.text import PADDING
from chargetally.schemas import EXTRACT_FIELDS, CHARGE_SLOT_COLUMNS


def trim_fields(exams: DataFrame) -> DataFrame:
    """Strip the padding from every extract field. Spark prunes the fields that a plan does not use."""
    return exams.selectExpr(
        *(
            (
                f"btrim({name}, {PADDING!r}) AS {name}"
                if name in EXTRACT_FIELDS
                else f"`{name}`"
            )
            for name in exams.columns
        )
    )


def clean_exams(exams: DataFrame) -> DataFrame:
    """Trim the exam fields and add `service_day`, which is null if the date cannot be parsed."""
    return trim_fields(exams).withColumn("service_day", parse_service_date("exam_date"))


def charge_lines(trimmed_exams: DataFrame) -> DataFrame:
    """Unpivot the charge slots into `slot_no` and `charge_code`, with one row per non-empty slot.

    Volume is measured in charge lines, so a code that appears in two slots produces two rows.
    """
    id_columns = [
        f"`{name}`" for name in trimmed_exams.columns if name not in CHARGE_SLOT_COLUMNS
    ]
    return (
        trimmed_exams.selectExpr(
            *id_columns,
            f"posexplode(array({', '.join(CHARGE_SLOT_COLUMNS)})) AS (slot, charge_code)",
        )
        .filter("charge_code != ''")
        .selectExpr(*id_columns, "slot + 1L AS slot_no", "charge_code")
    )
