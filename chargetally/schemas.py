"""Schema definitions and validation for the inputs and the upload record."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input fails validation. The message never includes the input's data values."""


CHARGE_SLOT_COLUMNS = tuple(f"charge_{n}" for n in range(1, 9))
MODIFIER_COLUMNS = tuple(f"charge_mod_{n}" for n in range(1, 5))

# Ingestion metadata columns. They are not fields of the extract itself.
DELIVERY_TYPES = {
    "feed": "string",
    "batch_id": "string",
    "received_at": "timestamp_ntz",
}

UPLOAD_TYPES = {
    "partner": "string",
    "hosp": "string",
    "dep_id": "string",
    "start_date": "string",
    "end_date": "string",
    "cpt": "string",
    "volume": "bigint",
    "budget": "string",
}
UPLOAD_COLUMNS = tuple(UPLOAD_TYPES)

# A batch is one feed's upload for one posting month.
BATCH_KEYS = ("feed", "batch_id")


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


@dataclass(frozen=True)
class InputSchema:
    """The expected schema of an input.

    `fields` maps each required string column to its header or 1-based position in the source file.
    `optional` columns are read only if their header is present. `width` is the exact field count,
    if fixed. `typed` lists required columns that exist only in table inputs.
    """

    name: str
    fields: Mapping[str, str | int] = field(default_factory=dict)
    optional: Mapping[str, str] = field(default_factory=dict)
    width: int | None = None
    typed: Mapping[str, str] = field(default_factory=dict)
    is_extract: bool = False

    @property
    def types(self) -> dict[str, str]:
        return {**dict.fromkeys(self.fields, "string"), **self.typed}

    def check_width(self, width: int) -> None:
        if self.width not in (None, width):
            raise InputError(f"{self.name} has {width} fields, not {self.width}")

    def check(self, df: DataFrame) -> DataFrame:
        """Return `df` if its column count, names and types match the schema; raise InputError otherwise."""
        actual_types = dict(df.dtypes)
        self.check_width(len(actual_types.keys() - DELIVERY_TYPES.keys()))
        for column, expected_type in self.types.items():
            if column not in actual_types:
                raise InputError(f"{self.name} lacks the column {column}")
            if actual_types[column] != expected_type:
                raise InputError(
                    f"{self.name}.{column} is {actual_types[column]}, not {expected_type}"
                )
        return df


CHARGE_DETAIL = InputSchema(
    "charge_detail",
    {
        "mrn": "MRN",
        "pat_name": "Name",
        "acc": "ACC",
        "exam_date": "Date",
        "org": "Org",
        "resource_code": "Resource",
        "pat_type": "Pat Type",
        "pat_location": "location",
        "visit": "Visit",
        **{
            slot: position
            for position, slot in enumerate(CHARGE_SLOT_COLUMNS, start=10)
        },
        **{
            modifier: f"Charge Mod {n}"
            for n, modifier in enumerate(MODIFIER_COLUMNS, start=1)
        },
    },
    width=21,
    typed={"batch_id": "string"},
    is_extract=True,
)
# Charge extract fields that are resolved by header rather than by position.
FIELD_HEADERS = {
    name: source
    for name, source in CHARGE_DETAIL.fields.items()
    if isinstance(source, str)
}
OR_EXAMS = InputSchema(
    "or_exams",
    {
        "mrn": "MRN",
        "pat_name": "Name",
        "acc": "ACC",
        "exam_date": "Date",
        "exam": "Exam",
        "exam_modifier": "Exam Modifier",
        "org": "Org",
        "resource_code": "Resource",
    },
    width=9,
    typed={"batch_id": "string"},
    is_extract=True,
)
OR_LOG = replace(OR_EXAMS, name="or_log")
CDM_NARROW = InputSchema(
    "cdm_narrow",
    {"charge_code_out": "CHARGE_CODE_OUT", "optb_cpt4": "OPTB_cpt4"},
    width=3,
)
CDM_WIDE = InputSchema(
    "cdm_wide",
    {
        "charge_code": "CHARGE CODE",
        "charge_desc": "CHARGE DESC",
        "department_code": "DEPARTMENT CODE",
        "general_cpt4_code": "GENERAL CPT4 CODE",
    },
    width=55,
)
MODALITY_MAP = InputSchema(
    "modality_map",
    {"resource_code": "Resource", "modality": "Modality"},
    optional={
        name: header
        for name, header in FIELD_HEADERS.items()
        if name != "resource_code"
    },
)
PAT_MAP = InputSchema("pat_map", {"code": "Code", "ip_or_op": "IP or OP"})
DEPT_MAP = InputSchema("dept_map", {"dept": "Dept", "dept_name": 2}, width=2)
XWALK_MODALITY = InputSchema(
    "xwalk_modality", {"dep_key": "Identifier", "dep_id": "DepID"}
)
XWALK_CDM = InputSchema("xwalk_cdm", XWALK_MODALITY.fields)
UPLOAD_HISTORY = InputSchema(
    "upload_history", typed={"feed": "string", "batch_id": "string", **UPLOAD_TYPES}
)
EXTRACT_FILES = InputSchema(
    "extract_files",
    typed={
        "file_id": "bigint",
        "file_path": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
)
WORKBOOK_FILES = InputSchema(
    "workbook_files",
    typed={
        "workbook_id": "bigint",
        "file_path": "string",
        "received_at": "timestamp_ntz",
        "xlsx_bytes": "binary",
    },
)

LOOKUPS = (
    CDM_NARROW,
    CDM_WIDE,
    MODALITY_MAP,
    PAT_MAP,
    DEPT_MAP,
    XWALK_MODALITY,
    XWALK_CDM,
)
INPUT_SCHEMAS = {
    schema.name: schema
    for schema in (
        CHARGE_DETAIL,
        OR_EXAMS,
        OR_LOG,
        *LOOKUPS,
        UPLOAD_HISTORY,
        EXTRACT_FILES,
        WORKBOOK_FILES,
    )
}

EXTRACT_FIELDS = tuple(CHARGE_DETAIL.fields)
PATIENT_FIELDS = ("mrn", "pat_name")
