"""The four feeds that aggregate a charge extract into daily volumes per department and billing code.

Every feed trims its exam fields, explodes exams into charge lines, maps each line to a department
and a code, and counts the lines. A feed only builds a query plan, so the same rules apply to monthly
runs, backfills, streaming and multi-site runs. When the lookups are small enough to broadcast, only
partial aggregates are shuffled, which also mitigates skew from frequent codes.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.functions.charges import (
    ALLOWED_MODIFIERS,
    all_modifiers,
    concat_allowed_modifiers,
)
from chargetally.functions.dates import format_upload_date
from chargetally.functions.text import concat_with_na, literal, sql_in
from chargetally.operators.lines import charge_lines, trim_fields
from chargetally.operators.lookups import look_up, translate
from chargetally.operators.rows import union_all
from chargetally.plans.upload_files import (
    HEADER_FORMAT,
    HEADERLESS_FORMAT,
    NUMBERED_FORMAT,
    FileFormat,
)
from chargetally.schemas import (
    CDM_WIDE,
    EXTRACT_FIELDS,
    CHARGE_SLOT_COLUMNS,
    UPLOAD_COLUMNS,
    InputError,
)

Tables = Mapping[str, DataFrame]

# Columns that uniquely identify a row within a batch's upload.
COUNT_KEYS = ("branch", "raw_date", "dep_id", "start_date", "cpt")


def get_charge_master_entries(
    cdm_wide: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop the wide charge master's price columns and deduplicate. A code with two descriptions keeps both rows."""
    return cdm_wide.select(*scope, *CDM_WIDE.fields).distinct()


def _literal_columns(**values: str | None) -> dict[str, Column]:
    return {name: F.expr(literal(value)) for name, value in values.items()}


def _keys(scope: Sequence[str], **join_keys: str) -> dict[str, str]:
    return {**{name: name for name in scope}, **join_keys}


@dataclass(frozen=True)
class UploadBranch:
    """One part of an upload before aggregation.

    `lines` holds `volume` and the grouping keys. `implied` defines the remaining COUNT_KEYS, which
    are constant or derived from the grouping keys and so are kept out of the shuffle.
    """

    lines: DataFrame
    implied: Mapping[str, Column]

    def keyed(self) -> DataFrame:
        return self.lines.withColumns(dict(self.implied))

    def summed(self) -> DataFrame:
        group_keys = [name for name in self.lines.columns if name != "volume"]
        return (
            self.lines.groupBy(*group_keys)
            .agg(F.expr("sum(volume) AS volume"))
            .withColumns(dict(self.implied))
        )


@dataclass(frozen=True)
class OperatingRoomConfig:
    """Settings for an organisation's operating-room exams, which have no charges and count once under a fixed code."""

    org: str
    dep_id: str
    cpt: str = "71045"

    def counted(self, or_exams: DataFrame) -> DataFrame:
        """Filter to this organisation's exams. This extract is not trimmed, so `org` must match exactly."""
        return or_exams.filter(f"org = {literal(self.org)}")

    def branch(self, or_exams: DataFrame, *passthrough_columns: str) -> UploadBranch:
        """Build the operating-room branch. Its dates are already month-first, so they are uploaded unchanged."""
        lines = self.counted(or_exams).selectExpr(
            *passthrough_columns, "exam_date AS start_date", "1L AS volume"
        )
        return UploadBranch(
            lines,
            _literal_columns(
                branch="or", raw_date=None, dep_id=self.dep_id, cpt=self.cpt
            ),
        )


@dataclass(frozen=True, kw_only=True)
class Feed(ABC):
    """Base class with the pipeline steps and sender constants shared by all feeds.

    Methods take `tables`, a mapping from input names to DataFrames, in which a qualified name such
    as `cdm.pat_map` overrides an input for one feed. `scope` lists columns, such as `site`, that are
    present in all extracts and lookups and are added to the join and grouping keys.
    """

    name: str
    partner: str = "P001"
    hosp: str = "H001"
    budget: str = "0"
    operating_room: OperatingRoomConfig | None = None

    dialect: ClassVar[FileFormat]
    lookup_names: ClassVar[tuple[str, ...]] = ()
    # Exam columns that `place` requires in addition to the charge code and suffix.
    placed_by: ClassVar[tuple[str, ...]] = ()
    # Date column to group by: the formatted upload date or the raw exam date.
    dated_by: ClassVar[str] = "start_date"
    # Whether to reject a site's workbook, rather than just report it, if a column the feed uses has no header.
    needs_headed_lookups: ClassVar[bool] = False

    @abstractmethod
    def suffix(self) -> Column:
        """Return the modifier suffix appended to each billing code of a trimmed exam."""

    @abstractmethod
    def place(
        self, lines: DataFrame, tables: Tables, scope: Sequence[str] = ()
    ) -> DataFrame:
        """Add `cpt`, and `dep_id` if it varies, to charge lines. Lookup joins may drop or fan out rows."""

    def exclusion(self) -> Column:
        """Return the exclusion reason for a trimmed exam, or null if it is included."""
        return F.lit(None).cast("string")

    @property
    def input_names(self) -> tuple[str, ...]:
        return (
            "charge_detail",
            *(("or_exams",) if self.operating_room else ()),
            *self.lookup_names,
        )

    @property
    def file_format(self) -> FileFormat:
        last_departments = self.dialect.last_departments
        if (
            self.operating_room is None
            or self.operating_room.dep_id in last_departments
        ):
            return self.dialect
        return replace(self.dialect, last_departments=(self.operating_room.dep_id,))

    def table(self, tables: Tables, name: str) -> DataFrame:
        """Return the input table `name` for this feed, filtering a shared table to this feed's rows."""
        qualified_name = f"{self.name}.{name}"
        table = tables[qualified_name if qualified_name in tables else name]
        return (
            table.filter(f"feed = {literal(self.name)}")
            if "feed" in table.columns
            else table
        )

    def lines(self, tables: Tables, *passthrough_columns: str) -> DataFrame:
        """Return the charge lines of included exams, with `passthrough_columns` and the columns `place` requires."""
        exams = trim_fields(self.table(tables, "charge_detail")).filter(
            F.isnull(self.exclusion())
        )
        lines = charge_lines(
            exams.withColumns(
                {"start_date": format_upload_date("exam_date"), "suffix": self.suffix()}
            )
        )
        return lines.selectExpr(
            *passthrough_columns, *self.placed_by, "charge_code", "suffix"
        )

    def _volumes(self, tables: Tables, scope: Sequence[str]) -> DataFrame:
        """Return the charge lines mapped by `place`, with the number of lines each row represents as `volume`."""
        lines = self.lines(tables, *scope, "batch_id", self.dated_by)
        if scope:
            # Scoped lookups grow with the data and need a shuffle join, so pre-aggregate identical lines.
            return self.place(
                lines.groupBy(*lines.columns).agg(F.expr("count(*) AS volume")),
                tables,
                scope,
            )
        return self.place(lines.selectExpr("*", "1L AS volume"), tables)

    def _main_branch(self, volumes: DataFrame, scope: Sequence[str]) -> UploadBranch:
        lines = volumes.selectExpr(
            *scope, "batch_id", "start_date", "dep_id", "cpt", "volume"
        )
        return UploadBranch(lines, _literal_columns(branch="main", raw_date=None))

    def branches(
        self,
        tables: Tables,
        scope: Sequence[str] = (),
        counted: DataFrame | None = None,
    ) -> list[UploadBranch]:
        """Build the charge line branch and, if configured, the operating-room branch. Each is aggregated separately.

        Pass pre-aggregated lines with a `volume` column as `counted` to avoid scanning the charge extract.
        """
        volumes = (
            self._volumes(tables, scope)
            if counted is None
            else self.place(counted, tables, scope)
        )
        main_branch = self._main_branch(volumes, scope)
        if self.operating_room is None:
            return [main_branch]
        return [
            main_branch,
            self.operating_room.branch(
                self.table(tables, "or_exams"), *scope, "batch_id"
            ),
        ]

    def lay_out(self, counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Project aggregated branches onto the upload schema."""
        constants = _literal_columns(
            feed=self.name, partner=self.partner, hosp=self.hosp, budget=self.budget
        )
        upload_rows = counts.withColumns(
            {**constants, "end_date": F.expr("start_date")}
        )
        return upload_rows.selectExpr(
            "feed", *scope, "batch_id", "branch", "raw_date", *UPLOAD_COLUMNS
        )

    def upload(
        self,
        tables: Tables,
        scope: Sequence[str] = (),
        counted: DataFrame | None = None,
    ) -> DataFrame:
        """Build each batch's upload: `feed`, `scope`, `batch_id`, `branch`, `raw_date` and the eight upload columns.

        Late-arriving exams count towards the batch they arrive in, and volume with no crosswalk match
        is reported under a null department. The output contains no patient data.
        """
        return self.lay_out(
            union_all(
                branch.summed() for branch in self.branches(tables, scope, counted)
            ),
            scope,
        )


@dataclass(frozen=True, kw_only=True)
class SingleDepartmentFeed(Feed):
    """Feed for a single department that keeps all modifiers.

    Lines are grouped by the raw date string, so different times on the same day produce separate rows.
    """

    dep_id: str

    dated_by = "exam_date"

    def suffix(self) -> Column:
        return all_modifiers()

    def _main_branch(self, volumes: DataFrame, scope: Sequence[str]) -> UploadBranch:
        lines = volumes.selectExpr(
            *scope, "batch_id", "exam_date AS raw_date", "cpt", "volume"
        )
        return UploadBranch(
            lines,
            {
                **_literal_columns(branch="main", dep_id=self.dep_id),
                "start_date": format_upload_date("raw_date"),
            },
        )


@dataclass(frozen=True, kw_only=True)
class DirectFeed(SingleDepartmentFeed):
    """Feed for a department, such as a mobile unit, whose charge codes are already billing codes."""

    name: str = "direct"
    dep_id: str = "DIRECT"

    dialect = HEADER_FORMAT

    def place(
        self, lines: DataFrame, tables: Tables, scope: Sequence[str] = ()
    ) -> DataFrame:
        return lines.withColumn("cpt", F.concat("charge_code", "suffix"))


@dataclass(frozen=True, kw_only=True)
class CptLookupFeed(Feed):
    """Feed that looks up CPT codes in a charge master and drops lines without one."""

    @abstractmethod
    def charge_master(self, tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
        """Return the lookup table, with `charge_code` in the extract's format and a nullable `base_cpt`."""

    def translate(
        self, lines: DataFrame, tables: Tables, scope: Sequence[str] = ()
    ) -> DataFrame:
        translated = translate(
            lines,
            self.charge_master(tables, scope),
            [*scope, "charge_code"],
            "base_cpt",
        )
        return translated.withColumn("cpt", F.concat("base_cpt", "suffix"))


@dataclass(frozen=True, kw_only=True)
class PrefixedFeed(SingleDepartmentFeed, CptLookupFeed):
    """Feed for a department, such as nuclear medicine, whose codes are prefixed in the charge master."""

    name: str = "prefixed"
    dep_id: str = "PREFIX"
    prefix: str = "154"
    excluded_locations: tuple[str, ...] = ("PP",)
    excluded_visits: tuple[str, ...] = ("86",)

    dialect = NUMBERED_FORMAT
    lookup_names = ("cdm_narrow",)

    def exclusion(self) -> Column:
        return F.expr(
            f"""CASE WHEN {sql_in("pat_location", self.excluded_locations)} THEN 'location_' || lower(pat_location)
                     WHEN pat_location IS NULL THEN 'location_null'
                     WHEN {sql_in("visit", self.excluded_visits)} THEN 'visit_' || lower(visit)
                     WHEN visit IS NULL THEN 'visit_null' END"""
        )

    def charge_master(self, tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
        prefixed_code = F.col("charge_code_out")
        entries = self.table(tables, "cdm_narrow").filter(
            prefixed_code.startswith(self.prefix)
        )
        charge_code = F.substr(prefixed_code, F.lit(len(self.prefix) + 1))
        return entries.select(
            *scope,
            charge_code.alias("charge_code"),
            F.col("optb_cpt4").alias("base_cpt"),
        )

    def place(
        self, lines: DataFrame, tables: Tables, scope: Sequence[str] = ()
    ) -> DataFrame:
        return self.translate(lines, tables, scope)


def _join_department_crosswalk(
    lines: DataFrame,
    unit_column: str,
    pat_map: DataFrame,
    crosswalk: DataFrame,
    scope: Sequence[str],
) -> DataFrame:
    """Look up `dep_id` by a composite key of organisation, `unit_column` and patient class, such as `RM-CT-IP`."""
    with_patient_class = look_up(
        lines, pat_map.select(*scope, "code", "ip_or_op"), _keys(scope, pat_type="code")
    )
    with_join_key = with_patient_class.withColumn(
        "dep_key", concat_with_na("org", unit_column, "ip_or_op", separator="-")
    )
    return look_up(
        with_join_key,
        crosswalk.select(*scope, "dep_key", "dep_id"),
        [*scope, "dep_key"],
    )


@dataclass(frozen=True, kw_only=True)
class ModalityFeed(Feed):
    """Site-wide feed that reports charge codes, without modifiers, by the modality of the room or machine.

    `modality_keys` are the exam columns used as join keys for the modality mapping. For example, add
    `org` when two organisations use the same room names. A mapping that contains any other exam
    column is rejected, because ignoring it would fan out the join and count a line once per listed value.
    """

    name: str = "modality"
    operating_room: OperatingRoomConfig | None = OperatingRoomConfig(
        org="RM", dep_id="OR_A"
    )
    modality_keys: tuple[str, ...] = ("resource_code",)

    dialect = HEADERLESS_FORMAT
    crosswalk_name = "xwalk_modality"
    lookup_names = ("modality_map", "pat_map", crosswalk_name)
    needs_headed_lookups = True

    @property
    def placed_by(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(("org", *self.modality_keys, "pat_type")))

    def suffix(self) -> Column:
        return F.lit("")

    def _with_department(
        self, df: DataFrame, tables: Tables, scope: Sequence[str]
    ) -> DataFrame:
        modality_map, pat_map, crosswalk = (
            self.table(tables, name) for name in self.lookup_names
        )
        join_keys = [*scope, *self.modality_keys]
        unused_columns = set(modality_map.columns) - {*join_keys, "modality"}
        if conflicting_columns := sorted(unused_columns & set(EXTRACT_FIELDS)):
            raise InputError(
                f"modality_map also lists {', '.join(conflicting_columns)}; add that to modality_keys or remove it"
            )
        df = look_up(df, modality_map.drop(*unused_columns), join_keys)
        return _join_department_crosswalk(df, "modality", pat_map, crosswalk, scope)

    def place(
        self, lines: DataFrame, tables: Tables, scope: Sequence[str] = ()
    ) -> DataFrame:
        return self._with_department(lines, tables, scope).withColumn(
            "cpt", F.col("charge_code")
        )

    def _volumes(self, tables: Tables, scope: Sequence[str]) -> DataFrame:
        if scope:
            return super()._volumes(tables, scope)
        # The department depends only on the exam, so look it up before exploding into charge lines.
        exams = trim_fields(self.table(tables, "charge_detail")).withColumn(
            "start_date", format_upload_date("exam_date")
        )
        mapped_exams = self._with_department(
            exams.select(
                "batch_id", "start_date", *self.placed_by, *CHARGE_SLOT_COLUMNS
            ),
            tables,
            scope,
        )
        return charge_lines(mapped_exams).selectExpr(
            "*", "charge_code AS cpt", "1L AS volume"
        )


@dataclass(frozen=True, kw_only=True)
class ChargeMasterFeed(CptLookupFeed):
    """Site-wide feed whose charge master provides both the CPT code and the performing department."""

    name: str = "cdm"
    operating_room: OperatingRoomConfig | None = OperatingRoomConfig(
        org="QN", dep_id="OR_B"
    )
    allowed_modifiers: tuple[str, ...] = ALLOWED_MODIFIERS

    dialect = HEADERLESS_FORMAT
    crosswalk_name = "xwalk_cdm"
    lookup_names = ("cdm_wide", "pat_map", "dept_map", crosswalk_name)
    placed_by = ("org", "pat_type")

    def suffix(self) -> Column:
        return concat_allowed_modifiers(self.allowed_modifiers)

    def charge_master(self, tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
        entries = get_charge_master_entries(self.table(tables, "cdm_wide"), scope)
        return entries.drop("charge_desc").withColumnRenamed(
            "general_cpt4_code", "base_cpt"
        )

    def place(
        self, lines: DataFrame, tables: Tables, scope: Sequence[str] = ()
    ) -> DataFrame:
        _, pat_map, dept_map, crosswalk = (
            self.table(tables, name) for name in self.lookup_names
        )
        # The department name is not uploaded, but the join affects counts: a department listed twice doubles its lines.
        departments = dept_map.select(*scope, "dept", "dept_name")
        lines = look_up(
            self.translate(lines, tables, scope),
            departments,
            _keys(scope, department_code="dept"),
        )
        return _join_department_crosswalk(
            lines, "department_code", pat_map, crosswalk, scope
        )


DIRECT = DirectFeed()
PREFIXED = PrefixedFeed()
MODALITY = ModalityFeed()
CHARGE_MASTER = ChargeMasterFeed()
SINGLE_DEPARTMENT_FEEDS = (DIRECT, PREFIXED)
SITE_WIDE_FEEDS = (MODALITY, CHARGE_MASTER)
ALL_FEEDS = (*SINGLE_DEPARTMENT_FEEDS, *SITE_WIDE_FEEDS)


def input_names(feeds: Sequence[Feed]) -> set[str]:
    return {name for feed in feeds for name in feed.input_names}


def get_file_formats(feeds: Sequence[Feed] = ALL_FEEDS) -> dict[str, FileFormat]:
    return {feed.name: feed.file_format for feed in feeds}


def uploads(tables: Tables, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    return union_all(feed.upload(tables) for feed in feeds)


def build_operating_room_uploads(
    tables: Tables, feeds: Sequence[Feed] = SITE_WIDE_FEEDS
) -> DataFrame:
    """Build only the operating-room upload rows. Does not require the charge extract or any lookup table."""
    return union_all(
        feed.lay_out(
            feed.operating_room.branch(
                feed.table(tables, "or_exams"), "batch_id"
            ).summed()
        )
        for feed in feeds
    )
