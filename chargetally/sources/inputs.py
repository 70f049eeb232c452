"""Named job inputs, lazily loaded and validated on first access."""

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.functions.dates import PERIOD_PATTERN
from chargetally.operators.rows import union_all
from chargetally.schemas import (
    DELIVERY_TYPES,
    INPUT_SCHEMAS,
    InputError,
    InputSchema,
    to_ddl,
)
from chargetally.session import run_concurrently
from chargetally.sources.csv_files import read_csv
from chargetally.sources.files import read_workbook
from chargetally.workspace import escape_glob, has_matching_entries, is_file

# Cap the micro-batch size so that little progress is lost if processing a large backlog is interrupted.
_MAX_BYTES_PER_TRIGGER = 256 << 30


class Inputs(Mapping[str, DataFrame]):
    """Maps input names, such as `pat_map` or the feed-specific `cdm.pat_map`, to validated DataFrames.

    Paths ending in `.csv` (globs allowed) are read as CSV with a header, paths ending in `.xlsx` as a
    workbook, and all others as Parquet.

    An extract's batch comes from, in order of precedence, its `batch_id` column, the period token in
    the CSV file name, or the `batch_id` argument. Likewise, its feed comes from its `feed` column, the
    input name's prefix, or the `feed` argument. If an extract has only feed-specific paths, its unprefixed
    name returns their union. If `period` is set, CSV extracts for other batches are not opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        feed: str | None = None,
        batch_id: str | None = None,
        multi_line: bool = False,
        period: str | None = None,
    ):
        unknown = sorted(
            name for name in paths if name.rpartition(".")[2] not in INPUT_SCHEMAS
        )
        if unknown:
            raise InputError(f"unknown inputs: {', '.join(unknown)}")
        self.spark, self.paths = spark, dict(paths)
        self.feed = feed
        self.batch_id = batch_id
        self.multi_line = multi_line
        self.period = period
        self._read: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Create inputs backed by the Parquet tables at `folder`/NAME.parquet."""
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in INPUT_SCHEMAS})

    def opened(self, names: Iterable[str]) -> "Inputs":
        """Eagerly load and validate the named inputs in parallel, rather than one by one on first access."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in set(names))
        )
        return self

    def streaming(
        self, *names: str, files_per_trigger: int | None = None
    ) -> Mapping[str, DataFrame]:
        """Return these inputs with the Parquet tables in `names` read as streaming file sources."""
        return ChainMap(
            {name: self._stream(name, files_per_trigger) for name in names}, self
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self._open(name)
        return self._read[name]

    def __contains__(self, name: object) -> bool:
        return name in self.paths

    def __iter__(self) -> Iterator[str]:
        return iter(self.paths)

    def __len__(self) -> int:
        return len(self.paths)

    def _path(self, name: str) -> str:
        if name not in self.paths:
            raise InputError(f"no path was given for the input {name}")
        return self.paths[name]

    def _open(self, name: str) -> DataFrame:
        feed_prefix, _, table_name = name.rpartition(".")
        schema = INPUT_SCHEMAS[table_name]
        feed = feed_prefix or self.feed
        feed_inputs = [
            input_name for input_name in self.paths if input_name.endswith(f".{name}")
        ]
        if schema.is_extract and name not in self.paths and feed_inputs:
            return union_all(
                self[input_name].select(*schema.fields, *DELIVERY_TYPES)
                for input_name in feed_inputs
            )
        df = self._load(self._path(name), schema)
        needs_feed_column = schema.is_extract and "feed" not in df.columns
        return df.withColumn("feed", F.lit(feed)) if feed and needs_feed_column else df

    def _load(self, path: str, schema: InputSchema) -> DataFrame:
        is_workbook = path.lower().endswith(".xlsx")
        is_csv = path.lower().endswith(".csv")
        if not is_workbook and not is_csv:
            return self._load_table(path, schema)
        if not schema.fields or (is_workbook and schema.is_extract):
            raise InputError(f"{schema.name} cannot be read from this kind of file")
        return (
            read_workbook(self.spark, path, schema)
            if is_workbook
            else self._load_csv(path, schema)
        )

    def _load_table(self, path: str, schema: InputSchema) -> DataFrame:
        df = self.spark.read.parquet(path)
        if (
            schema.is_extract
            and self.batch_id is not None
            and "batch_id" not in df.columns
        ):
            df = df.withColumn("batch_id", F.lit(self.batch_id))
        if ("received_at", "timestamp") in df.dtypes:
            df = df.withColumn(
                "received_at", F.col("received_at").cast("timestamp_ntz")
            )
        return schema.check(df)

    def _load_csv(self, path: str, schema: InputSchema) -> DataFrame:
        if not schema.is_extract:
            return read_csv(self.spark, path, schema, self.multi_line).drop(
                "file_name", "modified_at"
            )
        inferred_batch_id = F.coalesce(
            F.regexp_substr("file_name", F.lit(PERIOD_PATTERN)),
            F.lit(self.batch_id).cast("string"),
        )
        file_filter = (
            F.coalesce(inferred_batch_id == self.period, F.lit(True))
            if self.period
            else None
        )
        records = read_csv(self.spark, path, schema, self.multi_line, file_filter)
        error_message = F.concat(
            "file_name",
            F.lit(" has no period token in its name, and no batch was given"),
        )
        batch_id = F.coalesce(inferred_batch_id, F.raise_error(error_message))
        received_at = F.col("modified_at").cast("timestamp_ntz")
        return records.select(
            *schema.fields, batch_id.alias("batch_id"), received_at.alias("received_at")
        )

    def _stream(self, name: str, files_per_trigger: int | None) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        path = self._path(name)
        column_types = {**schema.types, **(DELIVERY_TYPES if schema.is_extract else {})}
        # Validate any existing files, because Spark would silently read a missing column as nulls.
        if is_file(self.spark, path) or has_matching_entries(
            self.spark, path, "[!_.]*"
        ):
            replace(schema, typed=column_types).check(self.spark.read.parquet(path))

        reader = self.spark.readStream.schema(to_ddl(column_types))
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_TRIGGER)
        # A streaming file source needs a directory or a glob, so convert a single file's path to a glob.
        return reader.parquet(
            f"{escape_glob(path[:-1])}[{path[-1]}]"
            if is_file(self.spark, path)
            else path
        )
