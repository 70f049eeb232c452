"""Write exactly one sorted, named file per batch.

Spark's built-in writers split a large batch into many part files and do not support custom file names.
Instead, rows are sorted globally, each task stages its range as a segment, and a second stage
concatenates each file's segments. A file gets its final name only once it is complete.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.plans.upload_files import (
    Formats,
    build_batch_folder,
    build_data_lines,
    build_flat_name,
    extract_flat_name,
    get_format_value,
)
from chargetally.schemas import BATCH_KEYS, InputError
from chargetally.tasks.files import SegmentStore
from chargetally.workspace import (
    escape_glob,
    qualify_path,
    has_matching_entries,
    staging_folder,
)


@dataclass(frozen=True)
class Destination:
    """Output paths for a run's history, upload files and reports, plus the files' line terminator.

    If `stem` is set, files are written directly to `uploads` with it as their name prefix. That directory
    holds only current, complete files; partial and superseded ones go in the sibling directory `aside`.
    """

    history: str
    uploads: str
    reports: str
    line_end: str = "\n"
    stem: str | None = None

    def __post_init__(self):
        if self.stem is not None and not re.fullmatch(r"[^._/\\:][^/\\:]*", self.stem):
            raise InputError(
                "the file stem must be a plain name that starts with neither a dot nor an underscore"
            )

    @classmethod
    def under(
        cls, folder: str, line_end: str = "\n", stem: str | None = None
    ) -> "Destination":
        return cls(
            f"{folder}/history",
            f"{folder}/uploads",
            f"{folder}/reports",
            line_end,
            stem,
        )

    @property
    def aside(self) -> str:
        return f"{self.uploads.rstrip('/')}_aside"


@contextmanager
def _open_segment_store(spark: SparkSession, to: Destination) -> Iterator[SegmentStore]:
    with staging_folder(spark, to.aside, "run-") as staging_path:
        yield SegmentStore(
            qualify_path(spark, to.uploads),
            qualify_path(spark, to.aside),
            posixpath.basename(staging_path),
        )


def _execute_tasks(tasks: DataFrame) -> None:
    tasks.write.format("noop").mode("append").save()


def check_reachable(spark: SparkSession, to: Destination) -> None:
    """Refuse an outgoing folder that executors cannot write to. They reach it through pyarrow, not through Hadoop."""
    with _open_segment_store(spark, to) as store:
        errors = (
            spark.range(0, 1, numPartitions=1)
            .mapInArrow(store.probe, "problem string")
            .collect()
        )
    if errors:
        raise InputError(
            f"executors cannot write upload files to {to.uploads}: {errors[0].problem}"
        )


def _list_outgoing_files(
    spark: SparkSession, to: Destination, pattern: str
) -> DataFrame | None:
    """Return the relative `file_name` of each upload file matching `pattern`, or None if there are none."""
    if not has_matching_entries(spark, to.uploads, pattern):
        return None
    files = spark.read.format("binaryFile").load(f"{escape_glob(to.uploads)}/{pattern}")
    return files.select(
        F.substring_index("path", "/", -1 - pattern.count("/")).alias("file_name")
    )


def withdraw(files: DataFrame, current_names: DataFrame, to: Destination) -> None:
    """Archive the `files` still in the upload directory whose `file_name` is not in `current_names`."""
    with _open_segment_store(files.sparkSession, to) as store:
        _execute_tasks(
            files.join(current_names, "file_name", "left_anti").mapInArrow(
                store.withdraw, files.schema
            )
        )


def archive_stale_files(
    current_names: DataFrame, to: Destination, pattern: str
) -> None:
    """Archive the upload files matching `pattern` whose `file_name` is not in `current_names`."""
    if (
        files := _list_outgoing_files(current_names.sparkSession, to, pattern)
    ) is not None:
        withdraw(files, current_names, to)


def write_upload_files(
    ordered_rows: DataFrame,
    file_names: DataFrame,
    formats: Formats,
    to: Destination,
    batch_keys: Sequence[str] = BATCH_KEYS,
) -> None:
    """Write each batch of `ordered_rows` (from `with_file_positions`) to its `file_name` in `file_names`.

    Batches with a null file name are skipped. A rerun overwrites the batch's file; if the name has
    changed or is now null, the previous file is archived.
    """
    spark = ordered_rows.sparkSession
    line_end = F.lit(to.line_end)
    if (
        to.stem
        and (
            existing_files := _list_outgoing_files(
                spark, to, f"{escape_glob(to.stem)}_*.csv"
            )
        )
        is not None
    ):
        batches = file_names.select(build_flat_name(to.stem, batch_keys).alias("batch"))
        withdraw(
            existing_files.join(
                batches, extract_flat_name("file_name") == F.col("batch"), "left_semi"
            ),
            file_names,
            to,
        )

    file_key = F.concat_ws("\0", *batch_keys).alias("file")
    batch_folder = (
        F.lit(None).cast("string") if to.stem else build_batch_folder(batch_keys)
    ).alias("folder")
    header = F.concat(
        get_format_value(formats, lambda fmt: fmt.header_line), line_end
    ).alias("header")
    with _open_segment_store(spark, to) as store:
        staged_segments = (
            build_data_lines(ordered_rows, formats, batch_keys)
            .select(file_key, "position", F.concat("line_text", line_end).alias("text"))
            .mapInArrow(store.write, "file string, position bigint, path string")
            .groupBy("file")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, path))).path AS segments"
                )
            )
        )
        files = file_names.select(file_key, batch_folder, "file_name", header).join(
            staged_segments, "file", "left"
        )
        # Each row is small but triggers a file copy, so repartition explicitly to parallelize the work.
        files = files.repartition(
            spark.sparkContext.defaultParallelism, "folder", "file_name"
        )
        _execute_tasks(files.mapInArrow(store.publish, files.schema))
