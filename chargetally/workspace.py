"""Utilities for managing folders and intermediate results on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, using Spark's default scheme and working directory."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names directly in `folder` that match `pattern`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_filesystem(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def has_matching_entries(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in `folder` matches `pattern`."""
    filesystem, hadoop_path = _resolve_filesystem(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return bool(filesystem.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.isFile(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.createNewFile(hadoop_path)


def generate_run_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chargetally-"))
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/chargetally/{prefix}-{generate_run_name()}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique folder path in `parent`. The folder is deleted on success and retained on failure."""
    folder = f"{parent}/{prefix}{generate_run_name()}"
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    filesystem.mkdirs(hadoop_path.getParent())
    yield folder
    filesystem.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back. The files are deleted on exit.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    folder = generate_folder_path(spark, "scratch")
    df.write.parquet(folder)
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))
