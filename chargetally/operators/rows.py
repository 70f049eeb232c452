"""Union, repartition, sort, number and repeat rows without sending a whole group to a single task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargetally.operators.lookups import look_up
from chargetally.workspace import materialize

_NUM_SALTS = 8
_FEW_PARTITIONS = 32
_COPIES_PER_CHUNK = 10_000
_KEY_BINS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, without aggregating or deduplicating."""
    return reduce(DataFrame.unionByName, dfs)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_files(files: DataFrame, key: str) -> DataFrame:
    """Repartition files that are expensive to decode across all cores, unless there are already enough partitions."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= parallelism
        else files.repartition(parallelism, key)
    )


def task_size(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return the target rows per shuffle partition: `rows_per_task`, or up to twice that for a large input.

    Up to the bypass-merge partition threshold, Spark writes rows directly to shuffle files; above it, it buffers them.
    """
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return min(
        max(num_rows // max(bypass_threshold, 1) + 1, rows_per_task), 2 * rows_per_task
    )


def key_bin(*keys: Column | str) -> Column:
    """Hash `keys` into a fixed number of bins. Row counts per bin reveal hot keys without tracking every key."""
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_BINS))


def find_hot_bins(rows_by_bin: Mapping[int, int], rows_per_task: int) -> list[int]:
    """Return the `key_bin` values whose row count exceeds the median by more than 10% of `rows_per_task`."""
    median_rows = median(rows_by_bin.get(bin_id, 0) for bin_id in range(_KEY_BINS))
    return [
        bin_id
        for bin_id, num_rows in rows_by_bin.items()
        if num_rows > median_rows + rows_per_task / 10
    ]


def salted_range_partition(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `keys`, salting equal keys with the row hash and the source partition ID.

    Unlike a random salt, both are stable across task retries. If the session has many shuffle
    partitions, Spark may coalesce the ranges by size so that a small result avoids tiny partitions.
    """
    salted = df.withColumn(
        "_salt",
        F.expr(f"spark_partition_id() * {_NUM_SALTS} + pmod(hash(*), {_NUM_SALTS})"),
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    partition_args = [num_partitions] if num_partitions <= _FEW_PARTITIONS else []
    return salted.repartitionByRange(*partition_args, *keys, "_salt").drop("_salt")


def with_positions(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort globally by `keys` and add columns that record the order.

    `stretch` is the range partition ID. `position` increases with `keys` and is consecutive within a partition.
    """
    sorted_df = salted_range_partition(df, keys).sortWithinPartitions(*keys)
    return sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS stretch",
        "monotonically_increasing_id() AS position",
    )


def number_positions(df: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Number each group's rows from 1, given the materialized result of `with_positions` on keys starting with `by`.

    A window over the rows would sort each group in a single task. Here it covers only per-partition row counts.
    """
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*by).orderBy("stretch"))
    # Materialize the small offsets table so that Spark knows its size and avoids reshuffling the input.
    offsets = materialize(
        df.groupBy(*by, "stretch")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(position) AS _last"))
        .select(*by, "stretch", (cumulative_rows - F.col("_last")).alias("_shift"))
    )
    return (
        look_up(df, offsets, [*by, "stretch"])
        .withColumn(output_col, F.expr("position + _shift"))
        .drop("_shift")
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, sorted by `order_by`. Scales to groups of any size."""
    return number_positions(
        materialize(with_positions(df, [*by, *order_by])), by, output_col
    ).drop("stretch", "position")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows with their rank as `place`. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ranked = df.withColumn("place", row_number).filter(F.col("place") <= n)
    return ranked.withColumn("place", F.col("place").cast("long"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the positive count in `count_col`, distributing large counts across tasks in chunks."""
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_CHUNK)))
    )
    num_copies = F.least(
        F.col(count_col) - F.col("_start") + 1, F.lit(_COPIES_PER_CHUNK)
    ).cast("int")
    return (
        chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), num_copies)))
        .drop(count_col, "_start", "_copy")
    )
