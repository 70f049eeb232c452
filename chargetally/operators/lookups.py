"""Join fact tables to lookup tables.

No join in this library forces a broadcast. Spark broadcasts a side only if its size, estimated
from its files or measured at run time, is below `spark.sql.autoBroadcastJoinThreshold`.
Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.

AQE does this only if both sides come directly from a shuffle. A plain join of a DataFrame to its own
aggregate reuses the aggregate's partitioning, leaving a hot key in a single task. The null-safe
join keys in `look_up` make Spark shuffle both sides, so such joins use it too.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetally.schemas import InputError


def look_up(
    facts: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str] | Sequence[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Add the lookup's non-key columns to `facts` with a null-safe join.

    `on` maps fact keys to lookup keys, or lists keys with the same name; it defaults to all shared
    columns. Unmatched rows get nulls and duplicate lookup keys fan out the fact row. Non-key
    columns present on both sides get the suffixes `_x` and `_y`. Keys with mismatched types raise
    `InputError`, since a cast would make the code `010` equal to the number 10.
    """
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup.dtypes)
    if on is None:
        on = [name for name in fact_types if name in lookup_types]
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not join_keys:
        raise InputError("the lookup shares no column with the facts")
    for fact_key, lookup_key in join_keys.items():
        if fact_key not in fact_types or fact_types[fact_key] != lookup_types.get(
            lookup_key
        ):
            raise InputError(
                f"keys {fact_key} and {lookup_key} must both exist and have one type"
            )

    aliases = {key: f"_key_{key}" for key in join_keys.values()}
    collisions = (fact_types.keys() & lookup_types.keys()) - aliases.keys()
    if collisions:
        facts = facts.withColumnsRenamed(
            {name: f"{name}_x" for name in collisions - join_keys.keys()}
        )
    lookup = lookup.withColumnsRenamed(
        {**aliases, **{name: f"{name}_y" for name in collisions}}
    )
    condition = reduce(
        operator.and_,
        (
            F.expr(f"`{left}` <=> `{aliases[right]}`")
            for left, right in join_keys.items()
        ),
    )
    return facts.join(lookup, condition, how).drop(*aliases.values())


def translate(
    facts: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    value_col: str,
) -> DataFrame:
    """Like `look_up`, but keep only matches where `value_col` is not null. Empty strings are kept."""
    return look_up(facts, lookup.filter(F.isnotnull(value_col)), on, how="inner")


def build_key_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching the non-null combinations of `keys` in `df`.

    Unlike a join, it allows file skipping and partition pruning. The combinations are collected to
    the driver, so use it only for low-cardinality keys such as feed and month.
    """
    values_by_prefix = defaultdict(list)
    for *prefix, last_value in df.select(*keys).distinct().collect():
        values_by_prefix[tuple(prefix)].append(last_value)
    predicates = (
        reduce(
            operator.and_,
            (F.col(key) == value for key, value in zip(keys, prefix)),
            F.col(keys[-1]).isin(values),
        )
        for prefix, values in values_by_prefix.items()
    )
    return reduce(operator.or_, predicates, F.lit(False))


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the key's latest version at or before each fact's `time_col`, or null if there is none.

    Timestamp ties resolve to the greatest value. Facts and versions are partitioned by key and
    calendar day, and a daily summary forward-fills the value from earlier days. This spreads a hot
    key across its days and avoids joining each fact to every version.
    """
    day = F.to_date(time_col).alias("_day")

    def last_non_null(window: Window) -> Column:
        return F.last(value_col, ignorenulls=True).over(window)

    timeline = (
        versions.select(key, time_col, value_col)
        .unionByName(facts.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, day, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = (
        timeline.groupBy(key, "_day")
        .agg(
            F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(time_col))).alias(
                value_col
            )
        )
        .select(key, "_day", last_non_null(prior_days_window).alias("_carried"))
    )
    same_day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    filled = look_up(
        timeline.withColumn(value_col, last_non_null(same_day_window)),
        opening_values,
        [key, "_day"],
    )
    return look_up(
        facts,
        filled.select(
            key, time_col, F.coalesce(value_col, "_carried").alias(value_col)
        ),
        [key, time_col],
    )
