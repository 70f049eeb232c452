"""Volume reports over the history.

Rows are summed per day or month before any window, so a window holds one row per calendar day or
month of a department, however much that department uploads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetally.functions.dates import month_index, upload_day
from chargetally.operators.lookups import look_up
from chargetally.operators.rows import top_n_per_group
from chargetally.schemas import BATCH_KEYS

DEPARTMENT_KEYS = ("feed", "dep_id")


def daily_volumes(history: DataFrame) -> DataFrame:
    """Each department's volume per `service_day`. Rows with an unreadable date are left out."""
    # Summing per spelling first parses each date once per department rather than once per row.
    spellings = history.groupBy(*DEPARTMENT_KEYS, "start_date").agg(
        F.sum("volume").alias("volume")
    )
    days = _with_valid_service_day(spellings)
    return days.groupBy(*DEPARTMENT_KEYS, "service_day").agg(
        F.sum("volume").alias("volume")
    )


def _with_valid_service_day(rows: DataFrame) -> DataFrame:
    """The rows with a readable date, as `service_day`. A filter would parse every date a second time."""
    return rows.withColumn(
        "service_day", F.explode(F.array(upload_day("start_date")))
    ).filter("service_day IS NOT NULL")


def rollup(history: DataFrame) -> DataFrame:
    """Volume, distinct codes and active days by feed, department, year and month, with every subtotal."""
    levels = (*DEPARTMENT_KEYS, "service_year", "service_month")
    dated = _with_valid_service_day(history).withColumns(
        {
            "service_year": F.year("service_day").cast("long"),
            "service_month": F.month("service_day").cast("long"),
        }
    )
    # A month's codes and its days are far fewer than its rows, and only they are copied to each level.
    codes_and_days = dated.groupingSets(
        [(*levels, "cpt"), (*levels, "service_day")], *levels, "cpt", "service_day"
    )
    return (
        codes_and_days.agg(F.sum("volume").alias("volume"))
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id()))
            .cast("long")
            .alias("detail_level"),
            F.expr("sum(volume) FILTER (WHERE service_day IS NOT NULL)").alias(
                "volume"
            ),
            F.count_distinct("cpt").alias("codes"),
            F.count_distinct("service_day").alias("active_days"),
        )
        .select("detail_level", *levels, "volume", "codes", "active_days")
    )


def compute_monthly_trend(history: DataFrame) -> DataFrame:
    """Each department's monthly volume per code against the month before and the same month a year before."""
    keys = (*DEPARTMENT_KEYS, "cpt")
    months = _with_valid_service_day(history).groupBy(
        *keys, F.trunc("service_day", "month").alias("service_month")
    )
    in_order = Window.partitionBy(*keys).orderBy("month_no")

    def earlier(months_back: int) -> Column:
        return F.zeroifnull(
            F.sum("volume").over(in_order.rangeBetween(-months_back, -months_back))
        )

    return (
        months.agg(F.sum("volume").alias("volume"))
        .withColumn("month_no", month_index("service_month"))
        .withColumns({"previous_month": earlier(1), "previous_year": earlier(12)})
        .withColumn("month_growth", F.try_divide("volume", "previous_month") - 1)
        .withColumn("year_growth", F.try_divide("volume", "previous_year") - 1)
        .drop("month_no")
    )


def compute_rolling_totals(history: DataFrame) -> DataFrame:
    """Daily volume with the totals of the last 7 and 28 calendar days and of the year so far."""
    in_order = Window.partitionBy(*DEPARTMENT_KEYS).orderBy("day_no")
    in_year = Window.partitionBy(*DEPARTMENT_KEYS, F.year("service_day")).orderBy(
        "day_no"
    )
    totals = {
        f"volume_{days}d": F.sum("volume").over(in_order.rangeBetween(1 - days, 0))
        for days in (7, 28)
    }
    days = daily_volumes(history).withColumn("day_no", F.unix_date("service_day"))
    return days.withColumns(
        {**totals, "year_to_date": F.sum("volume").over(in_year)}
    ).drop("day_no")


def get_top_codes(history: DataFrame, count: int = 10) -> DataFrame:
    """Each department's `count` busiest codes in every batch, with their share of its volume."""
    group = (*BATCH_KEYS, "dep_id")
    codes = history.groupBy(*group, "cpt").agg(F.sum("volume").alias("volume"))
    totals = history.groupBy(*group).agg(F.sum("volume").alias("total"))
    ranked = look_up(
        top_n_per_group(codes, group, [F.desc("volume"), "cpt"], count), totals, group
    )
    return ranked.select(
        *group,
        "place",
        "cpt",
        "volume",
        F.try_divide("volume", "total").alias("department_share"),
    )


def find_activity_gaps(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Stretches of at least `min_days` days without rows between two active days of a department."""
    next_active = F.lead("service_day").over(
        Window.partitionBy(*DEPARTMENT_KEYS).orderBy("service_day")
    )
    stretches = daily_volumes(history).select(
        *DEPARTMENT_KEYS,
        F.date_add("service_day", 1).alias("gap_start"),
        F.date_sub(next_active, 1).alias("gap_end"),
    )
    length = (F.date_diff("gap_end", "gap_start") + 1).cast("long")
    return stretches.withColumn("gap_days", length).filter(
        F.col("gap_days") >= min_days
    )


def detect_anomalies(
    history: DataFrame, min_peers: int = 8, min_score: float = 5.0
) -> DataFrame:
    """Days far from the department's median for that weekday, measured in median absolute deviations.

    Medians keep a double-loaded month from widening the norm until it hides itself.
    """
    peers = Window.partitionBy(*DEPARTMENT_KEYS, "weekday")
    return (
        daily_volumes(history)
        .withColumn("weekday", F.weekday("service_day"))
        .withColumns(
            {
                "peers": F.count("*").over(peers),
                "usual_volume": F.median("volume").over(peers),
            }
        )
        .withColumn(
            "usual_deviation",
            F.median(F.expr("abs(volume - usual_volume)")).over(peers),
        )
        .withColumn(
            "score", F.expr("(volume - usual_volume) / greatest(usual_deviation, 1)")
        )
        .filter((F.col("peers") >= min_peers) & (F.abs("score") > min_score))
        .drop("weekday", "peers")
    )
