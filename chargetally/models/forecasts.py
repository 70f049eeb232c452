"""Forecast daily volumes and estimate late-arriving charges."""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.functions.charges import line_count
from chargetally.functions.dates import month_index, period_start
from chargetally.operators.lines import clean_exams
from chargetally.operators.lookups import look_up
from chargetally.plans.reports import DEPARTMENT_KEYS, daily_volumes
from chargetally.workspace import materialize

_RECENT_DAYS, _YEAR_DAYS = 56, 364
_BACKTESTS = 6
_PREDICTORS = ("baseline", "recent_level", "year_level")
_BLEND_WEIGHTS = [
    tuple(part / 4 for part in parts)
    for parts in product(range(5), repeat=len(_PREDICTORS))
    if sum(parts) == 4
]


def _compute_predictors(
    daily_volumes: DataFrame, origins: list[date], days: int
) -> DataFrame:
    """Return three predictors and the `actual` for `days` days from each origin, predicting from earlier days only.

    `baseline` is the department's recent mean for the weekday. The other two scale its recent and
    yearly means by the feed's day-of-week seasonality, which is more stable for small departments.
    """
    history = (
        daily_volumes.withColumn("origin", F.explode(F.lit(origins)))
        .withColumns(
            {
                "age": F.date_diff("origin", "service_day"),
                "weekday": F.weekday("service_day"),
            }
        )
        .filter("age > 0")
    )
    by_weekday = ", ".join(
        f"sum(if(age <= {_RECENT_DAYS} AND weekday = {day}, volume, 0))"
        for day in range(7)
    )
    observed_days = f"least(greatest(max(age), {_RECENT_DAYS}), {_YEAR_DAYS})"
    department_stats = history.groupBy("origin", *DEPARTMENT_KEYS).agg(
        F.expr(f"array({by_weekday})").alias("by_weekday"),
        F.expr(f"sum(if(age <= {_RECENT_DAYS}, volume, 0)) / {_RECENT_DAYS}").alias(
            "recent_mean"
        ),
        F.expr(f"sum(if(age <= {_YEAR_DAYS}, volume, 0)) / {observed_days}").alias(
            "year_mean"
        ),
    )
    seasonality = (
        history.filter(F.col("age") <= _YEAR_DAYS)
        .groupBy("origin", "feed", "weekday")
        .agg(F.sum("volume").alias("sum"))
    )
    seasonality = seasonality.withColumn(
        "factor",
        7
        * F.try_divide("sum", F.sum("sum").over(Window.partitionBy("origin", "feed"))),
    )
    horizon = (
        department_stats.withColumn(
            "service_day",
            F.explode(F.sequence("origin", F.date_add("origin", days - 1))),
        )
        .withColumn("weekday", F.weekday("service_day"))
        .join(seasonality, ["origin", "feed", "weekday"], "left")
    )
    return look_up(
        horizon, daily_volumes, [*DEPARTMENT_KEYS, "service_day"]
    ).selectExpr(
        "origin",
        *DEPARTMENT_KEYS,
        "service_day",
        "zeroifnull(volume) AS actual",
        f"by_weekday[weekday] / {_RECENT_DAYS // 7} AS baseline",
        "recent_mean * zeroifnull(factor) AS recent_level",
        "year_mean * zeroifnull(factor) AS year_level",
    )


def _blend_sql(weights: tuple[float, ...]) -> str:
    return " + ".join(
        f"{weight}D * {name}" for weight, name in zip(weights, _PREDICTORS)
    )


def forecast_daily_volumes(history: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast `days` days from `start` for every known department, alongside the `baseline` and the `actual`.

    The forecast is the weighted blend of predictors with the lowest squared error in backtests on the
    periods just before `start`. Data on or after `start` is not used for fitting.
    """
    origins = [
        start - timedelta(days=days * offset) for offset in range(_BACKTESTS + 1)
    ]
    predictors = materialize(
        _compute_predictors(materialize(daily_volumes(history)), origins, days)
    )
    squared_errors = (
        f"zeroifnull(sum(pow({_blend_sql(weights)} - actual, 2)))"
        for weights in _BLEND_WEIGHTS
    )
    _, best_weights = min(
        zip(
            predictors.filter(F.col("origin") < start)
            .selectExpr(*squared_errors)
            .first(),
            _BLEND_WEIGHTS,
        )
    )
    return predictors.filter(F.col("origin") == start).selectExpr(
        *DEPARTMENT_KEYS,
        "service_day",
        "actual",
        "baseline",
        f"greatest({_blend_sql(best_weights)}, 0) AS forecast",
    )


def _arrival_triangle(exams: DataFrame) -> DataFrame:
    """Count lines per feed, service month and `lag` in months, excluding months before the feed's first batch."""
    batch_counts = (
        clean_exams(exams)
        .groupBy(
            "feed", "batch_id", F.trunc("service_day", "month").alias("service_month")
        )
        .agg(F.sum(F.when(F.isnotnull("service_day"), line_count())).alias("lines"))
        .withColumns(
            {
                "posted": month_index(period_start("batch_id")),
                "served": month_index("service_month"),
            }
        )
    )
    feed_window = Window.partitionBy("feed")
    return (
        materialize(batch_counts)
        .filter("lines > 0 AND posted IS NOT NULL")
        .withColumns(
            {
                "first": F.min("posted").over(feed_window),
                "last": F.max("posted").over(feed_window),
            }
        )
        .filter("served BETWEEN first AND posted")
        .selectExpr(
            "feed",
            "service_month",
            "last - served AS age_months",
            "posted - served AS lag",
            "lines",
        )
    )


def estimate_final_volumes(exams: DataFrame) -> DataFrame:
    """Return each service month's `reported` lines and the `expected` total including late arrivals.

    Uses the chain-ladder method: development factors from one lag to the next are estimated from months
    old enough to have reached both. After the first aggregation, data size depends on months, not exams.
    """
    triangle = _arrival_triangle(exams)
    steps = triangle.filter("age_months > 0").withColumn(
        "step", F.expr("explode(sequence(0, age_months - 1))")
    )
    factor_sql = "coalesce(try_divide(sum(if(lag <= step + 1, lines, 0)), sum(if(lag <= step, lines, 0))), 1)"
    factors = steps.groupBy("feed", "step").agg(F.expr(factor_sql).alias("factor"))
    cumulative_factor = F.product("factor").over(
        Window.partitionBy("feed").orderBy(F.desc("step"))
    )
    monthly_totals = triangle.groupBy("feed", "service_month", "age_months").agg(
        F.sum("lines").alias("reported")
    )
    growth_by_age = factors.select(
        "feed", F.col("step").alias("age_months"), cumulative_factor.alias("growth")
    )
    return monthly_totals.join(
        growth_by_age, ["feed", "age_months"], "left"
    ).selectExpr(
        "feed",
        "service_month",
        "age_months",
        "reported",
        "reported * coalesce(growth, 1) AS expected",
    )
