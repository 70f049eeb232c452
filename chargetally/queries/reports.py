"""Volume reports over the upload history."""

from pyspark.sql import DataFrame, SparkSession

from chargetally.plans import reports
from chargetally.queries.sql import DAILY_CTES
from chargetally.sources.inputs import Inputs


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.in_folder(spark, data_dir)["upload_history"]


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume by feed, department, year and month, with subtotals at every level."""
    return reports.rollup(_read_history(spark, data_dir))


ROLLUP_SQL = f"""
WITH {DAILY_CTES}
SELECT (4 - bit_count(grouping(feed, dep_id, service_year, service_month)))::BIGINT AS detail_level,
    feed, dep_id, service_year, service_month, sum(volume)::BIGINT AS volume,
    count(DISTINCT cpt) AS codes, count(DISTINCT service_day) AS active_days
FROM (SELECT *, year(service_day) AS service_year, month(service_day) AS service_month FROM dated)
GROUP BY ROLLUP (feed, dep_id, service_year, service_month) HAVING count(*) > 0
"""


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume per department and code, with month-over-month and year-over-year growth."""
    return reports.compute_monthly_trend(_read_history(spark, data_dir))


def _lagged_volume_sql(months: int) -> str:
    return f"""coalesce((
        SELECT e.volume FROM monthly e
        WHERE e.feed = m.feed AND e.dep_id IS NOT DISTINCT FROM m.dep_id AND e.cpt = m.cpt
            AND e.service_month = m.service_month - INTERVAL {months} MONTH
    ), 0)"""


TREND_SQL = f"""
WITH {DAILY_CTES},
monthly AS (
    SELECT feed, dep_id, cpt, date_trunc('month', service_day)::DATE AS service_month, sum(volume)::BIGINT AS volume
    FROM dated GROUP BY ALL
)
SELECT *, volume / nullif(previous_month, 0) - 1 AS month_growth, volume / nullif(previous_year, 0) - 1 AS year_growth
FROM (SELECT *, {_lagged_volume_sql(1)} AS previous_month, {_lagged_volume_sql(12)} AS previous_year FROM monthly m)
"""


def rolling_department_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per department with rolling 7-day, rolling 28-day and year-to-date totals."""
    return reports.compute_rolling_totals(_read_history(spark, data_dir))


ROLLING_TOTALS_SQL = f"""
WITH {DAILY_CTES}
SELECT *,
    (sum(volume) OVER (in_order RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS volume_7d,
    (sum(volume) OVER (in_order RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS volume_28d,
    (sum(volume) OVER (PARTITION BY feed, dep_id, year(service_day) ORDER BY service_day))::BIGINT AS year_to_date
FROM daily WINDOW in_order AS (PARTITION BY feed, dep_id ORDER BY service_day)
"""


def top_codes_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten codes by volume for each department and batch."""
    return reports.get_top_codes(_read_history(spark, data_dir))


TOP_CODES_SQL = """
SELECT feed, batch_id, dep_id, row_number() OVER (department ORDER BY volume DESC, cpt) AS place, cpt, volume,
    volume / nullif(sum(volume) OVER department, 0) AS department_share
FROM (SELECT feed, batch_id, dep_id, cpt, sum(volume)::BIGINT AS volume FROM upload_history GROUP BY ALL)
WINDOW department AS (PARTITION BY feed, batch_id, dep_id) QUALIFY place <= 10
"""


def department_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days in each department's upload history."""
    return reports.find_activity_gaps(_read_history(spark, data_dir))


GAPS_SQL = f"""
WITH {DAILY_CTES}
SELECT feed, dep_id, lag(service_day) OVER (PARTITION BY feed, dep_id ORDER BY service_day) + 1 AS gap_start,
    service_day - 1 AS gap_end, gap_end - gap_start + 1 AS gap_days
FROM daily QUALIFY gap_days >= 3
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume outliers relative to the department's median for that weekday."""
    return reports.detect_anomalies(_read_history(spark, data_dir))


_WEEKDAY_WINDOW = "(PARTITION BY feed, dep_id, dayofweek(service_day))"
ANOMALIES_SQL = f"""
WITH {DAILY_CTES}
SELECT *, median(abs(volume - usual_volume)) OVER {_WEEKDAY_WINDOW} AS usual_deviation,
    (volume - usual_volume) / greatest(usual_deviation, 1) AS score
FROM (SELECT *, median(volume) OVER {_WEEKDAY_WINDOW} AS usual_volume FROM daily QUALIFY count(*) OVER {_WEEKDAY_WINDOW} >= 8)
QUALIFY abs(score) > 5
"""
