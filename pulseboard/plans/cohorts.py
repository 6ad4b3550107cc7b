"""Cohort retention: monthly purchase cohorts of the shop and daily acquisition cohorts of the feed.

Retention means active in exactly that period; a period without activity is absent, not 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import iso_week_monday, months_between_starts, round_half_even
from pulseboard.operators.hypothesis import rank_sum_test
from pulseboard.operators.tables import wide_by_period
from pulseboard.plans.common import as_date, purchases, user_days
from pulseboard.session import use_utc
from pulseboard.sources.readers import read_table

AS_OF = dt.date(2026, 12, 1)
LOOKBACK_DAYS = 20
MATRIX_MONTHS = 12


# Monthly purchase cohorts


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month and month offset: distinct buyers, cohort size and retention.

    Purchases are first reduced to distinct months per person, which then give each person's cohort. A second,
    small aggregate counts buyers per cohort and period."""
    months = purchases(orders, customers).select(
        "customer_unique_id", F.trunc("order_purchase_timestamp", "month").alias("month")
    ).distinct()
    persons = months.groupBy("customer_unique_id").agg(
        F.min("month").alias("cohort_month"), F.collect_list("month").alias("_months")
    )
    active = persons.select("cohort_month", F.explode("_months").alias("month"))
    counts = active.groupBy("cohort_month", months_between_starts("month", "cohort_month").cast("int").alias("period")).agg(
        F.count(F.lit(1)).alias("buyers")
    )
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("period") == 0, F.col("buyers"))).over(per_cohort)
    return counts.select(
        "cohort_month",
        "period",
        "buyers",
        size.alias("cohort_size"),
        (F.col("buyers") / size).alias("retention"),
    )


def monthly_retention_matrix(retention: DataFrame, max_period: int = MATRIX_MONTHS) -> DataFrame:
    """Wide cohort-by-month table (m0..m<max_period>) with the cohort size, for a heat map."""
    wide = wide_by_period(
        retention, ["cohort_month", "cohort_size"], "period", "retention", range(max_period + 1), "m"
    )
    return wide.select("cohort_month", "cohort_size", *[f"m{k}" for k in range(max_period + 1)])


def best_cohort(retention: DataFrame, period: int = 3, first_month=None, last_month=None) -> DataFrame:
    """The cohort with the highest retention at ``period`` (earliest cohort on ties), with its percent.

    The optional month range limits the cohorts searched."""
    rows = retention.where(F.col("period") == period)
    if first_month is not None:
        rows = rows.where(F.col("cohort_month") >= F.lit(as_date(first_month)))
    if last_month is not None:
        rows = rows.where(F.col("cohort_month") <= F.lit(as_date(last_month)))
    top = rows.orderBy(F.col("retention").desc(), F.col("cohort_month").asc()).limit(1)
    return top.select(
        "cohort_month", "retention", (F.lit(100.0) * round_half_even("retention", 3)).alias("retention_pct")
    )


# Daily acquisition cohorts


def daily_cohort_activity(feed: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Active (user_id, day) pairs before ``as_of`` of users whose cohort starts at ``as_of - lookback_days``
    or later, with the user's cohort and source.

    A user's cohort is the day of their earliest row; their source is that of their earliest row with a
    source (ties: smallest name). One scan reduces the log to user-days per source; one aggregate per user over
    those gives the cohort, the first sourced row and the set of active days (bounded by the calendar), which is
    then exploded back to user-days. No join, no second pass over the log."""
    as_of = as_date(as_of)
    day = F.col("day")
    first = F.when(F.col("source").isNotNull(), F.struct("time", "source"))
    users = (
        user_days(feed, "source")
        .groupBy("user_id")
        .agg(
            F.min(day).alias("cohort"),
            F.min(first).alias("_first"),
            F.collect_set(F.when(day < F.lit(as_of), day)).alias("_days"),
        )
        .where(F.col("_first").isNotNull() & (F.col("cohort") >= F.lit(as_of - dt.timedelta(days=lookback_days))))
    )
    return users.select("user_id", F.explode("_days").alias("day"), "cohort", F.col("_first.source").alias("source"))


def daily_source_cohorts(feed: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Active users per cohort, day and source."""
    activity = daily_cohort_activity(feed, as_of, lookback_days)
    return activity.groupBy("cohort", "day", "source").agg(F.count(F.lit(1)).alias("users"))


def daily_source_retention(feed: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per cohort, day and source: period, active users and retention against the same cohort and
    source's period-0 users (each source is divided by its own cohort sizes)."""
    cohorts = daily_source_cohorts(feed, as_of, lookback_days)
    per_cohort = Window.partitionBy("cohort", "source")
    period = F.datediff("day", "cohort")
    size = F.max(F.when(period == 0, F.col("users"))).over(per_cohort)
    return cohorts.select(
        "cohort", "day", "source", period.alias("period"), "users", (F.col("users") / size).alias("retention")
    )


def daily_retention_matrix(retention: DataFrame, max_period: int = LOOKBACK_DAYS) -> DataFrame:
    """Wide table per source and cohort: cohort size and d0..d<max_period> retention."""
    sized = retention.withColumn(
        "cohort_size",
        F.max(F.when(F.col("period") == 0, F.col("users"))).over(Window.partitionBy("source", "cohort")),
    )
    wide = wide_by_period(sized, ["source", "cohort", "cohort_size"], "period", "retention", range(max_period + 1), "d")
    return wide.select("source", "cohort", "cohort_size", *[f"d{k}" for k in range(max_period + 1)])


def median_retention_curve(retention: DataFrame) -> DataFrame:
    """Median retention across cohorts per source and period after 0; cohorts without a row are skipped."""
    return (
        retention.where(F.col("period") > 0)
        .groupBy("source", "period")
        .agg(F.count(F.lit(1)).alias("cohorts"), F.median("retention").alias("median_retention"))
    )


def compare_retention_curves(curves: DataFrame, a: str = "ads", b: str = "organic") -> DataFrame:
    """Rank-sum test between two sources' median retention curves (a few dozen points: one range)."""
    return rank_sum_test(curves, "source", "median_retention", a, b, small=True).select("n_a", "n_b", "u_a", "z", "p_value")


def weekly_source_retention(feed: DataFrame, as_of=AS_OF) -> DataFrame:
    """Weekly acquisition cohorts per source over the whole history: per cohort week (the ISO week of the
    user's earliest row), source and week offset, the active users, the cohort size and retention. Only
    ISO weeks that end before the week of ``as_of`` count, so every week is complete.

    The source is chosen as for daily cohorts. The log is reduced to user-days per source; one aggregate per user over
    those collects the cohort week, the first sourced row and the set of active weeks (bounded by the calendar)."""
    as_of = as_date(as_of)
    current_week = as_of - dt.timedelta(days=as_of.weekday())
    week = iso_week_monday("day")
    first = F.when(F.col("source").isNotNull(), F.struct("time", "source"))
    users = (
        user_days(feed, "source")
        .groupBy("user_id")
        .agg(
            F.min(week).alias("cohort_week"),
            F.min(first).alias("_first"),
            F.collect_set(F.when(week < F.lit(current_week), week)).alias("_weeks"),
        )
        .where(F.col("_first").isNotNull())
    )
    active = users.select("cohort_week", F.col("_first.source").alias("source"), F.explode("_weeks").alias("week"))
    period = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", "source", period.alias("period")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("period") == 0, F.col("users"))).over(Window.partitionBy("cohort_week", "source"))
    return counts.select(
        "cohort_week", "source", "period", "users", size.alias("cohort_size"), (F.col("users") / size).alias("retention")
    )


# Runners over a folder of tables


def monthly_cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return monthly_cohort_retention(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customers"))


def monthly_retention_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_retention_matrix(monthly_cohort_retention_query(spark, data_dir))


def best_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_cohort(monthly_cohort_retention_query(spark, data_dir))


def daily_source_cohorts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_source_cohorts(read_table(spark, data_dir, "feed_actions"))


def daily_source_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_source_retention(read_table(spark, data_dir, "feed_actions"))


def daily_retention_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_retention_matrix(daily_source_retention_query(spark, data_dir))


def median_retention_curve_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_retention_curve(daily_source_retention_query(spark, data_dir))


def compare_retention_curves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_retention_curves(median_retention_curve_query(spark, data_dir))


def weekly_source_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return weekly_source_retention(read_table(spark, data_dir, "feed_actions"))


# Reference SQL (DuckDB)

_MONTHLY_BASE = """
WITH p AS (
    SELECT DISTINCT c.customer_unique_id AS person,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS mon
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'),
f AS (SELECT person, mon, min(mon) OVER (PARTITION BY person) AS cohort_month FROM p),
g AS (
    SELECT cohort_month,
           CAST((year(mon) * 12 + month(mon)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS period,
           CAST(count(*) AS BIGINT) AS buyers
    FROM f GROUP BY 1, 2),
r AS (
    SELECT cohort_month, period, buyers,
           max(CASE WHEN period = 0 THEN buyers END) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM g)
"""

MONTHLY_COHORT_RETENTION_SQL = _MONTHLY_BASE + """
SELECT cohort_month, period, buyers, cohort_size, buyers / cohort_size AS retention FROM r
"""

MONTHLY_RETENTION_MATRIX_SQL = _MONTHLY_BASE + """
SELECT cohort_month, cohort_size, """ + ",\n       ".join(
    f"avg(CASE WHEN period = {k} THEN buyers / cohort_size END) AS m{k}" for k in range(MATRIX_MONTHS + 1)
) + """
FROM r GROUP BY cohort_month, cohort_size
"""

BEST_COHORT_SQL = _MONTHLY_BASE + """
SELECT cohort_month, buyers / cohort_size AS retention,
       100 * round_even(buyers / cohort_size * 1000, 0) / 1000 AS retention_pct
FROM r WHERE period = 3
ORDER BY retention DESC, cohort_month LIMIT 1
"""

_DAILY_BASE = f"""
WITH r AS (SELECT user_id, CAST(time AS DATE) AS day, time, source FROM feed_actions),
c AS (SELECT user_id, min(day) AS cohort FROM r GROUP BY user_id),
s AS (
    SELECT user_id, source FROM (
        SELECT user_id, source, row_number() OVER (PARTITION BY user_id ORDER BY time, source) AS rn
        FROM r WHERE source IS NOT NULL) WHERE rn = 1),
a AS (SELECT DISTINCT user_id, day FROM r WHERE day < DATE '{AS_OF}'),
k AS (
    SELECT c.cohort, a.day, s.source, CAST(count(*) AS BIGINT) AS users
    FROM a JOIN c USING (user_id) JOIN s USING (user_id)
    WHERE c.cohort >= DATE '{AS_OF - dt.timedelta(days=LOOKBACK_DAYS)}'
    GROUP BY 1, 2, 3),
t AS (
    SELECT cohort, day, source, CAST(day - cohort AS INTEGER) AS period, users,
           users / max(CASE WHEN day = cohort THEN users END) OVER (PARTITION BY cohort, source) AS retention,
           max(CASE WHEN day = cohort THEN users END) OVER (PARTITION BY cohort, source) AS cohort_size
    FROM k),
m AS (
    SELECT source, period, CAST(count(*) AS BIGINT) AS cohorts, median(retention) AS median_retention
    FROM t WHERE period > 0 GROUP BY 1, 2)
"""

DAILY_SOURCE_COHORTS_SQL = _DAILY_BASE + "SELECT cohort, day, source, users FROM k"

DAILY_SOURCE_RETENTION_SQL = _DAILY_BASE + "SELECT cohort, day, source, period, users, retention FROM t"

DAILY_RETENTION_MATRIX_SQL = _DAILY_BASE + """
SELECT source, cohort, cohort_size, """ + ",\n       ".join(
    f"avg(CASE WHEN period = {k} THEN retention END) AS d{k}" for k in range(LOOKBACK_DAYS + 1)
) + """
FROM t GROUP BY source, cohort, cohort_size
"""

MEDIAN_RETENTION_CURVE_SQL = _DAILY_BASE + "SELECT source, period, cohorts, median_retention FROM m"

_CURRENT_WEEK = AS_OF - dt.timedelta(days=AS_OF.weekday())

WEEKLY_SOURCE_RETENTION_SQL = f"""
WITH r AS (SELECT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week, time, source FROM feed_actions),
c AS (SELECT user_id, min(week) AS cohort_week FROM r GROUP BY user_id),
s AS (
    SELECT user_id, source FROM (
        SELECT user_id, source, row_number() OVER (PARTITION BY user_id ORDER BY time, source) AS rn
        FROM r WHERE source IS NOT NULL) WHERE rn = 1),
a AS (SELECT DISTINCT user_id, week FROM r WHERE week < DATE '{_CURRENT_WEEK}'),
k AS (
    SELECT c.cohort_week, s.source, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS period,
           CAST(count(*) AS BIGINT) AS users
    FROM a JOIN c USING (user_id) JOIN s USING (user_id)
    GROUP BY 1, 2, 3),
z AS (SELECT *, max(CASE WHEN period = 0 THEN users END) OVER (PARTITION BY cohort_week, source) AS cohort_size FROM k)
SELECT cohort_week, source, period, users, cohort_size, users / cohort_size AS retention FROM z
"""
