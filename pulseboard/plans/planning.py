"""How small an effect an A/B test could detect, by its length in days.

Tests of 1 to ``MOST_DAYS`` days are windows that end on one day. Each user's sums over a window change only on days when they
were active, so one pass over user-days serves all windows: a user adds one row per window to a few moments per arm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_like, is_view, ratio
from pulseboard.plans.common import as_date, day_range
from pulseboard.plans.experiments import AB_ARMS, AB_FIRST

LAST_DAY = AB_FIRST - dt.timedelta(days=1)
MOST_DAYS = 28
#: Normal quantiles for a two-sided test at the 5% level with 80% power.
QUANTILES = 1.959964 + 0.841621


def window_moments(feed: DataFrame, last_day=LAST_DAY, most_days: int = MOST_DAYS, arms=AB_ARMS) -> DataFrame:
    """Per number of days and arm: how many users were active, with their rates' and counts' means, variances and covariance."""
    last = as_date(last_day)
    rows = feed.where(day_range("time", last - dt.timedelta(days=most_days - 1), last) & F.col("exp_group").isin(*arms))
    back = F.date_diff(F.lit(last), F.to_date("time")) + 1  # the shortest window that has this day
    days = rows.groupBy("exp_group", "user_id", back.alias("days")).agg(
        F.count_if(is_like("action")).alias("likes"), F.count_if(is_view("action")).alias("views")
    )
    by_user = Window.partitionBy("exp_group", "user_id").orderBy("days")  # at most ``most_days`` rows
    until = F.coalesce(F.lead("days").over(by_user) - 1, F.lit(most_days))
    so_far = days.select("exp_group", "days", until.alias("until"), F.sum("likes").over(by_user).alias("likes"), F.sum("views").over(by_user).alias("views"))
    units = so_far.withColumn("days", F.explode(F.sequence("days", "until"))).withColumn("ctr", ratio("likes", "views"))
    return units.groupBy("days", "exp_group").agg(
        F.count("*").alias("n"), F.count("ctr").alias("n_ctr"), F.avg("ctr").alias("ctr"), F.var_samp("ctr").alias("ctr_var"),
        F.sum("likes").alias("likes"), F.sum("views").alias("views"), F.avg("likes").alias("mean_likes"),
        F.var_samp("likes").alias("likes_var"), F.var_samp("views").alias("views_var"), F.covar_samp("likes", "views").alias("covar"),
    )


def detectable_effects(moments: DataFrame, most_days: int = MOST_DAYS, arms=AB_ARMS) -> DataFrame:
    """Per number of days and metric: users per arm, and the smallest difference and lift that the test would find.

    ``linearized_likes`` are likes minus the control's pooled rate times views; their variance follows from the moments.
    Always two rows per number of days; figures that can't be computed are NULL.
    """
    names = [c for c in moments.columns if c not in ("days", "exp_group")]
    sides = [F.max(F.when(F.col("exp_group") == arm, F.struct(*names))).alias(side) for arm, side in zip(arms, "ab", strict=True)]
    wide = moments.sparkSession.range(1, most_days + 1).select(F.col("id").cast("int").alias("days")).join(
        moments.groupBy("days").agg(*sides), "days", "left"
    )
    wide = wide.withColumn("g", ratio("a.likes", "a.views"))

    def linearized_variance(side: str) -> Column:
        return F.col(f"{side}.likes_var") - 2 * F.col("g") * F.col(f"{side}.covar") + F.col("g") * F.col("g") * F.col(f"{side}.views_var")

    def row(metric: str, counts: list[Column], variances: list[Column], base: Column) -> Column:
        n_a, n_b = (F.coalesce(n, F.lit(0)).cast("long") for n in counts)
        # Rounding can leave a variance of 0 slightly negative.
        spread = F.sqrt(F.greatest(variances[0], F.lit(0.0)) / n_a + F.greatest(variances[1], F.lit(0.0)) / n_b)
        effect = F.when((n_a >= 2) & (n_b >= 2), QUANTILES * spread)
        return F.struct(F.lit(metric).alias("metric"), n_a.alias("n_a"), n_b.alias("n_b"), effect.alias("min_effect"), ratio(effect, base).alias("min_lift"))

    whole = [F.when(F.col("g").isNotNull(), F.col(f"{side}.n")) for side in "ab"]
    rows = F.array(
        row("ctr", [F.col("a.n_ctr"), F.col("b.n_ctr")], [F.col("a.ctr_var"), F.col("b.ctr_var")], F.col("a.ctr")),
        row("linearized_likes", whole, [linearized_variance("a"), linearized_variance("b")], F.col("a.mean_likes")),
    )
    return wide.select("days", F.explode(rows).alias("r")).select("days", "r.*")


# Reference SQL (DuckDB)

DETECTABLE_EFFECTS_SQL = f"""
WITH k AS (SELECT unnest(generate_series(1, {MOST_DAYS})) AS days),
r AS (
    SELECT *, lower(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS act, DATE '{LAST_DAY}' - CAST(time AS DATE) + 1 AS back
    FROM feed_actions WHERE exp_group IN {AB_ARMS} AND CAST(time AS DATE) <= DATE '{LAST_DAY}'),
u AS (
    SELECT days, exp_group AS g, user_id, count(*) FILTER (WHERE act = 'like') AS likes, count(*) FILTER (WHERE act = 'view') AS views
    FROM k JOIN r ON back <= days GROUP BY 1, 2, 3),
c AS (SELECT days, sum(likes) / nullif(sum(views), 0) AS rate FROM u WHERE g = {AB_ARMS[0]} GROUP BY 1),
v AS (
    SELECT days, g, 'ctr' AS metric, likes / nullif(views, 0) AS x, likes / nullif(views, 0) AS base FROM u
    UNION ALL SELECT days, g, 'linearized_likes', likes - rate * views, likes FROM u LEFT JOIN c USING (days)),
s AS (
    SELECT days, metric, count(x) FILTER (WHERE g = {AB_ARMS[0]}) AS n_a, count(x) FILTER (WHERE g = {AB_ARMS[1]}) AS n_b,
           var_samp(x) FILTER (WHERE g = {AB_ARMS[0]}) AS va, var_samp(x) FILTER (WHERE g = {AB_ARMS[1]}) AS vb,
           avg(base) FILTER (WHERE g = {AB_ARMS[0]}) AS base FROM v GROUP BY 1, 2),
e AS (SELECT *, CASE WHEN n_a >= 2 AND n_b >= 2 THEN {QUANTILES} * sqrt(va / n_a + vb / n_b) END AS effect FROM s)
SELECT k.days, m.metric, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, effect AS min_effect, effect / nullif(base, 0) AS min_lift
FROM k CROSS JOIN (SELECT unnest(['ctr', 'linearized_likes']) AS metric) m LEFT JOIN e ON e.days = k.days AND e.metric = m.metric
"""
