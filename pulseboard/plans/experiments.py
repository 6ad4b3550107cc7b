"""Experiment analysis of click-through rate (likes / views) between arms of a user split.

The unit table (one row per arm and user) is the only per-user data; tests are aggregates over it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio
from pulseboard.functions.hashing import hash_bucket, md5_bucket
from pulseboard.operators.hypothesis import rank_sum_test, superiority, welch_test
from pulseboard.operators.ranks import nearest_rank_quantile, order_statistics
from pulseboard.operators.tables import equal_width_histogram
from pulseboard.plans.common import day_range, experiment_units
from pulseboard.session import checkpoint_dir, use_utc
from pulseboard.sources.readers import read_table

# A/B window and arms (control, test); A/A window and arms.
AB_FIRST, AB_LAST, AB_ARMS = dt.date(2026, 10, 15), dt.date(2026, 10, 21), (1, 2)
AA_FIRST, AA_LAST, AA_ARMS = dt.date(2026, 10, 1), dt.date(2026, 10, 7), (2, 3)
SMOOTHING_WEIGHT = 5
BUCKETS = 50
BUCKET_QUANTILE = 0.9
HISTOGRAM_BINS = 20
LINEARIZATION_PAIRS = ((1, 2), (0, 3))


def user_ctr(feed: DataFrame, first_day=AB_FIRST, last_day=AB_LAST, arms=AB_ARMS) -> DataFrame:
    """Likes, views and ctr per (exp_group, user_id) with a row in the window."""
    return experiment_units(feed, first_day, last_day, arms)


def arm_sizes(feed: DataFrame, first_day=AA_FIRST, last_day=AA_LAST, arms=AA_ARMS) -> DataFrame:
    """Distinct users per arm with any row in the window."""
    rows = feed.where(day_range("time", first_day, last_day) & F.col("exp_group").isin(*arms))
    return rows.groupBy("exp_group").agg(F.count_distinct("user_id").alias("users"))


def global_ctr(units: DataFrame) -> DataFrame:
    """Pooled ctr per arm: all likes over all views."""
    sums = units.groupBy("exp_group").agg(
        F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    )
    return sums.withColumn("ctr", ratio("likes", "views"))


def welch_ttest_ctr(units: DataFrame, a=AB_ARMS[0], b=AB_ARMS[1], metric: str = "ctr") -> DataFrame:
    return welch_test(units, "exp_group", metric, a, b)


def prob_superiority(units: DataFrame, a=AA_ARMS[0], b=AA_ARMS[1]) -> DataFrame:
    """Exact chance that a random unit of ``a`` has a strictly higher ctr than one of ``b`` (and the reverse
    and the tie), over all unit pairs, from per-value counts and prefix sums rather than sampled pairs."""
    return superiority(units, "exp_group", "ctr", a, b)


def smoothed_ctr(units: DataFrame, alpha: float = SMOOTHING_WEIGHT, prior: str = "own") -> DataFrame:
    """(likes + alpha * g) / (views + alpha) per unit, g the pooled ctr of the unit's own arm
    (``prior='own'``) or of all arms together (``prior='pooled'``)."""
    if prior == "own":
        g = global_ctr(units).select("exp_group", F.col("ctr").alias("_g"))
        # One row per arm: the unit table is already limited to a handful of arms.
        joined = units.join(F.broadcast(g), "exp_group")
    elif prior == "pooled":
        pooled = units.select(ratio(F.sum("likes"), F.sum("views"))).scalar()
        joined = units.withColumn("_g", pooled)
    else:
        raise ValueError(f"unknown prior {prior!r}")
    value = (F.col("likes") + F.lit(float(alpha)) * F.col("_g")) / (F.col("views") + F.lit(float(alpha)))
    return joined.select("exp_group", "user_id", "likes", "views", value.alias("smoothed_ctr"))


def smoothed_ctr_ttest(units: DataFrame, a=AB_ARMS[0], b=AB_ARMS[1], alpha: float = SMOOTHING_WEIGHT) -> DataFrame:
    return welch_test(smoothed_ctr(units, alpha), "exp_group", "smoothed_ctr", a, b)


def mann_whitney_ctr(units: DataFrame, a=AB_ARMS[0], b=AB_ARMS[1]) -> DataFrame:
    return rank_sum_test(units, "exp_group", "ctr", a, b)


def bucket_ctr(units: DataFrame, buckets: int = BUCKETS, q: float = BUCKET_QUANTILE, hash: str = "xxh64") -> DataFrame:
    """Users hashed into ``buckets`` per arm; per bucket the pooled ctr and the exact ``q`` quantile of unit
    ctr (sorted position min(floor(q*n), n-1)). ``hash='md5'`` is an alternative for engines without XXH64."""
    bucket = hash_bucket("user_id", buckets) if hash == "xxh64" else md5_bucket("user_id", buckets)
    tagged = units.withColumn("bucket", bucket)
    sums = tagged.groupBy("exp_group", "bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
    )
    # One window per (arm, bucket): the buckets spread the users, so no range needs cutting.
    q90 = order_statistics(tagged, "ctr", {"ctr_q90": nearest_rank_quantile(q)}, by=["exp_group", "bucket"], small=True)
    out = sums.join(q90.select("exp_group", "bucket", "ctr_q90"), ["exp_group", "bucket"], "left")
    return out.select("exp_group", "bucket", "users", "likes", "views", ratio("likes", "views").alias("ctr"), "ctr_q90")


def bucket_ctr_tests(buckets: DataFrame, a=AB_ARMS[0], b=AB_ARMS[1]) -> DataFrame:
    """Rank-sum tests between arms on the buckets' pooled ctr and on their 90th percentile."""
    parts = [
        rank_sum_test(buckets, "exp_group", m, a, b, small=True).select(
            F.lit(m).alias("metric"), "n_a", "n_b", F.col("u_a").alias("statistic"), "z", "p_value"
        )
        for m in ("ctr", "ctr_q90")
    ]
    return reduce(DataFrame.unionByName, parts)


def linearized_likes(units: DataFrame, control=AB_ARMS[0]) -> DataFrame:
    """likes - g * views per unit, g the control arm's pooled ctr (a scalar subquery)."""
    c = units.where(F.col("exp_group") == F.lit(control))
    g = c.select(ratio(F.sum("likes"), F.sum("views"))).scalar()
    return units.select(
        "exp_group", "user_id", "likes", "views", (F.col("likes") - g * F.col("views")).alias("linearized_likes")
    )


def _metric_long(units: DataFrame, control) -> DataFrame:
    lin = linearized_likes(units, control).withColumn("ctr", ratio("likes", "views"))
    return lin.select(
        "exp_group",
        F.explode(
            F.array(
                F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
                F.struct(F.lit("linearized_likes").alias("metric"), F.col("linearized_likes").alias("value")),
            )
        ).alias("_m"),
    ).select("exp_group", "_m.metric", "_m.value")


def linearization_comparison(units: DataFrame, control=AB_ARMS[0], treatment=AB_ARMS[1]) -> DataFrame:
    """Welch tests on raw ctr (units with a ctr) and on linearized likes (all units), one row per metric."""
    return welch_test(_metric_long(units, control), "exp_group", "value", control, treatment, by=["metric"])


def linearization_pairs(units: DataFrame, pairs=LINEARIZATION_PAIRS) -> DataFrame:
    """Welch on ctr and on linearized likes for several (control, treatment) pairs."""
    parts = []
    for control, treatment in pairs:
        arms = units.where(F.col("exp_group").isin(control, treatment))
        res = linearization_comparison(arms, control, treatment)
        parts.append(
            res.select(
                F.lit(control).cast("int").alias("control"),
                F.lit(treatment).cast("int").alias("treatment"),
                "metric",
                F.col("n_a").alias("n_control"),
                F.col("n_b").alias("n_treatment"),
                "t",
                "p_value",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def arm_ctr_quantiles(units: DataFrame) -> DataFrame:
    """Exact 90th percentile (nearest rank) and median (mean of the middle pair) of unit ctr per arm."""
    stats = order_statistics(
        units,
        "ctr",
        {
            "q90": nearest_rank_quantile(0.9),
            "_mlo": lambda n: F.floor((n - 1) / F.lit(2)),
            "_mhi": lambda n: F.ceil((n - 1) / F.lit(2)),
        },
        by=["exp_group"],
    )
    return stats.select(
        "exp_group", F.col("n").cast("long").alias("users"), "q90", ((F.col("_mlo") + F.col("_mhi")) / 2).alias("median")
    )


def ctr_histogram_by_arm(units: DataFrame, arms=AB_ARMS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return equal_width_histogram(units, "ctr", "exp_group", arms, bins)


# Runners over a folder of tables


def _feed(spark, d):
    use_utc(spark)
    return read_table(spark, d, "feed_actions")


def ab_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_units(_feed(spark, data_dir), AB_FIRST, AB_LAST, AB_ARMS)


def aa_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_units(_feed(spark, data_dir), AA_FIRST, AA_LAST, AA_ARMS)


def saved(units: DataFrame) -> DataFrame:
    """The units checkpointed to the shared checkpoint folder, for analyses that read them more than once
    (pooled rates, cut points and ranks as scalar subqueries, then the per-unit pass): the log is scanned and
    aggregated once instead of once per use."""
    checkpoint_dir(units.sparkSession)
    return units.checkpoint()


def user_ctr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab_units(spark, data_dir)


def arm_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_sizes(_feed(spark, data_dir))


def global_ctr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_ctr(ab_units(spark, data_dir))


def welch_ttest_ctr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return welch_ttest_ctr(ab_units(spark, data_dir))


def prob_superiority_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prob_superiority(saved(aa_units(spark, data_dir)))


def smoothed_ctr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_ctr(saved(ab_units(spark, data_dir)))


def smoothed_ctr_ttest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_ctr_ttest(saved(ab_units(spark, data_dir)))


def mann_whitney_ctr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mann_whitney_ctr(saved(ab_units(spark, data_dir)))


def bucket_ctr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_ctr(saved(ab_units(spark, data_dir)))


def bucket_ctr_tests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_ctr_tests(saved(bucket_ctr_query(spark, data_dir)))


def linearized_likes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return linearized_likes(saved(ab_units(spark, data_dir)))


def linearization_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return linearization_comparison(saved(ab_units(spark, data_dir)))


def arm_ctr_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return arm_ctr_quantiles(saved(ab_units(spark, data_dir)))


def ctr_histogram_by_arm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr_histogram_by_arm(saved(ab_units(spark, data_dir)))


# Reference SQL (DuckDB)

_CLEAN = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"


def _units_sql(first, last, arms) -> str:
    return f"""
WITH u0 AS (
    SELECT exp_group, user_id,
           CAST(count(*) FILTER (WHERE {_CLEAN} = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE {_CLEAN} = 'view') AS BIGINT) AS views
    FROM feed_actions
    WHERE time >= TIMESTAMP '{first} 00:00:00' AND time < TIMESTAMP '{last + dt.timedelta(days=1)} 00:00:00'
      AND exp_group IN ({", ".join(str(a) for a in arms)})
    GROUP BY 1, 2),
u AS (SELECT *, likes / nullif(views, 0) AS ctr FROM u0)
"""


_AB = _units_sql(AB_FIRST, AB_LAST, AB_ARMS)
_AA = _units_sql(AA_FIRST, AA_LAST, AA_ARMS)

USER_CTR_SQL = _AB + "SELECT exp_group, user_id, likes, views, ctr FROM u"

ARM_SIZES_SQL = f"""
SELECT exp_group, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM feed_actions
WHERE time >= TIMESTAMP '{AA_FIRST} 00:00:00' AND time < TIMESTAMP '{AA_LAST + dt.timedelta(days=1)} 00:00:00'
  AND exp_group IN ({AA_ARMS[0]}, {AA_ARMS[1]})
GROUP BY 1
"""

GLOBAL_CTR_SQL = _AB + """
SELECT exp_group, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       sum(likes) / nullif(sum(views), 0) AS ctr
FROM u GROUP BY 1
"""

SMOOTHED_CTR_SQL = _AB + f"""
, g AS (SELECT exp_group, sum(likes) / nullif(sum(views), 0) AS g FROM u GROUP BY 1)
SELECT u.exp_group, user_id, likes, views,
       (likes + {SMOOTHING_WEIGHT} * g.g) / (views + {SMOOTHING_WEIGHT}) AS smoothed_ctr
FROM u JOIN g USING (exp_group)
"""

LINEARIZED_LIKES_SQL = _AB + f"""
, g AS (SELECT sum(likes) / nullif(sum(views), 0) AS g FROM u WHERE exp_group = {AB_ARMS[0]})
SELECT exp_group, user_id, likes, views, likes - g.g * views AS linearized_likes FROM u, g
"""

PROB_SUPERIORITY_SQL = _AA + f"""
, a AS (SELECT ctr FROM u WHERE exp_group = {AA_ARMS[0]} AND ctr IS NOT NULL),
b AS (SELECT ctr FROM u WHERE exp_group = {AA_ARMS[1]} AND ctr IS NOT NULL),
n AS (SELECT (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b),
w AS (
    SELECT count(*) FILTER (WHERE a.ctr > b.ctr) AS wa, count(*) FILTER (WHERE a.ctr < b.ctr) AS wb,
           count(*) FILTER (WHERE a.ctr = b.ctr) AS wt
    FROM a, b)
SELECT CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b,
       wa / nullif(n_a * n_b, 0) AS p_a_beats_b, wb / nullif(n_a * n_b, 0) AS p_b_beats_a,
       wt / nullif(n_a * n_b, 0) AS p_tie
FROM n, w
"""

ARM_CTR_QUANTILES_SQL = _AB + """
SELECT exp_group, CAST(n AS BIGINT) AS users,
       list_extract(l, CAST(least(floor(0.9 * n), n - 1) AS BIGINT) + 1) AS q90,
       (list_extract(l, CAST(floor((n - 1) / 2) AS BIGINT) + 1) + list_extract(l, CAST(ceil((n - 1) / 2) AS BIGINT) + 1)) / 2 AS median
FROM (SELECT exp_group, count(ctr) AS n, list_sort(list(ctr) FILTER (WHERE ctr IS NOT NULL)) AS l FROM u
      WHERE ctr IS NOT NULL GROUP BY 1)
"""

CTR_HISTOGRAM_BY_ARM_SQL = _AB + f"""
, r AS (SELECT min(ctr) AS lo, max(ctr) AS hi, (max(ctr) - min(ctr)) / {HISTOGRAM_BINS} AS w FROM u),
b AS (
    SELECT exp_group,
           CASE WHEN hi = lo THEN 1
                ELSE (SELECT max(k) FROM range(1, {HISTOGRAM_BINS + 1}) t(k) WHERE lo + (k - 1) * w <= ctr) END AS bin
    FROM u, r WHERE ctr IS NOT NULL),
c AS (SELECT exp_group, bin, count(*) AS users FROM b GROUP BY 1, 2),
grid AS (SELECT g.exp_group, CAST(s.k AS INTEGER) AS bin FROM (VALUES ({AB_ARMS[0]}), ({AB_ARMS[1]})) g(exp_group),
         range(1, {HISTOGRAM_BINS + 1}) s(k))
SELECT grid.exp_group, grid.bin, lo + (grid.bin - 1) * w AS bin_lo, lo + grid.bin * w AS bin_hi,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM grid LEFT JOIN c ON grid.exp_group = c.exp_group AND grid.bin = c.bin, r
"""
