"""Resampling: repeated A/A tests on random equal-size samples, and the Poisson bootstrap of pooled ctr.

Randomness is a function of the seed and of the row it belongs to (replicate, arm, draw or group), so results
do not depend on partitioning, and a retried task draws the same numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio
from pulseboard.functions.hashing import uniform
from pulseboard.operators.hypothesis import welch_test
from pulseboard.operators.ranks import prefix_sums
from pulseboard.plans.experiments import AA_ARMS, AB_ARMS, aa_units, ab_units, saved

AA_SAMPLE_SIZE = 500
AA_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 2_000
SEED = 42
ALPHA = 0.05
# Bytes of a unit in the arm index when it is broadcast as a hashed relation.
UNIT_BYTES = 40


def _draw_budget(big_n: int, n: int) -> int:
    """Draws that collect ``n`` distinct indices out of ``big_n`` with overwhelming probability: the
    coupon-collector mean plus eight standard deviations plus a margin. Exact when every index is taken."""
    if big_n == n:
        return big_n
    rest = max(big_n - n, 1)
    mean = big_n * (math.log(big_n + 0.5) - math.log(big_n - n + 0.5))
    var = big_n * (big_n / rest - 1.0 + math.log(rest / big_n))
    return math.ceil(mean + 8.0 * math.sqrt(max(var, 0.0)) + 16.0)


def aa_resample_pvalues(
    units: DataFrame,
    a=AA_ARMS[0],
    b=AA_ARMS[1],
    n: int = AA_SAMPLE_SIZE,
    replicates: int = AA_REPLICATES,
    seed: int = SEED,
    metric: str = "ctr",
) -> DataFrame:
    """Welch p-value of ``replicates`` A/A tests, each on ``min(n, smaller arm)`` units drawn from each arm
    without replacement, independently per replicate and arm.

    Units get a dense index per arm (distributed prefix sums). A replicate's sample is the first distinct
    values of a hashed sequence of indices, kept in draw order; sequential draws that skip repeats give a
    uniformly random subset. The work grows with replicates x n, not with the arm sizes. The arm sizes (one
    row per arm) are read first: they fix the sample size and decide whether the arm index is small enough
    to broadcast to the sampled rows under the session's threshold; beyond it both sides are shuffled. When a
    sample takes more than half of an arm, the units to leave out are drawn instead. An empty arm leaves nothing to
    test, so there are no rows."""
    vals = units.where(F.col(metric).isNotNull() & F.col("exp_group").isin(a, b)).select(
        "exp_group", "user_id", F.col(metric).cast("double").alias("value"), F.lit(1).alias("_one")
    )
    indexed = prefix_sums(vals, ["user_id"], ["_one"], by=["exp_group"]).select(
        "exp_group", F.col("_one_before").alias("_idx"), "value"
    )
    sizes = {r["exp_group"]: r["_big_n"] for r in vals.groupBy("exp_group").agg(F.count(F.lit(1)).alias("_big_n")).collect()}
    sizes = {g: sizes.get(g, 0) for g in (a, b)}
    take = min([int(n), *sizes.values()])
    arms = F.array(
        *[
            F.struct(
                F.lit(g).cast(vals.schema["exp_group"].dataType).alias("exp_group"),
                F.lit(big_n).cast("long").alias("_big_n"),
                F.lit(min(take, big_n - take)).cast("long").alias("_n"),
                F.lit(_draw_budget(big_n, min(take, big_n - take))).cast("int").alias("_m"),
            )
            for g, big_n in sorted(sizes.items())
        ]
    )

    spark = units.sparkSession
    reps = spark.range(1, replicates + 1, numPartitions=max(spark.sparkContext.defaultParallelism, 1)).select(
        F.col("id").alias("replicate")
    )
    per_arm = reps.withColumn("_arms", arms).select("replicate", F.explode("_arms").alias("_a")).select(
        "replicate", "_a.exp_group", "_a._big_n", "_a._n", "_a._m"
    )

    def index_of(k):
        u = uniform(seed, F.col("replicate"), F.col("exp_group"), k)
        return F.floor(u * F.col("_big_n"))

    draws = per_arm.select(
        "replicate",
        "exp_group",
        "_n",
        "_big_n",
        F.slice(F.array_distinct(F.transform(F.sequence(F.lit(1), F.col("_m")), index_of)), 1, F.col("_n")).alias("_s"),
    )
    left = F.array_except(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("_big_n") - 1, F.lit(0))), F.col("_s"))
    checked = draws.select(
        "replicate",
        "exp_group",
        F.when(F.size("_s") == F.col("_n"), F.when(F.col("_n") == take, F.col("_s")).otherwise(left))
        .otherwise(F.raise_error(F.lit("A/A resampling drew too few distinct units; raise the draw budget")))
        .alias("_s"),
    )
    sample = checked.select("replicate", "exp_group", F.explode("_s").alias("_idx")).withColumn(
        "_idx", F.col("_idx").cast("long")
    )
    if sum(sizes.values()) * UNIT_BYTES <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold():
        joined = sample.join(F.broadcast(indexed), ["exp_group", "_idx"])
    else:
        # The planner cannot size rows generated from a range, and the sample grows with replicates x n:
        # never broadcast it. A shuffle join keeps both sides spread over the cluster.
        joined = sample.hint("merge").join(indexed, ["exp_group", "_idx"])
    tests = welch_test(joined, "exp_group", "value", a, b, by=["replicate"])
    return tests.select("replicate", "n_a", "n_b", "t", "df", "p_value")


def aa_false_positive_rate(pvalues: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Replicates, sample size and the percent of replicates with p <= alpha."""
    return pvalues.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.coalesce(F.max("n_a"), F.lit(0)).cast("long").alias("n"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("p_value") <= F.lit(alpha)), F.count(F.lit(1))).alias("fpr_percent"),
    )


def _replicate_sums(replicates: int, seed: int):
    """mapInPandas body: each input row is a group of ``units`` units of one arm with equal likes and views.
    The sum of their independent Poisson(1) weights is one Poisson(units) draw, taken per replicate from a
    generator seeded by (seed, arm, likes, views), so retries and any partitioning draw the same numbers.
    Each task returns its partial sums: one row per (arm, replicate)."""

    def run(batches):
        acc: dict[int, list[np.ndarray]] = {}
        for pdf in batches:
            for arm, likes, views, units in zip(pdf["exp_group"], pdf["likes"], pdf["views"], pdf["units"]):
                key = [seed % 2**63, int(arm) % 2**63, int(likes) % 2**63, int(views) % 2**63]
                w = np.random.Generator(np.random.PCG64(key)).poisson(float(units), size=replicates)
                sums = acc.setdefault(int(arm), [np.zeros(replicates, np.int64), np.zeros(replicates, np.int64)])
                sums[0] += w * int(likes)
                sums[1] += w * int(views)
        for arm, (likes, views) in acc.items():
            yield pd.DataFrame(
                {"exp_group": arm, "replicate": np.arange(1, replicates + 1, dtype=np.int64), "likes": likes, "views": views}
            )

    return run


def poisson_bootstrap_ctr(
    units: DataFrame, replicates: int = BOOTSTRAP_REPLICATES, seed: int = SEED, arms=AB_ARMS
) -> DataFrame:
    """Per arm and replicate: sum(w*likes) / sum(w*views) with an independent Poisson(1) weight w per unit.

    Units with equal (arm, likes, views) enter every replicate only through the sum of their weights, which
    is Poisson(k) for k such units, so they are first counted in one map-side combined aggregate and each
    distinct triple draws one Poisson(k) weight per replicate. The replicate distribution is exactly that of
    per-unit weights, and the work grows with the number of distinct (likes, views) pairs, not with users; a
    value shared by a third of all users is still one row."""
    groups = (
        units.where(F.col("exp_group").isin(*arms))
        .groupBy("exp_group", "likes", "views")
        .agg(F.count(F.lit(1)).alias("units"))
        .select(F.col("exp_group").cast("long"), F.col("likes").cast("long"), F.col("views").cast("long"), "units")
    )
    # A row is small but costs ``replicates`` draws, so tasks are cut by number and not by bytes.
    tasks = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = groups.repartition(tasks, "exp_group", "likes", "views").mapInPandas(
        _replicate_sums(replicates, seed), "exp_group long, replicate long, likes long, views long"
    )
    sums = partial.groupBy("exp_group", "replicate").agg(
        F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views")
    )
    return sums.select(
        F.col("exp_group").cast(units.schema["exp_group"].dataType), "replicate", "likes", "views",
        ratio("likes", "views").alias("ctr"),
    )


def bootstrap_ctr_summary(boot: DataFrame, a=AB_ARMS[0], b=AB_ARMS[1]) -> DataFrame:
    """Difference test - control of the replicate rates: mean, 2.5% and 97.5% quantiles, share above 0."""
    per_rep = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == F.lit(a), F.col("ctr"))).alias("_ra"),
        F.max(F.when(F.col("exp_group") == F.lit(b), F.col("ctr"))).alias("_rb"),
    )
    diff = per_rep.select((F.col("_rb") - F.col("_ra")).alias("diff"))
    q = F.percentile("diff", F.array(F.lit(0.025), F.lit(0.975)))
    out = diff.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("diff").alias("mean_diff"),
        q.alias("_q"),
        F.avg(F.when(F.col("diff").isNotNull(), (F.col("diff") > 0).cast("double"))).alias("share_positive"),
    )
    return out.select("replicates", "mean_diff", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"), "share_positive")


# Runners over a folder of tables


def aa_resample_pvalues_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return aa_resample_pvalues(saved(aa_units(spark, data_dir)))


def aa_false_positive_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return aa_false_positive_rate(aa_resample_pvalues_query(spark, data_dir))


def poisson_bootstrap_ctr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return poisson_bootstrap_ctr(ab_units(spark, data_dir))


def bootstrap_ctr_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_ctr_summary(poisson_bootstrap_ctr_query(spark, data_dir))
