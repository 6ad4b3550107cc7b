"""Two-sample tests as aggregates: Welch's t-test, the rank-sum (Mann-Whitney) test and the exact
probability of superiority. Each is one or two aggregations over the unit table; no unit reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.distributions import normal_two_sided_p, t_two_sided_p
from pulseboard.operators.ranks import prefix_sums


def welch_test(
    df: DataFrame, group_col: str, value_col: str, a, b, by: Sequence[str] = ()
) -> DataFrame:
    """Two-sided Welch t-test of ``value_col`` between groups ``a`` and ``b`` (NULL values are left out).

    Returns ``by..., n_a, n_b, mean_a, mean_b, t, df, p_value``. t, df and p_value are NULL when an arm has
    fewer than two values or both sample variances are 0.
    """
    g, v = F.col(group_col), F.col(value_col).cast("double")
    va, vb = F.when(g == F.lit(a), v), F.when(g == F.lit(b), v)
    stats = df.groupBy(*by).agg(
        F.count(va).alias("n_a"),
        F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"),
        F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("_s2a"),
        F.var_samp(vb).alias("_s2b"),
    )
    ua = F.col("_s2a") / F.col("n_a")
    ub = F.col("_s2b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ~((F.col("_s2a") == 0) & (F.col("_s2b") == 0))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(ua + ub))
    dof = F.when(ok, (ua + ub) * (ua + ub) / (ua * ua / (F.col("n_a") - 1) + ub * ub / (F.col("n_b") - 1)))
    out = stats.select(*by, "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    return out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))


def _paired_counts(df: DataFrame, group_col: str, value_col: str, a, b, by: Sequence[str], small: bool) -> DataFrame:
    g, v = F.col(group_col), F.col(value_col)
    base = df.where(v.isNotNull() & g.isin(a, b))
    counts = base.groupBy(*by, value_col).agg(
        F.count_if(g == F.lit(a)).alias("_ca"), F.count_if(g == F.lit(b)).alias("_cb")
    )
    return prefix_sums(counts, [value_col], ["_ca", "_cb"], by, small)


def rank_sum_test(
    df: DataFrame,
    group_col: str,
    value_col: str,
    a,
    b,
    by: Sequence[str] = (),
    small: bool = False,
) -> DataFrame:
    """Two-sided rank-sum test in its normal form with tie correction and continuity correction.

    Values of both arms are ranked together with mid-ranks for ties. Returns ``by..., n_a, n_b, u_a, z,
    p_value``; z and p_value are NULL when the variance is 0 (including an empty arm).
    """
    ranked = _paired_counts(df, group_col, value_col, a, b, by, small)
    c = F.col("_ca") + F.col("_cb")
    mid = (F.col("_ca_before") + F.col("_cb_before")).cast("double") + (c.cast("double") + 1.0) / 2.0
    cd = c.cast("double")
    agg = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("_ca"), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.sum("_cb"), F.lit(0)).cast("long").alias("n_b"),
        F.coalesce(F.sum(F.col("_ca").cast("double") * mid), F.lit(0.0)).alias("_rank_sum_a"),
        F.coalesce(F.sum(cd * cd * cd - cd), F.lit(0.0)).alias("_ties"),
    )
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    u_a = F.col("_rank_sum_a") - na * (na + 1.0) / 2.0
    var = na * nb / 12.0 * (big_n + 1.0 - F.coalesce(F.try_divide(F.col("_ties"), big_n * (big_n - 1.0)), F.lit(0.0)))
    out = agg.select(*by, "n_a", "n_b", u_a.alias("u_a"), var.alias("_var"))
    z = F.when(F.col("_var") > 0, (F.abs(F.col("u_a") - na * nb / 2.0) - 0.5) / F.sqrt(F.col("_var")))
    out = out.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z")))
    return out.drop("_var")


def superiority(
    df: DataFrame,
    group_col: str,
    value_col: str,
    a,
    b,
    by: Sequence[str] = (),
    small: bool = False,
) -> DataFrame:
    """Exact shares of all (a, b) unit pairs where a's value is larger, b's is larger, or they tie.

    Returns ``by..., n_a, n_b, p_a_beats_b, p_b_beats_a, p_tie``; shares are NULL when an arm is empty.
    """
    ranked = _paired_counts(df, group_col, value_col, a, b, by, small)
    ca, cb = F.col("_ca").cast("double"), F.col("_cb").cast("double")
    agg = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("_ca"), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.sum("_cb"), F.lit(0)).cast("long").alias("n_b"),
        F.sum(ca * F.col("_cb_before").cast("double")).alias("_wa"),
        F.sum(cb * F.col("_ca_before").cast("double")).alias("_wb"),
        F.sum(ca * cb).alias("_tie"),
    )
    pairs = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return agg.select(
        *by,
        "n_a",
        "n_b",
        F.try_divide(F.col("_wa"), pairs).alias("p_a_beats_b"),
        F.try_divide(F.col("_wb"), pairs).alias("p_b_beats_a"),
        F.try_divide(F.col("_tie"), pairs).alias("p_tie"),
    )
