"""Resampled A/A tests and the Poisson bootstrap: exact sample sizes, no repeats, repeatable draws."""

import math

import numpy as np
from pyspark.sql import functions as F

from pulseboard.plans import experiments, resampling
from tests.conftest import data_dir


def _units(spark, n_a, n_b):
    rows = [(2, i, i % 3, 3 + i % 5) for i in range(n_a)] + [(3, 1000 + i, i % 4, 4 + i % 3) for i in range(n_b)]
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long").withColumn(
        "ctr", F.col("likes") / F.col("views")
    )


def test_samples_have_n_distinct_units_and_repeat(spark):
    units = _units(spark, 40, 25)
    p = resampling.aa_resample_pvalues(units, 2, 3, n=20, replicates=50, seed=3)
    rows = p.collect()
    assert len(rows) == 50 and all(r.n_a == 20 and r.n_b == 20 for r in rows)
    assert len({round(r.t, 12) for r in rows if r.t is not None}) > 10
    again = resampling.aa_resample_pvalues(units.repartition(5), 2, 3, n=20, replicates=50, seed=3).collect()
    assert sorted((r.replicate, r.t) for r in rows) == sorted((r.replicate, r.t) for r in again)


def test_sample_size_capped_by_smaller_arm(spark):
    rows = resampling.aa_resample_pvalues(_units(spark, 30, 12), 2, 3, n=500, replicates=5).collect()
    assert all(r.n_a == 12 and r.n_b == 12 for r in rows)


def _welch_p(a, b):
    """Two-sided p-values of rows of samples, by integrating the t density."""
    ua, ub = a.var(axis=1, ddof=1) / a.shape[1], b.var(axis=1, ddof=1) / b.shape[1]
    t = np.abs(a.mean(axis=1) - b.mean(axis=1)) / np.sqrt(ua + ub)
    df = (ua + ub) ** 2 / (ua**2 / (a.shape[1] - 1) + ub**2 / (b.shape[1] - 1))
    x = np.linspace(0, 1, 2001) * t[:, None]
    log_density = np.array([math.lgamma((d + 1) / 2) - math.lgamma(d / 2) - math.log(d * math.pi) / 2 for d in df])
    density = np.exp(log_density[:, None] - (df[:, None] + 1) / 2 * np.log1p(x**2 / df[:, None]))
    return 1 - 2 * np.trapezoid(density, x, axis=1)


def test_false_positive_rate_equals_brute_force(spark):
    d = data_dir("sf0.01")
    r = resampling.aa_false_positive_rate_query(spark, d).first()
    units = experiments.aa_units(spark, d).where("ctr is not null").collect()
    arms = [np.array([u.ctr for u in units if u.exp_group == g]) for g in experiments.AA_ARMS]
    n, rng = min(resampling.AA_SAMPLE_SIZE, *map(len, arms)), np.random.default_rng(5)
    samples = [np.array([rng.choice(arm, n, replace=False) for _ in range(4000)]) for arm in arms]
    rate = 100 * (_welch_p(*samples) <= resampling.ALPHA).mean()
    assert (r.replicates, r.n) == (10000, n)
    # Four standard deviations of the difference between both estimates.
    assert abs(r.fpr_percent - rate) <= 4 * math.sqrt(max(rate, 0.5) * (100 - rate) * (1 / 4000 + 1 / 10000))


def test_bootstrap_summary_matches_brute_force_on_real_units(spark):
    """The summary of 2,000 replicates must lie close to the exact bootstrap distribution of the difference,
    estimated by brute force with one Poisson(1) weight per unit and many replicates."""
    units = experiments.ab_units(spark, data_dir("sf0.01"))
    boot = resampling.poisson_bootstrap_ctr(units, replicates=2000, seed=11)
    s = resampling.bootstrap_ctr_summary(boot).first()
    assert s.replicates == 2000 and s.lo <= s.mean_diff <= s.hi
    rng = np.random.default_rng(0)
    rates = {}
    for arm in (1, 2):
        u = [r for r in units.collect() if r.exp_group == arm]
        likes = np.array([r.likes for r in u], dtype=float)
        views = np.array([r.views for r in u], dtype=float)
        w = rng.poisson(1.0, size=(100000, len(u)))
        rates[arm] = (w @ likes) / (w @ views)
    diff = rates[2] - rates[1]
    diff = diff[~np.isnan(diff)]
    sd = diff.std()
    assert abs(s.mean_diff - diff.mean()) < 0.2 * sd
    assert abs(s.lo - np.percentile(diff, 2.5)) < 0.2 * sd
    assert abs(s.hi - np.percentile(diff, 97.5)) < 0.2 * sd
    assert abs(s.share_positive - (diff > 0).mean()) < 0.04


def test_bootstrap_matches_per_unit_weights(spark):
    """Grouping units with equal likes and views must leave the replicate distribution of the per-unit
    Poisson bootstrap unchanged: compare with a brute-force bootstrap that weights every unit separately."""
    units = _units(spark, 300, 200)
    reps = 3000
    boot = resampling.poisson_bootstrap_ctr(units, replicates=reps, seed=5, arms=(2, 3))
    rows = boot.collect()
    assert len(rows) == 2 * reps and {r.replicate for r in rows} == set(range(1, reps + 1))
    rng = np.random.default_rng(0)
    for arm in (2, 3):
        got = np.array([r.ctr for r in rows if r.exp_group == arm])
        u = [r for r in units.collect() if r.exp_group == arm]
        likes = np.array([r.likes for r in u], dtype=float)
        views = np.array([r.views for r in u], dtype=float)
        w = rng.poisson(1.0, size=(reps, len(u)))
        brute = (w @ likes) / (w @ views)
        sd = brute.std()
        assert abs(got.mean() - brute.mean()) < 0.2 * sd
        assert abs(got.std() - sd) < 0.1 * sd
        for q in (2.5, 97.5):
            assert abs(np.percentile(got, q) - np.percentile(brute, q)) < 0.2 * sd


def test_bootstrap_is_repeatable_under_repartitioning(spark):
    units = _units(spark, 60, 45)
    a = resampling.poisson_bootstrap_ctr(units, replicates=50, seed=9, arms=(2, 3)).collect()
    b = resampling.poisson_bootstrap_ctr(units.repartition(7), replicates=50, seed=9, arms=(2, 3)).collect()
    key = lambda r: (r.exp_group, r.replicate)
    assert sorted(a, key=key) == sorted(b, key=key)


def test_broadcast_and_shuffle_joins_agree(spark):
    units = _units(spark, 40, 25)
    small = resampling.aa_resample_pvalues(units, 2, 3, n=15, replicates=30, seed=4).collect()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    big = resampling.aa_resample_pvalues(units, 2, 3, n=15, replicates=30, seed=4).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Same samples; the sums differ only in the order of floating-point additions.
    assert len(small) == len(big) == 30
    for x, y in zip(sorted(small), sorted(big)):
        assert x.replicate == y.replicate and x.n_a == y.n_a and x.n_b == y.n_b
        assert abs(x.t - y.t) < 1e-9 and abs(x.p_value - y.p_value) < 1e-9


def test_resampling_with_an_empty_arm_or_whole_arms(spark):
    units = spark.range(40).selectExpr("id as user_id", "cast(1 as int) as exp_group", "id / 40.0D as ctr")
    alone = resampling.aa_false_positive_rate(resampling.aa_resample_pvalues(units, 1, 2, replicates=5)).first()
    assert (alone["replicates"], alone["n"]) == (0, 0)
    both = units.union(units.selectExpr("user_id", "2", "ctr"))
    nobody = resampling.aa_resample_pvalues(both.where("false"), 1, 2, replicates=5)
    assert nobody.count() == 0
    for n in (39, 40):
        tests = resampling.aa_resample_pvalues(both, 1, 2, n=n, replicates=50).collect()
        assert len(tests) == 50 and all(r["n_a"] == r["n_b"] == n for r in tests)
