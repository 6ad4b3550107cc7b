"""Tests, ranks and quantiles on small made-up samples with known answers, and against brute force."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseboard.operators.hypothesis import rank_sum_test, superiority, welch_test
from pulseboard.operators.ranks import interpolated_quantiles, nearest_rank_quantile, order_statistics, prefix_sums
from pulseboard.operators.tables import equal_width_histogram
from pulseboard.plans import cohorts, experiments
from pulseboard.plans.common import experiment_units
from pulseboard.sources.readers import read_table
from tests.conftest import data_dir


def _two(spark, a, b):
    return spark.createDataFrame([(1, float(v)) for v in a] + [(2, float(v)) for v in b], "g int, v double")


def _t_sf(t, dof, steps=20000):
    """Two-sided Student t tail by Simpson integration of the density (no SciPy)."""
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    f = lambda x: c * (1 + x * x / dof) ** (-(dof + 1) / 2)
    t = abs(t)
    h = t / steps
    s = f(0) + f(t) + sum((4 if i % 2 else 2) * f(i * h) for i in range(1, steps))
    return 2 * (0.5 - s * h / 3)


def test_welch_fixture(spark):
    r = welch_test(_two(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "g", "v", 1, 2).first()
    assert math.isclose(r.t, -1.897367, abs_tol=1e-6)
    assert math.isclose(r.df, 5.882353, abs_tol=1e-6)
    assert math.isclose(r.p_value, 0.107531, abs_tol=1e-6)


def test_welch_nulls_when_variance_zero_or_too_few(spark):
    assert welch_test(_two(spark, [1, 1, 1], [2, 2]), "g", "v", 1, 2).first().t is None
    assert welch_test(_two(spark, [1], [2, 3, 4]), "g", "v", 1, 2).first().p_value is None


def test_rank_sum_fixture_and_u_law(spark):
    df = _two(spark, [1, 2, 2, 4, 5], [2, 4, 6, 8, 10])
    r = rank_sum_test(df, "g", "v", 1, 2).first()
    assert r.u_a == 4.5 and math.isclose(r.z, 1.590990, abs_tol=1e-6) and math.isclose(r.p_value, 0.111612, abs_tol=1e-6)
    r_b = rank_sum_test(df, "g", "v", 2, 1).first()
    assert r.u_a + r_b.u_a == 25


def test_superiority_fixture(spark):
    r = superiority(_two(spark, [1, 2, 2, 4, 5], [2, 4, 6, 8, 10]), "g", "v", 1, 2).first()
    assert math.isclose(r.p_a_beats_b, 0.12) and math.isclose(r.p_a_beats_b + r.p_b_beats_a + r.p_tie, 1.0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=60))
def test_prefix_sums_over_ranges_equal_a_single_window(spark, values):
    df = spark.createDataFrame([(i, v, 1 + v % 3) for i, v in enumerate(values)], "k long, v long, w long")
    one = {r.k: r.w_before for r in prefix_sums(df, ["v", "k"], ["w"], small=True).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many ranges as for a large table
    many = {r.k: r.w_before for r in prefix_sums(df, ["v", "k"], ["w"]).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted((v, i, 1 + v % 3) for i, v in enumerate(values))
    run, expect = 0, {}
    for v, i, w in ordered:
        expect[i] = run
        run += w
    assert one == expect == many


def test_quantiles_small_cases(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "v double")
    q = order_statistics(df, "v", {"q": nearest_rank_quantile(0.9)}).first()
    assert q.q == 10.0
    cuts = interpolated_quantiles(df, "v", [0.9]).first()
    assert math.isclose(cuts.cut, 9.1)


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.5), (2, 1.0), (2, 0.25)], "g int, v double")
    rows = {(r.g, r.bin): r.users for r in equal_width_histogram(df, "v", "g", [1, 2], 4).collect()}
    assert rows[(1, 1)] == 1 and rows[(1, 3)] == 1 and rows[(2, 2)] == 1 and rows[(2, 4)] == 1
    assert sum(rows.values()) == 4 and len(rows) == 8
    same = spark.createDataFrame([(1, 0.3), (2, 0.3)], "g int, v double")
    assert {r.bin for r in equal_width_histogram(same, "v", "g", [1, 2], 4).where("users > 0").collect()} == {1}


def test_smoothed_and_linearized_small_case(spark):
    units = spark.createDataFrame([(1, 1, 1, 2), (1, 2, 0, 8)], "exp_group int, user_id long, likes long, views long")
    s = {r.user_id: r.smoothed_ctr for r in experiments.smoothed_ctr(units).collect()}
    assert math.isclose(s[1], (1 + 5 * 0.1) / 7)
    lin = {r.user_id: r.linearized_likes for r in experiments.linearized_likes(units, 1).collect()}
    assert math.isclose(lin[1], 1 - 0.1 * 2) and math.isclose(sum(lin.values()), 0.0, abs_tol=1e-12)


def _python_units(spark, scale):
    units = experiment_units(read_table(spark, data_dir(scale), "feed_actions"), experiments.AB_FIRST, experiments.AB_LAST, experiments.AB_ARMS)
    return [r.asDict() for r in units.collect()]


def test_welch_query_against_python(spark):
    rows = _python_units(spark, "sf0.01")
    a = [r["ctr"] for r in rows if r["exp_group"] == 1 and r["ctr"] is not None]
    b = [r["ctr"] for r in rows if r["exp_group"] == 2 and r["ctr"] is not None]
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1) / len(a)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1) / len(b)
    t = (ma - mb) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va * va / (len(a) - 1) + vb * vb / (len(b) - 1))
    r = experiments.welch_ttest_ctr_query(spark, data_dir("sf0.01")).first()
    assert (r.n_a, r.n_b) == (len(a), len(b))
    assert math.isclose(r.t, t, rel_tol=1e-9) and math.isclose(r.df, dof, rel_tol=1e-9)
    assert math.isclose(r.p_value, _t_sf(t, dof), abs_tol=1e-7)


def test_mann_whitney_query_against_python(spark):
    rows = _python_units(spark, "odd")
    vals = sorted((r["ctr"], r["exp_group"]) for r in rows if r["ctr"] is not None)
    ranks, i = {}, 0
    while i < len(vals):
        j = i
        while j < len(vals) and vals[j][0] == vals[i][0]:
            j += 1
        ranks[vals[i][0]] = ((i + 1) + j) / 2, j - i
        i = j
    a = [v for v, g in vals if g == 1]
    b = [v for v, g in vals if g == 2]
    na, nb = len(a), len(b)
    u = sum(ranks[v][0] for v in a) - na * (na + 1) / 2
    n = na + nb
    ties = sum(c**3 - c for _, c in ranks.values())
    var = na * nb / 12 * (n + 1 - ties / (n * (n - 1)))
    z = (abs(u - na * nb / 2) - 0.5) / math.sqrt(var)
    r = experiments.mann_whitney_ctr_query(spark, data_dir("odd")).first()
    assert math.isclose(r.u_a, u) and math.isclose(r.z, z, rel_tol=1e-9)
    assert math.isclose(r.p_value, min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-9)


def test_superiority_query_against_pairs(spark):
    units = experiments.aa_units(spark, data_dir("sf0.01")).collect()
    a = [r.ctr for r in units if r.exp_group == 2 and r.ctr is not None]
    b = [r.ctr for r in units if r.exp_group == 3 and r.ctr is not None]
    wins = sum(1 for x in a for y in b if x > y) / (len(a) * len(b))
    r = experiments.prob_superiority_query(spark, data_dir("sf0.01")).first()
    assert math.isclose(r.p_a_beats_b, wins)


def test_arm_quantiles_binned_match_python(spark):
    rows = _python_units(spark, "sf0.01")
    got = {r.exp_group: r for r in experiments.arm_ctr_quantiles_query(spark, data_dir("sf0.01")).collect()}
    for arm in (1, 2):
        v = sorted(r["ctr"] for r in rows if r["exp_group"] == arm and r["ctr"] is not None)
        n = len(v)
        assert got[arm].q90 == v[min(math.floor(0.9 * n), n - 1)]
        assert math.isclose(got[arm].median, (v[(n - 1) // 2] + v[math.ceil((n - 1) / 2)]) / 2)


def test_bucket_quantile_uses_nearest_rank(spark):
    units = spark.createDataFrame(
        [(1, i, i, 10) for i in range(1, 11)], "exp_group int, user_id long, likes long, views long"
    ).withColumn("ctr", F.col("likes") / F.col("views"))
    rows = experiments.bucket_ctr(units, buckets=1).collect()
    assert rows[0].ctr_q90 == 1.0 and rows[0].users == 10


def _py_welch(a, b):
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1) / len(a)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1) / len(b)
    t = (ma - mb) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va * va / (len(a) - 1) + vb * vb / (len(b) - 1))
    return t, dof, _t_sf(t, dof)


def _py_rank_sum(a, b):
    vals = sorted([(v, 0) for v in a] + [(v, 1) for v in b])
    ranks, i = {}, 0
    while i < len(vals):
        j = i
        while j < len(vals) and vals[j][0] == vals[i][0]:
            j += 1
        ranks[vals[i][0]] = ((i + 1) + j) / 2, j - i
        i = j
    na, nb = len(a), len(b)
    n = na + nb
    u = sum(ranks[v][0] for v in a) - na * (na + 1) / 2
    ties = sum(c**3 - c for _, c in ranks.values())
    var = na * nb / 12 * (n + 1 - ties / (n * (n - 1)))
    z = (abs(u - na * nb / 2) - 0.5) / math.sqrt(var)
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def test_smoothed_ttest_query_against_python(spark):
    rows = _python_units(spark, "sf0.01")
    g = {}
    for arm in (1, 2):
        mine = [r for r in rows if r["exp_group"] == arm]
        g[arm] = sum(r["likes"] for r in mine) / sum(r["views"] for r in mine)
    smooth = {
        arm: [(r["likes"] + 5 * g[arm]) / (r["views"] + 5) for r in rows if r["exp_group"] == arm] for arm in (1, 2)
    }
    t, dof, p = _py_welch(smooth[1], smooth[2])
    r = experiments.smoothed_ctr_ttest_query(spark, data_dir("sf0.01")).first()
    assert (r.n_a, r.n_b) == (len(smooth[1]), len(smooth[2]))
    assert math.isclose(r.t, t, rel_tol=1e-9) and math.isclose(r.df, dof, rel_tol=1e-9)
    assert math.isclose(r.p_value, p, abs_tol=1e-7)


def test_linearization_comparison_against_python(spark):
    for scale in ("sf0.01", "odd"):
        rows = _python_units(spark, scale)
        control = [r for r in rows if r["exp_group"] == 1]
        g = sum(r["likes"] for r in control) / sum(r["views"] for r in control)
        got = {r.metric: r for r in experiments.linearization_comparison_query(spark, data_dir(scale)).collect()}
        raw = [[r["ctr"] for r in rows if r["exp_group"] == arm and r["ctr"] is not None] for arm in (1, 2)]
        lin = [[r["likes"] - g * r["views"] for r in rows if r["exp_group"] == arm] for arm in (1, 2)]
        for metric, (a, b) in (("ctr", raw), ("linearized_likes", lin)):
            t, dof, p = _py_welch(a, b)
            assert (got[metric].n_a, got[metric].n_b) == (len(a), len(b))
            assert math.isclose(got[metric].t, t, rel_tol=1e-9) and math.isclose(got[metric].p_value, p, abs_tol=1e-7)


def test_bucket_tests_against_python(spark):
    buckets = experiments.bucket_ctr_query(spark, data_dir("sf0.01")).collect()
    got = {r.metric: r for r in experiments.bucket_ctr_tests_query(spark, data_dir("sf0.01")).collect()}
    for metric in ("ctr", "ctr_q90"):
        a = [r[metric] for r in buckets if r.exp_group == 1 and r[metric] is not None]
        b = [r[metric] for r in buckets if r.exp_group == 2 and r[metric] is not None]
        u, z, p = _py_rank_sum(a, b)
        assert (got[metric].n_a, got[metric].n_b) == (len(a), len(b))
        assert math.isclose(got[metric].statistic, u) and math.isclose(got[metric].z, z, rel_tol=1e-9)
        assert math.isclose(got[metric].p_value, p, rel_tol=1e-9)


def test_retention_curve_test_against_python(spark):
    curves = cohorts.median_retention_curve_query(spark, data_dir("sf0.01")).collect()
    a = [r.median_retention for r in curves if r.source == "ads"]
    b = [r.median_retention for r in curves if r.source == "organic"]
    u, z, p = _py_rank_sum(a, b)
    r = cohorts.compare_retention_curves_query(spark, data_dir("sf0.01")).first()
    assert (r.n_a, r.n_b) == (len(a), len(b)) and math.isclose(r.u_a, u)
    assert math.isclose(r.z, z, rel_tol=1e-9) and math.isclose(r.p_value, p, rel_tol=1e-9)
