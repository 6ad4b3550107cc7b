"""Whole jobs return the same figures as the analyses they combine, run one by one."""

import math

from pyspark.sql import functions as F

from pulseboard.plans import experiments, jobs, resampling
from pulseboard.plans.common import experiment_units
from pulseboard.sources.readers import read_table
from pulseboard.sources.sinks import read_run, write_outbox, write_run
from tests.conftest import data_dir


def _close(x, y):
    return (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)


def test_ab_ctr_test_job_equals_its_tests(spark):
    d = data_dir("sf0.01")
    got = {r.method: r for r in jobs.ab_ctr_test_job_query(spark, d).collect()}
    welch = experiments.welch_ttest_ctr_query(spark, d).first()
    smooth = experiments.smoothed_ctr_ttest_query(spark, d).first()
    mw = experiments.bucket_ctr_tests_query(spark, d).where(F.col("metric") == "ctr").first()
    assert set(got) == {"welch_ctr", "welch_smoothed_ctr", "mann_whitney_bucket_ctr"}
    assert _close(got["welch_ctr"].statistic, welch.t) and _close(got["welch_ctr"].p_value, welch.p_value)
    assert _close(got["welch_smoothed_ctr"].statistic, smooth.t) and _close(got["welch_smoothed_ctr"].p_value, smooth.p_value)
    assert _close(got["mann_whitney_bucket_ctr"].statistic, mw.statistic) and _close(got["mann_whitney_bucket_ctr"].p_value, mw.p_value)


def test_aa_test_job_equals_its_parts(spark):
    d = data_dir("sf0.01")
    row = jobs.aa_test_job_query(spark, d).first()
    units = experiments.aa_units(spark, d)
    a, b = experiments.AA_ARMS
    sizes = {r.exp_group: r["count"] for r in units.groupBy("exp_group").count().collect()}
    assert (row.users_a, row.users_b) == (sizes.get(a, 0), sizes.get(b, 0))
    welch = experiments.welch_ttest_ctr(units, a, b).first()
    assert _close(row.t, welch.t) and _close(row.p_value, welch.p_value)
    assert _close(row.p_a_beats_b, experiments.prob_superiority_query(spark, d).first().p_a_beats_b)
    assert _close(row.fpr_percent, resampling.aa_false_positive_rate_query(spark, d).first().fpr_percent)


def test_linearization_job_equals_comparisons_per_pair(spark):
    d = data_dir("sf0.01")
    got = {(r.control, r.treatment, r.metric): r for r in jobs.linearization_job_query(spark, d).collect()}
    feed = read_table(spark, d, "feed_actions")
    assert len(got) == 2 * len(experiments.LINEARIZATION_PAIRS)
    for c, t in experiments.LINEARIZATION_PAIRS:
        units = experiment_units(feed, experiments.AB_FIRST, experiments.AB_LAST, (c, t))
        for r in experiments.linearization_comparison(units, c, t).collect():
            g = got[(c, t, r.metric)]
            assert (g.n_control, g.n_treatment) == (r.n_a, r.n_b)
            assert _close(g.t, r.t) and _close(g.p_value, r.p_value)


def test_a_retry_with_fewer_or_no_rows_replaces_the_run(spark, tmp_path):
    # Made-up alert texts for the test.
    rows = spark.createDataFrame([("alert", "views", "low"), ("alert", "likes", "high")], "kind string, subject string, text string")
    path = str(tmp_path / "outbox")
    assert write_outbox(rows.where("false"), path, "run_time", "12:00").collect() == []
    assert write_outbox(rows, path, "run_time", "12:15").count() == 2
    assert write_outbox(rows.limit(1), path, "run_time", "12:15").count() == 1
    assert write_outbox(rows.where("false"), path, "run_time", "12:15").count() == 0
    assert write_run(rows, path, "run_time", "12:30").count() == 2
    assert read_run(spark, path, "run_time", "12:00").columns == ["kind", "subject", "text"]


def test_alert_job_on_a_quiet_bucket_publishes_nothing(spark, tmp_path):
    d = data_dir("sf0.01")
    logs = [read_table(spark, d, name) for name in ("feed_actions", "message_actions")]
    now = "2026-11-10 12:00"
    alerts = jobs.alert_job(*logs, str(tmp_path), now)
    texts = read_run(spark, f"{tmp_path}/outbox", "run_time", "2026-11-10T120000")
    assert texts.count() == alerts.where("is_alert").count()
    assert read_run(spark, f"{tmp_path}/bands", "run_time", "2026-11-10T120000").count() > 0


def test_linearization_runs_of_other_pairs_do_not_replace_each_other(spark, tmp_path):
    feed = read_table(spark, data_dir("sf0.001"), "feed_actions")
    jobs.linearization_job(feed, str(tmp_path), pairs=((1, 2), (0, 3)))
    jobs.linearization_job(feed, str(tmp_path), pairs=((0, 1), (2, 3)))
    assert len(list((tmp_path / "result").iterdir())) == 2
