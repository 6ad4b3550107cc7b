"""Churn risk on weeks that the model hasn't seen, and cases without anything to learn from."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pulseboard.plans import churn, jobs
from pulseboard.sources.readers import read_table
from tests.conftest import data_dir


def chance(went, came):
    """The chance that a random one of ``went`` lies higher than a random one of ``came``; ties count half."""
    a, b = np.array(went)[:, None], np.array(came)
    return ((a > b) + (a == b) / 2).mean()


def test_risk_tells_more_than_the_last_visit(spark, tmp_path):
    logs = [read_table(spark, data_dir("sf0.01"), name) for name in ("feed_actions", "message_actions")]
    cutoff = dt.datetime(2026, 11, 23)
    rows = logs[0].select("user_id", "time").union(logs[1].select("user_id", "time"))
    after = rows.where((F.col("time") >= cutoff) & (F.col("time") < cutoff + dt.timedelta(days=7)))
    back = {r.user_id for r in after.distinct().collect()}
    last = {r.user_id: r.last for r in rows.where(F.col("time") < cutoff).groupBy("user_id").agg(F.max("time").alias("last")).collect()}
    got = jobs.churn_risk_job(*logs, str(tmp_path / "all")).collect()
    assert {r.user_id for r in got} == {u for u, t in last.items() if t >= cutoff - dt.timedelta(days=28)}
    assert all(0 <= r.risk <= 1 and r.last_day == last[r.user_id].date() for r in got)
    went, came = [r for r in got if r.user_id not in back], [r for r in got if r.user_id in back]
    by_visit = chance(*[[-last[r.user_id].timestamp() for r in side] for side in (went, came)])
    assert chance([r.risk for r in went], [r.risk for r in came]) >= by_visit + 0.03
    before = [log.where(F.col("time") < cutoff) for log in logs]
    assert sorted(jobs.churn_risk_job(*before, str(tmp_path / "before")).collect()) == sorted(got)


def test_without_past_weeks_everyone_has_one_risk(spark, tmp_path):
    # Made-up rows for the test: both users were first seen on the day before the cutoff.
    time = dt.datetime(2026, 11, 22, 9)
    feed, messages = (read_table(spark, data_dir("sf0.001"), name).where("false") for name in ("feed_actions", "message_actions"))
    feed = feed.unionByName(spark.createDataFrame([(1, time), (2, time)], "user_id long, time timestamp_ntz"), allowMissingColumns=True)
    assert {r.user_id: r.risk for r in jobs.churn_risk_job(feed, messages, str(tmp_path)).collect()} == {1: 0.5, 2: 0.5}
