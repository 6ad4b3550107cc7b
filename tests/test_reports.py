"""Daily reports, cohorts and shop analytics on small made-up logs with known answers, and laws."""

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pulseboard.functions.columns import round_half_even, truncated_percent
from pulseboard.plans import cohorts, commerce, kpis, rfm, sessions
from pulseboard.sources.readers import read_table
from tests.conftest import data_dir

FEED = "user_id long, action string, time timestamp_ntz, source string"


def _t(d, h=12):
    return dt.datetime.combine(d, dt.time(h))


def test_stickiness_modes(spark):
    feed = spark.createDataFrame(
        [(1, "view", _t(dt.date(2024, 1, 1)), None), (2, "view", _t(dt.date(2024, 3, 1)), None)], FEED
    )
    allt = {r.day: r.stickiness for r in kpis.stickiness(feed, dt.date(2024, 3, 2)).collect()}
    roll = {r.day: r.stickiness for r in kpis.stickiness_rolling_30d(feed).collect()}
    assert allt[dt.date(2024, 3, 1)] == 0.5 and roll[dt.date(2024, 3, 1)] == 1.0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 90)), min_size=1, max_size=80))
def test_rolling_mau_equals_brute_force(spark, pairs):
    base = dt.date(2026, 1, 1)
    rows = [(u, "view", _t(base + dt.timedelta(days=d)), None) for u, d in pairs]
    got = {r.day: r.mau for r in kpis.stickiness_rolling_30d(spark.createDataFrame(rows, FEED)).collect()}
    days = {base + dt.timedelta(days=d) for _, d in pairs}
    for day in days:
        users = {u for u, d in pairs if 0 <= (day - (base + dt.timedelta(days=d))).days <= 29}
        assert got[day] == len(users)


def test_overlap_law(spark):
    d = data_dir("sf0.01")
    feed, msgs = read_table(spark, d, "feed_actions"), read_table(spark, d, "message_actions")
    o = {r.day: r for r in kpis.audience_overlap(feed, msgs).collect()}
    dau = {r.day: r.dau for r in kpis.feed_daily(feed).collect()}
    assert all(o[day].both + o[day].feed_only == n for day, n in dau.items())


def test_iso_week_across_new_year(spark):
    msgs = spark.createDataFrame([(1, _t(dt.date(2023, 1, 1))), (1, _t(dt.date(2023, 1, 2)))], "user_id long, time timestamp_ntz")
    rows = sorted((r.iso_year, r.iso_week, r.week_start) for r in kpis.weekly_messages(msgs).collect())
    assert rows == [(2022, 52, dt.date(2022, 12, 26)), (2023, 1, dt.date(2023, 1, 2))]


def test_period_over_period_by_date(spark):
    s = spark.createDataFrame(
        [("m", dt.date(2026, 11, 30), 150.0), ("m", dt.date(2026, 11, 29), 100.0)], "metric string, day date, value double"
    )
    r = kpis.period_over_period(s, dt.date(2026, 12, 1)).first()
    assert r.dod == 1.5 and r.value_7 is None and r.wow is None


def test_daily_retention_each_source_by_its_own_size(spark):
    d0, d1 = dt.date(2026, 11, 20), dt.date(2026, 11, 21)
    rows = [(i, "view", _t(d0), "ads") for i in range(4)] + [(0, "view", _t(d1), "ads")]
    rows += [(10 + i, "view", _t(d0), "organic") for i in range(2)] + [(10 + i, "view", _t(d1), "organic") for i in range(2)]
    ret = {(r.source, r.period): r.retention for r in cohorts.daily_source_retention(spark.createDataFrame(rows, FEED)).collect()}
    assert ret[("ads", 0)] == 1.0 and ret[("ads", 1)] == 0.25 and ret[("organic", 1)] == 1.0


def test_monthly_period_zero_is_one(spark):
    r = cohorts.monthly_cohort_retention_query(spark, data_dir("sf0.01"))
    assert {x.retention for x in r.where("period = 0").collect()} == {1.0}


def test_rounding_half_even_and_truncated_percent(spark):
    r = spark.createDataFrame([(0.575, 1.225, 29, 100)], "a double, b double, p long, w long").select(
        round_half_even("a", 2).alias("a"), round_half_even("b", 2).alias("b"), truncated_percent("p", "w").alias("p")
    ).first()
    assert (r.a, r.b, r.p) == (0.57, 1.23, 29)


def test_weekly_purchase_rate_february(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", _t(dt.date(2024, 2, 3))), ("o2", "c2", "delivered", _t(dt.date(2024, 2, 10)))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    customers = spark.createDataFrame([("c1", "p"), ("c2", "p")], "customer_id string, customer_unique_id string")
    r = commerce.weekly_purchase_rate(orders, customers).first()
    assert r.purchases == 2 and r.per_week == 0.48


def test_best_weekday_tie_goes_to_first_name(spark):
    orders = spark.createDataFrame(
        [("a", _t(dt.date(2024, 1, 1))), ("b", _t(dt.date(2024, 1, 8))), ("c", _t(dt.date(2024, 1, 5))), ("d", _t(dt.date(2024, 1, 12))), ("e", _t(dt.date(2024, 1, 7)))],
        "order_id string, order_purchase_timestamp timestamp_ntz",
    )
    items = spark.createDataFrame([(o, "p") for o in "abcde"], "order_id string, product_id string")
    r = commerce.best_weekday_per_product(orders, items).first()
    assert (r.weekday, r.n_items) == ("Friday", 2)


def test_undelivered_mean_rounds_half_to_even(spark):
    rows = [("x", "canceled", _t(dt.date(2024, 1, 2))), ("y", "canceled", _t(dt.date(2024, 1, 3)))]
    rows += [(f"z{i}", "canceled", _t(dt.date(2024, 3, 4))) for i in range(3)]
    orders = spark.createDataFrame(rows, "order_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    r = commerce.undelivered_orders_monthly(orders).first()
    assert (r.total_orders, r.active_months, r.mean_per_month) == (5, 2, 2)


def test_equal_cut_points_skip_scores(spark):
    metrics = spark.createDataFrame(
        [(f"p{i}", 10, 1, 5.0) for i in range(9)] + [("p9", 10, 3, 5.0)],
        "customer_unique_id string, recency int, frequency long, monetary double",
    )
    cuts = rfm.rfm_quintiles(metrics)
    assert {r.cut for r in cuts.where("measure = 'frequency'").collect()} == {1.0}
    scores = sorted(r.f_score for r in rfm.rfm_scores(metrics, cuts).collect())
    assert scores == [1] * 9 + [5]


def test_rfm_whole_day_recency(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", dt.datetime(2025, 1, 1, 23, 0)), ("o2", "c2", "delivered", dt.datetime(2025, 1, 1, 1, 0))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    customers = spark.createDataFrame([("c1", "a"), ("c2", "b")], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame([("o1", 5.0), ("o2", 7.0)], "order_id string, price double").selectExpr(
        "order_id", "cast(price as decimal(10,2)) price"
    )
    r = {x.customer_unique_id: x.recency for x in rfm.rfm_metrics(rfm.period_purchases(orders, customers, items)).collect()}
    assert r == {"a": 1, "b": 1}


def test_segment_grid_is_complete():
    assert len(rfm.SEGMENTS) == 25 and len(set(rfm.SEGMENTS.values())) == 10


def test_approx_quintiles_rank_error(spark):
    metrics = rfm.rfm_metrics_query(spark, data_dir("sf0.1"))
    values = {m: sorted(getattr(r, m) for r in metrics.collect()) for m in rfm.MEASURES}
    for r in rfm.rfm_quintiles_approx(metrics).collect():
        v = [float(x) for x in values[r.measure]]
        n = len(v)
        lo = sum(1 for x in v if x < r.cut)
        hi = sum(1 for x in v if x <= r.cut)
        assert r.cut in v and lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_approx_dau_within_two_percent(spark):
    d = data_dir("sf0.1")
    exact = {r.day: r.dau for r in kpis.feed_daily(read_table(spark, d, "feed_actions")).collect()}
    for r in kpis.daily_active_users_approx_query(spark, d).collect():
        n = exact[r.day]
        assert r.dau_approx == n if n < 100 else abs(r.dau_approx - n) <= 0.02 * n


def test_random_feed_digest_rounding(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), rng.choice(["view", "like", "VIEW "]), _t(dt.date(2026, 11, 30), rng.randint(0, 23)), None) for _ in range(500)]
    feed = spark.createDataFrame(rows, FEED)
    k = kpis.daily_feed_kpis(feed).first()
    d = kpis.yesterday_digest(kpis.daily_feed_kpis(feed)).first()
    assert d.views_k == round(k.views / 1000) and math.isclose(d.ctr, round(k.ctr, 3)) and "30/11/2026" in d.message


def test_weekly_messages_from_user_days_equal_the_log(spark):
    for scale in ("sf0.01", "odd"):
        feed = read_table(spark, data_dir(scale), "feed_actions")
        msgs = read_table(spark, data_dir(scale), "message_actions")
        direct = kpis.weekly_messages(msgs)
        derived = kpis.weekly_messages_of_days(kpis.app_user_days(feed, msgs))
        assert direct.count() == derived.count() > 0
        assert direct.exceptAll(derived).count() == 0


def test_sessions_take_more_tasks_for_longer_logs(spark, monkeypatch):
    rows = [(n % 20, _t(dt.date(2026, 9, 1)) + dt.timedelta(minutes=n * n % 5000)) for n in range(400)]
    feed, msgs = (spark.createDataFrame(part, "user_id long, time timestamp_ntz") for part in (rows[:300], rows[300:]))
    usual = sessions.sessions(feed, msgs)
    monkeypatch.setattr(sessions, "TASK_ROWS", 10)
    dealt = sessions.sessions(feed, msgs)
    assert dealt.rdd.getNumPartitions() == 40
    assert usual.count() == dealt.count() > 0
    assert usual.exceptAll(dealt).count() == 0


def test_table_profile_counts_and_empty_table(spark):
    rows = [("a", 1), ("a", None), ("b", 2), (None, 2), ("A", 3)]
    df = spark.createDataFrame(rows, "k string, n int")
    got = {r.key_column: r for r in commerce.table_profile(df, "t", ["k", "n"]).collect()}
    assert (got["k"].n_rows, got["k"].n_null, got["k"].n_distinct, got["k"].n_repeated) == (5, 1, 3, 1)
    assert (got["n"].n_rows, got["n"].n_null, got["n"].n_distinct, got["n"].n_repeated) == (5, 1, 3, 1)
    empty = commerce.table_profile(df.where("false"), "t", ["k", "n"]).collect()
    assert sorted((r.key_column, r.n_rows, r.n_null, r.n_distinct, r.n_repeated) for r in empty) == [
        ("k", 0, 0, 0, 0),
        ("n", 0, 0, 0, 0),
    ]
