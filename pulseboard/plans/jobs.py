"""Whole jobs: each reads its inputs with declared schemas, writes every table it produces under its output
folder, keyed by its run (date, time or experiment), and returns its main table read back from storage.

Writing and reading back also cuts lineage: later steps of a job start from the stored table instead of
recomputing the plan, and a lost executor only costs the current step. A rerun of the same run key replaces
its own folders and never appends.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.plans import backfill, breakdown, churn, cohorts, drivers, experiments, kpis, migration, monitoring, planning, resampling, revenue, rfm, sessions
from pulseboard.plans.common import as_date, as_datetime, experiment_units
from pulseboard.session import output_root, source_tag, use_utc
from pulseboard.sources.day_tables import write_days
from pulseboard.sources.readers import read_table, table_path
from pulseboard.sources.sinks import write_outbox, write_run, write_table
from pulseboard.streaming.runs import user_days_query


def source_retention_job(feed: DataFrame, out_dir: str, as_of=cohorts.AS_OF, lookback_days: int = cohorts.LOOKBACK_DAYS) -> DataFrame:
    """Daily cohorts by source: retention rows, wide matrix, median curves and the ads/organic test."""
    key = as_date(as_of).isoformat()
    retention = write_run(cohorts.daily_source_retention(feed, as_of, lookback_days), f"{out_dir}/retention", "run_date", key)
    write_run(cohorts.daily_retention_matrix(retention, lookback_days), f"{out_dir}/matrix", "run_date", key)
    curves = write_run(cohorts.median_retention_curve(retention), f"{out_dir}/median_curves", "run_date", key)
    write_run(cohorts.compare_retention_curves(curves), f"{out_dir}/curve_test", "run_date", key)
    return retention


def monthly_cohort_job(orders: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    """Monthly purchase cohorts over all history: retention rows, wide matrix and the best period-3 cohort."""
    retention = write_table(cohorts.monthly_cohort_retention(orders, customers), f"{out_dir}/retention")
    write_table(cohorts.monthly_retention_matrix(retention), f"{out_dir}/matrix")
    write_table(cohorts.best_cohort(retention), f"{out_dir}/best_cohort")
    return retention


def _run_id(first, last, *tested) -> str:
    """A run is its days and the arms or pairs of arms that it tests."""
    return f"{as_date(first)}_{as_date(last)}_" + "-".join(str(a) for a in tested)


def aa_test_job(
    feed: DataFrame,
    out_dir: str,
    first_day=experiments.AA_FIRST,
    last_day=experiments.AA_LAST,
    a=experiments.AA_ARMS[0],
    b=experiments.AA_ARMS[1],
    n: int = resampling.AA_SAMPLE_SIZE,
    replicates: int = resampling.AA_REPLICATES,
    seed: int = resampling.SEED,
) -> DataFrame:
    """A/A check: arm sizes, Welch on full arms, exact superiority and the resampled false positive rate."""
    key = _run_id(first_day, last_day, a, b)
    units = write_run(experiment_units(feed, first_day, last_day, (a, b)), f"{out_dir}/units", "run_id", key)
    sizes = units.agg(
        F.count_if(F.col("exp_group") == F.lit(a)).alias("users_a"), F.count_if(F.col("exp_group") == F.lit(b)).alias("users_b")
    )
    welch = experiments.welch_ttest_ctr(units, a, b).select("t", "p_value")
    sup = experiments.prob_superiority(units, a, b).select("p_a_beats_b")
    pvals = write_run(resampling.aa_resample_pvalues(units, a, b, n, replicates, seed), f"{out_dir}/resampled_pvalues", "run_id", key)
    fpr = resampling.aa_false_positive_rate(pvals).select("fpr_percent")
    row = sizes.select(
        "users_a",
        "users_b",
        welch.select(F.struct("t", "p_value")).scalar().alias("_w"),
        sup.scalar().alias("p_a_beats_b"),
        fpr.scalar().alias("fpr_percent"),
    ).select("users_a", "users_b", F.col("_w.t").alias("t"), F.col("_w.p_value").alias("p_value"), "p_a_beats_b", "fpr_percent")
    return write_run(row, f"{out_dir}/result", "run_id", key)


def linearization_job(
    feed: DataFrame,
    out_dir: str,
    first_day=experiments.AB_FIRST,
    last_day=experiments.AB_LAST,
    pairs=experiments.LINEARIZATION_PAIRS,
) -> DataFrame:
    """Welch on raw ctr and on linearized likes for each (control, treatment) pair."""
    arms = sorted({a for p in pairs for a in p})
    key = _run_id(first_day, last_day, *(f"{c}v{t}" for c, t in pairs))
    units = write_run(experiment_units(feed, first_day, last_day, arms), f"{out_dir}/units", "run_id", key)
    lin = reduce(
        DataFrame.unionByName,
        [
            experiments.linearized_likes(units.where(F.col("exp_group").isin(c, t)), c).select(
                F.lit(c).alias("control"), F.lit(t).alias("treatment"), "exp_group", "user_id", "likes", "views", "linearized_likes"
            )
            for c, t in pairs
        ],
    )
    write_run(lin, f"{out_dir}/linearized", "run_id", key)
    return write_run(experiments.linearization_pairs(units, pairs), f"{out_dir}/result", "run_id", key)


def ab_ctr_test_job(
    feed: DataFrame,
    out_dir: str,
    first_day=experiments.AB_FIRST,
    last_day=experiments.AB_LAST,
    a=experiments.AB_ARMS[0],
    b=experiments.AB_ARMS[1],
) -> DataFrame:
    """A/B test of ctr: Welch on raw and smoothed ctr and a rank-sum test on hashed buckets; the bucket
    table and the Poisson bootstrap summary are written beside the results."""
    key = _run_id(first_day, last_day, a, b)
    units = write_run(experiment_units(feed, first_day, last_day, (a, b)), f"{out_dir}/units", "run_id", key)
    buckets = write_run(experiments.bucket_ctr(units), f"{out_dir}/buckets", "run_id", key)
    write_run(resampling.bootstrap_ctr_summary(resampling.poisson_bootstrap_ctr(units, arms=(a, b)), a, b), f"{out_dir}/bootstrap", "run_id", key)
    welch = experiments.welch_ttest_ctr(units, a, b)
    smooth = experiments.smoothed_ctr_ttest(units, a, b)
    mw = experiments.bucket_ctr_tests(buckets, a, b).where(F.col("metric") == "ctr")
    results = reduce(
        DataFrame.unionByName,
        [
            welch.select(F.lit("welch_ctr").alias("method"), F.col("t").alias("statistic"), "p_value"),
            smooth.select(F.lit("welch_smoothed_ctr").alias("method"), F.col("t").alias("statistic"), "p_value"),
            mw.select(F.lit("mann_whitney_bucket_ctr").alias("method"), "statistic", "p_value"),
        ],
    )
    return write_run(results, f"{out_dir}/result", "run_id", key)


def alert_job(feed: DataFrame, messages: DataFrame, out_dir: str, now=monitoring.NOW) -> DataFrame:
    """One 15-minute alert run: bucket metrics of both logs since yesterday, bands, latest-bucket alerts and
    their texts in the outbox, all keyed by the run time so a retry replaces instead of sending twice."""
    key = as_datetime(now).strftime("%Y-%m-%dT%H%M%S")
    fm = write_run(monitoring.feed_metrics_15m(feed, now), f"{out_dir}/feed_buckets", "run_time", key)
    mm = write_run(monitoring.message_metrics_15m(messages, now), f"{out_dir}/message_buckets", "run_time", key)
    bands = write_run(monitoring.iqr_bands(monitoring.metric_series(fm, mm)), f"{out_dir}/bands", "run_time", key)
    alerts = write_run(monitoring.anomaly_alerts(bands), f"{out_dir}/alerts", "run_time", key)
    texts = monitoring.alert_messages(alerts, bands).select(
        F.lit("alert").alias("kind"), F.col("metric").alias("subject"), F.col("message").alias("text")
    )
    write_outbox(texts, f"{out_dir}/outbox", "run_time", key)
    return alerts


def alert_breakdown_job(feed: DataFrame, messages: DataFrame, out_dir: str) -> DataFrame:
    """What drove each alert of the whole history, with a text per alert in the outbox."""
    alerts = write_table(breakdown.alerts_with_previous(feed, messages), f"{out_dir}/alerts")
    rows = write_table(breakdown.alert_breakdown(alerts, feed, messages), f"{out_dir}/breakdown")
    write_table(breakdown.driver_texts(rows), f"{out_dir}/outbox")
    return rows


def feed_report_job(feed: DataFrame, out_dir: str, as_of=kpis.AS_OF) -> DataFrame:
    """Daily feed report: the seven-day rows, and yesterday's digest in the outbox, under the run date."""
    key = as_date(as_of).isoformat()
    rows = write_run(kpis.daily_feed_kpis(feed, as_of), f"{out_dir}/kpis", "run_date", key)
    digest = write_run(kpis.yesterday_digest(rows, as_of), f"{out_dir}/digest", "run_date", key)
    write_outbox(
        digest.select(F.lit("feed_report").alias("kind"), F.col("day").cast("string").alias("subject"), F.col("message").alias("text")),
        f"{out_dir}/outbox",
        "run_date",
        key,
    )
    return rows


def app_series_long(user_days: DataFrame, as_of=kpis.AS_OF) -> DataFrame:
    """All app series as one long table ``metric, period_start, value`` (weekly_messages by ISO week)."""
    daily = kpis.app_daily_series(user_days, as_of).select("metric", F.col("day").alias("period_start"), "value")
    weekly = kpis.weekly_messages_of_days(user_days).select(
        F.lit("weekly_messages").alias("metric"), F.col("week_start").alias("period_start"), F.col("messages").cast("double").alias("value")
    )
    return daily.unionByName(weekly)


def _report_text(pop: DataFrame, wow: DataFrame, as_of) -> DataFrame:
    lines = pop.select(
        F.format_string(
            "%s: yesterday %s, the day before %s, a week ago %s, a month ago %s, day over day %s, week over week %s",
            "metric",
            *[F.coalesce(F.format_number(f"value_{k}", 2), F.lit("n/a")) for k in kpis.OFFSETS],
            F.coalesce(F.col("dod").cast("string"), F.lit("n/a")),
            F.coalesce(F.col("wow").cast("string"), F.lit("n/a")),
        ).alias("line")
    )
    head = wow.select(
        F.format_string(
            "messages: last week %d, the week before %d, a month ago %d, week over week %s",
            "messages_w1",
            "messages_w2",
            "messages_w4",
            F.coalesce(F.col("wow").cast("string"), F.lit("n/a")),
        ).alias("line")
    )
    text = lines.unionByName(head).agg(F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("body"))
    return text.select(
        F.lit("app_report").alias("kind"),
        F.lit(as_date(as_of).isoformat()).alias("subject"),
        F.concat(F.lit(f"App report for {as_date(as_of).isoformat()}\n"), F.col("body")).alias("text"),
    )


def app_report_job(user_days: DataFrame, out_dir: str, as_of=kpis.AS_OF) -> DataFrame:
    """Daily app report from the stored user-days: the long series table, period-over-period rows and the report text."""
    key = as_date(as_of).isoformat()
    series = write_run(app_series_long(user_days, as_of), f"{out_dir}/series", "run_date", key)
    daily = series.where(F.col("metric") != "weekly_messages").select("metric", F.col("period_start").alias("day"), "value")
    pop = write_run(kpis.period_over_period(daily, as_of), f"{out_dir}/period_over_period", "run_date", key)
    wow = write_run(kpis.week_over_week_of_days(user_days, as_of), f"{out_dir}/week_over_week", "run_date", key)
    write_outbox(_report_text(pop, wow, as_of), f"{out_dir}/outbox", "run_date", key)
    return series


def report_backfill_job(user_days: DataFrame, out_dir: str) -> DataFrame:
    """Every figure of the app report for every past report date, and each date's text, stored under that date."""
    daily = write_table(kpis.daily_activity(user_days), f"{out_dir}/daily")
    figures = backfill.report_figures(user_days, daily).withColumn("day", F.col("report_date"))
    # One small file per date, written by several tasks side by side.
    tasks = user_days.sparkSession.sparkContext.defaultParallelism
    figures = write_days(figures.repartitionByRange(tasks, "day"), f"{out_dir}/figures")
    write_days(backfill.report_texts(figures).repartitionByRange(tasks, "day"), f"{out_dir}/outbox")
    return figures.drop("day")


def rfm_migration_job(orders: DataFrame, customers: DataFrame, items: DataFrame, out_dir: str, first=migration.FIRST, last=migration.LAST) -> DataFrame:
    """How persons move between segments from month to month; each month's segments are stored beside the result."""
    bought = write_table(migration.purchases_by_window(orders, customers, items, first, last), f"{out_dir}/purchases")
    metrics = write_table(migration.metrics_by_window(bought), f"{out_dir}/metrics")
    segments = write_table(migration.segments_by_window(metrics), f"{out_dir}/segments")
    return write_table(migration.moves(segments, first, last), f"{out_dir}/moves")


def cohort_revenue_job(orders: DataFrame, customers: DataFrame, items: DataFrame, out_dir: str) -> DataFrame:
    """What each monthly purchase cohort has spent so far, month by month after the first purchase."""
    spending = write_table(revenue.monthly_spending(orders, customers, items), f"{out_dir}/spending")
    return write_table(revenue.cohort_revenue(spending), f"{out_dir}/result")


def session_report_job(feed: DataFrame, messages: DataFrame, out_dir: str) -> DataFrame:
    """All visits to the app across both services, and their number and length per day."""
    found = write_table(sessions.sessions(feed, messages), f"{out_dir}/sessions")
    return write_table(sessions.daily_sessions(found), f"{out_dir}/daily")


def churn_risk_job(feed: DataFrame, messages: DataFrame, out_dir: str, cutoff=churn.CUTOFF) -> DataFrame:
    """Every recently active user's risk of staying away in the week from the cutoff, learned from the weeks before."""
    key = as_date(cutoff).isoformat()
    days = write_run(churn.active_days(feed, messages, cutoff), f"{out_dir}/active_days", "run_date", key)
    known = write_run(churn.known_at(days, churn.dates_until(cutoff)), f"{out_dir}/known", "run_date", key)
    return write_run(churn.churn_risk(known, cutoff), f"{out_dir}/risk", "run_date", key)


def rfm_segmentation_job(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    out_dir: str,
    start=rfm.PERIOD_START,
    end=rfm.PERIOD_END,
    period_days: int = rfm.PERIOD_DAYS,
) -> DataFrame:
    """RFM from the raw exports: cut points, the per-person segment table and the segment distribution."""
    key = f"{as_date(start)}_{as_date(end)}_{period_days}"
    bought = write_run(rfm.period_purchases(orders, customers, items, start, end), f"{out_dir}/purchases", "period", key)
    metrics = write_run(rfm.rfm_metrics(bought, period_days), f"{out_dir}/metrics", "period", key)
    cuts = write_run(rfm.rfm_quintiles(metrics), f"{out_dir}/cut_points", "period", key)
    table = write_run(rfm.rfm_segment_table(metrics, cuts), f"{out_dir}/segments", "period", key)
    write_run(rfm.rfm_segment_distribution(table), f"{out_dir}/segment_distribution", "period", key)
    return table


def repeat_drivers_job(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Share of buyers who came back, by delivery, state and category of their first purchase."""
    firsts = write_table(drivers.first_purchases(orders, customers, items, products), f"{out_dir}/first_purchases")
    return write_table(drivers.repeat_drivers(firsts), f"{out_dir}/result")


def ab_effect_split_job(
    feed: DataFrame, out_dir: str, first_day=experiments.AB_FIRST, last_day=experiments.AB_LAST, arms=experiments.AB_ARMS
) -> DataFrame:
    """Whose click-through rose or fell against their own week before the test, by source, system and country."""
    key = _run_id(first_day, last_day, *arms)
    units = write_run(drivers.ctr_changes(feed, first_day, last_day, arms), f"{out_dir}/units", "run_id", key)
    return write_run(drivers.effect_split(units), f"{out_dir}/result", "run_id", key)


def ab_plan_job(feed: DataFrame, out_dir: str, last_day=planning.LAST_DAY, most_days: int = planning.MOST_DAYS, arms=experiments.AB_ARMS) -> DataFrame:
    """The smallest effect that tests of 1 to ``most_days`` days could detect, judged by the days before ``last_day``."""
    key = _run_id(as_date(last_day) - dt.timedelta(days=most_days - 1), last_day, *arms)
    moments = write_run(planning.window_moments(feed, last_day, most_days, arms), f"{out_dir}/moments", "run_id", key)
    return write_run(planning.detectable_effects(moments, most_days, arms), f"{out_dir}/result", "run_id", key)


# Runners over a folder of tables


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    use_utc(spark)
    return f"{output_root(spark)}/{job}/{source_tag(table_path(data_dir, job))}"


def source_retention_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "source_retention_job")
    return source_retention_job(read_table(spark, data_dir, "feed_actions"), out)


def monthly_cohort_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "monthly_cohort_job")
    return monthly_cohort_job(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customers"), out)


def aa_test_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "aa_test_job")
    return aa_test_job(read_table(spark, data_dir, "feed_actions"), out)


def linearization_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "linearization_job")
    return linearization_job(read_table(spark, data_dir, "feed_actions"), out)


def ab_ctr_test_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "ab_ctr_test_job")
    return ab_ctr_test_job(read_table(spark, data_dir, "feed_actions"), out)


def alert_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "alert_job")
    return alert_job(read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions"), out)


def alert_breakdown_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "alert_breakdown_job")
    return alert_breakdown_job(read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions"), out)


def feed_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "feed_report_job")
    return feed_report_job(read_table(spark, data_dir, "feed_actions"), out)


def app_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_report_job(user_days_query(spark, data_dir), _out(spark, data_dir, "app_report_job"))


def report_backfill_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_backfill_job(user_days_query(spark, data_dir), _out(spark, data_dir, "report_backfill_job"))


def rfm_migration_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "rfm_migration_job")
    return rfm_migration_job(*[read_table(spark, data_dir, t) for t in ("shop_orders", "customers", "order_items")], out)


def cohort_revenue_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "cohort_revenue_job")
    return cohort_revenue_job(*[read_table(spark, data_dir, t) for t in ("shop_orders", "customers", "order_items")], out)


def churn_risk_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "churn_risk_job")
    return churn_risk_job(read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions"), out)


def session_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "session_report_job")
    return session_report_job(read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions"), out)


def rfm_segmentation_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "rfm_segmentation_job")
    return rfm_segmentation_job(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "order_items"),
        out,
    )


def repeat_drivers_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "repeat_drivers_job")
    tables = [read_table(spark, data_dir, t) for t in ("shop_orders", "customers", "order_items", "products")]
    return repeat_drivers_job(*tables, out)


def ab_plan_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab_plan_job(read_table(spark, data_dir, "feed_actions"), _out(spark, data_dir, "ab_plan_job"))


def ab_effect_split_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "ab_effect_split_job")
    return ab_effect_split_job(read_table(spark, data_dir, "feed_actions"), out)


# Reference SQL (DuckDB)

REPEAT_DRIVERS_JOB_SQL = """
WITH p AS (
    SELECT c.customer_unique_id AS person, c.customer_state AS state, o.order_id,
           CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_estimated_delivery_date IS NULL THEN 'unknown'
                WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) THEN 'late'
                ELSE 'on time' END AS delivery,
           row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS nth,
           count(*) OVER (PARTITION BY c.customer_unique_id) AS purchases
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'),
f AS (SELECT * FROM p WHERE nth = 1),
v AS (
    SELECT person, purchases, 'delivery' AS attribute, delivery AS value FROM f
    UNION ALL SELECT person, purchases, 'state', state FROM f
    UNION ALL SELECT DISTINCT f.person, f.purchases, 'category', coalesce(d.product_category_name, 'unknown')
    FROM f LEFT JOIN order_items i ON i.order_id = f.order_id LEFT JOIN products d ON d.product_id = i.product_id)
SELECT attribute, value, count(*) AS buyers, count(*) FILTER (WHERE purchases > 1) AS repeat_buyers,
       count(*) FILTER (WHERE purchases > 1) / count(*) AS share
FROM v GROUP BY 1, 2
"""

AB_EFFECT_SPLIT_JOB_SQL = """
WITH r AS (
    SELECT *, lower(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS act,
           time >= TIMESTAMP '2026-10-15' AS during
    FROM feed_actions
    WHERE time >= TIMESTAMP '2026-10-08' AND time < TIMESTAMP '2026-10-22' AND exp_group IN (1, 2)),
u AS (
    SELECT exp_group, user_id,
           count(*) FILTER (WHERE act = 'like' AND during) / count(*) FILTER (WHERE act = 'view' AND during) AS now,
           count(*) FILTER (WHERE act = 'like' AND NOT during) / count(*) FILTER (WHERE act = 'view' AND NOT during) AS old
    FROM r GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE act = 'view' AND during) > 0 AND count(*) FILTER (WHERE act = 'view' AND NOT during) > 0),
t AS (
    SELECT exp_group, user_id, time, 'source' AS attribute, source AS value FROM r
    UNION ALL SELECT exp_group, user_id, time, 'os', os FROM r
    UNION ALL SELECT exp_group, user_id, time, 'country', country FROM r),
a AS (
    SELECT exp_group, user_id, attribute, value,
           row_number() OVER (PARTITION BY exp_group, user_id, attribute ORDER BY time, value) AS nth
    FROM t WHERE value IS NOT NULL),
g AS (
    SELECT exp_group, attribute, value, CASE WHEN now > old THEN 'better' WHEN now < old THEN 'worse' ELSE 'same' END AS direction,
           count(*) AS units, avg(now - old) AS mean_change
    FROM u JOIN a USING (exp_group, user_id) WHERE nth = 1 GROUP BY 1, 2, 3, 4)
SELECT exp_group, attribute, value, direction, units,
       units / sum(units) OVER (PARTITION BY exp_group, attribute, value) AS share, mean_change
FROM g
"""

# For jobs whose rows equal a single analysis

SOURCE_RETENTION_JOB_SQL = cohorts.DAILY_SOURCE_RETENTION_SQL
MONTHLY_COHORT_JOB_SQL = cohorts.MONTHLY_COHORT_RETENTION_SQL
ALERT_JOB_SQL = monitoring.ALERT_JOB_SQL
FEED_REPORT_JOB_SQL = kpis.DAILY_FEED_KPIS_SQL
APP_REPORT_JOB_SQL = kpis.APP_REPORT_JOB_SQL
AB_PLAN_JOB_SQL = planning.DETECTABLE_EFFECTS_SQL
ALERT_BREAKDOWN_JOB_SQL = breakdown.ALERT_BREAKDOWN_SQL
COHORT_REVENUE_JOB_SQL = revenue.COHORT_REVENUE_SQL
SESSION_REPORT_JOB_SQL = sessions.DAILY_SESSIONS_SQL
REPORT_BACKFILL_JOB_SQL = backfill.REPORT_FIGURES_SQL
RFM_MIGRATION_JOB_SQL = migration.RFM_MIGRATION_SQL
RFM_SEGMENTATION_JOB_SQL = rfm.RFM_SEGMENTATION_JOB_SQL
