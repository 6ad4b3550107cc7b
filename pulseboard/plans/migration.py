"""How persons move between RFM segments from month to month.

At the first day of each month, persons are segmented by their purchases of the twelve months before. The windows overlap,
so each purchase goes to the twelve dates that it counts for, and all dates are computed together: one aggregate, one set of
cut points per date, and one row per person that tells its segments in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import ratio, whole_days
from pulseboard.operators.ranks import interpolated_quantiles
from pulseboard.plans.common import as_date
from pulseboard.plans.rfm import MEASURES, PERIOD_DAYS, QUINTILES, SEGMENT_CASE, measures_long, period_purchases, scored, segment_of

FIRST, LAST = dt.date(2025, 1, 1), dt.date(2026, 12, 1)
WINDOW_MONTHS = 12
NONE = "none"


def purchases_by_window(orders: DataFrame, customers: DataFrame, items: DataFrame, first=FIRST, last=LAST) -> DataFrame:
    """Each purchase once for every ``month_start`` whose window it lies in."""
    first, last = as_date(first), as_date(last)
    bought = period_purchases(orders, customers, items, first.replace(year=first.year - 1), last)
    bought_in = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    dates = F.sequence(
        F.greatest(F.add_months(bought_in, 1), F.lit(first)), F.least(F.add_months(bought_in, WINDOW_MONTHS), F.lit(last)), F.expr("INTERVAL 1 MONTH")
    )
    return bought.withColumn("month_start", F.explode(dates))


def metrics_by_window(bought: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """``rfm_metrics`` per month_start, each with its own latest purchase as now."""
    ts = F.col("order_purchase_timestamp")
    now = bought.groupBy("month_start").agg((F.max(ts) + F.expr("INTERVAL 1 DAY")).alias("now"))
    recent = ts >= F.col("now") - F.expr(f"INTERVAL {int(period_days)} DAYS")
    # One row per month: the table stays small whatever the number of purchases.
    return bought.join(F.broadcast(now), "month_start").groupBy("month_start", "customer_unique_id").agg(
        F.min(whole_days(ts, F.col("now"))).cast("int").alias("recency"),
        F.count_if(recent).alias("frequency"),
        F.coalesce(F.sum(F.when(recent, F.col("total"))), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
    )


def segments_by_window(metrics: DataFrame) -> DataFrame:
    """(month_start, customer_unique_id, segment) by each month's own cut points."""
    cuts = interpolated_quantiles(measures_long(metrics, "month_start"), "value", QUINTILES, by=["month_start", "measure"])
    packed = cuts.groupBy("month_start").agg(
        F.struct(*[F.collect_list(F.when(F.col("measure") == m, F.col("cut"))).alias(m) for m in MEASURES]).alias("_cuts")
    )
    rows = scored(metrics.join(F.broadcast(packed), "month_start"), "month_start")
    return rows.select("month_start", "customer_unique_id", segment_of(F.col("r_score"), F.col("f_score")).alias("segment"))


def moves(segments: DataFrame, first=FIRST, last=LAST) -> DataFrame:
    """(month_start, from_segment, to_segment, persons, share) for each month after ``first``.

    A person without purchases in a window has the segment 'none'; who has none at both ends of a month doesn't count.
    """
    known = F.map_from_entries(F.collect_list(F.struct("month_start", "segment")))  # at most one entry per month
    persons = segments.groupBy("customer_unique_id").agg(known.alias("of"))
    months = F.sequence(F.add_months(F.lit(as_date(first)), 1), F.lit(as_date(last)), F.expr("INTERVAL 1 MONTH"))
    steps = persons.select("of", F.explode(months).alias("month_start")).select(
        "month_start", F.col("of")[F.add_months("month_start", -1)].alias("before"), F.col("of")[F.col("month_start")].alias("now")
    )
    counts = (
        steps.where("before is not null or now is not null")
        .groupBy("month_start", F.coalesce("before", F.lit(NONE)).alias("from_segment"), F.coalesce("now", F.lit(NONE)).alias("to_segment"))
        .agg(F.count("*").alias("persons"))
    )
    everyone = F.sum("persons").over(Window.partitionBy("month_start", "from_segment"))
    return counts.withColumn("share", ratio("persons", everyone))


# Reference SQL (DuckDB)

RFM_MIGRATION_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '{FIRST}', DATE '{LAST}', INTERVAL 1 MONTH)) AS DATE) AS d),
t AS (SELECT order_id, sum(price) AS total FROM order_items GROUP BY 1),
p AS (
    SELECT d.d, c.customer_unique_id AS person, o.order_purchase_timestamp AS ts, t.total
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id JOIN t ON t.order_id = o.order_id
    JOIN d ON o.order_purchase_timestamp >= d.d - INTERVAL 12 MONTH AND o.order_purchase_timestamp < d.d
    WHERE o.order_status = 'delivered'),
a AS (SELECT d, max(ts) + INTERVAL 1 DAY AS now FROM p GROUP BY 1),
rfm AS (
    SELECT d, person, min(floor(epoch(a.now - ts) / 86400)) AS recency,
           count(*) FILTER (WHERE ts >= a.now - INTERVAL {PERIOD_DAYS} DAY) AS frequency,
           CAST(coalesce(sum(total) FILTER (WHERE ts >= a.now - INTERVAL {PERIOD_DAYS} DAY), 0) AS DECIMAL(20, 2)) AS monetary
    FROM p JOIN a USING (d) GROUP BY 1, 2),
q AS (SELECT d, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS rq, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fq FROM rfm GROUP BY 1),
s AS (
    SELECT d, person, 5 - len(list_filter(rq, lambda c: c < recency)) AS r_score, 1 + len(list_filter(fq, lambda c: c < frequency)) AS f_score
    FROM rfm JOIN q USING (d)),
g AS (SELECT d, person, {SEGMENT_CASE} AS segment FROM s),
m AS (
    SELECT coalesce(b.d, CAST(a.d + INTERVAL 1 MONTH AS DATE)) AS month_start, coalesce(a.segment, '{NONE}') AS from_segment,
           coalesce(b.segment, '{NONE}') AS to_segment
    FROM g a FULL JOIN g b ON a.person = b.person AND b.d = a.d + INTERVAL 1 MONTH)
SELECT month_start, from_segment, to_segment, count(*) AS persons,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_segment) AS share
FROM m WHERE month_start BETWEEN DATE '{FIRST}' + 1 AND DATE '{LAST}' GROUP BY 1, 2, 3
"""
