"""What drove an alert: its metric's change against the previous bucket, split by source, system, country and experiment arm."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_like, is_view, quarter_hour_start, ratio
from pulseboard.plans.monitoring import (
    CLEAN_ACTION, ALERT_FLAG, FEED_METRICS, MESSAGE_METRICS, bands_sql, series_sql, log_series, replay_alerts
)

UNKNOWN = "unknown"
FEED_ATTRIBUTES = ("source", "os", "exp_group", "country")
MESSAGE_ATTRIBUTES = ("source", "os", "exp_group")


def alerts_with_previous(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(metric, bucket_start, value, previous_start, previous_value) of every alert that a live run would have sent."""
    in_order = Window.partitionBy("metric").orderBy("bucket_start")  # one row per 15 minutes
    before = {"previous_start": F.lag("bucket_start").over(in_order), "previous_value": F.lag("value").over(in_order)}
    return replay_alerts(log_series(feed, messages)).withColumns(before).where("is_alert").drop("up", "down", "is_alert")


def split_buckets(log: DataFrame, buckets: DataFrame, attributes: tuple[str, ...], sums: dict[str, F.Column], users: str) -> DataFrame:
    """(metric, bucket_start, attribute, value, n) for the buckets asked for (``bucket_start``, one row each).

    Rows are first counted per user and combination of attributes, so that a busy account is one row per task. A user seen
    with two values of an attribute counts in both.
    """
    rows = log.withColumn("bucket_start", quarter_hour_start("time")).join(F.broadcast(buckets), "bucket_start", "left_semi")
    counts = rows.groupBy("bucket_start", "user_id", *attributes).agg(*[c.alias(name) for name, c in sums.items()])
    traits = F.array(*[F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a).cast("string"), F.lit(UNKNOWN)).alias("value")) for a in attributes])
    each = counts.select("bucket_start", "user_id", *sums, F.explode(traits).alias("t"))
    keys = ["bucket_start", "t.attribute", "t.value"]
    by_user = each.groupBy(*keys, "user_id").agg(*[F.sum(name).alias(name) for name in sums])
    cells = by_user.groupBy("bucket_start", "attribute", "value").agg(F.count("user_id").alias(users), *[F.sum(name).alias(name) for name in sums])
    return cells.unpivot(["bucket_start", "attribute", "value"], [users, *sums], "metric", "n")


def alert_breakdown(alerts: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per alert, attribute and value: the metric in the alert's bucket and in the one before, their difference, and its
    share of the whole metric's change. ``alerts`` is read several times, so callers store it first."""

    def asked(metrics: tuple[str, ...]) -> DataFrame:
        own = alerts.where(F.col("metric").isin(*metrics))
        return own.select(F.explode(F.array("bucket_start", "previous_start")).alias("bucket_start")).distinct()

    cells = split_buckets(
        feed, asked(FEED_METRICS), FEED_ATTRIBUTES, {"views": F.count_if(is_view("action")), "likes": F.count_if(is_like("action"))}, FEED_METRICS[0]
    ).unionByName(split_buckets(messages, asked(MESSAGE_METRICS), MESSAGE_ATTRIBUTES, {"messages": F.count("*")}, MESSAGE_METRICS[0]))
    sides = []
    for bucket, weights in (("bucket_start", (1, 0)), ("previous_start", (0, 1))):
        own = alerts.select("metric", F.col("bucket_start").alias("alert"), F.col(bucket).alias("bucket_start"), (F.col("value") - F.col("previous_value")).alias("whole"))
        sides.append(cells.join(own, ["metric", "bucket_start"]).withColumns({"current": F.col("n") * weights[0], "previous": F.col("n") * weights[1]}))
    rows = reduce(DataFrame.unionByName, sides).groupBy("metric", F.col("alert").alias("bucket_start"), "attribute", "value", "whole").agg(
        F.sum("current").alias("current"), F.sum("previous").alias("previous")
    )
    change = F.col("current") - F.col("previous")
    return rows.withColumn("change", change).withColumn("share", ratio("change", "whole")).drop("whole")


def driver_texts(rows: DataFrame) -> DataFrame:
    """One text per alert for the outbox: for each attribute, the value with the largest share of the change."""
    top = rows.groupBy("metric", "bucket_start", "attribute").agg(F.max_by(F.struct("value", "change", "share"), F.coalesce("share", F.lit(0.0))).alias("t"))
    part = F.format_string("%s %s: %+d", "attribute", "t.value", "t.change")
    texts = top.groupBy("metric", "bucket_start").agg(F.array_join(F.array_sort(F.collect_list(part)), ", ").alias("drivers"))
    at = F.date_format("bucket_start", "yyyy-MM-dd HH:mm")
    return texts.select(
        F.lit("alert_breakdown").alias("kind"),
        F.concat_ws(" ", "metric", at).alias("subject"),
        F.format_string("Metric %s at %s changed most by %s", "metric", at, "drivers").alias("text"),
    )


# Reference SQL (DuckDB)


def _cells_sql(log: str, attributes: tuple[str, ...], counts: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT time_bucket(INTERVAL 15 MINUTE, time) AS b, '{a}' AS attribute, coalesce(CAST({a} AS VARCHAR), '{UNKNOWN}') AS v, {counts} FROM {log} GROUP BY 1, 2, 3"
        for a in attributes
    )


_FEED_COUNTS = f"count(DISTINCT user_id) AS users, count(*) FILTER (WHERE {CLEAN_ACTION} = 'view') AS x, count(*) FILTER (WHERE {CLEAN_ACTION} = 'like') AS y"

ALERT_BREAKDOWN_SQL = f"""
WITH {series_sql('')}, {bands_sql(0)},
p AS (
    SELECT *, {ALERT_FLAG} AS is_alert, lag(bucket_start) OVER w AS pb, value - lag(value) OVER w AS whole
    FROM z WINDOW w AS (PARTITION BY metric ORDER BY bucket_start)),
fc AS ({_cells_sql('feed_actions', FEED_ATTRIBUTES, _FEED_COUNTS)}),
mc AS ({_cells_sql('message_actions', MESSAGE_ATTRIBUTES, 'count(DISTINCT user_id) AS users, count(*) AS x')}),
c AS (
    SELECT 'feed_users' AS metric, b, attribute, v, users AS n FROM fc
    UNION ALL SELECT 'views', b, attribute, v, x FROM fc UNION ALL SELECT 'likes', b, attribute, v, y FROM fc
    UNION ALL SELECT 'message_users', b, attribute, v, users FROM mc UNION ALL SELECT 'messages', b, attribute, v, x FROM mc),
j AS (
    SELECT p.metric, bucket_start, whole, attribute, v, n AS cur, 0 AS prev FROM p JOIN c ON c.metric = p.metric AND c.b = bucket_start WHERE is_alert
    UNION ALL SELECT p.metric, bucket_start, whole, attribute, v, 0, n FROM p JOIN c ON c.metric = p.metric AND c.b = pb WHERE is_alert)
SELECT metric, bucket_start, attribute, v AS value, sum(cur) AS current, sum(prev) AS previous, sum(cur) - sum(prev) AS change,
       (sum(cur) - sum(prev)) / nullif(whole, 0) AS share
FROM j GROUP BY metric, bucket_start, whole, attribute, v
"""
