"""15-minute monitoring: bucket metrics of both logs, rolling interquartile bands and anomaly alerts.

A metric series has one row per 15-minute bucket. Its length is bounded by the calendar (96 buckets a
day), not by the event volume, so the row windows below, partitioned by metric, stay small at any scale.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pulseboard.functions.columns import is_like, is_view, quarter_hour_start, ratio
from pulseboard.plans.common import as_datetime, ts_lit
from pulseboard.session import use_utc
from pulseboard.sources.readers import read_table

NOW = dt.datetime(2026, 11, 20, 14, 40, 0)
IQR_FACTOR = 4
WINDOW_ROWS = 7
FEED_METRICS = ("feed_users", "views", "likes")
MESSAGE_METRICS = ("message_users", "messages")
METRICS = FEED_METRICS + MESSAGE_METRICS


def _floor_quarter(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)


def _since_yesterday(log: DataFrame, now) -> DataFrame:
    """Rows from the start of the day before ``now``'s date up to the start of ``now``'s bucket."""
    now = as_datetime(now)
    lo = dt.datetime.combine(now.date() - dt.timedelta(days=1), dt.time())
    return log.where((F.col("time") >= ts_lit(lo)) & (F.col("time") < ts_lit(_floor_quarter(now))))


def feed_buckets(feed: DataFrame) -> DataFrame:
    """Per 15-minute bucket with a row: distinct users, view rows, like rows."""
    return feed.groupBy(quarter_hour_start("time").alias("bucket_start")).agg(
        F.count_distinct("user_id").alias("feed_users"),
        F.count_if(is_view("action")).alias("views"),
        F.count_if(is_like("action")).alias("likes"),
    )


def message_buckets(messages: DataFrame) -> DataFrame:
    """Per 15-minute bucket with a row: distinct senders and message rows."""
    return messages.groupBy(quarter_hour_start("time").alias("bucket_start")).agg(
        F.count_distinct("user_id").alias("message_users"), F.count(F.lit(1)).alias("messages")
    )


def _with_labels(df: DataFrame, cols) -> DataFrame:
    return df.select(
        "bucket_start", F.to_date("bucket_start").alias("day"), F.date_format("bucket_start", "HH:mm").alias("hm"), *cols
    )


def feed_metrics_15m(feed: DataFrame, now=NOW) -> DataFrame:
    return _with_labels(feed_buckets(_since_yesterday(feed, now)), FEED_METRICS)


def message_metrics_15m(messages: DataFrame, now=NOW) -> DataFrame:
    return _with_labels(message_buckets(_since_yesterday(messages, now)), MESSAGE_METRICS)


def metric_series(feed_metrics: DataFrame, message_metrics: DataFrame) -> DataFrame:
    """Both bucket tables as one long series ``metric, bucket_start, value``."""
    f = feed_metrics.unpivot("bucket_start", list(FEED_METRICS), "metric", "value")
    m = message_metrics.unpivot("bucket_start", list(MESSAGE_METRICS), "metric", "value")
    return f.unionByName(m).select("metric", "bucket_start", F.col("value").cast("double").alias("value"))


def _raw_bands(series: DataFrame, a: float, n: int) -> DataFrame:
    """Quartiles of the previous ``n`` rows (NULL unless all exist) and the raw bands q75 + a*IQR and
    q25 - a*IQR."""
    prev = Window.partitionBy("metric").orderBy("bucket_start").rowsBetween(-n, -1)
    full = F.count("value").over(prev) == n
    q25 = F.when(full, F.percentile("value", 0.25).over(prev))
    q75 = F.when(full, F.percentile("value", 0.75).over(prev))
    out = series.withColumn("q25", q25).withColumn("q75", q75)
    iqr = F.col("q75") - F.col("q25")
    return out.withColumn("_up", F.col("q75") + F.lit(float(a)) * iqr).withColumn("_down", F.col("q25") - F.lit(float(a)) * iqr)


def _smoothed(df: DataFrame, before: int, after: int) -> DataFrame:
    frame = Window.partitionBy("metric").orderBy("bucket_start").rowsBetween(-before, after)
    return df.withColumn("up", F.avg("_up").over(frame)).withColumn("down", F.avg("_down").over(frame))


def _alert_flag() -> Column:
    v, up, down = F.col("value"), F.col("up"), F.col("down")
    return F.when(up.isNull() | down.isNull(), F.lit(False)).otherwise((v > up) | (v < down))


def iqr_bands(series: DataFrame, a: float = IQR_FACTOR, n: int = WINDOW_ROWS) -> DataFrame:
    """Bands from the previous ``n`` rows, each smoothed by a centered mean over ``n`` rows (the mean of the
    non-null raw bands of rows i-3..i+3 for n = 7)."""
    half = n // 2
    out = _smoothed(_raw_bands(series, a, n), half, half)
    return out.select("metric", "bucket_start", "value", "q25", "q75", "up", "down")


def anomaly_alerts(bands: DataFrame) -> DataFrame:
    """Per metric, its latest bucket: value, bands and whether it lies strictly outside them."""
    latest = bands.groupBy("metric").agg(F.max_by(F.struct("bucket_start", "value", "up", "down"), "bucket_start").alias("_l"))
    rows = latest.select("metric", "_l.bucket_start", "_l.value", "_l.up", "_l.down")
    return rows.withColumn("is_alert", _alert_flag())


def alert_messages(alerts: DataFrame, bands: DataFrame) -> DataFrame:
    """Text data per alerting metric: value, previous bucket's value, ratio and change (ratio - 1)."""
    prev = bands.select(
        "metric", "bucket_start", F.lag("value").over(Window.partitionBy("metric").orderBy("bucket_start")).alias("previous_value")
    )
    hits = alerts.where(F.col("is_alert")).join(prev, ["metric", "bucket_start"], "left")
    out = hits.select("metric", "bucket_start", "value", "previous_value", ratio("value", "previous_value").alias("ratio"))
    out = out.withColumn("change", F.col("ratio") - 1)
    text = F.format_string(
        "Metric %s at %s: %s, %s against the previous bucket",
        F.col("metric"),
        F.date_format("bucket_start", "yyyy-MM-dd HH:mm"),
        F.format_number("value", 2),
        F.coalesce(F.concat(F.format_number(F.col("change") * 100, 2), F.lit("%")), F.lit("no comparison")),
    )
    return out.withColumn("message", text)


def replay_alerts(series: DataFrame, a: float = IQR_FACTOR, n: int = WINDOW_ROWS) -> DataFrame:
    """The alert decision a live run would have made at every bucket: raw bands from the previous ``n`` rows
    and a trailing mean of the raw bands of rows i-3..i (what a centered mean sees at the latest row)."""
    out = _smoothed(_raw_bands(series, a, n), n // 2, 0)
    return out.select("metric", "bucket_start", "value", "up", "down", _alert_flag().alias("is_alert"))


def log_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return metric_series(feed_buckets(feed), message_buckets(messages))


def gap_filled_log_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each log's metrics on every 15-minute bucket from that log's first to last bucket with a row, empty
    buckets given 0. Each bucket with rows emits itself and the empty buckets up to the next bucket of the
    same metric (a window per metric over one row per bucket, so it grows with the calendar only); the log
    is scanned once."""
    step = F.expr("INTERVAL 15 MINUTES")
    parts = []
    for buckets, metrics in ((feed_buckets(feed), FEED_METRICS), (message_buckets(messages), MESSAGE_METRICS)):
        s = buckets.unpivot("bucket_start", list(metrics), "metric", "value").select(
            "metric", "bucket_start", F.col("value").cast("double").alias("value")
        )
        nxt = F.lead("bucket_start").over(Window.partitionBy("metric").orderBy("bucket_start"))
        with_next = s.withColumn("_next", nxt)
        first_empty = F.col("bucket_start") + step
        empty = F.when(
            F.col("_next") > first_empty, F.sequence(first_empty, F.col("_next") - step, step)
        ).otherwise(F.array().cast(ArrayType(s.schema["bucket_start"].dataType)))
        own = F.array(F.struct(F.col("bucket_start").alias("b"), F.col("value").alias("v")))
        zeros = F.transform(empty, lambda b: F.struct(b.alias("b"), F.lit(0.0).alias("v")))
        filled = with_next.select("metric", F.explode(F.concat(own, zeros)).alias("_c")).select(
            "metric", F.col("_c.b").alias("bucket_start"), F.col("_c.v").alias("value")
        )
        parts.append(filled)
    return reduce(DataFrame.unionByName, parts)


# Runners over a folder of tables


def _logs(spark, d):
    use_utc(spark)
    return read_table(spark, d, "feed_actions"), read_table(spark, d, "message_actions")


def feed_metrics_15m_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_metrics_15m(_logs(spark, data_dir)[0])


def message_metrics_15m_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_metrics_15m(_logs(spark, data_dir)[1])


def _live_series(spark, d, now=NOW):
    feed, msgs = _logs(spark, d)
    return metric_series(feed_metrics_15m(feed, now), message_metrics_15m(msgs, now))


def iqr_bands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return iqr_bands(_live_series(spark, data_dir))


def anomaly_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_alerts(iqr_bands_query(spark, data_dir))


def alert_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    bands = iqr_bands_query(spark, data_dir)
    return alert_messages(anomaly_alerts(bands), bands)


def alert_replay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_alerts(log_series(*_logs(spark, data_dir)))


def alert_replay_gap_filled_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_alerts(gap_filled_log_series(*_logs(spark, data_dir)))


# Reference SQL (DuckDB)

CLEAN_ACTION = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
_LO = NOW.date() - dt.timedelta(days=1)
_HI = _floor_quarter(NOW)

_FEED_BUCKETS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start, CAST(count(DISTINCT user_id) AS BIGINT) AS feed_users,
       CAST(count(*) FILTER (WHERE {CLEAN_ACTION} = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE {CLEAN_ACTION} = 'like') AS BIGINT) AS likes
FROM feed_actions {{where}} GROUP BY 1"""

_MESSAGE_BUCKETS = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start, CAST(count(DISTINCT user_id) AS BIGINT) AS message_users,
       CAST(count(*) AS BIGINT) AS messages
FROM message_actions {where} GROUP BY 1"""

_LIVE_WHERE = f"WHERE time >= TIMESTAMP '{_LO} 00:00:00' AND time < TIMESTAMP '{_HI}'"

FEED_METRICS_15M_SQL = f"""
SELECT bucket_start, CAST(bucket_start AS DATE) AS day, strftime(bucket_start, '%H:%M') AS hm, feed_users, views, likes
FROM ({_FEED_BUCKETS.format(where=_LIVE_WHERE)})
"""

MESSAGE_METRICS_15M_SQL = f"""
SELECT bucket_start, CAST(bucket_start AS DATE) AS day, strftime(bucket_start, '%H:%M') AS hm, message_users, messages
FROM ({_MESSAGE_BUCKETS.format(where=_LIVE_WHERE)})
"""


def series_sql(where: str) -> str:
    return f"""
f AS ({_FEED_BUCKETS.format(where=where)}),
m AS ({_MESSAGE_BUCKETS.format(where=where)}),
s AS (
    SELECT 'feed_users' AS metric, bucket_start, CAST(feed_users AS DOUBLE) AS value FROM f
    UNION ALL SELECT 'views', bucket_start, views FROM f
    UNION ALL SELECT 'likes', bucket_start, likes FROM f
    UNION ALL SELECT 'message_users', bucket_start, message_users FROM m
    UNION ALL SELECT 'messages', bucket_start, messages FROM m)"""


def bands_sql(smooth_after: int) -> str:
    return f"""
b AS (
    SELECT *,
           CASE WHEN count(value) OVER p = 7 THEN quantile_cont(value, 0.25) OVER p END AS q25,
           CASE WHEN count(value) OVER p = 7 THEN quantile_cont(value, 0.75) OVER p END AS q75
    FROM s WINDOW p AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, q75 + 4 * (q75 - q25) AS up0, q25 - 4 * (q75 - q25) AS down0 FROM b),
z AS (
    SELECT *, avg(up0) OVER w AS up, avg(down0) OVER w AS down
    FROM r WINDOW w AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 3 PRECEDING AND {smooth_after} FOLLOWING))"""


ALERT_FLAG = "CASE WHEN up IS NULL OR down IS NULL THEN false ELSE value > up OR value < down END"

IQR_BANDS_SQL = f"WITH {series_sql(_LIVE_WHERE)}, {bands_sql(3)}\nSELECT metric, bucket_start, value, q25, q75, up, down FROM z"

ANOMALY_ALERTS_SQL = f"""WITH {series_sql(_LIVE_WHERE)}, {bands_sql(3)}
SELECT metric, bucket_start, value, up, down, {ALERT_FLAG} AS is_alert FROM (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY bucket_start DESC) AS rn FROM z) WHERE rn = 1
"""


ALERT_JOB_SQL = ANOMALY_ALERTS_SQL

ALERT_REPLAY_SQL = f"WITH {series_sql('')}, {bands_sql(0)}\nSELECT metric, bucket_start, value, up, down, {ALERT_FLAG} AS is_alert FROM z"

ALERT_REPLAY_GAP_FILLED_SQL = f"""WITH {series_sql('').replace('s AS (', 's0 AS (')},
span AS (
    SELECT metric, min(bucket_start) AS lo, max(bucket_start) AS hi FROM (
        SELECT CASE WHEN metric IN ('feed_users', 'views', 'likes') THEN 'feed' ELSE 'messages' END AS log, metric, bucket_start
        FROM s0) x
    JOIN (SELECT CASE WHEN metric IN ('feed_users', 'views', 'likes') THEN 'feed' ELSE 'messages' END AS log,
                 min(bucket_start) AS lo0, max(bucket_start) AS hi0 FROM s0 GROUP BY 1) y USING (log)
    GROUP BY metric),
grid AS (SELECT metric, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS bucket_start FROM span),
s AS (SELECT g.metric, g.bucket_start, coalesce(s0.value, 0) AS value FROM grid g LEFT JOIN s0 USING (metric, bucket_start)),
{bands_sql(0)}
SELECT metric, bucket_start, value, up, down, {ALERT_FLAG} AS is_alert FROM z
"""
