"""Stream runs over the logs of a folder: each takes what its checkpoint hasn't seen yet, then stops.

Running one again continues where it stopped, so rows that arrived since are added and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import output_root, source_tag, use_utc
from pulseboard.sources import schemas
from pulseboard.sources.readers import table_path
from pulseboard.streaming import alerts, buckets
from pulseboard.streaming.user_days import read_user_days, start_user_days


def log_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A log as a stream, read from its table. The pattern matches a single file as well as a folder of files."""
    return buckets.read_log_stream(spark, f"{table_path(data_dir, name)}*", schemas.BY_NAME[name])


def _root(spark: SparkSession, data_dir: str, job: str) -> str:
    # State and tables depend on the keys of the state and the batches of an era: others start a new checkpoint.
    return f"{output_root(spark)}/{job}/{source_tag(table_path(data_dir, job))}/users-{buckets.ERA_BATCHES}"


def stream_bucket_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed metrics per 15-minute bucket, kept up to date as the log arrives."""
    root = _root(spark, data_dir, "stream_bucket_metrics")
    rows = buckets.feed_bucket_stream(log_stream(spark, data_dir, "feed_actions"))
    buckets.start_bucket_metrics(rows, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return buckets.bucket_table(spark, f"{root}/table")


def stream_message_bucket_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message metrics per 15-minute bucket, kept up to date as the log arrives."""
    root = _root(spark, data_dir, "stream_message_bucket_metrics")
    rows = buckets.message_bucket_stream(log_stream(spark, data_dir, "message_actions"))
    buckets.start_bucket_metrics(rows, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return buckets.bucket_table(spark, f"{root}/table")


def _closed(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = [log_stream(spark, data_dir, name) for name in ("feed_actions", "message_actions")]
    return buckets.closed_bucket_stream(*logs)


def stream_closed_buckets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of both logs, once per bucket and only after the lateness allowance has closed it."""
    root = _root(spark, data_dir, "stream_closed_buckets")
    buckets.start_closed_buckets(_closed(spark, data_dir), f"{root}/closed", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/closed")


def stream_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert decision of every closed bucket, with alerts published once."""
    root = _root(spark, data_dir, "stream_alerts")
    folders = [f"{root}/{part}" for part in ("recent", "decisions", "outbox", "checkpoint")]
    buckets.start_stream_alerts(_closed(spark, data_dir), *folders).awaitTermination()
    return buckets.read_partitioned_batches(spark, f"{root}/decisions").drop("previous")


def stream_alert_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert of the buckets closed so far, with its bands and its change against the bucket before."""
    root = _root(spark, data_dir, "stream_alert_job")
    buckets.start_closed_buckets(_closed(spark, data_dir), f"{root}/closed", f"{root}/closed-checkpoint").awaitTermination()
    alerts.start_checks(spark, f"{root}/closed", f"{root}/checks", f"{root}/checks-checkpoint").awaitTermination()
    return alerts.published(spark, f"{root}/checks")


def user_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's activity per day, after taking in what the logs have brought since the last run. One table serves all
    reports over a folder."""
    use_utc(spark)
    root = f"{output_root(spark)}/user_days/{source_tag(table_path(data_dir, 'user_days'))}"
    logs = [log_stream(spark, data_dir, name) for name in ("feed_actions", "message_actions")]
    start_user_days(*logs, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_user_days(spark, f"{root}/table")


def user_days_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of user-days with its counts."""
    return user_days_query(spark, data_dir).drop("first_feed_time")


# Reference SQL (DuckDB)

USER_DAYS_JOB_SQL = """
WITH r AS (
    SELECT user_id, CAST(time AS DATE) AS day, 1 AS f, 0 AS m,
           lower(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS act FROM feed_actions
    UNION ALL SELECT user_id, CAST(time AS DATE), 0, 1, NULL FROM message_actions)
SELECT user_id, day, sum(f) AS feed_rows, count(*) FILTER (WHERE act = 'view') AS views,
       count(*) FILTER (WHERE act = 'like') AS likes, sum(m) AS messages FROM r GROUP BY 1, 2
"""
