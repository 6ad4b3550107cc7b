"""Visits to the app: runs of a user's rows in either service without a long break.

Rows of one user within the same half hour always belong together, so both logs are first reduced to half hours. An account
that acts around the clock then has 48 rows a day, however many it logged, and the window over each user's rows stays small.

Both steps are dealt over as many tasks as the logs ask for, so a task needs the same memory however long the logs are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.operators.ranks import interpolated_quantiles

#: The longest break within a session, in minutes. Slots of rows that surely belong together are as long.
BREAK = 30
#: Rows of the logs per task, on average.
TASK_ROWS = 1_000_000


def tasks(*logs: DataFrame) -> int:
    """How many tasks to deal the rows of the logs over: one per TASK_ROWS, but enough for every core."""
    return max(logs[0].sparkSession.sparkContext.defaultParallelism, -(-sum(log.count() for log in logs) // TASK_ROWS))


def half_hours(feed: DataFrame, messages: DataFrame, parts: int) -> DataFrame:
    """Per user and slot of BREAK minutes: first and last time, and which services they used. Rows are dealt over ``parts``
    tasks before they are added up, since nearly every row can have a slot of its own."""
    rows = feed.select("user_id", "time", F.lit(True).alias("feed")).unionByName(messages.select("user_id", "time", F.lit(False).alias("feed")))
    slot = F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time")) / BREAK)
    return rows.withColumn("slot", slot).repartition(parts, "user_id", "slot").groupBy("user_id", "slot").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.bool_or("feed").alias("in_feed"), F.bool_or(~F.col("feed")).alias("in_messages")
    )


def sessions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, day, started, minutes, both_services), one row per session. ``day`` is the date of its first row; a session
    isn't cut at midnight. Receivers of messages take no part."""
    by_user = Window.partitionBy("user_id").orderBy("slot")
    parts = tasks(feed, messages)
    slots = half_hours(feed, messages, parts).repartition(parts, "user_id")
    pause = F.col("first") - F.lag("last").over(by_user)
    starts = F.coalesce(pause > F.expr(f"INTERVAL {BREAK} MINUTES"), F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("nth", F.sum("starts").over(by_user))
    whole = numbered.groupBy("user_id", "nth").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"),
        (F.bool_or("in_feed") & F.bool_or("in_messages")).alias("both_services"),
    )
    minutes = F.timestamp_diff("MICROSECOND", F.col("started"), F.col("ended")) / 60e6
    return whole.select("user_id", F.to_date("started").alias("day"), "started", minutes.alias("minutes"), "both_services")


def daily_sessions(found: DataFrame) -> DataFrame:
    """Per day on which sessions start: their number, users and length. Reads ``found`` twice, so callers store it first."""
    days = found.groupBy("day").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if("both_services").alias("both_services"),
        F.avg("minutes").alias("mean_minutes"),
    )
    longest = interpolated_quantiles(found, "minutes", [0.9], by=["day"]).select("day", F.col("cut").alias("p90_minutes"))
    return days.join(longest, "day")


# Reference SQL (DuckDB)

DAILY_SESSIONS_SQL = """
WITH r AS (SELECT user_id, time, 1 AS f FROM feed_actions UNION ALL SELECT user_id, time, 0 FROM message_actions),
b AS (
    SELECT *, CASE WHEN time - lag(time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM r WINDOW w AS (PARTITION BY user_id ORDER BY time)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time) AS nth FROM b),
s AS (
    SELECT user_id, CAST(min(time) AS DATE) AS day, (epoch_us(max(time)) - epoch_us(min(time))) / 60e6 AS minutes,
           max(f) = 1 AND min(f) = 0 AS both_services
    FROM n GROUP BY user_id, nth)
SELECT day, count(*) AS sessions, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE both_services) AS both_services,
       avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM s GROUP BY 1
"""
