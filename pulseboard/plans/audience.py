"""How the app's weekly audience renews itself: who is new, stayed, came back or left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import iso_week_monday
from pulseboard.session import use_utc
from pulseboard.sources.readers import read_table


def weekly_audience_flow(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per ISO week with an active user: active, new, retained, returned and gone users.

    Feed users and message senders are active. Both logs are reduced to distinct user-weeks; the neighbours of each
    user-week in the user's own history (bounded by the calendar) tell what it counts as. A user who skips the next
    week counts there as gone.
    """
    week = iso_week_monday(F.to_date("time")).alias("week")
    weeks = feed.select("user_id", week).union(messages.select("user_id", week)).dropna().distinct()
    history = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(history), F.lead("week").over(history)
    steps = weeks.select("week", before.alias("before"), after.alias("after"))

    stayed = F.col("before") == F.date_sub("week", 7)
    next_week = F.date_add("week", 7)
    kind = F.when(F.col("before").isNull(), "new").when(stayed, "retained").otherwise("returned")
    left = F.when(F.col("after").isNull() | (F.col("after") != next_week), F.struct(next_week.alias("week"), F.lit("gone").alias("kind")))
    marks = F.array_compact(F.array(F.struct("week", kind.alias("kind")), left))
    marks = steps.select(F.explode(marks).alias("m")).select("m.week", "m.kind")

    counts = {k: F.count_if(F.col("kind") == k) for k in ("new", "retained", "returned", "gone")}
    flow = marks.groupBy(F.col("week").alias("week_start")).agg(
        F.count_if(F.col("kind") != "gone").alias("active_users"), *[n.alias(f"{k}_users") for k, n in counts.items()]
    )
    return flow.where("active_users > 0")


def weekly_audience_flow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return weekly_audience_flow(read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions"))


WEEKLY_AUDIENCE_FLOW_SQL = """
WITH a AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week
    FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
    WHERE user_id IS NOT NULL AND time IS NOT NULL),
f AS (SELECT user_id, min(week) AS first_week FROM a GROUP BY user_id),
n AS (
    SELECT a.week, count(*) AS active, count(*) FILTER (WHERE a.week = f.first_week) AS fresh, count(p.user_id) AS retained
    FROM a JOIN f ON a.user_id = f.user_id LEFT JOIN a p ON p.user_id = a.user_id AND p.week = a.week - 7
    GROUP BY a.week)
SELECT n.week AS week_start, n.active AS active_users, n.fresh AS new_users, n.retained AS retained_users,
       n.active - n.fresh - n.retained AS returned_users, coalesce(b.active, 0) - n.retained AS gone_users
FROM n LEFT JOIN n b ON b.week = n.week - 7
"""
