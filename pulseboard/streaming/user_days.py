"""Upkeep of the table behind the app's reports: each user's activity per day in both services.

The logs are read as streams, so a run takes in only rows that arrived since the last one, and each exactly once. New days are
written as they are; a day with late rows is read and written again with them; all other days stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulseboard.plans.kpis import activity_rows, summed_activity
from pulseboard.sources import day_tables

USER_DAYS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("feed_rows", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("first_feed_time", T.TimestampNTZType()),
    ]
)


def _write(rows: DataFrame, path: str, turn: int) -> day_tables.Days:
    # Ranges of (day, user) give each day as many files as it needs, and no task a whole large day.
    return day_tables.write_parts(summed_activity(rows).repartitionByRange("day", "user_id"), path, turn)


def add_activity(rows: DataFrame, path: str, turn: int) -> None:
    """Add ``activity_rows`` to the table. Turns are consecutive; repeating the last one replaces what it added before."""
    spark = rows.sparkSession
    known = day_tables.valid_days(spark, path, turn)
    new = _write(rows, path, turn)
    late = new.keys() & known.keys()
    if late:
        parts = [days[day] for days in (new, known) for day in late]
        new |= _write(day_tables.read_parts(spark, parts, USER_DAYS), path, turn)
    day_tables.publish(spark, path, known | new, turn)


def start_user_days(feed: DataFrame, messages: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path`` up to date with both log streams."""
    writer = activity_rows(feed, messages).writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda batch, turn: add_activity(batch, path, turn))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_user_days(spark: SparkSession, path: str) -> DataFrame:
    return day_tables.read_days(spark, path, USER_DAYS)
