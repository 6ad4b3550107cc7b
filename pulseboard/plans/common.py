"""Shared inputs of the analyses: purchases, per-user experiment units and user-day activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_like, is_view, ratio


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def as_datetime(t) -> dt.datetime:
    return t if isinstance(t, dt.datetime) else dt.datetime.fromisoformat(str(t))


def day_range(ts: str, first_day, last_day) -> Column:
    """Rows whose timestamp falls on ``first_day`` to ``last_day`` inclusive, written as a half-open timestamp
    range so the predicate reaches the Parquet scan."""
    lo = dt.datetime.combine(as_date(first_day), dt.time())
    hi = dt.datetime.combine(as_date(last_day) + dt.timedelta(days=1), dt.time())
    return (F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi).cast("timestamp_ntz"))


def ts_lit(t) -> Column:
    return F.lit(as_datetime(t)).cast("timestamp_ntz")


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with their person: ``order_id, customer_unique_id, order_purchase_timestamp``.

    A purchase is an order with status exactly 'delivered'; its person is the customers row with the same
    customer_id (orders without one drop out in the inner join)."""
    o = orders.where(F.col("order_status") == F.lit("delivered")).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    c = customers.select("customer_id", "customer_unique_id")
    return o.join(c, "customer_id").select("order_id", "customer_unique_id", "order_purchase_timestamp")


def experiment_units(feed: DataFrame, first_day, last_day, arms) -> DataFrame:
    """One row per (exp_group, user_id) with a feed row in the window: likes, views and ctr.

    Every row counts (copies included); likes and views use the cleaned action; ctr is NULL without views.
    The aggregate combines map-side, so a user with millions of rows costs one row per task before the
    shuffle."""
    rows = feed.where(day_range("time", first_day, last_day) & F.col("exp_group").isin(*arms))
    units = rows.groupBy("exp_group", "user_id").agg(
        F.count_if(is_like("action")).alias("likes"), F.count_if(is_view("action")).alias("views")
    )
    return units.withColumn("ctr", ratio("likes", "views"))


def user_days(log: DataFrame, *others: str) -> DataFrame:
    """The earliest ``time`` per user_id, day and ``others``.

    All columns of this aggregate have a fixed size but for text keys, so it hashes the log's rows and never sorts
    them. What needs sets or structs per user starts from here.
    """
    return log.groupBy("user_id", F.to_date("time").alias("day"), *others).agg(F.min("time").alias("time"))
