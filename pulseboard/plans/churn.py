"""Which active users are about to stay away: a model of past weeks, applied to today's users.

What is known about a user at some midnight is compared with whether they came back within a week. The same few columns are
computed for several midnights at once, all old enough that their following week is known, and for the cutoff itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.plans.common import as_date, ts_lit

CUTOFF = dt.date(2026, 11, 23)
ACTIVE_DAYS = 28
AHEAD_DAYS = 7
#: Past midnights to learn from, a week apart.
WEEKS = 6
FEATURES = ("away", "away_share", "missed", "tenure", "days_7", "days_14", "days_28", "density", "rows", "messages")


def active_days(feed: DataFrame, messages: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Per user and day before the cutoff: first and last time, rows and messages sent."""
    rows = feed.select("user_id", "time", F.lit(0).alias("sent")).unionByName(messages.select("user_id", "time", F.lit(1).alias("sent")))
    known = rows.where(F.col("time") < ts_lit(dt.datetime.combine(as_date(cutoff), dt.time())))
    return known.groupBy("user_id", F.to_date("time").alias("day")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("rows"), F.sum("sent").alias("messages")
    )


def known_at(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """FEATURES of every user at each midnight of ``dates`` that they were active before, at most ACTIVE_DAYS earlier.

    ``gone`` tells whether they had no row in the AHEAD_DAYS after it.
    """
    at = days.withColumn("date", F.explode(F.array(*map(F.lit, dates)))).where(F.col("day") < F.date_add("date", AHEAD_DAYS))
    before, back = F.col("day") < F.col("date"), F.date_diff("date", "day")

    def of_last(n: int, value=None):
        return F.sum(F.when(before & (back <= n), F.lit(1) if value is None else F.col(value)).otherwise(0))

    users = at.groupBy("user_id", "date").agg(
        F.max(F.when(before, F.col("last"))).alias("last"),
        F.min("first").alias("first"),
        F.max(~before).alias("came"),
        *[of_last(n).alias(f"days_{n}") for n in (7, 14, 28)],
        F.sum(before.cast("int")).alias("all_days"),
        F.log1p(of_last(28, "rows")).alias("rows"),
        F.log1p(of_last(28, "messages")).alias("messages"),
    ).where(f"days_{ACTIVE_DAYS} > 0")
    midnight = F.col("date").cast("timestamp_ntz")
    away = F.timestamp_diff("MINUTE", F.col("last"), midnight) / 1440
    tenure = F.timestamp_diff("MINUTE", F.col("first"), midnight) / 1440
    density = F.col("all_days") / (tenure + 1)
    return users.select(
        "user_id", "date", F.to_date("last").alias("last_day"), (~F.col("came")).cast("double").alias("gone"),
        F.log1p(away).alias("away"), (away / (tenure + 1)).alias("away_share"), F.log1p(away * density).alias("missed"), F.log1p(tenure).alias("tenure"),
        density.alias("density"), *[F.log1p(f"days_{n}").alias(f"days_{n}") for n in (7, 14, 28)], "rows", "messages",
    )


def churn_risk(known: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """(user_id, last_day, risk) of the users at the cutoff, learned from the other dates of ``known_at``.

    Without examples of both outcomes, everyone has the share of users who went, or one half. Rows are read several times,
    so callers store them first.
    """
    now, past = known.where(F.col("date") == F.lit(as_date(cutoff))), known.where(F.col("date") < F.lit(as_date(cutoff)))
    seen = past.agg(F.count("*").alias("n"), F.sum("gone").alias("gone")).first()
    if not seen["n"] or seen["gone"] in (0, seen["n"]):
        share = ((seen["gone"] or 0) + 1) / (seen["n"] + 2)
        return now.select("user_id", "last_day", F.lit(share).alias("risk"))
    columns = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="gone", regParam=1e-3, maxIter=50).fit(columns.transform(past))
    return model.transform(columns.transform(now)).select("user_id", "last_day", vector_to_array("probability")[1].alias("risk"))


def dates_until(cutoff=CUTOFF, weeks: int = WEEKS) -> list[dt.date]:
    """The cutoff and the midnights before it whose following AHEAD_DAYS are known at the cutoff."""
    return [as_date(cutoff) - dt.timedelta(days=AHEAD_DAYS * k) for k in range(weeks + 1)]
