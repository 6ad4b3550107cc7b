"""The daily app report for every past date at once.

Figures are looked up by date, so one pass over the user-days serves all report dates: everything after ``daily_activity``
has one row per calendar day. Only the audience that stickiness divides by depends on the report date; it is a running
count of users by the day on which they were first seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import iso_week_monday, ratio, round_half_even
from pulseboard.plans.kpis import FEED_DAILY, USER_DAYS, series_values

OFFSETS = (1, 2, 7, 30)
FIGURES = {"yesterday": "value_1", "week_ago": "value_7", "month_ago": "value_30", "dod": "dod", "wow": "wow"}
WEEK_FIGURES = {"week_ago": "messages_w1", "month_ago": "messages_w4", "wow": "wow"}


def audience_by_date(user_days: DataFrame, dates: DataFrame) -> DataFrame:
    """(report_date, audience): feed users first seen at or before midnight of each date."""
    first = user_days.groupBy("user_id").agg(F.min("first_feed_time").alias("time")).where("time is not null and user_id is not null")
    # Someone first seen exactly at midnight belongs to that day's report already.
    seen = first.select(F.to_date(F.col("time") + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")).alias("report_date"))
    new = seen.groupBy("report_date").agg(F.count("*").alias("users")).withColumn("asked", F.lit(False))
    marks = new.unionByName(dates.select("report_date", F.lit(0).cast("long").alias("users"), F.lit(True).alias("asked")))
    upto = Window.orderBy("report_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar day
    return marks.withColumn("audience", F.sum("users").over(upto)).where("asked").select("report_date", "audience")


def figures_of(names: dict[str, str], metric: Column) -> Column:
    """Rows (metric, figure, value) from columns, rounded to two decimals."""
    cells = [
        F.struct(metric.alias("metric"), F.lit(name).alias("figure"), round_half_even(F.col(c).cast("double"), 2).alias("value"))
        for name, c in names.items()
    ]
    return F.explode(F.array(*cells)).alias("_f")


def report_figures(user_days: DataFrame, daily: DataFrame) -> DataFrame:
    """(report_date, metric, figure, value) for the day after every day with a row in either log.

    ``daily`` is the stored ``daily_activity`` of ``user_days``, as it is read several times.

    Each date has the same rows: five figures of each daily series and three of the messages per week. A figure without a
    value is NULL. Rows after midnight of a report date never change its figures.
    """
    daily = daily.where(F.col("day").isNotNull())
    dates = daily.select(F.date_add("day", 1).alias("report_date"))
    lookups = daily.withColumn("back", F.explode(F.array(*map(F.lit, OFFSETS)))).withColumn("report_date", F.expr("date_add(day, back)"))
    known = dates.join(audience_by_date(user_days, dates), "report_date").join(lookups, "report_date")  # each date has its day before
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in series_values("audience").items()])
    values = known.select("report_date", "back", F.explode(cells).alias("_v"))
    wide = values.groupBy("report_date", "_v.metric").agg(
        *[F.max(F.when(F.col("back") == k, F.col("_v.value"))).alias(f"value_{k}") for k in OFFSETS]
    )
    wide = wide.withColumns({"dod": ratio("value_1", "value_2"), "wow": ratio("value_1", "value_7")})

    weeks = daily.groupBy(iso_week_monday("day").alias("week")).agg(F.sum("messages").alias("messages"))
    asked = dates.withColumn("back", F.explode(F.array(*[F.lit(k) for k in (1, 2, 4)]))).withColumn(
        "week", F.date_sub(iso_week_monday("report_date"), F.col("back") * 7)
    )
    sent = asked.join(weeks, "week", "left").groupBy("report_date").agg(
        *[F.coalesce(F.max(F.when(F.col("back") == k, F.col("messages"))), F.lit(0)).alias(f"messages_w{k}") for k in (1, 2, 4)]
    ).withColumn("wow", ratio("messages_w1", "messages_w2"))
    return wide.select("report_date", figures_of(FIGURES, F.col("metric"))).unionByName(
        sent.select("report_date", figures_of(WEEK_FIGURES, F.lit("weekly_messages")))
    ).select("report_date", "_f.*")


def report_texts(figures: DataFrame) -> DataFrame:
    """One text per report date with all its figures, for the outbox."""
    value = F.coalesce(F.format_number("value", 2), F.lit("n/a"))
    lines = figures.groupBy("report_date", "metric").agg(
        F.concat_ws(", ", F.array_sort(F.collect_list(F.concat_ws(" ", "figure", value)))).alias("line")
    )
    body = F.array_join(F.array_sort(F.collect_list(F.concat_ws(": ", "metric", "line"))), "\n")
    date = F.col("report_date").cast("string")
    return lines.groupBy("report_date").agg(body.alias("body")).select(
        F.lit("app_report").alias("kind"),
        date.alias("subject"),
        F.concat(F.lit("App report for "), date, F.lit("\n"), F.col("body")).alias("text"),
        F.col("report_date").alias("day"),
    )


# Reference SQL (DuckDB)

REPORT_FIGURES_SQL = f"""
WITH {USER_DAYS}, {FEED_DAILY},
mp AS (SELECT CAST(time AS DATE) AS day, count(*) AS messages, count(DISTINCT user_id) AS senders FROM message_actions GROUP BY 1),
dates AS (SELECT DISTINCT day + 1 AS report_date FROM o),
u AS (SELECT user_id, min(time) AS t FROM feed_actions GROUP BY 1),
aud AS (SELECT report_date, count(*) FILTER (WHERE t <= CAST(report_date AS TIMESTAMP)) AS mau FROM dates, u GROUP BY 1),
back AS (SELECT unnest([1, 2, 7, 30]) AS k),
asked AS (SELECT report_date, k, CAST(report_date - CAST(k AS INTEGER) AS DATE) AS day FROM dates, back),
s AS (
    SELECT report_date, k, 'dau_both' AS metric, CAST(nullif(both_, 0) AS DOUBLE) AS v FROM asked LEFT JOIN o USING (day)
    UNION ALL SELECT report_date, k, 'dau_feed_only', nullif(feed_only, 0) FROM asked LEFT JOIN o USING (day)
    UNION ALL SELECT report_date, k, 'dau_messages_only', nullif(messages_only, 0) FROM asked LEFT JOIN o USING (day)
    UNION ALL SELECT report_date, k, 'messages_per_user', messages / senders FROM asked LEFT JOIN mp USING (day)
    UNION ALL SELECT report_date, k, 'views_per_user', views / dau FROM asked LEFT JOIN fd USING (day)
    UNION ALL SELECT report_date, k, 'likes_per_user', likes / dau FROM asked LEFT JOIN fd USING (day)
    UNION ALL SELECT report_date, k, 'stickiness', round_even(dau / nullif(mau, 0) * 100, 0) / 100
    FROM asked LEFT JOIN fd USING (day) LEFT JOIN aud USING (report_date)),
w AS (
    SELECT report_date, metric, max(v) FILTER (WHERE k = 1) AS v1, max(v) FILTER (WHERE k = 2) AS v2,
           max(v) FILTER (WHERE k = 7) AS v7, max(v) FILTER (WHERE k = 30) AS v30 FROM s GROUP BY 1, 2),
wk AS (
    SELECT report_date, coalesce(sum(messages) FILTER (WHERE day BETWEEN monday - 7 AND monday - 1), 0) AS w1,
           coalesce(sum(messages) FILTER (WHERE day BETWEEN monday - 14 AND monday - 8), 0) AS w2,
           coalesce(sum(messages) FILTER (WHERE day BETWEEN monday - 28 AND monday - 22), 0) AS w4
    FROM (SELECT report_date, CAST(date_trunc('week', report_date) AS DATE) AS monday FROM dates) LEFT JOIN mp ON true GROUP BY 1),
fig AS (
    SELECT report_date, metric, 'yesterday' AS figure, v1 AS value FROM w
    UNION ALL SELECT report_date, metric, 'week_ago', v7 FROM w
    UNION ALL SELECT report_date, metric, 'month_ago', v30 FROM w
    UNION ALL SELECT report_date, metric, 'dod', v1 / nullif(v2, 0) FROM w
    UNION ALL SELECT report_date, metric, 'wow', v1 / nullif(v7, 0) FROM w
    UNION ALL SELECT report_date, 'weekly_messages', 'week_ago', w1 FROM wk
    UNION ALL SELECT report_date, 'weekly_messages', 'month_ago', w4 FROM wk
    UNION ALL SELECT report_date, 'weekly_messages', 'wow', w1 / nullif(w2, 0) FROM wk)
SELECT report_date, metric, figure, round_even(value * 100, 0) / 100 AS value FROM fig
"""
