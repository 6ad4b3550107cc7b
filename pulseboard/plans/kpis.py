"""Daily KPI reports of the feed and the messenger: activity, audience overlap, per-user rates, ISO weeks,
stickiness and period-over-period comparisons.

Each log is reduced once to user-days or day aggregates; the overlap of the two logs comes from one union
and one aggregate with two flags, never from joining raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_like, is_view, iso_week_monday, ratio, round_half_even
from pulseboard.plans.common import as_date, day_range, ts_lit, user_days
from pulseboard.session import checkpoint_dir, use_utc
from pulseboard.sources.readers import read_table

AS_OF = dt.date(2026, 12, 1)
REPORT_DAYS = 7
OFFSETS = (1, 2, 7, 30)
ROLLING_DAYS = 30
APPROX_LG_K = 16

DAILY_SERIES = (
    "dau_both",
    "dau_feed_only",
    "dau_messages_only",
    "messages_per_user",
    "views_per_user",
    "likes_per_user",
    "stickiness",
)


def feed_daily(feed: DataFrame) -> DataFrame:
    """Per day: distinct users (any action), view rows and like rows."""
    return feed.groupBy(F.to_date("time").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(is_view("action")).alias("views"),
        F.count_if(is_like("action")).alias("likes"),
    )


def daily_feed_kpis(feed: DataFrame, as_of=AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """DAU, views, likes and ctr for the ``days`` full days before ``as_of``; counts also in thousands, and
    a 'dd-MM' label."""
    as_of = as_date(as_of)
    recent = feed.where(day_range("time", as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)))
    daily = feed_daily(recent)
    return daily.select(
        "day",
        "dau",
        "views",
        "likes",
        ratio("likes", "views").alias("ctr"),
        (F.col("dau") / 1000.0).alias("dau_k"),
        (F.col("views") / 1000.0).alias("views_k"),
        (F.col("likes") / 1000.0).alias("likes_k"),
        F.date_format("day", "dd-MM").alias("label"),
    )


def yesterday_digest(kpis: DataFrame, as_of=AS_OF) -> DataFrame:
    """Yesterday's row, found by date, rounded for a text message (half to even)."""
    y = kpis.where(F.col("day") == F.lit(as_date(as_of) - dt.timedelta(days=1)))
    out = y.select(
        "day",
        round_half_even("dau_k", 1).alias("dau_k"),
        round_half_even("views_k", 0).alias("views_k"),
        round_half_even("likes_k", 0).alias("likes_k"),
        round_half_even("ctr", 3).alias("ctr"),
    )
    text = F.format_string(
        "Feed on %s: DAU %sk, views %sk, likes %sk, CTR %s",
        F.date_format("day", "dd/MM/yyyy"),
        F.col("dau_k").cast("string"),
        F.col("views_k").cast("long").cast("string"),
        F.col("likes_k").cast("long").cast("string"),
        F.coalesce(F.col("ctr").cast("string"), F.lit("n/a")),
    )
    return out.withColumn("message", text)


def activity_flags(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per (day, user_id) active in either log: whether they used the feed and whether they sent a message.
    Receivers do not count as active."""
    f = feed.select(F.to_date("time").alias("day"), "user_id", F.lit(True).alias("f"), F.lit(False).alias("m"))
    m = messages.select(F.to_date("time").alias("day"), "user_id", F.lit(False).alias("f"), F.lit(True).alias("m"))
    return f.unionByName(m).groupBy("day", "user_id").agg(F.max("f").alias("in_feed"), F.max("m").alias("in_messages"))


def audience_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: users in both logs, feed only and messages only."""
    flags = activity_flags(feed, messages)
    f, m = F.col("in_feed"), F.col("in_messages")
    return flags.groupBy("day").agg(
        F.count_if(f & m).alias("both"), F.count_if(f & ~m).alias("feed_only"), F.count_if(m & ~f).alias("messages_only")
    )


def _overlap_part(overlap: DataFrame, col: str) -> DataFrame:
    return overlap.where(F.col(col) > 0).select("day", F.col(col).alias("users"))


def dau_both_services(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return _overlap_part(audience_overlap(feed, messages), "both")


def dau_feed_only(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return _overlap_part(audience_overlap(feed, messages), "feed_only")


def dau_messages_only(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return _overlap_part(audience_overlap(feed, messages), "messages_only")


def messages_per_user(messages: DataFrame) -> DataFrame:
    daily = messages.groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("senders")
    )
    return daily.withColumn("per_user", ratio("messages", "senders"))


def views_per_user(feed: DataFrame) -> DataFrame:
    d = feed_daily(feed)
    return d.select("day", "views", F.col("dau").alias("users"), ratio("views", "dau").alias("per_user"))


def likes_per_user(feed: DataFrame) -> DataFrame:
    d = feed_daily(feed)
    return d.select("day", "likes", F.col("dau").alias("users"), ratio("likes", "dau").alias("per_user"))


def weekly_messages(messages: DataFrame) -> DataFrame:
    """Message rows per ISO week, keyed by ISO year and week so years never merge."""
    return _weeks(messages.groupBy(iso_week_monday(F.to_date("time")).alias("week_start")).agg(F.count(F.lit(1)).alias("messages")))


def weekly_messages_of_days(user_days: DataFrame) -> DataFrame:
    """As ``weekly_messages``, summed from ``app_user_days``."""
    sent = user_days.where(F.col("messages") > 0)
    return _weeks(sent.groupBy(iso_week_monday("day").alias("week_start")).agg(F.sum("messages").alias("messages")))


def _weeks(weeks: DataFrame) -> DataFrame:
    # The Thursday of an ISO week lies in its ISO year.
    year = F.year(F.date_add("week_start", 3)).alias("iso_year")
    return weeks.select(year, F.weekofyear("week_start").alias("iso_week"), "week_start", "messages")


def stickiness(feed: DataFrame, as_of=AS_OF) -> DataFrame:
    """DAU over the distinct users seen at or before ``as_of`` 00:00 (one number for all days), 2 decimals.

    One scan reduces the log to user-days. An aggregate per user over those gives their active days (bounded by the
    calendar) and whether they were seen by the cut-off; each user then contributes a row per active day and one marker
    row, and one aggregate per day counts both. The total sits on the marker row and reaches every day
    through a window over the per-day table (one row per day)."""
    cutoff = ts_lit(dt.datetime.combine(as_date(as_of), dt.time()))
    users = user_days(feed).groupBy("user_id").agg(
        F.collect_list("day").alias("_days"), (F.min("time") <= cutoff).alias("_seen")
    )
    marks = F.concat(
        F.transform("_days", lambda d: F.struct(d.alias("day"), F.lit(1).alias("n"))),
        F.array(F.struct(F.lit(None).cast("date").alias("day"), F.col("_seen").cast("int").alias("n"))),
    )
    per_day = users.select(F.explode(marks).alias("_m")).groupBy("_m.day").agg(F.sum("_m.n").cast("long").alias("n"))
    mau = F.max(F.when(F.col("day").isNull(), F.col("n"))).over(Window.partitionBy())
    daily = per_day.select("day", F.col("n").alias("dau"), mau.alias("mau")).where(F.col("day").isNotNull())
    return daily.select("day", "dau", "mau", round_half_even(ratio("dau", "mau"), 2).alias("stickiness"))


def stickiness_rolling_30d(feed: DataFrame, window_days: int = ROLLING_DAYS) -> DataFrame:
    """DAU over the users active on any of the ``window_days`` days ending that day.

    A distinct count over a sliding window, done without listing users per day. The log is reduced to user-days,
    then one aggregate per user collects their sorted active days (bounded by the calendar). Each active day then adds
    +1 from the first report day it newly covers (after the previous active day's coverage ends), -1 when its
    coverage ends, and 1 to that day's DAU; one aggregate per day and a running sum over the calendar (one
    row per day) give the window's distinct users. One scan of the log."""
    days = user_days(feed).groupBy("user_id").agg(F.array_sort(F.collect_list("day")).alias("_d"))

    def marks(i):
        d = F.col("_d")[i]
        start = F.when(i == 0, d).otherwise(F.greatest(d, F.date_add(F.col("_d")[i - 1], window_days)))
        return F.array(
            F.struct(start.alias("day"), F.lit(1).alias("x"), F.lit(0).alias("u")),
            F.struct(F.date_add(d, window_days).alias("day"), F.lit(-1).alias("x"), F.lit(0).alias("u")),
            F.struct(d.alias("day"), F.lit(0).alias("x"), F.lit(1).alias("u")),
        )

    events = days.select(
        F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_d") - 1), marks))).alias("_e")
    ).select("_e.day", "_e.x", "_e.u")
    per_day = events.groupBy("day").agg(F.sum("x").alias("_delta"), F.sum("u").cast("long").alias("dau"))
    # One row per calendar day of the log: the running sum is over the calendar, not over users.
    covered = per_day.select("day", "dau", F.sum("_delta").over(Window.orderBy("day")).cast("long").alias("mau"))
    return covered.where(F.col("dau") > 0).select(
        "day", "dau", "mau", round_half_even(ratio("dau", "mau"), 2).alias("stickiness")
    )


def activity_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """What each row of both logs adds to its user's day; receivers don't count as active. Works on streams too."""
    no = F.lit(0).cast("long")
    f = feed.select(
        "user_id",
        F.to_date("time").alias("day"),
        F.lit(1).cast("long").alias("feed_rows"),
        F.coalesce(is_view("action").cast("long"), no).alias("views"),
        F.coalesce(is_like("action").cast("long"), no).alias("likes"),
        no.alias("messages"),
        F.col("time").alias("first_feed_time"),
    )
    m = messages.select(
        "user_id",
        F.to_date("time").alias("day"),
        *[no.alias(c) for c in ("feed_rows", "views", "likes")],
        F.lit(1).cast("long").alias("messages"),
        F.lit(None).cast(feed.schema["time"].dataType).alias("first_feed_time"),
    )
    return f.unionByName(m)


def summed_activity(rows: DataFrame) -> DataFrame:
    """One row per user and day of ``activity_rows`` or of parts summed before."""
    counts = [F.sum(c).alias(c) for c in ("feed_rows", "views", "likes", "messages")]
    return rows.groupBy("user_id", "day").agg(*counts, F.min("first_feed_time").alias("first_feed_time"))


def app_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per (user_id, day) active in either log: rows, views and likes in the feed, messages sent, and their earliest feed
    time. One union and one aggregate (combined map-side) over both logs; every daily app series is derived from it."""
    return summed_activity(activity_rows(feed, messages))


def daily_activity(user_days: DataFrame) -> DataFrame:
    """Per day, the counts that all daily app series are made of."""
    f, m = F.col("feed_rows") > 0, F.col("messages") > 0
    return user_days.groupBy("day").agg(
        F.count_if(f & m).alias("both"),
        F.count_if(f & ~m).alias("feed_only"),
        F.count_if(m & ~f).alias("messages_only"),
        F.count_if(f).alias("dau"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("messages").alias("messages"),
        F.count_if(m).alias("senders"),
    )


def series_values(audience: Column | str) -> dict[str, Column]:
    """Each daily series as a column over ``daily_activity``, NULL on days where it has no value. ``audience`` is the number
    of feed users seen so far, which stickiness divides by."""
    counts = {"dau_both": "both", "dau_feed_only": "feed_only", "dau_messages_only": "messages_only"}
    rates = {"messages_per_user": ("messages", "senders"), "views_per_user": ("views", "dau"), "likes_per_user": ("likes", "dau")}
    values = {name: F.when(F.col(c) > 0, F.col(c).cast("double")) for name, c in counts.items()}
    values |= {name: ratio(*pair) for name, pair in rates.items()}
    return values | {"stickiness": F.when(F.col("dau") > 0, round_half_even(ratio("dau", audience), 2))}


def app_daily_series(user_days: DataFrame, as_of=AS_OF) -> DataFrame:
    """The seven daily app series as one long table ``metric, day, value``, all from one user-day table. A series has a row
    only for days where it is defined: overlap counts above 0, messages per sender on days with messages, feed rates on
    days with feed use."""
    cutoff = ts_lit(dt.datetime.combine(as_date(as_of), dt.time()))
    mau = user_days.where(F.col("first_feed_time") <= cutoff).select(F.count_distinct("user_id")).scalar()
    values = series_values(F.col("_mau"))
    cells = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in values.items()])
    rows = daily_activity(user_days).withColumn("_mau", mau).select("day", F.col("dau").alias("_dau"), F.explode(cells).alias("_c"))
    # Without any user by ``as_of``, stickiness has days but no value.
    defined = F.col("_c.value").isNotNull() | ((F.col("_c.metric") == "stickiness") & (F.col("_dau") > 0))
    return rows.where(defined).select("_c.metric", "day", "_c.value")


def period_over_period(series: DataFrame, as_of=AS_OF, offsets=OFFSETS) -> DataFrame:
    """Per metric: its values ``k`` days before ``as_of`` (looked up by date, NULL when missing), day over
    day (1 vs 2) and week over week (1 vs 7) as ratios rounded to 2 decimals. ``offsets`` may also be
    (1, 2, 8, 31); dod and wow use the first, second and third offsets."""
    as_of = as_date(as_of)
    names = [f"value_{k}" for k in offsets]
    cells = [
        F.max(F.when(F.col("day") == F.lit(as_of - dt.timedelta(days=k)), F.col("value"))).alias(n)
        for k, n in zip(offsets, names)
    ]
    wide = series.groupBy("metric").agg(*cells)
    return wide.select(
        "metric",
        *names,
        round_half_even(ratio(names[0], names[1]), 2).alias("dod"),
        round_half_even(ratio(names[0], names[2]), 2).alias("wow"),
    )


def week_over_week_messages(messages: DataFrame, as_of=AS_OF) -> DataFrame:
    """Messages in ISO weeks 1, 2 and 4 before as_of's week, and week 1 over week 2."""
    monday = as_date(as_of) - dt.timedelta(days=as_date(as_of).weekday())
    rows = messages.where(day_range("time", monday - dt.timedelta(days=28), monday - dt.timedelta(days=1)))
    return _week_over_week(rows.select(F.to_date("time").alias("day"), F.lit(1).alias("messages")), monday)


def week_over_week_of_days(user_days: DataFrame, as_of=AS_OF) -> DataFrame:
    """As ``week_over_week_messages``, summed from ``app_user_days``."""
    return _week_over_week(user_days, as_date(as_of) - dt.timedelta(days=as_date(as_of).weekday()))


def _week_over_week(sent: DataFrame, monday: dt.date) -> DataFrame:
    day = F.col("day")

    def in_week(k):
        first = monday - dt.timedelta(days=7 * k)
        here = (day >= F.lit(first)) & (day < F.lit(first + dt.timedelta(days=7)))
        return F.coalesce(F.sum(F.when(here, F.col("messages"))), F.lit(0)).cast("long").alias(f"messages_w{k}")

    out = sent.agg(*[in_week(k) for k in (1, 2, 4)])
    return out.withColumn("wow", round_half_even(ratio("messages_w1", "messages_w2"), 2))


def daily_active_users_approx(feed: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Approximate distinct users per day from a mergeable HLL sketch (2^lg_k buckets, relative standard
    error about 1.04 / 2^(lg_k/2), 0.4% at 16). Small days stay exact in the sketch's list mode, and repeated
    rows of one user never add to the estimate. Daily sketches could be stored and merged into weeks."""
    sketches = feed.groupBy(F.to_date("time").alias("day")).agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"))
    return sketches.select("day", F.round(F.hll_sketch_estimate("_s")).cast("long").alias("dau_approx"))


# Runners over a folder of tables


def _feed(spark, d):
    use_utc(spark)
    return read_table(spark, d, "feed_actions")


def _msgs(spark, d):
    use_utc(spark)
    return read_table(spark, d, "message_actions")


def daily_feed_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_feed_kpis(_feed(spark, data_dir))


def yesterday_digest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return yesterday_digest(daily_feed_kpis_query(spark, data_dir))


def dau_both_services_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dau_both_services(_feed(spark, data_dir), _msgs(spark, data_dir))


def dau_feed_only_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dau_feed_only(_feed(spark, data_dir), _msgs(spark, data_dir))


def dau_messages_only_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dau_messages_only(_feed(spark, data_dir), _msgs(spark, data_dir))


def messages_per_user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages_per_user(_msgs(spark, data_dir))


def views_per_user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return views_per_user(_feed(spark, data_dir))


def likes_per_user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return likes_per_user(_feed(spark, data_dir))


def weekly_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_messages(_msgs(spark, data_dir))


def stickiness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stickiness(_feed(spark, data_dir))


def stickiness_rolling_30d_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stickiness_rolling_30d(_feed(spark, data_dir))


def period_over_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, messages = _feed(spark, data_dir), _msgs(spark, data_dir)
    checkpoint_dir(spark)
    # Both the daily aggregate and the stickiness denominator read the user-days: store them once.
    return period_over_period(app_daily_series(app_user_days(feed, messages).checkpoint()))


def week_over_week_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return week_over_week_messages(_msgs(spark, data_dir))


def daily_active_users_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_users_approx(_feed(spark, data_dir))


# Reference SQL (DuckDB)

_CLEAN = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

FEED_DAILY = f"""
fd AS (
    SELECT CAST(time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
           CAST(count(*) FILTER (WHERE {_CLEAN} = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE {_CLEAN} = 'like') AS BIGINT) AS likes
    FROM feed_actions GROUP BY 1)"""

DAILY_FEED_KPIS_SQL = f"""
WITH k AS (
    SELECT CAST(time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
           CAST(count(*) FILTER (WHERE {_CLEAN} = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE {_CLEAN} = 'like') AS BIGINT) AS likes
    FROM feed_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '{AS_OF - dt.timedelta(days=REPORT_DAYS)}' AND DATE '{AS_OF - dt.timedelta(days=1)}'
    GROUP BY 1)
SELECT day, dau, views, likes, likes / nullif(views, 0) AS ctr, dau / 1000 AS dau_k, views / 1000 AS views_k,
       likes / 1000 AS likes_k, strftime(day, '%d-%m') AS label
FROM k
"""

USER_DAYS = """
f AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions),
m AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM message_actions),
o AS (
    SELECT coalesce(f.day, m.day) AS day,
           CAST(count(*) FILTER (WHERE f.user_id IS NOT NULL AND m.user_id IS NOT NULL) AS BIGINT) AS both_,
           CAST(count(*) FILTER (WHERE m.user_id IS NULL) AS BIGINT) AS feed_only,
           CAST(count(*) FILTER (WHERE f.user_id IS NULL) AS BIGINT) AS messages_only
    FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id GROUP BY 1)"""

DAU_BOTH_SERVICES_SQL = f"WITH {USER_DAYS}\nSELECT day, both_ AS users FROM o WHERE both_ > 0"
DAU_FEED_ONLY_SQL = f"WITH {USER_DAYS}\nSELECT day, feed_only AS users FROM o WHERE feed_only > 0"
DAU_MESSAGES_ONLY_SQL = f"WITH {USER_DAYS}\nSELECT day, messages_only AS users FROM o WHERE messages_only > 0"

MESSAGES_PER_USER_SQL = """
SELECT day, messages, senders, messages / senders AS per_user FROM (
    SELECT CAST(time AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
           CAST(count(DISTINCT user_id) AS BIGINT) AS senders FROM message_actions GROUP BY 1)
"""

VIEWS_PER_USER_SQL = f"WITH {FEED_DAILY}\nSELECT day, views, dau AS users, views / dau AS per_user FROM fd"
LIKES_PER_USER_SQL = f"WITH {FEED_DAILY}\nSELECT day, likes, dau AS users, likes / dau AS per_user FROM fd"

WEEKLY_MESSAGES_SQL = """
SELECT CAST(isoyear(week_start) AS INTEGER) AS iso_year, CAST(weekofyear(week_start) AS INTEGER) AS iso_week,
       week_start, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT CAST(date_trunc('week', time) AS DATE) AS week_start FROM message_actions) GROUP BY week_start
"""

_STICKINESS = f"""
mau AS (SELECT count(DISTINCT user_id) AS mau FROM feed_actions WHERE time <= TIMESTAMP '{AS_OF} 00:00:00'),
st AS (
    SELECT day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau FROM (SELECT CAST(time AS DATE) AS day, user_id FROM feed_actions)
    GROUP BY 1)"""

STICKINESS_SQL = f"""
WITH {_STICKINESS}
SELECT day, dau, CAST(mau AS BIGINT) AS mau, round_even(dau / nullif(mau, 0) * 100, 0) / 100 AS stickiness FROM st, mau
"""

STICKINESS_ROLLING_30D_SQL = f"""
WITH ud AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions),
d AS (SELECT day, CAST(count(*) AS BIGINT) AS dau FROM ud GROUP BY 1),
w AS (
    SELECT d.day, CAST(count(DISTINCT ud.user_id) AS BIGINT) AS mau FROM d JOIN ud
    ON ud.day BETWEEN d.day - INTERVAL {ROLLING_DAYS - 1} DAY AND d.day GROUP BY 1)
SELECT d.day, dau, mau, round_even(dau / mau * 100, 0) / 100 AS stickiness FROM d JOIN w USING (day)
"""

_SERIES = f"""
WITH {USER_DAYS}, {FEED_DAILY}, {_STICKINESS},
mp AS (SELECT CAST(time AS DATE) AS day, count(*) / count(DISTINCT user_id) AS v FROM message_actions GROUP BY 1),
s AS (
    SELECT 'dau_both' AS metric, day, CAST(both_ AS DOUBLE) AS value FROM o WHERE both_ > 0
    UNION ALL SELECT 'dau_feed_only', day, feed_only FROM o WHERE feed_only > 0
    UNION ALL SELECT 'dau_messages_only', day, messages_only FROM o WHERE messages_only > 0
    UNION ALL SELECT 'messages_per_user', day, v FROM mp
    UNION ALL SELECT 'views_per_user', day, views / dau FROM fd
    UNION ALL SELECT 'likes_per_user', day, likes / dau FROM fd
    UNION ALL SELECT 'stickiness', day, round_even(dau / nullif(mau, 0) * 100, 0) / 100 FROM st, mau)
"""

PERIOD_OVER_PERIOD_SQL = _SERIES + """
, w AS (SELECT metric, """ + ", ".join(
    f"max(CASE WHEN day = DATE '{AS_OF - dt.timedelta(days=k)}' THEN value END) AS value_{k}" for k in OFFSETS
) + """ FROM s GROUP BY 1)
SELECT metric, value_1, value_2, value_7, value_30,
       round_even(value_1 / nullif(value_2, 0) * 100, 0) / 100 AS dod,
       round_even(value_1 / nullif(value_7, 0) * 100, 0) / 100 AS wow
FROM w
"""

APP_REPORT_JOB_SQL = _SERIES + """
SELECT metric, day AS period_start, value FROM s
UNION ALL
SELECT 'weekly_messages', CAST(date_trunc('week', time) AS DATE), CAST(count(*) AS DOUBLE) FROM message_actions GROUP BY 2
"""

_MONDAY = AS_OF - dt.timedelta(days=AS_OF.weekday())

WEEK_OVER_WEEK_MESSAGES_SQL = f"""
WITH w AS (
    SELECT CAST(count(*) FILTER (WHERE CAST(time AS DATE) >= DATE '{_MONDAY - dt.timedelta(days=7)}' AND CAST(time AS DATE) < DATE '{_MONDAY}') AS BIGINT) AS messages_w1,
           CAST(count(*) FILTER (WHERE CAST(time AS DATE) >= DATE '{_MONDAY - dt.timedelta(days=14)}' AND CAST(time AS DATE) < DATE '{_MONDAY - dt.timedelta(days=7)}') AS BIGINT) AS messages_w2,
           CAST(count(*) FILTER (WHERE CAST(time AS DATE) >= DATE '{_MONDAY - dt.timedelta(days=28)}' AND CAST(time AS DATE) < DATE '{_MONDAY - dt.timedelta(days=21)}') AS BIGINT) AS messages_w4
    FROM message_actions)
SELECT messages_w1, messages_w2, messages_w4, round_even(messages_w1 / nullif(messages_w2, 0) * 100, 0) / 100 AS wow FROM w
"""

