"""RFM segmentation: recency, frequency and monetary value per person, quintile scores and named segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import truncated_percent, whole_days
from pulseboard.operators.ranks import interpolated_quantiles
from pulseboard.plans.commerce import order_totals
from pulseboard.plans.common import as_date, purchases
from pulseboard.session import checkpoint_dir, use_utc
from pulseboard.sources.readers import read_table

PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2026, 1, 1)
PERIOD_DAYS = 365
QUINTILES = (0.2, 0.4, 0.6, 0.8)
MEASURES = ("recency", "frequency", "monetary")

# Segment of each (recency score, frequency score); the monetary score plays no part.
SEGMENTS = {
    (1, 1): "hibernating", (1, 2): "hibernating", (1, 3): "at risk", (1, 4): "at risk", (1, 5): "can't lose",
    (2, 1): "hibernating", (2, 2): "hibernating", (2, 3): "at risk", (2, 4): "at risk", (2, 5): "can't lose",
    (3, 1): "about to sleep", (3, 2): "about to sleep", (3, 3): "need attention",
    (3, 4): "loyal customers", (3, 5): "loyal customers",
    (4, 1): "promising", (4, 2): "potential loyalists", (4, 3): "potential loyalists",
    (4, 4): "loyal customers", (4, 5): "loyal customers",
    (5, 1): "new customers", (5, 2): "potential loyalists", (5, 3): "potential loyalists",
    (5, 4): "champions", (5, 5): "champions",
}


def period_purchases(
    orders: DataFrame, customers: DataFrame, items: DataFrame, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Person, time and total of every purchase in [start, end) that has items."""
    ts = F.col("order_purchase_timestamp")
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(end), dt.time())
    in_period = (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))
    totals = order_totals(items).select("order_id", "total")
    return purchases(orders, customers).where(in_period).join(totals, "order_id").select("customer_unique_id", ts, "total")


def rfm_metrics(bought: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Per person of ``period_purchases``: recency (whole days from the nearest purchase to now, floored), frequency
    and monetary over purchases since now - period_days, where now is the latest purchase plus one day. Reads its
    input twice, for now and for the persons, so callers store it first."""
    ts = F.col("order_purchase_timestamp")
    # One scalar subquery, attached once: every later reference reads the column.
    bought = bought.withColumn("_now", bought.select(F.max(ts) + F.expr("INTERVAL 1 DAY")).scalar())
    now = F.col("_now")
    recent = ts >= now - F.expr(f"INTERVAL {int(period_days)} DAYS")
    return bought.groupBy("customer_unique_id").agg(
        F.min(whole_days(ts, now)).cast("int").alias("recency"),
        F.count_if(recent).alias("frequency"),
        F.coalesce(F.sum(F.when(recent, F.col("total"))), F.lit(0)).cast("decimal(20,2)").alias("monetary"),
    )


def measures_long(rfm: DataFrame, *keys: str) -> DataFrame:
    """One row per person and measure: ``keys, measure, value``."""
    return rfm.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])
        ).alias("_m")
    ).select(*keys, "_m.measure", "_m.value")


def rfm_quintiles(rfm: DataFrame, probs=QUINTILES) -> DataFrame:
    """Exact linearly interpolated cut points per measure: ``measure, p, cut``."""
    return interpolated_quantiles(measures_long(rfm), "value", probs, by=["measure"])


def rfm_quintiles_approx(rfm: DataFrame, probs=QUINTILES, accuracy: int = 10000) -> DataFrame:
    """Cut points from Spark's mergeable quantile sketch; the rank error is at most n / accuracy."""
    q = measures_long(rfm).groupBy("measure").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("_cuts")
    )
    return q.select("measure", F.posexplode("_cuts").alias("_i", "cut")).select(
        "measure",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "cut",
    )


def rfm_scores(rfm: DataFrame, cuts: DataFrame) -> DataFrame:
    """Scores 1 to 5 against the cut points: with k the number of a measure's cut points strictly below the
    value, R = 5 - k and F = M = 1 + k. The cut points (4 per measure) travel as one scalar subquery."""
    arrays = cuts.agg(
        *[F.collect_list(F.when(F.col("measure") == m, F.col("cut"))).alias(m) for m in MEASURES]
    )
    return scored(rfm.withColumn("_cuts", arrays.select(F.struct(*MEASURES)).scalar()))


def scored(rows: DataFrame, *keys: str) -> DataFrame:
    """Persons with their scores, from measures and ``_cuts``: the cut points of each measure in an array."""

    def below(m):
        return F.size(F.filter(F.col("_cuts").getField(m), lambda c: c < F.col(m).cast("double")))

    scores = rows.select(
        *keys,
        "customer_unique_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(5) - below("recency")).cast("int").alias("r_score"),
        (F.lit(1) + below("frequency")).cast("int").alias("f_score"),
        (F.lit(1) + below("monetary")).cast("int").alias("m_score"),
    )
    return scores.withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))


def segment_of(r, f):
    expr = None
    for (rs, fs), name in SEGMENTS.items():
        cond = (r == F.lit(rs)) & (f == F.lit(fs))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select("customer_unique_id", "r_score", "f_score", segment_of(F.col("r_score"), F.col("f_score")).alias("segment"))


def rfm_score_distribution(scores: DataFrame) -> DataFrame:
    """Persons and truncated percent per R score, per F score and per full code."""
    dims = [("r", F.col("r_score").cast("string")), ("f", F.col("f_score").cast("string")), ("rfm", F.col("rfm_code"))]
    long = scores.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims])).alias("_d")
    ).select("_d.dimension", "_d.value")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "value", "customers", truncated_percent(F.col("customers"), total).alias("percent"))


def rfm_segment_distribution(segments: DataFrame) -> DataFrame:
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select("segment", "customers", truncated_percent(F.col("customers"), total).alias("percent"))


def rfm_segment_table(rfm: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per person: measures, scores, code and segment."""
    scores = rfm_scores(rfm, cuts)
    return scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score")))


def rfm_segment_bounds(table: DataFrame) -> DataFrame:
    """Per segment: persons and the smallest and largest recency, frequency and monetary value, which shows
    what each named segment means in days, purchases and money for the period at hand."""
    aggs = [F.count(F.lit(1)).alias("customers")]
    for m in MEASURES:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return table.groupBy("segment").agg(*aggs)


# Runners over a folder of tables


def _rfm(spark, d):
    use_utc(spark)
    checkpoint_dir(spark)
    exports = (read_table(spark, d, name) for name in ("shop_orders", "customers", "order_items"))
    return rfm_metrics(period_purchases(*exports).checkpoint())


def _rfm_saved(spark, d):
    """The per-person table, checkpointed to the shared checkpoint folder. Cut points and scores both read
    it (the cut points as a scalar subquery), so without this each would join the raw exports again."""
    checkpoint_dir(spark)
    return _rfm(spark, d).checkpoint()


def rfm_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir)


def rfm_quintiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_quintiles(_rfm_saved(spark, data_dir))


def rfm_quintiles_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_quintiles_approx(_rfm_saved(spark, data_dir))


def rfm_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = _rfm_saved(spark, data_dir)
    return rfm_scores(rfm, rfm_quintiles(rfm))


def rfm_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segments(rfm_scores_query(spark, data_dir))


def rfm_score_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_score_distribution(rfm_scores_query(spark, data_dir))


def rfm_segment_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segment_distribution(rfm_segments_query(spark, data_dir))


def rfm_segment_bounds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = _rfm_saved(spark, data_dir)
    return rfm_segment_bounds(rfm_segment_table(rfm, rfm_quintiles(rfm)))


# Reference SQL (DuckDB)

SEGMENT_CASE = "CASE " + " ".join(
    f"WHEN r_score = {r} AND f_score = {f} THEN '{name.replace(chr(39), chr(39) * 2)}'" for (r, f), name in SEGMENTS.items()
) + " END"

_RFM_BASE = f"""
WITH t AS (SELECT order_id, sum(price) AS total FROM order_items GROUP BY 1),
p AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp AS ts, t.total
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id JOIN t ON t.order_id = o.order_id
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp >= TIMESTAMP '{PERIOD_START} 00:00:00'
      AND o.order_purchase_timestamp < TIMESTAMP '{PERIOD_END} 00:00:00'),
a AS (SELECT max(ts) + INTERVAL 1 DAY AS now FROM p),
rfm AS (
    SELECT customer_unique_id,
           CAST(min(floor(epoch(a.now - ts) / 86400)) AS INTEGER) AS recency,
           CAST(count(*) FILTER (WHERE ts >= a.now - INTERVAL {PERIOD_DAYS} DAY) AS BIGINT) AS frequency,
           CAST(coalesce(sum(total) FILTER (WHERE ts >= a.now - INTERVAL {PERIOD_DAYS} DAY), 0) AS DECIMAL(20, 2)) AS monetary
    FROM p, a GROUP BY 1),
q AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS rq,
           quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fq,
           quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS mq FROM rfm),
s AS (
    SELECT rfm.*,
           CAST(5 - len(list_filter(q.rq, lambda c: c < recency)) AS INTEGER) AS r_score,
           CAST(1 + len(list_filter(q.fq, lambda c: c < frequency)) AS INTEGER) AS f_score,
           CAST(1 + len(list_filter(q.mq, lambda c: c < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score
    FROM rfm, q),
sc AS (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s),
seg AS (SELECT *, {SEGMENT_CASE} AS segment FROM sc)
"""

RFM_METRICS_SQL = _RFM_BASE + "SELECT * FROM rfm"

RFM_QUINTILES_SQL = _RFM_BASE + """
SELECT measure, p, cut FROM (
    SELECT 'recency' AS measure, unnest([0.2, 0.4, 0.6, 0.8]) AS p, unnest(rq) AS cut FROM q
    UNION ALL SELECT 'frequency', unnest([0.2, 0.4, 0.6, 0.8]), unnest(fq) FROM q
    UNION ALL SELECT 'monetary', unnest([0.2, 0.4, 0.6, 0.8]), unnest(mq) FROM q)
"""

RFM_SCORES_SQL = _RFM_BASE + """
SELECT customer_unique_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_code FROM sc
"""

RFM_SEGMENTS_SQL = _RFM_BASE + "SELECT customer_unique_id, r_score, f_score, segment FROM seg"

RFM_SCORE_DISTRIBUTION_SQL = _RFM_BASE + """
, d AS (
    SELECT 'r' AS dimension, CAST(r_score AS VARCHAR) AS value FROM sc
    UNION ALL SELECT 'f', CAST(f_score AS VARCHAR) FROM sc
    UNION ALL SELECT 'rfm', rfm_code FROM sc)
SELECT dimension, value, customers,
       CAST(floor(100 * customers / sum(customers) OVER (PARTITION BY dimension)) AS INTEGER) AS percent
FROM (SELECT dimension, value, CAST(count(*) AS BIGINT) AS customers FROM d GROUP BY 1, 2)
"""

RFM_SEGMENT_DISTRIBUTION_SQL = _RFM_BASE + """
SELECT segment, customers, CAST(floor(100 * customers / sum(customers) OVER ()) AS INTEGER) AS percent
FROM (SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM seg GROUP BY 1)
"""

RFM_SEGMENTATION_JOB_SQL = _RFM_BASE + """
SELECT customer_unique_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_code, segment FROM seg
"""

RFM_SEGMENT_BOUNDS_SQL = _RFM_BASE + """
SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       min(recency) AS min_recency, max(recency) AS max_recency,
       min(frequency) AS min_frequency, max(frequency) AS max_frequency,
       min(monetary) AS min_monetary, max(monetary) AS max_monetary
FROM seg GROUP BY 1
"""
