"""Anomaly alerts from closed buckets, with each metric's last buckets kept as streaming state.

Two streams follow one another. The first closes buckets (``buckets.start_closed_buckets``), the second checks what the first has
stored. The state of a metric is a few numbers: what its next bucket is compared with. It lives in the checkpoint beside the
progress of the stream, so a restart goes on with the bucket after the last one, and Spark's file sinks make every row
count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulseboard.functions.columns import ratio
from pulseboard.plans.monitoring import IQR_FACTOR, WINDOW_ROWS

CLOSED = "metric string, bucket_start timestamp_ntz, value double"
STATE = "last array<double>, ups array<double>, downs array<double>"
CHECKED = "metric string, bucket_start timestamp_ntz, value double, up double, down double, previous_value double"


def with_bands(closed: DataFrame, a: float = IQR_FACTOR, n: int = WINDOW_ROWS) -> DataFrame:
    """CHECKED for each closed bucket: its bands, and the metric's value in the bucket before.

    The raw bands lie ``a`` interquartile ranges outside the quartiles of the ``n`` buckets before; ``up`` and ``down`` are their
    means over this bucket and the ``n // 2`` before it. Buckets close in order of time, so every batch continues the last.
    """

    def follow(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, ups, downs = map(list, state.get) if state.exists else ([], [], [])
        rows = []
        for row in pd.concat(frames).sort_values("bucket_start").itertuples():
            if len(last) == n:
                low, high = np.percentile(last, [25, 75]).tolist()
                ups, downs = [*ups, high + a * (high - low)], [*downs, low - a * (high - low)]
            ups, downs = ups[-(n // 2 + 1) :], downs[-(n // 2 + 1) :]
            bands = (sum(ups) / len(ups), sum(downs) / len(downs)) if ups else (math.nan, math.nan)
            rows.append((key[0], row.bucket_start, row.value, *bands, last[-1] if last else math.nan))
            last = [*last, float(row.value)][-n:]
        state.update((last, ups, downs))
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in CHECKED.split(", ")])

    return closed.groupBy("metric").applyInPandasWithState(follow, CHECKED, STATE, "append", GroupStateTimeout.NoTimeout)


def with_texts(checked: DataFrame) -> DataFrame:
    """Add ``is_alert``, the change against the bucket before, and a text for alerts."""
    outside = F.coalesce((F.col("value") > F.col("up")) | (F.col("value") < F.col("down")), F.lit(False))
    rows = checked.withColumns({"is_alert": outside, "ratio": ratio("value", "previous_value")}).withColumn("change", F.col("ratio") - 1)
    change = F.coalesce(F.concat(F.format_number(F.col("change") * 100, 2), F.lit("%")), F.lit("no comparison"))
    text = F.format_string(
        "Metric %s at %s: %s outside [%s, %s], %s against the previous bucket",
        "metric",
        F.date_format("bucket_start", "yyyy-MM-dd HH:mm"),
        *[F.format_number(c, 2) for c in ("value", "down", "up")],
        change,
    )
    return rows.withColumn("message", F.when(F.col("is_alert"), text))


def start_checks(spark: SparkSession, closed_dir: str, path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Store every closed bucket with its bands once. The partition ``is_alert=true`` is the outbox: alerts with their texts."""
    closed = spark.readStream.schema(CLOSED).parquet(closed_dir)
    writer = with_texts(with_bands(closed)).writeStream.format("parquet").outputMode("append").partitionBy("is_alert")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published(spark: SparkSession, path: str) -> DataFrame:
    """All alerts so far."""
    columns = ("metric", "bucket_start", "value", "up", "down", "previous_value", "ratio", "change", "message")
    return spark.read.parquet(path).where("is_alert = 'true'").select(*columns)
