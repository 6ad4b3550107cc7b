"""Streaming bucket metrics and closed-bucket alerts.

Event time is the logs' zone-less ``time``; watermarks need a zoned timestamp, so the stream carries
``time`` cast under a UTC session (the round trip is exact there). Progress lives in the checkpoint; sinks
are idempotent per micro-batch, so a restart that replays the last batch rewrites it instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.columns import is_like, is_view
from pulseboard.plans.monitoring import FEED_METRICS, MESSAGE_METRICS, IQR_FACTOR, WINDOW_ROWS, replay_alerts
from pulseboard.session import use_utc
from pulseboard.sources import schemas

LATENESS = "1 day"
BUCKET = "15 minutes"
USER_KEYS = ["bucket_start", "user_id"]
# Micro-batches after which the metrics table is written together.
ERA_BATCHES = 100


def read_log_stream(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files read as a stream with a declared schema, files in arrival order."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _event_time(stream: DataFrame, lateness: str) -> DataFrame:
    return stream.withColumn("_event_time", F.col("time").cast("timestamp")).withWatermark("_event_time", lateness)


def feed_bucket_users(feed: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Views and likes per 15-minute window (``_w``) and user. The state holds one small row for each, so a batch rewrites
    only the users that it brings, however many a bucket has. The watermark drops a bucket's state once it is ``lateness``
    behind."""
    ev = _event_time(feed, lateness)
    return ev.groupBy(F.window("_event_time", BUCKET).alias("_w"), "user_id").agg(
        F.count_if(is_view("action")).alias("views"), F.count_if(is_like("action")).alias("likes")
    )


def message_bucket_users(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """As ``feed_bucket_users``, for senders and messages."""
    ev = _event_time(messages, lateness)
    return ev.groupBy(F.window("_event_time", BUCKET).alias("_w"), "user_id").agg(F.count(F.lit(1)).alias("messages"))


def _bucket_start() -> Column:
    return F.col("_w.start").cast("timestamp_ntz").alias("bucket_start")


def feed_bucket_stream(feed: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Feed metrics per bucket and user, for an update-mode sink; ``bucket_table`` adds the users."""
    return feed_bucket_users(feed, lateness).select(_bucket_start(), "user_id", *FEED_METRICS[1:])


def message_bucket_stream(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    return message_bucket_users(messages, lateness).select(_bucket_start(), "user_id", *MESSAGE_METRICS[1:])


def summed_users(users: DataFrame, key: str, metrics: tuple[str, ...]) -> DataFrame:
    """All metrics of a log per ``key``: the first one counts the users, the others are sums over them."""
    return users.groupBy(key).agg(F.count("user_id").alias(metrics[0]), *[F.sum(m).alias(m) for m in metrics[1:]])


def _batch_writer(table_dir: str, keys: list[str], era_batches: int) -> Callable[[DataFrame, int], None]:
    """Each micro-batch goes to its own ``era=E/batch_id=N`` folder, overwritten on a replay of that batch. The first
    batch of an era also takes over the current rows of the era before, so that readers need the latest era only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        era = batch_id // era_batches
        if era and batch_id % era_batches == 0:
            before = _latest(batch.sparkSession.read.parquet(f"{table_dir}/era={era - 1}"), keys)
            batch = before.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        batch.write.mode("overwrite").parquet(f"{table_dir}/era={era}/batch_id={batch_id}")

    return write


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch."""
    cols = [c for c in rows.columns if c not in (*keys, "era", "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert_table(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The current rows of an upsert log, from its latest era."""
    rows = spark.read.parquet(table_dir)
    return _latest(rows.where(F.col("era") == rows.select(F.max("era")).scalar()), keys)


def bucket_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current bucket metrics of a ``start_bucket_metrics`` table: the latest row of each (bucket, user), summed."""
    users = upsert_table(spark, table_dir, USER_KEYS)
    return summed_users(users, "bucket_start", FEED_METRICS if "views" in users.columns else MESSAGE_METRICS)


def start_bucket_metrics(
    buckets: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, era_batches: int = ERA_BATCHES
) -> StreamingQuery:
    """Keep bucket rows up to date: update mode emits changed buckets, the sink logs them per batch and compacts the
    log every ``era_batches`` batches. The number must stay the same for the life of a table."""
    writer = (
        buckets.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(table_dir, USER_KEYS, era_batches))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def closed_bucket_stream(feed: DataFrame, messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Both logs' metrics as ``metric, bucket_start, value`` rows, emitted once per bucket after the
    watermark closes it (append mode). The users of a bucket close together; a second windowed
    aggregate, chained on the first, adds them up."""

    def closed(users: DataFrame, metrics) -> DataFrame:
        whole = summed_users(users, "_w", metrics)
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return whole.select(_bucket_start(), F.explode(cells).alias("_m"))

    f = closed(feed_bucket_users(feed, lateness), FEED_METRICS)
    m = closed(message_bucket_users(messages, lateness), MESSAGE_METRICS)
    return f.unionByName(m).select("_m.metric", "bucket_start", "_m.value")


def start_closed_buckets(
    closed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Closed buckets to a Parquet file sink, whose commit log gives exactly-once output."""
    writer = closed.writeStream.outputMode("append").format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _alert_writer(recent_dir: str, decisions_dir: str, outbox_dir: str, a: float, n: int):
    newest = Window.partitionBy("metric").orderBy(F.desc("bucket_start"))
    in_order = Window.partitionBy("metric").orderBy("bucket_start")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Buckets close in time order, so a batch needs its own rows and the last ones before it. Two folders take turns:
        # a replayed batch still finds what the batch before it left.
        spark, turn = batch.sparkSession, f"{recent_dir}/turn={batch_id % 2}"
        series = batch.withColumn("fresh", F.lit(True))
        if batch_id:
            before = spark.read.parquet(f"{recent_dir}/turn={(batch_id - 1) % 2}")
            last = before.withColumn("_nth", F.row_number().over(newest)).where(F.col("_nth") <= n + n // 2).drop("_nth")
            series = series.unionByName(last.withColumn("fresh", F.lit(False)))
        series.write.mode("overwrite").parquet(turn)
        series = spark.read.parquet(turn)
        previous = series.withColumn("previous", F.lag("value").over(in_order)).where("fresh")
        decided = replay_alerts(series.drop("fresh"), a, n).join(
            previous.select("metric", "bucket_start", "previous"), ["metric", "bucket_start"]
        )
        decisions = f"{decisions_dir}/batch_id={batch_id}"
        decided.write.mode("overwrite").parquet(decisions)
        texts = spark.read.parquet(decisions).where(F.col("is_alert")).select(
            F.lit("alert").alias("kind"),
            F.col("metric").alias("subject"),
            F.format_string(
                "Metric %s at %s: %.2f outside [%.2f, %.2f], previous bucket %s",
                "metric",
                F.date_format("bucket_start", "yyyy-MM-dd HH:mm"),
                "value",
                "down",
                "up",
                F.coalesce(F.format_string("%.2f", "previous"), F.lit("n/a")),
            ).alias("text"),
        )
        texts.write.mode("overwrite").parquet(f"{outbox_dir}/batch_id={batch_id}")

    return handle


def start_stream_alerts(
    closed: DataFrame,
    recent_dir: str,
    decisions_dir: str,
    outbox_dir: str,
    checkpoint_dir: str,
    a: float = IQR_FACTOR,
    n: int = WINDOW_ROWS,
    available_now: bool = True,
) -> StreamingQuery:
    """Check every newly closed bucket against the previous closed ones (bands from the ``n`` previous rows, trailing mean
    of four), and publish alerts once. ``recent_dir`` keeps only the rows that the next batch needs."""
    writer = closed.writeStream.outputMode("append").foreachBatch(_alert_writer(recent_dir, decisions_dir, outbox_dir, a, n)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_partitioned_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows written by the batches of an append-once sink."""
    return spark.read.parquet(table_dir).drop("batch_id")


FEED_SCHEMA = schemas.FEED_ACTIONS
MESSAGE_SCHEMA = schemas.MESSAGE_ACTIONS
