"""Small-result shaping: equal-width histograms, arg-max per group, frequency tables, wide pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import truncated_percent


def equal_width_histogram(
    df: DataFrame, value_col: str, group_col: str, groups: Sequence, bins: int
) -> DataFrame:
    """Counts of ``value_col`` per group in ``bins`` equal-width bins whose edges are shared by all groups.

    lo and hi are the smallest and largest value over all groups; bin k covers [lo + (k-1)w, lo + kw), the
    largest value falls in the last bin, and every value falls in bin 1 when lo = hi. Empty bins are rows with
    0 users. Returns ``group, bin, bin_lo, bin_hi, users``.
    """
    v = F.col(value_col)
    vals = df.where(v.isNotNull() & F.col(group_col).isin(*groups))
    rng = vals.select(F.struct(F.min(v).alias("lo"), F.max(v).alias("hi"))).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    raw = F.least(F.greatest(F.floor((v - lo) / width) + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when(v < lo + (raw - 1) * width, raw - 1)
        .when((raw < bins) & (v >= lo + raw * width), raw + 1)
        .otherwise(raw)
    )
    binned = vals.select(group_col, F.when(hi == lo, F.lit(1)).otherwise(fixed).cast("int").alias("bin"))
    counts = binned.groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("users"))
    spark = df.sparkSession
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(g) for g in groups])).alias(group_col)).select(
        group_col, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    grid = grid.withColumn(group_col, F.col(group_col).cast(df.schema[group_col].dataType))
    out = grid.join(counts, [group_col, "bin"], "left")
    return out.select(
        group_col,
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


def arg_max(df: DataFrame, keys: Sequence[str], label: str, value: str) -> DataFrame:
    """Per ``keys`` group, the ``label`` with the largest ``value`` (ties to the smallest label) and that value.
    One aggregation; the hash aggregate combines map-side, so a hot group never lands whole in one task."""
    best = F.min(F.struct((-F.col(value)).alias("_neg"), F.col(label).alias("_label")))
    return df.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b._label").alias(label), (-F.col("_b._neg")).alias(value)
    )


def frequency_table(df: DataFrame, cols: Sequence[str], count_name: str = "n") -> DataFrame:
    """Rows per distinct value of ``cols`` with an integer percent (truncated) and a flag on the largest.

    The grouped result is small (one row per distinct value), so its total and maximum come from a window
    over that result."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    everything = Window.partitionBy()
    return counts.select(
        *cols,
        count_name,
        truncated_percent(F.col(count_name), F.sum(count_name).over(everything)).alias("percent"),
        (F.col(count_name) == F.max(count_name).over(everything)).alias("is_largest"),
    )


def wide_by_period(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str, periods: Sequence[int], prefix: str
) -> DataFrame:
    """Long (keys, period, value) to wide: one column ``<prefix><k>`` per period, NULL where absent. Duplicate
    rows of a cell are averaged."""
    cells = [F.avg(F.when(F.col(period_col) == F.lit(k), F.col(value_col))).alias(f"{prefix}{k}") for k in periods]
    return df.groupBy(*keys).agg(*cells)
