"""Distributed prefix sums and exact order statistics.

A window ordered over a whole table without a partition key runs in one task. These operators instead sort the rows into
ranges, sum within each range in parallel, and add the running total of the earlier ranges (a table with one row per range
and group). The result is exact wherever the ranges are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_dir


def numbered(df: DataFrame, by: str, order_cols: Sequence[str]) -> DataFrame:
    """Add ``slot``, the position of each row within its ``by`` group in ``order_cols`` order from 0, and ``size``, the group's rows.

    ``by`` is never null. The rows are sorted into as many ranges as there are shuffle partitions and stored; a table with
    one row per range and group then gives each range the number of rows before it. So a group with most of the rows, or
    many equal rows, is spread over many tasks. Equal rows take any order among themselves.
    """
    checkpoint_dir(df.sparkSession)
    # The row's place in the input tells equal rows apart, so that the cut between two ranges can fall among them.
    keys = [by, *order_cols, "_row"]
    ranged = df.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = ranged.drop("_row").withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint()
    parts = placed.groupBy(by, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    starts = parts.select(by, "_range", shift.alias("_shift"), F.sum("_n").over(group).alias("size"))
    return placed.join(starts, [by, "_range"]).withColumn("slot", F.col("_at") + F.col("_shift")).drop("_range", "_at", "_shift")


def prefix_sums(
    df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str], by: Sequence[str] = (), small: bool = False
) -> DataFrame:
    """Add ``<c>_before`` for each ``c`` in ``sum_cols``: the sum of ``c`` over rows strictly earlier in
    ``order_cols`` order within the same ``by`` group. Rows must be unique on ``by + order_cols``.

    The rows are sorted into ranges once and stored. Spark makes as many ranges as their bytes ask for, up to the number of
    shuffle partitions. ``small`` is for groups of a few rows, such as one per calendar day: each is one window.
    """
    by, order = list(by), [F.col(c) for c in order_cols]

    def sums_before(rows: DataFrame, group: Sequence[str], names: dict[str, str], order: Sequence[Column]) -> list[Column]:
        earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for c, name in names.items()]

    if small:
        return df.select(*df.columns, *sums_before(df, by, {c: f"{c}_before" for c in sum_cols}, order))
    checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(*by, *order_cols).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = [*by, "_range"]
    within = placed.select(*placed.columns, *sums_before(placed, group, {c: f"_in_{c}" for c in sum_cols}, order))
    totals = placed.groupBy(*group).agg(*[F.sum(c).alias(c) for c in sum_cols])
    offsets = totals.select(*group, *sums_before(totals, by, {c: f"_off_{c}" for c in sum_cols}, [F.col("_range")]))
    joined = within.join(offsets, group)
    return joined.select(*df.columns, *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"{c}_before") for c in sum_cols])


def value_counts_with_ranks(
    df: DataFrame, value: str, by: Sequence[str] = (), small: bool = False
) -> DataFrame:
    """Distinct non-null values per group with ``_c`` (multiplicity), ``_c_before`` (values strictly smaller)
    and ``_n`` (group size). Map-side aggregation collapses repeats before any shuffle."""
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, [value], ["_c"], by, small)
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    if by:
        return ranked.join(sizes, by)
    return ranked.withColumn("_n", sizes.select("_n").scalar())


def _value_at(pos: Column, value: str) -> Column:
    """Aggregate picking the value whose run of sorted positions holds 0-based position ``pos``."""
    hit = (F.col("_c_before") <= pos) & (pos < F.col("_c_before") + F.col("_c"))
    return F.max(F.when(hit, F.col(value)))


def order_statistics(
    df: DataFrame,
    value: str,
    positions: dict[str, "callable"],
    by: Sequence[str] = (),
    small: bool = False,
) -> DataFrame:
    """Exact order statistics per group. ``positions`` maps an output name to a function from the group
    size column ``n`` to a 0-based position. Returns ``by..., n, <names>``; groups without values are absent."""
    ranked = value_counts_with_ranks(df, value, by, small)
    n = F.col("_n")
    aggs = [_value_at(fn(n), value).alias(name) for name, fn in positions.items()]
    return ranked.groupBy(*by).agg(F.first("_n").alias("n"), *aggs)


def interpolated_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), small: bool = False
) -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1) between sorted neighbours), one row per group and p:
    ``by..., p, cut``."""
    positions = {}
    for i, p in enumerate(probs):
        positions[f"_lo{i}"] = lambda n, p=p: F.floor(F.lit(p) * (n - 1))
        positions[f"_hi{i}"] = lambda n, p=p: F.ceil(F.lit(p) * (n - 1))
    stats = order_statistics(df, value, positions, by, small)
    rows = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.col(f"_lo{i}").cast("double")
        hi = F.col(f"_hi{i}").cast("double")
        cut = lo + (pos - F.floor(pos)) * (hi - lo)
        rows.append(F.struct(F.lit(float(p)).alias("p"), cut.alias("cut")))
    return stats.select(*by, F.explode(F.array(*rows)).alias("_q")).select(*by, "_q.p", "_q.cut")


def nearest_rank_quantile(p: float):
    """Position min(floor(p*n), n-1): the element at that 0-based position of the sorted values."""
    return lambda n: F.least(F.floor(F.lit(p) * n), n - 1)
