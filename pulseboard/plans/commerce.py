"""Shop analytics: key profiling, purchase frequency, undelivered orders, weekday preference, order totals.

A purchase is an order with status exactly 'delivered'; a person is a customer_unique_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.columns import days_in_month, ratio, round_half_even, weekday_name
from pulseboard.operators.tables import arg_max, frequency_table
from pulseboard.plans.common import purchases
from pulseboard.session import use_utc
from pulseboard.sources.readers import read_table

UNDELIVERED_REASONS = ("canceled", "unavailable")


def table_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, distinct non-null values and values on more than one row, for several columns
    of one table in one scan. The rows are reshaped to (column, value) pairs, counted per value with a
    map-side combined aggregate (a value on a third of all rows is one partial row per task) and summarised
    per column; every column gets a row, with zeros for an empty table."""
    types = {df.schema[c].dataType for c in columns}
    same_type = len(types) == 1

    def value(c):
        return F.col(c) if same_type else F.col(c).cast("string")

    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), value(c).alias("_v")) for c in columns])).alias("_k")
    ).select("_k.key_column", "_k._v")
    per_value = pairs.groupBy("key_column", "_v").agg(F.count(F.lit(1)).alias("_n"))
    key = F.col("_v")
    kc, key, n = F.col("key_column"), F.col("_v"), F.col("_n")

    def summary(c):
        mine = kc == F.lit(c)
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("key_column"),
            F.coalesce(F.sum(F.when(mine, n)), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(mine & key.isNull(), n)), F.lit(0)).cast("long").alias("n_null"),
            F.count_if(mine & key.isNotNull()).alias("n_distinct"),
            F.count_if(mine & key.isNotNull() & (n > 1)).alias("n_repeated"),
        )

    # A global aggregate always yields its one row, so an empty table still reports zeros for every column.
    stats = per_value.agg(F.array(*[summary(c) for c in columns]).alias("_s"))
    return stats.select(F.explode("_s").alias("_p")).select("_p.*")


def key_profile(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Profiles of the key columns of the three exports, one row per column; one scan per table."""
    parts = [
        table_profile(orders, "shop_orders", ["order_id", "customer_id"]),
        table_profile(customers, "customers", ["customer_id", "customer_unique_id"]),
        table_profile(items, "order_items", ["order_id", "product_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(customers: DataFrame, key: str = "customer_unique_id") -> DataFrame:
    """Non-null keys on more than one row with their row count, most frequent first."""
    counts = customers.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1).orderBy(F.col("n_rows").desc(), F.col(key).asc())


def purchases_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person with a purchase: purchase rows and distinct purchased orders."""
    return purchases(orders, customers).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"), F.count_distinct("order_id").alias("orders")
    )


def one_time_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of persons with exactly one purchase over all time."""
    per_person = purchases_per_person(orders, customers)
    return per_person.agg(F.count_if(F.col("purchase_rows") == 1).alias("n_persons"))


def undelivered_orders_monthly(orders: DataFrame, reasons=UNDELIVERED_REASONS) -> DataFrame:
    """Per undelivered reason: total orders, months with at least one, and the rounded mean per such month
    (ties to even). Months without the reason do not count."""
    ts = F.col("order_purchase_timestamp")
    monthly = (
        orders.where(F.col("order_status").isin(*reasons))
        .groupBy("order_status", F.year(ts).alias("y"), F.month(ts).alias("m"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_reason = monthly.groupBy("order_status").agg(
        F.sum("_n").cast("long").alias("total_orders"), F.count(F.lit(1)).alias("active_months")
    )
    return per_reason.withColumn(
        "mean_per_month", F.rint(F.col("total_orders") / F.col("active_months")).cast("long")
    )


def best_weekday_per_product(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product, the weekday with the most item rows (orders of every status) and that count; ties go to
    the alphabetically first weekday name."""
    o = orders.select("order_id", weekday_name("order_purchase_timestamp").alias("weekday"))
    rows = items.select("order_id", "product_id").join(o, "order_id")
    counts = rows.groupBy("product_id", "weekday").agg(F.count(F.lit(1)).alias("n_items"))
    return arg_max(counts, ["product_id"], "weekday", "n_items")


def weekly_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person and purchase month: purchases and purchases per week, purchases / (days in month / 7),
    rounded to 2 decimals with ties to even."""
    p = purchases(orders, customers).select(
        "customer_unique_id", F.trunc("order_purchase_timestamp", "month").alias("month")
    )
    counts = p.groupBy("customer_unique_id", "month").agg(F.count(F.lit(1)).alias("purchases"))
    per_week = F.col("purchases") / (days_in_month("month") / F.lit(7.0))
    return counts.withColumn("per_week", round_half_even(per_week, 2))


def repeat_buyer_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, buyers with more than one distinct purchased order, and their share."""
    per_person = purchases_per_person(orders, customers)
    out = per_person.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers")
    )
    return out.withColumn("share", ratio("repeat_buyers", "buyers"))


def orders_per_buyer_distribution(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers by their number of distinct purchased orders."""
    per_person = purchases_per_person(orders, customers)
    return per_person.groupBy(F.col("orders").cast("long").alias("purchases")).agg(
        F.count(F.lit(1)).alias("persons")
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Per order_id of the item export: item rows and the exact sum of price (freight excluded)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").cast("decimal(20,2)").alias("total")
    )


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per status (NULL is its own status) with a truncated percent and a flag on the largest."""
    return frequency_table(orders, ["order_status"], "orders")


# Runners over a folder of tables


def _orders(spark, d):
    use_utc(spark)
    return read_table(spark, d, "shop_orders")


def key_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_profile(_orders(spark, data_dir), read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "order_items"))


def duplicate_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(read_table(spark, data_dir, "customers"))


def one_time_buyers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_time_buyers(_orders(spark, data_dir), read_table(spark, data_dir, "customers"))


def undelivered_orders_monthly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return undelivered_orders_monthly(_orders(spark, data_dir))


def best_weekday_per_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_weekday_per_product(_orders(spark, data_dir), read_table(spark, data_dir, "order_items"))


def weekly_purchase_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_purchase_rate(_orders(spark, data_dir), read_table(spark, data_dir, "customers"))


def repeat_buyer_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_buyer_share(_orders(spark, data_dir), read_table(spark, data_dir, "customers"))


def orders_per_buyer_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_per_buyer_distribution(_orders(spark, data_dir), read_table(spark, data_dir, "customers"))


def order_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(read_table(spark, data_dir, "order_items"))


def order_status_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_distribution(_orders(spark, data_dir))


# Reference SQL (DuckDB)

_PURCHASES = """
WITH p AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered')
"""


def _profile_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS key_column,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
           CAST(coalesce(sum(CASE WHEN v IS NULL THEN n END), 0) AS BIGINT) AS n_null,
           CAST(count(v) AS BIGINT) AS n_distinct,
           CAST(count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS BIGINT) AS n_repeated
    FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)"""


KEY_PROFILE_SQL = "\nUNION ALL".join(
    _profile_sql(t, c)
    for t, c in [
        ("shop_orders", "order_id"),
        ("shop_orders", "customer_id"),
        ("customers", "customer_id"),
        ("customers", "customer_unique_id"),
        ("order_items", "order_id"),
        ("order_items", "product_id"),
    ]
)

DUPLICATE_KEYS_SQL = """
SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS n_rows FROM customers
WHERE customer_unique_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
ORDER BY n_rows DESC, customer_unique_id
"""

ONE_TIME_BUYERS_SQL = _PURCHASES + """
SELECT CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS n_persons
FROM (SELECT customer_unique_id, count(*) AS n FROM p GROUP BY 1)
"""

UNDELIVERED_ORDERS_MONTHLY_SQL = """
SELECT order_status, CAST(sum(n) AS BIGINT) AS total_orders, CAST(count(*) AS BIGINT) AS active_months,
       CAST(round_even(sum(n) / count(*), 0) AS BIGINT) AS mean_per_month
FROM (SELECT order_status, year(order_purchase_timestamp) y, month(order_purchase_timestamp) m, count(*) n
      FROM shop_orders WHERE order_status IN ('canceled', 'unavailable') GROUP BY 1, 2, 3)
GROUP BY 1
"""

BEST_WEEKDAY_PER_PRODUCT_SQL = """
WITH c AS (
    SELECT i.product_id, dayname(o.order_purchase_timestamp) AS weekday, CAST(count(*) AS BIGINT) AS n_items
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1, 2)
SELECT product_id, weekday, n_items FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_items DESC, weekday) AS rn FROM c)
WHERE rn = 1
"""

WEEKLY_PURCHASE_RATE_SQL = _PURCHASES + """
SELECT customer_unique_id, month, CAST(purchases AS BIGINT) AS purchases,
       round_even(purchases / (day(last_day(month)) / 7.0) * 100, 0) / 100 AS per_week
FROM (SELECT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             count(*) AS purchases FROM p GROUP BY 1, 2)
"""

REPEAT_BUYER_SHARE_SQL = _PURCHASES + """
SELECT CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE k > 1) AS DOUBLE) / nullif(count(*), 0) AS share
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS k FROM p GROUP BY 1)
"""

ORDERS_PER_BUYER_DISTRIBUTION_SQL = _PURCHASES + """
SELECT CAST(k AS BIGINT) AS purchases, CAST(count(*) AS BIGINT) AS persons
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS k FROM p GROUP BY 1) GROUP BY 1
"""

ORDER_TOTALS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS n_items, CAST(sum(price) AS DECIMAL(20, 2)) AS total
FROM order_items GROUP BY 1
"""

ORDER_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, orders, CAST(floor(100 * orders / sum(orders) OVER ()) AS INTEGER) AS percent,
       orders = max(orders) OVER () AS is_largest
FROM (SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM shop_orders GROUP BY 1)
"""
