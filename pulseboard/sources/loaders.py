"""Validating loaders: read raw logs and exports with declared schemas, set invalid rows aside with a reason
and write clean tables.

Valid and quarantined rows leave in one write and lie side by side: ``reason`` is NULL for a valid row. The raw input
is scanned once, and replacing a day or a table replaces both kinds, also where one kind has no rows any more. A load
that stopped midway changes nothing for readers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.columns import clean_action
from pulseboard.plans.commerce import key_profile, table_profile
from pulseboard.session import output_root, source_tag, use_utc
from pulseboard.sources import schemas
from pulseboard.sources.day_tables import read_days, write_days
from pulseboard.sources.readers import read_export, read_table, table_path
from pulseboard.sources.sinks import write_table

ACTIONS = ("view", "like")
SHOP_TABLES = ("shop_orders", "customers", "order_items", "products")
ARMS = (0, 1, 2, 3, 4)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def _arm_out_of_range(c: str = "exp_group") -> Column:
    return F.col(c).isNull() | ~F.col(c).isin(*ARMS)


def write_tagged(tagged: DataFrame, path: str) -> DataFrame:
    """Replace a whole table of rows with ``reason`` and return its valid rows."""
    return valid(write_table(tagged, path))


def valid(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull()).drop("reason")


def load_feed_log(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate and store the feed log; returns the valid rows (action cleaned, plus ``day``)."""
    act = clean_action("action")
    reason = _first_failure(
        [
            (F.col("user_id").isNull(), "user_id is null"),
            (F.col("time").isNull(), "time is null"),
            (act.isNull() | ~act.isin(*ACTIONS), "action is neither view nor like"),
            (_arm_out_of_range(), "exp_group outside 0 to 4"),
        ]
    )
    tagged = raw.withColumn("reason", reason).withColumn(
        "action", F.when(F.col("reason").isNull(), act).otherwise(F.col("action"))
    ).withColumn("day", F.to_date("time"))
    return valid(write_days(tagged, f"{out_dir}/feed_actions")).select(*raw.columns, "day")


def load_message_log(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate and store the message log; returns the valid rows plus ``day``."""
    reason = _first_failure(
        [
            (F.col("user_id").isNull(), "user_id is null"),
            (F.col("time").isNull(), "time is null"),
            (F.col("receiver_id").isNull(), "receiver_id is null"),
            (_arm_out_of_range(), "exp_group outside 0 to 4"),
        ]
    )
    tagged = raw.withColumn("reason", reason).withColumn("day", F.to_date("time"))
    return valid(write_days(tagged, f"{out_dir}/message_actions")).select(*raw.columns, "day")


def read_log(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All stored rows of a log: valid ones, and set aside ones with their ``reason``."""
    extra = [T.StructField("reason", T.StringType()), T.StructField("day", T.DateType())]
    return read_days(spark, f"{out_dir}/{name}", T.StructType([*schemas.BY_NAME[name], *extra]))


def load_shop_exports(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Validate and store the four shop exports, write a key report, and return one row per valid order with
    its person (NULL if none) and its number of valid item rows (0 if none). Valid rows are kept unchanged."""
    order_reason = _first_failure(
        [
            (F.col("order_id").isNull(), "order_id is null"),
            (F.col("customer_id").isNull(), "customer_id is null"),
            (F.col("order_purchase_timestamp").isNull(), "order_purchase_timestamp is null"),
        ]
    )
    item_reason = _first_failure(
        [
            (F.col("order_id").isNull(), "order_id is null"),
            (F.col("order_item_id").isNull(), "order_item_id is null"),
            (F.col("product_id").isNull(), "product_id is null"),
            (F.col("price").isNull(), "price is null"),
            (F.col("price") < 0, "price is negative"),
        ]
    )
    clean_orders = write_tagged(orders.withColumn("reason", order_reason), f"{out_dir}/shop_orders")
    clean_items = write_tagged(items.withColumn("reason", item_reason), f"{out_dir}/order_items")
    clean_customers = write_table(customers, f"{out_dir}/customers")
    clean_products = write_table(products, f"{out_dir}/products")
    report = key_profile(clean_orders, clean_customers, clean_items).unionByName(
        table_profile(clean_products, "products", ["product_id"])
    )
    write_table(report, f"{out_dir}/key_report")

    person = clean_customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    n_items = clean_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    out = clean_orders.join(person, "customer_id", "left").join(n_items, "order_id", "left")
    return out.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
    )


def load_text_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """``load_shop_exports`` from text files: a path for each of the four tables, read as tab-separated if it ends in ``.tsv``.

    Lines that don't fit their table's schema are set aside whole in ``broken_lines`` (table_name, line).
    """
    clean, broken = [], []
    for name in SHOP_TABLES:
        path = exports[name]
        rows = read_export(spark, path, schemas.BY_NAME[name], "\t" if path.endswith(".tsv") else ",")
        stored = write_table(rows, f"{out_dir}/exports/{name}")
        clean.append(stored.where("broken is null").drop("broken"))
        broken.append(stored.where("broken is not null").select(F.lit(name).alias("table_name"), F.col("broken").alias("line")))
    write_table(reduce(DataFrame.unionByName, broken), f"{out_dir}/broken_lines")
    return load_shop_exports(*clean, out_dir)


# Runners over a folder of tables


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    return f"{output_root(spark)}/{job}/{source_tag(table_path(data_dir, job))}"


def feed_log_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_feed_log(read_table(spark, data_dir, "feed_actions"), _out(spark, data_dir, "feed_log_load"))


def message_log_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_message_log(read_table(spark, data_dir, "message_actions"), _out(spark, data_dir, "message_log_load"))


def shop_export_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_shop_exports(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
        _out(spark, data_dir, "shop_export_load"),
    )


# Reference SQL (DuckDB)

_CLEAN = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

FEED_LOG_LOAD_SQL = f"""
SELECT user_id, post_id, {_CLEAN} AS action, time, source, exp_group, os, country, CAST(time AS DATE) AS day
FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND {_CLEAN} IN ('view', 'like') AND exp_group BETWEEN 0 AND 4
"""

MESSAGE_LOG_LOAD_SQL = """
SELECT user_id, receiver_id, time, source, exp_group, os, CAST(time AS DATE) AS day FROM message_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND receiver_id IS NOT NULL AND exp_group BETWEEN 0 AND 4
"""

SHOP_EXPORT_LOAD_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
i AS (SELECT order_id, CAST(count(*) AS BIGINT) AS n FROM order_items
      WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND price >= 0
      GROUP BY 1),
c AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers GROUP BY 1)
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
       CAST(coalesce(i.n, 0) AS BIGINT) AS n_items
FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN i ON o.order_id = i.order_id
"""
