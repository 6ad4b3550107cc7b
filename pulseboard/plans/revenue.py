"""What purchase cohorts are worth: the revenue of each monthly cohort, month by month after its first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import months_between_starts, ratio
from pulseboard.plans.commerce import order_totals
from pulseboard.plans.common import purchases


def monthly_spending(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """(customer_unique_id, month, revenue, cohort_month): each person's months with a purchase and what they spent.

    Purchases without items count with a revenue of 0. ``cohort_month`` is the month of the person's first purchase.
    """
    bought = purchases(orders, customers).join(order_totals(items).select("order_id", "total"), "order_id", "left")
    months = bought.groupBy("customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)").alias("revenue")
    )
    # A person has at most one row per calendar month.
    return months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))


def cohort_revenue(spending: DataFrame) -> DataFrame:
    """Per cohort and month since the first purchase: buyers, revenue, and revenue so far in total and per person.

    Each cohort has a row for every month up to the latest purchase of all, also for those without a purchase.
    """
    period = months_between_starts("month", "cohort_month").cast("int").alias("period")
    sums = spending.groupBy("cohort_month", period).agg(F.count("*").alias("buyers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    # From here on there is one row per cohort and month: the calendar bounds all windows.
    first, everyone = Window.partitionBy("cohort_month"), Window.partitionBy()
    last = F.max(F.add_months("cohort_month", F.col("period"))).over(everyone)
    cohorts = sums.withColumn("last", last).where("period = 0").select(
        "cohort_month",
        F.col("buyers").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), months_between_starts("last", "cohort_month").cast("int"))).alias("period"),
    )
    rows = cohorts.join(sums, ["cohort_month", "period"], "left").fillna(0, ["buyers"])
    revenue = F.coalesce("revenue", F.lit(0).cast("decimal(20,2)"))
    so_far = F.sum("revenue").over(first.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(20,2)")
    rows = rows.withColumn("revenue", revenue).withColumn("cumulative_revenue", so_far)
    return rows.select(
        "cohort_month", "period", "cohort_size", "buyers", "revenue", "cumulative_revenue",
        ratio("cumulative_revenue", "cohort_size").alias("revenue_per_person"),
    )


# Reference SQL (DuckDB)

COHORT_REVENUE_SQL = """
WITH t AS (SELECT order_id, sum(price) AS total FROM order_items GROUP BY 1),
p AS (
    SELECT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, coalesce(t.total, 0) AS total
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN t ON t.order_id = o.order_id
    WHERE o.order_status = 'delivered'),
f AS (SELECT person, min(month) AS cohort_month FROM p GROUP BY 1),
g AS (
    SELECT cohort_month, size, unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(month) FROM p)))) AS period
    FROM (SELECT cohort_month, count(*) AS size FROM f GROUP BY 1)),
r AS (
    SELECT cohort_month, datediff('month', cohort_month, month) AS period, count(DISTINCT person) AS buyers, sum(total) AS revenue
    FROM p JOIN f USING (person) GROUP BY 1, 2),
x AS (SELECT cohort_month, period, size, coalesce(buyers, 0) AS buyers, coalesce(revenue, 0) AS revenue FROM g LEFT JOIN r USING (cohort_month, period))
SELECT cohort_month, period, size AS cohort_size, buyers, revenue,
       sum(revenue) OVER w AS cumulative_revenue, CAST(sum(revenue) OVER w AS DOUBLE) / size AS revenue_per_person
FROM x WINDOW w AS (PARTITION BY cohort_month ORDER BY period)
"""
