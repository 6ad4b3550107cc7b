"""What goes with a better or worse outcome: first purchases of buyers who return, and users whose click-through changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.columns import is_like, is_view, ratio
from pulseboard.plans.common import day_range
from pulseboard.plans.experiments import AB_ARMS, AB_FIRST, AB_LAST

UNKNOWN = "unknown"
ATTRIBUTES = ("source", "os", "country")


def attribute_values(**values) -> F.Column:
    """An array of (attribute, value), one for each keyword."""
    return F.array(*[F.struct(F.lit(k).alias("attribute"), F.col(v).alias("value")) for k, v in values.items()])


def first_purchases(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per person: their earliest delivered order, how it arrived, its state and categories, and all purchases.

    ``delivery`` compares the days of arrival and promise. An item without a category, and an order without items,
    count as category 'unknown'.
    """
    arrived, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    delivery = F.when(arrived > promised, "late").when(arrived <= promised, "on time").otherwise(UNKNOWN)
    bought = orders.where(F.col("order_status") == "delivered").select(
        "customer_id", "order_purchase_timestamp", "order_id", delivery.alias("delivery")
    )
    people = customers.select("customer_id", "customer_unique_id", F.col("customer_state").alias("state"))
    # A purchase without a time comes after all others.
    timeless = F.col("order_purchase_timestamp").isNull().alias("timeless")
    first = F.min(F.struct(timeless, "order_purchase_timestamp", "order_id", "delivery", "state"))
    persons = bought.join(people, "customer_id").groupBy("customer_unique_id").agg(first.alias("first"), F.count("*").alias("purchases"))

    named = items.select("order_id", "product_id").join(products.select("product_id", "product_category_name"), "product_id", "left")
    category = F.coalesce("product_category_name", F.lit(UNKNOWN))
    categories = named.select("order_id", category.alias("category")).distinct().groupBy("order_id").agg(
        F.sort_array(F.collect_list("category")).alias("categories")
    )
    return persons.select("customer_unique_id", "first.*", "purchases").drop("timeless").join(categories, "order_id", "left").withColumn(
        "categories", F.coalesce("categories", F.array(F.lit(UNKNOWN)))
    )


def repeat_drivers(firsts: DataFrame) -> DataFrame:
    """Per attribute and value of the first purchase: buyers, those who bought again, and their share."""
    category = F.transform("categories", lambda c: F.struct(F.lit("category").alias("attribute"), c.alias("value")))
    traits = F.concat(attribute_values(delivery="delivery", state="state"), category)
    rows = firsts.select("purchases", F.explode(traits).alias("trait")).select("purchases", "trait.*")
    counts = rows.groupBy("attribute", "value").agg(F.count("*").alias("buyers"), F.count_if(F.col("purchases") > 1).alias("repeat_buyers"))
    return counts.withColumn("share", ratio("repeat_buyers", "buyers"))


def ctr_changes(feed: DataFrame, first_day=AB_FIRST, last_day=AB_LAST, arms=AB_ARMS) -> DataFrame:
    """One row per (exp_group, user_id) with a view in the test's days and in the week before.

    Both rates, the direction of change and the user's earliest known source, system and country. The log is first
    reduced to one row per user and combination of those three, so that only these few are compared as structs.
    """
    before = first_day - dt.timedelta(days=7)
    rows = feed.where(day_range("time", before, last_day) & F.col("exp_group").isin(*arms))
    weeks = {"before": day_range("time", before, first_day - dt.timedelta(days=1)), "during": day_range("time", first_day, last_day)}
    actions = {"likes": is_like("action"), "views": is_view("action")}
    counts = {f"{a}_{w}": F.count_if(act & week) for w, week in weeks.items() for a, act in actions.items()}
    combined = rows.groupBy("exp_group", "user_id", *ATTRIBUTES).agg(F.min("time").alias("time"), *[n.alias(c) for c, n in counts.items()])

    earliest = [F.min(F.when(F.col(a).isNotNull(), F.struct("time", a)))[a].alias(a) for a in ATTRIBUTES]
    users = combined.groupBy("exp_group", "user_id").agg(*[F.sum(c).alias(c) for c in counts], *earliest)
    units = users.where("views_before > 0 and views_during > 0").select(
        "exp_group", "user_id", *[ratio(f"likes_{w}", f"views_{w}").alias(f"ctr_{w}") for w in weeks], *ATTRIBUTES
    )
    change = F.col("ctr_during") - F.col("ctr_before")
    return units.withColumn("change", change).withColumn(
        "direction", F.when(change > 0, "better").when(change < 0, "worse").otherwise("same")
    )


def effect_split(units: DataFrame) -> DataFrame:
    """Units, share and mean change of click-through by arm, attribute, value and direction."""
    traits = attribute_values(**{a: a for a in ATTRIBUTES})
    rows = units.select("exp_group", "direction", "change", F.explode(traits).alias("trait")).where("trait.value is not null")
    counts = rows.groupBy("exp_group", "trait.attribute", "trait.value", "direction").agg(
        F.count("*").alias("units"), F.avg("change").alias("mean_change")
    )
    everyone = F.sum("units").over(Window.partitionBy("exp_group", "attribute", "value"))
    return counts.select("exp_group", "attribute", "value", "direction", "units", ratio("units", everyone).alias("share"), "mean_change")
