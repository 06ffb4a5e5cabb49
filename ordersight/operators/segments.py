"""Segments of people by their first order, and reports that compare them.

Both functions that add a segment take the order history by day (or the order spine) and keep
its rows, so any report that accepts segments can follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.numeric import money, money_double, normal_sf, rounded_percent
from ordersight.operators.repeat import repeat_flags
from ordersight.operators.spine import distinct_rows


def with_first_category(history: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``first_category``: the category with the largest goods value in the first order.

    Lines without a known category form the NULL category. Equal values go to the smallest
    text, NULL last. NULL too if the first order has no lines.
    """
    firsts = history.select("first_order_id").distinct()
    lines = items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    ).join(firsts, F.col("order_id") == F.col("first_order_id"), "left_semi")
    catalogue = products.select("product_id", F.col("product_category_name").alias("first_category")).distinct()
    sums = (
        distinct_rows(lines)
        .join(catalogue, "product_id", "left")
        .groupBy(F.col("order_id").alias("first_order_id"), "first_category")
        .agg(F.sum(money("price")).alias("value"))
    )
    place = F.struct(
        F.col("value").isNull().alias("no_value"),
        (-F.col("value")).alias("value"),
        F.col("first_category").isNull().alias("no_category"),
        "first_category",
    )
    largest = sums.groupBy("first_order_id").agg(F.min(place).getField("first_category").alias("first_category"))
    return history.join(largest, "first_order_id", "left")


def with_value_quartile(history: DataFrame) -> DataFrame:
    """Add ``value_quartile`` (1 to 4) of the amount paid for the first order, and the smallest
    and largest amount in it, ``value_from`` and ``value_to``. All are NULL for unpaid ones.

    Equal amounts share a quartile. People are counted per amount first, so the one ordered
    window runs over distinct amounts, whose number prices bound, not people.
    """
    history = history.withColumn("_value", money("first_paid"))
    people = history.where((F.col("order_seq") == F.col("orders")) & F.col("_value").isNotNull())
    amounts = people.groupBy("_value").agg(F.count(F.lit(1)).alias("n"))
    up = Window.orderBy("_value")
    below = F.coalesce(F.sum("n").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    amounts = amounts.select("_value", below.alias("below"), total.alias("total"))
    amounts = amounts.select("_value", F.expr("int(1 + (4 * below) div total)").alias("value_quartile"))
    quartile = Window.partitionBy("value_quartile")
    bands = amounts.select(
        "_value",
        "value_quartile",
        money_double(F.min("_value").over(quartile)).alias("value_from"),
        money_double(F.max("_value").over(quartile)).alias("value_to"),
    )
    return history.join(bands, "_value", "left").drop("_value")


def repeat_segment_screen(history: DataFrame, min_people: int = 500, alpha: float = 0.05) -> DataFrame:
    """Compare every segment's 90-day repeat rate with that of everyone else.

    Takes a history with ``first_category`` and ``value_quartile``. One row per dimension
    (state, category, order_value) and segment. The p-value is that of the pooled two-sided
    z-test, NULL below ``min_people`` people; ``stands_out`` allows for the number of tests.
    """
    flags = repeat_flags(history, keep=("first_state", "first_category", "value_quartile"))
    dimensions = {"state": "first_state", "category": "first_category", "order_value": "value_quartile"}
    counts = [
        flags.groupBy(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("segment")).agg(
            F.count(F.lit(1)).alias("people"), F.sum("repeat_90d").cast("long").alias("repeaters_90d")
        )
        for name, c in dimensions.items()
    ]
    everyone = Window.partitionBy("dimension")
    rows = reduce(DataFrame.unionByName, counts).withColumns(
        {"_n": F.sum("people").over(everyone), "_x": F.sum("repeaters_90d").over(everyone)}
    )
    others, pooled = F.col("_n") - F.col("people"), F.col("_x") / F.col("_n")
    gap = F.col("repeaters_90d") / F.col("people") - F.try_divide(F.col("_x") - F.col("repeaters_90d"), others)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("people") + F.try_divide(F.lit(1.0), others)))
    rows = rows.withColumn("_z", F.when(F.col("people") >= min_people, F.try_divide(F.abs(gap), spread)))
    rows = rows.withColumn("p_value", 2.0 * normal_sf("_z"))
    tests = F.count("p_value").over(Window.partitionBy())
    return rows.select(
        "dimension",
        "segment",
        "people",
        "repeaters_90d",
        rounded_percent("repeaters_90d", "people", 2).alias("repeat_rate_pct"),
        "p_value",
        F.coalesce(F.col("p_value") * tests < alpha, F.lit(False)).alias("stands_out"),
    )
