"""Reorder prompts: what people buy next, after which first purchase, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.numeric import round_half_away, rounded_percent
from ordersight.sources.outputs import materialize


def order_categories(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct known categories of each order: (order_id, category).

    Lines are made distinct before they meet the catalogue, and the catalogue only has one row per
    product, so a best-seller costs one row per order that has it.
    """
    lines = items.select("order_id", "product_id").join(orders.select("order_id"), "order_id", "left_semi").distinct()
    named = products.where("product_category_name is not null").select("product_id", F.col("product_category_name").alias("category"))
    return lines.join(named, "product_id").select("order_id", "category").distinct()


def category_reorder_prompts(spine_days: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """For each category in first orders, the categories of the same people's second orders.

    One row per pair that occurs: how many people, out of how many first buyers of the category
    (whether or not they came back), the exact median of days between the two orders, and the next
    category's rank by people. Takes the order spine with its ``day`` column.

    The two orders' categories are stored, as three steps read them, and paired within a person.
    Pairs are then counted per number of days, so the median of a category in a third of all first
    orders is read from a short table.
    """
    orders = spine_days.where("order_seq <= 2").select("person", "order_seq", "order_id", "day")
    bought = orders.join(order_categories(orders, items, products), "order_id").select("person", "order_seq", "day", "category")
    bought = materialize(bought, "bought-categories")
    first = bought.where("order_seq = 1").select("person", F.col("day").alias("first_day"), "category")
    second = bought.where("order_seq = 2").select("person", "day", F.col("category").alias("next_category"))
    buyers = first.groupBy("category").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = first.where("person is not null").join(second, "person")
    per_day = pairs.groupBy("category", "next_category", F.datediff("day", "first_day").alias("days")).agg(F.count(F.lit(1)).alias("n"))
    found = per_day.groupBy("category", "next_category").agg(
        F.sum("n").alias("people"), F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days")
    )
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("people")))
    return found.join(buyers, "category").select(
        "category",
        "next_category",
        rank.cast("int").alias("next_rank"),
        "people",
        "buyers",
        rounded_percent("people", "buyers", 2).alias("next_rate_pct"),
        round_half_away("median_days", 1).alias("median_days"),
    )


def reorder_prompt_list(people: DataFrame, prompts: DataFrame) -> DataFrame:
    """The category to suggest to each person, and the day on which people usually buy it.

    ``people`` has ``person``, ``first_order_date`` and ``first_category``; ``prompts`` is
    :func:`category_reorder_prompts`. Of equally frequent next categories, the smallest text is
    taken. People whose category is unknown, or never led to a second order, stay without one.
    """
    first = F.min(F.struct("next_category", "median_days")).alias("next")
    best = prompts.where("next_rank = 1").groupBy(F.col("category").alias("first_category")).agg(first)
    days = round_half_away("next.median_days", 0).cast("int")
    return people.join(best, "first_category", "left").select(
        "person",
        "first_order_date",
        "first_category",
        F.col("next.next_category").alias("prompt_category"),
        F.date_add("first_order_date", days).alias("prompt_date"),
    )
