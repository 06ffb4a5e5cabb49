"""Revenue and ordering reports over the order spine.

Series are sparse: a month or day without orders gets no row, and "previous" means the
previous listed row. Money is summed exactly as decimals and rounded last, half away
from zero, with shares and growth computed from unrounded values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.numeric import money, money_double, round_half_away, rounded_percent, rounded_ratio
from ordersight.operators.ranking import rank_many_with_shares
from ordersight.operators.spine import distinct_rows


def monthly_revenue(spine: DataFrame, by: Sequence[str] = (), min_base_orders: int | None = None) -> DataFrame:
    """Orders and revenue per purchase month, running total and growth on the previous
    listed month of the same segment.

    Growth is NULL for a segment's first month, when the previous revenue is 0 or NULL,
    and, when ``min_base_orders`` is given, when the previous month had fewer orders.
    """
    if min_base_orders is not None and min_base_orders < 1:
        raise ValueError("min_base_orders must be a positive integer")
    m = spine.groupBy(*by, "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(money("paid")).alias("_rev"),
    )
    w = Window.partitionBy(*by).orderBy("order_month")
    prev_rev = F.lag("_rev").over(w)
    prev_orders = F.lag("orders").over(w)
    growth = rounded_percent(F.col("_rev") - prev_rev, prev_rev, 1)
    if min_base_orders is not None:
        growth = F.when(prev_orders >= min_base_orders, growth)
    return m.select(
        *by,
        "order_month",
        "orders",
        round_half_away(money_double("_rev"), 2).alias("revenue"),
        round_half_away(money_double(F.sum("_rev").over(w.rowsBetween(Window.unboundedPreceding, 0))), 2).alias(
            "revenue_running_total"
        ),
        growth.alias("mom_growth_pct"),
    )


def repeat_gap(spine_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per order number from 2 on: orders, mean and exact median of calendar days since
    the person's previous order (1 decimal, half away from zero).

    Takes the spine with its ``day`` and ``prev_order_day`` helper columns. Gaps are
    whole days, so the exact median's state per group is one count per distinct gap.
    """
    gaps = spine_days.filter(F.col("order_seq") >= 2).select(
        *by, "order_seq", F.datediff("day", "prev_order_day").cast("long").alias("gap")
    )
    return gaps.groupBy(*by, "order_seq").agg(
        F.count(F.lit(1)).alias("n_orders"),
        rounded_ratio(F.sum("gap"), F.count("gap"), 1).alias("avg_days_since_prev"),
        round_half_away(F.median("gap"), 1).alias("median_days_since_prev"),
    )


def rank_with_shares(
    totals: DataFrame,
    value: str,
    rank_name: str,
    pct_name: str,
    cum_name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank groups by ``value`` within each segment (ties share a rank, gaps follow,
    NULL last) and add the share of the segment's total and the cumulative share of all
    groups valued at least as high.

    ``totals`` has one row per group and is small (states, payment types, categories).
    Without segments the grand total is a scalar subquery; with segments it is a window
    sum per segment.
    """
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last(value))
    grand = F.sum(value).over(Window.partitionBy(*by)) if by else totals.agg(F.sum(value)).scalar()
    return totals.select(
        F.rank().over(w).cast("int").alias(rank_name),
        *[c for c in totals.columns if c != value],
        round_half_away(money_double(value), 2).alias(value),
        rounded_percent(F.col(value), grand, 1).alias(pct_name),
        rounded_percent(F.sum(value).over(w), grand, 1).alias(cum_name),
    )


def revenue_leaderboard(spine: DataFrame, dimension: str = "state", by: Sequence[str] = ()) -> DataFrame:
    """Segments ranked by revenue, with share of total and cumulative share (1 decimal)."""
    totals = spine.groupBy(*by, dimension).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(money("paid")).alias("revenue"),
    )
    ranked = rank_with_shares(totals, "revenue", "rev_rank", "pct_of_total_rev", "cumulative_pct", by=by)
    return ranked.select(*by, "rev_rank", dimension, "orders", "revenue", "pct_of_total_rev", "cumulative_pct")


def daily_orders_ma(spine: DataFrame, window: int = 7, limit: int | None = 30) -> DataFrame:
    """Orders per purchase day and the mean over this and the previous ``window - 1``
    listed days (gaps skipped), for the ``limit`` earliest days.

    The earliest days only look back at earlier days, so the top-``limit`` cut is taken
    first and the moving window then runs over those few rows alone.
    """
    daily = spine.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    if limit is not None:
        daily = daily.orderBy("day").limit(limit)
    w = Window.orderBy("day").rowsBetween(-(window - 1), 0)
    return daily.select("day", "orders", rounded_ratio(F.sum("orders").over(w), F.count("orders").over(w), 1).alias("orders_7d_ma"))


def new_vs_returning_monthly(spine: DataFrame) -> DataFrame:
    """Per purchase month: first orders, repeat orders, distinct returning people and the
    revenue of each group (2 decimals, 0.0 when the group has no paid order)."""
    first = F.col("order_seq") == F.col("orders")  # of a person's days, the first
    zero = F.lit(0).cast("decimal(18,2)")
    of_first = F.when(first, F.coalesce(money("first_paid"), zero)).otherwise(zero)
    amount = lambda c: round_half_away(money_double(F.sum(c)), 2)
    return spine.groupBy("order_month").agg(
        F.count(F.when(first, 1)).alias("first_orders"),
        (F.sum("orders") - F.count(F.when(first, 1))).alias("repeat_orders"),
        F.count_distinct(F.when(F.col("order_seq") >= 2, F.col("person"))).alias("returning_people"),
        amount(of_first).alias("revenue_first"),
        amount(F.coalesce(money("paid"), zero) - of_first).alias("revenue_repeat"),
    )


def category_sales(kept: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and goods value per product category over the kept orders' distinct lines.

    A single best-selling product can hold a large share of all lines, so lines are
    first reduced per product with a partial aggregate; only one row per sold product
    then meets the catalogue, and the join carries no hot key.
    """
    lines = items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    ).join(kept.select("order_id"), "order_id", "left_semi")
    lines = lines.dropDuplicates()
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(money("price")).alias("goods_value"),
    )
    catalogue = products.select("product_id", "product_category_name")
    joined = per_product.join(catalogue, "product_id", "left")
    return joined.groupBy("product_category_name").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("goods_value").alias("goods_value"),
    )


def category_sales_leaderboard(kept: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Product categories ranked by goods value sold in kept orders, with shares."""
    totals = category_sales(kept, items, products)
    return rank_with_shares(totals, "goods_value", "rank", "pct_of_total", "cumulative_pct").select(
        "rank", "product_category_name", "lines", "goods_value", "pct_of_total", "cumulative_pct"
    )


def order_line_summary(kept: DataFrame, items: DataFrame) -> DataFrame:
    """Per kept order: lines, distinct products, goods value and freight (NULL money with
    no lines) and the purchase month."""
    lines = distinct_rows(
        items.select(
            "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
        ),
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        money_double(F.sum(money("price"))).alias("goods_value"),
        money_double(F.sum(money("freight_value"))).alias("freight"),
    )
    return kept.select("order_id", "ts").join(per_order, "order_id", "left").select(
        "order_id",
        F.trunc(F.to_date("ts"), "month").alias("order_month"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        "goods_value",
        "freight",
    )


def seller_revenue_leaderboard(kept: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers ranked by goods value sold in kept orders, with shares. An order with several
    sellers counts once for each."""
    lines = items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    ).join(kept.select("order_id"), "order_id", "left_semi")
    totals = distinct_rows(lines).groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum(money("price")).alias("goods_value")
    )
    return rank_many_with_shares(totals, "goods_value", "rank", "pct_of_total", "cumulative_pct").select(
        "rank", "seller_id", "orders", "goods_value", "pct_of_total", "cumulative_pct"
    )
