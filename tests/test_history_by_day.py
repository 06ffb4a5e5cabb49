"""Reports give the same rows from the history by day as from numbered orders."""

import os

import duckdb
import pytest

from ordersight.operators import repeat, revenue, segments
from ordersight.operators import spine as sp
from ordersight.plans import from_tables as ft
from tests.fixtures import edge_tables


@pytest.fixture(scope="module", params=["made up", "stored"])
def histories(request, spark, data_root):
    if request.param == "made up":
        t = edge_tables(spark)
        enriched = sp.enrich_orders(t["shop_orders"], t["customers"], t["order_payments"])
    else:
        enriched = ft.enrich_orders(spark, os.path.join(data_root, "sf0.01"))
    enriched = enriched.cache()
    return sp.spine_with_days(enriched).cache(), sp.history_by_day(enriched).cache()


def test_segments_add_up_to_all_people(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    total = sorted(map(tuple, ft.cohort_retention(spark, folder).groupBy("cohort_month", "month_offset").sum("active").collect()))
    for report in (ft.retention_by_first_category, ft.retention_by_first_order_value):
        parts = report(spark, folder).groupBy("cohort_month", "month_offset").sum("active").collect()
        assert sorted(map(tuple, parts)) == total
    screen = ft.repeat_segment_screen(spark, folder).groupBy("dimension").sum("people", "repeaters_90d").collect()
    assert len(screen) == 3 and len({tuple(r)[1:] for r in screen}) == 1


def test_first_category_has_the_largest_value(spark):
    """Made-up lines: a tie between two categories, an unknown product, and no lines at all."""
    history = spark.createDataFrame([("tie",), ("unknown",), ("none",)], "first_order_id string")
    lines = [("tie", 1, "b", 5.0), ("tie", 2, "a", 2.0), ("tie", 3, "a", 3.0), ("unknown", 1, "x", 9.0), ("unknown", 2, "a", 1.0)]
    items = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string, price double")
    items = items.selectExpr("*", "'s' seller_id", "null shipping_limit_date", "0D freight_value")
    products = spark.createDataFrame([("a", "art"), ("b", "books")], "product_id string, product_category_name string")
    found = dict(segments.with_first_category(history, items, products).collect())
    assert found == {"tie": "art", "unknown": None, "none": None}


def test_sellers_match_a_plain_sum(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = ft.seller_revenue_leaderboard(spark, folder).toPandas()
    kept = ft.enrich_orders(spark, folder).select("order_id").toPandas()
    lines = duckdb.sql(
        f"""select seller_id, count(distinct order_id) orders, sum(price::decimal(18, 2))::double goods_value
            from (select distinct * from read_parquet('{folder}/order_items.parquet')) where order_id in (select order_id from kept)
            group by seller_id"""
    ).df()
    both = found.merge(lines, on="seller_id")
    assert len(both) == len(found) == len(lines)
    assert (both.orders_x == both.orders_y).all() and (abs(both.goods_value_x - both.goods_value_y) < 0.005).all()
    assert found.sort_values("rank").cumulative_pct.iloc[-1] == 100.0
