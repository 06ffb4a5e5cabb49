"""A tiny hand-made order history that exercises the edge cases of every definition.

Each order has its own customer id; o12's customer has no row. The people, states,
times and amounts are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from ordersight.sources.tables import ddl_schema


def _t(s: str | None):
    return datetime.strptime(s, "%Y-%m-%d %H:%M") if s else None


# order, person, state, status, time, payments (sequence, type, value)
ORDERS = [
    ("o01", "A", "SP", "delivered", "2024-01-31 23:59", [(1, "credit_card", 60.0), (2, "voucher", 40.0)]),
    ("o02", "A", "RJ", "delivered", "2024-02-01 00:01", [(1, "boleto", 50.0)]),
    ("o03", "B", "RJ", "canceled", "2024-01-05 10:00", [(1, "voucher", 999.0)]),
    ("o04", "B", "RJ", "shipped", "2024-02-10 10:00", [(1, "boleto", 70.0)]),
    ("o05", "B", "RJ", "delivered", "2024-02-10 10:00", [(1, "credit_card", 30.0)]),
    ("o06", "C", "MG", "delivered", "2024-01-01 00:00", [(2, "credit_card", 20.0)]),
    ("o07", "C", "MG", "delivered", "2024-03-31 23:00", [(1, "credit_card", 30.0)]),
    ("o08", "D", "SP", "delivered", "2024-02-01 23:00", [(1, None, 10.0), (2, "boleto", 15.0)]),
    ("o09", "D", "SP", "delivered", "2024-05-02 01:00", [(1, "boleto", 25.0)]),
    ("o10", "E", "MG", "delivered", "2024-01-15 12:00", []),
    ("o11", "F", "SP", None, "2024-01-20 12:00", [(1, "boleto", 5.0)]),
    ("o12", None, None, "delivered", "2024-01-21 12:00", [(1, "boleto", 5.0)]),
]


def edge_tables(spark: SparkSession) -> dict:
    orders, customers, payments, items = [], [], [], []
    for oid, person, state, status, ts, pays in ORDERS:
        cid = "c" + oid[1:]
        t = _t(ts)
        orders.append((oid, cid, status, t, t, t))
        if person is not None:
            customers.append((cid, person, "01000", "city", state))
        for seq, typ, val in pays:
            payments.append((oid, seq, typ, 1, val))
        items.append((oid, 1, "p1", "s1", t, sum(v for _, _, v in pays) or 10.0, 0.0))
    return {
        "shop_orders": spark.createDataFrame(orders, ddl_schema("shop_orders")),
        "customers": spark.createDataFrame(customers, ddl_schema("customers")),
        "order_payments": spark.createDataFrame(payments, ddl_schema("order_payments")),
        "order_items": spark.createDataFrame(items, ddl_schema("order_items")),
        "products": spark.createDataFrame([("p1", "toys", "a toy", 1, 100)], ddl_schema("products")),
    }
