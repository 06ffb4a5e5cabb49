"""Queries without a SQL statement, checked against direct pandas computations."""

import math
import os

import pandas as pd
import pytest

from ordersight.plans import from_tables as ft


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _pd(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def test_data_quality_counts(spark, base):
    orders, customers = _pd(base, "shop_orders"), _pd(base, "customers")
    items, payments = _pd(base, "order_items"), _pd(base, "order_payments")
    o = orders.drop_duplicates()
    p = payments.drop_duplicates()
    cust_ids = set(customers["customer_id"])
    pay_ids = set(payments["order_id"])
    order_ids = set(orders["order_id"])
    usable = p[p["payment_sequential"].notna()]
    lowest = usable.groupby("order_id")["payment_sequential"].transform("min")
    at_lowest = usable[usable["payment_sequential"] == lowest]
    tied = (at_lowest.groupby("order_id")["payment_type"].nunique() >= 2).sum()
    want = {
        "repeated_rows_orders": len(orders) - len(o),
        "repeated_rows_customers": len(customers) - len(customers.drop_duplicates()),
        "repeated_rows_items": len(items) - len(items.drop_duplicates()),
        "repeated_rows_payments": len(payments) - len(p),
        "null_status": o.loc[o["order_status"].isna(), "order_id"].nunique(),
        "null_purchase_time": o.loc[o["order_purchase_timestamp"].isna(), "order_id"].nunique(),
        "orders_without_customer": o.loc[~o["customer_id"].isin(cust_ids), "order_id"].nunique(),
        "orders_without_payment": len(order_ids - pay_ids),
        "payments_without_order": int((~p["order_id"].isin(order_ids)).sum()),
        "tied_first_payment": int(tied),
    }
    got = {r.check_name: r.rows for r in ft.data_quality_report(spark, base).collect()}
    assert got == want


def test_arm_mix_shares(spark, base):
    rates = ft.repeat_rate_by_payment(spark, base).toPandas()
    total = rates["customers"].sum()
    got = {r.first_payment_type: r for r in ft.arm_mix(spark, base).collect()}
    assert math.isclose(sum(r.share_pct for r in got.values()), 100.0, rel_tol=1e-12)
    for _, row in rates.iterrows():
        key = None if pd.isna(row["first_payment_type"]) else row["first_payment_type"]
        assert math.isclose(got[key].share_pct, 100.0 * row["customers"] / total, rel_tol=1e-12)


def test_interval_overlap_matches_pairs(spark, base):
    iv = {r.first_payment_type: (r.ci_low_pct, r.ci_high_pct) for r in ft.wilson_intervals(spark, base).collect()}
    want = {}
    names = sorted(iv)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            want[(a, b)] = iv[a][0] <= iv[b][1] and iv[b][0] <= iv[a][1]
    got = {(r.type_a, r.type_b): r.overlap for r in ft.interval_overlap(spark, base).collect()}
    assert got == want


def test_retention_matrix_is_pivot(spark, base):
    long = ft.cohort_retention(spark, base).toPandas()
    wide = long.pivot_table(index=["cohort_month", "cohort_size"], columns="month_offset", values="retention_pct")
    got = {r.cohort_month: r for r in ft.retention_matrix(spark, base).collect()}
    assert len(got) == len(wide)
    for (cohort, size), row in wide.iterrows():
        g = got[pd.Timestamp(cohort).date()]
        assert g.cohort_size == size
        for k in range(7):
            want = row.get(k, float("nan"))
            if pd.isna(want):
                assert g[str(k)] is None
            else:
                assert g[str(k)] == want


def test_approval_lag(spark, base):
    o = _pd(base, "shop_orders").drop_duplicates("order_id")
    o = o[o["order_purchase_timestamp"].notna()]
    o["m"] = o["order_purchase_timestamp"].dt.to_period("M").dt.to_timestamp().dt.date
    got = {r.purchase_month: r for r in ft.approval_lag_profile(spark, base).collect()}
    for m, g in o.groupby("m"):
        r = got[m]
        assert r.orders == len(g)
        pct = 100.0 * g["order_approved_at"].notna().sum() / len(g)
        assert abs(r.approved_pct - pct) <= 0.005 + 1e-9
        hours = ((g["order_approved_at"] - g["order_purchase_timestamp"]).dt.total_seconds() / 3600).dropna()
        if len(hours):
            lo, hi = hours.quantile(0.4), hours.quantile(0.6)
            assert lo - 0.05 <= r.median_hours_to_approval <= hi + 0.05
