"""Reports on the hand-made edge-case history give the values worked out by hand."""

from datetime import date

import pytest

from ordersight.operators import repeat as rp
from ordersight.operators import retention as rt
from ordersight.operators import revenue as rv
from ordersight.operators import spine as sp
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def spine(spark):
    t = edge_tables(spark)
    return sp.spine_from_tables(t["shop_orders"], t["customers"], t["order_payments"]).cache()


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_spine_keeps_nine_orders_of_five_people(spine):
    assert spine.count() == 9
    assert spine.select("person").distinct().count() == 5
    seq = {r.order_id: r.order_seq for r in spine.collect()}
    assert seq["o04"] == 1 and seq["o05"] == 2  # tied time goes to the smaller order id
    first = {r.person: (r.first_payment_type, r.cohort_month) for r in spine.collect()}
    assert first["B"] == ("boleto", date(2024, 2, 1))  # cancelled o03 never sets the cohort
    assert first["C"][0] == "credit_card"  # lowest sequence present wins even if not 1
    assert first["D"][0] == "boleto"  # NULL type skipped
    assert first["E"][0] is None  # unpaid first order


def test_monthly_revenue(spine):
    assert _rows(rv.monthly_revenue(spine), "order_month") == [
        (date(2024, 1, 1), 3, 120.0, 120.0, None),
        (date(2024, 2, 1), 4, 175.0, 295.0, 45.8),
        (date(2024, 3, 1), 1, 30.0, 325.0, -82.9),
        (date(2024, 5, 1), 1, 25.0, 350.0, -16.7),
    ]


def test_min_base_blanks_growth(spine):
    got = _rows(rv.monthly_revenue(spine, min_base_orders=4), "order_month")
    assert [r[4] for r in got] == [None, None, -82.9, None]
    assert _rows(rv.monthly_revenue(spine, min_base_orders=1), "order_month") == _rows(
        rv.monthly_revenue(spine), "order_month"
    )


def test_repeat_gap(spine):
    assert _rows(rv.repeat_gap(spine), "order_seq") == [(2, 4, 45.5, 45.5)]


def test_state_leaderboard(spine):
    assert _rows(rv.revenue_leaderboard(spine, "state"), "rev_rank", "state") == [
        (1, "RJ", 3, 150.0, 42.9, 85.7),
        (1, "SP", 3, 150.0, 42.9, 85.7),
        (3, "MG", 3, 50.0, 14.3, 100.0),
    ]


def test_daily_moving_average(spine):
    got = _rows(rv.daily_orders_ma(spine), "day")
    assert [r[1] for r in got] == [1, 1, 1, 2, 2, 1, 1]
    assert [r[2] for r in got] == [1.0, 1.0, 1.0, 1.3, 1.4, 1.3, 1.3]


def test_cohort_retention(spine):
    assert _rows(rt.cohort_retention(spine), "cohort_month", "month_offset") == [
        (date(2024, 1, 1), 3, 0, 3, 100.0),
        (date(2024, 1, 1), 3, 1, 1, 33.33),
        (date(2024, 1, 1), 3, 2, 1, 33.33),
        (date(2024, 2, 1), 2, 0, 2, 100.0),
        (date(2024, 2, 1), 2, 3, 1, 50.0),
    ]


def test_retention_curve_and_matrix(spine):
    ret = rt.cohort_retention(spine)
    curve = _rows(rt.retention_curve(ret, min_cohort_size=1), "month_offset")
    assert [r[1] for r in curve] == [33.33, 33.33, 50.0, None, None, None]
    assert {r[2] for r in curve} == {2}
    empty = _rows(rt.retention_curve(ret, min_cohort_size=500), "month_offset")
    assert [(r[0], r[1], r[2]) for r in empty] == [(k, None, 0) for k in range(1, 7)]
    matrix = rt.retention_matrix(ret)
    assert matrix.columns == ["cohort_month", "cohort_size", "0", "1", "2", "3", "4", "5", "6"]
    feb = [r for r in matrix.collect() if r.cohort_month == date(2024, 2, 1)][0]
    assert (feb["0"], feb["1"], feb["3"]) == (100.0, None, 50.0)


def test_repeat_rate_by_payment(spine):
    rates = rp.repeat_rate(rp.repeat_flags(spine))
    got = sorted(tuple(r) for r in rates.collect() if r[0] is not None)
    assert got == [("boleto", 2, 1, 50.0), ("credit_card", 2, 2, 100.0)]
    assert [tuple(r) for r in rates.collect() if r[0] is None] == [(None, 1, 0, 0.0)]


def test_survival_is_monotone(spine):
    rows = _rows(rt.time_to_second_order(spine), "day")
    surv = [r[3] for r in rows]
    assert all(0.0 <= s <= 1.0 for s in surv)
    assert surv == sorted(surv, reverse=True)
    assert [r[0] for r in rows] == [0, 1, 90, 91]
    assert [r[1] for r in rows] == [5, 4, 3, 2]  # E stays at risk until censored on day 108


def test_segmented_reports_add_up(spine):
    by_state = rv.revenue_leaderboard(spine, "payment_type", by=("state",)).collect()
    assert {r.rev_rank for r in by_state if r.state == "SP"} == {1, 2}
    for state in {"SP", "RJ", "MG"}:
        rows = [r for r in by_state if r.state == state]
        assert max(r.cumulative_pct for r in rows) == 100.0
    gaps = rv.repeat_gap(spine, by=("first_state",)).collect()
    assert sum(r.n_orders for r in gaps) == 4
    ret = rt.cohort_retention(spine, by=("first_state",))
    curves = rt.retention_curve(ret, min_cohort_size=1, by=("first_state",)).collect()
    assert {r.first_state for r in curves} == {"SP", "RJ", "MG"}
    assert len(curves) == 18
