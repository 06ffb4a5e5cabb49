"""Experiment statistics reproduce published values and obey their symmetry laws."""

import math

import pytest

from ordersight.functions.numeric import normal_sf, power_constants
from ordersight.operators import experiments as ex

SCHEMA = "first_payment_type string, customers bigint, repeaters_90d bigint"


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(
        [("credit_card", 73533, 1522), ("boleto", 19101, 402), ("x", 1477, 28), ("y", 1448, 41), ("z", 1, 0)], SCHEMA
    )


def test_constants():
    c, d0 = power_constants(0.05, 0.80)
    assert math.isclose(c, 1.959963984540054, rel_tol=1e-14)
    assert math.isclose(d0, 2.801581787013578, rel_tol=1e-12)


def test_known_readout(rates):
    r = ex.readout_from_rates(rates).collect()[0]
    assert math.isclose(r.diff_pp, -0.0347829, abs_tol=5e-8)
    assert math.isclose(r.rel_lift_pct, -1.6527050, abs_tol=5e-8)
    assert math.isclose(r.cohens_h, -0.00243313, abs_tol=5e-9)
    assert math.isclose(r.h_min, 0.02275199, abs_tol=5e-9)
    assert math.isclose(r.detectable_gap_pp, 0.3389448, abs_tol=5e-8)
    assert (r.n_per_arm, r.n_total) == (2651577, 5303154)
    assert math.isclose(r.power, 0.0603452, abs_tol=5e-8)
    assert math.isclose(r.z, -0.3003237, abs_tol=5e-8)
    assert math.isclose(r.p_value, 0.7639303, abs_tol=5e-8)
    assert math.isclose(r.ci_low_pp, -0.2706283, abs_tol=5e-8)
    assert math.isclose(r.ci_high_pp, 0.1861347, abs_tol=5e-8)
    assert math.isclose(r.chi2, 0.0901943, abs_tol=5e-8)
    assert math.isclose(r.chi2, r.z**2, rel_tol=1e-9)
    assert r.verdict == "fail to reject H0"


def test_swapping_arms(rates):
    a = ex.readout_from_rates(rates).collect()[0]
    b = ex.readout_from_rates(rates, treatment="boleto", control="credit_card").collect()[0]
    assert math.isclose(a.diff_pp, -b.diff_pp, rel_tol=1e-12)
    assert math.isclose(a.cohens_h, -b.cohens_h, rel_tol=1e-12)
    assert math.isclose(a.z, -b.z, rel_tol=1e-12)
    assert math.isclose(a.p_value, b.p_value, rel_tol=1e-12)
    assert math.isclose(a.ci_low_pp, -b.ci_high_pp, rel_tol=1e-12)


def test_wilson_known(rates):
    got = {r.first_payment_type: r for r in ex.wilson_intervals(rates).collect()}
    assert math.isclose(got["credit_card"].ci_low_pct, 1.9694, abs_tol=5e-5)
    assert math.isclose(got["credit_card"].ci_high_pct, 2.1753, abs_tol=5e-5)
    assert math.isclose(got["x"].ci_low_pct, 1.3148, abs_tol=5e-5)
    assert math.isclose(got["y"].ci_high_pct, 3.8186, abs_tol=5e-5)
    assert got["z"].ci_low_pct == 0.0
    assert math.isclose(got["z"].ci_high_pct, 79.3451, abs_tol=5e-5)


def test_plan_experiment(spark):
    df = spark.createDataFrame([("a", 100, 2), (None, 5, 1), ("", 5, 1), ("b", 10, 10)], SCHEMA)
    got = {r.first_payment_type: r for r in ex.plan_experiment(df).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].n_per_arm == 3789
    assert got["b"].n_per_arm is None  # the target rate would exceed 1


def test_degenerate_arms_are_null(spark):
    df = spark.createDataFrame([("credit_card", 10, 0), ("boleto", 5, 0)], SCHEMA)
    r = ex.readout_from_rates(df).collect()[0]
    assert r.z is None and r.p_value is None and r.chi2 is None and r.verdict is None
    assert r.n_per_arm is None  # zero effect
    missing = spark.createDataFrame([("credit_card", 10, 3)], SCHEMA)
    r = ex.readout_from_rates(missing).collect()[0]
    assert r.x2 is None and r.diff_pp is None and r.h_min is None


def test_power_at_zero_effect_is_alpha(spark):
    df = spark.createDataFrame([("credit_card", 1000, 100), ("boleto", 500, 50)], SCHEMA)
    r = ex.readout_from_rates(df).collect()[0]
    assert math.isclose(r.power, 0.05, rel_tol=1e-10)


def test_normal_tail_accuracy(spark):
    xs = [0.0, 0.5, 1.0, 2.5, 3.0, 5.0, 10.0, 20.0, 37.0, -1.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_sf("x")).collect()]
    for x, g in zip(xs, got):
        want = 0.5 * math.erfc(x / math.sqrt(2.0))
        assert math.isclose(g, want, rel_tol=1e-11), (x, g, want)


def test_by_state_counts_add_up(spark):
    flags = spark.createDataFrame(
        [("p1", "credit_card", "SP", 1), ("p2", "boleto", "SP", 0), ("p3", "credit_card", "RJ", 0), ("p4", None, "RJ", 1)],
        "person string, first_payment_type string, first_state string, repeat_90d int",
    )
    by = ex.experiment_readout(flags, by=("first_state",)).collect()
    whole = ex.experiment_readout(flags).collect()[0]
    assert sum(r.n1 or 0 for r in by) == whole.n1
    assert sum(r.n2 or 0 for r in by) == whole.n2


def test_scale_settings_grow_with_input():
    from ordersight.session import scale_settings

    small = scale_settings(10 * 1024 * 1024)
    big = scale_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 40_960  # as many as a driver can keep track of
