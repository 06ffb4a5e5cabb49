"""Boundaries and fits, against published values and planted parameters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.operators import fits, sequential
from ordersight.plans import from_tables as ft


@pytest.mark.parametrize(("looks", "boundary"), [([1], 1.960), ([1, 2], 2.178), ([1, 2, 3, 4, 5], 2.413), ([2, 2, 4, 4], 2.178)])
def test_boundaries_match_published_ones(looks, boundary):
    assert sequential.pocock_boundary(looks) == pytest.approx(boundary, abs=6e-4)
    assert sequential.pocock_boundary([]) is None


def test_looks_follow_the_calendar(spark):
    rows = [("credit_card" if i % 3 else "boleto", int(i % 3 == 1), i) for i in range(100)] + [("voucher", 1, 5), ("boleto", 1, 400)]
    flags = spark.createDataFrame(rows, "first_payment_type string, repeat_90d int, day int")
    flags = flags.withColumn("first_ts", F.expr("date_add(date '2024-01-01', day)"))
    found = sequential.sequential_readout(flags, F.lit("2024-12-31").cast("date")).collect()
    assert [(r.look, r.n1 + r.n2) for r in found] == [(k, 20 * k) for k in range(1, 6)]
    assert found[-1].crossed and found[-1].x2 == 0 and found[-1].boundary == pytest.approx(2.413, abs=2e-3)
    assert sequential.sequential_readout(flags, F.lit("2023-01-01").cast("date")).count() == 0


def test_return_times_recover_planted_parameters():
    rng = np.random.default_rng(4)
    n, share, shape, scale = 200_000, 0.3, 1.4, 80.0
    day = np.where(rng.random(n) < share, scale * rng.weibull(shape, n), np.inf)
    seen = rng.integers(30, 900, n)
    event = np.floor(day) <= seen
    counts = lambda some: np.bincount(np.where(event, np.where(event, day, 0), seen)[some].astype(int), minlength=900).astype(float)
    found = fits.return_time_fit(np.arange(900.0), counts(event), counts(~event))
    assert found[:3] == pytest.approx((share, shape, scale), rel=0.03)
    assert found[3] > 100


def test_rates_of_segments_that_differ_are_told_from_chance():
    rng = np.random.default_rng(5)
    n = rng.integers(1, 200, 4_000).astype(float)
    fit = lambda rate: fits.rate_spread_fit(n, rng.binomial(n.astype(int), rate).astype(float), np.ones(len(n)))
    mean, size = fit(rng.beta(2, 18, len(n)))
    assert mean == pytest.approx(0.1, abs=0.005) and size == pytest.approx(20, rel=0.15)
    mean, size = fit(np.full(len(n), 0.1))
    assert size is None or size > 500


def test_models_over_the_tables_keep_all_people(spark, data_root):
    tables = f"{data_root}/sf0.01"
    flags = ft.repeat_flags(spark, tables).agg(F.count("*").alias("n"), F.sum("repeat_90d").alias("x")).first()
    segments = ft.segment_repeat_estimates(spark, tables).agg(F.sum("people").alias("n"), F.sum("repeaters_90d").alias("x")).first()
    model = ft.return_time_model(spark, tables).first()
    assert tuple(segments) == tuple(flags) and model.people == flags.n and model.chi2 >= 0
