"""Sketches stay within their error bounds; the propensity model obeys its score laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ordersight.operators import propensity as pr
from ordersight.operators import sketches as sk
from ordersight.plans import from_tables as ft


@pytest.fixture(scope="module")
def spine(spark, data_root):
    return ft.spine_days(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_sketches_within_five_percent(spine):
    exact = {r.order_month: r.n for r in spine.groupBy("order_month").agg(F.count_distinct("person").alias("n")).collect()}
    for r in sk.approx_monthly_active_people(spine).collect():
        assert abs(r.people_estimate - exact[r.order_month]) <= 0.05 * exact[r.order_month]
    sizes = {r.cohort_month: r.n for r in spine.groupBy("cohort_month").agg(F.count_distinct("person").alias("n")).collect()}
    est = sk.approx_cohort_sizes(spine).collect()
    assert {r.cohort_month for r in est} == set(sizes)
    for r in est:
        assert abs(r.size_estimate - sizes[r.cohort_month]) <= 0.05 * sizes[r.cohort_month]


def test_gap_quantiles_are_observed_ranks(spine):
    gaps = spine.filter(F.col("order_seq") >= 2).select(
        "order_seq", F.datediff("day", "prev_order_day").alias("gap")
    ).collect()
    by_seq = {}
    for r in gaps:
        by_seq.setdefault(r.order_seq, []).append(r.gap)
    for r in sk.approx_repeat_gap_quantiles(spine).collect():
        values = sorted(by_seq[r.order_seq])
        n = len(values)
        assert r.n_orders == n
        assert r.median_gap <= r.p90_gap
        for q, got in ((0.5, r.median_gap), (0.9, r.p90_gap)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_propensity_score_laws(spine):
    scores = pr.repeat_propensity_scores(spine)
    overall = scores.agg(F.avg("score").alias("s"), F.avg("repeat_90d").alias("y")).first()
    assert abs(overall.s - overall.y) <= 0.001
    for r in scores.groupBy("first_payment_type").agg(
        F.avg("score").alias("s"), F.avg("repeat_90d").alias("y")
    ).collect():
        assert abs(r.s - r.y) <= 0.005
    assert scores.filter((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0


def test_matched_effect_counts(spine):
    out = pr.propensity_matched_repeat_effect(pr.treatment_propensity_scores(spine)).first()
    treated = spine.filter((F.col("order_seq") == 1) & (F.col("first_payment_type") == "credit_card")).count()
    assert 0 < out.matched_treated <= treated
    assert out.strata_used >= 1


def test_people_are_worked_out_once_per_fit(spark):
    rows = spark.range(700).selectExpr("double(id % 7 = 0) label", "string(id % 5) state", "double(id % 11) paid")
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    people = rows.mapInArrow(watched, "label double, state string, paid double")
    pr.logistic_scores(people, "label", ["state"], ["paid"], max_iter=5).agg(F.avg("score")).collect()
    assert seen.value == 700
