"""Ranks, windows and percentiles over slices, against plain pandas."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordersight.operators import matching, ranking, revenue
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("slices", [1, 7])
def test_ranks_match_a_plain_window_with_ties_across_slices(spark, slices):
    rng = random.Random(1)
    rows = [(f"s{i}", rng.choice([None, 0, 5, 5, 5, rng.randrange(40)])) for i in range(300)]
    totals = spark.createDataFrame(rows, "seller string, value int").withColumn("value", F.col("value").cast("decimal(28,2)"))
    names = ("value", "rank", "pct", "cumulative")
    plain = revenue.rank_with_shares(totals, *names).toPandas()
    assert_same_rows(ranking.rank_many_with_shares(totals, *names, slices=slices), plain)


def test_percentiles_of_uneven_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", "b", None]), round(rng.expovariate(0.01), 1)) for _ in range(500)] + [("one", 3.5), ("none", None)]
    shares = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    found = ranking.exact_percentiles(spark.createDataFrame(rows, "kind string, paid double"), "paid", shares, by="kind", slices=5).collect()
    groups = {k: [v for x, v in rows if x == k] for k in ("a", "b", None, "one")}
    assert len(found) == len(groups)
    for r in found:
        assert r.rows == len(groups[r.kind])
        assert [r.p10, r.p50, r.p99] == pytest.approx(list(np.quantile(groups[r.kind], list(shares.values()))))


def test_matched_effect_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.random() < 0.6, int(rng.random() < 0.3), rng.choice([0.2, 0.21, round(rng.random(), 3)])) for _ in range(400)]
    rows += [(True, 1, 1.5)]  # no control is near
    people = pd.DataFrame(rows, columns=["treated", "repeat_90d", "score"])
    controls = people[~people.treated]
    differences = []
    for t in people[people.treated].itertuples():
        near = controls[(controls.score - t.score).abs() <= 0.0105]
        if len(near):
            differences.append(t.repeat_90d - near.repeat_90d.mean())
    found = matching.matched_effect(spark.createDataFrame(people), caliper=0.0105, slices=6).first()
    assert (found.treated, found.controls, found.matched_treated) == (len(people) - len(controls), len(controls), len(differences))
    assert found.matched_diff_pp == pytest.approx(100 * np.mean(differences))
    assert found.ci_low_pp < found.matched_diff_pp < found.ci_high_pp
    nobody = matching.matched_effect(spark.createDataFrame(people).where("treated"))
    assert nobody.first().asDict() | {"treated": 0} == dict(treated=0, controls=0, raw_diff_pp=None, matched_treated=0, matched_diff_pp=None, ci_low_pp=None, ci_high_pp=None)
