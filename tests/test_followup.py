"""The follow-up test and reorder prompts, on small hand-made and given order histories."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordersight.operators import followup
from ordersight.operators import spine as sp
from ordersight.plans import from_tables as ft

PEOPLE = "person string, as_of_date date, first_order_date date, first_payment_type string, first_state string, arm string"


def people(spark, ids, day):
    day = pd.Timestamp(day).date()
    return spark.createDataFrame([(f"p{i}", day, day, None, "SP", "control") for i in ids], PEOPLE)


def test_assignments_stand_and_nobody_is_added_twice(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "saved")
    followup.assign(people(spark, range(5), "2024-01-01"), folder)
    people(spark, range(90, 95), "2024-01-02").write.parquet(os.path.join(folder, "parts", "stopped"))  # no marker followed
    saved = followup.assign(people(spark, range(3, 8), "2024-02-01"), folder).collect()
    assert sorted(r.person for r in saved) == [f"p{i}" for i in range(8)]
    assert {r.person for r in saved if r.as_of_date.month == 1} == {f"p{i}" for i in range(5)}
    assert followup.assign(people(spark, range(8), "2024-03-01"), folder).count() == 8


def test_recent_first_buyers_by_plain_count(spark, data_root):
    tables = f"{data_root}/sf0.001"
    orders = ft.order_spine(spark, tables).toPandas()
    end = orders.ts.max().normalize()
    single = orders.groupby("person").filter(lambda g: len(g) == 1)
    single = single[(single.order_status == "delivered") & (end - single.ts.dt.normalize()).dt.days.between(14, 56)]
    found = ft.reengagement_test_assignment(spark, tables).collect()
    assert sorted(r.person for r in found) == sorted(single.person)
    arm = lambda p: "treatment" if hashlib.sha256(p.encode()).hexdigest()[0] in "01234567" else "control"
    assert all(r.arm == arm(r.person) for r in found)


def test_readout_and_bootstrap_agree_with_plain_sums(spark, data_root):
    tables = f"{data_root}/sf0.01"
    orders = ft.order_spine(spark, tables).toPandas()
    end, day = orders.ts.max().normalize(), orders.ts.dt.normalize()
    first = orders[(orders.order_seq == 1) & (orders.order_status == "delivered") & ((end - day).dt.days >= 90)].set_index("person")
    later = orders[(orders.order_seq > 1) & orders.person.isin(first.index) & (day - orders.first_ts.dt.normalize()).dt.days.between(0, 90)]
    in_arm = lambda people: np.array([hashlib.sha256(p.encode()).hexdigest()[0] < "8" for p in people], bool)
    row = ft.reengagement_test_readout(spark, tables).first()
    assert (row.n1, row.n2) == (in_arm(first.index).sum(), (~in_arm(first.index)).sum())
    assert row.x1 == later[in_arm(later.person)].person.nunique()
    paid = later[later.paid.notna()]
    value, spread = [], 0.0
    for arm in (in_arm(paid.person), ~in_arm(paid.person)):
        each = paid[arm].groupby("person").paid.agg(["sum", "count"])
        value.append(each["sum"].sum() / each["count"].sum())
        spread += ((each["sum"] - value[-1] * each["count"]) ** 2).sum() / each["count"].sum() ** 2
    assert [row.value1, row.value2] == pytest.approx(value)
    assert row.value_high == pytest.approx(value[0] - value[1] + 1.959964 * spread**0.5)
    drawn = ft.order_value_guardrail(spark, tables).first()
    assert drawn.value_diff == pytest.approx(value[0] - value[1])
    assert drawn.value_high - drawn.value_low == pytest.approx(row.value_high - row.value_low, rel=0.2)


def test_prompts_match_plain_pairs(spark, data_root):
    tables = f"{data_root}/sf0.001"
    orders = ft.order_spine(spark, tables).toPandas()
    read = lambda name: pd.read_parquet(f"{tables}/{name}.parquet")
    lines = read("order_items").merge(read("products")[["product_id", "product_category_name"]]).dropna(subset="product_category_name")
    lines = lines[["order_id", "product_category_name"]].drop_duplicates().merge(orders[["order_id", "person", "order_seq", "ts"]])
    first, second = (lines[lines.order_seq == i] for i in (1, 2))
    pairs = first.merge(second, on="person", suffixes=("", "_next"))
    pairs["days"] = (pairs.ts_next.dt.normalize() - pairs.ts.dt.normalize()).dt.days
    expected = pairs.groupby(["product_category_name", "product_category_name_next"]).agg(people=("person", "nunique"), days=("days", "median"))
    found = ft.category_reorder_prompts(spark, tables).collect()
    assert {(r.category, r.next_category): (r.people, r.median_days) for r in found} == {k: (v.people, v.days) for k, v in expected.iterrows()}
    assert {r.category: r.buyers for r in found}.items() <= first.groupby("product_category_name").person.nunique().to_dict().items()
    prompts = ft.reorder_prompt_list(spark, tables)
    assert prompts.count() == ft.reengagement_test_assignment(spark, tables).count()
    assert prompts.where("first_category is null and prompt_category is not null").count() == 0
    assert prompts.groupBy("first_category").agg(F.count_distinct("prompt_category").alias("n")).where("n > 1").count() == 0


def test_prompt_list_numbers_the_orders_once(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    by_day = followup.recent_first_buyers(ft.history(spark, tables)).select("person", "first_order_date").collect()
    joined, enrich = [], sp.enrich_orders
    monkeypatch.setattr(sp, "enrich_orders", lambda *args: joined.append(1) or enrich(*args))
    listed = ft.reorder_prompt_list(spark, tables)
    assert sorted(listed.select("person", "first_order_date").collect()) == sorted(by_day)
    assert len(joined) == 1
