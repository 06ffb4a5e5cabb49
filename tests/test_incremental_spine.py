"""The stored spine equals a full run however orders arrive, and leaves other buckets alone."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordersight.operators.spine import SPINE_COLUMNS, enrich_orders, order_spine
from ordersight.plans import incremental_spine as inc
from tests.fixtures import edge_tables

START = datetime(2024, 6, 1)


@pytest.fixture()
def tables(spark, scratch_dir):
    """The hand-made orders with made-up load times in no order of purchase, two rows sent again."""
    found = edge_tables(spark)
    rows = [r.asDict() for r in found["shop_orders"].orderBy("order_id").collect()]
    random.Random(5).shuffle(rows)
    rows = [r | {"loaded_at": START + timedelta(hours=i)} for i, r in enumerate(rows)]
    rows += [rows[0] | {"loaded_at": START + timedelta(hours=20)}, rows[4] | {"loaded_at": START + timedelta(hours=20)}]
    found["shop_orders"] = spark.createDataFrame(rows, found["shop_orders"].schema)
    for name, table in found.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    full = order_spine(enrich_orders(found["shop_orders"], found["customers"], found["order_payments"]))
    return scratch_dir, sorted(map(str, full.select(SPINE_COLUMNS).collect()))


def test_loads_add_up_to_a_full_run(spark, tables, monkeypatch):
    folder, full = tables
    state = f"{folder}/state"
    inc.refresh_order_spine(spark, folder, state, until=START + timedelta(hours=4), buckets=5)
    first = inc.stored_buckets(spark, state)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:  # all is written, but the run isn't marked complete
        stopped.setattr(inc, "mark_run", stop)
        with pytest.raises(RuntimeError):
            inc.refresh_order_spine(spark, folder, state, until=START + timedelta(hours=5))
    assert inc.stored_buckets(spark, state) == first

    inc.refresh_order_spine(spark, folder, state, until=START + timedelta(hours=5))
    second = inc.stored_buckets(spark, state)
    assert sum(second[b] != first.get(b) for b in second) <= 1  # one order, one bucket
    found = inc.refresh_order_spine(spark, folder, state)
    assert found.columns == SPINE_COLUMNS and sorted(map(str, found.collect())) == full
    last = inc.stored_buckets(spark, state)
    assert sorted(map(str, inc.refresh_order_spine(spark, folder, state).collect())) == full
    assert inc.stored_buckets(spark, state) == last


def test_a_folder_without_runs_is_an_empty_spine(spark, scratch_dir):
    assert inc.current_spine(spark, scratch_dir).where(F.lit(True)).count() == 0


def test_most_rows_of_other_orders_stay_out_of_the_shuffle(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("order_id"), F.lit(1).alias("payment_sequential"))
    wanted = rows.where("order_id % 100 = 0")
    found = inc._likely_among(rows, wanted, "order_id")
    assert found.columns == rows.columns
    assert found.join(wanted, "order_id", "left_semi").count() == 200
    assert found.count() < 220
