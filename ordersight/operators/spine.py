"""Order spine: one row per kept order with its place in the person's history.

Most reports only need to know a person's first order and whether others followed; they
read :func:`history_by_day`. Reports by order number read the spine. Numbering a person's
orders with a single window partitioned by person would put all of one heavy buyer's orders into one
task, however many orders they have. Instead:

* the orders are range-partitioned on the full sort key (person, ts, order_id), so the
  partitions are contiguous slices of the global order and a heavy buyer's history is cut
  into as many slices as its size needs; no slice is larger than a range partition;
* a window partitioned by (slice, person) numbers the orders inside each slice and
  gives each its previous order day and the slice's first order;
* only a person whose history crosses a slice boundary needs a correction, and each
  boundary cuts at most one person, so the corrections (orders on earlier slices, the
  last order day of the previous slice, the person's first order) come from at most two
  rows per slice. That table is bounded by the partition count, not by the data, so it is
  broadcast and the numbered orders meet it without a shuffle.

The order number is the slice's base count plus the position within the slice, which
equals ``row_number()`` over the person ordered by (ts, order_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.dates import month_start
from ordersight.functions.numeric import money, money_double
from ordersight.sources.outputs import materialize as materialize_rows

CANCELLED = "canceled"

SPINE_COLUMNS = [
    "order_id",
    "person",
    "state",
    "order_status",
    "ts",
    "paid",
    "payment_type",
    "order_month",
    "order_seq",
    "first_ts",
    "cohort_month",
    "first_payment_type",
    "first_state",
]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows.

    Copies collapse in a map-side partial aggregate before anything is shuffled, so a
    group of copies holding a large share of all rows never travels to one task; only
    distinct rows reach the later join or aggregate on the table's key.
    """
    return df.dropDuplicates()


def collapse_payments(payments: DataFrame) -> DataFrame:
    """One row per paid order: exact total paid and the primary payment type.

    Exact repeated payment rows count once. ``paid`` is the decimal sum of the non-NULL
    values (NULL if all are NULL). The primary type is the type of the smallest
    (payment_sequential, payment_type) pair among rows where both are present, so the
    lowest sequence wins even when it is not 1 and a tie goes to the smallest type text.
    Orders that appear in no order table are kept.
    """
    p = distinct_rows(
        payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    )
    usable = F.when(
        F.col("payment_sequential").isNotNull() & F.col("payment_type").isNotNull(),
        F.struct(F.col("payment_sequential").alias("seq"), F.col("payment_type").alias("type")),
    )
    return p.groupBy("order_id").agg(
        money_double(F.sum(money("payment_value"))).alias("paid"),
        F.min(usable).getField("type").alias("payment_type"),
    )


def kept_orders(orders: DataFrame, customers: DataFrame, exclude_status: tuple[str, ...] = (CANCELLED,)) -> DataFrame:
    """Distinct orders with a status outside ``exclude_status``, a purchase time and a customer row.

    Returns order_id, person, state, order_status, ts. Status matching is exact text.
    """
    o = orders.select(
        "order_id", "customer_id", "order_status", F.col("order_purchase_timestamp").alias("ts")
    ).filter(
        F.col("order_status").isNotNull()
        & ~F.col("order_status").isin(*exclude_status)
        & F.col("ts").isNotNull()
    )
    o = distinct_rows(o)
    c = distinct_rows(
        customers.select("customer_id", F.col("customer_unique_id").alias("person"), F.col("customer_state").alias("state")),
    )
    return o.join(c, "customer_id", "inner").select("order_id", "person", "state", "order_status", "ts")


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    exclude_status: tuple[str, ...] = (CANCELLED,),
) -> DataFrame:
    """Kept orders with person, the order's state, and payment.

    Drops cancelled orders, NULL statuses, NULL purchase times and orders without a
    customer row; unpaid orders stay with NULL ``paid`` and ``payment_type``.
    """
    o = orders.select(
        "order_id", "customer_id", "order_status", F.col("order_purchase_timestamp").alias("ts")
    ).filter(
        F.col("order_status").isNotNull()
        & ~F.col("order_status").isin(*exclude_status)
        & F.col("ts").isNotNull()
    )
    o = distinct_rows(o)
    paid = o.join(collapse_payments(payments), "order_id", "left")
    c = distinct_rows(
        customers.select("customer_id", F.col("customer_unique_id").alias("person"), F.col("customer_state").alias("state")),
    )
    return paid.join(c, "customer_id", "inner").select(
        "order_id", "person", "state", "order_status", "ts", "paid", "payment_type"
    )


def spine_with_days(enriched: DataFrame, materialize: bool = True, slices: int | None = None) -> DataFrame:
    """The order spine plus helper columns: ``day`` (purchase date), ``prev_order_day``
    (purchase date of the person's previous order, NULL for the first), and those that
    reports share with :func:`history_by_day`.

    ``slices`` is the number of range partitions (default: the session's shuffle
    partitions). With ``materialize`` the numbered rows are written once as Parquet into
    the session's checkpoint folder, so the boundary corrections and the rows both read
    them instead of each re-running the scans and joins behind ``enriched``; it also cuts
    the lineage that a lost executor would otherwise replay.
    """
    n = slices or int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        enriched.withColumn("day", F.to_date("ts"))
        .repartitionByRange(n, "person", "ts", "order_id")
        .withColumn("_slice", F.spark_partition_id())
    )
    group = Window.partitionBy("_slice", "person")
    ordered = group.orderBy("ts", "order_id")
    numbered = sliced.select(
        "*",
        F.row_number().over(ordered).alias("_pos"),
        F.lag("day").over(ordered).alias("_prev_day"),
        F.count(F.lit(1)).over(group).alias("_n"),
        F.max("day").over(group).alias("_last_day"),
        F.first(F.struct("ts", "order_id", "payment_type", "state", "paid", "order_status")).over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("_first"),
    )
    if materialize:
        numbered = materialize_rows(numbered, "spine")
    heads = numbered.filter(F.col("_pos") == 1).select("_slice", "person", "_n", "_last_day", "_first")
    # Slices are contiguous key ranges, so only a slice's first and last person can
    # continue on a neighbouring slice: at most two candidate rows per slice.
    # A NULL person sorts first and is one group, as in a window partitioned by person.
    ends = heads.groupBy("_slice").agg(
        F.min("person").alias("_lo"), F.max("person").alias("_hi"), F.bool_or(F.col("person").isNull()).alias("_null")
    )
    at_end = heads["person"].isin(ends["_lo"], ends["_hi"]) | (heads["person"].isNull() & ends["_null"])
    edge = heads.join(F.broadcast(ends), (heads["_slice"] == ends["_slice"]) & at_end).select(heads["*"])
    across = Window.partitionBy("person").orderBy("_slice")
    fixes = edge.select(
        F.col("_slice").alias("_fix_slice"),
        F.col("person").alias("_fix_person"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"),
        F.lag("_last_day").over(across).alias("_slice_prev_day"),
        F.first("_first").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "_person_first"
        ),
    )
    s = numbered.join(
        F.broadcast(fixes),
        (numbered["_slice"] == fixes["_fix_slice"]) & numbered["person"].eqNullSafe(fixes["_fix_person"]),
        "left",
    )
    first = F.coalesce(F.col("_person_first"), F.col("_first"))
    return s.select(
        "order_id",
        "person",
        "state",
        "order_status",
        "ts",
        "paid",
        "payment_type",
        month_start("ts").alias("order_month"),
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_pos")).cast("long").alias("order_seq"),
        first.getField("ts").alias("first_ts"),
        month_start(first.getField("ts")).alias("cohort_month"),
        first.getField("payment_type").alias("first_payment_type"),
        first.getField("state").alias("first_state"),
        first.getField("order_id").alias("first_order_id"),
        first.getField("paid").alias("first_paid"),
        first.getField("order_status").alias("first_status"),
        F.lit(1).cast("long").alias("orders"),
        "day",
        F.when(F.col("_pos") > 1, F.col("_prev_day")).otherwise(F.col("_slice_prev_day")).alias("prev_order_day"),
    )


def history_by_day(enriched: DataFrame) -> DataFrame:
    """One row per person and purchase day, with the facts of the person's first order.

    ``orders``, ``paid`` and ``paid_orders`` sum up the day, ``ts`` is its latest purchase time and
    ``order_seq`` the number of the day's last order. Orders collapse before they are
    shuffled, so the window per person runs over days, however many orders someone places.
    """
    first = F.struct("ts", "order_id", "payment_type", "state", "paid", "order_status")
    days = enriched.groupBy("person", F.to_date("ts").alias("day")).agg(
        F.min(first).alias("_first"),
        F.max("ts").alias("ts"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(money("paid")).alias("paid"),
        F.count("paid").alias("paid_orders"),
    )
    upto = Window.partitionBy("person").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({"order_seq": F.sum("orders").over(upto), "_first": F.first("_first").over(upto)})
    return days.select(
        "person",
        "day",
        "ts",
        "orders",
        "paid",
        "paid_orders",
        "order_seq",
        month_start("ts").alias("order_month"),
        F.col("_first.ts").alias("first_ts"),
        month_start(F.col("_first.ts")).alias("cohort_month"),
        F.col("_first.payment_type").alias("first_payment_type"),
        F.col("_first.state").alias("first_state"),
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.paid").alias("first_paid"),
        F.col("_first.order_status").alias("first_status"),
    )


def order_spine(enriched: DataFrame) -> DataFrame:
    """Enriched orders with order_month, order_seq (1-based, by ts then order_id as text),
    first_ts, cohort_month, first_payment_type and first_state.

    The first order's payment type and state set the person's arm and segment; a
    cancelled first order was filtered out before numbering, so it never sets the cohort.
    """
    return spine_with_days(enriched).select(*SPINE_COLUMNS)


def spine_from_tables(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Spine with helper day columns, straight from the three raw tables."""
    return spine_with_days(enrich_orders(orders, customers, payments))
