"""Every report as a function of (spark, tables folder).

Each function reads the order tables it needs from ``base_dir`` (Parquet files named
after the tables) and returns a DataFrame. Reports by order number store the numbered orders
first, under the checkpoint folder; the others only build a plan. The batch jobs in
:mod:`ordersight.plans.jobs` compute several reports from one stored spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.dates import month_start
from ordersight.operators import experiments as ex
from ordersight.operators import fits
from ordersight.operators import followup as fu
from ordersight.operators import matching as mt
from ordersight.operators import prompts as pt
from ordersight.operators import propensity as pr
from ordersight.operators import quality as qa
from ordersight.operators import ranking as rk
from ordersight.operators import repeat as rp
from ordersight.operators import retention as rt
from ordersight.operators import revenue as rv
from ordersight.operators import segments as sg
from ordersight.operators import sequential as sq
from ordersight.operators import sketches as sk
from ordersight.operators import spine as sp
from ordersight.sources.outputs import materialize, shared_work_dir
from ordersight.sources.tables import read_order_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_order_table(spark, base_dir, n) for n in names]


def spine_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order spine with its helper day columns."""
    orders, customers, payments = _tables(spark, base_dir, "shop_orders", "customers", "order_payments")
    return sp.spine_from_tables(orders, customers, payments)


def collapse_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per paid order: total paid and primary payment type."""
    (payments,) = _tables(spark, base_dir, "order_payments")
    return sp.collapse_payments(payments)


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept orders with person, state and payment."""
    orders, customers, payments = _tables(spark, base_dir, "shop_orders", "customers", "order_payments")
    return sp.enrich_orders(orders, customers, payments)


def orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept orders with their month, for reports that look at no one's earlier orders."""
    return enrich_orders(spark, base_dir).withColumn("order_month", month_start("ts"))


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    """People's orders by day with the facts of their first order."""
    return sp.history_by_day(enrich_orders(spark, base_dir))


def _history_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.with_first_category(history(spark, base_dir), *_tables(spark, base_dir, "order_items", "products"))


def order_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders with order number, first order, cohort and first payment type."""
    return spine_days(spark, base_dir).select(*sp.SPINE_COLUMNS)


def repeat_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person: 90-day repeat flag and first payment type."""
    return rp.repeat_flags(history(spark, base_dir)).select("person", "first_payment_type", "repeat_90d")


def repeat_rate_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, repeaters and repeat rate per first payment type."""
    return rp.repeat_rate(rp.repeat_flags(history(spark, base_dir)))


def repeat_rate_by_first_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """People, repeaters and repeat rate per state of the first order."""
    flags = rp.repeat_flags(history(spark, base_dir), keep=("first_state",))
    return rp.repeat_rate(flags, arm="first_state")


def arm_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each first payment type's share of all people."""
    return rp.arm_mix(repeat_rate_by_payment(spark, base_dir))


def pair_arms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment (card) and control (bank slip) repeat counts on one row."""
    return ex.pair_arms(repeat_rate_by_payment(spark, base_dir))


def experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole two-arm readout, card versus bank slip, on one row."""
    return ex.readout_from_rates(repeat_rate_by_payment(spark, base_dir))


def observed_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference in points and relative lift in percent."""
    return experiment_readout(spark, base_dir).select("diff_pp", "rel_lift_pct")


def effect_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohen's h between the arms."""
    return experiment_readout(spark, base_dir).select("cohens_h")


def detectable_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest h the actual arms detect at alpha 0.05 and power 0.80."""
    return experiment_readout(spark, base_dir).select("h_min")


def detectable_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detectable effect in points above the control rate."""
    return experiment_readout(spark, base_dir).select("h_min", "detectable_gap_pp")


def required_sample_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per arm and in total for a balanced test of the observed effect."""
    return experiment_readout(spark, base_dir).select("n_per_arm", "n_total")


def achieved_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-hoc two-sided power at the observed effect."""
    return experiment_readout(spark, base_dir).select("power")


def two_proportion_ztest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled two-sided z-test."""
    return experiment_readout(spark, base_dir).select("z", "p_value")


def difference_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newcombe interval for the difference, in points."""
    return experiment_readout(spark, base_dir).select("ci_low_pp", "ci_high_pp")


def chi_square_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson chi-square on the 2x2 table."""
    return experiment_readout(spark, base_dir).select("chi2", "chi2_p_value")


def test_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reject or keep equal repeat rates at alpha 0.05."""
    return experiment_readout(spark, base_dir).select("p_value", "verdict")


def experiment_readout_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readout for every state of the first order, in one job."""
    flags = rp.repeat_flags(history(spark, base_dir), keep=("first_state",))
    rates = rp.repeat_rate(flags, by=("first_state",))
    out = ex.readout_from_rates(rates, by=("first_state",))
    return out.select(
        "first_state", "x1", "n1", "x2", "n2", "diff_pp", "cohens_h", "h_min", "n_per_arm", "power", "z",
        "p_value", "ci_low_pp", "ci_high_pp", "chi2", "verdict",
    )


def wilson_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilson interval of the repeat rate per labelled first payment type."""
    return ex.wilson_intervals(repeat_rate_by_payment(spark, base_dir))


def interval_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each pair of payment types' intervals overlap."""
    return ex.interval_overlap(wilson_intervals(spark, base_dir))


def plan_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per arm to detect one more point over each type's rate."""
    return ex.plan_experiment(repeat_rate_by_payment(spark, base_dir))


def ship_decision(spark: SparkSession, base_dir: str, guardrail: bool = True) -> DataFrame:
    """Ship if the lift is at least a point, significant, and the guardrail holds."""
    return ex.ship_decision(experiment_readout(spark, base_dir), guardrail=guardrail)


def cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (person, cohort month, months since cohort)."""
    return rt.cohort_activity(history(spark, base_dir))


def cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """New people per cohort month."""
    return rt.cohort_sizes(cohort_activity(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active people and percent of cohort for offsets 0 to 6."""
    return rt.cohort_retention(history(spark, base_dir))


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention pivoted to one column per offset."""
    return rt.retention_matrix(cohort_retention(spark, base_dir))


def retention_curve(spark: SparkSession, base_dir: str, min_cohort_size: int = 500) -> DataFrame:
    """Mean retention by offset over cohorts of at least ``min_cohort_size``."""
    return rt.retention_curve(cohort_retention(spark, base_dir), min_cohort_size=min_cohort_size)


def retention_by_first_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention per state of the first order."""
    return rt.cohort_retention(history(spark, base_dir), by=("first_state",))


def cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per cohort and offset, total and per member."""
    return rt.cohort_revenue(history(spark, base_dir))


def repeat_rate_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """90-day repeat rate per cohort month."""
    flags = rp.repeat_flags(history(spark, base_dir), keep=("cohort_month",))
    return rt.repeat_rate_by_cohort(flags)


def time_to_second_order_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kaplan-Meier curve of days to the second order."""
    return rt.time_to_second_order(history(spark, base_dir))


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue, running total and growth per month."""
    return rv.monthly_revenue(orders_by_month(spark, base_dir))


def monthly_revenue_min_base(spark: SparkSession, base_dir: str, min_base_orders: int = 500) -> DataFrame:
    """Monthly revenue with growth blanked after months below ``min_base_orders`` orders."""
    return rv.monthly_revenue(orders_by_month(spark, base_dir), min_base_orders=min_base_orders)


def monthly_revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per order state."""
    return rv.monthly_revenue(orders_by_month(spark, base_dir), by=("state",))


def repeat_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and mean and median days since the previous order, per order number."""
    return rv.repeat_gap(spine_days(spark, base_dir))


def state_revenue_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by revenue."""
    return rv.revenue_leaderboard(orders_by_month(spark, base_dir), "state")


def payment_type_revenue_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary payment types ranked by revenue."""
    return rv.revenue_leaderboard(orders_by_month(spark, base_dir), "payment_type")


def daily_orders_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest 30 order days with the seven-listed-day mean."""
    return rv.daily_orders_ma(orders_by_month(spark, base_dir))


def new_vs_returning_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, first and repeat orders and revenue."""
    return rv.new_vs_returning_monthly(history(spark, base_dir))


def category_sales_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product categories ranked by goods value in kept orders."""
    orders, customers, items, products = _tables(spark, base_dir, "shop_orders", "customers", "order_items", "products")
    return rv.category_sales_leaderboard(sp.kept_orders(orders, customers), items, products)


def order_line_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept order: lines, distinct products, goods value and freight."""
    orders, customers, items = _tables(spark, base_dir, "shop_orders", "customers", "order_items")
    return rv.order_line_summary(sp.kept_orders(orders, customers), items)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline counts of the raw orders before the status filter."""
    orders, customers = _tables(spark, base_dir, "shop_orders", "customers")
    return qa.dataset_summary(orders, customers)


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each known defect in the raw order tables."""
    orders, customers, items, payments = _tables(
        spark, base_dir, "shop_orders", "customers", "order_items", "order_payments"
    )
    return qa.data_quality_report(orders, customers, items, payments)


def payment_item_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, payments against item prices plus freight."""
    items, payments = _tables(spark, base_dir, "order_items", "order_payments")
    return qa.payment_item_reconciliation(items, payments)


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase month, late-loaded orders and the largest delay."""
    (orders,) = _tables(spark, base_dir, "shop_orders")
    return qa.late_arrival_profile(orders)


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per person with lifetime orders, revenue and first-order facts."""
    return qa.customer_lifetime_summary(history(spark, base_dir))


def approx_monthly_active_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct people ordering per month."""
    return sk.approx_monthly_active_people(orders_by_month(spark, base_dir))


def approx_cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched new people per cohort month."""
    return sk.approx_cohort_sizes(history(spark, base_dir))


def approx_repeat_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched median and 90th percentile of days since the previous order."""
    return sk.approx_repeat_gap_quantiles(spine_days(spark, base_dir))


def repeat_propensity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted chance of a 90-day repeat per person from first-order facts."""
    return pr.repeat_propensity_scores(history(spark, base_dir)).select("person", "repeat_90d", "score")


def propensity_matched_repeat_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card versus bank-slip repeat-rate difference after matching on propensity."""
    return pr.propensity_matched_repeat_effect(pr.treatment_propensity_scores(history(spark, base_dir)))


def approval_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase month, share approved and hours from purchase to approval."""
    (orders,) = _tables(spark, base_dir, "shop_orders")
    return qa.approval_lag_profile(orders)


def installments_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rows, orders and value by payment type and instalments."""
    (payments,) = _tables(spark, base_dir, "order_payments")
    return qa.installments_mix(payments)


def retention_by_first_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention per main product category of the first order."""
    return rt.cohort_retention(_history_by_category(spark, base_dir), by=("first_category",))


def retention_by_first_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention per quartile of the amount paid for the first order."""
    segments = ("value_quartile", "value_from", "value_to")
    return rt.cohort_retention(sg.with_value_quartile(history(spark, base_dir)), by=segments)


def retention_curve_by_first_state(spark: SparkSession, base_dir: str, min_cohort_size: int = 500) -> DataFrame:
    """Mean retention by offset within each state of the first order."""
    cells = retention_by_first_state(spark, base_dir)
    return rt.retention_curve(cells, min_cohort_size=min_cohort_size, by=("first_state",))


def repeat_segment_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """States, categories and order-value quartiles whose repeat rate differs from the rest."""
    return sg.repeat_segment_screen(sg.with_value_quartile(_history_by_category(spark, base_dir)))


def second_order_logrank_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether card-first and bank-slip-first people return equally fast."""
    return rt.second_order_logrank(history(spark, base_dir))


def daily_orders_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order day with the seven-listed-day mean."""
    return rv.daily_orders_ma(orders_by_month(spark, base_dir), limit=None)


def seller_revenue_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers ranked by goods value in kept orders."""
    orders, customers, items = _tables(spark, base_dir, "shop_orders", "customers", "order_items")
    return rv.seller_revenue_leaderboard(sp.kept_orders(orders, customers), items)


def matched_repeat_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card versus bank slip among people with alike baskets, states and categories."""
    (items,) = _tables(spark, base_dir, "order_items")
    return mt.matched_effect(mt.basket_scores(_history_by_category(spark, base_dir), items))


def reengagement_test_assignment(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Recent first-time buyers and the group that each is assigned to at random.

    ``folder`` keeps the assignments from run to run; without it, the run starts a new table under
    the checkpoint folder.
    """
    people = fu.recent_first_buyers(history(spark, base_dir))
    return fu.assign(people, folder or shared_work_dir(spark, "reengagement-test"))


def _followup_outcomes(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    days = materialize(history(spark, base_dir), "history")
    saved = fu.assign(fu.people_to_read_out(days), folder or shared_work_dir(spark, "reengagement-readout"))
    return fu.outcomes(days, saved)


def reengagement_test_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The follow-up test on one row: repeat rates, tested guardrail and ship decision."""
    return fu.followup_readout(_followup_outcomes(spark, base_dir))


def order_value_guardrail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap interval for the difference in mean order value between the test's groups."""
    return fu.bootstrap_guardrail(_followup_outcomes(spark, base_dir))


def category_reorder_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What people buy in their second order, by category of the first."""
    return pt.category_reorder_prompts(spine_days(spark, base_dir), *_tables(spark, base_dir, "order_items", "products"))


def reorder_prompt_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent first-time buyers with the category to suggest and the day to do so.

    One stored spine serves both sides, and categories are looked up for the listed people alone.
    """
    spine = spine_days(spark, base_dir)
    lines = _tables(spark, base_dir, "order_items", "products")
    people = materialize(fu.recent_first_buyers(spine, keep=("first_order_id",)), "recent-buyers")
    return pt.reorder_prompt_list(sg.with_first_category(people, *lines), pt.category_reorder_prompts(spine, *lines))


def sequential_test_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card versus bank slip at five planned looks."""
    days = history(spark, base_dir)
    flags = rp.repeat_flags(days, keep=("first_ts",))
    return sq.sequential_readout(flags, days.agg(F.max("day")).scalar())


def return_time_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people ever return, and how fast."""
    return fits.return_time_model(rt.second_order_times(history(spark, base_dir)))


def segment_repeat_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeat rate by payment, state, category and order value, small segments drawn to the mean."""
    by = ("first_payment_type", "first_state", "first_category", "value_quartile")
    people = sg.with_value_quartile(_history_by_category(spark, base_dir))
    flags = rp.repeat_flags(people, keep=by[1:])
    return fits.segment_repeat_estimates(materialize(flags, "segment-flags"), by)


def order_value_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact percentiles of the amount paid per order, by payment type."""
    shares = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    return rk.exact_percentiles(enrich_orders(spark, base_dir), "paid", shares, by="payment_type", count="orders")
