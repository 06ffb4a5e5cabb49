"""Propensity of a 90-day repeat order, and a repeat-rate comparison matched on it.

The model is an unpenalised logistic regression (maximum likelihood with intercept)
fitted with ``pyspark.ml``, whose optimiser aggregates gradients across partitions, so
training scales with the number of people. Features come from the person's first order
only: first payment type and first state as categories (NULL is a category of its own),
the order's paid value (NULL as 0 plus a missing indicator) and the number of calendar
months from ``origin`` to the first order's month.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.dates import calendar_days, month_offset
from ordersight.functions.numeric import percent
from ordersight.operators.experiments import CONTROL, TREATMENT
from ordersight.sources.outputs import materialize

_EDGE = 1e-12

# Stands for a NULL category; a NUL character never occurs in real labels.
MISSING_LABEL = "\u0000missing"


def first_order_features(spine: DataFrame, horizon_days: int = 90, origin: str = "2022-01-01") -> DataFrame:
    """One row per person: label and first-order facts used as model inputs."""
    within = (F.col("order_seq") >= 2) & calendar_days("first_ts", "ts").between(0, horizon_days)
    people = spine.groupBy("person").agg(
        F.max(F.when(within, 1).otherwise(0)).cast("int").alias("repeat_90d"),
        F.any_value("first_payment_type").alias("first_payment_type"),
        F.any_value("first_state").alias("first_state"),
        F.any_value("first_paid").alias("first_paid"),
        F.any_value("cohort_month").alias("cohort_month"),
    )
    return people.select(
        "person",
        "repeat_90d",
        "first_payment_type",
        "first_state",
        F.coalesce("first_payment_type", F.lit(MISSING_LABEL)).alias("_type_label"),
        F.coalesce("first_state", F.lit(MISSING_LABEL)).alias("_state_label"),
        F.coalesce("first_paid", F.lit(0.0)).alias("_paid"),
        F.col("first_paid").isNull().cast("double").alias("_paid_missing"),
        month_offset(F.lit(origin).cast("date"), "cohort_month").cast("double").alias("_month_index"),
    )


def logistic_scores(
    feats: DataFrame, label: str, categoricals: list[str], numerics: list[str], max_iter: int
) -> DataFrame:
    """Fit an unpenalised logistic regression and add its fitted probability as ``score``.

    The features are stored first: each stage of the fit, the scoring and any later pass over
    the scores would otherwise work out everyone's order history again.
    """
    feats = materialize(feats, "features")
    ix = [f"_{c}_ix" for c in categoricals]
    vec = [f"_{c}_vec" for c in categoricals]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=categoricals, outputCols=ix, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=ix, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec + numerics, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                               fitIntercept=True, standardization=True, maxIter=max_iter, tol=1e-10,
                               family="binomial", probabilityCol="_prob", rawPredictionCol="_raw",
                               predictionCol="_pred"),
        ]
    )
    scored = pipeline.fit(feats).transform(feats)
    # A category without a single positive (or negative) label has no finite optimum;
    # its fitted probability underflows to exactly 0 or 1 in doubles, so it is held
    # just inside the open interval, far below any tolerance of the mean.
    prob = F.least(F.greatest(vector_to_array("_prob")[1], F.lit(_EDGE)), F.lit(1.0 - _EDGE))
    return scored.withColumn("score", prob).drop(
        "_features", "_prob", "_raw", "_pred", *ix, *vec
    )


def repeat_propensity_scores(spine: DataFrame, horizon_days: int = 90, max_iter: int = 200) -> DataFrame:
    """Fitted probability of a 90-day repeat for each person: person, repeat_90d, score.

    At the maximum-likelihood optimum the mean score equals the observed repeat share,
    overall and within each category of a one-hot feature.
    """
    feats = first_order_features(spine, horizon_days).withColumn("_label", F.col("repeat_90d").cast("double"))
    scored = logistic_scores(
        feats, "_label", ["_type_label", "_state_label"], ["_paid", "_paid_missing", "_month_index"], max_iter
    )
    return scored.select("person", "repeat_90d", "score", "first_payment_type")


def treatment_propensity_scores(
    spine: DataFrame,
    treatment: str = TREATMENT,
    control: str = CONTROL,
    horizon_days: int = 90,
    max_iter: int = 200,
) -> DataFrame:
    """Chance of being a treatment rather than control first payer given the other
    first-order facts (state, paid value, month), for people in either arm."""
    feats = first_order_features(spine, horizon_days).filter(F.col("first_payment_type").isin(treatment, control))
    feats = feats.withColumn("_label", (F.col("first_payment_type") == treatment).cast("double"))
    scored = logistic_scores(feats, "_label", ["_state_label"], ["_paid", "_paid_missing", "_month_index"], max_iter)
    return scored.select("person", "repeat_90d", "first_payment_type", "score")


def propensity_matched_repeat_effect(
    scores: DataFrame,
    treatment: str = TREATMENT,
    control: str = CONTROL,
    caliper_sd: float = 0.2,
) -> DataFrame:
    """Repeat-rate difference of treatment over control first payers after matching on
    the treatment propensity score, as one row.

    Matching is by strata of the score's logit, each ``caliper_sd`` standard deviations
    wide (the usual caliper). Within a stratum holding both arms, every treated person is
    matched to the stratum's controls, which are weighted by the treated count (the
    effect on the treated). Strata with only one arm are dropped and counted. All of it
    is aggregation over strata; no pairs of people are formed.
    """
    arms = scores.filter(F.col("first_payment_type").isin(treatment, control)).select(
        (F.col("first_payment_type") == treatment).alias("treated"),
        "repeat_90d",
        F.log(F.col("score") / (1.0 - F.col("score"))).alias("logit"),
    )
    width = arms.agg(F.stddev_samp("logit") * caliper_sd).scalar()
    strata = arms.withColumn("stratum", F.floor(F.try_divide(F.col("logit"), F.nullif(width, F.lit(0.0)))))
    strata = strata.withColumn("stratum", F.coalesce("stratum", F.lit(0)))
    cells = strata.groupBy("stratum").agg(
        F.count(F.when(F.col("treated"), 1)).alias("nt"),
        F.sum(F.when(F.col("treated"), F.col("repeat_90d"))).alias("xt"),
        F.count(F.when(~F.col("treated"), 1)).alias("nc"),
        F.sum(F.when(~F.col("treated"), F.col("repeat_90d"))).alias("xc"),
    )
    both = (F.col("nt") > 0) & (F.col("nc") > 0)
    out = cells.agg(
        F.count(F.when(both, 1)).alias("strata_used"),
        F.count(F.when(~both, 1)).alias("strata_dropped"),
        F.sum(F.when(both, F.col("nt"))).alias("matched_treated"),
        F.sum(F.when(both, F.col("nc"))).alias("matched_control"),
        F.sum(F.when(both, F.col("xt"))).alias("_xt"),
        F.sum(F.when(both, F.col("nt") * F.col("xc") / F.col("nc"))).alias("_xc_weighted"),
        F.sum("xt").alias("_all_xt"),
        F.sum("nt").alias("_all_nt"),
        F.sum("xc").alias("_all_xc"),
        F.sum("nc").alias("_all_nc"),
    )
    treated_rate = percent("_xt", "matched_treated")
    control_rate = percent("_xc_weighted", "matched_treated")
    return out.select(
        F.lit(treatment).alias("treatment"),
        F.lit(control).alias("control"),
        F.col("strata_used").cast("long").alias("strata_used"),
        F.col("strata_dropped").cast("long").alias("strata_dropped"),
        F.coalesce("matched_treated", F.lit(0)).cast("long").alias("matched_treated"),
        F.coalesce("matched_control", F.lit(0)).cast("long").alias("matched_control"),
        treated_rate.alias("treated_rate_pct"),
        control_rate.alias("matched_control_rate_pct"),
        (treated_rate - control_rate).alias("matched_diff_pp"),
        (percent("_all_xt", "_all_nt") - percent("_all_xc", "_all_nc")).alias("raw_diff_pp"),
    )
