"""Refit a model's probabilities on past outcomes, and price loans again with them.

The refit is an isotonic regression: the non-decreasing function of the old
probability with the least squared error. Outcomes are first reduced to one
weighted row per distinct probability, so the fit's size follows the number of
distinct probabilities and not the number of loans.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions import economics as econ
from riskmon.functions.columns import null_double
from riskmon.session import checkpointed


def fit_recalibration(labelled: DataFrame, score: str = "pd", label: str = "is_default") -> IsotonicRegressionModel | None:
    """The fitted function, or None when there are no labelled rows."""
    outcomes = checkpointed(
        labelled.groupBy(F.col(score).alias("score")).agg(
            F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("weight")
        )
    )
    if outcomes.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight").fit(outcomes)


def refit_probability(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Adds ``pd_recalibrated``, the fitted function of ``pd`` (NULL without a model)."""
    if model is None:
        return scored.withColumn("pd_recalibrated", null_double())
    return model.setFeaturesCol("pd").setPredictionCol("pd_recalibrated").transform(scored)


def recalibrate(scored: DataFrame, model: IsotonicRegressionModel | None, hurdle: float = 0.0) -> DataFrame:
    """Adds ``pd_recalibrated``, ``ep_ratio_recalibrated`` and ``approved_recalibrated``.

    Rows need a probability. Between fitted probabilities the function is linear,
    outside them it keeps its end value. Without a model the new numbers are NULL
    and nothing is approved.
    """
    out = refit_probability(scored, model)
    profit = econ.expected_profit(pd="pd_recalibrated")
    out = out.withColumn("ep_ratio_recalibrated", econ.ratio_to_amount(profit))
    return out.withColumn("approved_recalibrated", econ.approve("ep_ratio_recalibrated", hurdle))
