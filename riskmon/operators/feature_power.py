"""How well single features separate defaults from repaid loans, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmon.operators import drift
from riskmon.operators.encoding import WOE_EPS, WOE_SMOOTHING

# Few distinct values: one bin for each of them rather than percentile bins.
LISTED_FEATURES = ["term"]


def fit_power_bins(baseline_features: DataFrame) -> drift.BaselineProfile:
    """The drift monitor's bins, but one per value for features with few values."""
    numeric = [f for f in drift.NUMERIC_FEATURES if f not in LISTED_FEATURES]
    return drift.fit_profile(baseline_features, numeric, drift.CATEGORICAL_FEATURES + LISTED_FEATURES)


def feature_power_trend(labelled: DataFrame, profile: drift.BaselineProfile, month: str = "month", label: str = "is_default") -> DataFrame:
    """Information value of every feature per month, and its change since the first month.

    Values in no bin are left out. A feature without any value in a month has information value 0.
    """
    counts = drift.production_counts(labelled, [month, label], profile)
    of_outcome = lambda value: F.sum(F.when(F.col(label) == value, F.col("n")).otherwise(0))
    binned = F.col("bin").isNotNull()
    cells = counts.groupBy(month, "feature", "bin").agg(of_outcome(1).alias("e"), of_outcome(0).alias("g"))
    per_feature = Window.partitionBy(month, "feature")
    total = lambda c: F.sum(F.when(binned, F.col(c)).otherwise(0)).over(per_feature)
    bad = (F.col("e") + WOE_SMOOTHING) / (total("e") + WOE_SMOOTHING)
    good = (F.col("g") + WOE_SMOOTHING) / (total("g") + WOE_SMOOTHING)
    shares = cells.select(month, "feature", F.when(binned, F.col("e") + F.col("g")).otherwise(0).alias("n"), F.when(binned, (good - bad) * F.log(good / (bad + WOE_EPS))).alias("part"))
    power = shares.groupBy(month, "feature").agg(F.sum("n").cast("bigint").alias("n_used"), F.coalesce(F.sum("part"), F.lit(0.0)).alias("_power"))
    first = F.first("_power").over(Window.partitionBy("feature").orderBy(month))
    return power.select(month, "feature", "n_used", F.round("_power", 9).alias("information_value"), F.round(F.col("_power") - first, 9).alias("change"))
