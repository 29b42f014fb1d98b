"""Fitted transforms for the model input: winsorising, weight of evidence, assembly.

Fitted state is a small DataFrame (bounds per feature, WoE per category),
checkpointed once and applied with joins or scalar subqueries, so loan rows
never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions.columns import snake_text
from riskmon.session import broadcast_if_small, checkpointed

WINSORIZED_FEATURES = ["funded_amnt", "annual_inc", "dti", "int_rate"]
WOE_FEATURES = ["home_ownership", "purpose"]
WOE_SMOOTHING = 0.5
WOE_EPS = 1e-6
MODEL_NUMERIC = [
    "funded_amnt",
    "annual_inc",
    "dti",
    "int_rate",
    "emp_length",
    "term",
    "sub_grade_num",
    "loan_to_income",
    "payment_burden",
    "log_annual_inc",
    "dti_x_term",
    "int_rate_residual",
    "inc_stability",
]


def fit_winsor_bounds(df: DataFrame, features: list[str] | None = None, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """(feature, lower, upper): interpolated percentiles of each feature's non-null values."""
    feats = WINSORIZED_FEATURES if features is None else features
    long = df.select(*[F.col(f).cast("double").alias(f) for f in feats]).unpivot([], feats, "feature", "value")
    q = long.groupBy("feature").agg(F.percentile("value", F.array(F.lit(lower), F.lit(upper))).alias("_q"))
    return checkpointed(q.select("feature", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper")))


def winsorize(df: DataFrame, bounds: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Clips each feature into its fitted bounds; NULL stays NULL."""
    feats = WINSORIZED_FEATURES if features is None else features
    out = {}
    for f in feats:
        row = bounds.filter(F.col("feature") == f)
        lo = row.select("lower").scalar()
        hi = row.select("upper").scalar()
        c = F.col(f).cast("double")
        out[f] = F.when(c.isNull(), F.lit(None).cast("double")).when(c < lo, lo).when(c > hi, hi).otherwise(c)
    return df.withColumns(out)


def woe_fit(df: DataFrame, features: list[str] | None = None, label: str = "is_default", smoothing: float = WOE_SMOOTHING) -> DataFrame:
    """(feature, category, n_events, n_non_events, woe) per non-null category.

    bad = (e + s)/(E + s), good = (g + s)/(G + s), woe = ln(good / (bad + 1e-6)),
    with E and G the feature's totals over all rows, null categories included.
    """
    feats = WOE_FEATURES if features is None else features
    long = df.select(F.col(label).alias("_y"), *[F.col(f).alias(f) for f in feats]).unpivot(
        ["_y"], feats, "feature", "category"
    )
    cells = long.groupBy("feature", "category").agg(
        F.count(F.when(F.col("_y") == 1, 1)).alias("n_events"),
        F.count(F.when(F.col("_y") == 0, 1)).alias("n_non_events"),
    )
    totals = cells.groupBy("feature").agg(F.sum("n_events").alias("_E"), F.sum("n_non_events").alias("_G"))
    s = F.lit(smoothing)
    bad = (F.col("n_events") + s) / (F.col("_E") + s)
    good = (F.col("n_non_events") + s) / (F.col("_G") + s)
    fitted = cells.filter(F.col("category").isNotNull()).join(totals, "feature", "inner")
    return checkpointed(
        fitted.select(
            "feature",
            "category",
            F.col("n_events").cast("bigint").alias("n_events"),
            F.col("n_non_events").cast("bigint").alias("n_non_events"),
            F.log(good / (bad + F.lit(WOE_EPS))).alias("woe"),
        )
    )


def woe_apply(df: DataFrame, woe: DataFrame, features: list[str] | None = None, clean_text: bool = True) -> DataFrame:
    """Adds ``<feature>_woe``: the fitted WoE of the row's (cleaned) category, 0 when unseen or NULL."""
    feats = WOE_FEATURES if features is None else features
    woe = broadcast_if_small(woe)
    out = df
    for f in feats:
        table = woe.filter(F.col("feature") == f).select(F.col("category").alias(f"_{f}_cat"), F.col("woe").alias(f"_{f}_woe"))
        key = snake_text(f) if clean_text else F.col(f)
        out = out.withColumn(f"_{f}_key", key).join(table, F.col(f"_{f}_key") == F.col(f"_{f}_cat"), "left")
        out = out.withColumn(f"{f}_woe", F.coalesce(F.col(f"_{f}_woe"), F.lit(0.0))).drop(f"_{f}_key", f"_{f}_cat", f"_{f}_woe")
    return out


def model_input(df: DataFrame, numeric: list[str] | None = None, woe_columns: list[str] | None = None) -> DataFrame:
    """Adds ``features``: numeric columns first, then WoE columns, as array<double>."""
    nums = MODEL_NUMERIC if numeric is None else numeric
    woes = [f"{f}_woe" for f in WOE_FEATURES] if woe_columns is None else woe_columns
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in [*nums, *woes]]))
