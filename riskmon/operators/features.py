"""Derived application features used by the drift monitors and the model input.

``int_rate_residual`` compares a loan's rate with the mean rate of its
sub-grade within the same batch. The means come from a keyed aggregate over
(batch, sub-grade), broadcast back onto the rows, not from a window, so a large
batch is never sent to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions import economics as econ
from riskmon.functions.columns import col
from riskmon.session import broadcast_if_small, checkpointed

DERIVED_FEATURES = [
    "loan_to_income",
    "payment_burden",
    "log_annual_inc",
    "dti_x_term",
    "int_rate_residual",
    "inc_stability",
]


def affordability_features(df: DataFrame, create_log_income: bool = True) -> DataFrame:
    """loan_to_income, payment_burden (from the level installment) and log income."""
    out = {
        "loan_to_income": F.col("funded_amnt") / (F.col("annual_inc") + F.lit(1.0)),
        "payment_burden": F.lit(12.0) * econ.installment() / (F.col("annual_inc") + F.lit(1.0)),
    }
    if create_log_income:
        out["log_annual_inc"] = F.log1p(F.col("annual_inc"))
    return df.withColumns(out)


def with_installment(df: DataFrame) -> DataFrame:
    return df.withColumn("installment", econ.installment())


def interaction_features(df: DataFrame) -> DataFrame:
    """dti_x_term = dti * term; inc_stability = annual_inc / (emp_length + 1)."""
    return df.withColumns(
        {
            "dti_x_term": F.col("dti") * F.col("term").cast("double"),
            "inc_stability": F.try_divide(F.col("annual_inc"), F.col("emp_length").cast("double") + F.lit(1.0)),
        }
    )


def rate_residual(df: DataFrame, by: list[str] | None = None, grade: str = "sub_grade_num") -> DataFrame:
    """int_rate minus the mean non-null int_rate of the same (by..., sub-grade)."""
    by = list(by or [])
    keys = [*by, grade]
    # 35 sub-grades per group: usually few enough to broadcast, so the loan rows are not
    # shuffled by a (month, grade) key that one popular grade would dominate.
    means = df.groupBy(*keys).agg(F.avg("int_rate").alias("_grade_rate"))
    if by and by != ["month"]:
        means = broadcast_if_small(checkpointed(means))
    else:
        means = F.broadcast(means)
    joined = df.join(means, keys, "left")
    return joined.withColumn("int_rate_residual", col("int_rate") - F.col("_grade_rate")).drop("_grade_rate")


def drift_features(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """All six derived features; the rate residual is taken within ``by`` groups."""
    out = affordability_features(df)
    out = interaction_features(out)
    return rate_residual(out, by)
