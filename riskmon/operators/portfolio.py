"""Book totals of approved loans, backtest context, and simple profiles.

Portfolio figures use conditional aggregates over all scored rows, so a group
with no approvals still gets its row (sums 0, means NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions.economics import approve, expected_profit, ratio_to_amount
from riskmon.operators.scoring import formula_scores

BACKTEST_COLUMNS = {
    "approval_rate": "bt_mean_approval_rate",
    "obs_default_rate": "bt_mean_default_rate",
    "pred_ep_ratio": "bt_mean_ep_ratio",
}


def portfolio_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    """Applications, approvals and, over approved loans, exposure, default rate, EL, EP and means."""
    ok = F.col("approved")

    def over_approved(c):
        return F.when(ok, c)

    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count(over_approved(F.lit(1))).alias("n_approved"),
        F.coalesce(F.sum(over_approved(F.col("funded_amnt"))), F.lit(0.0)).alias("total_exposure"),
        F.avg(over_approved(F.col("is_default").cast("double"))).alias("observed_default_rate"),
        F.coalesce(F.sum(over_approved(F.col("el"))), F.lit(0.0)).alias("total_el"),
        F.coalesce(F.sum(over_approved(F.col("ep"))), F.lit(0.0)).alias("total_ep"),
        F.avg(over_approved(ratio_to_amount(F.col("el")))).alias("mean_el_ratio"),
        F.avg(over_approved(F.col("ep_ratio"))).alias("mean_ep_ratio"),
        F.avg(over_approved(F.col("pd"))).alias("mean_pd"),
        F.avg(over_approved(F.col("lgd"))).alias("mean_lgd"),
        F.avg(over_approved(ratio_to_amount(F.col("ead")))).alias("mean_ead_ratio"),
    )
    return agg.select(
        *by,
        F.col("n_applications").cast("bigint").alias("n_applications"),
        F.col("n_approved").cast("bigint").alias("n_approved"),
        (F.col("n_approved") / F.col("n_applications")).alias("approval_rate"),
        "total_exposure",
        "observed_default_rate",
        "total_el",
        "total_ep",
        "mean_el_ratio",
        "mean_ep_ratio",
        "mean_pd",
        "mean_lgd",
        "mean_ead_ratio",
        (F.col("total_el") / F.lit(1e6)).alias("el_m"),
        (F.col("total_ep") / F.lit(1e6)).alias("ep_m"),
        (F.col("total_ep") > F.lit(0.0)).alias("is_profitable"),
    )


def backtest_comparison(portfolio: DataFrame, backtest: DataFrame) -> DataFrame:
    """Adds the unweighted backtest means, rounded to 4 places, to every portfolio row.

    The means are scalar subqueries over the small backtest table; no join.
    """
    extra = {
        name: F.round(backtest.select(F.avg(F.col(src))).scalar(), 4) for src, name in BACKTEST_COLUMNS.items()
    }
    return portfolio.withColumns(extra)


def policy_backtest(loans: DataFrame, hurdle: float = 0.0) -> DataFrame:
    """Per issue year: what the scorecard's approvals were predicted to earn, and what they earned.

    ``loans`` are finished loans. Realised profit puts the outcome in place of the
    probability. A year without approvals has totals 0 and NULL means.
    """
    priced = loans.filter(F.col("issue_d_year").isNotNull()).withColumns(formula_scores())
    priced = priced.withColumns({"ep": expected_profit(), "real_ep": expected_profit(pd=F.col("is_default").cast("double"))})
    priced = priced.withColumn("approved", approve(ratio_to_amount(F.col("ep")), hurdle))
    bought = lambda c: F.when(F.col("approved"), c)
    total = lambda c: F.coalesce(F.sum(bought(F.col(c))), F.lit(0.0))
    return (
        priced.groupBy(F.col("issue_d_year").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.count(bought(F.lit(1))).alias("n_approved"),
            F.avg(F.col("approved").cast("double")).alias("approval_rate"),
            F.avg(bought(F.col("is_default").cast("double"))).alias("obs_default_rate"),
            total("ep").alias("pred_ep_total"),
            F.avg(bought(ratio_to_amount(F.col("ep")))).alias("pred_ep_ratio"),
            total("real_ep").alias("real_ep_total"),
            F.avg(bought(ratio_to_amount(F.col("real_ep")))).alias("real_ep_ratio"),
        )
        .withColumn("forecast_error", F.col("pred_ep_total") - F.col("real_ep_total"))
    )


def snapshot_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, n, mean, std, min, max) of each numeric column over non-null values."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "feature", "value")
    return long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def cohort_summary(current: DataFrame, by: list[str]) -> DataFrame:
    """Applications, default rate (of known outcomes) and mean sub-grade per group."""
    return current.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_applications"),
        F.avg(F.col("is_default").cast("double")).alias("default_rate"),
        F.avg(F.col("sub_grade_num").cast("double")).alias("mean_grade"),
    )
