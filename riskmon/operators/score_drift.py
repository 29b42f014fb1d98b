"""Drift of the model's score distribution against the baseline's scores.

* score PSI on 20 baseline quantile bins (the feature PSI machinery);
* mean score shift and high-risk shares;
* two-sample Kolmogorov-Smirnov statistic with its limiting p-value.

The KS statistic is exact. The two empirical distribution functions only
change at data points, so the largest gap is attained at a production point,
either at it or just below it. Baseline counts at or below (and strictly below)
every point come from one global grid of distinct scores, with running sums over
bucketed score ranges; each group's points then look their baseline values up
with an equi-join on the score. No baseline row is copied per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions.columns import kolmogorov_pvalue, stability_status
from riskmon.operators import drift
from riskmon.operators.curve import DEFAULT_BUCKETS, running_sums, stored_counts

HIGH_RISK = 0.30
SCORE_BINS = 20


def score_psi(prod: DataFrame, base: DataFrame, by: list[str], n_bins: int = SCORE_BINS) -> DataFrame:
    """(by..., psi_score, n_bins); both inputs carry a clipped ``score`` column."""
    profile = drift.fit_score_profile(base, "score", n_bins)
    psi = drift.psi_table(prod.select(*by, "score"), by, profile)
    return psi.select(*by, F.col("psi").alias("psi_score"), "n_bins")


def score_shift(prod: DataFrame, base: DataFrame, by: list[str], high_risk: float = HIGH_RISK) -> DataFrame:
    """Mean clipped score on each side, signed shift, and shares strictly above ``high_risk``."""
    base_mean = base.select(F.avg("score")).scalar()
    base_high = base.select(F.avg(F.when(F.col("score") > F.lit(high_risk), 1.0).otherwise(0.0))).scalar()
    agg = prod.groupBy(*by).agg(
        F.avg("score").alias("mean_pd_production"),
        F.avg(F.when(F.col("score") > F.lit(high_risk), 1.0).otherwise(0.0)).alias("high_risk_share_prod"),
    )
    agg = agg.withColumns({"mean_pd_baseline": base_mean, "high_risk_share_base": base_high})
    return agg.select(
        *by,
        "mean_pd_baseline",
        "mean_pd_production",
        (F.col("mean_pd_production") - F.col("mean_pd_baseline")).alias("mean_pd_shift"),
        "high_risk_share_base",
        "high_risk_share_prod",
    )


def score_ks_test(prod: DataFrame, base: DataFrame, by: list[str], n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(by..., ks_statistic, ks_pvalue, n_base, n_prod) over clipped scores."""
    base_dist = base.groupBy("score").agg(F.count(F.lit(1)).alias("nb"))
    prod_dist = stored_counts(prod.groupBy(*by, "score").agg(F.count(F.lit(1)).alias("np")))
    grid = (
        base_dist.unionByName(prod_dist.select("score", F.lit(0).cast("bigint").alias("nb")))
        .groupBy("score")
        .agg(F.sum("nb").alias("nb"))
    )
    grid = running_sums(stored_counts(grid), [], "score", ["nb"], n_buckets=n_buckets)
    prod_cum = running_sums(prod_dist, by, "score", ["np"], n_buckets=n_buckets)
    j = prod_cum.join(grid.select("score", "nb", "cum_nb", "tot_nb"), "score", "inner")
    n, m = F.col("tot_nb").cast("double"), F.col("tot_np").cast("double")
    at = F.abs(F.try_divide(F.col("cum_nb"), n) - F.col("cum_np") / m)
    below = F.abs(F.try_divide(F.col("cum_nb") - F.col("nb"), n) - (F.col("cum_np") - F.col("np")) / m)
    agg = j.groupBy(*by).agg(
        F.max(F.greatest(at, below)).alias("ks_statistic"),
        F.max("tot_nb").alias("n_base"),
        F.max("tot_np").alias("n_prod"),
    )
    lam = F.col("ks_statistic") * F.sqrt(F.try_divide(F.col("n_base") * F.col("n_prod"), F.col("n_base") + F.col("n_prod")))
    return agg.select(
        *by,
        "ks_statistic",
        kolmogorov_pvalue(lam).alias("ks_pvalue"),
        F.col("n_base").cast("bigint").alias("n_base"),
        F.col("n_prod").cast("bigint").alias("n_prod"),
    )


def score_drift_report(prod: DataFrame, base: DataFrame, by: list[str], n_bins: int = SCORE_BINS) -> DataFrame:
    """PSI, shift and KS per group with status, alert and critical flags."""
    rep = score_psi(prod, base, by, n_bins).join(score_shift(prod, base, by), by, "inner")
    rep = rep.join(score_ks_test(prod, base, by), by, "inner")
    shift = F.abs(F.col("mean_pd_shift"))
    alert = (F.col("psi_score") > F.lit(0.10)) | (shift > F.lit(0.03)) | (F.col("ks_pvalue") < F.lit(0.01))
    critical = (F.col("psi_score") > F.lit(0.25)) | (shift > F.lit(0.07))
    return rep.select(
        *by,
        "psi_score",
        "mean_pd_baseline",
        "mean_pd_production",
        "mean_pd_shift",
        "high_risk_share_base",
        "high_risk_share_prod",
        "ks_statistic",
        "ks_pvalue",
        stability_status("psi_score").alias("psi_status"),
        F.coalesce(alert, F.lit(False)).alias("is_alert"),
        F.coalesce(critical, F.lit(False)).alias("is_critical"),
    )
