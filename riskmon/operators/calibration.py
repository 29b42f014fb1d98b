"""Calibration of predicted default probabilities against observed outcomes.

Reliability bins are quantile bins of each group's own clipped scores,
right-closed (bin 1 is [e0, e1], bin j is (e(j-1), ej]) with duplicate edges
dropped, so tied scores always share a bin. The quantiles are found by rank
selection on the running counts of distinct scores (the same bucketed running
sums as the ranking metrics), so no group's scores are ever gathered in one
place. Percentiles interpolate linearly at rank (n-1)*q.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions.columns import chi2_upper_tail, clip_score, join_groups
from riskmon.operators.curve import DEFAULT_BUCKETS, running_sums, stored_counts

GAP_CRITICAL = 0.05
GAP_WATCH = 0.02
HL_ALPHA = 0.05


def calibration_gap(df: DataFrame, by: list[str], score: str = "pd", label: str = "is_default") -> DataFrame:
    """Mean clipped score, observed default rate and their absolute gap per group."""
    agg = df.groupBy(*by).agg(
        F.avg(clip_score(score)).alias("mean_predicted_pd"),
        F.avg(F.col(label).cast("double")).alias("observed_default_rate"),
    )
    return agg.withColumn("calibration_error", F.abs(F.col("mean_predicted_pd") - F.col("observed_default_rate")))


def group_quantiles(dist: DataFrame, by: list[str], n_bins: int, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(by..., edges) percentiles 0, 1/n_bins, ..., 1 of ``score`` weighted by ``n``.

    ``dist`` holds distinct (by..., score, n). The value at sorted position i is
    the score whose running count range holds i.
    """
    cum = running_sums(dist, by, "score", ["n"], n_buckets=n_buckets)
    first, end = F.col("cum_n") - F.col("n"), F.col("cum_n")

    def score_at(position):
        return F.max(F.when((first <= position) & (position < end), F.col("score")))

    # Ranks are whole numbers and remainders, so a percentile that falls on a row is that row's score.
    picked = []
    for k in range(n_bins + 1):
        rank = (F.col("tot_n") - 1) * k
        below, part = F.floor(rank / n_bins), rank % n_bins
        picked.append(F.struct(
            score_at(below).alias("lo"),
            score_at(below + F.when(part > 0, 1).otherwise(0)).alias("hi"),
            (F.max(part) / n_bins).alias("part"),
        ))
    edges = cum.groupBy(*by).agg(F.array(*picked).alias("_e"))
    value = lambda e: e["lo"] + (e["hi"] - e["lo"]) * e["part"]
    return edges.select(*by, F.array_distinct(F.transform("_e", value)).alias("edges"))


def right_closed_bin(score, edges, max_bins: int):
    """1 + number of inner edges strictly below the score."""
    n_edges = F.size(edges)
    terms = [
        F.when((F.lit(k) < n_edges) & (score > F.try_element_at(edges, F.lit(k))), F.lit(1)).otherwise(F.lit(0))
        for k in range(2, max_bins + 1)
    ]
    return F.lit(1) + (sum(terms[1:], terms[0]) if terms else F.lit(0))


def reliability_table(
    df: DataFrame, by: list[str], score: str = "pd", label: str = "is_default", n_bins: int = 10, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """(by..., bin, n, mean_pred, obs_rate, abs_error) over non-empty quantile bins."""
    dist = df.groupBy(*by, clip_score(score).alias("score")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label).cast("bigint")).alias("pos"),
    )
    dist = stored_counts(dist)
    edges = group_quantiles(dist.select(*by, "score", "n"), by, n_bins, n_buckets)
    binned = join_groups(dist, edges, by).withColumn("bin", right_closed_bin(F.col("score"), F.col("edges"), n_bins))
    agg = binned.groupBy(*by, "bin").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("score") * F.col("n")).alias("_sum_pred"),
        F.sum("pos").alias("_pos"),
    )
    return agg.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("_sum_pred") / F.col("n")).alias("mean_pred"),
        (F.col("_pos") / F.col("n")).alias("obs_rate"),
        F.abs(F.col("_sum_pred") / F.col("n") - F.col("_pos") / F.col("n")).alias("abs_error"),
        F.col("_sum_pred").alias("expected_defaults"),
        F.col("_pos").cast("bigint").alias("observed_defaults"),
    )


def expected_calibration_error(table: DataFrame, by: list[str]) -> DataFrame:
    return table.groupBy(*by).agg((F.sum(F.col("n") * F.col("abs_error")) / F.sum("n")).alias("ece"))


def hosmer_lemeshow(table: DataFrame, by: list[str]) -> DataFrame:
    """Sum of (O-E)^2/E over bins and both outcomes (E = 0 skipped); chi-square p-value."""
    o1, e1 = F.col("observed_defaults").cast("double"), F.col("expected_defaults")
    o0, e0 = F.col("n").cast("double") - o1, F.col("n").cast("double") - e1
    term = F.when(e1 > 0, F.pow(o1 - e1, 2) / e1).otherwise(F.lit(0.0)) + F.when(
        e0 > 0, F.pow(o0 - e0, 2) / e0
    ).otherwise(F.lit(0.0))
    agg = table.groupBy(*by).agg(F.sum(term).alias("hl_statistic"), F.count(F.lit(1)).cast("int").alias("n_bins"))
    dof = F.greatest(F.col("n_bins") - F.lit(2), F.lit(1))
    return agg.select(*by, "hl_statistic", chi2_upper_tail(F.col("hl_statistic"), dof).alias("hl_pvalue"), "n_bins")


def calibration_report(df: DataFrame, by: list[str], score: str = "pd", label: str = "is_default", n_bins: int = 10) -> DataFrame:
    """Gap, ECE and Hosmer-Lemeshow per group, with status and alert flag."""
    table = reliability_table(df, by, score, label, n_bins)
    rep = join_groups(calibration_gap(df, by, score, label), expected_calibration_error(table, by), by)
    rep = join_groups(rep, hosmer_lemeshow(table, by).drop("n_bins"), by)
    status = (
        F.when((F.col("calibration_error") > F.lit(GAP_CRITICAL)) | (F.col("hl_pvalue") < F.lit(HL_ALPHA)), "miscalibrated")
        .when(F.col("calibration_error") > F.lit(GAP_WATCH), "watch")
        .otherwise("calibrated")
    )
    rep = rep.withColumn("status", status)
    return rep.select(
        *by,
        "mean_predicted_pd",
        "observed_default_rate",
        "calibration_error",
        "ece",
        "hl_statistic",
        "hl_pvalue",
        "status",
        (F.col("status") != "calibrated").alias("is_alert"),
    )
