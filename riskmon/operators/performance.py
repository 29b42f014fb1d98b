"""Discrimination of a default model: AUC, KS, average precision and Brier score.

All three ranking metrics come from one score curve: per group and distinct
score, the defaults (pos) and non-defaults (neg) at that score, and the running
totals tp and fp of everything scored at or above it. With P and N the group
totals:

* AUC = sum(neg * (tp - pos/2)) / (P * N), ties earning half credit;
* KS  = max |tp/P - fp/N| over distinct scores, so tied scores move together;
* AP  = sum(pos/P * tp/(tp + fp)), a step sum over distinct scores.

A group with a single class gets AUC 0.5, KS 0, AP 0 and Brier 0.25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions.columns import join_groups
from riskmon.operators.curve import DEFAULT_BUCKETS, running_sums, stored_counts

AUC_LIMITS = (0.75, 0.70)
KS_LIMITS = (0.40, 0.30)
BRIER_LIMITS = (0.16, 0.22)


def score_counts(df: DataFrame, by: list[str], score: str = "pd", label: str = "is_default") -> DataFrame:
    """(by..., score, pos, neg): defaults and non-defaults at each distinct score.

    Counts of several tables can be added up, and those of withdrawn rows taken off.
    """
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def score_curve(df: DataFrame, by: list[str], score: str = "pd", label: str = "is_default", n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(by..., score, pos, neg, cum_pos, cum_neg, tot_pos, tot_neg), descending scores."""
    counts = stored_counts(score_counts(df, by, score, label))
    return running_sums(counts, by, "score", ["pos", "neg"], descending=True, n_buckets=n_buckets)


def ranking_metrics(curve: DataFrame, by: list[str]) -> DataFrame:
    """(by..., auc, ks, pr_auc) from a score curve."""
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    big_p, big_n = F.col("tot_pos").cast("double"), F.col("tot_neg").cast("double")
    agg = curve.groupBy(*by).agg(
        F.first("tot_pos").alias("_p"),
        F.first("tot_neg").alias("_n"),
        F.sum(neg * (tp - pos / F.lit(2.0))).alias("_auc_num"),
        F.max(F.abs(F.try_divide(tp, big_p) - F.try_divide(fp, big_n))).alias("_ks"),
        F.sum(F.try_divide(pos, big_p) * F.try_divide(tp, tp + fp)).alias("_ap"),
    )
    single = (F.col("_p") == 0) | (F.col("_n") == 0)
    return agg.select(
        *by,
        F.when(single, F.lit(0.5)).otherwise(F.col("_auc_num") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"),
        F.when(single, F.lit(0.0)).otherwise(F.col("_ks")).alias("ks"),
        F.when(single, F.lit(0.0)).otherwise(F.col("_ap")).alias("pr_auc"),
    )


def counts_and_brier(df: DataFrame, by: list[str], score: str = "pd", label: str = "is_default") -> DataFrame:
    n_def = F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint")
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_samples"),
        n_def.alias("n_defaults"),
        F.avg(F.pow(F.col(score) - F.col(label).cast("double"), 2)).alias("_brier"),
    )
    single = (F.col("n_defaults") == 0) | (F.col("n_defaults") == F.col("n_samples"))
    return agg.select(
        *by,
        "n_samples",
        "n_defaults",
        (F.col("n_defaults") / F.col("n_samples")).alias("default_rate"),
        F.when(single, F.lit(0.25)).otherwise(F.col("_brier")).alias("brier"),
    )


def metric_status(value, good: float, watch: float, higher_is_better: bool = True):
    v = F.col(value) if isinstance(value, str) else value
    if higher_is_better:
        return F.when(v >= F.lit(good), "good").when(v >= F.lit(watch), "watch").otherwise("action")
    return F.when(v <= F.lit(good), "good").when(v <= F.lit(watch), "watch").otherwise("action")


def with_statuses(report: DataFrame) -> DataFrame:
    """auc/ks/brier statuses, the worst as ``overall``; single-class groups are all 'action'."""
    single = (F.col("n_defaults") == 0) | (F.col("n_defaults") == F.col("n_samples")) if "n_defaults" in report.columns else F.lit(False)
    auc_s = F.when(single, "action").otherwise(metric_status("auc", *AUC_LIMITS))
    ks_s = F.when(single, "action").otherwise(metric_status("ks", *KS_LIMITS))
    brier_s = F.when(single, "action").otherwise(metric_status("brier", *BRIER_LIMITS, higher_is_better=False))
    out = report.withColumns({"auc_status": auc_s, "ks_status": ks_s, "brier_status": brier_s})
    statuses = F.array(F.col("auc_status"), F.col("ks_status"), F.col("brier_status"))
    overall = (
        F.when(F.array_contains(statuses, "action"), "action")
        .when(F.array_contains(statuses, "watch"), "watch")
        .otherwise("good")
    )
    out = out.withColumn("overall", overall)
    return out.withColumn("needs_retraining", (F.col("auc") < F.lit(0.70)) | (F.col("ks") < F.lit(0.30)))


def performance_report(df: DataFrame, by: list[str], score: str = "pd", label: str = "is_default") -> DataFrame:
    """Per group: counts, default rate, AUC, KS, Brier, PR-AUC, statuses and retraining need."""
    base = counts_and_brier(df, by, score, label)
    ranks = ranking_metrics(score_curve(df, by, score, label), by)
    rep = join_groups(base, ranks, by)
    cols = [*by, "n_samples", "n_defaults", "default_rate", "auc", "ks", "brier", "pr_auc"]
    return with_statuses(rep.select(*cols))


def report_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """The performance report from :func:`score_counts` alone, without the rows behind them."""
    squares = F.col("pos") * F.pow(F.col("score") - 1, 2) + F.col("neg") * F.pow("score", 2)
    totals = counts.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n_samples"), F.sum("pos").alias("n_defaults"), F.sum(squares).alias("_squares")
    )
    single = (F.col("n_defaults") == 0) | (F.col("n_defaults") == F.col("n_samples"))
    base = totals.select(
        *by,
        "n_samples",
        "n_defaults",
        (F.col("n_defaults") / F.col("n_samples")).alias("default_rate"),
        F.when(single, F.lit(0.25)).otherwise(F.col("_squares") / F.col("n_samples")).alias("brier"),
    )
    ranks = ranking_metrics(running_sums(counts, by, "score", ["pos", "neg"], descending=True), by)
    cols = [*by, "n_samples", "n_defaults", "default_rate", "auc", "ks", "brier", "pr_auc"]
    return with_statuses(join_groups(base, ranks, by).select(*cols))
