"""Queries behind the monitoring dashboard, over the per-month result tables.

"Latest" always means the largest month, never the last one written, so
re-uploading an old month does not change what is shown as current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KPI_METRICS = ["auc", "ks", "brier", "default_rate"]
# For these a rise (or no change) is good news; for the others only a rise counts as up.
HIGHER_IS_UP = {"auc", "ks"}
DEFAULT_RATE_FLAG = 0.3
TREND_PSI_FEATURES = ["funded_amnt", "annual_inc", "dti", "int_rate", "emp_length"]


def latest_kpi_deltas(perf: DataFrame) -> DataFrame:
    """Latest month's AUC, KS, Brier and default rate with the change from the month before."""
    long = perf.select("month", *KPI_METRICS).unpivot(["month"], KPI_METRICS, "metric", "value")
    w = Window.partitionBy("metric").orderBy("month")
    with_prev = long.select(
        "metric",
        "month",
        "value",
        F.coalesce(F.lag("value").over(w), F.col("value")).alias("prev_value"),
        F.row_number().over(w.orderBy(F.desc("month"))).alias("_rk"),
    )
    last = with_prev.filter(F.col("_rk") == 1).drop("_rk")
    delta = F.col("value") - F.col("prev_value")
    up = F.when(F.col("metric").isin(*HIGHER_IS_UP), delta >= 0).otherwise(delta > 0)
    flagged = (F.col("metric") == "default_rate") & (F.col("value") > F.lit(DEFAULT_RATE_FLAG))
    return last.select(
        "metric", "month", "value", "prev_value", delta.alias("delta"), up.alias("is_up"), F.coalesce(flagged, F.lit(False)).alias("flagged")
    )


def latest_portfolio(book: DataFrame) -> DataFrame:
    """The largest month's approval rate, EL in millions, mean EP ratio and mean LGD."""
    latest = book.agg(F.max("month").alias("month"))
    return book.join(latest, "month", "inner").select("month", "approval_rate", "el_m", "mean_ep_ratio", "mean_lgd")


def metric_trends(perf, calib, book, pred, psi_report, psi_features: list[str] | None = None) -> DataFrame:
    """Long (month, metric, value) series for trend charts; NULL values dropped."""
    feats = TREND_PSI_FEATURES if psi_features is None else psi_features
    parts = [
        perf.select("month", "auc", "ks", "brier", "default_rate").unpivot(
            ["month"], ["auc", "ks", "brier", "default_rate"], "metric", "value"
        ),
        calib.select("month", "calibration_error").unpivot(["month"], ["calibration_error"], "metric", "value"),
        book.select("month", "approval_rate", "mean_ep_ratio", "el_m").unpivot(
            ["month"], ["approval_rate", "mean_ep_ratio", "el_m"], "metric", "value"
        ),
        pred.select("month", "psi_score").unpivot(["month"], ["psi_score"], "metric", "value"),
        psi_report.filter(F.col("feature").isin(feats)).select(
            "month", F.concat(F.lit("psi_"), F.col("feature")).alias("metric"), F.col("psi").alias("value")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull())


def active_alerts(summary: DataFrame, log: DataFrame) -> DataFrame:
    """The latest month's status and retrain flag with each of its alerts (one empty row if none)."""
    latest = summary.agg(F.max("month").alias("month"))
    head = summary.join(latest, "month", "inner").select("month", "overall_status", "retrain")
    rows = log.select("month", "position", "rule_id", "severity", "value")
    return head.join(rows, "month", "left").select(
        "month", "overall_status", "retrain", "position", "rule_id", "severity", "value"
    )


def psi_matrix(psi_timeseries: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Feature x month PSI matrix (one column per month)."""
    return psi_timeseries.groupBy("feature").pivot("month", months).agg(F.max("psi"))


def ingested_periods(checks: DataFrame, cutoff: str) -> DataFrame:
    """For each accepted file arriving at or after ``cutoff``: would it overwrite a stored month?"""
    t = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    accepted = checks.filter(F.col("accepted"))
    stored = accepted.filter(F.col("arrived_at") < t).select("month").distinct().withColumn("_stored", F.lit(True))
    incoming = accepted.filter(F.col("arrived_at") >= t).select("file_id", "month")
    return incoming.join(stored, "month", "left").select(
        "file_id", "month", F.coalesce("_stored", F.lit(False)).alias("overwrites")
    )
