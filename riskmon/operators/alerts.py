"""Alert rules, warning suppression, feature drift alerts and retraining decisions.

Rules are data: (rule_id, severity, category, metric, threshold, direction,
template). Monthly metrics are long rows (group..., metric, value) joined to
the rules on ``metric``; a rule fires when the value is strictly above or
below its threshold. Everything here works on per-month result rows, never on
loan rows, so its windows are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmon.functions.columns import nan_to_null
from riskmon.operators.drift import CRITICAL_PSI, WARNING_PSI

ALERT_COLUMNS = ["rule_id", "severity", "category", "metric", "value", "threshold", "message"]

RETRAIN_AUC = 0.72
RETRAIN_KS = 0.28
RETRAIN_CRITICALS = 3


def metric_rows(by: list[str], performance=None, calibration=None, score_drift=None, portfolio=None, psi_rollup=None) -> DataFrame:
    """Long (by..., metric, value) rows from the monthly reports; NULL values dropped.

    ``mean_pd_shift`` is taken as an absolute value. ``psi_rollup`` (optional)
    feeds the largest feature PSI in as metric ``psi``.
    """
    parts = []

    def add(df, cols: dict):
        if df is None:
            return
        wide = df.select(*by, *[c.alias(name) for name, c in cols.items()])
        parts.append(wide.unpivot(by, list(cols), "metric", "value"))

    add(performance, {"auc": F.col("auc"), "ks": F.col("ks"), "brier": F.col("brier")})
    add(calibration, {"calibration_error": F.col("calibration_error")})
    add(score_drift, {"psi_score": F.col("psi_score"), "mean_pd_shift": F.abs(F.col("mean_pd_shift"))})
    add(
        portfolio,
        {
            "observed_default_rate": F.col("observed_default_rate"),
            "el_m": F.col("el_m"),
            "mean_ep_ratio": F.col("mean_ep_ratio"),
        },
    )
    add(psi_rollup, {"psi": F.col("max_psi")})
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("value", nan_to_null(F.col("value").cast("double")))
    return out.filter(F.col("value").isNotNull())


def threshold_alerts(metrics: DataFrame, rules: DataFrame, by: list[str]) -> DataFrame:
    """Every rule whose metric is strictly beyond its threshold, with a filled-in message."""
    r = rules.select("rule_id", "severity", "category", "metric", "threshold", "direction", "template")
    j = metrics.join(r, "metric", "inner")
    fires = ((F.col("direction") == "above") & (F.col("value") > F.col("threshold"))) | (
        (F.col("direction") == "below") & (F.col("value") < F.col("threshold"))
    )
    return j.filter(fires).select(
        *by,
        "rule_id",
        "severity",
        "category",
        "metric",
        "value",
        "threshold",
        F.call_function("format_string", F.col("template"), F.col("value"), F.col("threshold")).alias("message"),
    )


def suppress_warnings(alerts: DataFrame, by: list[str]) -> DataFrame:
    """Drops warnings whose (group, category, metric) also fired a critical rule."""
    w = Window.partitionBy(*by, "category", "metric")
    has_critical = F.max(F.when(F.col("severity") == "critical", 1).otherwise(0)).over(w)
    marked = alerts.withColumn("_crit", has_critical)
    return marked.filter(~((F.col("severity") == "warning") & (F.col("_crit") == 1))).drop("_crit")


def feature_drift_alerts(psi_report: DataFrame, by: list[str]) -> DataFrame:
    """PSI_CRITICAL_<FEATURE> above 0.25, else PSI_WARNING_<FEATURE> above 0.10."""
    crit = F.col("psi") > F.lit(CRITICAL_PSI)
    fired = psi_report.filter(F.col("psi") > F.lit(WARNING_PSI))
    return fired.select(
        *by,
        F.concat(F.when(crit, F.lit("PSI_CRITICAL_")).otherwise(F.lit("PSI_WARNING_")), F.upper("feature")).alias("rule_id"),
        F.when(crit, F.lit("critical")).otherwise(F.lit("warning")).alias("severity"),
        F.lit("drift").alias("category"),
        F.lit("psi").alias("metric"),
        "feature",
        F.col("psi").alias("value"),
        F.when(crit, F.lit(CRITICAL_PSI)).otherwise(F.lit(WARNING_PSI)).alias("threshold"),
    )


def feature_alert_message(feature_alerts: DataFrame) -> DataFrame:
    text = F.format_string(
        "PSI of %s is %.4f, above the %s limit %.4f", F.col("feature"), F.col("value"), F.col("severity"), F.col("threshold")
    )
    return feature_alerts.withColumn("message", text)


def alert_log(metric_alerts: DataFrame, feature_alerts: DataFrame, by: list[str]) -> DataFrame:
    """All alerts of all groups; position: critical first, then value descending, then rule_id."""
    fa = feature_alert_message(feature_alerts).select(*by, *ALERT_COLUMNS)
    union = metric_alerts.select(*by, *ALERT_COLUMNS).unionByName(fa)
    w = Window.partitionBy(*by).orderBy(
        F.when(F.col("severity") == "critical", 0).otherwise(1), F.desc("value"), F.asc("rule_id")
    )
    return union.select(*by, F.row_number().over(w).cast("int").alias("position"), *ALERT_COLUMNS)


def retrain_decision(groups: DataFrame, log: DataFrame, performance: DataFrame | None, by: list[str]) -> DataFrame:
    """(by..., retrain, n_critical) for every group in ``groups``.

    Retrain when rule PSI_CRITICAL fired, AUC < 0.72, KS < 0.28, or at least
    three critical alerts fired; a missing AUC or KS counts as 1.
    """
    counts = log.groupBy(*by).agg(
        F.count(F.when(F.col("severity") == "critical", 1)).alias("_crit"),
        F.count(F.when(F.col("rule_id") == "PSI_CRITICAL", 1)).alias("_psi_crit"),
    )
    out = groups.join(counts, by, "left")
    if performance is not None:
        out = out.join(performance.select(*by, "auc", "ks"), by, "left")
    else:
        out = out.withColumns({"auc": F.lit(None).cast("double"), "ks": F.lit(None).cast("double")})
    n_crit = F.coalesce(F.col("_crit"), F.lit(0)).cast("bigint")
    retrain = (
        (F.coalesce(F.col("_psi_crit"), F.lit(0)) > 0)
        | (F.coalesce(F.col("auc"), F.lit(1.0)) < F.lit(RETRAIN_AUC))
        | (F.coalesce(F.col("ks"), F.lit(1.0)) < F.lit(RETRAIN_KS))
        | (n_crit >= F.lit(RETRAIN_CRITICALS))
    )
    return out.select(*by, retrain.alias("retrain"), n_crit.alias("n_critical"))


def alert_summary(groups: DataFrame, log: DataFrame, retrain: DataFrame, by: list[str]) -> DataFrame:
    """One row per group, quiet groups included: counts, retrain flag and overall status."""
    counts = log.groupBy(*by).agg(
        F.count(F.when(F.col("severity") == "critical", 1)).alias("_c"),
        F.count(F.when(F.col("severity") == "warning", 1)).alias("_w"),
    )
    out = groups.join(counts, by, "left").join(retrain.select(*by, "retrain"), by, "left")
    n_c = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    n_w = F.coalesce(F.col("_w"), F.lit(0)).cast("bigint")
    status = F.when(n_c > 0, "critical").when(n_w > 0, "warning").otherwise("healthy")
    return out.select(
        *by, n_c.alias("n_critical"), n_w.alias("n_warnings"), F.coalesce("retrain", F.lit(False)).alias("retrain"), status.alias("overall_status")
    )


def first_retrain_period(summary: DataFrame, log: DataFrame, month: str = "month") -> DataFrame:
    """Months processed, total alerts and the first month flagged for retraining."""
    total = log.select(F.count(F.lit(1))).scalar()
    return summary.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_months"),
        F.min(F.when(F.col("retrain"), F.col(month))).alias("first_retrain_month"),
    ).select("n_months", total.cast("bigint").alias("total_alerts"), "first_retrain_month")
