"""End-to-end monitoring of every month (or any grouping) in one plan.

Score once, then drift, performance, calibration and portfolio reports are
all aggregates grouped by month over the same scored table; alerts are joins
and tiny windows over the per-month results. There is no loop over months or
features: adding months adds rows, not jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.functions.columns import stability_status
from riskmon.operators import alerts, calibration, drift, performance, portfolio, score_drift
from riskmon.plans.inputs import MonitorInputs
from riskmon.plans.own_data import OwnInputs

MONTH = ["month"]
REPORTS = ["psi_report", "performance", "calibration", "portfolio", "prediction_drift"]

# The seven stored result tables.
RESULT_TABLES = [
    "performance",
    "calibration",
    "portfolio",
    "psi_timeseries",
    "prediction_drift",
    "alerts",
    "alert_summary",
]


def keep_as_is(df: DataFrame) -> DataFrame:
    return df


@dataclass
class MonitorResults:
    """Every monthly report, alert and decision for the months in ``inputs``, each built on first use.

    ``keep`` is applied to each per-month report before others read it; pass
    :func:`checkpointed` when several outputs are written, so each report is computed
    once. ``score_counts`` (``month, score, pos, neg``) can stand in for the labelled
    rows of the performance report.
    """

    inputs: MonitorInputs | OwnInputs
    rules: DataFrame | None = None
    feed_feature_psi: bool = False
    keep: Callable[[DataFrame], DataFrame] = keep_as_is
    score_counts: DataFrame | None = None

    @cached_property
    def months(self) -> DataFrame:
        return self.keep(self.inputs.scored.select("month").distinct())

    @cached_property
    def psi(self) -> DataFrame:
        return drift.psi_table(self.inputs.production_features(MONTH), MONTH, self.inputs.profile)

    @cached_property
    def psi_report(self) -> DataFrame:
        return self.keep(drift.psi_report(self.psi, MONTH))

    @cached_property
    def performance(self) -> DataFrame:
        if self.score_counts is not None:
            return self.keep(performance.report_from_counts(self.score_counts, MONTH))
        return self.keep(performance.performance_report(self.inputs.labelled, MONTH))

    @cached_property
    def calibration(self) -> DataFrame:
        return self.keep(calibration.calibration_report(self.inputs.labelled, MONTH))

    @cached_property
    def portfolio(self) -> DataFrame:
        return self.keep(portfolio.portfolio_metrics(self.inputs.scored, MONTH))

    @cached_property
    def prediction_drift(self) -> DataFrame:
        return self.keep(score_drift.score_drift_report(self.inputs.production_scores, self.inputs.baseline_scores, MONTH))

    def build_reports(self) -> None:
        """Compute the five reports side by side: each is small and leaves most of a cluster idle."""
        self.months  # the scored table that they all read
        with ThreadPoolExecutor(len(REPORTS)) as pool:
            list(pool.map(lambda name: getattr(self, name), REPORTS))

    @cached_property
    def metrics(self) -> DataFrame:
        rollup = drift.psi_rollup(self.psi_report, MONTH) if self.feed_feature_psi else None
        return alerts.metric_rows(MONTH, self.performance, self.calibration, self.prediction_drift, self.portfolio, rollup)

    @cached_property
    def threshold_alerts(self) -> DataFrame:
        return alerts.threshold_alerts(self.metrics, self.inputs.rules if self.rules is None else self.rules, MONTH)

    @cached_property
    def suppressed(self) -> DataFrame:
        return alerts.suppress_warnings(self.threshold_alerts, MONTH)

    @cached_property
    def feature_alerts(self) -> DataFrame:
        return alerts.feature_drift_alerts(self.psi_report, MONTH)

    @cached_property
    def alert_log(self) -> DataFrame:
        return self.keep(alerts.alert_log(self.suppressed, self.feature_alerts, MONTH))

    @cached_property
    def retrain(self) -> DataFrame:
        return alerts.retrain_decision(self.months, self.alert_log, self.performance, MONTH)

    @cached_property
    def alert_summary(self) -> DataFrame:
        return self.keep(alerts.alert_summary(self.months, self.alert_log, self.retrain, MONTH))

    def psi_timeseries(self) -> DataFrame:
        """psi rounded to 4 places for storage; status from the unrounded value."""
        return self.psi_report.select(
            "month", "feature", F.round("psi", 4).alias("psi"), stability_status("psi").alias("status")
        )

    def tables(self) -> dict[str, DataFrame]:
        """The seven result tables as stored."""
        self.build_reports()
        return {
            "performance": self.performance.drop("needs_retraining"),
            "calibration": self.calibration.drop("is_alert"),
            "portfolio": self.portfolio,
            "psi_timeseries": self.psi_timeseries(),
            "prediction_drift": self.prediction_drift,
            "alerts": self.alert_log,
            "alert_summary": self.alert_summary,
        }


def monitor(
    inputs: MonitorInputs | OwnInputs,
    rules: DataFrame | None = None,
    feed_feature_psi: bool = False,
    keep: Callable[[DataFrame], DataFrame] = keep_as_is,
    score_counts: DataFrame | None = None,
) -> MonitorResults:
    """The reports, alerts and decisions of ``inputs``; nothing is computed before it is asked for."""
    return MonitorResults(inputs, rules, feed_feature_psi, keep, score_counts)
