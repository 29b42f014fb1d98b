"""Drift rankings, retraining limits, encoders and dashboard queries on small rows worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from riskmon.operators import alerts, cleaning, dashboard, drift, encoding, score_drift, scoring

BY = ["month"]


def test_psi_report_ranks_and_rollup(spark):
    psi = spark.createDataFrame([("a", "x", 0.25), ("a", "y", 0.1), ("a", "z", 0.1), ("a", "w", 0.3), ("b", "x", 0.0)], "month string, feature string, psi double")
    report = drift.psi_report(psi, BY)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("a", "w", 0.3, "severe", 1), ("a", "x", 0.25, "severe", 2), ("a", "y", 0.1, "moderate", 3), ("a", "z", 0.1, "moderate", 4), ("b", "x", 0.0, "stable", 1)]
    assert sorted(tuple(r) for r in drift.psi_rollup(report, BY).collect()) == [("a", 0.3, ["w"], ["w", "x"]), ("b", 0.0, [], [])]


def test_shares_include_empty_bins(spark):
    base = spark.createDataFrame([(float(i),) for i in range(5)], "x double")
    profile = drift.fit_profile(base, ["x"], [], n_bins=2)
    shares = drift.bin_shares(spark.createDataFrame([("a", 3.0), ("a", None), ("a", 9.0)], "month string, x double"), BY, profile)
    assert sorted((r["bin"], r["expected_pct"], r["actual_pct"]) for r in shares.collect()) == [(1, 0.4, 0.0), (2, 0.6, 1.0)]


@pytest.mark.parametrize("auc, ks, criticals, expected", [(0.72, 0.28, 2, False), (0.719, 0.5, 0, True), (0.9, 0.279, 0, True), (0.9, 0.5, 3, True), (None, None, 0, False)])
def test_retraining_limits(spark, auc, ks, criticals, expected):
    months = spark.createDataFrame([("a",)], "month string")
    log = spark.createDataFrame([("a", "X", "critical")] * criticals, "month string, rule_id string, severity string")
    performance = spark.createDataFrame([("a", auc, ks)], "month string, auc double, ks double")
    assert alerts.retrain_decision(months, log, performance, BY).first()["retrain"] is expected


def test_first_retrain_month(spark):
    summary = spark.createDataFrame([("a", False), ("b", True), ("c", True)], "month string, retrain boolean")
    log = spark.createDataFrame([("a",), ("c",)], "month string")
    assert tuple(alerts.first_retrain_period(summary, log).first()) == (3, 2, "b")


def test_score_drift_flags(spark):
    base = spark.createDataFrame([(i / 100,) for i in range(100)], "score double")
    shifted = lambda month, by: base.select(F.lit(month).alias("month"), F.least(F.col("score") + by, F.lit(1.0)).alias("score"))
    got = {r["month"]: r for r in score_drift.score_drift_report(shifted("same", 0.0).union(shifted("far", 0.2)), base, BY).collect()}
    assert (got["same"]["psi_status"], got["same"]["is_alert"], got["same"]["is_critical"]) == ("stable", False, False)
    assert (got["far"]["is_alert"], got["far"]["is_critical"]) == (True, True)


def test_winsorize_weights_and_model_input(spark):
    rows = spark.createDataFrame([(-5.0, "Rent", 1.0), (None, "castle", 2.0), (50.0, None, 3.0)], "dti double, home_ownership string, n double")
    bounds = spark.createDataFrame([("dti", 0.0, 40.0)], "feature string, lower double, upper double")
    weights = spark.createDataFrame([("home_ownership", "rent", -0.5)], "feature string, category string, woe double")
    out = encoding.woe_apply(encoding.winsorize(rows, bounds, ["dti"]), weights, ["home_ownership"])
    out = encoding.model_input(out, ["dti", "n"], ["home_ownership_woe"]).orderBy("n").collect()
    assert [r["features"] for r in out] == [[0.0, 1.0, -0.5], [None, 2.0, 0.0], [40.0, 3.0, 0.0]]


def test_dropped_columns_and_caller_scorers(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, features double")
    assert cleaning.drop_features(df, ["a", "missing", "FEATURES "]).columns == ["features"]
    assert scoring.score_pd(df, F.col("features") / 4).first()["pd_score"] == 0.5
    assert scoring.score_pd(df, lambda rows: rows.withColumn("pd_score", F.lit(0.1))).first()["pd_score"] == 0.1


def test_dashboard_shows_the_largest_month(spark):
    performance = spark.createDataFrame([("02", 0.7, 0.3, 0.2, 0.31), ("01", 0.8, 0.3, 0.1, 0.31)], "month string, auc double, ks double, brier double, default_rate double")
    got = {r["metric"]: (r["month"], round(r["delta"], 9), r["is_up"], r["flagged"]) for r in dashboard.latest_kpi_deltas(performance).collect()}
    assert got == {"auc": ("02", -0.1, False, False), "ks": ("02", 0.0, True, False), "brier": ("02", 0.1, True, False), "default_rate": ("02", 0.0, False, True)}
    book = spark.createDataFrame([("02", 0.5, 1.0, 0.1, 0.4), ("01", 0.6, 2.0, 0.2, 0.4)], "month string, approval_rate double, el_m double, mean_ep_ratio double, mean_lgd double")
    assert tuple(dashboard.latest_portfolio(book).first()) == ("02", 0.5, 1.0, 0.1, 0.4)
    report = spark.createDataFrame([("01", "dti", 0.1), ("02", "dti", 0.2), ("02", "term", None)], "month string, feature string, psi double")
    assert {tuple(r) for r in dashboard.psi_matrix(report).collect()} == {("dti", 0.1, 0.2), ("term", None, None)}
    calibration = spark.createDataFrame([("01", None)], "month string, calibration_error double")
    scores = spark.createDataFrame([("01", 0.3)], "month string, psi_score double")
    trends = dashboard.metric_trends(performance, calibration, book, scores, report)
    assert trends.count() == 8 + 6 + 1 + 2 and trends.where("metric = 'psi_dti' and month = '02'").first()["value"] == 0.2
    summary = spark.createDataFrame([("01", "critical", True), ("02", "healthy", False)], "month string, overall_status string, retrain boolean")
    log = spark.createDataFrame([("01", 1, "X", "critical", 1.0)], "month string, position int, rule_id string, severity string, value double")
    assert [tuple(r) for r in dashboard.active_alerts(summary, log).collect()] == [("02", "healthy", False, None, None, None, None)]


def test_arriving_files_overwrite_stored_months(spark):
    at = lambda day: datetime.datetime(2019, 1, day)
    checks = [(1, "2018-01", True, at(1)), (2, "2018-01", True, at(3)), (3, "2018-02", True, at(2)), (4, "2018-01", False, at(3)), (5, "2018-03", False, at(1)), (6, "2018-03", True, at(4))]
    files = spark.createDataFrame(checks, "file_id long, month string, accepted boolean, arrived_at timestamp")
    found = {tuple(r) for r in dashboard.ingested_periods(files, "2019-01-02 00:00:00").collect()}
    assert found == {(2, "2018-01", True), (3, "2018-02", False), (6, "2018-03", False)}
