"""Small hand-worked cases for every metric family, including edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from riskmon.functions import economics as econ
from riskmon.operators import alerts, calibration, drift, encoding, performance, portfolio, score_drift

BY = ["month"]


def psi_of(spark, base, prod, n_bins=10, numeric=True):
    kind = "double" if numeric else "string"
    conv = (lambda v: None if v is None else float(v)) if numeric else (lambda v: v)
    b = spark.createDataFrame([(conv(v),) for v in base], f"x {kind}")
    p = spark.createDataFrame([("m", conv(v)) for v in prod], f"month string, x {kind}")
    profile = drift.fit_profile(b, ["x"] if numeric else [], [] if numeric else ["x"], n_bins)
    return drift.psi_table(p, BY, profile).collect()[0]


def test_psi_left_closed_bins(spark):
    row = psi_of(spark, [1, 2, 3, 4, 5], [0, 3, 3, 9], n_bins=2)
    assert row["n_bins"] == 2
    assert row["psi"] == pytest.approx(0.103972, abs=1e-6)


def test_psi_empty_bin_uses_floor(spark):
    row = psi_of(spark, [1, 2, 3, 4, 5], [4, 5], n_bins=2)
    assert row["psi"] == pytest.approx(5.364005, abs=1e-5)


def test_two_valued_feature_is_one_bin(spark):
    row = psi_of(spark, [36.0] * 72 + [60.0] * 28, [60.0] * 50)
    assert row["n_bins"] == 1 and row["psi"] == 0.0


def test_identical_distributions_have_zero_psi(spark):
    values = [float(v % 17) for v in range(200)]
    assert psi_of(spark, values, values)["psi"] == pytest.approx(0.0, abs=1e-12)


def test_categorical_psi_ignores_unseen(spark):
    row = psi_of(spark, ["a", "b"], ["a", "b", "z", "z"], numeric=False)
    assert row["psi"] == pytest.approx(0.0, abs=1e-12)
    assert row["n_unseen"] == 2 and row["n_bins"] == 2


def test_empty_production_side_gives_zero(spark):
    row = psi_of(spark, [1.0, 2.0, 3.0], [None, None])
    assert row["psi"] == 0.0 and row["n_prod"] == 0


def labelled(spark, labels, scores, month="m"):
    return spark.createDataFrame([(month, y, s) for y, s in zip(labels, scores)], "month string, is_default int, pd double")


def test_ranking_metrics_by_hand(spark):
    df = labelled(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    rep = performance.performance_report(df, BY).collect()[0]
    assert rep["auc"] == pytest.approx(0.75)
    assert rep["ks"] == pytest.approx(0.5)
    assert rep["brier"] == pytest.approx(0.158125)
    assert rep["pr_auc"] == pytest.approx(0.833333, abs=1e-6)


def test_tied_scores_move_together(spark):
    rep = performance.performance_report(labelled(spark, [1, 0], [0.5, 0.5]), BY).collect()[0]
    assert rep["auc"] == pytest.approx(0.5) and rep["ks"] == pytest.approx(0.0)


def test_single_class_month(spark):
    rep = performance.performance_report(labelled(spark, [0, 0], [0.2, 0.9]), BY).collect()[0]
    assert (rep["auc"], rep["ks"], rep["brier"], rep["pr_auc"]) == (0.5, 0.0, 0.25, 0.0)
    assert rep["overall"] == "action" and rep["auc_status"] == "action"


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairs_under_heavy_ties_and_groups(spark):
    import random

    rng = random.Random(7)
    rows = []
    for month in ["a", "b", "c"]:
        for _ in range(300):
            s = round(rng.random(), 2)
            rows.append((month, int(rng.random() < s), s))
    df = spark.createDataFrame(rows, "month string, is_default int, pd double").repartition(5)
    got = {r["month"]: r["auc"] for r in performance.ranking_metrics(performance.score_curve(df, BY, n_buckets=7), BY).collect()}
    for month in ["a", "b", "c"]:
        lab = [y for m, y, _ in rows if m == month]
        sc = [s for m, _, s in rows if m == month]
        assert got[month] == pytest.approx(brute_auc(lab, sc), abs=1e-12)


def test_calibration_right_closed_bins(spark):
    df = labelled(spark, [0, 0, 1, 0, 1], [0.1, 0.2, 0.3, 0.4, 0.5])
    table = calibration.reliability_table(df, BY, n_bins=2).orderBy("bin").collect()
    assert [r["n"] for r in table] == [3, 2]
    rep = calibration.calibration_report(df, BY, n_bins=2).collect()[0]
    assert rep["calibration_error"] == pytest.approx(0.1)
    assert rep["ece"] == pytest.approx(0.1)
    assert rep["hl_statistic"] == pytest.approx(0.353535, abs=1e-6)
    assert rep["hl_pvalue"] == pytest.approx(0.5521, abs=1e-4)


def test_constant_scores_make_one_bin(spark):
    df = labelled(spark, [0, 1, 0, 0], [0.3] * 4)
    rep = calibration.calibration_report(df, BY).collect()[0]
    assert rep["ece"] == pytest.approx(rep["calibration_error"])


def test_ks_two_sample_exact(spark):
    base = spark.createDataFrame([(v,) for v in [0.1, 0.2, 0.3, 0.4]], "score double")
    prod = spark.createDataFrame([("m", v) for v in [0.3, 0.4, 0.5, 0.6]], "month string, score double")
    row = score_drift.score_ks_test(prod, base, BY).collect()[0]
    assert row["ks_statistic"] == pytest.approx(0.5)
    shift = score_drift.score_shift(prod, base, BY).collect()[0]
    assert shift["mean_pd_shift"] == pytest.approx(0.2)
    assert shift["high_risk_share_prod"] == pytest.approx(0.75) and shift["high_risk_share_base"] == pytest.approx(0.25)


def test_loan_economics_by_hand(spark):
    df = spark.createDataFrame([(10000.0, 10.0, 36, 0.2, 0.5, 8000.0)], "funded_amnt double, int_rate double, term int, pd double, lgd double, ead double")
    row = df.select(
        econ.interest_income().alias("income"),
        econ.expected_loss().alias("el"),
        econ.expected_profit().alias("ep"),
        econ.ratio_to_amount(econ.expected_profit()).alias("ep_ratio"),
        econ.breakeven_pd().alias("cutoff"),
    ).collect()[0]
    assert row["income"] == pytest.approx(3000.0)
    assert row["el"] == pytest.approx(800.0)
    assert row["ep"] == pytest.approx(1600.0)
    assert row["ep_ratio"] == pytest.approx(0.16)
    assert row["cutoff"] == pytest.approx(0.428571, abs=1e-6)


def test_portfolio_month_without_approvals(spark):
    rows = [("m", 1000.0, False, 0.5, 0.4, 100.0, 1.0, -1.0, -0.001, 1)]
    df = spark.createDataFrame(rows, "month string, funded_amnt double, approved boolean, pd double, lgd double, ead double, el double, ep double, ep_ratio double, is_default int")
    r = portfolio.portfolio_metrics(df, BY).collect()[0]
    assert r["n_approved"] == 0 and r["total_el"] == 0.0 and r["mean_ep_ratio"] is None and r["is_profitable"] is False


def test_woe_by_hand(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", 0), ("b", 1)], "home_ownership string, is_default int")
    woe = {r["category"]: r["woe"] for r in encoding.woe_fit(df, ["home_ownership"]).collect()}
    assert woe["a"] == pytest.approx(0.510824, abs=1e-6)
    assert woe["b"] == pytest.approx(-1.098614, abs=1e-6)


RULES = [
    ("PSI_CRITICAL", "critical", "drift", "psi", 0.25, "above"),
    ("PSI_WARNING", "warning", "drift", "psi", 0.10, "above"),
    ("SCORE_DRIFT_PSI", "warning", "drift", "psi_score", 0.15, "above"),
    ("MEAN_PD_SHIFT", "warning", "drift", "mean_pd_shift", 0.05, "above"),
    ("AUC_CRITICAL", "critical", "performance", "auc", 0.70, "below"),
    ("AUC_WARNING", "warning", "performance", "auc", 0.75, "below"),
    ("KS_CRITICAL", "critical", "performance", "ks", 0.30, "below"),
    ("KS_WARNING", "warning", "performance", "ks", 0.40, "below"),
    ("BRIER_WARNING", "warning", "performance", "brier", 0.20, "above"),
    ("CALIB_CRITICAL", "critical", "calibration", "calibration_error", 0.05, "above"),
    ("CALIB_WARNING", "warning", "calibration", "calibration_error", 0.02, "above"),
    ("DR_CRITICAL", "critical", "portfolio", "observed_default_rate", 0.30, "above"),
    ("DR_WARNING", "warning", "portfolio", "observed_default_rate", 0.25, "above"),
    ("EL_WARNING", "warning", "portfolio", "el_m", 100.0, "above"),
    ("EP_CRITICAL", "critical", "portfolio", "mean_ep_ratio", 0.0, "below"),
    ("EP_WARNING", "warning", "portfolio", "mean_ep_ratio", 0.03, "below"),
]


def test_alert_case_by_hand(spark):
    rules = spark.createDataFrame(
        [(*r, f"{r[3]} is %.4f against %.4f") for r in RULES],
        "rule_id string, severity string, category string, metric string, threshold double, direction string, template string",
    )
    values = {
        "auc": 0.61, "ks": 0.22, "brier": 0.19, "calibration_error": 0.03, "observed_default_rate": 0.41,
        "el_m": 40.0, "mean_ep_ratio": 0.05, "psi_score": 0.3, "mean_pd_shift": 0.01,
    }
    metrics = spark.createDataFrame([("m", k, v) for k, v in values.items()], "month string, metric string, value double")
    psi = {"term": 0.27, "purpose": 0.11, "dti": 0.02}
    report = spark.createDataFrame([("m", f, v) for f, v in psi.items()], "month string, feature string, psi double")
    kept = alerts.suppress_warnings(alerts.threshold_alerts(metrics, rules, BY), BY)
    log = alerts.alert_log(kept, alerts.feature_drift_alerts(report, BY), BY).orderBy("position").collect()
    crit = [r["rule_id"] for r in log if r["severity"] == "critical"]
    warn = [r["rule_id"] for r in log if r["severity"] == "warning"]
    assert crit == ["AUC_CRITICAL", "DR_CRITICAL", "PSI_CRITICAL_TERM", "KS_CRITICAL"]
    assert warn == ["SCORE_DRIFT_PSI", "PSI_WARNING_PURPOSE", "CALIB_WARNING"]
    months = spark.createDataFrame([("m",), ("quiet",)], "month string")
    logdf = alerts.alert_log(kept, alerts.feature_drift_alerts(report, BY), BY)
    retrain = alerts.retrain_decision(months, logdf, None, BY)
    summary = {r["month"]: r for r in alerts.alert_summary(months, logdf, retrain, BY).collect()}
    assert summary["m"]["overall_status"] == "critical" and summary["m"]["retrain"] is True
    assert summary["quiet"]["overall_status"] == "healthy" and summary["quiet"]["n_critical"] == 0


def test_chi2_and_kolmogorov_tails(spark):
    from riskmon.functions.columns import chi2_upper_tail, kolmogorov_pvalue

    row = spark.range(1).select(
        chi2_upper_tail(F.lit(3.841458820694124), F.lit(1)).alias("p1"),
        chi2_upper_tail(F.lit(15.50731305586545), F.lit(8)).alias("p8"),
        kolmogorov_pvalue(F.lit(1.3580986393225505)).alias("k"),
        kolmogorov_pvalue(F.lit(0.1)).alias("k0"),
    ).collect()[0]
    assert row["p1"] == pytest.approx(0.05, abs=1e-9)
    assert row["p8"] == pytest.approx(0.05, abs=1e-9)
    assert row["k"] == pytest.approx(0.05, abs=1e-6)
    assert row["k0"] == 1.0
    assert not math.isnan(row["p1"])
