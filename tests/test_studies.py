"""Follow-up studies on small rows made up for the tests, against brute-force versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmon.operators import attribution, calibration, portfolio, profit_risk, recalibration, scoring

PRICED = "app_id long, month string, pd double, lgd double, ead double, funded_amnt double, int_rate double, term int"


def test_default_rate_change_parts(spark):
    rows = [("2020-01", 1, 36, 0)] * 3 + [("2020-01", 2, 36, 1), ("2020-01", 9, 60, 1)]
    rows += [("2020-02", 1, 36, 1), ("2020-02", 1, 36, 0), ("2020-02", 2, 36, 1), ("2020-02", 5, 60, 0)]
    df = spark.createDataFrame(rows, "month string, sub_grade_num int, term int, is_default int")
    got = {r["month"]: r for r in attribution.default_rate_change(df).collect()}

    def side(month):
        mine = [r for r in rows if r[0] == month]
        return {k: (sum(r[1:3] == k for r in mine) / len(mine), np.mean([r[3] for r in mine if r[1:3] == k])) for k in {r[1:3] for r in mine}}

    base, now, mix, rate = side("2020-01"), side("2020-02"), 0.0, 0.0
    for k in base.keys() | now.keys():
        s0, r0 = base.get(k, (0.0, now.get(k, (0, 0))[1]))
        s, r = now.get(k, (0.0, r0))
        mix += (s - s0) * (r + r0) / 2
        rate += (r - r0) * (s + s0) / 2
    assert got["2020-02"]["mix_effect"] == pytest.approx(mix, abs=1e-6)
    assert got["2020-02"]["rate_effect"] == pytest.approx(rate, abs=1e-6)
    assert mix + rate == pytest.approx(got["2020-02"]["change"], abs=1e-6)
    assert tuple(got["2020-01"])[2:] == (0.0, 0.0, 0.0)


def test_changed_rows_follow_moves_between_months(spark):
    row = "struct<month:string,amount:double>"
    rows = [
        (("a", 1.0), ("a", 1.0)),  # same
        (("a", None), ("a", None)),  # same, with a gap
        (("a", 1.0), ("a", 2.0)),  # changed
        (("a", 1.0), ("b", 1.0)),  # moved
        (None, ("b", 1.0)),  # new
    ]
    got = attribution.changed_rows(spark.createDataFrame(rows, f"before {row}, after {row}")).collect()
    assert {tuple(r) for r in got} == {("a", 4, 3, 0, 1, 1), ("b", 0, 2, 2, 0, 0)}


def test_profit_at_risk_of_few_loans(spark):
    loans = [(1, "a", 0.5, 0.5, 1000.0, 1000.0, 10.0, 12), (2, "b", 0.02, 1.0, 500.0, 1000.0, 10.0, 12), (3, "c", 0.0, 1.0, 1.0, 1000.0, 10.0, 12)]
    df = spark.createDataFrame(loans, PRICED).withColumn("ep", F.lit(1.0))
    got = {r["month"]: r for r in profit_risk.profit_at_risk(df).collect()}
    assert (got["a"]["mc_ep_p05"], got["a"]["mc_ep_p95"]) == (-500.0, 100.0)
    assert got["a"]["mc_pct_positive"] == pytest.approx(0.5, abs=0.01)
    assert got["b"]["mc_ep_p05"] == 100.0  # defaults are rarer than one in twenty
    assert got["b"]["mc_cvar_5pct"] == pytest.approx((2 * -500 + 3 * 100) / 5, abs=30)
    assert (got["c"]["mc_cvar_5pct"], got["c"]["mc_pct_positive"]) == (100.0, 1.0)


def test_profit_at_risk_of_many_loans_has_the_right_spread(spark):
    n = 5000
    df = spark.range(n).select(
        F.col("id").alias("app_id"), F.lit("a").alias("month"), F.lit(0.2).alias("pd"), F.lit(0.5).alias("lgd"), F.lit(1000.0).alias("ead"),
        F.lit(1000.0).alias("funded_amnt"), F.lit(10.0).alias("int_rate"), F.lit(12).alias("term"), F.lit(-20.0).alias("ep"),
    )
    row = profit_risk.profit_at_risk(df).first()
    mean, sd = n * (100 - 0.2 * 600), 600 * np.sqrt(n * 0.2 * 0.8)
    assert row["n_approved"] == n
    assert row["mc_ep_p50"] == pytest.approx(mean, abs=0.03 * sd)
    assert row["mc_ep_p05"] == pytest.approx(mean - 1.645 * sd, abs=0.05 * sd)
    assert row["mc_cvar_5pct"] == pytest.approx(mean - 2.063 * sd, abs=0.1 * sd)


def test_recalibration_pools_interpolates_and_keeps_its_ends(spark):
    past = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.6, 1)], "pd double, is_default int")
    later = spark.createDataFrame([(i, "b", p, 0.5, 500.0, 1000.0, 10.0, 12) for i, p in enumerate([0.05, 0.25, 0.45, 0.9])], PRICED)
    got = recalibration.recalibrate(later, recalibration.fit_recalibration(past)).orderBy("app_id").collect()
    assert [r["pd_recalibrated"] for r in got] == pytest.approx([0.0, 1 / 3, 2 / 3, 1.0])
    assert [r["approved_recalibrated"] for r in got] == [True, False, False, False]
    none = recalibration.recalibrate(later, recalibration.fit_recalibration(past.limit(0))).first()
    assert none["pd_recalibrated"] is None and none["approved_recalibrated"] is False


def test_percentile_on_a_row_is_that_rows_score(spark):
    scores = [round(0.001 * i, 3) for i in range(1, 92)]  # 90 steps: every tenth falls on a row
    dist = spark.createDataFrame([("a", s, 1) for s in scores] + [("b", 0.5, 3)], "month string, score double, n long")
    got = {r["month"]: r["edges"] for r in calibration.group_quantiles(dist, ["month"], 10).collect()}
    assert got == {"a": scores[::9], "b": [0.5]}


def test_each_model_keeps_its_latest_score_row(spark):
    log = spark.createDataFrame(
        [(1, 7, "x", 0.1, 0.5, 0.5, 1), (2, 7, "x", float("nan"), 0.6, 0.5, 2), (3, 7, "y", 0.3, 0.7, 0.5, 1)],
        "score_id long, app_id long, model_version string, pd_score double, lgd_hat double, ead_ratio double, scored_at int",
    )
    row = scoring.scores_side_by_side(log, {"old": "x", "new": "y"}).first()
    assert (row["old"]["pd_score"], row["old"]["lgd_hat"], row["new"]["pd_score"]) == (None, 0.6, 0.3)


def test_policy_backtest_keeps_years_without_approvals(spark):
    loans = [(2010, 1000.0, 10.0, 12, 1, 0.0, 1), (2010, 1000.0, 10.0, 12, 1, 0.0, 0), (2011, 1000.0, 10.0, 12, 1, None, 0)]
    df = spark.createDataFrame(loans, "issue_d_year int, funded_amnt double, int_rate double, term int, sub_grade_num int, dti double, is_default int")
    got = {r["year"]: r for r in portfolio.policy_backtest(df).collect()}
    assert got[2010]["pred_ep_total"] == pytest.approx(2 * (0.95 * 100 - 0.05 * 300))
    assert got[2010]["real_ep_total"] == pytest.approx(100 - 300)
    assert (got[2011]["n_approved"], got[2011]["forecast_error"], got[2011]["pred_ep_ratio"]) == (0, 0.0, None)
