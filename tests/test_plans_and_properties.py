"""Plan shape (no Python on loan rows, no growth with months) and invariance properties."""

import random

import pytest
from pyspark.sql import functions as F

from riskmon.operators import calibration, drift, performance, score_drift

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def loans(spark, n_months, n=1200, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        m = f"2018-{1 + i % n_months:02d}"
        score = round(rng.random(), 3)
        rows.append((m, 7000001 if i % 3 == 0 else 7000000 + i % 11, int(rng.random() < score), score, rng.gauss(10, 3), rng.choice(["a", "b", "c"])))
    return spark.createDataFrame(rows, "month string, partner_id bigint, is_default int, pd double, x double, cat string")


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_metric_plans(spark):
    df = loans(spark, 4)
    base = df.select(F.col("pd").alias("score"))
    prod = df.select("month", F.col("pd").alias("score"))
    for result in [
        performance.performance_report(df, ["month"]),
        calibration.calibration_report(df, ["month"]),
        score_drift.score_drift_report(prod, base, ["month"]),
    ]:
        plan = executed_plan(result)
        assert not any(node in plan for node in PYTHON_NODES)


def test_plan_size_does_not_grow_with_months(spark):
    def shape(n_months):
        df = loans(spark, n_months)
        rep = performance.performance_report(df, ["month"])
        plan = rep._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("LogicalRDD"), plan.count("Aggregate"), plan.count("Join")

    assert shape(2) == shape(12)


def test_grouped_run_equals_separate_runs(spark):
    df = loans(spark, 3)
    profile = drift.fit_profile(df.select("x", "cat"), ["x"], ["cat"])
    grouped = drift.psi_table(df, ["partner_id", "month"], profile).filter("partner_id = 7000001")
    alone = drift.psi_table(df.filter("partner_id = 7000001"), ["partner_id", "month"], profile)
    a = {(r["month"], r["feature"]): r["psi"] for r in grouped.collect()}
    b = {(r["month"], r["feature"]): r["psi"] for r in alone.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_repartitioning_changes_nothing(spark):
    df = loans(spark, 3)
    one = {r["month"]: (r["auc"], r["ks"], r["pr_auc"]) for r in performance.performance_report(df.coalesce(1), ["month"]).collect()}
    many = {r["month"]: (r["auc"], r["ks"], r["pr_auc"]) for r in performance.performance_report(df.repartition(7, "pd"), ["month"]).collect()}
    for m in one:
        assert one[m] == pytest.approx(many[m], abs=1e-12)


def test_auc_and_ks_survive_increasing_transform(spark):
    df = loans(spark, 2)
    a = {r["month"]: (r["auc"], r["ks"]) for r in performance.performance_report(df, ["month"]).collect()}
    b = {r["month"]: (r["auc"], r["ks"]) for r in performance.performance_report(df.withColumn("pd", F.col("pd") * F.col("pd") * 0.5), ["month"]).collect()}
    for m in a:
        assert a[m] == pytest.approx(b[m], abs=1e-12)


def test_drift_plan_does_not_grow_with_features(spark):
    rows = [(f"2018-0{1 + i % 3}", float(i % 7), float(i % 5), float(i % 11), float(i % 13), float(i % 3), float(i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "month string, a double, b double, c double, d double, e double, f double")

    def shape(feats):
        profile = drift.fit_profile(df, feats, [], n_bins=4)
        plan = drift.psi_table(df, ["month"], profile)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("LogicalRDD"), plan.count("Aggregate"), plan.count("Join"), plan.count("Expand")

    assert shape(["a", "b"]) == shape(["a", "b", "c", "d", "e", "f"])


def test_no_cartesian_products_in_report_plans(spark):
    df = loans(spark, 4)
    base = df.select(F.col("pd").alias("score"))
    prod = df.select("month", F.col("pd").alias("score"))
    profile = drift.fit_profile(df.select("x", "cat"), ["x"], ["cat"])
    for result in [
        performance.performance_report(df, ["month"]),
        calibration.calibration_report(df, ["month"]),
        score_drift.score_drift_report(prod, base, ["month"]),
        drift.psi_table(df, ["month"], profile),
    ]:
        plan = executed_plan(result)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
