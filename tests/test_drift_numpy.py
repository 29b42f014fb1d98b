"""Feature PSI, score PSI and the two-sample KS statistic against NumPy on sf0.01."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmon.operators import drift, score_drift
from riskmon.plans.inputs import MonitorInputs

RAW = ["funded_amnt", "annual_inc", "dti", "int_rate", "emp_length", "term", "sub_grade_num"]


def psi_numpy(base: np.ndarray, prod: np.ndarray, n_bins: int) -> float:
    base, prod = base[~np.isnan(base)], prod[~np.isnan(prod)]
    if len(base) == 0 or len(prod) == 0:
        return 0.0
    edges = np.unique(np.percentile(base, np.linspace(0, 100, n_bins + 1)))
    if len(edges) < 2:
        return 0.0
    inner = edges[1:-1]
    k = len(edges) - 1
    e = np.bincount(np.searchsorted(inner, base, side="right"), minlength=k) / len(base)
    a = np.bincount(np.searchsorted(inner, prod, side="right"), minlength=k) / len(prod)
    e, a = np.maximum(e, 1e-6), np.maximum(a, 1e-6)
    e, a = e / e.sum(), a / a.sum()
    return float(np.sum((a - e) * np.log(a / e)))


def ks_numpy(base: np.ndarray, prod: np.ndarray) -> float:
    grid = np.union1d(base, prod)
    fb = np.searchsorted(np.sort(base), grid, side="right") / len(base)
    fp = np.searchsorted(np.sort(prod), grid, side="right") / len(prod)
    return float(np.max(np.abs(fb - fp)))


def as_array(pdf, col):
    return pdf[col].astype(float).to_numpy()


def test_raw_feature_psi_matches_numpy(spark, data_root):
    inp = MonitorInputs(spark, f"{data_root}/sf0.01")
    profile = drift.fit_profile(inp.baseline, RAW, [])
    got = {(r["month"], r["feature"]): r["psi"] for r in drift.psi_table(inp.rows(*RAW), ["month"], profile).collect()}
    base = inp.baseline.select(*RAW).toPandas()
    prod = inp.rows(*RAW).select("month", *RAW).toPandas()
    for month, grp in prod.groupby("month"):
        for f in RAW:
            want = psi_numpy(as_array(base, f), as_array(grp, f), 10)
            assert got[(month, f)] == pytest.approx(want, rel=1e-9, abs=1e-12), (month, f)


def test_score_psi_and_ks_match_numpy(spark, data_root):
    inp = MonitorInputs(spark, f"{data_root}/sf0.01")
    base = inp.baseline_scores
    prod = inp.production_scores
    psi = {r["month"]: r["psi_score"] for r in score_drift.score_psi(prod, base, ["month"]).collect()}
    ks = {r["month"]: r["ks_statistic"] for r in score_drift.score_ks_test(prod, base, ["month"]).collect()}
    b = base.toPandas()["score"].to_numpy(float)
    for month, grp in prod.toPandas().groupby("month"):
        p = grp["score"].to_numpy(float)
        assert psi[month] == pytest.approx(psi_numpy(b, p, 20), rel=1e-9, abs=1e-12)
        assert ks[month] == pytest.approx(ks_numpy(b, p), abs=1e-12)
    assert len(ks) >= 20 and prod.filter(F.col("score").isNull()).count() == 0
