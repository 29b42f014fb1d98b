"""Reliability bins, ECE and Hosmer-Lemeshow against NumPy on the sf0.01 tables."""

import math

import numpy as np
import pytest

from riskmon.operators import calibration
from riskmon.plans.inputs import MonitorInputs


def chi2_upper_even(stat: float, dof: int) -> float:
    """Closed form of the chi-square upper tail for even degrees of freedom."""
    half = stat / 2.0
    return math.exp(-half) * sum(half**j / math.factorial(j) for j in range(dof // 2))


def numpy_report(scores: np.ndarray, labels: np.ndarray, n_bins: int = 10):
    s = np.clip(scores, 1e-7, 1 - 1e-7)
    edges = np.unique(np.percentile(s, np.linspace(0, 100, n_bins + 1)))
    inner = edges[1:-1]
    bins = np.searchsorted(inner, s, side="left") + 1
    rows = {}
    for b in np.unique(bins):
        m = bins == b
        rows[int(b)] = (int(m.sum()), s[m].mean(), labels[m].mean(), s[m].sum(), labels[m].sum())
    n = sum(r[0] for r in rows.values())
    ece = sum(r[0] * abs(r[1] - r[2]) for r in rows.values()) / n
    hl = 0.0
    for cnt, _, _, e1, o1 in rows.values():
        e0, o0 = cnt - e1, cnt - o1
        hl += ((o1 - e1) ** 2 / e1 if e1 > 0 else 0.0) + ((o0 - e0) ** 2 / e0 if e0 > 0 else 0.0)
    return rows, ece, hl, len(rows)


def test_calibration_matches_numpy(spark, data_root):
    inp = MonitorInputs(spark, f"{data_root}/sf0.01")
    labelled = inp.labelled.select("month", "pd", "is_default")
    table = calibration.reliability_table(labelled, ["month"]).collect()
    report = {r["month"]: r for r in calibration.calibration_report(labelled, ["month"]).collect()}
    pdf = labelled.toPandas()
    checked = 0
    for month, grp in pdf.groupby("month"):
        rows, ece, hl, n_bins = numpy_report(grp["pd"].to_numpy(float), grp["is_default"].to_numpy(float))
        got = {r["bin"]: r for r in table if r["month"] == month}
        assert sorted(got) == sorted(rows)
        for b, (cnt, mean_pred, obs, _, _) in rows.items():
            assert got[b]["n"] == cnt
            assert got[b]["mean_pred"] == pytest.approx(mean_pred, abs=1e-12)
            assert got[b]["obs_rate"] == pytest.approx(obs, abs=1e-12)
        assert report[month]["ece"] == pytest.approx(ece, abs=1e-12)
        assert report[month]["hl_statistic"] == pytest.approx(hl, rel=1e-9)
        dof = max(n_bins - 2, 1)
        if dof % 2 == 0:
            assert report[month]["hl_pvalue"] == pytest.approx(chi2_upper_even(hl, dof), rel=1e-9, abs=1e-12)
        checked += 1
    assert checked >= 20
