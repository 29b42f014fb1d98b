"""Model tests, refits, feature power and incidents against plain versions; all rows are made up."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmon.operators import cleaning, curve, feature_power, incidents, model_tests, refit


def test_difference_of_rankings_against_all_pairs(spark):
    rng = random.Random(1)
    rows = [(m, int(rng.random() < 0.4), round(rng.random(), 1), round(rng.random(), 2)) for m in "ab" for _ in range(60)] + [("one", 1, 0.2, 0.3)]
    found = model_tests.compare_rankings(spark.createDataFrame(rows, "month string, is_default int, x double, y double"), ["month"], "x", "y")
    for got in found.collect():
        own = [r for r in rows if r[0] == got["month"]]
        if len(own) == 1:
            assert (got["auc_champion"], got["std_error"], got["better"]) == (0.5, None, "undecided")
            continue
        half = lambda a, b: 1.0 if a > b else 0.5 if a == b else 0.0
        place = lambda r, i: np.mean([half(r[i], o[i]) if r[1] else half(o[i], r[i]) for o in own if o[1] != r[1]])
        diff = {y: [place(r, 3) - place(r, 2) for r in own if r[1] == y] for y in (0, 1)}
        error = math.sqrt(sum(np.var(d, ddof=1) / len(d) for d in diff.values()))
        assert got["auc_diff"] == pytest.approx(np.mean(diff[1]), abs=1e-8)
        assert got["std_error"] == pytest.approx(error, abs=1e-8)
        assert got["p_value"] == pytest.approx(math.erfc(abs(np.mean(diff[1])) / error / math.sqrt(2)), abs=1e-6)


def test_expected_performance_against_all_pairs(spark):
    rng = random.Random(2)
    rows = [("a", round(rng.random(), 1), rng.random(), rng.choice([0, 1, None])) for _ in range(50)]
    got = model_tests.expected_performance(spark.createDataFrame(rows, "month string, pd double, pd_recalibrated double, is_default int"), ["month"]).first()
    pairs = [(p * (1 - q), 1.0 if s > t else 0.5 if s == t else 0.0) for _, s, p, _ in rows for _, t, q, _ in rows]
    assert got["expected_auc"] == pytest.approx(sum(w * x for w, x in pairs) / sum(w for w, _ in pairs))
    assert got["expected_brier"] == pytest.approx(np.mean([p * (1 - s) ** 2 + (1 - p) * s**2 for _, s, p, _ in rows]))
    assert got["n_labelled"] == sum(r[3] is not None for r in rows)


def test_segments_with_another_risk_are_flagged(spark):
    rng = random.Random(3)
    names = model_tests.SEGMENT_ATTRIBUTES
    rows = []
    for _ in range(1500):
        values = [rng.randrange(3), rng.choice([36, 60]), rng.randrange(1, 4), rng.choice([1, None]), rng.choice(["Rent", "own "]), "car"]
        rows.append((*values, 0.2, int(rng.random() < (0.5 if values[0] == 2 else 0.2))))
    table = spark.createDataFrame(rows, "partner_id long, term int, sub_grade_num int, emp_length int, home_ownership string, purpose string, p double, is_default int")
    found = {tuple(r)[:4]: r for r in model_tests.bias_by_segment(table, "p").collect()}
    text = lambda v: None if v is None else str(v).strip().lower()
    expected = {}
    for r in rows:
        own = [(n, text(v)) for n, v in zip(names, r) if v is not None]
        for key in [(*a, "", "") for a in own] + [(*a, *b) for a, b in combinations(own, 2)]:
            n, bad = expected.get(key, (0, 0))
            expected[key] = (n + 1, bad + r[-1])
    z = {k: round((bad - 0.2 * n) / math.sqrt(n * 0.16), 6) for k, (n, bad) in expected.items()}
    p = sorted(math.erfc(abs(v) / math.sqrt(2)) for v in z.values())
    limit = max([v for i, v in enumerate(p, 1) if v <= 0.05 * i / len(p)], default=-1)
    assert found.keys() == expected.keys() and len(found) > 20
    for key, row in found.items():
        assert (row["n"], row["n_defaults"]) == expected[key]
        assert row["z"] == pytest.approx(z[key], abs=1e-5)
        assert row["flagged"] == (math.erfc(abs(z[key]) / math.sqrt(2)) <= limit * (1 + 1e-9))


def test_incidents_pass_over_months_that_judge_nothing(spark):
    judged = [("auc", m) for m in ("01", "02", "04", "05", "06")] + [("ks", "01")]
    alerts = [("auc", "01", "warning"), ("auc", "02", "critical"), ("auc", "04", "warning"), ("auc", "04", "warning"), ("auc", "06", "warning"), ("ks", "01", "critical")]
    found = incidents.alert_incidents(spark.createDataFrame(judged, "subject string, month string"), spark.createDataFrame(alerts, "subject string, month string, severity string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("auc", "01", "04", 3, "critical", "02", False), ("auc", "06", "06", 1, "warning", None, True), ("ks", "01", "01", 1, "critical", "01", True)]


def test_feature_power_by_hand(spark):
    columns = "funded_amnt annual_inc dti int_rate emp_length sub_grade_num loan_to_income payment_burden log_annual_inc dti_x_term int_rate_residual inc_stability".split()
    base = spark.createDataFrame([(36, "rent", "car", *[1.0] * 12), (60, "own", "car", *[2.0] * 12)], ["term", "home_ownership", "purpose", *columns])
    rows = [("01", 1, 36), ("01", 0, 60), ("01", 0, 60), ("01", 0, None), ("02", 1, 36), ("02", 0, 36)]
    data = spark.createDataFrame(rows, "month string, is_default int, term int").withColumns({"home_ownership": F.lit("rent"), "purpose": F.lit("x"), **{c: F.lit(1.0) for c in columns}})
    found = {(r["month"], r["feature"]): r for r in feature_power.feature_power_trend(data, feature_power.fit_power_bins(base)).collect()}
    assert len(found) == 30

    def value(cells):
        e, g = map(sum, zip(*cells))
        parts = [((b + 0.5) / (e + 0.5), (o + 0.5) / (g + 0.5)) for b, o in cells]
        return sum((good - bad) * math.log(good / (bad + 1e-6)) for bad, good in parts)

    first, second = found["01", "term"], found["02", "term"]
    assert (first["n_used"], first["information_value"]) == (3, pytest.approx(value([(1, 0), (0, 2)]), abs=1e-8))
    assert second["change"] == pytest.approx(value([(1, 1)]) - value([(1, 0), (0, 2)]), abs=1e-8)
    assert (found["01", "purpose"]["n_used"], found["01", "purpose"]["information_value"]) == (0, 0.0)


def test_refit_model_is_at_its_optimum(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 3)) * [1, 50, 0] + [0, 9, 7]
    y = (rng.random(400) < 1 / (1 + np.exp(-x[:, 0] - 0.5))).astype(int)
    rows = [([None if i % 50 == 0 else float(v[0]), float(v[1]), float(v[2])], int(o)) for i, (v, o) in enumerate(zip(x, y))]
    loans = spark.createDataFrame(rows, "features array<double>, is_default int")
    model = refit.fit_default_model(loans)
    p = np.array([r["pd"] for r in refit.refit_scores(loans, model).collect()])
    x[::50, 0] = np.delete(x[:, 0], np.s_[::50]).mean()
    z = (x[:, :2] - x[:, :2].mean(0)) / x[:, :2].std(0, ddof=1)
    weights = model.stages[-1].coefficients.toArray()
    assert p.mean() == pytest.approx(y.mean(), abs=1e-6)
    assert z.T @ (p - y) / 400 + 0.01 * weights[:2] == pytest.approx(0, abs=1e-5)
    assert refit.fit_default_model(loans.where("is_default = 1")) == 1.0
    assert refit.refit_scores(loans, refit.fit_default_model(loans.limit(0))).first()["pd"] is None


def test_unreadable_cells_are_listed(spark):
    good = {"loan_amnt": " 1e3 ", "funded_amnt": None, "int_rate": ".5", "installment": "N/A ", "annual_inc": "-7.", "dti": "", "term": "36 months", "emp_length": "10+ years", "sub_grade": "a1", "issue_d": "Dec-2015"}
    bad = {"loan_amnt": "1,000", "funded_amnt": "NaN", "int_rate": "5%", "installment": "1e", "annual_inc": "?", "dti": ".", "term": "unknown", "emp_length": "long", "sub_grade": "H1", "issue_d": "December-2015"}
    table = spark.createDataFrame([(1, *good.values()), (2, *bad.values())], ["id", *good])
    found = cleaning.unreadable_cells(table.select("id", *[F.col(c).cast("string") for c in good])).collect()
    assert {tuple(r) for r in found} == {(2, c, t) for c, t in bad.items()}


def test_close_scores_spread_over_the_ranges(spark):
    scores = spark.range(4000).select((0.5 + F.col("id") / 1e6).alias("score")).union(spark.createDataFrame([(0.0,), (1.0,)], "score double"))
    sizes = [r["count"] for r in curve.with_bucket(scores, "score", 100).groupBy("_bucket").count().collect()]
    assert len(sizes) > 90 and max(sizes) < 100
