"""Results that must hold for missing scores, empty months, constant features and mixed-up files."""

import pytest

from riskmon.operators import drift
from riskmon.plans import history, jobs
from riskmon.plans.inputs import MonitorInputs
from riskmon.session import new_run_dir
from riskmon.sources.files import read_period_csvs


def test_lgd_needs_a_score_row_but_no_usable_pd(spark, data_root):
    root = f"{data_root}/sf0.001"
    scored = MonitorInputs(spark, root, materialize=False)
    rows = scored.rows("file_id").join(scored.scores, "app_id", "left")
    expected = {r["app_id"]: r["lgd_hat"] for r in rows.collect()}
    found = {r["app_id"]: r["lgd"] for r in jobs.score_lgd_job(spark, root).collect()}
    assert found == {k: None if v is None else min(max(v, 0.0), 1.0) for k, v in expected.items()}


def test_cleared_month_leaves_every_table(spark):
    folder = new_run_dir(spark, "test-history")
    tables = {n: spark.createDataFrame([], history.table_schema(n)) for n in history.RESULT_TABLES}
    tables["alert_summary"] = spark.createDataFrame([(m, 0, 0, False, "healthy") for m in ("2020-01", "2020-02")], history.table_schema("alert_summary"))
    history.write_results(tables, folder, ["2020-01", "2020-02"])
    history.clear_month(spark, folder, "2020-02")
    assert [r["month"] for r in history.read_table(spark, folder, "alert_summary").collect()] == ["2020-01"]
    assert '"month":"2020-01"' in history.read_report(spark, folder).first()["report"]
    history.clear_month(spark, folder, "2020-01")
    assert history.read_report(spark, folder).count() == 0


def test_constant_feature_still_counts_its_values(spark):
    baseline = spark.createDataFrame([(5.0,)] * 4 + [(None,)], "x double")
    profile = drift.fit_profile(baseline, ["x"], [])
    row = drift.psi_table(spark.createDataFrame([("m", 5.0), ("m", 7.0), ("m", None)], "month string, x double"), ["month"], profile).first()
    assert (row["psi"], row["n_base"], row["n_prod"]) == (0.0, 4, 2)


def test_files_with_other_column_order_are_refused(spark, tmp_path):
    columns = ["funded_amnt", "annual_inc", "dti", "int_rate", "emp_length", "term", "sub_grade_num", "home_ownership", "purpose"]
    values = dict(zip(columns, ["1000", "50000", "10", "7", "3", "36", "4", "rent", "car"], strict=True))
    for name, order in (("2020_01", columns), ("2020_02", columns[::-1])):
        (tmp_path / f"{name}.csv").write_text(",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_period_csvs(spark, str(tmp_path)).collect()


def test_plans_read_only_what_they_need(spark, data_root):
    plan = jobs.cohort_summary_job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "purpose" not in plan and "annual_inc" not in plan
