"""Runnable jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The data folder holds the input tables as Parquet (loan_applications,
batch_files, score_log, baseline_snapshot, raw_loan_records, backtest_years,
alert_rules, psi_bin_edges). Jobs that must store results write them below the
shared folder named by ``spark.checkpoint.dir``, in a fresh folder per run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmon.functions import economics as econ
from riskmon.functions.columns import stability_status
from riskmon.operators import (
    alerts,
    calibration,
    cleaning,
    dashboard,
    drift,
    encoding,
    features,
    performance,
    portfolio,
    score_drift,
    scoring,
)
from riskmon.plans import history
from riskmon.plans.inputs import BY_MONTH, MonitorInputs
from riskmon.plans.monitor import MonitorResults, monitor
from riskmon.plans.own_data import OwnInputs
from riskmon.plans.training import prepare_training_table
from riskmon.session import checkpointed, new_run_dir, written
from riskmon.sources import batches
from riskmon.sources.tables import LoanTables

M = BY_MONTH


def _inputs(spark: SparkSession, root: str, **kw) -> MonitorInputs:
    return MonitorInputs(spark, root, **kw)


def _stored(report: DataFrame, table: str) -> DataFrame:
    """Keep a monthly report as the named result table of a fresh history; returns the report."""
    report = checkpointed(report)
    months = [r["month"] for r in report.select("month").distinct().collect()]
    history.write_results({table: report}, new_run_dir(report.sparkSession, "history"), months)
    return report


# ---------------------------------------------------------------- sources


def current_applications_job(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated current applications, written partitioned by month and read back."""
    cur = _inputs(spark, root).rows()
    return written(cur, new_run_dir(spark, "current_applications"), ["month"])


def ingest_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-file validation; rows of rejected files are written to a quarantine table."""
    t = LoanTables(spark, root)
    checks = batches.registered_checks(t)
    out = new_run_dir(spark, "quarantine")
    batches.quarantined_rows(t.loans, checks).write.mode("overwrite").parquet(out)
    return checks.drop("arrived_at")


def read_periods_job(spark: SparkSession, root: str) -> DataFrame:
    t = LoanTables(spark, root)
    return batches.read_periods(t.loans, t.files)


def read_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return LoanTables(spark, root).baseline


# ---------------------------------------------------------------- scoring and economics


def _with_score(spark, root) -> DataFrame:
    """Current rows that have a usable champion PD, with loss components."""
    return _inputs(spark, root).priced().filter(F.col("pd").isNotNull())


def _rows(spark, root, *columns: str) -> DataFrame:
    """Current rows with the named columns; no others are read."""
    return _inputs(spark, root).rows(*columns)


def score_and_approve_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores every current application once and writes the scored table by month."""
    cols = ["app_id", "month", "partner_id", "is_default", "pd", "lgd", "ead", "el", "ep", "ep_ratio", "approved"]
    scored = _inputs(spark, root).priced("partner_id", "is_default").select(*cols)
    return written(scored, new_run_dir(spark, "scored"), ["month"])


def expected_loss_job(spark, root):
    s = _with_score(spark, root)
    return s.select("app_id", "month", "el", econ.ratio_to_amount(F.col("el")).alias("el_ratio"))


def expected_profit_job(spark, root):
    return _with_score(spark, root).select("app_id", "month", "ep", "ep_ratio")


def breakeven_pd_job(spark, root, hurdle: float = 0.0):
    s = _with_score(spark, root)
    return s.select("app_id", "month", econ.breakeven_pd(hurdle=hurdle).alias("pd_cutoff"))


def approve_loans_job(spark, root, hurdle: float = 0.0):
    s = _with_score(spark, root)
    return s.select("app_id", "month", "ep_ratio", econ.approve("ep_ratio", hurdle).alias("approved"))


def interest_income_job(spark, root):
    cur = _rows(spark, root, "funded_amnt", "int_rate", "term")
    return cur.select("app_id", "month", econ.interest_income().alias("income"))


def score_lgd_job(spark, root):
    """Loss given default of every application with a score row, whether or not its PD is usable."""
    inp = _inputs(spark, root, materialize=False)
    return scoring.score_lgd(inp.rows("file_id").join(inp.scores, "app_id", "left")).select("app_id", "month", "lgd")


def score_ead_job(spark, root):
    """Exposure at default of every application with a score row, whether or not its PD is usable."""
    inp = _inputs(spark, root, materialize=False)
    return scoring.score_ead(inp.rows("funded_amnt").join(inp.scores, "app_id", "left")).select("app_id", "month", "ead")


def classify_default_job(spark, root, threshold: float = 0.5):
    inp = _inputs(spark, root)
    s = inp.rows("file_id").join(inp.scores, "app_id", "left").select("app_id", "month", "pd_score")
    return scoring.classify_default(s, threshold)


def score_formula_job(spark, root):
    cur = _rows(spark, root, "sub_grade_num", "dti", "funded_amnt")
    return scoring.score_formula(cur).select("app_id", "month", "pd", "lgd", "ead")


# ---------------------------------------------------------------- features


def installment_job(spark, root):
    cur = _rows(spark, root, "funded_amnt", "int_rate", "term")
    return cur.select("app_id", "month", econ.installment().alias("installment"))


def affordability_features_job(spark, root):
    cur = features.affordability_features(_rows(spark, root, "funded_amnt", "int_rate", "term", "annual_inc"))
    return cur.select("app_id", "month", "loan_to_income", "payment_burden", "log_annual_inc")


def interaction_features_job(spark, root):
    cur = features.interaction_features(_rows(spark, root, "dti", "term", "annual_inc", "emp_length"))
    return cur.select("app_id", "month", "dti_x_term", "inc_stability")


def rate_residual_job(spark, root):
    rows = written(_rows(spark, root, "int_rate", "sub_grade_num"), new_run_dir(spark, "rates"))
    cur = features.rate_residual(rows, M)
    return cur.select("app_id", "month", "int_rate_residual")


# ---------------------------------------------------------------- drift


def baseline_bin_edges_job(spark, root, n_bins: int = 10):
    inp = _inputs(spark, root)
    values = drift.long_values(inp.baseline_features, [], drift.NUMERIC_FEATURES)
    return drift.percentile_edges(values, n_bins)


def bin_distribution_job(spark, root):
    inp = _inputs(spark, root)
    shares = drift.bin_shares(inp.production_features(), M, inp.profile)
    return shares.select("month", "feature", "bin", "label", "expected_pct", "actual_pct")


def _psi(spark, root, numeric=None, categorical=None, **profile_kw):
    inp = _inputs(spark, root)
    profile = drift.fit_profile(inp.baseline_features, numeric, categorical, **profile_kw)
    return drift.psi_table(inp.production_features(), M, profile)


def psi_numeric_job(spark, root):
    psi = _psi(spark, root, drift.NUMERIC_FEATURES, [])
    return psi.select("month", "feature", "psi", "n_bins", "n_base", "n_prod")


def psi_categorical_job(spark, root):
    psi = _psi(spark, root, [], drift.CATEGORICAL_FEATURES)
    return psi.select("month", "feature", "psi", F.col("n_bins").alias("n_categories"), "n_unseen")


def psi_fixed_edges_job(spark, root):
    t = LoanTables(spark, root)
    edges = drift.edges_from_table(t.bin_edges)
    feats = [r["feature"] for r in t.bin_edges.select("feature").distinct().collect()]
    psi = _psi(spark, root, sorted(feats), [], edges=edges)
    return psi.select("month", "feature", "psi", "n_bins")


def approx_psi_report_job(spark, root, accuracy: int = 10000):
    psi = _psi(spark, root, drift.NUMERIC_FEATURES, [], approx=True, accuracy=accuracy)
    return psi.select("month", "feature", "psi", stability_status("psi").alias("status"))


def _psi_report(spark, root):
    inp = _inputs(spark, root)
    return drift.psi_report(drift.psi_table(inp.production_features(), M, inp.profile), M)


def psi_report_job(spark, root):
    return _psi_report(spark, root)


def psi_rollup_job(spark, root):
    return drift.psi_rollup(_psi_report(spark, root), M)


def psi_timeseries_job(spark, root):
    rep = _psi_report(spark, root)
    return rep.select("month", "feature", F.round("psi", 4).alias("psi"), "status")


def partner_drift_monitor_job(spark, root):
    """Feature PSI per (partner, month) against the whole baseline.

    Derived features are taken within each (partner, month) group, so a
    partner's rows give the same result whether run with the others or alone.
    """
    inp = _inputs(spark, root)
    by = ["partner_id", "month"]
    psi = drift.psi_table(inp.production_features(by), by, inp.profile)
    return psi.select(*by, "feature", "psi", stability_status("psi").alias("status"))


def score_psi_job(spark, root):
    inp = _inputs(spark, root)
    return score_drift.score_psi(inp.production_scores, inp.baseline_scores, M)


def score_shift_job(spark, root):
    inp = _inputs(spark, root)
    return score_drift.score_shift(inp.production_scores, inp.baseline_scores, M)


def score_ks_test_job(spark, root):
    inp = _inputs(spark, root)
    return score_drift.score_ks_test(inp.production_scores, inp.baseline_scores, M)


def score_drift_report_job(spark, root):
    inp = _inputs(spark, root)
    return _stored(score_drift.score_drift_report(inp.production_scores, inp.baseline_scores, M), "prediction_drift")


# ---------------------------------------------------------------- performance and calibration


def _labelled(spark, root):
    return _inputs(spark, root).labelled


def performance_report_job(spark, root):
    return _stored(performance.performance_report(_labelled(spark, root), M).drop("needs_retraining"), "performance")


def performance_status_job(spark, root):
    rep = performance.performance_report(_labelled(spark, root), M)
    return rep.select("month", "auc_status", "ks_status", "brier_status", "overall", "needs_retraining")


def _ranking(spark, root):
    return performance.ranking_metrics(performance.score_curve(_labelled(spark, root), M), M)


def roc_auc_job(spark, root):
    return _ranking(spark, root).select("month", "auc")


def ks_separation_job(spark, root):
    return _ranking(spark, root).select("month", "ks")


def average_precision_job(spark, root):
    return _ranking(spark, root).select("month", "pr_auc")


def brier_score_job(spark, root):
    return performance.counts_and_brier(_labelled(spark, root), M).select("month", "brier")


def performance_by_model_job(spark, root):
    """Champion and challenger on the same labelled applications, per month."""
    inp = _inputs(spark, root, materialize=False)
    rows = scoring.outcomes_by_model(inp.rows("is_default"), inp.tables.scores)
    by = ["model_version", "month"]
    base = performance.counts_and_brier(rows, by, "pd_score")
    ranks = performance.ranking_metrics(performance.score_curve(rows, by, "pd_score"), by)
    return base.join(ranks, by).select(*by, "n_samples", "auc", "ks", "brier")


def calibration_gap_job(spark, root):
    return calibration.calibration_gap(_labelled(spark, root), M)


def reliability_table_job(spark, root):
    t = calibration.reliability_table(_labelled(spark, root), M)
    return t.select("month", "bin", "n", "mean_pred", "obs_rate", "abs_error")


def expected_calibration_error_job(spark, root):
    return calibration.expected_calibration_error(calibration.reliability_table(_labelled(spark, root), M), M)


def hosmer_lemeshow_job(spark, root):
    return calibration.hosmer_lemeshow(calibration.reliability_table(_labelled(spark, root), M), M)


def calibration_report_job(spark, root):
    return _stored(calibration.calibration_report(_labelled(spark, root), M), "calibration")


# ---------------------------------------------------------------- portfolio


def portfolio_metrics_job(spark, root):
    return _stored(portfolio.portfolio_metrics(_inputs(spark, root).priced("is_default"), M), "portfolio")


def backtest_comparison_job(spark, root):
    book = portfolio.portfolio_metrics(_inputs(spark, root).priced("is_default"), M)
    cmp = portfolio.backtest_comparison(book, LoanTables(spark, root).backtest)
    return cmp.select(
        "month",
        "approval_rate",
        "observed_default_rate",
        "mean_ep_ratio",
        "bt_mean_approval_rate",
        "bt_mean_default_rate",
        "bt_mean_ep_ratio",
    )


def snapshot_profile_job(spark, root):
    cols = ["funded_amnt", "annual_inc", "dti", "int_rate", "emp_length", "term", "sub_grade_num"]
    return portfolio.snapshot_profile(LoanTables(spark, root).baseline, cols)


def cohort_summary_job(spark, root):
    return portfolio.cohort_summary(_inputs(spark, root, materialize=False).rows("is_default", "sub_grade_num"), M)


# ---------------------------------------------------------------- alerts


def _monitor(spark, root, **kw) -> MonitorResults:
    return monitor(_inputs(spark, root, **kw), keep=checkpointed)


def threshold_alerts_job(spark, root):
    return _monitor(spark, root).threshold_alerts


def suppress_warnings_job(spark, root):
    return _monitor(spark, root).suppressed


def feature_drift_alerts_job(spark, root):
    return _monitor(spark, root).feature_alerts


def alert_log_job(spark, root):
    """All alerts; stored as the alerts result table of a fresh history."""
    res = _monitor(spark, root)
    out = new_run_dir(spark, "history")
    history.write_results({"alerts": res.alert_log}, out, _months(res))
    return history.read_table(spark, out, "alerts")


def retrain_decision_job(spark, root):
    return _monitor(spark, root).retrain


def alert_summary_job(spark, root):
    return _stored(_monitor(spark, root).alert_summary, "alert_summary")


def first_retrain_period_job(spark, root):
    res = _monitor(spark, root)
    return alerts.first_retrain_period(res.alert_summary, res.alert_log)


# ---------------------------------------------------------------- end to end


def _months(res: MonitorResults) -> list[str]:
    return sorted(r["month"] for r in res.months.collect())


def run_history(spark: SparkSession, inputs: MonitorInputs | OwnInputs, history_dir: str) -> MonitorResults:
    """Score once, monitor every month, publish all seven tables and the months' reports."""
    res = monitor(inputs, keep=checkpointed)
    months = _months(res)
    history.write_results(res.tables(), history_dir, months)
    return res


def merge_own_month(spark: SparkSession, inputs: OwnInputs, month: str, history_dir: str) -> None:
    """Monitor a caller's own month, with the caller's scorer and features, and put it in place of the stored one.

    Rows of other months are left out. An upload without rows for the month is refused
    and leaves the history as it was; readers see the old history or the new one.
    """
    inputs = replace(inputs, production=inputs.production.filter(F.col("month") == month))
    if inputs.production.isEmpty():
        raise ValueError(f"the upload has no rows for {month}")
    history.write_results(monitor(inputs, keep=checkpointed).tables(), history_dir, [month])


def history_overview(spark: SparkSession, history_dir: str) -> DataFrame:
    """Status, alerts, AUC, score drift and number of monitored features of every stored month."""
    stored = lambda name: history.read_table(spark, history_dir, name)
    features_seen = stored("psi_timeseries").groupBy("month").agg(F.count(F.lit(1)).alias("n_features"))
    return (
        stored("alert_summary")
        .join(stored("performance").select("month", "auc"), "month", "left")
        .join(stored("prediction_drift").select("month", "psi_score"), "month", "left")
        .join(features_seen, "month", "left")
    )


def monitor_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Monitor every month end to end and write the seven tables and latest report."""
    run = new_run_dir(spark, "monitor")
    run_history(spark, _inputs(spark, root, work_dir=f"{run}/work"), f"{run}/history")
    return history.read_table(spark, f"{run}/history", "alert_summary")


def write_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per table and processed month after writing a history."""
    run = new_run_dir(spark, "monitor")
    res = run_history(spark, _inputs(spark, root, work_dir=f"{run}/work"), f"{run}/history")
    months = res.months
    parts = []
    for name in history.RESULT_TABLES:
        stored = history.read_table(spark, f"{run}/history", name).groupBy("month").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            months.join(stored, "month", "left").select(
                F.lit(name).alias("table_name"), "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_history_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "monitor")
    run_history(spark, _inputs(spark, root, work_dir=f"{run}/work"), f"{run}/history")
    return history.read_table(spark, f"{run}/history", "alert_summary")


def alert_report_json_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "monitor")
    res = run_history(spark, _inputs(spark, root, work_dir=f"{run}/work"), f"{run}/history")
    return history.alert_report(res.alert_summary, res.alert_log)


def monitor_month(spark: SparkSession, root: str, month: str, history_dir: str, work_dir: str) -> DataFrame:
    """Monitor one month and merge it into the stored history; returns its summary row."""
    inputs = _inputs(spark, root, months=[month], work_dir=work_dir)
    if not inputs.scored.take(1):
        history.clear_month(spark, history_dir, month)
        return spark.createDataFrame([], history.table_schema("alert_summary"))
    history.write_results(monitor(inputs, keep=checkpointed).tables(), history_dir, [month])
    return history.read_table(spark, history_dir, "alert_summary").filter(F.col("month") == month)


def monitor_period_job(spark: SparkSession, root: str, month: str = "2018-06") -> DataFrame:
    run = new_run_dir(spark, "monitor")
    return monitor_month(spark, root, month, f"{run}/history", f"{run}/work")


def upsert_period_job(spark: SparkSession, root: str, month: str = "2018-06", as_of: str = "2018-10-01 00:00:00") -> DataFrame:
    """History as of ``as_of``, then ``month`` recomputed from all files and upserted."""
    run = new_run_dir(spark, "monitor")
    hist = f"{run}/history"
    run_history(spark, _inputs(spark, root, arrived_before=as_of, work_dir=f"{run}/work_asof"), hist)
    monitor_month(spark, root, month, hist, f"{run}/work")
    return history.read_table(spark, hist, "alert_summary")


# ---------------------------------------------------------------- dashboard queries


def latest_kpi_deltas_job(spark, root):
    return dashboard.latest_kpi_deltas(performance.performance_report(_labelled(spark, root), M))


def latest_portfolio_job(spark, root):
    return dashboard.latest_portfolio(portfolio.portfolio_metrics(_inputs(spark, root).priced("is_default"), M))


def metric_trends_job(spark, root):
    res = _monitor(spark, root)
    return dashboard.metric_trends(res.performance, res.calibration, res.portfolio, res.prediction_drift, res.psi_report)


def active_alerts_job(spark, root):
    res = _monitor(spark, root)
    return dashboard.active_alerts(res.alert_summary, res.alert_log)


def ingested_periods_job(spark, root, cutoff: str = "2019-01-01 00:00:00"):
    t = LoanTables(spark, root)
    return dashboard.ingested_periods(batches.registered_checks(t), cutoff)


# ---------------------------------------------------------------- raw exports and model input


def _raw(spark, root) -> DataFrame:
    return LoanTables(spark, root).raw_loans


def clean_column_names_job(spark, root):
    """(position, original, cleaned) for each raw column; fails on a collision."""
    rows = cleaning.column_name_map(_raw(spark, root).columns)
    return spark.createDataFrame(rows, "position int, original string, cleaned string")


def clean_categories_job(spark, root):
    df = cleaning.clean_categories(cleaning.clean_column_names(_raw(spark, root)))
    return df.select("id", *cleaning.TEXT_COLUMNS)


def employment_years_job(spark, root):
    df = cleaning.clean_categories(cleaning.clean_column_names(_raw(spark, root)), ["emp_length"])
    return cleaning.employment_years(df).select("id", "emp_length")


def term_months_job(spark, root):
    df = cleaning.clean_categories(cleaning.clean_column_names(_raw(spark, root)), ["term"])
    return cleaning.term_months(df).select("id", "term")


def default_label_job(spark, root):
    df = cleaning.clean_categories(cleaning.clean_column_names(_raw(spark, root)), ["loan_status"])
    return cleaning.default_label(df).select("id", "loan_status", "is_default")


def grade_ordinal_job(spark, root):
    return cleaning.grade_ordinal(cleaning.clean_column_names(_raw(spark, root))).select("id", "sub_grade_num")


def issue_date_parts_job(spark, root):
    df = cleaning.clean_categories(cleaning.clean_column_names(_raw(spark, root)), ["issue_d"])
    return cleaning.issue_date_parts(df).select("id", "issue_d", "issue_d_year", "issue_d_quarter")


def drop_features_job(spark, root, columns=("description", "grade", "installment", "no_such_column")):
    return cleaning.drop_features(_raw(spark, root), list(columns))


def _training(spark, root) -> DataFrame:
    return prepare_training_table(_raw(spark, root))


def prepare_training_table_job(spark, root):
    """The training table, written to a fresh folder and read back."""
    return written(_training(spark, root), f"{new_run_dir(spark, 'training')}/table")


def woe_fit_job(spark, root):
    return encoding.woe_fit(_training(spark, root))


def woe_apply_job(spark, root):
    woe = encoding.woe_fit(_training(spark, root))
    out = encoding.woe_apply(_rows(spark, root, "home_ownership", "purpose"), woe)
    return out.select("app_id", "month", "home_ownership_woe", "purpose_woe")


def winsorize_job(spark, root):
    bounds = encoding.fit_winsor_bounds(LoanTables(spark, root).baseline)
    return encoding.winsorize(_rows(spark, root, *encoding.WINSORIZED_FEATURES), bounds).select("app_id", "month", *encoding.WINSORIZED_FEATURES)


def model_input_frame(spark, root) -> DataFrame:
    """Current rows with derived features, winsorised amounts and WoE columns, plus ``features``."""
    inp = _inputs(spark, root)
    rows = inp.production_features(M)
    rows = encoding.winsorize(rows, encoding.fit_winsor_bounds(inp.baseline))
    rows = encoding.woe_apply(rows, encoding.woe_fit(_training(spark, root)))
    return encoding.model_input(rows)


def model_input_job(spark, root):
    return model_input_frame(spark, root).select("app_id", "month", "features")


def psi_matrix_job(spark, root):
    """Feature x month matrix of stored (rounded) PSI values, one column per month."""
    rep = _psi_report(spark, root)
    series = rep.select("month", "feature", F.round("psi", 4).alias("psi"))
    return dashboard.psi_matrix(series)
