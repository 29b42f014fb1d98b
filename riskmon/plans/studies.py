"""Studies that follow up on the monthly reports.

They answer what an alert leaves open: which partners are off, whether the
challenger or a refit model would decide better, what chance can do to profit, and
what late files changed. Each takes (spark, data_dir), like the jobs in ``jobs.py``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmon.functions import economics as econ
from riskmon.functions.columns import clip_score
from riskmon.operators import (
    attribution,
    calibration,
    cleaning,
    drift,
    encoding,
    feature_power,
    features,
    incidents,
    model_tests,
    performance,
    portfolio,
    profit_risk,
    recalibration,
    refit,
    score_drift,
    scoring,
)
from riskmon.plans.inputs import BY_MONTH, MonitorInputs
from riskmon.plans.monitor import monitor
from riskmon.plans.training import prepare_training_table
from riskmon.session import checkpointed, new_run_dir, written
from riskmon.sources import batches
from riskmon.sources.tables import REQUIRED_FEATURES, LoanTables

BY_PARTNER = ["partner_id", "month"]


def _inputs(spark: SparkSession, root: str) -> MonitorInputs:
    return MonitorInputs(spark, root, materialize=False)


def _partner_scores(inputs: MonitorInputs, *columns: str) -> DataFrame:
    """Partner, month, usable champion probability and the named columns of current rows, written once."""
    scores = inputs.scores.filter(F.col("pd_score").isNotNull()).select("app_id", F.col("pd_score").alias("pd"))
    rows = inputs.rows("partner_id", *columns).join(scores, "app_id").select(*BY_PARTNER, "pd", *columns)
    return written(rows, new_run_dir(inputs.spark, "partner_scores"))


def calibration_by_partner(spark: SparkSession, root: str) -> DataFrame:
    """Calibration gap and expected calibration error per partner and month."""
    labelled = _partner_scores(_inputs(spark, root), "is_default").filter(F.col("is_default").isNotNull())
    table = calibration.reliability_table(labelled, BY_PARTNER)
    errors = table.groupBy(*BY_PARTNER).agg(
        F.sum("n").alias("n_samples"), (F.sum(F.col("n") * F.col("abs_error")) / F.sum("n")).alias("ece")
    )
    return calibration.calibration_gap(labelled, BY_PARTNER).join(errors, BY_PARTNER).select(
        *BY_PARTNER,
        "n_samples",
        "mean_predicted_pd",
        "observed_default_rate",
        F.round("calibration_error", 9).alias("calibration_error"),
        F.round("ece", 9).alias("ece"),
    )


def score_drift_by_partner(spark: SparkSession, root: str) -> DataFrame:
    """Score stability index and mean shift per partner and month against the whole baseline."""
    inputs = _inputs(spark, root)
    scores = _partner_scores(inputs).select(*BY_PARTNER, clip_score("pd").alias("score"))
    counts = scores.groupBy(*BY_PARTNER).agg(F.count(F.lit(1)).alias("n_prod"))
    psi = score_drift.score_psi(scores, inputs.baseline_scores, BY_PARTNER)
    shift = score_drift.score_shift(scores, inputs.baseline_scores, BY_PARTNER)
    return counts.join(psi, BY_PARTNER).join(shift, BY_PARTNER).select(
        *BY_PARTNER, "n_prod", "psi_score", "mean_pd_production", "mean_pd_shift"
    )


def champion_challenger_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibration report of both models per month on the same labelled applications."""
    by = ["model_version", "month"]
    inputs = _inputs(spark, root)
    rows = written(scoring.outcomes_by_model(inputs.rows("is_default"), inputs.tables.scores), new_run_dir(spark, "both_models"))
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_samples"))
    report = calibration.calibration_report(rows, by, "pd_score")
    return counts.join(report, by).select(
        *by,
        "n_samples",
        "mean_predicted_pd",
        "observed_default_rate",
        "calibration_error",
        "ece",
        "hl_statistic",
        F.round("hl_pvalue", 6).alias("hl_pvalue"),
        "status",
    )


def challenger_swap_set(spark: SparkSession, root: str) -> DataFrame:
    """Decisions of champion and challenger side by side, with the outcomes of each combination."""
    inputs = _inputs(spark, root)
    models = {"champion": scoring.CHAMPION, "challenger": scoring.CHALLENGER}
    scores = scoring.scores_side_by_side(inputs.tables.scores, models)
    rows = inputs.rows("funded_amnt", "int_rate", "term", "is_default").join(scores, "app_id")
    rows = rows.filter(F.col("champion.pd_score").isNotNull() & F.col("challenger.pd_score").isNotNull())
    for name in models:
        parts = scoring.loss_components(*[F.col(f"{name}.{c}") for c in ("pd_score", "lgd_hat", "ead_ratio")])
        profit = econ.expected_profit(parts["pd"], parts["lgd"], parts["ead"])
        rows = rows.withColumn(f"{name}_profit", profit).withColumn(
            f"{name}_approved", econ.approve(econ.ratio_to_amount(F.col(f"{name}_profit")))
        )
    return rows.groupBy("month", "champion_approved", "challenger_approved").agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.sum("funded_amnt").alias("total_exposure"),
        F.count("is_default").alias("n_labelled"),
        F.avg(F.col("is_default").cast("double")).alias("observed_default_rate"),
        F.coalesce(F.sum("champion_profit"), F.lit(0.0)).alias("champion_ep"),
        F.coalesce(F.sum("challenger_profit"), F.lit(0.0)).alias("challenger_ep"),
    )


def recalibrate_scores(spark: SparkSession, root: str, last_fit_month: str = "2018-12") -> DataFrame:
    """Refit the champion on outcomes up to a month; price and decide later applications again."""
    columns = ["app_id", "month", "is_default", "funded_amnt", "int_rate", "term", "pd", "lgd", "ead", "approved"]
    scored = _inputs(spark, root).scored.filter(F.col("pd").isNotNull()).select(*columns)
    scored = written(scored, new_run_dir(spark, "scored"))
    past = F.col("month") <= last_fit_month
    model = recalibration.fit_recalibration(scored.filter(past & F.col("is_default").isNotNull()))
    return recalibration.recalibrate(scored.filter(~past), model).select(
        "app_id", "month", "pd", "pd_recalibrated", "ep_ratio_recalibrated", "approved", "approved_recalibrated"
    )


def profit_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of each month's profit on approved loans when defaults fall by chance."""
    columns = ["app_id", "month", "funded_amnt", "int_rate", "term", "pd", "lgd", "ead", "ep"]
    approved = _inputs(spark, root).scored.filter("approved").select(*columns)
    return profit_risk.profit_at_risk(written(approved, new_run_dir(spark, "approved")))


def default_rate_change(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in default rate, split into applicant mix and risk within segments."""
    rows = _inputs(spark, root).rows("is_default", *attribution.SEGMENT)
    return attribution.default_rate_change(rows.filter(F.col("is_default").isNotNull()))


def late_file_impact(spark: SparkSession, root: str) -> DataFrame:
    """What re-delivered files changed: current rows per month, and each feature's drift."""
    inputs = _inputs(spark, root)
    versions = batches.rows_before_and_after(inputs.tables.loans, inputs.files, inputs.file_checks, F.col("channel") == "scheduled")
    versions = written(versions, new_run_dir(spark, "versions"))
    by = ["side", "month"]
    sides = [versions.filter(f"{side} is not null").select(F.lit(side).alias("side"), f"{side}.*") for side in ("before", "after")]
    rows = features.drift_features(sides[0].union(sides[1]), by)
    psi = drift.psi_table(rows, by, inputs.profile).groupBy("month", "feature").agg(
        *[F.max(F.when(F.col("side") == side, F.col("psi"))).alias(f"psi_{side}") for side in ("before", "after")]
    )
    return psi.join(attribution.changed_rows(versions), "month").select(
        "month", "feature", "n_before", "n_after", "n_added", "n_removed", "n_changed", "psi_before", "psi_after"
    )


def policy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against realised profit per issue year, had the policy decided past loans."""
    return portfolio.policy_backtest(prepare_training_table(LoanTables(spark, root).raw_loans))


def _out_of_time_rows(spark: SparkSession, root: str, last_fit_year: int, run: str) -> DataFrame:
    """Finished loans as model input, with the scorecard's probability; transforms are fitted on the older loans alone."""
    loans = prepare_training_table(LoanTables(spark, root).raw_loans, employment=None).filter(F.col("issue_d_year").isNotNull())
    split = F.when(F.col("issue_d_year") <= last_fit_year, "fit").otherwise("holdout")
    loans = loans.withColumns({"split": split, "pd_scorecard": scoring.formula_scores()["pd"]})
    loans = written(cleaning.drop_features(loans, ["issue_d"]), f"{run}/loans")
    older = loans.filter(F.col("split") == "fit")
    bounds = written(encoding.fit_winsor_bounds(older), f"{run}/bounds")
    woe = written(encoding.woe_fit(older), f"{run}/weights_of_evidence")

    rows = loans.withColumn("emp_length", F.coalesce("emp_length", cleaning.most_common(older, "emp_length")))
    rows = features.rate_residual(features.interaction_features(rows), ["split"])
    rows = encoding.woe_apply(encoding.winsorize(rows, bounds), woe, clean_text=False)
    return encoding.model_input(rows)


def out_of_time_matrix(spark: SparkSession, root: str, last_fit_year: int = 2015) -> DataFrame:
    """Model input of finished loans, with every transform fitted on the older ones alone.

    The fitted bounds and weights of evidence are saved beside the matrix's rows.
    """
    rows = _out_of_time_rows(spark, root, last_fit_year, new_run_dir(spark, "out_of_time"))
    return rows.select("id", "split", "issue_d_year", "issue_d_quarter", "features", "is_default")


def refit_default_model(spark: SparkSession, root: str, last_fit_year: int = 2015) -> DataFrame:
    """Fit a new model on older finished loans and score the newer ones, beside the scorecard.

    The model is saved with its transforms, and both models' performance on the newer
    loans beside it.
    """
    run = new_run_dir(spark, "refit")
    rows = written(_out_of_time_rows(spark, root, last_fit_year, run).select("id", "split", "issue_d_year", "features", "pd_scorecard", "is_default"), f"{run}/matrix")
    model = refit.fit_default_model(rows.filter(F.col("split") == "fit"))
    if isinstance(model, PipelineModel):
        model.save(f"{run}/model")
    scored = refit.refit_scores(rows.filter(F.col("split") == "holdout"), model)
    scored = written(scored.select("id", "issue_d_year", "pd", "pd_scorecard", "is_default"), f"{run}/holdout")
    both = scored.unpivot(["is_default"], ["pd", "pd_scorecard"], "model", "score").filter(F.col("score").isNotNull())
    performance.performance_report(both, ["model"], "score").write.parquet(f"{run}/performance")
    return scored


def unreadable_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the raw export that cannot be read, stored beside the training table."""
    run, raw = new_run_dir(spark, "training"), LoanTables(spark, root).raw_loans
    prepare_training_table(raw).write.parquet(f"{run}/table")
    return written(cleaning.unreadable_cells(raw), f"{run}/unreadable_cells")


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Since when each metric or feature has been in alarm, how bad it got, and whether it still is."""
    results = monitor(MonitorInputs(spark, root), keep=checkpointed)
    results.build_reports()
    of_feature = F.concat(F.lit("psi_"), F.col("feature")).alias("subject")
    judged = results.metrics.select(F.col("metric").alias("subject"), "month").union(results.psi_report.select(of_feature, "month"))
    alerts = results.suppressed.select(F.col("metric").alias("subject"), "month", "severity").union(
        results.feature_alerts.select(of_feature, "month", "severity")
    )
    return incidents.alert_incidents(judged, alerts)


def challenger_auc_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether the challenger ranks defaults better than the champion, per month and over all months."""
    inputs = _inputs(spark, root)
    scores = scoring.paired_scores(inputs.tables.scores, [scoring.CHAMPION, scoring.CHALLENGER]).dropna()
    rows = inputs.rows("is_default").filter(F.col("is_default").isNotNull()).join(scores, "app_id")
    rows = rows.withColumn("month", F.explode(F.array("month", F.lit("all"))))
    return model_tests.compare_rankings(rows, ["month"], "pd_0", "pd_1")


def _scores_and_outcomes(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current rows with a usable champion probability ``pd``, their outcome and the named columns, written once."""
    inputs = _inputs(spark, root)
    scores = inputs.scores.filter(F.col("pd_score").isNotNull()).select("app_id", F.col("pd_score").alias("pd"))
    return written(inputs.rows("is_default", *columns).join(scores, "app_id"), new_run_dir(spark, "outcomes"))


def expected_performance(spark: SparkSession, root: str, last_fit_month: str = "2018-12") -> DataFrame:
    """Default rate, Brier score and AUC to expect of later months, from the outcomes up to a month."""
    rows = _scores_and_outcomes(spark, root)
    past = F.col("month") <= last_fit_month
    model = recalibration.fit_recalibration(rows.filter(past & F.col("is_default").isNotNull()))
    return model_tests.expected_performance(recalibration.refit_probability(rows.filter(~past), model), BY_MONTH)


def score_bias_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Applicant groups that default more or less often than others with the same score."""
    rows = _scores_and_outcomes(spark, root, *model_tests.SEGMENT_ATTRIBUTES).filter(F.col("is_default").isNotNull())
    fair = recalibration.refit_probability(rows, recalibration.fit_recalibration(rows))
    return model_tests.bias_by_segment(fair, "pd_recalibrated")


def feature_power_trend(spark: SparkSession, root: str) -> DataFrame:
    """How well each feature separates defaults from repaid loans, month by month."""
    inputs = _inputs(spark, root)
    labelled = written(inputs.rows(*REQUIRED_FEATURES, "is_default"), new_run_dir(spark, "labelled"))
    rows = features.drift_features(labelled, BY_MONTH).filter(F.col("is_default").isNotNull())
    return feature_power.feature_power_trend(rows, feature_power.fit_power_bins(inputs.baseline_features))
