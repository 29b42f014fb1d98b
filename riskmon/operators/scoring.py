"""Model scores: the current score per application, scorers, and approval.

A score log holds every scoring of every application by every model version;
re-scorings happen. The current score of (application, model) is the one with
the latest ``scored_at`` (ties: larger ``score_id``). It is found with a keyed
aggregate (``max_by``), which combines repeats before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.functions import economics as econ
from riskmon.functions.columns import clip, col, nan_to_null

CHAMPION = "pd-champion-2.3"
CHALLENGER = "pd-challenger-3.0"


def current_scores(score_log: DataFrame, model_versions: list[str] | None = None) -> DataFrame:
    """(app_id, model_version) -> latest pd_score, lgd_hat, ead_ratio."""
    log = score_log
    if model_versions is not None:
        log = log.filter(F.col("model_version").isin(model_versions))
    latest = log.groupBy("app_id", "model_version").agg(
        F.max_by(
            F.struct(nan_to_null("pd_score").alias("pd_score"), "lgd_hat", "ead_ratio"),
            F.struct("scored_at", "score_id"),
        ).alias("s")
    )
    return latest.select("app_id", "model_version", "s.pd_score", "s.lgd_hat", "s.ead_ratio")


def model_scores(score_log: DataFrame, model_version: str = CHAMPION) -> DataFrame:
    """app_id -> current pd_score, lgd_hat, ead_ratio of one model version.

    Keyed by app_id alone, so it joins the deduplicated applications (also keyed
    by app_id) without another shuffle.
    """
    log = score_log.filter(F.col("model_version") == model_version)
    latest = log.groupBy("app_id").agg(
        F.max_by(
            F.struct(nan_to_null("pd_score").alias("pd_score"), "lgd_hat", "ead_ratio"),
            F.struct("scored_at", "score_id"),
        ).alias("s")
    )
    return latest.select("app_id", "s.pd_score", "s.lgd_hat", "s.ead_ratio")


def paired_scores(score_log: DataFrame, models: list[str]) -> DataFrame:
    """app_id -> each model's current pd_score, side by side (column ``pd_<i>`` per model).

    One aggregate keyed by app_id; a model's rows are picked by masking the
    ordering key of the other models' rows to NULL, which ``max_by`` skips.
    """
    log = score_log.filter(F.col("model_version").isin(models))
    order = F.struct("scored_at", "score_id")
    picks = [
        F.max_by(nan_to_null("pd_score"), F.when(F.col("model_version") == m, order)).alias(f"pd_{i}")
        for i, m in enumerate(models)
    ]
    return log.groupBy("app_id").agg(*picks)


def scores_side_by_side(score_log: DataFrame, models: dict[str, str]) -> DataFrame:
    """app_id -> each model's current score row, as one struct per name in ``models`` (name: version)."""
    log = score_log.filter(F.col("model_version").isin(list(models.values())))
    row = F.struct(nan_to_null("pd_score").alias("pd_score"), "lgd_hat", "ead_ratio")
    order = F.struct("scored_at", "score_id")
    return log.groupBy("app_id").agg(
        *[F.max_by(row, F.when(F.col("model_version") == version, order)).alias(name) for name, version in models.items()]
    )


def outcomes_by_model(apps: DataFrame, score_log: DataFrame, models: tuple[str, ...] = (CHAMPION, CHALLENGER)) -> DataFrame:
    """``model_version, month, is_default, pd_score`` of labelled applications that every model scored."""
    paired = paired_scores(score_log, list(models)).dropna()
    labelled = apps.filter(F.col("is_default").isNotNull()).select("app_id", "month", "is_default")
    per_model = [F.struct(F.lit(m).alias("model_version"), F.col(f"pd_{i}").alias("pd_score")) for i, m in enumerate(models)]
    return labelled.join(paired, "app_id").select("month", "is_default", F.inline(F.array(*per_model)))


def with_scores(apps: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join one model's current scores onto applications by app_id."""
    return apps.join(scores, "app_id", "left")


def loss_components(pd_score="pd_score", lgd_hat="lgd_hat", ead_ratio="ead_ratio", funded_amnt="funded_amnt") -> dict[str, Column]:
    """PD as given; LGD and the exposure share clipped into [0, 1]; EAD in money.

    All three are NULL when the application has no usable PD.
    """
    has_pd = col(pd_score).isNotNull()
    return {
        "pd": col(pd_score),
        "lgd": F.when(has_pd, clip(lgd_hat, 0.0, 1.0)),
        "ead": F.when(has_pd, clip(ead_ratio, 0.0, 1.0) * col(funded_amnt)),
    }


def score_lgd(df: DataFrame, lgd_hat="lgd_hat") -> DataFrame:
    return df.withColumn("lgd", clip(lgd_hat, 0.0, 1.0))


def score_ead(df: DataFrame, ead_ratio="ead_ratio", funded_amnt="funded_amnt") -> DataFrame:
    return df.withColumn("ead", clip(ead_ratio, 0.0, 1.0) * col(funded_amnt))


def classify_default(df: DataFrame, threshold: float = 0.5, pd_score="pd_score") -> DataFrame:
    """1 when the default probability reaches the threshold, else 0; NULL when unknown."""
    return df.withColumn("predicted_default", (col(pd_score) >= F.lit(threshold)).cast("int"))


def formula_scores(sub_grade_num="sub_grade_num", dti="dti", funded_amnt="funded_amnt") -> dict[str, Column]:
    """A fixed scorecard that needs no model file.

    PD = clip(0.05 + 0.55*(grade-1)/34 + 0.15*clip(dti/40, 0, 1), 0.01, 0.99),
    LGD = 0.40 and EAD = 0.75 * funded amount.
    """
    grade_part = F.lit(0.55) * (col(sub_grade_num).cast("double") - F.lit(1.0)) / F.lit(34.0)
    dti_part = F.lit(0.15) * clip(col(dti) / F.lit(40.0), 0.0, 1.0)
    return {
        "pd": clip(F.lit(0.05) + grade_part + dti_part, 0.01, 0.99),
        "lgd": F.lit(0.40),
        "ead": F.lit(0.75) * col(funded_amnt),
    }


def score_formula(df: DataFrame) -> DataFrame:
    return df.withColumns(formula_scores())


def score_pd(df: DataFrame, model, features_col: str = "features", output_col: str = "pd_score") -> DataFrame:
    """Default probability from a caller-supplied fitted model.

    ``model`` may be a Column expression, a fitted Spark ML transformer whose
    output has a ``probability`` vector (the positive class is element 1), or a
    function from DataFrame to DataFrame that adds ``output_col``.
    """
    if isinstance(model, Column):
        return df.withColumn(output_col, model)
    if hasattr(model, "transform") and hasattr(model, "params"):
        from pyspark.ml.functions import vector_to_array

        scored = model.transform(df)
        prob = vector_to_array(F.col("probability"))[1]
        keep = [c for c in df.columns]
        return scored.select(*keep, prob.alias(output_col))
    if isinstance(model, Callable):
        return model(df)
    raise TypeError("model must be a Column, a fitted Spark ML transformer or a function")


def priced(scored: DataFrame, hurdle: float = 0.0) -> DataFrame:
    """Adds EL, EP, ratio and approval to rows that have PD, LGD and EAD."""
    out = scored.withColumns({"el": econ.expected_loss(), "ep": econ.expected_profit()})
    out = out.withColumn("ep_ratio", econ.ratio_to_amount(F.col("ep")))
    return out.withColumn("approved", econ.approve("ep_ratio", hurdle))


def score_and_approve(apps: DataFrame, scores: DataFrame, hurdle: float = 0.0) -> DataFrame:
    """Score every current application once: PD, LGD, EAD, EL, EP, ratio and approval.

    Applications without a usable PD keep their row with NULL economics and are
    not approved.
    """
    return priced(with_scores(apps, scores).withColumns(loss_components()), hurdle)
