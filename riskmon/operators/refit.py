"""A new default model, fitted to finished loans."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Half of it times the squared weights is added to the mean loss.
PENALTY = 0.01


def fit_default_model(loans: DataFrame, features: str = "features", label: str = "is_default") -> PipelineModel | float | None:
    """Logistic regression on the number array ``features``, with all that it needs to score new rows.

    Gaps take the fitted rows' mean (0 if there is none); features are centred and
    scaled, constant ones count as 0. With a single outcome among the loans that outcome
    is returned instead, and None without loans. The pipeline can be saved and be given
    to ``scoring.score_pd``.
    """
    facts = loans.agg(F.min(label), F.max(label), F.max(F.size(features))).first()
    if facts[0] is None:
        return None
    if facts[0] == facts[1]:
        return float(facts[0])
    size = facts[2]
    means = loans.agg(*[F.avg(F.col(features)[i]) for i in range(size)]).first()
    columns = [f"_x{i}" for i in range(size)]
    filled = ", ".join(f"coalesce({features}[{i}], {mean or 0.0!r}D) AS {c}" for i, (c, mean) in enumerate(zip(columns, means)))
    stages = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=columns, outputCol="_raw"),
    ]
    rows = loans.select(features, F.col(label).cast("double").alias("_label"))
    for stage in stages:
        rows = stage.transform(rows)
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True).fit(rows)
    regression = LogisticRegression(featuresCol="_scaled", labelCol="_label", regParam=PENALTY, standardization=False, tol=1e-10, maxIter=300)
    return PipelineModel([*stages, scaler, regression.fit(scaler.transform(rows))])


def refit_scores(loans: DataFrame, model: PipelineModel | float | None) -> DataFrame:
    """Adds ``pd``, the chance of default by a model from :func:`fit_default_model`."""
    if not isinstance(model, PipelineModel):
        return loans.withColumn("pd", F.lit(model).cast("double"))
    return model.transform(loans).withColumn("pd", vector_to_array("probability")[1]).select(*loans.columns, "pd")
