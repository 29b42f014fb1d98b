"""Monitoring of a caller's own rows, with the caller's own scorer and features.

``OwnInputs`` takes the place of :class:`riskmon.plans.inputs.MonitorInputs`, so
:func:`riskmon.plans.monitor.monitor` and ``jobs.run_history`` work on it unchanged.
No score log is needed: the scorer prices production and baseline rows alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmon.functions.columns import clip_score
from riskmon.operators import drift, features, scoring
from riskmon.session import checkpointed, new_run_dir, written


@dataclass
class OwnInputs:
    """The caller's data in the form the monthly reports read.

    ``production`` has ``app_id, month``, the nine required features and ``is_default``;
    ``baseline`` has the nine features. ``scorer`` adds ``pd, lgd, ead`` to such rows.
    ``derive`` may add columns for further features; ``numeric`` and ``categorical``
    name the features to monitor. ``rules`` are the alert rules.
    """

    production: DataFrame
    baseline: DataFrame
    scorer: Callable[[DataFrame], DataFrame]
    rules: DataFrame
    numeric: list[str] | None = None
    categorical: list[str] | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None
    hurdle: float = 0.0

    @property
    def spark(self) -> SparkSession:
        return self.production.sparkSession

    def _features(self, rows: DataFrame, by: list[str]) -> DataFrame:
        rows = features.drift_features(rows, by)
        return self.derive(rows) if self.derive else rows

    @cached_property
    def scored(self) -> DataFrame:
        """Every row with its probability, economics and approval, written once."""
        return written(scoring.priced(self.scorer(self.production), self.hurdle), new_run_dir(self.spark, "own_scored"))

    @cached_property
    def labelled(self) -> DataFrame:
        return self.scored.filter(F.col("is_default").isNotNull() & F.col("pd").isNotNull()).select("month", "is_default", "pd")

    def production_features(self, by: list[str]) -> DataFrame:
        return self._features(self.scored, by)

    @cached_property
    def profile(self) -> drift.BaselineProfile:
        return drift.fit_profile(checkpointed(self._features(self.baseline, [])), self.numeric, self.categorical)

    @cached_property
    def baseline_scores(self) -> DataFrame:
        scores = self.scorer(self.baseline).filter(F.col("pd").isNotNull())
        return checkpointed(scores.select(clip_score("pd").alias("score")))

    @cached_property
    def production_scores(self) -> DataFrame:
        return self.scored.filter(F.col("pd").isNotNull()).select("month", clip_score("pd").alias("score"))
