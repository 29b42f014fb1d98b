"""The shared inputs of the monitoring jobs, built once per data folder.

The scored table is written once per run (see ``materialize``); everything else is a
lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmon.functions.columns import clip_score
from riskmon.operators import drift, features, scoring
from riskmon.sources import batches
from riskmon.session import broadcast_if_small, checkpointed, new_run_dir, written
from riskmon.sources.tables import REQUIRED_FEATURES, LoanTables

BY_MONTH = ["month"]


@dataclass
class MonitorInputs:
    """Current applications, current scores and the baseline of one data folder.

    ``arrived_before`` limits the files to those that arrived before a moment,
    which rebuilds the history as it stood then. ``months`` limits every
    monthly result to the given months. ``current_rows`` are current rows that the
    caller keeps up to date; without them they are found in the loan table. With ``materialize`` the scored table
    (every current application with its score and economics) is written once
    as Parquet below the shared checkpoint folder and read back, so every
    report scans the deduplicated, scored rows instead of redoing that work,
    and a lost executor never forces it again. The deduplication aggregate and
    the score aggregate are both keyed by app_id, so their join needs no
    further shuffle.
    """

    spark: SparkSession
    root: str
    model_version: str = scoring.CHAMPION
    arrived_before: str | None = None
    months: list[str] | None = None
    hurdle: float = 0.0
    materialize: bool = True
    work_dir: str | None = None
    file_registry: DataFrame | None = None
    current_rows: DataFrame | None = None

    @cached_property
    def work(self) -> str:
        return self.work_dir or new_run_dir(self.spark, "inputs")

    @cached_property
    def tables(self) -> LoanTables:
        return LoanTables(self.spark, self.root)

    @property
    def rules(self) -> DataFrame:
        return self.tables.rules

    @cached_property
    def files(self) -> DataFrame:
        """Delivered files: the ``batch_files`` table, or ``file_registry`` when given."""
        files = self.tables.files if self.file_registry is None else self.file_registry
        if self.arrived_before is not None:
            files = files.filter(F.col("arrived_at") < F.to_timestamp(F.lit(f"{self.arrived_before}+00:00")))
        return files

    @cached_property
    def file_checks(self) -> DataFrame:
        """Per-file validation, one row for each of the files in question."""
        checks = batches.registered_checks(self.tables)
        if self.file_registry is None and self.arrived_before is None:
            return checks
        return checkpointed(checks.join(broadcast_if_small(self.files.select("file_id")), "file_id", "left_semi"))

    @cached_property
    def deduplicated(self) -> DataFrame:
        """Lazy current rows: the keyed aggregate over accepted files, hash-partitioned by app_id."""
        return self.rows()

    def rows(self, *columns: str) -> DataFrame:
        """Lazy current rows with app_id, month and the named columns (all, if none are named)."""
        if self.current_rows is not None:
            return self.current_rows.select("app_id", "month", *[c for c in columns if c not in ("app_id", "month")]) if columns else self.current_rows
        if self.months is not None:
            return batches.current_in_months(self.tables.loans, self.file_checks, self.months, list(columns) or None)
        return batches.current_applications(self.tables.loans, self.files, self.file_checks, list(columns) or None)

    @cached_property
    def scores(self) -> DataFrame:
        """app_id -> current pd_score, lgd_hat, ead_ratio of the monitored model."""
        log = self.tables.scores
        if self.months is not None or self.current_rows is not None:
            # A few months' applications: the other scores are left out before the shuffle where Spark can.
            log = log.join(self.rows("file_id").select("app_id"), "app_id", "left_semi")
        return scoring.model_scores(log, self.model_version)

    def priced(self, *columns: str) -> DataFrame:
        """Lazy scores, economics and approval of current rows, with the named columns; no others are read."""
        return scoring.score_and_approve(self.rows("funded_amnt", "int_rate", "term", *columns), self.scores, self.hurdle)

    @cached_property
    def scored(self) -> DataFrame:
        """Every current application with PD, LGD, EAD, EL, EP, ratio and approval."""
        scored = scoring.score_and_approve(self.deduplicated, self.scores, self.hurdle)
        if self.materialize:
            scored = written(scored, f"{self.work}/scored")
        return scored

    @cached_property
    def labelled(self) -> DataFrame:
        """Month, outcome and PD of current rows where both are known."""
        return self.outcomes.filter(F.col("is_default").isNotNull() & F.col("pd").isNotNull())

    @cached_property
    def outcomes(self) -> DataFrame:
        """``month, is_default, pd`` of every current application.

        Read from the scored table if that exists; otherwise these columns alone
        are read, joined and written.
        """
        columns = ["month", "is_default", "pd"]
        if "scored" in self.__dict__:
            return self.scored.select(*columns)
        pairs = self.rows("is_default").join(self.scores.select("app_id", F.col("pd_score").alias("pd")), "app_id", "left").select(*columns)
        return written(pairs, f"{self.work}/outcomes") if self.materialize else pairs

    @cached_property
    def baseline(self) -> DataFrame:
        return self.tables.baseline

    @cached_property
    def baseline_features(self) -> DataFrame:
        """Baseline with derived features; rate residuals against the whole baseline.

        Read three times while fitting the drift profile, and bounded by the
        baseline's size, so it is checkpointed once.
        """
        return checkpointed(features.drift_features(self.baseline, []))

    def production_features(self, by: list[str] | None = None) -> DataFrame:
        """Current rows with derived features; rate residuals within each month.

        Read from the scored table if that exists; otherwise the features alone are
        read, and written once.
        """
        by = BY_MONTH if by is None else by
        columns = ["app_id", "month", *REQUIRED_FEATURES, *[c for c in by if c != "month"]]
        if "scored" in self.__dict__:
            return features.drift_features(self.scored.select(*columns), by)
        rows = self.rows(*columns[2:])
        return features.drift_features(written(rows, f"{self.work}/features_{'_'.join(by)}") if self.materialize else rows, by)

    @cached_property
    def profile(self) -> drift.BaselineProfile:
        return drift.fit_profile(self.baseline_features)

    @cached_property
    def baseline_scores(self) -> DataFrame:
        """Clipped current scores of the baseline rows, as column ``score``.

        The baseline does not grow with the production data, so its scores are
        checkpointed once and read by every score-drift measure.
        """
        ids = broadcast_if_small(self.baseline.select(F.col("row_id").alias("app_id")))
        # Only the baseline's own log rows are aggregated.
        log = self.tables.scores.join(ids, "app_id", "left_semi")
        scores = scoring.model_scores(log, self.model_version).filter(F.col("pd_score").isNotNull())
        return checkpointed(scores.select(clip_score("pd_score").alias("score")))

    @cached_property
    def production_scores(self) -> DataFrame:
        """(month, score) clipped scores of current rows with a usable PD."""
        return self.outcomes.filter(F.col("pd").isNotNull()).select("month", clip_score("pd").alias("score"))
