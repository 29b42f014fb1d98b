"""Current applications that are kept between runs and brought up to date file by file.

Beside the current rows of each month, the store keeps for every application which file
its current row came from, its month, outcome and score. A new file is compared with
those few columns: it shows which applications the file takes over, and from which
months. So a file costs its own rows and the months that it touches, however long the
history is.

The same comparison gives what to add to and take off the score counts of each month, from
which AUC, KS and the other ranking metrics follow exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.operators import scoring
from riskmon.session import checkpointed, new_run_dir, written
from riskmon.sources import batches
from riskmon.sources.published import PublishedTables, new_run
from riskmon.sources.tables import FEATURE_TYPES

CURRENT = (
    "app_id bigint, month string, file_id bigint, partner_id bigint, applied_at timestamp, "
    + ", ".join(f"{name} {kind}" for name, kind in FEATURE_TYPES.items())
    + ", is_default int"
)
OWNERS = "app_id bigint, month string, file_id bigint, arrived_at timestamp, is_default int, pd double"
COUNTS = "month string, score double, pos bigint, neg bigint"


@dataclass
class Update:
    """What new files change; nobody sees it until :meth:`StoredApplications.publish`."""

    run: str
    months: list[str]
    current: DataFrame
    score_counts: DataFrame
    quarantined: DataFrame


@dataclass
class StoredApplications:
    """The stored current rows, their owners and score counts, in the folder of ``tables``."""

    tables: PublishedTables

    def owners(self) -> DataFrame:
        """Every change of an application's current row so far; its latest arrival holds."""
        return self.tables.read_all("owners", OWNERS)

    def current(self) -> DataFrame:
        return self.tables.read("current", CURRENT)

    def score_counts(self) -> DataFrame:
        """``month, score, pos, neg`` of all current rows with a score and a known outcome."""
        return self._added_up(self.tables.read_all("score_counts", COUNTS))

    @staticmethod
    def _added_up(counts: DataFrame) -> DataFrame:
        summed = counts.groupBy("month", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        return summed.where((F.col("pos") != 0) | (F.col("neg") != 0))

    def add_files(self, loans: DataFrame, files: DataFrame, score_log: DataFrame) -> Update:
        """Take in delivered files that the store does not know yet, in any order of arrival.

        Only their own rows are read from ``loans``. An application is taken over by
        the file that arrived last (ties: larger ``file_id``). Files that were taken in
        before are passed over. ``months`` of the result are those with changed rows.
        """
        spark = loans.sparkSession
        work = new_run_dir(spark, "update")
        run = new_run()
        known = self.tables.read_all("checks", batches.CHECKS).select("file_id")
        new_files = checkpointed(files.join(known, "file_id", "left_anti"))
        ids = [r["file_id"] for r in new_files.select("file_id").collect()]
        delivered = loans.where(F.col("file_id").isin(ids))
        checks = checkpointed(batches.file_checks(delivered, new_files))
        self.tables.write(checks, "checks", run, by_month=False)

        rows = batches.current_with_order(delivered, batches.accepted_files(checks))
        scores = scoring.model_scores(score_log.join(rows.select("app_id"), "app_id", "left_semi")).select("app_id", F.col("pd_score").alias("pd"))
        order = F.struct("arrived_at", "file_id")
        owner = F.struct("month", "is_default", "pd", order.alias("_order"))
        before = self.owners().join(rows.select("app_id"), "app_id", "left_semi").groupBy("app_id").agg(F.max_by(owner, order).alias("_before"))
        taken = rows.join(before, "app_id", "left").where(F.col("_before").isNull() | (F.col("_before._order") < F.col("_order")))
        taken = written(taken.join(scores, "app_id", "left"), f"{work}/taken")
        columns = self.current().columns

        owners = taken.select("app_id", "month", "file_id", "_order.arrived_at", "is_default", "pd")
        self.tables.write(owners, "owners", run, by_month=False)
        gained = taken.select("month", "is_default", "pd", F.lit(1).alias("n"))
        lost = taken.where("_before is not null").select("_before.month", "_before.is_default", "_before.pd", F.lit(-1).alias("n"))
        labelled = gained.union(lost).where("is_default is not null and pd is not null")
        of_outcome = lambda value: F.sum(F.when(F.col("is_default") == value, F.col("n")).otherwise(0)).alias("pos" if value else "neg")
        changes = labelled.groupBy("month", F.col("pd").alias("score")).agg(of_outcome(1), of_outcome(0))
        self.tables.write(changes, "score_counts", run, by_month=False)

        touched = taken.select("month").union(taken.where("_before is not null").select("_before.month")).distinct()
        months = sorted(r["month"] for r in touched.collect())
        kept = self.current().where(F.col("month").isin(months)).join(taken.select("app_id"), "app_id", "left_anti")
        self.tables.write(kept.select(*columns).union(taken.select(*columns)), "current", run)
        stored = self.tables.read_all("score_counts", COUNTS).union(self.tables.read("score_counts", COUNTS, run))
        return Update(
            run=run,
            months=months,
            current=self.tables.read("current", CURRENT, run),
            score_counts=self._added_up(stored.where(F.col("month").isin(months))),
            quarantined=batches.quarantined_rows(delivered, checks),
        )

    def publish(self, update: Update, key: str | None = None) -> None:
        """Make an update, and all else written under its run, the current state."""
        self.tables.publish(update.run, update.months, key)
