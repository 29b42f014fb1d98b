"""Monthly alerts joined into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alert_incidents(judged: DataFrame, alerts: DataFrame) -> DataFrame:
    """Runs of months in which a subject had an alert.

    ``judged`` has a row (``subject, month``) wherever a subject could be judged,
    ``alerts`` one or more (``subject, month, severity``) where it was in alarm. Months that
    could not judge a subject neither extend nor end its incident. An incident is open
    while no later month has judged the subject. Both tables hold per-month results, so
    the windows are small.
    """
    critical = F.max((F.col("severity") == "critical").cast("int")).alias("critical")
    months = judged.distinct().join(alerts.groupBy("subject", "month").agg(critical), ["subject", "month"], "left")
    order = Window.partitionBy("subject").orderBy("month")
    quiet_before = F.sum(F.col("critical").isNull().cast("int")).over(order)  # equal within a run of alerts
    last_judged = F.max("month").over(Window.partitionBy("subject"))
    runs = months.select("*", quiet_before.alias("_run"), last_judged.alias("_last")).where("critical is not null")
    return runs.groupBy("subject", "_run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
        F.when(F.max("critical") == 1, "critical").otherwise("warning").alias("worst_severity"),
        F.min(F.when(F.col("critical") == 1, F.col("month"))).alias("first_critical_month"),
        (F.max("month") == F.max("_last")).alias("is_open"),
    ).drop("_run")
