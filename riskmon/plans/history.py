"""The stored monitoring history: seven result tables and an alert report for every month.

A run's tables are published together (see :mod:`riskmon.sources.published`): readers see
each month as one run left it, in every table, and a run that fails changes nothing. A
processed month is replaced everywhere, also where a table has no rows for it now (a quiet
month's old alerts go). The latest report is that of the latest month stored.

Reading a table that was never written gives an empty frame with its schema.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmon.plans.monitor import RESULT_TABLES
from riskmon.sources.published import PublishedTables, new_run

TABLE_SCHEMAS = {
    "performance": "month string, n_samples bigint, n_defaults bigint, default_rate double, auc double, ks double, "
    "brier double, pr_auc double, auc_status string, ks_status string, brier_status string, overall string",
    "calibration": "month string, mean_predicted_pd double, observed_default_rate double, calibration_error double, "
    "ece double, hl_statistic double, hl_pvalue double, status string",
    "portfolio": "month string, n_applications bigint, n_approved bigint, approval_rate double, total_exposure double, "
    "observed_default_rate double, total_el double, total_ep double, mean_el_ratio double, mean_ep_ratio double, "
    "mean_pd double, mean_lgd double, mean_ead_ratio double, el_m double, ep_m double, is_profitable boolean",
    "psi_timeseries": "month string, feature string, psi double, status string",
    "prediction_drift": "month string, psi_score double, mean_pd_baseline double, mean_pd_production double, "
    "mean_pd_shift double, high_risk_share_base double, high_risk_share_prod double, ks_statistic double, "
    "ks_pvalue double, psi_status string, is_alert boolean, is_critical boolean",
    "alerts": "month string, position int, rule_id string, severity string, category string, metric string, "
    "value double, threshold double, message string",
    "alert_summary": "month string, n_critical bigint, n_warnings bigint, retrain boolean, overall_status string",
}

REPORTS = "reports"


def table_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a result frame to its stored schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(name).fields])


def write_tables(tables: dict[str, DataFrame], history: PublishedTables, run: str) -> None:
    """Write result tables for a run, several at a time; publishing is left to the caller.

    With alerts and their summary among them, the months' reports are written too.
    """
    frames = {name: conform(df, name) for name, df in tables.items()}
    if {"alerts", "alert_summary"} <= frames.keys():
        reports = alert_report(frames["alert_summary"], frames["alerts"], frames["alert_summary"].select("month"))
        frames[REPORTS] = reports.select("month", "report")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda name: history.write(frames[name], name, run), frames))


def write_results(tables: dict[str, DataFrame], history_dir: str, months: list[str], fmt: str = "parquet") -> None:
    """Store result tables (all seven, or fewer) so that they hold exactly these rows for ``months``."""
    if not months:
        return
    history = PublishedTables(next(iter(tables.values())).sparkSession, history_dir, fmt)
    run = new_run()
    write_tables({name: df.filter(F.col("month").isin(months)) for name, df in tables.items()}, history, run)
    history.publish(run, months)


def read_table(spark: SparkSession, history_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A stored result table with its declared schema; empty when never written."""
    return PublishedTables(spark, history_dir, fmt).read(name, table_schema(name))


def clear_month(spark: SparkSession, history_dir: str, month: str) -> None:
    """Leave no rows of a month in any table."""
    PublishedTables(spark, history_dir).publish(new_run(), [month])


def alert_report(summary: DataFrame, log: DataFrame, month: DataFrame | None = None) -> DataFrame:
    """One row for the latest month, or for each of the months in ``month``: counts and a JSON report.

    The report nests the month's status, counts, retrain flag, generation time
    (UTC, ISO-8601) and its alerts in position order.
    """
    if month is None:
        month = summary.agg(F.max("month").alias("month"))
    head = summary.join(month, "month", "inner")
    alert_fields = ["rule_id", "severity", "category", "metric", "value", "threshold", "message"]
    nested = log.join(month, "month", "inner").groupBy("month").agg(
        F.sort_array(F.collect_list(F.struct("position", *alert_fields))).alias("_alerts"),
        F.count(F.lit(1)).alias("n_alerts"),
    )
    out = head.join(nested, "month", "left")
    alerts_arr = F.coalesce(
        F.transform("_alerts", lambda a: F.struct(*[a[f].alias(f) for f in alert_fields])),
        F.array().cast(
            "array<struct<rule_id:string,severity:string,category:string,metric:string,value:double,threshold:double,message:string>>"
        ),
    )
    generated = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    doc = F.to_json(
        F.struct(
            "month",
            "overall_status",
            "n_critical",
            "n_warnings",
            "retrain",
            generated.alias("generated_at"),
            alerts_arr.alias("alerts"),
        )
    )
    return out.select(
        "month",
        "overall_status",
        "n_critical",
        "n_warnings",
        "retrain",
        F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
        doc.alias("report"),
    )


def read_report(spark: SparkSession, history_dir: str, fmt: str = "parquet") -> DataFrame:
    """The latest month's report as a single ``report`` string column (empty when there is none)."""
    reports = PublishedTables(spark, history_dir, fmt).read(REPORTS, "month string, report string")
    return reports.orderBy(F.desc("month")).limit(1).select("report")
