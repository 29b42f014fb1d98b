"""Typed reads of the input tables.

Columns are bound by name and cast to declared types, so a file whose columns
were reordered or widened still reads correctly. NaN in a double column becomes
NULL on the way in, which keeps later comparisons and averages SQL-like.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmon.functions.columns import nan_to_null

# The nine application features every delivered file must carry.
REQUIRED_FEATURES = [
    "funded_amnt",
    "annual_inc",
    "dti",
    "int_rate",
    "emp_length",
    "term",
    "sub_grade_num",
    "home_ownership",
    "purpose",
]

FEATURE_TYPES = {
    "funded_amnt": "double",
    "annual_inc": "double",
    "dti": "double",
    "int_rate": "double",
    "emp_length": "int",
    "term": "int",
    "sub_grade_num": "int",
    "home_ownership": "string",
    "purpose": "string",
}

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "loan_applications": [
        ("app_id", "bigint"),
        ("file_id", "bigint"),
        ("partner_id", "bigint"),
        ("applied_at", "timestamp"),
        *FEATURE_TYPES.items(),
        ("is_default", "int"),
    ],
    "batch_files": [
        ("file_id", "bigint"),
        ("file_name", "string"),
        ("month_label", "string"),
        ("channel", "string"),
        ("arrived_at", "timestamp"),
        ("declared_rows", "bigint"),
    ],
    "score_log": [
        ("score_id", "bigint"),
        ("app_id", "bigint"),
        ("model_version", "string"),
        ("pd_score", "double"),
        ("lgd_hat", "double"),
        ("ead_ratio", "double"),
        ("scored_at", "timestamp"),
    ],
    "baseline_snapshot": [("row_id", "bigint"), *FEATURE_TYPES.items()],
    "backtest_years": [
        ("year", "bigint"),
        ("n_loans", "bigint"),
        ("n_approved", "bigint"),
        *[
            (c, "double")
            for c in [
                "approval_rate",
                "obs_default_rate",
                "pred_ep_total",
                "pred_ep_ratio",
                "real_ep_total",
                "real_ep_ratio",
                "mc_ep_mean",
                "mc_ep_p05",
                "mc_ep_p25",
                "mc_ep_p50",
                "mc_ep_p75",
                "mc_ep_p95",
                "mc_var_5pct",
                "mc_cvar_5pct",
                "mc_pct_positive",
                "forecast_error",
            ]
        ],
    ],
    "alert_rules": [
        ("rule_id", "string"),
        ("severity", "string"),
        ("category", "string"),
        ("metric", "string"),
        ("threshold", "double"),
        ("direction", "string"),
        ("template", "string"),
    ],
    "psi_bin_edges": [("feature", "string"), ("edge_no", "int"), ("edge", "double")],
}


def struct_type(name: str) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T._parse_datatype_string(t), True) for c, t in SCHEMAS[name]]
    )


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name, cast to the declared types, NaN to NULL."""
    out = []
    for name, dtype in columns:
        c = F.col(name).cast(dtype)
        if dtype == "double":
            c = nan_to_null(c)
        out.append(c.alias(name))
    return df.select(*out)


def read_typed(spark: SparkSession, path: str, name: str) -> DataFrame:
    return typed(spark.read.parquet(path), SCHEMAS[name])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The training baseline snapshot: ten columns by name with their types."""
    return read_typed(spark, path, "baseline_snapshot")


@dataclass
class LoanTables:
    """The input tables of one data folder, read lazily with declared types."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_typed(self.spark, self.path(name), name)
        return self.spark.read.parquet(self.path(name))

    @property
    def loans(self) -> DataFrame:
        return self.read("loan_applications")

    @property
    def files(self) -> DataFrame:
        return self.read("batch_files")

    @property
    def scores(self) -> DataFrame:
        return self.read("score_log")

    @property
    def baseline(self) -> DataFrame:
        return self.read("baseline_snapshot")

    @property
    def raw_loans(self) -> DataFrame:
        return self.spark.read.parquet(self.path("raw_loan_records"))

    @property
    def backtest(self) -> DataFrame:
        return self.read("backtest_years")

    @property
    def rules(self) -> DataFrame:
        return self.read("alert_rules")

    @property
    def bin_edges(self) -> DataFrame:
        return self.read("psi_bin_edges")
