"""Each query that has a DuckDB statement must equal it on the sf0.01 tables."""

import duckdb
import pytest

from riskmon.plans import jobs
from riskmon.plans.duckdb_sql import BY_QUERY
from tests.compare import assert_frames_match

TABLES = [
    "loan_applications",
    "batch_files",
    "score_log",
    "baseline_snapshot",
    "backtest_years",
    "alert_rules",
    "psi_bin_edges",
    "raw_loan_records",
]

KEYS = {
    "cohort_summary": ["month"],
    "portfolio_metrics": ["month"],
    "brier_score": ["month"],
    "calibration_gap": ["month"],
    "roc_auc": ["month"],
    "ks_separation": ["month"],
    "average_precision": ["month"],
    "snapshot_profile": ["feature"],
    "psi_categorical": ["month", "feature"],
    "read_periods": ["app_id", "file_id", "funded_amnt", "is_default"],
    "read_snapshot": ["row_id"],
    "ingest_batch": ["file_id"],
    "score_shift": ["month"],
    "backtest_comparison": ["month"],
    "performance_report": ["month"],
    "performance_status": ["month"],
    "psi_fixed_edges": ["month", "feature"],
    "clean_categories": ["id"],
    "term_months": ["id"],
    "default_label": ["id"],
    "grade_ordinal": ["id"],
    "issue_date_parts": ["id"],
    "woe_fit": ["feature", "category"],
    "employment_years": ["id"],
}


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_duckdb_sql(spark, data_root, duck, name):
    got = getattr(jobs, f"{name}_job")(spark, f"{data_root}/sf0.01").toPandas()
    want = duck.sql(BY_QUERY[name]).df()
    assert_frames_match(got, want, KEYS.get(name, ["app_id"]))
