"""Raw historical loan exports to a typed, labelled, model-ready training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.operators import cleaning

TRAINING_COLUMNS = [
    "id",
    "funded_amnt",
    "annual_inc",
    "dti",
    "int_rate",
    "installment",
    "term",
    "emp_length",
    "sub_grade_num",
    "home_ownership",
    "purpose",
    "issue_d",
    "issue_d_year",
    "issue_d_quarter",
    "is_default",
    "loan_to_income",
    "payment_burden",
    "log_annual_inc",
]


def prepare_training_table(raw: DataFrame, employment: str | None = "mode") -> DataFrame:
    """Clean names and text, parse numbers, dates and grades, keep finished loans, add features.

    The employment-length mode is fitted over the whole export, before the
    unfinished loans are dropped; ``employment`` is how its gaps are filled (None: not at all).
    """
    df = cleaning.clean_column_names(raw)
    df = cleaning.clean_categories(df)
    numeric = [c for c in ["funded_amnt", "annual_inc", "dti", "int_rate", "installment"] if c in df.columns]
    df = df.withColumns({c: cleaning.numeric_text(c) for c in numeric})
    df = cleaning.employment_years(df, strategy=employment)
    df = cleaning.term_months(df)
    df = cleaning.grade_ordinal(df)
    df = cleaning.issue_date_parts(df)
    df = cleaning.default_label(df)
    df = df.withColumns(
        {
            "loan_to_income": F.col("funded_amnt") / (F.col("annual_inc") + F.lit(1.0)),
            "payment_burden": F.lit(12.0) * F.col("installment") / (F.col("annual_inc") + F.lit(1.0)),
            "log_annual_inc": F.log1p(F.col("annual_inc")),
        }
    )
    return df.select(*TRAINING_COLUMNS)
