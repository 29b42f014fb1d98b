"""Raw-export cleaning stages on small hand-made rows (values invented for the test)."""

import datetime

import pytest

from riskmon.operators import cleaning


def test_column_names_and_collisions(spark):
    df = spark.createDataFrame([("x",)], "` Home Ownership ` string")
    assert cleaning.clean_column_names(df).columns == ["home_ownership"]
    with pytest.raises(ValueError):
        cleaning.column_name_map(["Loan Status", " loan_status"])


def test_category_text_is_snake_case_and_idempotent(spark):
    df = spark.createDataFrame([(" Non-Profit ",), ("Fully Paid ",), (None,), ("Crédit card",)], "home_ownership string")
    once = cleaning.clean_categories(df, ["home_ownership"])
    twice = cleaning.clean_categories(once, ["home_ownership"])
    values = [r[0] for r in once.collect()]
    assert values == ["non_profit_", "fully_paid_", None, "crédit_card"]
    assert [r[0] for r in twice.collect()] == values


def test_employment_years_fill_with_mode(spark):
    raw = ["10+ years", "10+ years", "< 1 year", "n/a", None, "3 years", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "id int, emp_length string")
    cleaned = cleaning.employment_years(cleaning.clean_categories(df, ["emp_length"]))
    assert [r["emp_length"] for r in cleaned.orderBy("id").collect()] == [10, 10, 0, 10, 10, 3, 10]


def test_term_status_grade_and_issue_date(spark):
    rows = [
        (1, " 36 months", "Fully Paid", "A1", "Dec-2015"),
        (2, "60 months", "Charged Off", "c3", "December-2015"),
        (3, "unknown", "Current", "G5", "2015-12"),
        (4, " 36 months", "Fully Paid ", "H1", None),
        (5, " 36 months", "charged off", None, "Jan-2018"),
    ]
    df = spark.createDataFrame(rows, "id int, term string, loan_status string, sub_grade string, issue_d string")
    df = cleaning.clean_categories(df)
    out = cleaning.issue_date_parts(cleaning.grade_ordinal(cleaning.term_months(df))).orderBy("id").collect()
    assert [r["term"] for r in out] == [36, 60, None, 36, 36]
    assert [r["sub_grade_num"] for r in out] == [1, 13, 35, 0, 0]
    assert out[0]["issue_d"] == datetime.date(2015, 12, 1) and out[0]["issue_d_quarter"] == "2015Q4"
    assert out[0]["issue_d_year"] == 2015
    assert [r["issue_d"] for r in out[1:4]] == [None, None, None]
    labelled = cleaning.default_label(df).orderBy("id").collect()
    assert [(r["id"], r["is_default"]) for r in labelled] == [(1, 0), (2, 1), (5, 1)]
