"""Cleaning of raw historical loan exports into typed, labelled rows.

Each stage is a DataFrame -> DataFrame function over text columns as exported.
Fitted values (the employment-length mode) are scalar subqueries computed by
Spark, never collected rows.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.functions.columns import snake_text

# Text columns of the raw export that the category cleaner normalises.
TEXT_COLUMNS = ["term", "emp_length", "home_ownership", "purpose", "sub_grade", "issue_d", "loan_status"]
# Sub-grades a1..a5, b1..b5, ..., g1..g5 map to 1..35 in this order.
SUB_GRADES = [f"{letter}{n}" for letter in ascii_lowercase[:7] for n in range(1, 6)]
FINISHED_STATUS = {"fully_paid": 0, "charged_off": 1}


def cleaned_name(name: str) -> str:
    """Strip, lower-case, and turn each remaining space into '_'."""
    return name.strip().lower().replace(" ", "_")


def column_name_map(columns: list[str]) -> list[tuple[int, str, str]]:
    """(position, original, cleaned) for each column; raises when two cleaned names collide."""
    out = [(i + 1, c, cleaned_name(c)) for i, c in enumerate(columns)]
    seen: dict[str, str] = {}
    for _, original, cleaned in out:
        if cleaned in seen:
            raise ValueError(f"columns {seen[cleaned]!r} and {original!r} both clean to {cleaned!r}")
        seen[cleaned] = original
    return out


def clean_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[cleaned for _, _, cleaned in column_name_map(df.columns)])


def clean_categories(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Lower snake case for the given text columns (default: every known text column present)."""
    cols = [c for c in (TEXT_COLUMNS if columns is None else columns) if c in df.columns]
    return df.withColumns({c: snake_text(c) for c in cols})


def parsed_emp_length(c="emp_length"):
    """'< 1 year' (in either spelling) is 0; otherwise the first run of digits; else NULL."""
    text = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(text, r"(\d+)", 1)
    below_one = F.lower(F.regexp_replace(F.trim(text), r"[\s_]+", " ")).isin("< 1 year", "<1 year")
    return F.when(below_one, F.lit(0)).otherwise(F.when(digits != "", digits.try_cast("int")))


def most_common(df: DataFrame, column: str) -> Column:
    """The column's most common non-null value (the smallest on ties), as a scalar subquery."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(F.min_by(column, F.struct(-F.col("_n"), F.col(column)))).scalar()


def employment_years(df: DataFrame, column: str = "emp_length", strategy: str | None = "mode") -> DataFrame:
    """Whole years of employment; gaps take the table's most common value (the smallest on ties).

    With ``strategy`` None gaps stay NULL; any other strategy fills them with 0.
    """
    parsed = df.withColumn(column, parsed_emp_length(column))
    if strategy is None:
        return parsed
    if strategy == "mode":
        fill = most_common(parsed, column)
    else:
        fill = F.lit(0)
    return parsed.withColumn(column, F.coalesce(F.col(column), fill).cast("int"))


def term_months(df: DataFrame, column: str = "term") -> DataFrame:
    """First run of digits as a number of months; NULL when there is none."""
    digits = F.regexp_extract(F.col(column), r"(\d+)", 1)
    return df.withColumn(column, F.when(digits != "", digits.try_cast("int")))


def default_label(df: DataFrame, column: str = "loan_status") -> DataFrame:
    """Keeps finished loans ('fully_paid', 'charged_off') and adds ``is_default``."""
    kept = df.filter(F.col(column).isin(*FINISHED_STATUS))
    return kept.withColumn("is_default", F.when(F.col(column) == "charged_off", 1).otherwise(0).cast("int"))


def grade_ordinal(df: DataFrame, column: str = "sub_grade", drop: tuple[str, ...] = ("grade", "sub_grade")) -> DataFrame:
    """sub_grade a1..g5 (any case) to 1..35 as ``sub_grade_num``; anything else 0."""
    if column not in df.columns:
        return df
    codes = F.array(*[F.lit(g) for g in SUB_GRADES])
    num = F.coalesce(F.array_position(codes, F.lower(F.col(column))), F.lit(0)).cast("int")
    out = df.withColumn("sub_grade_num", num)
    return out.drop(*[c for c in drop if c in out.columns])


def issue_date_parts(df: DataFrame, column: str = "issue_d", create_year: bool = True, create_quarter: bool = True) -> DataFrame:
    """'dec_2015' becomes 2015-12-01 with year and quarter; other text gives NULLs."""
    text = F.col(column)
    ok = text.rlike(r"^[A-Za-z]{3}_[0-9]{4}$")
    parsed = F.when(ok, F.to_date(F.try_to_timestamp(F.initcap(text), F.lit("MMM_yyyy"))))
    out = df.withColumn(column, parsed)
    if create_year:
        out = out.withColumn(f"{column}_year", F.year(column).cast("int"))
    if create_quarter:
        quarter = F.concat(F.year(column).cast("string"), F.lit("Q"), F.quarter(column).cast("string"))
        out = out.withColumn(f"{column}_quarter", quarter)
    return out


def drop_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drops the listed columns that exist (names matched exactly)."""
    return df.drop(*[c for c in columns if c in df.columns])


def numeric_text(c: str):
    """Numbers exported as text: blank, 'n/a' and anything unparsable become NULL."""
    return F.trim(F.col(c)).try_cast("double")


NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMBER_COLUMNS = ["loan_amnt", "funded_amnt", "int_rate", "installment", "annual_inc", "dti"]


def unreadable_cells(df: DataFrame, id_column: str = "id") -> DataFrame:
    """``id, column_name, cell_text`` of every cell that cleaning would silently turn into NULL or grade 0.

    Blank text and 'n/a' mean a missing value and are not listed. Amounts and rates must
    be numbers, terms and employment lengths hold a digit, grades and issue dates be
    ones that :func:`grade_ordinal` and :func:`issue_date_parts` know. ``df`` has the
    columns as exported.
    """
    rows = df.withColumns({"_issue_d": snake_text("issue_d"), "_grade": F.col("sub_grade")})
    rows = grade_ordinal(issue_date_parts(rows, "_issue_d", create_year=False, create_quarter=False), "_grade", drop=())
    readable = {c: F.col(c).rlike(NUMBER) for c in NUMBER_COLUMNS}
    readable |= {c: F.col(c).rlike("[0-9]") for c in ("term", "emp_length")}
    readable |= {"sub_grade": F.col("sub_grade_num") > 0, "issue_d": F.col("_issue_d").isNotNull()}
    missing = lambda c: F.col(c).isNull() | F.col(c).rlike(r"^\s*([nN]/[aA])?\s*$")
    cells = [F.when(~missing(c) & ~ok, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell_text"))) for c, ok in readable.items()]
    return rows.select(F.col(id_column), F.inline(F.filter(F.array(*cells), lambda c: c.isNotNull())))
