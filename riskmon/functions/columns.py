"""Column expressions shared by the operators.

All of these stay inside the JVM (whole-stage codegen where Spark allows it).
They are written to be safe under ANSI mode: no division by zero, no failing
casts, and NULL rather than NaN for missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are clipped into this open interval before drift and calibration work.
SCORE_EPS = 1e-7


def join_groups(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Join two per-group results on the group columns (one row each when ``by`` is empty)."""
    if by:
        return left.join(right, by, how)
    key = "_whole_table"
    return left.withColumn(key, F.lit(1)).join(right.withColumn(key, F.lit(1)), key, how).drop(key)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so comparisons never treat NaN as a large number."""
    c = col(c)
    return F.nanvl(c, null_double())


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clip into [lo, hi]; NULL stays NULL (unlike least/greatest, which skip NULLs)."""
    c = col(c)
    out = c
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    return F.when(c.isNull(), null_double()).otherwise(out.cast("double"))


def clip_score(c: str | Column, eps: float = SCORE_EPS) -> Column:
    return clip(c, eps, 1.0 - eps)


def stability_status(psi: str | Column) -> Column:
    """'stable' below 0.10, 'moderate' below 0.25, else 'severe'."""
    psi = col(psi)
    return (
        F.when(psi < F.lit(0.10), "stable")
        .when(psi < F.lit(0.25), "moderate")
        .otherwise("severe")
    )


def normalise_category(c: str | Column) -> Column:
    """Categories compared by drift monitors: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def snake_text(c: str | Column) -> Column:
    """Lower-case, every space and '-' to '_', leading '_' removed, trailing kept."""
    return F.regexp_replace(F.translate(F.lower(col(c)), " -", "__"), "^_+", "")


def kolmogorov_pvalue(lam: str | Column, terms: int = 100) -> Column:
    """Upper tail of the limiting Kolmogorov distribution at ``lam``.

    2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lam^2), taken as 1 below 0.2 where the
    series converges slowly, and clipped into [0, 1].
    """
    lam = col(lam)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.lit(2.0) * series
    return (
        F.when(lam.isNull(), null_double())
        .when(lam < F.lit(0.2), F.lit(1.0))
        .otherwise(clip(p, 0.0, 1.0))
    )


def chi2_upper_tail(stat: str | Column, dof: str | Column) -> Column:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom.

    Uses the regularised upper incomplete gamma Q(dof/2, stat/2) from the
    commons-math3 library that ships with Spark, through ``reflect``.
    """
    stat = col(stat)
    dof = col(dof)
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dof.cast("double") / F.lit(2.0),
        stat.cast("double") / F.lit(2.0),
    ).cast("double")
    return F.when(stat.isNull() | dof.isNull(), null_double()).otherwise(q)
