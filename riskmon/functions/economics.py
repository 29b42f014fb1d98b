"""Loan economics as column expressions: income, expected loss and profit, cut-offs.

Money is in the loan's currency; ``int_rate`` is in percent; ``term`` in months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmon.functions.columns import clip, col

# Guards the ratios against a zero funded amount.
RATIO_EPS = 1e-9


def installment(funded_amnt="funded_amnt", int_rate="int_rate", term="term") -> Column:
    """Level monthly payment, rounded to cents: P*r / (1 - (1+r)^-n), r = rate/1200."""
    p, rate, n = col(funded_amnt), col(int_rate), col(term).cast("double")
    r = rate / F.lit(1200.0)
    annuity = F.try_divide(p * r, F.lit(1.0) - F.pow(F.lit(1.0) + r, -n))
    flat = F.try_divide(p, n)
    return F.round(F.when(r == 0, flat).otherwise(annuity), 2)


def interest_income(funded_amnt="funded_amnt", int_rate="int_rate", term="term") -> Column:
    """Simple interest over the term: rate/100 * amount * term/12."""
    return col(int_rate) / F.lit(100.0) * col(funded_amnt) * col(term).cast("double") / F.lit(12.0)


def expected_loss(pd="pd", lgd="lgd", ead="ead") -> Column:
    return col(pd) * col(lgd) * col(ead)


def ratio_to_amount(value: Column, funded_amnt="funded_amnt") -> Column:
    return value / (col(funded_amnt) + F.lit(RATIO_EPS))


def expected_profit(pd="pd", lgd="lgd", ead="ead", funded_amnt="funded_amnt", int_rate="int_rate", term="term") -> Column:
    """(1 - PD) * income - EL."""
    return (F.lit(1.0) - col(pd)) * interest_income(funded_amnt, int_rate, term) - expected_loss(pd, lgd, ead)


def breakeven_pd(lgd="lgd", ead="ead", funded_amnt="funded_amnt", int_rate="int_rate", term="term", hurdle: float = 0.0) -> Column:
    """PD at which the loan just earns the hurdle: (income - h*amount)/(income + LGD*EAD), in [0, 1]."""
    income = interest_income(funded_amnt, int_rate, term)
    raw = (income - F.lit(hurdle) * col(funded_amnt)) / (income + col(lgd) * col(ead) + F.lit(RATIO_EPS))
    return clip(raw, 0.0, 1.0)


def approve(ep_ratio="ep_ratio", hurdle: float = 0.0) -> Column:
    """Approved when the profit ratio is strictly above the hurdle; never when unknown."""
    return F.coalesce(col(ep_ratio) > F.lit(hurdle), F.lit(False))
