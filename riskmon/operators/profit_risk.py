"""How far a month's profit can fall when approved loans default by chance.

Loans default independently. Of each month, the loans whose outcome varies most are
simulated one by one; all others enter as one normal amount with their exact mean
and variance, which is what a sum of many smaller independent amounts approaches.
Months with few loans are simulated whole. Work per month is therefore bounded,
and every loan counts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmon.functions import economics as econ
from riskmon.functions.columns import clip

SIMULATED_LOANS = 1000
DRAWS = 100_000
RESULT = (
    "month string, n_approved bigint, total_ep double, mc_ep_p05 double, mc_ep_p50 double, "
    "mc_ep_p95 double, mc_cvar_5pct double, mc_pct_positive double"
)


def simulate_month(loans: pd.DataFrame) -> pd.DataFrame:
    """One result row from a month's simulated loans and the moments of its other loans."""
    loans = loans.sort_values("place")
    month = loans.iloc[0]
    rng = np.random.default_rng(zlib.crc32(month["month"].encode()))
    if month["n_approved"] > len(loans):
        total = rng.normal(month["mean_all"] - loans["mean"].sum(), np.sqrt(max(month["var_all"] - loans["var"].sum(), 0.0)), DRAWS)
    else:
        total = np.zeros(DRAWS)
    for p, gain, loss in zip(loans["p"], loans["gain"], loans["loss"]):
        total += np.where(rng.random(DRAWS) < p, -loss, gain)
    total.sort()
    p05, p50, p95 = (float(total[DRAWS * percent // 100 - 1]) for percent in (5, 50, 95))
    worst = min(float(total[: DRAWS // 20].mean()), p05)
    return pd.DataFrame([[month["month"], month["n_approved"], month["total_ep"], p05, p50, p95, worst, float((total > 0).mean())]])


def profit_at_risk(approved: DataFrame) -> DataFrame:
    """Quantiles, worst-case mean and chance of a profit of each month's total.

    ``approved`` holds approved loans with ``app_id, month, pd, lgd, ead, ep`` and the
    terms that set their income; it is read twice, so pass a written table.
    """
    p = clip("pd", 0.0, 1.0)
    loans = approved.select("app_id", "month", "ep", p.alias("p"), econ.interest_income().alias("gain"), (F.col("lgd") * F.col("ead")).alias("loss"))
    spread = F.col("gain") + F.col("loss")
    loans = loans.withColumns({
        "mean": F.col("gain") - F.col("p") * spread,
        "var": F.col("p") * (F.lit(1.0) - F.col("p")) * spread * spread,
    })
    months = loans.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_approved"),
        F.sum("ep").alias("total_ep"),
        F.sum("mean").alias("mean_all"),
        F.sum("var").alias("var_all"),
    )
    # Spark keeps each partition's first rows before the shuffle, so no task sees a whole month.
    widest = Window.partitionBy("month").orderBy(F.desc("var"), F.asc("app_id"))
    top = loans.withColumn("place", F.row_number().over(widest)).filter(F.col("place") <= SIMULATED_LOANS).drop("ep", "app_id")
    return top.join(months, "month").groupBy("month").applyInPandas(simulate_month, RESULT)
