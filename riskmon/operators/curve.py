"""Exact running sums over ordered scores, without one task per group.

Ranking metrics (AUC, KS, average precision), two-sample distribution tests
and quantile bins all need, for each distinct score, the totals of everything
ranked at or above it. A window partitioned only by month would send a whole
month to one task. Instead the score range is split into ordered buckets: the
running sum is taken inside each (group, bucket), and each bucket adds the total
of all buckets before it, taken from a small table of bucket totals. The result
is exact; only the work is spread.

Input rows must be distinct on (keys..., order column); aggregate first, and store
the result (see :func:`stored_counts`), since it is read three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmon.session import new_run_dir, written

DEFAULT_BUCKETS = 256


def stored_counts(counts: DataFrame) -> DataFrame:
    """Counts per distinct score, written once, so that the rows behind them are read and aggregated once."""
    return written(counts, new_run_dir(counts.sparkSession, "score_counts"))


def with_bucket(df: DataFrame, order_col: str, n_buckets: int) -> DataFrame:
    """Add ``_bucket``, a number that rises with the score, cut at quantiles of ``df``'s rows.

    However close together the scores lie, they spread over the buckets. The number of
    cuts at or below a score is found by halving steps.
    """
    shares = F.array(*[F.lit(k / n_buckets) for k in range(1, n_buckets)])
    cuts = df.select(F.percentile_approx(F.col(order_col).cast("double"), shares)).scalar()
    steps = F.array(*[F.lit(2**k) for k in range((n_buckets - 1).bit_length() - 1, -1, -1)])
    passed = lambda found, step: F.when(F.try_element_at("_cuts", found + step) <= F.col(order_col), found + step).otherwise(found)
    # Never NULL, and known to be: joins on the bucket then need no filter that works it out once more.
    bucket = F.coalesce(F.aggregate(steps, F.lit(0), passed), F.lit(0))
    return df.withColumn("_cuts", cuts).withColumn("_bucket", bucket).drop("_cuts")


def running_sums(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_cols: list[str],
    descending: bool = False,
    n_buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Adds ``cum_<v>``: the sum of ``v`` over rows of the same keys ordered at or before this one.

    With ``descending`` the order is from the highest score down. Also adds
    ``tot_<v>``, the group total.
    """
    bucketed = with_bucket(df, order_col, n_buckets)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = bucketed.select("*", *[F.sum(v).over(within).alias(f"_in_{v}") for v in value_cols])

    totals = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    border = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_bt_{v}").over(whole).alias(f"tot_{v}") for v in value_cols],
    )
    joined = data.join(offsets, [*keys, "_bucket"], "inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_in_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}") for v in value_cols],
        *[F.col(f"tot_{v}") for v in value_cols],
    )
    return out
