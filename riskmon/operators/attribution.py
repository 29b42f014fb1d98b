"""What lies behind a change: a different mix of applicants, or files delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.session import checkpointed

SEGMENT = ["sub_grade_num", "term"]


def default_rate_change(labelled: DataFrame, segment: list[str] | None = None) -> DataFrame:
    """Each month's change in default rate since the first month, in two parts.

    ``mix_effect`` comes from segments growing or shrinking, ``rate_effect`` from
    default rates within them. A segment missing on one side has share 0 there and
    the other side's rate.
    """
    segment = SEGMENT if segment is None else segment
    cells = checkpointed(
        labelled.groupBy("month", *segment).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("is_default").cast("bigint")).alias("defaults")
        )
    )
    months = cells.groupBy("month").agg(F.sum("n").alias("n_month"), (F.sum("defaults") / F.sum("n")).alias("default_rate"))
    shares = cells.join(months, "month").select(
        "month", "default_rate", *segment, (F.col("n") / F.col("n_month")).alias("s"), (F.col("defaults") / F.col("n")).alias("r")
    )
    first_month = cells.select(F.min("month")).scalar()
    base = shares.filter(F.col("month") == first_month).select(*[F.col(c).alias(f"_{c}") for c in segment], F.col("s").alias("s0"), F.col("r").alias("r0"))
    first_rate = months.select(F.min_by("default_rate", "month")).scalar()
    same_segment = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in segment]
    both = shares.join(base, same_segment, "left").withColumns({"s0": F.coalesce("s0", F.lit(0.0)), "r0": F.coalesce("r0", "r")})
    s, r, s0, r0 = (F.col(c) for c in ("s", "r", "s0", "r0"))
    effects = both.groupBy("month", "default_rate").agg(
        F.sum((s - s0) * (r + r0) / 2).alias("mix"),
        F.sum((r - r0) * (s + s0) / 2).alias("rate"),
        F.sum(s0 * r0).alias("met"),
    )
    # Segments of the first month that this month lacks take their whole share of defaults away.
    gone = first_rate - F.col("met")
    tidy = lambda c: F.round(c, 6) + F.lit(0.0)  # no negative zeros
    return effects.select(
        "month",
        "default_rate",
        tidy(F.col("mix") - gone).alias("mix_effect"),
        tidy(F.col("rate")).alias("rate_effect"),
        tidy(F.col("default_rate") - first_rate).alias("change"),
    )


def changed_rows(versions: DataFrame) -> DataFrame:
    """Per month, how many applications its rows gained, lost or changed.

    ``versions`` has each application's row ``before`` (NULL if there was none) and
    ``after``, as structs with a ``month``. An application that moved to another month
    is removed from one and added to the other.
    """
    before, after = F.col("before"), F.col("after")
    stays = F.coalesce(before["month"] == after["month"], F.lit(False))
    one = lambda condition: F.when(condition, 1).otherwise(0)
    names = ["month", "n_before", "n_after", "n_added", "n_removed", "n_changed"]

    def entry(*values):
        return F.struct(*[v.alias(n) for v, n in zip(values, names)])

    no, yes = F.lit(0), F.lit(1)
    entries = F.array(
        entry(before["month"], yes, no, no, one(~stays), no),
        entry(after["month"], no, yes, one(~stays), no, one(stays & ~before.eqNullSafe(after))),
    )
    rows = versions.select(F.inline(entries)).filter(F.col("month").isNotNull())
    return rows.groupBy("month").agg(*[F.sum(n).cast("bigint").alias(n) for n in names[1:]])
