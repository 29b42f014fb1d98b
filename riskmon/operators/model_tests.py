"""Whether a model ranks better than another, how it does before outcomes are known, and whom it misjudges."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.functions.columns import chi2_upper_tail, clip_score, normalise_category
from riskmon.operators import performance
from riskmon.operators.curve import running_sums
from riskmon.session import checkpointed

SEGMENT_ATTRIBUTES = ["partner_id", "term", "sub_grade_num", "emp_length", "home_ownership", "purpose"]


def two_sided_p(z: Column) -> Column:
    """Two-sided p-value under the standard normal: the upper tail of z squared."""
    return chi2_upper_tail(z * z, F.lit(1))


def compare_rankings(rows: DataFrame, by: list[str], champion: str, challenger: str, label: str = "is_default", alpha: float = 0.05) -> DataFrame:
    """Test the difference between two models' AUC on the same rows.

    A row's placement is the share of rows with the other outcome that the model ranks
    on the right side of it (ties one half); the AUC is the defaults' mean placement. The
    spread of the placements' differences gives the standard error, so the two models'
    common luck with a sample cancels out. Placements come from running counts over
    distinct scores, so no pairs are formed.
    """
    models = {"champion": champion, "challenger": challenger}
    rows = checkpointed(rows.groupBy(*by, label, *models.values()).agg(F.count(F.lit(1)).alias("n")))
    placed = rows
    for name, score in models.items():
        of_outcome = lambda value: F.sum(F.when(F.col(label) == value, F.col("n")).otherwise(0)).cast("bigint")
        counts = rows.groupBy(*by, F.col(score).alias("score")).agg(of_outcome(1).alias("pos"), of_outcome(0).alias("neg"))
        curve = running_sums(counts, by, "score", ["pos", "neg"], descending=True)
        curve = curve.select(
            *by,
            F.col("score").alias(score),
            F.try_divide(F.col("tot_neg") - F.col("cum_neg") + F.col("neg") / 2, "tot_neg").alias("_default"),
            F.try_divide(F.col("cum_pos") - F.col("pos") / 2, "tot_pos").alias("_other"),
        )
        placement = F.when(F.col(label) == 1, F.col("_default")).otherwise(F.col("_other"))
        placed = placed.join(curve, [*by, score]).withColumn(name, placement).drop("_default", "_other")
    d, n = F.col("challenger") - F.col("champion"), F.col("n")
    sides = []
    for side, value in (("p", 1), ("n", 0)):
        on = lambda c: F.sum(F.when(F.col(label) == value, c))
        sides += [F.coalesce(on(n), F.lit(0)).alias(f"_{side}"), on(n * d).alias(f"_{side}_d"), on(n * d * d).alias(f"_{side}_dd")]
    mean = lambda name: F.sum(F.when(F.col(label) == 1, n * F.col(name))).alias(f"_{name}")
    sums = placed.groupBy(*by).agg(*sides, mean("champion"), mean("challenger"))
    auc = lambda name: F.coalesce(F.try_divide(f"_{name}", "_p"), F.lit(0.5))

    def variance_of_mean(side):
        count = F.col(f"_{side}")
        spread = F.greatest(F.col(f"_{side}_dd") - F.pow(F.col(f"_{side}_d"), 2) / count, F.lit(0.0))
        return F.when(count >= 2, spread / (count - 1) / count)

    tested = sums.select(
        *by,
        (F.col("_p") + F.col("_n")).alias("n_samples"),
        auc("champion").alias("auc_champion"),
        auc("challenger").alias("auc_challenger"),
        (auc("challenger") - auc("champion")).alias("_diff"),
        F.sqrt(variance_of_mean("p") + variance_of_mean("n")).alias("_error"),
    ).withColumns({"auc_diff": F.round("_diff", 9), "std_error": F.round("_error", 9)})
    tested = tested.withColumn("p_value", F.when(F.col("std_error") > 0, F.round(two_sided_p(F.col("_diff") / F.col("_error")), 6)))
    better = F.when(F.col("p_value") < alpha, F.when(F.col("_diff") > 0, "challenger").otherwise("champion")).otherwise("undecided")
    return tested.select(*by, "n_samples", "auc_champion", "auc_challenger", "auc_diff", "std_error", "p_value", better.alias("better"))


def expected_performance(rows: DataFrame, by: list[str], score: str = "pd", chance: str = "pd_recalibrated", label: str = "is_default") -> DataFrame:
    """Default rate, Brier score and AUC to expect if ``chance`` is each row's true chance of default.

    For the AUC every row counts as a default by its chance and as a non-default by the
    rest. ``observed_default_rate`` is that of the outcomes known so far.
    """
    p, s = F.col(chance), F.col(score)
    totals = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(label).alias("n_labelled"),
        F.avg(p).alias("expected_default_rate"),
        F.avg(p * F.pow(1 - s, 2) + (1 - p) * F.pow(s, 2)).alias("expected_brier"),
        F.avg(F.col(label).cast("double")).alias("observed_default_rate"),
    )
    weights = rows.where(p.isNotNull()).groupBy(*by, s.alias("score")).agg(F.sum(p).alias("pos"), F.sum(1 - p).alias("neg"))
    curve = running_sums(weights, by, "score", ["pos", "neg"], descending=True)
    auc = performance.ranking_metrics(curve, by).select(*by, F.col("auc").alias("expected_auc"))
    return totals.join(auc, by, "left").select(
        *by, "n_scored", "n_labelled", "expected_default_rate", "expected_brier", "expected_auc", "observed_default_rate"
    )


def bias_by_segment(rows: DataFrame, chance: str, label: str = "is_default", false_discoveries: float = 0.05) -> DataFrame:
    """Groups that default more or less often than their scores say, over all attributes and pairs of them.

    ``z`` compares a segment's defaults with the sum of its rows' chances. ``flagged``
    controls the share of false discoveries among all segments (Benjamini-Hochberg);
    the ranks it needs come from running counts, not from sorting in one task.
    """
    p = clip_score(chance)
    text = {a: normalise_category(a) if a in ("home_ownership", "purpose") else F.col(a).cast("bigint").cast("string") for a in SEGMENT_ATTRIBUTES}
    segment = lambda a, b=None: F.when(
        text[a].isNotNull() & (text[b].isNotNull() if b else F.lit(True)),
        F.struct(F.lit(a).alias("attribute_1"), text[a].alias("value_1"), F.lit(b or "").alias("attribute_2"), (text[b] if b else F.lit("")).alias("value_2")),
    )
    all_segments = [*map(segment, SEGMENT_ATTRIBUTES), *[segment(a, b) for a, b in combinations(SEGMENT_ATTRIBUTES, 2)]]
    named = rows.select(F.col(label).alias("_y"), p.alias("_p"), F.inline(F.filter(F.array(*all_segments), lambda s: s.isNotNull())))
    keys = ["attribute_1", "value_1", "attribute_2", "value_2"]
    sums = named.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").cast("bigint").alias("n_defaults"), F.sum("_p").alias("expected_defaults"),
        F.sum(F.col("_p") * (1 - F.col("_p"))).alias("_variance"),
    )
    z = F.round((F.col("n_defaults") - F.col("expected_defaults")) / F.sqrt("_variance"), 6)
    tested = checkpointed(sums.withColumn("z", z).withColumn("_chance", two_sided_p(F.col("z"))))
    ranked = running_sums(tested.groupBy("_chance").agg(F.count(F.lit(1)).alias("m")), [], "_chance", ["m"])
    limit = ranked.where(F.col("_chance") <= false_discoveries * F.col("cum_m") / F.col("tot_m")).select(F.max("_chance")).scalar()
    return tested.select(*keys, "n", "n_defaults", "expected_defaults", "z", F.coalesce(F.col("_chance") <= limit, F.lit(False)).alias("flagged"))
