"""Population stability of features and scores against a baseline.

The baseline is profiled once: percentile bin edges for numeric features and
the category list for categorical ones, with the baseline's share in every
bin. Production rows are turned into (group..., feature, value) rows, binned
against the broadcast profile (its size is bounded by features x bins), and
counted with a keyed aggregate, so only (group, feature, bin) counts are ever
shuffled. The fitted profile and the counts are small and are checkpointed
once, so later steps read them instead of recomputing them. Empty bins are restored from the profile's bin grid, since an empty
bin still contributes to the index through the share floor.

Numeric bins are left-closed with open outer bins: bin b holds
edges[b] <= x < edges[b+1], bin 1 has no lower bound and the last bin no upper
bound. PSI floors both share vectors at 1e-6, renormalises each to sum 1 and
sums (a - e) * ln(a / e).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmon.functions.columns import normalise_category, stability_status
from riskmon.session import broadcast_if_small, checkpointed

NUMERIC_FEATURES = [
    "funded_amnt",
    "annual_inc",
    "dti",
    "int_rate",
    "emp_length",
    "term",
    "sub_grade_num",
    "loan_to_income",
    "payment_burden",
    "log_annual_inc",
    "dti_x_term",
    "int_rate_residual",
    "inc_stability",
]
CATEGORICAL_FEATURES = ["home_ownership", "purpose"]
MONITORED_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

SHARE_FLOOR = 1e-6
WARNING_PSI = 0.10
CRITICAL_PSI = 0.25


@dataclass
class BaselineProfile:
    """Fitted drift bins of a baseline.

    edges: (feature, edges array<double>, n_bins int) for numeric features.
    categories: (feature, bin int, label string) for categorical features.
    expected: (feature, bin, label, base_n, n_base) baseline counts per bin and the
    feature's non-null baseline count.
    max_bins: upper bound on bins per numeric feature (None when unknown).
    totals: (feature, n_base) non-null baseline values, in bins or not.
    """

    edges: DataFrame
    categories: DataFrame
    expected: DataFrame
    max_bins: int | None
    numeric: list[str]
    categorical: list[str]
    totals: DataFrame


def long_values(df: DataFrame, by: list[str], features: list[str], cast: str = "double") -> DataFrame:
    """(by..., feature, value) with one row per input row and feature; NULLs kept."""
    if not features:
        raise ValueError("no features to unpivot")
    wide = df.select(*by, *[F.col(f).cast(cast).alias(f) for f in features])
    return wide.unpivot(by, features, "feature", "value")


def _category_values(df: DataFrame, by: list[str], features: list[str]) -> DataFrame:
    wide = df.select(*by, *[normalise_category(f).alias(f) for f in features])
    return wide.unpivot(by, features, "feature", "label")


def _merged_between(values: DataFrame, shares: list[float], accuracy: int) -> DataFrame:
    """``values`` with the same percentiles at ``shares``, but few distinct values.

    An exact percentile keeps every distinct value of a feature in one task. Only values
    close to a percentile can decide it, so approximate percentiles a little below and
    above each share mark these ranges. Values between two ranges become the end of the
    lower one: every rank within a range keeps its value.
    """
    # Three times the error of the approximate ranks, for either end.
    margin = 3 / accuracy
    ends = F.array(*[F.lit(min(max(q + side, 0.0), 1.0)) for side in (-margin, margin) for q in shares])
    ranges = values.groupBy("feature").agg(F.percentile_approx("value", ends, accuracy).alias("_ends"))
    value, end = F.col("value"), lambda k: F.try_element_at("_ends", F.lit(k + 1))
    reached = [F.when(value >= end(k), F.least(value, end(k + len(shares)))) for k in range(len(shares))]
    return values.join(F.broadcast(ranges), "feature").select("feature", F.coalesce(F.greatest(*reached), value).alias("value"))


def percentile_edges(values: DataFrame, n_bins: int, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """(feature, edges, n_bins): evenly spaced percentiles of the non-null values.

    Exact percentiles interpolate linearly at rank (n-1)*q, as NumPy does; the
    approximate variant takes Greenwald-Khanna ranks within n/accuracy.
    Duplicate edges are removed, so a two-valued feature yields one bin.
    """
    shares = [k / n_bins for k in range(n_bins + 1)]
    qs = F.array(*[F.lit(q) for q in shares])
    if approx:
        agg = F.percentile_approx("value", qs, accuracy)
    else:
        values = _merged_between(values, shares, accuracy)
        agg = F.percentile("value", qs)
    fitted = values.groupBy("feature").agg(agg.alias("_p"))
    edges = F.coalesce(F.array_distinct(F.col("_p")), F.array().cast("array<double>"))
    return fitted.select(
        "feature",
        edges.alias("edges"),
        F.greatest(F.size(edges) - 1, F.lit(0)).cast("int").alias("n_bins"),
    )


def edges_from_table(bin_edges: DataFrame) -> DataFrame:
    """(feature, edges, n_bins) from caller rows (feature, edge_no, edge)."""
    dedup = bin_edges.select("feature", "edge_no", "edge").dropDuplicates(["feature", "edge_no"])
    grouped = dedup.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("edge_no", "edge"))).alias("_e"))
    edges = F.transform("_e", lambda s: s["edge"])
    return grouped.select(
        "feature", edges.alias("edges"), F.greatest(F.size(edges) - 1, F.lit(0)).cast("int").alias("n_bins")
    )


def numeric_bin(value: Column, edges: Column, max_bins: int | None) -> Column:
    """Left-closed bin number 1..n_bins with open outer bins; NULL for a NULL value.

    With a known bound on the bin count it is a sum of comparisons against the
    inner edges, which stays in generated code; edges of unknown length (caller
    tables) fall back to counting with an array filter.
    """
    n_edges = F.size(edges)
    if max_bins is None:
        inner_edges = F.slice(edges, 2, F.greatest(n_edges - 2, F.lit(0)))
        count = F.size(F.filter(inner_edges, lambda e: value >= e))
        return F.when(value.isNotNull() & (n_edges >= 2), F.lit(1) + count)
    inner = [
        F.when((F.lit(k) < n_edges) & (value >= F.try_element_at(edges, F.lit(k))), F.lit(1)).otherwise(F.lit(0))
        for k in range(2, max_bins + 1)
    ]
    count = sum(inner[1:], inner[0]) if inner else F.lit(0)
    return F.when(value.isNotNull() & (n_edges >= 2), F.lit(1) + count)


def _bin_grid(edges: DataFrame, categories: DataFrame) -> DataFrame:
    numeric = edges.filter(F.col("n_bins") > 0).select(
        "feature", F.explode(F.sequence(F.lit(1), F.col("n_bins"))).alias("bin"), F.lit(None).cast("string").alias("label")
    )
    return numeric.unionByName(categories.select("feature", "bin", "label"))


def _numeric_counts(values: DataFrame, by: list[str], edges: DataFrame, max_bins: int) -> DataFrame:
    binned = values.join(F.broadcast(edges.select("feature", "edges")), "feature", "inner").select(
        *by, "feature", "value", numeric_bin(F.col("value"), F.col("edges"), max_bins).alias("bin")
    )
    return binned.groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("n_values"))


def _categorical_counts(labels: DataFrame, by: list[str], categories: DataFrame) -> DataFrame:
    # One category can hold a large share of all rows, so the lookup is broadcast
    # (after a size check) rather than shuffled on the category.
    lookup = broadcast_if_small(categories.select("feature", "label", "bin"))
    binned = labels.join(lookup, ["feature", "label"], "left")
    return binned.groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.count("label").alias("n_values"))


def fit_profile(
    baseline: DataFrame,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    n_bins: int = 10,
    approx: bool = False,
    accuracy: int = 10000,
    edges: DataFrame | None = None,
) -> BaselineProfile:
    """Fit bins on the baseline and count the baseline into them.

    ``edges`` may supply caller-chosen numeric edges (feature, edges, n_bins)
    instead of baseline percentiles.
    """
    numeric = NUMERIC_FEATURES if numeric is None else list(numeric)
    categorical = CATEGORICAL_FEATURES if categorical is None else list(categorical)
    spark = baseline.sparkSession
    if numeric:
        base_values = long_values(baseline, [], numeric)
        fitted = edges if edges is not None else percentile_edges(base_values, n_bins, approx, accuracy)
        fitted = checkpointed(fitted.filter(F.col("feature").isin(numeric)))
        max_bins = n_bins if edges is None else None
    else:
        fitted = spark.createDataFrame([], "feature string, edges array<double>, n_bins int")
        max_bins = 0
    if categorical:
        labels = _category_values(baseline, [], categorical).filter(F.col("label").isNotNull())
        cats = labels.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("base_n"))
        cats = cats.withColumn("bin", F.row_number().over(Window.partitionBy("feature").orderBy("label")).cast("int"))
        categories = checkpointed(cats.select("feature", "bin", "label"))
    else:
        cats = None
        categories = spark.createDataFrame([], "feature string, bin int, label string")
    return _with_expected(baseline, fitted, categories, cats, max_bins, numeric, categorical)


def _with_expected(baseline, fitted, categories, cats, max_bins, numeric, categorical) -> BaselineProfile:
    parts = []
    if numeric:
        counts = _numeric_counts(long_values(baseline, [], numeric), [], fitted, max_bins)
        parts.append(counts)
    if categorical:
        labels = _category_values(baseline, [], categorical)
        parts.append(_categorical_counts(labels, [], categories))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    totals = counts.filter(F.col("bin").isNotNull()).groupBy("feature").agg(F.sum("n").alias("n_base"))
    in_bins = counts.filter(F.col("bin").isNotNull()).select("feature", "bin", F.col("n").alias("base_n"))
    grid = _bin_grid(fitted, categories)
    expected = (
        grid.join(in_bins, ["feature", "bin"], "left")
        .join(totals, "feature", "left")
        .select(
            "feature",
            "bin",
            "label",
            F.coalesce("base_n", F.lit(0)).alias("base_n"),
            F.coalesce("n_base", F.lit(0)).alias("n_base"),
        )
    )
    values = checkpointed(counts.groupBy("feature").agg(F.sum("n_values").alias("n_base")))
    return BaselineProfile(fitted, categories, checkpointed(expected), max_bins, numeric, categorical, values)


def fit_score_profile(base_scores: DataFrame, score_col: str = "score", n_bins: int = 20) -> BaselineProfile:
    """Profile of one score column, treated as a single numeric feature."""
    return fit_profile(base_scores.select(F.col(score_col).alias(score_col)), [score_col], [], n_bins)


def production_counts(df: DataFrame, by: list[str], profile: BaselineProfile) -> DataFrame:
    """(by..., feature, bin, n, n_values) counts of production rows; bin NULL = outside bins."""
    parts = []
    if profile.numeric:
        parts.append(_numeric_counts(long_values(df, by, profile.numeric), by, profile.edges, profile.max_bins))
    if profile.categorical:
        parts.append(_categorical_counts(_category_values(df, by, profile.categorical), by, profile.categories))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts


def bin_shares(df: DataFrame, by: list[str], profile: BaselineProfile, counts: DataFrame | None = None) -> DataFrame:
    """Every (group, feature, bin) with baseline and production counts and shares.

    Columns: by..., feature, bin, label, base_n, n_base, prod_n, n_in_bins,
    n_prod (non-null production values), n_unseen (non-null values outside
    every bin), expected_pct, actual_pct.
    """
    counts = production_counts(df, by, profile) if counts is None else counts
    per_feature = counts.groupBy(*by, "feature").agg(
        F.sum(F.when(F.col("bin").isNotNull(), F.col("n"))).alias("n_in_bins"),
        F.sum("n_values").alias("n_prod"),
        F.sum(F.when(F.col("bin").isNull(), F.col("n_values"))).alias("n_unseen"),
    )
    in_bins = counts.filter(F.col("bin").isNotNull()).select(*by, "feature", "bin", F.col("n").alias("prod_n"))
    cells = per_feature.join(profile.expected, "feature", "inner")
    cells = cells.join(in_bins, [*by, "feature", "bin"], "left")
    prod_n = F.coalesce(F.col("prod_n"), F.lit(0))
    n_in = F.coalesce(F.col("n_in_bins"), F.lit(0))
    return cells.select(
        *by,
        "feature",
        "bin",
        "label",
        "base_n",
        "n_base",
        prod_n.alias("prod_n"),
        n_in.alias("n_in_bins"),
        F.coalesce("n_prod", F.lit(0)).alias("n_prod"),
        F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"),
        F.when(F.col("n_base") > 0, F.col("base_n") / F.col("n_base")).otherwise(F.lit(0.0)).alias("expected_pct"),
        F.when(n_in > 0, prod_n / n_in).otherwise(F.lit(0.0)).alias("actual_pct"),
    )


def psi_from_shares(shares: DataFrame, by: list[str]) -> DataFrame:
    """(by..., feature, psi, n_bins, n_base, n_prod, n_unseen) from bin_shares rows."""
    w = Window.partitionBy(*by, "feature")
    a = F.greatest(F.col("actual_pct"), F.lit(SHARE_FLOOR))
    e = F.greatest(F.col("expected_pct"), F.lit(SHARE_FLOOR))
    normed = shares.select(
        *by,
        "feature",
        "n_base",
        "n_prod",
        "n_unseen",
        (a / F.sum(a).over(w)).alias("_a"),
        (e / F.sum(e).over(w)).alias("_e"),
    )
    term = (F.col("_a") - F.col("_e")) * F.log(F.col("_a") / F.col("_e"))
    return normed.groupBy(*by, "feature").agg(
        F.sum(term).alias("psi"),
        F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.first("n_base").alias("n_base"),
        F.first("n_prod").alias("n_prod"),
        F.first("n_unseen").alias("n_unseen"),
    )


def psi_table(df: DataFrame, by: list[str], profile: BaselineProfile) -> DataFrame:
    """PSI of every profiled feature for every group present in ``df``.

    Numeric features score 0 when either side has no value or there is no bin.
    Every group with rows gets a row per feature, even a feature with no bins.
    """
    counts = checkpointed(production_counts(df, by, profile))
    shares = bin_shares(df, by, profile, counts)
    psi = psi_from_shares(shares, by)
    # Values are counted whether or not their feature has bins.
    groups = counts.groupBy(*by, "feature").agg(F.sum("n_values").alias("_np"))
    out = groups.join(psi, [*by, "feature"], "left")
    numeric = F.col("feature").isin(profile.numeric) if profile.numeric else F.lit(False)
    n_prod = F.coalesce("_np", F.lit(0))
    n_base = F.coalesce("n_base", F.lit(0))
    zero = numeric & ((n_prod == 0) | (n_base == 0))
    psi_value = F.when(zero, F.lit(0.0)).otherwise(F.coalesce("psi", F.lit(0.0)))
    out = out.join(profile.totals.withColumnRenamed("n_base", "_nb"), "feature", "left")
    return out.select(
        *by,
        "feature",
        psi_value.alias("psi"),
        F.coalesce("n_bins", F.lit(0)).cast("int").alias("n_bins"),
        F.coalesce("_nb", F.lit(0)).cast("bigint").alias("n_base"),
        n_prod.cast("bigint").alias("n_prod"),
        F.coalesce("n_unseen", F.lit(0)).cast("bigint").alias("n_unseen"),
    )


def psi_report(psi: DataFrame, by: list[str]) -> DataFrame:
    """Adds status and rank (psi descending, then feature) within each group."""
    w = Window.partitionBy(*by).orderBy(F.desc("psi"), F.asc("feature"))
    return psi.select(
        *by, "feature", "psi", stability_status("psi").alias("status"), F.row_number().over(w).cast("int").alias("rank")
    )


def psi_rollup(report: DataFrame, by: list[str]) -> DataFrame:
    """Largest PSI and the features past the warning and critical limits, per group."""
    crit = F.when(F.col("psi") > F.lit(CRITICAL_PSI), F.col("feature"))
    warn = F.when(F.col("psi") > F.lit(WARNING_PSI), F.col("feature"))
    return report.groupBy(*by).agg(
        F.max("psi").alias("max_psi"),
        F.sort_array(F.collect_list(crit)).alias("critical_features"),
        F.sort_array(F.collect_list(warn)).alias("alert_features"),
    )
