"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.session import broadcast_if_small, checkpointed


def _log_factorial(k: Column) -> Column:
    """ln k! by Stirling's series for (k + 8)!, less the eight extra factors; right to 1e-11."""
    x = k + F.lit(9.0)
    series = (x - 0.5) * F.log(x) - x + F.lit(0.9189385332046727) + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    for i in range(1, 9):
        series = series - F.log(k + F.lit(float(i)))
    return series


def poisson_table(rates: DataFrame, rate: str = "rate") -> DataFrame:
    """Add ``first`` and ``cdf``: P(count <= first + i) for each i that is not vanishingly rare.

    The window covers 12 standard deviations around the mean, so the cost of a
    high rate grows with its square root. ``rate`` must be at least 0.
    """
    mean = F.col(rate)
    spread = 12 * F.sqrt(mean) + 20
    first = F.greatest(F.lit(0), F.floor(mean - spread)).cast("long")
    last = F.ceil(mean + spread).cast("long")
    chance = lambda k: F.when(mean > 0, F.exp(k * F.log(mean) - mean - _log_factorial(k.cast("double")))).otherwise((k == 0).cast("double"))
    running = F.aggregate(
        F.transform(F.sequence(first, last), chance),
        F.array().cast("array<double>"),
        lambda done, p: F.concat(done, F.array(F.coalesce(F.element_at(done, F.when(F.size(done) > 0, F.lit(-1)).otherwise(F.lit(None).cast("int"))), F.lit(0.0)) + p)),
    )
    return rates.withColumn("first", first).withColumn("cdf", running)


def uniform(seed: int, *columns: Column) -> Column:
    """A number in (0, 1) fixed by the seed and the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / float(2**52)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source", temperature: float = 0.5, epoch: float = 1.0) -> DataFrame:
    """``source, rate``: how often a document of each source is to be repeated on average.

    ``weights`` (``source, weight``) gives the target shares; sources that it does
    not name get none. Without it, a source's target share is its own share to the
    power ``temperature``. The expected size of the mix is ``epoch`` times the table's.
    """
    counts = checkpointed(docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n")))
    if weights is None:
        shares = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(temperature)))
    else:
        named = weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
        shares = (counts.alias("c").join(named.alias("w"), F.col("c.source").eqNullSafe(F.col("w.source")), "left")
                  .select("c.source", "c.n", F.greatest(F.coalesce("w.weight", F.lit(0.0)), F.lit(0.0)).alias("weight")))
    total = shares.agg(F.sum("n"), F.sum("weight")).first()
    n, weight = total[0] or 0, total[1] or 0.0
    if not weight:
        return shares.select("source", F.lit(0.0).alias("rate"))
    return shares.select("source", (F.col("weight") * F.lit(epoch * n / weight) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source", temperature: float = 0.5, epoch: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat every document a Poisson number of times so that sources reach their target weights.

    Each document's count inverts the Poisson distribution at a number hashed from
    the seed and its id: the same run gives the same mix wherever rows lie, and no
    source is gathered in one place. The copies are in one global random order.

    Returns the columns of ``docs`` with ``copy`` (from 1; it replaces a column of
    that name). A null source is a source of its own; rows that share an id get
    equal counts within a source; texts play no part.
    """
    rates = checkpointed(poisson_table(source_rates(docs, weights, source_col, temperature, epoch)))
    lookup = broadcast_if_small(rates.select(F.struct("source", "first", "cdf").alias("_mix"))) 
    kept = [c for c in docs.columns if c != "copy"]
    drawn = docs.select(*[F.col(f"`{c}`") for c in kept], uniform(seed, F.col(id_col)).alias("_draw"))
    count = F.when(F.col("_draw") <= F.element_at("_mix.cdf", 1), F.col("_mix.first")).otherwise(
        F.col("_mix.first") + F.size(F.filter("_mix.cdf", lambda p: p < F.col("_draw"))))
    copies = (drawn.join(lookup, F.col(f"`{source_col}`").eqNullSafe(F.col("_mix.source")))
              .withColumn("_count", count).where("_count > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_count")))))
    return (copies.withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("copy")))
            .orderBy("_order").select(*[F.col(f"`{c}`") for c in kept], "copy"))
