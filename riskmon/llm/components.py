"""Connected components of a graph given by its links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.session import broadcast_if_small, checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for every end of ``links`` (``a, b``): ids with equal roots are connected.

    Each round puts the vertices in a new random order, gives each its first
    neighbour, or itself, as parent and moves both ends of the remaining links to
    their parents. Whole neighbourhoods merge and the links shrink by a share each
    time, for stars and long chains alike. Only whether links remain reaches the
    driver.
    """
    links = checkpointed(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    steps = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        drawn = lambda v: F.struct(F.xxhash64(F.lit(len(steps)), v).alias("draw"), F.col(v).alias("id"))
        first = both.select("a", drawn("b").alias("near")).groupBy("a").agg(F.min("near").alias("near"))
        parents = broadcast_if_small(checkpointed(first.select(F.col("a").alias("id"), F.least(drawn("a"), "near")["id"].alias("parent"))))
        steps.append(parents)
        moved = (links.join(parents.toDF("a", "new_a"), "a").join(parents.toDF("b", "new_b"), "b").where("new_a != new_b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")))
        links = checkpointed(moved.distinct())
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    follow = lambda done, step: (done.join(step.toDF("root", "next"), "root", "left").select("id", F.coalesce("next", "root").alias("root")))
    return checkpointed(reduce(follow, steps[1:], steps[0].toDF("id", "root")))
