"""What each document filter removes, in every order in which the filters can run.

A document is reduced to the set of filters that it fails. The sets of filters
already applied form a lattice, and applying one more filter is an edge of it. What
an edge removes depends only on its ends, so a few edges answer for all orders:
counting the orders that reach an edge and those that lead on from it weights its
removals for the Shapley value, and the steps of a single order are the edges on its
way. Documents are read once; all else works on one row per part and set of failures.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.session import checkpointed, new_run_dir, written

MAX_FILTERS = 7


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_hash: str = "text_hash") -> DataFrame:
    """Add ``repeated``: whether a row with a smaller id has the same ``text_hash``.

    Rows without an id neither repeat others nor are repeated. The first id of each
    text is joined back by that id, so a text that makes up much of the table never
    meets in one task. ``docs`` is read twice.
    """
    first = docs.groupBy(text_hash).agg(F.min(id_col).alias(id_col)).where(F.col(id_col).isNotNull())
    first = first.withColumn("_first", F.lit(True))
    joined = docs.drop("repeated").join(first, [id_col, text_hash], "left")
    return joined.withColumn("repeated", F.col(id_col).isNotNull() & F.col("_first").isNull()).drop("_first")


def orders_through(filters: int) -> tuple[list[int], list[int]]:
    """For every set of applied filters (as bits): how many orders reach it, and how many lead on from it."""
    whole = 2**filters - 1
    reaching, leaving = [0] * (whole + 1), [0] * (whole + 1)
    reaching[0] = leaving[whole] = 1
    for state in range(whole + 1):
        for bit in (2**i for i in range(filters)):
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in range(whole, -1, -1):
        for bit in (2**i for i in range(filters)):
            if state & bit:
                leaving[state ^ bit] += leaving[state]
    return reaching, leaving


def lattice_edges(cells: DataFrame, filters: int, losses: list[str]) -> DataFrame:
    """What each filter does after each set of others, per part.

    ``cells`` has ``part, fails, n`` and a count for each of ``losses``. Returns
    ``part, state, bit, orders, kept, removed, redundant, unique_fails`` and, for each
    loss, how much of it the filter removes at that point.
    """
    reaching, leaving = orders_through(filters)
    pick = lambda counts, state: F.element_at(F.array(*[F.lit(c).cast("long") for c in counts]), (state + 1).cast("int"))
    edges = (cells.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(2**filters - 1))))
             .withColumn("bit", F.explode(F.array(*[F.lit(2**i) for i in range(filters)])))
             .where(F.col("state").bitwiseAND(F.col("bit")) == 0))
    fails, state, bit = F.col("fails"), F.col("state"), F.col("bit")
    caught, gone = fails.bitwiseAND(bit) != 0, fails.bitwiseAND(state) != 0
    total = lambda when, what="n": F.sum(F.when(when, F.col(what)).otherwise(0)).cast("long")
    summed = edges.groupBy("part", "state", "bit").agg(
        total(~caught & ~gone).alias("kept"), total(caught & ~gone).alias("removed"), total(caught & gone).alias("redundant"),
        total(fails == bit).alias("unique_fails"), *[total(caught & ~gone, loss).alias(loss) for loss in losses])
    return summed.withColumn("orders", pick(reaching, state) * pick(leaving, state.bitwiseOR(bit)))


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, losses: dict[str, Column] | None = None) -> DataFrame:
    """Report every filter at every step of every order, for each part of the documents.

    ``failures`` gives each filter's one-letter name and failure condition, ``part``
    the part that a document belongs to, ``losses`` conditions whose documents are
    counted where they are removed. A condition that is null is not met; a null part
    is the part ''. Rows count as they come, repeated ones too. An empty table has no
    parts and gives no rows. Up to seven filters, since all orders are listed.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails``, a
    count for each loss, and ``shapley``: the filter's removals summed over all orders.
    """
    losses = losses or {}
    names = list(failures)
    if not 1 <= len(names) <= MAX_FILTERS or any(len(n) != 1 for n in names):
        raise ValueError(f"between 1 and {MAX_FILTERS} filters with one-letter names are needed")
    met = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    fails = sum((met(c) * 2**i for i, c in enumerate(failures.values())), F.lit(0))
    rows = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), fails.alias("fails"), *[met(c).alias(n) for n, c in losses.items()])
    cells = rows.groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in losses])
    edges = checkpointed(lattice_edges(cells, len(names), list(losses)))
    shapley = edges.groupBy("part", "bit").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    steps = [("".join(names[i] for i in order), step + 1, sum(2**i for i in order[:step]), 2 ** order[step])
             for order in permutations(range(len(names))) for step in range(len(names))]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return (edges.join(shapley, ["part", "bit"]).join(F.broadcast(steps), ["state", "bit"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"))


def text_checks(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` with the counts that text filters need, written once so that texts are read once.

    Words are runs of anything but ASCII white space and keep their case. Null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    checks = docs.select("doc_id", "source", text.alias("_text"), words.alias("_words")).select(
        "doc_id", "source",
        F.size("_words").alias("words"), F.size(F.array_distinct("_words")).alias("distinct_words"),
        F.length("_text").alias("chars"), F.length(F.regexp_replace("_text", "[^A-Z]+", "")).alias("capitals"),
        F.col("_text").rlike("[#$%&*|]").alias("has_symbol"), F.unhex(F.sha2("_text", 256)).alias("text_hash"))
    return written(checks, new_run_dir(docs.sparkSession, "text_checks"))
