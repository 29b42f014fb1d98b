"""Filter orders against running the filters one after another on made-up rows."""

import itertools
import random
from math import factorial

from pyspark.sql import functions as F

from riskmon.llm import filter_audit

NAMES = "ABC"


def run_one_by_one(rows):
    expected = {}
    for part in {r[0] or "" for r in rows}:
        own = [r for r in rows if (r[0] or "") == part]
        removed = {n: 0 for n in NAMES}
        for order in itertools.permutations(NAMES):
            left = own
            for step, name in enumerate(order, 1):
                i = NAMES.index(name)
                out = [r for r in left if r[1][i]]
                earlier = [r for r in own if r not in left]
                left = [r for r in left if not r[1][i]]
                removed[name] += len(out)
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(bool(r[1][i]) for r in earlier),
                    sum([bool(f) for f in r[1]] == [j == i for j in range(3)] for r in own), sum(bool(r[2]) for r in out), name]
        for key in [k for k in expected if k[0] == part]:
            expected[key][-1] = removed[expected[key][-1]]
    return {k: tuple(v) for k, v in expected.items()}


def test_orders_equal_running_the_filters(spark):
    rng = random.Random(5)
    # The number makes rows distinct, so that list membership above tells them apart.
    rows = [(rng.choice(["x", "y", None, ""]), [rng.choice([True, False, None]) for _ in NAMES], rng.choice([1, 0, None]), i) for i in range(300)]
    table = spark.createDataFrame(rows, "source string, f array<boolean>, good int, kept long")
    found = filter_audit.audit_filters(
        table, {n: F.col("f")[i] for i, n in enumerate(NAMES)}, F.col("source"), {"good_lost": F.col("good") == 1})
    found = found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == run_one_by_one(rows)
    assert len(found) == 3 * factorial(3) * 3
    assert filter_audit.audit_filters(table.limit(0), {"A": F.col("f")[0]}, F.col("source")).count() == 0


def test_repeats_are_marked_across_ties_and_odd_rows(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (2, "b"), (1, "b"), (None, "a"), (4, None), (5, ""), (6, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string")).withColumn("repeated", F.lit("clash"))
    found = filter_audit.repeated_texts(filter_audit.text_checks(docs))
    marked = sorted((r["doc_id"] or 0, r["chars"], r["repeated"]) for r in found.collect())
    assert marked == [(0, 1, False), (1, 1, False), (1, 1, False), (1, 1, False), (2, 1, True), (3, 1, True), (4, 0, False), (5, 0, True), (6, 1, False)]


def test_text_counts(spark):
    text = "  Ab c Ab\tD\n\x0bD # É " + "x " * 100_000
    row = filter_audit.text_checks(spark.createDataFrame([(1, "s", text)], "doc_id long, source string, text string")).first()
    words = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\x0b", " ").split(" ") if w]
    assert (row["words"], row["distinct_words"], row["chars"]) == (len(words), len(set(words)), len(text))
    assert (row["capitals"], row["has_symbol"]) == (4, True)
