"""Near-duplicate documents by order min-hashing and banded alignment.

A sketch samples the two smallest occurrence-labelled runs of five words under a
hash function and keeps them in text order, so it agrees often for texts that few
edits turn into each other, and seldom for texts with the same words in another
order. Texts that share a sketch are aligned word by word within a narrow band;
pairs with at most a fifth of their words edited are linked. Connected texts form
a class. Sketches that bring much the same texts together are merged, so that a text
with a very common passage is not compared once for every sketch of that passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmon.llm.components import connected_components
from riskmon.llm.text import MIX, scrambled, shingles, word_hashes, words
from riskmon.session import broadcast_if_small, checkpointed, new_run_dir, written

# With so many sketches, texts share one with a probability of over 0.9 where a fifth of
# their words differ, and practically always where a tenth does. At most 256.
SKETCHES = 80
# So many of them are compared first; they connect most copies, which then need no more comparing.
FIRST = 12
SAMPLED = 2
SHINGLE = 5
# Texts of a group are compared in one task up to this number; more are split.
GROUP = 2048
DRAWN = 8
FOLDED = 256, 4096
MANY = 64
FEW = 16
STRIDE = 32


def sketches(text: str | None, count: int = SKETCHES) -> np.ndarray:
    """One order min-hash per hash function, whose number is in the last byte; none for a text without words."""
    return token_sketches(word_hashes(words(text)), count)


def token_sketches(tokens: np.ndarray, count: int = SKETCHES) -> np.ndarray:
    runs = shingles(tokens, SHINGLE)
    if not len(runs):
        return np.empty(0, np.int64)
    order = np.argsort(runs, kind="stable")
    sorted_runs = runs[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_runs[1:] != sorted_runs[:-1]]))
    if len(first) < len(runs):  # label repeats, so that a repeated run counts as often as it occurs
        occurrence = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
        runs = runs.copy()
        runs[order] += occurrence.astype(np.uint64) * MIX
    low = (scrambled(runs) >> np.uint64(32)).astype(np.uint32)
    factors = scrambled(np.arange(1, count + 1, dtype=np.uint64) * MIX)
    chosen = []
    for some in np.array_split(factors, 1 + count * len(runs) // 4_000_000):  # bounds memory for very long texts
        ranks = low * (some.astype(np.uint32) | np.uint32(1))[:, None] + (some >> np.uint64(32)).astype(np.uint32)[:, None]
        rows, places = np.arange(len(some)), []
        for _ in range(min(SAMPLED, len(runs))):
            places.append(ranks.argmin(1))
            ranks[rows, places[-1]] = np.iinfo(np.uint32).max
        chosen.append(np.sort(places, axis=0))
    keys = factors
    for at in np.concatenate(chosen, axis=1):
        keys = scrambled(keys * MIX ^ runs[at])
    return (keys & ~np.uint64(255) | np.arange(count, dtype=np.uint64)).view(np.int64)


def within(a: list[int], b: list[int], limit: int) -> bool:
    """Whether at most ``limit`` edits turn ``b`` into ``a``, which is no shorter.

    Aligns one word of ``b`` at a time with the band of words of ``a`` that so many
    edits can reach. The band's differences are bits of one integer (Hyyrö, 2003).
    """
    ahead = len(a) - len(b)
    if ahead > limit:
        return False
    above = (limit - ahead) // 2
    width = ahead + 2 * above + 1
    full, goal = (1 << width) - 1, above + ahead
    rises, falls = full >> above << above, 0  # from one row of the band to the next
    seen: dict[int, tuple[int, int]] = {}  # word: the column it was last moved to, its places in the band there
    for row, word in enumerate(a[:goal]):
        column, places = seen.get(word, (0, 0))
        seen[word] = 0, places | 1 << (row + above + 1)
    edits = ahead
    for column, word in enumerate(b, 1):
        if column + goal <= len(a):
            entering = a[column + goal - 1]
            then, places = seen.get(entering, (column, 0))
            seen[entering] = column, places >> (column - then) | 1 << (width - 1)
        then, places = seen.get(word, (column, 0))
        match = places >> (column - then)
        kept = ((((match & rises) + rises) ^ rises) | match | falls) & full  # no edit along the diagonal
        if not kept >> goal & 1:
            edits += 1
            if edits > limit:
                return False
        more, less = falls | full ^ (kept | rises), kept & rises
        kept >>= 1
        rises, falls = less | full ^ (kept | more), kept & more
    return True


def few_edits(a: list[int], b: list[int], limit: int) -> bool:
    """Like ``within``, by the furthest point on each diagonal; fast for a small ``limit``."""
    n, m = len(a), len(b)
    last: dict[int, int] = {}
    for edits in range(limit + 1):
        reach = {}
        for k in range(-edits, edits + 1):  # on diagonal k, a is k words ahead of b
            i = max(last.get(k, -1) + 1, last.get(k - 1, -1) + 1, last.get(k + 1, -1)) if edits else 0
            i = min(i, n, m + k)
            if i < max(0, k):
                continue
            while i < n and a[i : i + STRIDE] == b[i - k : i - k + STRIDE]:
                i = min(i + STRIDE, n)
            while i < n and i - k < m and a[i] == b[i - k]:
                i += 1
            reach[k] = i
        if reach.get(n - m, -1) >= n:
            return True
        last = reach
    return False


def similar(a: list[int], b: list[int], similarity: float, least: float = 0) -> bool:
    """Whether edits (insert, delete, replace a word) are at most 1 - similarity of the longer text; ``least`` are known to be needed."""
    if len(a) < len(b):
        a, b = b, a
    limit = int((1 - similarity) * len(a) + 1e-9)
    return (least <= FEW and few_edits(a, b, min(limit, FEW))) or (limit > FEW and within(a, b, limit))


def folded_counts(runs: list[np.ndarray], kinds: int) -> np.ndarray:
    """How often each text has words (or runs of words) of each of so many ``kinds``, by their hashes."""
    owner = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
    kind = (np.concatenate(runs) % np.uint64(kinds)).astype(np.int64)
    return np.bincount(owner * kinds + kind, minlength=len(runs) * kinds).reshape(-1, kinds).clip(max=9999).astype(np.int16)


def link_group(texts: list[str], similarity: float, roots: list | None = None, sides: list | None = None, compared: int = 0) -> list[int]:
    """For each text, the position of its cluster's first text.

    Every two texts are aligned that are not connected already, unless their length
    or their counts of words and word pairs differ by more than the edits allowed can
    change: one edit changes two counts of words and four of word pairs at most. The
    most alike come first, since they connect most of the others. Texts with equal ``roots`` are connected from the start; if there are several
    ``sides``, only texts of different ones are compared. Where many are alike, pairs that
    share one of the first ``compared`` sketches are left out: they have been aligned before.
    """
    tokens = [word_hashes(words(x)) for x in texts]
    sizes = np.array([len(x) for x in tokens])
    order = np.argsort(-sizes, kind="stable")  # longest first
    sizes, tokens = sizes[order], [tokens[i] for i in order]
    cluster = np.arange(len(texts)) if roots is None else pd.factorize(np.array(roots, object))[0][order]
    side = None if sides is None or len(set(sides)) < 2 else np.array(sides)[order]
    limits = ((1 - similarity) * sizes + 1e-9).astype(np.int64)
    ends = np.searchsorted(-sizes, limits - sizes, side="right")
    kinds = int(np.clip(2 * sizes.mean(), *FOLDED))  # longer texts need more, or unlike ones look alike
    counts = (folded_counts(tokens, FOLDED[0]), 2), (folded_counts([shingles(x, 2) for x in tokens], kinds), 4)
    earlier = None

    def partners(i: int) -> tuple[np.ndarray, np.ndarray]:
        near = np.flatnonzero(cluster[i + 1 : ends[i]] != cluster[i]) + i + 1
        if side is not None:
            near = near[side[near] != side[i]]
        if earlier is not None:
            near = near[~(earlier[near] == earlier[i]).any(1)]
        apart = near
        for held, changed in counts:
            if len(near):
                apart = np.abs(held[near] - held[i]).sum(1, dtype=np.int32)
                near, apart = near[apart <= changed * limits[i]], apart[apart <= changed * limits[i]]
        return near, apart

    if compared and len(texts) > MANY:
        some = range(0, len(texts), len(texts) // 16)
        if sum(len(partners(i)[0]) for i in some) > len(some):
            earlier = np.stack([token_sketches(x, compared) for x in tokens])
    pairs = [partners(i) for i in range(len(texts))]
    one, (other, apart) = np.repeat(np.arange(len(pairs)), [len(x[0]) for x in pairs]), map(np.concatenate, zip(*pairs, strict=True))
    closest = np.argsort(apart / np.maximum(sizes[one], 1), kind="stable")
    listed: dict[int, list[int]] = {}
    for start in range(0, len(closest), len(texts)):
        some = closest[start : start + len(texts)]
        some = some[cluster[one[some]] != cluster[other[some]]]
        for a, b, least in zip(one[some].tolist(), other[some].tolist(), (apart[some] / 4).tolist(), strict=True):
            if cluster[a] != cluster[b]:
                for x in (a, b):
                    if x not in listed:
                        listed[x] = tokens[x].tolist()
                if similar(listed[a], listed[b], similarity, least):
                    cluster[cluster == cluster[b]] = cluster[a]
    found = np.empty_like(cluster)
    found[order] = cluster
    _, first, cluster = np.unique(found, return_index=True, return_inverse=True)
    return first[cluster].tolist()


def _compared(entries: DataFrame, texts: DataFrame, similarity: float, compared: int) -> DataFrame:
    """Links ``a, b`` between the roots of texts that are found alike within a ``meeting, part``."""
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("copy", ignore_index=True)
        first = link_group(pdf["text"].tolist(), similarity, pdf["root"].tolist(), pdf["side"].tolist(), compared)
        found = pd.DataFrame({"a": pdf["root"].to_numpy()[first], "b": pdf["root"]})
        return found[found["a"] != found["b"]].drop_duplicates()

    # A set number of partitions, since adaptive execution would merge them by size, and few bytes can take long to align.
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = entries.join(texts, "copy").select("meeting", "part", "side", "copy", "root", "text").repartition(partitions, "meeting", "part").groupBy("meeting", "part")
    return written(grouped.applyInPandas(compare, "a binary, b binary"), new_run_dir(entries.sparkSession, "links"))


def _merged(roots: DataFrame, merged: DataFrame) -> DataFrame:
    """``id, root`` after the roots in ``merged`` (``id, root``) have been connected as well."""
    moved = roots.join(broadcast_if_small(merged.toDF("root", "new_root")), "root", "left").select("id", F.coalesce("new_root", "root").alias("root"))
    return checkpointed(moved.union(merged.join(broadcast_if_small(roots.select("id")), "id", "left_anti")))


def _with_roots(entries: DataFrame, roots: DataFrame) -> DataFrame:
    return entries.join(broadcast_if_small(roots.toDF("copy", "root")), "copy", "left").withColumn("root", F.coalesce("root", "copy"))


def _candidates(entries: DataFrame) -> DataFrame:
    """``meeting, copy, root``: groups of texts in which all ``entries`` (``copy, sketch, root``) that share a sketch meet.

    Sketches whose texts are all connected are left out. The others are merged where
    they have the same first text in a random order, which is the likelier the more
    texts they have in common: a text is then in few groups, however many sketches it
    shares with the same others.
    """
    own = Window.partitionBy("sketch")
    met = entries.select("copy", "root", F.min(F.xxhash64("copy")).over(own).alias("meeting"), F.min("root").over(own).alias("least"), F.max("root").over(own).alias("most"))
    return written(met.where("least != most").select("meeting", "copy", "root").distinct(), new_run_dir(entries.sparkSession, "candidates"))


def _connected(entries: DataFrame, texts: DataFrame, similarity: float, compared: int) -> DataFrame:
    """``id, root`` of the roots in ``entries`` that are connected by texts which meet.

    Groups of bounded size are compared first, each with a few texts drawn from the
    whole meeting, which connects most near copies. Where a meeting has several groups,
    every two of its texts that are still not connected are compared after that.
    Those of its largest cluster only need to meet the rest.
    """
    parts = lambda n: F.ceil(n / GROUP)
    deal = lambda n: F.pmod(F.xxhash64("copy"), n)
    sizes = checkpointed(entries.groupBy("meeting").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP))
    rows = entries.join(broadcast_if_small(sizes), "meeting", "left").withColumn("parts", F.coalesce(parts(F.col("n")), F.lit(1)))
    drawn = F.pmod(F.xxhash64("copy", "meeting"), F.col("n")) < DRAWN
    own = F.when(drawn, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(deal(F.col("parts"))))
    grouped = rows.select("meeting", "copy", "root", F.explode(own).alias("part"), F.lit(0).cast("long").alias("side"))
    roots = connected_components(_compared(grouped, texts, similarity, compared))
    if sizes.isEmpty():
        return roots

    split = entries.join(broadcast_if_small(sizes.select("meeting")), "meeting").join(broadcast_if_small(roots.toDF("root", "new_root")), "root", "left")
    split = split.select("meeting", "copy", F.coalesce("new_root", "root").alias("root"))
    split = written(split, new_run_dir(entries.sparkSession, "split"))
    clusters = (split.groupBy("meeting", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("meeting")
                .agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
                .select("meeting", F.col("main.root").alias("main"), parts(F.col("main.n")).alias("main_parts"), parts(F.col("n") - F.col("main.n")).alias("rest_parts")))
    all_parts, is_main = F.col("main_parts") + F.col("rest_parts"), F.col("root") == F.col("main")
    side = F.when(is_main, F.col("rest_parts") + deal(F.col("main_parts"))).otherwise(deal(F.col("rest_parts")))
    met = F.sequence(F.lit(0).cast("long"), F.when(is_main, F.col("rest_parts")).otherwise(all_parts) - 1)
    meeting = (split.join(broadcast_if_small(checkpointed(clusters)), "meeting").withColumn("side", side).withColumn("met", F.explode(met))
               .select("meeting", "copy", "root", "side", (F.least("side", "met") * all_parts + F.greatest("side", "met")).alias("part")))
    return _merged(roots, connected_components(_compared(meeting, texts, similarity, compared)))


def _copy(text: Column) -> Column:
    """Exact copies of a text have equal keys; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text.cast("string"), F.lit(""))))


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The rows as ``doc_id, copy`` and, for every text that is not alone, ``copy, class_id, repeats``."""
    spark = docs.sparkSession
    keys = F.pandas_udf(lambda texts: pd.Series([sketches(x) for x in texts], dtype=object), "array<long>")
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _copy(F.col("text")).alias("copy"), keys("text").alias("sketches")), new_run_dir(spark, "sketches"))
    entries = lambda numbers: rows.dropDuplicates(["copy"]).select("copy", F.explode(numbers).alias("sketch"))
    texts = docs.select(_copy(F.col("text")).alias("copy"), F.col("text").cast("string").alias("text"))

    def connected(candidates: DataFrame, compared: int) -> DataFrame:
        wanted = broadcast_if_small(checkpointed(candidates.select("copy").distinct()))
        wanted_texts = written(texts.join(wanted, "copy", "left_semi").dropDuplicates(["copy"]), new_run_dir(spark, "texts"))
        return _connected(candidates, wanted_texts, similarity, compared)

    roots = connected(_candidates(entries(F.slice("sketches", 1, FIRST)).withColumn("root", F.col("copy"))), 0)
    others = _with_roots(entries(F.slice("sketches", FIRST + 1, SKETCHES)), roots)
    roots = _merged(roots, connected(_candidates(others), FIRST)).toDF("copy", "root")

    # The class is named for its smallest id; a null id only if there is no other.
    per_id = rows.groupBy("copy", "doc_id").agg(F.count(F.lit(1)).alias("repeats"))
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "repeats")
    per_copy = checkpointed(per_id.groupBy("copy").agg(F.min(first).alias("first"), F.sum("repeats").alias("n")))
    linked = per_copy.join(broadcast_if_small(roots), "copy", "left").where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "copy"))
    linked = checkpointed(linked)
    named = broadcast_if_small(checkpointed(linked.groupBy("root").agg(F.min(F.struct("first", "copy")).alias("least"))))
    classes = linked.join(named, "root").select("copy", F.col("least.first.doc_id").alias("class_id"), F.col("least.first.repeats").alias("repeats"), F.col("least.copy").alias("kept"))
    return rows.select("doc_id", "copy"), checkpointed(classes)


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``; near and exact copies share a class.

    ``class_id`` is the smallest id in the class, so a document without copies has
    its own. Texts without words (null or empty ones among them) are copies only of
    equal texts. Very short texts are compared as wholes. Repeated rows give
    repeated results; other columns are not read.
    """
    rows, classes = duplicate_classes(docs, similarity)
    found = rows.join(broadcast_if_small(classes.withColumn("found", F.lit(True))), "copy", "left")
    return found.select("doc_id", F.when(F.col("found"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class, the one with the smallest id, with its own columns."""
    _, classes = duplicate_classes(docs, similarity)
    own = docs.columns
    found = (docs.withColumn("_copy", _copy(F.col("text")))
             .join(broadcast_if_small(classes.select(F.struct("*").alias("_class"))), F.col("_copy") == F.col("_class.copy"), "left")
             .where("_class is null or (_copy = _class.kept and doc_id <=> _class.class_id)"))
    once = found.where("_class is null or _class.repeats = 1").select(own)
    repeated = found.where("_class.repeats > 1").dropDuplicates(["_copy"]).select(own)
    return once.union(repeated)
