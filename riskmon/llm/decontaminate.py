"""Benchmark passages in documents, found by greedy string tiling.

Runs of words that a document shares with a benchmark item are seeds. For each
seeded pair, the longest common run that is not yet marked is found by comparing
running Karp-Rabin hashes and marked, again and again. The share of the item that
the marked tiles cover decides, so passages count in whatever order they appear.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.llm.text import MIX, shingles, word_hashes, words

HITS = "array<struct<item_id:long,coverage:double,tiles:int>>"


def tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word-hash arrays: (start in item, start in doc, length), longest first."""
    powers = np.cumprod(np.full(len(doc) + len(item) + 1, MIX | np.uint64(1)))
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * powers[: len(x)])]) for x in (item, doc)]
    marked = [np.zeros(len(x) + 1, np.int64) for x in (item, doc)]
    found = []
    for size in range(min(len(item), len(doc)), least - 1, -1):
        keys, starts = [], []
        for total, used in zip(sums, marked, strict=True):
            n = len(total) - size
            busy = np.cumsum(used) - used  # marks before each position
            free = np.flatnonzero(busy[size : size + n] == busy[:n])
            starts.append(free)
            keys.append((total[size : size + n] - total[:n])[free] * powers[len(doc) + len(item) - free])
        shared = np.isin(keys[1], keys[0])
        if not shared.any():
            continue
        where = {}
        for key, at in zip(keys[0].tolist(), starts[0].tolist(), strict=True):
            where.setdefault(key, []).append(at)
        for key, at in zip(keys[1][shared].tolist(), starts[1][shared].tolist(), strict=True):
            for start in where[key]:
                if not marked[0][start : start + size].any() and not marked[1][at : at + size].any() and (item[start : start + size] == doc[at : at + size]).all():
                    marked[0][start : start + size] = marked[1][at : at + size] = 1
                    found.append((start, at, size))
                    break
    return found


class Items:
    """A bounded block of benchmark items with the seeds that lead to them."""

    def __init__(self, rows: list[tuple[int, str]], least: int):
        self.least = least
        self.items = [(i, h) for i, text in rows if len(h := word_hashes(words(text)))]
        seeds, owners, sizes, repeats = [], [], [], []
        for n, (_, hashes) in enumerate(self.items):
            s, places = np.unique(shingles(hashes, least), return_counts=True)
            seeds.append(s)
            repeats.append(places)
            owners.append(np.full(len(s), n))
            sizes.append(np.full(len(s), min(least, len(hashes))))
        self.tables = {}
        if seeds:
            seeds, owners, sizes, repeats = map(np.concatenate, (seeds, owners, sizes, repeats))
            for size in np.unique(sizes):
                order = np.argsort(seeds[sizes == size], kind="stable")
                self.tables[int(size)] = tuple(x[sizes == size][order] for x in (seeds, owners, repeats))

    def hits(self, text: str | None, threshold: float) -> list[tuple[int, float, int]]:
        """Items that a whole text covers to at least the threshold."""
        doc = word_hashes(words(text))
        counts: dict[int, int] = {}
        for size, (seeds, owners, repeats) in self.tables.items():
            if len(doc) >= size:
                own = shingles(doc, size)
                left = np.searchsorted(seeds, own)
                for seed in np.unique(own[seeds[np.minimum(left, len(seeds) - 1)] == own]):
                    same = slice(np.searchsorted(seeds, seed), np.searchsorted(seeds, seed, "right"))
                    for n, places in zip(owners[same].tolist(), repeats[same].tolist(), strict=True):
                        counts[n] = counts.get(n, 0) + places
        found = []
        for n, shared in counts.items():
            item_id, item = self.items[n]
            least = min(self.least, len(item))
            if shared * least >= threshold * len(item):  # each place of a seed covers that many words at most
                marks = tiles(item, doc, least)
                if (coverage := sum(x[2] for x in marks) / len(item)) >= threshold:
                    found.append((item_id, coverage, len(marks)))
        return sorted(found, key=lambda x: (x[0] is None, x[0] or 0, x[1]))


def _search(items: Broadcast, threshold: float) -> Callable[[pd.Series], pd.Series]:
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "coverage": c, "tiles": n} for i, c, n in items.value.hits(x, threshold)] for x in texts], dtype=object)

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: Column, threshold: float = 0.5, least: int = 5, block_rows: int = 20_000) -> DataFrame:
    """Add ``hits``: the ``item_id``, ``coverage`` and number of ``tiles`` of every item found in a text.

    ``benchmark`` has ``item_id, text``. Its items are sent to the tasks in blocks
    of about ``block_rows``, which every task holds: a benchmark is expected to take up
    far less than a worker's memory, however large ``docs`` is. An item is found if tiles of at least ``least`` words
    (or all of a shorter item) cover ``threshold`` of it. Null and empty texts and
    items match nothing; repeated items are found each. A column named ``hits`` is
    replaced; rows and other columns stay as they are.
    """
    blocks = max(1, -(-benchmark.count() // block_rows))
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items([tuple(r) for r in rows], least))

        found.append(F.pandas_udf(_search(shared, threshold), HITS)(text))
    return docs.withColumn("hits", F.concat(*found))


def contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row ``doc_id, item_id, coverage, tiles`` for every benchmark item found in a document."""
    return benchmark_hits(docs.select("doc_id", "text"), benchmark, F.col("text"), **options).select("doc_id", F.inline("hits"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark item is found, with their own columns."""
    return benchmark_hits(docs.withColumnRenamed("hits", "_own_hits"), benchmark, F.col("text"), **options).where(F.size("hits") == 0).drop("hits").withColumnRenamed("_own_hits", "hits")
