"""Fingerprints and their links against plain versions, on made-up texts and numbers."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from riskmon.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if smallest[j] < smallest[i] and (a ^ b).bit_count() <= radius:
                    smallest[i] = smallest[j]
                    changed = True
    return smallest


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \n", "One", "one", "Two words", "É É é", "x\x1cy z\x85 w", " ".join(base) * 60]
    for _ in range(120):
        words = list(base) if rng.random() < 0.7 else [f"w{rng.randrange(900)}" for _ in range(40)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "New"
        texts.append(" ".join(words))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, print string").repartition(5)
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_copies(table).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: p for i, (p, _) in found.items()} == prints
    assert {i: c for i, (_, c) in found.items()} == plain_components(prints, 2)
    assert len({c for _, c in found.values()}) > 10
    assert simhash.near_copies(table.limit(0)).count() == 0


def test_repeated_rows_and_null_ids(spark):
    table = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a b"), (None, "other")], "doc_id long, text string")
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_copies(table).collect()]
    assert sorted(found, key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]


def test_bit_planes_find_all_close_rows():
    rng = np.random.default_rng(4)
    for radius in (0, 1, 2, 3):
        prints = rng.integers(0, 2**9, 300).astype("int64") << 40
        prints[::7] = -1 - prints[::7]
        groups = np.sort(rng.integers(0, 6, 300))
        links = simhash.links_within(groups, prints, radius)
        assert all(((int(a) ^ int(b)) % 2**64).bit_count() <= radius for a, b in links)
        for g in range(6):
            own = [int(p) % 2**64 for p in prints[groups == g]]
            root = {p: p for p in own}

            def top(p):
                while root[p] != p:
                    p = root[p]
                return p

            for a, b in links:
                a, b = int(a) % 2**64, int(b) % 2**64
                if a in root and b in root:
                    root[top(a)] = top(b)
            assert all(top(a) == top(b) for a in own for b in own if (a ^ b).bit_count() <= radius)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 20)
    rng = random.Random(6)
    prints = {i: rng.getrandbits(11) << 30 | 5 for i in range(250)}
    table = spark.createDataFrame([(p,) for p in set(prints.values())], "print long")
    links = [(r["a"], r["b"]) for r in simhash.close_prints(table, 1).collect()]
    assert all((a ^ b).bit_count() <= 1 for a, b in links)
    ids = {p: i for i, p in reversed(prints.items())}
    roots = {p: p for p in ids}

    def top(p):
        while roots[p] != p:
            p = roots[p]
        return p

    for a, b in links:
        roots[top(a)] = top(b)
    expected = plain_components({i: p for p, i in ids.items()}, 1)
    assert len({top(p) for p in ids}) == len(set(expected.values()))
