"""Word alignment of near copies against plain edit distance."""

import random

from riskmon.llm.near_duplicates import link_group, similar


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.randrange(2)] = [rng.randrange(50)] * rng.randrange(2)
    return words


def test_similar_agrees_with_edit_distance():
    rng = random.Random(3)
    found = set()
    for _ in range(600):
        a = [rng.randrange(rng.choice([2, 50, 9999])) for _ in range(rng.randrange(200))]
        b = edited(a, rng.randrange(len(a) // 2 + 2), rng)
        expected = edit_distance(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9)
        found.add(expected)
        assert similar(a, b, 0.8) == similar(b, a, 0.8) == expected
    assert found == {True, False}


def test_clusters_join_every_similar_pair():
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 60))]
        texts += [base] + [[f"w{x}" if isinstance(x, int) else x for x in edited(base, rng.randrange(16), rng)] for _ in range(4)]
    first = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if edit_distance(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9):
                first = [min(first[i], first[j]) if x in (first[i], first[j]) else x for x in first]
    assert link_group([" ".join(x) for x in texts], 0.8) == first
