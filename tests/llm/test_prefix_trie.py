"""The conversation trie against a plain dictionary of beginnings; all chat turns are made up."""

import hashlib
import random
from collections import defaultdict

from riskmon.llm import prefix_trie, queries

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for start, ids in members.items():
        below = [s for s in members if s[: len(start)] == start]
        leaf = lambda s: not any(len(o) == len(s) + 1 and o[: len(s)] == s for o in members)
        saved = sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(start))
        rows.add((min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids), sum(len(s) == len(start) + 1 for s in below),
                  sum(map(leaf, below)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, n, longest):
    rng = random.Random(seed)
    return {i: [(rng.choice(["user", ""]), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(longest))] for i in range(n)}


def check(spark, conversations):
    rows = [(i, t, role or None, text or None, "clash") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = queries.conversation_prefixes(spark.createDataFrame(rows, TURNS).repartition(4), ids).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_trie_equals_plain_dictionary(spark):
    check(spark, made_up(1, 60, 6))


def test_pieces_and_upper_trees_add_up(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", 12)
    conversations = made_up(2, 50, 5)
    conversations |= {100 + i: [("user", "hello")] * 30 for i in range(3)} | {200: [("user", "hello")] * 35}
    check(spark, conversations)


def test_null_turns_come_first_and_tables_may_be_empty(spark):
    table = spark.createDataFrame([(1, 0, "user", "b", None), (1, None, "user", "a", None), (2, 5, "user", "a", None)], TURNS)
    found = {(r["conv_id"], r["depth"], r["n_convs"]) for r in queries.conversation_prefixes(table).collect()}
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert queries.conversation_prefixes(table.limit(0)).count() == 0


def test_centroids_sum_chains_stars_and_random_trees():
    rng = random.Random(3)
    for above in ([-1, *range(2999)], [-1] + [0] * 3000, [-1, -1] + [rng.randrange(i) for i in range(2, 3000)]):
        values = [rng.randrange(9) for _ in above]
        expected, weights = list(values), [1] * len(above)
        for node in range(len(above) - 1, 0, -1):
            if above[node] >= 0:
                expected[above[node]] += expected[node]
                weights[above[node]] += weights[node]
        assert prefix_trie.subtree_totals(above, weights, [values]) == [expected]
