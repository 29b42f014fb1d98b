"""The trie of conversations that begin alike, and what each shared beginning saves.

A node is a distinct sequence of first turns, named by a hash that grows turn by turn.
Sums over subtrees use centroid decomposition: a tree is split where the heaviest part
left is at most half, the parts are summed on their own, and a split-off part's total is
added along the path from there to the top. No node is visited more than a few times,
in long chains and wide trees alike.

Trees of any size are cut into pieces that fit a task. A node's weight, the number of
turns at or below it, comes from plain counts. Subtrees up to a weight limit are summed in
one task each, their totals move to the nodes above, and the much smaller upper tree is
treated in the same way.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmon.session import broadcast_if_small, checkpointed, new_run_dir, written

# Subtrees with up to this many turns (those of all their conversations) are summed in one task.
PIECE_TURNS = 20_000


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, node, parent, chars, below``: one row for every conversation and depth.

    Turns are numbered by ``turn`` (null first; ties by role, then by a hash of the
    text). Null roles and texts count as empty, repeated rows as further turns. Depth 0
    is the root, where every conversation starts, those of ``conversations`` without
    turns too. ``below`` is the number of the conversation's rows from that depth on,
    and ``chars`` the length of the depth's own text. Node names add up two hashes of
    each position and turn, so they need no more than a running sum, and texts are not
    shuffled. The rows are written once and read back.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), text).alias(f"turn{seed}") for seed in (1, 2)]
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "turn1", "turn2")
    numbered = (turns.select("conv_id", "turn", "role", F.length(text).alias("chars"), *hashes)
                .select("conv_id", F.row_number().over(in_order).alias("depth"), "chars", "turn1", "turn2"))
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    nothing = F.lit(0).cast("long")
    root = known.distinct().select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("chars"), nothing.alias("turn1"), nothing.alias("turn2"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    placed = lambda seed: F.sum(F.xxhash64("depth", f"turn{seed}").cast("decimal(20,0)")).over(so_far)
    named = numbered.union(root).withColumn("node", F.unhex(F.md5(F.concat_ws(":", "depth", placed(1), placed(2)))))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    paths = named.select("conv_id", "depth", "node", F.lag("node").over(so_far).alias("parent"), "chars", F.row_number().over(onward).alias("below"))
    return written(paths, new_run_dir(turns.sparkSession, "conversation_paths"))


def subtree_totals(above: list[int], weights: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each node of a forest, the sums of several values over its subtree.

    ``above`` has every node's parent as a position, -1 for tops. ``weights`` are sums
    of positive numbers over the subtrees; they find the centroids.
    """
    children = defaultdict(list)
    for node, parent in enumerate(above):
        children[parent].append(node)
    left, totals = list(weights), [list(v) for v in values]
    split_off = set()
    parts = [(top, None, []) for top in children[-1]]
    while parts:
        top, centroid, below = parts.pop()
        if centroid is None:
            centroid, heavy = top, top
            while heavy is not None:
                centroid = heavy
                heavy = next((c for c in children[centroid] if 2 * left[c] > left[top] and c not in split_off), None)
            below = [c for c in children[centroid] if c not in split_off]
            split_off.add(centroid)
            parts.append((top, centroid, below))  # comes up again when the parts are summed
            parts += [(part, None, []) for part in below]
            if centroid != top:
                gone, node = left[centroid], centroid
                while node != top:
                    node = above[node]
                    left[node] -= gone
                parts.append((top, None, []))
            continue
        for total in totals:
            total[centroid] += sum(total[part] for part in below)
            node = centroid
            while node != top:
                node = above[node]
                total[node] += total[centroid]
    return totals


def sum_pieces(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sum whole pieces (rows that share ``top``), which follow each other, over their subtrees."""
    kept = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
        if not len(rows):
            continue
        last = rows["top"] == rows["top"].iloc[-1]  # may go on in the next batch
        kept = rows[last]
        yield summed(rows[~last], names)
    if kept is not None:
        yield summed(kept, names)


def summed(rows: pd.DataFrame, names: list[str]) -> pa.RecordBatch:
    position = {node: i for i, node in enumerate(rows["node"])}
    above = [position.get(parent, -1) for parent in rows["parent"]]
    totals = subtree_totals(above, rows["weight"].tolist(), [rows[n].tolist() for n in names])
    arrays = [pa.array(rows["node"], pa.binary()), pa.array(rows["parent"], pa.binary()), pa.array([a < 0 for a in above], pa.bool_())]
    return pa.RecordBatch.from_arrays([*arrays, *[pa.array(t, pa.int64()) for t in totals]], names=["node", "parent", "is_top", *names])


def subtree_sums(paths: DataFrame, nodes: DataFrame, names: list[str]) -> DataFrame:
    """``node`` and the sums of its subtree's values, for every row of ``nodes`` (``node, parent, *names``).

    Each pass sums the subtrees of up to ``PIECE_TURNS`` turns and adds their totals to
    the nodes above. What is left is the part of the trie that many conversations share;
    one conversation for each of its leaves describes it in the next pass.
    """
    found = None
    schema = "node binary, parent binary, is_top boolean, " + ", ".join(f"{n} long" for n in names)
    while True:
        weights = checkpointed(paths.groupBy("node").agg(F.sum("below").alias("weight"), F.min("conv_id").alias("conv_id")))
        heavy = broadcast_if_small(checkpointed(weights.where(F.col("weight") > PIECE_TURNS).select("node")))
        first = paths.join(heavy, "node", "left_anti").groupBy("conv_id").agg(F.min("depth").alias("depth"))
        tops = paths.join(first, ["conv_id", "depth"]).select("conv_id", F.col("node").alias("top"))
        light = weights.where(F.col("weight") <= PIECE_TURNS).join(tops, "conv_id").join(nodes, "node")
        sums = checkpointed(light.select("top", "node", "parent", "weight", *names).repartition("top").sortWithinPartitions("top")
                            .mapInArrow(lambda batches: sum_pieces(batches, names), schema))
        found = sums.select("node", *names) if found is None else found.union(sums.select("node", *names))
        if heavy.isEmpty():
            return found
        moved = sums.where("is_top").groupBy(F.col("parent").alias("node")).agg(*[F.sum(n).alias(f"_{n}") for n in names])
        nodes = checkpointed(nodes.join(heavy, "node", "left_semi").join(moved, "node", "left").select(
            "node", "parent", *[(F.col(n) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in names]))
        leaves = weights.join(heavy, "node", "left_semi").join(nodes.select(F.col("parent").alias("node")), "node", "left_anti")
        upper = paths.join(heavy, "node", "left_semi").join(broadcast_if_small(leaves.select("conv_id").distinct()), "conv_id", "left_semi")
        onward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
        paths = checkpointed(upper.withColumn("below", F.row_number().over(onward)))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie's nodes, given the rows of :func:`conversation_paths`.

    Returns ``node, parent, depth``; ``conv_id``, the smallest conversation that starts
    so, and ``parent_conv_id``, that of the parent; ``n_convs``, how many start so;
    ``n_children``; ``n_leaves``, the childless nodes of the subtree; and
    ``saved_chars``: what the subtree saves if each shared text is stored once. A node
    without children is its own leaf. No conversations give no nodes.
    """
    spark = paths.sparkSession
    nodes = paths.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    nodes = written(nodes, new_run_dir(spark, "trie_nodes"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpointed(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_sums(paths, own, ["n_leaves", "saved_chars"]), "node").join(broadcast_if_small(parents), "parent", "left")
            .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"))


def ending_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids of all conversations that end at a node, in ascending order.

    The ids are joined by commas and hashed as they stream by, so a node where very many
    conversations end needs no memory for them. Nodes where none ends have no row.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for current, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if current != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = current, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])

    ends = paths.where("below = 1").select("node", "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digests, "node binary, ends_sha256 string")
