"""Near copies by SimHash fingerprints that differ in few bits.

A text's fingerprint holds, for each of 64 bits, what most of its three-word runs
have there, so texts that share most runs get nearly equal fingerprints. Two
fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` blocks of
bits, so only those that share a block are compared. They are compared bit by bit but
many at a time: the sorted fingerprints are turned into 64 vertical bit planes, a
plane is matched with itself moved by some rows, and carry-save counters add up the
differences of all pairs of rows so far apart at once. Stretches where every pair is
already too far apart are left out of the remaining planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.llm.components import connected_components
from riskmon.session import broadcast_if_small, checkpointed, new_run_dir, written

BITS = 64
WORDS = 3
SEED = 42
# Fingerprints that share a block are compared in one task up to this number; larger
# groups are split by further blocks first.
GROUP = 4096


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a whole UTF-8 text as a signed 64-bit number; 0 if it has no words.

    Words end at ASCII white space and A-Z count as a-z. A text of fewer than three
    words is one run.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(len(words) - WORDS, 0)].tolist()]
    stops = (ends[min(WORDS, len(words)) - 1 :] - 1).tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 65536):
        runs = zip(starts[i : i + 65536], stops[i : i + 65536])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in runs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, print``: the fingerprint of every whole text (null: that of an empty one)."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), hashed(F.col(text_col).cast("binary")).alias("print"))


def shifted(plane: np.ndarray, rows: int) -> np.ndarray:
    """Bits moved down by ``rows`` places, so that bit i holds what was bit i + rows."""
    whole, part = divmod(rows, 64)
    out = np.zeros_like(plane)
    kept = len(plane) - whole
    if kept > 0:
        out[:kept] = plane[whole:] >> np.uint64(part)
        if part:
            out[: kept - 1] |= plane[whole + 1 :] << np.uint64(64 - part)
    return out


def packed(flags: np.ndarray) -> np.ndarray:
    """One bit per row in words of 64."""
    padded = np.zeros(-(-len(flags) // 64) * 64, bool)
    padded[: len(flags)] = flags
    return np.packbits(padded, bitorder="little").view("<u8")


def close_rows(planes: list[np.ndarray], apart: int, possible: np.ndarray, radius: int) -> np.ndarray:
    """Rows i (as bits) whose fingerprint is within ``radius`` bits of that of row i + apart.

    ``possible`` holds the rows worth comparing. Counters are kept as bits too:
    ``count[j]`` says whether a row's number of differences has bit j.
    """
    words = np.flatnonzero(possible)
    alive = possible[words]
    count = [np.zeros(len(words), np.uint64) for _ in range((radius + 1).bit_length())]
    for plane in planes:
        carry = (plane ^ shifted(plane, apart))[words] & alive
        for j, bits in enumerate(count):
            count[j], carry = bits ^ carry, bits & carry
        # A row leaves for good once its counter reaches radius + 1.
        over = ~np.uint64(0)
        for j, bits in enumerate(count):
            over = over & (bits if (radius + 1) >> j & 1 else ~bits)
        alive = alive & ~over
        left = alive != 0
        if not left.all():
            words, alive, count = words[left], alive[left], [c[left] for c in count]
            if not len(words):
                break
    out = np.zeros_like(possible)
    out[words] = alive
    return out


def links_within(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Links between the rows of each group that connect all its fingerprints within ``radius`` bits.

    Rows of a group follow each other. Of several ways to connect the same rows only
    one is returned, as pairs of fingerprints.
    """
    size = len(prints)
    new_group = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if size else np.empty(0, int)
    lengths = np.diff(np.r_[new_group, size])
    behind = np.repeat(new_group + lengths, lengths) - np.arange(size) - 1  # rows of the group after this one
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    differ = [packed(bits[:, b] != 0) for b in range(BITS) if bits[:, b].any() and not bits[:, b].all()]
    root = np.arange(size)
    links = []
    for apart in range(1, int(lengths.max(initial=0))):
        close = close_rows(differ, apart, packed(behind >= apart), radius)
        if not close.any():
            continue
        rows = np.flatnonzero(np.unpackbits(close.view(np.uint8), bitorder="little"))
        for a in rows[root[rows] != root[rows + apart]]:
            first, last = a, a + apart
            while root[first] != first:
                first = root[first]
            while root[last] != last:
                last = root[last]
            if first != last:
                root[max(first, last)] = min(first, last)
                links.append((prints[a], prints[a + apart]))
        while (root[root] != root).any():
            root = root[root]
    return np.array(links, np.int64).reshape(-1, 2)


def blocks(free: list[int], radius: int) -> list[list[int]]:
    """The free bit positions in ``radius + 1`` parts."""
    return [part.tolist() for part in np.array_split(np.array(free, int), radius + 1)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_prints(prints: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints (column ``print``) within ``radius`` bits.

    Groups that share a block are split by blocks of the bits that are still free, until
    none is large. Close fingerprints share a block each time, so no link is lost. Every
    split leaves two thirds of the free bits (for a radius of 2), so a few are enough.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pd.DataFrame({"fixed": [], "shared": [], "print": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([kept, batch.to_pandas()], ignore_index=True)
            group = (rows[["fixed", "shared"]] != rows[["fixed", "shared"]].shift()).any(axis=1).cumsum().to_numpy()
            last = group == group[-1] if len(group) else np.empty(0, bool)  # may go on in the next batch
            kept = rows[last]
            yield linked(group[~last], rows["print"].to_numpy("int64")[~last])
        yield linked(np.zeros(len(kept), int), kept["print"].to_numpy("int64"))

    def linked(group: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        found = links_within(group, values, radius)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    free_bits = {0: list(range(BITS))}
    rows = prints.select("print", F.lit(0).cast("long").alias("fixed"))
    links = None
    while True:
        split = [(signed(mask), signed(mask | sum(1 << b for b in part)), [b for b in free if b not in part])
                 for mask, free in free_bits.items() for part in blocks(free, radius)]
        free_bits = {child % (1 << 64): free for _, child, free in split}
        children = {}
        for parent, child, _ in split:
            children.setdefault(parent, []).append(child)
        choose = F.lit(None).cast("array<long>")
        for parent, masks in children.items():
            choose = F.when(F.col("fixed") == parent, F.array(*[F.lit(m).cast("long") for m in masks])).otherwise(choose)
        rows = rows.select("print", F.explode(choose).alias("fixed")).withColumn("shared", F.col("print").bitwiseAND(F.col("fixed")))
        large = checkpointed(rows.groupBy("fixed", "shared").count().where(F.col("count") > GROUP).drop("count"))
        split_on = not large.isEmpty()
        small = rows.join(broadcast_if_small(large), ["fixed", "shared"], "left_anti") if split_on else rows
        found = (small.select("fixed", "shared", "print").repartition("fixed", "shared").sortWithinPartitions("fixed", "shared", "print")
                 .mapInArrow(compare, "a long, b long"))
        links = found if links is None else links.union(found)
        if not split_on:
            return links
        rows = rows.join(broadcast_if_small(large), ["fixed", "shared"], "left_semi").select("print", "fixed")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 2) -> DataFrame:
    """The component of near copies that every document belongs to.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; a
    component is all that can be reached over links. Returns ``doc_id, fingerprint``
    (16 hex digits) and ``component_id``, the smallest id in the component.

    Null and empty texts and those without words have fingerprint zero and are linked
    like others. Repeated rows stay, in one component. Null ids are ignored as
    component ids unless there is no other. Further columns are not returned. Equal
    fingerprints count once from here on, so large groups of copies cost nothing more.
    """
    spark = docs.sparkSession
    rows = written(fingerprints(docs, id_col, text_col), new_run_dir(spark, "fingerprints"))
    first = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_prints(first, radius)).toDF("print", "root")
    known = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    components = checkpointed(known.join(smallest, "root").select("print", "component_id"))
    return rows.join(broadcast_if_small(components), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
