"""Stupid-backoff language-model scores of documents against the rest of the corpus.

Documents are dealt into blocks of bounded size. Each block sends its distinct
n-grams to count tables partitioned by hash, which join them to the counts of the
whole corpus and send the totals back. The block then scores every word by the
longest n-gram ending in it that other documents hold, and sums up per document.
Only distinct n-grams of a block travel, so a frequent one is a single row there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmon.llm.text import shingles, word_hashes, words

BACKOFF = 0.4
BLOCK_CHARS = 6_000_000
COUNTS = "block long, size int, part long, grams binary, counts binary"


def packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed byte by byte: what small ones leave empty costs nothing."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def packed_grams(grams: np.ndarray) -> bytes:
    """Sorted hashes as their differences."""
    return packed(np.diff(grams, prepend=np.uint64(0)).view(np.int64))


def unpacked_grams(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data).view(np.uint64))


def packed_texts(texts: pd.Series) -> pd.Series:
    """Whole texts, compressed one by one: they take two thirds of the room in shuffle files."""
    return texts.map(lambda x: None if x is None else zstandard.compress(x.encode(), 3))


def unpacked_texts(texts: pd.Series) -> list[str | None]:
    return [None if x is None else zstandard.decompress(x).decode() for x in texts]


def block_grams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], dict[int, tuple[np.ndarray, ...]]]:
    """Word hashes per text; for each n-gram size, the distinct n-grams, each occurrence's position among them, and counts."""
    hashes = [word_hashes(words(x)) for x in texts]
    found = {}
    for size in range(1, order + 1):
        runs = [shingles(x, size) for x in hashes if len(x) >= size]
        found[size] = np.unique(np.concatenate(runs) if runs else np.empty(0, np.uint64), return_inverse=True, return_counts=True)
    return hashes, found


def _edges(parts: int) -> np.ndarray:
    """Where the range of hashes is cut into equal parts."""
    return np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)


def ask(pdf: pd.DataFrame, order: int, parts: int) -> pd.DataFrame:
    """One row for each part of the count tables that holds n-grams of this block."""
    block, rows = int(pdf["block"].iloc[0]), []
    for size, (grams, _, counts) in block_grams(unpacked_texts(pdf["text"]), order)[1].items():
        cuts = [0, *np.searchsorted(grams, _edges(parts)), len(grams)]
        rows += [(block, size, part, packed_grams(grams[a:b]), packed(counts[a:b])) for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pd.DataFrame(rows, columns=["block", "size", "part", "grams", "counts"])


def answer(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replace each block's own counts in one part of a table by those of the whole corpus."""
    grams = [unpacked_grams(x) for x in pdf["grams"]]
    _, where = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(where, np.concatenate([unpacked(x) for x in pdf["counts"]])).astype(np.int64)[where]
    ends = np.cumsum([len(x) for x in grams])
    return pdf.assign(grams=b"", counts=[packed(x) for x in np.split(totals, ends[:-1])])


def score_block(pdf: pd.DataFrame, replies: pd.DataFrame, order: int, total: int) -> pd.DataFrame:
    """The sum of log10 scores of every text of a block."""
    hashes, found = block_grams(unpacked_texts(pdf["text"]), order)
    corpus = {}
    for size, own in replies.sort_values("part").groupby("size"):
        corpus[size] = np.concatenate([unpacked(x) for x in own["counts"]])
    at, sums = dict.fromkeys(found, 0), []
    for text in hashes:
        n, elsewhere = len(text), {}
        for size, (_, where, _) in found.items():
            if n >= size:
                index = where[at[size] : at[size] + n - size + 1]
                at[size] += n - size + 1
                _, same, own = np.unique(index, return_inverse=True, return_counts=True)
                elsewhere[size] = corpus[size][index] - own[same]
        score = np.full(n, BACKOFF**order / total if total else 0.0)
        for size, counts in elsewhere.items():  # longer n-grams replace shorter ones
            context = elsewhere[size - 1][: len(counts)] if size > 1 else np.full(len(counts), total)
            seen = counts > 0
            score[size - 1 :][seen] = BACKOFF ** (order - size) * counts[seen] / context[seen]
        sums.append(float(np.log10(score).sum()))
    n = [len(x) for x in hashes]
    return pd.DataFrame({"doc_id": pdf["doc_id"], "words": n, "log10_sum": sums, "score": [s / k if k else None for s, k in zip(sums, n, strict=True)]})


def score_documents(docs: DataFrame, order: int = 2, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, words, log10_sum, score`` of every row of ``docs``.

    A word's score is count(n-gram) / count(its first n - 1 words), both taken over
    all other rows, for the longest n-gram up to ``order`` that occurs there; each
    step to a shorter one costs a factor of 0.4. A single word's count is divided by
    the number of words in the corpus; a word found nowhere else scores
    0.4 ** order over that number. ``score`` is the mean log10 per word, null for
    texts without words (null and empty ones among them). Repeated rows count as
    documents of their own; other columns are not read.
    """
    count = F.pandas_udf(lambda texts: texts.map(lambda x: len(words(x))).astype("int64"), "long")
    size = docs.agg(F.sum(F.length("text").cast("long")), F.sum(count("text"))).first()
    chars, total = size[0] or 0, size[1] or 0
    blocks = max(1, -(-chars // block_chars))
    pack = F.pandas_udf(packed_texts, "binary")
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), pack("text").alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    # Both steps group the same columns, so that Spark shuffles the texts once.
    asked = dealt.groupBy("block").applyInPandas(lambda pdf: ask(pdf, order, blocks), COUNTS)
    replies = asked.groupBy("size", "part").applyInPandas(answer, COUNTS).select("block", "size", "part", "counts")
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(
        lambda pdf, found: score_block(pdf, found, order, total), "doc_id long, words long, log10_sum double, score double")
