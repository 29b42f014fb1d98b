"""Text quality by nearest-neighbour voting in a latent semantic space.

Texts become weighted counts of hashed byte trigrams and repeated words, projected on the leading
singular vectors of a labelled sample. The sample's vectors are broadcast; every
document is compared with all of them in blocks, and its nearest neighbours
vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
PIECE = 1 << 20
BLOCK = 256


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed byte trigrams of a whole text, and the bytes of words that repeat the one before."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    total = np.zeros(BUCKETS + 1, np.int64)
    for at in range(0, len(raw) - 2, PIECE):
        part = raw[at : at + PIECE + 2].astype(np.uint32)
        code = (part[:-2] * np.uint32(65599) + part[1:-1]) * np.uint32(65599) + part[2:]
        total[:-1] += np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    tokens = (text or "").split()
    total[-1] = sum(len(a) + 1 for a, b in zip(tokens, tokens[1:], strict=False) if a == b)
    return total


@dataclass
class NeighbourModel:
    idf: np.ndarray
    axes: np.ndarray  # bucket x dimension
    vectors: np.ndarray  # labelled rows, unit length
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        found = weigh(counts, self.idf) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good neighbours; the sample's share for texts without terms."""
        cosine = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 4
        total = weight.sum(1)
        vote = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-12)
        return np.clip(np.where((total > 0) & (counts.sum(1) > 0), vote, self.labels.mean()), 0, 1)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Square roots of shares times inverse document frequency, at unit length."""
    x = np.sqrt(counts.astype(np.float32)) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 3000, dimensions: int = 48, neighbours: int = 15, seed: int = 3) -> NeighbourModel:
    """Fit to the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``) marks 0 or 1.

    Uses about ``rows`` labels, half of each value as far as there are such rows.
    Null labels are left out. Raises ValueError without labelled text.
    """
    labels = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    sizes = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        raise ValueError("no labelled text to learn quality from")
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows / len(sizes) / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1e6
    chosen = labels.where(draw < share[F.col("label")])  # about ``rows`` ids, whatever the table's size

    def count(batches):
        for batch in batches:
            found = [term_counts(x).astype("<f4").tobytes() for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], ["label", "counts"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(count, "label int, counts binary").toArrow()
    found = sorted(zip(sample["label"].to_pylist(), sample["counts"].to_pylist(), strict=True))
    if not found:
        raise ValueError("no labelled text to learn quality from")
    counts = np.array([np.frombuffer(x[1], "<f4") for x in found])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    x = weigh(counts, idf)
    values, axes = np.linalg.eigh(x.T @ x)
    model = NeighbourModel(idf, np.ascontiguousarray(axes[:, ::-1][:, :dimensions], np.float32), np.empty(0), np.array([x[0] for x in found], np.float32), neighbours)
    model.vectors = model.project(counts).astype(np.float32)
    return model


def quality_score(docs: DataFrame, model: NeighbourModel, text: Column) -> Column:
    """The score of a whole text as a column expression, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts.iloc[i : i + BLOCK] for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([shared.value.score(np.array([term_counts(x) for x in b])) for b in blocks]) if blocks else [], dtype="float64")

    return F.pandas_udf(score, "double")(text)


def score_quality(docs: DataFrame, model: NeighbourModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; 1 means good.

    Texts are read whole. A null or empty text gets the share of good rows in the
    sample. Repeated rows give repeated results; other columns are not read.
    """
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), quality_score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: NeighbourModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with their own columns."""
    return docs.where(quality_score(docs, model, F.col("text")) >= threshold)
