"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax turns it into a language. Both are trained by stochastic gradient
descent on a bounded, stratified sample. A held-back part of the sample sets the
temperature of the softmax and the score below which a prediction is rejected.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# \w also takes in numbers that are no digits, such as fractions and Roman numerals.
NUMBERS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
NOT_LETTERS = re.compile(r"[\W\d_]+")
SIZES = (2, 3, 4)
BUCKETS = 1 << 15
PIECE = 1 << 20


def letters(text: str | None) -> str:
    """The lower-cased letters of a whole text, with one space for whatever stands between them."""
    lower = (text or "").lower()
    if not lower.isascii():  # a pattern with all these numbers would compare every letter with each of them
        for number in NUMBERS.intersection(lower):
            lower = lower.replace(number, " ")
    return NOT_LETTERS.sub(" ", lower).strip()


def subwords(text: str | None):
    """Yield arrays of bucket numbers of all n-grams of the letters of a whole text."""
    clean = letters(text)
    raw = np.frombuffer(f" {clean} ".encode("utf-8", "replace"), np.uint8) if clean else np.empty(0, np.uint8)
    for at in range(0, len(raw), PIECE):
        part = raw[at : at + PIECE + SIZES[-1] - 1].astype(np.uint32)
        for n in SIZES:
            starts = min(PIECE, len(part) - n + 1)
            if starts > 0:
                code = part[:starts].copy()
                for i in range(1, n):
                    code = code * np.uint32(16777619) + part[i : starts + i]
                yield (code * np.uint32(2654435761)) >> np.uint32(17)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # bucket x language: embedding times output weights
    bias: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0

    def logits(self, text: str | None) -> np.ndarray | None:
        """Scores before the softmax; None for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for ids in subwords(text):
            total += np.bincount(ids, minlength=BUCKETS) @ self.table if len(ids) > BUCKETS else self.table[ids].sum(0)
            n += len(ids)
        return total / n + self.bias if n else None

    def predict(self, text: str | None) -> tuple[str, float]:
        logits = self.logits(text)
        if logits is None:
            return "und", 0.0
        p = softmax(logits / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def training_sample(labelled: DataFrame, rows: int, seed: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``rows`` labelled texts, spread evenly over the languages, as n-gram counts.

    Tasks turn texts into counts of at most 32,768 buckets, so a very long text
    costs the driver no more than that.
    """
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / len(counts) / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1_000_000)) / 1e6

    def count(batches):
        for batch in batches:
            out = [[], [], []]
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                total = sum((np.bincount(x, minlength=BUCKETS) for x in subwords(text)), np.zeros(BUCKETS, np.int64))
                if ids := np.flatnonzero(total).tolist():
                    for kept, x in zip(out, (lang, ids, total[ids].astype(np.float32)), strict=True):
                        kept.append(x)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.list_(pa.int32())), pa.array(out[2], pa.list_(pa.float32()))], ["lang", "ids", "counts"])

    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text").mapInArrow(count, "lang string, ids array<int>, counts array<float>").toArrow()
    return [(a, np.asarray(b.values), np.asarray(c.values)) for a, b, c in zip(sample["lang"].to_pylist(), sample["ids"], sample["counts"], strict=True)]


def train(labelled: DataFrame, rows: int = 2000, dimensions: int = 16, epochs: int = 6, rate: float = 2.0, target: float = 0.99, seed: int = 5) -> LanguageModel:
    """Fit a model to ``labelled`` (``doc_id, text, lang``; null languages are left out).

    ``rows`` bounds the sample. ``target`` is the share of accepted held-back
    predictions that must be right. Raises ValueError if there is nothing to learn.
    """
    sample = training_sample(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"), rows, seed)
    if not sample:
        raise ValueError("no labelled text to learn languages from")
    sample.sort(key=lambda x: (x[0], len(x[1]), x[1].tobytes(), x[2].tobytes()))
    languages = sorted({x[0] for x in sample})
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embed = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    out, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    data = [(languages.index(lang), ids, (n / n.sum())[:, None]) for lang, ids, n in sample]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            label, ids, share = data[i]
            hidden = (embed[ids] * share).sum(0)
            error = softmax(hidden @ out + bias)
            error[label] -= 1
            back = out @ error
            out -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            # Shares are tiny, so each n-gram moves in proportion to its weight within the text.
            embed[ids] -= step * (share / share.max()) * back
    model = LanguageModel(languages, (embed @ out).astype(np.float32), bias)
    calibrate(model, [data[i] for i in (held if len(held) else used)], target)
    return model


def calibrate(model: LanguageModel, held: list, target: float) -> None:
    """Set the temperature at which the mean score equals the accuracy, and the lowest score to accept.

    Both come from held-back texts. One error more than was seen is assumed, so
    that a small flawless sample does not make every score 1.
    """
    logits = np.array([(model.table[ids] * share).sum(0) + model.bias for _, ids, share in held])
    labels = np.array([x[0] for x in held])
    accuracy = ((logits.argmax(1) == labels).sum() + 1) / (len(labels) + 2)
    gap = lambda t: abs(softmax(logits / t).max(1).mean() - accuracy)
    model.temperature = float(min(np.geomspace(0.02, 50, 120), key=gap))
    p = softmax(logits / model.temperature)
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum((p.argmax(1) == labels)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= target)
    model.accept = float(p.max(1)[order[good[-1]]]) if len(good) else 1.0


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``.

    A text that is null, empty or without letters is ``und`` with score 0 and is
    not accepted. Long texts are read whole. Repeated rows give repeated results;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        m = shared.value
        for batch in batches:
            found = [m.predict(x) for x in batch["text"].to_pylist()]
            scores = np.array([x[1] for x in found], np.float64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x[0] for x in found], pa.string()), pa.array(scores), pa.array((scores >= m.accept) & (scores > 0))], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
