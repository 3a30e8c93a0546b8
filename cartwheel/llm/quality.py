"""Text quality by a small convolutional network over bytes.

Learned filters, a few bytes wide, slide over every byte of a document; the
strongest answer of each filter anywhere in the document goes into one
probability.  Long documents are read in overlapping chunks, so every window is
seen and memory stays bounded.  A byte's symbol also says whether the four bytes
from it on occurred a few bytes earlier, which lets a filter see stuttering text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_slices
from cartwheel.llm.training import first_by_hash, sample_texts

WIDTH, FILTERS, REACH, CHUNK = 8, 16, 20, 1 << 16
PAD = 512  # the symbol after the end of a text


@dataclass
class Network:
    """Filter weights by position in the window and symbol, then the output layer."""

    filters: np.ndarray  # WIDTH x (PAD + 1) x FILTERS
    bias: np.ndarray
    out: np.ndarray
    base: float


def symbols(text: np.ndarray) -> np.ndarray:
    """The symbols of one text: byte value, plus 256 where its four bytes repeat
    ones that began 3 to REACH bytes earlier; padded to give each byte a window."""
    result = np.full(len(text) + WIDTH - 1, PAD, np.int32)
    result[: len(text)] = text
    n = len(text) - 3
    if n > 0:
        four = text[:n].astype(np.uint32)
        for k in (1, 2, 3):
            four |= text[k : k + n].astype(np.uint32) << np.uint32(8 * k)
        again = np.zeros(n, bool)
        for back in range(3, min(REACH, n - 1) + 1):
            again[back:] |= four[back:] == four[:-back]
        result[:n] += 256 * again
    return result


def strongest(net: Network, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filter's highest answer in one text and where its window starts."""
    coded = symbols(text)
    best, at = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
    for start in range(0, max(1, len(text)), CHUNK):
        part = coded[start : start + CHUNK + WIDTH - 1]
        n = max(1, len(part) - WIDTH + 1)
        answer = np.zeros((n, FILTERS), np.float32)
        for k in range(WIDTH if len(text) else 0):
            answer += np.take(net.filters[k], part[k : k + n], axis=0)
        top = answer.argmax(axis=0)
        value = answer[top, np.arange(FILTERS)]
        better = value > best
        best, at = np.where(better, value, best), np.where(better, top + start, at)
    return best, at, coded


def probability(net: Network, best: np.ndarray) -> np.ndarray:
    z = np.maximum(best + net.bias, 0) @ net.out + net.base
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(texts: list[np.ndarray], good: np.ndarray, epochs: int = 12, rate: float = 0.02, seed: int = 7) -> Network:
    """Train by gradient descent; a filter learns from the window it answered
    strongest to.  Both classes weigh the same."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
    net = Network(rng.normal(0, 0.05, (WIDTH, PAD + 1, FILTERS)).astype(np.float32), np.zeros(FILTERS),
                  np.where(np.arange(FILTERS) % 2, 0.5, -0.5), 0.0)
    seen = np.full(net.filters.shape, 1e-2, np.float32)
    steps = {name: np.full(np.shape(getattr(net, name)), 1e-2) for name in ("bias", "out", "base")}
    all_filters = np.arange(FILTERS)
    for epoch in range(epochs):
        for group in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 16)):
            slope = {name: np.zeros(np.shape(getattr(net, name))) for name in steps}
            touched = []
            for i in group:
                best, at, coded = strongest(net, texts[i])
                hidden = np.maximum(best + net.bias, 0)
                error = (probability(net, best) - good[i]) * (0.5 / share if good[i] else 0.5 / (1 - share)) / len(group)
                back = error * net.out * (hidden > 0)
                slope["out"] += error * hidden
                slope["base"] += error
                slope["bias"] += back
                if len(texts[i]):
                    touched += [(k, coded[at + k], back) for k in range(WIDTH)]
            for name, g in slope.items():
                steps[name] += g**2
                setattr(net, name, getattr(net, name) - rate * g / np.sqrt(steps[name]))
            for k, rows, g in touched:
                seen[k, rows, all_filters] += g**2
                net.filters[k, rows, all_filters] -= rate * g / np.sqrt(seen[k, rows, all_filters])
    net.base = float(net.base)
    return net


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None, each: int = 1200) -> Network:
    """Fit a network on at most ``each`` labelled documents of either quality.
    ``usable`` tells which labels may be learnt from; labels that are null are not."""
    usable = F.lit(True) if usable is None else usable
    marked = labels.where(usable).where("quality is not null and doc_id is not null")
    marked = marked.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = [first_by_hash(marked.where(F.col("quality") == q).select("doc_id"), each).withColumn("label", F.lit(bool(q)))
              for q in (0, 1)]
    found = sample_texts(documents, chosen[0].union(chosen[1])).toArrow().sort_by("doc_id")
    texts = [np.frombuffer((text or "").encode(), np.uint8) for text in found["text"].to_pylist()]
    return fit(texts, found["label"].to_numpy().astype(float))


def score(documents: DataFrame, net: Network) -> DataFrame:
    """Score every whole text.

    Returns one row per input row: doc_id, score (0 to 1, higher when good quality
    is likelier) and predicted (1 from 0.5 on).  Null and empty texts all get the
    score of a text that no filter answers to; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            best = np.array([strongest(net, data[a:b])[0] for a, b in zip(offsets[:-1], offsets[1:])])
            p = probability(net, best)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
