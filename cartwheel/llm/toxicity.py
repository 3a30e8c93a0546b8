"""Toxicity classifier from positive and unlabelled text.

Only confirmed toxic documents count as labelled; everything else is unlabelled,
toxic or not.  A logistic model over words is trained with the non-negative
risk estimator: the toxic share of the unlabelled text (the class prior) is
subtracted from its risk as a negative, and that difference is kept from falling
below zero, which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_slices, word_bounds, word_hashes
from cartwheel.llm.training import first_by_hash, sample_texts

BUCKETS = 22  # words are hashed to 2**BUCKETS features
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])  # what separates words


@dataclass(frozen=True)
class Model:
    """Weights of the chosen feature buckets, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature bucket and text number of every word.  Accented capitals of the
    Latin-1 range are folded like A-Z."""
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    if len(capital):
        data = data.copy()
        data[capital] += 32
    starts, _ = word_bounds(data, offsets, BETWEEN)
    bucket = (word_hashes(data, starts, BETWEEN) >> np.uint64(64 - BUCKETS)).astype(np.int64)
    return bucket, np.searchsorted(offsets, starts, "right") - 1


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        bucket, owner = _words(data, offsets)
        found = np.unique(owner << BUCKETS | bucket)
        ends = np.searchsorted(found, np.arange(len(rows) + 1) << BUCKETS).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array((found & (1 << BUCKETS) - 1).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([rows.column(rows.schema.get_field_index("label")), lists], ["label", "buckets"])


def fit_non_negative(
    rows: list[np.ndarray], positive: np.ndarray, prior: float, features: int = 256, steps: int = 300,
    rate: float = 0.1, decay: float = 1e-5,
) -> Model:
    """Train on feature lists: ``positive`` marks the confirmed ones, the rest is
    unlabelled.  Uses the features most over-represented among the confirmed."""
    with_label = lambda label: np.concatenate([np.zeros(0, np.int64), *(row for row, own in zip(rows, positive) if own == label)])
    found, toxic = np.unique(with_label(True), return_counts=True)
    found, toxic = found[toxic >= 3], toxic[toxic >= 3]
    other = np.bincount(np.searchsorted(found, (all_others := with_label(False))[np.isin(all_others, found)]), minlength=len(found))
    share, usual = (toxic + 0.5) / max(1, int(positive.sum())), (other + 0.5) / max(1, int((~positive).sum()))
    gain = share * np.log(share / usual)
    buckets = np.sort(found[np.argsort(-gain, kind="stable")[:features][np.sort(-gain)[:features] < 0]])
    features = len(buckets)
    x = np.zeros((len(rows), features + 1), np.float32)
    x[:, -1] = 1
    for i, row in enumerate(rows):
        x[i, np.flatnonzero(np.isin(buckets, row))] = 1
    toxic, other = x[positive], x[~positive]
    w = np.zeros(features + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        on_toxic, on_other = toxic @ w.astype(np.float32), other @ w.astype(np.float32)
        # Log loss: its slope is p - 1 for a positive, p for a negative.
        as_positive = prior * (sigmoid(on_toxic) - 1) @ toxic / len(toxic)
        as_negative = sigmoid(on_other) @ other / max(1, len(other)) - prior * sigmoid(on_toxic) @ toxic / len(toxic)
        risk = np.logaddexp(0, on_other).mean() - prior * np.logaddexp(0, on_toxic).mean() if len(other) else 0
        slope = as_positive + as_negative if risk >= 0 else -as_negative
        slope[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(buckets, w[:-1], float(w[-1]))


def train(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None, confirmed: int = 3000, unlabelled: int = 6000
) -> Model:
    """Fit a model on at most ``confirmed`` toxic and ``unlabelled`` other documents.

    ``usable`` tells which rows may be learnt from.  The class prior is the toxic
    share of all usable labels that are set; without a toxic example every document
    scores that prior (0 without labels).
    """
    usable = F.lit(True) if usable is None else usable
    marked = labels.where(usable).where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    prior = marked.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    toxic = first_by_hash(marked.where("toxic = 1").select("doc_id").distinct(), confirmed)
    others = first_by_hash(documents.where(usable).where("doc_id is not null").select("doc_id").distinct(), unlabelled)
    chosen = toxic.withColumn("label", F.lit(True)).union(others.withColumn("label", F.lit(False)))
    found = sample_texts(documents, chosen).mapInArrow(_distinct, "label boolean, buckets array<int>").toArrow()
    positive = found["label"].to_numpy().astype(bool)
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    if not positive.any():
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    lists = found["buckets"].combine_chunks()
    rows = np.split(lists.values.to_numpy(), lists.offsets.to_numpy()[1:-1])
    return fit_non_negative(rows, positive, prior)


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with the probability that each is toxic."""
    place, width = np.full(1 << BUCKETS, -1, np.int32), max(1, len(model.buckets))
    place[model.buckets] = np.arange(len(model.buckets))
    for rows, data, offsets in text_slices(batches):
        bucket, owner = _words(data, offsets)
        known = place[bucket]
        found = np.unique(owner[known >= 0] * width + known[known >= 0])
        total = np.full(len(rows), model.bias)
        np.add.at(total, found // width, model.weights[found % width] if len(found) else 0)
        yield rows, 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text.

    Returns one row per input row: doc_id, score (0 to 1, higher when toxicity is
    likelier) and predicted (1 from 0.5 on).  Null and empty texts get the score of
    a text without any known feature; an empty table gives no rows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "score", "predicted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, p in _scored(batches, model):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], names)

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The rows, with all their columns, that score below 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, p in _scored(batches, model):
            yield rows.filter(pa.array(p < 0.5))

    return documents.mapInArrow(run, documents.schema)
