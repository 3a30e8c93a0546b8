"""Bounded training samples for classifiers over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of their doc_id and so the same on
    every run; Spark keeps that many per task and merges them."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def sample_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of the chosen (doc_id, label) rows: a bounded table, so it is sent
    to the scan of the documents instead of moving them."""
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
