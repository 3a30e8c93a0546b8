"""Vectors of whole numbers made from embeddings, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """``rows`` with ``x``, each component times ``scale`` and rounded down, as long.

    Rows are left out if their vector is null, holds null or non-finite components, or
    has another length than most vectors (of equally frequent lengths, the greatest).
    """
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rows = rows.where(finite)
    usual = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size(column) == (usual["size"] if usual else 0))
    return rows.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * scale)))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long Arrow lists as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
