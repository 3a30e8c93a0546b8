"""Joins that keep each side nested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_pairs(left: DataFrame, right: DataFrame, key: str | Column, left_name: str = "left",
               right_name: str = "right", how: str = "inner") -> DataFrame:
    """Join two keyed tables and keep each side whole as a struct column.

    Output: ``key``, ``left_name`` (struct of the left row without the key) and
    ``right_name`` (struct of the right row without the key).  Null keys never
    match.
    """
    key_name = key if isinstance(key, str) else "key"
    lk = F.col(key) if isinstance(key, str) else key
    lcols = [c for c in left.columns if c != key_name]
    rcols = [c for c in right.columns if c != key_name]
    l2 = left.select(lk.alias("_k"), F.struct(*lcols).alias(left_name))
    r2 = right.select(F.col(key_name).alias("_k"), F.struct(*rcols).alias(right_name))
    return l2.join(r2, "_k", how).withColumnRenamed("_k", key_name)
