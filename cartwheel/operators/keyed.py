"""Keyed aggregation operators: reduce, fold, count and gather per key.

All but :func:`group_by_key` are hash aggregations with map-side partial
results, so a key holding a large share of the rows costs one partial row per
task, not one huge group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _maybe_repartition(df: DataFrame, keys: list[str], num_partitions: int | None) -> DataFrame:
    """Spread an aggregated result over ``num_partitions`` partitions by key.

    Applied after the aggregation, so partial (map-side) merging still happens
    and only one row per key is moved again.
    """
    return df.repartition(num_partitions, *keys) if num_partitions else df


def reduce_by_key(df: DataFrame, keys: list[str], value: str, op: str = "sum",
                  num_partitions: int | None = None, alias: str | None = None) -> DataFrame:
    """Merge each key's values with a built-in associative function.

    ``op`` is one of sum, min, max, count, bit_and, bit_or, bit_xor, bool_and,
    bool_or.  Spark computes partial merges before the shuffle.
    """
    fns = {
        "sum": F.sum, "min": F.min, "max": F.max, "count": F.count,
        "bit_and": F.bit_and, "bit_or": F.bit_or, "bit_xor": F.bit_xor,
        "bool_and": F.bool_and, "bool_or": F.bool_or,
    }
    return _maybe_repartition(df.groupBy(*keys).agg(fns[op](value).alias(alias or value)), keys, num_partitions)


def count_by_key(df: DataFrame, keys: list[str], alias: str = "n") -> DataFrame:
    """Occurrences of each distinct key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def aggregate_by_key(df: DataFrame, keys: list[str], zero: Mapping[str, Column],
                     finish: Callable[[Mapping[str, Column]], list[Column]],
                     num_partitions: int | None = None) -> DataFrame:
    """Fold each key into an accumulator of built-in aggregates, then finish it.

    ``zero`` names the accumulator parts (e.g. sum and count); ``finish`` maps
    those parts to output columns (e.g. an average).  This is the declarative
    form of a fold with a sequence and a combine step.
    """
    acc = _maybe_repartition(df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in zero.items()]),
                             keys, num_partitions)
    parts = {name: F.col(name) for name in zero}
    return acc.select(*keys, *finish(parts))


def group_by_key(df: DataFrame, keys: list[str], value: str, alias: str | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Gather each key's values into a sorted array, duplicates and nulls kept.

    The whole group ends up in one row, so this suits bounded groups; prefer
    :func:`reduce_by_key` or :func:`aggregate_by_key` when only a summary is
    needed.  Values are wrapped in a struct so nulls survive ``collect_list``.
    """
    grouped = _maybe_repartition(df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v")))).alias("_vs")), keys, num_partitions)
    return grouped.select(*keys, F.transform("_vs", lambda s: s["v"]).alias(alias or value))


def sorted_multiset(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Each key's values as a sorted array with repeats, built from counts.

    Values are first counted per (key, value) with partial aggregation; only
    the distinct values and their counts are gathered per key, and repeats are
    expanded at the very end.  A hot key therefore never moves its raw rows
    through one task.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    gathered = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vn"))
    return gathered.select(
        *keys,
        F.flatten(F.transform("_vn", lambda s: F.array_repeat(s["v"], s["n"].cast("int")))).alias(alias),
    )
