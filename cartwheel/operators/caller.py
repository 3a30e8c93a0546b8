"""Running caller-supplied Python over a table, vectorised through Arrow.

These are the escape hatch for logic with no built-in equivalent.  Functions
receive pandas objects in Arrow batches (never one row at a time), and keyed
merges combine partial results before and after the shuffle, so no key's raw
rows are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str,
                 *cols: Column | str) -> Column:
    """A column computed by ``fn`` over Arrow batches (pandas Series in, Series out)."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return udf(*cols)


def apply_generator(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Run a one-to-many function: each input batch maps to any number of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def map_partitions(df: DataFrame, fn: Callable[..., Iterator[pd.DataFrame]],
                   schema: T.StructType | str, with_index: bool = False) -> DataFrame:
    """Call ``fn`` once per partition with an iterator of pandas batches.

    With ``with_index`` the partition number is passed first:
    ``fn(partition_id, batches)``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if with_index:
            yield from fn(TaskContext.get().partitionId(), batches)
        else:
            yield from fn(batches)
    return df.mapInPandas(run, schema)


def apply_aggregate(df: DataFrame, keys: list[str],
                    init: Callable[[pd.DataFrame], pd.DataFrame],
                    merge: Callable[[pd.DataFrame], dict],
                    acc_schema: T.StructType, fan_in: int = 64) -> DataFrame:
    """Merge each key's rows with a caller's associative, commutative function.

    ``init`` turns a batch of input rows into accumulator rows (the key columns
    plus the accumulator fields of ``acc_schema``).  ``merge`` folds the
    accumulator rows of one key into a single accumulator (a dict of fields).

    The merge is a tree of three levels: inside each Arrow batch before any shuffle;
    then per key and group of source tasks, so that a hot key's partials go to up to
    ``fan_in`` tasks; then per key, over at most ``fan_in`` partials.  After a shuffle,
    rows come sorted by key and are folded batch by batch: a task holds one batch and
    one accumulator.  The result does not depend on row order or partitioning when
    ``merge`` is associative and commutative.
    """
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + list(acc_schema.fields))
    names = [f.name for f in out_schema.fields]

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, group in pdf.groupby(keys, sort=False, dropna=False):
            key = key if isinstance(key, tuple) else (key,)
            rows.append({**dict(zip(keys, key)), **merge(group)})
        return pd.DataFrame(rows, columns=names)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield fold(init(pdf))

    def fold_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the batch's last key may go on in the next one
        for pdf in batches:
            if len(pdf):
                folded = fold(pdf[names] if last is None else pd.concat([last, pdf[names]], ignore_index=True))
                yield folded.iloc[:-1]
                last = folded.iloc[-1:]
        if last is not None:
            yield last

    partials = df.mapInPandas(partial, out_schema).withColumn("_group", F.spark_partition_id() % fan_in)
    grouped = partials.repartition(*keys, "_group").sortWithinPartitions(*keys).drop("_group")
    merged = grouped.mapInPandas(fold_sorted, out_schema)
    return merged.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(fold_sorted, out_schema)
