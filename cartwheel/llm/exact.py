"""Exact deduplication by distributed radix partitioning, most significant byte first.

Documents are split into groups by the leading bytes of their normalised text,
each group again by the bytes that follow, and so on, until a group has a single
document or its texts have ended.  Bytes themselves are compared, so no digest
decides equality.  The slices grow with depth, which keeps the number of rounds
logarithmic in the longest shared text, and the first round also splits by length,
so that the texts of a group end together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import marked, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str = "text") -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def exact_duplicates(documents: DataFrame, carry: Sequence[str] = (), first: int = 48, growth: int = 32) -> DataFrame:
    """Groups of documents whose normalised texts are identical.

    Returns one row per input row: doc_id, the columns named in ``carry``, keep_id
    (the group's largest doc_id), group_size and kept (the row has that id).  Null
    and empty texts are equal to each other.  A row that repeats an id and its text
    counts towards the size and is kept like the first; a row without an id is
    dropped unless no row of its group has one.  An empty table gives no rows.
    The first round compares ``first`` bytes, each later one ``growth`` times more.
    """
    rows = documents.select(
        F.struct("doc_id", *carry).alias("row"), F.encode(normalised(), "UTF-8").alias("bytes"),
        F.octet_length(normalised()).cast("long").alias("node"))
    at, size, done = 0, first, []
    while True:
        rows = rows.withColumn("slice", F.substring("bytes", at + 1, size))
        groups = rows.groupBy("node", "slice").agg(
            F.count("*").alias("group_size"), F.max("row.doc_id").alias("keep_id"))
        groups = stored(groups.where("group_size > 1").withColumn("group", F.monotonically_increasing_id()))
        at, size = at + size, size * growth
        # Most texts are in no group: they end here, and only the others are moved.
        seen = stored(marked(rows, groups, ["node", "slice"]).select(
            "row", F.when(F.col("marked"), F.struct("node", "slice", "bytes")).alias("text")))
        done.append(seen.where("text is null").select("row", *(F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in ("group_size", "keep_id"))))
        split = seen.where("text is not null").select("row", "text.*").join(groups, ["node", "slice"], "left")
        more = F.col("group").isNotNull() & (F.octet_length("bytes") > at)
        split = stored(split.select("row", "group_size", "keep_id", "group", F.when(more, F.col("bytes")).alias("bytes")))
        done.append(split.where("bytes is null").select("row", "group_size", "keep_id"))
        rows = split.where("bytes is not null").select("row", "bytes", F.col("group").alias("node"))
        if rows.isEmpty():
            break
    keep_id = F.when(F.col("group_size").isNull(), F.col("row.doc_id")).otherwise(F.col("keep_id"))
    return reduce(DataFrame.union, done).select(
        "row.*", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("row.doc_id").eqNullSafe(keep_id).alias("kept"))
