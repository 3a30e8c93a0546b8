"""Gap-free surrogate ids (1..N) in a total order, without a single-partition sort.

A global ``row_number()`` window moves every row through one task.  Instead:

1. tag each row with its position in the scan (``monotonically_increasing_id``)
   so that runs of identical rows can still be split between ranges;
2. range-partition on the sort keys plus that tag and sort within ranges;
3. checkpoint to the reliable checkpoint folder, which fixes the content and
   order of every range (re-execution after a lost executor cannot reshuffle);
4. count rows per range (a table with one row per range), turn the counts
   into starting offsets with a running sum, broadcast them (bounded by the
   number of ranges) and add each row's position inside its range.

Every step is distributed; the only small table is the per-range counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in 33 bits


def assign_row_ids(df: DataFrame, order_cols: list[str], id_col: str = "row_id",
                   num_ranges: int | None = None) -> DataFrame:
    """Number the rows 1..N without gaps or repeats, ascending in ``order_cols``.

    Rows that tie on ``order_cols`` take consecutive ids in scan order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = [num_ranges] if num_ranges else []  # by default as many as the rows' size asks for
    tagged = df.withColumn("_src", F.monotonically_increasing_id())
    ranged = (tagged.repartitionByRange(*ranges, *order_cols, "_src")
              .sortWithinPartitions(*order_cols, "_src")
              .checkpoint(eager=True))
    pos = ranged.withColumn("_pos", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_pos"), 33)
    counts = pos.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"),
    )
    numbered = pos.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    ids = F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return numbered.select(ids.cast("bigint").alias(id_col), *df.columns)
