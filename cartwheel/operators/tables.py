"""Stored tables: catalog tables loaded by position, and keyed tables in partitions
that take merges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import ensure_checkpoint_dir


# --- catalog tables --------------------------------------------------------------

def ensure_table(spark: SparkSession, qualified: str, ddl: str) -> str:
    """Create a Parquet catalog table with the given column DDL if it is missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet")
    return qualified


def insert_select(df: DataFrame, qualified: str, overwrite: bool = False) -> None:
    """Insert rows into a table by column position (like INSERT INTO .. SELECT)."""
    df.write.insertInto(qualified, overwrite=overwrite)


def truncate_table(spark: SparkSession, qualified: str) -> None:
    """Remove all rows of a managed table, keeping its schema."""
    spark.sql(f"TRUNCATE TABLE {qualified}")


def reload_table(spark: SparkSession, df: DataFrame, qualified: str, ddl: str) -> DataFrame:
    """Empty the table, then load ``df`` into it by position; return the table.

    A rerun therefore replaces the rows instead of appending a second copy.
    """
    ensure_table(spark, qualified, ddl)
    insert_select(df, qualified, overwrite=True)
    return spark.table(qualified)


# --- keyed tables in partitions ---------------------------------------------------

@dataclass(frozen=True)
class PartitionedTable:
    """Rows stored as Parquet, with one folder for each value of the column ``partition``.

    Changes are worked out in full first; then only the partitions whose rows differ are
    overwritten.  So merging the same rows again writes nothing, and a merge that was
    broken off is completed by repeating it.  A table has one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    partition: str

    def rows(self) -> DataFrame:
        """The stored rows; none if nothing was stored yet."""
        nothing = self.spark.createDataFrame([], self.schema)
        nothing.write.mode("ignore").partitionBy(self.partition).parquet(self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def within(self, rows: DataFrame, values: list) -> DataFrame:
        """The ``rows`` in some partitions."""
        wanted = F.col(self.partition).isin([v for v in values if v is not None])
        return rows.where(wanted | F.col(self.partition).isNull() if None in values else wanted)

    def replace(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Store ``new`` in place of ``old``, the stored rows of whole partitions, each
        of which keeps a row at least; return all stored rows."""
        ensure_checkpoint_dir(self.spark)
        new = new.select(self.schema.names).checkpoint()
        content = lambda rows: rows.groupBy(self.partition).agg(
            F.count("*"), F.sum(F.xxhash64(*self.schema.names).cast("decimal(38,0)")))
        changed = [row[0] for row in content(new).subtract(content(old)).collect()]
        if changed:
            # Rows of one partition are brought together, or every task would add a small file to each.
            (self.within(new, changed).hint("rebalance", self.partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition).parquet(self.path))
        return self.rows()

    def merge(self, updates: DataFrame, keys: list[str], newer: Column | None = None,
              combined: dict[str, Column] | None = None) -> DataFrame:
        """Insert ``updates`` (one row per key) or put them in place of stored rows.

        A stored row is replaced where ``newer`` holds, by default always; ``combined``
        gives columns made from both rows.  Both name the incoming row ``new`` and the
        stored one ``old``.  A stored key stays in its partition; only keys are read to find it.
        """
        ensure_checkpoint_dir(self.spark)
        stored = self.rows()
        same = lambda a, b: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys]
        place = F.when(F.col("at.found"), F.col(f"at.{self.partition}")).otherwise(F.col(f"new.{self.partition}"))
        places = stored.select(*keys, self.partition, F.lit(True).alias("found"))
        placed = updates.alias("new").join(places.alias("at"), same("new", "at"), "left").select(
            *[F.col(f"new.{c}") for c in self.schema.names if c != self.partition], place.alias(self.partition)).checkpoint()
        old = self.within(stored, [row[0] for row in placed.select(self.partition).distinct().collect()])
        new = placed.withColumn("found", F.lit(True)).alias("new")
        pairs = new.join(old.withColumn("found", F.lit(True)).alias("old"), same("new", "old"), "full")
        both = F.col("new.found") & F.col("old.found")
        wins = F.when(both, F.lit(True) if newer is None else F.coalesce(newer, F.lit(False))).otherwise(F.col("new.found").isNotNull())
        either = lambda c: F.when(wins, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}"))
        column = lambda c: F.when(both, combined[c]).otherwise(either(c)) if c in (combined or {}) else either(c)
        return self.replace(old, pairs.select(*[column(c).alias(c) for c in self.schema.names]))
