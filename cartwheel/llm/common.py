"""Helpers that the text operators share: stored intermediate tables, Arrow
text columns seen as numpy bytes, and word hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Multiplier of the polynomial word hash; odd, so it has an inverse modulo 2**64.
PRIME = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work folder, or in
    ``folder``, and read it back: later steps start from files that outlive lost
    executors.  Spark drops the write's shuffle files at its end, as nothing reads them again."""
    spark = df.sparkSession
    path = f"{folder or work_dir(spark)}/llm-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A new folder under the shared work folder that is deleted in the end; the result
    of the steps in between has to be stored outside of it."""
    folder = f"{work_dir(spark)}/llm-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def marked(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with a column ``marked``: whether their ``on`` columns may be in ``keys``.

    The keys are marked in a bitmap, which is broadcast.  It has at least 16 slots a key,
    so few other rows are marked too, and from 2**24 to 2**28 in all (2 to 32 MB).  A join
    has to follow; it then moves few rows instead of all.
    """
    slots = 1 << min(28, max(24, (16 * keys.count()).bit_length()))
    slot = F.pmod(F.xxhash64(*on), F.lit(slots))
    bits = keys.select(slot.alias("slot")).selectExpr("slot div 64 as _part", "shiftleft(1L, cast(slot % 64 as int)) as bit")
    bits = bits.groupBy("_part").agg(F.bit_or("bit").alias("_bits"))
    found = rows.withColumn("_slot", slot).withColumn("_part", F.expr("_slot div 64")).join(F.broadcast(bits), "_part", "left")
    return found.withColumn("marked", F.expr("coalesce(getbit(_bits, cast(_slot % 64 as int)) = 1, false)")).drop("_slot", "_part", "_bits")


def fold_of(doc_id: str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 19
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with about ``most`` bytes of text (one
    row at least).  Yields the rows, their UTF-8 bytes end to end, and the offset
    where each text starts, with the total length last.  Null texts are empty."""
    for batch in batches:
        # One type whatever the session's settings: UTF-8 with 64-bit offsets.
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not marked in ``between`` (by
    default ASCII white space).  No word reaches over the end of a text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of PRIME and of its inverse, kept for the life of the process."""
    if len(cache.get("up", ())) < n:
        size = max(1 << 21, 1 << int(n).bit_length())
        back = pow(PRIME, -1, 1 << 64)
        for name, factor in (("up", PRIME), ("down", back)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            cache[name] = np.multiply.accumulate(steps)
    return cache["up"], cache["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(PRIME))[LOWER]


def word_hashes(data: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACES) -> np.ndarray:
    """A 64-bit hash of each word (A-Z lower-cased), given where words start."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    return mix(np.add.reduceat(np.where(between, np.uint64(0), _BYTE_CODES)[data] * up[: len(data)], starts) * down[starts])
