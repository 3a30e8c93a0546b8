"""Sampling operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.hashing import md5_unit


def hash_sample(df: DataFrame, key: str | Column, fraction: float, seed: int | str = 42) -> DataFrame:
    """Keep rows whose key hashes below ``fraction``.

    Repeatable and independent of partitioning or row order: a key's fate
    depends only on the seed and the key, so every row of one key is kept or
    dropped together.  It is a plain filter, evaluated inside the scan stage.
    """
    k = F.col(key) if isinstance(key, str) else key
    return df.where(md5_unit(seed, k) < F.lit(float(fraction)))


def sample_with_replacement(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Seeded Poisson sample with replacement (a row may appear several times).

    Each row is repeated Poisson(fraction) times, computed per partition, so the
    draw is distributed and streaming; with a fixed input partitioning the
    result is repeatable for a given seed.
    """
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)
