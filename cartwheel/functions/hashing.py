"""Deterministic hashing used for repeatable sampling and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_unit(seed: int | str, key: Column) -> Column:
    """A number in [0, 1) from the MD5 of ``'<seed>:<key>'``.

    The first 8 hex digits of the digest, read as an unsigned 32-bit number and
    divided by 2**32.  It depends only on the seed and the key, never on
    partitioning or row order, so samples are repeatable anywhere.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
