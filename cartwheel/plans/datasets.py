"""Per-dataset folders for stored tables and exports.

Stored tables (current orders, the incremental fact table, stream sinks) are
kept apart per input dataset, under the shared work folder of the session, so
that jobs over different datasets never merge into each other's tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import SparkSession

from cartwheel.session import work_dir


def dataset_dir(spark: SparkSession, base: str) -> str:
    """``<work dir>/datasets/<name>-<digest>``: the stored-table folder of ``base``."""
    name = os.path.basename(base.rstrip("/")) or "data"
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/datasets/{name}-{digest}"


def run_stamp(now: dt.datetime | None = None) -> str:
    """A year-first UTC stamp with milliseconds, e.g. ``20250131T235959.123Z``.

    Stamps sort in time order, which keeps run folders listed chronologically.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S.") + f"{now.microsecond // 1000:03d}Z"
