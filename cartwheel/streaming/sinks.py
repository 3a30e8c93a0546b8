"""Storing the results of streaming micro-batches so that a replay changes nothing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import RECOMMENDED_CONF

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Holds one of the session's settings at ``value``; afterwards it is as before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def state_on_disk(spark: SparkSession):
    """Streams started within keep their state on local disk, not in executor memory: a
    stream takes over the session's settings when it starts."""
    return setting(spark, STATE_STORE, RECOMMENDED_CONF[STATE_STORE])


def batch_writer(spark: SparkSession, path: str, result: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function that stores each micro-batch's ``result`` in a folder
    named by its stream and epoch.

    If a batch is replayed after a failure, it overwrites its own folder, so no row
    counts twice.  A stream keeps its id as long as it goes on from the same checkpoint;
    with a new one it numbers its epochs from 0 again, in folders of its own.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
        result(batch).write.mode("overwrite").parquet(f"{path}/stream={stream}/epoch={epoch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all stored micro-batches with their ``stream`` and ``epoch``."""
    schema = f"{schema}, stream string, epoch bigint"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("stream", "epoch").parquet(path)
    return spark.read.schema(schema).parquet(path)
