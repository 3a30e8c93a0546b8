"""Hard negatives for contrastive training, by an exact search for large inner products.

Vectors are sorted by length into buckets, and a bucket keeps the order of its vectors
along every coordinate.  A query asks for the best vectors with a least inner product.
In a bucket, that product and the lengths give the least cosine, which confines each
coordinate of a partner to a range around the query's own value.  Looking the ranges of
the query's strongest coordinates up in the sorted lists and intersecting them leaves
the candidates; their exact products decide.

Queries are put into blocks.  A first search among the queries' own vectors gives each
query as many partners as it wants, so that the search among all vectors starts from a
least product that only a few vectors reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored
from cartwheel.llm.vectors import matrix

BUCKET = 4096  # vectors in a bucket; positions are kept in 16 bits
BLOCK = 512  # queries in a block
TOGETHER = 64  # queries whose candidates are verified by one product
FOCUS = 4  # coordinates whose ranges are intersected
PAIRS_AT_ONCE = 8  # bucket and block pairs in an Arrow batch, at most some MB each
SLACK = 1e-9  # for rounding in cosines
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
UNBOUNDED = 1 << 62

_BUCKETS = "longest double, shortest double, ids binary, labels binary, vectors binary, sorted binary"
_BLOCKS = "most double, least long, numbers binary, queries binary"
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x.astype(float) ** 2).sum(1))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (vec_id, label, x), sorted by length, into buckets."""
    for batch in batches:
        for at in range(0, len(batch), BUCKET):
            part = batch.slice(at, BUCKET)
            x = matrix(part.column(2))
            lengths = _lengths(x)
            units = x / np.maximum(lengths, 1e-300)[:, None]
            yield pa.RecordBatch.from_pylist([{
                "longest": lengths.max(), "shortest": lengths.min(), "ids": part.column(0).to_numpy().tobytes(),
                "labels": part.column(1).to_numpy().tobytes(), "vectors": x.tobytes(),
                "sorted": np.argsort(units.T, axis=1).astype(np.uint16).tobytes()}])


def length_buckets(rows: DataFrame) -> DataFrame:
    """Store ``rows`` (vec_id, label, x) as buckets of vectors of similar length."""
    length = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    # Equal lengths are spread by vec_id.
    by_length = rows.select("vec_id", F.col("label").cast("long").alias("label"), "x", length.alias("length"))
    by_length = by_length.repartitionByRange("length", "vec_id").sortWithinPartitions("length", "vec_id")
    return stored(by_length.select("vec_id", "label", "x").mapInArrow(_buckets, _BUCKETS))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack queries (anchor_id, positive_id, label, lowest, highest, x) into blocks."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            x = matrix(part.column(5))
            # Queries with the same strongest coordinate are verified together.
            order = np.lexsort((part.column(0).to_numpy(), np.abs(x).argmax(1)))
            numbers = np.array([part.column(i).to_numpy() for i in range(5)])[:, order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_lengths(x).max()]), pa.array([int(numbers[3].min())]), pa.array([numbers.tobytes()]), pa.array([x[order].tobytes()])],
                ["most", "least", "numbers", "queries"])


def _feasible(units: np.ndarray, cosines: np.ndarray, focus: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query and focus coordinate, the first and the end place in the bucket's
    sorted ``values`` of that coordinate between which partners lie: a vector at most
    an angle b from the query, which is an angle a from an axis, is a-b to a+b from it."""
    own = np.arccos(np.clip(np.take_along_axis(units, focus, 1), -1, 1))
    away = np.arccos(np.clip(cosines, -1, 1))[:, None]
    low, high = np.cos(np.minimum(np.pi, own + away)) - SLACK, np.cos(np.maximum(0, own - away)) + SLACK
    first, end = np.empty(focus.shape, np.int64), np.empty(focus.shape, np.int64)
    for coordinate in np.unique(focus):
        at = focus == coordinate
        first[at] = np.searchsorted(values[coordinate], low[at], "left")
        end[at] = np.searchsorted(values[coordinate], high[at], "right")
    return first, end


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of each query's ``most`` best partners; an id counts once, with its best score."""
    order = np.lexsort((-scores, ids, query))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[new]
    order = order[np.lexsort((ids[order], -scores[order], query[order]))]
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < most]


def _search_bucket(bucket: dict, block: dict, same_label: bool, most: int) -> Iterator[np.ndarray]:
    """(anchor_id, positive_id, vec_id, score) of the best partners in one bucket."""
    anchors, positives, labels, lowest, highest = np.frombuffer(block["numbers"], np.int64).reshape(5, -1)
    queries = np.frombuffer(block["queries"], np.int64).reshape(len(anchors), -1)
    ids, of = np.frombuffer(bucket["ids"], np.int64), np.frombuffer(bucket["labels"], np.int64)
    vectors = np.frombuffer(bucket["vectors"], np.int64).reshape(len(ids), -1)
    order = np.frombuffer(bucket["sorted"], np.uint16).reshape(-1, len(ids))
    if block["most"] * bucket["longest"] < 2**53:  # then products of doubles are exact
        queries, vectors = queries.astype(float), vectors.astype(float)
    lengths, own_lengths = _lengths(queries), _lengths(vectors)
    values = np.take_along_axis((vectors / np.maximum(own_lengths, 1e-300)[:, None]).T, order, 1)
    places = np.empty_like(order)
    np.put_along_axis(places, order, np.arange(len(ids), dtype=np.uint16)[None, :], 1)

    reach = lengths * np.where(lowest > 0, bucket["longest"], bucket["shortest"])
    cosines = np.where(reach > 0, lowest / np.where(reach > 0, reach, 1), np.where(lowest > 0, 2, -1))
    units = queries / np.maximum(lengths, 1e-300)[:, None]
    focus = np.argsort(-np.abs(units), 1)[:, :FOCUS]
    first, end = _feasible(units, cosines, focus, values)
    near = np.flatnonzero((cosines <= 1 + SLACK) & (end > first).all(1))
    for at in range(0, len(near), TOGETHER):
        some = near[at : at + TOGETHER]
        inside = np.ones((len(some), len(ids)), bool)
        for i in range(focus.shape[1]):
            place = places[focus[some, i]]
            inside &= (place >= first[some, i, None]) & (place < end[some, i, None])
        candidates = np.flatnonzero(inside.any(0))
        scores = queries[some] @ vectors[candidates].T
        suits = inside[:, candidates] & ((of[candidates] == labels[some, None]) == same_label) & (ids[candidates] != anchors[some, None])
        query, found = np.nonzero(suits & (scores >= lowest[some, None]) & (scores <= highest[some, None]))
        scores = scores[query, found].astype(np.int64)
        best = _best(query, ids[candidates[found]], scores, most)
        query = some[query[best]]
        yield np.array([anchors[query], positives[query], ids[candidates[found[best]]], scores[best]])


def _search(queries: DataFrame, buckets: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best partners of each query with their ``rank``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (pair,) = batch.slice(i, 1).to_pylist()
                for found in _search_bucket(pair, pair, same_label, most):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["anchor_id", "positive_id", "vec_id", "score"])

    spark = queries.sparkSession
    packed = queries.select("anchor_id", "positive_id", "label", "lowest", "highest", "x").hint("rebalance")
    blocks = stored(packed.mapInArrow(_blocks, _BLOCKS))
    pairs = buckets.join(blocks, F.col("most") * F.col("longest") >= F.col("least") - 1)
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, PAIRS_AT_ONCE)
    try:
        found = stored(pairs.mapInArrow(run, _FOUND))
    finally:
        spark.conf.set(ARROW_ROWS, before)
    query = ["anchor_id", "positive_id"]
    once = found.repartition(*query).groupBy(*query, "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= most)


def _best_partners(queries: DataFrame, among: DataFrame, buckets: DataFrame, same_label: bool, most: int) -> DataFrame:
    """Search the few vectors ``among`` first: what a query finds there, it finds in
    ``buckets`` too, so its last score there is the least one worth looking for."""
    reached = _search(queries, among, same_label, most).where(F.col("rank") == most)
    reached = reached.select("anchor_id", "positive_id", F.col("score").alias("reached"))
    raised = queries.join(reached, ["anchor_id", "positive_id"], "left").withColumn("lowest", F.greatest("lowest", "reached"))
    return _search(raised, buckets, same_label, most)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, lowest: int = 80,
                   highest: int = 100) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score almost as high.

    ``rows`` has vec_id, label and ``x``, a vector of whole numbers; a score is the inner
    product with the anchor, and of equal scores the smaller vec_id comes first.  Anchors
    are the rows where ``anchors`` holds.  An anchor's positives are its ``positives``
    best other rows of the same label.  Its negatives for one of them are the
    ``negatives`` best rows of other labels that score from ``lowest`` to ``highest``
    percent of the positive.

    Rows without vec_id or label take no part.  Rows that share a vec_id count as one,
    with the best score; as an anchor, with the least label and vector.  Anchors without
    positives, and positives without negatives, give no rows.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = rows.where("vec_id is not null and label is not null").select("vec_id", F.col("label").cast("long").alias("label"), "x")
    chosen = stored(rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("own")).select("vec_id", "own.*"))
    among, buckets = length_buckets(chosen), length_buckets(rows)

    bounds = [F.lit(-UNBOUNDED).alias("lowest"), F.lit(UNBOUNDED).alias("highest")]
    queries = chosen.select(F.col("vec_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), "label", "x", *bounds)
    near = stored(_best_partners(queries, among, buckets, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    queries = near.join(chosen.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", "positive_id", "label", "x", F.ceil(share(lowest)).cast("long").alias("lowest"),
        F.floor(share(highest)).cast("long").alias("highest")).where("lowest <= highest")
    found = _best_partners(stored(queries), among, buckets, False, negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
