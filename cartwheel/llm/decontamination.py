"""Finds benchmark items in documents by SimHash over item-sized windows.

Every window of a document that is as long as an item gets a 64-bit SimHash of its
word shingles; for a longer item, the whole document is the window.  The items'
fingerprints are indexed by blocks of eight bits: two fingerprints within the radius of
23 bits agree in one of the eight blocks up to two bits, so looking up each block and
its neighbours of one and two bits finds them all.
Candidates are verified by the weighted Jaccard similarity of their shingles.

In a window that is similar to an item, at least that share of the shingles occurs in
some item, so only such windows are formed; that skips most text and loses no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import PRIME, mix, stored, text_slices, word_bounds, word_hashes

RADIUS = 23
#: Items that are looked up in one pass over the documents.
BLOCK = 20_000
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FLIPS = np.array([b for b in range(256) if b.bit_count() <= 2], np.uint8)


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` word hashes."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(PRIME) + words[k : k + n]
    return mix(total)


def _fingerprint(ones: np.ndarray, size: int) -> np.ndarray:
    """Eight bytes for each row of bit counts over ``size`` shingles."""
    return np.packbits(2 * ones > size, axis=-1)


@dataclass
class Items:
    """Benchmark items of one shingle width, indexed for lookup."""

    width: int
    ids: list
    sizes: np.ndarray  # shingles in each item
    shingles: list[np.ndarray]
    known: np.ndarray  # these items' shingles and all shared ones, sorted, and in how many items each is
    spread: np.ndarray
    codes: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]  # by size: block and byte, sorted, and the item

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """A shingle weighs less the more items share it; one of none weighs 1."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, 1 / (1 + np.log(self.spread[at])), 1.0)


def _item_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[object, int, np.ndarray]]:
    """First column, shingle width and shingles of each item that has words; an item
    of fewer words than ``width`` is one shingle."""
    for rows, data, offsets in text_slices(batches):
        starts, _ = word_bounds(data, offsets, BETWEEN)
        words = np.split(word_hashes(data, starts, BETWEEN), np.searchsorted(starts, offsets[1:-1]))
        for name, own in zip(rows.column(0).to_pylist(), words):
            if len(own):
                use = min(width, len(own))
                yield name, use, _shingles(own, use)


def shared_shingles(benchmark: DataFrame, width: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By shingle width: the shingles of several items, sorted, and in how many each is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, use, shingles in _item_shingles(iter([batch]), width):
                own = np.unique(shingles)
                yield pa.RecordBatch.from_pydict({"width": pa.array(np.full(len(own), use, np.int32)), "shingle": own.view(np.int64)})

    counts = benchmark.select("item_id", "text").mapInArrow(run, "width int, shingle long").groupBy("width", "shingle").agg(
        F.count("*").alias("n")).where("n > 1").toArrow()
    widths, shingles, n = (counts[c].to_numpy() for c in ("width", "shingle", "n"))
    order = np.argsort(shingles.view(np.uint64))
    widths, shingles, n = widths[order], shingles.view(np.uint64)[order], n[order]
    return {int(use): (shingles[widths == use], n[widths == use]) for use in np.unique(widths)}


def index_items(ids: list, texts: list[str], width: int, shared: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[Items]:
    """Index items by shingle width, given the shared shingles of the whole benchmark."""
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["n", "text"])
    by_width: dict[int, list[tuple[object, np.ndarray]]] = {}
    for n, use, shingles in _item_shingles(iter([batch]), width):
        by_width.setdefault(use, []).append((ids[n], shingles))
    found = []
    for use, items in by_width.items():
        several, counts = shared.get(use, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        known = np.unique(np.concatenate([several, *(s for _, s in items)]))
        spread = np.ones(len(known), np.int64)
        spread[np.searchsorted(known, several)] = counts
        bits = [np.unpackbits(s.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64) for _, s in items]
        codes = np.array([_fingerprint(b, len(s)) for b, (_, s) in zip(bits, items)])
        sizes, postings = np.array([len(s) for _, s in items]), {}
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            keys = (codes[own].astype(np.int64) + 256 * np.arange(8)).ravel()
            order = np.argsort(keys, kind="stable")
            postings[int(size)] = keys[order], np.repeat(own, 8)[order]
        found.append(Items(use, [i for i, _ in items], sizes, [s for _, s in items], known, spread, codes, postings))
    return found


def _similarity(items: Items, a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle multisets."""
    kinds, n = np.unique(np.concatenate((a, b)), return_inverse=True)
    in_a, in_b = np.bincount(n[: len(a)], minlength=len(kinds)), np.bincount(n[len(a) :], minlength=len(kinds))
    weight = items.weights(kinds)
    return float((np.minimum(in_a, in_b) * weight).sum() / (np.maximum(in_a, in_b) * weight).sum())


def _candidates(items: Items, size: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, item) pairs within RADIUS bits, among items of ``size`` shingles."""
    posted, owners = items.postings[size]
    wanted = (codes[:, :, None] ^ FLIPS).astype(np.int64) + 256 * np.arange(8)[:, None]
    low, high = np.searchsorted(posted, wanted.ravel(), "left"), np.searchsorted(posted, wanted.ravel(), "right")
    n = high - low
    item = owners[np.arange(n.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n)]
    window = np.repeat(np.arange(len(codes)), n.reshape(len(codes), -1).sum(axis=1))
    near = np.bitwise_count(codes[window] ^ items.codes[item]).sum(axis=1) <= RADIUS
    pairs = np.unique(window[near] * len(items.ids) + item[near])
    return pairs // len(items.ids), pairs % len(items.ids)


def _search(items: Items, shingles: np.ndarray, known: np.ndarray, similarity: float) -> Iterator[tuple[object, int, float]]:
    """Best (item, first word, similarity) of each item found in one document, of
    whose shingles those in some item are marked as ``known``."""
    best: dict[int, tuple[float, int]] = {}
    before = np.concatenate(([0], np.cumsum(known)))
    lightest = 1 / (1 + np.log(items.spread.max()))
    for length in sorted(items.postings):
        # Of a longer item, the document lacks that many shingles at least.
        size = min(length, len(shingles))
        if size < similarity * (size + (length - size) * lightest) - 1e-9:
            break
        starts = np.flatnonzero(before[size:] - before[:-size] >= similarity * size - 1e-9)
        for group in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1) if len(starts) else ():
            for at in range(0, len(group), 1 << 12):
                own = group[at : at + (1 << 12)]
                part = shingles[own[0] : own[-1] + size]
                ones = np.zeros((len(part) + 1, 64), np.int32)
                np.cumsum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1), axis=0, out=ones[1:])
                codes = _fingerprint(ones[own - own[0] + size] - ones[own - own[0]], size)
                for window, item in zip(*_candidates(items, length, codes)):
                    start = own[window]
                    value = _similarity(items, shingles[start : start + size], items.shingles[item])
                    if value >= similarity - 1e-9 and value > best.get(item, (0,))[0]:
                        best[item] = value, int(start)
    for item, (value, start) in best.items():
        yield items.ids[item], start, value


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Where benchmark items stand in documents.

    Words are runs of letters and digits with A-Z folded; shingles are ``width`` of
    them.  Returns one row per document row and item found in it: doc_id, item_id,
    first_word (from 0) and similarity of its best window.  Items are looked up in
    blocks of BLOCK, each sent to a scan of the documents; the shingles that several
    items share go along with every block, at 16 bytes each, so that weights don't
    depend on the blocks.  An item of fewer than ``width`` words is found only in documents
    as short.  Null texts, and items without words, match nothing; repeated items each
    match; an empty table on either side gives no rows.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = max(1, -(-items.count() // BLOCK))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    shared = shared_shingles(items, width)
    result = None
    for block in range(blocks):
        own = numbered.where(F.col("block") == block).toArrow()
        index = documents.sparkSession.sparkContext.broadcast(
            index_items(own["item_id"].to_pylist(), own["text"].to_pylist(), width, shared))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_slices(batches):
                starts, _ = word_bounds(data, offsets, BETWEEN)
                words, ends = word_hashes(data, starts, BETWEEN), np.searchsorted(starts, offsets)
                found = []
                for items in index.value:
                    shingles = _shingles(words, items.width)
                    at = np.minimum(np.searchsorted(items.known, shingles), len(items.known) - 1)
                    known = items.known[at] == shingles
                    for doc in np.unique(np.searchsorted(ends, np.flatnonzero(known), "right") - 1):
                        if items.width < width <= ends[doc + 1] - ends[doc]:
                            continue  # a few words are no find in a longer document
                        own = slice(ends[doc], max(ends[doc], ends[doc + 1] - items.width + 1))
                        found += [(int(doc), *match) for match in _search(items, shingles[own], known[own], similarity)]
                if found:
                    doc, item, first, value = zip(*found)
                    kinds = {"item_id": item, "first_word": pa.array(first, pa.int32()), "similarity": value}
                    yield pa.RecordBatch.from_pydict({"doc_id": rows.column(0).take(pa.array(doc))} | kinds)

        part = documents.select("doc_id", "text").mapInArrow(
            run, f"doc_id {kind}, item_id {item_kind}, first_word int, similarity double")
        result = part if result is None else result.union(part)
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    found = stored(benchmark_matches(documents, benchmark, width, similarity).select("doc_id").distinct())
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
