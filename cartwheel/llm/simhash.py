"""SimHash near-duplicate detection through an inverted index of fingerprint bytes.

A 64-bit fingerprint has eight positional bytes.  Two fingerprints that differ in
at most ``bits`` bits differ in at most ``bits`` bytes, so they share at least
``8 - bits`` of them.  The index posts every distinct fingerprint under
combinations of its positional bytes, chosen so that any pair with that many
shared bytes meets in a posting; the shared bytes of a pair are counted, pairs
below the guaranteed number go, and the Hamming distance settles the rest.

A posting of many near copies is never paired with itself: its members are first
linked to its smallest fingerprint, and only fingerprints that this left in
another component than most of the posting are then compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import LOWER, SPACES, stored, text_slices, word_bounds
from cartwheel.operators.components import components

SEED = 42


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        starts, ends = word_bounds(data, offsets)
        last = np.searchsorted(starts, offsets[1:])  # words up to the end of each text
        first = np.concatenate(([0], last[:-1]))
        # Words joined by one space each, then every shingle is one slice.
        line, sizes = LOWER[data], ends - starts
        inside = ~SPACES[data]
        joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
        to = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
        joined[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = line[inside]
        counts = np.where(last > first, np.maximum(last - first - words + 1, 1), 0)
        begin = np.arange(int(counts.sum())) + np.repeat(first - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        end = np.minimum(begin + words, np.repeat(last, counts)) - 1
        raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(raw[a:b], SEED) for a, b in zip(to[begin].tolist(), (to[end] + sizes[end]).tolist())), np.uint64, len(begin))
        found = np.zeros((len(rows), 8), np.uint8)
        at = 0
        filled = np.flatnonzero(counts)
        for row in filled:  # bit counts of one text at a time bound the memory to 64 bytes a shingle
            n = int(counts[row])
            bits = np.unpackbits(hashes[at : at + n].view(np.uint8).reshape(n, 8), axis=1)
            found[row] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n)
            at += n
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found.reshape(-1).view(np.int64))], ["doc_id", "code"])


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, code): the SimHash of each whole text as a signed 64-bit number.

    A-Z are lower-cased; features are runs of ``words`` words, repeats included;
    a text with fewer words is one feature, a null or blank text has code 0.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, words), documents.select("doc_id", F.lit(0).cast("long").alias("code")).schema)


def byte_sets(bits: int, width: int = 4) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions such that every choice of ``8 - bits``
    shared positions holds at least one of them whole (greedy cover)."""
    width = min(width, 8 - bits)
    missing, chosen = set(combinations(range(8), 8 - bits)), []
    while missing:
        best = max(combinations(range(8), width), key=lambda s: sum(set(s) <= set(m) for m in missing))
        chosen.append(best)
        missing = {m for m in missing if not set(best) <= set(m)}
    return chosen


def _byte(code: Column, position: int) -> Column:
    return F.shiftrightunsigned(code, 8 * position).bitwiseAND(F.lit(255).cast("long"))


def _near(a: Column, b: Column, bits: int) -> Column:
    """Enough shared positional bytes, then few enough differing bits."""
    differ = a.bitwiseXOR(b)
    shared = reduce(Column.__add__, [(_byte(differ, i) == 0).cast("int") for i in range(8)])
    return (shared >= 8 - bits) & (F.bit_count(differ) <= bits)


def _postings(codes: DataFrame, bits: int) -> DataFrame:
    """Every code under each of its byte combinations, as one long key (the set's
    number above the bytes would not fit beside 4 bytes and more, so it is its own column)."""
    keys = [F.struct(F.lit(i).alias("bytes"), reduce(
        lambda x, y: x * 256 + y, [_byte(F.col("code"), p) for p in places]).alias("value"))
        for i, places in enumerate(byte_sets(bits))]
    return codes.withColumn("key", F.explode(F.array(*keys))).select(*codes.columns, "key.bytes", "key.value")


def links(codes: DataFrame, bits: int) -> DataFrame:
    """(src, dst) between codes: joins exactly those that chains of pairs within
    ``bits`` bits connect, without listing every pair of a dense group."""
    on = ["bytes", "value"]
    posted = _postings(codes.select("code"), bits)
    heads = stored(posted.groupBy(on).agg(F.min("code").alias("head"), F.max("code").alias("tail"))
                   .where("head < tail").select(*on, "head"))
    stars = posted.join(heads, on).where("code <> head").where(_near(F.col("code"), F.col("head"), bits))
    joined = stored(components(stars.select(F.col("code").alias("src"), F.col("head").alias("dst"))))
    # What the stars left apart: compare it with its whole posting.
    named = codes.select("code").join(joined.withColumnRenamed("node", "code"), "code", "left")
    named = named.select("code", F.coalesce("component", "code").alias("part"))
    posted = _postings(named, bits)
    mixed = posted.join(heads.select(on), on)
    most = stored(mixed.groupBy(on).agg(F.mode("part").alias("most"), F.min("part").alias("a"), F.max("part").alias("b"))
                  .where("a < b").select(*on, "most"))
    all_rows = stored(mixed.join(most, on))
    apart = all_rows.where("part <> most").select(*on, F.col("code").alias("other"), F.col("part").alias("other_part"))
    rest = all_rows.join(apart, on).where("part <> other_part").where(_near(F.col("code"), F.col("other"), bits))
    return joined.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(
        rest.select(F.col("code").alias("src"), F.col("other").alias("dst")))


def near_duplicates(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints chains of at most ``bits`` differing
    bits connect.

    Returns one row per input row: doc_id, code, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group.  Null and blank texts have the
    zero fingerprint and group like any other; repeated rows stay repeated; a row
    without an id gets its group's smallest id.  An empty table gives no rows.
    """
    coded = stored(fingerprints(documents, words))
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    parts = components(links(codes, bits))
    named = codes.join(parts.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "part", F.coalesce("component", "code"))
    named = stored(named.select("code", "part", "first_id"))
    least = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(least, "part").select("code", "component_id"))
    return coded.join(named, "code").select(
        "doc_id", "code", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """The documents that are the smallest id of their near-duplicate group."""
    found = near_duplicates(documents, words, bits)
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
