"""Removal of repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent.  Two lines whose Jaccard
similarity reaches the threshold have two words in common that follow each other in both,
and the first such pair comes early, so only a line's first pairs are posted.  Few lines
share a pair by chance, and pairs that only one line has are left out before anything
else is moved.  Length, position and a parity sketch of the whole set rule out most lines
that still meet by chance, and what is left is verified on the full sets.  A line goes if
a line before it (by doc_id, then line number) is similar enough.

Equal sets are merged before anything is posted.  The postings of a pair lie sorted by
size, so a set's possible partners are its neighbours: each posting is held against them,
and against the pair's earliest one, in a single pass.  The closest partner is verified;
only where that is no match are the others compared too, up to the first that is similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import marked, mix, scratch, stored, text_slices, word_bounds, word_hashes

RARITY = 22  # words are counted in 2**RARITY buckets; the order needs no exact counts
NEWLINE = 10
BLOCK = 1 << 14  # buckets whose counts are moved together
KEYS = 20  # about 2**KEYS keys of postings are held against each other at once
COUNTS = 16  # parts of a set whose sizes, modulo 16, are kept
WIDE = 4  # numbers of 64 parities each, for sets whose words are compared
NEAREST = 128  # sets on either side that a posting is held against


def _line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the running number of each word's line, and the running number
    of each text's first line."""
    starts, _ = word_bounds(data, offsets)
    breaks = np.concatenate(([0], np.cumsum(data == NEWLINE)))
    first = breaks[offsets[:-1]] + np.arange(len(offsets) - 1)
    return word_hashes(data, starts), breaks[starts] + np.searchsorted(offsets, starts, "right") - 1, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words are in each bucket, as rows of BLOCK counts."""
    total = np.zeros(1 << RARITY, np.uint32)
    for _, data, offsets in text_slices(batches):
        np.add.at(total, (_line_words(data, offsets)[0] >> np.uint64(64 - RARITY)).astype(np.int64), np.uint32(1))
    for block, counts in enumerate(total.reshape(-1, BLOCK)):
        if counts.any():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [counts.tobytes()]})


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequency classes of blocks, from all their counts."""
    total = {}
    for batch in batches:
        for block, counts in zip(*(column.to_pylist() for column in batch.columns)):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    for block, counts in total.items():
        classes = np.minimum(63, 2 * np.log2(1 + counts)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "classes": [classes.tobytes()]})


def word_frequency(documents: DataFrame, folder: str | None = None) -> np.ndarray:
    """Frequency class of each word bucket, from all words of all documents: twice the
    binary logarithm of their count.  The table has 2**RARITY entries at any size."""
    counts = documents.select("text").mapInArrow(_count, "block int, counts binary").repartition("block")
    classes = np.zeros((1 << RARITY) // BLOCK * BLOCK, np.uint8).reshape(-1, BLOCK)  # it is sent to every executor
    for row in stored(counts.mapInArrow(_classes, "block int, classes binary"), folder).toArrow().to_pylist():
        classes[row["block"]] = np.frombuffer(row["classes"], np.uint8)
    return classes.ravel()


def _sets(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per line with words: its place, the key, sketch and size of its word set,
    and 32 bits of each word's hash from the rarest on, end to end as one value."""
    for rows, data, offsets in text_slices(batches):
        words, line, first = _line_words(data, offsets)
        if not len(words):
            continue
        # Sort by line, frequency class and part of the hash in one number, and drop repeats.
        new = np.append(True, line[1:] != line[:-1])
        present, line = line[new], np.cumsum(new) - 1
        order = classes[(words >> np.uint64(64 - RARITY)).astype(np.int64)].astype(np.uint64) << np.uint64(34) | words & np.uint64((1 << 34) - 1)
        coded = line.astype(np.uint64) << np.uint64(40) | order
        by_code = np.argsort(coded)
        if ((np.diff(coded[by_code]) == 0) & (np.diff(words[by_code]) != 0)).any():
            by_code = np.lexsort((words, coded))  # different words of a line agree in that part
        words, line = words[by_code], line[by_code]
        new = np.append(True, (words[1:] != words[:-1]) | (line[1:] != line[:-1]))
        words, line = words[new], line[new]
        begin = np.searchsorted(line, np.arange(len(present)))
        ends = np.append(begin, len(line))
        spread = mix(words)
        key = np.add.reduceat(spread, begin)
        sketch = np.bitwise_xor.reduceat(np.uint64(1) << (spread >> np.uint64(58)), begin)
        inside = np.bincount(line * COUNTS + (spread & np.uint64(COUNTS - 1)).astype(np.int64), minlength=COUNTS * len(present))
        counts = ((inside.reshape(-1, COUNTS) & 15).astype(np.uint64) << np.arange(0, 4 * COUNTS, 4, dtype=np.uint64)).sum(1, dtype=np.uint64)
        short = (spread >> np.uint64(32)).astype(np.uint32)
        owner = np.searchsorted(first, present, "right") - 1
        yield pa.RecordBatch.from_arrays([
            rows.column(0).take(pa.array(owner)), pa.array((present - first[owner]).astype(np.int32)),
            pa.array(key.view(np.int64)), pa.array(sketch.view(np.int64)), pa.array(counts.view(np.int64)), pa.array(np.diff(ends).astype(np.int32)),
            pa.Array.from_buffers(pa.binary(), len(present), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(short)]),
        ], ["doc_id", "line", "key", "sketch", "counts", "size", "words"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``words`` as lists of numbers; nothing is copied."""
    for batch in batches:
        at = batch.schema.get_field_index("words")
        packed = batch.column(at).cast(pa.binary())
        _, offsets, data = packed.buffers()
        begin = np.frombuffer(offsets, np.int32)[packed.offset : packed.offset + len(packed) + 1] // 4 if len(packed) else np.zeros(1, np.int32)
        words = pa.Array.from_buffers(pa.int32(), data.size // 4 if data else 0, [None, data or pa.py_buffer(b"")])
        yield batch.set_column(at, "words", pa.ListArray.from_arrays(pa.array(begin), words))


def _keys(batch: pa.RecordBatch, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the sets of a batch are posted under: row, place and 64-bit key of each posting.

    Of two similar sets, let one have s words, o of them in the other.  Each word that
    only one of the sets has parts two common words at most, so the first common words
    that follow each other in both start at place s - o * (2 - 1 / similarity) at most.
    There are such words unless the sets are too small; these are posted by single words too.
    """
    lists = batch.column(batch.schema.get_field_index("words"))
    offsets, words = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy().view(np.uint32).astype(np.uint64)
    size = np.diff(offsets)
    common = np.ceil(similarity * size - 1e-9)  # at least

    def posted(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = n.astype(np.int64)
        return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)

    row, place = posted(np.clip(np.floor(size - common * (2 - 1 / similarity) + 1e-9) + 1, 0, np.maximum(size - 1, 0)))
    at = offsets[row] + place
    pairs = mix(words[at] << np.uint64(32) | words[np.minimum(at + 1, len(words) - 1)])
    both = size + common  # words of the set and its smallest partner
    small = (3 * similarity / (1 + similarity) - 1) * both <= 1 + 1e-9
    alone, first = posted(np.where(small, size - common + 1, 0))
    return np.append(row, alone), np.append(place, first), np.append(pairs, mix(words[offsets[alone] + first]))


def _dealt(batches: Iterator[pa.RecordBatch], similarity: float, bits: int) -> Iterator[pa.RecordBatch]:
    """The keys of all postings, dealt by their first ``bits`` bits; each row has the next
    32 bits of many keys.  A key that comes often is put out twice."""
    def put_out(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        codes = np.sort(np.concatenate(keys) >> np.uint64(32 - bits))
        codes = codes[np.append([True, True], codes[2:] != codes[:-2])[: len(codes)]]
        part = (codes >> np.uint64(32)).astype(np.int32)
        begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        for i, j in zip(begin, np.append(begin[1:], len(part))):
            yield pa.RecordBatch.from_pydict({"part": part[i : i + 1], "codes": [codes[i:j].astype(np.uint32).tobytes()]})

    keys, n = [], 0
    for batch in _unpacked(batches):
        keys.append(_keys(batch, similarity)[2])
        n += len(keys[-1])
        if n >= 1 << 22:
            yield from put_out(keys)
            keys, n = [], 0
    if n:
        yield from put_out(keys)


def _repeated(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Per part, 2**``slots`` bits that mark the keys which come more than once; the rows
    are sorted by part."""
    def marks(part: int, codes: list[bytes]) -> pa.RecordBatch:
        found = np.sort(np.frombuffer(b"".join(codes), np.uint32))
        bits = np.zeros(1 << slots, bool)
        bits[found[1:][found[1:] == found[:-1]] >> np.uint32(32 - slots)] = True
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(bits).tobytes()]})

    current, held = None, []
    for batch in batches:
        for part, codes in zip(*(column.to_pylist() for column in batch.columns)):
            if part != current and held:
                yield marks(current, held)
                held = []
            current = part
            held.append(codes)
    if held:
        yield marks(current, held)


def _shared_keys(sets: DataFrame, similarity: float, words: int, folder: str) -> np.ndarray:
    """A bitmap by the first bits of a key, of those keys that several sets are posted
    under.  It has from 2**20 to 2**28 slots (32 MB), by the number of ``words`` in all
    sets; few others are marked too."""
    bits = max(0, min(20, words.bit_length() - KEYS))
    slots = max(20, min(28, words.bit_length())) - bits
    dealt = sets.select("words").mapInArrow(lambda batches: _dealt(batches, similarity, bits), "part int, codes binary")
    found = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _repeated(batches, slots), "part int, bits binary")
    bitmap = np.zeros((1 << bits, (1 << slots) // 8), np.uint8)
    for row in stored(found, folder).toArrow().to_pylist():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _postings(batches: Iterator[pa.RecordBatch], similarity: float, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, sketches and place of each set, once per key that other sets may have too;
    32 bits of the key as ``word``."""
    slots = (8 * len(shared)).bit_length() - 1
    for batch in _unpacked(batches):
        row, place, key = _keys(batch, similarity)
        slot = (key >> np.uint64(64 - slots)).astype(np.int64)
        at = np.flatnonzero(shared[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
        sets = batch.select(["size", "sketch", "counts", "doc_id", "line"]).take(pa.array(row[at]))
        yield pa.RecordBatch.from_arrays([*sets.columns, pa.array(place[at].astype(np.int32)), pa.array(key[at].astype(np.uint32).view(np.int32))],
                                         [*sets.schema.names, "place", "word"])


def _near_size(a: np.ndarray | Column, b: np.ndarray | Column, similarity: float) -> np.ndarray | Column:
    return (a >= similarity * b - 1e-9) & (b >= similarity * a - 1e-9)


def _may_match(a: dict, b: dict, similarity: float, lib) -> np.ndarray | Column:
    """Length, positional and two sketch filters on the postings of two sets; each keeps
    every pair that is similar.  The parities of parts of two sets differ in no more
    places than the sets do; nor do the sizes of their parts, which tell long lines
    apart.  ``lib`` has the functions for arrays or columns."""
    sizes = a["size"] + b["size"]
    needed = lib.ceil(similarity / (1 + similarity) * sizes - 1e-9)  # shared words that the similarity takes
    room = lib.least(a["place"], b["place"]) + lib.least(a["size"] - a["place"], b["size"] - b["place"])
    return _near_size(a["size"], b["size"], similarity) & (room >= needed) & (
        lib.differing(a["sketch"], b["sketch"]) <= sizes - 2 * needed) & (lib.apart(a["counts"], b["counts"]) <= sizes - 2 * needed)


class _Arrays:
    ceil, least = np.ceil, np.minimum

    @staticmethod
    def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of differing bits; numpy counts those of the absolute value, so signs have to go."""
        return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)

    @staticmethod
    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The sum of differences of 16 numbers of 4 bits each, either way round."""
        a, b, top, low = np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64), np.uint64(0x8888888888888888), np.uint64(0x0F0F0F0F0F0F0F0F)
        less = lambda x, y: ((x | top) - (y & ~top)) ^ ((x ^ ~y) & top)  # modulo 16 in each part
        one = less(a, b)
        wide = ((one & top) >> np.uint64(3)) * np.uint64(15)
        one = (one & ~wide) | (less(np.uint64(0), one) & wide)
        return (((one & low) + ((one >> np.uint64(4)) & low)) * np.uint64(0x0101010101010101) >> np.uint64(56)).astype(np.int64)


class _Columns:
    ceil, least = F.ceil, F.least
    differing = staticmethod(lambda a, b: F.bit_count(a.bitwiseXOR(b)))

    @staticmethod
    def apart(a: Column, b: Column) -> Column:
        part = lambda c, i: F.shiftrightunsigned(c, 4 * i).bitwiseAND(F.lit(15))
        return sum((F.abs((part(a, i) - part(b, i) + 24).bitwiseAND(F.lit(15)) - 8) for i in range(COUNTS)), F.lit(0))


def _with_partners(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Postings that may have a partner, from postings sorted by word, size and place;
    with the closest partner before them as ``b``, and whether there may be others.

    By size, a set's possible partners lie next to it, so the neighbours are tested one
    step further at a time, as long as the word and a near size go on.  A posting whose
    row of neighbours is longer than that is kept in any case.  Only the neighbours and
    the word's earliest posting are kept from one batch to the next.
    """
    beside = NEAREST + 1
    rest, done = None, 0  # rows still needed, and how many of them were put out
    for batch in chain(batches, [None]):
        if batch is None and rest is None:
            return
        rows = pa.Table.from_batches([batch]) if batch is not None else rest.slice(0, 0)
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        until = len(rows) if batch is None else max(done, len(rows) - beside)
        of = {name: rows[name].to_numpy() for name in ("word", "size", "place", "sketch", "counts")}
        take = lambda places: {name: values[places] for name, values in of.items()}
        by_place = pc.sort_indices(rows, [("doc_id", "ascending"), ("line", "ascending")]).to_numpy()
        places = rows.select(["doc_id", "line"]).take(pa.array(by_place))
        same = np.logical_and(*(pc.equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy() for c in places.columns))
        rank = np.empty(len(rows), np.int64)  # a line that comes twice is not before itself
        rank[by_place] = np.maximum.accumulate(np.where(np.append(False, same)[: len(rows)], 0, np.arange(len(rows))))
        partner, before = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)  # any, and how many earlier ones
        none = 65 * len(rows)
        closest = np.full(len(rows), none)  # differing parities of the closest one before, times the rows, plus its rank
        close = lambda at, other: _Arrays.differing(of["sketch"][at], of["sketch"][other]) * len(rows) + rank[other]
        for way in (-1, 1):
            at = np.arange(done, until)
            for step in range(1, beside + 1):
                at = at[(at + way * step >= 0) & (at + way * step < len(rows))]
                other = at + way * step
                near = (of["word"][at] == of["word"][other]) & _near_size(of["size"][at], of["size"][other], similarity)
                at, other = at[near], other[near]
                if not len(at):
                    break
                if step == beside:  # too many to test
                    partner[at], before[at] = True, 2
                    break
                match = _may_match(take(at), take(other), similarity, _Arrays)
                partner[at[match]] = True
                earlier = match & (rank[other] < rank[at])
                later, other = at[earlier], other[earlier]
                before[later] += 1
                closest[later] = np.minimum(closest[later], close(later, other))
        # Each further word counts down, so the running minimum starts afresh with it.
        word = np.cumsum(np.append(0, of["word"][1:] != of["word"][:-1]))[: len(rows)] * len(rows)
        earliest = by_place[np.minimum.accumulate(rank - word) + word]
        at = np.arange(done, until)
        suits = (rank[at] > rank[earliest[at]]) & _may_match(take(at), take(earliest[at]), similarity, _Arrays)
        closest[at[suits]] = np.minimum(closest[at[suits]], close(at[suits], earliest[at[suits]]))
        at = at[partner[at] | suits]
        found = rows.take(pa.array(at))
        apart, other = np.divmod(closest[at], len(rows))
        places = rows.take(pa.array(by_place[other]))
        b = pa.StructArray.from_arrays([pa.array(apart.astype(np.int32)), *(places[c].combine_chunks() for c in ("doc_id", "line"))],
                                       ["apart", "doc_id", "line"], mask=pa.array(closest[at] == none))
        yield from found.append_column("b", b).append_column("more", pa.array(before[at] > 1)).combine_chunks().to_batches()
        # Go on with the earliest posting of the word at the cut, then its neighbours.
        keep = max(0, until - beside)
        if keep:
            rest = pa.concat_tables([rows.slice(int(earliest[keep]), 1), rows.slice(keep)])
            done = until - keep + 1
        else:
            rest, done = rows, until


def _similar(a: Column, b: Column, a_size: Column, b_size: Column, similarity: float) -> Column:
    """Whether two word sets of these sizes have the similarity."""
    needed = similarity / (1 + similarity) * (a_size + b_size) - 1e-9
    return F.size(F.array_intersect(a, b)) >= needed


def _with_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``words`` as lists, and the parities of 256 parts of each set."""
    for batch in _unpacked(batches):
        lists = batch.column(batch.schema.get_field_index("words"))
        begin, words = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint32)
        words = words[begin[0] : begin[-1]]
        bits = np.zeros((len(words), WIDE), np.uint64)
        bits[np.arange(len(words)), words >> np.uint32(30)] = np.uint64(1) << (words >> np.uint32(24) & np.uint32(63)).astype(np.uint64)
        parities = np.bitwise_xor.reduceat(bits, begin[:-1] - begin[0]) if len(batch) else bits
        for i in range(WIDE):
            batch = batch.append_column(f"wide{i}", pa.array(parities[:, i].view(np.int64)))
        yield batch


def _words_of(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Size, words and parities of the lines at ``places``, and of few others."""
    found = marked(lines, places, ["doc_id", "line"]).where("marked").select("doc_id", "line", "size", "words")
    kind = lines.schema["doc_id"].dataType.simpleString()
    wide = "".join(f", wide{i} long" for i in range(WIDE))
    return found.mapInArrow(_with_parities, f"doc_id {kind}, line int, size int, words array<int>{wide}").dropDuplicates(["doc_id", "line"])


def _verified(lines: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, line) of each line ``a`` that is similar to ``b``, for ``pairs`` (a, b) of
    lines.  Two words of a pair count as one if 32 bits of their hashes agree."""
    places = pairs.select("a.*").union(pairs.select("b.*")).distinct()
    sets = _words_of(lines, places)
    # Both joins are by the columns that the sets are dealt by, so their words move once.
    of = lambda name: sets.select(*(F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "line", "words", "size")))
    at = lambda name: (F.col(f"{name}.doc_id") == F.col(f"{name}_doc_id")) & (F.col(f"{name}.line") == F.col(f"{name}_line"))
    similar = _similar(*map(F.col, ("a_words", "b_words", "a_size", "b_size")), similarity)
    return pairs.join(of("a"), at("a")).join(of("b"), at("b")).where(similar).select("a.*").distinct()


def _with_similar(left: DataFrame, posted: DataFrame, lines: DataFrame, similarity: float, folder: str) -> DataFrame:
    """(doc_id, line) of each line posted in ``left`` that is similar to an earlier one in
    ``posted``.  Semi-joins take the first such partner and make no pairs, however many
    variants a line has: first by the filters alone, then by more parities, then, with the
    words of what is left, by the similarity itself.  Postings meet by word and band of
    sizes: similar lines are at most one band apart."""
    band = F.floor(F.log("size") / (1e-6 - math.log(similarity)))
    sides = [{name: F.col(f"{side}.{name}") for name in ("size", "place", "sketch", "counts")} for side in "ab"]
    before = (F.col("a.word") == F.col("b.word")) & (F.col("a.band") == F.col("b.band")) & F.expr(
        "struct(b.doc_id, b.line) < struct(a.doc_id, a.line)")
    meet = before & _may_match(*sides, similarity, _Columns)
    posted = marked(posted, left.select("word").distinct(), ["word"]).where("marked").drop("marked")  # few words are left
    a, b = left.withColumn("band", F.explode(F.sequence(band - 1, band + 1))).alias("a"), posted.withColumn("band", band).alias("b")
    a, b = stored(a.join(b, meet, "left_semi"), folder), stored(b.join(a, meet, "left_semi"), folder)
    place = ["doc_id", "line"]
    sets = stored(_words_of(lines, a.select(place).union(b.select(place)).distinct()).drop("size"), folder)
    # More parities rule out most of the pairs that still meet, so that few words are moved.
    sizes = F.col("a.size") + F.col("b.size")
    apart = sum((_Columns.differing(F.col(f"a.wide{i}"), F.col(f"b.wide{i}")) for i in range(WIDE)), F.lit(0))
    near = before & (apart <= sizes - 2 * F.ceil(similarity / (1 + similarity) * sizes - 1e-9))
    a, b = (side.join(sets.drop("words"), place).alias(name) for side, name in ((a, "a"), (b, "b")))
    a, b = stored(a.join(b, near, "left_semi"), folder), stored(b.join(a, near, "left_semi"), folder)
    words = sets.select(*place, "words")
    similar = _similar(F.col("a.words"), F.col("b.words"), *(side["size"] for side in sides), similarity)
    return a.join(words, place).alias("a").join(b.join(words, place).alias("b"), near & similar, "left_semi").select(place).distinct()


def similar_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, line) of every line that has a similar line before it; lines are
    numbered from 0.  A line without words is never similar to another."""
    with scratch(documents.sparkSession) as folder:
        return stored(_similar_lines(documents, similarity, folder))


def _similar_lines(documents: DataFrame, similarity: float, folder: str) -> DataFrame:
    classes = word_frequency(documents, folder)
    kind = documents.schema["doc_id"].dataType.simpleString()
    place = F.struct("doc_id", "line")
    lines = stored(documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        lambda batches: _sets(batches, classes),
        f"doc_id {kind}, line int, key long, sketch long, counts long, size int, words binary"), folder)
    first = stored(lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("copies")), folder)

    # Post each set once: its first line, if it has copies.  The few copies that are
    # marked by chance do no harm, so their words need not be moved to leave them out.
    once = marked(lines, first.select("first.*"), ["doc_id", "line"]).where("marked")
    keys = _shared_keys(once, similarity, lines.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], folder)
    posted = once.select("size", "sketch", "counts", "doc_id", "line", "words").mapInArrow(
        lambda batches: _postings(batches, similarity, keys),
        f"size int, sketch long, counts long, doc_id {kind}, line int, place int, word int")
    # Sizes rise for half of the words and fall for the others, so that a variant comes
    # after the group's earliest member under some word, whichever of them is longer.
    by_size = F.when(F.col("word") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    posted = posted.repartition("word").sortWithinPartitions("word", by_size, "doc_id", "line")
    shared = stored(posted.mapInArrow(
        lambda batches: _with_partners(batches, similarity),
        f"{', '.join(f'{c} {t}' for c, t in posted.dtypes)}, b struct<apart:int,doc_id:{kind},line:int>, more boolean"), folder)

    # Most sets are similar to their closest partner; only the others are held against all.
    unsure = shared.where("more or b is not null")
    closest = stored(unsure.groupBy("doc_id", "line").agg(F.min("b").alias("b")).select(
        "doc_id", "line", F.when(F.col("b").isNotNull(), F.struct("b.doc_id", "b.line")).alias("tried")), folder)
    pairs = closest.where("tried is not null").select(place.alias("a"), F.col("tried").alias("b"))
    settled = stored(_verified(lines, pairs, similarity), folder)
    # A posting is done with if the verified partner was its only one.
    unsettled = stored(closest.join(settled, ["doc_id", "line"], "left_anti"), folder)
    left = marked(unsure, unsettled, ["doc_id", "line"]).where("marked").drop("marked").join(unsettled, ["doc_id", "line"])
    left = stored(left.where("more or struct(b.doc_id, b.line) != tried").drop("b", "more", "tried"), folder)
    rest = _with_similar(left, shared.drop("b", "more"), lines, similarity, folder)

    copied = first.where("copies > 1")
    copies = lines.select("key", "doc_id", "line").join(copied, "key").where(place > F.col("first")).select("doc_id", "line")
    return copies.union(settled).union(rest).distinct()


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = []
        for text, gone in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            if text is not None and gone:
                gone = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def without_similar_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with every line removed that repeats or nearly repeats an
    earlier one, and ``removed_lines``, the numbers of those lines (from 0), which replaces
    a column of that name.

    Two lines are similar if the Jaccard similarity of their word sets (A-Z folded,
    split at white space) is at least ``similarity``.  All rows and columns of the
    input stay; a text may become empty, a null text stays null, a row without an id
    is left as it is, and rows that share an id also share the lines they lose.
    """
    documents = documents.drop("removed_lines")
    gone = similar_lines(documents, similarity).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines"))
    joined = documents.join(gone, documents["doc_id"] == gone["_id"], "left").select(
        documents["*"], F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
    return joined.mapInArrow(_without, joined.schema)
