"""Removal of passages that repeat across documents, by sliding runs of sentences.

From every sentence on, and up to every sentence, the shortest run of several sentences
that has enough words is hashed; together they cover a passage to its last sentence.  Runs are compared over all documents; every occurrence but the first
(by doc_id, then position) is repeated text, and the sentences it covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import PRIME, SPACES, mix, stored, text_slices, word_bounds, word_hashes, _powers

STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
NEWLINE = 10
#: A sentence of so many words is divided, so that text without stops has runs too.
LONG = 50
#: A word divides a long sentence if its hash is the least among so many words on either side.
REACH = 8


def _divided(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``first``, where sentences start among the word hashes, with the places that
    divide long ones.  They depend on the words around them alone, so a copy is divided
    alike wherever it stands; what is still long, such as one word over and over, is
    divided at even steps."""
    def place() -> tuple[np.ndarray, np.ndarray]:
        size = np.diff(np.append(first, len(words)))
        return np.arange(len(words)) - np.repeat(first, size), np.repeat(size, size)

    at, size = place()
    if not (size >= LONG).any():
        return first
    least = np.flatnonzero((size >= LONG) & (at >= REACH) & (at + REACH < size))
    for k in range(1, REACH + 1):
        least = least[(words[least] < words[least - k]) & (words[least] <= words[least + k])]
    first = np.union1d(first, least)
    at, size = place()
    return np.union1d(first, np.flatnonzero((size >= LONG) & (at % (LONG // 2) == 0)))


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each sentence: where its first word starts, a hash of its words, their
    number, and its text.  A sentence ends at a line break, or at a stop before
    white space; one without words belongs to the sentence before it.  The parts of a
    divided long sentence count as sentences."""
    starts, _ = word_bounds(data, offsets)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    ends = data == NEWLINE
    ends[:-1] |= STOPS[data[:-1]] & SPACES[data[1:]]
    number = np.concatenate(([0], np.cumsum(ends)))[starts] + np.searchsorted(offsets, starts, "right")
    first = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
    words = word_hashes(data, starts)
    first = _divided(words, first)
    up, down = _powers(len(starts))
    hashes = mix(np.add.reduceat(words * up[: len(starts)], first) * down[first])
    return starts[first], hashes, np.diff(np.append(first, len(starts))), np.searchsorted(offsets, starts[first], "right") - 1


def _runs(data: np.ndarray, offsets: np.ndarray, sentences: int, words: int) -> tuple[np.ndarray, ...]:
    """Of each run: its text, the number of its first sentence in that text, the
    number after its last one, and a hash."""
    _, hashes, sizes, owner = _sentences(data, offsets)
    total = np.concatenate(([0], np.cumsum(sizes)))
    end = np.maximum(np.arange(len(sizes)) + sentences, np.searchsorted(total, total[:-1] + words))
    begin = np.flatnonzero(end <= np.searchsorted(owner, owner, "right"))
    end = end[begin]
    # The shortest run up to each sentence, where it isn't also the shortest from its start.
    until = np.arange(1, len(sizes) + 1)
    start = np.minimum(until - sentences, np.searchsorted(total, total[1:] - words, "right") - 1)
    until = until[start >= np.searchsorted(owner, owner)]
    start = start[until - 1]
    ends = np.zeros(len(sizes) + 1, np.int64)
    ends[begin] = end
    new = ends[start] != until
    begin, end = np.append(begin, start[new]), np.append(end, until[new])
    up, down = _powers(len(hashes) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)))
    run = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64) * np.uint64(PRIME))
    first = np.searchsorted(owner, owner[begin])
    return owner[begin], begin - first, end - first, run


def repeated_runs(documents: DataFrame, sentences: int = 2, words: int = 12) -> DataFrame:
    """(doc_id, first, until): runs of sentences, numbered from 0, that occurred before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            text, first, until, code = _runs(data, offsets, sentences, words)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), pa.array(first.astype(np.int32)), pa.array(until.astype(np.int32)), pa.array(code.view(np.int64))],
                ["doc_id", "first", "until", "code"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = stored(documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, first int, until int, code long"))
    place = F.struct("doc_id", "first")
    earliest = runs.groupBy("code").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
    earliest = stored(earliest.where("n > 1").select("code", "earliest"))
    return runs.join(earliest, "code").where(place > F.col("earliest")).select("doc_id", "first", "until")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, last = batch.schema.get_field_index("text"), batch.num_columns - 1
        texts, counts = [], []
        for text, runs in zip(batch.column(at).to_pylist(), batch.column(last).to_pylist()):
            gone = 0
            if text is not None and runs:
                raw = text.encode()
                starts = _sentences(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0]
                marks = np.zeros(len(starts) + 1, np.int64)
                np.add.at(marks, [r["first"] for r in runs], 1)
                np.add.at(marks, [r["until"] for r in runs], -1)
                cut = np.cumsum(marks[:-1]) > 0
                gone = int(cut.sum())
                bounds = [*starts.tolist(), len(raw)]
                text = (raw[: bounds[0]] + b"".join(raw[a:b] for a, b, c in zip(bounds, bounds[1:], cut) if not c)).decode()
            texts.append(text)
            counts.append(gone)
        columns = [*batch.columns[:last], pa.array(counts, pa.int32())]
        columns[at] = pa.array(texts, batch.schema.field(at).type)
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:last], "removed_sentences"])


def without_repeated_passages(documents: DataFrame, sentences: int = 2, words: int = 12) -> DataFrame:
    """The documents without the sentences of passages that occurred before.

    A passage is a run of at least ``sentences`` sentences with at least ``words``
    words in all; A-Z are folded and white space doesn't matter.  A sentence of LONG words
    or more counts as several, so it is a passage by itself.  All rows and columns
    stay, with ``removed_sentences`` added (it replaces a column of that name); a null
    text stays null, a row without an id is left alone, and rows that share an id
    lose the same sentences, as far as they have them.
    """
    runs = "runs".ljust(1 + max(map(len, documents.columns)), "_")  # longer than any name of theirs
    found = repeated_runs(documents, sentences, words).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.struct("first", "until")).alias(runs))
    documents = documents.drop("removed_sentences")
    joined = documents.join(found, documents["doc_id"] == found["_id"], "left").select(documents["*"], runs)
    schema = documents.withColumn("removed_sentences", F.lit(0)).schema
    return joined.mapInArrow(_cut, schema)
