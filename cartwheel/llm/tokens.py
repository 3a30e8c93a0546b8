"""What the tokenizers share: merging by rank, remembered pieces, and the Spark job
that encodes and decodes a table of documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Hashable, Iterator
from heapq import heappop, heappush
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Longer pieces are rarely met again and not remembered.
LONGEST_REMEMBERED = 48


class Coder(Protocol):
    """Packed ids are little-endian unsigned 32-bit integers."""

    def encode(self, text: str) -> bytes: ...

    def decode(self, ids: bytes) -> bytes: ...


class Memory(dict):
    """Remembers what ``make`` returned for short pieces, a bounded number of them."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, piece: str) -> bytes:
        made = self.make(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = made
        return made


def merge_by_rank(symbols: list, merge_of: Callable[[Hashable, Hashable], tuple[int, Hashable] | None]) -> list:
    """Merge neighbouring symbols until no pair can be: always the pair of lowest rank,
    the leftmost of equal ones.  ``merge_of`` gives a pair's rank and merged symbol.

    The symbols form a doubly linked list.  A queue holds the possible merges by rank;
    an entry is stale, and skipped, once one of its symbols has been merged otherwise.
    """
    symbols, end = [*symbols, None], len(symbols)
    before, after = list(range(-1, end)), list(range(1, end + 2))
    queue: list[tuple[int, int, Hashable, Hashable, Hashable]] = []

    def offer(left: int) -> None:
        a, b = symbols[left], symbols[after[left]]
        if b is not None and (merge := merge_of(a, b)):
            heappush(queue, (merge[0], left, a, b, merge[1]))

    for left in range(end - 1):
        offer(left)
    while queue:
        _, left, a, b, merged = heappop(queue)
        right = after[left]
        if symbols[left] != a or symbols[right] != b:
            continue
        symbols[left], symbols[right] = merged, None
        after[left] = after[right]
        before[after[left]] = left
        if before[left] >= 0:
            offer(before[left])
        offer(left)
    return [symbol for symbol in symbols if symbol is not None]


_CODERS: dict[str, Coder] = {}


def coded(documents: DataFrame, vocabulary: object, key: str, coder: Callable[[object], Coder], ids: bool) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``vocabulary`` is broadcast, and each worker makes one coder from it and keeps it
    under ``key``.  Returns one row per input row: doc_id, n_tokens, ids_sha256 (of the
    packed ids), decoded_sha256 (of the decoded bytes) and, with ``ids``, the packed
    token_ids.  A null text counts as empty and has no tokens; repeated rows stay; an
    empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CODERS:
            _CODERS.clear()
            _CODERS[key] = coder(shared.value)
        own = _CODERS[key]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                packed = [own.encode(text or "") for text in part.column(1).to_pylist()]
                columns = {
                    "doc_id": part.column(0),
                    "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                    "decoded_sha256": pa.array([hashlib.sha256(own.decode(p)).hexdigest() for p in packed]),
                }
                if ids:
                    columns["token_ids"] = pa.array(packed, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * ids
    return documents.select("doc_id", "text").mapInArrow(run, schema)
