"""Byte-level BPE encoding and decoding by backtracking over longest matches.

Merging a text by rank gives the one sequence of tokens in which every two neighbours
fit: merged by themselves, their joined bytes give back exactly these two.  So it can
be found without merging.  The tokens' bytes are mapped to Latin-1 characters and put
into the trie of an Aho-Corasick automaton, which tells how far a token may reach.  The
longest token at each place is tried first, and shorter ones where it does not fit.
There is one sequence up to any place, so a place from which nothing leads on is closed
for good, and the time is linear in the piece.  Which tokens fit is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from cartwheel.llm.tokens import REMEMBERED, Memory, coded, merge_by_rank

#: The split pattern of the vocabulary files: contractions, then letters, digits or
#: other signs with at most one leading space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space after a space, or at the end after one: such texts are not cut at spaces.
SPACE_RUN = re.compile(r" (?:\s|$)")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, lines))]
    tokens = [token for _, token in sorted(ranked)]
    if [rank for rank, _ in sorted(ranked)] != list(range(len(ranked))):
        raise ValueError("the ids of a rank file must run from 0 without gaps")
    return tokens


class ByteCoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.words_of = regex.compile(PATTERN).findall
        self.merging = {token: i for token, i in self.ids.items() if self._merged(token) == [token]}  # merges lead to them
        self.automaton = ahocorasick.Automaton()
        for token in self.merging:
            self.automaton.add_word(token.decode("latin-1"), len(token))
        self.longest = max(map(len, self.merging))
        self.fitting: dict[tuple[int, int], bool] = {}
        self.pieces = Memory(self._encode_piece)
        self.words = Memory(self._encode_after_space)

    def _merged(self, data: bytes) -> list[bytes]:
        """The tokens that merging by rank makes of these bytes."""
        ids = self.ids
        return merge_by_rank([data[i : i + 1] for i in range(len(data))],
                             lambda a, b: (ids[a + b], a + b) if a + b in ids else None)

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens fit, found out and remembered."""
        if len(self.fitting) >= REMEMBERED:
            self.fitting.clear()
        pair = [self.tokens[left], self.tokens[right]]
        fit = self.fitting[left, right] = self._merged(b"".join(pair)) == pair
        return fit

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ids:
            return [self.ids[piece]]
        text, size, fitting = piece.decode("latin-1"), len(piece), self.fitting
        # Up to where a place's next token to try may reach; the place itself closes it.
        ends: dict[int, int] = {}
        path: list[int] = []
        places = [0]
        while (at := places[-1]) < size:
            end = ends.get(at)
            if end is None:
                end = at + self.automaton.longest_prefix(text[at : at + self.longest])
            if end == at:
                places.pop()
                path.pop()
                continue
            ends[at] = end - 1
            token = self.merging.get(piece[at:end])
            if token is None or ends.get(end) == end:
                continue
            if path:
                fit = fitting.get((path[-1], token))
                if not (self._fit(path[-1], token) if fit is None else fit):
                    continue
            path.append(token)
            places.append(end)
        return path

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_after_space(self, word: str) -> bytes:
        # Letters only are one match of the pattern.
        return self._encode_piece(" " + word) if word.isalpha() else self._encode_text(" " + word)

    def _encode_text(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.words_of(text)))

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text.

        A match of the pattern never reaches over a space before another sign, so a
        text without runs of white space is cut there and known words are looked up.
        """
        if SPACE_RUN.search(text):
            return self._encode_text(text)
        first, *words = text.split(" ")
        return self._encode_text(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_ids(documents: DataFrame, vocabulary: str, ids: bool = False) -> DataFrame:
    """Encode whole texts and decode the ids again, as :func:`cartwheel.llm.tokens.coded`
    says.  ``vocabulary`` is a rank file on the machine that runs the driver program; it
    holds some tens of thousands of tokens.  Special tokens are ordinary text."""
    tokens = read_ranks(vocabulary)
    key = hashlib.sha256(b"\n".join(map(base64.b64encode, tokens))).hexdigest()
    return coded(documents, tokens, key, ByteCoder, ids)
