"""BPE encoding with marked word ends, and decoding.

Text is normalised (NFC, white space as single spaces, lower case) and cut into words.
The bytes of a word start as one symbol each, the last one marked as the word's end,
and are merged by rank from a priority queue over a linked list of symbols.  Decoding
joins the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame

from cartwheel.llm.tokens import Memory, coded, merge_by_rank

_NORMALISED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it is
    printable and no space, else the next unused one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(others)) for byte in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file says: strings by id, merges in order, and settings."""

    strings: list[str]
    merges: list[tuple[str, str]]
    pattern: str
    word_end: str
    added: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer's JSON file; refuse one with steps that this module lacks."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, (split, to_bytes) = content["model"], content["pre_tokenizer"]["pretokenizers"]
        expected = [
            content["normalizer"]["normalizers"] == _NORMALISED, content["post_processor"] is None, content["decoder"] is None,
            (split["type"], split["behavior"], split["invert"]) == ("Split", "Removed", True),
            (to_bytes["type"], to_bytes["add_prefix_space"], to_bytes["use_regex"]) == ("ByteLevel", False, False),
            not any(model[name] for name in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")),
            not any(token[name] for token in content["added_tokens"] for name in ("single_word", "lstrip", "rstrip", "normalized")),
        ]
        if not all(expected):
            raise ValueError(f"{path} asks for steps that are not supported")
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        ids = model["vocab"] | added
        strings = sorted(ids, key=ids.get)
        if [ids[string] for string in strings] != list(range(len(ids))):
            raise ValueError("the ids of a vocabulary must run from 0 without gaps")
        merges = [tuple(merge) for merge in model["merges"]]
        return cls(strings, merges, split["pattern"]["Regex"], model["end_of_word_suffix"], added)


class WordCoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.strings = vocabulary.strings
        ids = {string: i for i, string in enumerate(self.strings)}
        self.inner = [ids[character] for character in byte_characters()]
        self.last = [ids[character + vocabulary.word_end] for character in byte_characters()]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(vocabulary.merges)}
        self.added = vocabulary.added
        self.parts_of = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split
        self.words_of = regex.compile(vocabulary.pattern).findall
        self.known = Memory(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        *inner, last = word.encode()
        ids = merge_by_rank([*map(self.inner.__getitem__, inner), self.last[last]], lambda a, b: self.merges.get((a, b)))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # One character at a time is lower-cased, so a final capital sigma is no exception.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.known.__getitem__, self.words_of(text.lower())))

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text; the strings of added tokens stand for these."""
        if not any(string in text for string in self.added):
            return self._encode_plain(text)
        parts = self.parts_of(text)
        return b"".join(struct.pack("<I", self.added[part]) if i % 2 else self._encode_plain(part) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> bytes:
        """The vocabulary's strings for packed ids, with spaces between them, as UTF-8."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).encode()


def token_ids(documents: DataFrame, vocabulary: str, ids: bool = False) -> DataFrame:
    """Encode whole texts and decode the ids again, as :func:`cartwheel.llm.tokens.coded`
    says.  ``vocabulary`` is a tokenizer's JSON file on the machine that runs the driver
    program; it holds some tens of thousands of tokens."""
    read = Vocabulary.read(vocabulary)
    key = hashlib.sha256(repr(read).encode()).hexdigest()
    return coded(documents, read, key, WordCoder, ids)
