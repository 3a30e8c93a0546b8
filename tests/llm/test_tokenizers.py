"""Both tokenizers against the libraries that their vocabularies were made for."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest

from cartwheel.llm import bpe, word_bpe
from cartwheel.llm.tokens import merge_by_rank

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")
# Made-up pieces that are hard to split, normalise or merge.
PIECES = ["the", "ing", "A", "Bc", "é", "é", "Σ", "İ", "ß", "日本", "🙂", "9", "12", "!", "!!", "'s", "'LL", " ", "  ", "\n", "\t", "\xa0", "\x1c",
          "aaaa", "abab", "zzz", "<|endoftext|>", "<|startoftext|>", "<|end"]


def odd_texts(n: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_coders():
    import tiktoken
    tokens = bpe.read_ranks(RANKS)
    theirs = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    return bpe.ByteCoder(tokens), lambda text: (theirs.encode_ordinary(text), text.encode())


@pytest.fixture(scope="module")
def word_coders():
    from tokenizers import Tokenizer
    theirs = Tokenizer.from_file(WORDS)

    def both(text):
        ids = theirs.encode(text, add_special_tokens=False).ids
        return ids, theirs.decode(ids, skip_special_tokens=False).encode()
    return word_bpe.WordCoder(word_bpe.Vocabulary.read(WORDS)), both


@pytest.mark.parametrize("coders", ["byte_coders", "word_coders"])
def test_ids_and_decoded_text_equal_the_library(coders, request):
    ours, theirs = request.getfixturevalue(coders)
    tokens = bpe.read_ranks(RANKS)
    draw = random.Random(8)
    known = ["".join(t.decode("utf-8", "ignore") for t in draw.choices(tokens, k=draw.randint(1, 9))) for _ in range(3000)]
    for text in [*odd_texts(5000), *known, "ab" * 30_000, "".join(draw.choices("abcdefgh", k=30_000))]:
        ids, decoded = theirs(text)
        packed = ours.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids and ours.decode(packed) == decoded


@pytest.mark.parametrize("job,path,coders", [(bpe.token_ids, RANKS, "byte_coders"), (word_bpe.token_ids, WORDS, "word_coders")])
def test_each_document_is_encoded_whole(spark, job, path, coders, request):
    _, theirs = request.getfixturevalue(coders)
    texts = [None, "", *odd_texts(300), "One text. " * 20_000, "again", "again"]
    documents = spark.createDataFrame([(i, "x", t, "y") for i, t in enumerate(texts)], "doc_id int, n_tokens string, text string, token_ids string")
    found = {r.doc_id: r for r in job(documents, path, ids=True).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids, decoded = theirs(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (found[i].n_tokens, bytes(found[i].token_ids)) == (len(ids), packed)
        assert found[i].ids_sha256 == hashlib.sha256(packed).hexdigest() and found[i].decoded_sha256 == hashlib.sha256(decoded).hexdigest()
    assert job(documents.limit(0), path).count() == 0


def test_merges_follow_the_definition():
    draw = random.Random(9)
    for _ in range(300):
        ranks = {a + b: i for i, (a, b) in enumerate((x, y) for x in ("a", "b", "ab", "ba", "aa") for y in ("a", "b", "ab"))}
        ranks = {pair: rank for pair, rank in ranks.items() if draw.random() < 0.7}
        symbols = draw.choices("ab", k=draw.randint(0, 30))
        plain = list(symbols)
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(plain, plain[1:])) if a + b in ranks]:
            _, i = min(pairs)
            plain[i : i + 2] = [plain[i] + plain[i + 1]]
        assert merge_by_rank(symbols, lambda a, b: (ranks[a + b], a + b) if a + b in ranks else None) == plain
