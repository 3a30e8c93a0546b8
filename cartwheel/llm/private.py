"""Personal data in text: fixed patterns, and a skip-chain conditional random field.

E-mail addresses, IP addresses, payment cards and phone numbers are first found by
fixed patterns.  A random field over the tokens with digits or an at sign then finds
what a pattern misses, such as a number that runs into the one beside it.  Its nodes
share potentials with the token next to them and with the previous token of the same
content, however far away, so repeated mentions in a document agree; loopy message
passing combines them.  The field learns from the patterns' own matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.training import first_by_hash

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # index in KINDS, start, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, so starts inside one are ruled out.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, in linear time: from each at sign, the name
    reaches back over all letters that may be in it and are not in use yet."""
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield 0, start, domain.end()
            used = domain.end()
        else:
            used = max(used, at)
        at = text.find("@", max(at + 1, used))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start.  IP parts are at most 255,
    cards have 16 to 19 digits and a right check digit, phones 8 to 15 digits."""
    if not TELLING.search(text):
        return []
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    small = lambda part: len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255
    return [
        *_emails(text),
        *((1, *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))),
        *((2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and luhn(d)),
        *((3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15),
    ]


def _tokens(text: str) -> list[tuple[int, int]]:
    """Places of the tokens with a digit or an at sign, without punctuation around."""
    found = []
    for match in TOKEN.finditer(text):
        bare = match[0].strip("\"'.,;:!?|<>")
        if bare:
            start = match.start() + match[0].index(bare)
            found.append((start, start + len(bare)))
    return found


def _features(token: str) -> np.ndarray:
    """What a token looks like; the last feature is always on."""
    digits = re.sub("[^0-9]", "", token)
    n, letters = len(digits), any(map(str.isalpha, token))
    parts = token.split(".")
    return np.array([
        "@" in token, "@" in token and "." in token.rpartition("@")[2], letters, "=" in token,
        len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts), len(parts) == 4,
        token[0] == "+", token[0] == "+" and n <= 3, token[0] == "(" and token[-1] == ")", "-" in token and not letters,
        n <= 2, 3 <= n <= 5, 6 <= n <= 7, 8 <= n <= 15, 16 <= n <= 19, n > 19, digits == token,
        digits == token and 16 <= n <= 19 and luhn(digits), "." in token, True], float)


@dataclass(frozen=True)
class Field:
    """Node weights by feature and label, and potentials of neighbours and repeats.
    Label 0 is no personal data, the others are KINDS."""

    node: np.ndarray
    beside: np.ndarray  # label on the left x label on the right
    again: np.ndarray  # earlier mention x later mention


def _graph(texts: list[str], tokens: list[list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all tokens, and the edges: neighbours at most one sign apart, and
    consecutive mentions of the same letters and digits in one text."""
    rows, beside, again = [], [], []
    for text, own in zip(texts, tokens):
        seen: dict[str, int] = {}
        for i, (start, end) in enumerate(own):
            token, node = text[start:end], len(rows)
            if i and start - own[i - 1][1] <= 1:
                beside.append((node - 1, node))
            key = re.sub(r"[\W_]", "", token).lower()
            if len(key) >= 4:
                if key in seen:
                    again.append((seen[key], node))
                seen[key] = node
            rows.append(_features(token))
    pairs = lambda edges: np.array(edges, np.int64).reshape(-1, 2)
    return np.array(rows, float).reshape(-1, len(_features("0"))), pairs(beside), pairs(again)


def fit(texts: list[str], steps: int = 400, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Learn from pattern matches by pseudo-likelihood: each token's label given its
    looks and the labels of the tokens it shares an edge with."""
    tokens, labels = [_tokens(text) for text in texts], []
    for text, own in zip(texts, tokens):
        spans = pattern_spans(text)
        labels += [next((k + 1 for k, a, b in spans if a < end and start < b), 0) for start, end in own]
    x, beside, again = _graph(texts, tokens)
    size = len(KINDS) + 1
    if not len(x):
        return Field(np.eye(1, size).repeat(len(_features("0")), 0), np.zeros((size, size)), np.zeros((size, size)))
    y = np.eye(size)[labels]
    left, right, near = np.zeros_like(y), np.zeros_like(y), np.zeros_like(y)
    np.add.at(left, beside[:, 1], y[beside[:, 0]])
    np.add.at(right, beside[:, 0], y[beside[:, 1]])
    np.add.at(near, again[:, 1], y[again[:, 0]])
    np.add.at(near, again[:, 0], y[again[:, 1]])
    z = np.hstack((x, left, right, near))
    w, m, v = (np.zeros((z.shape[1], size)) for _ in range(3))
    for step in range(1, steps + 1):
        p = z @ w
        p = np.exp(p - p.max(axis=1, keepdims=True))
        slope = z.T @ (p / p.sum(axis=1, keepdims=True) - y) / len(y) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    node, left, right, near = np.split(w, np.cumsum([x.shape[1], size, size]))
    return Field(node, (left + right.T) / 2, (near + near.T) / 2)


def marginals(field: Field, x: np.ndarray, beside: np.ndarray, again: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Label probabilities of all tokens by damped loopy belief propagation."""
    own = x @ field.node
    source = np.concatenate((beside[:, 0], again[:, 0], beside[:, 1], again[:, 1]))
    target = np.concatenate((beside[:, 1], again[:, 1], beside[:, 0], again[:, 0]))
    potential = np.concatenate([np.broadcast_to(p, (n, *p.shape)) for p, n in (
        (field.beside, len(beside)), (field.again, len(again)), (field.beside.T, len(beside)), (field.again.T, len(again)))])
    half = len(source) // 2
    back = np.concatenate((np.arange(half, 2 * half), np.arange(half)))
    sent = np.zeros((len(source), own.shape[1]))
    belief = own
    for _ in range(rounds if half else 0):
        told = (belief[source] - sent[back])[:, :, None] + potential
        top = told.max(axis=1)
        new = top + np.log(np.exp(told - top[:, None]).sum(axis=1))
        sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
    p = np.exp(belief - belief.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def field_spans(field: Field, texts: list[str], known: list[list[Span]], sure: float = 0.9) -> list[list[Span]]:
    """Spans the field adds to the known ones: tokens that are at least ``sure`` of
    their kind and touch no known span; neighbours that are parts of a phone number
    make one span."""
    tokens = [[(a, b) for a, b in _tokens(text)] for text in texts]
    x, beside, again = _graph(texts, tokens)
    if not len(x):
        return [[] for _ in texts]
    p, at, result = marginals(field, x, beside, again), 0, []
    for own, spans in zip(tokens, known):
        label, certain = p[at : at + len(own)].argmax(axis=1), p[at : at + len(own)].max(axis=1)
        at += len(own)
        taken, added, i = sorted((a, b) for _, a, b in spans), [], 0
        for (start, end), kind, chance in zip(own, label, certain):
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if not kind or chance < sure or i < len(taken) and taken[i][0] < end:
                continue
            if kind == 4 and added and added[-1][0] == 3 and start - added[-1][2] <= 1:
                added[-1] = 3, added[-1][1], end
            else:
                added.append((int(kind) - 1, start, end))
        result.append(added)
    return result


def train(documents: DataFrame, most: int = 3000) -> Field:
    """Fit the field on at most ``most`` documents that hold a digit or an at sign."""
    telling = documents.where("doc_id is not null").where(F.col("text").rlike("[0-9@]"))
    chosen = first_by_hash(telling.select("doc_id").distinct(), most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return fit([text or "" for text in rows["text"].to_pylist()])


def personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: doc_id, the pattern matches and all spans (those
    and what the random field adds) as arrays of (kind, start, until), counted in
    characters, by kind and start.  Null and empty texts have none; repeated rows
    stay; an empty table gives no rows.
    """
    field = field or train(documents)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("until", pa.int32())]))
    named = lambda spans: [{"kind": KINDS[k], "start": a, "until": b} for k, a, b in sorted(spans)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [text or "" for text in part.column(1).to_pylist()]
                telling = [i for i, text in enumerate(texts) if TELLING.search(text)]
                base = [pattern_spans(texts[i]) for i in telling]
                more = field_spans(field, [texts[i] for i in telling], base)
                found, every = [[] for _ in texts], [[] for _ in texts]
                for i, own, added in zip(telling, base, more):
                    found[i], every[i] = named(own), named(own + added)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, span), pa.array(every, span)], ["doc_id", "matches", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,until:int>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, matches {spans}, spans {spans}")
