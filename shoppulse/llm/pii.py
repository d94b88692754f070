"""Personal data in texts: fixed patterns, made consistent by a skip-chain random field.

Patterns find e-mail and IP addresses, card and phone numbers. A document often repeats them in a
form that no pattern takes: the phone number without its country code, the card number with odd
spaces, the name before the @ alone. So all number groups and such names become the tokens of a
conditional random field over the labels none, email, ip, card and phone. Neighbours in the text
share a potential, and so do tokens with the same key (the digits, their last seven, or the name)
wherever they stand; each key has a variable of its own that its tokens are tied to, which keeps
the number of ties in proportion to the tokens. What the patterns found is held fixed, and loopy
message passing carries it along the ties. Tokens that are then likelier personal data than not
become further spans.

The potentials are learned from tokens whose label the patterns settle. Null and empty texts hold
nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import some_rows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind's number, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MAYBE = re.compile(r"[0-9@]")
_NUMBER = re.compile(r"\+?[0-9](?:[\x20().-]{0,2}[0-9])+")
_DIGITS = re.compile(r"[^0-9]+")

#: About the most documents that the potentials are learned from.
TRAINING_DOCUMENTS = 2000
STEPS = 10
_LABELS = 1 + len(KINDS)


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; matches of a kind don't overlap."""
    if not _MAYBE.search(text):
        return []
    spans = []
    free = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        if start < at:
            spans.append((start, 0, match.end()))
        free = match.end() if start < at else at + 1
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (part.lstrip("0") for part in match[0].split("."))):
            spans.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = _DIGITS.sub("", match[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


@dataclass(frozen=True)
class Tokens:
    """Tokens of one document in order: spans, surface features, settled labels (-1: open) and two keys each (-1: none)."""

    spans: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    keys: np.ndarray


def _surface(text: str, digits: str) -> list[bool]:
    size = len(digits)
    return [True, "@" in text, not digits, text.startswith("+"), text.count(".") == 3, " " in text, "-" in text, "(" in text, 0 < size < 7, 7 <= size < 9, 9 <= size < 12, 12 <= size < 16, 16 <= size < 20, size >= 20, size >= 12 and _luhn(digits)]


FEATURES = len(_surface("", ""))


def tokens(text: str, spans: list[Span]) -> Tokens:
    """The number groups, addresses and address names of a text; ``spans`` settle those that they touch."""
    found = {(start, end): 1 + kind for start, kind, end in spans}
    names = {text[start:end].partition("@")[0] for start, kind, end in spans if kind == 0}
    names = {name for name in names if len(name) >= 6 and not name.isdigit()}
    ordered = sorted(found)
    others = [match.span() for match in _NUMBER.finditer(text)]
    if names:
        pattern = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        others += [match.span() for match in re.finditer(rf"(?<![\w.%+-])(?:{pattern})(?![\w%+@-])", text)]
    starts, reach = np.array([start for start, _ in ordered]), np.maximum.accumulate([end for _, end in ordered] or [0])
    for start, end in others:
        before = np.searchsorted(starts, end) if len(ordered) else 0
        if not before or reach[before - 1] <= start:
            found.setdefault((start, end), -1)
    places = sorted(found)
    keys: dict[str, int] = {}
    rows, tied = [], []
    for start, end in places:
        own = text[start:end]
        digits = _DIGITS.sub("", own) if "@" not in own and not own[:1].isalpha() else ""
        rows.append(_surface(own, digits))
        both = (f"all {digits}", f"end {digits[-7:]}") if len(digits) >= 7 else (f"name {own.partition('@')[0].lower()}", "") if not digits else ("", "")
        tied.append([keys.setdefault(key, len(keys)) if key else -1 for key in both])
    return Tokens(np.array(places, dtype=np.int64).reshape(-1, 2), np.array(rows, dtype=np.float64).reshape(-1, FEATURES), np.array([found[place] for place in places], dtype=np.int64), np.array(tied, dtype=np.int64).reshape(-1, 2))


@dataclass(frozen=True)
class Potentials:
    """Log potentials: of a label by surface feature, of neighbouring labels, and of a label by its key's."""

    surface: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def beliefs(own: Tokens, potentials: Potentials) -> np.ndarray:
    """The probability of each label of each token after message passing."""
    count = len(own.labels)
    alone = own.features @ potentials.surface
    settled = own.labels >= 0
    alone[settled] = np.where(np.arange(_LABELS) == own.labels[settled, None], 0.0, -50.0)
    at, column = np.nonzero(own.keys >= 0)
    key = own.keys[at, column]
    alone = np.concatenate([alone, np.zeros((int(own.keys.max(initial=-1)) + 1, _LABELS))])
    left = np.arange(count - 1)
    ends = np.concatenate([np.stack([left, left + 1]), np.stack([at, count + key])], axis=1)
    table = np.concatenate([np.broadcast_to(potentials.chain, (left.size, _LABELS, _LABELS)), np.broadcast_to(potentials.skip, (at.size, _LABELS, _LABELS))])
    sources, aims = np.concatenate([ends[0], ends[1]]), np.concatenate([ends[1], ends[0]])
    table = np.concatenate([table, table.transpose(0, 2, 1)])
    back = np.roll(np.arange(sources.size), ends.shape[1])
    sent = np.zeros((sources.size, _LABELS))
    total = alone
    for _ in range(STEPS):
        new = _log_sum((total[sources] - sent[back])[:, :, None] + table, 1)
        sent = (sent + new - _log_sum(new, 1)[:, None]) / 2
        total = alone.copy()
        np.add.at(total, aims, sent)
    result = total[:count]
    return np.exp(result - _log_sum(result, 1)[:, None]) if count else result


def fit(documents: list[Tokens]) -> Potentials:
    """Learns the potentials by pseudo-likelihood: each token's label given its surface and the labels it is tied to.

    Open tokens count as none, unless one of their keys has personal data: what those are is the
    question. Each token is also shown as a repetition of itself whose surface tells nothing, so
    that the ties learn how far labels agree.
    """
    inputs, wanted = [], []
    one_hot = np.eye(_LABELS)
    for own in documents:
        labels = np.maximum(own.labels, 0)
        tied = np.zeros((len(labels), _LABELS))
        for column in range(2):
            keys = own.keys[:, column]
            votes = np.zeros((int(own.keys.max(initial=-1)) + 2, _LABELS))
            np.add.at(votes, keys, one_hot[labels])
            rest = votes[keys] - one_hot[labels]
            tied += np.where((keys >= 0)[:, None] & (rest > 0), 1.0, 0.0)
        sides = np.zeros((2, len(labels), _LABELS))
        sides[0, 1:], sides[1, :-1] = one_hot[labels[:-1]], one_hot[labels[1:]]
        known = (own.labels >= 0) | ~tied[:, 1:].any(axis=1)
        again = np.zeros_like(own.features)
        again[:, 0] = 1
        inputs.append(np.concatenate([own.features, *sides, tied], axis=1)[known])
        inputs.append(np.concatenate([again, np.zeros_like(sides[0]), np.zeros_like(sides[0]), one_hot[labels]], axis=1)[known])
        wanted.extend([labels[known]] * 2)
    weights = np.zeros((FEATURES + 3 * _LABELS, _LABELS))
    if sum(map(len, wanted)):
        x, y = np.concatenate(inputs), one_hot[np.concatenate(wanted)]
        for _ in range(500):
            scores = x @ weights
            chance = np.exp(scores - _log_sum(scores, 1)[:, None])
            weights -= 0.5 * (x.T @ (chance - y) / len(x) + 1e-3 * weights)
    before, after, skip = weights[FEATURES:].reshape(3, _LABELS, _LABELS)
    return Potentials(weights[:FEATURES], (before + after.T) / 2, skip.T)


def find(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those together with what the random field adds."""
    spans = pattern_spans(text)
    if not spans and not _NUMBER.search(text):
        return spans, spans
    own = tokens(text, spans)
    if (own.labels >= 0).all():
        return spans, spans
    chances = beliefs(own, potentials)
    added = [(int(start), int(chance[1:].argmax()), int(end)) for (start, end), label, chance in zip(own.spans, own.labels, chances) if label < 0 and chance[0] < 0.5]
    return spans, sorted(spans + added)


def train(documents: DataFrame) -> Potentials:
    """Potentials from about ``TRAINING_DOCUMENTS`` texts with an @ or a +."""

    def graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(text, pattern_spans(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([array.tobytes() for array in column], pa.binary()) for column in zip(*((own.features, own.labels, own.keys) for own in found))] if found else [pa.array([], pa.binary())] * 3, ["features", "labels", "keys"])

    likely = documents.where(F.contains("text", F.lit("@")) | F.contains("text", F.lit("+")))
    chosen = some_rows(likely.select("text"), TRAINING_DOCUMENTS)
    rows = chosen.mapInArrow(graphs, "features binary, labels binary, keys binary").collect()
    return fit([Tokens(np.empty((0, 2)), np.frombuffer(row.features).reshape(-1, FEATURES), np.frombuffer(row.labels, dtype=np.int64), np.frombuffer(row.keys, dtype=np.int64).reshape(-1, 2)) for row in rows])


def find_personal_data(documents: DataFrame, potentials: Potentials) -> DataFrame:
    """``doc_id``, ``base`` (the patterns' spans) and ``spans`` (all), each an array of (kind, start, end), end exclusive."""
    kept = documents.select("doc_id", "text")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(text or "", potentials) for text in batch["text"].to_pylist()]
            columns = [pa.array([[(KINDS[kind], start, end) for start, kind, end in own[k]] for own in found], pa.list_(span)) for k in range(2)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "base", "spans"])

    listed = "array<struct<kind: string, start: bigint, end: bigint>>"
    return kept.mapInArrow(search, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, base {listed}, spans {listed}")
