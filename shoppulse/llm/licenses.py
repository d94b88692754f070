"""Finding licence texts in documents by patience alignment.

Text and template are aligned on the words that are unique to both: the longest increasing run
of their places anchors the alignment, and the gaps between anchors are aligned in the same way,
where further words are unique. The share of the template's words that find a partner is its
coverage.

A template with a marked phrase is aligned wherever that phrase stands. Any other can only reach
the wanted coverage where at least one of its ``keys`` occurs, since there are more of them than
words that may be missing. Each such place is aligned with a stretch a little longer than the
template, so a document may hold a licence many times, and texts of any length are read whole.

Licences share much of their wording. Where several templates fit one place, the one with most
aligned words, less those it misses, gives the name. Null and empty texts hold no licence, rows
that share a ``doc_id`` are searched one by one, and other columns are not used.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from .license_texts import TEMPLATES

COVERAGE = 0.8
_WORD = re.compile(r"\w+")


def _unique(words: list[str]) -> dict[str, int]:
    counts = Counter(words)
    return {word: place for place, word in enumerate(words) if counts[word] == 1}


def _rising(places: list[int]) -> list[int]:
    """Indices of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for index, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        piles[pile : pile + 1] = [index]
    run, index = [], piles[-1] if piles else -1
    while index >= 0:
        run.append(index)
        index = before[index]
    return run[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, rising in both."""
    found = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        own, other = _unique(text[a:a_end]), _unique(template[b:b_end])
        shared = [(other[word], place) for word, place in own.items() if word in other]
        shared.sort()
        anchors = [shared[k] for k in _rising([place for _, place in shared])]
        if anchors:
            found.extend((a + place, b + in_template) for in_template, place in anchors)
            edges = [(-1, -1), *anchors, (b_end - b, a_end - a)]
            gaps.extend((a + left + 1, a + right, b + low + 1, b + high) for (low, left), (high, right) in zip(edges, edges[1:]))
    return sorted(found)


@dataclass(frozen=True)
class Template:
    """A licence text as words, with the places of its keys and of its marked phrase."""

    name: str
    words: list[str]
    keys: dict[str, int]
    phrase: slice | None

    def stands_at(self, words: list[str], start: int) -> bool:
        """Whether the marked phrase, if there is one, stands in ``words`` if the template starts at ``start``."""
        if self.phrase is None:
            return True
        first, last = start + self.phrase.start, start + self.phrase.stop
        return first >= 0 and words[first:last] == self.words[self.phrase]


def templates_of(texts: Iterable[tuple[str, str]], coverage: float = COVERAGE) -> list[Template]:
    """Templates of (name, text) pairs, in which a phrase in «marks» has to stand word for word."""
    split = []
    for name, text in texts:
        before, _, rest = text.lower().partition("«")
        phrase, _, after = rest.partition("»")
        split.append((name, *(_WORD.findall(part) for part in (before, phrase, after))))
    usual = Counter(word for _, _, phrase, _ in split for word in set(phrase))
    made = []
    for name, before, phrase, after in split:
        words = before + phrase + after
        if phrase:
            key = min(phrase, key=lambda word: (usual[word], word))
            marked = slice(len(before), len(before) + len(phrase))
            made.append(Template(name, words, {key: len(before) + phrase.index(key)}, marked))
            continue
        places = {word: place for place, word in reversed(list(enumerate(words)))}
        counts, missing = Counter(words), len(words) - coverage * len(words)
        keys: dict[str, int] = {}
        for word in sorted(places, key=lambda word: (-len(word), word)):
            keys[word] = places[word]
            if sum(counts[key] for key in keys) > missing:
                break
        made.append(Template(name, words, keys, None))
    return made


def _matches(words: list[str], template: Template, hits: dict[str, list[int]], coverage: float) -> Iterator[tuple[int, int, int]]:
    """(first word, end, aligned words) of each place where the template reaches the coverage."""
    size = len(template.words)
    slack, done = 2 + size // 4, -1
    for hit, key in sorted((hit, key) for key in template.keys for hit in hits.get(key, ())):
        begin = hit - template.keys[key]
        if hit < done or not template.stands_at(words, begin):
            continue
        start = max(done, begin - slack, 0)
        pairs = align(words[start : begin + size + slack], template.words)
        if len(pairs) >= coverage * size:
            done = start + pairs[-1][0] + 1
            yield start + pairs[0][0], done, len(pairs)


def _best_of_each_place(found: list[tuple[int, int, int, Template]]) -> list[tuple[int, int, int, Template]]:
    """Leaves out matches that overlap a better one."""
    kept: list[tuple[int, int, int, Template]] = []
    for match in sorted(found, key=lambda match: (len(match[3].words) - 2 * match[2], match[0], match[3].name)):
        at = bisect_right(kept, match[0], key=lambda other: other[0])
        if (at == 0 or kept[at - 1][1] <= match[0]) and (at == len(kept) or match[1] <= kept[at][0]):
            kept.insert(at, match)
    return kept


def scan(text: str, by_key: dict[str, list[Template]], coverage: float = COVERAGE) -> list[tuple[str, int, int, float]]:
    """(licence, start, end, coverage) of each licence text found, in characters; ``by_key`` has the templates of each key."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters have longer lower-case forms
        lowered = "".join(low if len(low := letter.lower()) == 1 else letter for letter in text)
    words = _WORD.findall(lowered)
    present = by_key.keys() & set(words)
    if not present:
        return []
    hits: dict[str, list[int]] = {}
    for place, word in enumerate(words):
        if word in present:
            hits.setdefault(word, []).append(place)
    templates = {id(template): template for key in present for template in by_key[key]}
    found = [(*match, template) for template in templates.values() for match in _matches(words, template, hits, coverage)]
    if not found:
        return []
    spans = [match.span() for match in _WORD.finditer(lowered)]
    best = _best_of_each_place(found)
    return [(template.name, spans[start][0], spans[end - 1][1], aligned / len(template.words)) for start, end, aligned, template in best]


def find_licenses(documents: DataFrame, texts: Iterable[tuple[str, str]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``license``, ``start``, ``end`` (characters, end exclusive) and ``coverage`` of each licence text."""
    kept = documents.select("doc_id", "text")
    by_key: dict[str, list[Template]] = {}
    for template in templates_of(texts, coverage):
        for key in template.keys:
            by_key.setdefault(key, []).append(template)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, *match) for row, text in enumerate(batch["text"].to_pylist()) for match in scan(text or "", by_key, coverage)]
            at, names, starts, ends, covered = zip(*rows) if rows else ((),) * 5
            columns = [batch["doc_id"].take(pa.array(at, pa.int32())), pa.array(names, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(covered, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "start", "end", "coverage"])

    return kept.mapInArrow(search, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, license string, start bigint, end bigint, coverage double")
