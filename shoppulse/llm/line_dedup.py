"""Removing lines that repeat an earlier line, exactly or but for one word, across all documents.

Lines are compared word by word, case aside. Equal lines collapse first. Two different lines are
within one edit (a word put in, left out or replaced) exactly if they become equal when the right
word is deleted from one or both, so each line emits the hashes of itself with each word deleted
in turn, and equal hashes are joined: lines that lost a word at the same place differ in that
word only, and a line that equals another's variant lacks one word of it. The found pairs are
verified word by word, and the earliest line stays.

Only lines of ``WORDS_PER_EDIT`` words or more may differ. One edit leaves the first or the last half
of a line alone, so only lines that share such a half with another line emit variants, which loses
no pair.

Lines come in the order of ``doc_id`` (null first), text and line. Lines without
words always stay. Rows that are equal in ``doc_id`` and ``text`` count as one
document and keep the same lines. Null texts stay null.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import mixed, word_hashes
from .storage import checkpointed

WORDS_PER_EDIT = 10
#: Up to so many lines (of about 40 bytes) that need variants are broadcast to their documents; beyond, both are shuffled.
BROADCAST_LINES = 500_000
_GROUP_CHARS = 500_000
_BASE = 0x9E3779B97F4A7C15


_SAME_DOCUMENT = "doc_id <=> own_id and digest <=> own_digest"


@functools.lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Lines:
    """The lines that have words in a few texts: ``text``, ``line`` and ``size`` (words) of each.

    A stretch of words hashes to the sum of its words' hashes, each times a power for its place;
    running sums give that for any stretch at once.
    """

    def __init__(self, texts: Sequence[str | None]):
        self.texts = len(texts)
        data = "\n".join([text or "" for text in texts]).lower().encode()
        self.words, starts = word_hashes(data)
        numbers = np.searchsorted(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10), starts)
        self.first = np.flatnonzero(np.diff(numbers, prepend=-1))
        self.size = np.diff(self.first, append=self.words.size)
        ends = np.cumsum([(text or "").count("\n") + 1 for text in texts], dtype=np.int64)
        self.text = np.searchsorted(ends, numbers[self.first], side="right")
        self.line = numbers[self.first] - np.concatenate([[0], ends])[self.text]
        bits = int(self.words.size + 1).bit_length()
        self._sums = np.zeros(self.words.size + 1, dtype=np.uint64)
        np.cumsum(self.words * _powers(_BASE, bits)[: self.words.size], out=self._sums[1:])
        self._back = _powers(pow(_BASE, -1, 1 << 64), bits)

    def hashes(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The hash of each stretch of ``size`` words from ``first`` on."""
        return (self._sums[first + size] - self._sums[first]) * self._back[first]

    def variants(self, k: int) -> np.ndarray:
        """The hash of the ``k``th line without its first word, without its second, and so on."""
        first, end = self.first[k], self.first[k] + self.size[k]
        before = (self._sums[first:end] - self._sums[first]) * self._back[first]
        return before + (self._sums[end] - self._sums[first + 1 : end + 1]) * self._back[first + 1]


def _groups(texts: list[str | None]) -> Iterator[tuple[int, Lines]]:
    """The texts' lines, many short texts at a time, each time with the first text's number."""
    start, chars = 0, 0
    for end, text in enumerate(texts, 1):
        chars += len(text or "")
        if chars >= _GROUP_CHARS or end == len(texts):
            yield start, Lines(texts[start:end])
            start, chars = end, 0


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _halves(lines: Lines, own: np.ndarray) -> pa.Array:
    """Hashes of the first and last half of each line, two of each for even sizes, as a neighbour may have a word less or more."""
    first, size = lines.first[own], lines.size[own]
    columns = []
    for half in (size // 2, (size - 1) // 2):
        columns += [mixed(lines.hashes(first, half) + half.astype(np.uint64)), ~mixed(lines.hashes(first + size - half, half) + half.astype(np.uint64))]
    count = np.where(size < WORDS_PER_EDIT, 0, np.where(size % 2, 2, 4))
    table = np.stack(columns, axis=1)[np.arange(4) < count[:, None]]
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(count)]).astype(np.int32), _long(table))


def _occurrences(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``line`` of each line with words, its hash as ``key`` and those of its ``halves``."""

    @F.arrow_udf("array<struct<line: int, key: bigint, halves: array<bigint>>>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts, owners = [], []
            for start, lines in _groups(texts.to_pylist()):
                own = np.arange(lines.size.size)
                fields = [pa.array(lines.line[own].astype(np.int32)), _long(lines.hashes(lines.first[own], lines.size[own])), _halves(lines, own)]
                parts.append(pa.StructArray.from_arrays(fields, ["line", "key", "halves"]))
                owners.append(start + lines.text[own])
            found = np.concatenate(owners)
            yield pa.ListArray.from_arrays(np.searchsorted(found, np.arange(len(texts) + 1)).astype(np.int32), pa.concat_arrays(parts))
            del texts, parts, fields
            pa.default_memory_pool().release_unused()  # idle workers would keep it

    return rows.select("doc_id", "digest", F.inline(listed("text")))


def _by_document(lines: DataFrame, listed: Column) -> DataFrame:
    """What is ``listed`` of each line's ``place`` as ``lines`` of its document."""
    named = lines.groupBy(F.col("place.doc_id").alias("own_id"), F.col("place.digest").alias("own_digest"))
    return named.agg(F.sort_array(F.collect_list(listed)).alias("lines"))


def _variants(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``variant``, ``at`` (the deleted word's position, -1 for the line itself), ``number`` and, beside -1, the ``words`` of each of the numbered ``lines``."""
    wanted = _by_document(lines, F.struct("place.line", "number"))
    if lines.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = rows.join(wanted, F.expr(_SAME_DOCUMENT)).select("text", "lines")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["lines"]):
                own = Lines([text.as_py()])
                numbers = wanted.values.field("number").to_numpy()
                for number, k in zip(numbers, np.searchsorted(own.line, wanted.values.field("line").to_numpy())):
                    size = int(own.size[k])
                    whole = own.hashes(own.first[k : k + 1], own.size[k : k + 1])
                    words = pa.array([own.words[own.first[k] : own.first[k] + size].view(np.int64)] + [None] * size, pa.list_(pa.int64()))
                    columns = [_long(np.concatenate([whole, own.variants(k)])), pa.array(np.arange(-1, size, dtype=np.int32)), pa.array(np.full(size + 1, number)), words]
                    yield pa.RecordBatch.from_arrays(columns, ["variant", "at", "number", "words"])

    return texts.mapInArrow(emit, "variant bigint, at int, number bigint, words array<bigint>")


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one word put in, left out or replaced turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    ahead = np.append(short != long[: len(short)], True).argmax()
    behind = np.append((short != long[len(long) - len(short) :])[::-1], True).argmax()
    return bool(ahead + behind >= len(long) - 1)


def _repeats(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``place`` of each of the distinct ``lines`` that is within one edit of an earlier one."""
    halves = lines.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").select("half")
    near = lines.select("key", "place").join(halves.join(shared, "half", "left_semi").select("key"), "key", "left_semi").select("place")
    near = checkpointed(near.orderBy("place").withColumn("number", F.monotonically_increasing_id()))  # rises with the place
    variants = checkpointed(_variants(rows, near))
    emitted = variants.where("at >= 0").select("variant", "at", "number")
    earliest = emitted.groupBy("variant", "at").agg(F.min("number").alias("other"))
    replaced = emitted.join(earliest, ["variant", "at"]).where("other < number").select("number", "other")
    whole = variants.where("at = -1").select("variant", F.col("number").alias("whole"))
    left_out = emitted.join(whole, "variant").select(F.greatest("number", "whole").alias("number"), F.least("number", "whole").alias("other"))
    pairs = replaced.union(left_out).distinct()
    words = variants.where("at = -1").select("number", "words")

    @F.arrow_udf("boolean")
    def verified(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([one_edit_apart(own.values.to_numpy(), other.values.to_numpy()) for own, other in zip(a, b)], pa.bool_())

    joined = pairs.join(words, "number").join(words.withColumnsRenamed({"number": "other", "words": "other_words"}), "other")
    return near.join(joined.where(verified("words", "other_words")).select("number"), "number", "left_semi").select("place")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``document`` (all columns, with the remaining lines as ``text``), ``n_lines`` and ``n_removed`` for each document."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    firsts = checkpointed(_occurrences(rows).groupBy("key").agg(F.min(F.struct("doc_id", "digest", "line")).alias("place"), F.first("halves").alias("halves")))
    staying = firsts.select("place").join(_repeats(rows, firsts), "place", "left_anti")
    staying = _by_document(staying, F.col("place.line"))

    @F.arrow_udf("struct<text: string, n_lines: int, n_removed: int>")
    def remaining(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, staying in batches:
            out, texts, staying = [], texts.to_pylist(), staying.to_pylist()
            for start, lines in _groups(texts):
                numbers, bounds = lines.line.tolist(), np.searchsorted(lines.text, np.arange(len(texts) - start + 1)).tolist()
                for k in range(lines.texts):
                    text, gone = texts[start + k], set(numbers[bounds[k] : bounds[k + 1]]).difference(staying[start + k] or ())
                    split = [] if text is None else text.split("\n")
                    left = "\n".join([line for n, line in enumerate(split) if n not in gone]) if gone else text
                    out.append({"text": left, "n_lines": len(split), "n_removed": len(gone)})
            yield pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed", pa.int32())]))
            del texts, staying, out
            pa.default_memory_pool().release_unused()

    joined = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("digest")).join(staying, F.expr(_SAME_DOCUMENT), "left")
    done = joined.select("document", remaining("document.text", "lines").alias("left"))
    return done.select(F.col("document").withField("text", F.col("left.text")).alias("document"), "left.n_lines", "left.n_removed")
