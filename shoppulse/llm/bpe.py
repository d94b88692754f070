"""Byte-pair encoding by guess and check, and decoding.

A word is first cut greedily into the longest vocabulary tokens. Such a cut is the true
encoding exactly if each pair of neighbours would also stay apart when encoded on its own,
which numpy tests for all pairs of a batch at once. Only words with a failing pair go
through the merges one by one.

Reads tokenizer files whose words end in a suffix token, lower-cased and split as the
file says. Null and empty texts have no ids; ids outside the vocabulary decode to nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from .word_ids import WordIds
from .word_pieces import WordPieces

#: Documents that are coded at a time, and memory for pieces already met.
SLICE = 200
MEMORY = 40_000_000
_NEVER = np.int64(1) << 60


class BpeEncoder:
    """Encodes distinct pieces of text; the tables come from a tokenizer file."""

    def __init__(self, path: str):
        self.pieces = WordPieces(path)
        model = self.pieces.model
        self._suffix = model["end_of_word_suffix"]
        self._ids = model["vocab"]
        self._load_merges([tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]])
        self._load_words()
        del model["merges"]

    def _load_merges(self, merges: list[tuple[str, str]]) -> None:
        ids, size = self._ids, max(self._ids.values()) + 1
        self._size = size
        self._left, self._right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self._rank = np.full(size, -1, dtype=np.int64)
        self._merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            a, b, made = ids[left], ids[right], ids[left + right]
            self._merge[a, b] = rank, made
            self._left[made], self._right[made], self._rank[made] = a, b, rank
        codes = np.array([a * size + b for a, b in self._merge], dtype=np.int64)
        order = np.argsort(codes)
        self._codes = codes[order]
        self._code_ranks = np.array([rank for rank, _ in self._merge.values()], dtype=np.int64)[order]

    def _load_words(self) -> None:
        """Tokens that encode to themselves, by text: inside a word and at its end."""
        made = np.flatnonzero(self._rank >= 0)
        whole = np.ones(self._size, dtype=bool)
        whole[made] = self.apart(self._left[made], self._right[made], self._rank[made])
        for token in made[np.argsort(self._rank[made])]:
            whole[token] &= whole[self._left[token]] and whole[self._right[token]]
        self._inner: dict[str, int] = {}
        self._final: dict[str, int] = {}
        for text, token in self._ids.items():
            if whole[token]:
                if text.endswith(self._suffix):
                    self._final[text.removesuffix(self._suffix)] = token
                else:
                    self._inner[text] = token
        self._longest = max(map(len, [*self._inner, *self._final]))
        self._reach: dict[str, int] = {}
        for text in self._inner:
            self._reach[text[:2]] = max(len(text), self._reach.get(text[:2], 1))

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        codes = a * self._size + b
        at = np.minimum(np.searchsorted(self._codes, codes), self._codes.size - 1)
        return np.where(self._codes[at] == codes, self._code_ranks[at], _NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b``, side by side, stay two tokens when their text is encoded.

        Undoes the merges that made them, latest first. At each moment the tokens that touch
        must not have a merge that would have come earlier than the one undone last; of equal
        merges the left one comes first. ``before`` looks at merges below these ranks only.
        """
        result = np.ones(a.size, dtype=bool)
        live = np.arange(a.size)
        limit = np.full(a.size, _NEVER) if before is None else before
        while live.size:
            met = self._ranks(a, b) < limit
            result[live[met]] = False
            rank_a, rank_b = self._rank[a], self._rank[b]
            on = ~met & ((rank_a >= 0) | (rank_b >= 0))
            live, a, b, rank_a, rank_b = live[on], a[on], b[on], rank_a[on], rank_b[on]
            left = rank_a > rank_b
            limit = np.where(left, rank_a, rank_b + 1)
            a, b = np.where(left, self._right[a], a), np.where(left, b, self._left[b])
        return result

    def _guess(self, text: str, out: list[int]) -> None:
        """Appends the longest token that fits, again and again."""
        at, size = 0, len(text)
        inner, final, reach = self._inner, self._final, self._reach
        while True:
            if size - at <= self._longest and (token := final.get(text[at:])) is not None:
                out.append(token)
                return
            for end in range(min(size - 1, at + reach.get(text[at : at + 2], 1)), at, -1):
                if (token := inner.get(text[at:end])) is not None:
                    out.append(token)
                    at = end
                    break

    def merged(self, text: str) -> list[int]:
        """The encoding by its definition: merge the pair of lowest rank, leftmost first, until none is left."""
        tokens: list[int | None] = [self._ids[letter] for letter in text[:-1]] + [self._ids[text[-1] + self._suffix]]
        following, previous = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merge = self._merge
        heap = [(merge[pair][0], at, pair) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in merge]
        heapq.heapify(heap)
        while heap:
            _, at, pair = heapq.heappop(heap)
            right = following[at]
            if tokens[at] != pair[0] or right >= len(tokens) or tokens[right] != pair[1]:
                continue
            tokens[at], tokens[right] = merge[pair][1], None
            following[at] = beyond = following[right]
            if beyond < len(tokens):
                previous[beyond] = at
                if (pair := (tokens[at], tokens[beyond])) in merge:
                    heapq.heappush(heap, (merge[pair][0], at, pair))
            if (before := previous[at]) >= 0 and (pair := (tokens[before], tokens[at])) in merge:
                heapq.heappush(heap, (merge[pair][0], before, pair))
        return [token for token in tokens if token is not None]

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as bytes of unsigned 32-bit integers."""
        flat: list[int] = []
        ends = []
        for piece in pieces:
            self._guess(piece, flat)
            ends.append(len(flat))
        tokens, last = np.array(flat), np.array(ends) - 1
        inside = np.ones(tokens.size, dtype=bool)
        inside[last] = False
        at = np.flatnonzero(inside)
        pairs, back = np.unique(tokens[at] * self._size + tokens[at + 1], return_inverse=True)
        failed = at[~self.apart(pairs // self._size, pairs % self._size)[back]]
        data = tokens.astype("<u4").tobytes()
        found = [data[4 * start : 4 * end] for start, end in zip([0, *ends], ends)]
        for k in np.unique(np.searchsorted(last, failed)):
            found[k] = np.array(self.merged(pieces[k]), dtype="<u4").tobytes()
        return found


def _encoder(path: str) -> WordIds:
    encoder = BpeEncoder(path)
    return WordIds(encoder.pieces, encoder.encode, MEMORY)


def _names(tokenizer: Tokenizer) -> list[str | None]:
    """Token names by id; the last entry stands for ids outside the vocabulary."""
    ids = tokenizer.get_vocab(with_added_tokens=True)
    names: list[str | None] = [None] * (max(ids.values()) + 2)
    for name, token in ids.items():
        names[token] = name
    return names


def _encoded(texts: pa.Array, encoder: WordIds) -> pa.Array:
    found = list(encoder(texts.to_pylist()))
    offsets = np.cumsum([0, *(ids.size for ids in found)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, dtype="<u4")]).astype(np.int32))


def _decoded(rows: pa.Array, names: list[str | None]) -> pa.Array:
    ids = rows.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(names)), ids, len(names) - 1)
    ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
    return pa.array([" ".join(filter(None, map(names.__getitem__, ids[start:end].tolist()))) for start, end in zip([0, *ends], ends)], pa.string())


def encode(text: Column, tokenizer: str) -> Column:
    """The token ids of a text column, as ``array<int>``; special tokens are not added."""

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer)
        for texts in batches:
            yield _encoded(texts, encoder)

    return token_ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids: token names joined by one space, special tokens included."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = _names(Tokenizer.from_file(tokenizer))
        for rows in batches:
            yield _decoded(rows, names)

    return text(ids)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded_text``, which replace columns of these names."""
    kept = documents.drop("token_ids", "decoded_text")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        tables = BpeEncoder(tokenizer)  # for this task only: idle workers hold no tables
        encoder, names = WordIds(tables.pieces, tables.encode, MEMORY), _names(tables.pieces.library)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                ids = _encoded(part["text"], encoder)
                yield pa.RecordBatch.from_arrays([*part.columns, ids, _decoded(ids, names)], [*part.schema.names, "token_ids", "decoded_text"])
        pa.default_memory_pool().release_unused()

    return kept.mapInArrow(coded, StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded_text", StringType())]))
