"""Packing documents into training sequences of a fixed length, with few of them left part empty.

Each task reads ahead a few thousand documents, takes the longest first and puts each into the
open sequence that it fills best. The number of open sequences is fixed: when all are open and
none has room, the fullest closes. A bitset with one bit for each possible free space finds both.
Nothing is shuffled, and a task that runs again packs the same sequences.

A document is its token ids and an end token, so null and empty texts are one token long. Only
documents longer than a sequence are cut: into whole sequences, after a first piece with the rest.
Repeated rows are packed as often as they occur; a missing ``doc_id`` stays missing. Other columns
of the documents are not read.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Sequences that are open at a time, and pieces read ahead, at most 4 KB each.
MOST_OPEN = 4096
AHEAD = 4096
#: Rows that are handed to Spark at a time.
_ROWS = 4096
#: How byte-level tokenizers of this family split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _letter_bytes() -> dict[int, int]:
    """Tokenizer files write bytes as letters: visible Latin-1 ones as themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return dict(zip([*visible, *range(256, 256 + len(hidden))], [*visible, *hidden]))


@functools.lru_cache(maxsize=1)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoding that a byte-level tokenizer file describes, kept for the next task of the same process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary = spec["model"]["vocab"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
    made = [vocabulary["".join(pair)] for pair in merges]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or made != sorted(made):
        raise ValueError(f"{path} is not a byte-level tokenizer with ids in the order of its merges")
    letters = _letter_bytes()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(letters[ord(letter)] for letter in name): token for name, token in vocabulary.items() if name not in special}
    return tiktoken.Encoding("from-file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class OpenSequences:
    """Puts pieces into sequences of ``size`` tokens, each into the open one with the least room that is enough."""

    def __init__(self, size: int, most: int):
        self._size, self._most = size, most
        self._count = 0
        self._rooms = 0  # bit f is set while a sequence with room for f tokens is open
        self._by_room: list[list[list]] = [[] for _ in range(size + 1)]

    def _take(self, room: int) -> list:
        sequence = self._by_room[room].pop()
        if not self._by_room[room]:
            self._rooms ^= 1 << room
        self._count -= 1
        return sequence

    def _least_room(self, length: int) -> int | None:
        """The smallest room of ``length`` or more among the open sequences."""
        enough = self._rooms >> length
        return length + (enough & -enough).bit_length() - 1 if enough else None

    def add(self, piece: object, length: int) -> list[list]:
        """Places a piece of 1 to ``size`` tokens; returns the sequences that close, as (offset, piece) each."""
        closed = []
        room = self._least_room(length)
        if room is not None:
            sequence = self._take(room)
        else:
            if self._count == self._most:
                closed.append(self._take(self._least_room(1)))
            room, sequence = self._size, []
        sequence.append((self._size - room, piece))
        room -= length
        if room:
            self._by_room[room].append(sequence)
            self._rooms |= 1 << room
            self._count += 1
        else:
            closed.append(sequence)
        return closed

    def close(self) -> Iterator[list]:
        """The sequences still open, fullest first."""
        while self._count:
            yield self._take(self._least_room(1))


def pieces(ids: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Number, start and ids of each piece of a document; only the first may be shorter than ``size``."""
    first = (ids.size - 1) % size + 1
    for number, end in enumerate(range(first, ids.size + 1, size)):
        start = max(0, end - size)
        yield number, start, ids[start:end]


def packed(documents: DataFrame, tokenizer: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``ids``, ``sequence_id`` and ``offset`` of every piece of every document.

    ``start`` counts the document's tokens before the piece, and ``offset`` those before it in its
    sequence. ``ids`` holds little-endian unsigned 32-bit integers, for ``numpy.frombuffer(ids, "<u4")``.
    """

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Closed sequences of (offset, (doc_id, piece, start, ids))."""
        encoding, opened, ahead = byte_encoding(tokenizer), OpenSequences(size, MOST_OPEN), []

        def place() -> Iterator[list]:
            ahead.sort(key=lambda piece: len(piece[3]), reverse=True)
            for piece in ahead:
                yield from opened.add(piece, len(piece[3]) // 4)
            ahead.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                for number, start, part in pieces(ids, size):
                    piece = (doc_id.as_py(), number, start, part.tobytes())
                    if part.size == size:
                        yield [(0, piece)]
                    else:
                        ahead.append(piece)
                if len(ahead) >= AHEAD:
                    yield from place()
        yield from place()
        yield from opened.close()

    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL("piece int, start bigint, ids binary, sequence_id bigint, offset int")])
    shape = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = enumerate(sequences(batches), TaskContext.get().partitionId() << 33)
        found = ((*piece, number, offset) for number, sequence in numbered for offset, piece in sequence)
        for some in itertools.batched(found, _ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), shape)], schema=shape)

    return documents.select("doc_id", "text").mapInArrow(rows, schema)
