"""Token ids of whole texts from the ids of their pieces, each distinct piece encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from .word_pieces import WordPieces

#: Characters whose pieces are looked up together, and bytes of memory for pieces already met.
GROUP_CHARS = 2_000_000
MEMORY = 160_000_000
_ENTRY = 200


class WordIds:
    """Encodes texts, given the tokenizer's pieces and a function for the ids of distinct ones.

    Pieces stay known within a memory bound: when half of it is full, a new table begins, and the
    pieces of the old one that are met again move over.
    """

    def __init__(self, pieces: WordPieces, encode: Callable[[list[str]], list[bytes]], memory: int = MEMORY):
        self._pieces = pieces
        self._encode = encode
        self._memory = memory
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._used = 0

    def __call__(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        start, chars = 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= GROUP_CHARS or end == len(texts):
                yield from self._group(texts[start:end])
                start, chars = end, 0

    def _group(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        split = [self._pieces.split(text or "") for text in texts]
        missing = set().union(*split).difference(self._known)
        new = {piece: self._older[piece] for piece in missing.intersection(self._older)}
        new |= self._pieces.encode(list(missing.difference(new)), self._encode)
        self._known |= new
        self._used += sum(map(len, new)) + sum(map(len, new.values())) + _ENTRY * len(new)
        find = self._known.__getitem__
        for pieces in split:
            yield np.frombuffer(b"".join(map(find, pieces)), dtype="<u4")
        if self._used > self._memory / 2:
            self._older, self._known, self._used = self._known, {}, 0
