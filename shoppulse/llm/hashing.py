"""Word hashes of whole texts, computed in numpy without a Python object for each word."""

from __future__ import annotations

import functools

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Bytes between words: ASCII white space, or every ASCII character that is no letter.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NON_LETTERS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    values = values + _ODD
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, _BASE, dtype=np.uint64))


def word_hashes(text: bytes, between: np.ndarray = SPACES, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (run of bytes not in ``between``) and its first byte's position.

    With ``first``, words that begin with the same so many bytes get the same hash.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    solid = ~between[data]
    opening = solid.copy()
    opening[1:] &= ~solid[:-1]
    starts = np.flatnonzero(opening)
    if not starts.size:
        return np.empty(0, dtype=np.uint64), starts
    letters = data[solid].astype(np.uint64) + np.uint64(1)
    heads = np.flatnonzero(opening[solid])
    lengths = np.diff(heads, append=letters.size)
    place = np.arange(letters.size) - np.repeat(heads, lengths)
    if first:
        letters[place >= first] = 0
    powers = _powers(max(10, int(lengths.max()).bit_length()))
    return mixed(np.add.reduceat(letters * powers[place], heads)), starts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring words."""
    count = words.size - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count].copy()
    for shift in range(1, width):
        total = mixed(total) + words[shift : shift + count]
    return mixed(total)
