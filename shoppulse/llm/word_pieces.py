"""Splitting words into the pieces that a word-end tokenizer file encodes apart."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

#: Up to this character Python and the tokenizers library agree on case, composition and classes.
_SHARED = re.compile("[\x00-ɏ]*")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    letters = {byte: chr(256 + k) for k, byte in enumerate(hidden)}
    del letters[ord(" ")]  # stands between pieces
    return letters


class WordPieces:
    """Reads a tokenizer file of lower-cased words whose last token has an end suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        first = spec["pre_tokenizer"]["pretokenizers"][0]
        if self.model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or first["type"] != "Split":
            raise ValueError(f"{path} is not a tokenizer of lower-case words with word ends")
        self.library = Tokenizer.from_file(path)
        self._find = regex.compile(first["pattern"]["Regex"]).findall
        self._letters = _byte_letters()
        self._back = {ord(letter): byte for byte, letter in self._letters.items()}
        self._special = {token["content"]: np.uint32(token["id"]).tobytes() for token in spec["added_tokens"]}
        names = "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        self._cut = re.compile(f"({names})" if names else "(?!)")

    def split(self, text: str) -> list[str]:
        """The pieces of a text in order, normalised; special tokens stay as they are."""
        if _SHARED.fullmatch(text) and not self._cut.search(text):
            return self._find(unicodedata.normalize("NFC", text).lower())
        out = []
        for k, part in enumerate(self._cut.split(text)):
            if k % 2:
                out.append(part)
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                out.extend(piece.translate(self._back).encode("latin-1").decode() for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal))
        return out

    def encode(self, pieces: list[str], encode: Callable[[list[str]], list[bytes]]) -> dict[str, bytes]:
        """The ids of distinct pieces, given a function for pieces in the vocabulary's letters."""
        found = {piece: self._special[piece] for piece in pieces if piece in self._special}
        for ascii_only in (True, False):  # translating is much faster without other letters
            part = [piece for piece in pieces if piece.isascii() == ascii_only and piece not in found]
            if part:
                found.update(zip(part, encode(" ".join(part).encode().decode("latin-1").translate(self._letters).split(" ")), strict=True))
        return found
