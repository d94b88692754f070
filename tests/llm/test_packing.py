"""Packed sequences against the tokenizers library. All texts are made up."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoppulse.llm import packing


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_piece_lies_in_a_sequence_once(documents, byte_file):
    pick = random.Random(4)
    texts = [None, "", " \n\t ", "<|endoftext|>x", "Ünï 漢字 😀", "a\x00b", "x" * 50_000, " " * 50_000, "word " * 4000, "a b c " * 341 + "d"]
    texts += ["".join(pick.choice("abc de.\n") for _ in range(pick.randint(0, 3000))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    library = Tokenizer.from_file(byte_file)
    found, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed(documents(rows), byte_file, size=256).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        found[row.doc_id].append((row.piece, row.start, ids))
        sequences[row.sequence_id].append((row.offset, len(ids)))
    expected = defaultdict(list)
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 256 or 256
        cuts = [0, *range(first, len(ids) + 1, 256)]
        expected[doc_id] += [(k, start, ids[start:end]) for k, (start, end) in enumerate(zip(cuts, cuts[1:]))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(len(ids) for parts in expected.values() for _, _, ids in parts)
    assert len(sequences) <= 1.02 * tokens / 256 + 8


def test_no_documents_fill_no_sequence(documents, byte_file):
    assert packing.packed(documents([]), byte_file).count() == 0


def test_full_house_closes_the_fullest():
    opened = packing.OpenSequences(10, 2)
    assert opened.add("a", 6) == [] and opened.add("b", 8) == []
    assert opened.add("c", 5) == [[(0, "b")]]
    assert opened.add("d", 4) == [[(0, "a"), (6, "d")]]
    assert list(opened.close()) == [[(0, "c")]]
