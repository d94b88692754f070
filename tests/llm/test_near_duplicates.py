"""Classes of near duplicates against all pairs. All texts are made up."""

import random

from shoppulse.llm import near_dedup
from tests.llm.test_texts import prose


def _shingles(text):
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_classes_join_all_similar_pairs(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    pick, texts = random.Random(12), []
    for group in range(3):
        first = prose(50 + group, 150).split()
        texts.append(" ".join(first))
        for _ in range(70):  # about as like each other as the limit, so that leaders do not find all
            words = list(first if pick.random() < 0.5 else pick.choice(texts).split())
            for _ in range(pick.randint(1, 5)):
                words[pick.randrange(len(words))] = prose(pick.random(), 1)
            texts.append(" ".join(words))
    sets = [_shingles(text) for text in texts]
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = {row.doc_id: row.class_id for row in near_dedup.near_duplicates(documents(enumerate(texts))).collect()}
    assert found == {k: find(k) for k in range(len(texts))}


def test_no_documents_have_no_classes(documents):
    assert near_dedup.near_duplicates(documents([])).count() == 0
    assert near_dedup.without_near_duplicates(documents([])).count() == 0
