"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only toxic labels are trusted: whatever is not confirmed counts as unlabelled, toxic or not. The
non-negative positive-unlabelled risk corrects for that with the share of toxic texts (the class
prior): from the loss of calling the unlabelled texts clean it takes away what the toxic ones
among them would add, and never lets the rest fall below zero, where fitting turns into
memorising.

A text is described by which words and word beginnings it has, case and punctuation aside, so that
other forms of a known word count too. The model keeps those that
toxic texts have far more often. Null and empty texts have no words and get
the score of such a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import NON_LETTERS, word_hashes
from .sampling import some_rows

#: About the most texts that training reads: confirmed toxic ones and unlabelled ones.
TOXIC_SAMPLE = 2000
UNLABELLED_SAMPLE = 4000
#: Most words that the model keeps. Toxic texts must have them so many times as often as unlabelled
#: ones, which leaves out words that only tell a language, and by so many standard errors.
WORDS = 400
LIFT = 3.0
CERTAINTY = 4.0
#: Bytes of a word that count as its beginning.
BEGINNINGS = (4, 5, 6)
STEPS = 1500
RATE = 0.05
DECAY = 1e-3


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text and of their beginnings."""
    data = (text or "").lower().encode()
    return np.unique(np.concatenate([word_hashes(data, NON_LETTERS, first)[0] for first in (None, *BEGINNINGS)]))


@dataclass(frozen=True)
class Model:
    """Weights of word hashes in ascending order, and of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher if toxic is likelier."""
        total = self.bias
        if self.words.size:
            own = words_of(text)
            at = np.minimum(np.searchsorted(self.words, own), self.words.size - 1)
            total += self.weights[at[self.words[at] == own]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _telling_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Words that mark toxic texts: far more frequent there, by the most standard errors."""
    found, at = np.unique(np.concatenate([*toxic, *unlabelled]), return_inverse=True)
    split = sum(map(len, toxic))
    a, b = np.bincount(at[:split], minlength=found.size), np.bincount(at[split:], minlength=found.size)
    share = (a + b + 1) / (len(toxic) + len(unlabelled) + 2)
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(unlabelled)))
    a, b = a / len(toxic), b / len(unlabelled)
    strength = np.where(a >= LIFT * b, (a - b) / error, 0)
    order = np.argsort(-strength, kind="stable")[:WORDS]
    return np.sort(found[order[strength[order] >= CERTAINTY]])


def _matrix(texts: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    return np.array([np.isin(words, own) for own in texts], dtype=np.float64).reshape(len(texts), words.size)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Minimises the non-negative positive-unlabelled logistic risk; without toxic texts every score is low."""
    if not toxic or not unlabelled or not prior:
        return Model(np.empty(0, dtype=np.uint64), np.empty(0), -5.0)
    words = _telling_words(toxic, unlabelled)
    positive, other = _matrix(toxic, words), _matrix(unlabelled, words)
    weights, bias = np.zeros(words.size), np.log(prior / (1 - prior)) if prior < 1 else 0.0
    moment, square = np.zeros(words.size + 1), np.zeros(words.size + 1)
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(rows @ weights + bias, -30, 30))) for rows in (positive, other))
        clean_risk = -np.log1p(-u * (1 - 1e-12)).mean() + prior * np.log1p(-p * (1 - 1e-12)).mean()
        toxic_pull = prior * (p - 1) / len(p)
        if clean_risk >= 0:
            on_positive, on_other = toxic_pull - prior * p / len(p), u / len(u)
        else:  # overfitted: undo the clean part
            on_positive, on_other = prior * p / len(p), -u / len(u)
        slope = np.append(on_positive @ positive + on_other @ other + DECAY * weights, on_positive.sum() + on_other.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(words, weights, float(bias))


def _words(texts: DataFrame) -> list[np.ndarray]:
    """The distinct words of a few thousand texts."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([words_of(text.as_py()).tobytes() for text in batch["text"]], pa.binary())], ["words"])

    return [np.frombuffer(row.words, dtype=np.uint64) for row in texts.select("text").mapInArrow(words, "words binary").collect()]


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from the toxic labels outside the held-out fifth; the class prior is their share of labelled texts."""
    labels = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    texts = documents.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    toxic = F.broadcast(some_rows(labels.where("toxic = 1").select("doc_id"), TOXIC_SAMPLE))
    return fit(_words(texts.join(toxic, "doc_id", "left_semi")), _words(some_rows(texts, UNLABELLED_SAMPLE)), prior)


def score(text: Column, model: Model) -> Column:
    """The toxicity score of a text column."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return scores(text)
