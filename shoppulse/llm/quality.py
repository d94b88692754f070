"""Quality rules: fixed limits, then robust outliers by language and source.

A text passes the fixed limits if it has enough words and few of them lie in repeated passages.
For the texts that pass, five statistics are transformed to be about normal, and each group of
equal ``lang`` and ``source`` gets a minimum-covariance-determinant estimate. From several starts,
centre and covariance come again and again from the half of the group that lies nearest by the last
estimate, and the result of the smallest determinant stays. So up to half of a group may be junk.
Texts far off by Mahalanobis distance are rejected.

Spreads never fall below ``FLOOR``, since most clean texts have no symbol or repeat at all, and
small groups lean towards ``PRIOR``. Null and empty texts have no words and fail the limits. A
null language or source forms a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import window_hashes, word_hashes
from .storage import checkpointed

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3

#: Standard deviations for log words, log word length, and the roots of symbols per character, repeated lines per word and repeated words per word.
PRIOR = (1.5, 0.25, 0.1, 0.1, 0.2)
FLOOR = (0.3, 0.1, 0.12, 0.05, 0.12)
#: Weight of the prior in rows, the part of a group that estimates rest on, and the squared distance that rejects.
PRIOR_ROWS = 50
CORE = 0.5
#: Quantiles of each statistic where the search for that part starts, and its steps.
STARTS = (0.5, 0.25, 0.75)
STEPS = 5
MAX_DISTANCE = 20.5  # exceeded by one normal vector in a thousand

_SIZE = len(PRIOR)
_CELLS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines that repeat an earlier one, words in repeated windows."""
    words, _ = word_hashes(text.encode())
    letters = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = window_hashes(words, WINDOW)
    repeated = 0
    if windows.size:
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            found = np.zeros(windows.size, dtype=bool)
            found[order[1:][same]] = found[order[:-1][same]] = True
            change = np.zeros(words.size + 1, dtype=np.int64)
            change[:windows.size] += found
            change[WINDOW : WINDOW + windows.size] -= found
            repeated = int(np.count_nonzero(np.cumsum(change)))
    return words.size, letters, symbols, len(lines) - len(set(lines)), repeated


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` with the statistics of each text and ``base_failed``."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = documents.select("doc_id", "lang", "source", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_statistics(text or "") for text in batch["text"].to_pylist()], dtype=np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, found.T.copy())], [*batch.schema.names[:3], *names])

    schema = ", ".join([f"{field.name} {field.dataType.simpleString()}" for field in kept.schema.fields[:3]] + [f"{name} bigint" for name in names])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return kept.mapInArrow(measure, schema).withColumn("base_failed", failed)


def _features() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    letters = F.greatest("word_chars", F.lit(1))
    return [F.log(words), F.log(letters / words), F.sqrt(F.col("n_symbols") / letters), F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` by the inverse covariance ``inverse``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(_SIZE)]
    terms = [off[i] * off[j] * F.col("inverse")[i * _SIZE + j] * (1 if i == j else 2) for i, j in _CELLS]
    return sum(terms[1:], terms[0])


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its group's columns, once for each start unless the rows have one already."""
    keys = [name for name in ("lang", "source", "start") if name in rows.columns]
    groups = groups.withColumnsRenamed({name: f"group_{name}" for name in keys})
    same = [F.col(name).eqNullSafe(F.col(f"group_{name}")) for name in keys]
    return rows.join(groups, same).drop(*(f"group_{name}" for name in keys))


def _with_inverse(groups: DataFrame) -> DataFrame:
    """``centre``, ``inverse`` and the covariance's ``determinant`` (its logarithm) from row counts, sums and sums of products about ``about``."""
    lang, source = (groups.schema[name].dataType.simpleString() for name in ("lang", "source"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, inverses, determinants = [], [], []
            for row in batch.select(["rows", "about", "sums", "products"]).to_pylist():
                mean = np.array(row["sums"]) / row["rows"]
                covariance = np.zeros((_SIZE, _SIZE))
                for (i, j), total in zip(_CELLS, row["products"]):
                    covariance[i, j] = covariance[j, i] = total / row["rows"] - mean[i] * mean[j]
                # The nearest part of a normal group has a smaller spread than the whole.
                covariance = (row["rows"] * covariance * SPREAD + PRIOR_ROWS * np.diag(np.square(PRIOR))) / (row["rows"] + PRIOR_ROWS)
                centres.append((np.array(row["about"]) + mean).tolist())
                covariance += np.diag(np.square(FLOOR))
                inverses.append(np.linalg.inv(covariance).ravel().tolist())
                determinants.append(float(np.linalg.slogdet(covariance)[1]))
            columns = [pa.array(centres, pa.list_(pa.float64())), pa.array(inverses, pa.list_(pa.float64())), pa.array(determinants, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["source"], batch["start"], *columns], ["lang", "source", "start", "centre", "inverse", "determinant"])

    return groups.mapInArrow(solve, f"lang {lang}, source {source}, start int, centre array<double>, inverse array<double>, determinant double")


#: Variance of a normal vector of five components over that of its nearest half: 0.5 / P(chi-square with 7 degrees <= 4.351).
SPREAD = 0.5 / 0.2615


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``centre`` and ``inverse`` for each ``lang`` and ``source`` of rows with features ``x``."""
    quantiles = [F.percentile_approx(F.col("x")[i], list(STARTS), 10_000).alias(f"q{i}") for i in range(_SIZE)]
    centres = F.array(*[F.array(*[F.col(f"q{i}")[k] for i in range(_SIZE)]) for k in range(len(STARTS))])
    starts = rows.groupBy("lang", "source").agg(*quantiles).select("lang", "source", F.posexplode(centres).alias("start", "centre"))
    spread = np.diag(1 / (np.square(PRIOR) + np.square(FLOOR))).ravel().tolist()
    groups = checkpointed(starts.withColumn("inverse", F.lit(spread)))
    for _ in range(STEPS):
        near = _joined(rows, groups).withColumn("distance", _distance())
        limits = near.groupBy("lang", "source", "start").agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
        off = [F.col("x")[i] - F.col("centre")[i] for i in range(_SIZE)]
        sums = _joined(near, limits).where("distance <= limit").groupBy("lang", "source", "start").agg(
            F.count("*").alias("rows"),
            F.first("centre").alias("about"),
            F.array(*map(F.sum, off)).alias("sums"),
            F.array(*[F.sum(off[i] * off[j]) for i, j in _CELLS]).alias("products"),
        )
        groups = checkpointed(_with_inverse(sums))
    best = groups.groupBy("lang", "source").agg(F.min_by(F.struct("centre", "inverse"), F.struct("determinant", "start")).alias("best"))
    return best.select("lang", "source", "best.*")


def judged(documents: DataFrame) -> DataFrame:
    """The statistics of each document, ``base_failed``, its ``distance`` (null if it failed) and ``kept``."""
    rows = checkpointed(measured(documents).withColumn("x", F.array(*_features())))
    passed = rows.where(~F.col("base_failed"))
    far = _joined(passed, robust_estimates(passed)).withColumn("distance", _distance()).drop("centre", "inverse")
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return far.unionByName(failed).drop("x").withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
