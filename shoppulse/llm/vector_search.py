"""Exact nearest vectors by inner product, with the threshold algorithm over sorted lists.

Vectors lie in blocks. Each block keeps one list of its vectors for each dimension, sorted by
that component. A query reads all lists from their favourable ends at once, scores each vector
it meets, and stops as soon as no vector further down can reach its kth best score. The best of
all blocks are merged in the end.

Components are scaled and rounded down to integers first, so scores are exact. Rows without an
id, with a null vector or with a null or non-finite component take no part; rows that repeat an
id and a vector count once; shorter vectors count as filled up with zeros.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import checkpointed

#: Vectors and queries that one task holds at a time.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
_STEP = 32


def block_search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of the k best vectors of one block for each query, ties to smaller ids."""
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    falling, ranked_falling = order[::-1], ranked[::-1]
    out = []
    for query, own in zip(queries, query_ids):
        seen = ids == own
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        for start in range(0, len(vectors), _STEP):
            end = min(start + _STEP, len(vectors))
            if up.size + down.size:
                met = np.concatenate([falling[start:end, up].ravel(), order[start:end, down].ravel()])
            else:  # every score is zero
                met = np.arange(start, end)
            new = np.zeros(len(vectors), dtype=bool)
            new[met] = True
            new &= ~seen
            seen |= new
            rows = np.flatnonzero(new)
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, vectors[rows] @ query])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            bound = ranked_falling[end - 1, up] @ query[up] + ranked[end - 1, down] @ query[down]
            if best.size == k and best[-1] > bound:
                break
        out.extend(zip([int(own)] * best.size, best_ids.tolist(), best.tolist()))
    return out


def nearest(vectors: DataFrame, k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best vectors for each id that ``every`` divides."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    points = checkpointed(points.select("vec_id", whole.alias("point")).distinct())
    is_query = F.col("vec_id") % every == 0
    counts = points.agg(F.count("*"), F.count_if(is_query), F.max(F.size("point"))).first()
    blocks, query_blocks, width = max(1, math.ceil(counts[0] / BLOCK_VECTORS)), max(1, math.ceil(counts[1] / BLOCK_QUERIES)), counts[2] or 0

    def block(count: int):
        return F.pmod(F.xxhash64("vec_id", "point"), F.lit(count)).cast("int")

    def every_block(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = points.where(is_query).select("*", block(query_blocks).alias("query_block")).select("*", every_block(blocks).alias("block"))
    points = points.select("*", block(blocks).alias("block")).select("*", every_block(query_blocks).alias("query_block"))

    def matrix(rows: pd.Series) -> np.ndarray:
        out = np.zeros((len(rows), width), dtype=np.int64)
        for filled, row in zip(out, rows):
            filled[: len(row)] = row
        return out

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            found = block_search(matrix(held["point"]), held["vec_id"].to_numpy(), matrix(asked["point"]), asked["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ("block", "query_block")
    found = queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
