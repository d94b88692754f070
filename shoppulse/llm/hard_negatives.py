"""Hard negatives for contrastive training, found exactly with cover trees.

An anchor's positives are the vectors of its own label that are most like it. A hard negative has
another label and a score (inner product with the anchor) within a window below the positive's:
near enough to teach something, not so near that its label is in doubt.

Vectors lie in blocks, each with a tree. One more component gives all vectors of a block the same
length, which leaves inner products with anchors as they are and turns them into distances. A node
covers its vectors within a radius of its centre, so it also bounds their scores. The search goes
down level by level, passes over nodes outside every window, and computes the scores in the leaves
exactly, highest bound first, until no other leaf can hold a better one. The best of all blocks are
merged in the end.

Components are scaled and rounded down to integers first, so scores are exact. Rows without an id,
a label or a vector, or with a null or non-finite component, take no part; repeated rows count
once; shorter vectors count as filled up with zeros. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import checkpointed

#: Vectors and anchors that one task holds at a time.
BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 4096
#: Nodes of so many vectors are not split; children cover this share of their parent's radius.
_LEAF = 256
_SHRINK = 0.92
#: Vectors whose scores are computed first; each further step takes twice as many.
_STEP = 2048


@dataclass
class Node:
    """Vectors ``start`` to ``end`` of a tree, all within ``radius`` of the first, and its children's numbers."""

    start: int
    end: int
    radius: float
    children: range = range(0)


class CoverTree:
    """A cover tree over integer vectors, which it reorders: ``order`` lists their places in the input."""

    def __init__(self, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=float)
        raised = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.order = np.arange(len(vectors))
        self.nodes = [Node(0, len(vectors), float(np.linalg.norm(raised - raised[0], axis=1).max()))]
        for node in self.nodes:  # grows meanwhile, level by level
            if node.end - node.start > _LEAF and node.radius > 0:
                self._split(node, raised)
        exact = squares.max() < 2**52  # then sums of products fit in the 53 bits of a double
        self.vectors = vectors[self.order].astype(float if exact else np.int64)
        self._starts = np.array([node.start for node in self.nodes])
        self.sizes = np.array([node.end for node in self.nodes]) - self._starts
        self._centres = self.vectors[self._starts]
        self._radii = np.array([node.radius for node in self.nodes]) * (1 + 1e-9) + (0 if exact else 1e-7 * math.sqrt(squares.max()))
        self._first = np.array([node.children.start for node in self.nodes])
        self._count = np.array([len(node.children) for node in self.nodes])

    def _split(self, node: Node, raised: np.ndarray) -> None:
        """Gives each vector to the first centre that covers it; vectors that none covers become centres."""
        left, start, first = self.order[node.start : node.end].copy(), node.start, len(self.nodes)
        while left.size:
            far = np.linalg.norm(raised[left] - raised[left[0]], axis=1)
            near = far <= node.radius * _SHRINK
            covered = left[near]
            self.order[start : start + covered.size] = covered
            self.nodes.append(Node(start, start + covered.size, float(far[near].max())))
            start, left = start + covered.size, left[~near]
        node.children = range(first, len(self.nodes))

    def bounds(self, nodes: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that a vector of each node can have; one more covers rounding."""
        middle = self._centres[nodes] @ anchor
        reach = self._radii[nodes] * math.sqrt(float(anchor @ anchor)) + 1
        return middle - reach, middle + reach

    def leaves(self, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that can hold a score within a window, with their bounds from above, highest first."""
        level, found, bounds = np.array([0]), [], []
        while level.size:
            least, most = self.bounds(level, anchor)
            inside = ((most[:, None] >= lows) & (least[:, None] <= highs)).any(axis=1)
            level, most = level[inside], most[inside]
            count = self._count[level]
            found.append(level[count == 0])
            bounds.append(most[count == 0])
            level = _ranges(self._first[level], count)
        leaves, most = np.concatenate(found), np.concatenate(bounds)
        order = np.argsort(-most)
        return leaves[order], most[order]

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Places of the nodes' vectors in the tree's order."""
        return _ranges(self._starts[nodes], self.sizes[nodes])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def best_in_windows(tree: CoverTree, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, ids and scores of its k best ``allowed`` vectors, ties to smaller ids.

    ``ids`` and ``allowed`` follow the tree's order.
    """
    leaves, most = tree.leaves(anchor, lows, highs)
    sizes = np.cumsum(tree.sizes[leaves])
    best_ids, best = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)  # falling, all windows together
    done, step = 0, _STEP
    starts = ends = np.zeros(len(lows), dtype=np.int64)
    while done < leaves.size:
        upto = int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + step)) + 1
        rows = tree.rows(leaves[done:upto])
        rows = rows[allowed[rows]]
        scores = (tree.vectors[rows] @ anchor).astype(np.int64)
        inside = (scores >= lows.min()) & (scores <= highs.max())
        best_ids, best = np.concatenate([best_ids, ids[rows[inside]]]), np.concatenate([best, scores[inside]])
        order = np.lexsort((best_ids, -best))
        best_ids, best = best_ids[order], best[order]
        starts = np.searchsorted(-best, -highs)
        ends = np.minimum(starts + k, np.searchsorted(-best, -lows, side="right"))
        done, step = upto, 2 * step
        full = ends - starts == k
        if done < leaves.size and full.all() and best[ends - 1].min() > most[done]:
            break
    return [(best_ids[start:end], best[start:end]) for start, end in zip(starts, np.maximum(starts, ends))]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors of a list column as rows, filled up with zeros."""
    rows = column.combine_chunks()
    out = np.zeros((len(rows), width), dtype=np.int64)
    out[np.arange(width) < rows.value_lengths().to_numpy()[:, None]] = rows.flatten().to_numpy()
    return out


def _search(anchors: DataFrame, points: DataFrame, blocks: int, anchor_blocks: int, width: int, same_label: bool, k: int) -> DataFrame:
    """The k best vectors in each of the ``windows`` (id, low, high) of each anchor: anchor_id, window_id, vec_id, score."""

    def block(count: int):
        return F.pmod(F.xxhash64("vec_id", "point"), F.lit(count)).cast("int")

    def every_block(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    renamed = anchors.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("point").alias("anchor"), "windows", block(anchor_blocks).alias("anchor_block"))
    asked = renamed.select("*", every_block(blocks).alias("block"))
    held = points.select("*", block(blocks).alias("block")).select("*", every_block(anchor_blocks).alias("anchor_block"))
    shape = pa.schema([(name, pa.int64()) for name in ("anchor_id", "window_id", "vec_id", "score")])

    def found(asked: pa.Table, held: pa.Table) -> Iterator[pa.Table]:
        tree = CoverTree(_matrix(held["point"], width))
        ids, labels = held["vec_id"].to_numpy()[tree.order], held["label"].to_numpy()[tree.order]
        rows = zip(asked["anchor_id"].to_pylist(), asked["own_label"].to_pylist(), _matrix(asked["anchor"], width), asked["windows"].to_pylist())
        for anchor_id, label, anchor, windows in rows:
            allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
            lows, highs = (np.array([window[name] for window in windows]) for name in ("low", "high"))
            for window, (best, scores) in zip(windows, best_in_windows(tree, ids, allowed, anchor, lows, highs, k)):
                yield pa.table([np.full(best.size, anchor_id), np.full(best.size, window["id"]), best, scores], schema=shape)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        return pa.concat_tables([shape.empty_table(), *(found(asked, held) if len(asked) and len(held) else ())])

    keys = ("block", "anchor_block")
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "anchor_id bigint, window_id bigint, vec_id bigint, score bigint")


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
    low_percent: int = 30, high_percent: int = 90, scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) whose id ``every`` divides.
    The score of a negative is between ``low_percent`` and ``high_percent`` of its positive's.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    points = checkpointed(usable.select("vec_id", F.col("label").cast("bigint").alias("label"), whole.alias("point")).distinct())
    is_anchor = F.col("vec_id") % every == 0
    counts = points.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("point"))).first()
    grid = max(1, math.ceil(counts[0] / BLOCK_VECTORS)), max(1, math.ceil(counts[1] / BLOCK_ANCHORS)), counts[2] or 0

    def best(found: DataFrame, count: int, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    anchors = points.where(is_anchor)
    least, most = -(2**62), 2**62
    anywhere = F.array(F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(least).alias("low"), F.lit(most).alias("high")))
    likest = checkpointed(best(_search(anchors.withColumn("windows", anywhere), points, *grid, True, positives), positives, "anchor_id"))
    score = F.col("score").cast("decimal(20,0)")
    window = F.struct(
        F.col("vec_id").alias("id"),
        F.ceil(score * low_percent / 100).cast("bigint").alias("low"),
        F.floor(score * high_percent / 100).cast("bigint").alias("high"),
    )
    windows = likest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = best(_search(anchors.join(windows, "vec_id"), points, *grid, False, negatives), negatives, "anchor_id", "window_id")
    scores = likest.select("anchor_id", F.col("vec_id").alias("window_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "window_id"]).select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
