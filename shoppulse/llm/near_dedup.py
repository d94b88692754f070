"""Classes of near-duplicate documents by DartMinHash over word shingles.

Each shingle of five words (lower case, split at white space) owns a region as wide as its
weight. Hashing throws darts into the regions, the same darts in every document that has the
shingle, each with an arrival time. The earliest dart of each coordinate makes the signature, so
two documents agree in a coordinate with the probability of their weighted Jaccard similarity,
and time goes into the darts rather than into shingles times coordinates.

Documents of equal words collapse first. The others are compared with two leaders of each bucket
they share a band with, one of them the document that meets most others, such as the original of
many variants. The similarity of the shingle sets themselves decides each link, and linked documents
form classes. Where a bucket then still holds several classes, its documents outside the largest
one are compared with all of other classes, so no link that would join two classes is missed. That
happens block by block inside tasks, which return only links that join classes and never write out
pairs. Pairs within a class are not compared: most of a large group of near copies costs two
comparisons a document and band.

Texts of fewer than five words count as one shingle. Null and empty texts are no duplicates of
each other. Rows that share a ``doc_id`` are separate documents; those without one join classes,
but cannot name them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import mixed, window_hashes, word_hashes
from .storage import checkpointed, row_key

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
#: Darts expected for each document: enough to leave no coordinate empty in 19 of 20; the others are thrown again, twice as long.
DARTS = COORDINATES * (np.log(COORDINATES) + 3)
#: Shingles whose darts are thrown together.
_GROUP = 100_000
#: Documents of a large bucket that one task compares with as many others.
BLOCK = 1000
_UNIT = 2.0**-53


def shingles(text: str | None, width: int = SHINGLE) -> tuple[bytes, np.ndarray]:
    """A digest of the words in order, and the hashes of the distinct shingles."""
    words, _ = word_hashes((text or "").lower().encode())
    digest = hashlib.blake2b(words.tobytes(), digest_size=16).digest()
    return digest, np.unique(window_hashes(words, min(width, words.size))) if words.size else words


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """The signature of each of ``count`` weighted sets, given each element's set, hash and weight.

    Beyond weight 1 an element's region goes on in strips that double its width, so that sets
    with different weights for it share the darts that hit both.
    """
    out = np.full((count, COORDINATES), np.inf)
    total = np.bincount(owner, weights, minlength=count)
    limits = np.where(total > 0, DARTS / np.maximum(total, 1e-300), 0)
    open_sets = total > 0
    strips = np.maximum(np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    low = np.where(strip > 0, 2.0 ** (strip - 1), 0.0)
    width = np.where(strip > 0, low, 1.0)
    owner, reach = np.repeat(owner, strips), np.repeat(weights, strips)
    seed = mixed(np.repeat(elements, strips) + strip.astype(np.uint64))
    while open_sets.any():
        out[open_sets] = np.inf
        live = np.flatnonzero(open_sets[owner])
        time, state = np.zeros(live.size), seed[live]
        while live.size:
            state = mixed(state)
            time = time - np.log(_uniform(state)) / width[live]
            on = time <= limits[owner[live]]
            live, time, state = live[on], time[on], state[on]
            aim = mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            hit = low[live] + _uniform(aim) * width[live] < reach[live]
            place = mixed(aim) % np.uint64(COORDINATES)
            np.minimum.at(out.reshape(-1), owner[live[hit]] * COORDINATES + place[hit].astype(np.int64), time[hit])
        open_sets &= np.isinf(out).any(axis=1)
        limits = limits * 2
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    parts = signature.view(np.uint64).reshape(-1, BANDS, ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS):
        total = mixed(total + parts[:, :, row])
    return total.view(np.int64)


def _signed(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``row`` with ``node`` (the digest of the words, null without words), ``bands`` and ``size`` (distinct shingles)."""
    kept = documents.select("doc_id", row_key().alias("row"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, found = 0, 0, []
            for end, text in enumerate(batch["text"], 1):
                found.append(shingles(text.as_py()))
                size += found[-1][1].size
                if size < _GROUP and end < batch.num_rows:
                    continue
                sizes = [own.size for _, own in found]
                elements = np.concatenate([own for _, own in found])
                bands = _bands(signatures(np.repeat(np.arange(len(found)), sizes), elements, np.ones(elements.size), len(found)))
                nodes = pa.array([digest if own.size else None for digest, own in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:end], batch["row"][start:end], nodes, pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()), pa.array(sizes, pa.int32())], ["doc_id", "row", "node", "bands", "size"])
                start, size, found = end, 0, []
        pa.default_memory_pool().release_unused()  # idle workers would keep it

    return kept.mapInArrow(sign, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, row struct<high: bigint, low: int>, node binary, bands array<bigint>, size int")


def _shingle_sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its shingles as 32-bit hashes, for nodes with the ``row`` of one of their documents."""

    @F.arrow_udf("array<int>")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shingles(text.as_py())[1].astype(np.uint32).view(np.int32) for text in texts], pa.list_(pa.int32()))
        pa.default_memory_pool().release_unused()

    texts = documents.select(row_key().alias("row"), "text").join(nodes.select("row", "node"), "row")
    return texts.select("node", hashes("text").alias("shingles")).dropDuplicates(["node"])


def _similarity(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, over any number of links) for all ends of ``a``-``b`` links."""
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        stepped = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("upper"), F.col("root").alias("top"))
        moved = checkpointed(stepped.join(above, F.col("root") == F.col("upper"), "left").select("node", "old", F.least("root", "top").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``a``-``b`` pairs whose shingle sets are similar enough."""
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("own")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    return joined.where(_similarity(F.col("own"), F.col("other")) >= similarity).drop("own", "other")


def joining_links(own: np.ndarray, sizes: np.ndarray, roots: list, other: np.ndarray, other_sizes: np.ndarray, other_roots: list, similarity: float) -> list[tuple]:
    """Links between classes with a member each in two blocks that are similar enough, as few as join them.

    Blocks hold the shingles of one document after the other, their numbers and each document's root.
    """
    top = {root: root for root in (*roots, *other_roots)}

    def find(root):
        while top[root] != root:
            top[root] = root = top[top[root]]
        return root

    order = np.argsort(other, kind="stable")
    values, owner = other[order], np.repeat(np.arange(other_sizes.size), other_sizes)[order]
    links = []
    for part, size, root in zip(np.split(own, np.cumsum(sizes)[:-1]), sizes, roots):
        first, last = np.searchsorted(values, part), np.searchsorted(values, part, side="right")
        counts = last - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[places], minlength=other_sizes.size)
        for met in {other_roots[k] for k in np.flatnonzero(common >= similarity * (size + other_sizes - common))}:
            if find(met) != find(root):
                links.append((root, met))
                top[find(met)] = find(root)
    return links


def _links_across(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``a``-``b`` links between the roots of classes that share a ``band`` and have similar members there."""
    parts = members.groupBy("band", "root").agg(F.count("*").alias("part"))
    bands = parts.groupBy("band").agg(F.max_by("root", F.struct("part", "root")).alias("main"), F.sum("part").alias("count"), F.max("part").alias("most"), F.count("*").alias("classes"))
    blocks = bands.where("classes > 1").select("band", "main", F.expr(f"cast((count - most - 1) div {BLOCK} as int)").alias("rows"), F.expr(f"cast((count - 1) div {BLOCK} as int)").alias("columns"))
    crowded = members.join(blocks, "band").join(sets, "node")

    def own(last: str) -> Column:
        return F.expr(f"cast(pmod(xxhash64(node), {last} + 1) as int)")

    def every(last: str) -> Column:
        return F.explode(F.sequence(F.lit(0), last))

    outside = crowded.where("root != main").withColumn("row", own("rows")).select("band", "row", every("columns").alias("column"), "root", "shingles")
    others = crowded.withColumn("column", own("columns")).select(F.col("band").alias("other_band"), every("rows").alias("other_row"), F.col("column").alias("other_column"), F.col("root").alias("other_root"), F.col("shingles").alias("other_shingles"))
    shape = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        rows = column.combine_chunks()
        return rows.flatten().to_numpy(), rows.value_lengths().to_numpy()

    def link(one: pa.Table, two: pa.Table) -> pa.Table:
        found = joining_links(*flat(one["shingles"]), one["root"].to_pylist(), *flat(two["other_shingles"]), two["other_root"].to_pylist(), similarity) if len(one) and len(two) else []
        return pa.table([pa.array([pair[k] for pair in found], pa.binary()) for k in (0, 1)], schema=shape)

    return outside.groupBy("band", "row", "column").cogroup(others.groupBy("other_band", "other_row", "other_column")).applyInArrow(link, "a binary, b binary").distinct()


def _roots(documents: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """``node`` and the ``root`` of its class, for all nodes."""
    banded = nodes.select("node", "size", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = checkpointed(banded.join(crowds, "band"))
    ranked = members.join(members.groupBy("node").agg(F.sum("crowd").alias("met")), "node")
    leaders = checkpointed(ranked.groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("hub"), F.min("node").alias("first")))
    led = members.join(leaders, "band")
    met = led.select("node", F.explode(F.array("hub", "first")).alias("leader")).where("node != leader")
    pairs = checkpointed(met.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct())
    sets = checkpointed(_shingle_sets(documents, nodes.join(members.select("node").distinct(), "node")))
    roots = components(_linked(pairs, sets, similarity))
    rooted = checkpointed(nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")))
    rest = led.where("node != hub and node != first").select("node", "band").join(rooted, "node")
    across = checkpointed(_links_across(checkpointed(rest), sets, similarity))
    if across.isEmpty():
        return rooted
    joined = components(across)
    return rooted.join(joined.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left").select("node", F.coalesce("top", "root").alias("root"))


def _classes(documents: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """All documents with their ``node``, and for each node the class's smallest ``doc_id`` and the ``row`` that has it."""
    signed = checkpointed(_signed(documents.select("doc_id", "text")))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best"), F.first("bands").alias("bands"), F.first("size").alias("size"))
    nodes = checkpointed(nodes.select("node", "best", "best.row", "bands", "size"))
    rooted = nodes.select("node", "best").join(_roots(documents, nodes, similarity), "node")
    best = rooted.groupBy("root").agg(F.min("best").alias("best"))
    return signed.select("doc_id", "node"), rooted.select("node", "root").join(best, "root").select("node", "best.doc_id", "best.row")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class, for each document."""
    signed, classes = _classes(documents, similarity)
    joined = signed.join(classes.select("node", F.col("doc_id").alias("class_id")), "node", "left")
    return joined.select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one document of each class, that of the smallest ``doc_id``, and all without words."""
    _, classes = _classes(documents, similarity)
    rows = documents.select(F.struct("*").alias("document"), row_key().alias("row"), (F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("worded"))
    kept = rows.where("worded").join(classes.select("row"), "row", "left_semi").dropDuplicates(["row"])
    return kept.unionByName(rows.where("worded is not true")).select("document.*")
