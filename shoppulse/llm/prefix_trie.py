"""The trie of conversations that begin alike, which shows what a cache of shared prefixes saves.

A conversation is a path of turns (role and text), and a node stands for all conversations that
begin with its path. Conversations are sorted by the digests of their turns and cut into ranges.
Only nodes on the path to the first conversation of a range can reach over a cut. They form the
skeleton, a small trie that every task gets. A range finishes all its other nodes in one pass and
reports its part of the skeleton's nodes, which are added up afterwards.

Turns follow their number, missing ones first, then digest where numbers repeat; repeated rows are
turns of their own. A null role or text counts as empty. Rows without a ``conv_id`` take no part,
and other columns are not read. A text may be of any length, since only digests are moved; the
digests of one conversation fit in a row.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .storage import checkpointed

#: Bytes of a turn's digest.
_WIDTH = 16
#: Conversation ids that a range reports in one row, for nodes that reach over a cut.
_IDS_A_ROW = 1000
_RESULT = "conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: ``parent`` and ``node`` are numbers of skeleton nodes; the last columns are for parts of these.
_FOUND = f"{_RESULT}, parent int, node int, size bigint, first_end bigint, ends binary"


def turns_of(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: digest and UTF-8 length of the text of each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda turn: turn.dropFields("turn")).alias("turns"))


class _Node:
    """What a range has seen of a node so far."""

    __slots__ = ("depth", "size", "skeleton", "least", "convs", "children", "leaves", "saved", "digest", "ends", "waiting")

    def __init__(self, depth: int, size: int, skeleton: int | None):
        self.depth, self.size, self.skeleton = depth, size, skeleton
        self.least: int | None = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.digest = hashlib.sha256()  # of the ids of conversations that end here
        self.ends: list[int] = []  # the same ids, not yet in the digest
        self.waiting: list[tuple] = []  # finished children, which lack this node's smallest member

    def add(self, conv_id: int, convs: int) -> None:
        self.convs += convs
        self.least = conv_id if self.least is None else min(self.least, conv_id)


def _text(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _part(node: _Node, parent: int | None) -> tuple:
    return (node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved, None, parent, node.skeleton, node.size, None, None)


def _ends(node: _Node) -> Iterator[tuple]:
    if node.ends:
        yield (None,) * 9 + (node.skeleton, None, node.ends[0], _text(node.ends))
        node.ends = []


def _close(opened: list[_Node]) -> Iterator[tuple]:
    """Takes the deepest node off and adds it to its parent."""
    node = opened.pop()
    parent = opened[-1] if opened else None
    if parent:
        parent.add(node.least, node.convs)
    if node.skeleton is not None:
        yield from _ends(node)
        yield _part(node, parent and parent.skeleton)
        return
    saved, leaves = node.saved + (node.convs - 1) * node.size, node.leaves or 1
    parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
    for child in node.waiting:
        yield (*child[:2], node.least, *child[3:])
    node.digest.update(_text(node.ends))
    found = (node.least, node.depth, None, node.convs, node.children, leaves, saved, node.digest.hexdigest(), parent.skeleton, None, None, None, None)
    if parent.skeleton is None:
        parent.waiting.append(found)
    else:
        yield found


def _shared(one: bytes, other: bytes) -> int:
    """Number of turns with which both paths begin."""
    most = min(len(one), len(other))
    if one[:most] == other[:most]:
        return most // _WIDTH
    return next(at for at in range(0, most, _WIDTH) if one[at : at + _WIDTH] != other[at : at + _WIDTH]) // _WIDTH


def range_nodes(conversations: Iterable[tuple[int, bytes, list[int]]], skeleton: dict[tuple[int, bytes], int]) -> Iterator[tuple]:
    """The nodes of one range of conversations (id, path, sizes), sorted by path and id, in the columns of ``_FOUND``."""
    opened, last = [_Node(0, 0, 0)], b""
    for conv_id, path, sizes in conversations:
        shared = _shared(last, path)
        while len(opened) > shared + 1:
            yield from _close(opened)
        for at in range(shared, len(sizes)):
            above = opened[-1].skeleton
            number = None if above is None else skeleton.get((above, path[at * _WIDTH : (at + 1) * _WIDTH]))
            opened.append(_Node(at + 1, sizes[at], number))
        node, last = opened[-1], path
        node.add(conv_id, 1)
        node.ends.append(conv_id)
        if len(node.ends) > _IDS_A_ROW:
            if node.skeleton is not None:
                yield from _ends(node)
            else:
                node.digest.update(_text(node.ends[:-1]) + b",")
                node.ends = node.ends[-1:]
    if opened[0].convs or len(opened) > 1:
        while opened:
            yield from _close(opened)


def _splitter_trie(paths: Iterable[bytes]) -> tuple[dict[tuple[int, bytes], int], list[int | None]]:
    """Numbers the nodes on the given paths by (number of the parent, digest), and lists the parents; the root is 0."""
    numbers: dict[tuple[int, bytes], int] = {}
    parents: list[int | None] = [None]
    for path in paths:
        node = 0
        for at in range(0, len(path), _WIDTH):
            key = node, path[at : at + _WIDTH]
            if key not in numbers:
                numbers[key] = len(parents)
                parents.append(node)
            node = numbers[key]
    return numbers, parents


def _joined_ends(parts: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: one digest over the ids that all ranges report for it, read once in order."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["node"] == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema=shape)
                    node, digest = row["node"], hashlib.sha256()
                digest.update(row["ends"])
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema=shape)

    schema = "node int, ends_sha256 string"
    shape = to_arrow_schema(StructType.fromDDL(schema))
    ends = parts.where(F.col("ends").isNotNull()).select("node", "first_end", "ends")
    return ends.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(digests, schema)


def _finished(parts: DataFrame, parents: list[int | None]) -> list[tuple]:
    """The skeleton's nodes from the parts of all ranges: number and result columns, parents first.

    Adds up each node in Spark, then the few sums from the leaves to the root.
    """
    sums = parts.where("n_convs is not null").groupBy("node").agg(
        F.min("conv_id").alias("least"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    nodes = {row.node: row.asDict() for row in sums.collect()}
    ends = {row.node: row.ends_sha256 for row in _joined_ends(parts).collect()}
    for number in sorted(nodes, reverse=True):  # a parent has a smaller number than its children
        node = nodes[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if number:
            above = nodes[parents[number]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    nothing = hashlib.sha256().hexdigest()
    return [
        (number, node["least"], node["depth"], nodes[parents[number]]["least"] if number else None, node["n_convs"],
         node["n_children"], node["n_leaves"], node["saved_tokens"], ends.get(number, nothing))
        for number, node in sorted(nodes.items())
    ]


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (as ``turns_of`` returns them).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, and
    ``parent_conv_id`` belongs to the beginning without its last turn (none for the root, depth 0).
    ``n_convs`` counts the conversations, ``n_children`` the ways they go on and ``n_leaves`` the
    ways they go on to an end. ``saved_tokens`` is what keeping the subtree's turns in a cache saves:
    the bytes of each text, once for every conversation but the first. ``ends_sha256`` digests the
    ids of the conversations with no further turn, ascending and joined by commas. Together,
    ``conv_id`` and ``depth`` lead to the turn itself.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda turn: turn["digest"]), ""))
    sizes = F.transform("turns", lambda turn: turn["size"].cast("bigint"))
    paths = turns.select("conv_id", path.alias("path"), sizes.alias("sizes"))
    ranges = checkpointed(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))

    def first_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["path"].slice(0, 1)], ["path"])
                return

    splitters = [bytes(row.path) for row in ranges.select("path").mapInArrow(first_path, "path binary").collect()]
    numbers, parents = _splitter_trie(splitters)
    skeleton = turns.sparkSession.sparkContext.broadcast(numbers)  # at most the first path of each range
    shape = to_arrow_schema(StructType.fromDDL(_FOUND))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "path", "sizes"))))
        for some in itertools.batched(range_nodes(rows, skeleton.value), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), shape)], schema=shape)

    found = checkpointed(ranges.mapInArrow(nodes, _FOUND))
    finished = _finished(found.where(F.col("node").isNotNull()), parents)
    columns = StructType.fromDDL(_RESULT).names
    top = turns.sparkSession.createDataFrame(finished, f"node int, {_RESULT}")
    above = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    local = found.where(F.col("node").isNull()).join(above, "parent", "left")
    return local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns).unionByName(top.select(columns))
