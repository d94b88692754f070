"""Token ids of a corpus in compact files, in ascending document order.

The table has one row for each block of about a million tokens. A block numbers its token ids
by how often they occur in it (``ranked`` lists them, most frequent first) and stores each
number in one to four bytes in ``data``. The byte counts stand apart in ``control``, two bits
for each token, so that numpy decodes a block by one table lookup for every four tokens.

Documents that share a ``doc_id`` follow each other in the order of their texts; those without
one come first. Null and empty texts consist of the end token alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from .word_ids import WordIds
from .word_pieces import WordPieces

BLOCK_TOKENS = 1_000_000
#: For each control byte, which bytes of four unsigned 32-bit integers are stored.
STORED = np.array([[byte <= (control >> (2 * k)) % 4 for k in range(4) for byte in range(4)] for control in range(256)])


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    padded = np.zeros(-(-numbers.size // 4) * 4, dtype="<u4")
    padded[: numbers.size] = numbers
    extra = ((padded >> 8 > 0).astype(np.uint8) + (padded >> 16 > 0) + (padded >> 24 > 0)).reshape(-1, 4)
    control = extra @ np.array([1, 4, 16, 64], dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[STORED[control]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` integers that ``pack`` stored."""
    stored = STORED[np.frombuffer(control, dtype=np.uint8)]
    out = np.zeros(stored.shape, dtype=np.uint8)
    out[stored] = np.frombuffer(data, dtype=np.uint8)
    return out.reshape(-1).view("<u4")[:count]


class _LibraryEncoder:
    """Encodes distinct pieces of text with the tokenizers library, all in one call."""

    def __init__(self, path: str):
        self.pieces = WordPieces(path)
        self._bare = self.pieces.library
        suffix = self.pieces.model["end_of_word_suffix"]
        self._last = np.zeros(self._bare.get_vocab_size() + 1, dtype=bool)
        self._last[[token for name, token in self.pieces.model["vocab"].items() if name.endswith(suffix)]] = True
        self._normalizer, self._pre_tokenizer = self._bare.normalizer, self._bare.pre_tokenizer
        self._bare.no_truncation()
        self._bare.no_padding()

    def encode(self, pieces: list[str]) -> list[bytes]:
        self._bare.normalizer, self._bare.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        ids = np.array(self._bare.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, dtype="<u4")
        self._bare.normalizer, self._bare.pre_tokenizer = self._normalizer, self._pre_tokenizer
        data = ids.tobytes()
        ends = (4 * (np.flatnonzero(self._last[ids]) + 1)).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordIds:
    """Kept for the next tasks of the same process, with the pieces it has met."""
    encoder = _LibraryEncoder(path)
    return WordIds(encoder.pieces, encoder.encode)


def _block(part: int, start: int, doc_ids: list, coded: list[np.ndarray]) -> dict:
    tokens = np.concatenate(coded)
    counts = np.bincount(tokens)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    number = np.empty(counts.size, dtype="<u4")
    number[ranked] = np.arange(ranked.size, dtype="<u4")
    control, data = pack(number[tokens])
    return {"part": part, "start": start, "n_tokens": tokens.size, "doc_ids": doc_ids, "lengths": [ids.size for ids in coded], "ranked": ranked.astype("<u4").tobytes(), "control": control, "data": data}


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encodes ``text`` of ``documents`` and writes the blocks to ``path``, each document closed by ``end_id``."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"part int, start bigint, n_tokens bigint, doc_ids array<{kind}>, lengths array<int>, ranked binary, control binary, data binary"
    ending = np.array([end_id], dtype="<u4")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        part, start, size, doc_ids, coded = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            into = batch.schema.field("doc_id").type
            shape = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(into)), ("lengths", pa.list_(pa.int32())), ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                coded.append(np.concatenate([ids, ending]))
                size += ids.size + 1
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_block(part, start, doc_ids, coded)], schema=shape)
                    start, size, doc_ids, coded = start + size, 0, [], []
        if coded:
            yield pa.RecordBatch.from_pylist([_block(part, start, doc_ids, coded)], schema=shape)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, schema).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` of each document.

    ``ids`` holds little-endian unsigned 32-bit integers, for ``numpy.frombuffer(ids, "<u4")``.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task that wrote
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(parts, "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before", "n_tokens")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_py() for name in ("start", "lengths", "ranked", "control", "data")}
                lengths = np.array(block["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                data = np.frombuffer(block["ranked"], dtype="<u4")[unpack(block["control"], block["data"], int(ends[-1]))].tobytes()
                ids = [data[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][row].values, pa.array(block["start"] + ends - lengths), pa.array(lengths), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
