"""Log routing stream: quarantine non-JSON lines, fan out to log topics, archive by day.

Each micro-batch writes its own folders (rejects, topics, archive) and then the offsets it has
read, by which later deliveries of the same records are known. One that a crash cut off rewrites
exactly its own folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.logs import topics_of, with_document
from shoppulse.sinks.batch_tables import BatchTable
from shoppulse.sinks.read_offsets import ReadOffsets
from shoppulse.sinks.topics import archive_lines, read_archive
from shoppulse.streaming.runner import run_until_done, start_reading_once

ROUTED = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
    ]
)
LINE_REJECTS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class RouteStore:
    def __init__(self, root: str):
        self.topics = BatchTable(os.path.join(root, "topics"), ROUTED, ["topic"])
        self.rejects = BatchTable(os.path.join(root, "rejects"), LINE_REJECTS)
        self.archive_path = os.path.join(root, "archive")
        self.read = ReadOffsets(os.path.join(root, "read_offsets"))

    def routed(self, spark: SparkSession) -> DataFrame:
        """Everything written to the topic outputs: the stream writes each record once to a topic."""
        return self.topics.read_rows(spark).select("topic", "topic_partition", "record_offset", "value")

    def topic_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """The lines of one topic as they are written, with the columns of the raw app log."""
        lines = self.topics.stream(spark).where(F.col("topic") == F.lit(topic))
        return lines.select("topic_partition", "record_offset", "received_at", F.col("value").alias("line"))

    def archive(self, spark: SparkSession) -> DataFrame:
        return read_archive(spark, self.archive_path)


def process_route_batch(batch: DataFrame, epoch_id: int, store: RouteStore) -> None:
    # Keeps the lines and what they were found to be, not the larger parsed documents.
    docs = with_document(batch.dropDuplicates(["topic_partition", "record_offset"])).select(
        "topic_partition", "record_offset", "received_at", "line", "kind",
        F.when(F.col("kind") == "object", topics_of(F.col("doc"))).alias("topics"),
    ).persist()
    try:
        epoch = F.lit(epoch_id).cast("bigint").alias("batch_id")
        store.rejects.write_epoch(
            docs.where(F.col("kind") != "object").select(
                "topic_partition", "record_offset", "received_at", "line", F.col("kind").alias("reason"), epoch
            ),
            epoch_id,
        )
        objects = docs.where(F.col("kind") == "object")
        # Lines with the same topics come together before they fan out, so each is shuffled once.
        routed = objects.where(F.size("topics") > 0).hint("rebalance", "topics").select(
            "topic_partition", "record_offset", F.col("line").alias("value"), "received_at",
            F.explode("topics").alias("topic"), epoch,
        )
        store.topics.write_epoch(routed, epoch_id, clustered=True)
        archive_lines(
            objects.select(F.col("line").alias("value"), "received_at"), store.archive_path,
            batch_label=str(epoch_id),
        )
    finally:
        docs.unpersist()


def start_route_stream(
    source: DataFrame, store: RouteStore, checkpoint: str, processing_time: str | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Start routing a streaming DataFrame of raw app-log records."""

    def handler(batch_df: DataFrame, number: int) -> None:
        process_route_batch(batch_df, number, store)

    return start_reading_once(source, store.read, handler, checkpoint, processing_time, query_name)


def run_route_stream(source: DataFrame, root: str) -> RouteStore:
    """Process everything available in ``source`` and return the written store."""
    store = RouteStore(os.path.join(root, "store"))
    run_until_done(start_route_stream(source, store, os.path.join(root, "checkpoint")))
    return store
