"""Reading a topic as a stream of text messages, from its earliest record on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.sinks.read_offsets import ReadOffsets, batch_path
from shoppulse.streaming.runner import run_until_done, start_reading_once

_KEYS = ["topic_partition", "record_offset"]


class TopicMessages:
    """The messages read so far, whether or not they are valid JSON, and their offsets, under ``root``."""

    def __init__(self, root: str):
        self.path, self.read = os.path.join(root, "messages"), ReadOffsets(os.path.join(root, "read_offsets"))

    def rows(self, spark: SparkSession) -> DataFrame:
        """``topic``, ``topic_partition``, ``record_offset``, ``published_at`` and ``value``, once for each record."""
        schema = "topic string, topic_partition int, record_offset bigint, published_at timestamp, value string, run string, epoch bigint"
        saved = self.read.blocks(spark).select(F.col("number").alias("epoch")).distinct()
        return spark.read.schema(schema).parquet(self.path).join(saved, "epoch", "left_semi").drop("run", "epoch")


def start_topic_reader(source: DataFrame, messages: TopicMessages, topic: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start reading ``source``, a streaming DataFrame of order-topic records, without committing positions to the topic."""

    def handler(batch_df: DataFrame, number: int) -> None:
        rows = batch_df.dropDuplicates(_KEYS).select(F.lit(topic).alias("topic"), *_KEYS, "published_at", F.col("payload").alias("value"))
        rows.write.mode("overwrite").parquet(batch_path(messages.path, "all", number))

    return start_reading_once(source, messages.read, handler, checkpoint, processing_time)


def run_topic_reader(source: DataFrame, root: str, topic: str) -> TopicMessages:
    """Process everything available in ``source`` and return the messages."""
    messages = TopicMessages(os.path.join(root, "store"))
    run_until_done(start_topic_reader(source, messages, topic, os.path.join(root, "checkpoint")))
    return messages
