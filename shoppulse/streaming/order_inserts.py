"""Change-capture stream: new rows of the shop's order table become order messages.

Entries delivered twice (same log position, identical rows) are dropped by that
position; each micro-batch writes the messages of its insert
entries, keyed by (binlog_file, binlog_offset, row_index), to its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.changes import insert_messages, order_insert_entries
from shoppulse.sinks.batch_tables import BatchTable
from shoppulse.sinks.read_offsets import ReadOffsets
from shoppulse.streaming.runner import run_until_done, start_reading_once

MESSAGES = T.StructType(
    [
        T.StructField("binlog_file", T.StringType()),
        T.StructField("binlog_offset", T.LongType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
#: Rows that one change entry can insert, as places in the order topic.
_ROWS_AN_ENTRY = 2**20


class MessageStore:
    """The order messages, and the places in the change feed that were read."""

    def __init__(self, root: str):
        self.messages = BatchTable(os.path.join(root, "order_messages"), T.StructType([*MESSAGES.fields, T.StructField("executed_at", T.TimestampType())]))
        self.read = ReadOffsets(os.path.join(root, "read_offsets"), "binlog_file", "binlog_offset")

    def topic_stream(self, spark: SparkSession) -> DataFrame:
        """The messages as they are written, with the columns of the order topic.

        A log file is a partition, by the number at its name's end, and entry and row give the offset.
        """
        number = F.regexp_extract("binlog_file", "([0-9]*)$", 1)
        return self.messages.stream(spark).select(
            F.coalesce(number.try_cast("int"), F.lit(0)).alias("topic_partition"),
            (F.col("binlog_offset") * _ROWS_AN_ENTRY + F.col("row_index")).alias("record_offset"),
            F.col("executed_at").alias("published_at"), F.col("value").alias("payload"),
        )


def read_messages(spark: SparkSession, store: MessageStore) -> DataFrame:
    rows = store.messages.read_rows(spark)
    return rows.dropDuplicates(["binlog_file", "binlog_offset", "row_index"]).select(*MESSAGES.fieldNames())


def start_order_insert_stream(
    source: DataFrame, store: MessageStore, checkpoint: str, processing_time: str | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Start capturing order rows from a streaming DataFrame of change entries."""

    def handler(batch_df: DataFrame, number: int) -> None:
        inserts = order_insert_entries(batch_df).dropDuplicates(["binlog_file", "binlog_offset"])
        messages = insert_messages(inserts, "executed_at").withColumn("batch_id", F.lit(number).cast("bigint"))
        store.messages.write_epoch(messages, number)

    return start_reading_once(source, store.read, handler, checkpoint, processing_time, query_name)


def run_order_insert_stream(source: DataFrame, root: str) -> MessageStore:
    """Process everything available in ``source`` and return the written store."""
    store = MessageStore(os.path.join(root, "store"))
    run_until_done(start_order_insert_stream(source, store, os.path.join(root, "checkpoint")))
    return store
