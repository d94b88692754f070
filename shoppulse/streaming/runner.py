"""Starting and finishing streaming queries."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoppulse.sinks.read_offsets import ReadOffsets


def run_of(checkpoint: str) -> Callable[[SparkSession], str]:
    """A function for the id that Spark gives a stream with a new checkpoint, and keeps when it resumes."""

    @functools.cache
    def run(spark: SparkSession) -> str:
        return json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first().value)["id"]

    return run


def start_foreach_batch(
    stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
    processing_time: str | None = None, query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch_df, epoch_id)``.

    Without ``processing_time`` the query processes what is available and stops
    (``availableNow``); with it, it runs continuously on that trigger. Empty
    micro-batches (such as those that only advance a watermark) are skipped: they
    have no results, state or offsets to save, and readers ignore missing epochs.
    """

    def non_empty(batch_df, epoch_id):
        if not batch_df.isEmpty():
            handler(batch_df, epoch_id)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(non_empty)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_once(batch_df: DataFrame, read: ReadOffsets, handler, run: str, epoch_id: int) -> None:
    """Give ``handler(new_records, number)`` what no earlier micro-batch has read, then save its offsets."""
    number = read.number(batch_df.sparkSession, run, epoch_id)
    if number is not None:
        marked = read.marked(batch_df)
        handler(marked.where("is_new").drop("is_new"), number)
        read.save(marked, run, epoch_id, number)


def start_reading_once(
    stream: DataFrame, read: ReadOffsets, handler, checkpoint: str, processing_time: str | None = None, query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler(new_records, number)``, which gets no record of an earlier micro-batch again.

    ``number`` counts micro-batches over all checkpoints. A micro-batch cut off by a crash comes
    again with the same number; copies within one micro-batch are left to the handler.
    """

    run_id = run_of(checkpoint)

    def once(batch_df, epoch_id):
        read_once(batch_df, read, handler, run_id(batch_df.sparkSession), epoch_id)

    return start_foreach_batch(stream, once, checkpoint, processing_time=processing_time, query_name=query_name)


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query
