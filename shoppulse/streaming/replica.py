"""A current copy of the shop database's tables, kept by applying its change feed.

Every row image is an event for one stored row: its new values, or its end. The latest event by log
order decides, whatever order micro-batches come in and however often entries are delivered, so
each micro-batch only adds the latest event of each row it touches. Images without an id are set
aside. Events lie in Parquet, one folder for each table of the shop.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.config import ORDER_SCHEMA_NAME
from shoppulse.operators.changes import image_map
from shoppulse.sinks.files import exists
from shoppulse.sinks.read_offsets import batch_path
from shoppulse.streaming.runner import run_of, run_until_done, start_foreach_batch

_PLACE = ["binlog_file", "binlog_offset", "row_index", "part"]
_EVENT = "row_id string, value string, binlog_file string, binlog_offset bigint, row_index int, part int"


def _id_of(columns: Column) -> Column:
    """The value of the column ``id``; NULL if there is none or it is a database NULL."""
    last = F.try_element_at(F.filter(columns, lambda column: column["name"] == "id"), F.lit(-1))
    return F.when(~F.coalesce(last["is_null"], F.lit(False)), last["value"])


def _images(entries: DataFrame, schema_name: str) -> DataFrame:
    """Each row image with the ids before and after, and the one that it is about."""
    kept = entries.where(
        (F.col("schema_name") == F.lit(schema_name)) & (F.col("entry_type") == "ROWDATA") & F.col("event_type").isin("INSERT", "UPDATE", "DELETE")
    )
    rows = kept.select("table_name", "event_type", "binlog_file", "binlog_offset", F.posexplode("row_images").alias("row_index", "image"))
    ids = rows.withColumns({"old_id": _id_of(F.col("image.before")), "new_id": _id_of(F.col("image.after"))})
    return ids.withColumn("own_id", F.when(F.col("event_type") == "DELETE", F.col("old_id")).otherwise(F.col("new_id")))


def row_events(entries: DataFrame, schema_name: str = ORDER_SCHEMA_NAME) -> DataFrame:
    """``table_name``, ``row_id``, ``value`` and place of every change to a stored row; ``value`` is NULL where it ends.

    A row whose id changes ends under the old one. ``part`` puts that before the new values.
    """
    images = _images(entries, schema_name).where(F.col("own_id").isNotNull())
    deleted, moved = F.col("event_type") == "DELETE", (F.col("event_type") == "UPDATE") & (F.col("old_id") != F.col("new_id"))
    none = F.lit(None).cast("string")
    end = F.when(deleted | moved, F.struct(F.col("old_id").alias("row_id"), none.alias("value"), F.lit(0).alias("part")))
    new = F.when(~deleted, F.struct(F.col("new_id").alias("row_id"), F.to_json(image_map(F.col("image.after"))).alias("value"), F.lit(1).alias("part")))
    events = images.select("table_name", "binlog_file", "binlog_offset", "row_index", F.explode(F.array_compact(F.array(end, new))).alias("event"))
    return events.select("table_name", "event.row_id", "event.value", "binlog_file", "binlog_offset", "row_index", "event.part")


def images_without_id(entries: DataFrame, schema_name: str = ORDER_SCHEMA_NAME) -> DataFrame:
    """Places of the row images that name no stored row."""
    return _images(entries, schema_name).where(F.col("own_id").isNull()).select("table_name", "binlog_file", "binlog_offset", "row_index").distinct()


def latest_events(events: DataFrame) -> DataFrame:
    """The last event of each stored row by log order; combined before the shuffle."""
    last = F.max_by(F.struct("value", *_PLACE), F.struct(*_PLACE)).alias("last")
    return events.groupBy("table_name", "row_id").agg(last).select("table_name", "row_id", "last.*")


class Replica:
    """The copies under one folder."""

    def __init__(self, root: str):
        self.events_path, self.rejects_path = os.path.join(root, "row_events"), os.path.join(root, "rejects")

    def tables(self, spark: SparkSession) -> DataFrame:
        """The rows stored now: ``table_name``, ``row_id``, ``value`` and the entry that wrote each."""
        schema = f"{_EVENT}, table_name string"
        events = spark.read.schema(schema).parquet(self.events_path) if exists(spark, self.events_path) else spark.createDataFrame([], schema)
        rows = latest_events(events).where(F.col("value").isNotNull())
        return rows.select("table_name", "row_id", "value", "binlog_file", "binlog_offset")


def apply_changes(batch: DataFrame, replica: Replica, run: str = "0", epoch_id: int = 0) -> None:
    """Applies the entries of one micro-batch; applying them again changes nothing."""
    latest_events(row_events(batch)).write.mode("overwrite").partitionBy("table_name").parquet(batch_path(replica.events_path, run, epoch_id))
    images_without_id(batch).write.mode("overwrite").parquet(batch_path(replica.rejects_path, run, epoch_id))


def start_replication(
    source: DataFrame, replica: Replica, checkpoint: str, processing_time: str | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Start applying a streaming DataFrame of change entries."""
    run = run_of(checkpoint)

    def handler(batch_df: DataFrame, epoch_id: int) -> None:
        apply_changes(batch_df, replica, run(batch_df.sparkSession), epoch_id)

    return start_foreach_batch(source, handler, checkpoint, processing_time=processing_time, query_name=query_name)


def run_replication(source: DataFrame, root: str) -> Replica:
    """Process everything available in ``source`` and return the copies."""
    replica = Replica(os.path.join(root, "store"))
    run_until_done(start_replication(source, replica, os.path.join(root, "checkpoint")))
    return replica
