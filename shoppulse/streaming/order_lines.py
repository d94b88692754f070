"""Order lines with their orders, from the change feed: each line joins its order, whichever comes first.

A stream-stream join keeps both sides in its state for as long as needed, so a line may wait for
its order for days, and the other way round. Sessions made by ``build_session`` keep the state on
disk. Entries delivered twice, and several orders with one id, give a line more than one match;
readers keep the first by log order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.changes import image_map, order_insert_entries
from shoppulse.operators.launches import keep_first
from shoppulse.sinks.files import exists
from shoppulse.sinks.read_offsets import batch_path
from shoppulse.streaming.runner import run_of, run_until_done, start_foreach_batch

LINE_TABLE_NAME = "order_detail"
LINE_KEYS = ["binlog_file", "binlog_offset", "row_index"]
_COPIED = ("order_id", "sku_id", "sku_name", "order_price", "sku_num")
_WIDE = (
    "binlog_file string, binlog_offset bigint, row_index int, line_id string, order_id string, sku_id string, sku_name string, "
    "order_price string, sku_num string, user_id string, province_id string, order_create_time string"
)
_ORDER_PLACE = ["order_file", "order_offset", "order_row"]


def _inserted(entries: DataFrame, **table: str) -> DataFrame:
    """``image``, a map of column names to values, for each row inserted into a table."""
    rows = order_insert_entries(entries, **table).select("binlog_file", "binlog_offset", F.posexplode("row_images").alias("row_index", "row"))
    return rows.withColumn("image", image_map(F.col("row.after"))).drop("row")


def _value(name: str) -> Column:
    return F.try_element_at("image", F.lit(name))


def lines_with_orders(entries: DataFrame) -> DataFrame:
    """Every match of an inserted line and an inserted order, with both places in the log; also for streams."""
    lines = _inserted(entries, table_name=LINE_TABLE_NAME).select(*LINE_KEYS, _value("id").alias("line_id"), *(_value(name).alias(name) for name in _COPIED))
    orders = _inserted(entries).select(
        _value("id").alias("_id"), _value("user_id").alias("user_id"), _value("province_id").alias("province_id"), _value("create_time").alias("order_create_time"),
        *(F.col(key).alias(name) for key, name in zip(LINE_KEYS, _ORDER_PLACE)),
    )
    return lines.where("order_id <> ''").join(orders, F.col("order_id") == F.col("_id")).drop("_id")


def start_order_line_stream(
    source: DataFrame, path: str, checkpoint: str, processing_time: str | None = None, query_name: str | None = None
) -> StreamingQuery:
    """Start joining a streaming DataFrame of change entries; each micro-batch adds its matches to ``path``."""
    run = run_of(checkpoint)

    def handler(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(batch_path(path, run(batch_df.sparkSession), epoch_id))

    return start_foreach_batch(lines_with_orders(source), handler, checkpoint, processing_time=processing_time, query_name=query_name)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row for each line that has an order."""
    if not exists(spark, path):
        return spark.createDataFrame([], _WIDE)
    matches = spark.read.schema(f"{_WIDE}, order_file string, order_offset bigint, order_row int").parquet(path)
    return keep_first(matches, LINE_KEYS, [F.col(name) for name in _ORDER_PLACE]).drop(*_ORDER_PLACE, "run", "epoch")


def run_order_line_stream(source: DataFrame, root: str) -> str:
    """Process everything available in ``source`` and return the path of the matches."""
    path = os.path.join(root, "store", "order_lines")
    run_until_done(start_order_line_stream(source, path, os.path.join(root, "checkpoint")))
    return path
