"""Database change feed: keep order inserts and render each inserted row as a message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.config import LOCAL_UTC_OFFSET_HOURS, ORDER_SCHEMA_NAME, ORDER_TABLE_NAME
from shoppulse.functions.time import timestamp_local_date
from shoppulse.sources.tables import RECORD_KEYS, distinct_records

_KEYS = RECORD_KEYS["db_change_entries"]


def read_change_feed(entries: DataFrame) -> DataFrame:
    """One row per log position, every column as given."""
    return distinct_records(entries, _KEYS)


def order_insert_entries(
    entries: DataFrame, schema_name: str = ORDER_SCHEMA_NAME, table_name: str = ORDER_TABLE_NAME
) -> DataFrame:
    """Entries that insert rows into ``schema_name.table_name`` (exact, case-sensitive match)."""
    return entries.where(
        (F.col("schema_name") == F.lit(schema_name))
        & (F.col("table_name") == F.lit(table_name))
        & (F.col("entry_type") == F.lit("ROWDATA"))
        & (F.col("event_type") == F.lit("INSERT"))
    )


def filter_order_inserts(entries: DataFrame, **table) -> DataFrame:
    """(binlog_file, binlog_offset, executed_at, row_count) of each order-insert entry."""
    kept = order_insert_entries(entries, **table).select(
        *_KEYS, "executed_at", _row_count().cast("int").alias("row_count")
    )
    return distinct_records(kept, _KEYS)


def _row_count():
    images = F.col("row_images")
    return F.when(images.isNull(), F.lit(0)).otherwise(F.size(images))


def _last_wins_map(columns):
    """Map of column name to value; where a name repeats, its last value wins."""
    names = F.array_distinct(F.transform(columns, lambda c: c["name"]))
    return F.map_from_entries(
        F.transform(
            names,
            lambda n: F.struct(n, F.element_at(F.filter(columns, lambda c: c["name"] == n), -1)["value"]),
        )
    )


def image_map(columns: Column) -> Column:
    """A row image as a map of column names to values."""
    return _last_wins_map(columns)


def insert_messages(entries: DataFrame, *kept: str) -> DataFrame:
    """One JSON message per inserted row of already-filtered insert entries.

    ``value`` maps every after-column name to its value as given (a NULL column is
    ""); ``order_id`` is the value of column ``id``. ``kept`` names columns of the entry to keep.
    """
    rows = entries.select(*_KEYS, *kept, F.posexplode("row_images").alias("row_index", "image"))
    image = image_map(F.col("image.after"))
    return rows.select(
        *_KEYS,
        F.col("row_index").cast("int").alias("row_index"),
        F.element_at(image, F.lit("id")).alias("order_id"),
        F.to_json(image).alias("value"),
        *kept,
    )


def after_images_to_json(entries: DataFrame) -> DataFrame:
    """Every inserted order row as one JSON message keyed by entry position and row index."""
    kept = distinct_records(order_insert_entries(entries), _KEYS)
    return insert_messages(kept)


def last_row_only_messages(entries: DataFrame) -> DataFrame:
    """One message per insert entry: all rows' after-columns written in order, last value wins."""
    merged = _last_wins_map(F.flatten(F.transform("row_images", lambda r: r["after"])))
    return entries.select(
        *_KEYS,
        F.element_at(merged, F.lit("id")).alias("order_id"),
        F.to_json(merged).alias("value"),
    )


def order_inserts_last_row_only(entries: DataFrame) -> DataFrame:
    kept = distinct_records(order_insert_entries(entries), _KEYS)
    return last_row_only_messages(kept)


def change_feed_volume(entries: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Row-change entries and row images per (local day, database, table, operation)."""
    rows = entries.where(F.col("entry_type") == "ROWDATA").select(
        *_KEYS, "executed_at", "schema_name", "table_name", "event_type", _row_count().alias("row_count")
    )
    rows = distinct_records(rows, _KEYS)
    return rows.groupBy(
        timestamp_local_date(F.col("executed_at"), offset_hours).alias("exec_date"),
        "schema_name",
        "table_name",
        "event_type",
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("row_count").cast("bigint").alias("row_count"),
    )
