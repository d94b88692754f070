"""Batch and streaming readers for the raw tables of a tables folder.

A tables folder holds one Parquet table per input (``<folder>/<name>.parquet``). Every
read applies the fixed schema from :mod:`shoppulse.schemas`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoppulse.sinks.files import is_file
from shoppulse.schemas import TABLE_SCHEMAS

# Keys that identify one record of each raw table; rows equal in these are copies.
RECORD_KEYS = {
    "app_log_records": ["topic_partition", "record_offset"],
    "order_topic_records": ["topic_partition", "record_offset"],
    "db_change_entries": ["binlog_file", "binlog_offset"],
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """One raw table with its fixed schema.

    With ``spread``, a table whose scan yields fewer splits than the session has
    cores (a small table stored as one row group) is spread round-robin over the
    cores, so per-row parsing runs in parallel. Large tables scan as many splits
    and are left untouched.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread_small_input(df) if spread else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` round-robin when it has fewer partitions than the session has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same table as a streaming source: new files in its folder are new records.

    A table stored as a single file is read through a glob that matches just it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def distinct_records(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per record key; copies of a record are identical rows.

    Because copies are identical, a distinct over all columns keeps exactly one row
    per key and runs as a hash aggregation with a map-side step. Rows holding nested
    values are reduced by key instead.
    """
    flat = all(not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in df.schema.fields)
    return df.distinct() if flat else df.dropDuplicates(keys)
