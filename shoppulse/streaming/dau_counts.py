"""Live active-device counts per local date from the startup stream.

Distinct (log_date, mid) pairs are kept in streaming de-duplication state; each
micro-batch updates the counts of the dates it touched (update mode), and the
changed counts are written to the micro-batch's folder. Late launches add to their
own date whenever they arrive. State holds one key per device-day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators.launches import keep_first
from shoppulse.operators.logs import launches_with_copies
from shoppulse.sinks.batch_tables import BatchTable
from shoppulse.streaming.runner import run_until_done, start_foreach_batch

COUNTS = T.StructType([T.StructField("log_date", T.StringType()), T.StructField("dau", T.LongType())])


def live_dau(launches: DataFrame) -> DataFrame:
    pairs = launches.select("log_date", "mid").dropDuplicates(["log_date", "mid"])
    return pairs.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def run_dau_stream(source: DataFrame, root: str, processing_time: str | None = None) -> BatchTable:
    table = BatchTable(os.path.join(root, "store", "dau"), COUNTS)
    counts = live_dau(launches_with_copies(source))

    def handler(batch_df: DataFrame, epoch_id: int) -> None:
        table.write_epoch(batch_df.withColumn("batch_id", F.lit(epoch_id).cast("bigint")), epoch_id)

    query = start_foreach_batch(
        counts, handler, os.path.join(root, "checkpoint"), output_mode="update", processing_time=processing_time
    )
    if processing_time is None:
        run_until_done(query)
    return table


def current_counts(spark: SparkSession, table: BatchTable) -> DataFrame:
    rows = table.read_rows(spark)
    return keep_first(rows, ["log_date"], [F.col("batch_id").desc()]).select("log_date", "dau")
