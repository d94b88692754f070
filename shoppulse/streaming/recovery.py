"""Bringing records that failed micro-batches lost back into the stored tables.

The stores know every offset they have read, so a repair can be given all records of the time in
question: only those that are missing count. A repair acts as one more micro-batch, whose offsets
are saved last. One that is broken off can be run again under its name, and one that is complete
changes nothing more. Run it while the streams of these stores are stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.launches import dau_all_dates
from shoppulse.operators.logs import launches_with_copies
from shoppulse.operators.orders import SUM_TYPE, orders_with_copies
from shoppulse.sinks.files import exists
from shoppulse.streaming.first_launches import FirstLaunchStore, process_first_launch_batch
from shoppulse.streaming.hourly_gmv import GmvStore, process_gmv_batch
from shoppulse.streaming.runner import read_once


def date_totals(spark: SparkSession, launches: FirstLaunchStore, gmv: GmvStore) -> DataFrame:
    """``report_date``, ``dau`` and ``gmv`` of every date in the stores; NULL where one has nothing."""
    devices = dau_all_dates(launches.first_launch_table(spark)).select(F.col("log_date").alias("report_date"), "dau")
    orders = gmv.totals(spark).groupBy(F.col("create_date").alias("report_date")).agg(F.sum("gmv").cast(SUM_TYPE).alias("gmv"))
    return devices.join(orders, "report_date", "full")


def recover(app_log: DataFrame, orders: DataFrame, launches: FirstLaunchStore, gmv: GmvStore, root: str, name: str) -> DataFrame:
    """Adds those of the given raw records that the stores have not read, and reports their dates before and after.

    ``root`` keeps each repair's totals from before it began, under its ``name``. Invalid records go to
    the stores' rejects. Returns ``report_date``, ``dau_before``, ``dau_after``, ``gmv_before``, ``gmv_after``
    for each date that a valid record belongs to.
    """
    spark = app_log.sparkSession
    before = os.path.join(root, name, "before")
    if not exists(spark, os.path.join(before, "_SUCCESS")):
        date_totals(spark, launches, gmv).write.mode("overwrite").parquet(before)

    read_once(app_log, launches.read, lambda new, number: process_first_launch_batch(new, number, launches), name, 0)
    process_gmv_batch(orders, 0, gmv, name, gmv.group_id)

    dates = launches_with_copies(app_log).select(F.col("log_date").alias("report_date"))
    dates = dates.union(orders_with_copies(orders).select("create_date")).where("report_date is not null").distinct()
    old = spark.read.parquet(before).select("report_date", F.col("dau").alias("dau_before"), F.col("gmv").alias("gmv_before"))
    new = date_totals(spark, launches, gmv).select("report_date", F.col("dau").alias("dau_after"), F.col("gmv").alias("gmv_after"))
    none = F.lit(0).cast("bigint")
    return dates.join(old, "report_date", "left").join(new, "report_date", "left").select(
        "report_date", F.coalesce("dau_before", none).alias("dau_before"), F.coalesce("dau_after", none).alias("dau_after"), "gmv_before", "gmv_after"
    )
