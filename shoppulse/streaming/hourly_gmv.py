"""Order-value streams: running hourly totals, with sums and positions that count as one.

``start_hourly_gmv_stream`` reads the order topic for one consumer group, from the group's saved
offsets on. Each micro-batch writes, in this order,

1. the rejected messages with their reason,
2. its sums per (creation date, hour, arrival interval),
3. the offsets it has read, per group, topic and partition.

Sums count only together with the offsets of their micro-batch, so both become visible with the
last write. A micro-batch that runs again after it is a no-op. Records that an earlier micro-batch
has read are known by its offsets, also to a new checkpoint: deliveries repeat, and jobs start
afresh, without counting an order twice. See :mod:`shoppulse.sinks.read_offsets`.

``run_lateness_stream`` is the opt-in bounded variant: a watermark on creation time
closes an hour once the watermark passes its end, and later orders are dropped and
counted per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse.config import BATCH_SECONDS, GMV_GROUP, ORDER_TOPIC
from shoppulse.functions.time import batch_id, batch_id_start
from shoppulse.operators.orders import SUM_TYPE, order_candidates, watermarked_orders
from shoppulse.sinks.batch_tables import BatchTable
from shoppulse.sinks.group_batches import GroupBatches
from shoppulse.sinks.read_offsets import ReadOffsets
from shoppulse.streaming.runner import run_of, run_until_done, start_foreach_batch, start_reading_once

HOURLY_SUMS = "create_date string, create_hour string, batch_id bigint, gmv decimal(28,2)"
ORDER_REJECTS = "topic_partition int, record_offset bigint, payload string, reason string"


class GmvStore:
    """Sums, rejects and read offsets of every group, as Parquet tables under one folder.

    ``group_id`` is the group whose totals are asked for.
    """

    def __init__(self, root: str, group_id: str = GMV_GROUP):
        self.group_id = group_id
        self.read = ReadOffsets(os.path.join(root, "read_offsets"))
        self.sums = GroupBatches(root, "hourly_sums", HOURLY_SUMS, self.read)
        self.rejects = GroupBatches(root, "rejects", ORDER_REJECTS, self.read)

    def totals_by_group(self, spark: SparkSession) -> DataFrame:
        """Order value per group, creation date and hour, over all saved micro-batches."""
        return self.sums.rows(spark).groupBy("group_id", "create_date", "create_hour").agg(F.sum("gmv").cast(SUM_TYPE).alias("gmv"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """Order value per creation date and hour of the store's group."""
        return self.totals_by_group(spark).where(F.col("group_id") == F.lit(self.group_id)).drop("group_id")

    def next_offsets(self, spark: SparkSession) -> DataFrame:
        """Where each group goes on: ``group_id``, ``topic``, ``topic_partition`` and ``next_offset``."""
        return self.read.next_offsets(spark)

    def fold(self, spark: SparkSession, upto: int, target: str) -> GmvStore:
        """Writes the store anew to the folder ``target``, with one sum per hour for intervals below ``upto``.

        Later intervals and all read offsets stay as they are, so a stream may go on with the new
        store, and its totals are the same.
        """
        folded = GmvStore(target, self.group_id)
        interval = F.when(F.col("batch_id") >= F.lit(upto), F.col("batch_id")).otherwise(F.lit(upto - 1)).alias("batch_id")
        sums = self.sums.rows(spark).groupBy("group_id", "create_date", "create_hour", interval).agg(F.sum("gmv").cast(SUM_TYPE).alias("gmv"))
        folded.sums.write(sums, "folded", 0)
        self.read.copy_to(spark, folded.read, "folded")
        return folded


def process_gmv_batch(
    batch: DataFrame, epoch_id: int, store: GmvStore, run: str = "0", group_id: str = GMV_GROUP,
    topic: str = ORDER_TOPIC, saved: DataFrame | None = None, seconds: int = BATCH_SECONDS,
) -> None:
    """Handles one micro-batch of order records for one group (see the module's docstring)."""
    spark = batch.sparkSession
    number = store.read.number(spark, run, epoch_id)
    if number is None:
        return
    marked, group = store.read.marked(batch, group_id, topic, saved), F.lit(group_id).alias("group_id")
    keys = ("topic_partition", "record_offset")
    used = (*keys, "published_at", "reason", "create_date", "create_hour", "total_amount")
    rejected = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    candidates = order_candidates(marked.where("is_new")).select(*used, rejected).persist()
    try:
        rejects = candidates.where(F.col("reason").isNotNull()).select(group, *keys, "payload", "reason").dropDuplicates(keys)
        store.rejects.write(rejects, run, epoch_id)
        orders = candidates.where(F.col("reason").isNull()).select(*keys, "published_at", "create_date", "create_hour", "total_amount").distinct()
        interval = batch_id(F.col("published_at"), seconds).alias("batch_id")
        sums = orders.groupBy(group, "create_date", "create_hour", interval).agg(F.sum("total_amount").cast(SUM_TYPE).alias("gmv"))
        store.sums.write(sums, run, epoch_id)
        store.read.save(marked, run, epoch_id, number, group_id, topic, saved)
    finally:
        candidates.unpersist()


def start_hourly_gmv_stream(
    source: DataFrame, store: GmvStore, checkpoint: str, saved: DataFrame | None = None, group_id: str = GMV_GROUP,
    topic: str = ORDER_TOPIC, seconds: int = BATCH_SECONDS, processing_time: str | None = None, query_name: str | None = None,
) -> StreamingQuery:
    """Starts the stream for one group and returns its query, to watch, wait for or stop.

    ``saved`` has the positions of consumer groups from before the store (``group_id``, ``topic``,
    ``topic_partition``, ``next_offset``); partitions without one are read from their start.
    """

    run = run_of(checkpoint)

    def handler(batch_df: DataFrame, epoch_id: int) -> None:
        process_gmv_batch(batch_df, epoch_id, store, run(batch_df.sparkSession), group_id, topic, saved, seconds)

    return start_foreach_batch(source, handler, checkpoint, processing_time=processing_time, query_name=query_name)


def run_hourly_gmv_stream(
    source: DataFrame, root: str, saved: DataFrame | None = None, group_id: str = GMV_GROUP,
    topic: str = ORDER_TOPIC, seconds: int = BATCH_SECONDS, checkpoint: str | None = None,
) -> GmvStore:
    """Processes everything available in ``source`` and returns the written store."""
    store = GmvStore(os.path.join(root, "store"), group_id)
    checkpoint = checkpoint or os.path.join(root, "checkpoint")
    run_until_done(start_hourly_gmv_stream(source, store, checkpoint, saved, group_id, topic, seconds))
    return store


def run_gmv_stream_by_group(source: DataFrame, root: str, saved: DataFrame, topic: str = ORDER_TOPIC) -> GmvStore:
    """The same for every group that has a saved position on ``topic``, each with a stream of its own."""
    store = GmvStore(os.path.join(root, "store"))
    groups = saved.where(F.col("topic") == F.lit(topic)).select("group_id").distinct().collect()  # a few names
    checkpoints = {row.group_id: os.path.join(root, "checkpoints", row.group_id.encode().hex()) for row in groups}
    for query in [start_hourly_gmv_stream(source, store, path, saved, group, topic) for group, path in checkpoints.items()]:
        run_until_done(query)
    return store


DROPPED = T.StructType(
    [T.StructField("batch_start", T.TimestampType()), T.StructField("dropped_orders", T.LongType())]
)
MAX_EVENT = T.StructType([T.StructField("max_event_us", T.LongType())])
LATENESS_SUMS = T.StructType(
    [
        T.StructField("create_date", T.StringType()),
        T.StructField("create_hour", T.StringType()),
        T.StructField("gmv", T.DecimalType(28, 2)),
    ]
)


class LatenessStore:
    """Tables of the lateness-bounded stream: counted sums, drops and each interval's latest event time."""

    def __init__(self, root: str):
        self.sums = BatchTable(os.path.join(root, "hourly_sums"), LATENESS_SUMS)
        self.dropped = BatchTable(os.path.join(root, "dropped"), DROPPED)
        self.marks = BatchTable(os.path.join(root, "event_marks"), MAX_EVENT)
        self.read = ReadOffsets(os.path.join(root, "read_offsets"))

    def totals(self, spark: SparkSession) -> DataFrame:
        return self.sums.read_rows(spark).groupBy("create_date", "create_hour").agg(F.sum("gmv").cast(SUM_TYPE).alias("gmv"))

    def earlier_marks(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """Largest event time that earlier epochs saw in each arrival interval (``batch_id``)."""
        return self.marks.read_rows(spark, below_epoch=epoch_id)


def process_lateness_batch(
    batch: DataFrame, epoch_id: int, store: LatenessStore, lateness_us: int, seconds: int
) -> None:
    """Apply the watermark rule per arrival interval, also to intervals that earlier epochs began."""
    spark = batch.sparkSession
    orders = order_candidates(batch).where(F.col("reason").isNull()).drop("reason", "payload").distinct()
    marked = watermarked_orders(orders, lateness_us, seconds, store.earlier_marks(spark, epoch_id)).persist()
    try:
        hour_start = F.col("_event_us") - F.pmod(F.col("_event_us"), F.lit(3_600_000_000))
        on_time = F.col("_watermark").isNull() | (hour_start + F.lit(3_600_000_000) > F.col("_watermark"))
        sums = marked.where(on_time).groupBy("create_date", "create_hour", F.col("_b").alias("batch_id")).agg(
            F.sum("total_amount").cast(SUM_TYPE).alias("gmv")
        )
        store.sums.write_epoch(sums, epoch_id)
        dropped = marked.where(~on_time).groupBy("_b").agg(F.count(F.lit(1)).alias("dropped_orders")).select(
            batch_id_start(F.col("_b"), seconds).alias("batch_start"), "dropped_orders", F.col("_b").alias("batch_id")
        )
        store.dropped.write_epoch(dropped, epoch_id)
        high = marked.groupBy(F.col("_b").alias("batch_id")).agg(F.max("_event_us").alias("max_event_us"))
        store.marks.write_epoch(high, epoch_id)
    finally:
        marked.unpersist()


def run_lateness_stream(
    source: DataFrame, root: str, lateness_hours: float = 2.0, seconds: int = BATCH_SECONDS,
) -> LatenessStore:
    """Hourly order value with an opt-in lateness bound on creation time.

    An order counts only if its creation hour ends after the watermark: the largest
    creation time among orders of earlier arrival intervals minus the bound. Copies
    of a record are dropped by key before, so the rule sees every distinct order.
    """
    store = LatenessStore(os.path.join(root, "store"))
    lateness_us = int(lateness_hours * 3_600_000_000)

    def handler(batch_df: DataFrame, number: int) -> None:
        process_lateness_batch(batch_df, number, store, lateness_us, seconds)

    run_until_done(start_reading_once(source, store.read, handler, os.path.join(root, "checkpoint")))
    return store
