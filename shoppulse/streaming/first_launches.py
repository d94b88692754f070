"""The first-launch stream: per micro-batch, keep each device's first launch of the day.

Each micro-batch of app-log records is parsed (invalid startup records go to a
rejects table with their reason), reduced per arrival interval to one launch per
(log_date, mid), filtered against the per-date set of admitted devices, and then:

1. the admitted rows are upserted into the first-launch table,
2. the admissions are recorded,
3. the offsets it has read are saved -- last.

State is read only from earlier micro-batches, so one that runs again after a crash
computes and rewrites exactly what it wrote before. The same replay operator drives the batch
backfill, so a single micro-batch holding a whole table gives the same table as a
stream cut into ten-second intervals.

The ``earliest`` variant keeps, per (log_date, mid), the smallest-ts launch ever
seen, as a streaming aggregation whose changed rows are written every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoppulse.config import BATCH_SECONDS, SEEN_SET_TTL_HOURS
from shoppulse.functions.time import batch_id, batch_id_start
from shoppulse.operators import admissions as A
from shoppulse.operators.launches import FIRST_LAUNCH_ORDER, first_launch_order, keep_first
from shoppulse.operators.logs import launches_with_copies, startup_candidates
from shoppulse.schemas import FIRST_LAUNCH_COLUMNS, FIRST_LAUNCH_TABLE, LAUNCH_COLUMNS
from shoppulse.sinks.batch_tables import BatchTable
from shoppulse.sinks.read_offsets import ReadOffsets
from shoppulse.streaming.runner import run_until_done, start_foreach_batch, start_reading_once

ADMISSIONS = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("admitted_at", T.TimestampType()),
        T.StructField("log_date", T.StringType()),
    ]
)
STARTUP_REJECTS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
STAGE_COUNTS = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("parsed", T.LongType()),
        T.StructField("after_batch", T.LongType()),
        T.StructField("after_seen", T.LongType()),
    ]
)
_STORED_LAUNCH = T.StructType(
    [f for f in FIRST_LAUNCH_TABLE.fields if f.name != "log_date"]
    + [T.StructField("admitted_at", T.TimestampType()), T.StructField("log_date", T.StringType())]
)


def first_launch_batch_table(root: str) -> BatchTable:
    """Per-batch first-launch rows, partitioned by log_date."""
    return BatchTable(root, _STORED_LAUNCH, ["log_date"])


def latest_batch(rows: DataFrame) -> DataFrame:
    """Stored rows, one per (log_date, mid): the first launch of its latest batch.

    Micro-batches that split an arrival interval may each have stored a launch of it.
    """
    return keep_first(rows, ["log_date", "mid"], [F.col("batch_id").desc(), *first_launch_order()])


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per (log_date, mid), the first launch of the latest batch."""
    return latest_batch(rows).select(*FIRST_LAUNCH_COLUMNS)


class FirstLaunchStore:
    """The tables the first-launch stream writes under one root folder."""

    def __init__(self, root: str):
        self.root = root
        self.launches = first_launch_batch_table(os.path.join(root, "first_launches"))
        self.admissions = BatchTable(os.path.join(root, "admissions"), ADMISSIONS, ["log_date"])
        self.read = ReadOffsets(os.path.join(root, "read_offsets"))
        self.rejects = BatchTable(os.path.join(root, "rejects"), STARTUP_REJECTS)
        self.stages = BatchTable(os.path.join(root, "stage_counts"), STAGE_COUNTS)

    def first_launch_table(self, spark: SparkSession) -> DataFrame:
        """The table: per (log_date, mid), the row of its latest admission."""
        return latest_rows(self.launches.read_rows(spark))

    def admission_rows(self, spark: SparkSession) -> DataFrame:
        return self.admissions.read_rows(spark).select("log_date", "mid", "admitted_at")

    def fold_admissions(self, spark: SparkSession, upto_batch: int, ttl_hours: float = SEEN_SET_TTL_HOURS) -> str:
        """Fold admissions below ``upto_batch``, keeping only each date's latest session.

        Older sessions can no longer make a device seen, so dropping them keeps the
        state read by each micro-batch proportional to the live sets.
        """

        def live(rows: DataFrame) -> DataFrame:
            return A.live_admissions(rows, ttl_hours)

        return self.admissions.fold(spark, upto_batch, live)

    def fold_launches(self, spark: SparkSession, upto_batch: int) -> str:
        """Fold the per-batch upserts below ``upto_batch`` into one snapshot (latest per pair)."""
        return self.launches.fold(spark, upto_batch, latest_batch)


def process_first_launch_batch(
    records: DataFrame, epoch_id: int, store: FirstLaunchStore, earlier: DataFrame | None = None,
    ttl_hours: float = SEEN_SET_TTL_HOURS, seconds: int = BATCH_SECONDS,
) -> None:
    """Handle one micro-batch of raw app-log records (see module docstring)."""
    spark = records.sparkSession
    # Copies are dropped after parsing, so that only startup records are shuffled, and lines only of rejects.
    rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
    candidates = startup_candidates(records).withColumn("line", rejected).dropDuplicates(["topic_partition", "record_offset"]).persist()
    try:
        store.rejects.write_epoch(
            candidates.where(F.col("reason").isNotNull()).select(
                "topic_partition", "record_offset", "line", "reason",
                F.lit(epoch_id).cast("bigint").alias("batch_id"),
            ),
            epoch_id,
        )
        launches = candidates.where(F.col("reason").isNull()).select(*LAUNCH_COLUMNS)
        reduced = A.batched_first_launches(launches, seconds)
        state, own = _prior_state(spark, store, epoch_id, launches, earlier, ttl_hours, seconds)
        replayed = A.replay_admissions(reduced, state, ttl_hours, seconds).persist()
        try:
            admitted = replayed.where("admitted")
            # 1. upsert the first-launch table (one folder per epoch, partitioned by date)
            upserts = admitted
            if own is not None:  # an interval that earlier epochs began may go on with an earlier launch
                same = own.select("log_date", "mid", F.col("admitted_at").alias("batch_start"))
                again = replayed.where("not admitted").join(same, ["log_date", "mid", "batch_start"], "left_semi")
                upserts = admitted.unionByName(again)
            store.launches.write_epoch(upserts.withColumn("admitted_at", F.col("batch_start")), epoch_id)
            # 2. record the admissions
            store.admissions.write_epoch(
                admitted.select("log_date", "mid", F.col("batch_start").alias("admitted_at"), "batch_id"),
                epoch_id,
            )
            stages = _stage_counts(launches, replayed, seconds)
            store.stages.write_epoch(stages, epoch_id)
        finally:
            replayed.unpersist()
    finally:
        candidates.unpersist()


def _prior_state(
    spark: SparkSession, store: FirstLaunchStore, epoch_id: int, launches: DataFrame,
    earlier: DataFrame | None, ttl_hours: float, seconds: int,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Admissions made before this micro-batch for its dates: latest session only, and all of the store.

    None and None when there is no earlier state at all (the first micro-batch of a run).
    """
    has_prior = any(e < epoch_id for e in store.admissions.epochs(spark))
    has_prior = has_prior or store.admissions.folded_bound(spark) is not None
    if not has_prior and earlier is None:
        return None, None
    # The dates of one micro-batch are few (bounded by the calendar); as a literal
    # list they prune the admissions table to those date folders.
    dates = [r.log_date for r in launches.select("log_date").distinct().collect()]
    own = store.admissions.read_rows(spark, below_epoch=epoch_id).select("log_date", "mid", "admitted_at")
    state = own = own.where(F.col("log_date").isin(dates))
    if earlier is not None:
        state = state.unionByName(earlier.select("log_date", "mid", "admitted_at"))
    return A.live_admissions(state.where(F.col("log_date").isin(dates)), ttl_hours, seconds), own


def _stage_counts(launches: DataFrame, replayed: DataFrame, seconds: int) -> DataFrame:
    parsed = launches.groupBy(batch_id(F.col("received_at"), seconds).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("parsed")
    )
    stages = replayed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("after_batch"), F.count_if("admitted").alias("after_seen")
    )
    return parsed.join(stages, "batch_id").select(
        batch_id_start(F.col("batch_id"), seconds).alias("batch_start"),
        "parsed", "after_batch", "after_seen", "batch_id",
    )


def start_first_launch_stream(
    source: DataFrame, store: FirstLaunchStore, checkpoint: str, earlier: DataFrame | None = None,
    ttl_hours: float = SEEN_SET_TTL_HOURS, seconds: int = BATCH_SECONDS, processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the first-launch stream over a streaming DataFrame of raw app-log records."""

    def handler(batch_df: DataFrame, number: int) -> None:
        process_first_launch_batch(batch_df, number, store, earlier, ttl_hours, seconds)

    return start_reading_once(source, store.read, handler, checkpoint, processing_time, query_name)


def run_first_launch_stream(
    source: DataFrame, root: str, earlier: DataFrame | None = None,
    ttl_hours: float = SEEN_SET_TTL_HOURS, seconds: int = BATCH_SECONDS,
) -> FirstLaunchStore:
    """Process everything available in ``source`` and return the written store."""
    store = FirstLaunchStore(os.path.join(root, "store"))
    query = start_first_launch_stream(
        source, store, os.path.join(root, "checkpoint"), earlier, ttl_hours, seconds
    )
    run_until_done(query)
    return store


# -- earliest policy ---------------------------------------------------------------------

_EARLIEST = T.StructType(
    [f for f in FIRST_LAUNCH_TABLE.fields if f.name != "log_date"] + [T.StructField("log_date", T.StringType())]
)


def earliest_launch_updates(launches: DataFrame) -> DataFrame:
    """Streaming aggregation: per (log_date, mid), the smallest launch by first-launch order.

    In update mode each micro-batch emits only the pairs whose kept launch changed.
    State holds one row per device-day and grows without a watermark.
    """
    others = [c for c in FIRST_LAUNCH_COLUMNS if c not in FIRST_LAUNCH_ORDER and c not in ("log_date", "mid")]
    best = F.min(F.struct(*[F.col(c) for c in FIRST_LAUNCH_ORDER + others])).alias("best")
    agg = launches.groupBy("log_date", "mid").agg(best)
    return agg.select("log_date", "mid", *[F.col(f"best.{c}").alias(c) for c in FIRST_LAUNCH_ORDER + others])


def run_earliest_stream(source: DataFrame, root: str) -> BatchTable:
    """Run the earliest-policy stream over ``source`` (raw records) to completion."""
    table = BatchTable(os.path.join(root, "store", "earliest"), _EARLIEST, ["log_date"])
    updates = earliest_launch_updates(launches_with_copies(source))

    def handler(batch_df: DataFrame, epoch_id: int) -> None:
        table.write_epoch(batch_df.withColumn("batch_id", F.lit(epoch_id).cast("bigint")), epoch_id)

    query = start_foreach_batch(updates, handler, os.path.join(root, "checkpoint"), output_mode="update")
    run_until_done(query)
    return table


def earliest_table(spark: SparkSession, table: BatchTable) -> DataFrame:
    """Per pair, the row written by the latest epoch (rows only ever improve)."""
    rows = table.read_rows(spark)
    return keep_first(rows, ["log_date", "mid"], [F.col("batch_id").desc()]).select(*FIRST_LAUNCH_COLUMNS)
