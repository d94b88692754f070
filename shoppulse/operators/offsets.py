"""Topic positions: offset ranges per batch, saved consumer positions and lag, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import batch_id, batch_id_start
from shoppulse.config import BATCH_SECONDS

_POS = ["topic_partition", "record_offset"]


def offset_ranges(
    records: DataFrame, time_col: str, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Per batch (epoch-aligned interval of ``time_col``) and partition: [from, until) offsets.

    Copies of a record change nothing, so no de-duplication is needed.
    """
    with_batch = records.select(batch_id(F.col(time_col), seconds).alias("b"), *_POS)
    return with_batch.groupBy("b", "topic_partition").agg(
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
    ).select(
        batch_id_start(F.col("b"), seconds).alias("batch_start"),
        "topic_partition",
        "from_offset",
        "until_offset",
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per partition: earliest offset and end offset (largest + 1)."""
    return records.groupBy("topic_partition").agg(
        F.min("record_offset").alias("earliest"),
        (F.max("record_offset") + 1).alias("end_offset"),
    )


def consumer_lag(saved: DataFrame, topic_records: dict[str, DataFrame]) -> DataFrame:
    """Lag of every saved (group, topic) on every partition of that topic's records.

    The position is the saved next offset, or the earliest offset when it is missing
    or below it, capped at the end offset. The per-partition bounds and the saved
    table are both small: one row per partition.
    """
    bounds = None
    for topic, recs in topic_records.items():
        b = partition_bounds(recs).withColumn("topic", F.lit(topic))
        bounds = b if bounds is None else bounds.unionByName(b)
    pairs = saved.select("group_id", "topic").distinct()
    grid = pairs.join(bounds, "topic")
    offsets = saved.select("group_id", "topic", "topic_partition", "next_offset")
    joined = grid.join(offsets, ["group_id", "topic", "topic_partition"], "left")
    position = F.least(
        F.when(
            F.col("next_offset").isNull() | (F.col("next_offset") < F.col("earliest")), F.col("earliest")
        ).otherwise(F.col("next_offset")),
        F.col("end_offset"),
    )
    return joined.select(
        "group_id", "topic", "topic_partition", "next_offset", "end_offset",
        (F.col("end_offset") - position).alias("lag"),
    )


def redelivered_records(topic_records: dict[str, DataFrame]) -> DataFrame:
    """(topic, topic_partition, record_offset, deliveries) for records present more than once."""
    out = None
    for topic, recs in topic_records.items():
        counted = recs.groupBy(*_POS).agg(F.count(F.lit(1)).alias("deliveries")).where(
            F.col("deliveries") > 1
        ).select(F.lit(topic).alias("topic"), *_POS, "deliveries")
        out = counted if out is None else out.unionByName(counted)
    return out


def resume_from_offsets(records: DataFrame, saved: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or after the group's saved next offset of their partition.

    A partition with no saved row, or a saved offset below its earliest record,
    starts at its earliest record, so every record of it is read. ``saved`` has one
    row per partition, a size bounded by the topic's partition count.
    """
    starts = saved.where((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic))).select(
        "topic_partition", F.col("next_offset").alias("_start")
    )
    joined = records.join(F.broadcast(starts), "topic_partition", "left")
    kept = joined.where(F.col("_start").isNull() | (F.col("record_offset") >= F.col("_start")))
    return kept.drop("_start").dropDuplicates(_POS)


def with_new_positions(saved: DataFrame, new: DataFrame) -> DataFrame:
    """The saved positions with those of ``new`` in their place (``group_id``, ``topic``, ``topic_partition``, ``next_offset``)."""
    keys = ["group_id", "topic", "topic_partition"]
    kept = saved.select(*keys, "next_offset").join(new, keys, "left_anti")
    return kept.unionByName(new)
