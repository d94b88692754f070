"""What a stream has read: one bit for each record, by its offset.

A plain Parquet table, partitioned by the stream's run (its checkpoint) and micro-batch. A
micro-batch is saved here last, in one file, so its results count from then on and not before, and
what a crash left earlier is written again by the next attempt. The bits also tell which records
were read before, to the same checkpoint or a new one, in whatever order they come. They lie in
blocks of neighbouring offsets, of which a micro-batch only looks at its own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sinks.files import exists

#: ``bits`` marks the offsets read from a block; ``start`` is where a group began to read a partition.
_READ = "group_id string, topic string, part string, block bigint, bits binary, start bigint, next_offset bigint, records bigint, number bigint"
#: Offsets in a block, as many as Spark's bitmap functions take.
_BLOCK = 32_768


class ReadOffsets:
    """The offsets under ``path``; ``part`` and ``offset`` name the columns that place a record in its topic."""

    def __init__(self, path: str, part: str = "topic_partition", offset: str = "record_offset"):
        self.path, self.part, self.offset = path, part, offset

    def blocks(self, spark: SparkSession) -> DataFrame:
        """All saved blocks, with the run and epoch of their micro-batch and its number over all runs."""
        schema = f"{_READ}, run string, epoch bigint"
        return spark.read.schema(schema).parquet(self.path) if exists(spark, self.path) else spark.createDataFrame([], schema)

    def number(self, spark: SparkSession, run: str, epoch_id: int) -> int | None:
        """The micro-batch's number over all runs, or None if it is complete and needs no second run.

        A new checkpoint counts on from the last saved micro-batch.
        """
        if not exists(spark, self.path):
            return epoch_id
        own = F.col("run") == F.lit(run)
        first, last, done = self.blocks(spark).agg(
            F.max(F.when(own, F.col("number") - F.col("epoch"))), F.max("number"), F.count_if(own & (F.col("epoch") == F.lit(epoch_id)))
        ).first()
        return None if done else epoch_id + (first if first is not None else 0 if last is None else last + 1)

    def next_offsets(self, spark: SparkSession) -> DataFrame:
        """Where each group goes on: ``group_id``, ``topic``, ``topic_partition`` and ``next_offset``."""
        read = self.blocks(spark).where(F.col("next_offset").isNotNull())
        named = read.groupBy("group_id", "topic", F.col("part").cast("int").alias("topic_partition"))
        return named.agg(F.max("next_offset").alias("next_offset"))

    def records(self, spark: SparkSession) -> DataFrame:
        """``records_read``: how many records were read, repeated deliveries not counted."""
        return self.blocks(spark).agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records_read"))

    def marked(self, batch: DataFrame, group_id: str = "", topic: str = "", saved: DataFrame | None = None) -> DataFrame:
        """``batch`` with ``is_new``: whether the group has yet to read the record, from its position in ``saved`` on."""
        spark = batch.sparkSession
        if saved is None and not exists(spark, self.path):
            return batch.withColumn("is_new", F.lit(True))
        read = self.blocks(spark).where(_of_group(group_id, topic))
        starts = read.select("part", "start") if saved is None else read.select("part", "start").union(_before(saved, group_id, topic).select("part", "start"))
        first = starts.where("start is not null").groupBy(F.col("part").alias("_part")).agg(F.max("start").alias("_start"))
        placed = batch.withColumns({"_part": F.col(self.part).cast("string"), "_block": F.expr(f"{self.offset} div {_BLOCK}")})
        met = read.where("bits is not null").join(placed.select(F.col("_part").alias("part"), F.col("_block").alias("block")).distinct(), ["part", "block"])
        known = met.groupBy(F.col("part").alias("_part"), F.col("block").alias("_block")).agg(F.bitmap_or_agg("bits").alias("_bits"))
        marked = placed.join(F.broadcast(first), "_part", "left").join(known, ["_part", "_block"], "left")  # one start for each partition
        bit = F.expr(f"{self.offset} % {_BLOCK}")
        byte = F.conv(F.hex(F.substring(F.col("_bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        was_read = F.col("_bits").isNotNull() & (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1)
        late = F.col("_start").isNull() | (F.col(self.offset) >= F.col("_start"))
        return marked.withColumn("is_new", late & ~was_read).select(*batch.columns, "is_new")

    def save(
        self, marked: DataFrame, run: str, epoch_id: int, number: int = 0,
        group_id: str = "", topic: str = "", saved: DataFrame | None = None,
    ) -> None:
        """Saves what is new in a marked micro-batch; the group's first one also keeps where it started."""
        offset, new = F.col(self.offset), F.col("is_new")
        blocks = marked.groupBy(F.col(self.part).cast("string").alias("part"), F.expr(f"{self.offset} div {_BLOCK}").alias("block")).agg(
            F.bitmap_construct_agg(F.when(new, offset % _BLOCK)).alias("bits"), (F.max(offset) + 1).alias("next_offset")
        ).withColumns({"group_id": F.lit(group_id), "topic": F.lit(topic), "records": F.bitmap_count("bits"), "start": F.lit(None).cast("bigint")})
        if saved is not None and self.blocks(marked.sparkSession).where(_of_group(group_id, topic)).isEmpty():
            blocks = blocks.unionByName(_before(saved, group_id, topic))
        numbered = blocks.withColumn("number", F.lit(number).cast("bigint"))
        numbered.repartition(1).write.mode("overwrite").parquet(batch_path(self.path, run, epoch_id))

    def copy_to(self, spark: SparkSession, target: ReadOffsets, run: str) -> None:
        """Saves all blocks in an empty table, as one micro-batch."""
        self.blocks(spark).drop("run", "epoch").repartition(1).write.parquet(batch_path(target.path, run, 0))


def batch_path(path: str, run: str, epoch_id: int) -> str:
    """The folder of one micro-batch in a table partitioned by run and epoch."""
    return os.path.join(path, f"run={run}", f"epoch={epoch_id}")


def _of_group(group_id: str, topic: str) -> Column:
    return (F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic))


def _before(saved: DataFrame, group_id: str, topic: str) -> DataFrame:
    """A group's saved positions as blocks without offsets."""
    none, number = F.lit(None), F.col("next_offset").alias("start")
    return saved.where(_of_group(group_id, topic)).select(
        "group_id", "topic", F.col("topic_partition").cast("string").alias("part"), none.cast("bigint").alias("block"),
        none.cast("binary").alias("bits"), number, none.cast("bigint").alias("next_offset"), F.lit(0).cast("bigint").alias("records"),
    )
