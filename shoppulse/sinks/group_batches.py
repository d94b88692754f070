"""Results of a topic's consumer groups, which count once the offsets they come from are saved.

A plain Parquet table, partitioned by the stream's run (its checkpoint), micro-batch and group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoppulse.sinks.files import exists
from shoppulse.sinks.read_offsets import ReadOffsets, batch_path


class GroupBatches:
    """The table ``name`` under ``root`` with the columns in ``schema``; ``read`` decides which rows count."""

    def __init__(self, root: str, name: str, schema: str, read: ReadOffsets):
        self.path, self.schema, self.read = os.path.join(root, name), schema, read

    def rows(self, spark: SparkSession) -> DataFrame:
        """``group_id`` and the rows of all saved micro-batches."""
        schema = f"{self.schema}, run string, epoch bigint, group_id string"
        rows = spark.read.schema(schema).parquet(self.path) if exists(spark, self.path) else spark.createDataFrame([], schema)
        saved = self.read.blocks(spark).select("run", "epoch", "group_id").distinct()
        return rows.join(saved, ["run", "epoch", "group_id"], "left_semi").select("group_id", *StructType.fromDDL(self.schema).names)

    def write(self, rows: DataFrame, run: str, epoch_id: int) -> None:
        """Writes the rows of a micro-batch, each with its ``group_id``, in place of an earlier attempt's."""
        rows.write.mode("overwrite").partitionBy("group_id").parquet(batch_path(self.path, run, epoch_id))
