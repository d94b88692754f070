"""Tables written one micro-batch at a time, safe to write again after a crash.

Every row carries ``batch_id``: the arrival interval it belongs to. A micro-batch
(an *epoch* of the stream) writes all of its rows to its own folder::

    epochs/epoch=E/...       rows written by micro-batch E (replaced if E runs again)
    folded/upto=M.E/...      one snapshot of the rows with batch_id below M of epochs up to E

Writing epoch E replaces exactly its own folder, so a replayed micro-batch leaves
the table as it was, and a crash before the write leaves no trace. Readers combine
the newest complete folded snapshot with every row that it does not cover, so a row
of an old interval that arrives in a later epoch still counts. A backfill over a whole table is one epoch whose
rows span many intervals.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sinks.files import child_names, exists, glob_parents, make_folder

Combine = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A per-batch table with a fixed schema (``schema`` excludes ``batch_id``)."""

    def __init__(self, root: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.root = root
        self.schema = schema
        self.partition_by = partition_by or []

    @property
    def epochs_path(self) -> str:
        return os.path.join(self.root, "epochs")

    @property
    def folded_path(self) -> str:
        return os.path.join(self.root, "folded")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames() + ["batch_id"]

    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rows grouped by the partition columns before a partitioned write.

        The rebalance hint lets adaptive execution cluster rows by partition value
        into evenly sized tasks, splitting a large value over several tasks, so each
        folder gets few files and no value lands on a single task.
        """
        rows = df.select(*self.columns)
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def write_epoch(self, df: DataFrame, epoch_id: int, clustered: bool = False) -> None:
        """Write (or rewrite) one micro-batch's rows, each carrying its ``batch_id``.

        Rows that the caller has ``clustered`` for the partition columns are not shuffled again.
        """
        writer = (df.select(*self.columns) if clustered else self._clustered(df)).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(os.path.join(self.epochs_path, f"epoch={int(epoch_id)}"))

    def stream(self, spark: SparkSession) -> DataFrame:
        """The rows as a streaming source: each micro-batch once it is written."""
        make_folder(spark, self.epochs_path)
        return spark.readStream.schema(self.stored_schema()).parquet(self.epochs_path)

    def epochs(self, spark: SparkSession) -> list[int]:
        """Epochs whose write completed (their folder holds the _SUCCESS marker)."""
        names = glob_parents(spark, os.path.join(self.epochs_path, "epoch=*", "_SUCCESS"))
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("epoch="))

    def snapshots(self, spark: SparkSession) -> list[tuple[int, int]]:
        """(M, E) of the complete folded snapshots, newest last: intervals below M of epochs up to E."""
        names = [name for name in child_names(spark, self.folded_path) if name.startswith("upto=")]
        complete = [n for n in names if exists(spark, os.path.join(self.folded_path, n, "_SUCCESS"))]
        return sorted(tuple(map(int, n.split("=", 1)[1].split("."))) for n in complete)

    def folded_bound(self, spark: SparkSession) -> int | None:
        """Bound M of the newest complete folded snapshot, if any."""
        return max((bound for bound, _ in self.snapshots(spark)), default=None)

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        schema = self.stored_schema()
        if self.partition_by:
            df = spark.read.schema(schema).option("basePath", path).parquet(path)
        else:
            df = spark.read.schema(schema).parquet(path)
        return df.select(*self.columns)

    def read_epochs(
        self, spark: SparkSession, before: int | None = None, beyond: tuple[int, int] | None = None,
        below_epoch: int | None = None,
    ) -> DataFrame:
        """Rows of the completed epochs, optionally bounded by batch id or epoch, or ``beyond`` a snapshot.

        All epochs are read as one dataset; the list of completed epochs (and the
        epoch bound) prunes folders, so a write cut off by a crash is never read.
        """
        complete = self.epochs(spark)
        if below_epoch is not None:
            complete = [e for e in complete if e < below_epoch]
        if not complete:
            return spark.createDataFrame([], self.stored_schema())
        schema = T.StructType(list(self.stored_schema().fields) + [T.StructField("epoch", T.LongType())])
        df = spark.read.schema(schema).parquet(self.epochs_path).where(F.col("epoch").isin(complete))
        if below_epoch is not None:
            df = df.where(F.col("epoch") < F.lit(below_epoch))
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        if beyond is not None:
            df = df.where((F.col("batch_id") >= F.lit(beyond[0])) | (F.col("epoch") > F.lit(beyond[1])))
        return df.select(*self.columns)

    def read_rows(
        self, spark: SparkSession, before: int | None = None, below_epoch: int | None = None
    ) -> DataFrame:
        """Rows visible to readers: a folded snapshot plus the rows it does not cover.

        A micro-batch that reads the state of earlier ones (``below_epoch``) only uses a
        snapshot without rows of its own or later epochs.
        """
        usable = [
            (bound, through) for bound, through in self.snapshots(spark)
            if (before is None or bound <= before) and (below_epoch is None or through < below_epoch)
        ]
        if not usable:
            return self.read_epochs(spark, before=before, below_epoch=below_epoch)
        bound, through = usable[-1]
        folded = self._read(spark, os.path.join(self.folded_path, f"upto={bound}.{through}"))
        return folded.unionByName(
            self.read_epochs(spark, before=before, beyond=(bound, through), below_epoch=below_epoch)
        )

    def fold(self, spark: SparkSession, upto: int, combine: Combine) -> str:
        """Fold every row with batch_id below ``upto`` into one snapshot.

        ``combine`` maps rows (with ``batch_id``) to folded rows (with ``batch_id``),
        and must give the same result when applied to its own output. Without a higher
        bound or later epochs than the newest snapshot's, nothing changes.
        """
        bound, through = max(self.snapshots(spark), default=(int(upto), -1))
        upto, newest = max(int(upto), bound), max(self.epochs(spark), default=-1)
        if (upto, newest) == (bound, through):
            return os.path.join(self.folded_path, f"upto={bound}.{through}")
        target = os.path.join(self.folded_path, f"upto={upto}.{newest}")
        rows = self.read_rows(spark, before=upto)
        writer = self._clustered(combine(rows)).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(target)
        return target
