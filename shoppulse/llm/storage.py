"""Cutting lineage in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as the session names it.

    A session that runs in one process may leave it unset and gets a folder of its own;
    on a cluster that is an error, since executors do not share local disks.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and read from the shared folder from then on."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder for the tables of one run; nothing exists there yet."""
    return os.path.join(shared_folder(spark), purpose, uuid.uuid4().hex)


def row_key() -> Column:
    """Tells rows of ``doc_id`` and ``text`` apart by 96 bits of hash, nulls included; equal rows share it."""
    return F.struct(F.xxhash64("doc_id", "text").alias("high"), F.hash("text", "doc_id").alias("low"))
