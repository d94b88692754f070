"""Per-epoch tables: replaced on rewrite, incomplete writes invisible, folds transparent."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sinks.batch_tables import BatchTable
from shoppulse.sinks.topics import archive_lines, read_archive
from tests.cases import BASE

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def rows(spark, data):
    return spark.createDataFrame(data, "k string, v bigint, batch_id bigint")


def summed(spark, table):
    return sorted(map(tuple, table.read_rows(spark).groupBy("k").agg(F.sum("v")).collect()))


def test_rewrite_replaces_and_incomplete_epochs_are_ignored(spark, scratch):
    table = BatchTable(os.path.join(scratch, "t"), SCHEMA)
    table.write_epoch(rows(spark, [("a", 1, 10), ("b", 2, 11)]), 0)
    table.write_epoch(rows(spark, [("a", 5, 12)]), 1)
    table.write_epoch(rows(spark, [("a", 5, 12)]), 1)  # the same micro-batch again
    assert summed(spark, table) == [("a", 6), ("b", 2)]
    # A write cut off before its commit leaves files without the success marker.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        rows(spark, [("a", 100, 13)]).write.parquet(os.path.join(table.epochs_path, "epoch=2"))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert table.epochs(spark) == [0, 1]
    assert summed(spark, table) == [("a", 6), ("b", 2)]


def test_fold_is_transparent_and_idempotent(spark, scratch):
    table = BatchTable(os.path.join(scratch, "t"), SCHEMA)
    table.write_epoch(rows(spark, [("a", 1, 10), ("b", 2, 11)]), 0)
    table.write_epoch(rows(spark, [("a", 5, 12), ("b", 1, 20)]), 1)
    before = summed(spark, table)

    def fold(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"), F.max("batch_id").alias("batch_id"))

    table.fold(spark, 13, fold)
    assert summed(spark, table) == before
    table.fold(spark, 13, fold)
    table.fold(spark, 12, fold)
    assert summed(spark, table) == before
    table.fold(spark, 21, fold)
    assert summed(spark, table) == before
    assert table.folded_bound(spark) == 21


def test_rows_of_folded_intervals_that_arrive_later_still_count(spark, scratch):
    table = BatchTable(os.path.join(scratch, "t"), SCHEMA)
    table.write_epoch(rows(spark, [("a", 1, 10)]), 0)
    table.fold(spark, 20, lambda df: df)
    table.write_epoch(rows(spark, [("a", 10, 11)]), 1)
    assert summed(spark, table) == [("a", 11)]
    table.fold(spark, 20, lambda df: df)
    assert summed(spark, table) == [("a", 11)]


def test_a_micro_batch_does_not_find_itself_in_a_snapshot(spark, scratch):
    table = BatchTable(os.path.join(scratch, "t"), SCHEMA)
    table.write_epoch(rows(spark, [("a", 1, 10)]), 0)
    table.write_epoch(rows(spark, [("b", 2, 11)]), 1)
    table.fold(spark, 20, lambda df: df)
    assert [r.k for r in table.read_rows(spark, below_epoch=1).collect()] == ["a"]


def test_archived_lines_are_added_to(spark, scratch):
    lines = spark.createDataFrame([("x", BASE)], "value string, received_at timestamp")
    archive_lines(lines, scratch)
    archive_lines(lines, scratch)
    archive_lines(lines, scratch, batch_label="again")
    archive_lines(lines, scratch, batch_label="again")
    assert read_archive(spark, scratch).count() == 3
