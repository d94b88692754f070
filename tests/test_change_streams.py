"""Streams over the change feed, and jobs side by side, over restarts. All rows are made up."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from shoppulse.schemas import APP_LOG_RECORDS, DB_CHANGE_ENTRIES, ORDER_TOPIC_RECORDS
from shoppulse.streaming import live_jobs, order_lines, replica
from tests import cases


def _entries(spark, rows):
    """Entries of (offset, table, event, [(before, after)]), each image a dictionary or None."""
    def columns(image):
        return [{"name": k, "value": v or "", "is_null": v is None} for k, v in (image or {}).items()]

    return spark.createDataFrame(
        [("f1", at, cases.BASE, "shopdb", table, "ROWDATA", event, [{"before": columns(b), "after": columns(a)} for b, a in images]) for at, table, event, images in rows],
        DB_CHANGE_ENTRIES,
    )


def test_copies_follow_random_changes(spark, scratch):
    pick, stored, feed = random.Random(9), {}, []
    for at in range(300):
        table, one, other = pick.choice(["order_info", "user_info"]), str(pick.randrange(12)), str(pick.randrange(12))
        event = pick.choice(["INSERT", "UPDATE", "DELETE"])
        old, new = {"id": one, "n": "old"}, {"id": other if event == "UPDATE" else one, "n": str(at), "none": None}
        if event != "INSERT":
            stored.pop((table, one), None)
        if event != "DELETE":
            stored[table, new["id"]] = ({"id": new["id"], "n": str(at), "none": ""}, at)
        feed.append((at, table, event, [(None if event == "INSERT" else old, None if event == "DELETE" else new)]))
    feed.append((300, "user_info", "INSERT", [(None, {"id": None}), (None, {"n": "no id"})]))
    copies = replica.Replica(scratch)
    for epoch, part in enumerate([feed[200:], feed[:120], feed[100:210], feed[100:210]]):  # out of order, and partly again
        replica.apply_changes(_entries(spark, part), copies, "0", epoch)
    found = {(r.table_name, r.row_id): (json.loads(r.value), r.binlog_offset) for r in copies.tables(spark).collect()}
    assert found == stored
    assert spark.read.parquet(copies.rejects_path).count() == 2


def test_lines_and_orders_wait_for_each_other(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")

    def line(at, order):
        return (at, "order_detail", "INSERT", [(None, {"id": f"l{at}", "order_id": order, "sku_num": None})])

    def order(at, name, user):
        return (at, "order_info", "INSERT", [(None, {"id": name, "user_id": user})])

    for part in ([line(1, "a"), order(2, "b", "u2")], [order(3, "a", "u3"), line(4, "b"), line(5, "never"), line(6, "")], [order(7, "a", "u7"), line(4, "b"), order(8, "", "u8")]):
        _entries(spark, part).coalesce(1).write.mode("append").parquet(src)
        path = order_lines.run_order_line_stream(spark.readStream.schema(DB_CHANGE_ENTRIES).parquet(src), root)
    found = sorted((r.line_id, r.user_id, r.sku_num, r.sku_id) for r in order_lines.read_order_lines(spark, path).collect())
    assert found == [("l1", "u3", "", None), ("l4", "u2", "", None)]


def test_a_failure_reaches_the_caller_and_stopped_jobs_resume(spark, scratch, monkeypatch):
    def source(name, schema, rows):
        path = os.path.join(scratch, name)
        rows.coalesce(1).write.mode("append").parquet(path)
        return spark.readStream.schema(schema).parquet(path)

    log, orders = cases.three_batch_records(spark), cases.order_records(spark)
    sources = source("log", APP_LOG_RECORDS, log), source("feed", DB_CHANGE_ENTRIES, cases.change_entries(spark)), source("orders", ORDER_TOPIC_RECORDS, orders)
    jobs = live_jobs.LiveJobs(*sources, os.path.join(scratch, "jobs"), processing_time="1 second")

    def broken(*_args, **_kwargs):
        raise OSError("made up for the test: no space")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.messages.messages, "write_epoch", broken)
        jobs.start()
        with pytest.raises(live_jobs.JobFailed) as failure:
            jobs.wait(120)
    assert failure.value.job == "stream_order_inserts"
    for name in live_jobs.JOBS:
        if jobs.queries[name].isActive:
            jobs.queries[name].processAllAvailable()
    jobs.stop()
    source("orders", ORDER_TOPIC_RECORDS, orders.withColumn("record_offset", F.col("record_offset") + 10).unionByName(orders))
    jobs = live_jobs.LiveJobs(*sources, os.path.join(scratch, "jobs"))
    jobs.start()
    assert jobs.wait()
    assert sorted(map(tuple, jobs.report(spark).collect())) == [
        ("stream_first_launches", 9, 0, 5), ("stream_hourly_gmv", 12, 0, 3), ("stream_order_inserts", 7, 0, 4), ("stream_route_logs", 9, 0, 9),
    ]
