"""Streams over several micro-batches: resume from the checkpoint, replay safely, fold."""

import os
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoppulse.schemas import APP_LOG_RECORDS, CONSUMER_OFFSETS, ORDER_TOPIC_RECORDS
from shoppulse.streaming import first_launches as SFL
from shoppulse.streaming import hourly_gmv as SGMV
from shoppulse.streaming import route_logs as SRL
from tests import cases


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_first_launch_stream_resumes_and_replays(spark, scratch):
    src = os.path.join(scratch, "src")
    all_records = cases.three_batch_records(spark)
    root = os.path.join(scratch, "job")
    for b in range(3):
        part = all_records.where(F.col("received_at") < cases.received(b + 1, 0)).where(
            F.col("received_at") >= cases.received(b, 0)
        )
        _append(part, src)
        stream = spark.readStream.schema(APP_LOG_RECORDS).parquet(src)
        store = SFL.run_first_launch_stream(stream, root)
    table = store.first_launch_table(spark)
    before = sorted(map(tuple, table.collect()))
    assert sorted(r.record_offset for r in table.collect()) == [0, 1, 3, 5, 7]
    epochs = store.launches.epochs(spark)
    assert len(epochs) == 3
    stages = sorted((r.parsed, r.after_batch, r.after_seen) for r in store.stages.read_rows(spark).collect())
    assert stages == sorted([(4, 3, 3), (3, 2, 1), (2, 2, 1)])
    # A micro-batch processed again (as after a crash before its commit) changes nothing.
    batch1 = all_records.where(F.col("received_at") >= cases.received(1, 0)).where(
        F.col("received_at") < cases.received(2, 0)
    )
    SFL.process_first_launch_batch(batch1, epochs[1], store)
    assert sorted(map(tuple, store.first_launch_table(spark).collect())) == before
    # Folding the first two batches keeps what readers see.
    store.fold_launches(spark, 163093201)
    assert sorted(map(tuple, store.first_launch_table(spark).collect())) == before


def test_earliest_stream_over_batches(spark, scratch):
    src = os.path.join(scratch, "src")
    all_records = cases.three_batch_records(spark)
    root = os.path.join(scratch, "job")
    for b in range(3):
        part = all_records.where(F.col("received_at") >= cases.received(b, 0)).where(
            F.col("received_at") < cases.received(b + 1, 0)
        )
        _append(part, src)
        table = SFL.run_earliest_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    rows = SFL.earliest_table(spark, table).collect()
    assert sorted(r.record_offset for r in rows) == [0, 1, 4, 5, 7]


def test_hourly_gmv_stream_counts_each_record_once(spark, scratch):
    src = os.path.join(scratch, "src")
    recs = cases.order_records(spark)
    root = os.path.join(scratch, "job")
    first = recs.where(F.col("published_at") < cases.BASE.replace(second=10))
    second = recs.where(F.col("published_at") >= cases.BASE.replace(second=10))
    _append(first, src)
    store = SGMV.run_hourly_gmv_stream(spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(src), root)
    _append(second.unionByName(first.limit(1)), src)  # batch 1 plus a redelivered record of batch 0
    store = SGMV.run_hourly_gmv_stream(spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(src), root)
    expected = {("2021-09-05", "23"): Decimal("101.00"), ("2021-09-06", "00"): Decimal("0.30"),
                ("2021-09-06", "09"): Decimal("100.50")}
    totals = {(r.create_date, r.create_hour): r.gmv for r in store.totals(spark).collect()}
    assert totals == expected
    offsets = {r.topic_partition: r.next_offset for r in store.next_offsets(spark).collect()}
    assert offsets == {0: 3, 1: 3}
    # The last micro-batch processed again (as after a crash before its commit) with its own input.
    last = store.read.blocks(spark).orderBy(F.desc("epoch")).first()
    SGMV.process_gmv_batch(second, last.epoch, store, last.run)
    assert {(r.create_date, r.create_hour): r.gmv for r in store.totals(spark).collect()} == expected
    for k in range(2):
        store = store.fold(spark, 163093201, os.path.join(scratch, f"folded{k}"))
        assert {(r.create_date, r.create_hour): r.gmv for r in store.totals(spark).collect()} == expected
    SGMV.process_gmv_batch(recs, 9, store, "new")  # the folded store still knows what was read
    assert {(r.create_date, r.create_hour): r.gmv for r in store.totals(spark).collect()} == expected


def test_hourly_gmv_stream_starts_from_saved_offsets(spark, scratch):
    src = os.path.join(scratch, "src")
    _append(cases.order_records(spark), src)
    saved = spark.createDataFrame(
        [("g", "orders", 0, 2, cases.BASE), ("other", "orders", 1, 99, cases.BASE)],
        "group_id string, topic string, topic_partition int, next_offset bigint, committed_at timestamp",
    )
    store = SGMV.run_hourly_gmv_stream(
        spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(src), os.path.join(scratch, "job"),
        saved=saved, group_id="g", topic="orders",
    )
    totals = {(r.create_date, r.create_hour): r.gmv for r in store.totals(spark).collect()}
    # Partition 0 resumes at offset 2; partition 1 has no saved row for the group.
    assert totals == {("2021-09-06", "09"): Decimal("100.50"), ("2021-09-06", "00"): Decimal("0.20"),
                      ("2021-09-05", "23"): Decimal("1.00")}


def test_route_stream_writes_each_record_once_per_topic(spark, scratch):
    src = os.path.join(scratch, "src")
    lines = ['{"start":{},"page":{}}', '{"err":{}}', "oops", '{"displays":[]}']
    recs = cases.records(spark, lines)
    root = os.path.join(scratch, "job")
    _append(recs.where("record_offset < 2"), src)
    SRL.run_route_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    _append(recs.where("record_offset >= 1"), src)  # record 1 delivered again
    store = SRL.run_route_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    got = sorted((r.topic, r.record_offset) for r in store.routed(spark).collect())
    assert got == [("DISPLAY_LOG", 3), ("ERROR_LOG", 1), ("PAGE_LOG", 0), ("STARTUP_LOG", 0)]
    archived = sorted(r.line for r in store.archive(spark).collect())
    assert archived == sorted([lines[0], lines[1], lines[3]])
    rejects = [r.reason for r in store.rejects.read_rows(spark).collect()]
    assert rejects == ["bad_json"]


def test_lateness_stream_matches_replay(spark, scratch):
    from shoppulse.operators import orders as O

    batches = [
        (0, 0, 0, "1", "2021-09-06 10:30:00", "1.00"),
        (1, 0, 1, "2", "2021-09-06 07:10:00", "2.00"),
        (1, 0, 1, "2", "2021-09-06 07:10:00", "2.00"),
        (2, 0, 2, "3", "2021-09-06 06:59:59", "4.00"),
        (2, 0, 3, "4", "2021-09-06 11:00:00", "8.00"),
    ]
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "job")
    recs = cases.order_records(spark, batches)
    for b in range(3):
        lo, hi = cases.BASE.replace(second=10 * b), cases.BASE.replace(second=10 * b + 9)
        _append(recs.where((F.col("published_at") >= lo) & (F.col("published_at") <= hi)), src)
        store = SGMV.run_lateness_stream(
            spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(src), root, lateness_hours=3
        )
    got = {(r.create_date, r.create_hour): r.gmv for r in store.totals(spark).collect()}
    dropped = [r.dropped_orders for r in store.dropped.read_rows(spark).collect()]
    assert dropped == [1]
    expected = {
        (r.create_date, r.create_hour): r.gmv
        for r in O.hourly_gmv_with_lateness(O.parse_orders(recs), 3 * 3_600_000_000).collect()
    }
    assert got == expected == {("2021-09-06", "10"): Decimal("1.00"), ("2021-09-06", "07"): Decimal("2.00"),
                               ("2021-09-06", "11"): Decimal("8.00")}


def test_order_insert_stream_resumes_without_duplicates(spark, scratch):
    from shoppulse.schemas import DB_CHANGE_ENTRIES
    from shoppulse.streaming import order_inserts as SOI

    entries = cases.change_entries(spark)
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "job")
    _append(entries.where("binlog_offset <= 3"), src)
    SOI.run_order_insert_stream(spark.readStream.schema(DB_CHANGE_ENTRIES).parquet(src), root)
    _append(entries.where("binlog_offset >= 3"), src)  # entry 3 delivered again
    table = SOI.run_order_insert_stream(spark.readStream.schema(DB_CHANGE_ENTRIES).parquet(src), root)
    got = sorted((r.binlog_offset, r.row_index, r.order_id) for r in SOI.read_messages(spark, table).collect())
    assert got == [(2, 0, "1"), (3, 0, "2"), (3, 1, "3"), (3, 2, "4")]


def test_live_dau_keeps_distinct_devices_across_restarts(spark, scratch):
    from shoppulse.streaming import dau_counts as SDAU

    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "job")
    records = cases.three_batch_records(spark)
    _append(records.where("record_offset < 4"), src)
    SDAU.run_dau_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    _append(records.where("record_offset >= 4"), src)
    table = SDAU.run_dau_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    counts = {r.log_date: r.dau for r in SDAU.current_counts(spark, table).collect()}
    assert counts == {"2021-09-05": 1, "2021-09-06": 3, "2021-09-07": 1}


def test_first_launch_stream_ignores_redelivered_records(spark, scratch):
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "job")
    records = cases.three_batch_records(spark)
    _append(records.where("record_offset < 4"), src)
    SFL.run_first_launch_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    # Batch 1 arrives together with a second delivery of record 1 from batch 0.
    _append(records.where("record_offset >= 4 OR record_offset = 1"), src)
    store = SFL.run_first_launch_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    admissions = sorted((r.log_date, r.mid) for r in store.admission_rows(spark).collect())
    assert admissions == sorted(set(admissions))
    assert sorted(r.record_offset for r in store.first_launch_table(spark).collect()) == [0, 1, 3, 5, 7]


def test_an_order_hours_behind_the_others_counts(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")

    def order(partition, hours, amount):
        published = cases.BASE + timedelta(hours=hours)
        payload = cases.order_payload("1", "2021-09-06 09:00:00", amount)
        return spark.createDataFrame([(partition, 0, published, payload)], ORDER_TOPIC_RECORDS)

    for hours, partition, amount in ((2, 0, "1.00"), (3, 1, "2.00"), (0, 2, "10.00")):
        _append(order(partition, hours, amount), src)
        store = SGMV.run_hourly_gmv_stream(spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(src), root)
    assert [r.gmv for r in store.totals(spark).collect()] == [Decimal("13.00")]


def test_lateness_does_not_depend_on_where_micro_batches_are_cut(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    orders = cases.order_records(spark, [
        (0, 0, 0, "1", "2021-09-06 10:30:00", "1.00"),
        (0, 0, 1, "2", "2021-09-06 06:30:00", "2.00"),  # same interval, so the first order does not close its hour
        (1, 0, 2, "3", "2021-09-06 06:40:00", "4.00"),
    ])
    for offset in range(3):
        _append(orders.where(F.col("record_offset") == offset), src)
        stream = spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(src)
        store = SGMV.run_lateness_stream(stream, root, lateness_hours=3)
    assert {r.create_hour: r.gmv for r in store.totals(spark).collect()} == {"10": Decimal("1.00"), "06": Decimal("2.00")}
    assert [r.dropped_orders for r in store.dropped.read_rows(spark).collect()] == [1]


def test_first_launches_do_not_depend_on_where_micro_batches_are_cut(spark, scratch):
    records = cases.three_batch_records(spark)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    for b in range(3):
        batch = records.where(F.col("received_at") >= cases.received(b, 0)).where(F.col("received_at") < cases.received(b + 1, 0))
        for offset in sorted({r.record_offset for r in batch.collect()}, reverse=True):  # one record at a time, last first
            _append(batch.where(F.col("record_offset") == offset), src)
            store = SFL.run_first_launch_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    assert sorted(r.record_offset for r in store.first_launch_table(spark).collect()) == [0, 1, 3, 5, 7]


def test_a_new_checkpoint_goes_on_from_the_saved_offsets(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "job")
    saved = spark.createDataFrame([("gmv_hourly", "order_info_changes", 0, 1, cases.BASE)], CONSUMER_OFFSETS)
    orders = cases.order_records(spark)
    parts = [orders.where("topic_partition = 0 and record_offset < 2"), orders.where("topic_partition = 0"), orders]
    for number, part in enumerate(parts):  # partition 1 comes late, and every checkpoint is lost
        _append(part, src)
        stream = spark.readStream.schema(ORDER_TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(src)
        store = SGMV.run_hourly_gmv_stream(stream, root, saved if number == 0 else None, checkpoint=os.path.join(scratch, f"checkpoint{number}"))
    assert {r.create_hour: r.gmv for r in store.totals(spark).collect()} == {"00": Decimal("0.30"), "09": Decimal("100.50"), "23": Decimal("1.00")}


def test_sums_without_saved_offsets_do_not_count(spark, scratch, monkeypatch):
    store, orders = SGMV.GmvStore(scratch), cases.order_records(spark)

    def lost(*_args):
        raise OSError("made up for the test: the executor is gone")

    with monkeypatch.context() as patch:
        patch.setattr(store.read, "save", lost)
        with pytest.raises(OSError):
            SGMV.process_gmv_batch(orders, 0, store)
    assert store.totals(spark).count() == 0
    for _ in range(2):
        SGMV.process_gmv_batch(orders, 0, store)
        assert store.totals(spark).agg(F.sum("gmv")).first()[0] == Decimal("201.80")


def test_groups_start_where_each_left_off(spark, scratch):
    src = os.path.join(scratch, "src")
    _append(cases.order_records(spark), src)
    topic = "order_info_changes"
    saved = spark.createDataFrame(
        [("all", topic, 0, 0, cases.BASE), ("some", topic, 0, 2, cases.BASE), ("some", topic, 1, 3, cases.BASE), ("none", "other", 0, 0, cases.BASE)],
        CONSUMER_OFFSETS,
    )
    store = SGMV.run_gmv_stream_by_group(spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(src), scratch + "/job", saved)
    sums = {r.group_id: r.gmv for r in store.totals_by_group(spark).groupBy("group_id").agg(F.sum("gmv").alias("gmv")).collect()}
    assert sums == {"all": Decimal("201.80"), "some": Decimal("50.25")}
