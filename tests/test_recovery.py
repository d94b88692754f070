"""Lost records come back once, also after a repair that broke off. All records are made up."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoppulse.schemas import APP_LOG_RECORDS, ORDER_TOPIC_RECORDS
from shoppulse.streaming import first_launches, hourly_gmv, recovery
from tests import cases

D = Decimal


@pytest.fixture()
def lossy(spark, scratch):
    """All records, and the stores of two streams that lost the second of their micro-batches."""
    bad = cases.records(spark, ["ping", '{"start": {}}']).withColumn("record_offset", F.col("record_offset") + 100)
    log, orders = cases.three_batch_records(spark).unionByName(bad), cases.order_records(spark)
    lost = F.col("record_offset").between(4, 6) | (F.col("record_offset") > 99)
    log.where(~lost).write.parquet(os.path.join(scratch, "log"))
    orders.where(F.col("published_at") < cases.received(1, 0)).write.parquet(os.path.join(scratch, "orders"))
    launches = first_launches.run_first_launch_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(os.path.join(scratch, "log")), scratch + "/a")
    gmv = hourly_gmv.run_hourly_gmv_stream(spark.readStream.schema(ORDER_TOPIC_RECORDS).parquet(os.path.join(scratch, "orders")), scratch + "/b")
    return log, orders, launches, gmv


EXPECTED = {
    "2021-09-05": (1, 1, D("100.00"), D("101.00")),
    "2021-09-06": (2, 3, D("0.30"), D("100.80")),
    "2021-09-07": (1, 1, None, None),
}


def _recovered(lossy, root, name):
    log, orders, launches, gmv = lossy
    return {row[0]: tuple(row[1:]) for row in recovery.recover(log, orders, launches, gmv, root, name).collect()}


def test_only_missing_records_are_added(spark, lossy, scratch):
    launches = lossy[2]
    assert _recovered(lossy, scratch + "/repairs", "one") == EXPECTED
    stored = sorted(map(str, launches.first_launch_table(spark).collect()))
    assert _recovered(lossy, scratch + "/repairs", "one") == EXPECTED
    again = _recovered(lossy, scratch + "/repairs", "two")
    assert again == {date: (row[1], row[1], row[3], row[3]) for date, row in EXPECTED.items()}
    assert sorted(map(str, launches.first_launch_table(spark).collect())) == stored
    rejects = launches.rejects.read_rows(spark).where("record_offset > 99").collect()
    assert len(rejects) == len({row.record_offset for row in rejects}) > 0


@pytest.mark.parametrize("step", ["process_gmv_batch", "read_once"])
def test_a_repair_that_breaks_off_goes_on(lossy, scratch, monkeypatch, step):
    def broken(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(recovery, step, broken)
        with pytest.raises(RuntimeError):
            _recovered(lossy, scratch + "/repairs", "one")
    assert _recovered(lossy, scratch + "/repairs", "one") == EXPECTED


def test_results_without_saved_offsets_are_written_again(lossy, scratch, monkeypatch):
    def unsaved(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(lossy[2].read, "save", unsaved)
        with pytest.raises(RuntimeError):
            _recovered(lossy, scratch + "/repairs", "one")
    assert _recovered(lossy, scratch + "/repairs", "one") == EXPECTED
