"""Relations that must hold between jobs over the same tables."""

import os

import pytest

from shoppulse.plans import catalog


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_hourly_first_launches_sum_to_daily(spark, tables):
    for date in ("2026-04-03", "2026-04-10"):
        daily = catalog.dau_by_date(spark, tables, date).collect()[0].dau
        hourly = sum(r.dau for r in catalog.dau_by_hour(spark, tables, date).collect())
        assert daily == hourly


def test_hourly_order_value_sums_to_daily(spark, tables):
    daily = catalog.gmv_by_date(spark, tables).collect()[0].gmv
    hourly = sum(r.gmv for r in catalog.gmv_by_hour(spark, tables).collect())
    assert daily == hourly


def test_new_devices_over_all_dates_sum_to_all_devices(spark, tables):
    per_date = catalog.new_devices_all_dates(spark, tables).collect()
    devices = catalog.device_first_seen(spark, tables).count()
    assert sum(r.new_mid for r in per_date) == devices
    single = catalog.new_device_count(spark, tables).collect()[0].new_mid
    assert single == {r.log_date: r.new_mid for r in per_date}["2026-04-03"]


def test_stream_admissions_agree_with_stage_counts(spark, tables):
    stages = catalog.dedup_stage_counts(spark, tables).collect()
    table = catalog.stream_first_launches(spark, tables)
    assert all(r.parsed >= r.after_batch >= r.after_seen for r in stages)
    admitted_pairs = {(r.log_date, r.mid) for r in table.collect()}
    first = {(r.log_date, r.mid) for r in catalog.first_launch_per_day(spark, tables).collect()}
    assert admitted_pairs == first
    assert sum(r.after_seen for r in stages) >= len(admitted_pairs)


def test_rejects_and_accepted_lines_cover_every_record(spark, tables):
    from shoppulse.sources.tables import read_table

    accepted = catalog.read_app_logs(spark, tables).count()
    rejected = catalog.app_log_rejects(spark, tables).count()
    app_records = read_table(spark, tables, "app_log_records").dropDuplicates(["topic_partition", "record_offset"])
    assert accepted + rejected == app_records.count()
    records = catalog.read_topic(spark, tables).count()
    orders = catalog.parse_orders(spark, tables).count() + catalog.order_rejects(spark, tables).count()
    assert orders == records
