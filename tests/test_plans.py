"""Physical plans: no row-at-a-time Python, pruned scans, map-side reduction, pruned partitions."""

import os
import re

from shoppulse.plans import catalog
from shoppulse.streaming import first_launches as SFL
from shoppulse.sources.tables import read_table_stream


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = ["first_launch_per_day", "dau_by_date", "new_devices_all_dates", "route_logs", "hourly_gmv",
              "after_images_to_json", "daily_totals", "consumer_lag"]


def test_no_python_in_batch_jobs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in BATCH_JOBS:
        plan = plan_of(getattr(catalog, name)(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = plan_of(catalog.new_device_count(spark, tables))
    assert "ReadSchema: struct<line:string>" in plan


def test_first_launch_keeps_one_row_per_key_before_the_shuffle(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = plan_of(catalog.first_launch_per_day(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stored_first_launch_table_prunes_dates(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    store = SFL.run_first_launch_stream(read_table_stream(spark, tables, "app_log_records"), scratch)
    from pyspark.sql import functions as F

    rows = store.launches.read_rows(spark).where(F.col("log_date") == "2026-04-03")
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan_of(rows)).group(1)
    assert re.search(r"\(log_date#\d+ = ", filters)


def shuffled_by(df):
    """Names of the columns whose values the plan's shuffles use as keys."""
    return set(re.findall(r"(\w+)#\d+", " ".join(re.findall(r"hashpartitioning\((.*?), \d+\)", plan_of(df)))))


def test_copies_are_removed_on_needed_columns_only(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    keys = {"topic_partition", "record_offset"}
    assert shuffled_by(catalog.hourly_gmv(spark, tables)) == keys | {"create_date", "create_hour", "total_amount"}
    assert not {"line", "value"} & shuffled_by(catalog.topic_volume_by_hour(spark, tables))
    assert not {"line", "payload"} & shuffled_by(catalog.reject_summary(spark, tables))
    assert "row_images" not in plan_of(catalog.change_feed_volume(spark, tables)).split("Exchange")[1]


def test_rejected_lines_are_found_before_the_shuffle(spark, data_root):
    plan = plan_of(catalog.app_log_rejects(spark, os.path.join(data_root, "sf0.001")))
    assert plan.index("Exchange hashpartitioning") < plan.index("Generate explode")
