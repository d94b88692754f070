"""Jobs do costly steps once: reading fields, parsing the log and shuffling lines."""

import os

from shoppulse.operators import logs
from shoppulse.plans import catalog
from shoppulse.streaming.first_launches import FirstLaunchStore, process_first_launch_batch
from shoppulse.streaming.route_logs import RouteStore, process_route_batch
from tests import cases
from tests.test_plans import plan_of


def test_a_number_is_read_from_its_line_once(spark):
    plan = logs.startup_candidates(cases.records(spark, ['{"start":{}}']))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("$.common.uid") <= 2  # its type and its text


def test_policy_diff_parses_the_log_once(spark, scratch):
    cases.three_batch_records(spark).write.parquet(os.path.join(scratch, "app_log_records.parquet"))
    assert "parse" not in plan_of(catalog.first_launch_policy_diff(spark, scratch)).lower()


def test_first_launches_keep_lines_of_rejects_only(spark, scratch):
    store = FirstLaunchStore(scratch)
    records = cases.records(spark, ['{"start":{}}', "oops"])
    process_first_launch_batch(records.union(records), 0, store)
    assert [(r.line, r.reason) for r in store.rejects.read_rows(spark).collect()] == [('{"start":{}}', "no_common")]


def test_routed_lines_are_read_without_a_shuffle(spark, scratch):
    store = RouteStore(scratch)
    records = cases.records(spark, ['{"start":{},"page":{}}', '{"err":null}'])
    process_route_batch(records.union(records), 0, store)
    routed = store.routed(spark)
    assert sorted(r.topic for r in routed.collect()) == ["PAGE_LOG", "STARTUP_LOG"]
    assert "Exchange" not in plan_of(routed)
