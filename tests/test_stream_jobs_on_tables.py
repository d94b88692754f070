"""Stream-defined jobs over real tables against a one-batch-at-a-time simulation."""

import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from shoppulse.plans import catalog
from shoppulse.schemas import LAUNCH_COLUMNS
from shoppulse.sources.tables import read_table
from tests.test_seen_state import WIDTH_US, _us, simulate

CUTOFF = datetime(2026, 4, 14, 16, 0, tzinfo=timezone.utc)  # 2026-04-15 00:00 at UTC+8


def utc(d):
    return d.replace(tzinfo=timezone.utc) if d.tzinfo is None else d


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def launch_rows(spark, tables):
    rows = catalog.parse_startup_logs(spark, tables).select(*LAUNCH_COLUMNS).collect()
    return [tuple(r[:2]) + (utc(r[2]),) + tuple(r[3:]) for r in rows]


def test_seen_devices_with_saved_admissions(spark, tables, launch_rows):
    earlier = [(r.log_date, r.mid, utc(r.admitted_at)) for r in read_table(spark, tables, "device_admissions").collect()]
    expected, _ = simulate(launch_rows, earlier)
    got = sorted((r.log_date, r.mid, _us(utc(r.admitted_at))) for r in catalog.seen_devices_with_expiry(spark, tables).collect())
    assert got == expected


def test_stream_table_stages_policy_diff_and_reads(spark, tables, launch_rows):
    admissions, kept = simulate(launch_rows, [])
    table = {(r.log_date, r.mid): (r.topic_partition, r.record_offset) for r in catalog.stream_first_launches(spark, tables).collect()}
    assert table == {k: (v[0], v[1]) for k, v in kept.items()}

    parsed = Counter(_us(r[2]) // WIDTH_US for r in launch_rows)
    pairs = Counter(b for b, _, _ in {(_us(r[2]) // WIDTH_US, r[17], r[8]) for r in launch_rows})
    seen = Counter(t // WIDTH_US for _, _, t in admissions)
    expected_stages = sorted((b * 10, parsed[b], pairs[b], seen.get(b, 0)) for b in parsed)
    got_stages = sorted(
        (int(utc(r.batch_start).timestamp()), r.parsed, r.after_batch, r.after_seen)
        for r in catalog.dedup_stage_counts(spark, tables).collect()
    )
    assert got_stages == expected_stages

    earliest = {}
    for r in launch_rows:
        key, order = (r[17], r[8]), (r[19], _us(r[2]), r[0], r[1])
        if key not in earliest or order < earliest[key][0]:
            earliest[key] = (order, r)
    expected_diff = sorted(
        k for k, v in kept.items() if (v[0], v[1]) != (earliest[k][1][0], earliest[k][1][1])
    )
    got_diff = sorted((r.log_date, r.mid) for r in catalog.first_launch_policy_diff(spark, tables).collect())
    assert got_diff == expected_diff

    day = {k: v for k, v in table.items() if k[0] == "2026-04-03"}
    read_back = {(r.log_date, r.mid): (r.topic_partition, r.record_offset) for r in catalog.read_result_table(spark, tables).collect()}
    assert read_back == day


def test_compaction_equals_stream_over_records_before_cutoff(spark, tables, launch_rows):
    _, kept = simulate([r for r in launch_rows if r[2] < CUTOFF], [])
    got = {(r.log_date, r.mid): (r.topic_partition, r.record_offset) for r in catalog.compact_first_launch_batches(spark, tables).collect()}
    assert got == {k: (v[0], v[1]) for k, v in kept.items()}
