"""Exact results on small hand-built inputs (see tests/cases.py).

All lines, payloads and change entries here are made up for the tests.
"""

import json
from decimal import Decimal


from shoppulse.operators import admissions as A
from shoppulse.operators import changes as CH
from shoppulse.operators import launches as L
from shoppulse.operators import logs
from shoppulse.operators import offsets as OFF
from shoppulse.operators import orders as O
from shoppulse.plans import reports as R
from tests import cases


def seqs(df):
    return sorted(r.record_offset for r in df.collect())


def test_launches_parse_to_local_date_and_hour(spark):
    # Made-up launches on both sides of local midnight (UTC+8).
    lines = [cases.startup_line("left", 1709305199000), cases.startup_line("right", 1709308800000)]
    rows = logs.parse_startup_logs(cases.records(spark, lines)).orderBy("mid").collect()
    assert [(r.mid, r.uid, r.is_new, r.log_date, r.log_hour) for r in rows] == [
        ("left", 31, 1, "2024-03-01", "22"),
        ("right", 31, 1, "2024-03-02", "00"),
    ]


def test_parsing_edge_cases(spark):
    ok = cases.startup_line("m", 1709305199000)
    lines = [
        json.dumps({"common": {"mid": "no_start"}, "ts": 1}),  # not a startup record
        json.dumps({"common": {"mid": "m1"}, "start": {"entry": "x"}, "ts": 1709305199000}),
        json.dumps({"common": {"mid": "m2"}, "start": {}, "ts": "1709305199000", "extra": [1]}),
        json.dumps({"common": {"mid": "m3"}, "start": {}}),  # no ts
        json.dumps({"start": {}, "ts": 1}),  # no common
        json.dumps({"common": {"mid": ""}, "start": {}, "ts": 1}),
        json.dumps({"common": {"mid": 5}, "start": {}, "ts": 1}),
        json.dumps({"common": {"mid": "m4", "uid": "guest_1"}, "start": {}, "ts": 1}),
        json.dumps({"common": {"mid": "m5"}, "start": {"loading_time": "12.5"}, "ts": 1}),
        json.dumps({"common": {"mid": "m6"}, "start": {}, "ts": 1.5}),
        json.dumps({"common": "m7", "start": {}, "ts": 1}),
        json.dumps({"common": {"mid": "m8"}, "start": None, "ts": 1}),  # start null: not a startup record
        ok[:-5],  # cut off
        ok + "  \r",
    ]
    recs = cases.records(spark, lines)
    good = {r.record_offset: r for r in logs.parse_startup_logs(recs).collect()}
    assert sorted(good) == [1, 2, 13]
    assert good[1].entry == "x" and good[1].loading_time == 0 and good[1].uid == 0 and good[1].is_new == 0
    assert good[2].ts == 1709305199000 and good[2].entry is None
    rejects = {r.record_offset: r.reason for r in logs.startup_log_rejects(recs).collect()}
    assert rejects == {3: "bad_ts", 4: "no_common", 5: "no_mid", 6: "no_mid", 7: "bad_number",
                       8: "bad_number", 9: "bad_ts", 10: "no_common"}


def test_extreme_event_times_do_not_fail(spark):
    lines = [json.dumps({"common": {"mid": "m"}, "start": {}, "ts": ts})
             for ts in (9223372036854775807, -9223372036854775808, 0, 1775000000)]
    rows = {r.record_offset: (r.log_date, r.log_hour) for r in logs.parse_startup_logs(cases.records(spark, lines)).collect()}
    assert rows[2] == ("1970-01-01", "08") and rows[3] == ("1970-01-21", "21")
    assert rows[0][0] is None and rows[1][0] is None


def test_strict_parsing_raises_on_the_first_reject(spark):
    import pytest

    recs = cases.records(spark, [cases.startup_line("m", 1), json.dumps({"start": {}, "ts": 1})])
    with pytest.raises(ValueError, match="no_common"):
        logs.parse_startup_logs(recs, strict=True)
    assert logs.parse_startup_logs(recs.where("record_offset = 0"), strict=True).count() == 1


def test_seen_set_without_expiry(spark):
    launches = logs.parse_startup_logs(cases.three_batch_records(spark))
    assert seqs(A.stream_first_launches(launches, ttl_hours=None)) == [0, 1, 3, 5, 7]
    # With a 5-second time-to-live every batch finds its date's set expired, so the
    # later launches of b (4) and a (8) replace the rows kept for them before.
    assert seqs(A.stream_first_launches(launches, ttl_hours=5 / 3600)) == [0, 4, 5, 7, 8]


def test_line_classification(spark):
    lines = ['{"a":1}', " {\"a\":1} \r", "", "   ", "null", "[1,2]", '"s"', "12", "ping", '{"a":', "param=%7B", '{"a":1}x']
    recs = cases.records(spark, lines)
    reasons = {r.record_offset: r.reason for r in logs.app_log_rejects(recs).collect()}
    assert reasons == {2: "empty", 3: "empty", 4: "not_object", 5: "not_object", 6: "not_object",
                       7: "not_object", 8: "bad_json", 9: "bad_json", 10: "bad_json", 11: "bad_json"}
    assert seqs(logs.read_app_logs(recs)) == [0, 1]


def test_routing(spark):
    lines = [
        '{"start":{"entry":"icon"}}',
        '{"start":{},"err":{}}',
        '{"page":{},"actions":[],"displays":[{}]}',
        '{"start":null,"page":""}',
        '{"common":{"start":1}}',
        '{"start":{},',
        '{"Start":{},"page":false}',
    ]
    routed = logs.route_logs(cases.records(spark, lines)).collect()
    got = sorted((r.record_offset, r.topic) for r in routed)
    assert got == [
        (0, "STARTUP_LOG"), (1, "ERROR_LOG"), (1, "STARTUP_LOG"), (2, "ACTIONS_LOG"), (2, "DISPLAY_LOG"),
        (2, "PAGE_LOG"), (3, "PAGE_LOG"), (6, "PAGE_LOG"),
    ]
    assert all(r.value == lines[r.record_offset] for r in routed)


def test_three_batches_first_arrival_and_earliest(spark):
    launches = logs.parse_startup_logs(cases.three_batch_records(spark))
    streamed = A.stream_first_launches(launches)
    assert seqs(streamed) == [0, 1, 3, 5, 7]
    earliest = L.first_launch_per_day(launches)
    assert seqs(earliest) == [0, 1, 4, 5, 7]
    for table in (streamed, earliest):
        assert L.dau_by_date(table, "2021-09-06").collect()[0].dau == 3
    assert dict(L.dau_by_hour(streamed, "2021-09-06").collect()) == {"00": 1, "10": 2}
    assert dict(L.dau_by_hour(earliest, "2021-09-06").collect()) == {"00": 1, "08": 1, "10": 1}
    assert L.new_device_count(launches, "2021-09-06").collect()[0].new_mid == 2
    assert L.new_device_count(launches, "2021-09-06", include_later=True).collect()[0].new_mid == 3
    stages = sorted((r.parsed, r.after_batch, r.after_seen) for r in A.dedup_stage_counts(launches).collect())
    assert stages == sorted([(4, 3, 3), (3, 2, 1), (2, 2, 1)])
    by_day = R.dau_today_vs_yesterday(streamed, "2021-09-06")
    doc = json.loads(R.day_pair_json(by_day, "perhour", "dau").collect()[0].json)
    assert doc == {"yesterday": {"23": 1}, "today": {"00": 1, "10": 2}}


def test_hours_json_empty_day(spark):
    launches = logs.parse_startup_logs(cases.three_batch_records(spark))
    first = L.first_launch_per_day(launches)
    row = R.hours_json(L.dau_by_hour(first, "2030-01-01"), "2030-01-01").collect()[0]
    assert json.loads(row.hours) == {}
    doc = json.loads(R.day_pair_json(R.dau_today_vs_yesterday(first, "2030-01-01"), "perhour", "dau").collect()[0].json)
    assert doc == {"yesterday": {}, "today": {}}


def test_change_feed(spark):
    entries = cases.change_entries(spark)
    kept = sorted((r.binlog_offset, r.row_count) for r in CH.filter_order_inserts(entries).collect())
    assert kept == [(2, 1), (3, 3)]
    msgs = sorted((r.binlog_offset, r.row_index, r.order_id) for r in CH.after_images_to_json(entries).collect())
    assert msgs == [(2, 0, "1"), (3, 0, "2"), (3, 1, "3"), (3, 2, "4")]
    last = sorted((r.binlog_offset, r.order_id) for r in CH.order_inserts_last_row_only(entries).collect())
    assert last == [(2, "1"), (3, "4")]
    value = [r.value for r in CH.after_images_to_json(entries).collect() if r.order_id == "3"][0]
    assert json.loads(value) == {"id": "3", "total_amount": "3.00"}


def test_orders_hourly_and_offsets(spark):
    recs = cases.order_records(spark)
    orders = O.parse_orders(recs)
    hourly = {(r.create_date, r.create_hour): r.gmv for r in O.hourly_gmv(orders).collect()}
    assert hourly == {("2021-09-05", "23"): Decimal("101.00"), ("2021-09-06", "00"): Decimal("0.30"),
                      ("2021-09-06", "09"): Decimal("100.50")}
    assert O.gmv_by_date(orders, "2021-09-06").collect()[0].gmv == Decimal("100.80")
    assert O.gmv_by_date(orders, "2021-09-08").collect()[0].gmv is None
    ranges = sorted((r.batch_start.second, r.topic_partition, r.from_offset, r.until_offset)
                    for r in OFF.offset_ranges(recs, "published_at").collect())
    assert [x[1:] for x in ranges] == [(0, 0, 2), (1, 0, 1), (0, 2, 3), (1, 1, 3)]


def test_order_rejects(spark):
    lines = [
        cases.order_payload("1", "2026-04-01 10:00:00", " 12.345 "),
        cases.order_payload("2", "2026-04-01T10:00:00", "1.00"),
        cases.order_payload("3", "2026-02-30 10:00:00", "1.00"),
        cases.order_payload("4", "2026-04-01 24:00:00", "1.00"),
        cases.order_payload("5", "2026-04-01 10:00:00", "1,00"),
        cases.order_payload("6", "2026-04-01 10:00:00", ""),
        '{"id":"7",',
        cases.order_payload("8", " 2026-04-01 10:00:00", "1.00"),
    ]
    rows = [(0, i, cases.BASE, p) for i, p in enumerate(lines)]
    recs = spark.createDataFrame(rows, "topic_partition int, record_offset bigint, published_at timestamp, payload string")
    reasons = {r.record_offset: r.reason for r in O.order_rejects(recs).collect()}
    assert reasons == {1: "bad_create_time", 2: "bad_create_time", 3: "bad_create_time", 4: "bad_amount",
                       5: "bad_amount", 6: "bad_json", 7: "bad_create_time"}
    assert O.parse_orders(recs).collect()[0].total_amount == Decimal("12.35")


def test_daily_totals_labels_and_empty_day(spark):
    launches = logs.parse_startup_logs(cases.three_batch_records(spark))
    orders = O.parse_orders(cases.order_records(spark))
    rows = R.daily_totals(launches, orders, "2021-09-06").orderBy("seq").collect()
    assert [(r.id, r.value) for r in rows] == [("dau", 3), ("new_mid", 2), ("order_amount", Decimal("100.80"))]
    assert rows[0].name == "当日日活数"
    empty = R.daily_totals(launches, orders, "2030-01-01").orderBy("seq").collect()
    assert [r.value for r in empty] == [0, 0, None]
    assert R.daily_totals(launches, orders, "2021-09-06", report_ids=("gmv",)).count() == 0


def test_lateness_bound_drops_orders_of_closed_hours(spark):
    batches = [
        (0, 0, 0, "1", "2021-09-06 10:30:00", "1.00"),
        (1, 0, 1, "2", "2021-09-06 07:10:00", "2.00"),  # hour ends 08:00 > 10:30 - 3h: kept
        (2, 0, 2, "3", "2021-09-06 06:59:59", "4.00"),  # hour ends 07:00 <= 07:30: dropped
    ]
    orders = O.parse_orders(cases.order_records(spark, batches))
    got = {r.create_hour: r.gmv for r in O.hourly_gmv_with_lateness(orders, 3 * 3_600_000_000).collect()}
    assert got == {"10": Decimal("1.00"), "07": Decimal("2.00")}
    everything = {r.create_hour for r in O.hourly_gmv_with_lateness(orders, 10**15).collect()}
    assert everything == {"10", "07", "06"}
    dropped = [(r.batch_start.second, r.dropped_orders) for r in O.late_orders_per_batch(orders, 3 * 3_600_000_000).collect()]
    assert dropped == [(20, 1)]


def test_reports_survive_far_off_event_times(spark):
    # Made-up launches in milliseconds, microseconds and nanoseconds, and at both ends of the range.
    times = [1709305199000, 1709305199000000, 1709305199000000000, 2**63 - 1, -(2**63)]
    lines = [cases.startup_line(f"m{k}", ts) for k, ts in enumerate(times)]
    launches = logs.parse_startup_logs(cases.records(spark, lines))
    orders = spark.createDataFrame([], "create_date string, create_hour string, total_amount decimal(18,2)")
    totals = {r.id: r.value for r in R.daily_totals(launches, orders, "2024-03-01").collect()}
    assert totals["dau"] == totals["new_mid"] == L.new_device_count(launches, "2024-03-01").first().new_mid == 1
    assert L.device_first_seen(launches).count() == 5
    assert L.launch_lateness_profile(launches).groupBy().sum("launches").first()[0] == 5
    L.device_retention(launches).collect()
