"""Small hand-built inputs shared by the tests.

Every record here is made up for the tests: device ids, times, amounts and names
are invented values shaped like the real topics.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from shoppulse.schemas import APP_LOG_RECORDS, DB_CHANGE_ENTRIES, ORDER_TOPIC_RECORDS

BASE = datetime(2021, 9, 6, 12, 0, 0, tzinfo=timezone.utc)


def startup_line(mid, ts, **extra):
    doc = {
        "common": {"ar": "900100", "ba": "Tinbox", "ch": "corner shop", "is_new": "1", "md": "Tinbox Two",
                   "mid": mid, "os": "TinOS 4", "uid": "31", "vc": "v7.0.5"},
        "start": {"entry": "widget", "loading_time": 820, "open_ad_id": 3, "open_ad_ms": 1500,
                  "open_ad_skip_ms": 600},
        "ts": ts,
    }
    doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


# Launches over three micro-batches: (batch, seq, mid, ts).
THREE_BATCHES = [
    (0, 0, "a", 1630857599999),  # 2021-09-05 23:59:59.999 local
    (0, 1, "a", 1630857600000),  # 2021-09-06 00:00 local
    (0, 2, "b", 1630897200000),  # 11:00
    (0, 3, "b", 1630893600000),  # 10:00, out of order within the batch
    (1, 4, "b", 1630886400000),  # 08:00, an earlier launch arriving late
    (1, 5, "c", 1630893600000),  # 10:00
    (1, 6, "c", 1630893600000),  # tie with 5
    (2, 7, "d", 1630976400000),  # 2021-09-07 09:00, first seen after the query date
    (2, 8, "a", 1630897200000),  # repeat of a
]


def received(batch, seq):
    return BASE + timedelta(seconds=10 * batch, milliseconds=100 * seq)


def three_batch_records(spark):
    rows = [(0, seq, received(b, seq), startup_line(mid, ts)) for b, seq, mid, ts in THREE_BATCHES]
    return spark.createDataFrame(rows, APP_LOG_RECORDS)


def records(spark, lines, start=BASE):
    rows = [(0, i, start + timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, APP_LOG_RECORDS)


def order_payload(oid, create_time, amount, **extra):
    doc = {"id": oid, "consignee": "张三", "total_amount": amount, "order_status": "1001", "user_id": "1",
           "create_time": create_time, "province_id": "1"}
    doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


# Orders in two micro-batches: (batch, partition, offset, id, create_time, amount).
ORDER_BATCHES = [
    (0, 0, 0, "1", "2021-09-05 23:59:59", "100.00"),
    (0, 0, 1, "2", "2021-09-06 00:00:00", "0.10"),
    (0, 1, 0, "3", "2021-09-06 00:59:59", "0.20"),
    (1, 0, 2, "4", "2021-09-06 09:15:00", "50.25"),
    (1, 1, 1, "5", "2021-09-05 23:00:00", "1.00"),
    (1, 1, 2, "4", "2021-09-06 09:15:00", "50.25"),
]


def order_records(spark, batches=ORDER_BATCHES):
    rows = [(p, o, BASE + timedelta(seconds=10 * b, milliseconds=o), order_payload(i, ct, amt))
            for b, p, o, i, ct, amt in batches]
    return spark.createDataFrame(rows, ORDER_TOPIC_RECORDS)


def cols(pairs):
    return [{"name": k, "value": v, "is_null": False} for k, v in pairs]


def change_entries(spark):
    at = BASE
    rows = [
        ("f1", 1, at, "", "", "TRANSACTIONBEGIN", None, []),
        ("f1", 2, at, "shopdb", "order_info", "ROWDATA", "INSERT", [{"before": [], "after": cols([("id", "1"), ("total_amount", "1.00")])}]),
        ("f1", 3, at, "shopdb", "order_info", "ROWDATA", "INSERT", [
            {"before": [], "after": cols([("id", "2"), ("total_amount", "2.00")])},
            {"before": [], "after": cols([("id", "3"), ("total_amount", "3.00")])},
            {"before": [], "after": cols([("id", "4"), ("total_amount", "4.00")])},
        ]),
        ("f1", 4, at, "shopdb", "order_info", "ROWDATA", "UPDATE", [{"before": cols([("id", "1")]), "after": cols([("id", "1")])}]),
        ("f1", 5, at, "shopdb", "order_info", "ROWDATA", "DELETE", []),
        ("f1", 6, at, "shopdb", "user_info", "ROWDATA", "INSERT", [{"before": [], "after": cols([("id", "9")])}]),
        ("f1", 7, at, "shop_report", "order_info", "ROWDATA", "INSERT", [{"before": [], "after": cols([("id", "8")])}]),
        ("f1", 3, at, "shopdb", "order_info", "ROWDATA", "INSERT", [
            {"before": [], "after": cols([("id", "2"), ("total_amount", "2.00")])},
            {"before": [], "after": cols([("id", "3"), ("total_amount", "3.00")])},
            {"before": [], "after": cols([("id", "4"), ("total_amount", "4.00")])},
        ]),
    ]
    return spark.createDataFrame(rows, DB_CHANGE_ENTRIES)
