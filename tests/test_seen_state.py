"""The replayed admissions state against a direct, one-batch-at-a-time simulation.

Inputs are small random launches built here (devices, dates and arrival times are
made up for the test), spread over several days so that date sets expire.
"""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import types as T

from shoppulse.operators import admissions as A

WIDTH_US = 10_000_000
TTL_US = 24 * 3600 * 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

LAUNCH_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ar", T.StringType()),
        T.StructField("ba", T.StringType()),
        T.StructField("ch", T.StringType()),
        T.StructField("is_new", T.IntegerType()),
        T.StructField("md", T.StringType()),
        T.StructField("mid", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("vc", T.StringType()),
        T.StructField("entry", T.StringType()),
        T.StructField("loading_time", T.IntegerType()),
        T.StructField("open_ad_id", T.IntegerType()),
        T.StructField("open_ad_ms", T.IntegerType()),
        T.StructField("open_ad_skip_ms", T.IntegerType()),
        T.StructField("log_date", T.StringType()),
        T.StructField("log_hour", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)


def _us(d):
    return int((d - EPOCH).total_seconds() * 1_000_000)


def make_launches(seed, n=80):
    rng = random.Random(seed)
    base = datetime(2026, 4, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        # Arrivals cluster into bursts a few hours to two days apart.
        burst = rng.choice([0, 3, 20, 26, 50, 52, 80])
        received = base + timedelta(hours=burst, seconds=rng.choice([0, 5, 12, 30, 600]) + rng.random())
        rows.append(
            (
                rng.randint(0, 2), i, received, "ar", "ba", "ch", 0, "md",
                rng.choice(["m1", "m2", "m3", "m4", " m1", "M1"]), "os", 0, "vc", "icon", 0, 0, 0, 0,
                rng.choice(["2026-04-01", "2026-04-02", "2026-04-03"]), "00",
                rng.randint(1_775_000_000_000, 1_775_000_100_000),
            )
        )
    return rows


def make_earlier(seed, n=12):
    rng = random.Random(seed + 1000)
    base = datetime(2026, 3, 31, tzinfo=timezone.utc)
    out = []
    for _ in range(n):
        at = base + timedelta(hours=rng.choice([0, 10, 30, 60]), seconds=rng.random() * 100 + 0.5)
        out.append((rng.choice(["2026-04-01", "2026-04-02"]), rng.choice(["m1", "m2", "m5"]), at))
    return out


def simulate(rows, earlier):
    """Process arrival intervals in order, exactly as the stream defines them."""
    by_batch = {}
    for r in rows:
        by_batch.setdefault(_us(r[2]) // WIDTH_US, []).append(r)
    given = sorted((_us(at), d, m) for d, m, at in earlier)
    sets, last = {}, {}

    def admit(date, mid, t):
        if date not in last or t - last[date] > TTL_US:
            sets[date] = set()
        sets[date].add(mid)
        last[date] = t

    admissions, kept = [], {}
    gi = 0
    for b in sorted(by_batch):
        t = b * WIDTH_US
        while gi < len(given) and given[gi][0] <= t:
            a, d, m = given[gi]
            admit(d, m, a)
            gi += 1
        reduced = {}
        for r in by_batch[b]:
            key = (r[17], r[8])
            order = (r[19], _us(r[2]), r[0], r[1])
            if key not in reduced or order < reduced[key][0]:
                reduced[key] = (order, r)
        fresh = []
        for (date, mid), (_, r) in reduced.items():
            live = date in last and t - last[date] <= TTL_US
            if not (live and mid in sets[date]):
                fresh.append((date, mid, r))
        for date, mid, r in fresh:
            admit(date, mid, t)
            admissions.append((date, mid, t))
            kept[(date, mid)] = r
    return sorted(admissions), kept


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
@pytest.mark.parametrize("with_earlier", [False, True])
def test_replay_matches_simulation(spark, seed, with_earlier):
    rows = make_launches(seed)
    earlier = make_earlier(seed) if with_earlier else []
    launches = spark.createDataFrame(rows, LAUNCH_SCHEMA)
    earlier_df = (
        spark.createDataFrame(earlier, "log_date string, mid string, admitted_at timestamp") if with_earlier else None
    )
    expected_adm, expected_kept = simulate(rows, earlier)

    got_adm = sorted(
        (r.log_date, r.mid, _us(r.admitted_at.replace(tzinfo=timezone.utc)))
        for r in A.seen_devices_with_expiry(launches, earlier_df).collect()
    )
    assert got_adm == expected_adm

    table = A.stream_first_launches(launches, earlier_df).collect()
    got_kept = {(r.log_date, r.mid): (r.topic_partition, r.record_offset) for r in table}
    assert got_kept == {k: (v[0], v[1]) for k, v in expected_kept.items()}


def test_stage_counts_are_ordered(spark):
    launches = spark.createDataFrame(make_launches(7, 120), LAUNCH_SCHEMA)
    for r in A.dedup_stage_counts(launches).collect():
        assert r.parsed >= r.after_batch >= r.after_seen >= 0


def test_stream_over_micro_batches_matches_simulation(spark, scratch):
    import os

    from shoppulse.schemas import APP_LOG_RECORDS
    from shoppulse.streaming import first_launches as SFL
    from tests.cases import startup_line

    rows = make_launches(11, 120)
    rows = [r for r in rows if r[17] == "2026-04-02"]
    # Raw records whose event time falls on the launch's date (UTC+8 noon of that date).
    noon = {"2026-04-02": 1_775_102_400_000}
    raw = [(r[0], r[1], r[2], startup_line(r[8], noon[r[17]] + r[1])) for r in rows]
    expected_adm, expected_kept = simulate(
        [r[:19] + (noon[r[17]] + r[1],) for r in rows], []
    )
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "job")
    bounds = [datetime(2026, 4, 1, tzinfo=timezone.utc) + timedelta(hours=h) for h in (0, 10, 30, 60, 200)]
    for lo, hi in zip(bounds, bounds[1:]):
        part = [x for x in raw if lo <= x[2] < hi]
        if part:
            spark.createDataFrame(part, APP_LOG_RECORDS).coalesce(1).write.mode("append").parquet(src)
            store = SFL.run_first_launch_stream(spark.readStream.schema(APP_LOG_RECORDS).parquet(src), root)
    got_adm = sorted(
        (r.log_date, r.mid, _us(r.admitted_at.replace(tzinfo=timezone.utc))) for r in store.admission_rows(spark).collect()
    )
    assert got_adm == expected_adm
    # Folding the admissions keeps only live sessions; a later batch still decides the same way.
    store.fold_admissions(spark, 10**12)
    live = {(r.log_date, r.mid) for r in store.admission_rows(spark).collect()}
    assert live <= {(d, m) for d, m, _ in expected_adm}
    got_kept = {(r.log_date, r.mid): r.record_offset for r in store.first_launch_table(spark).collect()}
    assert got_kept == {k: v[1] for k, v in expected_kept.items()}


def test_expired_dates_keep_their_last_session(spark):
    rows = [("old", "a", 0), ("old", "b", 30), ("old", "c", 54), ("live", "a", 20), ("live", "b", 76), ("live", "b", 100), ("live", "c", 200)]
    made = spark.createDataFrame([(date, mid, EPOCH + timedelta(hours=hours)) for date, mid, hours in rows], "log_date string, mid string, admitted_at timestamp")

    def kept(hours, seconds=0):
        at = EPOCH + timedelta(hours=hours, seconds=seconds)
        state = {(r.log_date, r.devices) for r in A.live_dates(made, at).collect()}
        return state, sorted((r.log_date, r.mid) for r in A.folded_admissions(made, at).collect())

    assert kept(78) == ({("old", 2), ("live", 1)}, [("live", "a"), ("live", "b"), ("old", "a"), ("old", "b"), ("old", "c")])
    assert kept(78, 1) == ({("live", 1)}, [("live", "a"), ("live", "b"), ("old", "b"), ("old", "c")])
    assert kept(124, 1) == (set(), [("live", "b"), ("live", "b"), ("old", "b"), ("old", "c")])
