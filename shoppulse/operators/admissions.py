"""First-launch deduplication across micro-batches with a per-date set of seen devices.

The first-launch stream cuts arrivals into epoch-aligned intervals (micro-batches).
In each batch a device-day keeps its first launch; it is then admitted unless the
device is already in its date's live set. A date's set is one session of
admissions: it lives while admissions (of any device) follow each other within the
time-to-live, and a longer silence empties it.

The seen test for a launch at batch time ``t`` needs two facts:

* the device's previous appearance for that date (an earlier batch or an earlier
  admission), computed in parallel with a window per (date, device); and
* the start of the date's session in force at ``t``, which depends on all devices
  of the date and is found by one ordered fold (a SQL ``aggregate``) over a per-date
  summary with one row per batch interval -- bounded by the time span, not by the
  data volume.

A launch is admitted exactly when it has no previous appearance or that
appearance is older than the session start. The same rules drive the streaming job
in :mod:`shoppulse.streaming.first_launches`; this module replays them over a whole
table at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.config import BATCH_SECONDS, SEEN_SET_TTL_HOURS
from shoppulse.functions.time import batch_id, batch_id_start
from shoppulse.operators.launches import first_launch_order, keep_first
from shoppulse.schemas import FIRST_LAUNCH_COLUMNS

_US = 1_000_000
_PAIR = ["log_date", "mid"]


def _ttl_us(ttl_hours: float | None) -> int:
    """Time-to-live in microseconds; ``None`` means a date's set never expires."""
    if ttl_hours is None:
        return 2**62
    return int(ttl_hours * 3600 * _US)


def batched_first_launches(launches: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """One row per (log_date, mid, batch_id): the pair's first launch within the batch."""
    with_batch = launches.withColumn("batch_id", batch_id(F.col("received_at"), seconds))
    return keep_first(with_batch, _PAIR + ["batch_id"], first_launch_order())


def _session_starts(summary: DataFrame, ttl_us: int) -> DataFrame:
    """Per date, the sorted start times of its sessions, from one ordered fold.

    ``summary`` has one row per (log_date, interval): launch batches (kind 0, with
    ``has_new`` and ``min_prev``) and intervals of saved admissions (kind -1, from
    ``time`` to ``last_in``). The fold carries (start, last admission, starts) and
    appends only when a session begins, so it is linear in the date's intervals,
    whose number is bounded by the time span, not by the data volume.
    """
    entries = F.array_sort(
        F.collect_list(F.struct("time", "kind", "has_new", "min_prev", "last_in"))
    )
    ttl = F.lit(ttl_us)
    init = F.struct(
        F.lit(None).cast("bigint").alias("start"),
        F.lit(None).cast("bigint").alias("last"),
        F.array().cast("array<bigint>").alias("starts"),
    )

    def step(acc, x):
        expired = acc["last"].isNull() | (x["time"] - acc["last"] > ttl)
        given = x["kind"] != 0
        admits = expired | x["has_new"] | (x["min_prev"] < acc["start"])
        start = F.when(expired, x["time"]).otherwise(acc["start"])
        last = (
            F.when(given & acc["last"].isNull(), x["last_in"])
            .when(given, F.greatest(acc["last"], x["last_in"]))
            .when(admits, x["time"])
            .otherwise(acc["last"])
        )
        starts = F.when(expired, F.concat(acc["starts"], F.array(x["time"]))).otherwise(acc["starts"])
        return F.struct(start.alias("start"), last.alias("last"), starts.alias("starts"))

    folded = summary.groupBy("log_date").agg(entries.alias("entries"))
    return folded.select("log_date", F.aggregate("entries", init, step)["starts"].alias("starts"))


def replay_admissions(
    reduced: DataFrame,
    earlier: DataFrame | None = None,
    ttl_hours: float = SEEN_SET_TTL_HOURS,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Mark which per-batch first launches are admitted.

    ``reduced`` is :func:`batched_first_launches` output; ``earlier`` optional saved
    admissions (log_date, mid, admitted_at). Returns ``reduced``'s rows with
    ``batch_start`` and boolean ``admitted``. A saved admission at exactly a batch's
    time counts as made before that batch, so a stream whose micro-batches split
    one interval still treats the earlier part as state.

    Only admissions matter as state: a device seen (not admitted) at a batch was
    already admitted in that batch's session, so its admission time places it in
    the same session.
    """
    ttl_us = _ttl_us(ttl_hours)
    width = seconds * _US
    launches = reduced.withColumn("time", F.col("batch_id") * F.lit(width)).withColumn("kind", F.lit(0))
    events = launches
    if earlier is not None:
        given = earlier.select(
            *_PAIR, F.unix_micros("admitted_at").alias("time"), F.lit(-1).alias("kind")
        )
        events = launches.unionByName(given, allowMissingColumns=True)
    # Previous appearance of the same device for the same date, strictly before this event.
    w = Window.partitionBy(*_PAIR).orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("prev", F.max("time").over(w))
    marked = events.where(F.col("kind") == 0)

    per_batch = marked.groupBy("log_date", "time").agg(
        (F.count_if(F.col("prev").isNull()) > 0).alias("has_new"),
        F.min("prev").alias("min_prev"),
    ).select("log_date", "time", F.lit(0).alias("kind"), "has_new", "min_prev", F.lit(None).cast("bigint").alias("last_in"))
    summary = per_batch
    if earlier is not None:
        us = F.unix_micros("admitted_at")
        given_intervals = earlier.groupBy("log_date", ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("bigint").alias("k")).agg(
            F.min(us).alias("time"), F.max(us).alias("last_in")
        ).select(
            "log_date", "time", F.lit(-1).alias("kind"), F.lit(False).alias("has_new"),
            F.lit(None).cast("bigint").alias("min_prev"), "last_in",
        )
        summary = per_batch.unionByName(given_intervals)

    # Resolve the session in force for each (date, interval) on the small summary,
    # then join launches on (date, interval): a key spread as widely as arrivals,
    # where a join on the date alone would gather a whole date in one task.
    starts = _session_starts(summary, ttl_us)
    per_interval = per_batch.select("log_date", "time").join(starts, "log_date").select(
        "log_date", "time", F.array_max(F.filter("starts", lambda t: t <= F.col("time"))).alias("session_start")
    )
    joined = marked.join(per_interval, ["log_date", "time"])
    admitted = F.col("prev").isNull() | (F.col("prev") < F.col("session_start"))
    return joined.select(
        *reduced.columns,
        batch_id_start(F.col("batch_id"), seconds).alias("batch_start"),
        admitted.alias("admitted"),
    )


def live_admissions(
    admissions: DataFrame, ttl_hours: float = SEEN_SET_TTL_HOURS, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Only the admissions of each date's latest session.

    Older sessions can no longer make a device seen: a device admitted only there
    has its last appearance before the latest session's start, exactly as if it had
    never been admitted. Session starts are found on a per-date summary with one row
    per arrival interval (its first and last admission), so no date's admissions are
    gathered in one task; the result joins back on the date.
    """
    ttl_us = _ttl_us(ttl_hours)
    width = seconds * _US
    us = F.unix_micros("admitted_at")
    summary = admissions.groupBy("log_date", ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("bigint").alias("k")).agg(
        F.min(us).alias("first_us"), F.max(us).alias("last_us")
    )
    w = Window.partitionBy("log_date").orderBy("k")
    gaps = summary.withColumn("prev_last", F.lag("last_us").over(w)).where(
        F.col("prev_last").isNull() | (F.col("first_us") - F.col("prev_last") > F.lit(ttl_us))
    )
    starts = gaps.groupBy("log_date").agg(F.max("first_us").alias("_session_start"))
    joined = admissions.join(starts, "log_date")
    return joined.where(F.unix_micros("admitted_at") >= F.col("_session_start")).drop("_session_start")


def seen_devices_with_expiry(
    launches: DataFrame, earlier: DataFrame | None = None, ttl_hours: float = SEEN_SET_TTL_HOURS,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Admissions made by replaying ``launches`` in batches: (log_date, mid, admitted_at)."""
    replayed = replay_admissions(batched_first_launches(launches, seconds), earlier, ttl_hours, seconds)
    return replayed.where("admitted").select(*_PAIR, F.col("batch_start").alias("admitted_at"))


def stream_first_launch_outputs(
    launches: DataFrame, earlier: DataFrame | None = None, ttl_hours: float = SEEN_SET_TTL_HOURS,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """The rows the first-launch stream upserts, one per admitted pair and batch.

    Columns are those of the first-launch table plus ``batch_id`` and ``batch_start``.
    """
    replayed = replay_admissions(batched_first_launches(launches, seconds), earlier, ttl_hours, seconds)
    return replayed.where("admitted").select(*FIRST_LAUNCH_COLUMNS, "batch_id", "batch_start")


def latest_per_pair(batch_rows: DataFrame) -> DataFrame:
    """Fold per-batch upserts: per (log_date, mid), the row of the latest batch."""
    folded = keep_first(batch_rows, _PAIR, [F.col("batch_id").desc()])
    return folded.select(*FIRST_LAUNCH_COLUMNS)


def stream_first_launches(
    launches: DataFrame, earlier: DataFrame | None = None, ttl_hours: float = SEEN_SET_TTL_HOURS,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Final first-launch table of the stream: per pair, the row of its last admission."""
    return latest_per_pair(stream_first_launch_outputs(launches, earlier, ttl_hours, seconds))


def upsert_first_launches(launches: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Table after upserting every batch's per-pair first launch with no seen filter.

    One row per pair: the reduced row of the latest batch holding the pair. A single
    window sorted by (batch desc, first-launch order) picks it in one shuffle.
    """
    with_batch = launches.withColumn("batch_id", batch_id(F.col("received_at"), seconds))
    order = [F.col("batch_id").desc()] + first_launch_order()
    return keep_first(with_batch, _PAIR, order).select(*FIRST_LAUNCH_COLUMNS)


def dedup_stage_counts(launches: DataFrame, seconds: int = BATCH_SECONDS, ttl_hours: float = SEEN_SET_TTL_HOURS) -> DataFrame:
    """Per batch with launches: parsed, after in-batch and after cross-batch de-duplication."""
    parsed = launches.groupBy(batch_id(F.col("received_at"), seconds).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("parsed")
    )
    replayed = replay_admissions(batched_first_launches(launches, seconds), None, ttl_hours, seconds)
    stages = replayed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("after_batch"), F.count_if("admitted").alias("after_seen")
    )
    return parsed.join(stages, "batch_id").select(
        batch_id_start(F.col("batch_id"), seconds).alias("batch_start"), "parsed", "after_batch", "after_seen"
    )


def drop_seen_devices(first_launches: DataFrame, admissions: DataFrame) -> DataFrame:
    """First-launch rows whose (log_date, mid) has no saved admission."""
    seen = admissions.select(*_PAIR)
    kept = first_launches.join(seen, _PAIR, "left_anti")
    return kept.select("log_date", "mid", "ts", "topic_partition", "record_offset")


def first_launch_policy_diff(streamed: DataFrame, earliest: DataFrame) -> DataFrame:
    """Pairs in both tables whose kept launch differs between the stream and the earliest rule."""
    s = streamed.select(
        *_PAIR,
        F.col("topic_partition").alias("kept_partition"),
        F.col("record_offset").alias("kept_offset"),
        F.col("ts").alias("kept_ts"),
    )
    e = earliest.select(
        *_PAIR,
        F.col("topic_partition").alias("earliest_partition"),
        F.col("record_offset").alias("earliest_offset"),
        F.col("ts").alias("earliest_ts"),
    )
    j = s.join(e, _PAIR)
    return j.where(
        (F.col("kept_partition") != F.col("earliest_partition")) | (F.col("kept_offset") != F.col("earliest_offset"))
    )


def _expired(last: Column, at: datetime, ttl_hours: float) -> Column:
    return F.unix_micros(F.lit(at)) - F.unix_micros(last) > F.lit(_ttl_us(ttl_hours))


def live_dates(admissions: DataFrame, at: datetime, ttl_hours: float = SEEN_SET_TTL_HOURS) -> DataFrame:
    """The seen sets in force at an instant: start and last admission of each date's session, and its devices."""
    before = admissions.where(F.col("admitted_at") < F.lit(at))
    sessions = live_admissions(before, ttl_hours).groupBy("log_date").agg(
        F.min("admitted_at").alias("session_start"), F.max("admitted_at").alias("last_admission"), F.count_distinct("mid").alias("devices")
    )
    return sessions.where(~_expired(F.col("last_admission"), at, ttl_hours))


def folded_admissions(admissions: DataFrame, at: datetime, ttl_hours: float = SEEN_SET_TTL_HOURS) -> DataFrame:
    """Admissions before an instant, of which expired dates keep only their last session.

    Nothing that is left out can make a device seen again, so a stream may go on from the result.
    """
    before = admissions.where(F.col("admitted_at") < F.lit(at)).select("log_date", "mid", "admitted_at")
    ended = before.groupBy("log_date").agg(F.max("admitted_at").alias("_last")).where(_expired(F.col("_last"), at, ttl_hours)).select("log_date")
    live = before.join(ended, "log_date", "left_anti")
    return live.unionByName(live_admissions(before.join(ended, "log_date", "left_semi"), ttl_hours))
