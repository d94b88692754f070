"""App-log records: JSON classification, routing to log topics and startup parsing.

Each line is parsed once into a VARIANT (``doc``); routing, rejects and launches all
read from that one parse. Copies of a record (same topic_partition and
record_offset) are identical rows, so the functions here work per row and leave
de-duplication to the caller where a count depends on it.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.config import LOCAL_UTC_OFFSET_HOURS, LOG_TOPICS
from shoppulse.functions import json as J
from shoppulse.functions.time import (
    epoch_ms_local_date,
    epoch_ms_local_hour,
    timestamp_local_date,
    timestamp_local_hour,
)
from shoppulse.schemas import LAUNCH_COLUMNS
from shoppulse.sources.tables import RECORD_KEYS, distinct_records

_KEYS = RECORD_KEYS["app_log_records"]


def with_document(records: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``doc`` (the parsed line) and ``kind`` ('object', 'empty', 'not_object', 'bad_json')."""
    parsed = J.with_parsed(records, text_col)
    return parsed.withColumn("kind", J.document_kind(F.col(text_col), F.col("doc")))


def read_app_logs(records: DataFrame) -> DataFrame:
    """Records whose line is a JSON object, as (topic_partition, record_offset, received_at, value)."""
    docs = with_document(distinct_records(records, _KEYS))
    return docs.where(F.col("kind") == "object").select(
        *_KEYS, "received_at", F.col("line").alias("value")
    )


def app_log_rejects(records: DataFrame) -> DataFrame:
    """Records whose line is not a JSON object, with reason 'empty', 'not_object' or 'bad_json'."""
    rejects = with_document(records).where(F.col("kind") != "object").select(
        *_KEYS, "received_at", "line", F.col("kind").alias("reason")
    )
    return distinct_records(rejects, _KEYS)


def topics_of(doc, sections=LOG_TOPICS):
    """Array of the log topics whose top-level section is present and not JSON null."""
    return F.array_compact(
        F.array(*[F.when(J.present(doc, f"$.{key}"), F.lit(topic)) for key, topic in sections])
    )


def route_logs(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Fan each JSON-object line out to every log topic whose section it carries.

    One row per (topic, record); ``value`` is the line exactly as received. With
    ``deduplicate`` copies of a record give one set of rows.
    """
    base = distinct_records(records, _KEYS) if deduplicate else records
    docs = with_document(base).where(F.col("kind") == "object")
    extra = [c for c in ("received_at",) if c in records.columns]
    return docs.select(
        F.explode(topics_of(F.col("doc"))).alias("topic"), *_KEYS, *extra,
        F.col("line").alias("value"),
    )


def startup_candidates(records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Every startup record (a JSON object whose ``start`` is present and not null), parsed.

    Columns are those of a launch plus ``line`` and ``reason``: NULL for a valid
    launch, else the first failing check ('no_common', 'no_mid', 'bad_ts',
    'bad_number'). Runs per row without shuffling; copies stay copies.
    """
    docs = with_document(records)
    doc = F.col("doc")
    startup = docs.where((F.col("kind") == "object") & J.present(doc, "$.start"))

    start_ints = ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")
    paths = {"ts": "$.ts", "mid": "$.common.mid", "uid": "$.common.uid", "is_new": "$.common.is_new"}
    paths |= {name: f"$.start.{name}" for name in start_ints}
    startup = J.with_values(startup, {name: J.typed_text(doc, path) for name, path in paths.items()}, "_given")
    given = {name: F.col(f"_given.{name}") for name in paths}
    numbers = {name: J.optional_integer(given[name], "int") for name in ("is_new", *start_ints)}
    numbers["uid"] = J.optional_integer(given["uid"], "bigint")
    startup = J.with_values(startup, {"ts": J.integer_of(given["ts"]), **numbers}, "_number")
    number = {name: F.col(f"_number.{name}") for name in ("ts", *numbers)}
    ts, mid = number["ts"], given["mid"]["text"]
    mid_ok = (given["mid"]["kind"] == "STRING") & (mid != "")

    reason = (
        F.when(~J.is_object(doc, "$.common"), F.lit("no_common"))
        .when(~F.coalesce(mid_ok, F.lit(False)), F.lit("no_mid"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .when(functools.reduce(Column.__or__, [number[name].isNull() for name in numbers]), F.lit("bad_number"))
    )
    return startup.select(
        *_KEYS,
        *[c for c in ("received_at",) if c in records.columns],
        "line",
        reason.alias("reason"),
        J.text(doc, "$.common.ar").alias("ar"),
        J.text(doc, "$.common.ba").alias("ba"),
        J.text(doc, "$.common.ch").alias("ch"),
        number["is_new"].alias("is_new"),
        J.text(doc, "$.common.md").alias("md"),
        mid.alias("mid"),
        J.text(doc, "$.common.os").alias("os"),
        number["uid"].alias("uid"),
        J.text(doc, "$.common.vc").alias("vc"),
        J.text(doc, "$.start.entry").alias("entry"),
        *[number[n].alias(n) for n in start_ints],
        epoch_ms_local_date(ts, offset_hours).alias("log_date"),
        epoch_ms_local_hour(ts, offset_hours).alias("log_hour"),
        ts.alias("ts"),
    )


def launches_with_copies(records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Valid launches without removing copies of a record.

    For results that copies cannot change (minimums, distinct devices) this skips
    the de-duplication shuffle.
    """
    cand = startup_candidates(records, offset_hours)
    return cand.where(F.col("reason").isNull()).select(*LAUNCH_COLUMNS)


def parse_startup_logs(
    records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS, strict: bool = False
) -> DataFrame:
    """Valid launches, one per record, with local date and hour of ``ts``.

    Parsing runs before de-duplication so the shuffle carries the small parsed rows,
    not the raw lines. With ``strict`` an invalid startup record raises instead of
    being set aside (this runs one check over the input first).
    """
    if strict:
        raise_on_rejects(startup_log_rejects(records, offset_hours), "startup record")
    return distinct_records(launches_with_copies(records, offset_hours), _KEYS)


def raise_on_rejects(rejects: DataFrame, what: str) -> None:
    """Raise ValueError naming one rejected record and its reason, if there is any."""
    first = rejects.select("topic_partition", "record_offset", "reason").limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"invalid {what} at partition {r.topic_partition} offset {r.record_offset}: {r.reason}")


def startup_log_rejects(records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Startup records that are not valid launches, with the first failing check."""
    cand = startup_candidates(records, offset_hours)
    bad = cand.where(F.col("reason").isNotNull()).select(*_KEYS, "line", "reason")
    return distinct_records(bad, _KEYS)


def epoch_date_hour(records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Local date and hour of every JSON-object line's integer (or quoted integer) ``ts``."""
    docs = with_document(records).where(F.col("kind") == "object")
    ts = J.integer_value(F.col("doc"), "$.ts", "bigint")
    out = docs.select(*_KEYS, ts.alias("ts")).where(F.col("ts").isNotNull())
    out = out.select(
        *_KEYS, "ts",
        epoch_ms_local_date(F.col("ts"), offset_hours).alias("log_date"),
        epoch_ms_local_hour(F.col("ts"), offset_hours).alias("log_hour"),
    )
    return distinct_records(out, _KEYS)


def topic_volume_by_hour(records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Routed rows per (local arrival date, arrival hour, topic)."""
    routed = distinct_records(route_logs(records, deduplicate=False).drop("value"), _KEYS)
    return (
        routed.groupBy(
            timestamp_local_date(F.col("received_at"), offset_hours).alias("arrival_date"),
            timestamp_local_hour(F.col("received_at"), offset_hours).alias("arrival_hour"),
            "topic",
        )
        .agg(F.count(F.lit(1)).alias("records"))
    )


def reject_counts(records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Rejected app-log records per (source, local arrival date, reason).

    Two sources: 'app_log' (lines that are not JSON objects) and 'startup_log'
    (startup records that are not valid launches).
    """
    bad_lines = with_document(records).where(F.col("kind") != "object")
    lines = distinct_records(bad_lines.select(*_KEYS, "received_at", F.col("kind").alias("reason")), _KEYS).select(
        F.lit("app_log").alias("source"), "received_at", "reason"
    )
    cand = startup_candidates(records, offset_hours).where(F.col("reason").isNotNull())
    startup = distinct_records(cand.select(*_KEYS, "received_at", "reason"), _KEYS).select(
        F.lit("startup_log").alias("source"), "received_at", "reason"
    )
    both = lines.unionByName(startup)
    return both.groupBy(
        "source", timestamp_local_date(F.col("received_at"), offset_hours).alias("arrival_date"), "reason"
    ).agg(F.count(F.lit(1)).alias("records"))
