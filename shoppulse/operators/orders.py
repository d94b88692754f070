"""Order messages: parsing with rejects, creation date and hour, and order value.

Money stays DECIMAL from the message to the sum, so totals are exact and do not
depend on the order in which records are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.config import BATCH_SECONDS, LOCAL_UTC_OFFSET_HOURS
from shoppulse.functions import json as J
from shoppulse.functions.time import (
    batch_id,
    batch_id_start,
    lateness_bucket,
    timestamp_local_date,
    wall_time_epoch_us,
    wall_time_is_valid,
)
from shoppulse.schemas import ORDER_COLUMNS, ORDER_FIELDS
from shoppulse.sources.tables import RECORD_KEYS, distinct_records

_KEYS = RECORD_KEYS["order_topic_records"]

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"


def order_candidates(records: DataFrame) -> DataFrame:
    """Every order record parsed, with ``reason`` NULL for a valid order.

    Reasons, first failing check: 'bad_json', 'bad_create_time', 'bad_amount'.
    Runs per row; copies of a record stay copies.
    """
    parsed = J.with_parsed(records, "payload")
    parsed = parsed.withColumn("kind", J.document_kind(F.col("payload"), F.col("doc")))
    doc = F.col("doc")
    is_obj = F.col("kind") == "object"
    fields = {name: F.when(is_obj, J.text(doc, f"$.{name}")) for name in ORDER_FIELDS}
    checked = ("create_time", "total_amount")
    parsed = J.with_values(parsed, {name: fields[name] for name in checked}, "_given")
    fields |= {name: F.col(f"_given.{name}") for name in checked}
    create_time = fields["create_time"]
    amount_text = F.trim(fields["total_amount"])
    amount = F.when(amount_text.rlike(PLAIN_DECIMAL), amount_text.try_cast(AMOUNT_TYPE))
    time_ok = wall_time_is_valid(create_time)
    reason = (
        F.when(~is_obj, F.lit("bad_json"))
        .when(~time_ok, F.lit("bad_create_time"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    cols = [fields[n].alias(n) if n != "total_amount" else amount.alias(n) for n in ORDER_FIELDS]
    return parsed.select(
        *_KEYS,
        "published_at",
        "payload",
        reason.alias("reason"),
        *cols,
        F.when(time_ok, F.substring(create_time, 1, 10)).alias("create_date"),
        F.when(time_ok, F.substring(create_time, 12, 2)).alias("create_hour"),
    )


def orders_with_copies(records: DataFrame) -> DataFrame:
    """Valid orders without removing copies of a record."""
    cand = order_candidates(records)
    return cand.where(F.col("reason").isNull()).select(*ORDER_COLUMNS)


def parse_orders(records: DataFrame, strict: bool = False, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Valid orders, one per record, with the record's key and the given ``columns``.

    Copies are removed after parsing, and only these columns are shuffled for it. With ``strict`` an invalid order message raises instead of being set aside.
    """
    if strict:
        from shoppulse.operators.logs import raise_on_rejects

        raise_on_rejects(order_rejects(records), "order message")
    kept = _KEYS + [name for name in columns if name not in _KEYS]
    return distinct_records(orders_with_copies(records).select(*kept), _KEYS)


def order_rejects(records: DataFrame) -> DataFrame:
    """Records that are not valid orders, with the first failing check."""
    cand = order_candidates(records)
    bad = cand.where(F.col("reason").isNotNull()).select(*_KEYS, "payload", "reason")
    return distinct_records(bad, _KEYS)


def order_date_hour(records: DataFrame) -> DataFrame:
    """Creation date and hour of every JSON-object payload, NULL when create_time is not valid."""
    cand = order_candidates(records).where(F.col("reason").isNull() | (F.col("reason") != "bad_json"))
    out = cand.select(*_KEYS, "create_time", "create_date", "create_hour")
    return distinct_records(out, _KEYS)


def hourly_gmv(orders: DataFrame) -> DataFrame:
    """Exact order value per (create_date, create_hour)."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.sum("total_amount").cast(SUM_TYPE).alias("gmv")
    )


def gmv_by_date(orders: DataFrame, date: str) -> DataFrame:
    """One row (create_date, gmv) for ``date``; gmv NULL when the date has no orders."""
    day = orders.where(F.col("create_date") == F.lit(date))
    return day.agg(F.sum("total_amount").cast(SUM_TYPE).alias("gmv")).select(
        F.lit(date).alias("create_date"), "gmv"
    )


def gmv_by_hour(orders: DataFrame, date: str) -> DataFrame:
    """(perhour, gmv) for the orders created on ``date``."""
    day = orders.where(F.col("create_date") == F.lit(date))
    return day.groupBy(F.col("create_hour").alias("perhour")).agg(
        F.sum("total_amount").cast(SUM_TYPE).alias("gmv")
    )


def gmv_all_dates(orders: DataFrame) -> DataFrame:
    """(create_date, orders, gmv) for every creation date."""
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(SUM_TYPE).alias("gmv")
    )


def gmv_by_province(orders: DataFrame) -> DataFrame:
    """(create_date, province_id, orders, gmv); empty and NULL province are their own groups."""
    return orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(SUM_TYPE).alias("gmv")
    )


def repeated_order_inserts(orders: DataFrame) -> DataFrame:
    """Order ids carried by more than one record, with copies, counted value and first publication."""
    per_id = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("total_amount").cast(SUM_TYPE).alias("counted_amount"),
        F.min("published_at").alias("first_published_at"),
    )
    return per_id.where(F.col("copies") > 1)


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per creation date: order count and approximate p50, p90, p99 of total_amount."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "create_date",
        "orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def order_lateness_profile(orders: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Orders per (local publication date, delay bucket); delay = publication - creation."""
    delay_us = F.unix_micros("published_at") - wall_time_epoch_us(F.col("create_time"), offset_hours)
    return orders.groupBy(
        timestamp_local_date(F.col("published_at"), offset_hours).alias("pub_date"),
        lateness_bucket(delay_us).alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def event_time_us(orders: DataFrame) -> Column:
    """The order's creation wall time as epoch microseconds of the same wall clock in UTC."""
    return wall_time_epoch_us(F.col("create_time"), 0)


def watermarked_orders(
    orders: DataFrame, lateness_us: int, seconds: int = BATCH_SECONDS, earlier: DataFrame | None = None
) -> DataFrame:
    """Orders with their publication batch and the watermark in force before that batch.

    The watermark before batch b is the largest event time of the orders in earlier
    batches minus the lateness bound; NULL before anything was seen. ``earlier`` has the
    largest event time ``max_event_us`` by ``batch_id`` of orders read before, also those
    of the same batches. The running maximum is taken over one row per batch within each
    day, and over one row per day across days.
    """
    o = orders.withColumn("_b", batch_id(F.col("published_at"), seconds)).withColumn("_event_us", event_time_us(orders))
    seen = o.select("_b", F.col("_event_us").alias("_mx"))
    if earlier is not None:
        seen = seen.union(earlier.select("batch_id", "max_event_us"))
    per_batch = seen.groupBy("_b").agg(F.max("_mx").alias("_mx"))
    per_batch = per_batch.withColumn("_day", F.floor(F.col("_b") * F.lit(seconds) / F.lit(86_400)))
    within = Window.partitionBy("_day").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_batch.groupBy("_day").agg(F.max("_mx").alias("_day_mx")).select(
        "_day", F.max("_day_mx").over(across).alias("_before")
    )
    running = F.greatest(F.col("_within"), F.col("_before"))
    marks = per_batch.withColumn("_within", F.max("_mx").over(within)).join(days, "_day").select(
        "_b", (running - F.lit(lateness_us)).alias("_watermark")
    )
    return o.join(marks, "_b")


def _on_time(watermark_col: str = "_watermark") -> Column:
    hour_start = F.col("_event_us") - F.pmod(F.col("_event_us"), F.lit(3_600_000_000))
    return F.col(watermark_col).isNull() | (hour_start + F.lit(3_600_000_000) > F.col(watermark_col))


def hourly_gmv_with_lateness(orders: DataFrame, lateness_us: int, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Hourly order value counting only orders whose creation hour ends after the watermark."""
    marked = watermarked_orders(orders, lateness_us, seconds)
    return hourly_gmv(marked.where(_on_time()))


def late_orders_per_batch(orders: DataFrame, lateness_us: int, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per publication batch: orders dropped because their hour closed before the watermark."""
    marked = watermarked_orders(orders, lateness_us, seconds)
    return marked.where(~_on_time()).groupBy(batch_id_start(F.col("_b"), seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("dropped_orders")
    )


def order_reject_counts(records: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Rejected order records per local publication date and reason, as source 'order'."""
    cand = order_candidates(records).where(F.col("reason").isNotNull())
    bad = distinct_records(cand.select(*_KEYS, "published_at", "reason"), _KEYS)
    return bad.groupBy(
        F.lit("order").alias("source"),
        timestamp_local_date(F.col("published_at"), offset_hours).alias("arrival_date"),
        "reason",
    ).agg(F.count(F.lit(1)).alias("records"))
