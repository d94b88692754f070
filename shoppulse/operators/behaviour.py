"""What people do in the app: visits, answers to what is shown, and orders of active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions import json as J
from shoppulse.functions.time import MS_PER_DAY
from shoppulse.operators.logs import with_document
from shoppulse.operators.orders import SUM_TYPE
from shoppulse.sources.tables import RECORD_KEYS

_KEYS = RECORD_KEYS["app_log_records"]
SESSION_GAP_MS = 30 * 60_000
ITEM_TYPE = "sku_id"


def device_events(records: DataFrame, section: str | None, *columns: Column) -> DataFrame:
    """``mid``, ``ts`` and ``columns`` of each log line that has ``section`` (if named), a device and an event time.

    Columns may use ``doc``, the parsed line. Copies of a record give one row; they are found by
    the columns asked for, without moving the line.
    """
    doc = F.col("doc")
    mid, ts = J.text(doc, "$.common.mid"), J.integer_value(doc, "$.ts")
    lines = with_document(records).where(F.col("kind") == "object")
    lines = lines if section is None else lines.where(J.present(doc, f"$.{section}"))
    named = lines.where(J.is_object(doc, "$.common") & J.is_string(doc, "$.common.mid")).select(*_KEYS, mid.alias("mid"), ts.alias("ts"), *columns)
    return named.where((F.col("mid") != "") & F.col("ts").isNotNull()).distinct()


def device_sessions(records: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits: page views of a device with no pause of more than ``gap_ms``.

    Each device's days (of event time) are cut into sessions by themselves, so no device meets in
    one task. The sessions at the edges of neighbouring days are joined afterwards; there are few
    of them, whatever the number of views.
    """
    doc = F.col("doc")
    page = F.when(J.is_string(doc, "$.page.page_id"), J.text(doc, "$.page.page_id")).alias("page_id")
    views = device_events(records, "page", page).withColumn("_day", F.floor(F.col("ts") / F.lit(MS_PER_DAY)))
    place = F.struct("ts", *_KEYS)
    within = Window.partitionBy("mid", "_day").orderBy("ts", *_KEYS)
    cut = _starts(F.lag("ts").over(within), F.col("ts"), gap_ms)
    numbered = views.withColumn("_cut", cut).withColumn("_session", F.sum("_cut").over(within))
    parts = numbered.groupBy("mid", "_day", "_session").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pages"),
        F.min_by("page_id", place).alias("entry_page"), F.max_by("page_id", place).alias("exit_page"),
    )
    across = Window.partitionBy("mid").orderBy("_day", "_session")
    joined = parts.withColumn("_cut", _starts(F.lag("end_ts").over(across), F.col("start_ts"), gap_ms)).withColumn("_whole", F.sum("_cut").over(across))
    order = F.struct("_day", "_session")
    return joined.groupBy("mid", "_whole").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("pages").alias("pages"),
        F.min_by("entry_page", order).alias("entry_page"), F.max_by("exit_page", order).alias("exit_page"),
    ).drop("_whole")


def _starts(before: Column, now: Column, gap_ms: int) -> Column:
    """1 where something begins that the one before it does not reach within the gap."""
    apart = F.try_subtract(now, before) <= F.lit(gap_ms)
    return F.when(before.isNotNull() & F.coalesce(apart, F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def item_display_response(records: DataFrame, item_type: str = ITEM_TYPE) -> DataFrame:
    """Per item shown: ``displays``, ``devices`` that saw it, and how many of these acted on it afterwards.

    Each line is read once, and what a device did with an item is summed up before anything meets
    by item, so a device or item with many lines costs no more than another.
    """
    shown, acted = (J.texts_where(F.col("doc"), f"$.{section}", "item_type", item_type, "item") for section in ("displays", "actions"))
    lines = device_events(records, None, shown.alias("shown"), acted.alias("acted"))

    def marked(items: str, is_display: bool) -> Column:
        return F.transform(items, lambda item: F.struct(item.alias("item"), F.lit(is_display).alias("display")))

    events = lines.select("mid", "ts", F.explode(F.concat(marked("shown", True), marked("acted", False))).alias("event")).select("mid", "ts", "event.*")
    per_device = events.groupBy("item", "mid").agg(
        F.count_if("display").alias("displays"),
        F.min(F.when(F.col("display"), F.col("ts"))).alias("first"),
        F.max(F.when(~F.col("display"), F.col("ts"))).alias("last"),
    )
    return per_device.where("displays > 0").groupBy("item").agg(
        F.sum("displays").alias("displays"), F.count(F.lit(1)).alias("devices"), F.count_if(F.col("last") >= F.col("first")).alias("responded")
    )


def app_error_digest(records: DataFrame) -> DataFrame:
    """Errors, devices and time span per app version and first line of the message.

    A line ends at a line feed, a carriage return, or the two characters that phones send for one.
    """
    doc = F.col("doc")

    def string(path: str) -> Column:
        return F.when(J.is_string(doc, path), J.text(doc, path))

    headline = F.regexp_extract(string("$.err.msg"), r"(?s)^(.*?)(\n|\r|\\n|\z)", 1)
    lines = with_document(records).where((F.col("kind") == "object") & J.present(doc, "$.err"))
    errors = lines.select(*_KEYS, "received_at", string("$.common.vc").alias("vc"), headline.alias("headline"), F.nullif(string("$.common.mid"), F.lit("")).alias("mid")).distinct()
    per_device = errors.groupBy("vc", "headline", "mid").agg(F.count(F.lit(1)).alias("errors"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return per_device.groupBy("vc", "headline").agg(
        F.sum("errors").alias("errors"), F.count("mid").alias("devices"), F.min("first").alias("first_received"), F.max("last").alias("last_received")
    )


def active_user_conversion(launches: DataFrame, orders: DataFrame) -> DataFrame:
    """Per local date: signed-in users of the app, those who also ordered that day, and their orders.

    Launches and orders are reduced to one row per user and date before they meet.
    """
    active = launches.where((F.col("uid") != 0) & F.col("log_date").isNotNull()).select("log_date", F.col("uid").cast("string").alias("user_id")).distinct()
    bought = orders.groupBy(F.col("create_date").alias("log_date"), "user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("gmv"))
    return active.join(bought, ["log_date", "user_id"], "left").groupBy("log_date").agg(
        F.count(F.lit(1)).alias("active_users"), F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.sum("gmv").cast(SUM_TYPE).alias("gmv"),
    )
