"""What became of each order: its statuses over time, and whether its message reached the order topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.config import ORDER_SCHEMA_NAME, ORDER_TABLE_NAME
from shoppulse.functions import json as J
from shoppulse.operators.changes import after_images_to_json, image_map
from shoppulse.operators.logs import with_document

_PLACE = ["binlog_file", "binlog_offset", "row_index"]


def _id_of(columns: Column) -> Column:
    """The value of the column ``id``; NULL if there is none or it is a database NULL."""
    last = F.try_element_at(F.filter(columns, lambda column: column["name"] == "id"), F.lit(-1))
    return F.when(~F.coalesce(last["is_null"], F.lit(False)), last["value"])


def _status_events(entries: DataFrame) -> DataFrame:
    """``order_id``, ``gone`` and ``order_status`` of each change to an order, with its place and time.

    ``part`` puts the end under an order's old id before its start under the new one. Copies of an
    entry give equal rows, which are dropped without moving the images.
    """
    kept = entries.where(
        (F.col("schema_name") == ORDER_SCHEMA_NAME) & (F.col("table_name") == ORDER_TABLE_NAME)
        & (F.col("entry_type") == "ROWDATA") & F.col("event_type").isin("INSERT", "UPDATE", "DELETE")
    )
    rows = kept.select("binlog_file", "binlog_offset", "executed_at", "event_type", F.posexplode("row_images").alias("row_index", "image"))
    rows = rows.withColumns({"old_id": _id_of(F.col("image.before")), "new_id": _id_of(F.col("image.after"))})
    deleted, moved = F.col("event_type") == "DELETE", (F.col("event_type") == "UPDATE") & (F.col("old_id") != F.col("new_id"))
    status = F.try_element_at(image_map(F.col("image.after")), F.lit("order_status"))
    none = F.lit(None).cast("string")
    end = F.when(
        (deleted & F.col("old_id").isNotNull()) | moved,
        F.struct(F.col("old_id").alias("order_id"), none.alias("order_status"), F.lit(True).alias("gone"), F.lit(0).alias("part")),
    )
    new = F.when(
        ~deleted & F.col("new_id").isNotNull(),
        F.struct(F.col("new_id").alias("order_id"), status.alias("order_status"), F.lit(False).alias("gone"), F.lit(1).alias("part")),
    )
    return rows.select(*_PLACE, "executed_at", F.explode(F.array_compact(F.array(end, new))).alias("event")).select(*_PLACE, "executed_at", "event.*").distinct()


def order_status_history(entries: DataFrame) -> DataFrame:
    """One row for each period in which an order kept its status, from the change that began it.

    Periods follow the order of the log, so a clock that was set back may end one before it began.
    """
    of_order = Window.partitionBy("order_id").orderBy(*_PLACE, "part")
    before = F.lag(F.struct("gone", "order_status")).over(of_order)
    events = _status_events(entries).withColumn("before", before)
    was_gone = F.coalesce(F.col("before.gone"), F.lit(True))
    changed = F.when(F.col("gone"), ~was_gone).otherwise(was_gone | ~F.col("before.order_status").eqNullSafe(F.col("order_status")))
    periods = events.where(changed).withColumn("valid_to", F.lead("executed_at").over(of_order)).where(~F.col("gone"))
    return periods.select(*_PLACE, "order_id", "order_status", F.col("executed_at").alias("valid_from"), "valid_to")


def order_capture_audit(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Per order id, how often it was inserted and published, and what went wrong on the way.

    ``status`` is the first that applies: 'unknown' (never inserted), 'lost' (published less often
    than inserted), 'altered' (a message like none of the inserted rows), 'repeated' or 'ok'.
    Rows and messages are compared as parsed JSON, by a hash of their members in order of name.
    """
    def same(doc: Column) -> Column:
        return F.xxhash64(doc.cast("string"))

    inserted = after_images_to_json(entries).select("order_id", same(F.try_parse_json("value")).alias("content"), F.lit(1).alias("inserted"), F.lit(0).alias("published"))
    doc = F.col("doc")
    order_id = F.when(J.is_string(doc, "$.id"), J.text(doc, "$.id")).alias("order_id")
    messages = with_document(records, "payload").where(F.col("kind") == "object").select("topic_partition", "record_offset", order_id, same(doc).alias("content")).distinct()
    published = messages.select("order_id", "content", F.lit(0).alias("inserted"), F.lit(1).alias("published"))
    by_content = inserted.unionByName(published).where(F.col("order_id") != "").groupBy("order_id", "content").agg(
        F.sum("inserted").alias("inserted"), F.sum("published").alias("published")
    )
    orders = by_content.groupBy("order_id").agg(
        F.sum("inserted").alias("inserted"), F.sum("published").alias("published"), F.max(F.col("inserted") == 0).alias("altered")
    )
    status = (
        F.when(F.col("inserted") == 0, "unknown").when(F.col("published") < F.col("inserted"), "lost")
        .when(F.col("altered"), "altered").when(F.col("published") > F.col("inserted"), "repeated").otherwise("ok")
    )
    return orders.select("order_id", "inserted", "published", status.alias("status"))
