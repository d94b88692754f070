"""How far devices get on the way from the home page to payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import json as J
from shoppulse.functions.time import epoch_ms_local_date
from shoppulse.operators.behaviour import device_events

PURCHASE_STEPS = ("home", "good_detail", "cart", "trade", "payment")
#: Views of a device that are looked at together.
_PART_MS = 60_000


def purchase_funnel(records: DataFrame, steps: Sequence[str] = PURCHASE_STEPS) -> DataFrame:
    """Devices that reach each step on a date: they saw one page of each step up to it, in this order.

    Each minute of a device tells, for every step it may begin with, the step it ends with. These
    answers are then put together in order of time, so the views of a busy device never meet in one
    place.
    """
    doc = F.col("doc")
    page = F.when(J.is_string(doc, "$.page.page_id"), J.text(doc, "$.page.page_id"))
    step = F.array_position(F.array(*map(F.lit, steps)), page).cast("int").alias("step")
    views = device_events(records, "page", step).where("step > 0").withColumn("log_date", epoch_ms_local_date(F.col("ts")))
    parts = views.where(F.col("log_date").isNotNull()).groupBy("log_date", "mid", F.floor(F.col("ts") / _PART_MS).alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("ts", "step"))).alias("seen")
    )

    def reached(start: int):
        return F.aggregate("seen", F.lit(start), lambda at, view: F.when(view["step"] == at + 1, at + 1).otherwise(at))

    ends = parts.select("log_date", "mid", F.struct("part", F.array(*map(reached, range(len(steps) + 1))).alias("ends")).alias("part"))
    ordered = F.array_sort(F.collect_list("part"))
    depth = F.aggregate(ordered, F.lit(0), lambda at, part: F.element_at(part["ends"], at + 1)).alias("depth")
    devices = ends.groupBy("log_date", "mid").agg(depth).where("depth > 0")
    counts = devices.groupBy("log_date").agg(*[F.count_if(F.col("depth") >= k).alias(f"step{k}") for k in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(name).alias("page_id"), F.col(f"step{k}").alias("devices")) for k, name in enumerate(steps, 1)])
    return counts.select("log_date", F.explode(rows).alias("row")).select("log_date", "row.*")
