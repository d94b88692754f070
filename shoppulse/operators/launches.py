"""Device activity from launches: first launch per day, active and new devices.

Inputs are launch rows (see :func:`shoppulse.operators.logs.parse_startup_logs`).
Shuffles are keyed by device or by (date, device) and every aggregation has a
map-side partial step, so a hot device (a test handset sending a tenth of all
lines) is reduced before it reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.config import LOCAL_UTC_OFFSET_HOURS
from shoppulse.functions.time import lateness_bucket, timestamp_local_date
from shoppulse.schemas import FIRST_LAUNCH_COLUMNS

# Order that picks a device-day's first launch: earliest event time, then earliest
# arrival, then the smallest topic position.
FIRST_LAUNCH_ORDER = ["ts", "received_at", "topic_partition", "record_offset"]

DIMENSIONS = ("ch", "vc", "os", "ba", "ar")


def first_launch_order() -> list[Column]:
    return [F.col(c).asc() for c in FIRST_LAUNCH_ORDER]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group by ``order``.

    ``row_number() == 1`` is planned with a partial group limit before the shuffle,
    so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_launch_per_day(launches: DataFrame) -> DataFrame:
    """The whole launch with the smallest ts per (log_date, mid), ties broken by arrival."""
    return keep_first(launches, ["log_date", "mid"], first_launch_order()).select(
        *FIRST_LAUNCH_COLUMNS
    )


def dau_by_date(first_launches: DataFrame, date: str) -> DataFrame:
    """One row (log_date, dau): first-launch rows of ``date``; 0 when there are none."""
    day = first_launches.where(F.col("log_date") == F.lit(date))
    return day.agg(F.count(F.lit(1)).alias("dau")).select(
        F.lit(date).alias("log_date"), F.col("dau").cast("bigint")
    )


def dau_by_hour(first_launches: DataFrame, date: str) -> DataFrame:
    """(perhour, dau) for ``date``: devices counted in the hour of their first launch."""
    day = first_launches.where(F.col("log_date") == F.lit(date))
    return day.groupBy(F.col("log_hour").alias("perhour")).agg(
        F.count(F.lit(1)).alias("dau")
    )


def device_dates(launches: DataFrame) -> DataFrame:
    """One row per device: ``dates``, the distinct local dates it launched on, in calendar order.

    Launches so far off that they have no calendar date add none; a device may have no date.

    A device's date set is bounded by the calendar, and ``collect_set`` is combined
    map-side, so a hot device costs no more than any other.
    """
    dated = F.when(F.col("log_date").isNotNull(), F.struct(F.col("log_date").try_cast("date").alias("day"), "log_date"))
    return launches.groupBy("mid").agg(F.array_sort(F.collect_set(dated))["log_date"].alias("dates"))


def new_device_count(launches: DataFrame, date: str, include_later: bool = False) -> DataFrame:
    """Devices whose first launch date is ``date`` (or, with ``include_later``, not before it)."""
    # Dates compare as DATE values (calendar order), which aggregates without sorting.
    firsts = launches.groupBy("mid").agg(F.min(F.col("log_date").cast("date")).alias("first_date"))
    day = F.lit(date).cast("date")
    cond = F.col("first_date") >= day if include_later else F.col("first_date") == day
    return firsts.agg(F.count_if(cond).alias("new_mid")).select(
        F.lit(date).alias("log_date"), F.col("new_mid").cast("bigint")
    )


def distinct_devices(launches: DataFrame, before: str | None = None) -> DataFrame:
    """Distinct devices with a launch, or with a launch dated before ``before``."""
    src = launches if before is None else launches.where(F.col("log_date") < F.lit(before))
    return src.select("mid").distinct()


def device_first_seen(launches: DataFrame) -> DataFrame:
    """Per device: first and last local date and the number of distinct active dates."""
    return device_dates(launches).select(
        "mid",
        F.try_element_at("dates", F.lit(1)).alias("first_date"),
        F.try_element_at("dates", F.lit(-1)).alias("last_date"),
        F.size("dates").cast("bigint").alias("active_days"),
    )


def dau_all_dates(launches: DataFrame) -> DataFrame:
    """(log_date, dau) for every date with a launch; launches too far off to have a date count for none."""
    pairs = launches.where(F.col("log_date").isNotNull()).select("log_date", "mid").distinct()
    return pairs.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def new_devices_all_dates(launches: DataFrame) -> DataFrame:
    """(log_date, dau, new_mid) for every date with a launch, from one pass over devices."""
    per_device = device_dates(launches)
    exploded = per_device.select(
        F.explode("dates").alias("log_date"), F.element_at("dates", 1).alias("first_date")
    )
    return exploded.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("dau"),
        F.count_if(F.col("log_date") == F.col("first_date")).alias("new_mid"),
    )


def dau_by_dimension(first_launches: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """(log_date, dimension, dim_value, dau) from first-launch rows; NULL is its own value."""
    stacked = first_launches.select(
        "log_date",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dim_value")) for d in dimensions])
        ).alias("d"),
    )
    return stacked.groupBy("log_date", "d.dimension", "d.dim_value").agg(
        F.count(F.lit(1)).alias("dau")
    )


def approx_dau_by_dimension(
    launches: DataFrame, dimensions=DIMENSIONS, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct devices per (log_date, dimension, dim_value) of first launches.

    HyperLogLog++ sketches are merged map-side, so a group never ships its devices
    through one task. ``relative_sd`` 0.01 keeps estimates well within 5%.
    """
    stacked = first_launches_for_sketch(launches, dimensions)
    return stacked.groupBy("log_date", "dimension", "dim_value").agg(
        F.approx_count_distinct("mid", relative_sd).alias("dau")
    )


def first_launches_for_sketch(launches: DataFrame, dimensions) -> DataFrame:
    # A device-day is attributed to the dimension values of its first launch.
    firsts = first_launch_per_day(launches)
    return firsts.select(
        "log_date", "mid",
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dim_value")) for d in dimensions])
        ).alias("d"),
    ).select("log_date", "mid", "d.dimension", "d.dim_value")


def approx_dau_by_date(launches: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per date with a HyperLogLog++ sketch per date."""
    return launches.groupBy("log_date").agg(
        F.approx_count_distinct("mid", relative_sd).alias("dau")
    )


def active_devices_by_hour(launches: DataFrame) -> DataFrame:
    """(log_date, log_hour, devices, launches): every hour a device was active counts."""
    per_device = launches.groupBy("log_date", "log_hour", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("log_date", "log_hour").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").cast("bigint").alias("launches")
    )


def device_retention(launches: DataFrame) -> DataFrame:
    """Per cohort date: new devices and how many launch again 1 and 7 days later.

    day1/day7 are NULL when no launch at all has that date.
    """
    per_device = device_dates(launches).where(F.size("dates") > 0).select(
        F.element_at("dates", 1).alias("cohort_date"), "dates"
    )

    def plus(n: int) -> Column:
        return F.date_add(F.col("cohort_date").cast("date"), n).cast("string")

    cohorts = per_device.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("new_devices"),
        F.count_if(F.array_contains("dates", plus(1))).alias("d1"),
        F.count_if(F.array_contains("dates", plus(7))).alias("d7"),
    )
    # The set of launch dates is bounded by the calendar; it joins the per-date rows.
    all_dates = launches.select(F.col("log_date").alias("d")).distinct()
    day1 = all_dates.select(F.col("d").alias("d1_date"))
    day7 = all_dates.select(F.col("d").alias("d7_date"))
    joined = cohorts.join(day1, plus(1) == F.col("d1_date"), "left").join(
        day7, plus(7) == F.col("d7_date"), "left"
    )
    return joined.select(
        "cohort_date",
        "new_devices",
        F.when(F.col("d1_date").isNotNull(), F.col("d1")).cast("bigint").alias("day1"),
        F.when(F.col("d7_date").isNotNull(), F.col("d7")).cast("bigint").alias("day7"),
    )


def open_ad_summary(launches: DataFrame) -> DataFrame:
    """Per (log_date, open_ad_id) with a shown ad: shows, skips and mean display time."""
    shown = launches.where(F.col("open_ad_id") != 0)
    return shown.groupBy("log_date", "open_ad_id").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count_if(F.col("open_ad_skip_ms") > 0).alias("skipped"),
        F.avg("open_ad_ms").cast("double").alias("avg_ad_ms"),
    )


def loading_time_quantiles(launches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per app version: launches with loading_time > 0 and approximate p50, p90, p99.

    ``percentile_approx`` merges fixed-size sketches map-side; ``accuracy`` 10,000
    bounds the rank error at 1/10,000 of each group's count.
    """
    timed = launches.where(F.col("loading_time") > 0)
    q = F.percentile_approx("loading_time", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("vc").agg(F.count(F.lit(1)).alias("launches"), q.alias("q")).select(
        "vc",
        "launches",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def label_today_yesterday(first_launches: DataFrame, date: str) -> DataFrame:
    """First-launch rows of ``date`` ('today') and the calendar day before ('yesterday')."""
    yesterday = F.date_sub(F.lit(date).cast("date"), 1).cast("string")
    rows = first_launches.where(F.col("log_date").isin(F.lit(date), yesterday))
    return rows.select(
        "log_date",
        "mid",
        F.when(F.col("log_date") == F.lit(date), F.lit("today")).otherwise(F.lit("yesterday")).alias("day"),
    )


def launch_lateness_profile(
    launches: DataFrame, offset_hours: int = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Launches per (local arrival date, lateness bucket); lateness = arrival - event time."""
    # Event times beyond the range of microseconds count as its ends, which lie in the same buckets.
    most = F.lit(9_200_000_000_000_000)
    delay_us = F.unix_micros("received_at") - F.greatest(F.least("ts", most), -most) * F.lit(1000)
    return launches.groupBy(
        timestamp_local_date(F.col("received_at"), offset_hours).alias("arrival_date"),
        lateness_bucket(delay_us).alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("launches"))
