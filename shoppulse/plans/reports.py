"""Daily reports: headline totals and hourly today-versus-yesterday comparisons.

Each report is a small DataFrame; :func:`hours_json` and :func:`day_pair_json` give
the JSON shapes a dashboard reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.config import DAILY_TOTALS_LABELS
from shoppulse.operators import launches as L
from shoppulse.operators import orders as O

VALUE_TYPE = "decimal(28,2)"


def previous_day(date: str) -> Column:
    return F.date_sub(F.lit(date).cast("date"), 1).cast("string")


def daily_totals(
    launches: DataFrame, orders: DataFrame, date: str, report_ids: tuple[str, ...] | None = None,
) -> DataFrame:
    """(seq, id, name, value): active devices, new devices and order value of ``date``.

    Active and new devices come from one pass over devices: a device is active on
    ``date`` when its set of active dates holds it (one first-launch row each) and
    new when it is the earliest of them. ``report_ids`` selects rows by id; an
    unknown id gives no row.
    """
    day = F.lit(date)
    devices = L.device_dates(launches).agg(
        F.count_if(F.array_contains("dates", day)).alias("dau"),
        F.count_if(F.try_element_at("dates", F.lit(1)) == day).alias("new_mid"),
    )
    parts = {
        "dau": devices.select(F.col("dau").cast(VALUE_TYPE).alias("value")),
        "new_mid": devices.select(F.col("new_mid").cast(VALUE_TYPE).alias("value")),
        "order_amount": O.gmv_by_date(orders, date).select(F.col("gmv").cast(VALUE_TYPE).alias("value")),
    }
    out = None
    for seq, (rid, name) in enumerate(DAILY_TOTALS_LABELS, start=1):
        if report_ids is not None and rid not in report_ids:
            continue
        row = parts[rid].select(
            F.lit(seq).cast("int").alias("seq"), F.lit(rid).alias("id"), F.lit(name).alias("name"), "value"
        )
        out = row if out is None else out.unionByName(row)
    if out is None:
        spark = launches.sparkSession
        return spark.createDataFrame([], f"seq int, id string, name string, value {VALUE_TYPE}")
    return out


def dau_today_vs_yesterday(first_launches: DataFrame, date: str) -> DataFrame:
    """(day, perhour, dau) for ``date`` ('today') and the day before ('yesterday')."""
    rows = first_launches.where(F.col("log_date").isin(F.lit(date), previous_day(date)))
    day = F.when(F.col("log_date") == F.lit(date), F.lit("today")).otherwise(F.lit("yesterday"))
    return rows.groupBy(day.alias("day"), F.col("log_hour").alias("perhour")).agg(
        F.count(F.lit(1)).alias("dau")
    )


def gmv_today_vs_yesterday(orders: DataFrame, date: str) -> DataFrame:
    """(day, perhour, gmv) for ``date`` ('today') and the day before ('yesterday')."""
    rows = orders.where(F.col("create_date").isin(F.lit(date), previous_day(date)))
    day = F.when(F.col("create_date") == F.lit(date), F.lit("today")).otherwise(F.lit("yesterday"))
    return rows.groupBy(day.alias("day"), F.col("create_hour").alias("perhour")).agg(
        F.sum("total_amount").cast(VALUE_TYPE).alias("gmv")
    )


def _hour_map(hour_col: str, value_col: str) -> Column:
    entries = F.array_sort(F.collect_list(F.struct(F.col(hour_col), F.col(value_col))))
    return F.map_from_entries(entries)


def hours_json(hourly: DataFrame, date: str, hour_col: str = "perhour", value_col: str = "dau") -> DataFrame:
    """One row (log_date, hours): the hourly rows as one JSON object, {} when there are none.

    ``hourly`` has at most 24 rows (one per hour), so the fold is a single small group.
    """
    folded = hourly.agg(_hour_map(hour_col, value_col).alias("m"))
    return folded.select(F.lit(date).alias("log_date"), F.to_json(F.col("m")).alias("hours"))


def day_pair_json(by_day: DataFrame, hour_col: str, value_col: str) -> DataFrame:
    """One row with ``json``: {"yesterday": {hour: value}, "today": {hour: value}}.

    Both keys are always present; a day without rows maps to {}. ``by_day`` has at
    most 48 rows, so the fold is one small group.
    """

    def day_map(label: str) -> Column:
        entry = F.when(F.col("day") == label, F.struct(F.col(hour_col), F.col(value_col)))
        return F.map_from_entries(F.array_sort(F.collect_list(entry)))

    folded = by_day.agg(day_map("yesterday").alias("yesterday"), day_map("today").alias("today"))
    return folded.select(F.to_json(F.struct("yesterday", "today")).alias("json"))
