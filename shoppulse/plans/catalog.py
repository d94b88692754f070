"""Runnable jobs: each takes a session and a folder of raw tables and returns a DataFrame.

These are the entry points a scheduled run calls. Parameters such as the report
date have defaults inside the sample data's span; pass your own for other data.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.config import APP_LOG_TOPIC, BATCH_SECONDS, GMV_GROUP, ORDER_TOPIC
from shoppulse.functions.time import batch_id_start
from shoppulse.operators import admissions as A
from shoppulse.operators import behaviour as B
from shoppulse.operators import changes as CH
from shoppulse.operators import customers, funnel
from shoppulse.operators import launches as L
from shoppulse.operators import logs
from shoppulse.operators import offsets as OFF
from shoppulse.operators import order_history as OH
from shoppulse.operators import orders as O
from shoppulse.plans import reports as R
from shoppulse.schemas import FIRST_LAUNCH_COLUMNS, ORDER_COLUMNS
from shoppulse.session import new_work_dir
from shoppulse.sinks.topics import archive_lines, read_archive, read_topics, write_topics
from shoppulse.sources.tables import read_table, read_table_stream
from shoppulse.streaming import dau_counts as SDAU
from shoppulse.streaming import first_launches as SFL
from shoppulse.streaming import hourly_gmv as SGMV
from shoppulse.streaming import daily_reports, live_jobs, order_lines, replica, topic_messages
from shoppulse.streaming import order_inserts as SOI
from shoppulse.streaming import route_logs as SRL

REPORT_DATE = "2026-04-03"
ORDER_REPORT_DATE = "2026-04-05"
COMPACTION_CUTOFF = "2026-04-15 00:00:00+08:00"
STATE_INSTANT = "2026-04-15 12:00:00+08:00"


def _app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_log_records")


def _launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_startup_logs(_app_log(spark, tables_dir))


def _launch_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.launches_with_copies(_app_log(spark, tables_dir))


def _first_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a record tie on every column, so the first launch needs no de-duplication.
    return L.first_launch_per_day(_launch_copies(spark, tables_dir))


# -- app log -------------------------------------------------------------------------


def read_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that are JSON objects."""
    return logs.read_app_logs(_app_log(spark, tables_dir))


def app_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that are not JSON objects, with the reason."""
    return logs.app_log_rejects(_app_log(spark, tables_dir))


def route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON-object line once per log topic whose section it carries."""
    return logs.route_logs(_app_log(spark, tables_dir)).drop("received_at")


def topic_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed rows per log topic and local arrival hour."""
    return logs.topic_volume_by_hour(_app_log(spark, tables_dir))


def parse_startup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid startup records as flat launch rows."""
    return _launches(spark, tables_dir)


def startup_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Startup records that cannot be launches, with the first failing check."""
    return logs.startup_log_rejects(_app_log(spark, tables_dir))


def epoch_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date and hour of each line's event time."""
    return logs.epoch_date_hour(_app_log(spark, tables_dir))


# -- device activity -------------------------------------------------------------------


def first_launch_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's earliest launch of each local day."""
    return _first_launches(spark, tables_dir)


def dau_by_date(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Active devices on ``date``."""
    return L.dau_by_date(_first_launches(spark, tables_dir), date)


def dau_by_hour(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Active devices on ``date`` by hour of first launch."""
    return L.dau_by_hour(_first_launches(spark, tables_dir), date)


def new_device_count(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Devices first seen on ``date``."""
    return L.new_device_count(_launch_copies(spark, tables_dir), date)


def new_device_count_include_later(
    spark: SparkSession, tables_dir: str, date: str = REPORT_DATE
) -> DataFrame:
    """Devices never seen before ``date``, including those first seen later."""
    return L.new_device_count(_launch_copies(spark, tables_dir), date, include_later=True)


def distinct_devices(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Devices with a launch dated before ``date``."""
    return L.distinct_devices(_launch_copies(spark, tables_dir), before=date)


def device_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's first and last active date and its number of active days."""
    return L.device_first_seen(_launch_copies(spark, tables_dir))


def dau_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices for every date."""
    return L.dau_all_dates(_launch_copies(spark, tables_dir))


def new_devices_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and new devices for every date."""
    return L.new_devices_all_dates(_launch_copies(spark, tables_dir))


def dau_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per date by channel, version, system, brand and area."""
    return L.dau_by_dimension(_first_launches(spark, tables_dir))


def approx_dau_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated active devices for every date."""
    return L.approx_dau_by_date(_launch_copies(spark, tables_dir))


def approx_dau_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated active devices per date and dimension value."""
    return L.approx_dau_by_dimension(_launch_copies(spark, tables_dir))


def active_devices_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices and launches in every local hour."""
    return L.active_devices_by_hour(_launches(spark, tables_dir))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-1 and day-7 return of each day's new devices."""
    return L.device_retention(_launch_copies(spark, tables_dir))


def open_ad_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch-screen ad shows, skips and mean display time per date and ad."""
    return L.open_ad_summary(_launches(spark, tables_dir))


def loading_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate loading-time percentiles per app version."""
    return L.loading_time_quantiles(_launches(spark, tables_dir))


def launch_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches per arrival day and lateness bucket."""
    return L.launch_lateness_profile(_launches(spark, tables_dir))


def label_today_yesterday(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """First-launch rows of ``date`` and the day before, labelled."""
    return L.label_today_yesterday(_first_launches(spark, tables_dir), date)


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's visits: page views with no pause of more than 30 minutes."""
    return B.device_sessions(_app_log(spark, tables_dir))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices get from the home page to payment each day."""
    return funnel.purchase_funnel(_app_log(spark, tables_dir))


def item_display_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices saw each item in the app, and how many then acted on it."""
    return B.item_display_response(_app_log(spark, tables_dir))


def app_error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app's error reports by version and headline, with devices hit and time span."""
    return B.app_error_digest(_app_log(spark, tables_dir))


def active_user_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's signed-in users also ordered that day, and for how much."""
    return B.active_user_conversion(_launch_copies(spark, tables_dir), _orders(spark, tables_dir, "create_date", "user_id", "total_amount"))


# -- first-launch stream state, replayed over the whole table ---------------------------


def _stored_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches written once, for jobs that read them several times: the log is parsed only here."""
    path = _work(spark, "launches")
    _launches(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def seen_devices_with_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions made in 10-second batches, starting from the saved admissions."""
    earlier = read_table(spark, tables_dir, "device_admissions")
    return A.seen_devices_with_expiry(_stored_launches(spark, tables_dir), earlier)


def dedup_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch counts per batch after parsing, in-batch and cross-batch de-duplication."""
    return A.dedup_stage_counts(_stored_launches(spark, tables_dir))


def upsert_first_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-launch table after upserting every batch's reduced launches with no seen filter.

    The per-batch rows are written as one backfill epoch of a date-partitioned
    per-batch table and read back with the latest batch winning per (log_date, mid).
    """
    rows = A.batched_first_launches(_launches(spark, tables_dir))
    table = SFL.first_launch_batch_table(_work(spark, "upserts"))
    table.write_epoch(rows.withColumn("admitted_at", batch_id_start(F.col("batch_id"))), 0)
    return SFL.latest_rows(table.read_rows(spark))


def drop_seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First launches of pairs not in the saved admissions."""
    admissions = read_table(spark, tables_dir, "device_admissions")
    return A.drop_seen_devices(_first_launches(spark, tables_dir), admissions)


def first_launch_policy_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs where the stream's kept launch is not the day's earliest."""
    launches = _stored_launches(spark, tables_dir)
    return A.first_launch_policy_diff(A.stream_first_launches(launches), L.first_launch_per_day(launches))


# -- orders --------------------------------------------------------------------------------


def _order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_topic_records")


def _orders(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Valid orders with the ``columns`` that a job needs, so that no others are shuffled."""
    return O.parse_orders(_order_records(spark, tables_dir), columns=columns)


def parse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid order messages as typed rows."""
    return _orders(spark, tables_dir, *ORDER_COLUMNS)


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages that cannot be used, with the reason."""
    return O.order_rejects(_order_records(spark, tables_dir))


def order_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation date and hour of each order message."""
    return O.order_date_hour(_order_records(spark, tables_dir))


def hourly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value per creation date and hour."""
    return O.hourly_gmv(_orders(spark, tables_dir, "create_date", "create_hour", "total_amount"))


def gmv_by_date(spark: SparkSession, tables_dir: str, date: str = ORDER_REPORT_DATE) -> DataFrame:
    """Order value of ``date``."""
    return O.gmv_by_date(_orders(spark, tables_dir, "create_date", "total_amount"), date)


def gmv_by_hour(spark: SparkSession, tables_dir: str, date: str = ORDER_REPORT_DATE) -> DataFrame:
    """Order value of ``date`` per hour."""
    return O.gmv_by_hour(_orders(spark, tables_dir, "create_date", "create_hour", "total_amount"), date)


def gmv_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value and count per creation date."""
    return O.gmv_all_dates(_orders(spark, tables_dir, "create_date", "total_amount"))


def gmv_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value and count per creation date and province."""
    return O.gmv_by_province(_orders(spark, tables_dir, "create_date", "province_id", "total_amount"))


def repeated_order_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders carried by more than one message."""
    return O.repeated_order_inserts(_orders(spark, tables_dir, "id", "published_at", "total_amount"))


def order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate order-value percentiles per creation date."""
    return O.order_amount_quantiles(_orders(spark, tables_dir, "create_date", "total_amount"))


def order_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages per publication day and delay bucket."""
    return O.order_lateness_profile(_orders(spark, tables_dir, "published_at", "create_time"))


# -- change feed -----------------------------------------------------------------------------


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "db_change_entries")


def read_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change entries, once per log position."""
    return CH.read_change_feed(_entries(spark, tables_dir))


def filter_order_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries inserting rows into the shop's order table."""
    return CH.filter_order_inserts(_entries(spark, tables_dir))


def after_images_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message per inserted order row."""
    return CH.after_images_to_json(_entries(spark, tables_dir))


def order_inserts_last_row_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per insert entry, later rows overwriting earlier columns."""
    return CH.order_inserts_last_row_only(_entries(spark, tables_dir))


def change_feed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-change volume per local day, database, table and operation."""
    return CH.change_feed_volume(_entries(spark, tables_dir))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which an order kept its status."""
    return OH.order_status_history(_entries(spark, tables_dir))


def order_capture_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders lost, altered or repeated between the shop database and the order topic."""
    return OH.order_capture_audit(_entries(spark, tables_dir), _order_records(spark, tables_dir))


# -- topic positions --------------------------------------------------------------------------


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order topic, read by a stream as text messages from the earliest offset."""
    source = read_table_stream(spark, tables_dir, "order_topic_records")
    return topic_messages.run_topic_reader(source, _work(spark, "order_topic"), ORDER_TOPIC).rows(spark)


def resume_from_offsets(spark: SparkSession, tables_dir: str, group_id: str = GMV_GROUP) -> DataFrame:
    """Order-topic records from the group's saved next offsets."""
    saved = read_table(spark, tables_dir, "consumer_offsets")
    return OFF.resume_from_offsets(_order_records(spark, tables_dir), saved, group_id, ORDER_TOPIC)


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range per 10-second batch and partition of the order topic."""
    return OFF.offset_ranges(_order_records(spark, tables_dir), "published_at")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each saved group position trails each partition's end."""
    saved = read_table(spark, tables_dir, "consumer_offsets")
    return OFF.consumer_lag(
        saved, {APP_LOG_TOPIC: _app_log(spark, tables_dir), ORDER_TOPIC: _order_records(spark, tables_dir)}
    )


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records delivered more than once."""
    return OFF.redelivered_records(
        {APP_LOG_TOPIC: _app_log(spark, tables_dir), ORDER_TOPIC: _order_records(spark, tables_dir)}
    )


def commit_offsets(spark: SparkSession, tables_dir: str, group_id: str = GMV_GROUP) -> DataFrame:
    """Saved positions after the group's stream has read the whole order topic, as it saved them."""
    saved = read_table(spark, tables_dir, "consumer_offsets")
    source = read_table_stream(spark, tables_dir, "order_topic_records")
    store = SGMV.run_hourly_gmv_stream(source, _work(spark, "offsets"), saved, group_id)
    return OFF.with_new_positions(saved, store.next_offsets(spark))


# -- reports -------------------------------------------------------------------------------------


def daily_totals(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Headline rows for ``date``: active devices, new devices, order value."""
    return R.daily_totals(_launch_copies(spark, tables_dir), _orders(spark, tables_dir, "create_date", "total_amount"), date)


def dau_today_vs_yesterday(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Hourly first launches of ``date`` and the day before."""
    return R.dau_today_vs_yesterday(_first_launches(spark, tables_dir), date)


def gmv_today_vs_yesterday(spark: SparkSession, tables_dir: str, date: str = ORDER_REPORT_DATE) -> DataFrame:
    """Hourly order value of ``date`` and the day before."""
    return R.gmv_today_vs_yesterday(_orders(spark, tables_dir, "create_date", "create_hour", "total_amount"), date)


def hours_to_map(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Hourly first-launch counts of ``date`` as one JSON object."""
    return R.hours_json(L.dau_by_hour(_first_launches(spark, tables_dir), date), date)


# -- streams, run over the tables folder until everything available is processed -------------


def _work(spark: SparkSession, purpose: str) -> str:
    return new_work_dir(spark, purpose)


def _interval_of(instant: str, seconds: int = BATCH_SECONDS) -> int:
    """Index of the first arrival interval that starts at ``instant`` (ISO text with offset) or later."""
    return math.ceil(datetime.fromisoformat(instant).timestamp() / seconds)


def _first_launch_store(spark: SparkSession, tables_dir: str):
    source = read_table_stream(spark, tables_dir, "app_log_records")
    return SFL.run_first_launch_stream(source, _work(spark, "first_launches"))


def stream_first_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final first-launch table written by the stream (24-hour seen set, no prior state)."""
    return _first_launch_store(spark, tables_dir).first_launch_table(spark)


def stream_seen_devices_live(spark: SparkSession, tables_dir: str, at: str = STATE_INSTANT) -> DataFrame:
    """The first-launch stream's live seen sets at an instant, read from its stored admissions."""
    store = _first_launch_store(spark, tables_dir)
    return A.live_dates(store.admission_rows(spark), datetime.fromisoformat(at))


def device_admissions_compaction(spark: SparkSession, tables_dir: str, at: str = STATE_INSTANT) -> DataFrame:
    """The first-launch stream's admissions written anew, with only the last session of expired dates."""
    store, path = _first_launch_store(spark, tables_dir), _work(spark, "admissions_folded")
    folded = A.folded_admissions(store.admission_rows(spark), datetime.fromisoformat(at))
    folded.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)
    return spark.read.schema("log_date string, mid string, admitted_at timestamp").parquet(path).select("log_date", "mid", "admitted_at")


def read_result_table(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """One date of the stored first-launch table, read back with its declared types."""
    store = _first_launch_store(spark, tables_dir)
    rows = store.launches.read_rows(spark).where(F.col("log_date") == F.lit(date))
    return SFL.latest_rows(rows)


def compact_first_launch_batches(
    spark: SparkSession, tables_dir: str, cutoff: str = COMPACTION_CUTOFF
) -> DataFrame:
    """Fold the stream's per-batch upserts before ``cutoff`` into one snapshot and read it."""
    store = _first_launch_store(spark, tables_dir)
    path = store.fold_launches(spark, _interval_of(cutoff))
    return spark.read.schema(store.launches.stored_schema()).parquet(path).select(*FIRST_LAUNCH_COLUMNS)


def stream_first_launches_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-launch table kept by the earliest-launch streaming aggregation."""
    source = read_table_stream(spark, tables_dir, "app_log_records")
    table = SFL.run_earliest_stream(source, _work(spark, "first_launches_earliest"))
    return SFL.earliest_table(spark, table)


def stream_dau_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live active-device counts per date after the whole stream."""
    source = read_table_stream(spark, tables_dir, "app_log_records")
    table = SDAU.run_dau_stream(source, _work(spark, "dau_counts"))
    return SDAU.current_counts(spark, table)


def stream_route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the routing stream wrote to the five topic outputs."""
    source = read_table_stream(spark, tables_dir, "app_log_records")
    store = SRL.run_route_stream(source, _work(spark, "route_logs"))
    return store.routed(spark)


def stream_order_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages the change-capture stream published."""
    source = read_table_stream(spark, tables_dir, "db_change_entries")
    table = SOI.run_order_insert_stream(source, _work(spark, "order_inserts"))
    return SOI.read_messages(spark, table)


def stream_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line sold with its order's buyer, province and time, joined by a stream."""
    source = read_table_stream(spark, tables_dir, "db_change_entries")
    return order_lines.read_order_lines(spark, order_lines.run_order_line_stream(source, _work(spark, "order_lines")))


def replicate_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rows of every table of the shop database, copied through its change feed."""
    source = read_table_stream(spark, tables_dir, "db_change_entries")
    return replica.run_replication(source, _work(spark, "replica")).tables(spark)


def shop_reports_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices, new devices and order value for every date, from raw logs and the change feed."""
    reports = daily_reports.DailyReports(_work(spark, "daily_reports"))
    reports.run(read_table_stream(spark, tables_dir, "app_log_records"), read_table_stream(spark, tables_dir, "db_change_entries"))
    return reports.report(spark)


def run_live_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the four continuous jobs has read, set aside and stored, run side by side."""
    app_log, changes, orders = (read_table_stream(spark, tables_dir, name) for name in ("app_log_records", "db_change_entries", "order_topic_records"))
    jobs = live_jobs.LiveJobs(app_log, changes, orders, _work(spark, "live_jobs"))
    jobs.start()
    jobs.wait()
    return jobs.report(spark)


def _gmv_store(spark: SparkSession, tables_dir: str) -> SGMV.GmvStore:
    source = read_table_stream(spark, tables_dir, "order_topic_records")
    return SGMV.run_hourly_gmv_stream(source, _work(spark, "hourly_gmv"))


def stream_hourly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly order value stored by the stream (results and offsets saved per batch)."""
    return _gmv_store(spark, tables_dir).totals(spark)


def stream_gmv_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly order value per consumer group, each from its saved offsets on."""
    saved = read_table(spark, tables_dir, "consumer_offsets")
    source = read_table_stream(spark, tables_dir, "order_topic_records")
    return SGMV.run_gmv_stream_by_group(source, _work(spark, "gmv_by_group"), saved).totals_by_group(spark)


def accumulate_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly totals: each batch's sums added without double counting replays."""
    return _gmv_store(spark, tables_dir).totals(spark)


def compact_gmv_batches(spark: SparkSession, tables_dir: str, cutoff: str = COMPACTION_CUTOFF) -> DataFrame:
    """The stream's hourly sums of batches before ``cutoff``, folded to one row an hour in a table written anew."""
    upto = _interval_of(cutoff)
    folded = _gmv_store(spark, tables_dir).fold(spark, upto, _work(spark, "hourly_gmv_folded"))
    return folded.sums.rows(spark).where(F.col("batch_id") < upto).select("create_date", "create_hour", "gmv")


def stream_hourly_gmv_with_lateness(
    spark: SparkSession, tables_dir: str, lateness_hours: float = 2.0
) -> DataFrame:
    """Hourly order value from the stream with a watermark on creation time (10-second batches)."""
    source = read_table_stream(spark, tables_dir, "order_topic_records")
    store = SGMV.run_lateness_stream(source, _work(spark, "hourly_gmv_lateness"), lateness_hours=lateness_hours)
    return store.totals(spark)


def write_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed lines written to one output per topic, read back as (topic, value, copies)."""
    path = _work(spark, "topics")
    routed = logs.route_logs(_app_log(spark, tables_dir))
    write_topics(routed, path)
    return read_topics(spark, path).groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies"))


def archive_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines appended to an archive rolled by local arrival day, read back."""
    path = _work(spark, "archive")
    archive_lines(logs.read_app_logs(_app_log(spark, tables_dir)), path)
    return read_archive(spark, path).groupBy("arrival_date", "line").agg(F.count(F.lit(1)).alias("copies"))


def late_orders_per_batch(spark: SparkSession, tables_dir: str, lateness_hours: float = 2.0) -> DataFrame:
    """Orders dropped per 10-second publication batch by the lateness bound of the order-value stream."""
    return O.late_orders_per_batch(_orders(spark, tables_dir, "published_at", "create_time"), int(lateness_hours * 3_600_000_000))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's orders, scored from 1 to 5 against all others by recency, frequency and value."""
    path = _work(spark, "customers")
    customers.customer_totals(_orders(spark, tables_dir, "user_id", "create_time", "total_amount")).write.parquet(path)
    return customers.value_scores(spark.read.parquet(path))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per source (app log, startup log, order), local arrival date and reason."""
    app = logs.reject_counts(_app_log(spark, tables_dir))
    orders = O.order_reject_counts(_order_records(spark, tables_dir))
    return app.unionByName(orders)
