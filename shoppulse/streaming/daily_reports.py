"""From raw app logs and the change feed to the daily report, through streams that feed each other.

Raw lines are routed to their topics and archived; the startup topic feeds the first-launch table.
Inserted order rows are published as messages, which feed the hourly order value. Each stream has
its own checkpoint and knows what it has read, so any of them may stop and resume.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.config import LOG_TOPICS
from shoppulse.operators.launches import new_devices_all_dates
from shoppulse.operators.orders import SUM_TYPE
from shoppulse.streaming.first_launches import FirstLaunchStore, start_first_launch_stream
from shoppulse.streaming.hourly_gmv import GmvStore, start_hourly_gmv_stream
from shoppulse.streaming.order_inserts import MessageStore, start_order_insert_stream
from shoppulse.streaming.route_logs import RouteStore, start_route_stream
from shoppulse.streaming.runner import run_until_done


class DailyReports:
    """The four streams and their stores under ``root``."""

    def __init__(self, root: str):
        self._root = root
        self.routes, self.launches = RouteStore(self._path("routes")), FirstLaunchStore(self._path("launches"))
        self.messages, self.gmv = MessageStore(self._path("messages")), GmvStore(self._path("gmv"))

    def _path(self, *names: str) -> str:
        return os.path.join(self._root, *names)

    def start(self, app_log: DataFrame, changes: DataFrame, processing_time: str | None = None) -> Iterator[StreamingQuery]:
        """Starts one stream after the other, each before those that read from it.

        Without ``processing_time`` a stream ends when it has read what is there, so let each end
        before asking for the next.
        """
        spark = app_log.sparkSession
        startup = dict(LOG_TOPICS)["start"]
        yield start_route_stream(app_log, self.routes, self._path("checkpoints", "routes"), processing_time)
        yield start_first_launch_stream(self.routes.topic_stream(spark, startup), self.launches, self._path("checkpoints", "launches"), processing_time=processing_time)
        yield start_order_insert_stream(changes, self.messages, self._path("checkpoints", "messages"), processing_time)
        yield start_hourly_gmv_stream(self.messages.topic_stream(spark), self.gmv, self._path("checkpoints", "gmv"), processing_time=processing_time)

    def run(self, app_log: DataFrame, changes: DataFrame) -> None:
        """Processes everything available in both sources."""
        for query in self.start(app_log, changes):
            run_until_done(query)

    def report(self, spark: SparkSession) -> DataFrame:
        """``report_date``, ``dau``, ``new_mid`` and ``order_amount`` for every date with a launch or an order."""
        devices = new_devices_all_dates(self.launches.first_launch_table(spark)).where(F.col("log_date").isNotNull())
        orders = self.gmv.totals(spark).groupBy(F.col("create_date").alias("log_date")).agg(F.sum("gmv").cast(SUM_TYPE).alias("order_amount"))
        both = devices.join(orders, "log_date", "full")
        none = F.lit(0).cast("bigint")
        return both.select(F.col("log_date").alias("report_date"), F.coalesce("dau", none).alias("dau"), F.coalesce("new_mid", none).alias("new_mid"), "order_amount")
