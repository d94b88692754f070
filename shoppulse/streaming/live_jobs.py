"""The shop's continuous jobs side by side: routing, order capture, first launches and order value.

Each job has its own source, store and checkpoint under one folder. It can be watched and stopped
by itself, and starting it again resumes where it stopped. ``wait`` raises the failure of a job as
soon as it happens; the others go on.
"""

from __future__ import annotations

import functools
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.streaming import first_launches, hourly_gmv, order_inserts, route_logs

JOBS = ("stream_route_logs", "stream_order_inserts", "stream_first_launches", "stream_hourly_gmv")


class JobFailed(RuntimeError):
    """A continuous job ended with an error; ``job`` names it."""

    def __init__(self, job: str, error: object):
        super().__init__(f"{job} failed: {error}")
        self.job = job


class LiveJobs:
    """The jobs under ``root``, by the names in ``JOBS``.

    ``app_log``, ``changes`` and ``orders`` are streaming DataFrames of app-log records, change
    entries and order records. With ``processing_time`` (such as "10 seconds") jobs run until they
    are stopped; without, until they have read what is there.
    """

    def __init__(self, app_log: DataFrame, changes: DataFrame, orders: DataFrame, root: str, processing_time: str | None = None):
        self._root, self._processing_time = root, processing_time
        routes, messages, launches, gmv = (os.path.join(root, job, "store") for job in JOBS)
        self.routes, self.messages = route_logs.RouteStore(routes), order_inserts.MessageStore(messages)
        self.launches, self.gmv = first_launches.FirstLaunchStore(launches), hourly_gmv.GmvStore(gmv)
        self._starters = {
            JOBS[0]: (route_logs.start_route_stream, app_log, self.routes),
            JOBS[1]: (order_inserts.start_order_insert_stream, changes, self.messages),
            JOBS[2]: (first_launches.start_first_launch_stream, app_log, self.launches),
            JOBS[3]: (hourly_gmv.start_hourly_gmv_stream, orders, self.gmv),
        }
        self.queries: dict[str, StreamingQuery] = {}

    def start(self, *jobs: str) -> None:
        """Starts or resumes the given jobs, or all; running ones go on."""
        for job in jobs or JOBS:
            if job not in self.queries or not self.queries[job].isActive:
                start, source, store = self._starters[job]
                checkpoint = os.path.join(self._root, job, "checkpoint")
                self.queries[job] = start(source, store, checkpoint, processing_time=self._processing_time, query_name=job)

    def stop(self, *jobs: str) -> None:
        """Stops the given jobs, or all; each resumes with ``start``."""
        for job in jobs or self.queries:
            self.queries[job].stop()

    def check(self) -> None:
        """Raises the failure of a job that has ended with one."""
        for job, query in self.queries.items():
            if not query.isActive and (error := query.exception()) is not None:
                raise JobFailed(job, error)

    def wait(self, seconds: float | None = None) -> bool:
        """Waits until all jobs have ended, at most so many seconds; returns whether they have."""
        end = None if seconds is None else time.monotonic() + seconds
        while active := [query for query in self.queries.values() if query.isActive]:
            self.check()
            if end is not None and time.monotonic() >= end:
                return False
            active[0].awaitTermination(1)
        self.check()
        return True

    def report(self, spark: SparkSession) -> DataFrame:
        """``job``, ``records_read``, ``rejected`` and ``rows_stored`` of each job, over its whole life."""
        routes, launches = self.routes.rejects.read_rows(spark), self.launches.rejects.read_rows(spark)
        found = (
            (self.routes.read, routes, self.routes.routed(spark)),
            (self.messages.read, None, order_inserts.read_messages(spark, self.messages)),
            (self.launches.read, launches, self.launches.first_launch_table(spark)),
            (self.gmv.read, self.gmv.rejects.rows(spark), self.gmv.totals(spark)),
        )
        counts = []
        for job, (read, rejects, stored) in zip(JOBS, found):
            numbers = {"records_read": read.records(spark), "rejected": rejects and rejects.agg(F.count(F.lit(1))), "rows_stored": stored.agg(F.count(F.lit(1)))}
            counts += [number.toDF("n").select(F.lit(job).alias("job"), F.lit(name).alias("name"), "n") for name, number in numbers.items() if number]
        number = {name: F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name) for name in ("records_read", "rejected", "rows_stored")}
        return functools.reduce(DataFrame.unionByName, counts).groupBy("job").agg(*number.values())
