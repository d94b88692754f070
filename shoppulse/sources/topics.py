"""Topic sources: the raw tables' record shape from a Kafka topic or from files.

A consumer sees records as (topic_partition, record_offset, <arrival time>, <text>).
``kafka_records`` gives that shape from Spark's Kafka source, subscribing from the
earliest offsets (or from saved offsets) without committing positions to Kafka --
positions are the streaming checkpoint's, and saved offsets are written by the jobs.
It needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def starting_offsets_json(topic: str, saved: dict[int, int]) -> str:
    """The Kafka source's ``startingOffsets`` for saved next offsets per partition."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(saved.items())}})


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    time_col: str = "received_at",
    text_col: str = "line",
    starting_offsets: str = "earliest",
    stream: bool = True,
) -> DataFrame:
    """A topic as records with the raw-table columns; keys are ignored (messages are keyless)."""
    reader = spark.readStream if stream else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .load()
    )
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias(time_col),
        F.col("value").cast("string").alias(text_col),
    )


def kafka_sink_frame(routed: DataFrame) -> DataFrame:
    """Rows shaped for Spark's Kafka sink: a ``topic`` column and a keyless ``value``."""
    return routed.select("topic", F.col("value").cast("binary").alias("value"))
