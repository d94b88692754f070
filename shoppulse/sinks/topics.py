"""Topic outputs and the raw-log archive, written as files partitioned by topic or day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.config import LOCAL_UTC_OFFSET_HOURS
from shoppulse.functions.time import timestamp_local_date

TOPIC_MESSAGES = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("topic", T.StringType())]
)
ARCHIVE_LINES = T.StructType(
    [T.StructField("line", T.StringType()), T.StructField("arrival_date", T.StringType())]
)


def write_topics(routed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each row's ``value`` as a keyless message to the output folder of its ``topic``.

    Messages are stored in Parquet, one folder per topic, so values survive byte for byte.
    """
    routed.select("value", "topic").write.mode(mode).partitionBy("topic").parquet(path)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """(topic, value) of every message in the topic outputs."""
    return spark.read.schema(TOPIC_MESSAGES).parquet(path).select("topic", "value")


def archive_lines(
    accepted: DataFrame, path: str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS, batch_label: str | None = None
) -> None:
    """Append accepted lines to the archive, one folder per local arrival date.

    Only the folders of the dates present are written (dynamic partition overwrite
    within this write's own ``batch`` folder), so other days stay untouched. Writing
    again under the same ``batch_label`` replaces that batch instead of doubling it;
    without a label every write adds lines.
    """
    rows = accepted.select(
        F.col("value").alias("line"),
        timestamp_local_date(F.col("received_at"), offset_hours).alias("arrival_date"),
        F.lit(batch_label or uuid.uuid4().hex).alias("batch"),
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_date", "batch")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(list(ARCHIVE_LINES.fields) + [T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(path).select("arrival_date", "line")
