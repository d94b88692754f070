"""Fixed schemas of the raw tables and of the parsed rows.

Raw inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

_COLUMN = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("is_null", T.BooleanType()),
    ]
)

APP_LOG_RECORDS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

ORDER_TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

DB_CHANGE_ENTRIES = T.StructType(
    [
        T.StructField("binlog_file", T.StringType()),
        T.StructField("binlog_offset", T.LongType()),
        T.StructField("executed_at", T.TimestampType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField(
            "row_images",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("before", T.ArrayType(_COLUMN)),
                        T.StructField("after", T.ArrayType(_COLUMN)),
                    ]
                )
            ),
        ),
    ]
)

DEVICE_ADMISSIONS = T.StructType(
    [
        T.StructField("log_date", T.StringType()),
        T.StructField("mid", T.StringType()),
        T.StructField("admitted_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

CONSUMER_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "app_log_records": APP_LOG_RECORDS,
    "order_topic_records": ORDER_TOPIC_RECORDS,
    "db_change_entries": DB_CHANGE_ENTRIES,
    "device_admissions": DEVICE_ADMISSIONS,
    "consumer_offsets": CONSUMER_OFFSETS,
}

# Columns of a launch (a parsed startup record), in output order.
LAUNCH_COLUMNS = [
    "topic_partition", "record_offset", "received_at",
    "ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc",
    "entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms",
    "log_date", "log_hour", "ts",
]

# Columns of the first-launch table, keyed by (log_date, mid).
FIRST_LAUNCH_COLUMNS = [
    "log_date", "mid", "topic_partition", "record_offset", "received_at",
    "ar", "ba", "ch", "is_new", "md", "os", "uid", "vc",
    "entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms",
    "log_hour", "ts",
]

FIRST_LAUNCH_TABLE = T.StructType(
    [
        T.StructField("log_date", T.StringType()),
        T.StructField("mid", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ar", T.StringType()),
        T.StructField("ba", T.StringType()),
        T.StructField("ch", T.StringType()),
        T.StructField("is_new", T.IntegerType()),
        T.StructField("md", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("vc", T.StringType()),
        T.StructField("entry", T.StringType()),
        T.StructField("loading_time", T.IntegerType()),
        T.StructField("open_ad_id", T.IntegerType()),
        T.StructField("open_ad_ms", T.IntegerType()),
        T.StructField("open_ad_skip_ms", T.IntegerType()),
        T.StructField("log_hour", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

# The 18 order fields kept from an order message, in output order.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
    "trade_body",
]

ORDER_COLUMNS = ["topic_partition", "record_offset", "published_at"] + ORDER_FIELDS + [
    "create_date", "create_hour",
]
