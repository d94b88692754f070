"""Names and constants shared by the jobs.

Topic names, the local time offset and report labels are plain settings; every
function that uses them also takes them as arguments.
"""

# Local time of the shop: UTC+8 with no daylight saving.
LOCAL_UTC_OFFSET_HOURS = 8

# Length of one micro-batch, in seconds, when a stream is cut by arrival time.
BATCH_SECONDS = 10

# How long a date's set of admitted devices lives after its last admission.
SEEN_SET_TTL_HOURS = 24

# Log topics and the top-level section of an app-log line that routes a line to each,
# in this order: start, actions, displays, err, page.
LOG_TOPICS = (
    ("start", "STARTUP_LOG"),
    ("actions", "ACTIONS_LOG"),
    ("displays", "DISPLAY_LOG"),
    ("err", "ERROR_LOG"),
    ("page", "PAGE_LOG"),
)

# Topic names under which the raw tables are known to consumer groups.
APP_LOG_TOPIC = "app_raw_log"
ORDER_TOPIC = "order_info_changes"

# The consumer group that sums order value.
GMV_GROUP = "gmv_hourly"

# The shop's order table in the change feed.
ORDER_SCHEMA_NAME = "shopdb"
ORDER_TABLE_NAME = "order_info"

# Headline report rows: (id, display name) for active devices, new devices and order value.
DAILY_TOTALS_LABELS = (
    ("dau", "当日日活数"),
    ("new_mid", "新增设备数"),
    ("order_amount", "当日交易额"),
)
