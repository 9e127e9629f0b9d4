"""Column lists and schemas of the stored tables."""

from pyspark.sql import types as T

# The stored event table: 12 columns in load order.
EVENT_COLUMNS = [
    "id",
    "created_at",
    "ip_address",
    "device_id",
    "user_id",
    "uuid",
    "event_type",
    "device_type",
    "platform",
    "event_properties",
    "user_email",
    "metadata",
]

# Columns that only app events fill; an event with all three null is a web event.
APP_ONLY_COLUMNS = ["device_type", "platform", "event_properties"]

# Columns the stored event table declares not null.
EVENT_NOT_NULL = ["id", "created_at", "ip_address", "device_id", "uuid", "event_type"]

# JSON text columns of raw records.
JSON_COLUMNS = ["metadata", "event_properties"]

# The six campaign tags stored in the attribution table.
TAG_COLUMNS = [
    "utm_campaign",
    "utm_content",
    "utm_device",
    "utm_medium",
    "utm_source",
    "utm_term",
]

ATTRIBUTION_COLUMNS = ["user_id", "visited_at", *TAG_COLUMNS]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c == "created_at" else T.StringType(), True)
        for c in EVENT_COLUMNS
    ]
)

STAGED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("day", T.DateType(), True)])

SEQUENCE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ["id", "user_id", "previous_id", "next_id"]]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("nb_app_events", T.LongType(), True),
        T.StructField("nb_web_events", T.LongType(), True),
    ]
)

ATTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("visited_at", T.TimestampType(), True),
        *[T.StructField(c, T.StringType(), True) for c in TAG_COLUMNS],
    ]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("source_table", T.StringType(), True),
        T.StructField("request_day", T.DateType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("request_offset", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Source tables of the paged source and their storage names.
APP_SOURCE = "App events"
WEB_SOURCE = "Web events"
APP_SLUG = "app_events"
WEB_SLUG = "web_events"
