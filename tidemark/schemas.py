"""Schemas and fixed labels shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# A stream record as a topic consumer sees it.
ENVELOPE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

# A record is identified by its position; rows equal on these are copies.
RECORD_KEY = ["topic", "partition", "offset"]
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]

# Topic names of the three logs and the consumer group that reads each.
ORDER_TOPIC = "shop-orders"
PAYMENT_TOPIC = "pay-records"
RECHARGE_TOPIC = "topup-events"
TOPIC_GROUPS = {
    ORDER_TOPIC: "order-metrics",
    PAYMENT_TOPIC: "payment-metrics",
    RECHARGE_TOPIC: "topup-metrics",
}

LOG_TOPICS = {
    "order_log": ORDER_TOPIC,
    "payment_log": PAYMENT_TOPIC,
    "recharge_log": RECHARGE_TOPIC,
}

# Table names inside a data folder.
ORDER_LOG = "order_log"
PAYMENT_LOG = "payment_log"
RECHARGE_LOG = "recharge_log"
IP_RANGES = "ip_ranges"
IP_RANGE_UPDATES = "ip_range_updates"
METRIC_STORE = "metric_store"
PROVINCE_CODES = "province_codes"
CONSUMER_OFFSETS = "consumer_offsets"
HOURLY_MONEY_REPORT = "hourly_money_report"

# Label for an order or top-up whose location cannot be found.
UNKNOWN = "UNKNOWN"

# The recharge service that counts as a request, and its success code.
RECHARGE_REQUEST = "sendRechargeReq"
RECHARGE_SUCCESS = "0000"

# Reject reasons, in the order they are tested.
SHORT_LINE = "short_line"
BAD_AMOUNT = "bad_amount"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
SHORT_DATE = "short_date"
SHORT_TIME = "short_time"

HOURLY_REPORT_SCHEMA = T.StructType([
    T.StructField("hour", T.StringType()),
    T.StructField("success_money", T.LongType()),
    T.StructField("success_count", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
