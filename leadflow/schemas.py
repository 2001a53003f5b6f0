"""Declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# A lead as posted by clients and carried in the failure queue.
LEAD = StructType(
    [
        StructField(
            "Id",
            StructType(
                [
                    StructField("Sequence", StringType()),
                    StructField("Source", StringType()),
                    StructField("Name", StringType()),
                ]
            ),
        ),
        StructField("Val", StringType()),
    ]
)

# The failure-queue message body: {"LeadData": <lead>, "RequestId": "<uuid>"}.
ENVELOPE = StructType(
    [StructField("LeadData", LEAD), StructField("RequestId", StringType())]
)

# Fixed schema of a message-broker (Kafka-compatible) batch source.
QUEUE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

TRACKING = StructType(
    [
        StructField("request_id", StringType()),
        StructField("retry_count", IntegerType()),
        StructField("last_retry_status", StringType()),
        StructField("last_response", StringType()),
        StructField("create_ts", TimestampNTZType()),
        StructField("updated_ts", TimestampNTZType()),
    ]
)
TRACKING_COLUMNS = [f.name for f in TRACKING.fields]

TOKEN_REQUESTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

TOKENS = StructType(
    [
        StructField("ip", StringType()),
        StructField("token", StringType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("expires_at", TimestampNTZType()),
        StructField("seq", LongType()),
    ]
)

SUBMISSIONS = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("query", StringType()),
        StructField("auth_token", StringType()),
        StructField("auth_id", StringType()),
        StructField("body", StringType()),
    ]
)

DELIVERY_RESPONSES = StructType(
    [
        StructField("seq", LongType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
        StructField("error_kind", StringType()),
        StructField("error", StringType()),
        StructField("queue_error", StringType()),
    ]
)

RETRY_RESPONSES = StructType(
    [
        StructField("request_id", StringType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
        StructField("error_kind", StringType()),
        StructField("error", StringType()),
    ]
)

# Call results captured by a transport: one row per call.
RESPONSE_FIELDS = StructType(
    [
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
        StructField("error_kind", StringType()),
        StructField("error", StringType()),
    ]
)

DELIVERY_CALLS = StructType(
    [
        StructField("seq", LongType()),
        StructField("attempt", IntegerType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("answered_at", TimestampNTZType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
        StructField("error_kind", StringType()),
        StructField("error", StringType()),
    ]
)

#: The tracking table as it stood at several times.
TRACKING_HISTORY = StructType([*TRACKING.fields, StructField("snapshot_at", TimestampNTZType())])

TABLES = {
    "delivery_calls": DELIVERY_CALLS,
    "tracking_history": TRACKING_HISTORY,
    "token_requests": TOKEN_REQUESTS,
    "submissions": SUBMISSIONS,
    "delivery_responses": DELIVERY_RESPONSES,
    "lead_queue": QUEUE,
    "lead_tracking": TRACKING,
    "retry_responses": RETRY_RESPONSES,
}

__all__ = [
    "DELIVERY_CALLS",
    "DELIVERY_RESPONSES",
    "ENVELOPE",
    "LEAD",
    "QUEUE",
    "RESPONSE_FIELDS",
    "RETRY_RESPONSES",
    "SUBMISSIONS",
    "TABLES",
    "TOKENS",
    "TOKEN_REQUESTS",
    "TRACKING",
    "TRACKING_COLUMNS",
    "TRACKING_HISTORY",
]
