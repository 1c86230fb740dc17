"""The reservation event contract as data.

Everything the validators, the canonical form and the writers need to know
about the event stream lives here: the record and table schemas, the five
event types and their payload fields, the ordered rejection reasons and the
time constants. The column builders in ``eventgate.functions`` and the jobs in
``eventgate.operators`` read these values instead of hard-coding them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five supported event types, in contract order.
EVENT_TYPES = (
    "RESERVATION_HOLD_CREATED",
    "RESERVATION_CONFIRMED",
    "RESERVATION_RELEASED",
    "RESERVATION_EXPIRED",
    "RESERVATION_REJECTED",
)
HOLD_CREATED, CONFIRMED, RELEASED, EXPIRED, REJECTED = EVENT_TYPES

# Contract payload fields of each event type.
PAYLOAD_FIELDS = {
    HOLD_CREATED: ("holdId", "expiresAt"),
    CONFIRMED: ("holdId",),
    RELEASED: ("holdId",),
    EXPIRED: ("holdId", "scheduledExpiresAt"),
    REJECTED: ("reason", "requestedUnits", "availableUnits"),
}

SUPPORTED_EVENT_VERSION = 1
REJECTION_REASON = "INSUFFICIENT_AVAILABILITY"
REQUESTED_UNITS = 1
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Event time may run at most this far ahead of broker time.
MAX_FUTURE_SKEW = "5 minutes"
WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "5 minutes"
DISTINCT_USERS_RSD = 0.05

# Strict rejection reasons, in the order the rules are checked (first failure wins).
STRICT_REASONS = (
    "invalid_raw_value_type",
    "invalid_json",
    "json_not_object",
    "missing_event_id",
    "invalid_event_id_type",
    "invalid_event_id",
    "missing_event_type",
    "invalid_event_type_type",
    "unsupported_event_type",
    "missing_event_version",
    "invalid_event_version_type",
    "unsupported_event_version",
    "missing_occurred_at",
    "invalid_occurred_at_type",
    "invalid_occurred_at",
    "occurred_at_not_utc",
    "missing_resource_id",
    "invalid_resource_id_type",
    "invalid_resource_id",
    "resource_key_mismatch",
    "missing_kafka_timestamp",
    "occurred_at_after_kafka_timestamp",
    "missing_holder_ref",
    "invalid_holder_ref_type",
    "empty_holder_ref",
    "missing_payload",
    "invalid_payload_type",
    "missing_holdId",
    "invalid_holdId_type",
    "invalid_holdId",
    "missing_expires_at",
    "invalid_expires_at_type",
    "invalid_expires_at",
    "expires_at_not_utc",
    "missing_scheduled_expires_at",
    "invalid_scheduled_expires_at_type",
    "invalid_scheduled_expires_at",
    "scheduled_expires_at_not_utc",
    "invalid_rejection_reason",
    "missing_requested_units",
    "invalid_requested_units_type",
    "invalid_requested_units",
    "missing_available_units",
    "invalid_available_units_type",
    "available_units_out_of_range",
    "invalid_available_units",
)

# Lenient reasons of the metrics path, in the order they are checked.
LENIENT_REASONS = (
    "invalid_json",
    "missing_event_id",
    "missing_event_type",
    "unsupported_event_type",
    "unsupported_event_version",
    "invalid_occurred_at",
    "missing_resource_id",
    "missing_holder_ref",
    "missing_payload",
    "missing_hold_id",
)

CONFLICT_REASON = "conflicting_event_id"

# Outcomes of a publication in one acceptance batch.
ACCEPTED, REPEAT, CONFLICT, INVALID = "accepted", "repeat", "conflict", "invalid"
DISPOSITIONS = (ACCEPTED, REPEAT, CONFLICT, INVALID)

# ---------------------------------------------------------------- schemas

BROKER_RECORD_SCHEMA = StructType(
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

RAW_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.fieldNames())
COORDINATES = ("topic", "partition", "offset")

TYPED_SCHEMA = StructType(
    [
        StructField("eventId", StringType()),
        StructField("eventType", StringType()),
        StructField("eventVersion", IntegerType()),
        StructField("occurredAt", TimestampType()),
        StructField("resourceId", StringType()),
        StructField("holderRef", StringType()),
        StructField("holdId", StringType()),
        StructField("expiresAt", TimestampType()),
        StructField("scheduledExpiresAt", TimestampType()),
        StructField("reason", StringType()),
        StructField("requestedUnits", LongType()),
        StructField("availableUnits", LongType()),
        StructField("canonical_json", StringType()),
    ]
)
TYPED_COLUMNS = tuple(TYPED_SCHEMA.fieldNames())

STRICT_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + TYPED_SCHEMA.fields
    + [StructField("valid", BooleanType()), StructField("validation_error", StringType())]
)

ACCEPTED_SCHEMA = StructType(
    TYPED_SCHEMA.fields + [f for f in RAW_SCHEMA.fields if f.name != "value"]
)
ACCEPTED_COLUMNS = tuple(ACCEPTED_SCHEMA.fieldNames())

QUARANTINE_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [
        StructField("eventId", StringType()),
        StructField("quarantine_key", StringType()),
        StructField("quarantine_reason", StringType()),
    ]
)
QUARANTINE_COLUMNS = tuple(QUARANTINE_SCHEMA.fieldNames())

# Fixed envelope schema of the lenient metrics path.
LENIENT_ENVELOPE_SCHEMA = StructType(
    [
        StructField("eventId", StringType()),
        StructField("eventType", StringType()),
        StructField("eventVersion", IntegerType()),
        StructField("occurredAt", StringType()),
        StructField("resourceId", StringType()),
        StructField("holderRef", StringType()),
        StructField("payload", MapType(StringType(), StringType())),
    ]
)

METRICS_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("event_type", StringType()),
        StructField("event_count", LongType()),
        StructField("distinct_users", LongType()),
    ]
)
