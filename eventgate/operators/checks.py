"""Each strict rule family as a table-level job.

Every job takes raw publications and returns one row per distinct publication
(topic, partition, offset) with a normalised value and a reason column. They
all build on the staged columns of :func:`eventgate.operators.strict.checked_publications`,
so each is a narrow projection followed by one de-duplication on the
coordinates; the wide raw value is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.functions import json as J
from eventgate.functions.instants import instant_from_parts
from eventgate.functions.text import is_blank
from eventgate.operators.strict import checked_publications, parsed_publications, strict_validate, units_reason

_COORDS = list(C.COORDINATES)


def distinct_publications(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows sharing coordinates are copies."""
    return df.dropDuplicates(list(C.COORDINATES))


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _s(name: str) -> Column:
    return F.col(f"_s_{name}")


def _is_json_object() -> Column:
    return F.col("_json_reason").isNull()


def json_object_check(raw: DataFrame) -> DataFrame:
    """``json_reason``: NULL value, malformed JSON, non-object JSON, or NULL for an object."""
    parsed = parsed_publications(raw)
    return distinct_publications(parsed.select(*_COORDS, F.col("_json_reason").alias("json_reason")))


def envelope_check(raw: DataFrame) -> DataFrame:
    """First failing presence, JSON type or allowed-value check of the envelope fields."""
    checked = checked_publications(raw)
    event_type = _s("eventType")
    version_kind, version = F.col("_k_eventVersion"), F.col("_i_eventVersion")
    rules = []
    for name, stem in (
        ("eventId", "event_id"),
        ("eventType", "event_type"),
        ("eventVersion", "event_version"),
        ("occurredAt", "occurred_at"),
        ("resourceId", "resource_id"),
        ("holderRef", "holder_ref"),
        ("payload", "payload"),
    ):
        rules.append((_t(name).isNull(), f"missing_{stem}"))
        if name == "eventVersion":
            rules.append((version_kind.isNull(), "invalid_event_version_type"))
            rules.append((version.isNull() | (version != C.SUPPORTED_EVENT_VERSION), "unsupported_event_version"))
        elif name == "payload":
            rules.append((~J.is_object(_t(name)), "invalid_payload_type"))
        else:
            rules.append((~J.is_string(_t(name)), f"invalid_{stem}_type"))
            if name == "eventType":
                rules.append((~event_type.isin(*C.EVENT_TYPES), "unsupported_event_type"))
    (first_condition, first_reason), *rest = rules
    chain = F.when(first_condition, F.lit(first_reason))
    for condition, reason in rest:
        chain = chain.when(condition, F.lit(reason))
    return distinct_publications(
        checked.filter(_is_json_object()).select(*_COORDS, chain.alias("envelope_reason"))
    )


def uuid_normalize(raw: DataFrame) -> DataFrame:
    """Canonical UUIDs of the record key and of the eventId, resourceId and holdId strings."""
    checked = checked_publications(raw)
    return distinct_publications(
        checked.select(
            *_COORDS,
            F.col("_u_key").alias("key_uuid"),
            F.col("_u_eventId").alias("event_id_uuid"),
            F.col("_u_resourceId").alias("resource_id_uuid"),
            F.col("_u_holdId").alias("hold_id_uuid"),
        )
    )


_INSTANT_FIELDS = (
    ("occurredAt", "occurred_at"),
    ("expiresAt", "expires_at"),
    ("scheduledExpiresAt", "scheduled_expires_at"),
)


def utc_instant_normalize(raw: DataFrame) -> DataFrame:
    """One row per publication and instant field present: timestamp, nanos, canonical text or reason."""
    checked = checked_publications(raw).filter(_is_json_object())
    entries = []
    for name, stem in _INSTANT_FIELDS:
        instant = instant_from_parts(_s(name), F.col(f"_ip_{name}"), J.is_string(_t(name)), stem).masked()
        entries.append(
            F.struct(
                F.lit(name).alias("field"),
                _t(name).isNotNull().alias("present"),
                instant.ts.alias("ts"),
                instant.nanos.alias("nanos"),
                instant.canonical.alias("canonical"),
                instant.reason.alias("reason"),
            )
        )
    exploded = checked.select(*_COORDS, F.explode(F.array(*entries)).alias("i"))
    present = exploded.filter("i.present").select(*_COORDS, "i.field", "i.ts", "i.nanos", "i.canonical", "i.reason")
    return present.dropDuplicates([*C.COORDINATES, "field"])


def key_consistency_check(raw: DataFrame) -> DataFrame:
    """``resource_key_mismatch`` unless the key's canonical UUID equals resourceId's."""
    checked = checked_publications(raw).filter(_is_json_object() & F.col("_u_resourceId").isNotNull())
    mismatch = F.col("_u_key").isNull() | (F.col("_u_key") != F.col("_u_resourceId"))
    return distinct_publications(
        checked.select(*_COORDS, F.when(mismatch, F.lit("resource_key_mismatch")).alias("key_reason"))
    )


def future_skew_check(raw: DataFrame) -> DataFrame:
    """Events more than five minutes ahead of broker time, to the nanosecond."""
    checked = checked_publications(raw).filter(
        _is_json_object() & _t("occurredAt").isNotNull() & F.col("_r_occurredAt").isNull()
    )
    limit = F.col("timestamp") + F.expr(f"INTERVAL {C.MAX_FUTURE_SKEW}")
    ahead = (F.col("_ts_occurredAt") > limit) | ((F.col("_ts_occurredAt") == limit) & (F.col("_ns_occurredAt") > 0))
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("missing_kafka_timestamp"))
        .when(ahead, F.lit("occurred_at_after_kafka_timestamp"))
    )
    return distinct_publications(checked.select(*_COORDS, reason.alias("skew_reason")))


def nonblank_check(raw: DataFrame) -> DataFrame:
    """holderRef must be a non-blank JSON string; it is returned untrimmed."""
    checked = checked_publications(raw).filter(_is_json_object() & _t("holderRef").isNotNull())
    reason = (
        F.when(~J.is_string(_t("holderRef")), F.lit("invalid_holder_ref_type"))
        .when(is_blank(_s("holderRef")), F.lit("empty_holder_ref"))
    )
    staged = checked.select(*_COORDS, _s("holderRef"), reason.alias("holder_reason"))
    return distinct_publications(
        staged.select(*_COORDS, "holder_reason", F.when(F.col("holder_reason").isNull(), _s("holderRef")).alias("holder"))
    )


def payload_check(raw: DataFrame) -> DataFrame:
    """First failing payload rule of the row's event type, and the typed payload fields."""
    checked = checked_publications(raw).filter(
        _is_json_object() & _s("eventType").isin(*C.EVENT_TYPES) & J.is_object(_t("payload"))
    )
    event_type = _s("eventType")
    ok = F.col("_payload_reason").isNull()
    rejected = event_type == C.REJECTED
    return distinct_publications(
        checked.select(
            *_COORDS,
            F.col("_payload_reason").alias("payload_reason"),
            F.when(ok & ~rejected, F.col("_u_holdId")).alias("hold_id"),
            F.when(ok & (event_type == C.HOLD_CREATED), F.col("_ts_expiresAt")).alias("expires_at"),
            F.when(ok & (event_type == C.EXPIRED), F.col("_ts_scheduledExpiresAt")).alias("scheduled_expires_at"),
            F.when(ok & rejected, _s("reason")).alias("reason"),
            F.when(ok & rejected, F.col("_i_requestedUnits")).alias("requested_units"),
            F.when(ok & rejected, F.col("_i_availableUnits")).alias("available_units"),
        )
    )


def integer_range_check(raw: DataFrame) -> DataFrame:
    """Unit counts of rejections: true JSON integers, requested 1, available a non-positive int32."""
    checked = checked_publications(raw).filter(
        _is_json_object() & (_s("eventType") == C.REJECTED) & J.is_object(_t("payload"))
    )
    staged = checked.select(*_COORDS, "_i_requestedUnits", "_i_availableUnits", units_reason().alias("units_reason"))
    ok = F.col("units_reason").isNull()
    return distinct_publications(
        staged.select(
            *_COORDS,
            "units_reason",
            F.when(ok, F.col("_i_requestedUnits")).alias("requested_units"),
            F.when(ok, F.col("_i_availableUnits")).alias("available_units"),
        )
    )


def canonical_content(raw: DataFrame) -> DataFrame:
    """Canonical event id and content of each strictly valid publication."""
    validated = strict_validate(raw).filter("valid")
    return distinct_publications(validated.select(*_COORDS, "eventId", "canonical_json"))
