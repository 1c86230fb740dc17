"""Strict validation of raw publications, entirely in native Spark expressions.

``strict_validate`` applies the 46 ordered rules of the event contract to every
raw row and returns, for valid rows, the 13 typed columns and the canonical
content, and for invalid rows the first failing reason with all typed columns
NULL. The work is a chain of projections: the value is parsed once into a
variant, fields are read from it, and a single ``CASE`` chain picks the first
failure. There is no Python in the plan, so it stays inside whole-stage code
generation and scales with the number of input splits.

The individual checks are also exposed as table jobs (``json_object_check``,
``envelope_check`` and so on); each reuses the same staged columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.functions import json as J
from eventgate.functions.canonical import canonical_json
from eventgate.functions.text import lower_control_escapes
from eventgate.functions.instants import instant_from_parts, instant_parts, is_zoned
from eventgate.functions.text import is_blank
from eventgate.functions.uuids import format_uuid, uuid_digits
from eventgate.plans.steps import evaluated, spread

_ENVELOPE_PATHS = {
    "eventId": "$.eventId",
    "eventType": "$.eventType",
    "eventVersion": "$.eventVersion",
    "occurredAt": "$.occurredAt",
    "resourceId": "$.resourceId",
    "holderRef": "$.holderRef",
    "payload": "$.payload",
    "holdId": "$.payload.holdId",
    "expiresAt": "$.payload.expiresAt",
    "scheduledExpiresAt": "$.payload.scheduledExpiresAt",
    "reason": "$.payload.reason",
    "requestedUnits": "$.payload.requestedUnits",
    "availableUnits": "$.payload.availableUnits",
}
_VERSION_TOKEN_SCHEMA = "eventVersion string"
_UNITS_TOKEN_SCHEMA = "payload struct<requestedUnits: string, availableUnits: string>"


def _v(name: str) -> Column:
    return F.col(f"_v_{name}")


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _s(name: str) -> Column:
    return F.col(f"_s_{name}")


def parsed_publications(raw: DataFrame) -> DataFrame:
    """Raw columns plus the strictly parsed document and per-field variants and types.

    Stage 1 parses each value once; stage 2 reads each contract field from the
    variant. Later stages only reference these columns, so the parse is not
    repeated.
    """
    raw_cols = [F.col(c) for c in C.RAW_COLUMNS]
    stage1 = spread(raw).select(*raw_cols, J.parse_strict(F.col("value")).alias("_doc"))
    is_object = F.col("_doc").isNotNull() & J.is_object_text(F.col("value"))
    json_reason = (
        F.when(F.col("value").isNull(), F.lit("invalid_raw_value_type"))
        .when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(~is_object, F.lit("json_not_object"))
    )
    fields = [J.field(F.when(is_object, F.col("_doc")), p).alias(f"_v_{n}") for n, p in _ENVELOPE_PATHS.items()]
    stage2 = stage1.select(*raw_cols, json_reason.alias("_json_reason"), *fields)
    types = [J.json_type(_v(n)).alias(f"_t_{n}") for n in _ENVELOPE_PATHS]
    return stage2.select(*raw_cols, "_json_reason", *[_v(n) for n in _ENVELOPE_PATHS], *types)


def _field_values(parsed: DataFrame) -> DataFrame:
    """Stage 3: string values and integer kinds of every field.

    The per-field variants are not carried further: each holds a copy of the
    document's key dictionary, and copying them through every later stage
    would dominate the cost.
    """
    strings = [
        J.string_value(_v(n), _t(n)).alias(f"_s_{n}")
        for n in ("eventId", "eventType", "occurredAt", "resourceId", "holderRef", "holdId", "expiresAt", "scheduledExpiresAt", "reason")
    ]
    version_tokens = J.number_tokens(F.col("value"), _VERSION_TOKEN_SCHEMA, J.is_wide_number(_t("eventVersion")))
    units_tokens = J.number_tokens(
        F.col("value"), _UNITS_TOKEN_SCHEMA, J.is_wide_number(_t("requestedUnits")) | J.is_wide_number(_t("availableUnits"))
    )
    version_kind = J.integer_kind(_t("eventVersion"), version_tokens["eventVersion"])
    requested_kind = J.integer_kind(_t("requestedUnits"), units_tokens["payload"]["requestedUnits"])
    available_kind = J.integer_kind(_t("availableUnits"), units_tokens["payload"]["availableUnits"])
    kept = [c for c in parsed.columns if not c.startswith("_v_")]
    return parsed.select(
        *kept,
        *strings,
        version_kind.alias("_k_eventVersion"),
        J.integer_value(_v("eventVersion"), version_kind).alias("_i_eventVersion"),
        requested_kind.alias("_k_requestedUnits"),
        J.integer_value(_v("requestedUnits"), requested_kind).alias("_i_requestedUnits"),
        available_kind.alias("_k_availableUnits"),
        J.integer_value(_v("availableUnits"), available_kind).alias("_i_availableUnits"),
    )


def _missing(name: str) -> Column:
    """The key is absent (a JSON null is present, with type VOID)."""
    return _t(name).isNull()


def _not_string(name: str) -> Column:
    return ~J.is_string(_t(name))


_UUID_FIELDS = ("eventId", "resourceId", "holdId")
_INSTANT_STEMS = {
    "occurredAt": "occurred_at",
    "expiresAt": "expires_at",
    "scheduledExpiresAt": "scheduled_expires_at",
}


def _normalised(df: DataFrame) -> DataFrame:
    """Stages 4 and 5: UUID digits and instant shape tests, then canonical ids and instant parts.

    Each string pass, regex and date parse runs once per row here; the rule
    chain only reads the resulting columns.
    """
    id_sources = {n: _s(n) for n in _UUID_FIELDS} | {"key": F.col("key")}
    digits = [uuid_digits(text).alias(f"_x_{n}") for n, text in id_sources.items()]
    zoned = [is_zoned(_s(n)).alias(f"_z_{n}") for n in _INSTANT_STEMS]
    stage4 = df.select("*", *digits, *zoned)
    ids = [format_uuid(F.col(f"_x_{n}")).alias(f"_u_{n}") for n in id_sources]
    parts = [instant_parts(_s(n), F.col(f"_z_{n}")).alias(f"_ip_{n}") for n in _INSTANT_STEMS]
    return stage4.select("*", *ids, *parts)


def _instant(name: str):
    return instant_from_parts(_s(name), F.col(f"_ip_{name}"), J.is_string(_t(name)), _INSTANT_STEMS[name])


def _rules(df: DataFrame) -> DataFrame:
    """Stage 5: instants, each rule's reason, and the first failure."""
    event_type = _s("eventType")
    occurred = _instant("occurredAt")
    expires = _instant("expiresAt")
    scheduled = _instant("scheduledExpiresAt")
    staged = _normalised(df).select(
        "*",
        occurred.reason.alias("_r_occurredAt"),
        occurred.ts.alias("_ts_occurredAt"),
        occurred.nanos.alias("_ns_occurredAt"),
        occurred.canonical.alias("_c_occurredAt"),
        expires.reason.alias("_r_expiresAt"),
        expires.ts.alias("_ts_expiresAt"),
        expires.canonical.alias("_c_expiresAt"),
        scheduled.reason.alias("_r_scheduledExpiresAt"),
        scheduled.ts.alias("_ts_scheduledExpiresAt"),
        scheduled.canonical.alias("_c_scheduledExpiresAt"),
    )
    limit = F.col("timestamp") + F.expr(f"INTERVAL {C.MAX_FUTURE_SKEW}")
    too_far_ahead = (F.col("_ts_occurredAt") > limit) | (
        (F.col("_ts_occurredAt") == limit) & (F.col("_ns_occurredAt") > 0)
    )
    not_rejected = event_type != C.REJECTED

    envelope = [
        (_missing("eventId"), "missing_event_id"),
        (_not_string("eventId"), "invalid_event_id_type"),
        (F.col("_u_eventId").isNull(), "invalid_event_id"),
        (_missing("eventType"), "missing_event_type"),
        (_not_string("eventType"), "invalid_event_type_type"),
        (~event_type.isin(*C.EVENT_TYPES), "unsupported_event_type"),
        (_missing("eventVersion"), "missing_event_version"),
        (F.col("_k_eventVersion").isNull(), "invalid_event_version_type"),
        (F.col("_i_eventVersion").isNull() | (F.col("_i_eventVersion") != C.SUPPORTED_EVENT_VERSION), "unsupported_event_version"),
        (_missing("occurredAt"), "missing_occurred_at"),
    ]
    after_occurred = [
        (_missing("resourceId"), "missing_resource_id"),
        (_not_string("resourceId"), "invalid_resource_id_type"),
        (F.col("_u_resourceId").isNull(), "invalid_resource_id"),
        (F.col("_u_key").isNull() | (F.col("_u_key") != F.col("_u_resourceId")), "resource_key_mismatch"),
        (F.col("timestamp").isNull(), "missing_kafka_timestamp"),
        (too_far_ahead, "occurred_at_after_kafka_timestamp"),
        (_missing("holderRef"), "missing_holder_ref"),
        (_not_string("holderRef"), "invalid_holder_ref_type"),
        (is_blank(_s("holderRef")), "empty_holder_ref"),
        (_missing("payload"), "missing_payload"),
        (~J.is_object(_t("payload")), "invalid_payload_type"),
    ]
    chain = F.when(F.col("_json_reason").isNotNull(), F.col("_json_reason"))
    for cond, reason in envelope:
        chain = chain.when(cond, F.lit(reason))
    chain = chain.when(F.col("_r_occurredAt").isNotNull(), F.col("_r_occurredAt"))
    for cond, reason in after_occurred:
        chain = chain.when(cond, F.lit(reason))
    chain = chain.when(F.coalesce(F.col("_payload_reason"), F.lit("")) != "", F.col("_payload_reason"))

    staged = staged.select("*", _payload_reason(event_type, not_rejected).alias("_payload_reason"))
    return staged.select("*", chain.alias("validation_error"))


def _payload_reason(event_type: Column, not_rejected: Column) -> Column:
    """First failing payload rule (28-46) for the row's event type, else NULL."""
    hold_missing = _missing("holdId") | (_t("holdId") == "VOID")
    units = units_reason()
    return (
        F.when(not_rejected & hold_missing, F.lit("missing_holdId"))
        .when(not_rejected & ~J.is_string(_t("holdId")), F.lit("invalid_holdId_type"))
        .when(not_rejected & F.col("_u_holdId").isNull(), F.lit("invalid_holdId"))
        .when((event_type == C.HOLD_CREATED) & _missing("expiresAt"), F.lit("missing_expires_at"))
        .when(event_type == C.HOLD_CREATED, F.col("_r_expiresAt"))
        .when((event_type == C.EXPIRED) & _missing("scheduledExpiresAt"), F.lit("missing_scheduled_expires_at"))
        .when(event_type == C.EXPIRED, F.col("_r_scheduledExpiresAt"))
        .when(
            (event_type == C.REJECTED) & ~F.coalesce(_s("reason") == C.REJECTION_REASON, F.lit(False)),
            F.lit("invalid_rejection_reason"),
        )
        .when(event_type == C.REJECTED, units)
    )


def units_reason() -> Column:
    """First failing unit-count rule (40-46) of a rejection, else NULL."""
    req_kind, req = F.col("_k_requestedUnits"), F.col("_i_requestedUnits")
    avail_kind, avail = F.col("_k_availableUnits"), F.col("_i_availableUnits")
    return (
        F.when(_t("requestedUnits").isNull(), F.lit("missing_requested_units"))
        .when(req_kind.isNull(), F.lit("invalid_requested_units_type"))
        .when(req.isNull() | (req != C.REQUESTED_UNITS), F.lit("invalid_requested_units"))
        .when(_t("availableUnits").isNull(), F.lit("missing_available_units"))
        .when(avail_kind.isNull(), F.lit("invalid_available_units_type"))
        .when(avail.isNull() | ~avail.between(C.INT32_MIN, C.INT32_MAX), F.lit("available_units_out_of_range"))
        .when(avail > 0, F.lit("invalid_available_units"))
    )


def checked_publications(raw: DataFrame) -> DataFrame:
    """Every staged column of strict validation plus ``validation_error``.

    The building block of all check jobs; callers select what they need and
    Catalyst prunes the rest.
    """
    return evaluated(_rules(_field_values(parsed_publications(raw))))


def _typed_columns(event_type: Column) -> list[tuple[str, Column]]:
    rejected = event_type == C.REJECTED
    hold_id = F.when(~rejected, F.col("_u_holdId"))
    expires_at = F.when(event_type == C.HOLD_CREATED, F.col("_ts_expiresAt"))
    expires_text = F.when(event_type == C.HOLD_CREATED, F.col("_c_expiresAt"))
    scheduled = F.when(event_type == C.EXPIRED, F.col("_ts_scheduledExpiresAt"))
    scheduled_text = F.when(event_type == C.EXPIRED, F.col("_c_scheduledExpiresAt"))
    reason = F.when(rejected, _s("reason"))
    requested = F.when(rejected, F.col("_i_requestedUnits"))
    available = F.when(rejected, F.col("_i_availableUnits"))
    version = F.col("_i_eventVersion").cast("int")
    content = canonical_json(
        event_id=F.col("_u_eventId"),
        event_type=event_type,
        event_version=version,
        holder_ref=_s("holderRef"),
        occurred_at_text=F.col("_c_occurredAt"),
        resource_id=F.col("_u_resourceId"),
        available_units=available,
        expires_at_text=expires_text,
        hold_id=hold_id,
        reason=reason,
        requested_units=requested,
        scheduled_expires_at_text=scheduled_text,
    )
    return [
        ("eventId", F.col("_u_eventId")),
        ("eventType", event_type),
        ("eventVersion", version),
        ("occurredAt", F.col("_ts_occurredAt")),
        ("resourceId", F.col("_u_resourceId")),
        ("holderRef", _s("holderRef")),
        ("holdId", hold_id),
        ("expiresAt", expires_at),
        ("scheduledExpiresAt", scheduled),
        ("reason", reason),
        ("requestedUnits", requested),
        ("availableUnits", available),
        ("canonical_json", content),
    ]


def strict_validate(raw: DataFrame) -> DataFrame:
    """Apply the full strict contract to every raw row (one output row per input row).

    Output: the six raw columns, the 13 typed columns (all NULL for an invalid
    row), ``valid`` and ``validation_error``.
    """
    checked = _rules(_field_values(parsed_publications(raw)))
    valid = F.col("validation_error").isNull()
    typed = checked.select(
        *[F.col(c) for c in C.RAW_COLUMNS],
        *[F.when(valid, column).alias(name) for name, column in _typed_columns(_s("eventType"))],
        valid.alias("valid"),
        F.col("validation_error"),
    )
    # Spark's JSON writer escapes a few control characters with upper-case hex;
    # the canonical form uses lower case. Fixed in its own step so the JSON is
    # written once.
    return evaluated(typed.withColumn("canonical_json", lower_control_escapes(F.col("canonical_json"))))
