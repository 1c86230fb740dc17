"""The strict event contract as one predicate per rejection reason, used to check the Spark expressions.

The reason given to a publication is the first predicate that holds. The last
two read a unit count that the ones before them have found to be an integer.
Instants are microseconds since the epoch, with the nanoseconds left over.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from functools import cached_property
from typing import NamedTuple

from eventgate import contract as C

BROKEN = object()  # stands for text that is not one JSON document
WITH_HOLD = C.EVENT_TYPES[:4]
_HEX = "(?:-*[0-9A-Fa-f]){32}-*"
_UUID = re.compile(rf"urn:uuid:{_HEX}|{{{_HEX}}}|{_HEX}")
_INSTANT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?")


def uuid_of(value):
    return str(uuid.UUID(value)) if isinstance(value, str) and _UUID.fullmatch(value) else None


class Instant(NamedTuple):
    fault: str | None  # a pattern for the reason, completed with the field's name
    micros: int | None = None
    nanos: int | None = None
    text: str | None = None


def instant_of(value):
    if not isinstance(value, str):
        return Instant("invalid_{}_type")
    found = _INSTANT.fullmatch(value)
    if found and not found[8]:
        return Instant("{}_not_utc")
    try:
        moment = dt.datetime(*map(int, found.groups()[:6]))
        offset = dt.time.fromisoformat(found[8][1:] or "00:00")
    except (AttributeError, ValueError):
        return Instant("invalid_{}")
    if offset != dt.time():
        return Instant("{}_not_utc")
    digits = (found[7] or "").ljust(9, "0")
    shown = "" if not int(digits) else "." + (digits if int(digits[6:]) else digits[:6])
    micros = (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) + int(digits[:6])
    return Instant(None, micros, int(digits[6:]), value[:19] + shown + "Z")


class Publication:
    """A record with its JSON document; parts that are missing or of another type read as empty objects."""

    def __init__(self, key, text, broker_micros):
        self.key, self.text, self.broker_micros = key, text, broker_micros

    @cached_property
    def document(self):
        try:
            return json.loads(self.text, parse_constant=int)  # NaN and Infinity are no integers, so they raise
        except (TypeError, ValueError):
            return BROKEN

    @cached_property
    def event(self):
        return self.document if isinstance(self.document, dict) else {}

    @cached_property
    def payload(self):
        return self.event["payload"] if isinstance(self.event.get("payload"), dict) else {}

    @property
    def type(self):
        return self.event.get("eventType")

    @property
    def too_early(self):
        occurred = instant_of(self.event.get("occurredAt"))
        limits = (self.broker_micros, occurred.micros)
        return None not in limits and (occurred.micros, occurred.nanos) > (self.broker_micros + 300_000_000, 0)


def _integer(value):
    return type(value) is int


def _instant_rules(part, name, stem, types=None):
    """The four reasons of an instant, for all events or those of some types."""

    def when(test):
        return lambda p: (types is None or p.type in types) and test(getattr(p, part))

    faults = ("invalid_{}_type", "invalid_{}", "{}_not_utc")
    return {f"missing_{stem}": when(lambda fields: name not in fields)} | {
        fault.format(stem): when(lambda fields, fault=fault: instant_of(fields.get(name)).fault == fault) for fault in faults
    }


RULES = {
    "invalid_raw_value_type": lambda p: p.text is None,
    "invalid_json": lambda p: p.document is BROKEN,
    "json_not_object": lambda p: not isinstance(p.document, dict),
    "missing_event_id": lambda p: "eventId" not in p.event,
    "invalid_event_id_type": lambda p: not isinstance(p.event.get("eventId"), str),
    "invalid_event_id": lambda p: uuid_of(p.event.get("eventId")) is None,
    "missing_event_type": lambda p: "eventType" not in p.event,
    "invalid_event_type_type": lambda p: not isinstance(p.type, str),
    "unsupported_event_type": lambda p: p.type not in C.EVENT_TYPES,
    "missing_event_version": lambda p: "eventVersion" not in p.event,
    "invalid_event_version_type": lambda p: not _integer(p.event.get("eventVersion")),
    "unsupported_event_version": lambda p: p.event.get("eventVersion") != 1,
    **_instant_rules("event", "occurredAt", "occurred_at"),
    "missing_resource_id": lambda p: "resourceId" not in p.event,
    "invalid_resource_id_type": lambda p: not isinstance(p.event.get("resourceId"), str),
    "invalid_resource_id": lambda p: uuid_of(p.event.get("resourceId")) is None,
    "resource_key_mismatch": lambda p: uuid_of(p.key) is None or uuid_of(p.key) != uuid_of(p.event.get("resourceId")),
    "missing_kafka_timestamp": lambda p: p.broker_micros is None,
    "occurred_at_after_kafka_timestamp": lambda p: p.too_early,
    "missing_holder_ref": lambda p: "holderRef" not in p.event,
    "invalid_holder_ref_type": lambda p: not isinstance(p.event.get("holderRef"), str),
    "empty_holder_ref": lambda p: str(p.event.get("holderRef")).strip() == "",
    "missing_payload": lambda p: "payload" not in p.event,
    "invalid_payload_type": lambda p: not isinstance(p.event.get("payload"), dict),
    "missing_holdId": lambda p: p.type in WITH_HOLD and p.payload.get("holdId") is None,
    "invalid_holdId_type": lambda p: p.type in WITH_HOLD and not isinstance(p.payload.get("holdId"), str),
    "invalid_holdId": lambda p: p.type in WITH_HOLD and uuid_of(p.payload.get("holdId")) is None,
    **_instant_rules("payload", "expiresAt", "expires_at", [C.HOLD_CREATED]),
    **_instant_rules("payload", "scheduledExpiresAt", "scheduled_expires_at", [C.EXPIRED]),
    "invalid_rejection_reason": lambda p: p.type == C.REJECTED and p.payload.get("reason") != "INSUFFICIENT_AVAILABILITY",
    "missing_requested_units": lambda p: p.type == C.REJECTED and "requestedUnits" not in p.payload,
    "invalid_requested_units_type": lambda p: p.type == C.REJECTED and not _integer(p.payload.get("requestedUnits")),
    "invalid_requested_units": lambda p: p.type == C.REJECTED and p.payload.get("requestedUnits") != 1,
    "missing_available_units": lambda p: p.type == C.REJECTED and "availableUnits" not in p.payload,
    "invalid_available_units_type": lambda p: p.type == C.REJECTED and not _integer(p.payload.get("availableUnits")),
    "available_units_out_of_range": lambda p: p.type == C.REJECTED and not -(2**31) <= p.payload["availableUnits"] < 2**31,
    "invalid_available_units": lambda p: p.type == C.REJECTED and p.payload["availableUnits"] > 0,
}


def first_broken(publication, reasons=tuple(RULES)):
    """The first of the reasons that holds, or None."""
    return next((reason for reason in reasons if RULES[reason](publication)), None)


def typed_values(p):
    """The typed columns of a valid publication."""
    own = C.PAYLOAD_FIELDS[p.type]
    occurred = instant_of(p.event["occurredAt"])
    ends = {name: instant_of(p.payload[name]) for name in own if name.endswith("At")}
    payload = {name: p.payload[name] for name in own} | {name: end.text for name, end in ends.items()}
    if "holdId" in own:
        payload["holdId"] = uuid_of(payload["holdId"])
    envelope = {name: p.event[name] for name in ("eventType", "eventVersion", "holderRef")}
    envelope |= {name: uuid_of(p.event[name]) for name in ("eventId", "resourceId")}
    content = envelope | {"occurredAt": occurred.text, "payload": payload}
    text = json.dumps(content, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    absent = dict.fromkeys(name for fields in C.PAYLOAD_FIELDS.values() for name in fields)
    moments = {"occurredAt": occurred.micros} | {name: end.micros for name, end in ends.items()}
    return absent | envelope | payload | moments | {"canonical_json": text}


def validate(key, value, broker_micros):
    """The reason for rejection, or None and the typed values."""
    publication = Publication(key, value, broker_micros)
    reason = first_broken(publication)
    return reason, None if reason else typed_values(publication)
