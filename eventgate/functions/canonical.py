"""Canonical content of a valid event.

Compact JSON with no white space and non-ASCII left unescaped, keys in sorted
order (``eventId, eventType, eventVersion, holderRef, occurredAt, payload,
resourceId``), before the escape fix of
:func:`eventgate.functions.text.lower_control_escapes`. The payload holds only its type's contract fields, also sorted,
with nulls left out; one struct with the union of all payload fields, in
sorted order, therefore serves all five event types. Two publications carry
the same event exactly when their canonical texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "true"}


def canonical_json(
    *,
    event_id: Column,
    event_type: Column,
    event_version: Column,
    holder_ref: Column,
    occurred_at_text: Column,
    resource_id: Column,
    available_units: Column,
    expires_at_text: Column,
    hold_id: Column,
    reason: Column,
    requested_units: Column,
    scheduled_expires_at_text: Column,
) -> Column:
    payload = F.struct(
        available_units.alias("availableUnits"),
        expires_at_text.alias("expiresAt"),
        hold_id.alias("holdId"),
        reason.alias("reason"),
        requested_units.alias("requestedUnits"),
        scheduled_expires_at_text.alias("scheduledExpiresAt"),
    )
    document = F.struct(
        event_id.alias("eventId"),
        event_type.alias("eventType"),
        event_version.alias("eventVersion"),
        holder_ref.alias("holderRef"),
        occurred_at_text.alias("occurredAt"),
        payload.alias("payload"),
        resource_id.alias("resourceId"),
    )
    return F.to_json(document, _JSON_OPTIONS)
