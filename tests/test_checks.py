"""Each rule family's job against the contract's predicates, on every publication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contract_model import Publication, first_broken, instant_of, uuid_of
from eventgate import contract as C
from eventgate.operators import checks

REASONS = C.STRICT_REASONS
ENVELOPE = [r for r in REASONS[3:27] if r.startswith(("missing_", "unsupported_")) or r.endswith("_type")]
ENVELOPE.remove("missing_kafka_timestamp")


def has_payload(p):
    return p.type in C.EVENT_TYPES and isinstance(p.event.get("payload"), dict)


# Job, its reason column, the reasons it may give, and the publications it covers.
FAMILIES = [
    (checks.json_object_check, "json_reason", REASONS[:3], lambda p: True),
    (checks.envelope_check, "envelope_reason", ENVELOPE, lambda p: isinstance(p.document, dict)),
    (checks.key_consistency_check, "key_reason", ["resource_key_mismatch"], lambda p: uuid_of(p.event.get("resourceId"))),
    (checks.future_skew_check, "skew_reason", REASONS[20:22], lambda p: not instant_of(p.event.get("occurredAt")).fault),
    (checks.nonblank_check, "holder_reason", REASONS[23:25], lambda p: "holderRef" in p.event),
    (checks.payload_check, "payload_reason", REASONS[27:], has_payload),
    (checks.integer_range_check, "units_reason", REASONS[39:], lambda p: has_payload(p) and p.type == C.REJECTED),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/publications.parquet")


@pytest.fixture(scope="module")
def publications(raw):
    rows = raw.select(*C.COORDINATES, "key", "value", F.unix_micros("timestamp")).collect()
    return {tuple(row[:3]): Publication(*row[3:]) for row in rows}


@pytest.mark.parametrize("job, column, reasons, covers", FAMILIES, ids=[family[1] for family in FAMILIES])
def test_reasons(raw, publications, job, column, reasons, covers):
    found = job(raw).select(*C.COORDINATES, column).collect()
    expected = {place: first_broken(p, reasons) for place, p in publications.items() if covers(p)}
    assert len(found) == len(expected)
    assert {tuple(row[:3]): row[3] for row in found} == expected
    assert set(expected.values()) - {None}


def test_uuids(raw, publications):
    found = checks.uuid_normalize(raw).select(*C.COORDINATES, "key_uuid", "event_id_uuid", "resource_id_uuid", "hold_id_uuid").collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == {
        place: tuple(map(uuid_of, (p.key, p.event.get("eventId"), p.event.get("resourceId"), p.payload.get("holdId"))))
        for place, p in publications.items()
    }


def test_instants(raw, publications):
    found = checks.utc_instant_normalize(raw).select(*C.COORDINATES, "field", "reason", F.unix_micros("ts"), "nanos", "canonical").collect()
    expected = {}
    for place, p in publications.items():
        for part, name, stem in (
            (p.event, "occurredAt", "occurred_at"),
            (p.payload, "expiresAt", "expires_at"),
            (p.payload, "scheduledExpiresAt", "scheduled_expires_at"),
        ):
            if name in part:
                fault, *values = instant_of(part[name])
                expected[*place, name] = (fault and fault.format(stem), *values)
    assert {tuple(row[:4]): tuple(row[4:]) for row in found} == expected
