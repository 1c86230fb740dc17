"""Strict validation: every reason in order, canonical content, and a brute-force model check."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import contract_model as M
from conftest import BROKER_TIME, DROP, EVENT, HOLD, RESOURCE, data_dir, envelope, raw_frame, raw_row
from eventgate import contract as C
from eventgate.operators import checks
from eventgate.operators.strict import strict_validate

REJECTED_PAYLOAD = {"reason": "INSUFFICIENT_AVAILABILITY", "requestedUnits": 1, "availableUnits": 0}


def rejected(**payload_changes):
    payload = dict(REJECTED_PAYLOAD)
    for name, value in payload_changes.items():
        if value is DROP:
            payload.pop(name)
        else:
            payload[name] = value
    return envelope(eventType="RESERVATION_REJECTED", payload=payload)


def expired(**payload_changes):
    payload = {"holdId": HOLD, "scheduledExpiresAt": "2026-09-20T11:59:00Z"}
    payload.update(payload_changes)
    payload = {k: v for k, v in payload.items() if v is not DROP}
    return envelope(eventType="RESERVATION_EXPIRED", payload=payload)


def created(**payload_changes):
    payload = {"holdId": HOLD, "expiresAt": "2026-09-20T12:15:00Z"}
    payload.update(payload_changes)
    payload = {k: v for k, v in payload.items() if v is not DROP}
    return envelope(payload=payload)


# One case per reason, in rule order. Each row changes one thing in a valid envelope.
REASON_CASES = [
    ("invalid_raw_value_type", raw_row(None)),
    ("invalid_json", raw_row("not-json")),
    ("json_not_object", raw_row("[1, 2]")),
    ("missing_event_id", raw_row(envelope(eventId=DROP))),
    ("invalid_event_id_type", raw_row(envelope(eventId=12))),
    ("invalid_event_id", raw_row(envelope(eventId="bad-1"))),
    ("missing_event_type", raw_row(envelope(eventType=DROP))),
    ("invalid_event_type_type", raw_row(envelope(eventType=True))),
    ("unsupported_event_type", raw_row(envelope(eventType="reservation_confirmed"))),
    ("missing_event_version", raw_row(envelope(eventVersion=DROP))),
    ("invalid_event_version_type", raw_row(envelope(eventVersion="1"))),
    ("unsupported_event_version", raw_row(envelope(eventVersion=2))),
    ("missing_occurred_at", raw_row(envelope(occurredAt=DROP))),
    ("invalid_occurred_at_type", raw_row(envelope(occurredAt=None))),
    ("invalid_occurred_at", raw_row(envelope(occurredAt="yesterday"))),
    ("occurred_at_not_utc", raw_row(envelope(occurredAt="2026-09-20T12:00:00"))),
    ("missing_resource_id", raw_row(envelope(resourceId=DROP))),
    ("invalid_resource_id_type", raw_row(envelope(resourceId=7))),
    ("invalid_resource_id", raw_row(envelope(resourceId="resource-1"))),
    ("resource_key_mismatch", raw_row(envelope(), key=EVENT)),
    ("missing_kafka_timestamp", raw_row(envelope(), timestamp=None)),
    ("occurred_at_after_kafka_timestamp", raw_row(envelope(occurredAt="2026-09-20T12:05:00.000000001Z"))),
    ("missing_holder_ref", raw_row(envelope(holderRef=DROP))),
    ("invalid_holder_ref_type", raw_row(envelope(holderRef=None))),
    ("empty_holder_ref", raw_row(envelope(holderRef=" \t "))),
    ("missing_payload", raw_row(envelope(payload=DROP))),
    ("invalid_payload_type", raw_row(envelope(payload=[]))),
    ("missing_holdId", raw_row(created(holdId=None))),
    ("invalid_holdId_type", raw_row(created(holdId=5))),
    ("invalid_holdId", raw_row(created(holdId="hold-1"))),
    ("missing_expires_at", raw_row(created(expiresAt=DROP))),
    ("invalid_expires_at_type", raw_row(created(expiresAt=True))),
    ("invalid_expires_at", raw_row(created(expiresAt="2026-02-30T00:00:00Z"))),
    ("expires_at_not_utc", raw_row(created(expiresAt="2026-09-20T14:15:00+02:00"))),
    ("missing_scheduled_expires_at", raw_row(expired(scheduledExpiresAt=DROP))),
    ("invalid_scheduled_expires_at_type", raw_row(expired(scheduledExpiresAt=1))),
    ("invalid_scheduled_expires_at", raw_row(expired(scheduledExpiresAt="0000-01-01T00:00:00Z"))),
    ("scheduled_expires_at_not_utc", raw_row(expired(scheduledExpiresAt="2026-09-20T11:59:00"))),
    ("invalid_rejection_reason", raw_row(rejected(reason=DROP))),
    ("missing_requested_units", raw_row(rejected(requestedUnits=DROP))),
    ("invalid_requested_units_type", raw_row(rejected(requestedUnits="1"))),
    ("invalid_requested_units", raw_row(rejected(requestedUnits=2))),
    ("missing_available_units", raw_row(rejected(availableUnits=DROP))),
    ("invalid_available_units_type", raw_row(rejected(availableUnits=1.0))),
    ("available_units_out_of_range", raw_row(rejected(availableUnits=2**31))),
    ("invalid_available_units", raw_row(rejected(availableUnits=1))),
]

VALID_CASES = [
    raw_row(envelope()),
    raw_row(envelope(occurredAt="2026-09-20T12:05:00Z")),
    raw_row(envelope(occurredAt="2000-01-01T00:00:00.123Z")),
    raw_row(rejected(availableUnits=-(2**31))),
    raw_row(rejected(extra="ignored") | {"schemaHint": "v1"}),
    raw_row(envelope(eventType="RESERVATION_CONFIRMED", payload={"holdId": HOLD, "other": [1]})),
    raw_row(expired()),
]


def _reasons(spark, rows):
    out = strict_validate(raw_frame(spark, rows)).select("offset", "validation_error").collect()
    return {r.offset: r.validation_error for r in out}


def test_every_reason_in_contract_order(spark):
    assert [reason for reason, _ in REASON_CASES] == list(C.STRICT_REASONS)
    rows = [row[:4] + (i,) + row[5:] for i, (_, row) in enumerate(REASON_CASES)]
    got = _reasons(spark, rows)
    assert [got[i] for i in range(len(rows))] == [reason for reason, _ in REASON_CASES]


def test_valid_rows_pass(spark):
    rows = [row[:4] + (i,) + row[5:] for i, row in enumerate(VALID_CASES)]
    assert set(_reasons(spark, rows).values()) == {None}


@pytest.mark.parametrize(
    "value, expected",
    [
        ('{"eventId":NaN}', "invalid_json"),
        (json.dumps(envelope()) + " x", "invalid_json"),
        (json.dumps(envelope())[:-1] + ",}", "invalid_json"),
        ("", "invalid_json"),
        ("  " + json.dumps(envelope()) + "\n", None),
        (json.dumps(envelope(eventVersion=1)).replace('"eventVersion": 1', '"eventVersion": 1.0'), "invalid_event_version_type"),
        (json.dumps(envelope()).replace('"eventVersion": 1', '"eventVersion": 2, "eventVersion": 1'), None),
        (json.dumps(rejected(availableUnits=-(2**70))), "available_units_out_of_range"),
        (json.dumps(rejected(availableUnits=10**44)), "available_units_out_of_range"),
        (json.dumps(rejected(availableUnits=-(2**31) - 1)), "available_units_out_of_range"),
        (json.dumps(rejected(requestedUnits=True)), "invalid_requested_units_type"),
        (json.dumps(envelope(holderRef="　 \x1c")), "empty_holder_ref"),
        (json.dumps(envelope(holderRef="élève ")), None),
        (json.dumps(envelope(eventId="{" + EVENT.upper() + "}")), None),
        (json.dumps(envelope(eventId="urn:uuid:" + EVENT.replace("-", ""))), None),
        (json.dumps(envelope(eventId=EVENT + " ")), "invalid_event_id"),
        (json.dumps(envelope(occurredAt="2026-09-20T12:00:00-00:00")), None),
        (json.dumps(envelope(occurredAt="2026-02-30T00:00:00")), "occurred_at_not_utc"),
        (json.dumps(envelope(occurredAt="2026-02-30T00:00:00Z")), "invalid_occurred_at"),
        (json.dumps(envelope(occurredAt="2026-09-20T12:00:00+24:00")), "invalid_occurred_at"),
        (json.dumps(envelope(eventType=DROP, eventId=DROP)), "missing_event_id"),
        (json.dumps(envelope(holderRef=DROP, payload=DROP)), "missing_holder_ref"),
    ],
)
def test_edge_cases_match_model(spark, value, expected):
    row = raw_row(value)
    assert _reasons(spark, [row])[41] == expected
    assert M.validate(row[0], row[1], int(BROKER_TIME.timestamp()) * 1_000_000)[0] == expected


def _canonical(spark, values):
    rows = [raw_row(v, offset=i) for i, v in enumerate(values)]
    out = strict_validate(raw_frame(spark, rows)).select("offset", "canonical_json", "validation_error").collect()
    by_offset = {r.offset: r for r in out}
    assert all(by_offset[i].validation_error is None for i in range(len(values))), out
    return [by_offset[i].canonical_json for i in range(len(values))]


def test_canonical_text_is_pinned(spark):
    got = _canonical(
        spark,
        [
            envelope(occurredAt="2026-09-20T12:00:00.123Z"),
            envelope(occurredAt="2026-09-20T12:00:00.000000000Z"),
            envelope(occurredAt="2026-09-20T11:59:59.123456789Z"),
            rejected(),
        ],
    )
    assert got[0] == (
        '{"eventId":"%s","eventType":"RESERVATION_HOLD_CREATED","eventVersion":1,"holderRef":"customer-42",'
        '"occurredAt":"2026-09-20T12:00:00.123000Z","payload":{"expiresAt":"2026-09-20T12:15:00Z",'
        '"holdId":"%s"},"resourceId":"%s"}' % (EVENT, HOLD, RESOURCE)
    )
    assert '"occurredAt":"2026-09-20T12:00:00Z"' in got[1]
    assert '"occurredAt":"2026-09-20T11:59:59.123456789Z"' in got[2]
    assert '"payload":{"availableUnits":0,"reason":"INSUFFICIENT_AVAILABILITY","requestedUnits":1}' in got[3]


def test_equivalent_spellings_share_canonical_content(spark):
    base = envelope(occurredAt="2026-09-20T12:00:00.5Z")
    respelled = {
        "schemaHint": "v1",
        "payload": {"expiresAt": "2026-09-20T12:15:00.000+00:00", "holdId": HOLD.upper(), "note": "x"},
        "holderRef": "customer-42",
        "resourceId": RESOURCE.replace("-", ""),
        "occurredAt": "2026-09-20T12:00:00.500000000+00:00",
        "eventVersion": 1,
        "eventType": "RESERVATION_HOLD_CREATED",
        "eventId": "{" + EVENT.upper() + "}",
    }
    spaced = json.dumps(base, indent=2)
    one_nano = envelope(occurredAt="2026-09-20T12:00:00.500000001Z")
    got = _canonical(spark, [base, respelled, spaced, one_nano])
    assert got[0] == got[1] == got[2]
    assert got[3] != got[0]


def test_canonical_escapes_match_python(spark):
    # Made-up holder text with control characters, quotes and non-ASCII letters.
    holder = 'a\x0bb\x1fc"d\\u000Beé \x7f\n'
    got = _canonical(spark, [envelope(holderRef=holder)])[0]
    reason, typed = M.validate(RESOURCE, json.dumps(envelope(holderRef=holder)), int(BROKER_TIME.timestamp()) * 1_000_000)
    assert reason is None
    assert got == typed["canonical_json"]


def test_invalid_rows_keep_no_typed_values(spark):
    out = strict_validate(raw_frame(spark, [raw_row(envelope(), key="not-a-uuid")])).first()
    assert out.validation_error == "resource_key_mismatch"
    assert all(out[c] is None for c in C.TYPED_COLUMNS)
    assert out.value is not None and out.valid is False


def test_no_python_in_the_plan(spark):
    plan = strict_validate(raw_frame(spark, [raw_row(envelope())]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force_model(spark, scale):
    raw = spark.read.parquet(f"{data_dir(scale)}/publications.parquet")
    out = strict_validate(raw).select(
        "key", "value", F.unix_micros("timestamp").alias("ts"), "validation_error", "canonical_json",
        F.unix_micros("occurredAt").alias("occ"), F.unix_micros("expiresAt").alias("exp"),
        F.unix_micros("scheduledExpiresAt").alias("sch"), "holdId", "availableUnits", "eventId",
    ).collect()
    mismatches = collections.Counter()
    for r in out:
        reason, typed = M.validate(r.key, r.value, r.ts)
        expected = (reason,) + (
            (typed["canonical_json"], typed["occurredAt"], typed["expiresAt"], typed["scheduledExpiresAt"],
             typed["holdId"], typed["availableUnits"], typed["eventId"]) if typed else (None,) * 7
        )
        got = (r.validation_error, r.canonical_json, r.occ, r.exp, r.sch, r.holdId, r.availableUnits, r.eventId)
        if got != expected:
            mismatches[(reason, r.validation_error)] += 1
    assert not mismatches
    assert len({r.validation_error for r in out} - {None}) == 46 or scale == "odd"


def test_check_jobs_agree_with_strict_validation(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/publications.parquet")
    json_reasons = dict(
        ((r.topic, r.partition, r.offset), r.json_reason) for r in checks.json_object_check(raw).collect()
    )
    strict = strict_validate(raw).select(*C.COORDINATES, "validation_error").distinct().collect()
    json_family = {"invalid_raw_value_type", "invalid_json", "json_not_object"}
    for r in strict:
        expected = r.validation_error if r.validation_error in json_family else None
        assert json_reasons[(r.topic, r.partition, r.offset)] == expected
    units = checks.integer_range_check(raw).filter("units_reason is not null").collect()
    assert {u.units_reason for u in units} <= set(C.STRICT_REASONS[39:])
    instants = checks.utc_instant_normalize(raw).filter("reason is null").collect()
    assert all(0 <= i.nanos <= 999 and i.canonical.endswith("Z") for i in instants)


def test_broker_time_skew_is_exact_to_the_nanosecond(spark):
    at_limit = raw_row(envelope(occurredAt="2026-09-20T12:05:00.000000000Z"), offset=1)
    past = raw_row(envelope(occurredAt="2026-09-20T12:05:00.000000001Z"), offset=2)
    old = raw_row(envelope(occurredAt="1999-01-01T00:00:00Z"), offset=3)
    got = _reasons(spark, [at_limit, past, old])
    assert got == {1: None, 2: "occurred_at_after_kafka_timestamp", 3: None}
    assert BROKER_TIME + dt.timedelta(minutes=5) == dt.datetime(2026, 9, 20, 12, 5, tzinfo=dt.timezone.utc)
