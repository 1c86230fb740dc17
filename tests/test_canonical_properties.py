"""Laws of canonical content over many generated respellings of the same events."""

from __future__ import annotations

import json
import random
import uuid

from conftest import BROKER_TIME, raw_frame, raw_row
from eventgate.operators.strict import strict_validate


def base_events(rng):
    """Valid events of every type (made up for the tests), all at the same resource."""
    resource = "0f8fad5b-d9cb-469f-a165-70867728950e"
    events = []
    for kind in range(5):
        event_id = str(uuid.UUID(int=rng.getrandbits(128)))
        hold = str(uuid.UUID(int=rng.getrandbits(128)))
        payload = [
            {"holdId": hold, "expiresAt": "2026-09-20T12:15:00.25Z"},
            {"holdId": hold},
            {"holdId": hold},
            {"holdId": hold, "scheduledExpiresAt": "2026-09-20T11:00:00Z"},
            {"reason": "INSUFFICIENT_AVAILABILITY", "requestedUnits": 1, "availableUnits": -rng.randrange(0, 2**31)},
        ][kind]
        events.append(
            {
                "eventId": event_id,
                "eventType": [
                    "RESERVATION_HOLD_CREATED",
                    "RESERVATION_CONFIRMED",
                    "RESERVATION_RELEASED",
                    "RESERVATION_EXPIRED",
                    "RESERVATION_REJECTED",
                ][kind],
                "eventVersion": 1,
                "occurredAt": f"2026-09-20T11:5{kind}:0{kind}.{rng.randrange(1, 999999):06d}Z",
                "resourceId": resource,
                "holderRef": rng.choice(["customer-42", " spaced ", "élève", "客户-7", "tab\there"]),
                "payload": payload,
            }
        )
    return events


def respell_uuid(rng, text):
    hexes = text.replace("-", "")
    form = rng.randrange(4)
    if form == 0:
        return text.upper()
    if form == 1:
        return hexes
    if form == 2:
        return "{" + text + "}"
    return "urn:uuid:" + hexes.upper()


def respell_instant(rng, text):
    stamp, zone = text[:-1], rng.choice(["Z", "+00:00", "-00:00"])
    if "." in stamp:
        head, fraction = stamp.split(".")
        fraction = fraction.ljust(rng.randrange(len(fraction), 10), "0")
        stamp = f"{head}.{fraction}"
    else:
        stamp = stamp + rng.choice(["", ".0", ".000", ".000000000"])
    return stamp + zone


def respell(rng, event):
    copy = json.loads(json.dumps(event))
    copy["eventId"] = respell_uuid(rng, copy["eventId"])
    copy["occurredAt"] = respell_instant(rng, copy["occurredAt"])
    payload = copy["payload"]
    if "holdId" in payload:
        payload["holdId"] = respell_uuid(rng, payload["holdId"])
    for name in ("expiresAt", "scheduledExpiresAt"):
        if name in payload:
            payload[name] = respell_instant(rng, payload[name])
    if rng.random() < 0.5:
        copy["traceId"] = rng.random()
        payload["note"] = {"nested": [1, 2, 3]}
    items = list(copy.items())
    rng.shuffle(items)
    indent = rng.choice([None, 1, 4])
    return json.dumps(dict(items), indent=indent, ensure_ascii=rng.random() < 0.5)


def test_respellings_share_one_canonical_form(spark):
    rng = random.Random(20260920)
    events = base_events(rng)
    rows, expected_group = [], {}
    offset = 0
    for group, event in enumerate(events):
        for text in [json.dumps(event)] + [respell(rng, event) for _ in range(40)]:
            rows.append(raw_row(text, offset=offset, timestamp=BROKER_TIME))
            expected_group[offset] = group
            offset += 1
    out = strict_validate(raw_frame(spark, rows)).select("offset", "validation_error", "canonical_json", "eventId").collect()
    assert all(r.validation_error is None for r in out), [r for r in out if r.validation_error][:3]
    by_group = {}
    for r in out:
        by_group.setdefault(expected_group[r.offset], set()).add(r.canonical_json)
    assert all(len(texts) == 1 for texts in by_group.values())
    assert len({next(iter(t)) for t in by_group.values()}) == len(events)


def test_one_nanosecond_changes_content(spark):
    rng = random.Random(7)
    event = base_events(rng)[0]
    later = json.loads(json.dumps(event))
    later["occurredAt"] = later["occurredAt"][:-1] + "001Z"
    out = strict_validate(
        raw_frame(spark, [raw_row(json.dumps(event), offset=1), raw_row(json.dumps(later), offset=2)])
    ).collect()
    assert out[0].canonical_json != out[1].canonical_json
    assert out[0].occurredAt == out[1].occurredAt
