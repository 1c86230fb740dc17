"""Reports on ordered records against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from eventgate import contract as C
from eventgate import jobs
from eventgate.operators.inventory import field_inventory
from eventgate.operators.sequences import hold_lifecycle, landing_gaps, shortage_periods, watermark_delay_losses
from eventgate.operators.surges import demand_surges

from conftest import BROKER_TIME, data_dir, raw_frame, raw_row

DATA = ["sf0.001", "odd"]


def plain_gaps(rows):
    times = defaultdict(dict)
    for r in rows:
        times[r.topic, r.partition][r.offset] = r.timestamp
    gaps = set()
    for (topic, partition), landed in times.items():
        offsets = sorted(landed)
        for a, b in zip(offsets, offsets[1:]):
            if b > a + 1:
                gaps.add((topic, partition, a + 1, b - 1, b - a - 1, landed[a], landed[b]))
    return gaps


@pytest.mark.parametrize("scale", DATA)
def test_gaps_equal_a_walk_over_the_offsets(spark, scale):
    raw = jobs.publications(spark, data_dir(scale))
    found = [tuple(r) for r in landing_gaps(raw).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_gaps(raw.collect())


def test_gaps_reach_across_slices(spark):
    rows = [raw_row("{}", offset=k, partition=k % 2, timestamp=None if k % 5 else BROKER_TIME) for k in range(0, 4000, 1) if k % 7 or k % 2]
    raw = raw_frame(spark, rows + rows[:50] + [raw_row("{}", offset=10**12, partition=1), raw_row("{}", offset=3, partition=9)])
    assert sorted(tuple(r)[:5] for r in landing_gaps(raw).collect()) == sorted(g[:5] for g in plain_gaps(raw.collect()))


def plain_periods(rows):
    by_resource = defaultdict(list)
    for r in rows:
        if r.eventType in (C.REJECTED, C.HOLD_CREATED):
            by_resource[r.resourceId].append(r)
    periods = []
    for events in by_resource.values():
        run = []
        for r in [*sorted(events, key=lambda r: (r.occurredAt, r.eventId)), None]:
            if r is not None and r.eventType == C.REJECTED:
                run.append(r)
            elif run:
                units = [x.availableUnits for x in run if x.availableUnits is not None]
                periods.append((
                    run[0].eventId, run[0].resourceId, run[0].occurredAt, run[-1].occurredAt, r and r.occurredAt,
                    len(run), len({x.holderRef for x in run}), min(units) if units else None,
                ))
                run = []
    return sorted(periods, key=str)


def test_sold_out_periods_equal_a_walk_over_the_events(spark):
    """One busy resource over many slices, with equal times."""
    start = dt.datetime(2026, 9, 20, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(3000):
        resource = "busy" if k % 3 else f"r{k % 40}"
        kind = C.HOLD_CREATED if k % 97 == 0 or (k < 60 and k % 4 == 0) else C.CONFIRMED if k % 11 == 0 else C.REJECTED
        rows.append((f"e{k * 7919 % 3000:04}", kind, start + dt.timedelta(seconds=k // 3), resource, f"h{k % 13}", None if k % 50 else -(k % 9)))
    accepted = spark.createDataFrame(rows, "eventId string, eventType string, occurredAt timestamp, resourceId string, holderRef string, availableUnits long")
    assert sorted([tuple(r) for r in shortage_periods(accepted).collect()], key=str) == plain_periods(accepted.collect())


def test_sold_out_periods_after_acceptance(spark):
    accepted = jobs.accepted_after_batch(spark, data_dir("sf0.001"))
    assert sorted([tuple(r) for r in shortage_periods(accepted).collect()], key=str) == plain_periods(accepted.collect())


def test_course_of_each_hold(spark):
    """Made-up holds: equal times raise no flag, later ones do."""
    t = [dt.datetime(2026, 9, 20, 12, k) for k in range(10)]
    rows = [
        ("a1", C.HOLD_CREATED, t[1], "a", t[5]), ("a2", C.CONFIRMED, t[5], "a", None), ("a0", C.RELEASED, t[1], "a", None),
        ("b1", C.HOLD_CREATED, t[2], "b", t[3]), ("b2", C.CONFIRMED, t[4], "b", None), ("b3", C.EXPIRED, t[1], "b", None),
        ("c1", C.CONFIRMED, t[1], "c", None), ("c2", C.EXPIRED, t[1], "c", None),
        ("d2", C.HOLD_CREATED, t[1], "d", None), ("d1", C.HOLD_CREATED, t[1], "d", t[2]), ("d3", C.CONFIRMED, t[3], "d", None),
        ("x", C.REJECTED, t[1], None, None),
    ]
    accepted = spark.createDataFrame(rows, "eventId string, eventType string, occurredAt timestamp, holdId string, expiresAt timestamp")
    found = {r.holdId: tuple(r)[1:] for r in hold_lifecycle(accepted).collect()}
    assert found == {
        "a": (3, t[1], t[5], C.CONFIRMED, t[5], False, False, False, False),
        "b": (3, t[2], t[3], C.CONFIRMED, t[4], False, True, True, True),
        "c": (2, None, None, C.EXPIRED, t[1], True, False, False, True),
        "d": (3, t[1], t[2], C.CONFIRMED, t[3], False, False, True, False),
    }


def plain_surges(rows):
    counts = defaultdict(Counter)
    for r in rows:
        if r.eventType in (C.HOLD_CREATED, C.REJECTED):
            counts[r.resourceId][int(r.occurredAt.replace(tzinfo=dt.timezone.utc).timestamp()) // 300] += 1
    found = set()
    for resource, windows in counts.items():
        for at, n in windows.items():
            before = [windows.get(at - k, 0) for k in range(1, 289)]
            usual = Fraction(sum(before), 288)
            variance = sum((k - usual) ** 2 for k in before) / 288
            if at - min(windows) >= 288 and n >= 2 and n > usual and (n - usual) ** 2 > 9 * variance:
                found.add((resource, at * 300, n, round(float(usual), 9), round(float(variance) ** 0.5, 9)))
    return found


def surge_rows(frame):
    return {(r.resourceId, r.at, r.requests, round(r.usual, 9), round(r.deviation, 9)) for r in frame.selectExpr("*", "unix_seconds(window_start) AS at").collect()}


def test_surges_equal_a_count_over_all_windows(spark):
    """Made-up requests over three days; one resource has a window exactly on its limit."""
    chance = random.Random(11)
    start = dt.datetime(2026, 9, 20)
    kinds = [C.HOLD_CREATED, C.REJECTED, C.CONFIRMED]
    rows = [(f"r{chance.randrange(4)}", chance.choice(kinds), start + dt.timedelta(minutes=chance.randrange(3 * 1440))) for _ in range(2500)]
    rows += [("r1", C.REJECTED, start + dt.timedelta(days=2, seconds=k)) for k in range(9)]
    # 144 windows with two requests and 144 without: usual 1, deviation 1, limit 4.
    rows += [("even", C.REJECTED, start + dt.timedelta(minutes=10 * k)) for k in range(145) for _ in range(2 if k < 144 else 4)]
    rows += [("over", C.REJECTED, start + dt.timedelta(minutes=10 * k)) for k in range(145) for _ in range(2 if k < 144 else 5)]
    accepted = spark.createDataFrame(rows, "resourceId string, eventType string, occurredAt timestamp")
    found = surge_rows(demand_surges(accepted))
    assert found == plain_surges(accepted.collect())
    assert {"r1", "over"} <= {row[0] for row in found} and "even" not in {row[0] for row in found}


def test_surges_after_acceptance(spark):
    accepted = jobs.accepted_after_batch(spark, data_dir("sf0.001"))
    assert surge_rows(demand_surges(accepted)) == plain_surges(accepted.collect())


JSON_TYPES = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null", int: "number", float: "number"}


def plain_inventory(rows):
    def refuse(constant):
        raise ValueError(constant)

    found = defaultdict(list)
    for r in {(r.topic, r.partition, r.offset): r for r in rows}.values():
        try:
            value = json.loads(r.value, parse_constant=refuse)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            payload = value.get("payload")
            for level, fields in (("envelope", value), ("payload", payload if isinstance(payload, dict) else {})):
                for name, item in fields.items():
                    found[level, name, JSON_TYPES[type(item)]].append(r.timestamp)
    known = {"envelope": "eventId eventType eventVersion occurredAt resourceId holderRef payload", "payload": "holdId expiresAt scheduledExpiresAt reason requestedUnits availableUnits"}
    return sorted(
        (*key, len(times), min(filter(None, times), default=None), max(filter(None, times), default=None), key[1] in known[key[0]].split())
        for key, times in found.items()
    )


@pytest.mark.parametrize("scale", DATA)
def test_fields_equal_a_plain_count(spark, scale):
    raw = jobs.publications(spark, data_dir(scale))
    assert sorted(tuple(r) for r in field_inventory(raw).collect()) == plain_inventory(raw.collect())


def test_fields_with_repeats_escapes_and_odd_values(spark):
    values = ['{"a":1,"a":"x","\\u0061b ":null,"payload":{"Reason":[],"reason":{}}}', '{"payload":[1],"":1.5e3}', "[]", "{} x", "{", None, " \n{}", '{"payload":{"x":true},"payload":{"y":false}}', '{"n":1e999}']
    raw = raw_frame(spark, [raw_row(value, offset=k, timestamp=None if k == 1 else BROKER_TIME) for k, value in enumerate(values + values[:1])] + [raw_row(values[0], offset=0)])
    assert sorted(tuple(r) for r in field_inventory(raw).collect()) == plain_inventory(raw.collect())
