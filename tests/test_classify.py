"""Classification against history: brute force over a whole table, winner rules and laws."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from conftest import BROKER_TIME, HOLD, data_dir, envelope, raw_frame, raw_row
from eventgate import contract as C
from eventgate.operators import classify as K
from eventgate.operators.strict import strict_validate


def brute_force_dispositions(validated_rows, history):
    """Disposition per coordinate computed with plain Python sorting and dictionaries."""
    by_id = {}
    for r in validated_rows:
        if r.valid:
            by_id.setdefault(r.eventId, []).append(r)
    winners = {}
    for event_id, rows in by_id.items():
        first = min(rows, key=lambda r: (r.timestamp is not None, r.timestamp or 0, r.topic, r.partition, r.offset))
        winners[event_id] = first
    result = {}
    for r in validated_rows:
        coords = (r.topic, r.partition, r.offset)
        if not r.valid:
            result[coords] = (None, C.INVALID, r.validation_error)
        elif r.eventId in history:
            same = history[r.eventId] == r.canonical_json
            result[coords] = (r.eventId, C.REPEAT if same else C.CONFLICT, None if same else C.CONFLICT_REASON)
        else:
            w = winners[r.eventId]
            if (w.topic, w.partition, w.offset) == coords:
                result[coords] = (r.eventId, C.ACCEPTED, None)
            elif w.canonical_json == r.canonical_json:
                result[coords] = (r.eventId, C.REPEAT, None)
            else:
                result[coords] = (r.eventId, C.CONFLICT, C.CONFLICT_REASON)
    return result


def test_disposition_matches_brute_force(spark):
    for scale in ("sf0.01", "odd"):
        raw = spark.read.parquet(f"{data_dir(scale)}/publications.parquet")
        history_df = spark.read.parquet(f"{data_dir(scale)}/accepted_events.parquet")
        validated = strict_validate(raw)
        rows = validated.select(*C.COORDINATES, "timestamp", "valid", "eventId", "canonical_json", "validation_error").collect()
        history = {r.eventId: r.canonical_json for r in history_df.select("eventId", "canonical_json").collect()}
        expected = brute_force_dispositions(rows, history)
        got = {
            (r.topic, r.partition, r.offset): (r.eventId, r.disposition, r.reason)
            for r in K.publication_disposition(K.classify(validated, history_df)).collect()
        }
        assert got == expected


def test_laws_of_one_batch(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/publications.parquet")
    history = spark.read.parquet(f"{data_dir('sf0.01')}/accepted_events.parquet")
    classified = K.classify(strict_validate(raw), history)
    counts = {r.disposition: r.publications for r in K.disposition_counts(K.publication_disposition(classified)).collect()}
    distinct_coordinates = raw.select(*C.COORDINATES).distinct().count()
    assert sum(counts.values()) == distinct_coordinates
    accepted = K.newly_accepted(classified)
    assert accepted.count() == counts[C.ACCEPTED] == accepted.select("eventId").distinct().count()
    assert accepted.join(history.select("eventId"), "eventId", "left_semi").count() == 0
    quarantine = K.new_quarantine(classified)
    assert quarantine.count() == counts[C.INVALID] + counts[C.CONFLICT]
    assert quarantine.filter("quarantine_reason = 'conflicting_event_id' and eventId is null").count() == 0
    assert quarantine.filter("quarantine_reason <> 'conflicting_event_id' and eventId is not null").count() == 0


def test_winner_is_first_by_time_then_coordinates(spark):
    changed = envelope(payload={"holdId": HOLD, "expiresAt": "2026-09-20T12:16:00Z"})
    rows = [
        raw_row(changed, offset=105),
        raw_row(envelope(), offset=103),
        raw_row(envelope(), offset=101),
        raw_row(envelope(), offset=99, timestamp=BROKER_TIME + dt.timedelta(seconds=1)),
    ]
    df = raw_frame(spark, rows).repartition(3)
    out = {r.offset: r.disposition for r in K.publication_disposition(K.classify(strict_validate(df), None)).collect()}
    assert out == {101: C.ACCEPTED, 103: C.REPEAT, 105: C.CONFLICT, 99: C.REPEAT}


def test_null_broker_time_sorts_first_but_is_invalid(spark):
    rows = [raw_row(envelope(), offset=5, timestamp=None), raw_row(envelope(), offset=6)]
    out = {r.offset: r.disposition for r in K.publication_disposition(K.classify(strict_validate(raw_frame(spark, rows)), None)).collect()}
    assert out == {5: C.INVALID, 6: C.ACCEPTED}


def test_stored_content_wins_and_respellings_repeat(spark):
    stored = strict_validate(raw_frame(spark, [raw_row(envelope(), offset=1)])).select("eventId", "canonical_json")
    respelled = json.loads(json.dumps(envelope()))
    respelled["occurredAt"] = "2026-09-20T12:00:00.000+00:00"
    respelled["payload"]["holdId"] = HOLD.upper()
    off_by_a_nanosecond = envelope(occurredAt="2026-09-20T12:00:00.000000001Z")
    rows = [
        raw_row(respelled, offset=10, timestamp=BROKER_TIME + dt.timedelta(days=1)),
        raw_row(off_by_a_nanosecond, offset=11),
    ]
    classified = K.classify(strict_validate(raw_frame(spark, rows)), stored)
    out = {r.offset: (r.disposition, r.reason) for r in K.publication_disposition(classified).collect()}
    assert out == {10: (C.REPEAT, None), 11: (C.CONFLICT, C.CONFLICT_REASON)}
    report = K.conflict_report(classified).first()
    assert report.against == "history" and report.reference_json != report.canonical_json


def test_whole_row_repeats_are_one_publication(spark):
    rows = [raw_row("not-json", offset=7), raw_row("not-json", offset=7), raw_row(envelope(), offset=8)]
    classified = K.classify(strict_validate(raw_frame(spark, rows)), None)
    assert K.quarantine_union(classified).count() == 2
    deduplicated = K.new_quarantine(classified).collect()
    assert [(q.quarantine_key, q.quarantine_reason) for q in deduplicated] == [("reservation.events.v1:2:7", "invalid_json")]


def test_republication_profile_counts_contents(spark):
    changed = envelope(payload={"holdId": HOLD, "expiresAt": "2026-09-20T12:16:00Z"})
    rows = [raw_row(envelope(), offset=1), raw_row(envelope(), offset=2), raw_row(changed, offset=3), raw_row(envelope(), offset=1)]
    history = spark.createDataFrame([], "eventId string, canonical_json string")
    profile = K.republication_profile(strict_validate(raw_frame(spark, rows)), history).first()
    assert (profile.publications, profile.contents, profile.in_history) == (3, 2, False)


def test_classification_plan_shuffles_valid_rows_once_by_event_id(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/publications.parquet")
    history = spark.read.parquet(f"{data_dir('sf0.001')}/accepted_events.parquet")
    classified = K.classify(strict_validate(raw), history).filter(F.col("disposition") == C.ACCEPTED)
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    scans = [line for line in plan.splitlines() if "accepted_events" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<eventId:string,canonical_json:string>" in line for line in scans)


def test_quarantine_refuses_rows_without_coordinates(spark):
    import pytest

    rows = [raw_row("not-json", offset=None)]
    frame = spark.createDataFrame(rows, C.RAW_SCHEMA)
    with pytest.raises(Exception, match="without topic, partition or offset"):
        K.new_quarantine(K.classify(strict_validate(frame), None)).collect()
