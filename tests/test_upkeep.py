"""Overdue holds, the daily report and the backfill, on made-up events and with failures between their steps."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from eventgate import contract as C
from eventgate.plans import backfill as B
from eventgate.plans.alerts import append_overdue_alerts
from eventgate.plans.daily_report import daily_report, read_daily_report, update_daily_report
from eventgate.sources.topic_log import topic_log_stream
from eventgate.streaming import pipelines as P
from eventgate.streaming.shared_landing import SHARED_PARQUET, land_batch, start_shared_landing

from conftest import BROKER_TIME, HOLD, RESOURCE, envelope, raw_frame, raw_row

NOW = {"availableNow": True}
START = dt.datetime(2026, 9, 20, 12, 0)


def event(k, minute, event_type=C.HOLD_CREATED, hold=HOLD, expires=None, holder="h"):
    """A made-up accepted event; times are minutes after noon."""
    at = lambda m: None if m is None else START + dt.timedelta(minutes=m)
    values = dict(eventId=f"{k:08}", eventType=event_type, occurredAt=at(minute), resourceId=RESOURCE, holderRef=holder, holdId=hold, expiresAt=at(expires))
    return tuple(values.get(name) for name in C.ACCEPTED_COLUMNS)


def add(spark, path, *events):
    spark.createDataFrame(events, C.ACCEPTED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_each_overdue_hold_gets_one_alert(spark, workdir):
    accepted, alerts = f"{workdir}/accepted", f"{workdir}/alerts"
    assert not append_overdue_alerts(spark, accepted, alerts, 1)  # no table yet
    steps = [
        # a expires at the clock exactly (20 - 5), b just after; c was closed before it was created; d has no creation
        [event(1, 0, hold="a", expires=15), event(2, 0, hold="b", expires=16), event(3, 1, C.RELEASED, hold="c"), event(4, 20, C.EXPIRED, hold="d")],
        [event(5, 2, hold="c", expires=3), event(6, 21, C.CONFIRMED, hold="a"), event(7, 1, hold="e", expires=4, holder="late")],
        [event(8, 0, hold="e", expires=2, holder="earlier"), event(9, 21, C.REJECTED, hold=None)],
    ]
    for batch, events in enumerate(steps, 1):
        add(spark, accepted, *events)
        assert append_overdue_alerts(spark, accepted, alerts, batch) == (batch < 3)
        assert not append_overdue_alerts(spark, accepted, alerts, batch + 10)  # repeated after a failure
    found = sorted((r.holdId, r.batch, r.holderRef, r.expires_at) for r in spark.read.parquet(alerts).collect())
    minute = lambda m: START + dt.timedelta(minutes=m)
    assert found == [("a", 1, "h", minute(15)), ("b", 2, "h", minute(16)), ("e", 2, "late", minute(4))]


def test_only_days_with_new_events_are_reported_again(spark, workdir):
    accepted, report = f"{workdir}/accepted", f"{workdir}/report"
    day = 24 * 60
    assert update_daily_report(spark, accepted, report) == 0 and read_daily_report(spark, report).count() == 0
    add(spark, accepted, event(1, 0), event(2, 1, C.CONFIRMED, holder="H"), event(3, day), event(4, 2 * day, C.REJECTED))
    assert update_daily_report(spark, accepted, report) == 3
    add(spark, accepted, event(5, 3, holder="h "), event(6, 2 * day + 719, C.EXPIRED))  # the last minute of its day
    assert update_daily_report(spark, accepted, report) == 2
    assert update_daily_report(spark, accepted, report) == 0

    whole = lambda: sorted(map(tuple, daily_report(spark.read.parquet(accepted)).collect()))
    found = sorted(map(tuple, read_daily_report(spark, report).collect()))
    assert found == whole()
    assert found[0] == (START.date(), RESOURCE, 3, 2, 1, 0, 0, 0, 3)

    # A build that was cut off while its files were published has too few events: it is not read, and made again.
    add(spark, accepted, event(7, 4), event(8, 5))
    cut = spark.read.parquet(report).filter("day_events = 3").limit(1).selectExpr("* EXCEPT (day_events, build)", "5L AS day_events", "'cut off' AS build")
    cut.write.mode("append").parquet(report)
    assert sorted(map(tuple, read_daily_report(spark, report).collect())) == found
    assert update_daily_report(spark, accepted, report) == 1
    assert sorted(map(tuple, read_daily_report(spark, report).collect())) == whole()


def test_a_batch_lands_once(spark, workdir):
    rows = raw_frame(spark, [raw_row("{}"), raw_row("{}")])
    for writer, batch in (("live", 0), ("live", 0), ("other", 0), ("live", 1)):
        land_batch(rows, f"{workdir}/raw", writer, batch)
    assert SHARED_PARQUET.load(spark.read, f"{workdir}/raw", C.RAW_SCHEMA).count() == 6


def test_backfill_finishes_after_a_failure_and_repeats_nothing(spark, workdir, monkeypatch):
    log, raw, landing, accepted, quarantine, acceptance, progress = (
        f"{workdir}/{name}" for name in ("log", "raw", "landing", "accepted", "quarantine", "acceptance", "backfill")
    )

    def publish(*records):
        rows = [(RESOURCE.encode(), value.encode(), "t", 0, offset, BROKER_TIME + dt.timedelta(seconds=offset), 0) for offset, value in records]
        spark.createDataFrame(rows, C.BROKER_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        start_shared_landing(topic_log_stream(spark, log, landing), raw, "live", landing, NOW).awaitTermination()

    old = envelope(eventId="1" * 8 + "-7425-40de-944b-e07fc1f90ae7")
    publish((0, json.dumps(envelope(holderRef="first, but skipped"))), (1, json.dumps(old)), (2, json.dumps(old)), (3, "{"))
    publish((4, json.dumps(envelope())))
    P.run_event_acceptance(spark, raw, accepted, quarantine, acceptance, trigger=NOW, stored_as=SHARED_PARQUET)

    def backfilled():
        found = B.backfill_skipped_records(spark, log, landing, raw, accepted, quarantine, acceptance, progress)
        return sorted((r.offset, r.disposition, r.reason) for r in found.collect())

    def tables():
        offsets = lambda path, schema: sorted(r.offset for r in SHARED_PARQUET.load(spark.read, path, schema).collect())
        return offsets(raw, C.RAW_SCHEMA), offsets(accepted, C.ACCEPTED_SCHEMA), offsets(quarantine, C.QUARANTINE_SCHEMA)

    def fail(*args, **options):
        raise RuntimeError("stopped before acceptance")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped before acceptance"):
        broken.setattr(B, "run_event_acceptance", fail)
        backfilled()
    expected = [(0, "conflict", "conflicting_event_id"), (1, "accepted", None), (2, "repeat", None), (3, "invalid", "invalid_json")]
    assert backfilled() == expected
    after = tables()
    assert after == ([0, 1, 2, 3, 4], [1, 4], [0, 3])
    assert backfilled() == expected and tables() == after
    with pytest.raises(RuntimeError, match="nothing was skipped"):
        B.backfill_skipped_records(spark, log, f"{workdir}/other", raw, accepted, quarantine, acceptance, progress)
