"""Streaming jobs: watermarked metrics, restarts, supervision, and the acceptance stream."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pytest

from conftest import envelope, raw_frame, raw_row
from eventgate import contract as C
from eventgate.sources.tables import is_committed
from eventgate.streaming import pipelines as P

UTC = dt.timezone.utc
AVAILABLE_NOW = {"availableNow": True}


def metric_event(minute, event_id=None, holder="u-1"):
    """A lenient-valid envelope at 10:<minute> (made up for the tests)."""
    return {
        "eventId": event_id or f"e-{minute}",
        "eventType": "RESERVATION_HOLD_CREATED",
        "eventVersion": 1,
        "occurredAt": f"2026-09-15T10:{minute:02d}:00Z",
        "resourceId": "resource-1",
        "holderRef": holder,
        "payload": {"holdId": "hold-1"},
    }


def land(spark, path, events, start_offset=0):
    ts = dt.datetime(2026, 9, 15, 10, 30, tzinfo=UTC)
    rows = [raw_row(e, key="resource-1", partition=0, offset=start_offset + i, timestamp=ts) for i, e in enumerate(events)]
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(path)


def metrics_table(spark, path):
    if not is_committed(spark, path):
        return []
    rows = spark.read.schema(C.METRICS_SCHEMA).parquet(path).orderBy("window_start").collect()
    return [(r.window_start.strftime("%H:%M"), r.window_end.strftime("%H:%M"), r.event_count, r.distinct_users) for r in rows]


def run_pipeline(spark, workdir):
    P.run_metrics_pipeline(
        spark,
        os.path.join(workdir, "raw"),
        os.path.join(workdir, "metrics"),
        os.path.join(workdir, "checkpoint"),
        monitor_format="parquet",
        monitor_path=os.path.join(workdir, "monitor"),
        monitor_options={"checkpointLocation": os.path.join(workdir, "monitor-checkpoint")},
        trigger=AVAILABLE_NOW,
    )


def test_snapshot_emits_only_closed_windows(spark, workdir):
    land(spark, os.path.join(workdir, "raw"), [metric_event(1), metric_event(2), metric_event(11, holder="u-2"), "not-json"])
    run_pipeline(spark, workdir)
    assert metrics_table(spark, os.path.join(workdir, "metrics")) == [("10:00", "10:05", 2, 1)]
    monitor = spark.read.parquet(os.path.join(workdir, "monitor")).collect()
    assert [(m.validation_error, m.value) for m in monitor] == [("invalid_json", "not-json")]


def test_restart_keeps_state_and_writes_each_window_once(spark, workdir):
    source = os.path.join(workdir, "raw")
    land(spark, source, [metric_event(1)])
    run_pipeline(spark, workdir)
    land(spark, source, [metric_event(11), metric_event(1)], start_offset=1)
    run_pipeline(spark, workdir)
    run_pipeline(spark, workdir)
    assert metrics_table(spark, os.path.join(workdir, "metrics")) == [("10:00", "10:05", 1, 1)]


def test_a_failing_query_stops_the_other_and_raises(spark, workdir):
    healthy = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    running = healthy.writeStream.format("noop").option("checkpointLocation", os.path.join(workdir, "a")).start()

    def explode(batch, batch_id):
        raise ValueError("made-up sink failure")

    failing = (
        spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        .writeStream.foreachBatch(explode)
        .option("checkpointLocation", os.path.join(workdir, "b"))
        .start()
    )
    with pytest.raises(Exception, match="made-up sink failure"):
        P.supervise([running, failing])
    assert not running.isActive and not failing.isActive


def _acceptance(spark, workdir, max_files=None):
    query = P.start_event_acceptance(
        spark,
        os.path.join(workdir, "raw"),
        os.path.join(workdir, "accepted"),
        os.path.join(workdir, "quarantine"),
        os.path.join(workdir, "checkpoint"),
        max_files_per_trigger=max_files,
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()


def _accepted(spark, workdir):
    path = os.path.join(workdir, "accepted")
    return sorted(r.offset for r in spark.read.parquet(path).collect()) if is_committed(spark, path) else None


def test_acceptance_refuses_a_raw_table_without_commit(spark, workdir):
    os.makedirs(os.path.join(workdir, "raw"))
    with pytest.raises(RuntimeError, match="No committed table"):
        _acceptance(spark, workdir)


def _acceptance_event(event_id, occurred="2026-09-20T12:00:00Z"):
    return envelope(eventId=event_id, occurredAt=occurred)


def test_split_snapshot_accepts_every_event(spark, workdir):
    raw = os.path.join(workdir, "raw")
    ids = [str(uuid.UUID(int=n)) for n in (1, 2, 3)]
    land_strict(spark, raw, [_acceptance_event(ids[2])], offset=3)
    land_strict(spark, raw, [_acceptance_event(ids[0], "2000-01-01T00:00:00Z")], offset=1)
    land_strict(spark, raw, [_acceptance_event(ids[1])], offset=2)
    _acceptance(spark, workdir, max_files=1)
    assert _accepted(spark, workdir) == [1, 2, 3]


def test_repeat_after_restart_creates_no_quarantine(spark, workdir):
    raw = os.path.join(workdir, "raw")
    a, b = str(uuid.UUID(int=10)), str(uuid.UUID(int=11))
    land_strict(spark, raw, [_acceptance_event(a)], offset=1)
    _acceptance(spark, workdir)
    land_strict(spark, raw, [_acceptance_event(a), _acceptance_event(b)], offset=2)
    _acceptance(spark, workdir)
    assert _accepted(spark, workdir) == [1, 3]
    assert not is_committed(spark, os.path.join(workdir, "quarantine"))


def land_strict(spark, path, events, offset):
    rows = [raw_row(e, offset=offset + i) for i, e in enumerate(events)]
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(path)


def _ended(spark, workdir, name, fail):
    """A query over made-up rows that has already ended, with a failure if asked."""

    def each(batch, batch_id):
        if fail:
            raise ValueError(f"made-up failure of {name}")

    source = os.path.join(workdir, f"{name}-source")
    spark.range(3).write.parquet(source)
    stream = spark.readStream.schema("id long").parquet(source)
    query = (
        stream.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(workdir, name)).trigger(availableNow=True).start()
    )
    while query.isActive:
        time.sleep(0.1)
    return query


def test_supervision_raises_a_failure_from_before_and_no_other_querys(spark, workdir):
    failed = _ended(spark, workdir, "a", fail=True)
    P.supervise([_ended(spark, workdir, "b", fail=False)])
    with pytest.raises(Exception, match="made-up failure of a"):
        P.supervise([failed])


def test_blocking_acceptance_raises_its_failure_and_the_next_start_finishes(spark, workdir, monkeypatch):
    raw = os.path.join(workdir, "raw")
    land_strict(spark, raw, [_acceptance_event(str(uuid.UUID(int=21)))], offset=1)
    paths = [os.path.join(workdir, name) for name in ("raw", "accepted", "quarantine", "checkpoint")]

    def broken(*args, **kwargs):
        raise ValueError("made-up batch failure")

    with monkeypatch.context() as patch:
        patch.setattr(P, "process_batch", broken)
        with pytest.raises(Exception, match="made-up batch failure"):
            P.run_event_acceptance(spark, *paths, trigger=AVAILABLE_NOW)
    P.run_event_acceptance(spark, *paths, trigger=AVAILABLE_NOW)
    assert _accepted(spark, workdir) == [1]
