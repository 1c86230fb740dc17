"""Starting at a topic's end, reported losses, reconciliation, moving tables, redriving and blocking acceptance."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from eventgate import contract as C
from eventgate import jobs
from eventgate.plans.migration import copy_table, table_fingerprint
from eventgate.plans.redrive import redrive_quarantine
from eventgate.sources.tables import PARQUET, TableFormat
from eventgate.sources.topic_log import topic_log_stream
from eventgate.streaming import pipelines as P

from conftest import BROKER_TIME, EVENT, HOLD, data_dir, envelope, raw_frame, raw_row

NOW = {"availableNow": True}


def publish(spark, log, *places):
    rows = [(b"k", None if offset % 2 else b"\xff{}", "t", partition, offset, BROKER_TIME, 0) for partition, offset in places]
    spark.createDataFrame(rows, C.BROKER_RECORD_SCHEMA).write.mode("append").parquet(log)


def delivered(spark, log, folder):
    query = topic_log_stream(spark, log, f"{folder}/checkpoint").writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
    query.trigger(**NOW).start(f"{folder}/sink").awaitTermination()
    return sorted((r.partition, r.offset) for r in spark.read.schema(C.BROKER_RECORD_SCHEMA).parquet(f"{folder}/sink").collect())


def test_only_records_after_the_first_start_are_delivered(spark, workdir):
    log = f"{workdir}/log"
    publish(spark, log, (0, 5), (0, 6), (1, 9))
    assert delivered(spark, log, workdir) == []
    publish(spark, log, (0, 7), (1, 10), (2, 0))  # published while stopped; partition 2 is new
    assert delivered(spark, log, workdir) == [(0, 7), (1, 10), (2, 0)]
    assert delivered(spark, log, workdir) == [(0, 7), (1, 10), (2, 0)]
    publish(spark, log, (2, 1))
    assert delivered(spark, log, workdir) == [(0, 7), (1, 10), (2, 0), (2, 1)]
    assert delivered(spark, log, f"{workdir}/later") == []  # another checkpoint starts at today's end


def test_an_empty_topic_is_delivered_whole(spark, workdir):
    log = f"{workdir}/log"
    publish(spark, log)
    assert delivered(spark, log, workdir) == []
    publish(spark, log, (0, 0))
    assert delivered(spark, log, workdir) == [(0, 0)]


def test_copies_hold_the_same_rows(spark, workdir):
    copy_as = TableFormat("orc", write_options={"compression": "zlib"})
    raw = jobs.publications(spark, data_dir("odd"))
    raw.write.parquet(f"{workdir}/raw")
    assert copy_table(spark, f"{workdir}/raw", f"{workdir}/copy", C.RAW_SCHEMA, PARQUET, copy_as) == raw.count()
    assert raw.exceptAll(copy_as.load(spark.read, f"{workdir}/copy", C.RAW_SCHEMA)).count() == 0
    with pytest.raises(RuntimeError, match="already holds a table"):
        copy_table(spark, f"{workdir}/raw", f"{workdir}/copy", C.RAW_SCHEMA, PARQUET, copy_as)
    assert copy_table(spark, f"{workdir}/none", f"{workdir}/other", C.RAW_SCHEMA, PARQUET, copy_as) == 0


def test_fingerprints_tell_tables_apart(spark):
    def fingerprint(*rows):
        return table_fingerprint(spark.createDataFrame(rows, "a string, b string"))

    tables = [[("x", None), ("y", "z")], [(None, "x"), ("y", "z")], [("x", None), ("y", "z"), ("y", "z")], [("x", ""), ("y", "z")], [("x", "z"), ("y", None)]]
    assert len({fingerprint(*rows) for rows in tables}) == len(tables)
    assert fingerprint(*tables[0]) == fingerprint(*reversed(tables[0]))


def test_redriven_records_are_accepted_once(spark, workdir):
    """Made-up quarantine: two records of one id, one still broken, one whose id is stored by now."""
    other = "1" * 8 + EVENT[8:]
    stored_event = envelope(eventId=other, holderRef="stored")
    raw_frame(spark, [raw_row(stored_event, offset=1)]).write.parquet(f"{workdir}/raw")
    P.run_event_acceptance(spark, f"{workdir}/raw", f"{workdir}/accepted", f"{workdir}/none", f"{workdir}/checkpoint", trigger=NOW)
    rows = [raw_row(envelope(), offset=7), raw_row(envelope(holderRef="later"), offset=8), raw_row("{", offset=9), raw_row(envelope(eventId=other), offset=10)]
    quarantine = [(*row, None, f"{row[2]}:{row[3]}:{row[4]}", "old") for row in rows]
    spark.createDataFrame(quarantine, C.QUARANTINE_SCHEMA).write.parquet(f"{workdir}/quarantine")

    def redriven():
        return {int(r.quarantine_key.split(":")[2]): tuple(r)[1:] for r in redrive_quarantine(spark, f"{workdir}/accepted", f"{workdir}/quarantine").collect()}

    first = redriven()
    assert first == {
        7: ("old", "accepted", None, EVENT), 8: ("old", "conflict", "conflicting_event_id", EVENT),
        9: ("old", "invalid", "invalid_json", None), 10: ("old", "conflict", "conflicting_event_id", other),
    }
    assert redriven() == first | {7: ("old", "repeat", None, EVENT)}
    accepted = spark.read.parquet(f"{workdir}/accepted").collect()
    assert sorted((r.eventId, r.holderRef, r.holdId) for r in accepted) == [(other, "stored", HOLD), (EVENT, "customer-42", HOLD)]
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 4


def test_a_failed_acceptance_run_reaches_the_caller_and_is_finished_by_the_next(spark, workdir, caplog):
    raw_frame(spark, [raw_row(envelope()), raw_row("{", offset=2)]).write.parquet(f"{workdir}/raw")
    places = [f"{workdir}/{name}" for name in ("raw", "accepted", "quarantine", "checkpoint")]

    def refuse(batch_id):
        raise RuntimeError(f"no writes in batch {batch_id}")

    with caplog.at_level(logging.ERROR), pytest.raises(Exception, match="no writes in batch 0"):
        P.run_event_acceptance(spark, *places, trigger=NOW, before_batch=refuse)
    assert "stopped with an error" in caplog.text and not spark.streams.active
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(places[1])
    P.run_event_acceptance(spark, *places, trigger=NOW)
    assert [spark.read.parquet(place).count() for place in places[1:3]] == [1, 1]
