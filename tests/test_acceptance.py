"""The durable acceptance batch: idempotence, convergence after failures, empty input."""

from __future__ import annotations

import os

import pytest

from conftest import HOLD, envelope, raw_frame, raw_row
from eventgate import contract as C
from eventgate.plans import acceptance
from eventgate.plans.acceptance import process_batch
from eventgate.session import checkpoint_root
from eventgate.sources.tables import TableFormat, history_scan, insert_only_merge, is_committed, read_table


class Boom(RuntimeError):
    pass


def _fail():
    raise Boom("injected between the writes")


def _tables(spark, workdir):
    accepted, quarantine = os.path.join(workdir, "accepted"), os.path.join(workdir, "quarantine")
    read = lambda path, schema: sorted(spark.read.schema(schema).parquet(path).collect()) if is_committed(spark, path) else None
    return accepted, quarantine, lambda: (read(accepted, C.ACCEPTED_SCHEMA), read(quarantine, C.QUARANTINE_SCHEMA))


def _batch(spark):
    changed = envelope(payload={"holdId": HOLD, "expiresAt": "2026-09-20T12:16:00Z"})
    return raw_frame(
        spark,
        [
            raw_row(envelope(), offset=81),
            raw_row(envelope(), offset=82),
            raw_row(changed, offset=83),
            raw_row("not-json", offset=84),
        ],
    )


def test_empty_batch_creates_no_table(spark, workdir):
    accepted, quarantine, state = _tables(spark, workdir)
    outcome = process_batch(raw_frame(spark, []), accepted, quarantine)
    assert not outcome.accepted_written and not outcome.quarantine_written
    assert state() == (None, None)
    only_invalid = raw_frame(spark, [raw_row("not-json")])
    process_batch(only_invalid, accepted, quarantine)
    acc, qua = state()
    assert acc is None and [q.quarantine_reason for q in qua] == ["invalid_json"]


def test_repeating_a_batch_changes_nothing(spark, workdir):
    accepted, quarantine, state = _tables(spark, workdir)
    process_batch(_batch(spark), accepted, quarantine)
    first = state()
    assert [r.offset for r in first[0]] == [81]
    assert sorted((q.offset, q.quarantine_reason) for q in first[1]) == [(83, "conflicting_event_id"), (84, "invalid_json")]
    outcome = process_batch(_batch(spark), accepted, quarantine)
    assert not outcome.accepted_written and not outcome.quarantine_written
    assert state() == first


def test_a_batch_stages_no_record_texts(spark, workdir, monkeypatch):
    kept = []
    monkeypatch.setattr(acceptance, "remove_tree", lambda spark, folder: kept.append(folder))
    accepted, quarantine, state = _tables(spark, workdir)
    # Long random holder texts, made up for the test, that no compression makes short.
    rows = [raw_row(envelope(eventId=f"{k:08}-7425-40de-944b-e07fc1f90ae7", holderRef=os.urandom(50_000).hex()), offset=k) for k in range(20)]
    process_batch(raw_frame(spark, rows), accepted, quarantine)
    assert len(state()[0]) == 20
    folder = kept[0].removeprefix("file:")
    assert os.path.isdir(folder) and folder.startswith(checkpoint_root(spark).removeprefix("file:"))
    size = sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names)
    assert size < 500_000


def test_failure_between_writes_converges(spark, workdir):
    clean_dir = os.path.join(workdir, "clean")
    clean_accepted, clean_quarantine, clean_state = _tables(spark, clean_dir)
    process_batch(_batch(spark), clean_accepted, clean_quarantine)

    accepted, quarantine, state = _tables(spark, workdir)
    with pytest.raises(Boom):
        process_batch(_batch(spark), accepted, quarantine, after_accepted_write=_fail)
    acc, qua = state()
    assert [r.offset for r in acc] == [81] and qua is None
    process_batch(_batch(spark), accepted, quarantine)
    assert state() == clean_state()
    process_batch(_batch(spark), accepted, quarantine)
    assert state() == clean_state()


def test_insert_only_merge_keeps_target_rows_and_source_repeats(spark, workdir):
    path = os.path.join(workdir, "t")
    schema = "k string, v int"
    assert not insert_only_merge(spark.createDataFrame([], schema), path, ["k"], ["k", "v"])
    assert not is_committed(spark, path)
    insert_only_merge(spark.createDataFrame([("a", 1)], schema), path, ["k"], ["k", "v"])
    insert_only_merge(spark.createDataFrame([("a", 2), ("b", 3), ("b", 3), (None, 4)], schema), path, ["k"], ["k", "v"])
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: (r.k or "", r.v))
    assert [(r.k, r.v) for r in rows] == [(None, 4), ("a", 1), ("b", 3), ("b", 3)]


def test_history_scan_reads_two_columns_and_tolerates_absence(spark, workdir):
    assert history_scan(spark, os.path.join(workdir, "missing")).count() == 0
    os.makedirs(os.path.join(workdir, "empty"))
    assert history_scan(spark, os.path.join(workdir, "empty")).count() == 0
    accepted, quarantine, _ = _tables(spark, workdir)
    process_batch(_batch(spark), accepted, quarantine)
    scan = history_scan(spark, accepted)
    assert scan.columns == ["eventId", "canonical_json"]
    assert "ReadSchema: struct<eventId:string,canonical_json:string>" in scan._jdf.queryExecution().executedPlan().toString()


def test_a_small_batch_reads_only_the_folders_of_its_ids(spark, workdir):
    in_folders = TableFormat(key_folders=16)
    accepted, quarantine = os.path.join(workdir, "accepted"), os.path.join(workdir, "quarantine")
    plain_accepted, plain_quarantine, plain = _tables(spark, os.path.join(workdir, "plain"))
    ids = [f"{k:08}-7425-40de-944b-e07fc1f90ae7" for k in range(60)]
    many = raw_frame(spark, [raw_row(envelope(eventId=i), offset=k) for k, i in enumerate(ids)])
    again = raw_frame(spark, [raw_row(envelope(eventId=ids[7]), offset=100), raw_row(envelope(eventId=ids[8], holderRef="other"), offset=101)])
    for batch in (many, again, _batch(spark), again):
        process_batch(batch, accepted, quarantine, stored_as=in_folders)
        process_batch(batch, plain_accepted, plain_quarantine)
    read = lambda path, schema: sorted(read_table(spark, path, schema, in_folders).collect())
    assert (read(accepted, C.ACCEPTED_SCHEMA), read(quarantine, C.QUARANTINE_SCHEMA)) == plain()

    history = history_scan(spark, accepted, in_folders, spark.createDataFrame([(ids[7],)], "eventId string"))
    opened = {os.path.basename(os.path.dirname(r[0])) for r in history.select("_metadata.file_path").distinct().collect()}
    assert len(opened) == 1 and ids[7] in {r.eventId for r in history.collect()}
    assert "PartitionFilters: [isnotnull(key_folder" in history._jdf.queryExecution().executedPlan().toString()
