"""Raw projection, inspection and lenient parsing by value, and table formats; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import BROKER_TIME, envelope, raw_row
from eventgate import contract as C
from eventgate.plans.acceptance import process_batch
from eventgate.plans.steps import broadcast_if_small
from eventgate.sources.tables import TableFormat, is_committed, merge_statement, read_table
from eventgate.streaming import pipelines


def records(spark):
    rows = [
        (b"key", '{"eventId": "é"}'.encode(), "t", 3, 7, BROKER_TIME, 0),
        (None, None, "t", 1, 9, None, 1),
        (b"", b"not json", "t", 1, 8, BROKER_TIME, 0),
    ]
    return spark.createDataFrame(rows, C.BROKER_RECORD_SCHEMA)


def test_all_tables_can_have_another_format(spark, workdir):
    orc = TableFormat("orc", write_options={"compression": "zlib"})
    raw, accepted, quarantine, log = (os.path.join(workdir, name) for name in ("raw", "accepted", "quarantine", "log"))
    event = spark.createDataFrame([raw_row(envelope(), offset=1), raw_row("not json", offset=2)], C.RAW_SCHEMA)
    as_bytes = event.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType"))
    as_bytes.write.parquet(log)
    assert not is_committed(spark, raw, orc)
    stream = spark.readStream.schema(C.BROKER_RECORD_SCHEMA).parquet(log)
    now = {"availableNow": True}
    pipelines.start_raw_landing(stream, raw, os.path.join(workdir, "landing"), now, orc).awaitTermination()
    pipelines.run_event_acceptance(spark, raw, accepted, quarantine, os.path.join(workdir, "acceptance"), trigger=now, stored_as=orc)
    repeated = process_batch(event, accepted, quarantine, stored_as=orc)
    assert not repeated.accepted_written and not repeated.quarantine_written
    assert [row.offset for row in read_table(spark, accepted, C.ACCEPTED_SCHEMA, orc).collect()] == [1]
    assert [row.offset for row in spark.read.orc(quarantine).collect()] == [2]


def test_merge_statement_is_valid_sql(spark):
    statement = merge_statement("/lake/accepted", ["topic", "offset"]).format(rows="batch")
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement).toString()
    assert "MergeIntoTable" in plan and "'stored.topic = 'new.topic" in plan


def test_keys_are_broadcast_by_their_size_in_bytes(spark):
    keys = spark.createDataFrame([("x" * 1000, 1), (None, 2)], "a string, b int")
    assert broadcast_if_small(keys, 1000) is None
    assert broadcast_if_small(keys, 2000).count() == 2
    assert broadcast_if_small(keys.limit(0), 0).count() == 0
