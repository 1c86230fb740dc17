"""Bringing in the records that were published before landing first started.

Landing starts at a topic's end and skips what is there. The backfill is a
landing query of its own into the same raw table: it reads where the live query
started, never touches that query's checkpoint, and keeps its progress in another. Acceptance then
finds the new files as its next batch, so stored events win over older
records. Each step takes up its own checkpoint after a failure, and a finished backfill has nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventgate import contract as C
from eventgate.operators.classify import classify, publication_disposition
from eventgate.operators.strict import strict_validate
from eventgate.plans.acceptance import batch_history
from eventgate.plans.steps import staged
from eventgate.sources.tables import history_scan, is_committed, read_table
from eventgate.sources.topic_log import skipped_log_stream
from eventgate.streaming.pipelines import run_event_acceptance
from eventgate.streaming.shared_landing import SHARED_PARQUET, start_shared_landing

NOW = {"availableNow": True}
WRITER = "backfill"
OUTCOMES_SCHEMA = "topic string, partition int, offset bigint, eventId string, disposition string, reason string"


def _outcomes(spark: SparkSession, raw_rows: DataFrame, accepted_path: str) -> DataFrame:
    validated = staged(strict_validate(raw_rows), "backfilled")
    history = batch_history(history_scan(spark, accepted_path), validated)
    return publication_disposition(classify(validated, history, keep=lambda reference: staged(reference, "reference")))


def backfill_skipped_records(
    spark: SparkSession,
    log_path: str,
    landing_checkpoint: str,
    raw_path: str,
    accepted_path: str,
    quarantine_path: str,
    acceptance_checkpoint: str,
    backfill_checkpoint: str,
) -> DataFrame:
    """Land and accept all records that the live landing query skipped; returns what became of each.

    ``raw_path`` is a table of :func:`eventgate.streaming.shared_landing.start_shared_landing`.
    All that the live query has landed must have been accepted, and acceptance must not be running.
    The outcomes are noted before anything is accepted, since acceptance
    changes the history that they depend on; a repeated call returns the same ones.
    """
    skipped = skipped_log_stream(spark, log_path, landing_checkpoint)
    start_shared_landing(skipped, raw_path, WRITER, f"{backfill_checkpoint}/landing", NOW).awaitTermination()
    outcomes = f"{backfill_checkpoint}/outcomes"
    if not is_committed(spark, outcomes):
        landed = read_table(spark, f"{raw_path}/{WRITER}-*", C.RAW_SCHEMA, SHARED_PARQUET)
        _outcomes(spark, spark.createDataFrame([], C.RAW_SCHEMA) if landed is None else landed, accepted_path).write.mode("append").parquet(outcomes)
    run_event_acceptance(spark, raw_path, accepted_path, quarantine_path, acceptance_checkpoint, trigger=NOW, stored_as=SHARED_PARQUET)
    return spark.read.schema(OUTCOMES_SCHEMA).parquet(outcomes)
