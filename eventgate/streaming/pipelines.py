"""Structured Streaming jobs.

* Raw landing: broker records to the append-only raw table. The file sink
  commits each micro-batch once through its metadata log, so a retried
  batch is not written twice; the checkpoint keeps source offsets.
* Event acceptance: the raw table, as a stream, into the accepted-events and
  quarantine tables through :func:`eventgate.plans.acceptance.process_batch`
  in ``foreachBatch``. No watermark: old event times stay eligible.
* Window metrics: leniently validated events, watermarked on event time,
  deduplicated by eventId for the life of the checkpoint, aggregated per
  five-minute window and type, and appended once per closed window. An
  invalid-row monitor runs beside it; a failure of either stops both.

Every durable query has its own checkpoint location. Triggers are arguments;
``{"availableNow": True}`` processes what is there and stops.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventgate import contract as C
from eventgate.operators.lenient import lenient_validate
from eventgate.operators.metrics import invalid_events, window_metrics
from eventgate.plans.acceptance import process_batch
from eventgate.sources.raw import raw_projection, raw_table_stream, topic_stream
from eventgate.sources.tables import PARQUET, TableFormat

logger = logging.getLogger(__name__)


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def start_raw_landing(
    records: DataFrame, raw_path: str, checkpoint_path: str, trigger: dict | None = None, stored_as: TableFormat = PARQUET
) -> StreamingQuery:
    """Append every broker record, projected to the raw columns, to the raw table."""
    writer = (
        raw_projection(records)
        .writeStream.format(stored_as.name)
        .options(**stored_as.write_options)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return _with_trigger(writer, trigger).start(raw_path)


def run_raw_landing(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    raw_path: str,
    checkpoint_path: str,
    *,
    starting_offsets: str = "latest",
    trigger: dict | None = None,
    stored_as: TableFormat = PARQUET,
) -> None:
    """Land one broker topic in the raw table until the query stops; log and re-raise a failure.

    ``starting_offsets`` applies only when the checkpoint is new; a restart
    resumes after the last committed record.
    """
    records = topic_stream(spark, bootstrap_servers, topic, starting_offsets)
    query = start_raw_landing(records, raw_path, checkpoint_path, trigger, stored_as)
    try:
        query.awaitTermination()
    except Exception:
        logger.exception("raw landing of %s stopped with an error", topic)
        raise
    finally:
        if query.isActive:
            query.stop()


def start_event_acceptance(
    spark: SparkSession,
    raw_path: str,
    accepted_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    stored_as: TableFormat = PARQUET,
    before_batch: Callable[[int], None] | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Stream the raw table into the accepted-events and quarantine tables.

    Refuses to start when the raw table has no commit yet. ``before_batch`` gets
    each batch's number before anything is written, ``after_batch`` once both tables
    hold the batch. If either raises, the batch fails and the next start repeats it.
    """
    source = raw_table_stream(spark, raw_path, max_files_per_trigger, stored_as)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch_id)
        process_batch(batch, accepted_path, quarantine_path, stored_as=stored_as)
        if after_batch is not None:
            after_batch(batch_id)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    return _with_trigger(writer, trigger).start()


def run_event_acceptance(
    spark: SparkSession,
    raw_path: str,
    accepted_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    stored_as: TableFormat = PARQUET,
    before_batch: Callable[[int], None] | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """Run acceptance until its query stops; log and re-raise a failure.

    The next start with the same checkpoint repeats the failed batch, which the
    keyed inserts make safe.
    """
    query = start_event_acceptance(
        spark, raw_path, accepted_path, quarantine_path, checkpoint_path,
        max_files_per_trigger=max_files_per_trigger, trigger=trigger, stored_as=stored_as,
        before_batch=before_batch, after_batch=after_batch,
    )
    supervise([query])


def metrics_stream(lenient: DataFrame, watermark_delay: str = C.WATERMARK_DELAY) -> DataFrame:
    """Watermarked, deduplicated five-minute metrics over a lenient stream.

    Dedup state is keyed by eventId alone and is never evicted, so an id seen
    once is not counted again for the life of the checkpoint; rows at or
    behind the watermark are dropped.
    """
    valid = lenient.filter(F.col("valid")).withWatermark("occurredAt", watermark_delay)
    return window_metrics(valid.dropDuplicates(["eventId"]))


def start_metrics(
    lenient: DataFrame, metrics_path: str, checkpoint_path: str, trigger: dict | None = None, stored_as: TableFormat = PARQUET
) -> StreamingQuery:
    """Append each closed window of the metrics stream once to the metrics table."""
    writer = (
        metrics_stream(lenient)
        .writeStream.format(stored_as.name)
        .options(**stored_as.write_options)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return _with_trigger(writer, trigger).start(metrics_path)


def start_invalid_monitor(
    lenient: DataFrame,
    sink_format: str = "console",
    path: str | None = None,
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Side stream of lenient rejects: eventId, reason and raw value, to a selectable sink."""
    writer = invalid_events(lenient).writeStream.format(sink_format).outputMode("append")
    if sink_format == "console":
        writer = writer.option("truncate", "false")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer = _with_trigger(writer, trigger)
    return writer.start(path) if path else writer.start()


def supervise(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait for these queries; when one fails, or had failed already, stop all of them and raise its error.

    Other queries of the session neither matter nor are touched.
    """
    try:
        running = list(queries)
        while running:
            running[0].awaitTermination(poll_seconds)
            for query in queries:
                if query.exception() is not None:
                    raise query.exception()
            running = [query for query in queries if query.isActive]
        for query in queries:  # one may have failed between the two looks above
            if query.exception() is not None:
                raise query.exception()
    except Exception:
        logger.exception("a supervised query stopped with an error")
        raise
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def run_metrics_pipeline(
    spark: SparkSession,
    raw_path: str,
    metrics_path: str,
    checkpoint_path: str,
    *,
    monitor_format: str = "console",
    monitor_path: str | None = None,
    monitor_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    stored_as: TableFormat = PARQUET,
) -> None:
    """Run the metrics query and the invalid monitor together until both end or one fails."""
    lenient = lenient_validate(raw_table_stream(spark, raw_path, max_files_per_trigger, stored_as))
    queries = [start_metrics(lenient, metrics_path, checkpoint_path, trigger, stored_as)]
    try:
        queries.append(start_invalid_monitor(lenient, monitor_format, monitor_path, monitor_options, trigger))
    except Exception:
        queries[0].stop()
        raise
    supervise(queries)


def start_stream_dedup(
    lenient_batches: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """First arrival of each lenient-valid eventId text, with the ``batch`` it arrived in.

    No watermark: seen ids are kept in checkpointed state and never forgotten.
    """
    first = lenient_batches.filter(F.col("valid")).dropDuplicates(["eventId"])
    writer = (
        first.select("eventId", F.col("batch").cast("int").alias("first_batch"))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return _with_trigger(writer, trigger).start(path)
