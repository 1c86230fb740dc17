"""The durable acceptance batch: validate, classify, insert accepted rows, then quarantine rows.

``process_batch`` is safe to repeat. It validates the batch and stages one short
row for each record under the shared checkpoint location: its coordinates, event id, reason and
a digest of its content. Classification and the history lookup work on these
rows only. The history is pruned to the batch's event ids with a broadcast
semi-join when the ids are few, and joined in full otherwise; a table
stored in key folders is read only where the batch's ids can be. The decisions
are staged too, so both writes see the same classification even though the
first write changes the history it was built on. Records are then fetched
from the batch by their coordinates, and only those that a table lacks: a
repeated batch moves no text at all. Both parts are inserted with insert-only merges keyed by ``eventId``
and by ``quarantine_key``. If a run fails between the two writes, a retry finds
the accepted rows in history: their in-batch conflicts become history
conflicts with the same key and reason, and nothing else changes. A retry
after both writes adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.functions.text import coordinate_key
from eventgate.operators.classify import (
    accepted_rows, classify, conflicting, content_digest, first_or_disputed, new_quarantine, newly_accepted, quarantine_shape,
)
from eventgate.operators.strict import strict_validate
from eventgate.plans.steps import BROADCAST_MAX_BYTES, broadcast_if_small, likely_matches, stage_table
from eventgate.session import scratch_dir
from eventgate.sources.tables import PARQUET, TableFormat, history_scan, insert_only_merge, remove_tree


@dataclass(frozen=True)
class BatchOutcome:
    accepted_written: bool
    quarantine_written: bool


def classify_batch(batch: DataFrame, history: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The accepted rows and quarantine rows one batch would insert, as lazy frames."""
    classified = classify(strict_validate(batch), history)
    return newly_accepted(classified), new_quarantine(classified)


def batch_history(history: DataFrame, validated: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The part of ``history`` that can matter for this batch.

    The batch's valid ids are measured first; only when they fit under
    ``max_bytes`` are they broadcast to filter the history on the map side, so
    the history is never shuffled in full for a small batch and the broadcast
    never grows with the data.
    """
    ids = broadcast_if_small(validated.filter(F.col("valid")).select("eventId"), max_bytes, distinct=True)
    return history if ids is None else history.join(ids, "eventId", "left_semi")


def short_rows(batch: DataFrame) -> DataFrame:
    """What classification needs of each record; ``canonical_json`` holds the content's digest."""
    return strict_validate(batch).select(
        *C.COORDINATES, "timestamp", "eventId", content_digest(F.col("canonical_json")).alias("canonical_json"), "valid", "validation_error"
    )


def deciding_ids(records: DataFrame, history: DataFrame) -> DataFrame:
    """The event ids of ``records`` that the tables may get rows of, compared with history by digest."""
    stored = history.select("eventId", content_digest(F.col("canonical_json")).alias("canonical_json"))
    return first_or_disputed(records.filter(F.col("valid")), stored)


def accepted_firsts(batch: DataFrame, ids: DataFrame) -> DataFrame:
    """The accepted row of each id: its first valid publication, fetched from the batch by its coordinates."""
    coordinates = list(C.COORDINATES)
    firsts = ids.select(*[F.col(f"first_{name}").alias(name) for name in coordinates])
    # An inner join: Spark would move a semi-join ahead of the step that sorts out rows.
    found = likely_matches(batch, firsts, coordinates).join(firsts, coordinates).dropDuplicates(coordinates)
    return accepted_rows(strict_validate(found.select(*C.RAW_COLUMNS)))


def _join_sides(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides for a join on ``on`` that leaves most rows where they are: few keys are broadcast, many sort out rows first."""
    small = broadcast_if_small(keys)
    return (rows, small) if small is not None else (likely_matches(rows, keys, on), keys)


def _rejected(records: DataFrame, disputed: DataFrame) -> DataFrame:
    """Coordinates, event id, reason and quarantine key of each invalid or conflicting record, once."""
    invalid = records.filter(~F.col("valid")).select(
        *C.COORDINATES, F.lit(None).cast("string").alias("conflicting_id"), F.col("validation_error").alias("rejection")
    )
    conflicts = conflicting(*_join_sides(records.filter(F.col("valid")), disputed, ["eventId"])).select(
        *C.COORDINATES, F.col("eventId").alias("conflicting_id"), F.lit(C.CONFLICT_REASON).alias("rejection")
    )
    key = coordinate_key(*[F.col(name) for name in C.COORDINATES])
    missing = F.raise_error(F.lit("publication without topic, partition or offset")).cast("string")
    return invalid.unionByName(conflicts).withColumn("quarantine_key", F.coalesce(key, missing)).dropDuplicates(["quarantine_key"])


def process_batch(
    batch: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    *,
    stored_as: TableFormat = PARQUET,
    after_accepted_write: Callable[[], None] | None = None,
) -> BatchOutcome:
    """Validate and classify ``batch`` against the accepted table, then insert both outputs.

    ``batch`` is read again for the rows to insert, so it must return the same
    rows each time, as files and a stream's batches do. ``after_accepted_write``
    runs between the two writes; an exception there
    propagates and leaves the quarantine write for the retry (used to test
    convergence).
    """
    spark = batch.sparkSession
    folder = scratch_dir(spark, "acceptance-batch")
    try:
        records = stage_table(short_rows(batch), f"{folder}/records")
        valid_ids = records.filter(F.col("valid")).select("eventId")
        history = batch_history(history_scan(spark, accepted_path, stored_as, valid_ids), records)
        ids = stage_table(deciding_ids(records, history), f"{folder}/ids")
        rejected = stage_table(_rejected(records, ids.filter(F.col("disputed"))), f"{folder}/rejected")

        def quarantined(new: DataFrame) -> DataFrame:
            rows, keys = _join_sides(batch, new, list(C.COORDINATES))
            found = rows.join(keys, list(C.COORDINATES)).dropDuplicates(["quarantine_key"])
            return quarantine_shape(found, F.col("rejection"), F.col("conflicting_id"))

        accepted_written = insert_only_merge(
            ids.filter(F.col("unseen")), accepted_path, ["eventId"], C.ACCEPTED_COLUMNS, stored_as,
            complete=lambda new: accepted_firsts(batch, new),
        )
        if after_accepted_write is not None:
            after_accepted_write()
        quarantine_written = insert_only_merge(
            rejected, quarantine_path, ["quarantine_key"], C.QUARANTINE_COLUMNS, stored_as, complete=quarantined
        )
    finally:
        remove_tree(spark, folder)
    return BatchOutcome(accepted_written, quarantine_written)


def full_replay(raw: DataFrame, accepted_path: str, quarantine_path: str, stored_as: TableFormat = PARQUET) -> BatchOutcome:
    """Rebuild accepted events and quarantine from the whole raw table into new locations.

    The locations must not hold tables yet; the live tables are never touched.
    """
    spark = raw.sparkSession
    for path in (accepted_path, quarantine_path):
        if _exists(spark, path):
            raise RuntimeError(f"{path} already holds a table; full replay writes to new locations only")
    return process_batch(raw, accepted_path, quarantine_path, stored_as=stored_as)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
