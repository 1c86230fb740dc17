"""A topic whose records are kept as files, read from where it ended when a query first started.

A query with a new checkpoint skips what was published before its first start.
Where each partition ended then is noted once, in a small table inside the
checkpoint, which every later start with the same checkpoint reads again. So
records published while the query was stopped are delivered, and the file
stream's own progress keeps any record from being delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.sources.raw import record_log_stream
from eventgate.sources.tables import is_committed

POSITIONS = "start-positions"
_POSITION_SCHEMA = "topic string, partition int, end_offset bigint"


def log_ends(records: DataFrame) -> DataFrame:
    """The offset that each partition's next record is to get."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def first_positions(spark: SparkSession, log_path: str, checkpoint_path: str) -> DataFrame:
    """Where the log's partitions ended at the first start with this checkpoint; noted now if this is the first."""
    path = f"{checkpoint_path}/{POSITIONS}"
    if not is_committed(spark, path):
        ends = log_ends(spark.read.schema(C.BROKER_RECORD_SCHEMA).parquet(log_path))
        ends.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(_POSITION_SCHEMA).parquet(path)


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """The records at or after their partition's position, and all of partitions without one.

    Of several positions of one partition the lowest counts. The positions are
    broadcast: they have one row for each partition of the broker.
    """
    starts = positions.groupBy("topic", "partition").agg(F.min("end_offset").alias("_start"))
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    return joined.filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).select(*records.columns)


def before_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """The records that :func:`from_positions` leaves out."""
    starts = positions.groupBy("topic", "partition").agg(F.min("end_offset").alias("_start"))
    joined = records.join(F.broadcast(starts), ["topic", "partition"])
    return joined.filter(F.col("offset") < F.col("_start")).select(*records.columns)


def topic_log_stream(spark: SparkSession, log_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records published after the first start with this checkpoint, as a stream with the broker record schema."""
    positions = first_positions(spark, log_path, checkpoint_path)
    return from_positions(record_log_stream(spark, log_path, max_files_per_trigger), positions)


def skipped_log_stream(spark: SparkSession, log_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records published before the first start with this checkpoint, which is only read, as a stream."""
    path = f"{checkpoint_path}/{POSITIONS}"
    if not is_committed(spark, path):
        raise RuntimeError(f"No query has started with the checkpoint {checkpoint_path} yet, so nothing was skipped")
    positions = spark.read.schema(_POSITION_SCHEMA).parquet(path)
    return before_positions(record_log_stream(spark, log_path, max_files_per_trigger), positions)
