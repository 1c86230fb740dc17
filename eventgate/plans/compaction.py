"""Merging the many small files that continuous streams leave in their tables.

A compacted table is a copy in a new place, compared with the old one before
anyone uses it. A failure halfway therefore loses and doubles nothing: the old
table is whole until the jobs are pointed at the new one. It is never deleted here.

A stream remembers files by name and would deliver compacted rows again. In a
table that is read as a stream, they therefore go to a subfolder, where a stream
does not look: with its old checkpoint (see :func:`moved_stream_path`) it finds
only what lands after compaction.
Batch readers, and streams that start anew, read subfolders too
(:data:`eventgate.streaming.shared_landing.SHARED_PARQUET`).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventgate.plans.migration import copy_table
from eventgate.sources.tables import PARQUET
from eventgate.streaming.shared_landing import SHARED_PARQUET

TARGET_BYTES = 128 << 20
SUBFOLDER = "compacted"


@dataclass(frozen=True)
class Compaction:
    """Where the table is now, and its rows and data files before and after."""

    path: str
    rows_before: int
    rows_after: int
    files_before: int
    files_after: int


def moved_stream_path(path: str) -> str:
    """``path`` for a stream whose checkpoint comes from the table's old place.

    A stream refuses a checkpoint with files outside its folder, unless the folder is given as a pattern.
    """
    return f"{path[:-1]}[{path[-1]}]"


def _stored_bytes(spark: SparkSession, path: str) -> int:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hadoop_path).getLength()


def compact_table(
    spark: SparkSession, path: str, new_path: str, schema: StructType, *, streamed: bool = False, target_bytes: int = TARGET_BYTES
) -> Compaction:
    """Copy the Parquet table at ``path`` to ``new_path`` in files of about ``target_bytes``.

    A table that has no more files than it needs stays where it is. Nothing may
    write to the table meanwhile, and streams must have read all of it. A
    ``streamed`` table is ready for its streams once something has landed in the new place.
    """
    table = SHARED_PARQUET.load(spark.read, path, schema)
    files = len(table.inputFiles())
    needed = max(1, ceil(_stored_bytes(spark, path) / target_bytes))
    if files <= needed:
        rows = table.count()
        return Compaction(path, rows, rows, files, files)
    target = f"{new_path}/{SUBFOLDER}" if streamed else new_path
    # Small files are read many to a task, so they are merged without a shuffle.
    rows = copy_table(spark, path, target, schema, SHARED_PARQUET, PARQUET, files=needed)
    copied = SHARED_PARQUET.load(spark.read, new_path, schema)
    return Compaction(new_path, rows, copied.count(), files, len(copied.inputFiles()))
