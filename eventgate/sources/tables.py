"""Table presence, history reads and the insert-only writer.

A table is a folder in a format that Spark can read and append to, Parquet
unless a :class:`TableFormat` says otherwise. It is *absent* when its path does
not exist and *empty* when it exists but holds no committed data; only those two
states count as "no table". Any other read failure propagates, because
treating an unreadable history as empty would accept duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StructField, StructType

from eventgate import contract as C
from eventgate.plans.steps import broadcast_if_small

# Spark's and Delta Lake's error conditions for a path without a committed table.
_NO_TABLE_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "DELTA_MISSING_DELTA_TABLE",
    "DELTA_PATH_DOES_NOT_EXIST",
    "DELTA_SCHEMA_NOT_SET",
    "DELTA_TABLE_NOT_FOUND",
)

# What the history scan returns, as SQL over a view named accepted_events.
ACCEPTED_HISTORY_SQL = "SELECT eventId, canonical_json FROM accepted_events"


KEY_FOLDER = "key_folder"


@dataclass(frozen=True)
class TableFormat:
    """How tables are stored: Spark's name of the format, and options for reading and writing.

    With ``key_folders``, insert-only tables keep their rows in that many folders,
    chosen by a hash of the first key, so that a small batch reads only the folders
    that can hold its keys. Choose the number when a table is created (some
    hundred for large tables) and keep it: another number would look in the wrong
    folders. Formats with merges of their own ignore it.
    """

    name: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    key_folders: int = 0

    @property
    def merges(self) -> bool:
        """Whether the format has atomic merges, and keeps its tables' schemas itself."""
        return self.name == "delta"

    def load(self, reader: DataFrameReader | DataStreamReader, path: str, schema: StructType) -> DataFrame:
        """The columns of ``schema`` from the table at ``path``, as a batch or a stream."""
        reader = reader.format(self.name).options(**self.read_options)
        return (reader if self.merges else reader.schema(schema)).load(path).select(*schema.names)

    def append(self, rows: DataFrame, path: str) -> None:
        rows.write.format(self.name).options(**self.write_options).mode("append").save(path)

    @property
    def in_folders(self) -> bool:
        return self.key_folders > 0 and not self.merges

    def _folder_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.key_folders)).cast("int")

    def append_keyed(self, rows: DataFrame, path: str, key: str) -> None:
        """Append rows of an insert-only table, each to its key's folder if the table has folders."""
        if not self.in_folders:
            return self.append(rows, path)
        # Rebalancing gathers each folder's rows in few files, and splits folders that got very many.
        placed = rows.withColumn(KEY_FOLDER, self._folder_of(key)).hint("rebalance", KEY_FOLDER)
        placed.write.partitionBy(KEY_FOLDER).format(self.name).options(**self.write_options).mode("append").save(path)

    def load_for_keys(self, spark: SparkSession, path: str, schema: StructType, keys: DataFrame) -> DataFrame:
        """The stored rows that may have one of the values in the first column of ``keys``."""
        if not self.in_folders:
            return self.load(spark.read, path, schema)
        wanted = [row[0] for row in keys.select(self._folder_of(keys.columns[0])).distinct().collect()]  # at most key_folders numbers
        table = self.load(spark.read, path, StructType([*schema.fields, StructField(KEY_FOLDER, IntegerType())]))
        return table.filter(F.col(KEY_FOLDER).isin(wanted)).select(*schema.names)


# Ids and JSON take about half the room with zstd that they take with Spark's default.
PARQUET = TableFormat(write_options={"compression": "zstd"})


def _no_table(error: AnalysisException) -> bool:
    condition = error.getCondition() or ""
    return condition in _NO_TABLE_CONDITIONS


def is_committed(spark: SparkSession, path: str, stored_as: TableFormat = PARQUET) -> bool:
    """True when ``path`` holds a readable table with at least one commit."""
    try:
        spark.read.format(stored_as.name).options(**stored_as.read_options).load(path).schema
    except AnalysisException as error:
        if _no_table(error):
            return False
        raise
    return True


def require_committed(spark: SparkSession, path: str, stored_as: TableFormat = PARQUET) -> None:
    if not is_committed(spark, path, stored_as):
        raise RuntimeError(f"No committed table exists at {path}; refusing to start")


def read_table(spark: SparkSession, path: str, schema: StructType, stored_as: TableFormat = PARQUET) -> DataFrame | None:
    """The table at ``path`` with a declared schema, or None when absent or empty."""
    if not is_committed(spark, path, stored_as):
        return None
    return stored_as.load(spark.read, path, schema)


def history_scan(spark: SparkSession, accepted_path: str, stored_as: TableFormat = PARQUET, ids: DataFrame | None = None) -> DataFrame:
    """``eventId`` and ``canonical_json`` of every accepted event; empty when there is no table.

    Only the two columns are read from the files. With ``ids``, events of other
    ids may be left out: those in folders that can't hold any of the ids.
    """
    if not is_committed(spark, accepted_path, stored_as):
        return spark.createDataFrame([], "eventId string, canonical_json string")
    if ids is None:
        table = stored_as.load(spark.read, accepted_path, C.ACCEPTED_SCHEMA)
    else:
        table = stored_as.load_for_keys(spark, accepted_path, C.ACCEPTED_SCHEMA, ids)
    return table.select("eventId", "canonical_json")


def merge_statement(path: str, keys: Sequence[str]) -> str:
    """SQL that inserts the rows of ``{rows}`` whose key the Delta table at ``path`` does not have."""
    same_key = " AND ".join(f"stored.`{key}` = new.`{key}`" for key in keys)
    return f"MERGE INTO delta.`{path}` AS stored USING {{rows}} AS new ON {same_key} WHEN NOT MATCHED THEN INSERT *"


def insert_only_merge(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    columns: Sequence[str],
    stored_as: TableFormat = PARQUET,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Append the rows of ``source`` whose key is absent from the table at ``path``.

    Stored rows are never updated or deleted. The source is not deduplicated.
    An empty source writes nothing and creates no table. Returns whether
    anything was written; where the format merges by itself, whether there was
    anything to merge. The anti-join is evaluated inside the write job, so
    ``source`` must be stable (a staged table, not a lazily re-read one).
    When the source's keys are small (measured in bytes), they are broadcast to
    prune the target's keys on the map side, so a large target is not shuffled
    for a small insert. ``complete`` may turn source rows into table rows with
    all ``columns``; it gets only the rows to insert, so that a source of
    keys is enough to find out what is absent.
    """
    spark = source.sparkSession
    complete = complete or (lambda rows: rows)
    if source.isEmpty():
        return False
    exists = is_committed(spark, path, stored_as)
    if exists and stored_as.merges:
        spark.sql(merge_statement(path, keys), rows=complete(source).select(*columns))
        return True
    rows = source
    if exists:
        source_keys = source.select(*keys)
        stored_keys = stored_as.load_for_keys(spark, path, StructType([source.schema[key] for key in keys]), source_keys)
        new_keys = broadcast_if_small(source_keys, distinct=True)
        if new_keys is not None:
            stored_keys = stored_keys.join(new_keys, list(keys), "left_semi")
        rows = source.join(stored_keys, list(keys), "left_anti")
        if rows.isEmpty():
            return False
    stored_as.append_keyed(complete(rows).select(*columns), path, keys[0])
    return True


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created itself (staged tables)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
