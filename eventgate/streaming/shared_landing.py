"""Several landing queries that write one raw table.

A file sink keeps its own list of a table's files, and readers trust that list,
so a second query can't add to such a table. Here each micro-batch becomes a
folder of its own below the table, named after the query and the batch. It is
written under a hidden name and renamed when complete, so readers see all of
it or nothing, and a repeated batch finds its folder and adds nothing. The store needs a
rename that happens at once, as HDFS and local disks have.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventgate.sources.raw import raw_projection
from eventgate.sources.tables import PARQUET, TableFormat

# How such a table is read, as a batch or as a stream.
SHARED_PARQUET = TableFormat("parquet", read_options={"recursiveFileLookup": "true"}, write_options=PARQUET.write_options)


def batch_folder(raw_path: str, writer: str, batch_id: int) -> str:
    return f"{raw_path}/{writer}-{batch_id}"


def land_batch(rows: DataFrame, raw_path: str, writer: str, batch_id: int) -> None:
    """Add one micro-batch to the table unless it is there already."""
    spark: SparkSession = rows.sparkSession
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    final = jvm_path(batch_folder(raw_path, writer, batch_id))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return
    hidden = f"{raw_path}/_{writer}-{batch_id}-{uuid.uuid4().hex}"
    rows.write.parquet(hidden)
    if not fs.rename(jvm_path(hidden), final):
        raise RuntimeError(f"{hidden} could not be renamed to {final}")


def start_shared_landing(records: DataFrame, raw_path: str, writer: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Land broker records in a raw table that other queries write too; each needs a ``writer`` name of its own."""
    query = (
        raw_projection(records)
        .writeStream.foreachBatch(lambda batch, batch_id: land_batch(batch, raw_path, writer, batch_id))
        .option("checkpointLocation", checkpoint_path)
    )
    return (query.trigger(**trigger) if trigger else query).start()
