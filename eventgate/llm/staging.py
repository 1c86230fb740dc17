"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.session import scratch_dir


def ensure_shared_folder(spark: SparkSession) -> None:
    """Use a temporary folder when no shared one is named and everything runs in one local process."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventgate-"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps neither repeat its work nor depend on lost executors."""
    ensure_shared_folder(df.sparkSession)
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sent_if_few(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A staged table of single ids, sent to every executor if it has few enough rows and shuffled otherwise."""
    return F.broadcast(ids) if ids.count() <= most else ids
