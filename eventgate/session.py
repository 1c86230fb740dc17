"""Session settings the jobs rely on, and the shared scratch location.

``configure(spark)`` applies the runtime settings every job needs:

* the session time zone is UTC, so event-time windows align to UTC;
* JSON objects with a repeated key keep the last value, as strict validation
  requires (otherwise Spark's variant parser rejects the document);
* adaptive execution stays on, so skewed joins are split and small shuffle
  partitions coalesced at run time.

``scratch_dir(spark, name)`` gives a fresh folder under the cluster's shared
checkpoint location (``spark.checkpoint.dir``) for staged tables and stream
checkpoints. It never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "eventgate",
    driver_memory: str = "8g",
) -> SparkSession:
    """A session for local runs and tests; clusters pass their own builder settings.

    In local mode the driver JVM runs every task, so its heap is the memory of
    the whole cluster; the JVM default of 1 GB makes eight tasks spend their
    time in garbage collection.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails clearly when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint location (not created yet)."""
    return f"{checkpoint_root(spark)}/eventgate/{name}-{uuid.uuid4().hex}"
