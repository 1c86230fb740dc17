"""One alert for each overdue hold, appended to a table after each accepted batch."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.operators.overdue import event_clock, overdue_holds
from eventgate.plans.steps import staged
from eventgate.sources.tables import PARQUET, TableFormat, insert_only_merge, read_table

ALERTS_SCHEMA = "holdId string, batch int, resourceId string, holderRef string, expires_at timestamp"
ALERT_COLUMNS = ("holdId", "batch", "resourceId", "holderRef", "expires_at")


def append_overdue_alerts(spark: SparkSession, accepted_path: str, alerts_path: str, batch: int, stored_as: TableFormat = PARQUET) -> bool:
    """Add an alert for each hold that is overdue now and has none yet; returns whether any was written.

    Everything is worked out from the accepted table, so a batch that failed
    after acceptance raises the same alerts when it is repeated, and an alert
    once raised is neither repeated nor withdrawn. Each call reads seven columns
    of the accepted table.
    """
    accepted = read_table(spark, accepted_path, C.ACCEPTED_SCHEMA, stored_as)
    clock = event_clock(accepted) if accepted is not None else None
    if clock is None:
        return False
    overdue = overdue_holds(accepted, clock).withColumn("batch", F.lit(batch).cast("int"))
    return insert_only_merge(staged(overdue, "overdue"), alerts_path, ["holdId"], ALERT_COLUMNS, stored_as)
