"""A daily report per resource, kept right while late events are still being accepted.

The report is a table that is only appended to. Each update adds the whole
report of every day that has new accepted events, as a *build* with a number of
its own; readers take the newest complete build of each day. The accepted
table never loses or changes rows, so a day is out of date exactly when
it has more accepted events than its report counts. An update therefore needs no
memory of what was accepted since the last one: after a failure at any point the
next update finds the same days, or those that are left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from eventgate import contract as C
from eventgate.plans.steps import staged
from eventgate.sources.tables import PARQUET, TableFormat, read_table

# Report column of each event type.
TYPE_COLUMNS = {
    "created": C.HOLD_CREATED,
    "confirmed": C.CONFIRMED,
    "released": C.RELEASED,
    "expired": C.EXPIRED,
    "rejected": C.REJECTED,
}
REPORT_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("resourceId", StringType())]
    + [StructField(name, LongType()) for name in ("events", *TYPE_COLUMNS, "holders")]
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.names)
# With the events of the whole day, and the update that wrote the row.
_STORED_SCHEMA = StructType(REPORT_SCHEMA.fields + [StructField("day_events", LongType()), StructField("build", StringType())])


def _with_day(accepted: DataFrame) -> DataFrame:
    return accepted.withColumn("day", F.to_date("occurredAt"))


def daily_report(accepted: DataFrame) -> DataFrame:
    """Accepted events per UTC day and resource, by type, with the exact number of holders."""
    counts = [F.count_if(F.col("eventType") == event_type).alias(name) for name, event_type in TYPE_COLUMNS.items()]
    # First per holder, so that a busy resource is spread over its holders.
    by_holder = _with_day(accepted).groupBy("day", "resourceId", "holderRef").agg(F.count(F.lit(1)).alias("events"), *counts)
    totals = [F.sum(name).alias(name) for name in ("events", *TYPE_COLUMNS)]
    return by_holder.groupBy("day", "resourceId").agg(*totals, F.count("holderRef").alias("holders")).select(*REPORT_COLUMNS)


def _newest_builds(stored: DataFrame) -> DataFrame:
    """Each day's complete build with the most events; a build cut off while it was written has too few rows."""
    builds = stored.groupBy("day", "build").agg(F.sum("events").alias("found"), F.max("day_events").alias("day_events"))
    complete = builds.filter(F.col("found") == F.col("day_events"))
    newest = complete.groupBy("day").agg(F.max(F.struct("day_events", "build")).alias("newest"))
    return newest.select("day", "newest.day_events", "newest.build")


def read_daily_report(spark: SparkSession, report_path: str, stored_as: TableFormat = PARQUET) -> DataFrame:
    """The report as of its last update; empty when there is none."""
    stored = read_table(spark, report_path, _STORED_SCHEMA, stored_as)
    if stored is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return stored.join(_newest_builds(stored).select("day", "build"), ["day", "build"], "left_semi").select(*REPORT_COLUMNS)


def outdated_days(accepted: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Days with more accepted events than their report counts, with the events they have now."""
    days = _with_day(accepted).groupBy("day").agg(F.count(F.lit(1)).alias("day_events"))
    if stored is None:
        return days
    reported = _newest_builds(stored).select("day", F.col("day_events").alias("reported"))
    return days.join(reported, "day", "left").filter(F.col("reported").isNull() | (F.col("reported") < F.col("day_events"))).drop("reported")


def update_daily_report(spark: SparkSession, accepted_path: str, report_path: str, stored_as: TableFormat = PARQUET) -> int:
    """Bring the report up to date with the accepted table; returns how many days were written.

    Finding the days reads one column of the accepted table. Only events between the
    first and the last of these days are read for their new report. Both steps read
    the files that the table had at the start, so acceptance may go on meanwhile.
    """
    accepted = read_table(spark, accepted_path, C.ACCEPTED_SCHEMA, stored_as)
    if accepted is None:
        return 0
    days = staged(outdated_days(accepted, read_table(spark, report_path, _STORED_SCHEMA, stored_as)), "report-days")
    first, last, count = days.agg(F.min("day"), F.max("day"), F.count(F.lit(1))).first()
    if not count:
        return 0
    # The range reaches the scan as a filter on event time; the join then leaves out the days between.
    in_range = (F.col("occurredAt") >= F.lit(first).cast("timestamp")) & (F.col("occurredAt") < F.date_add(F.lit(last), 1).cast("timestamp"))
    touched = _with_day(accepted.filter(in_range)).join(days.select("day"), "day", "left_semi").drop("day")
    build = daily_report(touched).join(days, "day").withColumn("build", F.lit(uuid.uuid4().hex))
    stored_as.append(build.select(*_STORED_SCHEMA.names), report_path)
    return count
