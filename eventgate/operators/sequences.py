"""Reports on ordered records: offsets that never landed, sold-out periods, losses to late arrival, and the course of each hold.

The first three look at neighbouring rows in a long order. They work on slices of
it (see :func:`eventgate.plans.steps.sliced`) and then join the slices' edges, of
which there is one row for each slice and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.plans.steps import sliced, staged


def landing_gaps(raw: DataFrame) -> DataFrame:
    """Longest runs of offsets without a landed record, between a partition's first and last landed one.

    Each has the broker times of the records beside it. Copies of a record are
    neighbours without a gap, so they need not be removed.
    """
    rows = sliced(raw.select(*C.COORDINATES, "timestamp"), list(C.COORDINATES), "offsets")
    position = F.struct("offset", "timestamp")
    inside = Window.partitionBy("slice", "topic", "partition").orderBy("offset", "timestamp")
    steps = rows.select("topic", "partition", position.alias("before"), F.lead(position).over(inside).alias("after"))
    edges = rows.groupBy("slice", "topic", "partition").agg(F.max(position).alias("before"), F.min(position).alias("first"))
    across = edges.select("topic", "partition", "before", F.lead("first").over(Window.partitionBy("topic", "partition").orderBy("slice")).alias("after"))
    missing = F.col("after.offset") - F.col("before.offset") - 1
    return steps.unionByName(across).filter(missing > 0).select(
        "topic",
        "partition",
        (F.col("before.offset") + 1).alias("first_missing"),
        (F.col("after.offset") - 1).alias("last_missing"),
        missing.alias("missing"),
        F.col("before.timestamp").alias("timestamp_before"),
        F.col("after.timestamp").alias("timestamp_after"),
    )


def shortage_periods(accepted: DataFrame) -> DataFrame:
    """Unbroken runs of rejected requests per resource, and the created hold that ended each.

    All rejections with the same next hold form one period, so a period is a
    group, however many rows it has. The next hold is looked up within the
    slice, and in the slices' edges where the slice has no later one.
    """
    created = F.col("eventType") == C.HOLD_CREATED
    events = accepted.filter(F.col("eventType").isin(C.REJECTED, C.HOLD_CREATED)).select(
        "resourceId", "occurredAt", "eventId", "holderRef", "availableUnits", F.when(created, F.struct("occurredAt", "eventId")).alias("hold")
    )
    rows = sliced(staged(events, "requests"), ["resourceId", "occurredAt", "eventId"], "requests-in-order")
    backwards = Window.partitionBy("slice", "resourceId").orderBy(F.desc("occurredAt"), F.desc("eventId"))
    followed = rows.withColumn("next", F.last("hold", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rejections = followed.filter(F.col("hold").isNull()).groupBy("slice", "resourceId", "next", "holderRef").agg(
        F.min(F.struct("occurredAt", "eventId")).alias("first"),
        F.max("occurredAt").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.min("availableUnits").alias("lowest"),
    )
    edges = rows.groupBy("slice", "resourceId").agg(F.min("hold").alias("hold"))
    later = Window.partitionBy("resourceId").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select("slice", "resourceId", F.last("hold", ignorenulls=True).over(later).alias("later"))
    periods = (
        rejections.join(edges, ["slice", "resourceId"])
        .withColumn("next", F.coalesce("next", "later"))
        .groupBy("resourceId", "next")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("n"),
            F.countDistinct("holderRef").alias("holders"),
            F.min("lowest").alias("lowest"),
        )
    )
    return periods.select(
        F.col("first.eventId").alias("first_event_id"),
        "resourceId",
        F.col("first.occurredAt").alias("started_at"),
        F.col("last").alias("last_rejection_at"),
        F.col("next.occurredAt").alias("ended_at"),
        F.col("n").alias("rejections"),
        F.col("holders").cast("long"),
        F.col("lowest").alias("lowest_available"),
    )


def watermark_delay_losses(lenient: DataFrame) -> DataFrame:
    """How many events each watermark delay would lose, in whole minutes.

    A row needs a delay longer than it lies behind the latest event time that
    arrived before it; an event needs the least delay of its rows. ``lost`` counts the
    events that need more than ``delay_minutes``, if every row came as a batch of its own.
    """
    order = ["timestamp", *C.COORDINATES]
    valid = lenient.filter("valid").select(*order, "eventId", F.unix_micros("occurredAt").alias("at"))
    rows = sliced(valid, order, "arrivals")
    earlier = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    edges = rows.groupBy("slice").agg(F.max("at").alias("latest"))
    edges = edges.select("slice", F.max("latest").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("latest_before"))
    late = rows.withColumn("latest", F.max("at").over(earlier)).join(F.broadcast(edges), "slice")
    behind = F.greatest("latest", "latest_before") - F.col("at")
    needed = F.when(behind >= 0, F.floor(behind / F.lit(60_000_000).cast("decimal(10,0)")) + 1).otherwise(0).cast("long")
    events = late.groupBy("eventId").agg(F.min(needed).alias("delay_minutes"))
    counts = events.groupBy("delay_minutes").agg(F.count(F.lit(1)).alias("events"))
    longer = Window.orderBy(F.desc("delay_minutes")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each minute in use
    return counts.withColumn("lost", F.coalesce(F.sum("events").over(longer), F.lit(0)).cast("long"))


def hold_lifecycle(accepted: DataFrame) -> DataFrame:
    """Each hold's creation, latest event, and flags for sequences that make no sense.

    First and last events are ordered aggregates, reduced before the shuffle,
    so no hold's events are sorted or collected.
    """

    def at(event_type: str) -> Column:
        return F.when(F.col("eventType") == event_type, F.col("occurredAt"))

    holds = accepted.filter(F.col("holdId").isNotNull()).groupBy("holdId").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(F.col("eventType") == C.HOLD_CREATED, F.struct("occurredAt", "eventId", "expiresAt"))).alias("created"),
        F.max(F.struct("occurredAt", "eventId", "eventType")).alias("latest"),
        F.min("occurredAt").alias("earliest_at"),
        F.max(at(C.CONFIRMED)).alias("confirmed_at"),
        F.max(at(C.EXPIRED)).alias("expired_at"),
    )
    never = F.lit(False)
    return holds.select(
        "holdId",
        "events",
        F.col("created.occurredAt").alias("created_at"),
        F.col("created.expiresAt").alias("expires_at"),
        F.col("latest.eventType").alias("last_event_type"),
        F.col("latest.occurredAt").alias("last_event_at"),
        F.col("created").isNull().alias("missing_creation"),
        F.coalesce(F.col("earliest_at") < F.col("created.occurredAt"), never).alias("event_before_creation"),
        F.coalesce(F.col("confirmed_at") > F.col("created.expiresAt"), never).alias("confirmed_after_expiry"),
        (F.col("confirmed_at").isNotNull() & F.col("expired_at").isNotNull()).alias("confirmed_and_expired"),
    )
