"""Holds that should have ended: past their expiry, with no event that closes them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate import contract as C

CLOSING_TYPES = (C.CONFIRMED, C.RELEASED, C.EXPIRED)
# How far the clock stays behind the latest event, so that a closing event may arrive a little late.
GRACE = dt.timedelta(minutes=5)


def event_clock(accepted: DataFrame, grace: dt.timedelta = GRACE) -> dt.datetime | None:
    """The latest event time of all accepted events, minus ``grace``; None without events."""
    return accepted.agg(F.max("occurredAt") - F.lit(grace)).first()[0]


def overdue_holds(accepted: DataFrame, clock: dt.datetime) -> DataFrame:
    """Holds whose expiry is at or before ``clock`` and that no accepted event has closed.

    Each hold is described by its earliest creation; a hold without one is left
    out, as its expiry is unknown. Holds are reduced before the shuffle, so one
    with very many events is no heavier than any other.
    """
    creation = F.when(F.col("eventType") == C.HOLD_CREATED, F.struct("occurredAt", "eventId", "resourceId", "holderRef", "expiresAt"))
    holds = accepted.filter(F.col("holdId").isNotNull()).groupBy("holdId").agg(
        F.min(creation).alias("created"), F.bool_or(F.col("eventType").isin(*CLOSING_TYPES)).alias("closed")
    )
    return holds.filter(~F.col("closed") & (F.col("created.expiresAt") <= F.lit(clock))).select(
        "holdId", "created.resourceId", "created.holderRef", F.col("created.expiresAt").alias("expires_at")
    )
