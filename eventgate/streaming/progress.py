"""What running streams report about themselves."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def watermark_drops(query: StreamingQuery) -> dict[int, int]:
    """Rows that each recent micro-batch dropped for being at or behind the watermark.

    Spark keeps the reports of the last ``spark.sql.streaming.numRecentProgressUpdates``
    micro-batches, also after the query has stopped.
    """
    drops: dict[int, int] = {}
    for progress in query.recentProgress:
        dropped = sum(operator["numRowsDroppedByWatermark"] for operator in progress["stateOperators"])
        drops[progress["batchId"]] = drops.get(progress["batchId"], 0) + dropped
    return drops
