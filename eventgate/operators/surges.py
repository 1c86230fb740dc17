"""A first anomaly rule: windows in which a resource was requested far more often than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventgate import contract as C

WINDOW_SECONDS = 300
BASELINE_WINDOWS = 288  # one day
FACTOR = 3
MIN_REQUESTS = 2


def demand_surges(accepted: DataFrame, baseline_windows: int = BASELINE_WINDOWS, factor: int = FACTOR, min_requests: int = MIN_REQUESTS) -> DataFrame:
    """Windows of a resource with more requests than usual plus ``factor`` standard deviations.

    Both are taken over the resource's windows right before, those without a
    request included, so a resource is judged only once it is known for that
    long. Requests are created holds and rejections. They are counted per window
    before anything is ordered, so even the busiest resource has no more rows
    than there are windows. Empty windows are never made, as they add nothing to the sums.
    """
    requests = accepted.filter(F.col("eventType").isin(C.HOLD_CREATED, C.REJECTED))
    counted = requests.groupBy("resourceId", F.window("occurredAt", f"{WINDOW_SECONDS} seconds").alias("window")).agg(F.count(F.lit(1)).alias("requests"))
    by_resource = Window.partitionBy("resourceId")
    before = by_resource.orderBy("at").rangeBetween(-WINDOW_SECONDS * baseline_windows, -WINDOW_SECONDS)
    n = F.col("requests").cast("decimal(12,0)")
    rows = counted.withColumn("at", F.unix_seconds("window.start")).select(
        "resourceId",
        "window",
        "requests",
        (F.col("at") - F.min("at").over(by_resource) >= WINDOW_SECONDS * baseline_windows).alias("known"),
        F.coalesce(F.sum("requests").over(before), F.lit(0)).cast("decimal(15,0)").alias("total"),
        F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(28,0)").alias("squares"),
    )
    # Everything times the number of windows stays a whole number, so a count exactly on the limit is no surge.
    excess = n * baseline_windows - F.col("total")
    spread = F.col("squares") * baseline_windows - F.col("total") * F.col("total")
    surge = (excess > 0) & (excess * excess > spread * factor**2)
    return rows.filter(F.col("known") & (F.col("requests") >= min_requests) & surge).select(
        "resourceId",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "requests",
        (F.col("total").cast("double") / baseline_windows).alias("usual"),
        (F.sqrt(spread.cast("double")) / baseline_windows).alias("deviation"),
    )
