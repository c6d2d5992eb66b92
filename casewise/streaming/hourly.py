"""Hourly event counts per activity from a stream of landed events.

Counts are kept per one-hour event-time window and activity.  The watermark
trails the latest event time seen by ``lateness``; an hour is closed and
appended to the output once the watermark passes its end, and events later
than that are dropped.  Repeated deliveries of an event (same id and time)
count once while their hour is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LATENESS = "2 hours"


def hourly_counts_stream(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Windowed counts of a stream: ``hour_start``, ``hour_end``, ``activity``, ``n_events``."""
    timed = events.where(F.col("time_timestamp").isNotNull()).withWatermark("time_timestamp", lateness)
    unique = timed.dropDuplicates(["event_id", "time_timestamp"])
    counts = unique.groupBy(F.window("time_timestamp", "1 hour"), F.col("concept_name").alias("activity")).agg(
        F.count(F.lit(1)).alias("n_events")
    )
    return counts.select(
        F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "activity", "n_events"
    )


def run_hourly_counts(events: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = DEFAULT_LATENESS) -> None:
    """Append closed hours to a Parquet folder until the available input is processed."""
    query = (
        hourly_counts_stream(events, lateness).writeStream.outputMode("append")
        .format("parquet").option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
