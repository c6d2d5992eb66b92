"""Streaming per-case summaries: first and last event time and distinct events.

Every micro-batch is merged into the case table by the latest delivery of each
event, so a redelivery that corrects an event's time or case, however late,
corrects the summary too.  The stream's checkpoint records committed batches;
a batch replayed after a failure rewrites its own table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewise.streaming.upsert import upsert_batch


def run_case_summaries(events: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Process every available landed file, publishing the summary after each batch.

    The deduplicated events that the summaries come from lie in ``_events``
    below ``table_dir``.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, batch, f"{table_dir}/_events", table_dir, batch_id)

    query = (
        events.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
