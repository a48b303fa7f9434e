"""Starting streaming queries with a checkpoint and waiting for them."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          available_now: bool = False) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder and trigger.

    ``available_now`` processes everything available (in several batches when the source
    limits batch size) and stops; otherwise ``trigger`` is a processing-time interval such
    as '5 seconds', or None for back-to-back batches.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
