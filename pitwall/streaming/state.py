"""Running a stream over what has arrived, one committed micro-batch at a time.

Structured Streaming replays a micro-batch after a failure with the same batch id and the
same rows. The jobs here keep their tables as :class:`~pitwall.sources.committed.CommittedTables`
with the batch id as commit number, so a batch counts once however often it runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitwall.sources.committed import CommittedTables


def run_available(
    stream: DataFrame, state: CommittedTables, changes: Callable[[DataFrame, int], dict[str, DataFrame]], checkpoint: str
) -> None:
    """Commit the ``changes`` of every micro-batch of the data available now, then stop.

    ``changes(batch, number)`` gives the rows that the batch adds to each table of
    ``state``. The checkpoint holds the source offsets; starting again with the same
    checkpoint continues after the last completed batch.
    """

    def handle(batch: DataFrame, number: int) -> None:
        if state.has(number):
            return
        # A batch feeds several tables; it is read from the source once.
        batch = batch.persist()
        state.commit(number, changes(batch, number))
        batch.unpersist()

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
