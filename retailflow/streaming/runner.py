"""Start streaming queries that write their micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from retailflow.plans.warehouse import Warehouse
from retailflow.runtime import releasing_scratch


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start the named streaming query, resuming from its checkpoint.

    With a trigger interval such as "5 minutes", it runs until stopped. Without one, it processes
    the available data and exits, which suits scheduled runs. Scratch data is released after each
    micro-batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.stream_folder(name))
        .trigger(**trigger)
        .foreachBatch(releasing_scratch()(write_batch))
        .start()
    )
