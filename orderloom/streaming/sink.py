"""Exactly-once delivery of micro-batches to a table store."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom import filesystem
from orderloom.errors import OrderloomError
from orderloom.sources.store import TableStore

log = logging.getLogger(__name__)


def stream_into_store(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each batch and commits the store at `folder`.

    The batch ID is recorded in the commit, so a batch that Spark replays after a restart is
    not applied again. If `every` is a trigger interval such as '1 minute', the query keeps
    running; otherwise it processes the available data and stops.
    """
    spark = stream.sparkSession
    checkpoint = filesystem.join(folder, "checkpoint")
    store = TableStore(spark, folder)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = filesystem.read_json(
            spark, filesystem.join(checkpoint, "metadata")
        )["id"]
        if store.notes.get("stream_id", stream_id) != stream_id:
            raise OrderloomError(
                f"{checkpoint} does not belong to the tables beside it; start in a new folder"
            )
        if batch_id > store.notes.get("batch_id", -1):
            process_batch(store, batch)
            store.commit(stream_id=stream_id, batch_id=batch_id)
            log.info("committed batch %d to %s", batch_id, folder)
        else:
            # Stateful operators upstream save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            log.info("batch %d was already committed to %s", batch_id, folder)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
