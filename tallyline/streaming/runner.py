"""Utilities for starting streaming queries and awaiting their termination."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.lineage import cached
from tallyline.sources.storage import Folder

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1
_OFFSET_LOG_VERSION = "v1"


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    interval: str | None,
    output_mode: str = "append",
    batch_filter: Callable[[int], Column] | None = None,
    skip_empty: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each non-empty micro-batch of ``stream`` and its ID.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and terminates. The last batch is replayed after a failure, so
    ``handler`` must be idempotent. ``batch_filter`` returns the row predicate for a given batch ID.

    If ``handler`` always consumes the whole batch, ``skip_empty`` can be disabled. This saves a pass
    over every batch, but the handler then also receives empty batches.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(batch_filter(batch_id)) if batch_filter else batch
        # count() consumes the whole batch, which stateful operators require to commit their state.
        with cached(batch):
            if not skip_empty or batch.count():
                handler(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def read_watermark_millis(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> int:
    """Return the watermark in effect at the end of a batch. The next batch drops rows at or before it.

    Spark writes it to the offset log before the batch starts, so it is stable across replays.
    """
    if batch_id < 0:
        return 0
    version, metadata, *_offsets = (
        Folder(spark, checkpoint_path).read_text(f"offsets/{batch_id}").splitlines()
    )
    if version != _OFFSET_LOG_VERSION:
        raise RuntimeError(
            f"cannot read the watermark from an offset log of version {version}"
        )
    return json.loads(metadata)["batchWatermarkMs"]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
